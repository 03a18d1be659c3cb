"""Streaming aggregates: per-player windows, per-table windows, lifetime theo.

The three feeds are tagged and unioned, then aggregated once per
(player, window): Spark cannot join two aggregated streams in update mode,
and one aggregate over the union needs one state store instead of three.
The aggregate expressions are the batch ones with a mask per event kind.

By default there is no watermark: a late event of any age updates its
window, and state is kept for every window (RocksDB keeps it off-heap and
checkpointed). Passing `watermark` bounds the state at the cost of ignoring
events later than that delay (Spark drops a late row against the watermark of
the previous micro-batch and evicts windows against the current one).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitboss import config
from pitboss.functions import money
from pitboss.operators import floor
from pitboss.operators import player_windows as pw
from pitboss.operators.features import FEATURE_CTES_SQL

KIND = "_kind"

_UNION_COLUMNS = (
    ("player_id", "string"), ("tier", "string"), ("archetype", "string"), ("game_type", "string"),
    ("bet_amount", "double"), ("payout", "double"), ("won", "boolean"), ("total_gaming_spend", "double"),
    ("spend_amount", "double"), ("total_fnb_spend", "double"), ("action", "string"),
    ("charge_amount", "double"), ("ts", "timestamp"),
)

WINDOW_COLUMNS = ("player_id", "window_start", "window_end") + pw.GAMING_COLUMNS + pw.FNB_COLUMNS + pw.HOTEL_COLUMNS


def _tag(df: DataFrame, kind: str) -> DataFrame:
    cols = [F.lit(kind).alias(KIND)]
    for name, dtype in _UNION_COLUMNS:
        cols.append((F.col(name) if name in df.columns else F.lit(None)).cast(dtype).alias(name))
    return df.select(*cols)


def tagged_events(gaming: DataFrame, fnb: DataFrame, hotel: DataFrame) -> DataFrame:
    """The three feeds as one stream with a kind tag and the union of their columns."""
    return _tag(gaming, "gaming").unionByName(_tag(fnb, "fnb")).unionByName(_tag(hotel, "hotel"))


def _kind(kind: str) -> Column:
    return F.col(KIND) == kind


def _with_watermark(df: DataFrame, watermark: str | None) -> DataFrame:
    return df.withWatermark("ts", watermark) if watermark else df


def player_window_aggregates(edges: Mapping[str, float] | None = None) -> list[Column]:
    """All per-player window aggregates over the tagged union, exact totals included."""
    return (
        pw.gaming_aggregates(_kind("gaming"), edges, exact_totals=True)
        + pw.fnb_aggregates(_kind("fnb"))
        + pw.hotel_aggregates(_kind("hotel"), streaming=True)
    )


def stream_player_windows(gaming: DataFrame, fnb: DataFrame, hotel: DataFrame,
                          minutes: int = config.WINDOW_MINUTES, watermark: str | None = None,
                          edges: Mapping[str, float] | None = None) -> DataFrame:
    """Per player and window: gaming, F&B and hotel aggregates, kept current.

    A kind absent from a window has count 0 and NULL other columns; `tier`
    and `archetype` come from bets only. Rows with a NULL `ts` count nowhere.
    Also carries the exact integer totals used for lifetime theo.
    """
    events = _with_watermark(tagged_events(gaming, fnb, hotel).where(F.col("ts").isNotNull()), watermark)
    grouped = events.groupBy("player_id", F.window("ts", pw.window_duration(minutes)).alias("w")).agg(
        *player_window_aggregates(edges)
    )
    actions = F.when(F.col("hotel_events") > 0, F.col("hotel_action_types")).alias("hotel_action_types")
    return grouped.select(
        "player_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        *pw.GAMING_COLUMNS, *pw.FNB_COLUMNS, "hotel_events", "hotel_spend", actions, pw.BET_CENTS, pw.THEO_MICROS,
    )


def stream_table_activity(gaming: DataFrame, minutes: int = config.WINDOW_MINUTES,
                          watermark: str | None = None, edges: Mapping[str, float] | None = None) -> DataFrame:
    """Per table and window activity with exact distinct players, kept current."""
    bets = _with_watermark(gaming.where(F.col("ts").isNotNull() & F.col("table_id").isNotNull()), watermark)
    grouped = bets.groupBy("table_id", F.window("ts", pw.window_duration(minutes)).alias("w")).agg(
        *floor.table_aggregates(edges=edges, streaming=True)
    )
    return grouped.select(
        "table_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        *floor.ACTIVITY_COLUMNS[3:], pw.BET_CENTS,
    )


def stream_theo_cumulative(gaming: DataFrame, edges: Mapping[str, float] | None = None) -> DataFrame:
    """Each player's lifetime theo, wagers and effective edge, with no time bound."""
    totals = gaming.where(F.col("ts").isNotNull()).groupBy("player_id").agg(
        F.sum(money.theo_micros("game_type", "bet_amount", edges)).alias(pw.THEO_MICROS),
        F.sum(money.cents("bet_amount")).alias(pw.BET_CENTS),
    )
    return pw.lifetime_from_totals(totals)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect): the final state of the streamed windows.

STREAM_PLAYER_WINDOWS_SQL = f"""WITH {FEATURE_CTES_SQL},
k AS (SELECT player_id, window_start FROM gw UNION SELECT player_id, window_start FROM fw
      UNION SELECT player_id, window_start FROM hw)
SELECT k.player_id, k.window_start, k.window_start + INTERVAL 5 MINUTE AS window_end,
  coalesce(gw.games_played, 0) AS games_played, gw.avg_bet, gw.total_bet, gw.total_payout, gw.win_rate,
  gw.pct_slots, gw.pct_baccarat, gw.pct_blackjack, gw.theo_win_window, gw.cumulative_gaming_spend, gw.tier,
  gw.archetype, coalesce(fw.fnb_orders, 0) AS fnb_orders, fw.fnb_spend, fw.cumulative_fnb_spend,
  coalesce(hw.hotel_events, 0) AS hotel_events, hw.hotel_spend, hw.hotel_action_types
FROM k
LEFT JOIN gw ON gw.player_id = k.player_id AND gw.window_start = k.window_start
LEFT JOIN fw ON fw.player_id = k.player_id AND fw.window_start = k.window_start
LEFT JOIN hw ON hw.player_id = k.player_id AND hw.window_start = k.window_start"""
