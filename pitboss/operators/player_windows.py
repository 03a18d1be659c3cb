"""Per-player tumbling-window aggregates of the three event feeds.

Each feed is grouped by (player_id, window_start) on its own. Grouping on
the window start column (rather than the window struct) leaves the three
results hash-partitioned on the same two keys, so the feature-store join
that follows reuses that partitioning instead of shuffling again.

The single-level aggregate expressions (`gaming_aggregates`,
`fnb_aggregates`, `hotel_aggregates`) also drive the streaming jobs: pass
`mask` to restrict an expression to one kind of event in a tagged union.
Batch gaming windows use the two-level form in `gaming_windows`, which gives
the same values; the tests hold the two to the same reference SQL.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from pitboss import config
from pitboss.functions import money

GAMING_COLUMNS = (
    "games_played", "avg_bet", "total_bet", "total_payout", "win_rate",
    "pct_slots", "pct_baccarat", "pct_blackjack", "theo_win_window",
    "cumulative_gaming_spend", "tier", "archetype",
)
FNB_COLUMNS = ("fnb_orders", "fnb_spend", "cumulative_fnb_spend")
HOTEL_COLUMNS = ("hotel_events", "hotel_spend", "hotel_action_types")

# Exact integer totals kept beside the doubles so lifetime sums stay exact.
BET_CENTS = "_bet_cents"
THEO_MICROS = "_theo_micros"


def window_duration(minutes: int) -> str:
    return f"{int(minutes)} minutes"


def with_window_start(df: DataFrame, minutes: int = config.WINDOW_MINUTES, ts: str = "ts") -> DataFrame:
    """Add window_start, the epoch-aligned start of the window holding `ts`.

    Rows with a NULL `ts` belong to no window and are dropped.
    """
    return df.where(F.col(ts).isNotNull()).withColumn(
        "window_start", F.window(ts, window_duration(minutes)).start
    )


def with_window_end(df: DataFrame, minutes: int = config.WINDOW_MINUTES) -> DataFrame:
    return df.withColumn("window_end", F.col("window_start") + F.make_dt_interval(mins=F.lit(int(minutes))))


def newest_window(bets: DataFrame, minutes: int = config.WINDOW_MINUTES) -> Row | None:
    """window_start and window_end of the newest window with a bet; None without one."""
    newest = with_window_start(bets.agg(F.max("ts").alias("ts")), minutes)
    return with_window_end(newest, minutes).select("window_start", "window_end").first()


def _only(mask: Column | None, value: Column) -> Column:
    return value if mask is None else F.when(mask, value)


def _rows(mask: Column | None) -> Column:
    return F.count(F.lit(1)) if mask is None else F.count(F.when(mask, F.lit(1)))


def gaming_aggregates(mask: Column | None = None, edges: Mapping[str, float] | None = None,
                      exact_totals: bool = False) -> list[Column]:
    """Aggregates of bets within one group: counts, bet sizes, game mix, theo.

    Shares are counts over counts. NULL `won` counts as a loss; game names
    compare exactly. `tier` and `archetype` are the greatest non-NULL values
    in text order.
    """
    rows = _rows(mask)
    bet = _only(mask, F.col("bet_amount"))
    game = F.col("game_type")

    def game_share(name: str) -> Column:
        return money.share(F.count(_only(mask, F.when(game == name, F.lit(1)))), rows)

    aggs = [
        rows.alias("games_played"),
        money.money_mean(bet).alias("avg_bet"),
        money.money_sum(bet).alias("total_bet"),
        money.money_sum(_only(mask, F.col("payout"))).alias("total_payout"),
        money.share(F.count(_only(mask, F.when(F.col("won"), F.lit(1)))), rows).alias("win_rate"),
        game_share("slots").alias("pct_slots"),
        game_share("baccarat").alias("pct_baccarat"),
        game_share("blackjack").alias("pct_blackjack"),
        (F.sum(_only(mask, money.theo_micros(game, "bet_amount", edges))) / 1000000).alias("theo_win_window"),
        F.max(_only(mask, F.col("total_gaming_spend"))).alias("cumulative_gaming_spend"),
        F.max(_only(mask, F.col("tier"))).alias("tier"),
        F.max(_only(mask, F.col("archetype"))).alias("archetype"),
    ]
    if exact_totals:
        aggs += [
            F.sum(money.cents(bet)).alias(BET_CENTS),
            F.sum(_only(mask, money.theo_micros(game, "bet_amount", edges))).alias(THEO_MICROS),
        ]
    return aggs


def fnb_aggregates(mask: Column | None = None) -> list[Column]:
    """Order count, exact spend (voids included) and the sender's running spend."""
    return [
        _rows(mask).alias("fnb_orders"),
        money.money_sum(_only(mask, F.col("spend_amount"))).alias("fnb_spend"),
        F.max(_only(mask, F.col("total_fnb_spend"))).alias("cumulative_fnb_spend"),
    ]


def hotel_aggregates(mask: Column | None = None, streaming: bool = False) -> list[Column]:
    """Charge count, exact charge total and the number of distinct actions.

    Batch plans count distinct actions with Spark's distinct aggregation,
    which pre-aggregates on (group, action) and so survives a hot group;
    streams keep the small per-window action set instead, since streaming
    aggregation has no distinct count.
    """
    action = _only(mask, F.col("action"))
    distinct = F.size(F.collect_set(action)).cast("long") if streaming else F.count_distinct(action)
    return [
        _rows(mask).alias("hotel_events"),
        money.money_sum(_only(mask, F.col("charge_amount"))).alias("hotel_spend"),
        distinct.alias("hotel_action_types"),
    ]


def _windowed(df: DataFrame, minutes: int, aggs: list[Column], key: str = "player_id") -> DataFrame:
    grouped = with_window_start(df, minutes).groupBy(key, "window_start").agg(*aggs)
    return with_window_end(grouped, minutes)


def gaming_windows(bets: DataFrame, minutes: int = config.WINDOW_MINUTES,
                   edges: Mapping[str, float] | None = None) -> DataFrame:
    """Gaming window aggregates plus the exact integer totals (internal form).

    Two levels, so raw bets only meet hash aggregation: first every count and
    exact sum per (player, window, tier, archetype), where the text columns are
    grouping keys; then a roll-up of those few rows per (player, window) that
    adds the partial sums and takes the greatest tier and archetype. A single
    level would plan as a sort-based aggregate over every bet, because the
    greatest-text aggregates cannot live in a hash map.
    """
    game = F.col("game_type")

    def count_if(cond: Column) -> Column:
        return F.count(F.when(cond, F.lit(1)))

    partial = with_window_start(bets, minutes).groupBy("player_id", "window_start", "tier", "archetype").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count("bet_amount").alias("_n_bet"),
        F.sum(money.cents("bet_amount")).alias("_bet"),
        F.sum(money.cents("payout")).alias("_payout"),
        count_if(F.col("won")).alias("_won"),
        count_if(game == "slots").alias("_slots"),
        count_if(game == "baccarat").alias("_baccarat"),
        count_if(game == "blackjack").alias("_blackjack"),
        F.sum(money.theo_micros(game, "bet_amount", edges)).alias("_theo"),
        F.max("total_gaming_spend").alias("_spend"),
    )
    rows = F.sum("_n")
    bet = F.sum("_bet")
    agg = partial.groupBy("player_id", "window_start").agg(
        rows.alias("games_played"),
        F.try_divide(bet, F.sum("_n_bet") * 100).alias("avg_bet"),
        (bet / 100).alias("total_bet"),
        (F.sum("_payout") / 100).alias("total_payout"),
        money.share(F.sum("_won"), rows).alias("win_rate"),
        money.share(F.sum("_slots"), rows).alias("pct_slots"),
        money.share(F.sum("_baccarat"), rows).alias("pct_baccarat"),
        money.share(F.sum("_blackjack"), rows).alias("pct_blackjack"),
        (F.sum("_theo") / 1000000).alias("theo_win_window"),
        F.max("_spend").alias("cumulative_gaming_spend"),
        F.max("tier").alias("tier"),
        F.max("archetype").alias("archetype"),
        bet.alias(BET_CENTS),
        F.sum("_theo").alias(THEO_MICROS),
    )
    return with_window_end(agg, minutes).select(
        "player_id", "window_start", "window_end", *GAMING_COLUMNS, BET_CENTS, THEO_MICROS)


def player_session_features(bets: DataFrame, minutes: int = config.WINDOW_MINUTES,
                            edges: Mapping[str, float] | None = None) -> DataFrame:
    """Per player and window: bets, bet sizes, payouts, win rate, game mix, theo.

    One row per (player_id, window) holding at least one bet with a `ts`;
    every row counts, repeated deliveries included.
    """
    return gaming_windows(bets, minutes, edges).select("player_id", "window_start", "window_end", *GAMING_COLUMNS)


def player_fnb_features(orders: DataFrame, minutes: int = config.WINDOW_MINUTES) -> DataFrame:
    """Per player and window: F&B order count, spend and the sender's running spend."""
    agg = _windowed(orders, minutes, fnb_aggregates())
    return agg.select("player_id", "window_start", "window_end", *FNB_COLUMNS)


def player_hotel_features(charges: DataFrame, minutes: int = config.WINDOW_MINUTES) -> DataFrame:
    """Per player and window: hotel charge count, total and distinct action types."""
    agg = _windowed(charges, minutes, hotel_aggregates())
    return agg.select("player_id", "window_start", "window_end", *HOTEL_COLUMNS)


def effective_edge(theo: Column, wagered: Column) -> Column:
    """theo / wagered when wagers are positive, else 0."""
    return F.when(wagered > 0, theo / wagered).otherwise(F.lit(0.0))


def player_theo_cumulative(bets: DataFrame, edges: Mapping[str, float] | None = None) -> DataFrame:
    """Lifetime theo, wagers and effective house edge per player.

    Sums over every bet that falls in a window (non-NULL `ts`), straight from
    the bets so the plan is one partially aggregated shuffle by player.
    """
    totals = (
        bets.where(F.col("ts").isNotNull())
        .groupBy("player_id")
        .agg(
            F.sum(money.theo_micros("game_type", "bet_amount", edges)).alias(THEO_MICROS),
            F.sum(money.cents("bet_amount")).alias(BET_CENTS),
        )
    )
    return lifetime_from_totals(totals)


def lifetime_from_totals(totals: DataFrame) -> DataFrame:
    """Turn exact per-player integer totals into the lifetime theo columns."""
    theo = F.col(THEO_MICROS) / 1000000
    wagered = F.col(BET_CENTS) / 100
    return totals.select(
        "player_id",
        theo.alias("cumulative_theo_win"),
        wagered.alias("cumulative_wagered"),
        effective_edge(theo, wagered).alias("effective_house_edge"),
    )


def bet_theo(bets: DataFrame, edges: Mapping[str, float] | None = None) -> DataFrame:
    """Theo of every bet: its amount times the house edge of its game."""
    return bets.select(
        "event_id", "player_id", "game_type", "bet_amount",
        money.theo_win("game_type", "bet_amount", edges).alias("theo_win"),
    )
