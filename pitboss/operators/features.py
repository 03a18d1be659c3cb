"""The player feature store and the high-roller scores built on it.

`player_features` is the central relation: every player window with gaming
activity, joined to that window's F&B and hotel activity and to the
player's lifetime theo. Every window carries the player's lifetime totals
as of the whole input, not running ones; `features_as_of` cuts the input
first for back-tests.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitboss import config
from pitboss.operators import player_windows as pw

FEATURE_COLUMNS = (
    "player_id", "window_start", "window_end", "games_played", "avg_bet", "total_bet",
    "total_payout", "win_rate", "pct_slots", "pct_baccarat", "pct_blackjack",
    "cumulative_gaming_spend", "tier", "archetype", "theo_win_window",
    "cumulative_theo_win", "effective_house_edge", "fnb_orders", "fnb_spend",
    "cumulative_fnb_spend", "hotel_events", "hotel_spend", "hotel_action_types",
    "category_diversity", "spend_per_minute",
)

SIMILARITY_COLUMNS = (
    "player_id", "window_start", "tier", "archetype", "avg_bet", "cumulative_gaming_spend",
    "cumulative_fnb_spend", "spend_per_minute", "category_diversity", "theo_win_window",
    "cumulative_theo_win", "effective_house_edge", "high_roller_similarity",
)

RADAR_COLUMNS = (
    "player_id", "tier", "archetype", "high_roller_similarity", "avg_bet",
    "cumulative_gaming_spend", "cumulative_fnb_spend", "spend_per_minute",
    "category_diversity", "theo_win_window", "cumulative_theo_win",
    "effective_house_edge", "window_start",
)

MODEL_INPUT_COLUMNS = ("player_id", "window_start") + tuple(config.MODEL_FEATURES)

# Default back-test moment of features_as_of.
DEFAULT_AS_OF = datetime(2026, 9, 15, tzinfo=timezone.utc)


def category_diversity(games: Column, orders: Column, events: Column) -> Column:
    """How many of the three activity counts are positive (1 to 3 on features)."""
    def positive(c: Column) -> Column:
        return F.when(c > 0, F.lit(1)).otherwise(F.lit(0))
    return (positive(games) + positive(orders) + positive(events)).cast("int")


def spend_per_minute(total_bet: Column, fnb_spend: Column, hotel_spend: Column,
                     minutes: int = config.WINDOW_MINUTES) -> Column:
    """Window spend over the window length; NULL when total_bet is NULL."""
    return (total_bet + fnb_spend + hotel_spend) / F.lit(float(minutes))


def lifetime_totals(gaming: DataFrame) -> DataFrame:
    """Lifetime theo per player from exact gaming window totals."""
    totals = gaming.groupBy("player_id").agg(
        F.sum(pw.THEO_MICROS).alias(pw.THEO_MICROS), F.sum(pw.BET_CENTS).alias(pw.BET_CENTS)
    )
    return pw.lifetime_from_totals(totals)


def assemble_features(gaming: DataFrame, fnb: DataFrame, hotel: DataFrame, lifetime: DataFrame,
                      minutes: int = config.WINDOW_MINUTES) -> DataFrame:
    """Join window aggregates into feature rows; missing metrics become 0.

    `gaming` drives the rows, so windows with only F&B or hotel activity do
    not appear and nothing carries forward between windows.
    """
    keys = ["player_id", "window_start"]
    joined = (
        gaming.join(fnb.select(*keys, *pw.FNB_COLUMNS), keys, "left")
        .join(hotel.select(*keys, *pw.HOTEL_COLUMNS), keys, "left")
        .join(lifetime.select("player_id", "cumulative_theo_win", "effective_house_edge"), "player_id", "left")
    )
    zero = F.lit(0.0)
    filled = joined.select(
        *[F.col(c) for c in ("player_id", "window_start", "window_end", "games_played", "avg_bet",
                              "total_bet", "total_payout", "win_rate", "pct_slots", "pct_baccarat",
                              "pct_blackjack", "cumulative_gaming_spend", "tier", "archetype",
                              "theo_win_window")],
        F.coalesce("cumulative_theo_win", zero).alias("cumulative_theo_win"),
        F.coalesce("effective_house_edge", zero).alias("effective_house_edge"),
        F.coalesce("fnb_orders", F.lit(0).cast("long")).alias("fnb_orders"),
        F.coalesce("fnb_spend", zero).alias("fnb_spend"),
        F.coalesce("cumulative_fnb_spend", zero).alias("cumulative_fnb_spend"),
        F.coalesce("hotel_events", F.lit(0).cast("long")).alias("hotel_events"),
        F.coalesce("hotel_spend", zero).alias("hotel_spend"),
        F.coalesce("hotel_action_types", F.lit(0).cast("long")).alias("hotel_action_types"),
    )
    return filled.withColumn(
        "category_diversity",
        category_diversity(F.col("games_played"), F.col("fnb_orders"), F.col("hotel_events")),
    ).withColumn(
        "spend_per_minute",
        spend_per_minute(F.col("total_bet"), F.col("fnb_spend"), F.col("hotel_spend"), minutes),
    ).select(*FEATURE_COLUMNS)


def player_features(bets: DataFrame, orders: DataFrame, charges: DataFrame,
                    minutes: int = config.WINDOW_MINUTES,
                    edges: Mapping[str, float] | None = None) -> DataFrame:
    """The feature store: one row per player window with gaming activity."""
    gaming = pw.gaming_windows(bets, minutes, edges).drop(pw.BET_CENTS, pw.THEO_MICROS)
    fnb = pw.player_fnb_features(orders, minutes)
    hotel = pw.player_hotel_features(charges, minutes)
    # Lifetime totals straight from the bets: one partially aggregated,
    # players-sized shuffle instead of a second window-level aggregate.
    return assemble_features(gaming, fnb, hotel, pw.player_theo_cumulative(bets, edges), minutes)


def features_as_of(bets: DataFrame, orders: DataFrame, charges: DataFrame,
                   as_of: datetime = DEFAULT_AS_OF, minutes: int = config.WINDOW_MINUTES,
                   edges: Mapping[str, float] | None = None) -> DataFrame:
    """The feature store as it stood at `as_of`, from events before it only.

    Lifetime totals then cover only earlier bets, which removes the look-ahead
    of the live store. The cut is a plain `ts` filter, so it reaches the scan.
    """
    cut = F.lit(as_of).cast("timestamp")

    def before(df: DataFrame) -> DataFrame:
        return df.where(F.col("ts") < cut)

    return player_features(before(bets), before(orders), before(charges), minutes, edges)


def newest_features(bets: DataFrame, orders: DataFrame, charges: DataFrame,
                    minutes: int = config.WINDOW_MINUTES,
                    edges: Mapping[str, float] | None = None) -> DataFrame:
    """The feature-store rows of the newest window on the floor.

    The newest bet is looked up first, so the scans that feed the window
    aggregates read that window only, and lifetime totals are summed for its
    players alone.
    """
    newest = pw.newest_window(bets, minutes)

    def inside(df: DataFrame) -> DataFrame:
        if newest is None:
            return df.limit(0)
        return df.where((F.col("ts") >= F.lit(newest.window_start)) & (F.col("ts") < F.lit(newest.window_end)))

    gaming = pw.gaming_windows(inside(bets), minutes, edges).drop(pw.BET_CENTS, pw.THEO_MICROS)
    lifetime = pw.player_theo_cumulative(bets.join(inside(bets).select("player_id").distinct(), "player_id", "left_semi"), edges)
    return assemble_features(gaming, pw.player_fnb_features(inside(orders), minutes),
                             pw.player_hotel_features(inside(charges), minutes), lifetime, minutes)


def feature_row_count(bets: DataFrame, minutes: int = config.WINDOW_MINUTES) -> DataFrame:
    """Number of feature-store rows: distinct (player, window) pairs among bets.

    Always one row; 0 on empty input.
    """
    pairs = pw.with_window_start(bets, minutes).select("player_id", "window_start").distinct()
    return pairs.agg(F.count(F.lit(1)).alias("rows"))


def similarity_score(terms: Sequence[tuple[str, float, float]] | None = None) -> Column:
    """Σ weight · min(feature / cap, 1), added in the order of `terms`.

    `least` skips NULLs, so a NULL feature earns its full weight. There is no
    lower clamp: negative F&B voids lower the score.
    """
    terms = config.SIMILARITY_TERMS if terms is None else terms
    score = None
    for name, weight, cap in terms:
        term = F.lit(weight) * F.least(F.col(name).cast("double") / F.lit(float(cap)), F.lit(1.0))
        score = term if score is None else score + term
    return score


def with_similarity(features: DataFrame, terms: Sequence[tuple[str, float, float]] | None = None) -> DataFrame:
    """Feature rows with their high_roller_similarity added."""
    return features.withColumn("high_roller_similarity", similarity_score(terms))


def high_roller_similarity(features: DataFrame,
                           terms: Sequence[tuple[str, float, float]] | None = None) -> DataFrame:
    """Score every feature window by how much it looks like a high roller's."""
    return with_similarity(features, terms).select(*SIMILARITY_COLUMNS)


def latest_per_key(df: DataFrame, key: str, order: str = "window_start") -> DataFrame:
    """Each key's row with the greatest `order` value.

    Planned as a window group limit: each task keeps only its best row per
    key before the shuffle, so a hot key ships one row per task.
    """
    w = Window.partitionBy(key).orderBy(F.col(order).desc())
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def high_roller_radar(similarity: DataFrame, threshold: float = config.RADAR_THRESHOLD) -> DataFrame:
    """Non-high-roller players who behave like one, at their latest qualifying window.

    The filter comes before the latest-row pick, so a player whose newest
    window scores lower still shows at an older qualifying window.
    """
    qualifying = similarity.where(
        F.col("archetype").isNotNull()
        & (F.col("archetype") != "high_roller")
        & (F.col("high_roller_similarity") > F.lit(threshold))
    )
    return latest_per_key(qualifying, "player_id").select(*RADAR_COLUMNS)


def emerging_high_rollers(radar: DataFrame, k: int = 10) -> DataFrame:
    """The k radar players with the highest similarity (NULLs first, then id)."""
    return (
        radar.orderBy(F.col("high_roller_similarity").desc_nulls_first(), F.col("player_id").asc())
        .limit(k)
        .select("player_id", "high_roller_similarity", "avg_bet", "spend_per_minute", "cumulative_theo_win")
    )


def model_input(features: DataFrame, terms: Sequence[tuple[str, float, float]] | None = None) -> DataFrame:
    """The ten model features of every feature window, keyed by player and window.

    Values are copied as they are; NULLs are zero-filled only in the vector.
    """
    scored = with_similarity(features, terms).withColumn(
        "high_roller_similarity", F.coalesce(F.col("high_roller_similarity"), F.lit(0.0))
    )
    return scored.select(*MODEL_INPUT_COLUMNS)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) that states what the queries above return.
# The tests run it over the same tables and compare.


def _cents_sql(col: str) -> str:
    return f"CAST(round({col} * 100) AS BIGINT)"


def _theo_micros_sql(game: str = "game_type", bet: str = "bet_amount") -> str:
    cents = _cents_sql(bet)
    return (f"CASE WHEN {game} = 'slots' THEN {cents} * 750 WHEN {game} = 'baccarat' THEN {cents} * 115 "
            f"WHEN {game} = 'blackjack' THEN {cents} * 75 ELSE 0 END")


WINDOW_START_SQL = "to_timestamp(CAST((epoch_us(ts) // 300000000) * 300 AS DOUBLE))"


def feature_ctes_sql(bets: str = "bets", orders: str = "fnb_orders", charges: str = "hotel_charges") -> str:
    """CTEs gw, fw, hw, lt, pf and hs: window aggregates, lifetime, features, scores."""
    bc = _cents_sql("bet_amount")
    return f"""
gw AS (
  SELECT player_id, {WINDOW_START_SQL} AS window_start,
    count(*) AS games_played,
    CASE WHEN count(bet_amount) > 0 THEN sum({bc}) / (count(bet_amount) * 100) END AS avg_bet,
    sum({bc}) / 100 AS total_bet,
    sum({_cents_sql('payout')}) / 100 AS total_payout,
    count(*) FILTER (WHERE won) / count(*) AS win_rate,
    count(*) FILTER (WHERE game_type = 'slots') / count(*) AS pct_slots,
    count(*) FILTER (WHERE game_type = 'baccarat') / count(*) AS pct_baccarat,
    count(*) FILTER (WHERE game_type = 'blackjack') / count(*) AS pct_blackjack,
    sum({_theo_micros_sql()}) / 1000000 AS theo_win_window,
    max(total_gaming_spend) AS cumulative_gaming_spend,
    max(tier) AS tier, max(archetype) AS archetype,
    sum({bc}) AS bet_cents, sum({_theo_micros_sql()}) AS theo_micros
  FROM {bets} WHERE ts IS NOT NULL GROUP BY 1, 2),
fw AS (
  SELECT player_id, {WINDOW_START_SQL} AS window_start, count(*) AS fnb_orders,
    sum({_cents_sql('spend_amount')}) / 100 AS fnb_spend, max(total_fnb_spend) AS cumulative_fnb_spend
  FROM {orders} WHERE ts IS NOT NULL GROUP BY 1, 2),
hw AS (
  SELECT player_id, {WINDOW_START_SQL} AS window_start, count(*) AS hotel_events,
    sum({_cents_sql('charge_amount')}) / 100 AS hotel_spend, count(DISTINCT action) AS hotel_action_types
  FROM {charges} WHERE ts IS NOT NULL GROUP BY 1, 2),
lt AS (
  SELECT player_id, sum(theo_micros) / 1000000 AS cumulative_theo_win, sum(bet_cents) / 100 AS cumulative_wagered
  FROM gw GROUP BY 1),
pf AS (
  SELECT gw.player_id, gw.window_start, gw.window_start + INTERVAL 5 MINUTE AS window_end,
    games_played, avg_bet, total_bet, total_payout, win_rate, pct_slots, pct_baccarat, pct_blackjack,
    cumulative_gaming_spend, tier, archetype, theo_win_window,
    coalesce(lt.cumulative_theo_win, 0.0) AS cumulative_theo_win,
    coalesce(CASE WHEN lt.cumulative_wagered > 0 THEN lt.cumulative_theo_win / lt.cumulative_wagered ELSE 0.0 END, 0.0)
      AS effective_house_edge,
    coalesce(fw.fnb_orders, 0) AS fnb_orders, coalesce(fw.fnb_spend, 0.0) AS fnb_spend,
    coalesce(fw.cumulative_fnb_spend, 0.0) AS cumulative_fnb_spend,
    coalesce(hw.hotel_events, 0) AS hotel_events, coalesce(hw.hotel_spend, 0.0) AS hotel_spend,
    coalesce(hw.hotel_action_types, 0) AS hotel_action_types,
    CAST((CASE WHEN games_played > 0 THEN 1 ELSE 0 END) + (CASE WHEN coalesce(fw.fnb_orders, 0) > 0 THEN 1 ELSE 0 END)
      + (CASE WHEN coalesce(hw.hotel_events, 0) > 0 THEN 1 ELSE 0 END) AS INTEGER) AS category_diversity,
    (total_bet + coalesce(fw.fnb_spend, 0.0) + coalesce(hw.hotel_spend, 0.0)) / 5.0 AS spend_per_minute
  FROM gw
  LEFT JOIN fw ON fw.player_id = gw.player_id AND fw.window_start = gw.window_start
  LEFT JOIN hw ON hw.player_id = gw.player_id AND hw.window_start = gw.window_start
  LEFT JOIN lt ON lt.player_id = gw.player_id),
hs AS (
  SELECT *,
    0.2 * least(avg_bet / 500.0, 1.0) + 0.2 * least(pct_baccarat / 0.65, 1.0)
    + 0.1 * least(pct_blackjack / 0.3, 1.0) + 0.08 * least(fnb_spend / 150.0, 1.0)
    + 0.06 * least(hotel_spend / 200.0, 1.0) + 0.06 * least(CAST(category_diversity AS DOUBLE) / 3.0, 1.0)
    + 0.1 * least(spend_per_minute / 50.0, 1.0) + 0.2 * least(cumulative_theo_win / 1500.0, 1.0)
      AS high_roller_similarity
  FROM pf),
radar AS (
  SELECT player_id, tier, archetype, high_roller_similarity, avg_bet, cumulative_gaming_spend,
    cumulative_fnb_spend, spend_per_minute, category_diversity, theo_win_window, cumulative_theo_win,
    effective_house_edge, window_start
  FROM (SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY window_start DESC) AS rn
        FROM hs WHERE archetype IS NOT NULL AND archetype <> 'high_roller' AND high_roller_similarity > 0.4)
  WHERE rn = 1)"""


FEATURE_CTES_SQL = feature_ctes_sql()

PLAYER_SESSION_FEATURES_SQL = f"""WITH {FEATURE_CTES_SQL}
SELECT player_id, window_start, window_start + INTERVAL 5 MINUTE AS window_end, games_played, avg_bet,
  total_bet, total_payout, win_rate, pct_slots, pct_baccarat, pct_blackjack, theo_win_window,
  cumulative_gaming_spend, tier, archetype
FROM gw"""

PLAYER_FNB_FEATURES_SQL = f"""WITH {FEATURE_CTES_SQL}
SELECT player_id, window_start, window_start + INTERVAL 5 MINUTE AS window_end, fnb_orders, fnb_spend,
  cumulative_fnb_spend FROM fw"""

PLAYER_HOTEL_FEATURES_SQL = f"""WITH {FEATURE_CTES_SQL}
SELECT player_id, window_start, window_start + INTERVAL 5 MINUTE AS window_end, hotel_events, hotel_spend,
  hotel_action_types FROM hw"""

PLAYER_THEO_CUMULATIVE_SQL = f"""WITH {FEATURE_CTES_SQL}
SELECT player_id, cumulative_theo_win, cumulative_wagered,
  CASE WHEN cumulative_wagered > 0 THEN cumulative_theo_win / cumulative_wagered ELSE 0.0 END AS effective_house_edge
FROM lt"""

BET_THEO_SQL = """SELECT event_id, player_id, game_type, bet_amount,
  CASE WHEN game_type = 'slots' THEN bet_amount * 0.075 WHEN game_type = 'baccarat' THEN bet_amount * 0.0115
       WHEN game_type = 'blackjack' THEN bet_amount * 0.0075 ELSE 0.0 END AS theo_win
FROM bets"""

PLAYER_FEATURES_SQL = f"WITH {FEATURE_CTES_SQL}\nSELECT * FROM pf"

FEATURES_AS_OF_SQL = (
    "WITH b AS (SELECT * FROM bets WHERE ts < TIMESTAMPTZ '2026-09-15 00:00:00+00'),\n"
    "o AS (SELECT * FROM fnb_orders WHERE ts < TIMESTAMPTZ '2026-09-15 00:00:00+00'),\n"
    "h AS (SELECT * FROM hotel_charges WHERE ts < TIMESTAMPTZ '2026-09-15 00:00:00+00'),\n"
    f"{feature_ctes_sql('b', 'o', 'h')}\nSELECT * FROM pf"
)

FEATURE_ROW_COUNT_SQL = f"WITH {FEATURE_CTES_SQL}\nSELECT CAST(count(*) AS BIGINT) AS rows FROM gw"

HIGH_ROLLER_SIMILARITY_SQL = f"""WITH {FEATURE_CTES_SQL}
SELECT player_id, window_start, tier, archetype, avg_bet, cumulative_gaming_spend, cumulative_fnb_spend,
  spend_per_minute, category_diversity, theo_win_window, cumulative_theo_win, effective_house_edge,
  high_roller_similarity FROM hs"""

HIGH_ROLLER_RADAR_SQL = f"WITH {FEATURE_CTES_SQL}\nSELECT * FROM radar"

EMERGING_HIGH_ROLLERS_SQL = f"""WITH {FEATURE_CTES_SQL}
SELECT player_id, high_roller_similarity, avg_bet, spend_per_minute, cumulative_theo_win
FROM radar ORDER BY high_roller_similarity DESC NULLS FIRST, player_id LIMIT 10"""

MODEL_INPUT_SQL = f"""WITH {FEATURE_CTES_SQL}
SELECT player_id, window_start, avg_bet, win_rate, pct_slots, pct_baccarat, pct_blackjack, fnb_spend,
  hotel_spend, category_diversity, spend_per_minute, coalesce(high_roller_similarity, 0.0) AS high_roller_similarity
FROM hs"""

SCORED_FEATURES_SQL = f"""WITH {FEATURE_CTES_SQL}
SELECT * FROM hs"""
