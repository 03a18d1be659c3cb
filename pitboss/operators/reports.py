"""Dashboard reports and the named questions analysts ask of the feature store.

All reports read the feature store (or the radar and lifetime views built on
it) and reduce it to a handful of rows, so each is one aggregation or one
bounded top-k over data that is already small per player.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitboss import config
from pitboss.functions import money
from pitboss.operators.features import FEATURE_CTES_SQL, latest_per_key

TIER_COLUMNS = ("tier", "players", "total_theo_win", "avg_theo_per_player", "avg_effective_house_edge")


def _tier_rollup(rows: DataFrame, distinct_players: bool) -> DataFrame:
    players = F.count_distinct("player_id") if distinct_players else F.count(F.lit(1))
    return rows.groupBy("tier").agg(
        players.alias("players"),
        money.exact_sum("cumulative_theo_win").alias("total_theo_win"),
        money.exact_mean("cumulative_theo_win").alias("avg_theo_per_player"),
        money.exact_mean("effective_house_edge").alias("avg_effective_house_edge"),
    ).select(*TIER_COLUMNS)


def theo_by_tier(features: DataFrame) -> DataFrame:
    """Lifetime theo per tier the way the live view counts it: once per window.

    Every feature row already carries its player's lifetime theo and edge, so
    no further join is needed. A player whose tier changed sits in both tiers.
    """
    return _tier_rollup(features, distinct_players=True)


def theo_by_tier_per_player(features: DataFrame) -> DataFrame:
    """Lifetime theo per tier with each player once, under their latest window's tier."""
    latest = latest_per_key(features.select("player_id", "window_start", "tier", "cumulative_theo_win",
                                            "effective_house_edge"), "player_id")
    return _tier_rollup(latest, distinct_players=False)


def tier_house_edge(by_tier: DataFrame, tier: str = "diamond") -> DataFrame:
    """Mean effective house edge of one tier's players; no row if the tier is absent."""
    return by_tier.where(F.col("tier") == F.lit(tier)).select("tier", "players", "avg_effective_house_edge")


def best_tier_per_player(by_tier: DataFrame) -> DataFrame:
    """The tier with the most lifetime theo per player."""
    return (
        by_tier.orderBy(F.col("avg_theo_per_player").desc_nulls_first(), F.col("tier").asc_nulls_first())
        .limit(1)
        .select("tier", "avg_theo_per_player", "players", "total_theo_win")
    )


def dashboard_stats(features: DataFrame) -> DataFrame:
    """Headline statistics over all feature windows; unweighted means of window values."""
    return features.agg(
        F.count_distinct("player_id").alias("active_players"),
        money.exact_mean("avg_bet").alias("avg_bet_all"),
        money.exact_mean("spend_per_minute").alias("avg_spend_per_min"),
        money.exact_sum("total_bet").alias("total_wagered"),
        money.exact_sum("theo_win_window").alias("theo_win_window"),
        money.exact_mean("effective_house_edge").alias("avg_house_edge"),
    )


def current_kpis(features: DataFrame) -> DataFrame:
    """KPIs of the newest window on the floor; always one row.

    The newest window start is a one-row aggregate, broadcast to a semi join.
    """
    newest = features.agg(F.max("window_start").alias("window_start"))
    current = features.join(F.broadcast(newest), "window_start", "left_semi")
    return current.agg(
        F.count_distinct("player_id").alias("active_players"),
        money.exact_mean("avg_bet").alias("avg_bet"),
        money.exact_sum("total_bet").alias("total_wagered"),
        money.exact_sum("theo_win_window").alias("theo_win_window"),
        money.exact_mean("effective_house_edge").alias("avg_house_edge"),
        money.exact_mean("win_rate").alias("avg_win_rate"),
        F.max("window_end").alias("latest_window"),
    )


def kpi_deltas(kpis: DataFrame, baseline: Mapping[str, float] | None = None,
               min_delta: float = config.KPI_MIN_DELTA,
               min_edge_delta: float = config.KPI_MIN_EDGE_DELTA) -> DataFrame:
    """Current KPIs minus the monthly baseline, hiding differences too small to show.

    NULL theo or edge counts as 0; a NULL mean bet or wager total gives a NULL
    delta. No row when nobody is active.
    """
    base = config.KPI_BASELINE if baseline is None else baseline

    def delta(current, key: str, threshold: float):
        d = current - F.lit(float(base[key]))
        return F.when(F.abs(d) >= F.lit(threshold), d)

    active = kpis.where(F.col("active_players") > 0)
    return active.select(
        "active_players", "avg_bet", "total_wagered", "theo_win_window", "avg_house_edge",
        delta(F.col("avg_bet"), "avg_bet", min_delta).alias("d_avg_bet"),
        delta(F.col("total_wagered"), "total_wagered", min_delta).alias("d_wagered"),
        delta(F.coalesce(F.col("theo_win_window"), F.lit(0.0)), "theo_win_window", min_delta).alias("d_theo"),
        delta(F.coalesce(F.col("avg_house_edge"), F.lit(0.0)), "avg_house_edge", min_edge_delta).alias("d_edge"),
    )


def tier_distribution(features: DataFrame) -> DataFrame:
    """Distinct players per tier across all windows, most populous first."""
    return (
        features.groupBy("tier").agg(F.count_distinct("player_id").alias("players"))
        .orderBy(F.col("players").desc(), F.col("tier").asc_nulls_last())
    )


def game_distribution(features: DataFrame) -> DataFrame:
    """Mean game mix as three labelled rows, even on empty input.

    One aggregate over the features, unpivoted, so the store is scanned once.
    """
    means = features.agg(
        money.exact_mean("pct_slots").alias("Slots"),
        money.exact_mean("pct_baccarat").alias("Baccarat"),
        money.exact_mean("pct_blackjack").alias("Blackjack"),
    )
    return means.unpivot([], ["Slots", "Baccarat", "Blackjack"], "game", "pct")


def _tier_rank():
    rank = None
    for i, name in enumerate(config.TIER_ORDER):
        rank = F.when(F.col("tier") == name, F.lit(i)) if rank is None else rank.when(F.col("tier") == name, F.lit(i))
    return rank.otherwise(F.lit(len(config.TIER_ORDER)))


def tier_report(by_tier: DataFrame) -> DataFrame:
    """The tier theo report in tier order, rounded for display."""
    return by_tier.orderBy(_tier_rank(), F.col("tier").asc_nulls_last()).select(
        "tier", "players",
        money.round_half_up("total_theo_win", 0).alias("total_theo"),
        money.round_half_up("avg_theo_per_player", 0).alias("avg_theo"),
        money.round_half_up("avg_effective_house_edge", 4).alias("avg_edge"),
    )


def tiers_by_theo(by_tier: DataFrame) -> DataFrame:
    """Tiers ranked by rounded total lifetime theo."""
    rounded = by_tier.select(
        "tier",
        money.round_half_up("total_theo_win", 0).alias("total_theo"),
        money.round_half_up("avg_theo_per_player", 0).alias("avg_theo_per_player"),
        money.round_half_up("avg_effective_house_edge", 4).alias("avg_edge"),
    )
    return rounded.orderBy(F.col("total_theo").desc_nulls_first(), F.col("tier").asc_nulls_last())


def top_theo_windows(features: DataFrame, k: int = 10) -> DataFrame:
    """The k player windows with the highest (2-place) theo."""
    rounded = features.select(
        "player_id", "tier", "avg_bet", "window_start",
        money.round_half_up("theo_win_window", 2).alias("theo_win_window"),
        money.round_half_up("cumulative_theo_win", 2).alias("cumulative_theo"),
        money.round_half_up("effective_house_edge", 4).alias("effective_edge"),
    )
    return (
        rounded.orderBy(F.col("theo_win_window").desc_nulls_last(), F.col("player_id").asc(),
                        F.col("window_start").asc())
        .limit(k)
        .select("player_id", "tier", "avg_bet", "theo_win_window", "cumulative_theo", "effective_edge")
    )


def radar_top(radar: DataFrame, k: int = 15) -> DataFrame:
    """The k strongest lookalikes for the radar panel, rounded for display."""
    return (
        radar.orderBy(F.col("high_roller_similarity").desc_nulls_first(), F.col("player_id").asc())
        .limit(k)
        .select(
            "player_id", "tier", "archetype",
            money.round_half_up("high_roller_similarity", 3).alias("similarity"),
            money.round_half_up("avg_bet", 0).alias("avg_bet"),
            money.round_half_up("cumulative_gaming_spend", 0).alias("total_spend"),
            money.round_half_up("cumulative_theo_win", 0).alias("theo_win"),
            money.round_half_up("spend_per_minute", 1).alias("spend_per_min"),
            "category_diversity",
        )
    )


def radar_similarity_bands(radar: DataFrame, high: float = config.BAND_HIGH,
                           medium: float = config.BAND_MEDIUM) -> DataFrame:
    """Band each radar player's 3-place similarity as high, medium or low."""
    rounded = radar.select("player_id", money.round_half_up("high_roller_similarity", 3).alias("similarity"))
    band = (
        F.when(F.col("similarity") >= F.lit(high), F.lit("high"))
        .when(F.col("similarity") >= F.lit(medium), F.lit("medium"))
        .otherwise(F.lit("low"))
    )
    return rounded.withColumn("band", band)


def emerging_above(radar: DataFrame, score: float = 0.6) -> DataFrame:
    """Radar players of the emerging archetype scoring above `score`."""
    return (
        radar.where((F.col("archetype") == "emerging") & (F.col("high_roller_similarity") > F.lit(score)))
        .select("player_id", "tier", "high_roller_similarity", "avg_bet", "cumulative_theo_win")
        .orderBy(F.col("high_roller_similarity").desc_nulls_first(), F.col("player_id").asc())
    )


def cohort_theo(theo: DataFrame, cohort: DataFrame) -> DataFrame:
    """Lifetime theo of exactly the players of an earlier answer.

    A semi join: players outside the cohort never appear and a player listed
    twice appears once.
    """
    return theo.join(cohort.select("player_id"), "player_id", "left_semi").select(
        "player_id", "cumulative_theo_win", "cumulative_wagered", "effective_house_edge"
    )


def top_players_by_theo(theo: DataFrame, k: int = 5) -> DataFrame:
    """The k players with the highest lifetime theo."""
    return (
        theo.orderBy(F.col("cumulative_theo_win").desc_nulls_first(), F.col("player_id").asc())
        .limit(k)
        .select("player_id", "cumulative_theo_win", "cumulative_wagered", "effective_house_edge")
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect), on top of the feature CTEs.

def _dsum(col: str) -> str:
    return f"CAST(sum(CAST({col} AS DECIMAL(38,10))) AS DOUBLE)"


def _dmean(col: str) -> str:
    return f"({_dsum(col)} / nullif(count({col}), 0))"


def _r(col: str, n: int) -> str:
    return f"round(CAST({col} AS DECIMAL(38,10)), {n})::DOUBLE"


REPORT_CTES_SQL = f"""{FEATURE_CTES_SQL},
tt AS (
  SELECT tier, count(DISTINCT player_id) AS players, {_dsum('cumulative_theo_win')} AS total_theo_win,
    {_dmean('cumulative_theo_win')} AS avg_theo_per_player, {_dmean('effective_house_edge')} AS avg_effective_house_edge
  FROM pf GROUP BY tier),
pl AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY window_start DESC) AS rn FROM pf) WHERE rn = 1),
tp AS (
  SELECT tier, count(*) AS players, {_dsum('cumulative_theo_win')} AS total_theo_win,
    {_dmean('cumulative_theo_win')} AS avg_theo_per_player, {_dmean('effective_house_edge')} AS avg_effective_house_edge
  FROM pl GROUP BY tier),
kpi AS (
  SELECT count(DISTINCT player_id) AS active_players, {_dmean('avg_bet')} AS avg_bet,
    {_dsum('total_bet')} AS total_wagered, {_dsum('theo_win_window')} AS theo_win_window,
    {_dmean('effective_house_edge')} AS avg_house_edge, {_dmean('win_rate')} AS avg_win_rate,
    max(window_end) AS latest_window
  FROM pf WHERE window_start = (SELECT max(window_start) FROM pf)),
lt_full AS (
  SELECT player_id, cumulative_theo_win, cumulative_wagered,
    CASE WHEN cumulative_wagered > 0 THEN cumulative_theo_win / cumulative_wagered ELSE 0.0 END AS effective_house_edge
  FROM lt)"""

THEO_BY_TIER_SQL = f"WITH {REPORT_CTES_SQL}\nSELECT * FROM tt"

THEO_BY_TIER_PER_PLAYER_SQL = f"WITH {REPORT_CTES_SQL}\nSELECT * FROM tp"

TIER_HOUSE_EDGE_SQL = f"""WITH {REPORT_CTES_SQL}
SELECT tier, players, avg_effective_house_edge FROM tp WHERE tier = 'diamond'"""

BEST_TIER_PER_PLAYER_SQL = f"""WITH {REPORT_CTES_SQL}
SELECT tier, avg_theo_per_player, players, total_theo_win FROM tp
ORDER BY avg_theo_per_player DESC NULLS FIRST, tier NULLS FIRST LIMIT 1"""

DASHBOARD_STATS_SQL = f"""WITH {REPORT_CTES_SQL}
SELECT count(DISTINCT player_id) AS active_players, {_dmean('avg_bet')} AS avg_bet_all,
  {_dmean('spend_per_minute')} AS avg_spend_per_min, {_dsum('total_bet')} AS total_wagered,
  {_dsum('theo_win_window')} AS theo_win_window, {_dmean('effective_house_edge')} AS avg_house_edge
FROM pf"""

CURRENT_KPIS_SQL = f"WITH {REPORT_CTES_SQL}\nSELECT * FROM kpi"

KPI_DELTAS_SQL = f"""WITH {REPORT_CTES_SQL}
SELECT active_players, avg_bet, total_wagered, theo_win_window, avg_house_edge,
  CASE WHEN abs(avg_bet - 185.0) >= 1.0 THEN avg_bet - 185.0 END AS d_avg_bet,
  CASE WHEN abs(total_wagered - 150000.0) >= 1.0 THEN total_wagered - 150000.0 END AS d_wagered,
  CASE WHEN abs(coalesce(theo_win_window, 0.0) - 7500.0) >= 1.0 THEN coalesce(theo_win_window, 0.0) - 7500.0 END AS d_theo,
  CASE WHEN abs(coalesce(avg_house_edge, 0.0) - 0.05) >= 0.0001 THEN coalesce(avg_house_edge, 0.0) - 0.05 END AS d_edge
FROM kpi WHERE active_players > 0"""

TIER_DISTRIBUTION_SQL = f"""WITH {REPORT_CTES_SQL}
SELECT tier, count(DISTINCT player_id) AS players FROM pf GROUP BY tier ORDER BY players DESC, tier NULLS LAST"""

GAME_DISTRIBUTION_SQL = f"""WITH {REPORT_CTES_SQL},
m AS (SELECT {_dmean('pct_slots')} AS s, {_dmean('pct_baccarat')} AS b, {_dmean('pct_blackjack')} AS j FROM pf)
SELECT 'Slots' AS game, s AS pct FROM m UNION ALL SELECT 'Baccarat', b FROM m UNION ALL SELECT 'Blackjack', j FROM m"""

TIER_REPORT_SQL = f"""WITH {REPORT_CTES_SQL}
SELECT tier, players, {_r('total_theo_win', 0)} AS total_theo, {_r('avg_theo_per_player', 0)} AS avg_theo,
  {_r('avg_effective_house_edge', 4)} AS avg_edge
FROM tt ORDER BY CASE tier WHEN 'diamond' THEN 0 WHEN 'platinum' THEN 1 WHEN 'gold' THEN 2 WHEN 'silver' THEN 3
  WHEN 'bronze' THEN 4 ELSE 5 END, tier NULLS LAST"""

TIERS_BY_THEO_SQL = f"""WITH {REPORT_CTES_SQL}
SELECT tier, {_r('total_theo_win', 0)} AS total_theo, {_r('avg_theo_per_player', 0)} AS avg_theo_per_player,
  {_r('avg_effective_house_edge', 4)} AS avg_edge
FROM tt ORDER BY total_theo DESC NULLS FIRST, tier NULLS LAST"""

TOP_THEO_WINDOWS_SQL = f"""WITH {REPORT_CTES_SQL}
SELECT player_id, tier, avg_bet, {_r('theo_win_window', 2)} AS theo_win_window,
  {_r('cumulative_theo_win', 2)} AS cumulative_theo, {_r('effective_house_edge', 4)} AS effective_edge
FROM pf ORDER BY {_r('theo_win_window', 2)} DESC NULLS LAST, player_id, window_start LIMIT 10"""

RADAR_TOP_SQL = f"""WITH {REPORT_CTES_SQL}
SELECT player_id, tier, archetype, {_r('high_roller_similarity', 3)} AS similarity, {_r('avg_bet', 0)} AS avg_bet,
  {_r('cumulative_gaming_spend', 0)} AS total_spend, {_r('cumulative_theo_win', 0)} AS theo_win,
  {_r('spend_per_minute', 1)} AS spend_per_min, category_diversity
FROM radar ORDER BY high_roller_similarity DESC NULLS FIRST, player_id LIMIT 15"""

RADAR_SIMILARITY_BANDS_SQL = f"""WITH {REPORT_CTES_SQL}
SELECT player_id, {_r('high_roller_similarity', 3)} AS similarity,
  CASE WHEN {_r('high_roller_similarity', 3)} >= 0.7 THEN 'high'
       WHEN {_r('high_roller_similarity', 3)} >= 0.55 THEN 'medium' ELSE 'low' END AS band
FROM radar"""

EMERGING_ABOVE_SQL = f"""WITH {REPORT_CTES_SQL}
SELECT player_id, tier, high_roller_similarity, avg_bet, cumulative_theo_win FROM radar
WHERE archetype = 'emerging' AND high_roller_similarity > 0.6
ORDER BY high_roller_similarity DESC NULLS FIRST, player_id"""

COHORT_THEO_SQL = f"""WITH {REPORT_CTES_SQL},
cohort AS (SELECT player_id FROM radar ORDER BY high_roller_similarity DESC NULLS FIRST, player_id LIMIT 5)
SELECT player_id, cumulative_theo_win, cumulative_wagered, effective_house_edge FROM lt_full
WHERE player_id IN (SELECT player_id FROM cohort)"""

TOP_PLAYERS_BY_THEO_SQL = f"""WITH {REPORT_CTES_SQL}
SELECT player_id, cumulative_theo_win, cumulative_wagered, effective_house_edge FROM lt_full
ORDER BY cumulative_theo_win DESC NULLS FIRST, player_id LIMIT 5"""
