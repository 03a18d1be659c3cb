"""Actionable recommendations: stored model scores turned into actions and offers.

`grain="window"` joins each prediction to every feature window of its
player, the way the live view does, so counts and top lists repeat a player
once per window. `grain="player"` joins only the player's latest window,
one row per scored player, which is what per-player questions need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitboss.functions import money, rules
from pitboss.operators.features import FEATURE_CTES_SQL, latest_per_key

RECOMMENDATION_COLUMNS = (
    "player_id", "window_start", "next_best_game", "churn_probability", "offer_sensitivity",
    "high_roller_score", "high_roller_trajectory", "tier", "avg_bet", "cumulative_gaming_spend",
    "theo_win_window", "cumulative_theo_win", "effective_house_edge", "action_type", "offer_value",
    "recommendation_ts",
)

_FEATURE_PART = ("player_id", "window_start", "tier", "avg_bet", "cumulative_gaming_spend",
                 "theo_win_window", "cumulative_theo_win", "effective_house_edge")


def actionable_recommendations(predictions: DataFrame, features: DataFrame, grain: str = "window") -> DataFrame:
    """Predictions joined to feature windows, with an action type and an offer value.

    Unscored players are absent; a prediction without features keeps one row
    whose feature columns are NULL.
    """
    if grain not in ("window", "player"):
        raise ValueError(f"grain must be 'window' or 'player', not {grain!r}")
    feats = features.select(*_FEATURE_PART)
    if grain == "player":
        feats = latest_per_key(feats, "player_id")
    joined = predictions.join(feats, "player_id", "left")
    return joined.select(
        "player_id", "window_start", "next_best_game", "churn_probability", "offer_sensitivity",
        "high_roller_score", "high_roller_trajectory", "tier", "avg_bet", "cumulative_gaming_spend",
        "theo_win_window", "cumulative_theo_win", "effective_house_edge",
        rules.player_action().alias("action_type"),
        rules.offer_value().alias("offer_value"),
        F.col("ts").alias("recommendation_ts"),
    )


def _action_rank():
    return (
        F.when(F.col("action_type") == rules.URGENT_RETENTION, F.lit(1))
        .when(F.col("action_type") == rules.VIP_UPGRADE_CANDIDATE, F.lit(2))
        .when(F.col("action_type") == rules.RETENTION_OFFER, F.lit(3))
        .otherwise(F.lit(4))
    )


def action_counts(recs: DataFrame) -> DataFrame:
    """Rows per action type, most frequent first."""
    return (
        recs.groupBy("action_type").agg(F.count(F.lit(1)).alias("cnt"))
        .orderBy(F.col("cnt").desc(), F.col("action_type").asc())
    )


def priority_recommendations(recs: DataFrame, k: int = 20) -> DataFrame:
    """The k most pressing rows: urgent, VIP, retention, rest; then churn risk."""
    ordered = recs.orderBy(
        _action_rank(), F.col("churn_probability").desc_nulls_first(), F.col("player_id").asc(),
        F.col("window_start").desc_nulls_first(),
    ).limit(k)
    return ordered.select(
        "player_id", "next_best_game", "action_type", "offer_sensitivity",
        money.round_half_up("churn_probability", 3).alias("churn_prob"),
        money.round_half_up("high_roller_score", 3).alias("hr_score"),
        F.col("high_roller_trajectory").alias("hr_trajectory"),
        "tier",
        money.round_half_up("cumulative_theo_win", 0).alias("theo_win"),
        money.round_half_up("offer_value", 0).alias("offer_value"),
    )


def top_offers(recs: DataFrame, k: int = 20) -> DataFrame:
    """The k largest offers among urgent-retention and VIP-upgrade rows."""
    flagged = recs.where(F.col("action_type").isin(rules.URGENT_RETENTION, rules.VIP_UPGRADE_CANDIDATE))
    ordered = flagged.orderBy(
        F.col("offer_value").desc_nulls_first(), F.col("player_id").asc(), F.col("window_start").desc_nulls_last()
    ).limit(k)
    return ordered.select(
        "player_id", "action_type", "next_best_game",
        money.round_half_up("churn_probability", 3).alias("churn"),
        money.round_half_up("cumulative_theo_win", 0).alias("theo"),
        money.round_half_up("offer_value", 0).alias("offer"),
    )


def vip_candidate_summary(latest_recs: DataFrame) -> DataFrame:
    """Number of VIP upgrade candidates and their mean offer; always one row."""
    vip = F.col("action_type") == rules.VIP_UPGRADE_CANDIDATE
    return latest_recs.agg(
        F.count(F.when(vip, F.lit(1))).alias("candidates"),
        money.exact_mean(F.when(vip, F.col("offer_value"))).alias("avg_offer_value"),
    )


def churn_by_tier(latest_recs: DataFrame) -> DataFrame:
    """Mean churn risk of scored players per tier (NULL tier is its own group)."""
    return (
        latest_recs.groupBy("tier")
        .agg(F.count(F.lit(1)).alias("players"), money.exact_mean("churn_probability").alias("avg_churn_probability"))
        .orderBy(F.col("tier").asc_nulls_last())
    )


def urgent_retention_count(latest_recs: DataFrame) -> DataFrame:
    """Distinct players needing urgent retention; always one row."""
    urgent = latest_recs.where(F.col("action_type") == rules.URGENT_RETENTION)
    return urgent.agg(F.count_distinct("player_id").alias("players"))


def offers_for_tier(latest_recs: DataFrame, tier: str = "gold") -> DataFrame:
    """Action, offer type and offer value of every scored player of one tier."""
    return (
        latest_recs.where(F.col("tier") == F.lit(tier))
        .select("player_id", "action_type", "offer_sensitivity", "offer_value", "next_best_game")
        .orderBy(F.col("offer_value").desc_nulls_first(), F.col("player_id").asc())
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect), on top of the feature CTEs.

_REC_BODY = """
  CASE WHEN p.churn_probability > 0.45 AND f.tier IN ('silver', 'gold', 'platinum', 'diamond') THEN 'URGENT_RETENTION'
       WHEN p.high_roller_trajectory AND f.tier IS NOT NULL AND f.tier NOT IN ('platinum', 'diamond') THEN 'VIP_UPGRADE_CANDIDATE'
       WHEN p.churn_probability > 0.38 THEN 'RETENTION_OFFER'
       ELSE 'STANDARD_RECOMMENDATION' END AS action_type,
  round_even(CASE WHEN p.churn_probability > 0.45 AND f.tier IN ('silver', 'gold', 'platinum', 'diamond')
                    THEN greatest(0.4 * f.cumulative_theo_win, 2.0 * f.avg_bet)
                  WHEN p.high_roller_trajectory THEN greatest(0.35 * f.cumulative_theo_win, 1.5 * f.avg_bet)
                  WHEN p.churn_probability > 0.38 THEN greatest(0.25 * f.cumulative_theo_win, 1.0 * f.avg_bet)
                  ELSE greatest(0.15 * f.cumulative_theo_win, 0.5 * f.avg_bet) END, 0) AS offer_value,
  p.ts AS recommendation_ts"""

_REC_COLUMNS = """p.player_id, f.window_start, p.next_best_game, p.churn_probability, p.offer_sensitivity,
  p.high_roller_score, p.high_roller_trajectory, f.tier, f.avg_bet, f.cumulative_gaming_spend,
  f.theo_win_window, f.cumulative_theo_win, f.effective_house_edge,"""

RECOMMENDATION_CTES_SQL = f"""{FEATURE_CTES_SQL},
pf_latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY window_start DESC) AS rn FROM pf) WHERE rn = 1),
recs AS (
  SELECT {_REC_COLUMNS}{_REC_BODY}
  FROM predictions p LEFT JOIN pf f ON f.player_id = p.player_id),
recs_latest AS (
  SELECT {_REC_COLUMNS}{_REC_BODY}
  FROM predictions p LEFT JOIN pf_latest f ON f.player_id = p.player_id)"""

ACTIONABLE_RECOMMENDATIONS_SQL = f"WITH {RECOMMENDATION_CTES_SQL}\nSELECT * FROM recs"

ACTIONABLE_RECOMMENDATIONS_LATEST_SQL = f"WITH {RECOMMENDATION_CTES_SQL}\nSELECT * FROM recs_latest"

ACTION_COUNTS_SQL = f"""WITH {RECOMMENDATION_CTES_SQL}
SELECT action_type, count(*) AS cnt FROM recs GROUP BY action_type ORDER BY cnt DESC, action_type"""

PRIORITY_RECOMMENDATIONS_SQL = f"""WITH {RECOMMENDATION_CTES_SQL}
SELECT player_id, next_best_game, action_type, offer_sensitivity,
  round(CAST(churn_probability AS DECIMAL(38,10)), 3)::DOUBLE AS churn_prob,
  round(CAST(high_roller_score AS DECIMAL(38,10)), 3)::DOUBLE AS hr_score,
  high_roller_trajectory AS hr_trajectory, tier,
  round(CAST(cumulative_theo_win AS DECIMAL(38,10)), 0)::DOUBLE AS theo_win,
  round(CAST(offer_value AS DECIMAL(38,10)), 0)::DOUBLE AS offer_value
FROM recs
ORDER BY CASE action_type WHEN 'URGENT_RETENTION' THEN 1 WHEN 'VIP_UPGRADE_CANDIDATE' THEN 2
              WHEN 'RETENTION_OFFER' THEN 3 ELSE 4 END,
  churn_probability DESC NULLS FIRST, player_id, window_start DESC NULLS FIRST
LIMIT 20"""

TOP_OFFERS_SQL = f"""WITH {RECOMMENDATION_CTES_SQL}
SELECT player_id, action_type, next_best_game,
  round(CAST(churn_probability AS DECIMAL(38,10)), 3)::DOUBLE AS churn,
  round(CAST(cumulative_theo_win AS DECIMAL(38,10)), 0)::DOUBLE AS theo,
  round(CAST(offer_value AS DECIMAL(38,10)), 0)::DOUBLE AS offer
FROM recs WHERE action_type IN ('URGENT_RETENTION', 'VIP_UPGRADE_CANDIDATE')
ORDER BY offer_value DESC NULLS FIRST, player_id, window_start DESC NULLS LAST
LIMIT 20"""

VIP_CANDIDATE_SUMMARY_SQL = f"""WITH {RECOMMENDATION_CTES_SQL}
SELECT count(*) FILTER (WHERE action_type = 'VIP_UPGRADE_CANDIDATE') AS candidates,
  CAST(sum(CAST(offer_value AS DECIMAL(38,10))) FILTER (WHERE action_type = 'VIP_UPGRADE_CANDIDATE') AS DOUBLE)
    / nullif(count(offer_value) FILTER (WHERE action_type = 'VIP_UPGRADE_CANDIDATE'), 0) AS avg_offer_value
FROM recs_latest"""

CHURN_BY_TIER_SQL = f"""WITH {RECOMMENDATION_CTES_SQL}
SELECT tier, count(*) AS players,
  CAST(sum(CAST(churn_probability AS DECIMAL(38,10))) AS DOUBLE) / nullif(count(churn_probability), 0)
    AS avg_churn_probability
FROM recs_latest GROUP BY tier ORDER BY tier NULLS LAST"""

URGENT_RETENTION_COUNT_SQL = f"""WITH {RECOMMENDATION_CTES_SQL}
SELECT count(DISTINCT player_id) AS players FROM recs_latest WHERE action_type = 'URGENT_RETENTION'"""

OFFERS_FOR_TIER_SQL = f"""WITH {RECOMMENDATION_CTES_SQL}
SELECT player_id, action_type, offer_sensitivity, offer_value, next_best_game
FROM recs_latest WHERE tier = 'gold' ORDER BY offer_value DESC NULLS FIRST, player_id"""
