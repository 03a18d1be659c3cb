"""Player histories: visits to the floor and the tier held over time.

Both split a player's events into runs. A window over all events of a player
would put a heavy player into one task, so the events are first reduced within
short stretches of time, and only the few rows left per stretch are put in
order for each player.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitboss import config
from pitboss.functions import money
from pitboss.operators.chat import strip_text

IDLE_MINUTES = 30


def player_visits(bets: DataFrame, idle_minutes: int = IDLE_MINUTES,
                  edges: Mapping[str, float] | None = None) -> DataFrame:
    """Each player's visits: runs of bets with at most `idle_minutes` between neighbours.

    Returns player_id, visit_start, visit_end (first and last ts), bets, wagered
    and theo_win. Bets without ts are left out; sums skip NULLs. Bets within the
    same stretch of `idle_minutes` always share a visit, so each stretch is
    aggregated first, whatever the number of bets in it.
    """
    idle = idle_minutes * 60 * 1_000_000
    at = F.unix_micros("ts")
    stretches = bets.where(F.col("ts").isNotNull()).groupBy("player_id", (at - F.pmod(at, F.lit(idle))).alias("stretch")).agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.count(F.lit(1)).alias("n"),
        F.sum(money.cents("bet_amount")).alias("cents"), F.sum(money.theo_micros("game_type", "bet_amount", edges)).alias("micros"))
    order = Window.partitionBy("player_id").orderBy("first")
    gap = F.unix_micros("first") - F.unix_micros(F.lag("last").over(order))
    visits = stretches.withColumn("begins", F.when(F.coalesce(gap > idle, F.lit(True)), F.col("first"))).withColumn(
        "visit_start", F.last("begins", ignorenulls=True).over(order))
    return visits.groupBy("player_id", "visit_start").agg(
        F.max("last").alias("visit_end"), F.sum("n").alias("bets"), (F.sum("cents") / 100).alias("wagered"),
        (F.sum("micros") / 1000000).alias("theo_win"))


def _changes(rows: DataFrame, *keys: str) -> DataFrame:
    """Per key, in order of ts: the first row and those whose tier differs from the row before."""
    before = F.lag("tier").over(Window.partitionBy(*keys).orderBy("ts"))
    return rows.withColumn("before", before).where(F.col("before").isNull() | (F.col("before") != F.col("tier"))).drop("before")


def player_tier_history(*feeds: DataFrame) -> DataFrame:
    """The tier each player held from when to when, over all `feeds` (player_id, tier, ts).

    Returns player_id, tier (lower case, without surrounding white space),
    valid_from and valid_to (NULL for the last period). Rows without ts or tier
    are left out. Of different tiers at the same moment the highest counts;
    unknown tiers rank below the known ones, the greatest text first.
    """
    tier = F.lower(strip_text(F.col("tier")))
    named = [f.where(F.col("ts").isNotNull()).select("player_id", "ts", tier.alias("tier")).where("tier <> ''") for f in feeds]
    rank = F.array_position(F.array(*map(F.lit, reversed(config.TIER_ORDER))), F.col("tier"))
    rows = reduce(DataFrame.unionAll, named).withColumn("hour", F.date_trunc("hour", "ts")).withColumn("rank", rank)
    moments = (rows.repartition("player_id", "hour").groupBy("player_id", "hour", "ts")
               .agg(F.max(F.struct("rank", "tier"))["tier"].alias("tier")))
    periods = _changes(_changes(moments, "player_id", "hour"), "player_id")
    following = F.lead("ts").over(Window.partitionBy("player_id").orderBy("ts"))
    return periods.select("player_id", "tier", F.col("ts").alias("valid_from"), following.alias("valid_to"))


def retention_curves(bets: DataFrame, edges: Mapping[str, float] | None = None) -> DataFrame:
    """For each arrival week and every week since: how many of its players came, and their theo so far.

    Weeks begin on Monday (UTC). A player arrives in the week of their first bet.
    Bets without ts don't count; a week without any bet still has its row.

    Bets are reduced to one row for each player and week; all that follows the
    count per cohort is as small as the number of weeks squared.
    """
    week = F.to_date(F.date_trunc("week", "ts")).alias("week")
    played = (bets.where("ts is not null").select("player_id", week, money.theo_micros("game_type", "bet_amount", edges).alias("micros"))
              .groupBy("player_id", "week").agg(F.sum("micros").alias("micros")))
    counts = (played.withColumn("cohort_week", F.min("week").over(Window.partitionBy("player_id")))
              .groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("came"), F.sum("micros").alias("micros")))
    cohort = Window.partitionBy("cohort_week")
    # Each cohort's last row reaches up to the newest week, any other one up to the next week in which somebody came.
    newest = bets.agg(F.to_date(F.date_trunc("week", F.max("ts")))).scalar()
    filled = (counts.withColumn("next", F.date_sub(F.lead("week").over(cohort.orderBy("week")), 7))
              .withColumn("players", F.max(F.when(F.col("week") == F.col("cohort_week"), F.col("came"))).over(cohort))
              .withColumn("theo", F.coalesce(F.sum("micros").over(cohort.orderBy("week")), F.lit(0)) / 1_000_000)
              .withColumn("shown", F.explode(F.sequence("week", F.coalesce("next", newest), F.expr("interval 7 days")))))
    returned = F.when(F.col("shown") == F.col("week"), F.col("came")).otherwise(F.lit(0)).cast("long")
    return filled.select("cohort_week", F.col("shown").alias("week"), "players", returned.alias("returned"),
                         (returned / F.col("players")).alias("retention"), (F.col("theo") / F.col("players")).alias("theo_per_player"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

THEO_MICROS_SQL = "CASE game_type {} ELSE 0 END".format(" ".join(
    f"WHEN '{game}' THEN CAST(round(bet_amount * 100) AS BIGINT) * {points}" for game, points in money.edge_points().items()))

PLAYER_VISITS_SQL = f"""WITH marked AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY player_id ORDER BY ts) <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS fresh
  FROM bets WHERE ts IS NOT NULL),
numbered AS (SELECT *, sum(fresh) OVER (PARTITION BY player_id ORDER BY ts) AS visit FROM marked)
SELECT player_id, min(ts) AS visit_start, max(ts) AS visit_end, count(*) AS bets,
  sum(CAST(round(bet_amount * 100) AS BIGINT)) / 100 AS wagered, sum({THEO_MICROS_SQL}) / 1000000 AS theo_win
FROM numbered GROUP BY player_id, visit"""

PLAYER_TIER_HISTORY_SQL = r"""WITH named AS (
  SELECT player_id, ts, lower(regexp_replace(tier, '^\s+|\s+$', '', 'g')) AS tier
  FROM (SELECT player_id, ts, tier FROM bets UNION ALL SELECT player_id, ts, tier FROM fnb_orders
        UNION ALL SELECT player_id, ts, tier FROM hotel_charges) WHERE ts IS NOT NULL),
moments AS (
  SELECT player_id, ts, tier FROM named WHERE tier <> ''
  QUALIFY row_number() OVER (PARTITION BY player_id, ts ORDER BY
    coalesce(list_position(['bronze', 'silver', 'gold', 'platinum', 'diamond'], tier), 0) DESC, tier DESC) = 1),
periods AS (
  SELECT * FROM moments QUALIFY tier IS DISTINCT FROM lag(tier) OVER (PARTITION BY player_id ORDER BY ts))
SELECT player_id, tier, ts AS valid_from, lead(ts) OVER (PARTITION BY player_id ORDER BY ts) AS valid_to FROM periods"""

RETENTION_CURVES_SQL = f"""WITH played AS (
  SELECT player_id, CAST(date_trunc('week', ts) AS DATE) AS week, sum({THEO_MICROS_SQL}) AS theo FROM bets WHERE ts IS NOT NULL GROUP BY ALL),
arrived AS (SELECT player_id, min(week) AS cohort_week FROM played GROUP BY player_id),
sizes AS (SELECT cohort_week, count(*) AS players FROM arrived GROUP BY cohort_week),
weeks AS (SELECT CAST(unnest(generate_series(min(week), max(week), INTERVAL 7 DAY)) AS DATE) AS shown FROM played)
SELECT cohort_week, shown AS week, players, count(*) FILTER (p.week = shown) AS returned,
  count(*) FILTER (p.week = shown) / players AS retention, coalesce(sum(theo), 0) / 1000000 / players AS theo_per_player
FROM played p JOIN arrived USING (player_id) JOIN sizes USING (cohort_week) JOIN weeks ON shown >= p.week
GROUP BY cohort_week, shown, players"""
