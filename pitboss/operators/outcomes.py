"""What really happened against what was expected: offers sent, and tables' wins."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitboss import config
from pitboss.functions import money
from pitboss.operators import player_windows as pw
from pitboss.operators.history import THEO_MICROS_SQL

OFFER_COLUMNS = ("offer_id", "player_id", "action_type", "offer_type", "offer_value", "sent_at")
OFFER_DAYS = 3
DAY_MICROS = 86_400_000_000


def offer_outcomes(offers: DataFrame, bets: DataFrame, orders: DataFrame, charges: DataFrame, days: int = OFFER_DAYS,
                   minutes: int = config.WINDOW_MINUTES, edges: Mapping[str, float] | None = None) -> DataFrame:
    """Spend and theo of each offer's player in the `days` before and after it was sent.

    Only whole windows between the bounds count, so the one that holds sent_at
    is in neither. paid_back tells whether theo rose by the offer's value; it is
    NULL without a value or when the events don't cover both spans. offer_id is
    taken to be unique.

    Each span is the difference of two running totals. These are built per
    player and day, then over the day totals, so neither many offers nor many
    windows of a player are paired with each other.
    """
    width, span = minutes * 60 * 1_000_000, days * DAY_MICROS

    def windows(feed: DataFrame, amount: str, theo: Column) -> DataFrame:
        return pw.with_window_start(feed, minutes).select(
            "player_id", F.unix_micros("window_start").alias("at"), money.cents(amount).alias("cents"), theo.cast("long").alias("micros"))

    spent = (windows(bets, "bet_amount", money.theo_micros("game_type", "bet_amount", edges))
             .unionAll(windows(orders, "spend_amount", F.lit(0))).unionAll(windows(charges, "charge_amount", F.lit(0))))
    sent = F.unix_micros("sent_at")
    # The total before `at` is added or taken away; a window counts up to the last moment at which it can start.
    bounds = [("before", -1, sent - span), ("before", 1, sent - width + 1), ("after", -1, sent), ("after", 1, sent + span - width + 1)]
    asked = offers.select("player_id", "offer_id", F.inline(F.array(*(
        F.struct(F.lit(side).alias("side"), F.lit(sign).alias("sign"), at.alias("at")) for side, sign, at in bounds))))
    both = (spent.groupBy("player_id", "at").agg(F.sum("cents").alias("cents"), F.sum("micros").alias("micros"))
            .unionByName(asked, allowMissingColumns=True).withColumn("day", F.col("at") - F.pmod("at", F.lit(DAY_MICROS))))
    # At equal times the question comes first: a window that starts at `at` is not before it.
    so_far = Window.partitionBy("player_id", "day").orderBy("at", F.col("offer_id").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("player_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    totals = both.groupBy("player_id", "day").agg(F.sum("cents").alias("day_cents"), F.sum("micros").alias("day_micros")).select(
        "player_id", "day", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in ("day_cents", "day_micros")))
    answers = both.select("player_id", "day", "offer_id", "side", "sign", *(
        F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in ("cents", "micros"))).where("offer_id is not null")

    def change(side: str, name: str, unit: int) -> Column:
        return F.sum(F.when(F.col("side") == side, F.col("sign") * (F.col(name) + F.col(f"day_{name}")))) / unit

    sums = answers.join(totals, ["player_id", "day"]).groupBy("offer_id").agg(
        change("before", "cents", 100).alias("spend_before"), change("after", "cents", 100).alias("spend_after"),
        change("before", "micros", 1_000_000).alias("theo_before"), change("after", "micros", 1_000_000).alias("theo_after"))
    covered = ((sent - span >= spent.agg(F.min("at")).scalar()) & (sent + span <= spent.agg(F.max("at") + width).scalar()))
    return offers.select(*OFFER_COLUMNS).join(sums, "offer_id").withColumn(
        "paid_back", F.when(covered, F.col("theo_after") - F.col("theo_before") >= F.col("offer_value")))


def win_versus_theo(bets: DataFrame, edges: Mapping[str, float] | None = None) -> DataFrame:
    """Per UTC day and table: the house's real win, its expected win and how unusual the difference is.

    Uses bets with a table, ts, amount and payout. luck_score is the difference
    in standard deviations, from the spread of the single bets' differences;
    NULL for a single bet or when all differ alike.
    """
    used = bets.where("table_id is not null and ts is not null and bet_amount is not null and payout is not null")
    rows = used.select(F.to_date("ts").alias("day"), "table_id", money.cents("bet_amount").alias("bet"), money.cents("payout").alias("paid"),
                       money.theo_micros("game_type", "bet_amount", edges).alias("theo"))
    off = (F.col("bet") - F.col("paid")) * 10_000 - F.col("theo")
    sums = rows.withColumn("off", off).groupBy("day", "table_id").agg(
        F.count(F.lit(1)).alias("bets"), F.sum("bet").alias("bet"), F.sum("paid").alias("paid"), F.sum("theo").alias("theo"),
        F.sum("off").alias("off"), F.var_samp(F.col("off") / 1_000_000).alias("spread"), (F.min("off") < F.max("off")).alias("varied"))
    win = F.col("bet") - F.col("paid")
    return sums.select(
        "day", "table_id", "bets", (F.col("bet") / 100).alias("wagered"), (win / 100).alias("actual_win"),
        (F.col("theo") / 1_000_000).alias("theo_win"), (F.col("off") / 1_000_000).alias("luck"), F.try_divide(win, F.col("bet")).alias("hold"),
        F.when(F.col("varied"), F.col("off") / 1_000_000 / F.sqrt(F.col("bets") * F.col("spread"))).alias("luck_score"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

OFFER_OUTCOMES_SQL = f"""WITH events AS (
  SELECT player_id, ts, CAST(round(bet_amount * 100) AS BIGINT) AS cents, {THEO_MICROS_SQL} AS micros FROM bets
  UNION ALL SELECT player_id, ts, CAST(round(spend_amount * 100) AS BIGINT), 0 FROM fnb_orders
  UNION ALL SELECT player_id, ts, CAST(round(charge_amount * 100) AS BIGINT), 0 FROM hotel_charges),
windows AS (
  SELECT player_id, time_bucket(INTERVAL 5 MINUTE, ts) AS s, s + INTERVAL 5 MINUTE AS e, sum(cents) AS cents, sum(micros) AS micros
  FROM events WHERE ts IS NOT NULL GROUP BY ALL),
sums AS (
  SELECT offer_id,
    coalesce(sum(cents) FILTER (e <= sent_at), 0) / 100 AS spend_before, coalesce(sum(cents) FILTER (s >= sent_at), 0) / 100 AS spend_after,
    coalesce(sum(micros) FILTER (e <= sent_at), 0) / 1000000 AS theo_before,
    coalesce(sum(micros) FILTER (s >= sent_at), 0) / 1000000 AS theo_after
  FROM offer_log o LEFT JOIN windows w
    ON w.player_id = o.player_id AND s >= sent_at - INTERVAL 3 DAY AND e <= sent_at + INTERVAL 3 DAY
  GROUP BY offer_id)
SELECT offer_id, player_id, action_type, offer_type, offer_value, sent_at, spend_before, spend_after, theo_before, theo_after,
  CASE WHEN sent_at - INTERVAL 3 DAY >= (SELECT min(s) FROM windows) AND sent_at + INTERVAL 3 DAY <= (SELECT max(e) FROM windows)
    THEN theo_after - theo_before >= offer_value END AS paid_back
FROM offer_log JOIN sums USING (offer_id)"""

WIN_VERSUS_THEO_SQL = f"""WITH used AS (
  SELECT CAST(ts AS DATE) AS day, table_id, CAST(round(bet_amount * 100) AS BIGINT) AS bet, CAST(round(payout * 100) AS BIGINT) AS paid,
    {THEO_MICROS_SQL} AS theo, (bet - paid) * 10000 - theo AS off
  FROM bets WHERE table_id IS NOT NULL AND ts IS NOT NULL AND bet_amount IS NOT NULL AND payout IS NOT NULL)
SELECT day, table_id, count(*) AS bets, sum(bet) / 100 AS wagered, (sum(bet) - sum(paid)) / 100 AS actual_win,
  sum(theo) / 1000000 AS theo_win, sum(off) / 1000000 AS luck,
  CASE WHEN sum(bet) <> 0 THEN (sum(bet) - sum(paid)) / sum(bet) END AS hold,
  CASE WHEN min(off) < max(off) THEN sum(off) / 1000000 / sqrt(count(*) * var_samp(off / 1000000)) END AS luck_score
FROM used GROUP BY day, table_id"""
