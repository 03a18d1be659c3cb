"""Which active players stop playing, learned from what players really did.

Players active before one cut-off are followed through the period after it. The
model learns from them and scores the players active before a later cut-off, at
which that period has ended, so nothing it learns from lies ahead of the players
it scores.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAIN_CUTOFF = datetime(2026, 9, 8, tzinfo=timezone.utc)
TEST_CUTOFF = datetime(2026, 9, 15, tzinfo=timezone.utc)
PERIOD = timedelta(days=7)
HABITS = ("days", "hours", "late_hours", "idle_hours", "typical_bet", "fnb_hours", "hotel_hours")
# Keeps the few habits from being fitted to the accidents of a small floor.
REGULARISATION = 0.05


def observed_players(bets: DataFrame, orders: DataFrame, charges: DataFrame, cutoff: datetime,
                     period: timedelta = PERIOD) -> DataFrame:
    """Players with a bet in the `period` before `cutoff`: whether they churned, and their habits until then.

    churned: no bet in the period that starts at `cutoff`. The habits come from
    the hours in which a player bet, ordered or was charged, so repeated rows
    don't change them: days and hours with bets, hours in the second half of the
    period, hours since the last one, the usual highest bet of an hour, and
    hours with food or hotel charges. Events without ts count nowhere.
    """
    def hours(events: DataFrame, amount: str, kind: str, end: datetime) -> DataFrame:
        since = (F.unix_micros("ts") - F.unix_micros(F.lit(cutoff))) / 3_600_000_000
        return (events.where((F.col("ts") >= F.lit(cutoff - period)) & (F.col("ts") < F.lit(end)))
                .groupBy("player_id", F.floor(since).alias("hour")).agg(F.max(amount).alias("amount")).withColumn("kind", F.lit(kind)))

    seen = (hours(bets, "bet_amount", "bet", cutoff + period).unionAll(hours(orders, "spend_amount", "fnb", cutoff))
            .unionAll(hours(charges, "charge_amount", "hotel", cutoff)))
    past, bet = F.col("hour") < 0, F.col("kind") == "bet"
    middle = -period.total_seconds() / 7200

    def count(condition: Column) -> Column:
        return F.log1p(F.count_if(condition).cast("double"))

    return seen.groupBy("player_id").agg(
        F.count_if(past & bet).alias("bet_hours"), (F.count_if(~past) == 0).alias("churned"),
        F.count_distinct(F.when(past & bet, F.floor(F.col("hour") / 24))).cast("double").alias("days"),
        count(past & bet).alias("hours"), count(past & bet & (F.col("hour") >= middle)).alias("late_hours"),
        (-F.max(F.when(past & bet, F.col("hour")))).cast("double").alias("idle_hours"),
        F.coalesce(F.log1p(F.avg(F.when(past & bet, F.greatest("amount", F.lit(0.0))))), F.lit(0.0)).alias("typical_bet"),
        count(F.col("kind") == "fnb").alias("fnb_hours"), count(F.col("kind") == "hotel").alias("hotel_hours"),
    ).where("bet_hours > 0").select("player_id", "churned", *HABITS)


def train_observed_churn(bets: DataFrame, orders: DataFrame, charges: DataFrame, path: str, train_cutoff: datetime = TRAIN_CUTOFF,
                         test_cutoff: datetime = TEST_CUTOFF, period: timedelta = PERIOD) -> DataFrame:
    """Each player active at `test_cutoff`: churned, and the probability of it as known at that moment.

    The fitted model is saved at `path`, replacing an earlier one; it scores any
    output of `observed_players`. Without players active at `train_cutoff` there is
    nothing to learn: no model is saved and every probability is 0.5.
    """
    if train_cutoff + period > test_cutoff:
        raise ValueError("players must be observed to the end before the test cut-off")
    known = observed_players(bets, orders, charges, train_cutoff, period).withColumn("label", F.col("churned").cast("double")).checkpoint()
    asked = observed_players(bets, orders, charges, test_cutoff, period)
    if known.isEmpty():
        return asked.select("player_id", "churned", F.lit(0.5).alias("churn_probability"))
    steps = [VectorAssembler(inputCols=list(HABITS), outputCol="habits"),
             LogisticRegression(featuresCol="habits", regParam=REGULARISATION)]
    model = Pipeline(stages=steps).fit(known)
    model.write().overwrite().save(path)
    # Sums of doubles may differ in their last digits from run to run.
    probability = F.round(vector_to_array("probability")[1], 6)
    return model.transform(asked).select("player_id", "churned", probability.alias("churn_probability"))
