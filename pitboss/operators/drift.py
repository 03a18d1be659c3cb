"""How far the model features of each day have moved from those the models learned from.

The measure is the Kolmogorov-Smirnov distance: the largest difference between
two cumulative distributions. Values are counted first, then added up in their
order for the baseline and all days at once. This runs within ranges of values,
each of which starts from the totals of the ranges before it, so that no task
sorts a whole feature.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitboss import config
from pitboss.operators.features import MODEL_INPUT_SQL

BASELINE_END = datetime(2026, 9, 8, tzinfo=timezone.utc)
VALUE_PLACES = 6


def feature_drift(model_input: DataFrame, baseline_end: datetime = BASELINE_END) -> DataFrame:
    """One row per model feature and UTC day from `baseline_end` on.

    rows: the day's feature windows. baseline_mean, mean: the feature's mean
    before baseline_end and on the day. ks: the distance of the two
    distributions, from 0 (equal) to 1 (apart). Missing values and NaN count as
    0, and values are rounded to 6 decimal places. Without any window before
    baseline_end, baseline_mean and ks are NULL.
    """
    def filled(feature: str) -> Column:
        value = F.col(feature).cast("double")
        return (F.round(F.coalesce(F.nanvl(value, F.lit(0.0)), F.lit(0.0)), VALUE_PLACES) + F.lit(0.0)).alias(feature)

    day = F.when(F.col("window_start") >= F.lit(baseline_end), F.to_date("window_start")).alias("day")
    values = model_input.select(day, *map(filled, config.MODEL_FEATURES)).unpivot(["day"], list(config.MODEL_FEATURES), "feature", "value")
    counts = values.groupBy("feature", "value", "day").count().checkpoint()
    total = F.sum(F.col("value").cast("decimal(28,6)") * F.col("count")).cast("double")
    means = counts.groupBy("feature", "day").agg(F.sum("count").alias("rows"), (total / F.sum("count")).alias("mean"))
    days = [r.day for r in counts.select("day").distinct().orderBy("day").collect() if r.day]
    baseline = means.where("day is null").select("feature", F.col("rows").alias("baseline_rows"), F.col("mean").alias("baseline_mean"))

    # One column for the baseline and one for each day; there are as many rows as different values.
    columns = ["baseline", *map(str, days)]
    of_column = [F.col("day").isNull(), *(F.col("day") == F.lit(d) for d in days)]
    steps = counts.groupBy("feature", "value").agg(*(
        F.sum(F.when(own, F.col("count")).otherwise(0)).alias(c) for own, c in zip(of_column, columns)))
    ranges = steps.repartitionByRange("feature", "value").withColumn("range", F.spark_partition_id()).checkpoint()
    within = Window.partitionBy("range", "feature").orderBy("value")
    earlier = Window.partitionBy("feature").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranges.groupBy("range", "feature").agg(*(F.sum(c).alias(c) for c in columns))
    # At most one row for each range and feature that meet.
    ahead = totals.select("range", "feature", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c} ahead") for c in columns))
    upto = ranges.select("range", "feature", *(F.sum(c).over(within).alias(c) for c in columns)).join(F.broadcast(ahead), ["range", "feature"])
    sizes = totals.groupBy("feature").agg(*(F.sum(c).alias(f"{c} rows") for c in columns))

    def share(column: str) -> Column:
        return F.try_divide(F.col(column) + F.col(f"{column} ahead"), F.col(f"{column} rows"))

    distances = F.array(*(F.struct(F.lit(d).alias("day"), F.abs(share("baseline") - share(str(d))).alias("distance")) for d in days))
    if not days:
        distances = F.array().cast("array<struct<day:date,distance:double>>")
    ks = (upto.join(F.broadcast(sizes), "feature").select("feature", F.inline(distances))
          .groupBy("feature", "day").agg(F.max("distance").alias("ks")))
    return means.join(ks, ["feature", "day"]).join(baseline, "feature", "left").select(
        "feature", "day", "rows", "baseline_mean", "mean", "ks")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

FEATURE_DRIFT_SQL = f"""WITH input AS ({MODEL_INPUT_SQL}),
filled AS (
  SELECT CASE WHEN window_start >= TIMESTAMPTZ '2026-09-08 00:00:00+00' THEN CAST(window_start AS DATE) END AS day,
    {", ".join(f"round(CASE WHEN isnan(CAST({c} AS DOUBLE)) OR {c} IS NULL THEN 0 ELSE CAST({c} AS DOUBLE) END, 6) AS {c}" for c in config.MODEL_FEATURES)}
  FROM input),
long AS (UNPIVOT filled ON {", ".join(config.MODEL_FEATURES)} INTO NAME feature VALUE value),
days AS (SELECT day, count(*) AS rows FROM filled WHERE day IS NOT NULL GROUP BY day),
steps AS (
  SELECT feature, days.day, value, count(*) FILTER (long.day IS NULL) AS base, count(*) FILTER (long.day = days.day) AS own
  FROM long, days GROUP BY ALL),
gaps AS (
  SELECT feature, day, abs(sum(base) OVER (PARTITION BY feature, day ORDER BY value) / nullif(sum(base) OVER (PARTITION BY feature, day), 0)
    - sum(own) OVER (PARTITION BY feature, day ORDER BY value) / sum(own) OVER (PARTITION BY feature, day)) AS gap
  FROM steps)
SELECT feature, day, rows,
  (SELECT avg(value) FROM long WHERE long.feature = gaps.feature AND long.day IS NULL) AS baseline_mean,
  (SELECT avg(value) FROM long WHERE long.feature = gaps.feature AND long.day = gaps.day) AS mean,
  max(gap) AS ks
FROM gaps JOIN days USING (day) GROUP BY ALL"""
