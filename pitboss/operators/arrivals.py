"""How late events arrive: the input for choosing a watermark for the live views.

Each event's delay is its broker arrival time minus its event time. Events
are counted per feed, arrival day and delay class, in one partially
aggregated pass over each feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Delay classes, by upper bound in seconds (an event arriving before its ts is
# early; one without ts cannot be placed).
DELAY_CLASSES = (("on_time", 60), ("minutes", 3600), ("hours", 86400))
DAYS = "days"
EARLY = "early"
NO_TS = "no_ts"


def delay_class(ts: Column, received_at: Column) -> Column:
    """early, on_time (< 1 min), minutes (< 1 h), hours (< 1 day), days or no_ts."""
    delay = F.unix_micros(received_at) - F.unix_micros(ts)
    out = F.when(ts.isNull(), F.lit(NO_TS)).when(delay < 0, F.lit(EARLY))
    for name, bound in DELAY_CLASSES:
        out = out.when(delay < F.lit(bound * 1_000_000), F.lit(name))
    return out.otherwise(F.lit(DAYS))


def late_arrival_report(feeds: dict[str, DataFrame]) -> DataFrame:
    """Events per feed, UTC arrival day and delay class, with the largest delay."""
    parts = []
    for name, events in feeds.items():
        delay_s = (F.unix_micros("received_at") - F.unix_micros("ts")) / 1_000_000
        parts.append(events.select(
            F.lit(name).alias("feed"),
            F.to_date("received_at").alias("arrival_day"),
            delay_class(F.col("ts"), F.col("received_at")).alias("lateness"),
            delay_s.alias("_delay"),
        ))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return rows.groupBy("feed", "arrival_day", "lateness").agg(
        F.count(F.lit(1)).alias("events"),
        F.max("_delay").alias("max_delay_seconds"),
    )


# Reference SQL (DuckDB dialect).

def _feed_sql(name: str, table: str) -> str:
    return f"""SELECT '{name}' AS feed, CAST(received_at AS DATE) AS arrival_day,
    CASE WHEN ts IS NULL THEN 'no_ts'
         WHEN epoch_us(received_at) - epoch_us(ts) < 0 THEN 'early'
         WHEN epoch_us(received_at) - epoch_us(ts) < 60000000 THEN 'on_time'
         WHEN epoch_us(received_at) - epoch_us(ts) < 3600000000 THEN 'minutes'
         WHEN epoch_us(received_at) - epoch_us(ts) < 86400000000 THEN 'hours'
         ELSE 'days' END AS lateness,
    (epoch_us(received_at) - epoch_us(ts)) / 1000000 AS delay
  FROM {table}"""


LATE_ARRIVAL_REPORT_SQL = f"""SELECT feed, arrival_day, lateness, count(*) AS events, max(delay) AS max_delay_seconds
FROM ({_feed_sql('gaming', 'bets')} UNION ALL {_feed_sql('fnb', 'fnb_orders')}
      UNION ALL {_feed_sql('hotel', 'hotel_charges')})
GROUP BY feed, arrival_day, lateness"""
