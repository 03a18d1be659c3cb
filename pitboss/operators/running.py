"""Running per-player bet counters and spend totals, recomputed from the events.

The senders' own counters reset and drift, so they are rebuilt from the rows:
per player, in (ts, event_id, received_at) order, a bet counter from 1 and
the running spend including the current row.

A window partitioned by player would put a heavy player's whole history into
one task. Instead this is a distributed prefix sum:

1. range-partition the rows on the full sort key, so a heavy player's rows
   are spread over many partitions in order;
2. compute running counts and exact cent sums within each partition (one
   vectorised pass per Arrow batch);
3. per (partition, player), take the partition's totals, and for every
   partition whose first player continued from earlier partitions, the sum
   of those earlier totals. There is at most one such row per partition,
   so this offset table is bounded by the partition count and is broadcast;
4. add the offsets.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

ORDER = ("ts", "event_id", "received_at")

_PART, _N, _NN, _CENTS = "_part", "_n", "_nn", "_cents"


def _local_running(key: str, amount: str | None):
    """Running count, non-NULL count and cent sum per key within one partition."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = TaskContext.get().partitionId()
        carry_key, carry = None, (0, 0, 0)
        for pdf in batches:
            if pdf.empty:
                continue
            keys = pdf[key].astype(object).where(pdf[key].notna(), "\u0000").to_numpy()
            if amount is None:
                values = np.full(len(pdf), np.nan)
            else:
                values = pdf[amount].to_numpy(dtype="float64", na_value=np.nan)
            present = ~np.isnan(values)
            cents = np.where(present, np.round(values * 100.0), 0.0).astype(np.int64)
            starts = np.empty(len(keys), dtype=bool)
            starts[0] = True
            starts[1:] = keys[1:] != keys[:-1]
            group = np.cumsum(starts)
            frame = pd.DataFrame({"g": group, "one": 1, "nn": present.astype(np.int64), "c": cents})
            running = frame.groupby("g", sort=False)[["one", "nn", "c"]].cumsum()
            n = running["one"].to_numpy()
            nn = running["nn"].to_numpy()
            cs = running["c"].to_numpy()
            if carry_key is not None and keys[0] == carry_key:
                first = group == 1
                n = n + np.where(first, carry[0], 0)
                nn = nn + np.where(first, carry[1], 0)
                cs = cs + np.where(first, carry[2], 0)
            carry_key, carry = keys[-1], (int(n[-1]), int(nn[-1]), int(cs[-1]))
            yield pdf.assign(**{_PART: part, _N: n, _NN: nn, _CENTS: cs})

    return run


def running_totals(rows: DataFrame, amount: str | None, total: str | None, count: str | None = None,
                   key: str = "player_id", order: Sequence[str] = ORDER,
                   partitions: int | None = None) -> DataFrame:
    """Per `key`, in `order`: an optional counter from 1 and the running sum of `amount`.

    The sum is exact in cents, NULL until the first non-NULL amount. Rows with
    a NULL first order column are left out. With `amount` None only the
    counter is produced, which makes this a skew-safe per-key row number.
    """
    spark = rows.sparkSession
    rows = rows.where(F.col(order[0]).isNotNull())
    # Without a number, the session's shuffle partitions apply and adaptive execution joins small ranges.
    ranges = [partitions] if partitions else []
    ordered = rows.repartitionByRange(*ranges, key, *order).sortWithinPartitions(key, *order)
    extra = [StructField(_PART, IntegerType()), StructField(_N, LongType()),
             StructField(_NN, LongType()), StructField(_CENTS, LongType())]
    schema = StructType(list(ordered.schema.fields) + extra)
    local = ordered.mapInPandas(_local_running(key, amount), schema)
    # Materialise once, so every row keeps the partition number it was summed in.
    local = local.checkpoint(eager=True)

    per_part = local.groupBy(_PART, key).agg(
        F.max(_N).alias("p_n"), F.max(_NN).alias("p_nn"), F.max_by(_CENTS, _N).alias("p_cents")
    )
    before = Window.partitionBy(key).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        _PART, key,
        F.sum("p_n").over(before).alias("o_n"),
        F.sum("p_nn").over(before).alias("o_nn"),
        F.sum("p_cents").over(before).alias("o_cents"),
    ).where(F.col("o_n") > 0)
    joined = local.join(F.broadcast(offsets), [_PART, key], "left")
    nn = F.col(_NN) + F.coalesce(F.col("o_nn"), F.lit(0))
    cents = F.col(_CENTS) + F.coalesce(F.col("o_cents"), F.lit(0))
    out = joined.withColumn(total, F.when(nn > 0, cents / 100)) if total else joined
    if count:
        out = out.withColumn(count, (F.col(_N) + F.coalesce(F.col("o_n"), F.lit(0))).cast("int"))
    return out.drop(_PART, _N, _NN, _CENTS, "o_n", "o_nn", "o_cents")


def running_gaming_totals(bets: DataFrame, partitions: int | None = None) -> DataFrame:
    """Each bet's recomputed bet counter and running gaming spend per player."""
    rows = bets.select("event_id", "player_id", "ts", "received_at", "bet_amount")
    out = running_totals(rows, "bet_amount", "total_gaming_spend", "session_count", partitions=partitions)
    return out.select("event_id", "player_id", "ts", "received_at", "bet_amount", "session_count",
                      "total_gaming_spend")


def running_fnb_totals(orders: DataFrame, partitions: int | None = None) -> DataFrame:
    """Each order's recomputed running F&B spend per player, voids included."""
    rows = orders.select("event_id", "player_id", "ts", "received_at", "spend_amount")
    out = running_totals(rows, "spend_amount", "total_fnb_spend", partitions=partitions)
    return out.select("event_id", "player_id", "ts", "received_at", "spend_amount", "total_fnb_spend")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect): the same totals as plain per-player windows.

RUNNING_GAMING_TOTALS_SQL = """SELECT event_id, player_id, ts, received_at, bet_amount,
  CAST(row_number() OVER w AS INTEGER) AS session_count,
  sum(CAST(round(bet_amount * 100) AS BIGINT)) OVER w / 100 AS total_gaming_spend
FROM bets WHERE ts IS NOT NULL
WINDOW w AS (PARTITION BY player_id ORDER BY ts, event_id, received_at ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

RUNNING_FNB_TOTALS_SQL = """SELECT event_id, player_id, ts, received_at, spend_amount,
  sum(CAST(round(spend_amount * 100) AS BIGINT)) OVER w / 100 AS total_fnb_spend
FROM fnb_orders WHERE ts IS NOT NULL
WINDOW w AS (PARTITION BY player_id ORDER BY ts, event_id, received_at ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""
