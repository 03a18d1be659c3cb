"""Continuous, restartable landing of the raw feed.

The feed is read as a stream (a Kafka subscription in a live deployment, or
the landed message table). Each micro-batch is classified once, then written
to four stores: typed gaming, F&B and hotel events, and the quarantine of
undecodable messages, plus a ledger with one outcome per message. Every
store is written as `batch=<id>` folders in overwrite mode, so a retried
micro-batch rewrites its own output and a restart from the checkpoint leaves
each message exactly once.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitboss.sources import feed, store
from pitboss.streaming.views import DRAIN

OUTPUTS = ("gaming", "fnb", "hotel", "quarantine", "ledger")


def ingest_batch(messages: DataFrame, batch_id: int, root: str) -> None:
    """Decode one micro-batch of feed messages into the typed and quarantine stores.

    Each message is parsed once, with its own topic's schema; the typed rows,
    the quarantine and the ledger all come from that parse.
    """
    messages = messages.persist()
    parsed = {}
    try:
        bad = messages.where(F.col("topic").isNull() | ~F.col("topic").isin(*feed.TOPICS)).select(
            "topic", *feed.POSITION, "value", F.lit("unknown topic").alias("reason"))
        for topic in feed.TOPICS:
            parsed[topic] = feed.parse_topic(messages, topic).persist()
            store.write_version(feed.typed_rows(parsed[topic], topic), f"{root}/{topic}", batch_id)
            bad = bad.unionByName(parsed[topic].where(F.col("reason").isNotNull()).drop("_m"))
        store.write_version(bad, f"{root}/quarantine", batch_id)
        ledger = messages.where(F.col("topic").isNull() | ~F.col("topic").isin(*feed.TOPICS)).select(
            "topic", "partition", "offset", F.lit("quarantined").alias("outcome"))
        outcome = F.when(F.col("reason").isNull(), F.lit("decoded")).otherwise(F.lit("quarantined"))
        for topic in feed.TOPICS:
            ledger = ledger.unionByName(parsed[topic].select("topic", "partition", "offset", outcome.alias("outcome")))
        store.write_version(ledger, f"{root}/ledger", batch_id)
    finally:
        for df in parsed.values():
            df.unpersist()
        messages.unpersist()


def run_ingest(messages: DataFrame, root: str, trigger: Mapping | None = None) -> StreamingQuery:
    """Start landing a stream of feed messages under `root`."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(batch, batch_id, root)

    writer = messages.writeStream.option("checkpointLocation", f"{root}/_checkpoint").foreachBatch(handle)
    return writer.trigger(**dict(trigger or DRAIN)).start()


def landed(spark: SparkSession, root: str, output: str) -> DataFrame:
    """All rows landed so far in one output store (a replayed batch counts once)."""
    if output not in OUTPUTS:
        raise ValueError(f"unknown output {output!r}")
    path = f"{root}/{output}"
    if not store.committed_versions(spark, path):
        return None
    return spark.read.option("basePath", path).parquet(f"{path}/{store.BATCH_COLUMN}=*").drop(store.BATCH_COLUMN)
