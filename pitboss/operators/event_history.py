"""One history of all events, merged from landed tables and the raw feed.

The same event may be delivered many times: redelivered by the broker, landed
and still in the feed, or backfilled. Deliveries with equal event_id are one
event, and its fields come from the first of them to arrive. They may also
disagree about player, time or amount; each such version is kept.

The versions of every event are stored with the number of their deliveries, so a
later merge adds to these counts and needs none of the earlier input. All steps
are aggregates that start on each task, so an id that a broken sender puts on
very many events doesn't end up in one task.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitboss import schemas
from pitboss.sources import feed, store

AMOUNTS = {"gaming": "bet_amount", "fnb": "spend_amount", "hotel": "charge_amount"}
HISTORY_COLUMNS = ("kind", "event_id", "player_id", "ts", "amount", "first_received_at", "deliveries", "versions")
# Where a message without event_id came from; nothing else tells such messages apart.
ORIGIN = ("partition", "offset")


def _fields(kind: str) -> list[str]:
    return [f.name for f in schemas.FEED_FIELDS[kind].fields]


def event_versions(deliveries: DataFrame, kind: str) -> DataFrame:
    """Deliveries of one kind, one row for each version of an event, with the source fields of its first delivery.

    deliveries: the kind's source fields, partition, offset (NULL for landed
    rows), first_received_at and deliveries, how many arrivals a row stands for.
    Rows without event_id are merged only if they are one and the same message.
    """
    version = ["event_id", *ORIGIN, "player_id", "ts", AMOUNTS[kind]]
    others = [c for c in _fields(kind) if c not in version]
    origin = {c: F.when(F.col("event_id").isNull(), F.col(c)) for c in ORIGIN}
    merged = deliveries.withColumns(origin).groupBy(*version).agg(
        F.min(F.struct("first_received_at", *others)).alias("first"), F.sum("deliveries").alias("deliveries"))
    return merged.select(*version, "first.*", "deliveries").select(*_fields(kind), *ORIGIN, "first_received_at", "deliveries")


def events_of(versions: DataFrame, kind: str) -> DataFrame:
    """One row per event: the source fields of its first delivery, first_received_at, deliveries and versions.

    Of deliveries that arrived together, the one with the least ts counts, then
    the least player_id, then the least amount, NULLs last.
    """
    def nulls_last(column: str) -> Column:
        return F.struct(F.col(column).isNull(), F.col(column))

    order = [nulls_last(c).alias(f"by_{c}") for c in ("ts", "player_id", AMOUNTS[kind])]
    fields = [c for c in _fields(kind) if c != "event_id"]
    merged = versions.where("event_id is not null").groupBy("event_id").agg(
        F.min(F.struct("first_received_at", *order, *fields)).alias("first"),
        F.sum("deliveries").alias("deliveries"), F.count(F.lit(1)).alias("versions"))
    return merged.select(*(F.col(c) if c == "event_id" else F.col(f"first.{c}") for c in _fields(kind)),
                         "first.first_received_at", "deliveries", "versions")


def merge_events(spark: SparkSession, root: str, landed: Mapping[str, DataFrame], messages: DataFrame) -> None:
    """Merge landed events (by kind) and the good messages of the feed into the history under `root`.

    `root/<kind>` then holds one row per event with all source fields, and
    `root/<kind>_versions` what the next merge starts from. Merging the same
    input again adds no event and changes none; only deliveries go up. A merge
    that fails leaves the stored tables as they were.
    """
    for kind in landed:
        fields = [F.col(c) for c in _fields(kind)]
        arrived = [F.col("received_at").alias("first_received_at"), F.lit(1).cast("long").alias("deliveries")]
        position = [F.lit(None).cast("int").alias("partition"), F.lit(None).cast("long").alias("offset")]
        rows = landed[kind].select(*fields, *position, *arrived).unionByName(
            feed.decode_messages(messages, kind).select(*fields, *ORIGIN, *arrived))
        if store.committed_snapshots(spark, f"{root}/{kind}_versions"):
            rows = rows.unionByName(store.read_latest(spark, f"{root}/{kind}_versions"))
        store.write_snapshot(event_versions(rows, kind), f"{root}/{kind}_versions")
        store.write_snapshot(events_of(store.read_latest(spark, f"{root}/{kind}_versions"), kind), f"{root}/{kind}")


def events_without_id(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """The good messages of one kind that name no event, set aside by the merges so far."""
    return store.read_latest(spark, f"{root}/{kind}_versions").where("event_id is null")


def event_history(spark: SparkSession, root: str) -> DataFrame:
    """Every event of all kinds once."""
    kinds = [store.read_latest(spark, f"{root}/{kind}").withColumn("kind", F.lit(kind)).withColumn("amount", F.col(amount))
             for kind, amount in AMOUNTS.items()]
    return reduce(DataFrame.unionAll, (events.select(*HISTORY_COLUMNS) for events in kinds))
