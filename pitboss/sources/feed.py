"""Raw broker feed: decoding typed events, quarantining bad messages, publishing.

Each feed message carries one JSON object in `value`. Decoding uses a fixed
schema per topic. A message is bad when `value` is not one complete JSON
object, when a present, non-null field cannot be read as its declared type
(text where a number or boolean belongs, a fractional counter, a number too
large for a double), or when `ts` is not an ISO-8601 date and time. Missing fields and JSON nulls give NULL;
unknown fields are ignored. Redeliveries are not merged.

Bad messages are never dropped silently: `quarantine_bad_messages` returns
each with its position, raw text and a reason, and every message lands in
exactly one decoded output or the quarantine.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from pitboss import schemas

TOPICS = ("gaming", "fnb", "hotel")
POSITION = ("partition", "offset", "received_at")

# ISO-8601 date and time, optional fraction and zone offset ('Z' or +hh:mm).
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$"

# Timestamp format for published messages: microseconds and a UTC offset.
PUBLISH_TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_CORRUPT = "_corrupt"


def _schemas(topic: str) -> tuple[StructType, StructType]:
    """(text schema, typed schema) of a topic; the typed one keeps the raw
    message in `_corrupt` when it cannot be read, and reads `ts` as text."""
    fields = schemas.FEED_FIELDS[topic]
    text = StructType([StructField(f.name, StringType(), True) for f in fields])
    typed = StructType([StructField(f.name, StringType() if f.name == "ts" else f.dataType, True)
                        for f in fields] + [StructField(_CORRUPT, StringType(), True)])
    return text, typed


def _parse(topic: str) -> Column:
    _, typed = _schemas(topic)
    return F.from_json("value", typed, {
        "mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT,
        "allowNonNumericNumbers": "false", "allowSingleQuotes": "false"})


def _ts(parsed: Column) -> Column:
    return parsed["ts"].try_cast("timestamp")


def _detail(topic: str) -> Column:
    """Which part of an unreadable message is wrong (parsed again as text only
    for those messages)."""
    text, _ = _schemas(topic)
    raw = F.from_json("value", text)
    typed = _parse(topic)
    detail = F.when(F.json_object_keys("value").isNull(), F.lit("value is not one JSON object"))
    for field in schemas.FEED_FIELDS[topic].fields:
        if field.name != "ts" and not isinstance(field.dataType, StringType):
            wrong = raw[field.name].isNotNull() & typed[field.name].isNull()
            if isinstance(field.dataType, DoubleType):
                wrong = wrong | (F.abs(typed[field.name]) == float("inf"))
            detail = detail.when(wrong, F.lit(f"{field.name} is not a {field.dataType.simpleString()}"))
    return detail.otherwise(F.lit("a field cannot be read as its declared type"))


def _reason(topic: str, parsed: Column) -> Column:
    """Why a message of `topic` is bad; NULL when it is good."""
    bad_ts = parsed["ts"].isNotNull() & (~parsed["ts"].rlike(ISO_DATETIME) | _ts(parsed).isNull())

    def length(end: str) -> Column:
        return F.coalesce(F.json_array_length(F.concat(F.lit("["), F.col("value"), F.lit(end))), F.lit(0))

    # More text after the object, or another object, makes the list invalid or longer. Where that text closes
    # the list itself, nothing behind it is read, and one more entry doesn't count.
    one_object = (length("]") == 1) & (length(",0]") == 2)
    infinite = reduce(or_, (F.coalesce(F.abs(parsed[f.name]) == float("inf"), F.lit(False))
                            for f in schemas.FEED_FIELDS[topic].fields if isinstance(f.dataType, DoubleType)))
    return (
        F.when(parsed.isNull(), F.lit("value is empty"))
        .when(~one_object, F.lit("value is not one JSON object"))
        .when(parsed[_CORRUPT].isNotNull() | infinite, _detail(topic))
        .when(bad_ts, F.lit("ts is not an ISO-8601 date and time"))
    )


def parse_topic(messages: DataFrame, topic: str) -> DataFrame:
    """Messages of one topic with their typed parse `_m` and `reason` (NULL when good).

    One JSON parse per message: a typed parse that also flags unreadable input.
    The parse sits in a generator: a filter on a generator's output is not
    pushed below it, so later filters on `reason` do not parse again.
    """
    parsed = messages.where(F.col("topic") == topic).select(
        "topic", *POSITION, "value", F.explode(F.array(_parse(topic))).alias("_m"))
    return parsed.withColumn("reason", _reason(topic, F.col("_m")))


def typed_rows(parsed: DataFrame, topic: str) -> DataFrame:
    """The good rows of `parse_topic` output as typed events."""
    fields = [
        (_ts(F.col("_m")) if f.name == "ts" else F.col("_m")[f.name]).alias(f.name)
        for f in schemas.FEED_FIELDS[topic].fields
    ]
    return parsed.where(F.col("reason").isNull()).select(*POSITION, *fields)


def decode_messages(messages: DataFrame, topic: str) -> DataFrame:
    """Good messages of one topic as typed rows, with partition, offset and received_at."""
    return typed_rows(parse_topic(messages, topic), topic)


def decode_gaming_messages(messages: DataFrame) -> DataFrame:
    return decode_messages(messages, "gaming")


def decode_fnb_messages(messages: DataFrame) -> DataFrame:
    return decode_messages(messages, "fnb")


def decode_hotel_messages(messages: DataFrame) -> DataFrame:
    return decode_messages(messages, "hotel")


def classify_messages(messages: DataFrame) -> DataFrame:
    """Every message with `reason`: why no decoder accepts it, NULL when one does.

    One pass over the feed, and each message is parsed only with its own
    topic's schema (the conditional skips the others); messages of unknown
    topics are flagged too.
    """
    reason = F.when(F.col("topic").isNull() | ~F.col("topic").isin(*TOPICS), F.lit("unknown topic"))
    for topic in TOPICS:
        reason = reason.when(F.col("topic") == topic, _reason(topic, _parse(topic)))
    # Computed inside a generator so filters on `reason` do not re-evaluate it.
    return messages.select("topic", *POSITION, "value", F.explode(F.array(reason)).alias("reason"))


def quarantine_bad_messages(messages: DataFrame) -> DataFrame:
    """Every message no decoder accepts, with position, raw text and a reason."""
    return classify_messages(messages).where(F.col("reason").isNotNull())


def feed_ledger(messages: DataFrame) -> DataFrame:
    """One row per message: topic, partition, offset and 'decoded' or 'quarantined'."""
    outcome = F.when(F.col("reason").isNull(), F.lit("decoded")).otherwise(F.lit("quarantined"))
    return classify_messages(messages).select("topic", "partition", "offset", outcome.alias("outcome"))


def to_feed_messages(events: DataFrame, topic: str) -> DataFrame:
    """Events of one kind as unkeyed feed messages: topic, event_id, JSON value.

    The value holds the event's source fields (all but received_at) by name,
    with `ts` in ISO-8601 with microseconds and a UTC offset; NULL fields are
    omitted.
    """
    fields = [f.name for f in schemas.FEED_FIELDS[topic].fields]
    value = F.to_json(F.struct(*[F.col(c) for c in fields]), {"timestampFormat": PUBLISH_TS_FORMAT})
    return events.select(F.lit(topic).alias("topic"), "event_id", value.alias("value"))


def publish_event_feed(bets: DataFrame, orders: DataFrame, charges: DataFrame) -> DataFrame:
    """All event history as feed messages, one topic per kind, repeats included."""
    return (
        to_feed_messages(bets, "gaming")
        .unionByName(to_feed_messages(orders, "fnb"))
        .unionByName(to_feed_messages(charges, "hotel"))
    )


def write_feed(messages: DataFrame, destination: str, fmt: str = "text", options: dict | None = None) -> None:
    """Write feed messages to one destination per topic, with no message key.

    `fmt="kafka"` publishes `value` to the topic named in each row (the Kafka
    connector must be on the classpath and `kafka.bootstrap.servers` set in
    `options`). Any file format writes one folder per topic under
    `destination`, holding the JSON values as lines of text.
    """
    options = dict(options or {})
    if fmt == "kafka":
        (messages.select("topic", F.col("value").cast("binary").alias("value"))
         .write.format("kafka").options(**options).save())
        return
    (messages.select("topic", "value").write.mode("overwrite").partitionBy("topic")
     .format(fmt).options(**options).save(destination))


def read_event_stream(spark, destination: str, topic: str, fmt: str = "text", options: dict | None = None) -> DataFrame:
    """Subscribe to one topic's messages as a stream of (value) rows.

    With `fmt="kafka"` this subscribes to the topic (from `startingOffsets`,
    by default the latest); file formats stream the topic's folder.
    """
    options = dict(options or {})
    if fmt == "kafka":
        options.setdefault("subscribe", topic)
        options.setdefault("startingOffsets", "latest")
        return (spark.readStream.format("kafka").options(**options).load()
                .select(F.lit(topic).alias("topic"), F.col("partition"), F.col("offset"),
                        F.col("timestamp").alias("received_at"), F.col("value").cast("string").alias("value")))
    return spark.readStream.format(fmt).options(**options).load(f"{destination.rstrip('/')}/topic={topic}")


EVENT_TABLES = {"gaming": "bets", "fnb": "fnb_orders", "hotel": "hotel_charges"}


def read_events(spark, kind: str, path: str | None = None, fmt: str = "parquet",
                options: dict | None = None, streaming: bool = False) -> DataFrame:
    """Typed events of one kind ('gaming', 'fnb' or 'hotel'), as a batch or a stream.

    * `parquet`: the landed event table at `path`, with its declared schema;
    * `kafka`: the topic named after the kind (from the latest offset unless
      `startingOffsets` says otherwise), decoded with `decode_messages`;
    * `text`: files of one JSON message per line at `path`, decoded likewise.

    Decoded rows carry `received_at` (the broker time, or the read time for
    files); undecodable messages are left out here and kept by
    `quarantine_bad_messages` on the raw messages.
    """
    if kind not in EVENT_TABLES:
        raise ValueError(f"unknown event kind {kind!r}")
    options = dict(options or {})
    reader = spark.readStream if streaming else spark.read
    if fmt == "parquet":
        return reader.schema(schemas.TABLE_SCHEMAS[EVENT_TABLES[kind]]).options(**options).parquet(path)
    if fmt == "kafka":
        options.setdefault("subscribe", kind)
        if streaming:
            options.setdefault("startingOffsets", "latest")
        raw = reader.format("kafka").options(**options).load()
        messages = raw.select(F.lit(kind).alias("topic"), F.col("partition"), F.col("offset"),
                              F.col("timestamp").alias("received_at"), F.col("value").cast("string").alias("value"))
    elif fmt == "text":
        raw = reader.format("text").options(**options).load(path)
        messages = raw.select(F.lit(kind).alias("topic"), F.lit(None).cast("int").alias("partition"),
                              F.lit(None).cast("long").alias("offset"),
                              F.current_timestamp().alias("received_at"), F.col("value"))
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    decoded = decode_messages(messages, kind)
    return decoded.select(*[f.name for f in schemas.TABLE_SCHEMAS[EVENT_TABLES[kind]].fields])
