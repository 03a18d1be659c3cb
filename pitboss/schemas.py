"""Explicit schemas of the event feeds and the stored tables.

Every column is nullable: the feeds carry no constraints, and jobs must
tolerate missing fields rather than infer a schema from the data.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Fields of one gaming message, in feed order.
GAMING_FIELDS = _struct(
    ("event_id", StringType()),
    ("event_type", StringType()),
    ("player_id", StringType()),
    ("tier", StringType()),
    ("archetype", StringType()),
    ("game_type", StringType()),
    ("table_id", StringType()),
    ("table_x", DoubleType()),
    ("table_y", DoubleType()),
    ("limit_min", DoubleType()),
    ("limit_max", DoubleType()),
    ("bet_amount", DoubleType()),
    ("payout", DoubleType()),
    ("won", BooleanType()),
    ("session_count", IntegerType()),
    ("total_gaming_spend", DoubleType()),
    ("ts", TimestampType()),
)

FNB_FIELDS = _struct(
    ("event_id", StringType()),
    ("event_type", StringType()),
    ("player_id", StringType()),
    ("tier", StringType()),
    ("item", StringType()),
    ("spend_amount", DoubleType()),
    ("total_fnb_spend", DoubleType()),
    ("ts", TimestampType()),
)

HOTEL_FIELDS = _struct(
    ("event_id", StringType()),
    ("event_type", StringType()),
    ("player_id", StringType()),
    ("tier", StringType()),
    ("action", StringType()),
    ("charge_amount", DoubleType()),
    ("ts", TimestampType()),
)

FEED_FIELDS = {"gaming": GAMING_FIELDS, "fnb": FNB_FIELDS, "hotel": HOTEL_FIELDS}


def _with_arrival(fields: StructType) -> StructType:
    return StructType(list(fields.fields) + [StructField("received_at", TimestampType(), True)])


# Landed event tables: the feed fields plus the broker arrival time.
BETS = _with_arrival(GAMING_FIELDS)
FNB_ORDERS = _with_arrival(FNB_FIELDS)
HOTEL_CHARGES = _with_arrival(HOTEL_FIELDS)

FLOOR_TABLES = _struct(
    ("table_id", StringType()),
    ("game_type", StringType()),
    ("table_x", DoubleType()),
    ("table_y", DoubleType()),
    ("limit_min", DoubleType()),
    ("limit_max", DoubleType()),
)

PREDICTIONS = _struct(
    ("player_id", StringType()),
    ("next_best_game", StringType()),
    ("churn_probability", DoubleType()),
    ("offer_sensitivity", StringType()),
    ("high_roller_score", DoubleType()),
    ("high_roller_trajectory", BooleanType()),
    ("ts", TimestampType()),
)

OFFER_LOG = _struct(
    ("offer_id", StringType()),
    ("player_id", StringType()),
    ("action_type", StringType()),
    ("offer_type", StringType()),
    ("offer_value", DoubleType()),
    ("sent_at", TimestampType()),
)

CHAT_MESSAGES = _struct(
    ("session_id", StringType()),
    ("message_index", IntegerType()),
    ("role", StringType()),
    ("content", StringType()),
    ("sql_text", StringType()),
    ("result_json", StringType()),
    ("created_at", TimestampType()),
)

FEED_MESSAGES = _struct(
    ("topic", StringType()),
    ("partition", IntegerType()),
    ("offset", LongType()),
    ("received_at", TimestampType()),
    ("value", StringType()),
)

TABLE_SCHEMAS = {
    "bets": BETS,
    "fnb_orders": FNB_ORDERS,
    "hotel_charges": HOTEL_CHARGES,
    "floor_tables": FLOOR_TABLES,
    "predictions": PREDICTIONS,
    "offer_log": OFFER_LOG,
    "chat_messages": CHAT_MESSAGES,
    "feed_messages": FEED_MESSAGES,
}
