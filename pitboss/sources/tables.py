"""Readers for the landed tables and the floor dimension.

Tables live as Parquet under one folder, one `<name>.parquet` per table.
Readers select the declared columns by name, so extra columns in the files
are ignored and Parquet column pruning still applies downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitboss import schemas


def table_path(base_dir: str, name: str) -> str:
    """Path of one table under a table folder."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared columns, in declared order."""
    df = spark.read.parquet(table_path(base_dir, name))
    schema = schemas.TABLE_SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def bets(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "bets")


def fnb_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "fnb_orders")


def hotel_charges(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "hotel_charges")


def predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "predictions")


def offer_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "offer_log")


def chat_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "chat_messages")


def feed_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "feed_messages")


def floor_dimension(spark: SparkSession, path: str) -> DataFrame:
    """The floor's table dimension: one row per physical table, keyed by table_id.

    `path` is a Parquet file or folder holding table_id, game_type, table_x,
    table_y, limit_min and limit_max; rows are returned as stored.
    """
    df = spark.read.parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.FLOOR_TABLES.fields])


def floor_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return floor_dimension(spark, table_path(base_dir, "floor_tables"))


def stream_source_path(path: str) -> str:
    """A path the file stream source accepts for a table.

    The stream source lists a folder or a glob; a single Parquet file is
    turned into a one-file glob.
    """
    path = path.rstrip("/")
    if path.endswith(".parquet"):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_table_stream(spark: SparkSession, base_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a landed table as a stream with its declared schema."""
    reader = spark.readStream.schema(schemas.TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(base_dir, name)
    return reader.parquet(stream_source_path(path))
