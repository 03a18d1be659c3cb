"""Keeping tables in the shared folder, and the connected components of a link table."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitboss.session import job_dir, shared_dir


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries made and run here leave no shuffle files: Spark deletes them as each one ends, not when the driver next collects garbage."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def saved(df: DataFrame) -> DataFrame:
    """The same rows kept in the session's shared folder, free of their lineage."""
    shared_dir(df.sparkSession)
    with brief_shuffles(df.sparkSession):
        return df.select("*").checkpoint()


def stored(df: DataFrame, name: str) -> DataFrame:
    """The same rows written as Parquet to the shared folder: smaller than `saved` ones, and read by column."""
    path = job_dir(df.sparkSession, name)
    with brief_shuffles(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _hash_order(column: str) -> Column:
    return F.struct(F.xxhash64(column).alias("hash"), F.col(column).alias("node"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (columns a, b: long).

    component is the smallest node reachable. In each step every node moves to
    the neighbour (or itself) that comes first in hash order, and the links
    between the places reached are linked in turn, which shrinks long chains
    and stars alike by a constant factor. Links are pre-aggregated and joined,
    so no task holds a whole component. Links with a null end are ignored.
    """
    links = saved(links.where("a <> b").select("a", "b").distinct())
    moves = []
    while not links.isEmpty():
        ends = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = saved(ends.groupBy(F.col("a").alias("node")).agg(F.min(_hash_order("b")).alias("near"))
                     .select("node", F.least("near", _hash_order("node")).node.alias("to")))
        moves.append(step)
        links = saved(links.join(step.toDF("a", "to_a"), "a").join(step.toDF("b", "to_b"), "b").where("to_a <> to_b")
                      .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct())
    if not moves:
        return links.toDF("node", "component")
    places = moves[0].toDF("node", "root")
    for step in moves[1:]:
        places = (places.join(step.toDF("root", "next"), "root", "left")
                  .select("node", F.coalesce("next", "root").alias("root")))
    places = saved(places)
    smallest = places.groupBy("root").agg(F.min("node").alias("component"))
    return places.join(smallest, "root").select("node", "component")
