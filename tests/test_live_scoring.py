"""The scoring loop over several cycles and a restart, models for changed event files, and live stores after many cycles."""

from __future__ import annotations

import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from pitboss import schemas
from pitboss.sources import store
FEEDS = ("bets", "fnb_orders", "hotel_charges")


def _land(source_dir: str, landing: str, files: range, of: int = 4) -> None:
    """Add some of the files into which each table's rows are split in order of their arrival."""
    for name in FEEDS:
        rows = pd.read_parquet(f"{source_dir}/{name}.parquet").sort_values("received_at", kind="stable")
        os.makedirs(f"{landing}/{name}.parquet", exist_ok=True)
        for i in files:
            rows.iloc[i * len(rows) // of:(i + 1) * len(rows) // of].to_parquet(f"{landing}/{name}.parquet/part-{i:02d}.parquet", index=False)


def _streams(spark, landing: str):
    return tuple(spark.readStream.schema(schemas.TABLE_SCHEMAS[n]).option("maxFilesPerTrigger", "1").parquet(f"{landing}/{n}.parquet") for n in FEEDS)


def _rows(df, *without: str) -> list[str]:
    return sorted(map(str, df.drop(*without).collect()))


def test_old_versions_are_neither_read_nor_kept(spark, monkeypatch):
    path, looked_at = tempfile.mkdtemp(prefix="pitboss-store-"), []
    # Folders of earlier runs: the store must not look into them, nor remove them.
    for i in range(3000):
        os.makedirs(f"{path}/batch={i:012d}")
    row = spark.range(1).withColumn("value", F.lit(0))
    store.write_version(row, path, 3000)
    store.compact(spark, path, ["id"], 3000)
    committed = store.is_committed
    monkeypatch.setattr(store, "is_committed", lambda spark, folder: looked_at.append(folder) or committed(spark, folder))
    for i in range(3001, 3013):
        store.write_version(row.withColumn("value", F.lit(i)), path, i)
        if i % 4 == 0:
            store.compact(spark, path, ["id"], i)
        looked_at.clear()
        assert store.read_current(spark, path, ["id"]).first().value == i
        assert len(looked_at) <= 5
    left = [name for name in sorted(os.listdir(path)) if not name < "batch=000000003000" or name.startswith("base=")]
    assert left == ["base=000000003008", "base=000000003012", *(f"batch={i:012d}" for i in range(3009, 3013))]
    assert len(os.listdir(path)) == 3000 + len(left)


def test_old_reports_of_the_same_process_are_removed(spark):
    path = tempfile.mkdtemp(prefix="pitboss-reports-")
    first = store.write_snapshot(spark.range(1), path)
    for i in range(4):
        store.write_snapshot(spark.range(i), path, keep=2)
    assert store.committed_snapshots(spark, path)[0].endswith(first.rsplit("/", 1)[1])
    assert len(os.listdir(path)) == 3 and store.read_latest(spark, path).count() == 3
