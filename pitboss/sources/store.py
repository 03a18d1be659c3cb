"""Stored tables: prediction snapshots, compacted stores and report views.

Plain Parquet folders cannot be updated in place, so a store that is
replaced as a whole (predictions, the chat message store) is written as a
new snapshot folder `snapshot=<sortable id>` beside the earlier ones. Spark
writes a `_SUCCESS` marker when a snapshot's write commits; readers take the
newest committed snapshot, so a failed or half-written replacement never
hides the previous rows.

Readers look for the newest committed folder first and never at what it
replaces, so they don't slow down as a live store ages. A live process also
removes what it wrote itself and has since replaced, except for the newest few
folders, which may still be being read. What other runs wrote stays for a
retention job.
"""

from __future__ import annotations

import re
import time
import uuid
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitboss import schemas

SNAPSHOT_PREFIX = "snapshot="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Whether a folder's write has finished."""
    fs, path = _fs(spark, f"{folder}/_SUCCESS")
    return bool(fs.exists(path))


def _folders(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """The folders under `path` whose names begin with `prefix`, committed or not, newest first."""
    fs, root = _fs(spark, path)
    if not fs.exists(root):
        return []
    # One text with all paths: asking the JVM for each folder takes seconds where there are thousands.
    jvm = spark.sparkContext._jvm
    listed = jvm.scala.runtime.ScalaRunTime.stringOf(jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(fs.listStatus(root)))
    names = re.findall(rf"/({re.escape(prefix)}[\w-]+)(?=, |\)$)", listed)
    return [f"{path.rstrip('/')}/{name}" for name in sorted(names, reverse=True)]


def committed_snapshots(spark: SparkSession, path: str) -> list[str]:
    """Paths of the committed snapshots under `path`, oldest first."""
    return [f for f in reversed(_folders(spark, path, SNAPSHOT_PREFIX)) if is_committed(spark, f)]


# Folders that this process made, oldest first, by store: only these are ever removed.
_MADE: dict[str, list[str]] = defaultdict(list)


def _retire(spark: SparkSession, path: str, folders: list[str]) -> None:
    for folder in folders:
        fs, target = _fs(spark, folder)
        fs.delete(target, True)
        _MADE[path].remove(folder)


def _new_snapshot(path: str) -> str:
    stamp = f"{int(time.time() * 1000):015d}"
    return f"{path.rstrip('/')}/{SNAPSHOT_PREFIX}{stamp}-{uuid.uuid4().hex[:8]}"


def write_snapshot(df: DataFrame, path: str, keep: int | None = None) -> str:
    """Write `df` as the newest snapshot under `path`; returns its folder.

    With `keep`, of the snapshots that this process wrote only so many newest stay.
    """
    target = _new_snapshot(path)
    df.write.mode("errorifexists").parquet(target)
    if keep:
        _MADE[path].append(target)
        _retire(df.sparkSession, path, _MADE[path][:-keep])
    return target


def read_latest(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """The newest committed snapshot under `path` (empty with `schema` when none)."""
    newest = next((f for f in _folders(spark, path, SNAPSHOT_PREFIX) if is_committed(spark, f)), None)
    if newest is None:
        if schema is None:
            raise FileNotFoundError(f"no committed snapshot under {path}")
        return spark.createDataFrame([], schema)
    return spark.read.parquet(newest)


def replace_predictions(batch: DataFrame, path: str) -> bool:
    """Store a batch of player scores as the current predictions.

    An empty batch leaves the stored rows in place (returns False). Writing
    the same batch twice stores the same rows.
    """
    if batch.isEmpty():
        return False
    cols = [f.name for f in schemas.PREDICTIONS.fields]
    write_snapshot(batch.select(*cols), path)
    return True


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """The current stored predictions, one row per player."""
    return read_latest(spark, path, schemas.PREDICTIONS)


def register_views(spark: SparkSession, relations: dict[str, DataFrame]) -> list[str]:
    """Make each relation queryable by name in `spark.sql`; returns the names."""
    for name, df in relations.items():
        df.createOrReplaceTempView(name)
    return sorted(relations)


# --- versioned stores written by streaming micro-batches ----------------------------
#
# A micro-batch writes the rows it changed to `path/batch=<id>` in overwrite
# mode, so a replayed batch rewrites the same folder and is safe to repeat.
# The current table is the newest version of every key. Rows may carry a
# `_present` flag; a False row removes its key from the current table.
#
# Every so often the current table is compacted into `path/base=<id>`; readers
# start from the newest committed base and add only later versions, so read
# cost does not grow with the number of micro-batches. Stores keyed by player
# are also partitioned by a hash bucket of the player, so a micro-batch reads
# only the buckets of the players it touched. BUCKETS is a tuning knob: raise
# it with the size of the stores so each bucket stays a few hundred MB. Every
# folder names the count it was written with, so older data stays readable.
#
# Micro-batch N reads only what was committed before it, and its own versions
# where it says so. A retry therefore sees what its first attempt saw, and no
# write replaces a folder that it reads.

BATCH_COLUMN = "batch"
BASE_PREFIX = "base="
BUCKET_COLUMN = "bucket"
BUCKETS_COLUMN = "buckets"
BUCKETS = 16


def bucket_of(key: str, buckets: int | None = None):
    """The store bucket of a key column."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets or BUCKETS)).cast("int")


def _write_bucketed(df: DataFrame, path: str, name: str, bucket_key: str | None, buckets: int | None) -> None:
    target = f"{path.rstrip('/')}/{name}"
    fs, folder = _fs(df.sparkSession, target)
    if not fs.exists(folder):
        _MADE[path].append(target)
    if bucket_key is None:
        df.write.mode("overwrite").parquet(target)
        return
    # Rebalancing gathers small buckets into few files and splits large ones over several tasks.
    bucketed = df.withColumn(BUCKETS_COLUMN, F.lit(buckets or BUCKETS)).withColumn(BUCKET_COLUMN, bucket_of(bucket_key, buckets))
    (bucketed.hint("rebalance", BUCKET_COLUMN)
     .write.mode("overwrite").partitionBy(BUCKETS_COLUMN, BUCKET_COLUMN).parquet(target))


def write_version(df: DataFrame, path: str, batch_id: int, bucket_key: str | None = None,
                  buckets: int | None = None) -> None:
    """Write the rows a micro-batch changed as version `batch_id` of a store."""
    _write_bucketed(df, path, f"{BATCH_COLUMN}={int(batch_id):012d}", bucket_key, buckets)


def _id(folder: str) -> int:
    return int(folder.rsplit("=", 1)[1])


def _has_data(spark: SparkSession, folder: str) -> bool:
    """Whether a committed folder holds any rows; an empty micro-batch leaves no schema to read."""
    fs, path = _fs(spark, folder)
    return any(not s.getPath().getName().startswith(("_", ".")) for s in fs.listStatus(path))


def committed_versions(spark: SparkSession, path: str) -> list[str]:
    """The version folders of a versioned store whose writes committed."""
    return [f for f in reversed(_folders(spark, path, f"{BATCH_COLUMN}=")) if is_committed(spark, f)]


def _touched_buckets(spark: SparkSession, folders: list[str], touched: DataFrame) -> Column:
    """Whether a row lies in a bucket of the `touched` keys, for every bucket count in use."""
    fs, _ = _fs(spark, folders[0])
    prefix, counts = f"{BUCKETS_COLUMN}=", set()
    for folder in folders:
        names = [s.getPath().getName() for s in fs.listStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder))]
        counts |= {int(name[len(prefix):]) for name in names if name.startswith(prefix)}
    within = F.lit(False)
    for count in sorted(counts):
        used = [row[0] for row in touched.select(bucket_of(touched.columns[0], count)).distinct().collect()]
        within = within | ((F.col(BUCKETS_COLUMN) == count) & F.col(BUCKET_COLUMN).isin(used))
    return within


def read_current(spark: SparkSession, path: str, key: list[str], schema=None, touched: DataFrame | None = None,
                 batch_id: int | None = None, with_own: bool = False) -> DataFrame:
    """The newest version of every key in a versioned store, tombstones removed.

    `touched`, a table of bucketing keys, restricts the read to their buckets
    (partition pruning). With `batch_id`, only what micro-batches before it
    committed is read, and with `with_own` also its own version.
    """
    limit = float("inf") if batch_id is None else batch_id
    # Only the newest usable base and what came after it are looked at, however many older folders there are.
    base = next((f for f in _folders(spark, path, BASE_PREFIX) if _id(f) < limit and is_committed(spark, f)), None)
    base_id = _id(base) if base else -1
    versions = [f for f in _folders(spark, path, f"{BATCH_COLUMN}=")
                if _id(f) > base_id and (_id(f) < limit or with_own and _id(f) == limit)]
    versions = [f for f in reversed(versions) if is_committed(spark, f) and _has_data(spark, f)]
    parts, folders = [], list(versions)
    if base and _has_data(spark, base):
        folders.append(base)
        parts.append(spark.read.option("basePath", base).parquet(base).withColumn(BATCH_COLUMN, F.lit(base_id).cast("long")))
    if versions:
        later = spark.read.option("basePath", path).parquet(*versions)
        parts.append(later.withColumn(BATCH_COLUMN, F.col(BATCH_COLUMN).cast("long")))
    if not parts:
        if schema is None:
            raise FileNotFoundError(f"no versions under {path}")
        return spark.createDataFrame([], schema)
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1], allowMissingColumns=True)
    if touched is not None and BUCKET_COLUMN in rows.columns:
        rows = rows.where(_touched_buckets(spark, folders, touched))
    newest = Window.partitionBy(*key).orderBy(F.col(BATCH_COLUMN).desc())
    current = rows.withColumn("_v", F.row_number().over(newest)).where(F.col("_v") == 1).drop("_v", BATCH_COLUMN)
    if "_present" in current.columns:
        # Rows of a compacted base carry no flag: they are all present.
        current = current.where(F.coalesce(F.col("_present"), F.lit(True))).drop("_present")
    return current.drop(BUCKET_COLUMN, BUCKETS_COLUMN)


def compact(spark: SparkSession, path: str, key: list[str], batch_id: int, bucket_key: str | None = None,
            buckets: int | None = None) -> None:
    """Write the current table as of `batch_id` as a new base of the store.

    Safe to repeat: a retried compaction rewrites the same base folder, and
    readers use a base only once its write has committed. The previous base and
    all that followed it stay, for readers that began before; what this process
    wrote before that base is removed.
    """
    previous = next((_id(f) for f in _folders(spark, path, BASE_PREFIX) if _id(f) < batch_id and is_committed(spark, f)), None)
    current = read_current(spark, path, key, batch_id=batch_id, with_own=True)
    _write_bucketed(current, path, f"{BASE_PREFIX}{int(batch_id):012d}", bucket_key, buckets)
    if previous is not None:
        _retire(spark, path, [f for f in _MADE[path] if _id(f) < previous or _id(f) == previous and f"/{BATCH_COLUMN}=" in f])
