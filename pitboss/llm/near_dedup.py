"""Near-duplicate documents: HyperMinHash sketches, banding, exact confirmation.

Each document becomes a set of distinct five-word shingles. The set is sketched
in 256 buckets; a bucket keeps the leading-zero count and ten mantissa bits of
its smallest hash in 16 bits. Documents that agree in a band of seven registers
are candidates, a collision-corrected Jaccard estimate drops the hopeless ones,
and the rest are compared on their full shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitboss.llm.expressions import small
from pitboss.llm.graph import connected_components, saved
from pitboss.llm.words import constants, distinct, mix, shingles, split_words

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
VALUE_BITS = 64 - BUCKET_BITS
MANTISSA_BITS = 10
BAND_ROWS = 7
BANDS = BUCKETS // BAND_ROWS
SIMILARITY_PERCENT = 85
# Width of the band below the threshold, in standard deviations of the estimate, that still gets the exact check.
ESTIMATE_SLACK = 4.5
# How many documents of an undecided bucket are compared with the others in the second pass; each later pass takes as many times more.
HUBS = 256
# Members of a bucket that one task compares with up to HUBS hubs at once.
MEMBERS_AT_ONCE = 512
# Up to so many document ids are broadcast to pick the texts that need comparing.
MAX_BROADCAST_IDS = 1_000_000

SKETCH_SCHEMA = "doc_id long, n_shingles long, digest binary, registers binary"


def registers_of(minima: np.ndarray, filled: np.ndarray) -> np.ndarray:
    """16-bit registers (leading zeros, mantissa) from each bucket's smallest value.

    minima, filled: one row per document, one column per bucket. An empty bucket
    borrows from a bucket picked by a fixed rule, so that equal sets stay equal
    and small sets still fill every band.
    """
    minima, filled = minima.copy(), filled.copy()
    original, source = filled.copy(), minima.copy()
    rows, cols = np.nonzero(~filled & filled.any(axis=1, keepdims=True))
    attempt = np.uint64(0)
    while len(rows):
        attempt += np.uint64(1)
        pick = (mix(cols.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + attempt) % np.uint64(BUCKETS)).astype(np.int64)
        found = original[rows, pick]
        minima[rows[found], cols[found]] = source[rows[found], pick[found]]
        rows, cols = rows[~found], cols[~found]
    fraction, exponent = np.frexp(minima.astype(np.float64) + 1.0)
    zeros = np.clip(VALUE_BITS + 1 - exponent, 0, VALUE_BITS)
    mantissa = ((fraction * 2 - 1) * (1 << MANTISSA_BITS)).astype(np.int64)
    return (zeros << MANTISSA_BITS | mantissa).astype(np.uint16)


def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """doc_id, text to SKETCH_SCHEMA; the digest identifies the exact shingle set."""
    edges = np.arange(BUCKETS, dtype=np.uint64) << np.uint64(VALUE_BITS)
    for batch in batches:
        for words in split_words(batch.column(1)):
            values, first = shingles(words)
            n = len(first) - 1
            sizes, digests = np.zeros(n, np.int64), [b""] * n
            minima, filled = np.zeros((n, BUCKETS), np.uint64), np.zeros((n, BUCKETS), bool)
            for i in np.flatnonzero(np.diff(first)):
                own = distinct(values[first[i]:first[i + 1]])
                sizes[i] = len(own)
                digests[i] = hashlib.blake2b(own.tobytes(), digest_size=16).digest()
                at = np.searchsorted(own, edges)
                smallest = own[np.minimum(at, len(own) - 1)]
                filled[i] = (at < len(own)) & (smallest >> np.uint64(VALUE_BITS) == np.arange(BUCKETS, dtype=np.uint64))
                minima[i] = smallest & np.uint64((1 << VALUE_BITS) - 1)
            sketches = registers_of(minima, filled)
            yield pa.record_batch([batch.column(0).slice(words.row, n), pa.array(sizes), pa.array(digests, pa.binary()),
                                   pa.array([x.tobytes() for x in sketches], pa.binary())],
                                  names=["doc_id", "n_shingles", "digest", "registers"])


def register_matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, BUCKETS)


def band_keys(registers: np.ndarray) -> np.ndarray:
    """The hash of each band of registers, one row for each document."""
    rows = registers[:, :BANDS * BAND_ROWS].reshape(-1, BANDS, BAND_ROWS).astype(np.uint64)
    keys = mix(((rows + np.uint64(1)) * constants(BAND_ROWS, seed=3)).sum(axis=2, dtype=np.uint64) + constants(BANDS, seed=4))
    return keys.view(np.int64)


def band_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """doc_id, registers to one (band, doc_id) row for each band."""
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = band_keys(register_matrix(batch.column(1)))
        yield pa.record_batch([pa.array(keys.ravel()), batch.column(0).take(pa.array(np.repeat(np.arange(len(keys)), BANDS)))],
                              names=["band", "doc_id"])


def estimate_jaccard(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Jaccard estimates of sketch pairs (rows of a and b), less the expected chance collisions.

    Registers of unrelated buckets show how often leading zeros agree by
    chance; such a pair then also agrees in its mantissa once in 2^10.
    """
    zeros_a, zeros_b = a >> MANTISSA_BITS, np.roll(b, 1, axis=1) >> MANTISSA_BITS
    chance = (zeros_a == zeros_b).mean(axis=1) / (1 << MANTISSA_BITS)
    return ((a == b).mean(axis=1) - chance) / (1 - chance)


def hopeful(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, percent: int) -> np.ndarray:
    """Whether set sizes and sketches leave the wanted similarity possible."""
    wanted = percent / 100
    smaller, larger = np.minimum(size_a, size_b), np.maximum(size_a, size_b)
    slack = ESTIMATE_SLACK * np.sqrt(wanted * (1 - wanted) / np.minimum(smaller, BUCKETS))
    return (100 * smaller >= percent * larger) & (estimate_jaccard(a, b) >= wanted - slack)


def _promising(percent: int):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (register_matrix(batch.column(c)) for c in ("registers", "hub_registers"))
                sizes = (batch.column(c).to_numpy() for c in ("n_shingles", "hub_shingles"))
                yield batch.select(["doc_id", "hub"]).filter(pa.array(hopeful(a, b, *sizes, percent)))
    return keep


def _shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    for words in split_words(texts):
        values, first = shingles(words)
        for i in range(len(first) - 1):
            yield distinct(values[first[i]:first[i + 1]])


class _Sets:
    """Shingle sets of the texts of a column, each built when first asked for."""

    def __init__(self, texts: pa.Array):
        self.texts, self.known = texts, {}

    def __getitem__(self, i: int) -> np.ndarray:
        if i not in self.known:
            self.known[i] = next(_shingle_sets(self.texts.slice(i, 1)))
        return self.known[i]


def is_similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= percent * (len(a) + len(b) - both)


def _links_in_bucket(percent: int):
    """Links between a bucket's members and its later hubs of other components.

    A pair is compared only in the first band it agrees in, so a pair that
    shares many buckets costs one comparison.
    """
    def compare(members: pa.Table, hubs: pa.Table) -> pa.Table:
        links: dict[str, list[int]] = {"a": [], "b": []}
        if members.num_rows and hubs.num_rows:
            members, hubs = members.combine_chunks(), hubs.combine_chunks()
            a, b = (register_matrix(t["registers"].chunk(0)) for t in (members, hubs))
            ids, component, size = (members[c].to_numpy() for c in ("doc_id", "component", "n_shingles"))
            hub_ids, hub_component, hub_size = (hubs[c].to_numpy() for c in ("doc_id", "component", "n_shingles"))
            keys, hub_keys, band = band_keys(a), band_keys(b), members["band"][0].as_py()
            sets, hub_sets = _Sets(members["text"].chunk(0)), _Sets(hubs["text"].chunk(0))
            for i, hub in enumerate(hub_ids):
                rest = np.flatnonzero((ids > hub) & (component != hub_component[i]))
                agree = keys[rest] == hub_keys[i]
                rest = rest[hub_keys[i][agree.argmax(axis=1)] == band]
                one = np.broadcast_to(b[i], (len(rest), BUCKETS))
                for j in rest[hopeful(a[rest], one, size[rest], np.full(len(rest), hub_size[i]), percent)]:
                    if is_similar(sets[j], hub_sets[i], percent):
                        links["a"].append(int(ids[j]))
                        links["b"].append(int(hub))
        return pa.table({k: pa.array(v, pa.int64()) for k, v in links.items()})
    return compare


def _confirmed(percent: int):
    """Pairs whose full shingle sets reach the similarity. Rows come sorted by hub, whose set is kept while it repeats."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hub, hub_set = None, np.zeros(0, np.uint64)
        for batch in batches:
            hubs, found = batch.column("hub").to_pylist(), []
            for i, own in enumerate(_shingle_sets(batch.column("text"))):
                if hubs[i] != hub:
                    hub, hub_set = hubs[i], next(_shingle_sets(batch.column("hub_text").slice(i, 1)))
                found.append(is_similar(own, hub_set, percent))
            yield batch.select(["doc_id", "hub"]).filter(pa.array(found, pa.bool_()))
    return keep


def _texts_of(ids: DataFrame, texts: DataFrame) -> DataFrame:
    return texts.join(small(ids.distinct(), MAX_BROADCAST_IDS), "doc_id", "left_semi")


def _confirm(close: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) among promising pairs (doc_id, hub), by their full texts."""
    close = saved(close.distinct())
    texts = _texts_of(close.select("doc_id").union(close.select("hub")), texts)
    return saved(close.join(texts, "doc_id").join(texts.toDF("hub", "hub_text"), "hub")
                 .select("doc_id", "hub", "text", "hub_text").mapInArrow(_confirmed(percent), "a long, b long"))


def similar_links(sketches: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect exactly the documents that all similar pairs connect.

    In every bucket of a band, all documents are compared with the first one.
    Where a bucket still holds documents of different components, the next
    ones (ever more) are compared with those outside their own component,
    until each bucket is exhausted or connected. A large group of copies so
    costs one comparison per document, and no bucket is capped. Large buckets
    are dealt to several tasks, each of which gets one block of members and one
    block of hubs, however many there are.
    """
    bands = sketches.select("doc_id", "registers").mapInArrow(band_batches, "band long, doc_id long")
    shared = bands.groupBy("band").agg(F.min("doc_id").alias("hub"), F.count("*").alias("size")).where("size > 1")
    members = saved(bands.join(shared, "band").where("doc_id > hub"))
    own = sketches.select("doc_id", "n_shingles", "registers")
    close = (members.select("doc_id", "hub").distinct().join(own, "doc_id")
             .join(own.toDF("hub", "hub_shingles", "hub_registers"), "hub").mapInArrow(_promising(percent), "doc_id long, hub long"))
    links = _confirm(close, texts, percent)
    members, hubs = members.where("size > 2").select("band", "doc_id"), HUBS
    while True:
        components = connected_components(links)
        members = (members.join(components, F.col("doc_id") == F.col("node"), "left")
                   .select("band", "doc_id", F.coalesce("component", "doc_id").alias("component")))
        undecided = (members.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("size"))
                     .where("low < high").select("band", "size"))
        order = Window.partitionBy("band").orderBy("doc_id")
        members = saved(members.join(undecided, "band").withColumn("place", F.row_number().over(order) - 1))
        if members.isEmpty():
            return links
        first = members.where(F.col("place") < hubs)
        known = own.join(_texts_of(members.select("doc_id"), texts), "doc_id")
        # Members are compared with hubs before them only, so a block of members needs no later hubs.
        part, block = F.expr(f"place div {MEMBERS_AT_ONCE}"), F.expr(f"place div {HUBS}")
        last_block = F.expr(f"least((part + 1) * {MEMBERS_AT_ONCE}, size, {hubs}) - 1") / HUBS
        dealt = (members.withColumn("part", part).withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.floor(last_block))))
                 .join(known, "doc_id"))
        copies = (first.withColumn("block", block)
                  .withColumn("part", F.explode(F.expr(f"sequence(block * {HUBS} div {MEMBERS_AT_ONCE}, (size - 1) div {MEMBERS_AT_ONCE})")))
                  .join(known, "doc_id"))
        copies = copies.toDF(*copies.columns)  # columns of its own, though both sides come from the same rows
        more = (dealt.groupBy("band", "part", "block").cogroup(copies.groupBy("band", "part", "block"))
                .applyInArrow(_links_in_bucket(percent), "a long, b long"))
        links = saved(links.unionAll(more))
        members = members.where(F.col("place") >= hubs).select("band", "doc_id")
        hubs *= HUBS


def near_duplicates(docs: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Component of near-duplicates of every document of `docs` (doc_id, text).

    Two documents are linked when their sets of distinct five-word shingles
    have a Jaccard similarity of at least `percent` / 100. Returns doc_id,
    n_shingles, component_id (smallest doc_id reachable) and kept (whether the
    document is that one), one row per input row.

    A text of fewer than five words has one shingle, all its words. A null or
    wordless text has none and is linked with nothing. Rows that share a
    doc_id count as one document. A row without doc_id is compared with
    nothing: its component_id is null and it is kept. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = saved(texts.mapInArrow(sketch_batches, SKETCH_SCHEMA))
    classes = (sketches.where("n_shingles > 0 and doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("first_id")))
    classes = saved(classes)
    one_each = saved(sketches.join(classes.select(F.col("first_id").alias("doc_id"), "digest"), ["doc_id", "digest"], "left_semi")
                     .dropDuplicates(["doc_id", "digest"]))
    texts = texts.where("doc_id is not null")
    links = similar_links(one_each, texts, percent)
    same_id = sketches.join(classes, "digest").where("doc_id <> first_id").select(F.col("doc_id").alias("a"), F.col("first_id").alias("b"))
    components = connected_components(links.unionAll(same_id))
    return (sketches.select("doc_id", "n_shingles").join(components, F.col("doc_id") == F.col("node"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate components of the `documents` table of `base_dir`."""
    return near_duplicates(spark.read.parquet(f"{base_dir}/documents.parquet"))
