"""Packing of tokenized texts into training sequences of a fixed length, with as little padding as possible.

How texts combine depends on their lengths alone, and a table of lengths never
has more rows than a sequence has tokens. So the bins are planned for the whole
corpus at once (minimum bin slack): each begins with the longest text left, and
a dynamic program over bitsets of reachable sums finds the lengths that fill it
best. The combination is repeated until one of its lengths runs out. Each text
then takes its place by its number among the texts of equal length.
"""

from __future__ import annotations

import os
from base64 import b64decode
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitboss.llm.graph import saved, stored

SEQUENCE_TOKENS = 2048
END_TOKEN = 0
VOCABULARY = "byte_bpe_50k.tiktoken"
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
# How byte-level BPE parts a text before it merges: contractions, letters, digits, other signs, white space.
PRETOKENS = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


@lru_cache
def encoder(vocabulary: str) -> tiktoken.Encoding:
    """The byte-level BPE tokenizer of a rank file (lines of base64 token and rank)."""
    with open(vocabulary, "rb") as lines:
        ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(vocabulary), pat_str=PRETOKENS, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """The tokens of every text of `docs` (doc_id, text), an END_TOKEN after each, in pieces of at most `capacity`.

    Returns doc_id, piece (from 0), start (the text's tokens before it), length
    and ids (32-bit little-endian numbers), written to the shared folder. Only
    longer texts are cut, so that all their pieces but the first are full. A
    null or empty text has the END_TOKEN alone; other columns are ignored.
    part and nth number the pieces of equal length (see `pack`).
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, seen = encoder(vocabulary), TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.append(encode.encode_to_numpy(text.as_py() or "", allowed_special="all"), END_TOKEN).astype("<u4")
                first = len(ids) % capacity or capacity
                for piece, end in enumerate(range(first, len(ids) + 1, capacity)):
                    start = max(end - capacity, 0)
                    rows.append((doc_id, piece, start, end - start, part, seen[end - start], ids[start:end].tobytes()))
                    seen[end - start] += 1
            columns = list(zip(*rows)) or [[]] * 7
            kinds = (batch.schema.field("doc_id").type, pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary())
            yield pa.record_batch([pa.array(c, kind) for c, kind in zip(columns, kinds)],
                                  names=["doc_id", "piece", "start", "length", "part", "nth", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return stored(docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, part int, nth long, ids binary"), "token_pieces")


def fullest(counts: dict[int, int], capacity: int) -> Counter:
    """The lengths (length: how many of it) whose sum comes closest to `capacity` without exceeding it; long ones are preferred."""
    sums, tried, within = 1, [], (1 << capacity + 1) - 1
    for length in sorted((x for x in counts if x <= capacity), reverse=True):
        tried.append((length, sums))
        # Doubling how often a length is taken reaches every number of times up to its count.
        left, times = min(counts[length], capacity // length), 1
        while left:
            times = min(times, left)
            sums |= sums << length * times & within
            left, times = left - times, 2 * times
        if sums >> capacity:
            break
    chosen, total = Counter(), sums.bit_length() - 1
    for length, before in reversed(tried):
        while not before >> total & 1:
            total -= length
            chosen[length] += 1
    return chosen


def bin_plan(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[int, Counter]]:
    """(how many bins, the lengths in each) so that every text counted in `counts` (length: number) has a place."""
    left, plan = dict(counts), []
    while left:
        longest = max(left)
        left[longest] -= 1
        others = fullest({x: n for x, n in left.items() if n}, capacity - longest)
        left[longest] += 1
        lengths = others + Counter([longest])
        times = min(left[x] // n for x, n in lengths.items())
        plan.append((times, lengths))
        left = {x: rest for x, n in left.items() if (rest := n - times * lengths[x])}
    return plan


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """`pieces` with sequence_id and offset: their sequence and the tokens before them there.

    Sequences are numbered from 0 and have no gaps. length: from 1 to
    `capacity`. part and nth tell pieces of equal length apart: nth counts from
    0 within each part. Other columns stay as they are.
    """
    numbers = saved(pieces.groupBy("length", "part").count())
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ahead = numbers.select("length", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("ahead"))
    counts = {r["length"]: r["n"] for r in numbers.groupBy("length").agg(F.sum("count").alias("n")).collect()}

    # For each length, in order of the bins: the first piece of a run of equal bins, pieces in each bin, its first bin and their offset.
    runs, taken, bins = {x: [] for x in counts}, Counter(), 0
    for times, lengths in bin_plan(counts, capacity):
        offset = 0
        for length, each in sorted(lengths.items(), reverse=True):
            runs[length].append((taken[length], each, bins, offset))
            taken[length] += times * each
            offset += length * each
        bins += times
    runs = {x: np.array(r).T for x, r in runs.items()}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = (batch.column(c).to_numpy() for c in ("length", "number"))
            out = np.zeros((2, len(length)), np.int64)
            for own in np.unique(length):
                at = np.flatnonzero(length == own)
                first, each, sequence, offset = runs[own][:, np.searchsorted(runs[own][0], number[at], "right") - 1]
                out[:, at] = sequence + (number[at] - first) // each, offset + (number[at] - first) % each * own
            yield pa.record_batch([batch.column("piece_row"), *out], names=["piece_row", "sequence_id", "offset"])

    rows = pieces.select("length", "part", "nth", F.struct(*(F.col(f"`{c}`") for c in pieces.columns)).alias("piece_row"))
    rows = rows.join(ahead, ["length", "part"]).select("length", (F.col("nth") + F.col("ahead")).alias("number"), "piece_row")
    schema = rows.select("piece_row", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema
    return rows.mapInArrow(place, schema).select("piece_row.*", "sequence_id", "offset")


def sequences(packed: DataFrame) -> DataFrame:
    """(sequence_id, ids) of each sequence: the ids of its pieces, joined in order of their offsets."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.aggregate("parts", F.lit(b""), lambda all_ids, part: F.concat(all_ids, part.ids)).alias("ids"))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of the whole `documents` table lies in its training sequence, with a checksum of its tokens.

    The tokenizer's rank file is taken from the folder that TOKENIZER_DIR names.
    """
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    pieces = token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")).drop("part", "nth")
