"""Score documents with a stupid-backoff bigram model of the whole corpus.

Documents fall into blocks of a few megabytes by hash. Each block counts its own
distinct words and word pairs and sends them, packed, to the part of the count
table that their hash belongs to; there the counts of all blocks are added, and
every block gets the totals of its own n-grams back. So a pair that every
document has is sent once for each block, not once for each document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitboss.llm.words import Words, constants, mix, split_words

BLOCK_BYTES = 16 << 20
# Bits that tell n-grams apart within one part of the count table; parts grow in number with the corpus.
PART_BITS = 32
BACKOFF = 0.4
# N-grams that occur less often count as unseen.
MIN_COUNT = 2
WORD_FACTOR, PAIR_FIRST, PAIR_SECOND = constants(3, seed=6)


def ngrams(words: Words, parts_log2: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of each word and of each pair of neighbours, and whether the pair lies within one text."""
    keep = np.uint64(64 - PART_BITS - parts_log2)
    single = mix(words.hashes * WORD_FACTOR) >> keep
    pair = mix(words.hashes[:-1] * PAIR_FIRST + words.hashes[1:] * PAIR_SECOND) >> keep
    together = np.ones(len(words.hashes) + 1, bool)
    together[words.first] = False
    return single, pair, together[1:-1]


def block_counts(texts: pa.Array, parts_log2: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct n-grams of some texts and their counts."""
    found = [np.zeros(0, np.uint64)]
    for words in split_words(texts):
        single, pair, together = ngrams(words, parts_log2)
        found += [single, pair[together]]
    return np.unique(np.concatenate(found), return_counts=True)


def _requests(parts_log2: int):
    """One row for each part of the count table: this block's n-grams there and their counts."""
    def count(table: pa.Table) -> pa.Table:
        grams, counts = block_counts(table["text"].combine_chunks(), parts_log2)
        parts = (grams >> np.uint64(PART_BITS)).astype(np.int64)
        used, begins = np.unique(parts, return_index=True)
        ends = np.append(begins[1:], len(parts))
        low, counts = grams.astype(np.uint32), counts.astype(np.uint32)
        return pa.table({"part": pa.array(used), "block": pa.array(np.full(len(used), table["block"][0].as_py(), np.int64)),
                         "grams": pa.array([low[i:j].tobytes() for i, j in zip(begins, ends)], pa.binary()),
                         "counts": pa.array([counts[i:j].tobytes() for i, j in zip(begins, ends)], pa.binary())})
    return count


def _totals(table: pa.Table) -> pa.Table:
    """The corpus counts of every block's n-grams, in the order in which the block sent them."""
    grams = [np.frombuffer(x, np.uint32) for x in table["grams"].to_pylist()]
    counts = np.concatenate([np.frombuffer(x, np.uint32) for x in table["counts"].to_pylist()])
    _, place = np.unique(np.concatenate(grams), return_inverse=True)
    totals = np.bincount(place, weights=counts)[place].astype(np.uint64)
    pieces = np.split(totals, np.cumsum([len(x) for x in grams])[:-1])
    return pa.table({"block": table["block"], "part": table["part"], "totals": pa.array([x.tobytes() for x in pieces], pa.binary())})


def _scores(parts_log2: int, corpus_words: int):
    def score(docs: pa.Table, replies: pa.Table) -> pa.Table:
        texts = docs["text"].combine_chunks() if docs.num_rows else pa.array([], pa.string())
        grams, _ = block_counts(texts, parts_log2)
        replies = replies.sort_by("part")
        totals = np.concatenate([np.zeros(0, np.uint64), *(np.frombuffer(x, np.uint64) for x in replies["totals"].to_pylist())]).astype(float)
        n_words, backed_off, score = (np.zeros(docs.num_rows, t) for t in (np.int64, np.int64, np.float64))
        for words in split_words(texts):
            single, pair, together = ngrams(words, parts_log2)
            n = len(words.offsets) - 1
            here = slice(words.row, words.row + n)
            n_words[here] = words.counts()
            if not len(single):
                continue
            alone = totals[np.searchsorted(grams, single)]
            both = np.zeros(len(pair))
            both[together] = totals[np.searchsorted(grams, pair[together])]
            seen = np.append(False, both >= MIN_COUNT)
            begins = np.append(True, ~together)
            share = np.where(alone >= MIN_COUNT, alone, BACKOFF) / corpus_words
            chance = np.where(begins, share, BACKOFF * share)
            chance[seen] = (both[seen[1:]] / alone[:-1][seen[1:]])
            row = np.repeat(np.arange(n), words.counts())
            score[here] = np.bincount(row, np.log(chance), n)
            backed_off[here] = np.bincount(row, ~seen & ~begins, n)
        mean = np.divide(score, n_words, out=np.full(len(score), np.nan), where=n_words > 0)
        return pa.table({"doc_id": docs["doc_id"], "n_words": n_words, "n_backed_off": backed_off,
                         "log_score": score, "mean_log_score": pa.array(mean, from_pandas=True)})
    return score


def _size(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in split_words(batch.column(0)):
            yield pa.record_batch([pa.array([len(words.data)]), pa.array([len(words.hashes)])], names=["bytes", "words"])


def backoff_scores(docs: DataFrame) -> DataFrame:
    """Log score of every row of `docs` (doc_id, text) under the bigram model of all of them.

    A word after another scores count(pair) / count(first word) if the pair
    occurs at least twice, else 0.4 times its own share of all words; so does a
    first word, without the 0.4. Words seen once count as 0.4 of one. Returns
    doc_id, n_words, n_backed_off, log_score and mean_log_score (per word).

    A null or wordless text has score 0 and no mean. Repeated rows each count
    and are each scored; other columns are ignored.
    """
    size = docs.select("text").mapInArrow(_size, "bytes long, words long").agg(F.sum("bytes").alias("bytes"), F.sum("words").alias("words")).first()
    blocks = -(-(size.bytes or 0) // BLOCK_BYTES) or 1
    parts_log2 = max(blocks - 1, 1).bit_length() + 1
    texts = docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(blocks)).alias("block"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    requests = texts.groupBy("block").applyInArrow(_requests(parts_log2), "part long, block long, grams binary, counts binary")
    replies = requests.groupBy("part").applyInArrow(_totals, "block long, part long, totals binary")
    replies = replies.toDF("of_block", "part", "totals")
    return (texts.groupBy("block").cogroup(replies.groupBy("of_block"))
            .applyInArrow(_scores(parts_log2, size.words or 1),
                          f"doc_id {kind}, n_words long, n_backed_off long, log_score double, mean_log_score double"))


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language-model scores of the whole `documents` table."""
    return backoff_scores(spark.read.parquet(f"{base_dir}/documents.parquet"))
