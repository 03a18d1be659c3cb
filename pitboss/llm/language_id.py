"""Language identification with n-gram presence kernels.

A text is the set of its byte bigrams and trigrams (blended spectrum, letters
only, A-Z lower-cased), hashed to a fixed number of columns. The kernel of two
texts is the size of the common set over the geometric mean of both sizes.
Kernel ridge regression, one against the rest for each language, is solved in
the Nystroem space of a few landmark texts. As the kernel is a dot product, the
landmarks and their coefficients fold into one weight matrix, and scoring a
batch of texts is one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitboss.llm.words import text_chunks

COLUMNS_LOG2 = 14
COLUMNS = 1 << COLUMNS_LOG2
ROWS_AT_ONCE = 256
# Labelled texts learned from, for each language, and how many of them are landmarks.
SAMPLE_PER_LANGUAGE = 300
LANDMARKS_PER_LANGUAGE = 60
RIDGE = 1e-2
# Training texts are also learned in pieces of this many characters, so that short texts are known too.
PIECE_CHARS = 60
MIN_SCORE = 0.3
UNDETERMINED = "und"

LETTERS = np.zeros(256, np.uint32)
LETTERS[97:123] = LETTERS[65:91] = np.arange(97, 123)
LETTERS[128:] = np.arange(128, 256)


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray


def presence(offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    """One row for each text: 1 where an n-gram occurs, scaled to unit length."""
    n = len(offsets) - 1
    letters = LETTERS[data]
    letters = np.append(letters, np.zeros(2, np.uint32))
    row = np.repeat(np.arange(n, dtype=np.int64) * COLUMNS, np.diff(offsets))
    out = np.zeros(n * COLUMNS, np.float32)
    code = letters[:-2].copy()
    for width in (2, 3):
        code = code * np.uint32(256) + letters[width - 1:len(letters) - 3 + width]
        inside = np.ones(len(data), bool)
        for back in range(1, width):
            inside[np.maximum(offsets[1:] - back, 0)[offsets[1:] > 0]] = False
        # A gap counts once at most: n-grams whose last two places are no letters say nothing.
        inside &= (letters[width - 2:len(data) + width - 2] > 0) | (letters[width - 1:len(data) + width - 1] > 0)
        column = ((code + np.uint32(width)) * np.uint32(2654435761)) >> np.uint32(32 - COLUMNS_LOG2)
        out[(row + column)[inside]] = 1
    out = out.reshape(n, COLUMNS)
    return out / np.sqrt(np.maximum(out.sum(axis=1, keepdims=True), 1))


def _presences(texts: list[str]) -> Iterator[np.ndarray]:
    for _, offsets, data in text_chunks(pa.array(texts), max_rows=ROWS_AT_ONCE):
        yield presence(offsets, data)


def fit(texts: list[str], languages: list[str]) -> LanguageModel:
    """Kernel ridge regression on a few thousand texts; needs at least one."""
    names = sorted(set(languages))
    pieces, labels = list(texts), list(languages)
    for text, language in zip(texts, languages):
        middle = len(text) // 2
        pieces.append(text[middle:middle + PIECE_CHARS])
        labels.append(language)
    target = np.array([[1.0 if x == name else 0.0 for name in names] for x in labels])
    seen = dict.fromkeys(names, 0)
    landmarks = []
    for piece, language in zip(pieces, labels):
        if seen[language] < LANDMARKS_PER_LANGUAGE:
            seen[language] += 1
            landmarks.append(piece)
    marks = np.concatenate(list(_presences(landmarks)))
    # Only the kernels with the landmarks are kept of each text: all texts' columns at once would fill the driver's memory.
    kernels = np.concatenate([rows @ marks.T for rows in _presences(pieces)])
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    use = values > 1e-6 * values.max() if values.max() > 0 else values > -1
    root = vectors[:, use] / np.sqrt(np.maximum(values[use], 1e-12))
    space = kernels.astype(np.float64) @ root
    solved = np.linalg.solve(space.T @ space + RIDGE * len(kernels) / 100 * np.eye(space.shape[1]), space.T @ target)
    return LanguageModel(names, (marks.T @ (root @ solved)).astype(np.float32))


def train(docs: DataFrame, sample_per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel | None:
    """Learn from `docs` (doc_id, text, lang): a fixed pseudo-random sample of bounded size for each language.

    Rows with a null in any of the three are left out. None if no row is left.
    """
    known = docs.where("doc_id is not null and text is not null and lang is not null")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = [row.doc_id for row in known.select("doc_id", "lang").withColumn("place", F.row_number().over(order))
              .where(F.col("place") <= sample_per_language).select("doc_id").collect()]
    rows = known.where(F.col("doc_id").isin(chosen)).select("doc_id", "text", "lang").collect() if chosen else []
    rows.sort(key=lambda row: (row.doc_id, row.lang, row.text))
    return fit([row.text for row in rows], [row.lang for row in rows]) if rows else None


def _scorer(model: LanguageModel | None):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            for row, offsets, data in text_chunks(texts, max_rows=ROWS_AT_ONCE):
                n = len(offsets) - 1
                ascii_letters = np.concatenate([[0], np.cumsum((LETTERS[data] > 0) & (data < 128))])
                lettered = np.diff(ascii_letters[offsets]) > 0
                for i in np.flatnonzero(~lettered & (np.diff(offsets) > 0)):
                    lettered[i] = any(map(str.isalpha, texts[row + int(i)].as_py()))
                names, scores = np.full(n, UNDETERMINED, object), np.zeros(n)
                if model is not None and lettered.any():
                    fits = np.maximum(presence(offsets, data) @ model.weights, 0).astype(np.float64)
                    best = fits.argmax(axis=1)
                    names = np.where(lettered, np.array(model.languages, object)[best], UNDETERMINED)
                    scores = np.where(lettered, fits.max(axis=1) / np.maximum(fits.sum(axis=1), 1e-12), 0.0)
                yield pa.record_batch([*(batch.column(i).slice(row, n) for i in range(batch.num_columns - 1)),
                                       pa.array(names, pa.string()), pa.array(np.clip(scores, 0, 1))],
                                      names=[*batch.schema.names[:-1], "lang_pred", "score"])
    return score


def predict(docs: DataFrame, model: LanguageModel | None, *keep: str) -> DataFrame:
    """The columns `keep` of `docs`, lang_pred and score (0 to 1) for its column text.

    A null text, or one without letters, is `und` with score 0, and so is every
    text if there is no model.
    """
    rows = docs.select(*keep, "text")
    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rows.schema.fields[:-1])
    return rows.mapInArrow(_scorer(model), f"{schema}lang_pred string, score double")


def held_out(doc_id: str = "doc_id"):
    """Whether a document belongs to the quarter that is never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def identify_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every text of `documents`, learned from three quarters of them."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    model = train(docs.where(~held_out()))
    return predict(docs.withColumn("held_out", held_out()), model, "doc_id", "held_out")


def keep_identified(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """The rows of `docs` whose language can be told with at least `min_score`; all columns stay."""
    model = train(docs.where(~held_out()))
    texts = docs.withColumn("whole_row", F.struct(*docs.columns))
    found = predict(texts, model, "whole_row")
    return found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)).select("whole_row.*")
