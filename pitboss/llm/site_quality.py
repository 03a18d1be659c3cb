"""Judge documents by their words and by the site they come from.

A logistic classifier gives each document a probability of being good and of
being toxic. Sites (the source) and their sections (the source's pages in one
language) get posteriors by hierarchical empirical Bayes: a section with few
documents is drawn towards its site, a small site towards the whole corpus, as
strongly as the spread between sites suggests. The document's own evidence is
then combined with its section's posterior as prior.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitboss.llm.expressions import small
from pitboss.llm.graph import saved
from pitboss.llm.words import IS_SPACE, distinct, split_words

BINS_LOG2 = 16
# Labelled documents the classifier learns from, at most; picked by hash.
SAMPLE = 8000
WORD_FEATURES = 256
# Words count only if the classes differ by so many standard errors; weaker differences are mostly chance.
MIN_CONTRAST = 6.0
ROWS_AT_ONCE = 2048
RIDGE = 1.0
STEPS = 25
# Added to a text's length before taking shares, so that short texts stay near the middle.
STEADY_BYTES, STEADY_WORDS = 100, 20
TARGETS = ("quality", "toxic")

CODES = np.arange(256)
NO_LETTER = (CODES < 128) & ~np.isin(CODES, [*range(48, 58), *range(65, 91), *range(97, 123)])
BYTE_CLASSES = [np.isin(CODES, range(65, 91)), np.isin(CODES, range(48, 58)), NO_LETTER & ~IS_SPACE, IS_SPACE, CODES == 10]


@dataclass
class Classifier:
    """columns: for each hashed word its feature, or -1. weights: one column for each target, the constant last."""

    columns: np.ndarray
    weights: np.ndarray
    rates: np.ndarray


def features(texts: pa.Array, columns: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, features, whether there are words): presence of the chosen words, shares of byte classes and of repeated neighbours, 1."""
    width = int(columns.max(initial=-1)) + 1
    for words in split_words(texts, breaks=NO_LETTER, max_rows=ROWS_AT_ONCE):
        n = len(words.offsets) - 1
        out = np.zeros((n, width + len(BYTE_CLASSES) + 2), np.float32)
        column = columns[words.hashes >> np.uint64(64 - BINS_LOG2)]
        row = np.repeat(np.arange(n), words.counts())
        out[row[column >= 0], column[column >= 0]] = 1
        sizes = np.diff(words.offsets) + STEADY_BYTES
        for i, members in enumerate(BYTE_CLASSES):
            out[:, width + i] = np.diff(np.concatenate([[0], np.cumsum(members[words.data])])[words.offsets]) / sizes * 10
        stutter = np.append(words.hashes[1:] == words.hashes[:-1], [False])[:len(words.hashes)]
        out[:, -2] = np.diff(np.concatenate([[0], np.cumsum(stutter)])[words.first]) / (words.counts() + STEADY_WORDS) * 10
        out[:, -1] = 1
        yield words.row, out, words.counts() > 0


def informative_words(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """For each hashed word its feature number, or -1; those with the clearest difference between classes count."""
    with_word = np.zeros((labels.shape[1], 2, 1 << BINS_LOG2))
    for words in split_words(texts, breaks=NO_LETTER):
        row = np.repeat(np.arange(len(words.offsets) - 1), words.counts())
        seen = np.unique(row.astype(np.uint64) << np.uint64(BINS_LOG2) | words.hashes >> np.uint64(64 - BINS_LOG2))
        row, word = (seen >> np.uint64(BINS_LOG2)).astype(int), (seen & np.uint64((1 << BINS_LOG2) - 1)).astype(int)
        for t in range(labels.shape[1]):
            np.add.at(with_word[t], (labels[words.row + row, t].astype(int), word), 1)
    best = np.zeros(1 << BINS_LOG2)
    for t in range(labels.shape[1]):
        sizes = np.array([(labels[:, t] == k).sum() for k in (0, 1)])[:, None]
        share = with_word[t] / np.maximum(sizes, 1)
        mean = with_word[t].sum(axis=0) / len(labels)
        best = np.maximum(best, np.abs(share[1] - share[0]) / np.sqrt((mean * (1 - mean) + 1e-3) * (1 / np.maximum(sizes, 1)).sum()))
    columns = np.full(1 << BINS_LOG2, -1)
    chosen = np.argsort(-best, kind="stable")[:WORD_FEATURES]
    chosen = chosen[best[chosen] >= MIN_CONTRAST]
    columns[chosen] = np.arange(len(chosen))
    return columns


def one_of_each_copy(texts: pa.Array) -> np.ndarray:
    """Indices of the texts that don't repeat the three smallest word hashes of an earlier one.

    Copies and near copies would otherwise count as independent witnesses, and a
    wrong label on one group of them would make its words look telling.
    """
    seen, chosen = set(), []
    for words in split_words(texts, breaks=NO_LETTER):
        for i in range(len(words.offsets) - 1):
            key = distinct(words.hashes[words.first[i]:words.first[i + 1]])[:3].tobytes()
            if key not in seen:
                seen.add(key)
                chosen.append(words.row + i)
    return np.array(chosen, np.int64)


def fit(texts: pa.Array, labels: np.ndarray) -> Classifier:
    """Ridge logistic regression for each column of `labels` (0 or 1), by Newton's method."""
    columns = informative_words(texts, labels)
    x = np.concatenate([rows for _, rows, _ in features(texts, columns)]).astype(np.float64)
    weights = np.zeros((x.shape[1], labels.shape[1]))
    penalty = np.append(np.full(x.shape[1] - 1, RIDGE), 1e-6)
    for t in range(labels.shape[1]):
        w = weights[:, t]
        for _ in range(STEPS):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            slope = x.T @ (p - labels[:, t]) + penalty * w
            move = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), slope)
            w -= move
            if np.abs(move).max() < 1e-4:
                break
    return Classifier(columns, weights.astype(np.float32), np.clip(labels.mean(axis=0), 1e-3, 1 - 1e-3))


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Classifier | None:
    """Learn from at most `sample` labelled documents with a text; None if there are none."""
    chosen = labels.where("doc_id is not null and quality is not null and toxic is not null").select("doc_id", *TARGETS)
    chosen = F.broadcast(chosen.orderBy(F.xxhash64("doc_id"), "doc_id", *TARGETS).limit(sample))
    rows = docs.where("text is not null").select("doc_id", "text").join(chosen, "doc_id").toArrow()
    rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")]).combine_chunks()
    if not rows.num_rows:
        return None
    truth = np.column_stack([rows[t].to_numpy() > 0 for t in TARGETS]).astype(float)
    chosen = one_of_each_copy(rows["text"].chunk(0))
    return fit(rows["text"].chunk(0).take(pa.array(chosen)), truth[chosen])


def _scorer(model: Classifier | None):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = model.columns if model else np.full(1 << BINS_LOG2, -1)
            for row, x, worded in features(batch.column("text"), columns):
                evidence = np.zeros((len(x), len(TARGETS)))
                if model:
                    evidence = np.clip((x @ model.weights).astype(np.float64) - np.log(model.rates / (1 - model.rates)), -20, 20)
                evidence[~worded] = 0
                yield pa.record_batch([*(batch.column(c).slice(row, len(x)) for c in ("doc_id", "site", "section")),
                                       pa.array(worded), *(pa.array(evidence[:, t]) for t in range(len(TARGETS)))],
                                      names=["doc_id", "site", "section", "has_words", *TARGETS])
    return score


def probability(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def log_odds(p: Column) -> Column:
    return F.log(p / (1 - p))


def section_posteriors(scored: DataFrame, rates: dict[str, float]) -> DataFrame:
    """(site, section, <target>_prior): the shrunken mean probability of each section.

    The weight of the parent's mean, in documents, follows from the variance of
    the site means beyond what chance alone gives (method of moments).
    """
    each = [probability(F.col(t) + F.lit(float(np.log(rates[t] / (1 - rates[t]))))).alias(t) for t in TARGETS]
    sums = [F.sum(t).alias(t) for t in TARGETS]
    sections = saved(scored.where("has_words").select("site", "section", *each).groupBy("site", "section").agg(F.count("*").alias("n"), *sums))
    sites = saved(sections.groupBy("site").agg(F.sum("n").alias("site_n"), *(F.sum(t).alias(f"site_{t}") for t in TARGETS)))
    whole = sites.agg(F.sum("site_n").alias("n"), *(F.sum(f"site_{t}").alias(t) for t in TARGETS)).first()
    joined = sections.join(small(sites), "site")
    priors = []
    for t in TARGETS:
        mean = min(max((whole[t] or 0.0) / max(whole.n or 0, 1), 1e-4), 1 - 1e-4)
        gap = F.pow(F.col(f"site_{t}") / F.col("site_n") - mean, 2)
        spread = sites.agg(F.avg(gap).alias("between"), F.avg(mean * (1 - mean) / F.col("site_n")).alias("chance")).first()
        beyond = max((spread.between or 0.0) - (spread.chance or 0.0), 1e-6)
        strength = float(max(mean * (1 - mean) / beyond - 1, 1.0))
        site = (F.col(f"site_{t}") + strength * mean) / (F.col("site_n") + strength)
        priors.append(((F.col(t) + strength * site) / (F.col("n") + strength)).alias(f"{t}_prior"))
    return joined.select("site", "section", *priors)


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Quality and toxicity of every row of `docs` (doc_id, text, source, lang).

    labels: doc_id, quality and toxic (0 or 1) for some documents. Returns
    doc_id, quality and toxic (posterior probabilities), quality_prior and
    toxic_prior (the section's) and kept: good, not toxic, and not without
    words. Null sources and languages form a site and a section of their own. A
    null or wordless text has only its section's prior. Without labels, the
    evidence is neutral. Repeated rows are judged one by one; other columns are
    ignored.
    """
    model = train(docs, labels)
    rates = dict(zip(TARGETS, model.rates.tolist())) if model else {"quality": 0.9, "toxic": 0.1}
    rows = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("site"), F.coalesce("lang", F.lit("")).alias("section"), "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    scored = saved(rows.mapInArrow(_scorer(model), f"doc_id {kind}, site string, section string, has_words boolean, quality double, toxic double"))
    priors = section_posteriors(scored, rates)
    final = scored.join(small(priors), ["site", "section"], "left")
    prior = lambda t: F.coalesce(F.col(f"{t}_prior"), F.lit(rates[t]))
    return (final.select("doc_id", "has_words", *(probability(F.col(t) + log_odds(prior(t))).alias(t) for t in TARGETS),
                         *(prior(t).alias(f"{t}_prior") for t in TARGETS))
            .select("doc_id", *TARGETS, "quality_prior", "toxic_prior",
                    (F.col("has_words") & (F.col("quality") >= 0.5) & (F.col("toxic") < 0.5)).alias("kept")))


def judged_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posterior quality and toxicity of the whole `documents` table."""
    return judge_documents(spark.read.parquet(f"{base_dir}/documents.parquet"), spark.read.parquet(f"{base_dir}/labels.parquet"))
