"""Quality rules: repetition limits and distance from what the language looks like.

For each language the corpus itself gives two reference histograms: characters
by class, and the most common short words against all others. A document whose
own histograms lie too far from them (Jensen-Shannon distance, 0 to 1) is
rejected. Short documents have unsteady histograms and pass that test.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitboss.llm.expressions import SPACE_CLASS, bind, small, total, windows_of, words_of
from pitboss.llm.graph import saved

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
# Documents with fewer words are not compared with the references.
MIN_COMPARED_WORDS = 40
MAX_CLASS_DISTANCE = 0.28
MAX_WORD_DISTANCE = 0.4
COMMON_WORDS = 16
# Counted apart; all other characters of words form one more class, and the spaces another.
CHARACTER_CLASSES = {"upper": r"\p{Lu}", "digit": r"\p{Nd}", "stop": r".,;:!?'\x22()\-", "symbol": SYMBOLS}


def character_counts(text: Column, word_chars: Column) -> Column:
    """Characters of each class, in the order of CHARACTER_CLASSES, then the others and the spaces."""
    def counts(rest: Column) -> Column:
        each = [F.char_length(F.regexp_replace(rest, f"[^{c}]+", "")) for c in CHARACTER_CLASSES.values()]
        return bind(F.array(*each), lambda c: F.concat(c, F.array(
            F.greatest(F.lit(0), word_chars - total(c, "int")), F.char_length(text) - word_chars)))
    return bind(F.regexp_replace(text, f"[a-z{SPACE_CLASS}]+", ""), counts)


def repeated_words(hashes: Column) -> Column:
    """Given a text's word hashes: how many words lie in a five-word window that occurs at least twice in the text."""
    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = bind(placed, lambda p: F.flatten(F.zip_with(
            F.slice(p, 1, F.size(p) - 1), F.slice(p, 2, F.size(p) - 1),
            lambda a, b: F.when(a.h == b.h, F.array(a.i, b.i)).otherwise(F.array().cast("array<int>")))))
        places = F.sort_array(F.array_distinct(twice))
        reach = bind(places, lambda p: total(F.zip_with(
            p, F.slice(p, 2, F.size(p)), lambda a, b: F.least(F.lit(WINDOW_WORDS), F.coalesce(b - a, F.lit(WINDOW_WORDS))))))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("bigint")).otherwise(reach)
    return bind(windows_of(hashes, WINDOW_WORDS), covered)


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE_CLASS}]"))
    return bind(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("bigint"))


def distance(a: Column, b: Column) -> Column:
    """Jensen-Shannon distance (base 2) of two histograms of equal length; 1 if either is empty."""
    def of_shares(p: Column, q: Column) -> Column:
        part = lambda x, m: F.when(x > 0, x * F.log2(x / m)).otherwise(0.0)
        terms = F.zip_with(p, q, lambda x, y: part(x, (x + y) / 2) / 2 + part(y, (x + y) / 2) / 2)
        return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda s, x: s + x)))
    shares = lambda h: bind(total(h), lambda n: F.transform(h, lambda x: x / n))
    return (F.when((total(a) > 0) & (total(b) > 0), bind(shares(a), lambda p: bind(shares(b), lambda q: of_shares(p, q))))
            .otherwise(F.lit(1.0)))


def common_words(docs: DataFrame) -> DataFrame:
    """(lang, common: hashes of the most frequent words of each language, as written), over all documents."""
    counts = docs.select("lang", F.explode(words_of(F.col("text"))).alias("word")).groupBy("lang", "word").count()
    order = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    return (counts.withColumn("place", F.row_number().over(order)).where(F.col("place") <= COMMON_WORDS)
            .groupBy("lang").agg(F.sort_array(F.collect_list(F.xxhash64("word"))).alias("common")))


def word_counts(hashes: Column, common: Column) -> Column:
    """Occurrences of each common word, then of all other words, all given by their hashes."""
    def counts(known: Column) -> Column:
        each = F.transform(common, lambda c: F.size(known) - F.size(F.array_remove(known, c)))
        return F.concat(each, F.array(F.size(hashes) - F.size(known)))
    return bind(F.filter(hashes, lambda w: F.array_contains(common, w)), counts)


def quality_rules(docs: DataFrame) -> DataFrame:
    """Base counts and verdict for every row of `docs` (doc_id, text, lang).

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, class_distance, word_distance and kept. A null
    text counts as empty and fails the base rule for want of words. Rows
    without lang share one reference of their own. Rows that repeat are judged
    one by one; other columns are ignored.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit("")).alias("lang"))
    text = F.col("text")
    known = rows.join(small(saved(common_words(rows))), "lang", "left")
    common = F.coalesce("common", F.array().cast("array<bigint>"))
    word_chars = F.char_length(F.array_join("words", ""))
    measured = saved(known.select("doc_id", "lang", words_of(text).alias("words"), "text", common.alias("common")).select(
        "*", F.transform("words", lambda w: F.xxhash64(w)).alias("hashes")).select(
        "doc_id", "lang", F.size("words").cast("bigint").alias("n_words"), word_chars.cast("bigint").alias("word_chars"),
        F.char_length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("bigint").alias("n_symbols"),
        repeated_lines(text).alias("n_dup_lines"), repeated_words(F.col("hashes")).alias("n_repeat_words"),
        character_counts(text, word_chars).alias("classes"),
        word_counts(F.col("hashes"), F.col("common")).alias("word_hist")))
    sums = lambda name, n: F.array(*(F.sum(F.get(name, F.lit(i))) for i in range(n)))
    references = measured.groupBy("lang").agg(
        sums("classes", len(CHARACTER_CLASSES) + 2).alias("all_classes"),
        F.filter(sums("word_hist", COMMON_WORDS + 1), F.isnotnull).alias("all_words"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return (measured.join(small(references), "lang", "left")
            .withColumn("base_failed", failed)
            .withColumn("class_distance", distance(F.col("classes"), F.col("all_classes")))
            .withColumn("word_distance", distance(F.col("word_hist"), F.col("all_words")))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & ((F.col("n_words") < MIN_COMPARED_WORDS)
                     | ((F.col("class_distance") <= MAX_CLASS_DISTANCE) & (F.col("word_distance") <= MAX_WORD_DISTANCE)))).alias("kept"),
                    "class_distance", "word_distance"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality rules over the whole `documents` table."""
    return quality_rules(spark.read.parquet(f"{base_dir}/documents.parquet"))
