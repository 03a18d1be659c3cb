"""Find benchmark questions in documents, also with other numbers, names or units.

Texts become templates: numbers, names (capitalised words that the benchmark
doesn't mostly write in lower case) and units (after a number) turn into typed
placeholders. Five-word windows of
the templates are joined by hash with those of the benchmark. A document that
holds at least 80 % of an item's windows holds the item, provided the values in
the slots were exchanged consistently, one new value for each old one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitboss.llm.expressions import small, windows_of, words_of
from pitboss.llm.graph import saved

WINDOW_WORDS = 5
MIN_COVERAGE_PERCENT = 80
# So many ordinary words are told from names, the most frequent ones of the benchmark; rarer ones count as names.
ORDINARY_WORDS = 1000
# Benchmarks with more windows than this are joined by a shuffle instead of a broadcast.
MAX_BROADCAST_WINDOWS = 2_000_000
UNITS = ("mm cm km m kg mg g lb oz ml l ms min h s percent meters metres miles feet inches hours minutes seconds days "
         "weeks months years dollars euros pounds cents grams litres liters")
NAME, UNIT = "¤", "†"


def ordinary_words(benchmark: DataFrame) -> list[str]:
    """Words of the benchmark that also begin with a capital letter, but mostly don't: they may begin a sentence, and aren't names."""
    words = benchmark.select(F.explode(F.split("text", r"[^\p{L}]+")).alias("word")).where(F.col("word") != "")
    capital = F.count_if(F.col("word").rlike(r"^\p{Lu}"))
    counts = words.groupBy(F.lower("word").alias("word")).agg(capital.alias("capital"), F.count("*").alias("n"))
    top = counts.where("capital > 0 and 2 * capital <= n").orderBy(F.desc("n"), "word").limit(ORDINARY_WORDS)
    return [row.word for row in top.collect()]


def marked_text(text: Column, ordinary: Sequence[str] = ()) -> Column:
    """The text without punctuation, its names and units marked by a leading sign."""
    but = rf"(?!(?:{'|'.join(word.capitalize() for word in ordinary)})(?!\p{{L}}))" if ordinary else ""
    named = F.regexp_replace(F.coalesce(text, F.lit("")), rf"(?<![^\x20\x09-\x0D\x22'(])(?=\p{{Lu}}){but}", NAME)
    spaced = F.regexp_replace(named, r"(?<=\d)[.,:/](?=\d)", "")
    spaced = F.regexp_replace(spaced, r"(\d)(\p{L})", "$1 $2")
    united = F.regexp_replace(spaced, rf"(\d) +(?=(?:{'|'.join(UNITS.split())})(?!\p{{L}}))", f"$1 {UNIT}")
    return F.regexp_replace(united, rf"[^\p{{L}}\p{{N}}{NAME}{UNIT}\x20\x09-\x0D]+", "")


def template_of(marked: Column) -> Column:
    """The marked text in lower case, with a placeholder in each slot; it has the same words otherwise."""
    empty = F.regexp_replace(F.regexp_replace(marked, rf"{NAME}[^\x20\x09-\x0D]+", NAME), rf"{UNIT}[^\x20\x09-\x0D]+", UNIT)
    return F.lower(F.regexp_replace(empty, r"\d+", "0"))


def template_hashes(marked: Column) -> Column:
    return F.transform(words_of(template_of(marked)), lambda w: F.xxhash64(w))


def item_windows(benchmark: DataFrame, ordinary: Sequence[str] = ()) -> DataFrame:
    """(item_id, windows, item_place, window): every template window of every item with five words or more."""
    hashes = template_hashes(marked_text(F.col("text"), ordinary))
    items = benchmark.where("item_id is not null").select("item_id", hashes.alias("hashes")).where(F.size("hashes") >= WINDOW_WORDS)
    count = F.size("hashes") - (WINDOW_WORDS - 1)
    return items.select("item_id", count.alias("windows"),
                        F.posexplode(F.slice(windows_of(F.col("hashes"), WINDOW_WORDS), F.lit(1), count)).alias("item_place", "window"))


def _consistent(pairs: Column) -> Column:
    """Whether each old value has one new value and the reverse."""
    kinds = lambda x: F.size(F.array_distinct(x))
    return ((kinds(F.transform(pairs, lambda p: p.old)) == kinds(F.transform(pairs, lambda p: F.concat_ws("\n", p.old, p.new))))
            & (kinds(F.transform(pairs, lambda p: p.new)) == kinds(F.transform(pairs, lambda p: F.concat_ws("\n", p.old, p.new)))))


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, min_percent: int = MIN_COVERAGE_PERCENT) -> DataFrame:
    """One row for each benchmark item found in a document.

    docs: doc_id, text; benchmark: item_id, text. Returns doc_id, item_id,
    coverage (share of the item's windows in the document), first_word (where
    the item begins in it) and changed_slots (slots with another value than the
    item's). Null texts hold nothing, rows without an id are passed over, and
    rows that repeat count once. Items of fewer than five words carry too
    little to be told from chance and match nothing. Other columns are ignored.
    """
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    ordinary = ordinary_words(benchmark)
    marked = marked_text(F.col("text"), ordinary)
    items = saved(item_windows(benchmark, ordinary))
    keys = items.select("window").distinct()
    keys = small(keys, MAX_BROADCAST_WINDOWS)
    found = (docs.select("doc_id", F.explode(windows_of(template_hashes(marked), WINDOW_WORDS)).alias("window"))
             .join(keys, "window", "left_semi").select("doc_id").distinct())
    suspects = saved(docs.join(found, "doc_id", "left_semi").select("doc_id", marked.alias("marked")))
    windows = suspects.select("doc_id", F.posexplode(windows_of(template_hashes(F.col("marked")), WINDOW_WORDS)).alias("place", "window"))
    held = (windows.join(small(items, MAX_BROADCAST_WINDOWS), "window").groupBy("doc_id", "item_id", "windows")
            .agg(F.count_distinct("item_place").alias("found"), F.mode(F.col("place") - F.col("item_place"), True).alias("first_word"))
            .where(100 * F.col("found") >= min_percent * F.col("windows")))
    old = benchmark.select("item_id", words_of(marked).alias("old_words"))
    words = held.join(suspects.select("doc_id", words_of(F.col("marked")).alias("new_words")), "doc_id").join(old, "item_id")
    pairs = F.filter(F.transform("old_words", lambda w, i: F.struct(
        w.alias("old"), F.when(i + F.col("first_word") >= 0, F.get("new_words", i + F.col("first_word"))).alias("new"))),
        lambda p: p.old.rlike(rf"^[{NAME}{UNIT}\d]") & p.new.rlike(rf"^[{NAME}{UNIT}\d]"))
    return (words.withColumn("pairs", pairs).where(_consistent(F.col("pairs")))
            .select("doc_id", "item_id", (F.col("found") / F.col("windows")).alias("coverage"), "first_word",
                    F.size(F.filter("pairs", lambda p: p.old != p.new)).alias("changed_slots")).dropDuplicates(["doc_id", "item_id"]))


def leaked_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark items found in the whole `documents` table."""
    return benchmark_leaks(spark.read.parquet(f"{base_dir}/documents.parquet"), spark.read.parquet(f"{base_dir}/benchmark.parquet"))
