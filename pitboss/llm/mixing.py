"""Mix sources by temperature, within a repetition limit, in whole blocks.

Each source's share of all words is raised to an exponent between 0 (all
sources alike) and 1 (as they are) and normalised. The exponent is the largest
that reaches the wanted entropy, raised further where a small source would
otherwise be repeated more often than allowed. A source's documents fall into
blocks by hash; its budget is met by whole passes over the blocks and a last
part of a pass, taken in a permuted order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitboss.llm.expressions import small, words_of
from pitboss.llm.graph import saved

BLOCKS = 256
# Wanted entropy of the weights, as a share of the entropy of equal weights.
TARGET_ENTROPY = 0.95
MAX_EPOCHS = 4.0
SECTIONS = 32
PASSES = 5


def temperature(sources: DataFrame, target_entropy: float, max_epochs: float) -> float:
    """The exponent for `sources` (source, words), cut to 1 part in 32^5.

    Entropy falls and repetition shrinks as the exponent grows, so each pass
    splits the interval that holds the answer into 32 parts at once. One pass
    is a grouped aggregate over the sources; only its 33 rows come back.
    """
    def search(wanted: Column, low: float, high: float) -> tuple[float, float]:
        """Bounds of the place where `wanted` turns from true (below) to false (above)."""
        for _ in range(PASSES):
            step = (high - low) / SECTIONS
            grid = F.explode(F.transform(F.sequence(F.lit(0), F.lit(SECTIONS)), lambda i: F.lit(low) + i * step)).alias("exponent")
            sizes = sources.select("share", grid).withColumn("raised", F.pow("share", "exponent"))
            rows = (sizes.groupBy("exponent").agg(
                F.sum("raised").alias("norm"), F.sum(F.col("raised") * F.log("raised")).alias("heat"), F.count("*").alias("n"),
                F.max(F.col("raised") / F.col("share")).alias("steepest"))
                .select("exponent", wanted.alias("below")).collect())
            below = [row.exponent for row in rows if row.below]
            low = max(below, default=low)
            high = min([high, *(row.exponent for row in rows if not row.below and row.exponent > low)])
        return low, high

    entropy = F.log("norm") - F.col("heat") / F.col("norm")
    even_enough, _ = search(entropy >= target_entropy * F.log("n"), 0.0, 1.0)
    _, seldom_enough = search(F.col("steepest") / F.col("norm") > max_epochs, 0.0, 1.0)
    repeats_at_zero = sources.select((1 / (F.count("*") * F.min("share"))).alias("x")).first().x
    return max(even_enough, seldom_enough if repeats_at_zero is not None and repeats_at_zero > max_epochs else 0.0)


def mix_sources(docs: DataFrame, target_entropy: float = TARGET_ENTROPY, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """`docs` (doc_id, text, source and any others) mixed to its target weights.

    Every document comes back once for each pass that takes it, with the columns
    epoch (from 0), weight (its source's), and place (0 to 1): sorted by place,
    all sources run out together. As many words are dealt as `docs` has, to
    within a block of each source. Rows without source form a source of their
    own; texts without words weigh nothing and go with their block; repeated
    rows are dealt alike. Columns of `docs` with these three names are replaced.
    """
    docs = docs.drop("epoch", "weight", "place")
    block = F.pmod(F.xxhash64("doc_id"), F.lit(BLOCKS))
    blocks = saved(docs.select("source", block.alias("block"), F.size(words_of(F.col("text"))).cast("bigint").alias("words"))
                   .groupBy("source", "block").agg(F.sum("words").alias("words")))
    sizes = blocks.groupBy("source").agg(F.sum("words").alias("size"))
    total = sizes.agg(F.sum("size")).first()[0] or 0
    sources = saved(sizes.withColumn("share", F.col("size") / F.greatest(F.lit(total), F.lit(1))))
    counted = sources.where("size > 0")
    exponent = temperature(counted, target_entropy, max_epochs)
    norm = counted.agg(F.sum(F.pow("share", F.lit(exponent)))).first()[0] or 1.0
    weights = sources.select(F.col("source").alias("of_source"), "size",
                             F.when(F.col("size") > 0, F.pow("share", F.lit(exponent)) / norm).otherwise(0.0).alias("weight"),
                             ).withColumn("epochs", F.when(F.col("size") > 0, F.col("weight") * total / F.col("size")).otherwise(1.0))
    order = Window.partitionBy("source").orderBy(F.xxhash64("source", "block"), "block")
    before = F.coalesce(F.sum("words").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    plan = (blocks.withColumn("begins", before).join(weights, F.col("source").eqNullSafe(F.col("of_source")))
            .withColumn("begins", F.col("begins") / F.greatest("size", F.lit(1)))
            .withColumn("middle", F.col("begins") + F.col("words") / F.greatest("size", F.lit(1)) / 2)
            .withColumn("times", F.greatest(F.lit(0), F.ceil(F.round(F.col("epochs") - F.col("middle"), 9))).cast("int"))
            .where("times > 0").select("of_source", F.col("block").alias("of_block"), "weight", "epochs", "begins", "times"))
    # Rows travel as one column, so that no column of theirs can clash with the plan's.
    dealt = docs.select(F.struct(*docs.columns).alias("whole_row"), "source", block.alias("of_doc")).join(
        small(saved(plan), BLOCKS * 1000), F.col("source").eqNullSafe(F.col("of_source")) & (F.col("of_doc") == F.col("of_block")))
    epoch = F.explode(F.sequence(F.lit(0), F.col("times") - 1)).alias("epoch")
    place = F.least(F.lit(1.0), (F.col("epoch") + F.col("begins")) / F.greatest("epochs", F.lit(1e-9))).alias("place")
    return dealt.select("whole_row", "weight", "epochs", "begins", epoch).select("whole_row.*", "epoch", "weight", place)


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """doc_id, source, epoch, weight and place of every document dealt from `documents`."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return mix_sources(docs).select("doc_id", "source", "epoch", "weight", "place")
