"""A Merkle tree over a dataset, which proves for each row that the data hold it unchanged.

Rows are leaves. Within a group they stand in order of their id, and every RUN
consecutive nodes become one node of the next level, until one is left; the
groups' tops are joined likewise into the root.

A leaf's place comes from a bitmap of its group's ids, kept as words of 64 bits
of which empty ones don't exist. A directory holds the number of ids before each
word, and the bits below an id give the rest, so the leaves are never sorted.
Keyed by their place, nodes fall into slot arrays, each of which takes a task
several levels up at once. The other nodes on the way are the proof.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitboss.llm.graph import saved, stored
from pitboss.operators.running import running_totals

RUN = 3
# Levels that one slot array covers; it has RUN ** LEVELS slots at most.
LEVELS = 7
SLOTS = RUN ** LEVELS
# Bits of an id that a word covers, then those that each level of the directory does: no window has more than about 2^15 rows.
DIRECTORY_BITS = (6, 20, 35, 50)
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
PROOF = "array<struct<before:string,after:string>>"


def leaf_digest(*values: Column) -> Column:
    """The digest of a row: of each value its length in bytes, a colon and the value; `-` if null."""
    parts = [F.when(v.isNull(), "-").otherwise(F.concat(F.octet_length(v.cast("string")), F.lit(":"), v.cast("string"))) for v in values]
    return F.sha2(F.concat(*parts), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda digest, run: F.sha2(F.concat(run.before, digest, run.after), 256))


def proof_digest(proof: Column) -> Column:
    """The digest of all digests of a proof, level by level and left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda run: F.concat(run.before, run.after)), ""), 256)


def _before(counts: DataFrame, level: int = 0) -> DataFrame:
    """`counts` (tree, at, rows) with `ahead`, the rows before each in its tree. at: an id without its last DIRECTORY_BITS[level] bits."""
    order = Window.orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    if level == len(DIRECTORY_BITS) - 1:
        return counts.withColumn("ahead", F.coalesce(F.sum("rows").over(order.partitionBy("tree")), F.lit(0)))
    counts = counts.withColumn("block", F.shiftright("at", DIRECTORY_BITS[level + 1] - DIRECTORY_BITS[level]))
    near = counts.withColumn("near", F.coalesce(F.sum("rows").over(order.partitionBy("tree", "block")), F.lit(0)))
    blocks = _before(counts.groupBy("tree", F.col("block").alias("at")).agg(F.sum("rows").alias("rows")), level + 1)
    return (near.join(blocks.select("tree", F.col("at").alias("block"), "ahead"), ["tree", "block"])
            .withColumn("ahead", F.col("near") + F.col("ahead")).drop("block", "near"))


def _placed(leaves: DataFrame) -> DataFrame:
    """Leaves (tree, id, digest, ...) with their place in the tree, from 0, and `total`, the tree's leaves."""
    # Null ids come first, in a word of their own.
    at = F.coalesce(F.shiftright("id", DIRECTORY_BITS[0]), F.lit(-(1 << 58)))
    leaves = leaves.withColumn("at", at).withColumn("bit", F.coalesce(F.col("id").bitwiseAND(63), F.lit(0)).cast("int"))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bit"))
    words = stored(leaves.groupBy("tree", "at").agg(F.bit_or(bit).alias("bits"), F.count("*").alias("rows")), "id_bitmap")
    totals = words.groupBy("tree").agg(F.sum("rows").alias("total"))
    directory = _before(words.select("tree", "at", "rows")).drop("rows").join(totals, "tree")
    found = leaves.join(words.join(directory, ["tree", "at"]), ["tree", "at"])
    # The bits below an id are the ids before it, unless some of the word's ids repeat: those few words are counted row by row.
    single = F.bit_count("bits") == F.col("rows")
    below = F.bit_count(F.col("bits").bitwiseAND(F.bitwise_not(F.call_function("shiftleft", F.lit(-1).cast("long"), F.col("bit")))))
    order = Window.partitionBy("tree", "at").orderBy("id", "digest")
    found = saved(found)
    placed = found.where(single).withColumn("place", F.col("ahead") + below).unionAll(
        found.where(~single).withColumn("place", F.col("ahead") + F.row_number().over(order) - 1))
    return placed.drop("at", "bit", "bits", "rows", "ahead")


def _slots(table: pa.Table) -> tuple[list[int], list[list[str]]]:
    """(each row's slot, the nodes of each level from these up) of one slot array."""
    places, digests, total = (table.column(c).to_pylist() for c in ("place", "digest", "total"))
    places, levels, left = [p % SLOTS for p in places], [[""] * len(places)], total[0]
    for place, digest in zip(places, digests):
        levels[0][place] = digest
    while left > 1 and len(levels) <= LEVELS:
        below = levels[-1]
        levels.append([sha256("".join(below[i:i + RUN]).encode()).hexdigest() for i in range(0, len(below), RUN)])
        left = -(-left // RUN)
    return places, levels


def _top(key: tuple, nodes: pa.Table) -> pa.Table:
    _, levels = _slots(nodes)
    left = -(-nodes.column("total")[0].as_py() // RUN ** (len(levels) - 1))
    return pa.table({"tree": [key[0].as_py()], "place": [key[1].as_py()], "digest": [levels[-1][0]], "total": [left]})


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """`nodes` (tree, place, digest, total), then the tops of their slot arrays, and so on up to one node for each tree."""
    stages, size = [nodes], nodes.agg(F.max("total")).first()[0] or 0
    while size > 1:
        groups = stages[-1].select("tree", "place", "digest", "total").groupBy("tree", F.floor(F.col("place") / SLOTS).alias("group"))
        stages.append(saved(groups.applyInArrow(_top, "tree string, place long, digest string, total long")))
        size = -(-size // SLOTS)
    return stages


def _descend(stages: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The nodes of the first stage with their proofs: the other nodes of each run on the way up, then what `tops` (tree, place, proof) has."""
    for nodes in reversed(stages[:-1]):
        schema = StructType([*nodes.schema.fields, *tops.select("proof").schema.fields])

        def down(own: pa.Table, above: pa.Table) -> pa.Table:
            rest = above.column("proof")[0].as_py()
            places, levels = _slots(own)
            proofs = []
            for place in places:
                proof = []
                for level in levels[:-1]:
                    first = place - place % RUN
                    proof.append({"before": "".join(level[first:place]), "after": "".join(level[place + 1:first + RUN])})
                    place //= RUN
                proofs.append(proof + rest)
            column = pa.array(proofs, pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())])))
            return own.append_column("proof", column)

        group = F.floor(F.col("place") / SLOTS)
        tops = (nodes.groupBy("tree", group.alias("group"))
                .cogroup(tops.select("tree", "place", "proof").groupBy("tree", F.col("place").alias("group")))
                .applyInArrow(down, schema))
    return tops


def manifest(docs: DataFrame, columns: Sequence[str] = COLUMNS, id_column: str = "doc_id", group_column: str = "source",
             keep: Sequence[str] = ()) -> DataFrame:
    """Each row's leaf in the Merkle tree over `docs`, with the proof that the root covers it.

    Returns id_column, leaf, subroot (the top of its group), root, proof and the
    columns of `keep`. proof has for each level, from the leaf up, the digests
    before and after the row's own one in its run; `folded(leaf, proof)` is the
    root as long as the row hasn't changed. Digests are lower-case hexadecimal.

    columns: what a leaf covers, in this order; others may change. Groups are
    ordered by name in bytes, rows without group forming the first one. Within
    a group, a null id comes first, and rows that share an id are leaves side by
    side in order of their digests. An empty table gives no rows.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_column).cast("string")), F.lit("-"))
    kept = F.struct(F.lit(0).alias("_"), *(F.col(c) for c in keep)).alias("kept")
    leaves = saved(docs.select(tree.alias("tree"), F.col(id_column).cast("long").alias("id"),
                               leaf_digest(*(F.col(c) for c in columns)).alias("digest"), kept))
    stages = _climb(saved(_placed(leaves)))
    # A tree of one leaf is at its top already; smaller trees stay as they are while larger ones still climb.
    subroots = saved(stages[-1].select("tree", "digest"))
    groups = running_totals(subroots.select("tree", "digest", F.lit("root").alias("all")), None, None, "number", key="all", order=("tree",))
    groups = saved(groups.select(F.col("all").alias("tree"), (F.col("number") - 1).cast("long").alias("place"), "digest",
                                 F.lit(subroots.count()).cast("long").alias("total"), F.col("tree").alias("group_tree")))
    forest = _climb(groups)
    nothing = F.array().cast(PROOF).alias("proof")
    proofs = saved(_descend(forest, forest[-1].select("*", nothing)))
    tops = proofs.select(F.col("group_tree").alias("tree"), F.lit(0).cast("long").alias("place"), "proof")
    proven = _descend(stages, tops) if len(stages) > 1 else stages[0].join(tops.drop("place"), "tree")
    root = F.lit((forest[-1].select("digest").first() or [None])[0])
    return proven.join(subroots.withColumnRenamed("digest", "subroot"), "tree").select(
        F.col("id").cast(docs.schema[id_column].dataType).alias(id_column), F.col("digest").alias("leaf"), "subroot",
        root.alias("root"), "proof", *(F.col(f"kept.`{c}`").alias(c) for c in keep))
