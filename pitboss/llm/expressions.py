"""Column expressions on words and arrays shared by the native text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE_CLASS = r"\x20\x09-\x0D"


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with `value` computed once however often `use` mentions it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def words_of(text: Column) -> Column:
    """The words of a text: maximal runs of characters other than space and 0x09-0x0D. Null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"[{SPACE_CLASS}]+"), "")


def windows_of(hashes: Column, width: int) -> Column:
    """For each word hash, the hash of it and its `width` - 1 followers.

    The last windows are shorter; as they all differ in length, they equal no
    other window of any text.
    """
    return bind(hashes, lambda h: F.transform(
        h, lambda x, i: F.xxhash64(x, *(F.get(h, i + j) for j in range(1, width)))))


def small(df: DataFrame, max_rows: int = 10_000) -> DataFrame:
    """`df` marked for broadcast if it has at most `max_rows` rows; a larger one is joined by a shuffle."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def total(values: Column, kind: str = "bigint") -> Column:
    return F.aggregate(values, F.lit(0).cast(kind), lambda a, x: a + x)
