"""Passages of 50 words or more that repeat across documents.

Every run of 50 words has 46 five-word shingles, and each of several hash
functions picks the smallest of them. As a run slides over a text, a pick stays
the same over a whole interval of positions (a compact window, a node of the
Cartesian tree of the hashes). Two hashes make a key, and intersecting their
intervals leaves a few cells per text; cells of different documents with equal
picks point to the same passage. Each run has several such keys of hashes of
their own, and one that agrees is enough, so that changed words don't hide it. The texts are then laid over each other at the
picked place, and runs that share enough shingles there are reported, also
where words were changed, put in or left out.

A line that very many texts share fills the picks of some runs, though what
surrounds it differs. Where a cell so brings together texts that don't match its
first one, the next passes look at these places again with more hashes, and at
last with the whole run as the key, instead of comparing all texts of the cell.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitboss.llm.expressions import small
from pitboss.llm.graph import saved, stored
from pitboss.llm.near_dedup import MAX_BROADCAST_IDS
from pitboss.llm.words import SHINGLE_WORDS, constants, distinct, mix, shingles, split_words

PASSAGE_WORDS = 50
RUN = PASSAGE_WORDS - SHINGLE_WORDS + 1
# Keys of each run and hashes of each key in each pass; in the last one, a single key covers a whole run.
# Two runs with a similarity of 0.8 agree in none of the first pass's keys in 0.2 % of all cases, in the second's in 0.4 %.
PASSES = ((6, 2), (14, 5), None)
# Two runs of 46 shingles must share so many: 41 are a Jaccard similarity of 0.8.
RUN_AGREE = 41
# So many words can be put in or left out within a run of at most twice RUN that stays similar.
MAX_DRIFT = 15
# Shifts so close together are tried as one, with that much more drift.
SHIFT_STEP = 8
# Shifts of texts that share more pairs of equal shingles (by repeating themselves) are all tried without counting them first.
MOST_MATCHES = 1 << 20
PLACE_BITS = np.uint64(28)
BLOCK_BYTES = 16 << 20
# Bits that tell cells apart within one part of their table; parts grow in number with the corpus. A chance match costs one comparison.
KEY_BITS = 32


def window_minima(values: np.ndarray, width: int = RUN) -> np.ndarray:
    """The minimum of each `width` consecutive values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def cells(values: np.ndarray, first: np.ndarray, factors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, key, place) for each cell of one key: the joint hash of its picks and where the first of them lies, in words.

    values, first: shingles of consecutive texts. factors: one constant for each hash of the key.
    """
    order = (values * factors[0] >> PLACE_BITS) << PLACE_BITS | np.arange(len(values), dtype=np.uint64)
    picked = (window_minima(order) & np.uint64((1 << int(PLACE_BITS)) - 1)).astype(np.int64)
    key = values[picked]
    for factor in factors[1:]:
        key += window_minima((values * factor >> np.uint64(32)).astype(np.uint32)) * factor
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))[:len(key)]
    new = np.append(True, (key[1:] != key[:-1]) | (text[1:] != text[:-1]) | (picked[1:] != picked[:-1]))
    chosen = np.flatnonzero(new & (np.arange(len(key)) + RUN <= first[text + 1]))
    return text[chosen], mix(key[chosen]), picked[chosen] - first[text[chosen]]


def whole_runs(values: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, key, place) for each run: the hash of all its shingles in order and where it begins."""
    start = np.arange(len(values) - RUN + 1)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))[:len(start)]
    key = np.zeros(len(start), np.uint64)
    for i, factor in enumerate(constants(RUN, seed=7)):
        key += values[i:i + len(start)] * factor
    inside = start + RUN <= first[text + 1]
    return text[inside], mix(key[inside]), start[inside] - first[text[inside]]


def surroundings(first: np.ndarray, near: list[np.ndarray | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, start, end) of the stretches that runs over one of the text's places `near` take up; the whole text where that is None."""
    found = [(np.zeros(0, np.int64),) * 3]
    for i, places in enumerate(near):
        low, high = (np.array([x]) for x in first[i:i + 2])
        if places is not None:
            places = np.sort(places) + first[i]
            apart = np.flatnonzero(np.diff(places) >= 2 * RUN)
            low = np.maximum(places[np.append(0, apart + 1)] - RUN + 1, low)
            high = np.minimum(places[np.append(apart, len(places) - 1)] + RUN, high)
        found.append((np.full(len(low), i), low, high))
    return tuple(np.concatenate(x) for x in zip(*found))


def _cells_of(docs: pa.Table, finders: list, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, cell, place) of all cells of doc_id, text; where a row names places (near), only of runs over one of them.

    bits: how many bits of their hash tell cells apart.
    """
    rows, cells_found, places_found = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    docs = docs.combine_chunks()
    near = docs["near"].chunk(0) if docs.num_rows else None
    for words in split_words(docs["text"].chunk(0)) if docs.num_rows else ():
        values, first = shingles(words)
        known = near.slice(words.row, len(first) - 1)
        of, start, end = np.arange(len(first) - 1), first[:-1], first[1:]
        if known.null_count < len(known):
            of, start, end = surroundings(first, [x.values.to_numpy() if x.is_valid else None for x in known])
            values = np.concatenate([values[:0], *(values[i:j] for i, j in zip(start, end))])
        pieces = np.append(0, np.cumsum(end - start))
        for finder in finders if len(values) >= RUN else ():
            piece, key, place = finder(values, pieces)
            rows.append(words.row + of[piece])
            cells_found.append(key >> np.uint64(64 - bits))
            places_found.append(place + start[piece] - first[of[piece]])
    return np.concatenate(rows), np.concatenate(cells_found), np.concatenate(places_found)


def _pack(values: np.ndarray) -> bytes:
    """Integers byte by byte, all first bytes first: the high ones are mostly zero and so compress well."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def _unpack(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    pieces = [np.frombuffer(x, np.uint8).reshape(size, -1).T for x in column.to_pylist()]
    return np.ascontiguousarray(np.concatenate([np.zeros((0, size), np.uint8), *pieces])).view(dtype).ravel()


def _sorted_cells(docs: pa.Table, finders: list, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(doc_id, cell, place) of all cells of the documents by cell, and where each different cell begins."""
    row, cell, place = _cells_of(docs, finders, bits)
    order = np.argsort(cell)
    cell = cell[order]
    return docs["doc_id"].to_numpy()[row[order]], cell, place[order], np.flatnonzero(np.append(True, cell[1:] != cell[:-1])[:len(cell)])


def _first_of(ids: np.ndarray, place: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest document of each group of consecutive rows, and its first place there."""
    if not len(begins):
        return ids[:0], place[:0]
    first = np.minimum.reduceat(ids, begins)
    others = ids != np.repeat(first, np.diff(begins, append=len(ids)))
    return first, np.minimum.reduceat(np.where(others, np.iinfo(place.dtype).max, place), begins)


def _keys(finders: list, parts_log2: int):
    """One row for each part of the table of cells: the block's different cells there, the first document and place of each, and which of them several of its documents have."""
    def ask(docs: pa.Table) -> pa.Table:
        ids, cell, place, begins = _sorted_cells(docs, finders, KEY_BITS + parts_log2)
        first, at = _first_of(ids, place.astype(np.uint32), begins)
        several = np.maximum.reduceat(ids, begins) != first if len(begins) else np.zeros(0, bool)
        cell = cell[begins]
        used, start = np.unique(cell >> np.uint64(KEY_BITS), return_index=True)
        spans = list(zip(start, np.append(start[1:], len(cell))))
        low = cell.astype(np.uint32)
        return pa.table({"part": pa.array(used.astype(np.int64)), "block": pa.array(np.full(len(used), docs["block"][0].as_py(), np.int64)),
                         "keys": pa.array([low[i:j].tobytes() for i, j in spans], pa.binary()),
                         "ids": pa.array([_pack(first[i:j]) for i, j in spans], pa.binary()),
                         "places": pa.array([_pack(at[i:j]) for i, j in spans], pa.binary()),
                         "several": pa.array([np.packbits(several[i:j]).tobytes() for i, j in spans], pa.binary())})
    return ask


def _flags(column: pa.ChunkedArray, sizes: list[int]) -> np.ndarray:
    bits = [np.unpackbits(np.frombuffer(x, np.uint8), count=n) for x, n in zip(column.to_pylist(), sizes)]
    return np.concatenate([np.zeros(0, np.uint8), *bits]).astype(bool)


def _repeated(asked: pa.Table) -> pa.Table:
    """For every block, which of the cells that it sent are also elsewhere, in the order in which it sent them, and the first document and place of these."""
    keys = [np.frombuffer(x, np.uint32) for x in asked["keys"].to_pylist()]
    sizes = [len(x) for x in keys]
    keys = np.concatenate(keys)
    order = np.argsort(keys)
    begins = np.flatnonzero(np.append(True, np.diff(keys[order]) != 0))
    count = np.diff(begins, append=len(keys))
    several = np.logical_or.reduceat(_flags(asked["several"], sizes)[order], begins)
    known = np.zeros(len(keys), bool)
    known[order] = np.repeat((count > 1) | several, count)
    first, at = _first_of(_unpack(asked["ids"], np.int64)[order], _unpack(asked["places"], np.uint32)[order], begins)
    ids, places = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.uint32)
    ids[order], places[order] = np.repeat(first, count), np.repeat(at, count)
    ends = np.cumsum(sizes)
    spans = [(slice(i, j), known[i:j]) for i, j in zip(ends - sizes, ends)]
    return pa.table({"of_block": asked["block"], "part": asked["part"], "size": pa.array(sizes, pa.int64()),
                     "known": pa.array([np.packbits(x).tobytes() for _, x in spans], pa.binary()),
                     "ids": pa.array([_pack(ids[span][x]) for span, x in spans], pa.binary()),
                     "places": pa.array([_pack(places[span][x]) for span, x in spans], pa.binary())})


def _pieces(values: np.ndarray, begins: np.ndarray) -> pa.Array:
    """The bytes of the values from each of `begins` to the next."""
    ends = np.append(begins[1:], len(values))
    return pa.array([values[i:j].tobytes() for i, j in zip(begins, ends)], pa.binary())


def _members(finders: list, parts_log2: int):
    """The block's cells that other documents have too, one row for each document and first document of its cells."""
    def find(docs: pa.Table, replies: pa.Table) -> pa.Table:
        ids, cell, place, begins = _sorted_cells(docs, finders, KEY_BITS + parts_log2)
        replies = replies.sort_by("part")
        known = _flags(replies["known"], replies["size"].to_pylist())
        count = np.diff(begins, append=len(cell))
        keep = np.repeat(known, count)
        ids, cell, place = ids[keep], cell[keep], place[keep]
        source, source_place = (np.repeat(_unpack(replies[c], kind), count[known]) for c, kind in (("ids", np.int64), ("places", np.uint32)))
        shift = place - source_place.astype(np.int64)
        order = np.lexsort((shift, source, ids))
        ids, source, shift = ids[order], source[order], shift[order]
        new = np.append(True, (ids[1:] != ids[:-1]) | (source[1:] != source[:-1]))[:len(ids)]
        begins = np.flatnonzero(new)
        other = new | np.append(True, shift[1:] != shift[:-1])[:len(ids)]
        lists = np.append(np.cumsum(other)[begins] - 1, other.sum()).astype(np.int32)
        return pa.table({"doc_id": pa.array(ids[begins]), "source_id": pa.array(source[begins]),
                         "shifts": pa.ListArray.from_arrays(pa.array(lists), pa.array(shift[other])),
                         "cells": _pieces(cell[order], begins), "places": _pieces(place[order].astype(np.uint32), begins)})
    return find


def shared_cells(docs: DataFrame, keys: tuple[int, int] | None) -> DataFrame:
    """Every cell that at least two documents of `docs` (doc_id, text, near) have.

    One row for each document and each source_id, the first document that has
    some of its cells (it may be the document itself): these cells and their
    places, packed, and by how many words the places lie after the source's.

    Documents fall into blocks of a few megabytes. Each sends its cells, packed,
    to the part of the table that their hash belongs to, and learns which are
    repeated and where they are first.
    """
    finders = [partial(cells, factors=x) for x in constants(keys[0] * keys[1], seed=5).reshape(keys)] if keys else [whole_runs]
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    parts_log2 = int(blocks - 1).bit_length()
    dealt = docs.withColumn("block", F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(blocks)))
    asked = dealt.groupBy("block").applyInArrow(_keys(finders, parts_log2), "part long, block long, keys binary, ids binary, places binary, several binary")
    replies = asked.groupBy("part").applyInArrow(_repeated, "of_block long, part long, size long, known binary, ids binary, places binary")
    return (dealt.groupBy("block").cogroup(replies.groupBy("of_block"))
            .applyInArrow(_members(finders, parts_log2), "doc_id long, source_id long, shifts array<long>, cells binary, places binary"))


def _open_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The cells of each row that lie in none of the document's spans."""
    for batch in batches:
        sources, found = [], []
        for source, packed, places, spans in zip(*(batch.column(c).to_pylist() for c in ("source_id", "cells", "places", "spans"))):
            places = np.frombuffer(places, np.uint32)
            edges = np.zeros(int(places.max()) + 2, np.int64)
            for span in spans or ():
                if span["first_word"] < len(edges):
                    edges[span["first_word"]] += 1
                    edges[min(span["end_word"], len(edges) - 1)] -= 1
            left = distinct(np.frombuffer(packed, np.int64)[np.cumsum(edges)[places] == 0])
            sources.append(np.full(len(left), source))
            found.append(left)
        yield pa.record_batch([pa.array(np.concatenate([np.zeros(0, np.int64), *x])) for x in (sources, found)], names=["source_id", "cell"])


def _places_in(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Where each row's document has one of the cells `wanted`."""
    for batch in batches:
        near = [np.frombuffer(places, np.uint32)[np.isin(np.frombuffer(packed, np.int64), wanted.values.to_numpy())].astype(np.int64)
                for packed, places, wanted in zip(batch.column("cells").to_pylist(), batch.column("places").to_pylist(), batch.column("wanted"))]
        yield pa.record_batch([batch.column("doc_id"), pa.array(near, pa.list_(pa.int64()))], names=["doc_id", "near"])


class Places:
    """The shingles of a text, to be looked up by value near a place."""

    def __init__(self, values: np.ndarray):
        self.values = values

    @cached_property
    def known(self) -> np.ndarray:
        return distinct(self.values)

    @cached_property
    def order(self) -> np.ndarray:
        return np.sort(np.searchsorted(self.known, self.values) << int(PLACE_BITS) | np.arange(len(self.values)))

    @cached_property
    def begins(self) -> np.ndarray:
        """Where in `order` each value begins, then its length."""
        return np.searchsorted(self.order, np.arange(len(self.known) + 1) << int(PLACE_BITS))

    def ranks(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(index, rank here) of those values that occur here at all."""
        rank = np.minimum(np.searchsorted(self.known, values), len(self.known) - 1)
        index = np.flatnonzero(self.known[rank] == values)
        return index, rank[index]

    def places_of(self, rank: np.ndarray) -> np.ndarray:
        """Where the values with these ranks lie here, in order."""
        wanted = np.zeros(len(self.known), bool)
        wanted[rank] = True
        return np.sort(self.order[wanted[self.order >> int(PLACE_BITS)]] & ((1 << int(PLACE_BITS)) - 1))

    def promising(self, index: np.ndarray, rank: np.ndarray, shifts: np.ndarray) -> np.ndarray:
        """The shifts near which at least RUN_AGREE equal shingles lie."""
        first, end = self.begins[rank], self.begins[rank + 1]
        if (end - first).sum() > MOST_MATCHES:
            return shifts
        at = np.arange((end - first).sum()) + np.repeat(first - np.append(0, np.cumsum(end - first)[:-1]), end - first)
        apart = np.sort(np.repeat(index, end - first) - (self.order[at] & ((1 << int(PLACE_BITS)) - 1)))
        near = np.searchsorted(apart, shifts + MAX_DRIFT, "right") - np.searchsorted(apart, shifts - MAX_DRIFT)
        return shifts[near >= RUN_AGREE]

    def nearest(self, index: np.ndarray, rank: np.ndarray, shift: int) -> tuple[np.ndarray, np.ndarray]:
        """(index, place) of each value that lies here close to index - shift; no place is given twice."""
        drift, wanted = MAX_DRIFT + SHIFT_STEP // 2, index - shift
        inside = (wanted >= -drift) & (wanted < len(self.order) + drift)
        index, rank, wanted = index[inside], rank[inside], wanted[inside]
        after = np.searchsorted(self.order, (rank << int(PLACE_BITS)) + np.maximum(wanted, 0))
        place, distance = np.zeros(len(index), np.int64), np.full(len(index), drift + 1)
        for at in (after, after - 1):
            found = self.order[np.clip(at, 0, len(self.order) - 1)]
            here = found & ((1 << int(PLACE_BITS)) - 1)
            closer = (found >> int(PLACE_BITS) == rank) & (np.abs(here - wanted) < distance)
            place[closer], distance[closer] = here[closer], np.abs(here - wanted)[closer]
        order = np.flatnonzero(distance <= drift)
        order = order[np.lexsort((distance[order], place[order]))]
        order = np.sort(order[np.append(True, np.diff(place[order]) > 0)[:len(order)]])
        return index[order], place[order]


def similar_runs(i: np.ndarray, j: np.ndarray) -> list[tuple[int, int, int, float]]:
    """Runs that two texts share, given where equal shingles lie in them: (start, end, start in the other, share that agrees).

    Two runs of at least RUN shingles are similar when they share 80 % of all
    they hold. A longer similar run always has a part of at most twice RUN that
    is similar too.
    """
    starts, ends = [], []
    i, j = i.astype(np.int32), j.astype(np.int32)
    for low in range(0, len(i) - RUN_AGREE + 1, 1024):
        p = np.arange(low, min(low + 1024, len(i) - RUN_AGREE + 1), dtype=np.int32)[:, None]
        q = np.minimum(p + np.arange(RUN_AGREE - 1, 2 * RUN, dtype=np.int32), np.int32(len(i) - 1))
        good = 9 * (q - p + 1) >= 4 * (np.maximum(i[q] - i[p] + 1, RUN) + np.maximum(j[q] - j[p] + 1, RUN))
        some = good.any(axis=1)
        starts.append(p[some, 0])
        ends.append(q[some, good.shape[1] - 1 - good[some, ::-1].argmax(axis=1)])
    starts, ends = np.concatenate(starts), np.maximum.accumulate(np.concatenate(ends))
    if not len(starts):
        return []
    breaks = np.flatnonzero(starts[1:] > ends[:-1])
    return [(int(i[p]), int(i[q]) + 1, int(j[p]), float((q - p + 1) / (i[q] - i[p] + 1)))
            for p, q in zip(starts[np.append(0, breaks + 1)], ends[np.append(breaks, len(ends) - 1)])]


def aligned_runs(a: np.ndarray, b: np.ndarray, shift: int) -> list[tuple[int, int, int, float]]:
    """Runs in which two texts agree shingle by shingle when `b` is moved by `shift`, as `similar_runs` gives them."""
    low, high = max(0, shift), min(len(a), len(b) + shift)
    if high - low < RUN_AGREE:
        return []
    same = a[low:high] == b[low - shift:high - shift]
    if same.all():
        return [(low, high, low - shift, 1.0)]
    if np.count_nonzero(same) < RUN_AGREE:
        return []
    agree = np.append(0, np.cumsum(same))
    edges = np.zeros(len(agree), np.int64)
    for width, wanted in ((RUN_AGREE, RUN_AGREE), (RUN, RUN_AGREE), (2 * RUN, 2 * RUN_AGREE)):
        starts = np.flatnonzero(agree[width:] - agree[:-width] >= wanted)
        edges[starts] += 1
        edges[starts + width] -= 1
    inside = np.diff(np.cumsum(edges) > 0, prepend=False)
    found = []
    for start, end in np.flatnonzero(inside).reshape(-1, 2):
        equal = start + np.flatnonzero(same[start:end])
        start, end = int(equal[0]), int(equal[-1]) + 1
        found.append((low + start, low + end, low + start - shift, len(equal) / (end - start)))
    return found


def joined(runs: list[tuple[int, int, int, float]]) -> list[tuple[int, int, int, float]]:
    """Runs that meet in both texts, but for a few words put in or left out between them, as one."""
    out = []
    for start, end, at, share in sorted(runs):
        if out and start <= out[-1][1] + SHINGLE_WORDS and abs(start - at - out[-1][0] + out[-1][2]) <= MAX_DRIFT:
            first, last, source, before = out[-1]
            if end > last:
                out[-1] = (first, end, source, (before * (last - first) + share * (end - max(start, last))) / (end - first))
        else:
            out.append((start, end, at, share))
    return out


def similar_spans(a: np.ndarray, b: Places, shifts: list[int]) -> list[tuple[int, int, int, float]]:
    """Where runs of `a` resemble runs of `b` that lie about one of `shifts` before them, as `similar_runs` gives them.

    Most runs agree in place and are found so. Words put in or left out move what
    follows, so where enough equal shingles lie outside these runs, they then
    count wherever they lie within MAX_DRIFT of a shift. Words that repeat within
    a text give many shifts side by side, of which the middle one shares most: it
    comes first, and shifts that match nothing outside the runs found so far are
    passed over.
    """
    shifts = np.sort(shifts)
    middle = int(shifts[len(shifts) // 2])
    found = aligned_runs(a, b.values, middle)
    open_places = np.ones(len(a), bool)
    for start, end, _, _ in found:
        open_places[start:end] = False
    if not open_places.any():
        return joined(found)
    index, rank = b.ranks(a)
    if not _near_open(index, open_places).any() or not _near_open(b.places_of(rank), np.ones(len(b.values), bool)).any():
        return joined(found)
    shifts = b.promising(index, rank, shifts)
    for shift in _middle_first(shifts):
        at = index[open_places[index]]
        if not len(at):
            return joined(found)
        at = at[slice(*np.searchsorted(at, [shift, len(b.values) + shift]))]
        if shift != middle and (a[at] == b.values[at - shift]).any():
            runs = aligned_runs(a, b.values, int(shift))
            for start, end, _, _ in runs:
                open_places[start:end] = False
            found += runs
    close = _near_open(index, open_places)
    index, rank = index[close], rank[close]
    shifts = b.promising(index, rank, shifts) if len(index) else shifts[:0]
    for shift in _middle_first(np.unique(shifts // SHIFT_STEP) * SHIFT_STEP + SHIFT_STEP // 2):
        left = open_places[index]
        if not left.any():
            break
        if len(b.nearest(index[left], rank[left], shift)[0]):
            i, j = b.nearest(index, rank, shift)
            runs = similar_runs(i, j) if len(i) >= RUN_AGREE else []
            for start, end, _, _ in runs:
                open_places[start:end] = False
            found = [x for x in found if not any(start <= x[0] and x[1] <= end for start, end, _, _ in runs)] + runs
    return joined(found)


def _middle_first(shifts: np.ndarray) -> Iterator[int]:
    ranges = deque([(0, len(shifts))] if len(shifts) else [])
    while ranges:
        low, high = ranges.popleft()
        middle = (low + high) // 2
        ranges += [x for x in ((low, middle), (middle + 1, high)) if x[0] < x[1]]
        yield shifts[middle]


def _near_open(index: np.ndarray, open_places: np.ndarray) -> np.ndarray:
    """Which of the places `index` lie in a stretch that may be a similar run and has open ones among them."""
    last = RUN_AGREE - 1
    if len(index) <= last:
        return np.zeros(len(index), bool)
    still_open = np.append(0, np.cumsum(open_places[index]))
    end = np.searchsorted(index, index + 2 * RUN)
    starts = np.flatnonzero((end - np.arange(len(index)) > last) & (still_open[end] > still_open[:-1]))
    edges = np.zeros(len(index) + 1, np.int64)
    edges[starts] += 1
    np.subtract.at(edges, end[starts], 1)
    return np.cumsum(edges)[:-1] > 0


def _shingles_of(texts: pa.Array) -> Iterator[np.ndarray]:
    for words in split_words(texts):
        values, first = shingles(words)
        for i in range(len(first) - 1):
            yield values[first[i]:first[i + 1]]


def span_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans found in document pairs. Rows come sorted by source, whose shingles are kept while it repeats."""
    source, other = None, None
    for batch in batches:
        rows = []
        sources, ids, shifts = (batch.column(c).to_pylist() for c in ("source_id", "doc_id", "shifts"))
        for i, own in enumerate(_shingles_of(batch.column("text"))):
            if sources[i] != source:
                source, other = sources[i], Places(next(_shingles_of(batch.column("source_text").slice(i, 1))))
            rows += [(ids[i], s, e + SHINGLE_WORDS - 1, source, at, share) for s, e, at, share in similar_spans(own, other, shifts[i])]
        columns = list(zip(*rows)) or [[]] * 6
        yield pa.record_batch([pa.array(c, pa.float64() if i == 5 else pa.int64()) for i, c in enumerate(columns)],
                              names=["doc_id", "first_word", "end_word", "source_id", "source_word", "agreement"])


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages of `docs` (doc_id, text) that an earlier document (smaller doc_id) has too.

    Returns doc_id, first_word and end_word (words from 0, end excluded),
    source_id and source_word (where the earlier one has it) and agreement (the
    share of equal shingles), one row for each passage and source found.

    A cell's documents are compared with the first that has it, so a passage in
    very many documents costs one comparison for each of them. Documents
    without a match there go on to the next pass.
    Texts that are null, empty or shorter than 50 words have no passages. Rows
    without doc_id are passed over; rows that share one are the same document,
    and repeats within a document don't count. Other columns are ignored.
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    looked_at, found, compared = texts.withColumn("near", F.lit(None).cast("array<bigint>")), None, None
    for keys in PASSES:
        places = stored(shared_cells(looked_at, keys), "shared_cells")
        later = places.where("doc_id > source_id")
        pairs = later.groupBy("doc_id", "source_id").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("shifts")))).alias("shifts"))
        if compared is not None:
            # Texts laid over each other in the same ways before have nothing new to show.
            pairs = pairs.join(compared, ["doc_id", "source_id", "shifts"], "left_anti")
        pairs = saved(pairs)
        compared = pairs if compared is None else compared.unionAll(pairs)
        known, sources = (texts.join(small(pairs.select(F.col(c).alias("doc_id")).distinct(), MAX_BROADCAST_IDS), "doc_id", "left_semi")
                          for c in ("doc_id", "source_id"))
        spans = saved(pairs.join(known, "doc_id").join(sources.toDF("source_id", "source_text"), "source_id")
                      .select("doc_id", "source_id", "shifts", "text", "source_text")
                      .mapInArrow(span_batches, "doc_id long, first_word long, end_word long, source_id long, source_word long, agreement double"))
        found = spans if found is None else found.unionAll(spans)
        if keys is None:
            break
        covered = found.groupBy("doc_id").agg(F.collect_set(F.struct("first_word", "end_word")).alias("spans"))
        open_cells = (later.join(covered, "doc_id", "left").select("source_id", "cells", "places", "spans")
                      .mapInArrow(_open_cells, "source_id long, cell long").groupBy("source_id").agg(F.collect_set("cell").alias("wanted")))
        # The first document counts too: it may have the cell at several places, of which only one was compared.
        near = saved(places.join(open_cells, "source_id").select("doc_id", "cells", "places", "wanted")
                     .mapInArrow(_places_in, "doc_id long, near array<long>").where("size(near) > 0")
                     .groupBy("doc_id").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near")))
        if near.isEmpty():
            break
        looked_at = texts.join(small(near.select("doc_id"), MAX_BROADCAST_IDS), "doc_id", "left_semi").join(near, "doc_id")
    return found.distinct()


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the words of their spans; the rest stays as written."""
    for batch in batches:
        spans, out = batch.column("spans").to_pylist(), []
        for words in split_words(batch.column("text")):
            for i in range(len(words.offsets) - 1):
                at, end = words.offsets[i], words.offsets[i + 1]
                starts, pieces = words.starts[words.first[i]:words.first[i + 1]], []
                for span in sorted(spans[words.row + i] or [], key=lambda s: s["first_word"]):
                    start = starts[span["first_word"]]
                    pieces.append(words.data[at:max(at, start)].tobytes())
                    at = max(at, starts[span["end_word"]] if span["end_word"] < len(starts) else end)
                out.append(b"".join([*pieces, words.data[at:end].tobytes()]).decode())
        yield pa.record_batch([batch.column("whole_row"), pa.array(out, pa.string())], names=["whole_row", "new_text"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """`docs` with each repeated passage left only in the document with the smallest doc_id.

    All columns stay, and n_chars, if there, follows the text. A document of
    which nothing is left goes; one without repeats is unchanged, as are rows
    with a null or empty text or without doc_id. Repeated rows are all kept.
    """
    spans = (repeated_passages(docs).groupBy("doc_id").agg(F.collect_set(F.struct("first_word", "end_word")).alias("spans"))
             .select(F.col("doc_id").alias("of_doc"), "spans"))
    rows = docs.select(F.struct(*docs.columns).alias("whole_row")).join(
        small(saved(spans), MAX_BROADCAST_IDS // 10), F.col("whole_row.doc_id") == F.col("of_doc"), "left")
    untouched = rows.where("spans is null").select("whole_row.*")
    cut = rows.where("spans is not null").select("whole_row", "whole_row.text", "spans")
    kind = cut.schema["whole_row"].dataType.simpleString()
    cut = cut.mapInArrow(_cut, f"whole_row {kind}, new_text string").where(F.col("new_text").rlike(r"[^\x20\x09-\x0D]"))
    changed = {"text": F.col("new_text"), "n_chars": F.char_length("new_text").cast("long")}
    return untouched.unionAll(cut.select(*(changed.get(c, F.col(f"whole_row.`{c}`")).alias(c) for c in docs.columns)))


def repeated_document_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated passages of the whole `documents` table."""
    return repeated_passages(spark.read.parquet(f"{base_dir}/documents.parquet"))
