"""Packing against the tokenizer library and the least number of sequences, on small made-up texts."""

from __future__ import annotations

import os
import random
from collections import Counter
from itertools import combinations_with_replacement

import numpy as np
from tokenizers import Tokenizer

from pitboss.llm.packing import VOCABULARY, bin_plan, encoder, fullest, pack, sequences, token_pieces


def _vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def test_tokens_equal_those_of_the_tokenizer_library():
    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    draw = random.Random(4)
    letters = ["a", "the", "'ll", "'s", " ", "  ", "\n", "\t", "\r\n", "1", "½", "é", "é", "中", "ß", " ", "　", "👍🏽", "<|endoftext|>",
               "<|", "\x00", "\x85", "ｈ", "١", "—", "'", "_", "​", *(chr(draw.randrange(0x20, 0xD800)) for _ in range(3000))]
    texts = ["", *("".join(draw.choices(letters, k=draw.randrange(1, 60))) for _ in range(2000))]
    encode = encoder(_vocabulary())
    for text, expected in zip(texts, known.encode_batch(texts, add_special_tokens=False)):
        assert encode.encode(text, allowed_special="all") == expected.ids, repr(text)


def test_fullest_combination_equals_the_best_of_all():
    draw = random.Random(6)
    for _ in range(200):
        counts = {draw.randrange(1, 15): draw.randrange(1, 4) for _ in range(4)}
        capacity = draw.randrange(0, 30)
        best = max(sum(c) for k in range(13) for c in combinations_with_replacement(counts, k)
                   if sum(c) <= capacity and all(n <= counts[x] for x, n in Counter(c).items()))
        found = fullest(counts, capacity)
        assert sum(x * n for x, n in found.items()) == best and all(n <= counts[x] for x, n in found.items())


def test_plan_places_every_text_with_little_slack():
    counts = {x: 1 + x * 7919 % 1000 for x in range(1, 2049)}
    plan, placed = bin_plan(counts), Counter()
    for times, lengths in plan:
        assert sum(x * n for x, n in lengths.items()) <= 2048
        placed.update({x: times * n for x, n in lengths.items()})
    assert placed == counts
    assert sum(times for times, _ in plan) <= 1.005 * sum(x * n for x, n in counts.items()) / 2048


def test_sequences_hold_every_token_once(spark):
    texts = [None, "", "one two three", "word " * 200, "a b c d e f g", *["the same text"] * 9, "x" * 5000]
    docs = spark.createDataFrame([(i, t, "extra", 1) for i, t in enumerate([*texts, "one two three"])], "doc_id long, text string, number string, length int")
    packed = pack(token_pieces(docs, _vocabulary(), 64), 64)
    rows, encode = packed.collect(), encoder(_vocabulary())
    joined = {r.sequence_id: np.frombuffer(r.ids, "<u4") for r in sequences(packed).collect()}
    assert sorted(joined) == list(range(len(joined)))
    assert sum(map(len, joined.values())) == sum(r.length for r in rows) and max(map(len, joined.values())) <= 64
    for doc_id, text in enumerate([*texts, "one two three"]):
        own = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.piece)
        assert all(r.length == 64 for r in own[1:])
        tokens = [t for r in own for t in joined[r.sequence_id][r.offset:r.offset + r.length].tolist()]
        assert tokens == [*encode.encode(text or ""), 0]


def test_no_documents_give_no_sequences(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack(token_pieces(docs, _vocabulary())).collect() == []
