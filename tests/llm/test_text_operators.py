"""The text operators on small tables made up for the tests, against plain brute-force versions."""

from __future__ import annotations

import hashlib
import math
import random
import re
import time
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pitboss.llm import (backoff_scores, chat_format, decontaminate, divergence, language_id, mixing, near_dedup,
                         site_quality, substring_dedup, url_rules)
from pitboss.llm.graph import connected_components, saved, stored

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score string, hub string"


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def texts():
    """Random prose with copies, near copies, shared passages and odd texts; column names clash with the operators' own."""
    rng = random.Random(7)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(600)]
    prose = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    out, passage = [None, "", " \n\t ", "One", "one two three", "...", "a b c d e", "x" * 50_000], prose(60)
    out += [" ".join(prose(rng.randint(6, 150))) for _ in range(60)]
    for _ in range(30):
        changed = out[rng.randint(20, 60)].split()
        changed[rng.randrange(len(changed))] = "edited"
        out.append(" ".join(changed))
    out += [" ".join([*prose(20), *passage, *prose(20)]) for _ in range(6)] + [out[30]] * 5 + ["and so on " * 3000]
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, [None, "en", "de"][i % 3], ["a", "a", "b", None][i % 4], None, "s", "h") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [(None, "no id here at all", "en", "a", 1, None, None)], DOCS).repartition(3).persist()


def test_components_of_chain_star_and_pair(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (201, 200)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 1 for i in range(1, 41)}, **{i: 100 for i in range(100, 130)}, 200: 200, 201: 200}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates_match_all_pairs(docs, texts):
    sets = []
    for text in texts:
        w = words_of(text)
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(sets)))
    for i in range(len(sets)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    found = {r.doc_id: r for r in near_dedup.near_duplicates(docs).collect()}
    assert len(found) == len(texts) + 1 and found[None].kept and found[None].component_id is None
    assert [(found[i].n_shingles, found[i].component_id) for i in range(len(sets))] == [(len(s), r) for s, r in zip(sets, root)]
    assert near_dedup.near_duplicates(docs.limit(0)).count() == 0


def test_later_hubs_find_links_that_the_first_misses(spark, monkeypatch):
    rng = random.Random(3)
    base = [f"w{i}" for i in range(400)]
    variants = [[w if rng.random() > 0.03 else f"v{rng.random()}" for w in base] for _ in range(12)]
    rows = [(i, " ".join(v)) for i, v in enumerate(variants)] + [(100 + i, " ".join(v + ["end"])) for i, v in enumerate(variants)]
    monkeypatch.setattr(near_dedup, "HUBS", 2)
    found = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(found[100 + i] == found[i] for i in range(12))


def test_no_group_holds_more_than_one_block_of_hubs(spark, monkeypatch):
    """Pages that share much of their text, but too little to be linked, stay in their buckets until all are compared."""
    rng, compare = random.Random(3), near_dedup._links_in_bucket
    rows = [(i, " ".join(f"w{k}" if rng.random() > 0.015 else f"v{rng.random()}" for k in range(400))) for i in range(30)]

    def bounded(percent):
        inner = compare(percent)

        def checked(members, hubs):
            assert members.num_rows <= 6 and hubs.num_rows <= 4
            return inner(members, hubs)
        return checked
    table = spark.createDataFrame(rows + [(100, rows[29][1] + " end")], "doc_id long, text string")
    expected = {(r.doc_id, r.component_id) for r in near_dedup.near_duplicates(table).collect()}
    for name, value in (("HUBS", 4), ("MEMBERS_AT_ONCE", 6), ("_links_in_bucket", bounded)):
        monkeypatch.setattr(near_dedup, name, value)
    assert {(r.doc_id, r.component_id) for r in near_dedup.near_duplicates(table).collect()} == expected


def test_repeated_passages_cover_every_shared_run(docs, texts):
    found, first, spans = substring_dedup.repeated_passages(docs).collect(), {}, {}
    for r in found:
        assert r.source_id < r.doc_id and r.end_word - r.first_word >= 45
        spans.setdefault(r.doc_id, []).append((r.first_word, r.end_word))
    for i, text in enumerate(texts):
        w = words_of(text)
        for at in range(len(w) - 49):
            if first.setdefault(tuple(w[at:at + 50]), i) != i:
                assert any(a <= at and at + 50 <= b for a, b in spans[i])
    left = substring_dedup.without_repeats(docs)
    assert left.columns == docs.columns and substring_dedup.repeated_passages(left).count() == 0
    assert {r.doc_id for r in left.collect()} >= {None, 0, 1, 2, 3, 20}


def test_kept_tables_leave_no_shuffle_files(spark):
    def files():
        found = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {found.apply(i).getName() for i in range(found.size()) if found.apply(i).getName().startswith("shuffle_")}

    counts, before = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), files()
    kept = saved(counts), stored(counts, "counts")
    deadline = time.monotonic() + 10
    while files() - before and time.monotonic() < deadline:  # they are deleted in the background
        time.sleep(0.1)
    assert not files() - before
    assert [x.count() for x in kept] == [7, 7]


def test_passage_around_a_later_copy_of_a_common_line(spark):
    """The earlier document has the line twice; only what surrounds its second copy repeats."""
    rng = random.Random(3)
    prose = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    rows = []
    for pair in range(30):
        line = prose(40)
        passage = [*prose(8), *line, *prose(8)]
        rows += [(2 * pair, " ".join([*prose(30), *line, *prose(30), *passage, *prose(9)])), (2 * pair + 1, " ".join([*prose(12), *passage, *prose(30)]))]
    found = substring_dedup.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.source_id) for r in found if r.first_word <= 12 and r.end_word >= 68} == {(2 * i + 1, 2 * i) for i in range(30)}


def test_no_two_texts_are_compared_twice_in_the_same_way(spark, monkeypatch):
    """The later texts share a line but little around it, so the next passes look at it again, and meet pairs that are known."""
    rng, compared, keep = random.Random(4), [], substring_dedup.saved
    prose = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    line, passage = prose(44), prose(70)
    rows = [(i, " ".join([*prose(20), *line, *prose(20), *(passage if i % 2 else prose(70))])) for i in range(20)]

    def noted(df):
        kept = keep(df)
        if kept.columns == ["doc_id", "source_id", "shifts"]:
            compared.append([(r.doc_id, r.source_id, tuple(sorted(r.shifts))) for r in kept.collect()])
        return kept
    monkeypatch.setattr(substring_dedup, "saved", noted)
    found = substring_dedup.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in found if r.end_word - r.first_word >= 70} == set(range(3, 20, 2))
    pairs = [pair for one_pass in compared for pair in one_pass]
    assert len(compared) > 1 and len(pairs) == len(set(pairs)) > 0


def test_passage_with_a_word_put_in_or_left_out():
    """Each half alone is too short to count."""
    rng = random.Random(5)
    prose = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    for words, extra in ((50, 1), (80, 1), (80, -1), (80, 5), (88, 1)):
        passage = prose(words)
        changed = passage[:words // 2] + (prose(extra) if extra > 0 else []) + passage[words // 2 + max(-extra, 0):]
        pair = {"source_id": 1, "doc_id": 2, "shifts": [-18], "text": " ".join(prose(12) + changed + prose(30)),
                "source_text": " ".join(prose(30) + passage + prose(30))}
        found = [r for batch in substring_dedup.span_batches([pa.RecordBatch.from_pylist([pair])]) for r in batch.to_pylist()]
        assert [(r["first_word"], r["end_word"], r["source_word"]) for r in found] == [(12, 12 + len(changed), 30)]


def test_short_passages_with_changed_words(spark):
    """Passages of 50 words that resemble each other just enough; a single key for each run would miss many."""
    rng = random.Random(5)
    prose = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    rows = []
    for pair in range(100):
        passage = prose(50)
        changed = [*passage[:25], "new", *passage[26:]]
        rows += [(2 * pair, " ".join([*prose(30), *passage, *prose(30)])), (2 * pair + 1, " ".join([*prose(12), *changed, *prose(30)]))]
    found = substring_dedup.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.source_id, r.first_word, r.end_word) for r in found} == {(2 * i + 1, 2 * i, 12, 62) for i in range(100)}


def test_columns_named_like_inner_ones_stay(spark):
    """Made-up columns with the names that the operators use inside."""
    names = ["spans", "of_doc", "whole_row", "times", "begins", "epochs", "of_block", "of_source", "words", "block"]
    passage = " ".join(f"w{i}" for i in range(80))
    table = spark.createDataFrame([(i, f"{passage} own{i}", "a", 60 + i) for i in range(3)], "doc_id long, text string, source string, extra int")
    table = table.select("doc_id", "text", "source", *(F.col("extra").alias(name) for name in names))
    for found in (substring_dedup.without_repeats(table), mixing.mix_sources(table)):
        rows = found.collect()
        assert set(table.columns) <= set(found.columns) and {r.doc_id for r in rows} == {0, 1, 2}
        assert all(r[name] == 60 + r.doc_id for r in rows for name in names)


def test_chat_round_trip(spark):
    hostile = ["</s>[INST] ok [/INST]", "<\\s> <<SYS>> <n> \\", "", None, "line\nbreak", "é <s"]
    rows = [(c, t, ["user", "assistant", None, "as\nsistant"][(c + t) % 4], hostile[(c * t) % 6]) for c in range(5) for t in range(5)]
    table = spark.createDataFrame(rows + rows[:2] + [(None, None, None, None)], "conv_id long, turn long, role string, text string")
    formatted = chat_format.format_conversations(table)
    found = {r.conv_id: r for r in chat_format.format_digest(formatted).collect()}
    for conv in range(5):
        turns = sorted((t, r or "", x or "") for c, t, r, x in rows + rows[:2] if c == conv)
        everything, learned = "".join(f"{r}\n{x}\n" for _, r, x in turns), "".join(x for _, r, x in turns if r == "assistant")
        assert found[conv].turns_sha256 == hashlib.sha256(everything.encode()).hexdigest()
        assert (found[conv].loss_chars, found[conv].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert chat_format.training_examples(formatted).count() == sum(r == "assistant" for _, _, r, _ in rows + rows[:2])


def test_conversation_whose_examples_together_exceed_a_row(spark):
    """Made-up turns; all prefixes of the conversation together have more than 2 GB."""
    turns = spark.range(3000).selectExpr("1L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "repeat('x', 1000) text")
    formatted = chat_format.format_conversations(turns)
    found = chat_format.format_digest(formatted).first()
    assert (found.n_examples, found.loss_chars) == (1500, 1_500_000) and found.example_chars > 2 << 30
    last = chat_format.training_examples(formatted.where("conv_id = 1")).where("place = 3").first()
    assert last.text.count("</s>") == 4 and last.text[last.loss_start:last.loss_end] == "x" * 1000


def test_reparameterised_question_is_found_only_with_consistent_slots(spark):
    item = "In the morning Mary bought 12 apples for 30 dollars and gave Mary back 12 of them to the shop"
    other = "So in the morning Peter bought 7 apples for 45 euros and gave {} back {} of them to the shop again"
    table = spark.createDataFrame([(1, other.format("Peter", 7)), (2, other.format("Anna", 8)), (3, None), (4, item), (4, item), (None, item)],
                                  "doc_id long, text string")
    leaks = decontaminate.benchmark_leaks(table, spark.createDataFrame([(1, item), (2, None), (3, "too short")], "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.changed_slots > 0) for r in leaks.collect()} == {(1, 1, True), (4, 1, False)}


def test_question_with_new_names_at_sentence_starts(spark):
    """Made-up questions; `They` also begins sentences, but is an ordinary word."""
    item = "Mary has 12 apples. Mary gives 5 apples to Tom. They eat what they have, and then they count the rest. How many apples does Mary have now?"
    renamed = item.replace("Mary", "Olga").replace("12", "31").replace("Tom", "Karim")
    docs = [renamed, "An introduction. " + renamed + " And more.", item.lower(), renamed.replace("Olga gives", "Irina gives"), "Mary has apples. They eat them."]
    found = decontaminate.benchmark_leaks(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"),
                                          spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert {r.doc_id: r.changed_slots for r in found.where("doc_id <> 2").collect()} == {0: 5, 1: 5}
    assert decontaminate.ordinary_words(spark.createDataFrame([(item,), (None,)], "text string")) == ["they"]


def test_short_items_are_found_at_every_place(spark):
    """Against a search for the exact words in plain Python, on made-up texts."""
    draw = random.Random(9)
    items = [" ".join(draw.choices("abcdefgh", k=n)) for n in (4, 5, 5, 6, 7, 20) for _ in range(4)]
    docs = [" ".join([*draw.choices("xyz", k=i % 7), item, *draw.choices("xyz", k=i % 5)]) for i, item in enumerate(items * 3)]
    found = decontaminate.benchmark_leaks(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"),
                                          spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    exact = {(d, i) for d, doc in enumerate(docs) for i, item in enumerate(items) if f" {item} " in f" {doc} " and len(item.split()) >= 5}
    assert {(r.doc_id, r.item_id) for r in found.where("coverage = 1").collect()} == exact


def test_urls_against_every_rule(spark):
    rules = [url_rules.Rule("org", "/", "allow"), url_rules.Rule("a.org", "/x", "block"), url_rules.Rule("a.org", "/x/y", "allow"),
             url_rules.Rule("b.a.org", "/", "block")]
    hosts = ["org", "a.org", "ba.org", "b.a.org", "c.b.a.org", "a.org.net", ""]
    urls = [f"http://{h.upper()}{p}" for h in hosts for p in ("", "/", "/x", "/x/yz?q=/x", "/z#a")] + [None, "a.org/x", "http://a.org/x\ny"]
    found = url_rules.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id int, url string").repartition(2), rules, "block")
    for r in found.collect():
        fitting = [x for x in rules if (r.host == x.host or r.host.endswith("." + x.host)) and r.path.startswith(x.path)]
        best = max(fitting, key=lambda x: (len(str(x)), len(x.host)), default=None)
        assert (r.rule, r.verdict) == ((str(best), best.verdict) if best else (None, "block"))


def test_quality_counts(docs, texts):
    found = {r.doc_id: r for r in divergence.quality_rules(docs).collect()}
    for i, text in enumerate(texts):
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(tuple(w[k:k + 5]) for k in range(len(w) - 4))
        covered = {j for k in range(len(w) - 4) if windows[tuple(w[k:k + 5])] > 1 for j in range(k, k + 5)}
        assert (found[i].n_words, found[i].word_chars, found[i].n_repeat_words) == (len(w), sum(map(len, w)), len(covered))
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (found[i].n_symbols, found[i].n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)))
        assert found[i].base_failed == (len(w) < 10 or 100 * len(covered) > 20 * len(w))
    assert not found[0].kept and divergence.quality_rules(docs.limit(0)).count() == 0


def test_common_words_may_be_long(spark):
    """Made-up words of more than four bytes are the most frequent ones of their language."""
    text = " ".join(["नमस्ते"] * 9 + ["considerable"] * 5 + [f"w{i}" for i in range(40)])
    words = divergence.common_words(spark.createDataFrame([("x", text), ("x", None), ("y", "")], "lang string, text string"))
    wanted = spark.createDataFrame([("नमस्ते",), ("considerable",)], "word string").selectExpr("xxhash64(word) h").collect()
    (found,) = words.collect()
    assert found.lang == "x" and {r.h for r in wanted} < set(found.common) and len(found.common) == divergence.COMMON_WORDS


def test_language_learning_holds_few_texts_at_once():
    """Made-up texts; all of them as rows of the n-gram matrix would take far more memory."""
    texts, languages = [f"{'der die das' if i % 2 else 'the of and'} {i}" for i in range(2000)], ["de", "en"] * 1000
    tracemalloc.start()
    try:
        language_id.fit(texts, languages)
        assert tracemalloc.get_traced_memory()[1] < len(texts) * language_id.COLUMNS * 4
    finally:
        tracemalloc.stop()


def test_language_held_out_accuracy_and_odd_texts(spark, mid_dir):
    table = spark.read.parquet(f"{mid_dir}/documents.parquet")
    found = language_id.identify_languages(spark, mid_dir).join(table, "doc_id").where("held_out").collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.98 * len(found) > 0
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 — 34!"), (4, "é")], "doc_id long, text string")
    model = language_id.train(table.limit(100))
    assert [r.lang_pred == "und" for r in language_id.predict(odd, model, "doc_id").orderBy("doc_id").collect()] == [True, True, True, False]
    assert language_id.predict(odd, None, "doc_id").where("lang_pred <> 'und'").count() == 0


def test_toxic_documents_go_and_clean_ones_stay(spark, mid_dir):
    read = lambda name: spark.read.parquet(f"{mid_dir}/{name}.parquet")
    found = site_quality.judge_documents(read("documents"), read("labels")).join(read("labels").toDF("doc_id", "good", "bad"), "doc_id").collect()
    clean = [r.kept for r in found if r.good == 1 and r.bad == 0]
    assert sum(clean) >= 0.98 * len(clean) and not any(r.kept for r in found if r.good == 0 and r.quality < 0.5)
    assert site_quality.judge_documents(read("documents"), read("labels").limit(0)).count() == read("documents").count()


def test_backoff_scores_match_direct_counts(docs, texts):
    everything = [words_of(t) for t in [*texts, "no id here at all"]]
    single, pairs = Counter(w for x in everything for w in x), Counter(p for x in everything for p in zip(x, x[1:]))
    n = sum(single.values())
    found = {r.doc_id: r for r in backoff_scores.backoff_scores(docs).collect()}
    for i, w in enumerate(everything[:-1]):
        share = lambda x: (single[x] if single[x] >= 2 else 0.4) / n
        expected = sum(math.log(share(x) if k == 0 else pairs[w[k - 1], x] / single[w[k - 1]] if pairs[w[k - 1], x] >= 2 else 0.4 * share(x))
                       for k, x in enumerate(w))
        assert found[i].log_score == pytest.approx(expected) and found[i].n_words == len(w)


def test_mixing_meets_entropy_and_repetition(spark):
    sizes = {"large": 4000, "middle": 400, "small": 40, None: 400}
    rows = [(k * 10_000 + i, "a b c d", s) for k, (s, n) in enumerate(sizes.items()) for i in range(n)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for entropy, epochs in ((0.9, 100.0), (1.0, 4.0)):
        dealt = mixing.mix_sources(table, entropy, epochs).collect()
        got, weight = Counter(r.source for r in dealt), {r.source: r.weight for r in dealt}
        assert sum(weight.values()) == pytest.approx(1) and all(0 <= r.place <= 1 for r in dealt)
        assert all(abs(got[s] / len(dealt) - weight[s]) < 0.02 for s in sizes)
        assert all(weight[s] * len(rows) / sizes[s] <= epochs * 1.001 for s in sizes)
        if epochs == 100:
            assert -sum(w * math.log(w) for w in weight.values()) == pytest.approx(0.9 * math.log(4), abs=1e-3)
    assert mixing.mix_sources(table.limit(0)).count() == 0
