"""Chat log: compaction, upserts, transcripts, memory text and result packing."""

from __future__ import annotations

import json
import re
from datetime import datetime, timezone

import pytest

from oracle import assert_same
from pitboss import jobs, schemas
from pitboss.operators import chat
from pitboss.sources import tables as src


@pytest.mark.parametrize("name,sql", [("compact_chat_log", chat.COMPACT_CHAT_LOG_SQL),
                                      ("session_transcripts", chat.SESSION_TRANSCRIPTS_SQL)])
def test_matches_reference_sql(spark, odd_dir, name, sql):
    assert_same(getattr(jobs, name)(spark, odd_dir), odd_dir, sql)


def test_compacting_twice_changes_nothing(spark, odd_dir):
    once = chat.compact_chat_log(src.chat_messages(spark, odd_dir))
    twice = chat.compact_chat_log(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    assert once.groupBy("session_id", "message_index").count().where("count > 1").count() == 0


def _strip(text: str) -> str:
    return text.strip()


def _memory(rows: list[dict]) -> str:
    """Plain-Python memory text of a session's messages, oldest first."""
    blocks = []
    for i, m in enumerate(rows[-6:], start=1):
        lines = [f"Memory item {i} ({(m['role'] or 'assistant').upper()})"]
        text = _strip(m["content"] or "")
        if len(text) > 500:
            text = text[:499].rstrip() + "…"
        if text:
            lines.append(f"Message: {text}")
        if m["sql_text"]:
            lines.append(f"SQL: {_strip(m['sql_text'])}")
        if m["result_json"]:
            try:
                records = json.loads(m["result_json"])
            except ValueError:
                records = None
            if isinstance(records, list) and records:
                lines.append("Result rows:")
                # Numbers stay as written: they pass through as marked strings whose quotes then go.
                kept = json.loads(m["result_json"], parse_float=lambda x: f"#{x}#")[:8]
                lines.append(re.sub('"#([^"#]*)#"', r"\1", json.dumps(kept, separators=(",", ":"), ensure_ascii=False)))
        blocks.append("\n".join(lines))
    return "\n\n".join(blocks)


def test_recent_context_against_plain_python(spark, odd_dir):
    store = chat.compact_chat_log(src.chat_messages(spark, odd_dir))
    got = {r["session_id"]: (r["messages"], r["context"]) for r in chat.recent_context(store).collect()}
    pdf = store.toPandas().sort_values(["session_id", "message_index", "created_at"])
    pdf = pdf.astype(object).where(pdf.notna(), None)
    checked = 0
    for session, group in pdf.groupby("session_id"):
        rows = group.to_dict("records")
        want = _memory(rows)
        messages, context = got[session]
        assert messages == min(6, len(rows))
        assert context == want, session
        checked += "Result rows" in want
    assert checked > 0


def test_memory_limits(spark):
    # Made-up session: eight messages, one long text, one result of twelve rows.
    created = datetime(2026, 9, 1, tzinfo=timezone.utc)
    long_text = "  " + "x" * 498 + "   y" + "z" * 50 + "  "
    records = json.dumps([{"turn": str(i), "n": i} for i in range(12)])
    rows = [("s", i, "user" if i % 2 else None, f"message {i}", None, None, created) for i in range(6)]
    rows += [("s", 6, "user", long_text, "  SELECT 1  ", records, created),
             ("s", 7, "assistant", "   ", "", "[]", created)]
    store = spark.createDataFrame(rows, schemas.CHAT_MESSAGES)
    out = chat.recent_context(store).first()
    assert out["messages"] == 6
    blocks = out["context"].split("\n\n")
    assert blocks[0].startswith("Memory item 1 (ASSISTANT)\nMessage: message 2")
    assert blocks[4].splitlines()[1] == "Message: " + "x" * 498 + "…"
    assert blocks[4].splitlines()[2] == "SQL: SELECT 1"
    shown = json.loads(blocks[4].splitlines()[4])
    assert [r["turn"] for r in shown] == [str(i) for i in range(8)]
    assert blocks[5] == "Memory item 6 (ASSISTANT)"


def test_numbers_of_results_stay_as_written(spark):
    # Made-up result: numbers that a parser would rewrite, beside a text that looks like one.
    text = '[{"a": 12345678.9, "b":0.0001,"c" : 4319.0, "d": -1.50e3, "e": "x: 7.10, \\"8.0", "f": [1.0, {"g": 2.50}], "h": null}]'
    store = spark.createDataFrame([("s", 0, "user", "", None, text, None), ("s", 1, "user", "", None, "[1.", None)], schemas.CHAT_MESSAGES)
    records = [r.record for r in chat.unpack_results(store).collect()]
    assert records == [{"a": "12345678.9", "b": "0.0001", "c": "4319.0", "d": "-1.50e3", "e": 'x: 7.10, "8.0',
                        "f": '[1.0,{"g":2.50}]', "h": None}]


def test_unpack_then_pack_round_trip(spark, odd_dir):
    store = chat.compact_chat_log(src.chat_messages(spark, odd_dir))
    records = chat.unpack_results(store)
    packed = chat.pack_results(records, store)
    assert packed.count() == store.count()
    again = chat.unpack_results(packed.join(store.drop("result_json"), ["session_id", "message_index"]))

    def rows(df):
        return sorted((r["session_id"], r["message_index"], r["position"], sorted(r["record"].items()))
                      for r in df.collect())

    assert rows(records) == rows(again)
    raw = store.toPandas()
    n = 0
    for value in raw["result_json"]:
        try:
            parsed = json.loads(value) if value is not None else None
        except ValueError:
            parsed = None
        if isinstance(parsed, list) and all(isinstance(x, dict) for x in parsed):
            n += len(parsed)
    assert records.count() == n


def test_upsert_replaces_by_key_and_is_repeatable(spark):
    created = datetime(2026, 9, 1, tzinfo=timezone.utc)
    as_of = datetime(2026, 9, 22, tzinfo=timezone.utc)
    store = spark.createDataFrame([("s", 0, "user", "a", None, None, created),
                                   ("s", 1, "assistant", "b", None, None, created)], schemas.CHAT_MESSAGES)
    updates = spark.createDataFrame([("s", 1, "assistant", "b2", None, None, created),
                                     ("t", 0, "user", "c", None, None, created)], schemas.CHAT_MESSAGES)
    once = chat.upsert_messages(store, updates, as_of)
    twice = chat.upsert_messages(once, updates, as_of)
    got = sorted((r["session_id"], r["message_index"], r["content"]) for r in twice.collect())
    assert got == [("s", 0, "a"), ("s", 1, "b2"), ("t", 0, "c")]
    assert once.exceptAll(twice).count() == 0


def test_purge_removes_whole_sessions(spark, odd_dir):
    log = src.chat_messages(spark, odd_dir)
    names = sorted(r[0] for r in log.select("session_id").distinct().collect())[:3]
    victims = spark.createDataFrame([(n,) for n in names], "session_id string")
    kept = chat.purge_sessions(log, victims)
    assert kept.where(kept.session_id.isin(names)).count() == 0
    assert kept.count() == log.where(~log.session_id.isin(names)).count()
    assert chat.purge_sessions(kept, victims).count() == kept.count()
