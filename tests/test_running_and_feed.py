"""Running totals, feed decoding, quarantine and publishing."""

from __future__ import annotations

import json
import re
from datetime import datetime, timedelta, timezone

import pandas as pd
import pytest

from oracle import assert_same
from pitboss import jobs, schemas
from pitboss.operators import running
from pitboss.sources import feed
from pitboss.sources import tables as src


@pytest.mark.parametrize("name,sql", [("running_gaming_totals", running.RUNNING_GAMING_TOTALS_SQL),
                                      ("running_fnb_totals", running.RUNNING_FNB_TOTALS_SQL)])
def test_running_totals_match_windowed_sql(spark, odd_dir, name, sql):
    assert_same(getattr(jobs, name)(spark, odd_dir), odd_dir, sql)


def test_hot_player_spread_over_many_partitions(spark):
    # Made-up bets: one player holds most rows, so it spans many range partitions.
    base = datetime(2026, 9, 1, tzinfo=timezone.utc)
    rows = []
    for i in range(3000):
        player = "hot" if i % 10 else f"p{i % 7}"
        amount = None if i % 97 == 0 else float((i * 37) % 5000) / 100
        rows.append((f"e{i:05d}", player, base + timedelta(seconds=i // 3), base, amount))
    df = spark.createDataFrame(rows, "event_id string, player_id string, ts timestamp, received_at timestamp, "
                                     "bet_amount double")
    got = running.running_gaming_totals(df, partitions=23).toPandas()
    pdf = pd.DataFrame(rows, columns=["event_id", "player_id", "ts", "received_at", "bet_amount"])
    pdf = pdf.sort_values(["player_id", "ts", "event_id"])
    pdf["session_count"] = pdf.groupby("player_id").cumcount() + 1
    cents = (pdf["bet_amount"] * 100).round()
    pdf["total"] = cents.fillna(0).groupby(pdf["player_id"]).cumsum() / 100
    seen = pdf["bet_amount"].notna().groupby(pdf["player_id"]).cumsum()
    pdf.loc[seen == 0, "total"] = None
    merged = got.merge(pdf, on="event_id", suffixes=("", "_want"))
    assert len(merged) == len(rows)
    assert (merged["session_count"] == merged["session_count_want"]).all()
    both = merged["total_gaming_spend"].isna() == merged["total"].isna()
    close = (merged["total_gaming_spend"] - merged["total"]).abs().fillna(0) < 1e-9
    assert both.all() and close.all()
    hot = merged[merged.player_id == "hot"]
    assert hot["session_count"].max() == (pdf.player_id == "hot").sum()


def _expected_decode(value: str, topic: str):
    """A plain-Python decoder of one message, used to check the Spark one."""
    fields = schemas.FEED_FIELDS[topic]
    try:
        obj = json.loads(value)
    except (TypeError, ValueError):
        return None
    if not isinstance(obj, dict):
        return None
    out = {}
    for f in fields.fields:
        v = obj.get(f.name)
        kind = f.dataType.simpleString()
        if v is None:
            out[f.name] = None
        elif f.name == "ts":
            if not isinstance(v, str) or not re.match(feed.ISO_DATETIME, v):
                return None
            out[f.name] = datetime.fromisoformat(v.replace("Z", "+00:00"))
        elif kind == "double":
            if isinstance(v, bool) or not isinstance(v, (int, float)):
                return None
            out[f.name] = float(v)
        elif kind == "int":
            if isinstance(v, bool) or not isinstance(v, int):
                return None
            out[f.name] = v
        elif kind == "boolean":
            if not isinstance(v, bool):
                return None
            out[f.name] = v
        else:
            out[f.name] = v if isinstance(v, str) else json.dumps(v, separators=(",", ":"))
    return out


@pytest.mark.parametrize("topic", ["gaming", "fnb", "hotel"])
def test_decode_against_plain_python(spark, odd_dir, topic):
    messages = src.feed_messages(spark, odd_dir)
    got = {(r["partition"], r["offset"]): r.asDict() for r in feed.decode_messages(messages, topic).collect()}
    raw = pd.read_parquet(f"{odd_dir}/feed_messages.parquet")
    raw = raw[raw.topic == topic]
    expected = {}
    for r in raw.itertuples():
        dec = _expected_decode(r.value, topic)
        if dec is not None:
            expected[(r.partition, r.offset)] = dec
    assert set(got) == set(expected)
    for key, want in expected.items():
        row = got[key]
        for name, value in want.items():
            if name == "ts" and value is not None:
                value = value.astimezone(timezone.utc).replace(tzinfo=None)
            assert row[name] == value, (key, name)


def test_every_message_lands_exactly_once(spark, odd_dir):
    messages = src.feed_messages(spark, odd_dir)
    decoded = sum(feed.decode_messages(messages, t).count() for t in feed.TOPICS)
    bad = feed.quarantine_bad_messages(messages)
    assert decoded + bad.count() == messages.count()
    assert bad.where("reason IS NULL").count() == 0
    ledger = feed.feed_ledger(messages)
    assert ledger.count() == messages.count()
    assert ledger.where("outcome = 'quarantined'").count() == bad.count()


def test_bad_messages_are_explained(spark):
    # Made-up broken messages: wrong types, truncated JSON, a date without time, an unknown topic.
    rows = [
        ("gaming", 0, 1, '{"event_id": "a", "bet_amount": "n/a"}'),
        ("gaming", 0, 2, '{"event_id": "b", "ts": "yesterday 2026-09-02T08:32:49+00:00"}'),
        ("fnb", 0, 3, '{"event_id": "c", "spend_amount": 1'),
        ("hotel", 0, 4, '{"event_id": "d", "ts": "2026-09-02"}'),
        ("hotel", 0, 5, None),
        ("poker", 0, 6, '{"event_id": "e"}'),
        ("gaming", 0, 7, '{"event_id": "f", "session_count": 3.5}'),
        ("gaming", 0, 8, '{"event_id": "g", "won": "true", "ts": "2026-09-02T08:32:49Z"}'),
        ("gaming", 0, 9, '{"event_id": "ok", "ts": "2026-09-02T08:32:49.5-05:00", "extra": "xxxx"}'),
        ("gaming", 0, 10, '{"event_id": "h"}] trailing'),
        ("gaming", 0, 11, '{"event_id": "i"}],[{"event_id": "j"}'),
        ("gaming", 0, 12, '{"event_id": "k"},{"event_id": "l"}'),
        ("gaming", 0, 13, '{"event_id": "m"},'),
        ("gaming", 0, 14, '[{"event_id": "n"}]'),
        ("gaming", 0, 15, '{"event_id": "o", "bet_amount": 1e999}'),
        ("fnb", 0, 16, '{"event_id": "p", "spend_amount": -1e999}'),
        ("gaming", 0, 17, ' {"event_id": "ok too, with ] and ,[ in text", "table_id": "]"} '),
    ]
    base = datetime(2026, 9, 2, tzinfo=timezone.utc)
    df = spark.createDataFrame([(t, p, o, base, v) for t, p, o, v in rows], schemas.FEED_MESSAGES)
    reasons = {r["offset"]: r["reason"] for r in feed.quarantine_bad_messages(df).collect()}
    assert set(reasons) == {*range(1, 9), *range(10, 17)}
    assert "bet_amount" in reasons[15] and "spend_amount" in reasons[16]
    assert "bet_amount" in reasons[1] and "ts" in reasons[2] and reasons[6] == "unknown topic"
    ok = feed.decode_gaming_messages(df).collect()
    assert [r["offset"] for r in ok] == [9, 17] and ok[0]["ts"] == datetime(2026, 9, 2, 13, 32, 49, 500000)


def test_publish_then_decode_round_trip(spark, odd_dir):
    tables = {"gaming": src.bets(spark, odd_dir), "fnb": src.fnb_orders(spark, odd_dir),
              "hotel": src.hotel_charges(spark, odd_dir)}
    for topic, events in tables.items():
        msgs = feed.to_feed_messages(events, topic)
        as_feed = msgs.selectExpr("topic", "0 AS partition", "monotonically_increasing_id() AS offset",
                                  "current_timestamp() AS received_at", "value")
        assert feed.quarantine_bad_messages(as_feed).count() == 0
        fields = [f.name for f in schemas.FEED_FIELDS[topic].fields]
        back = feed.decode_messages(as_feed, topic).select(*fields)
        assert back.exceptAll(events.select(*fields)).count() == 0
        assert events.select(*fields).exceptAll(back).count() == 0


def test_replace_predictions_keeps_rows_on_empty_batch(spark, small_dir):
    import tempfile

    from pitboss.sources import store
    path = tempfile.mkdtemp(prefix="pitboss-predictions-")
    batch = src.predictions(spark, small_dir)
    assert store.replace_predictions(batch, path)
    assert store.read_predictions(spark, path).exceptAll(batch).count() == 0
    assert not store.replace_predictions(batch.limit(0), path)
    assert store.read_predictions(spark, path).count() == batch.count()
    smaller = batch.orderBy("player_id").limit(3)
    store.replace_predictions(smaller, path)
    assert store.read_predictions(spark, path).count() == 3
    store.replace_predictions(smaller, path)
    assert store.read_predictions(spark, path).count() == 3


def test_read_events_from_published_text(spark, small_dir):
    import tempfile

    folder = tempfile.mkdtemp(prefix="pitboss-feed-")
    bets = src.bets(spark, small_dir)
    feed.write_feed(feed.to_feed_messages(bets, "gaming"), folder)
    back = feed.read_events(spark, "gaming", f"{folder}/topic=gaming", fmt="text")
    fields = [f.name for f in schemas.GAMING_FIELDS.fields]
    assert back.select(*fields).exceptAll(bets.select(*fields)).count() == 0
    assert back.count() == bets.count()
    landed = feed.read_events(spark, "gaming", f"{small_dir}/bets.parquet")
    assert landed.count() == bets.count()
