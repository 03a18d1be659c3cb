"""Merging deliveries into one history: against plain Python, repeated merges and an empty feed. Events are made up for the tests."""

from __future__ import annotations

import json
import tempfile
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from pitboss import schemas
from pitboss.operators import event_history
from pitboss.sources import feed
from pitboss.sources import tables as src

KINDS = {"gaming": schemas.BETS, "fnb": schemas.FNB_ORDERS, "hotel": schemas.HOTEL_CHARGES}
START = datetime(2026, 9, 3, tzinfo=timezone.utc)


def _merge(spark, root, landed, messages):
    event_history.merge_events(spark, root, landed, messages)
    return event_history.event_history(spark, root)


def _order(values):
    return [(v is None, v if v is not None else 0) for v in values]


def _expected(rows):
    """rows: (kind, event_id, player_id, ts, amount, received_at) -> the history as a set."""
    events = defaultdict(list)
    for row in rows:
        if row[1] is not None:
            events[row[:2]].append(row[2:])
    out = set()
    for key, found in events.items():
        player, ts, amount, received = min(found, key=lambda r: (r[3], _order([r[1], r[0], r[2]])))
        out.add((*key, player, ts, amount, received, len(found), len({r[:3] for r in found})))
    return out


@pytest.fixture(scope="module")
def odd_inputs(spark, odd_dir):
    landed = {"gaming": src.bets(spark, odd_dir), "fnb": src.fnb_orders(spark, odd_dir), "hotel": src.hotel_charges(spark, odd_dir)}
    return landed, src.feed_messages(spark, odd_dir)


def test_history_equals_plain_python_and_a_second_merge_only_adds_deliveries(spark, odd_inputs):
    landed, messages = odd_inputs
    rows = []
    for kind, amount in event_history.AMOUNTS.items():
        columns = [F.lit(kind), "event_id", "player_id", "ts", amount, "received_at"]
        rows += map(tuple, landed[kind].select(*columns).unionAll(feed.decode_messages(messages, kind).select(*columns)).collect())
    root = tempfile.mkdtemp(prefix="pitboss-history-")
    once = set(map(tuple, _merge(spark, root, landed, messages).collect()))
    assert once == _expected(rows)
    set_aside = sum(event_history.events_without_id(spark, root, kind).count() for kind in KINDS)
    assert sum(r[6] for r in once) + set_aside == len(rows) and set_aside == sum(r[1] is None for r in rows)
    twice = set(map(tuple, _merge(spark, root, landed, messages).collect()))
    assert twice == {(*r[:6], 2 * r[6], r[7]) for r in once}
    assert set(spark.read.parquet(f"{root}/gaming").columns) >= {f.name for f in schemas.GAMING_FIELDS}


def _landed(spark, bets):
    """One landed bet for each (event_id, player_id, minute of ts, amount, minute of arrival)."""
    at = [None if m is None else START + timedelta(minutes=m) for m in range(100)]
    rows = []
    for event, player, ts, amount, received in bets:
        values = {"event_id": event, "player_id": player, "ts": None if ts is None else at[ts], "bet_amount": amount, "received_at": at[received]}
        rows.append(tuple(values.get(f.name) for f in schemas.BETS.fields))
    return {kind: spark.createDataFrame(rows if kind == "gaming" else [], schema) for kind, schema in KINDS.items()}


def test_first_delivery_wins_in_whatever_order_they_are_merged(spark):
    bets = [("a", "p2", 5, 1.0, 9), ("a", None, 4, 2.0, 8), ("a", "p1", 4, None, 8), ("a", "p1", 4, 3.0, 8), ("a", "p0", None, 0.5, 8),
            ("b", "p1", None, None, 7), *[("b", "p1", None, None, 7)] * 50, ("A", "p1", 1, 1.0, 1)]
    value = json.dumps({"event_id": "b", "player_id": "p9", "bet_amount": 4.0})
    nameless = json.dumps({"player_id": "p9"})
    messages = spark.createDataFrame([("gaming", 0, i, START, v) for i, v in enumerate([value, nameless, nameless, '{"event_id"'])], schemas.FEED_MESSAGES)
    together, in_parts = (tempfile.mkdtemp(prefix="pitboss-history-") for _ in range(2))
    whole = sorted(map(str, _merge(spark, together, _landed(spark, bets), messages).collect()))
    _merge(spark, in_parts, _landed(spark, bets[3:]), messages.limit(0))
    assert sorted(map(str, _merge(spark, in_parts, _landed(spark, bets[:3]), messages).collect())) == whole
    found = {r.event_id: r for r in event_history.event_history(spark, together).collect()}
    assert (found["a"].player_id, found["a"].amount, found["a"].deliveries, found["a"].versions) == ("p1", 3.0, 5, 5)
    assert (found["b"].player_id, found["b"].deliveries, found["b"].versions) == ("p9", 52, 2)
    assert found["A"].deliveries == 1
    assert event_history.events_without_id(spark, together, "gaming").count() == 2


def test_nothing_to_merge(spark):
    empty = spark.createDataFrame([], schemas.FEED_MESSAGES)
    assert _merge(spark, tempfile.mkdtemp(prefix="pitboss-history-"), _landed(spark, []), empty).collect() == []
