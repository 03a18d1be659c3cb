"""Live stores after repeated batches, crashes and a raised bucket count; inputs are made up for the tests."""

from __future__ import annotations

import tempfile
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from pitboss.models import labels
from pitboss.sources import feed, store
from pitboss.sources import tables as src
from pitboss.streaming import views as sv
from pitboss.streaming import windows as sw


def _state(spark, root):
    tiers = sv.current_rollup(spark, root, "theo_by_tier").select("tier", "players", "total_theo_win")
    return sorted(map(str, tiers.collect())), sorted(map(str, sv.current_features(spark, root).collect()))


@pytest.fixture(scope="module")
def changed(spark, small_dir):
    return sw.stream_player_windows(src.bets(spark, small_dir), src.fnb_orders(spark, small_dir),
                                    src.hotel_charges(spark, small_dir)).persist()


def test_batch_repeated_after_a_tier_change(spark, changed):
    root = tempfile.mkdtemp(prefix="pitboss-tier-")
    paths = sv.PlayerViewPaths(root)
    sv.player_views_batch(spark, changed, 0, paths, compact_every=2)
    player = changed.where("games_played > 0").agg(F.max("player_id")).first()[0]
    moved = changed.where(F.col("player_id") == player).withColumn("tier", F.lit("newly made tier"))
    sv.player_views_batch(spark, moved, 1, paths, compact_every=2)
    once = _state(spark, root)
    sv.player_views_batch(spark, moved, 1, paths, compact_every=2)
    assert _state(spark, root) == once
    assert sv.store.read_current(spark, paths.rollup_parts, sv.ROLLUP_KEY).where(F.col("player_id") == player).count() == 1


def test_raised_bucket_count_keeps_history(spark, changed, monkeypatch):
    whole, split = (tempfile.mkdtemp(prefix="pitboss-buckets-") for _ in range(2))
    sv.player_views_batch(spark, changed, 0, sv.PlayerViewPaths(whole))
    early = F.col("window_start") < F.lit("2026-09-12").cast("timestamp")
    sv.player_views_batch(spark, changed.where(early), 0, sv.PlayerViewPaths(split))
    monkeypatch.setattr(store, "BUCKETS", 64)
    sv.player_views_batch(spark, changed.where(~early), 1, sv.PlayerViewPaths(split))
    total = lambda root: sv.current_features(spark, root).groupBy("player_id").agg(F.max("cumulative_theo_win").alias("t")).collect()
    assert {r.player_id: r.t for r in total(split)} == pytest.approx({r.player_id: r.t for r in total(whole)})


def test_cutoffs_count_missing_values_as_zero(spark):
    rows = spark.createDataFrame([(None, 1.0, None), (10.0, float("nan"), None), (20.0, 3.0, None)],
                                 "spend_per_minute double, fnb_spend double, hotel_spend double")
    exact = labels.label_cutoffs(rows).first()
    assert exact.q85_spend_per_minute == pytest.approx(17.0) and exact.q60_spend_per_minute == pytest.approx(12.0)
    assert exact.q70_fnb_spend == pytest.approx(1.8) and exact.q70_hotel_spend == 0 and exact.rows == 3
    assert labels.approx_label_cutoffs(rows).first().q70_hotel_spend == 0


@pytest.mark.parametrize("value", ['{"event_id":"a"} trailing', '{"event_id":"a"}{"event_id":"b"}', "{'event_id':'a'}",
                                   '{"event_id":"a","bet_amount":"NaN"}', '{"event_id":"a","bet_amount":NaN}', "[]", "x", ""])
def test_malformed_messages_are_set_aside(spark, value):
    now = datetime(2026, 9, 2, tzinfo=timezone.utc)
    messages = spark.createDataFrame([("gaming", 0, 1, now, value), ("gaming", 0, 2, now, '{"event_id":"b"}')],
                                     "topic string, partition int, offset long, received_at timestamp, value string")
    assert [r.event_id for r in feed.decode_gaming_messages(messages).collect()] == ["b"]
    assert [r.offset for r in feed.quarantine_bad_messages(messages).collect()] == [1]
