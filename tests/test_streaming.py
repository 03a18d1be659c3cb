"""Streams equal batch: replay in several micro-batches, restart, late events, retries."""

from __future__ import annotations

import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from pitboss import schemas
from pitboss.operators import features as feat
from pitboss.operators import floor
from pitboss.sources import feed, store
from pitboss.sources import tables as src
from pitboss.streaming import ingest
from pitboss.streaming import views as sv
from pitboss.streaming import windows as sw

SLICES = 4


def _land_slices(source_dir: str, landing: str, name: str, upto: int) -> None:
    """Write the table's rows, in arrival order, as `upto` of SLICES files."""
    pdf = pd.read_parquet(f"{source_dir}/{name}.parquet").sort_values("received_at", kind="stable")
    parts = [pdf.iloc[i * len(pdf) // SLICES:(i + 1) * len(pdf) // SLICES] for i in range(SLICES)]
    os.makedirs(f"{landing}/{name}", exist_ok=True)
    for i in range(upto):
        path = f"{landing}/{name}/part-{i:02d}.parquet"
        if not os.path.exists(path):
            parts[i].to_parquet(path, index=False)


def _stream(spark, landing: str, name: str):
    return (spark.readStream.schema(schemas.TABLE_SCHEMAS[name]).option("maxFilesPerTrigger", "1")
            .parquet(f"{landing}/{name}"))


def _streams(spark, landing: str):
    return tuple(_stream(spark, landing, n) for n in ("bets", "fnb_orders", "hotel_charges"))


def _drain(query):
    query.awaitTermination()
    assert query.exception() is None


@pytest.fixture()
def landing():
    return tempfile.mkdtemp(prefix="pitboss-landing-")


def test_player_views_stream_equals_batch_after_restart(spark, small_dir, landing):
    root = tempfile.mkdtemp(prefix="pitboss-views-")
    for name in ("bets", "fnb_orders", "hotel_charges"):
        _land_slices(small_dir, landing, name, 2)
    _drain(sv.run_player_views(*_streams(spark, landing), root))
    for name in ("bets", "fnb_orders", "hotel_charges"):
        _land_slices(small_dir, landing, name, SLICES)
    _drain(sv.run_player_views(*_streams(spark, landing), root))

    assert_same(sv.current_features(spark, root), small_dir, feat.SCORED_FEATURES_SQL)
    assert_same(sv.current_radar(spark, root), small_dir, feat.HIGH_ROLLER_RADAR_SQL)
    events = (src.bets(spark, small_dir), src.fnb_orders(spark, small_dir), src.hotel_charges(spark, small_dir))
    batch_features = feat.player_features(*events)
    from pitboss.operators import reports
    live_tiers = sorted(tuple(r) for r in sv.current_rollup(spark, root, "theo_by_tier").collect())
    batch_tiers = sorted(tuple(r) for r in reports.theo_by_tier(batch_features).collect())
    assert [t[:2] for t in live_tiers] == [t[:2] for t in batch_tiers]
    for a, b in zip(live_tiers, batch_tiers):
        assert a[2:] == pytest.approx(b[2:])


def test_player_windows_stream_matches_batch_views(spark, odd_dir, landing):
    root = tempfile.mkdtemp(prefix="pitboss-windows-")
    for name in ("bets", "fnb_orders", "hotel_charges"):
        _land_slices(odd_dir, landing, name, SLICES)
    _drain(sv.run_player_windows(*_streams(spark, landing), root))
    assert_same(sv.current_player_windows(spark, root), odd_dir, sw.STREAM_PLAYER_WINDOWS_SQL)


def test_repeated_batch_changes_nothing(spark, small_dir):
    root = tempfile.mkdtemp(prefix="pitboss-retry-")
    paths = sv.PlayerViewPaths(root)
    bets, orders, charges = (src.bets(spark, small_dir), src.fnb_orders(spark, small_dir),
                             src.hotel_charges(spark, small_dir))
    changed = sw.stream_player_windows(bets, orders, charges)
    sv.player_views_batch(spark, changed, 0, paths)
    first = sorted(tuple(r) for r in sv.current_features(spark, root).collect())
    sv.player_views_batch(spark, changed, 0, paths)
    again = sorted(tuple(r) for r in sv.current_features(spark, root).collect())
    assert first == again


def test_floor_views_stream_equals_batch(spark, small_dir, landing):
    root = tempfile.mkdtemp(prefix="pitboss-floor-")
    _land_slices(small_dir, landing, "bets", SLICES)
    bets = _stream(spark, landing, "bets")
    dim = src.floor_tables(spark, small_dir)
    _drain(sv.run_floor_views(bets, dim, root))
    assert_same(store.read_latest(spark, f"{root}/table_recommendations"), small_dir,
                floor.TABLE_RECOMMENDATIONS_SQL)
    assert_same(store.read_current(spark, f"{root}/table_latest", ["table_id"]).select(*floor.ACTIVITY_COLUMNS),
                small_dir, floor.TABLE_LATEST_SQL)


def test_theo_stream_equals_batch(spark, small_dir, landing):
    root = tempfile.mkdtemp(prefix="pitboss-theo-")
    _land_slices(small_dir, landing, "bets", SLICES)
    bets = _stream(spark, landing, "bets")
    _drain(sv.run_theo_cumulative(bets, root))
    assert_same(sv.current_theo(spark, root), small_dir, feat.PLAYER_THEO_CUMULATIVE_SQL)


def test_ingest_restart_lands_each_message_once(spark, odd_dir, landing):
    root = tempfile.mkdtemp(prefix="pitboss-ingest-")
    _land_slices(odd_dir, landing, "feed_messages", 2)

    def stream():
        return (spark.readStream.schema(schemas.FEED_MESSAGES).option("maxFilesPerTrigger", "1")
                .parquet(f"{landing}/feed_messages"))

    _drain(ingest.run_ingest(stream(), root))
    _land_slices(odd_dir, landing, "feed_messages", SLICES)
    _drain(ingest.run_ingest(stream(), root))
    messages = src.feed_messages(spark, odd_dir)
    ledger = ingest.landed(spark, root, "ledger")
    assert ledger.count() == messages.count()
    assert ledger.select("topic", "partition", "offset").distinct().count() == messages.count()
    decoded = sum(ingest.landed(spark, root, t).count() for t in ("gaming", "fnb", "hotel"))
    quarantined = ingest.landed(spark, root, "quarantine").count()
    assert decoded + quarantined == messages.count()
    assert quarantined == feed.quarantine_bad_messages(messages).count()
    assert ledger.where(F.col("outcome") == "quarantined").count() == quarantined


def test_late_event_after_restart_updates_its_old_window(spark, landing):
    from datetime import datetime, timezone

    from cases import bet
    root = tempfile.mkdtemp(prefix="pitboss-late-")
    os.makedirs(f"{landing}/bets")

    def land(name, rows):
        pdf = spark.createDataFrame(rows, schemas.BETS).toPandas()
        for c in ("ts", "received_at"):
            pdf[c] = pdf[c].dt.tz_localize("UTC").astype("datetime64[us, UTC]")
        pdf.to_parquet(f"{landing}/bets/{name}.parquet", index=False)

    def at(h, m):
        return datetime(2026, 9, 1, h, m, tzinfo=timezone.utc)

    # Made-up bets: the second file brings a bet five hours late for an old window.
    land("a", [bet("e1", "p1", "gold", "regular", "slots", "s1", 10.0, False, at(0, 1), received=at(0, 1)),
               bet("e2", "p1", "gold", "regular", "slots", "s1", 20.0, False, at(5, 0), received=at(5, 0))])
    _drain(sv.run_theo_cumulative(_stream(spark, landing, "bets"), root))
    land("b", [bet("e3", "p1", "gold", "regular", "slots", "s1", 30.0, False, at(0, 2), received=at(5, 3))])
    _drain(sv.run_theo_cumulative(_stream(spark, landing, "bets"), root))
    theo = sv.current_theo(spark, root).first()
    assert theo["cumulative_wagered"] == 60.0 and theo["cumulative_theo_win"] == pytest.approx(4.5)

    wroot = tempfile.mkdtemp(prefix="pitboss-late-windows-")
    empty = spark.readStream.schema(schemas.FNB_ORDERS).parquet(tempfile.mkdtemp(prefix="pitboss-none-"))
    empty_h = spark.readStream.schema(schemas.HOTEL_CHARGES).parquet(tempfile.mkdtemp(prefix="pitboss-none-"))
    _drain(sv.run_player_windows(_stream(spark, landing, "bets"), empty, empty_h, wroot))
    windows = {r["window_start"].hour: r["games_played"] for r in sv.current_player_windows(spark, wroot).collect()}
    assert windows == {0: 2, 5: 1}


def test_compacted_stores_read_the_same(spark, small_dir, landing, monkeypatch):
    monkeypatch.setattr(sv, "COMPACT_EVERY", 2)
    root = tempfile.mkdtemp(prefix="pitboss-compact-")
    for name in ("bets", "fnb_orders", "hotel_charges"):
        _land_slices(small_dir, landing, name, SLICES)
    _drain(sv.run_player_views(*_streams(spark, landing), root))
    assert store._folders(spark, sv.PlayerViewPaths(root).features, store.BASE_PREFIX)
    assert_same(sv.current_features(spark, root), small_dir, feat.SCORED_FEATURES_SQL)
    assert_same(sv.current_radar(spark, root), small_dir, feat.HIGH_ROLLER_RADAR_SQL)
    from pitboss.operators import reports
    assert_same(sv.current_rollup(spark, root, "theo_by_tier"), small_dir, reports.THEO_BY_TIER_SQL)
    assert_same(sv.current_rollup(spark, root, "dashboard_stats"), small_dir, reports.DASHBOARD_STATS_SQL)

    floor_root = tempfile.mkdtemp(prefix="pitboss-compact-floor-")
    _drain(sv.run_floor_views(_stream(spark, landing, "bets"), src.floor_tables(spark, small_dir), floor_root))
    assert store._folders(spark, f"{floor_root}/table_latest", store.BASE_PREFIX)
    assert_same(store.read_latest(spark, f"{floor_root}/table_recommendations"), small_dir,
                floor.TABLE_RECOMMENDATIONS_SQL)


def test_watermark_bounds_lateness(spark, landing):
    from datetime import datetime, timezone

    from cases import bet
    os.makedirs(f"{landing}/bets")

    def land(name, rows):
        pdf = spark.createDataFrame(rows, schemas.BETS).toPandas()
        for c in ("ts", "received_at"):
            pdf[c] = pdf[c].dt.tz_localize("UTC").astype("datetime64[us, UTC]")
        pdf.to_parquet(f"{landing}/bets/{name}.parquet", index=False)

    def at(h, m):
        return datetime(2026, 9, 1, h, m, tzinfo=timezone.utc)

    # Made-up bets: the third file brings a bet six hours behind the newest event
    # time. Spark drops late rows against the watermark of the previous
    # micro-batch, so the late file comes after two others.
    land("a", [bet("e1", "p1", "gold", "regular", "slots", "s1", 10.0, False, at(0, 1)),
               bet("e2", "p1", "gold", "regular", "slots", "s1", 20.0, False, at(6, 0))])
    land("b", [bet("e3", "p1", "gold", "regular", "slots", "s1", 5.0, False, at(6, 1))])
    land("c", [bet("e4", "p1", "gold", "regular", "slots", "s1", 30.0, False, at(0, 2), received=at(6, 5))])

    def run(watermark):
        root = tempfile.mkdtemp(prefix="pitboss-watermark-")
        none = [spark.readStream.schema(schemas.TABLE_SCHEMAS[n]).parquet(tempfile.mkdtemp(prefix="pitboss-none-"))
                for n in ("fnb_orders", "hotel_charges")]
        _drain(sv.run_player_windows(_stream(spark, landing, "bets"), *none, root, watermark=watermark))
        return {r["window_start"].hour: r["games_played"] for r in sv.current_player_windows(spark, root).collect()}

    assert run(None) == {0: 2, 6: 2}
    assert run("1 hour") == {0: 1, 6: 2}


def test_empty_versions_are_skipped(spark):
    root = tempfile.mkdtemp(prefix="pitboss-empty-")
    rows = spark.createDataFrame([("p1", 1.0)], "player_id string, v double")
    store.write_version(rows.limit(0), root, 0, bucket_key="player_id")
    store.write_version(rows, root, 1, bucket_key="player_id")
    store.write_version(rows.limit(0), root, 2, bucket_key="player_id")
    got = store.read_current(spark, root, ["player_id"]).collect()
    assert [(r["player_id"], r["v"]) for r in got] == [("p1", 1.0)]
    empty = tempfile.mkdtemp(prefix="pitboss-empty-")
    store.write_version(rows.limit(0), empty, 0, bucket_key="player_id")
    assert store.read_current(spark, empty, ["player_id"], schema=rows.schema).count() == 0
