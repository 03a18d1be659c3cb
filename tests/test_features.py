"""Feature store, similarity and radar: worked example, laws and reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cases import local, t, worked_example
from oracle import assert_same
from pitboss import jobs
from pitboss.operators import features as feat
from pitboss.operators import player_windows as pw

ORACLES = [
    ("bet_theo", feat.BET_THEO_SQL),
    ("player_session_features", feat.PLAYER_SESSION_FEATURES_SQL),
    ("player_fnb_features", feat.PLAYER_FNB_FEATURES_SQL),
    ("player_hotel_features", feat.PLAYER_HOTEL_FEATURES_SQL),
    ("player_theo_cumulative", feat.PLAYER_THEO_CUMULATIVE_SQL),
    ("player_features", feat.PLAYER_FEATURES_SQL),
    ("features_as_of", feat.FEATURES_AS_OF_SQL),
    ("feature_row_count", feat.FEATURE_ROW_COUNT_SQL),
    ("high_roller_similarity", feat.HIGH_ROLLER_SIMILARITY_SQL),
    ("high_roller_radar", feat.HIGH_ROLLER_RADAR_SQL),
    ("emerging_high_rollers", feat.EMERGING_HIGH_ROLLERS_SQL),
    ("model_input", feat.MODEL_INPUT_SQL),
]


@pytest.mark.parametrize("name,sql", ORACLES, ids=[n for n, _ in ORACLES])
def test_matches_reference_sql_on_odd_tables(spark, odd_dir, name, sql):
    assert_same(getattr(jobs, name)(spark, odd_dir), odd_dir, sql)


@pytest.mark.parametrize("name,sql", ORACLES[5:8], ids=[n for n, _ in ORACLES[5:8]])
def test_matches_reference_sql_on_small_tables(spark, small_dir, name, sql):
    assert_same(getattr(jobs, name)(spark, small_dir), small_dir, sql)


def test_flagship_order(spark, small_dir):
    rows = jobs.emerging_high_rollers(spark, small_dir).collect()
    scores = [r["high_roller_similarity"] for r in rows]
    assert scores == sorted(scores, reverse=True)
    assert len({r["player_id"] for r in rows}) == len(rows) <= 10


def test_worked_example(spark):
    bets, orders, charges = worked_example(spark)
    features = feat.player_features(bets, orders, charges)
    scored = {(r["player_id"], r["window_start"].minute): r for r in feat.with_similarity(features).collect()}
    assert set(scored) == {("p1", 0), ("p1", 5), ("p2", 0), ("p3", 5)}
    p1 = scored[("p1", 0)]
    assert p1["games_played"] == 2 and p1["avg_bet"] == 300.0
    assert p1["theo_win_window"] == pytest.approx(6.1)
    assert p1["cumulative_theo_win"] == pytest.approx(6.85)
    assert p1["category_diversity"] == 3 and p1["spend_per_minute"] == pytest.approx(155.0)
    assert p1["hotel_events"] == 2 and p1["hotel_action_types"] == 1
    assert p1["high_roller_similarity"] == pytest.approx(0.604759, abs=1e-6)
    assert scored[("p1", 5)]["high_roller_similarity"] == pytest.approx(0.028913, abs=1e-6)
    p2 = scored[("p2", 0)]
    assert p2["theo_win_window"] == pytest.approx(11.5) and p2["spend_per_minute"] == pytest.approx(200.0)
    assert p2["high_roller_similarity"] == pytest.approx(0.521533, abs=1e-6)
    p3 = scored[("p3", 5)]
    assert p3["theo_win_window"] == pytest.approx(0.375)
    assert p3["high_roller_similarity"] == pytest.approx(0.024050, abs=1e-6)
    # p2's F&B order sits in a window without gaming, so it makes no row.
    assert ("p2", 5) not in scored

    radar = feat.high_roller_radar(feat.high_roller_similarity(features)).collect()
    assert [(r["player_id"], r["window_start"]) for r in radar] == [("p1", local(0, 0))]


def test_window_edges_are_half_open(spark):
    bets, _, _ = worked_example(spark)
    windows = {(r["player_id"], r["window_start"]): r["games_played"]
               for r in pw.player_session_features(bets).collect()}
    assert windows[("p1", local(0, 0))] == 2  # 00:04:59.999999 stays in the first window
    assert windows[("p1", local(0, 5))] == 1  # 00:05:00 opens the next one


def test_window_theo_sums_to_lifetime_theo(spark, mid_dir):
    features = jobs.player_features(spark, mid_dir)
    per_player = features.groupBy("player_id").agg(F.sum("theo_win_window").alias("s"),
                                                    F.first("cumulative_theo_win").alias("c"))
    for r in per_player.collect():
        assert r["s"] == pytest.approx(r["c"], rel=1e-9, abs=1e-6)


def test_repartitioning_changes_nothing(spark, small_dir):
    from pitboss.sources import tables as src
    bets = src.bets(spark, small_dir)
    a = sorted(pw.player_session_features(bets).collect())
    b = sorted(pw.player_session_features(bets.repartition(13)).collect())
    assert a == b


def test_as_of_after_everything_equals_live_store(spark, small_dir):
    from datetime import datetime, timezone

    from pitboss.sources import tables as src
    events = (src.bets(spark, small_dir), src.fnb_orders(spark, small_dir), src.hotel_charges(spark, small_dir))
    live = sorted(feat.player_features(*events).collect())
    cut = sorted(feat.features_as_of(*events, as_of=datetime(2030, 1, 1, tzinfo=timezone.utc)).collect())
    assert live == cut


def test_unknown_game_and_null_bet(spark):
    from cases import bet
    from pitboss import schemas
    rows = spark.createDataFrame([
        bet("a", "p", "gold", "regular", "roulette", "rou_01", 50.0, True, t(1, 0)),
        bet("b", "p", "gold", "regular", "Slots", "slt", 50.0, True, t(1, 0)),
        bet("c", "p", "gold", "regular", "slots", "slt", None, None, t(1, 0)),
        bet("d", "p", "silver", "regular", None, None, None, None, None),
    ], schemas.BETS)
    theo = {r["event_id"]: r["theo_win"] for r in pw.bet_theo(rows).collect()}
    assert theo == {"a": 0.0, "b": 0.0, "c": None, "d": 0.0}
    w = pw.player_session_features(rows).collect()
    assert len(w) == 1 and w[0]["games_played"] == 3 and w[0]["win_rate"] == pytest.approx(2 / 3)
    assert w[0]["theo_win_window"] == 0.0 and w[0]["tier"] == "gold"
