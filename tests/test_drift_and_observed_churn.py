"""Feature drift against reference SQL and known distributions; observed churn without look-ahead. Small rows are made up for the tests."""

from __future__ import annotations

import tempfile
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from oracle import assert_same
from pitboss import config, jobs
from pitboss.models.observed_churn import TEST_CUTOFF, observed_players, train_observed_churn
from pitboss.operators import drift
from pitboss.sources import tables as src


@pytest.mark.parametrize("name", ["odd_dir", "small_dir"])
def test_drift_equals_reference_sql(spark, request, name):
    base_dir = request.getfixturevalue(name)
    assert assert_same(jobs.feature_drift(spark, base_dir), base_dir, drift.FEATURE_DRIFT_SQL) % len(config.MODEL_FEATURES) == 0


def _windows(spark, days):
    """One window for each value of each day (of September 2026); all features have that value."""
    rows = [("p", datetime(2026, 9, day, 23, 55, tzinfo=timezone.utc), *[v] * len(config.MODEL_FEATURES)) for day, values in days.items() for v in values]
    columns = ", ".join(f"{c} double" for c in config.MODEL_FEATURES)
    return spark.createDataFrame(rows, f"player_id string, window_start timestamp, {columns}")


def test_drift_of_equal_and_separate_distributions(spark):
    found = drift.feature_drift(_windows(spark, {
        7: [1.0, 2.0, 3.0, None], 8: [3.0, 0.0, 1.0, 2.0, float("nan"), 1.0000001, 2.0, 3.0], 9: [9.0], 11: [2.0, 2.0], 12: [-1.0, -2.0]})).collect()
    assert len(found) == 4 * len(config.MODEL_FEATURES)
    assert {(r.day.day, r.rows, r.baseline_mean, r.mean, r.ks) for r in found} == {
        (8, 8, 1.5, 1.5, 0.0), (9, 1, 1.5, 9.0, 1.0), (11, 2, 1.5, 2.0, 0.5), (12, 2, 1.5, -1.5, 1.0)}


def test_drift_without_baseline_or_later_days(spark):
    found = drift.feature_drift(_windows(spark, {9: [1.0]})).collect()
    assert {(r.baseline_mean, r.mean, r.ks) for r in found} == {(None, 1.0, None)} and len(found) == len(config.MODEL_FEATURES)
    assert drift.feature_drift(_windows(spark, {2: [1.0]})).collect() == []
    assert drift.feature_drift(_windows(spark, {})).collect() == []


def _events(spark, base_dir):
    return src.bets(spark, base_dir), src.fnb_orders(spark, base_dir), src.hotel_charges(spark, base_dir)


def _scores(spark, *events):
    return {r.player_id: r for r in train_observed_churn(*events, tempfile.mkdtemp(prefix="pitboss-churn-")).collect()}


def test_churn_labels_and_scores(spark, mid_dir):
    bets, orders, charges = _events(spark, mid_dir)
    found = _scores(spark, bets, orders, charges)
    known = bets.where("ts is not null").groupBy("player_id").agg(*(
        F.count_if((F.col("ts") >= F.lit(start)) & (F.col("ts") < F.lit(start + timedelta(days=7)))).alias(name)
        for name, start in (("before", TEST_CUTOFF - timedelta(days=7)), ("after", TEST_CUTOFF)))).where("before > 0").collect()
    assert {p: r.churned for p, r in found.items()} == {r.player_id: r.after == 0 for r in known}
    assert all(0 <= r.churn_probability <= 1 for r in found.values())

    # Later events change who churned, never the scores; repeated rows change nothing.
    cut = [e.where(F.col("ts") < F.lit(TEST_CUTOFF)) for e in (bets, orders, charges)]
    without_future = _scores(spark, *cut)
    assert {p: r.churn_probability for p, r in without_future.items()} == {p: r.churn_probability for p, r in found.items()}
    assert all(r.churned for r in without_future.values())
    assert _scores(spark, bets.unionAll(bets.where("bet_amount > 20")), orders.unionAll(orders), charges) == found


def test_scores_tell_churned_players_apart(spark, mid_dir):
    """On the larger tables beside the small ones, a churned player mostly has the higher probability."""
    found = _scores(spark, *_events(spark, mid_dir.replace("sf0.01", "sf0.1"))).values()
    gone, stayed = ([r.churn_probability for r in found if r.churned == side] for side in (True, False))
    assert len(found) >= 300
    assert sum((a > b) + (a == b) / 2 for a in gone for b in stayed) >= 0.6 * len(gone) * len(stayed)


def test_saved_model_scores_players_of_any_day(spark, mid_dir):
    path, events = tempfile.mkdtemp(prefix="pitboss-churn-"), _events(spark, mid_dir)
    train_observed_churn(*events, path)
    later = observed_players(*events, TEST_CUTOFF + timedelta(days=3))
    assert PipelineModel.load(path).transform(later).where("probability is null").count() == 0 < later.count()


def test_nothing_to_learn_from(spark, mid_dir):
    bets, orders, charges = _events(spark, mid_dir)
    recent = bets.where(F.col("ts") >= F.lit(TEST_CUTOFF - timedelta(days=2)))
    day = timedelta(days=1)
    path = tempfile.mkdtemp(prefix="pitboss-churn-")
    found = train_observed_churn(recent, orders, charges, path, TEST_CUTOFF - 9 * day, TEST_CUTOFF, 3 * day).collect()
    assert found and {r.churn_probability for r in found} == {0.5}
    with pytest.raises(ValueError):
        train_observed_churn(bets, orders, charges, path, TEST_CUTOFF - day)
