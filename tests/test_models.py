"""Model features, label rules, the split, and the four models (with small sizes)."""

from __future__ import annotations

import math
import random
import tempfile
from datetime import datetime, timezone

import duckdb
import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from pitboss import config, jobs
from pitboss.models import labels
from pitboss.operators import features as feat

ORACLES = [
    ("feature_vector", labels.FEATURE_VECTOR_SQL),
    ("label_cutoffs", labels.LABEL_CUTOFFS_SQL),
    ("label_next_game", labels.LABEL_NEXT_GAME_SQL),
    ("label_offer", labels.LABEL_OFFER_SQL),
    ("label_trajectory", labels.LABEL_TRAJECTORY_SQL),
]


@pytest.mark.parametrize("name,sql", ORACLES, ids=[n for n, _ in ORACLES])
def test_labels_match_reference_sql(spark, odd_dir, name, sql):
    assert_same(getattr(jobs, name)(spark, odd_dir), odd_dir, sql)


@pytest.fixture(scope="module")
def model_input(spark, mid_dir):
    return jobs.model_input(spark, mid_dir)


def test_approx_cutoffs_within_rank_bound(spark, model_input):
    approx = labels.approx_label_cutoffs(model_input).first()
    pdf = labels.filled_features(model_input).toPandas()
    con = duckdb.connect()
    con.register("mi", pdf)
    assert approx["rows"] == len(pdf)
    for name, column, q in labels.CUTOFF_SPECS:
        lo, hi = con.execute(f"SELECT quantile_cont({column}, {q - 0.001}), quantile_cont({column}, {q + 0.001}) "
                             f"FROM mi").fetchone()
        assert lo - 1e-9 <= approx[name] <= hi + 1e-9, name


def test_churn_noise_is_bounded(spark, model_input):
    cut = labels.Cutoffs.from_row(labels.label_cutoffs(model_input).first().asDict())
    got = labels.label_churn(model_input, cut).join(labels.filled_features(model_input),
                                                    ["player_id", "window_start"]).toPandas()
    q85 = cut.q85_spend_per_minute

    def f(u, r):
        raw = (0.35 * (1 - r.spend_per_minute / q85) + 0.25 * (1 - r.category_diversity / 3)
               + 0.20 * (1 - r.win_rate) + 0.20 * u)
        return min(max(raw, 0.0), 1.0) ** 1.3

    for r in got.itertuples():
        assert f(0.0, r) - 1e-12 <= r.churn_probability <= f(0.4, r) + 1e-12
        assert 0.0 <= r.churn_probability <= 1.0


def test_split_share_and_repeatability(spark, model_input):
    split = labels.train_test_split(model_input)
    n = split.count()
    test_share = split.where(F.col("split") == "test").count() / n
    assert abs(test_share - 0.2) <= 3 * math.sqrt(0.2 * 0.8 / n)
    again = labels.train_test_split(model_input.repartition(7))
    assert split.exceptAll(again).count() == 0


def test_next_game_ties(spark):
    df = spark.createDataFrame([(0.5, 0.5, 0.0), (0.0, 0.0, 0.0), (0.2, 0.3, 0.5), (0.0, 0.5, 0.5)],
                               "pct_slots double, pct_baccarat double, pct_blackjack double")
    got = [r[0] for r in df.select(labels.next_game()).collect()]
    assert got == ["slots", "baccarat", "baccarat", "baccarat"]


def test_feature_vector_zero_fills(spark):
    row = {c: None for c in config.MODEL_FEATURES}
    row["avg_bet"] = float("nan")
    row["fnb_spend"] = -12.5
    df = spark.createDataFrame([("p", None, *row.values())],
                               "player_id string, window_start timestamp, "
                               + ", ".join(f"{c} double" for c in config.MODEL_FEATURES))
    vec = labels.feature_vector(df).first()["features"]
    assert vec[0] == 0.0 and vec[5] == -12.5 and sum(abs(v) for v in vec) == 12.5
    assert feat.MODEL_INPUT_COLUMNS[2:] == tuple(config.MODEL_FEATURES)
