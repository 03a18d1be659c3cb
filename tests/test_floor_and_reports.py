"""Floor, recommendations and reports: rule cases, table assignment and reference SQL."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from cases import predictions, worked_example
from oracle import assert_same
from pitboss import jobs, schemas
from pitboss.functions import rules
from pitboss.operators import features as feat
from pitboss.operators import floor, recommend, reports

ORACLES = [
    ("table_activity", floor.TABLE_ACTIVITY_SQL),
    ("table_latest", floor.TABLE_LATEST_SQL),
    ("table_recommendations", floor.TABLE_RECOMMENDATIONS_SQL),
    ("floor_map", floor.FLOOR_MAP_SQL),
    ("tables_needing_attention", floor.TABLES_NEEDING_ATTENTION_SQL),
    ("avg_bet_by_game", floor.AVG_BET_BY_GAME_SQL),
    ("floor_dimension", floor.FLOOR_DIMENSION_SQL),
    ("table_utilization", floor.TABLE_UTILIZATION_SQL),
    ("actionable_recommendations", recommend.ACTIONABLE_RECOMMENDATIONS_SQL),
    ("actionable_recommendations_latest", recommend.ACTIONABLE_RECOMMENDATIONS_LATEST_SQL),
    ("action_counts", recommend.ACTION_COUNTS_SQL),
    ("priority_recommendations", recommend.PRIORITY_RECOMMENDATIONS_SQL),
    ("top_offers", recommend.TOP_OFFERS_SQL),
    ("vip_candidate_summary", recommend.VIP_CANDIDATE_SUMMARY_SQL),
    ("churn_by_tier", recommend.CHURN_BY_TIER_SQL),
    ("urgent_retention_count", recommend.URGENT_RETENTION_COUNT_SQL),
    ("offers_for_tier", recommend.OFFERS_FOR_TIER_SQL),
    ("theo_by_tier", reports.THEO_BY_TIER_SQL),
    ("theo_by_tier_per_player", reports.THEO_BY_TIER_PER_PLAYER_SQL),
    ("tier_house_edge", reports.TIER_HOUSE_EDGE_SQL),
    ("best_tier_per_player", reports.BEST_TIER_PER_PLAYER_SQL),
    ("dashboard_stats", reports.DASHBOARD_STATS_SQL),
    ("current_kpis", reports.CURRENT_KPIS_SQL),
    ("kpi_deltas", reports.KPI_DELTAS_SQL),
    ("tier_distribution", reports.TIER_DISTRIBUTION_SQL),
    ("game_distribution", reports.GAME_DISTRIBUTION_SQL),
    ("tier_report", reports.TIER_REPORT_SQL),
    ("tiers_by_theo", reports.TIERS_BY_THEO_SQL),
    ("top_theo_windows", reports.TOP_THEO_WINDOWS_SQL),
    ("radar_top", reports.RADAR_TOP_SQL),
    ("radar_similarity_bands", reports.RADAR_SIMILARITY_BANDS_SQL),
    ("emerging_above", reports.EMERGING_ABOVE_SQL),
    ("cohort_theo", reports.COHORT_THEO_SQL),
    ("top_players_by_theo", reports.TOP_PLAYERS_BY_THEO_SQL),
]

ORDERED = {"tables_needing_attention", "avg_bet_by_game", "action_counts", "priority_recommendations",
           "top_offers", "churn_by_tier", "offers_for_tier", "tier_distribution", "tier_report",
           "tiers_by_theo", "top_theo_windows", "radar_top", "emerging_above", "top_players_by_theo"}


@pytest.mark.parametrize("name,sql", ORACLES, ids=[n for n, _ in ORACLES])
def test_matches_reference_sql_on_odd_tables(spark, odd_dir, name, sql):
    assert_same(getattr(jobs, name)(spark, odd_dir), odd_dir, sql, ordered=name in ORDERED)


TABLE_CASES = [
    # limit_min, limit_max, players, bets, avg_bet, theo, action, suggested min, suggested max
    (25.0, 500.0, 3, 3, 350.0, 7.875, "RAISE_LIMIT", 38.0, 750.0),
    (25.0, 500.0, 1, 7, 100.0, 5.25, "LOWER_LIMIT", 13.0, 500.0),
    (25.0, 500.0, 1, 8, 100.0, 6.0, "HOLD", 25.0, 500.0),
    (500.0, 10000.0, 2, 30, 1000.0, 345.0, "HOT", 500.0, 10000.0),
    (5.0, 25.0, 0, 0, 0.0, 0.0, "COLD", 5.0, 25.0),
    (100.0, 500.0, 0, 0, 0.0, 0.0, "LOWER_LIMIT", 50.0, 500.0),
    (1.0, 10.0, 0, 0, 0.0, 0.0, "COLD", 1.0, 10.0),
    (11.0, 40.0, 1, 2, 12.0, 1.0, "LOWER_LIMIT", 6.0, 40.0),
    (1.5, 10.0, 1, 1, 5.0, 1.0, "COLD", 2.0, 10.0),
]


def test_table_rules(spark):
    df = spark.createDataFrame([c[:6] for c in TABLE_CASES],
                               "limit_min double, limit_max double, active_players long, bets long, "
                               "avg_bet double, theo_win_window double")
    low, high = rules.suggested_limits()
    out = df.withColumn("action_type", rules.table_action()).select("action_type", low.alias("lo"), high.alias("hi"))
    assert [tuple(r) for r in out.collect()] == [c[6:] for c in TABLE_CASES]


def test_lower_bound_applies_after_rounding(spark):
    df = spark.createDataFrame([(1.0, 500.0)], "limit_min double, limit_max double")
    low, _ = rules.suggested_limits(F.lit(rules.LOWER_LIMIT))
    assert df.select(low).first()[0] == 1.0


def test_recommendations_worked_example(spark):
    bets, orders, charges = worked_example(spark)
    features = feat.player_features(bets, orders, charges)
    preds = predictions(spark, [("p1", 0.46, False), ("p2", 0.10, True), ("p3", 0.38, False), ("p9", 0.90, True)])
    recs = recommend.actionable_recommendations(preds, features)
    got = sorted((r["player_id"], r["action_type"], r["offer_value"]) for r in recs.collect())
    assert got == sorted([
        ("p1", "URGENT_RETENTION", 600.0), ("p1", "URGENT_RETENTION", 20.0),
        ("p2", "STANDARD_RECOMMENDATION", 1500.0),
        ("p3", "STANDARD_RECOMMENDATION", 2.0),
        ("p9", "RETENTION_OFFER", None),
    ], key=lambda x: (x[0], x[1], x[2] or 0))
    latest = recommend.actionable_recommendations(preds, features, grain="player")
    assert {r["player_id"]: r["offer_value"] for r in latest.collect()}["p1"] == 20.0

    second = predictions(spark, [("p1", 0.45, True)])
    vip = recommend.actionable_recommendations(second, features).collect()
    assert sorted((r["action_type"], r["offer_value"]) for r in vip) == [
        ("VIP_UPGRADE_CANDIDATE", 15.0), ("VIP_UPGRADE_CANDIDATE", 450.0)]


def test_theo_by_tier_grains(spark):
    bets, orders, charges = worked_example(spark)
    features = feat.player_features(bets, orders, charges)
    window = {r["tier"]: r["total_theo_win"] for r in reports.theo_by_tier(features).collect()}
    player = {r["tier"]: r["total_theo_win"] for r in reports.theo_by_tier_per_player(features).collect()}
    assert window["gold"] == pytest.approx(13.7) and player["gold"] == pytest.approx(6.85)


def test_current_kpis_worked_example(spark):
    from cases import local
    bets, orders, charges = worked_example(spark)
    k = reports.current_kpis(feat.player_features(bets, orders, charges)).first()
    assert k["active_players"] == 2 and k["avg_bet"] == pytest.approx(7.5)
    assert k["total_wagered"] == pytest.approx(15.0) and k["theo_win_window"] == pytest.approx(1.125)
    assert k["latest_window"] == local(0, 10)


def test_empty_reports_keep_their_rows(spark):
    empty = spark.createDataFrame([], schemas.BETS)
    feats = feat.player_features(empty, spark.createDataFrame([], schemas.FNB_ORDERS),
                                 spark.createDataFrame([], schemas.HOTEL_CHARGES))
    assert reports.game_distribution(feats).count() == 3
    assert reports.current_kpis(feats).first()["active_players"] == 0
    assert reports.kpi_deltas(reports.current_kpis(feats)).count() == 0
    assert feat.feature_row_count(empty).first()["rows"] == 0


def test_assign_tables_against_brute_force(spark, odd_dir):
    got = jobs.assign_tables(spark, odd_dir).toPandas()
    dim = pd.read_parquet(f"{odd_dir}/floor_tables.parquet")
    bets = pd.read_parquet(f"{odd_dir}/bets.parquet")
    assert len(got) == len(bets)
    for r in got.itertuples():
        cands = dim[dim.game_type == r.game_type] if r.game_type is not None else dim.iloc[0:0]
        if len(cands) == 0 or pd.isna(r.bet_amount):
            assert r.table_id == "unknown" and r.limit_max == 0 and not r.fits
            continue
        fit = cands[(cands.limit_min <= r.bet_amount) & (r.bet_amount <= cands.limit_max)]
        if len(fit):
            allowed = set(fit.table_id)
        elif (r.bet_amount > cands.limit_max).all():
            allowed = set(cands[cands.limit_max == cands.limit_max.max()].table_id)
        else:
            allowed = set(cands[cands.limit_min == cands.limit_min.min()].table_id)
        assert r.table_id in allowed and bool(r.fits) == bool(len(fit))


def test_assign_tables_edges_and_repeatability(spark):
    from cases import bet, t
    dim = spark.createDataFrame([("a", "baccarat", 1.0, 1.0, 50.0, 500.0), ("b", "baccarat", 2.0, 1.0, 300.0, 15000.0)],
                                schemas.FLOOR_TABLES)
    rows = spark.createDataFrame([
        bet("below", "p", "gold", "regular", "baccarat", None, 10.0, False, t(1, 0)),
        bet("on", "p", "gold", "regular", "baccarat", None, 50.0, False, t(1, 0)),
        bet("both", "p", "gold", "regular", "baccarat", None, 400.0, False, t(1, 0)),
        bet("top", "p", "gold", "regular", "baccarat", None, 15000.0, False, t(1, 0)),
        bet("above", "p", "gold", "regular", "baccarat", None, 20000.0, False, t(1, 0)),
        bet("null", "p", "gold", "regular", "baccarat", None, None, False, t(1, 0)),
        bet("other", "p", "gold", "regular", "craps", None, 10.0, False, t(1, 0)),
    ], schemas.BETS)
    out = {r["event_id"]: (r["table_id"], r["fits"]) for r in floor.assign_tables(rows, dim).collect()}
    assert out["below"] == ("a", False) and out["on"] == ("a", True)
    assert out["both"][0] in {"a", "b"} and out["both"][1]
    assert out["top"] == ("b", True) and out["above"] == ("b", False)
    assert out["null"] == ("unknown", False) and out["other"] == ("unknown", False)
    again = {r["event_id"]: r["table_id"] for r in floor.assign_tables(rows.repartition(3), dim).collect()}
    assert again == {k: v[0] for k, v in out.items()}
