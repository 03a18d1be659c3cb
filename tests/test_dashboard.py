"""One dashboard refresh and the report views."""

from __future__ import annotations

import json

from pitboss import jobs
from pitboss.plans import dashboard


def test_refresh_packs_reports_in_their_order(spark, small_dir):
    packed = {r.report: r for r in jobs.dashboard_refresh(spark, small_dir).collect()}
    assert set(packed) == set(dashboard.REPORTS)
    assert all(len(json.loads(r.result)) == r.rows for r in packed.values())
    for name, job in (("radar_top", jobs.radar_top), ("priority_recommendations", jobs.priority_recommendations)):
        if name in packed:
            key = [r.player_id for r in job(spark, small_dir).collect()]
            assert [row["player_id"] for row in json.loads(packed[name].result)] == key


def test_report_views_answer_sql(spark, small_dir):
    counts = {r.view_name: r.rows for r in jobs.register_report_views(spark, small_dir).collect()}
    assert counts["bets"] == spark.read.parquet(f"{small_dir}/bets.parquet").count()
    assert spark.sql("SELECT count(*) AS n FROM player_features").first().n == counts["player_features"] > 0
