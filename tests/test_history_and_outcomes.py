"""Visits, tier periods, offer outcomes, table luck and the newest window against reference SQL and made-up rows."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from cases import bet, local, t
from oracle import assert_same
from pitboss import jobs, schemas
from pitboss.operators import history, outcomes, reports


@pytest.mark.parametrize("name,sql", [
    ("player_visits", history.PLAYER_VISITS_SQL), ("player_tier_history", history.PLAYER_TIER_HISTORY_SQL),
    ("retention_curves", history.RETENTION_CURVES_SQL), ("offer_outcomes", outcomes.OFFER_OUTCOMES_SQL), ("win_versus_theo", outcomes.WIN_VERSUS_THEO_SQL),
    ("current_kpis", reports.CURRENT_KPIS_SQL)])
@pytest.mark.parametrize("folder", ["odd_dir", "small_dir"])
def test_matches_reference_sql(spark, request, folder, name, sql):
    base_dir = request.getfixturevalue(folder)
    assert assert_same(getattr(jobs, name)(spark, base_dir), base_dir, sql) > 0


def test_visit_ends_after_more_than_the_idle_time(spark):
    times = [t(0, 0), t(0, 30), t(1, 0), t(1, 30, 0, 1), t(3, 0), None]
    rows = [bet(str(i), "p", "gold", "regular", "slots", None, 1.0, False, at) for i, at in enumerate(times)]
    found = history.player_visits(spark.createDataFrame(rows, schemas.BETS)).orderBy("visit_start").collect()
    assert [(r.visit_start.hour, r.visit_start.minute, r.bets) for r in found] == [(0, 0, 3), (1, 30, 1), (3, 0, 1)]
    assert found[0].visit_end == local(1, 0) and found[0].wagered == 3.0


def test_highest_tier_of_a_moment_counts(spark):
    named = [("gold", t(0, 0)), (" Gold ", t(2, 0)), ("silver", t(2, 0)), ("silver", t(5, 0)), ("", t(5, 30)), ("gold", t(6, 0))]
    rows = [bet(str(i), "p", tier, "regular", "slots", None, 1.0, False, at) for i, (tier, at) in enumerate(named)]
    found = history.player_tier_history(spark.createDataFrame(rows, schemas.BETS)).orderBy("valid_from").collect()
    assert [(r.tier, r.valid_from, r.valid_to) for r in found] == [
        ("gold", local(0, 0), local(5, 0)), ("silver", local(5, 0), local(6, 0)), ("gold", local(6, 0), None)]


def test_weeks_without_a_bet_have_their_row(spark):
    """Made-up bets: two players arrive in the first week, one of them returns three weeks later; a third arrives then."""
    played = [("p", 0), ("p", 0), ("q", 6), ("p", 21), ("r", 22), ("s", None)]
    rows = [bet(str(i), p, "gold", "regular", "slots", None, 100.0, False, None if d is None else t(0, 0) + timedelta(days=d))
            for i, (p, d) in enumerate(played)]
    found = history.retention_curves(spark.createDataFrame(rows, schemas.BETS)).orderBy("cohort_week", "week").collect()
    first = date(2024, 1, 1)
    assert [(r.cohort_week, (r.week - first).days, r.players, r.returned, r.retention) for r in found] == [
        (first, 0, 2, 2, 1.0), (first, 7, 2, 0, 0.0), (first, 14, 2, 0, 0.0), (first, 21, 2, 1, 0.5), (date(2024, 1, 22), 21, 1, 1, 1.0)]
    assert found[3].theo_per_player == pytest.approx(found[0].theo_per_player * 4 / 3)
    assert history.retention_curves(spark.createDataFrame([], schemas.BETS)).count() == 0
