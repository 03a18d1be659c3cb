"""Late-arrival report: delay classes and reference SQL."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from cases import bet
from oracle import assert_same
from pitboss import jobs, schemas
from pitboss.operators import arrivals


def test_matches_reference_sql(spark, odd_dir):
    assert_same(jobs.late_arrival_report(spark, odd_dir), odd_dir, arrivals.LATE_ARRIVAL_REPORT_SQL)


def test_delay_classes(spark):
    ts = datetime(2026, 9, 1, 12, tzinfo=timezone.utc)
    delays = {"early": -5, "on_time": 59, "minutes": 600, "hours": 7200, "days": 3 * 86400}
    rows = [bet(name, "p", "gold", "regular", "slots", None, 1.0, False, ts, received=ts + timedelta(seconds=d))
            for name, d in delays.items()]
    rows.append(bet("no_ts", "p", "gold", "regular", "slots", None, 1.0, False, None, received=ts))
    df = spark.createDataFrame(rows, schemas.BETS)
    got = {r["lateness"]: (r["events"], r["max_delay_seconds"])
           for r in arrivals.late_arrival_report({"gaming": df}).collect()}
    assert got == {"early": (1, -5.0), "on_time": (1, 59.0), "minutes": (1, 600.0), "hours": (1, 7200.0),
                   "days": (1, 259200.0), "no_ts": (1, None)}


def test_command_line_lists_and_runs_jobs(spark, small_dir, capsys, tmp_path):
    from pitboss import cli
    assert cli.main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    assert "emerging_high_rollers" in names and "late_arrival_report" in names
    out = str(tmp_path / "radar")
    assert cli.main(["emerging_high_rollers", small_dir, out]) == 0
    assert spark.read.parquet(out).count() == jobs.emerging_high_rollers(spark, small_dir).count()
