"""Reports, measures and row KPIs on hand-made rows with known answers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from plantpulse.operators import dashboard, reports, row_kpis
from tests.golden import golden_machines, golden_production


@pytest.fixture(scope="module")
def prod(spark):
    return golden_production(spark)


@pytest.fixture(scope="module")
def machines(spark):
    return golden_machines(spark)


def test_scorecard_keeps_repeated_machine_shift(prod):
    r = reports.oee_scorecard(prod).first()
    assert (r.availability_pct, r.performance_pct, r.quality_pct, r.oee_pct) == (
        77.98,
        85.57,
        98.66,
        65.83,
    )


def test_scorecard_zero_run_gives_null(prod):
    r = reports.oee_scorecard(prod.where("machine_id = 'M010'")).first()
    assert r.availability_pct == 0.0
    assert r.performance_pct is None and r.quality_pct is None and r.oee_pct is None


def test_mean_row_oee(prod):
    r = row_kpis.mean_oee_summary(prod).first()
    assert round(r.avg_oee, 4) == 0.7681
    m010 = prod.where("machine_id = 'M010'")
    assert row_kpis.mean_oee_summary(m010).first().avg_oee is None


def test_top_downtime_ties_by_machine(prod, machines):
    got = [(r.machine_id, r.total_downtime_min) for r in reports.top_downtime_machines(prod, machines).collect()]
    assert got == [("M010", 480.0), ("M003", 90.0), ("M006", 90.0), ("M001", 80.0)]


def test_weekly_trend_merges_new_year_into_week_52(prod):
    rows = {(r.year, r.week_number): r for r in reports.weekly_defect_trend(prod).collect()}
    assert rows[(2023, 1)].defect_rate_pct == 0.455
    assert rows[(2023, 11)].defect_rate_pct == 2.053
    assert rows[(2023, 52)].defect_rate_pct == 1.25
    assert rows[(2023, 52)].week_start == dt.date(2023, 1, 1)


def test_pareto_ties_share_cumulative(prod):
    got = {r.failure_type: r.cumulative_pct for r in reports.failure_pareto(prod).collect()}
    assert got == {"HDF": 50.0, "PWF": 100.0, "TWF": 100.0}


def test_running_pareto_breaks_ties(prod):
    got = [(r.failure_type, r.cumulative_pct) for r in reports.failure_pareto_running(prod).collect()]
    assert got == [("HDF", 50.0), ("PWF", 75.0), ("TWF", 100.0)]


def test_monthly_change_uses_previous_row(prod):
    got = [(r.month, r.oee_pct, r.mom_change_pct) for r in reports.monthly_oee_change(prod).collect()]
    assert got == [(1, 81.39, None), (3, 69.58, -14.51), (12, 38.75, -44.31)]


def test_calendar_month_change_defaults_to_zero(prod, machines):
    got = [(r.prior_oee, r.mom_change) for r in dashboard.mom_oee_change(prod, machines).collect()]
    assert got == [(0.0, 0.0), (0.0, 0.0), (0.0, 0.0)]


def test_rollup_root_equals_scorecard(prod, machines):
    root = dashboard.oee_decomposition(prod, machines).where("level = 0").first()
    assert round(root.oee * 100, 2) == 65.83 and root.records == 7


def test_slicers_combine(spark, prod, machines):
    from plantpulse.operators.prepare import Slicers, slice_fact

    s = Slicers(date_from="2023-01-01", date_to="2023-03-31", sections=["Section 2"], shifts=["Day"])
    got = sorted(r.production_id for r in slice_fact(prod, machines, s).collect())
    assert got == [4]
    assert slice_fact(prod, machines).count() == 7


def test_empty_table(spark, machines):
    empty = golden_production(spark).where(F.lit(False))
    r = reports.oee_scorecard(empty).first()
    assert r.oee_pct is None
    e = dashboard.executive_summary(empty, machines).first()
    assert e.oee == 0.0 and e.oee_band == "Red" and e.failure_count == 0
    assert reports.failure_pareto(empty).count() == 0
    assert row_kpis.resample_weekly_defects(empty).count() == 0


def test_weekly_trend_iso_year_option(prod):
    rows = {(r.year, r.week_number): r for r in reports.weekly_defect_trend(prod, iso_year=True).collect()}
    assert (2022, 52) in rows and rows[(2022, 52)].week_start == dt.date(2023, 1, 1)
