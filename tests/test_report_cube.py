"""Reports rolled up from the report cube equal the reports over the records."""

from __future__ import annotations

import pytest

from plantpulse.operators import reports
from plantpulse.tables import open_tables
from tests.conftest import assert_same_rows, rows_of_spark, sf_dir

W = reports.CUBE_WEIGHT
REPORTS = [
    ("oee_by_machine_month", lambda p, mc, w: reports.oee_by_machine_month(p, mc, w)),
    ("oee_scorecard", lambda p, mc, w: reports.oee_scorecard(p)),
    ("top_downtime_machines", lambda p, mc, w: reports.top_downtime_machines(p, mc, weight=w)),
    ("top_downtime_machines_loader", lambda p, mc, w: reports.top_downtime_machines_loader(p, mc, weight=w)),
    ("weekly_defect_trend", lambda p, mc, w: reports.weekly_defect_trend(p)),
    ("shift_comparison", lambda p, mc, w: reports.shift_comparison(p, w)),
    ("shift_comparison_loader", lambda p, mc, w: reports.shift_comparison_loader(p, w)),
    ("failure_pareto", lambda p, mc, w: reports.failure_pareto(p, w)),
    ("failure_pareto_running", lambda p, mc, w: reports.failure_pareto_running(p, w)),
    ("machine_month_report", lambda p, mc, w: reports.machine_month_report(p, mc, w)),
    ("machine_shift_failure_matrix", lambda p, mc, w: reports.machine_shift_failure_matrix(p, mc, w)),
    ("monthly_oee_change", lambda p, mc, w: reports.monthly_oee_change(p)),
    ("plant_section_summary", lambda p, mc, w: reports.plant_section_summary(p, mc)),
    ("downtime_by_machine", lambda p, mc, w: reports.downtime_by_machine(p)),
]


@pytest.fixture(scope="module")
def tables(spark):
    return open_tables(spark, sf_dir("odd"))


@pytest.fixture(scope="module")
def cube(tables):
    c = reports.report_cube(tables.production).cache()
    yield c
    c.unpersist()


@pytest.mark.parametrize("name,make", REPORTS, ids=[r[0] for r in REPORTS])
def test_cube_report_matches_records(tables, cube, name, make):
    direct = make(tables.production, tables.machines, None)
    rolled = make(cube, tables.machines, W)
    assert_same_rows(rows_of_spark(rolled), rows_of_spark(direct), tol=1e-12)
