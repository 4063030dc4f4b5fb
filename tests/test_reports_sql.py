"""Each warehouse report against the same report written in SQL (DuckDB)."""

from __future__ import annotations

import pytest

from plantpulse.operators import reports
from plantpulse.plans import jobs
from tests.conftest import assert_same_rows, duck_for, rows_of_duck, rows_of_spark

CASES = [
    ("oee_scorecard", reports.OEE_SCORECARD_SQL, True),
    ("oee_by_machine_month", reports.OEE_BY_MACHINE_MONTH_SQL, False),
    ("top_downtime_machines", reports.TOP_DOWNTIME_MACHINES_SQL, True),
    ("top_downtime_machines_loader", reports.TOP_DOWNTIME_MACHINES_LOADER_SQL, True),
    ("weekly_defect_trend", reports.WEEKLY_DEFECT_TREND_SQL, True),
    ("shift_comparison", reports.SHIFT_COMPARISON_SQL, False),
    ("shift_comparison_loader", reports.SHIFT_COMPARISON_LOADER_SQL, False),
    ("failure_pareto", reports.FAILURE_PARETO_SQL, True),
    ("failure_pareto_running", reports.FAILURE_PARETO_RUNNING_SQL, True),
    ("machine_month_report", reports.MACHINE_MONTH_REPORT_SQL, False),
    ("machine_shift_failure_matrix", reports.MACHINE_SHIFT_FAILURE_MATRIX_SQL, False),
    ("monthly_oee_change", reports.MONTHLY_OEE_CHANGE_SQL, True),
    ("plant_section_summary", reports.PLANT_SECTION_SUMMARY_SQL, False),
    ("downtime_by_machine", reports.DOWNTIME_BY_MACHINE_SQL, False),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, scale, name, sql, ordered):
    from tests.conftest import sf_dir

    folder = sf_dir(scale)
    actual = rows_of_spark(getattr(jobs, name)(spark, folder))
    expected = rows_of_duck(duck_for(folder), sql)
    assert_same_rows(actual, expected, ordered=ordered)
