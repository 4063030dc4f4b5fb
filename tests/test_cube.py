"""Dashboard datasets from the production cube equal those from the records."""

from __future__ import annotations

import pytest

from plantpulse.operators import dashboard
from plantpulse.operators.prepare import Slicers
from plantpulse.tables import open_tables
from tests.conftest import assert_same_rows, rows_of_spark, sf_dir

SLICERS = [
    None,
    Slicers(date_from="2023-04-10", date_to="2024-02-20", sections=["Section 2", "Section 4"], shifts=["Day"]),
]
DATASETS = [
    ("kpis_by_grain", lambda p, mc, s, c: dashboard.kpis_by_grain(p, mc, by=["machine_id", "shift"], slicers=s, cube=c)),
    ("executive_summary", lambda p, mc, s, c: dashboard.executive_summary(p, mc, s, cube=c)),
    ("monthly_kpi_trend", lambda p, mc, s, c: dashboard.monthly_kpi_trend(p, mc, s, cube=c)),
    ("downtime_alerts", lambda p, mc, s, c: dashboard.downtime_alerts(p, mc, slicers=s, cube=c)),
    ("defect_rate_trendline", lambda p, mc, s, c: dashboard.defect_rate_trendline(p, mc, s, cube=c)),
    ("mom_oee_change", lambda p, mc, s, c: dashboard.mom_oee_change(p, mc, s, cube=c)),
    ("failure_pivot", lambda p, mc, s, c: dashboard.failure_pivot(p, mc, s, cube=c)),
    ("oee_decomposition", lambda p, mc, s, c: dashboard.oee_decomposition(p, mc, slicers=s, cube=c)),
    ("monthly_failure_mix", lambda p, mc, s, c: dashboard.monthly_failure_mix(p, mc, s, cube=c)),
    ("kpi_targets", lambda p, mc, s, c: dashboard.kpi_targets(p, mc, s, cube=c)),
]


@pytest.fixture(scope="module")
def tables(spark):
    return open_tables(spark, sf_dir("odd"))


@pytest.mark.parametrize("slicers", SLICERS, ids=["all", "sliced"])
@pytest.mark.parametrize("name,make", DATASETS, ids=[d[0] for d in DATASETS])
def test_cube_matches_records(tables, slicers, name, make):
    cube = dashboard.production_cube(tables.production, tables.machines, slicers).cache()
    direct = make(tables.production, tables.machines, slicers, None)
    rolled = make(None, None, slicers, cube)
    assert_same_rows(rows_of_spark(rolled), rows_of_spark(direct), tol=1e-9)
    cube.unpersist()


def test_band_counts_from_cube(tables):
    cube = dashboard.production_cube(tables.production, tables.machines)
    direct = dashboard.oee_band_counts(tables.production, tables.machines)
    rolled = dashboard.oee_band_counts(None, None, cube=cube)
    assert_same_rows(rows_of_spark(rolled), rows_of_spark(direct), tol=1e-9)
