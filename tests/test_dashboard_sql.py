"""Dashboard datasets against the same datasets written in SQL (DuckDB)."""

from __future__ import annotations

import pytest

from plantpulse.operators import dashboard
from plantpulse.plans import jobs
from tests.conftest import assert_same_rows, duck_for, rows_of_duck, rows_of_spark, sf_dir

CASES = [
    ("kpis_by_grain", dashboard.KPIS_BY_GRAIN_SQL, False),
    ("executive_summary", dashboard.EXECUTIVE_SUMMARY_SQL, True),
    ("monthly_kpi_trend", dashboard.MONTHLY_KPI_TREND_SQL, True),
    ("downtime_alerts", dashboard.DOWNTIME_ALERTS_SQL, False),
    ("defect_rate_trendline", dashboard.DEFECT_RATE_TRENDLINE_SQL, True),
    ("failure_pivot", dashboard.FAILURE_PIVOT_SQL, False),
    ("oee_decomposition", dashboard.OEE_DECOMPOSITION_SQL, False),
    ("monthly_failure_mix", dashboard.MONTHLY_FAILURE_MIX_SQL, True),
    ("mom_oee_change", dashboard.MOM_OEE_CHANGE_SQL, True),
    ("kpi_targets", dashboard.KPI_TARGETS_SQL, False),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_dataset_matches_sql(spark, scale, name, sql, ordered):
    folder = sf_dir(scale)
    actual = rows_of_spark(getattr(jobs, name)(spark, folder))
    expected = rows_of_duck(duck_for(folder), sql)
    assert_same_rows(actual, expected, ordered=ordered)


def test_rollup_root_equals_executive_oee(spark):
    folder = sf_dir("sf0.01")
    root = jobs.oee_decomposition(spark, folder).where("level = 0").collect()
    summary = jobs.executive_summary(spark, folder).collect()
    assert len(root) == 1 and abs(root[0]["oee"] - summary[0]["oee"]) < 1e-12


def test_mix_matches_failure_count_per_month(spark):
    from pyspark.sql import functions as F

    folder = sf_dir("sf0.01")
    t = jobs.open_tables(spark, folder)
    mix = dashboard.monthly_failure_mix(t.production, t.machines).groupBy("year", "month").agg(
        F.sum("failure_count").alias("n")
    )
    by_month = dashboard.kpis_by_grain(t.production, t.machines, by=("year", "month"))
    joined = by_month.join(mix, ["year", "month"], "left").where(
        F.coalesce("n", F.lit(0)) != F.col("failure_count")
    )
    assert joined.count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_oee_band_counts_match_sql(spark, scale):
    folder = sf_dir(scale)
    actual = rows_of_spark(jobs.oee_band_counts(spark, folder))
    expected = rows_of_duck(duck_for(folder), dashboard.OEE_BAND_COUNTS_SQL)
    assert_same_rows(actual, expected)
