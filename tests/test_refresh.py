"""Composed refresh jobs: dataset row counts against SQL, and the end-to-end chain."""

from __future__ import annotations

import functools

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from plantpulse.functions import quantiles
from plantpulse.operators import profile
from plantpulse.plans import jobs, refresh
from plantpulse.schemas import FAILURE_FLAG_COLUMNS, SENSOR_READINGS
from plantpulse.session import work_path
from plantpulse.sources import star_schema
from tests.conftest import assert_same_rows, duck_for, rows_of_duck, rows_of_spark, sf_dir

FLAGS = ["machine_failure", *FAILURE_FLAG_COLUMNS]


@pytest.mark.parametrize(
    "name,sql",
    [
        ("sensor_profile_report", refresh.SENSOR_PROFILE_REPORT_SQL),
        ("dashboard_refresh", refresh.DASHBOARD_REFRESH_SQL),
    ],
)
def test_refresh_row_counts_match_sql(spark, name, sql):
    folder = sf_dir("odd")
    got = rows_of_spark(getattr(jobs, name)(spark, folder))
    want = rows_of_duck(duck_for(folder), sql)
    assert_same_rows(got, want)


def test_end_to_end_refresh_writes_every_report(spark):
    got = {r.dataset: r.row_count for r in jobs.end_to_end_oee_refresh(spark, sf_dir("sf0.001")).collect()}
    assert got["oee_scorecard"] == 1 and got["mean_oee_summary"] == 1
    assert got["plant_section_summary"] == 3  # the enrichment's plant has three sections
    assert got["oee_by_machine_month"] <= 10 * 12 and got["failure_pareto"] <= 5
    assert all(n > 0 for n in got.values())


def _few_readings(spark):
    # made-up readings, a few of them failed
    values = {"udi": "id", "product_id": "concat('M', id % 50)", "product_type": "'M'"}
    columns = [
        f"CAST({values.get(f.name, 'id % 97 = 0' if f.name in FLAGS else 'id % 90')} AS {f.dataType.simpleString()}) AS {f.name}"
        for f in SENSOR_READINGS
    ]
    return spark.range(1000).selectExpr(*columns)


def test_sensor_profile_reads_flags_once_for_their_quartiles(spark, monkeypatch):
    rounds = []
    narrow = quantiles._narrow_bands
    monkeypatch.setattr(quantiles, "_narrow_bands", lambda *a: rounds.append(1) or narrow(*a))
    # Far more readings carry the same flags than a band may hold different values.
    few = functools.partial(quantiles.exact_quantiles, band_limit=200)
    monkeypatch.setattr(profile, "exact_quantiles", few)
    report = refresh.sensor_profile_report(spark, _few_readings(spark), work_path(spark, "test-profile"))
    got = {r.dataset: r.row_count for r in report.collect()}
    assert got["describe_numeric"] == 12 and got["iqr_outliers"] == 5
    assert len(rounds) == 1


def test_end_to_end_refresh_stores_no_second_copy_of_the_readings(spark, monkeypatch):
    stored = []
    checkpoint = DataFrame.checkpoint
    monkeypatch.setattr(DataFrame, "checkpoint", lambda self, *a: stored.append(self) or checkpoint(self, *a))
    root = work_path(spark, "test-chain")
    _few_readings(spark).write.parquet(f"{root}/readings")
    got = {r.dataset: r.row_count for r in refresh.end_to_end_oee_refresh(spark, f"{root}/readings", f"{root}/out").collect()}
    assert got["oee_scorecard"] == 1 and not stored


def test_end_to_end_refresh_moves_whole_readings_only_to_order_them(spark, monkeypatch):
    moved = []
    by_range = DataFrame.repartitionByRange
    monkeypatch.setattr(DataFrame, "repartitionByRange", lambda self, *a: moved.append(a) or by_range(self, *a))
    root = work_path(spark, "test-chain")
    _few_readings(spark).write.parquet(f"{root}/readings")
    refresh.end_to_end_oee_refresh(spark, f"{root}/readings", f"{root}/out")
    assert moved == [("shift_date", "machine_id", "udi")]
    fact = star_schema.open_star_schema(spark, f"{root}/out/star", register=False).fact
    assert fact.count() == 1000 and fact.where("shift_month <> trunc(shift_date, 'month')").isEmpty()
