"""Profiles against SQL statements of the same results, and edge cases."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from plantpulse.functions.quantiles import exact_quantiles, to_long
from plantpulse.operators import profile, row_kpis
from plantpulse.plans import jobs
from tests.conftest import assert_same_rows, duck_for, rows_of_duck, rows_of_spark, sf_dir

CASES = [
    ("describe_numeric", profile.DESCRIBE_NUMERIC_SQL, True),
    ("duplicate_row_count", profile.DUPLICATE_ROW_COUNT_SQL, False),
    ("value_counts", profile.VALUE_COUNTS_SQL, False),
    ("failure_rate", profile.FAILURE_RATE_SQL, True),
    ("failure_flag_counts", profile.FAILURE_FLAG_COUNTS_SQL, False),
    ("sensor_histograms", profile.SENSOR_HISTOGRAMS_SQL, True),
    ("correlation_matrix", profile.CORRELATION_MATRIX_SQL, False),
    ("iqr_outliers", profile.IQR_OUTLIERS_SQL, True),
    ("production_coverage", profile.PRODUCTION_COVERAGE_SQL, True),
    ("incident_summary", profile.INCIDENT_SUMMARY_SQL, False),
    ("failure_modes_by_variant", profile.FAILURE_MODES_BY_VARIANT_SQL, True),
    ("mean_oee_summary", row_kpis.MEAN_OEE_SUMMARY_SQL, True),
    ("mean_oee_by_machine", row_kpis.MEAN_OEE_BY_MACHINE_SQL, False),
    ("mean_oee_by_month", row_kpis.MEAN_OEE_BY_MONTH_SQL, True),
    ("resample_weekly_defects", row_kpis.RESAMPLE_WEEKLY_DEFECTS_SQL, True),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_profile_matches_sql(spark, scale, name, sql, ordered):
    folder = sf_dir(scale)
    actual = rows_of_spark(getattr(jobs, name)(spark, folder))
    expected = rows_of_duck(duck_for(folder), sql)
    assert_same_rows(actual, expected, ordered=ordered)


def test_exact_quantiles_narrowing_matches_direct(spark):
    """Forcing the band-narrowing path gives the same quantiles as one band."""
    sensors = jobs.open_tables(spark, sf_dir("sf0.01")).sensors
    long = to_long(sensors, ["udi", "torque_nm", "tool_wear_min"])
    probs = [0.0, 0.1, 0.25, 0.5, 0.9, 1.0]
    direct = sorted(tuple(r) for r in exact_quantiles(long, probs).collect())
    narrowed = sorted(
        tuple(r) for r in exact_quantiles(long, probs, band_limit=500, accuracy=100).collect()
    )
    assert direct == narrowed


def test_degenerate_columns(spark):
    """Constant, all-null and empty inputs give the documented NULLs and zeros."""
    df = spark.createDataFrame(
        [(1.0, None, 5.0), (1.0, None, 6.0), (1.0, None, None)],
        "const double, empty double, other double",
    )
    corr = {(r.column_a, r.column_b): r for r in profile.correlation_matrix(df, ["const", "empty", "other"]).collect()}
    assert corr[("other", "const")].correlation is None
    assert corr[("other", "const")].pairs == 2
    assert corr[("empty", "const")].pairs == 0
    hist = profile.histograms(df, ["const", "empty"], bins=4).collect()
    const = [r for r in hist if r.column_name == "const"]
    assert [r["count"] for r in const] == [3, 0, 0, 0]
    assert all(r.bin_low == 1.0 and r.bin_high == 1.0 for r in const)
    empty = [r for r in hist if r.column_name == "empty"]
    assert [r["count"] for r in empty] == [0, 0, 0, 0] and empty[0].bin_low is None
    desc = {r.column_name: r for r in profile.describe_numeric(df, ["const", "empty"]).collect()}
    assert desc["empty"]["count"] == 0 and desc["empty"].p50 is None
    assert desc["const"].std == 0.0 and desc["const"].p25 == 1.0
    none = df.where(F.lit(False))
    assert profile.failure_rate(
        spark.createDataFrame([], "machine_failure int")
    ).collect()[0].failure_rate_pct is None
    assert profile.duplicate_row_count({"t": none}).collect()[0].total_rows == 0


def test_histogram_counts_sum_to_non_null(spark):
    sensors = jobs.open_tables(spark, sf_dir("odd")).sensors
    hist = jobs.sensor_histograms(spark, sf_dir("odd"))
    sums = {r.column_name: r.n for r in hist.groupBy("column_name").agg(F.sum("count").alias("n")).collect()}
    for c, n in sums.items():
        assert n == sensors.where(F.col(c).isNotNull()).count()


def test_approx_quartiles_within_rank_error(spark):
    sensors = jobs.open_tables(spark, sf_dir("sf0.01")).sensors
    approx = {r.column_name: r for r in jobs.approx_describe_numeric(spark, sf_dir("sf0.01")).collect()}
    for c in ["torque_nm", "rotational_speed_rpm"]:
        vals = sorted(v[0] for v in sensors.select(c).where(F.col(c).isNotNull()).collect())
        n = len(vals)
        for q, key in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]:
            target = (n - 1) * q
            v = approx[c][key]
            lo = vals.index(v)
            hi = n - 1 - vals[::-1].index(v)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_shared_statistics_give_the_same_sections(spark):
    sensors = jobs.open_tables(spark, sf_dir("odd")).sensors
    cols = profile.SENSOR_NUMERIC_COLUMNS
    stats_rows = profile.column_statistics(sensors, cols)
    quartiles = profile.exact_quartiles(sensors, cols, stats_rows)
    pairs = [
        (profile.describe_numeric(sensors, cols, stats_rows, quartiles), profile.describe_numeric(sensors)),
        (profile.sensor_histograms(sensors, stats_rows=stats_rows), profile.sensor_histograms(sensors)),
        (profile.iqr_outliers(sensors, quartiles=quartiles), profile.iqr_outliers(sensors)),
    ]
    for shared, alone in pairs:
        assert_same_rows(rows_of_spark(shared), rows_of_spark(alone), ordered=True)


def test_profiles_make_no_row_per_value(spark):
    """Histograms and correlations add up within the tasks instead of expanding each reading."""
    df = spark.range(100).selectExpr("double(id) AS a", "double(id % 7) AS b")
    for frame in (profile.histograms(df, ["a", "b"]), profile.correlation_matrix(df, ["a", "b"])):
        plan = frame._jdf.queryExecution().optimizedPlan().toString()
        assert "MapInArrow" in plan and "Expand" not in plan


def test_correlations_over_many_tasks(spark):
    """Values far from zero, pairs with gaps, and a column that is constant where its partner is known."""
    df = spark.range(0, 5000, 1, 7).selectExpr(
        "1e9 + id % 101 AS a",
        "CASE WHEN id % 3 > 0 THEN double(id * id % 89) - id % 101 END AS b",
        "CASE WHEN id % 3 > 0 THEN 0.1D ELSE double(id) END AS c",
    )
    got = {(r.column_a, r.column_b): r for r in profile.correlation_matrix(df, ["a", "b", "c"]).collect()}
    rows = np.array([r for r in df.collect() if r.b is not None], dtype=float)
    assert got["b", "a"].pairs == len(rows) and got["c", "a"].pairs == 5000
    assert got["b", "a"].correlation == pytest.approx(np.corrcoef(rows[:, 0] - 1e9, rows[:, 1])[0, 1], abs=1e-9)
    assert got["c", "b"].pairs == len(rows) and got["c", "b"].correlation is None
