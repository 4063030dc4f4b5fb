"""Physical plans: broadcast dimension joins, pushed-down filters, pruned scans,
no Python UDFs, and single-partition windows only over aggregated rows."""

from __future__ import annotations

import pytest

from plantpulse.operators import dashboard, prepare, reports
from plantpulse.plans import jobs
from plantpulse.tables import open_tables
from tests.conftest import sf_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized_of(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_dimension_join_is_broadcast(spark):
    t = open_tables(spark, sf_dir("sf0.01"))
    plan = plan_of(prepare.star_join(t.production, t.machines))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_slicer_date_filter_reaches_scan(spark):
    t = open_tables(spark, sf_dir("sf0.01"))
    s = prepare.Slicers(date_from="2024-01-01", shifts=["Day"])
    plan = plan_of(dashboard.kpis_by_grain(t.production, t.machines, slicers=s))
    assert "PushedFilters" in plan and "shift_date" in plan.split("PushedFilters")[1][:400]


def test_scan_reads_only_needed_columns(spark):
    t = open_tables(spark, sf_dir("sf0.01"))
    plan = plan_of(reports.oee_scorecard(t.production))
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "torque_nm" not in read_schema and "logged_at" not in read_schema
    assert "run_time_min" in read_schema


NAMES = [
    "oee_scorecard",
    "failure_pareto",
    "monthly_oee_change",
    "mom_oee_change",
    "defect_rate_trendline",
    "oee_decomposition",
    "failure_pivot",
    "describe_numeric",
    "correlation_matrix",
    "mean_oee_by_machine",
    "current_production_records",
]


@pytest.mark.parametrize("name", NAMES)
def test_no_python_udf_in_plan(spark, name):
    df = getattr(jobs, name)(spark, sf_dir("sf0.001"))
    plan = plan_of(df)
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan


def test_single_partition_windows_only_after_aggregation(spark):
    t = open_tables(spark, sf_dir("sf0.01"))
    for df in (
        reports.failure_pareto(t.production),
        reports.monthly_oee_change(t.production),
        dashboard.defect_rate_trendline(t.production, t.machines),
    ):
        plan = optimized_of(df)
        window_at = plan.find("Window ")
        assert window_at >= 0
        assert "Aggregate" in plan[window_at:], "window must sit above an aggregate"


def test_date_slicer_prunes_month_partitions(spark):
    import tempfile

    from plantpulse.sources import star_schema

    t = open_tables(spark, sf_dir("sf0.001"))
    path = tempfile.mkdtemp(prefix="run-") + "/star"
    star_schema.load_star_schema(spark, t.production, t.machines, path)
    star = star_schema.open_star_schema(spark, path, register=False)
    s = prepare.Slicers(date_from="2024-03-05", date_to="2024-04-20")
    df = dashboard.kpis_by_grain(star.fact, star.machines, slicers=s)
    plan = plan_of(df)
    assert "PartitionFilters: [isnotnull(shift_month" in plan
    direct = dashboard.kpis_by_grain(t.production, t.machines, slicers=s)
    assert sorted(map(tuple, df.collect())) == sorted(map(tuple, direct.collect()))


def test_command_line_lists_every_job(capsys):
    from plantpulse.__main__ import available_jobs, main

    main(["--list"])
    out = capsys.readouterr().out
    for name in available_jobs():
        assert name in out


@pytest.mark.parametrize(
    "name,marker",
    [
        ("kpis_by_grain", "partial_sum"),
        ("oee_by_machine_month", "partial_sum"),
        ("current_production_records", "partial_max"),
        ("duplicate_row_count", "partial_count"),
        ("check_constraints", "partial_count"),
    ],
)
def test_aggregates_combine_before_the_shuffle(spark, name, marker):
    """A key holding a large share of rows collapses map-side before any exchange."""
    df = getattr(jobs, name)(spark, sf_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    df.write.format("noop").mode("overwrite").save()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert marker in plan or marker in final


def test_command_line_writes_a_job_result(spark):
    import tempfile

    from plantpulse.__main__ import main
    from plantpulse.session import RECOMMENDED_CONF

    # The runner applies its recommended settings to the shared session; restore them after.
    saved = {k: spark.conf.get(k, None) for k in RECOMMENDED_CONF if k.startswith("spark.sql.")}
    out = tempfile.mkdtemp(prefix="run-") + "/scorecard"
    try:
        main(["oee_scorecard", sf_dir("sf0.001"), "--output", out])
    finally:
        for key, value in saved.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    row = spark.read.parquet(out).first()
    assert row.oee_pct is not None and 0 < row.oee_pct < 100


@pytest.mark.parametrize("name", ["resample_weekly_defects", "failure_pivot", "oee_decomposition"])
def test_report_reads_the_records_once(spark, name):
    plan = optimized_of(getattr(jobs, name)(spark, sf_dir("sf0.01")))
    assert sum("Relation [production_id" in line for line in plan.splitlines()) == 1
