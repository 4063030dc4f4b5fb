"""The stored star schema: reloads, empty tables, slicing, and reading only the months needed."""

from __future__ import annotations

import datetime as dt

from plantpulse.functions.calendar import build_dim_date, build_report_calendar
from plantpulse.operators import dashboard, prepare
from plantpulse.operators.prepare import Slicers
from plantpulse.plans import jobs
from plantpulse.session import checkpoint_dir, work_path
from plantpulse.sources import star_schema
from tests.conftest import sf_dir
from tests.golden import golden_machines, golden_production


def test_the_load_job_replaces_its_earlier_load(spark):
    jobs.load_star_schema(spark, sf_dir("sf0.01"))
    counts = {r.table_name: r.row_count for r in jobs.load_star_schema(spark, sf_dir("odd")).collect()}
    star = star_schema.open_star_schema(spark, f"{checkpoint_dir(spark)}/{jobs.STAR_FOLDER}")
    expected = jobs.open_tables(spark, sf_dir("odd")).production.count()
    assert star.fact.count() == counts["fact_production"] == expected


def test_empty_tables_load(spark):
    path = work_path(spark, "test-star")
    none = golden_production(spark).limit(0)
    loaded = star_schema.load_star_schema(spark, none, golden_machines(spark).limit(0), path)
    assert {r.row_count for r in loaded.row_counts.collect()} == {0}
    assert star_schema.open_star_schema(spark, path).fact.isEmpty()


def test_date_slicers_open_only_the_months_they_need(spark):
    path = work_path(spark, "test-star")
    production, machines = golden_production(spark), golden_machines(spark)
    star_schema.load_star_schema(spark, production, machines, path)
    star = star_schema.open_star_schema(spark, path, register=False)
    spring = Slicers(date_from="2023-03-10", date_to="2023-03-31", sections=["Section 2"])
    assert [r.production_id for r in prepare.slice_fact(star.fact, star.machines, spring).collect()] == [4]
    change = dashboard.mom_oee_change(star.fact, star.machines, spring)
    plan = change._jdf.queryExecution().executedPlan().toString()
    filters = plan.split("PartitionFilters: [")[1].split("]")[0]
    assert "2023-02-01" in filters and "2023-03-31" in filters
    assert change.collect() == dashboard.mom_oee_change(production, machines, spring).collect()


def test_measures_by_section_with_their_latest_monthly_change(spark):
    production, machines = golden_production(spark), golden_machines(spark)
    measures = ["oee", "failure_count", "mom_change"]
    got = dashboard.kpis_by_grain(production, machines, by=["plant_section"], measures=measures).collect()
    plain = dashboard.kpis_by_grain(production, machines, by=["plant_section"], measures=measures[:2]).collect()
    assert sorted(tuple(r)[:3] for r in got) == sorted(map(tuple, plain))
    assert {r.mom_change for r in got} == {0.0}  # no section has records in two months running


def test_calendars_around_new_year(spark):
    days = {r.date_key: r for r in build_dim_date(spark, "2022-12-31", "2023-01-02").collect()}
    first = days[dt.date(2023, 1, 1)]
    assert (first.day_of_week, first.year, first.quarter, first.week_number, first.is_weekend) == ("Sunday", 2023, "Q1", 52, 1)
    assert days[dt.date(2023, 1, 2)].week_number == 1 and len(days) == 3

    def weeks(first_day):
        rows = build_report_calendar(spark, "2022-12-31", 3, first_day).orderBy("date").collect()
        return [(r.week_number, r.is_weekend) for r in rows]

    assert weeks("Monday") == [(53, 1), (1, 1), (2, 0)]
    assert weeks("Sunday") == [(53, 1), (1, 0), (1, 0)]
