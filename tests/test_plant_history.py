"""Downtime, reliability and monthly comparisons: against SQL and on worked examples."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from plantpulse.operators import downtime, machine_ids, monthly, reliability
from plantpulse.operators.prepare import Slicers
from plantpulse.plans import jobs
from plantpulse.schemas import MACHINE_REGISTRY, PRODUCTION_RECORDS, SHIFT_INCIDENTS
from plantpulse.session import work_path
from tests.conftest import assert_same_rows, duck_for, rows_of_duck, rows_of_spark, sf_dir

CASES = {
    "unreported_downtime": downtime.UNREPORTED_DOWNTIME_SQL,
    "downtime_by_incident_type": downtime.DOWNTIME_BY_INCIDENT_TYPE_SQL,
    "downtime_by_failure_mode": downtime.DOWNTIME_BY_FAILURE_MODE_SQL,
    "machine_reliability": reliability.MACHINE_RELIABILITY_SQL,
    "failure_episodes": reliability.FAILURE_EPISODES_SQL,
    "defect_rate_warnings": reliability.DEFECT_RATE_WARNINGS_SQL,
    "failures_after_incidents": reliability.FAILURES_AFTER_INCIDENTS_SQL,
    "machine_id_repair": machine_ids.MACHINE_ID_REPAIR_SQL,
    "kpi_target_review": monthly.KPI_TARGET_REVIEW_SQL,
    "oee_change_drivers": monthly.OEE_CHANGE_DRIVERS_SQL,
    "monthly_oee_restatement": monthly.MONTHLY_OEE_RESTATEMENT_SQL,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_result_matches_sql(spark, scale, name):
    folder = sf_dir(scale)
    actual = rows_of_spark(getattr(jobs, name)(spark, folder))
    assert_same_rows(actual, rows_of_duck(duck_for(folder), CASES[name]))


def production(spark, rows):
    """Records from dicts; unnamed values have plain defaults."""
    usual = {
        "machine_id": "M001", "shift_date": "2024-03-04", "shift": "Day", "planned_time_min": 480.0,
        "run_time_min": 400.0, "downtime_min": 80.0, "units_produced": 200, "defects": 0, "logged_at": "2024-03-05 00:00:00",
    }
    full = []
    for i, row in enumerate(rows):
        row = {"production_id": i} | usual | row
        row["shift_date"] = dt.date.fromisoformat(row["shift_date"])
        row["logged_at"] = dt.datetime.fromisoformat(row["logged_at"])
        full.append(tuple(row.get(c) for c in PRODUCTION_RECORDS.fieldNames()))
    return spark.createDataFrame(full, PRODUCTION_RECORDS)


def incidents(spark, rows):
    """Incident reports made up for these tests."""
    usual = {"machine_id": "M001", "shift_date": "2024-03-04", "shift": "Day", "incident_type": "Jam", "duration_min": 10}
    full = []
    for i, row in enumerate(rows):
        row = {"incident_id": f"INC-{i}", "submitted_at": dt.datetime(2024, 3, 5)} | usual | row
        row["shift_date"] = dt.date.fromisoformat(row["shift_date"])
        full.append(tuple(row.get(c) for c in SHIFT_INCIDENTS.fieldNames()))
    return spark.createDataFrame(full, SHIFT_INCIDENTS)


def machines(spark, *rows):
    return spark.createDataFrame(rows, MACHINE_REGISTRY)


def test_reports_cover_variants_of_a_machine_id_but_never_null_ones(spark):
    log = production(
        spark,
        [
            {"machine_id": " m001"},
            {"machine_id": None},
            {"machine_id": "M002"},
            {"shift": None},
            {"machine_id": "M003", "downtime_min": 72.0},  # exactly the threshold
            {"machine_id": "M003", "planned_time_min": 0.0},
        ],
    )
    reports = incidents(spark, [{"machine_id": "M001 "}, {"machine_id": None}])
    assert sorted(r.production_id for r in downtime.unreported_downtime(log, reports).collect()) == [1, 2, 3]


def test_downtime_is_shared_in_proportion_to_reported_minutes(spark):
    log = production(spark, [{"downtime_min": 90.0}, {"shift": "Night", "downtime_min": 8.0}, {"machine_id": None, "downtime_min": 2.0}])
    reports = incidents(
        spark,
        [{"duration_min": 20}, {"incident_type": "Sag", "duration_min": 40}]
        + [{"incident_type": t, "shift": "Night", "duration_min": 0} for t in ("Sag", "Leak")],
    )
    got = {r.incident_type: (r.incidents, round(r.downtime_min, 9)) for r in downtime.downtime_by_incident_type(log, reports).collect()}
    assert got == {"Jam": (1, 30.0), "Sag": (2, 64.0), "Leak": (1, 4.0), None: (0, 2.0)}


def test_episodes_end_with_a_sound_shift_and_not_with_idle_time(spark):
    log = production(
        spark,
        [
            {"shift": "Night", "failure_type": "HDF"},
            {"shift_date": "2024-03-20", "failure_type": "TWF"},
            {"shift_date": "2024-03-20", "machine_id": "m001 ", "downtime_min": 5.0},
            {"shift_date": "2024-03-20", "shift": "Night", "failure_type": ""},
            {"shift_date": "2024-03-21", "failure_type": "HDF"},
        ],
    )
    got = [tuple(r) for r in reliability.failure_episodes(log).orderBy("start_date").collect()]
    day = dt.date
    assert got == [
        ("M001", day(2024, 3, 4), "Night", day(2024, 3, 20), "Day", 2, 2, 165.0, ["HDF", "TWF"]),
        ("M001", day(2024, 3, 21), "Day", day(2024, 3, 21), "Day", 1, 1, 80.0, ["HDF"]),
    ]


def test_a_lasting_drift_is_flagged_and_a_steady_machine_is_not(spark):
    days = [f"2024-04-{d:02d}" for d in range(1, 25)]
    drifting = [{"shift_date": d, "defects": 1 if i < 20 else 12} for i, d in enumerate(days)]
    steady = [{"machine_id": "M002", "shift_date": d, "defects": 20} for d in days]
    rows = reliability.defect_rate_warnings(production(spark, drifting + steady)).where("warning").collect()
    assert [(r.machine_id, r.shift_date.day) for r in rows] == [("M001", 22), ("M001", 24)]


def test_machine_ids_are_repaired_but_never_guessed(spark):
    registry = machines(spark, ("M001", "L", "A", "1"), ("M010 ", "L", "A", "1"), ("M011", "L", "A", "1"))
    ids = ["M001", "m001", "M01", "M010", "XX", None, ""]
    log, none = production(spark, [{"machine_id": i} for i in ids]), incidents(spark, [])
    got = {r.machine_id: (r.repaired_id, r.candidates) for r in machine_ids.machine_id_repairs(log, none, registry).collect()}
    assert got == {
        "m001": ("M001", []), "M010": ("M010 ", []), "M01": (None, ["M001", "M010 ", "M011"]), "XX": (None, []), "": (None, []),
    }
    repaired, _ = machine_ids.write_repaired_logs(spark, log, none, registry, work_path(spark, "test-repair"))
    kept = {r.production_id: r.machine_id for r in repaired.collect()}
    assert kept == dict(enumerate(["M001", "M001", "M01", "M010 ", "XX", None, ""]))


def test_doubling_all_rates_halves_oee_and_keeps_its_change(spark):
    t = jobs.open_tables(spark, sf_dir("sf0.01"))
    rates = {"L": 0.5, "M": 0.6, "H": 0.7}

    def review(factor):
        given = {k: v * factor for k, v in rates.items()}
        rows = monthly.kpi_target_review(
            t.production, t.machines.where("machine_type IS NOT NULL"), by=["machine_type"], ideal_rates=given
        ).collect()
        return {(r.month, r.machine_type, r.kpi): r.value for r in rows}

    once, twice = review(1), review(2)
    for (month, kind, kpi), value in once.items():
        expected = value / 2 if kpi in ("oee", "performance") else value
        assert twice[month, kind, kpi] == pytest.approx(expected, abs=1e-12)


def test_date_slicers_pick_whole_months_and_keep_the_change(spark):
    t = jobs.open_tables(spark, sf_dir("sf0.01"))
    full = monthly.kpi_target_review(t.production, t.machines)
    part = monthly.kpi_target_review(t.production, t.machines, slicers=Slicers(date_from="2023-05-10", date_to="2023-06-02"))
    chosen = full.where(F.col("month").isin(dt.date(2023, 5, 1), dt.date(2023, 6, 1)))
    assert_same_rows(rows_of_spark(part), rows_of_spark(chosen))


def test_effects_add_up_to_the_change(spark):
    t = jobs.open_tables(spark, sf_dir("sf0.01"))
    rows = monthly.oee_change_drivers(t.production, t.machines, by=["machine_type"]).collect()
    assert rows
    for r in rows:
        assert r.availability_effect + r.performance_effect + r.quality_effect == pytest.approx(r.change, abs=1e-12)


def test_late_and_corrected_records_restate_a_closed_month(spark):
    log = production(
        spark,
        [
            {},
            {"logged_at": "2024-04-04 00:00:00"},  # logged just as March closes
            {"production_id": 7, "run_time_min": 480.0, "units_produced": 240},
            {"production_id": 7, "logged_at": "2024-04-09 00:00:00", "run_time_min": 240.0, "units_produced": 120},
        ],
    )
    (row,) = monthly.monthly_oee_restatement(log.unionByName(log)).collect()
    assert (row.records, row.late_records, row.corrected_records) == (3, 1, 1)
    assert row.closing_oee == pytest.approx(880 / 960) and row.final_oee == pytest.approx(1040 / 1440)
