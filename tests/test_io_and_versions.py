"""Round trips through files, cleaning, merges, quarantine and the star schema."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from plantpulse.operators import checks, prepare, versions
from plantpulse.schemas import MACHINE_REGISTRY, PRODUCTION_RECORDS, SHIFT_INCIDENTS
from plantpulse.sources import readers, star_schema, writers
from plantpulse.tables import open_tables
from tests.conftest import sf_dir


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="run-")


def test_incident_csv_round_trip_keeps_text_exactly(spark):
    # made-up incident notes exercising quoting, line breaks and null versus empty
    notes = [
        'Coolant leak, "minor", resolved',
        "Line one\nLine two\r\nLine three",
        "",
        None,
        "  padded  ",
        "Temp 45 °C – check — done",
        '"',
        ",",
    ]
    ts = dt.datetime(2023, 5, 1, 8, 30, 15, 123456)
    rows = [
        (f"INC-{i:010d}", "M001", dt.date(2023, 5, 1), "Day", "Spindle Jam", 10, "High ", "op-0001", n, ts)
        for i, n in enumerate(notes)
    ]
    df = spark.createDataFrame(rows, SHIFT_INCIDENTS)
    path = os.path.join(_scratch(), "incidents")
    writers.export_incidents(df, path)
    back = writers.read_exported_incidents(spark, path)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())


def test_sensor_csv_reader_maps_source_headers(spark):
    path = os.path.join(_scratch(), "sensors.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(
            "UDI,Product ID,Type,Air temperature [K],Process temperature [K],Rotational speed [rpm],"
            "Torque [Nm],Tool wear [min],Machine failure,TWF,HDF,PWF,OSF,RNF\n"
        )
        f.write("1,M14860,M,298.1,308.6,1551,42.8,0,0,0,0,0,0,0\n")
        f.write("2,L47181,l,,308.7,fast,46.3,3,1,0,1,0,0,0\n")
    got = readers.read_sensor_readings(spark, path, fmt="csv").orderBy("udi").collect()
    assert got[0].air_temp_k == 298.1 and got[0].rotational_speed_rpm == 1551
    assert got[1].product_type == "l" and got[1].air_temp_k is None
    assert got[1].rotational_speed_rpm is None and got[1].hdf == 1


def test_remove_error_rows(spark):
    t = open_tables(spark, sf_dir("sf0.01"))
    text = t.production_raw.select(*[F.col(c).cast("string") for c in PRODUCTION_RECORDS.fieldNames()])
    kept = prepare.remove_error_rows(text)
    assert kept.count() == t.production_raw.count()
    # made-up corrupted cells: letters in a number, an impossible date
    bad = text.withColumn(
        "units_produced",
        F.when(F.col("production_id") == 5, F.lit("12x")).otherwise(F.col("units_produced")),
    ).withColumn(
        "shift_date",
        F.when(F.col("production_id") == 6, F.lit("2023-02-30")).otherwise(F.col("shift_date")),
    ).withColumn("torque_nm", F.when(F.col("production_id") == 7, F.lit("")).otherwise(F.col("torque_nm")))
    kept = prepare.remove_error_rows(bad)
    ids = {r.production_id for r in kept.select("production_id").collect()}
    assert 5 not in ids and 6 not in ids and 7 in ids
    row7 = kept.where("production_id = 7").first()
    assert row7.torque_nm is None
    assert abs(row7.downtime_pct - row7.downtime_min / row7.planned_time_min) < 1e-12


def test_cells_that_only_look_like_values_are_errors(spark):
    good = dict.fromkeys(PRODUCTION_RECORDS.fieldNames()) | {
        "production_id": "1",
        "shift_date": "2023-01-05",
        "planned_time_min": "480",
        "downtime_min": "1.2E1",
        "failure_type": "",
    }
    # made-up corrupted cells
    cells = [
        ("downtime_min", "12.5d"),
        ("planned_time_min", "480D"),
        ("shift_date", "2023-01-05 junk"),
        ("shift_date", "2023-02-30"),
        ("units_produced", "3.5"),
        ("logged_at", "yesterday"),
    ]
    rows = [good, *(good | {name: value} for name, value in cells)]
    schema = ", ".join(f"{name} string" for name in PRODUCTION_RECORDS.fieldNames())
    kept = prepare.remove_error_rows(spark.createDataFrame(rows, schema)).collect()
    assert len(kept) == 1
    assert (kept[0]["downtime_min"], kept[0]["downtime_pct"], kept[0]["failure_type"]) == (12.0, 0.025, None)


def test_slicing_without_slicers_returns_the_stored_table(spark):
    from plantpulse.plans import jobs

    stored = open_tables(spark, sf_dir("sf0.01")).production_raw
    got = jobs.slice_fact(spark, sf_dir("sf0.01"))
    assert got.exceptAll(stored).isEmpty() and stored.exceptAll(got).isEmpty()


def test_upsert_independent_of_split_order_and_repeats(spark):
    prod = open_tables(spark, sf_dir("odd")).production_raw
    expected = versions.current_production_records(readers.normalize_failure_type(prod))
    part = F.pmod(F.xxhash64("production_id", "logged_at"), F.lit(3))
    for order in ([0, 1, 2], [2, 1, 0, 1]):
        root = _scratch()
        batches = [prod.where(part == k) for k in order]
        got = versions.upsert_production_records(spark, batches, f"{root}/merged", f"{root}/current")
        assert got.count() == expected.count()
        assert got.exceptAll(expected).count() == 0
        # The compacted table itself has one row per record, and takes merges like any other.
        assert spark.read.parquet(f"{root}/current").count() == expected.count()
        versions.merge_production_batch(batches[0], f"{root}/current")
        assert versions.read_current_state(spark, f"{root}/current").exceptAll(expected).isEmpty()


def test_quarantine_gives_each_failing_row_its_reasons(spark):
    # made-up records, each failing other checks
    machines = spark.createDataFrame([("M001", "L", "Line A", "Section 1")], MACHINE_REGISTRY)
    cells = {
        1: ("M001", "Day", 480.0, 470.0, 10.0, 200, 3),
        2: (None, "Day", 480.0, 470.0, 10.0, 200, 3),
        3: ("M999", "Day", 480.0, 470.0, -1.0, 200, 3),
        4: ("M001", None, 480.0, 470.0, 10.0, 200, 201),
        5: ("M001", "Day", 480.0, 470.0, 10.0, None, 3),
    }
    names = "production_id long, machine_id string, shift string, planned_time_min double, run_time_min double, downtime_min double, units_produced long, defects long"
    records = spark.createDataFrame([(k, *v) for k, v in cells.items()], names)
    clean, failing = versions.split_quarantine(records, machines)
    assert [r.production_id for r in clean.collect()] == [1]
    assert {r.production_id: r.reasons for r in failing.collect()} == {
        2: ["null_machine"],
        3: ["negative_downtime", "unknown_machine"],
        4: ["defects_exceed_units", "missing_value"],
        5: ["missing_value"],
    }


def test_quarantine_accounts_for_every_row(spark):
    t = open_tables(spark, sf_dir("odd"))
    clean, failing = versions.split_quarantine(t.production_raw, t.machines)
    assert clean.count() + failing.count() == t.production_raw.count()
    assert failing.where(F.size("reasons") == 0).count() == 0
    path = os.path.join(_scratch(), "checked")
    stored = versions.quarantine_production_records(spark, t.production_raw, t.machines, path)
    assert spark.read.parquet(path).where("passed = 'true'").count() == clean.count()
    assert stored.count() == failing.dropDuplicates(["production_id", "logged_at"]).count()


def test_star_schema_rerun_replaces_the_tables_read(spark):
    t = open_tables(spark, sf_dir("odd"))
    path = os.path.join(_scratch(), "star")
    first = {r.table_name: r.row_count for r in star_schema.load_star_schema(spark, t.production, t.machines, path).row_counts.collect()}
    second = star_schema.load_star_schema(spark, t.production, t.machines, path)
    again = {r.table_name: r.row_count for r in second.row_counts.collect()}
    assert first == again
    assert again["fact_production"] == t.production.count()
    checks_row = second.fact_checks.first()
    assert checks_row.null_machine_ids == t.production.where("machine_id IS NULL").count()
    assert spark.sql("SELECT COUNT(*) FROM vw_oee_by_machine_month").first()[0] > 0
    parts = [p for p in os.listdir(os.path.join(star_schema.latest_load(spark, path), "fact_production")) if p.startswith("shift_month=")]
    assert len(parts) > 1


def test_check_constraints_counts(spark):
    # made-up registry and records with one duplicate id, one orphan and one null
    reg = spark.createDataFrame(
        [("M001", "L", "Line A", "Section 1"), ("M001", "L", "Line B", None), ("M002", None, "Line A", "Section 2")],
        "machine_id string, machine_type string, line string, plant_section string",
    )
    prod = spark.createDataFrame(
        [(1, "M001"), (1, "m001"), (2, None), (3, "M002 ")], "production_id long, machine_id string"
    )
    for c in PRODUCTION_RECORDS.fieldNames()[2:]:
        kind = PRODUCTION_RECORDS[c].dataType.simpleString()
        value = {"date": "2023-01-01", "timestamp": "2023-01-01 06:00:00"}.get(kind, "1")
        prod = prod.withColumn(c, F.lit(value).cast(kind))
    got = {(r.table_name, r.column_name, r.rule): r.violations for r in checks.check_constraints(prod, reg).collect()}
    assert got[("production_records", "production_id", "primary_key")] == 2
    assert got[("machine_registry", "machine_id", "primary_key")] == 2
    assert got[("production_records", "machine_id", "not_null")] == 1
    assert got[("production_records", "machine_id", "foreign_key")] == 2
    assert got[("machine_registry", "plant_section", "not_null")] == 1


def test_loader_sample_reports_match_sql(spark):
    from plantpulse.plans import jobs, refresh
    from tests.conftest import assert_same_rows, duck_for, rows_of_duck, rows_of_spark

    folder = sf_dir("sf0.01")
    got = rows_of_spark(jobs.loader_sample_reports(spark, folder))
    want = rows_of_duck(duck_for(folder), refresh.LOADER_SAMPLE_REPORTS_SQL)
    assert_same_rows(got, want)
