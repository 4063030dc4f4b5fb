"""Streaming jobs on small landed files: stop, restart, replay, late rows."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from plantpulse.operators import versions
from plantpulse.schemas import PRODUCTION_RECORDS, SHIFT_INCIDENTS
from plantpulse.sources.readers import normalize_failure_type
from plantpulse.streaming import incidents as incident_streams
from plantpulse.streaming import overdue
from plantpulse.streaming import production as production_streams
from plantpulse.streaming import sensors as sensor_streams
from plantpulse.tables import open_tables
from tests.conftest import sf_dir


def _land(df, folder, parts=3):
    df.repartition(parts).write.mode("overwrite").parquet(folder)


def _halves(df, col):
    cut = df.agg(F.percentile_approx(F.unix_micros(col), 0.5)).first()[0]
    return df.where(F.unix_micros(col) <= cut), df.where(F.unix_micros(col) > cut)


def test_production_ingest_and_machine_day_kpis_survive_restart(spark):
    prod = open_tables(spark, sf_dir("sf0.001")).production_raw
    root = tempfile.mkdtemp(prefix="run-")
    first, second = _halves(prod, "logged_at")
    _land(first, f"{root}/in/a")
    production_streams.ingest_production_stream(spark, f"{root}/in", f"{root}/fact", f"{root}/cp1", 1)
    production_streams.run_machine_day_kpis(spark, f"{root}/in", f"{root}/kpi", f"{root}/cp2", 1)
    _land(second, f"{root}/in/b")
    for _ in range(2):  # the second restart finds nothing new and changes nothing
        production_streams.ingest_production_stream(spark, f"{root}/in", f"{root}/fact", f"{root}/cp1", 1)
        production_streams.run_machine_day_kpis(spark, f"{root}/in", f"{root}/kpi", f"{root}/cp2", 1)
    fact = production_streams.read_fact_table(spark, f"{root}/fact")
    expected = normalize_failure_type(prod)
    assert fact.count() == prod.count()
    assert fact.exceptAll(expected).count() == 0 and expected.exceptAll(fact).count() == 0
    kpis = production_streams.read_machine_day_kpis(spark, f"{root}/kpi")
    batch = prod.where("machine_id IS NOT NULL").groupBy("machine_id", "shift_date").agg(
        F.count(F.lit(1)).alias("records"), F.sum("units_produced").alias("units")
    )
    joined = kpis.join(batch, ["machine_id", "shift_date"], "full_outer")
    assert joined.where(
        (F.col("total_units").eqNullSafe(F.col("units")) == F.lit(False))
        | (kpis["records"].eqNullSafe(batch["records"]) == F.lit(False))
    ).count() == 0


def test_sensor_ingest_stores_each_reading_once(spark):
    sensors = open_tables(spark, sf_dir("sf0.001")).sensors
    root = tempfile.mkdtemp(prefix="run-")
    _land(sensors, f"{root}/in/a")
    # re-sent copies arriving in a later file
    _land(sensors.limit(50), f"{root}/in/b", parts=1)
    sensor_streams.ingest_sensor_stream(spark, f"{root}/in", f"{root}/t", f"{root}/cp", 1)
    sensor_streams.run_failure_counts(spark, f"{root}/in", f"{root}/c", f"{root}/cp2", 1)
    stored = sensor_streams.read_reading_table(spark, f"{root}/t")
    n = sensors.select("udi").distinct().count()
    assert stored.count() == n and stored.select("udi").distinct().count() == n
    counts = sensor_streams.read_failure_counts(spark, f"{root}/c").first()
    assert counts.readings == n
    assert counts.failures == sensors.dropDuplicates(["udi"]).where("machine_failure = 1").count()


def test_incident_feed_latest_submission_wins(spark):
    inc = open_tables(spark, sf_dir("odd")).incidents
    root = tempfile.mkdtemp(prefix="run-")
    late, early = _halves(inc, "submitted_at")[::-1]
    _land(late, f"{root}/in/a")  # newer submissions arrive first
    incident_streams.run_incident_feed(spark, f"{root}/in", f"{root}/t", f"{root}/cp", 1)
    _land(early, f"{root}/in/b")
    incident_streams.run_incident_feed(spark, f"{root}/in", f"{root}/t", f"{root}/cp", 1)
    got = incident_streams.read_incident_feed(spark, f"{root}/t")
    expected = versions.latest_per_key(inc, "incident_id", "submitted_at")
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0
    incident_streams.compact_incident_feed(spark, f"{root}/t", f"{root}/compacted")
    assert spark.read.parquet(f"{root}/compacted").count() == expected.count()


def test_changelog_replay_of_a_batch_changes_nothing(spark):
    from plantpulse.streaming.changelog import changelog_writer, compact, read_latest

    root = tempfile.mkdtemp(prefix="run-")
    write = changelog_writer(f"{root}/t")
    first = spark.createDataFrame([("M001", 3), ("M002", 5)], "k string, n long")
    second = spark.createDataFrame([("M001", 7)], "k string, n long")
    write(first, 0)
    write(second, 1)
    write(second, 1)  # a replayed micro-batch after a failure
    got = sorted(tuple(r) for r in read_latest(spark, f"{root}/t", ["k"]).collect())
    assert got == [("M001", 7), ("M002", 5)]
    compact(spark, f"{root}/t", f"{root}/compacted", ["k"])
    assert spark.read.parquet(f"{root}/compacted").count() == 2
    changelog_writer(f"{root}/compacted")(spark.createDataFrame([("M002", 1)], "k string, n long"), 2)
    got = sorted(tuple(r) for r in read_latest(spark, f"{root}/compacted", ["k"]).collect())
    assert got == [("M001", 7), ("M002", 1)]


def test_empty_feed_reads_as_an_empty_table(spark, tmp_path):
    from plantpulse.schemas import PRODUCTION_RECORDS
    from plantpulse.streaming import production

    spark.createDataFrame([], PRODUCTION_RECORDS).write.parquet(f"{tmp_path}/landing")
    paths = f"{tmp_path}/landing", f"{tmp_path}/table", f"{tmp_path}/checkpoint"
    production.run_machine_day_kpis(spark, *paths)
    assert production.read_machine_day_kpis(spark, paths[1]).count() == 0
    alerts = f"{tmp_path}/alerts"
    production.run_downtime_alerts(spark, paths[0], alerts, f"{tmp_path}/alerts-checkpoint")
    assert production.read_downtime_alerts(spark, alerts).count() == 0


def test_downtime_alerts_follow_late_records(spark, tmp_path):
    from plantpulse.schemas import PRODUCTION_RECORDS

    # made-up records: a late one lifts M001 above the threshold and takes M002 below it
    def land(rows, name):
        df = spark.createDataFrame(rows, "machine_id string, planned_time_min double, downtime_min double")
        for field in PRODUCTION_RECORDS.fields:
            if field.name not in df.columns:
                value = F.lit("2023-05-01") if field.name == "shift_date" else F.lit(None)
                df = df.withColumn(field.name, value.cast(field.dataType))
        df.select(*PRODUCTION_RECORDS.fieldNames()).write.parquet(f"{tmp_path}/in/{name}")
        production_streams.run_downtime_alerts(spark, f"{tmp_path}/in", f"{tmp_path}/t", f"{tmp_path}/cp")
        alerts = production_streams.read_downtime_alerts(spark, f"{tmp_path}/t").collect()
        return {r.machine_id: (r.downtime_pct, r.records) for r in alerts}

    assert land([("M001", 480.0, 48.0), ("M002", 480.0, 96.0)], "a") == {"M002": (0.2, 1)}
    assert land([("M001", 480.0, 144.0), ("M002", 480.0, 0.0), (None, 480.0, 480.0)], "b") == {"M001": (0.2, 2)}


def test_overdue_reports_survive_restarts_and_late_rows(spark):
    """Made-up logs: reports in time, too late or missing, landed in either order."""
    at = lambda day, hour=0: dt.datetime(2024, 5, day, hour)
    shift = dt.date(2024, 5, 1)
    record = lambda i, machine, logged: (i, machine, shift, "Day", 480.0, 300.0, 180.0, 9, 0, None, *[None] * 5, logged)
    report = lambda i, machine, sent: (f"INC-{i}", machine, shift, "Day", "Jam", 5, "Low", None, None, sent)
    records = [record(1, "M001", at(2)), record(2, " m002", at(2)), record(3, "M003", at(2)), record(4, None, at(2))]
    reports = [report(1, "M002", at(3)), report(2, "M003", at(3, 1)), report(3, None, at(20))]
    root = tempfile.mkdtemp(prefix="run-")

    def land(name, rows, schema):
        spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{root}/{name}")

    def run():
        overdue.run_overdue_reports(spark, f"{root}/p", f"{root}/i", f"{root}/t", f"{root}/c")
        return sorted(r["production_id"] for r in overdue.read_overdue_reports(spark, f"{root}/t").collect())

    land("p", records[:3] * 2, PRODUCTION_RECORDS)
    land("i", [], SHIFT_INCIDENTS)
    assert run() == []  # no deadline has passed on the incident log's clock
    land("i", reports, SHIFT_INCIDENTS)
    assert run() == [1, 3]
    land("p", records, PRODUCTION_RECORDS)  # copies, and a record logged long ago
    assert run() == [1, 3, 4]
    assert run() == [1, 3, 4]
