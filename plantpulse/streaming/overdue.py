"""Live alerts for alarming downtime that nobody reported in time.

The production log and the incident log are read as one stream.  Its micro-batches add
alarming records and reports to two tables, and the incident log sets the clock: how far it
has got, less ``REPORT_DELAY`` for reports that overtake each other.  A record whose deadline
the clock has passed without a report for its machine, date and shift is an alert.

A stream-to-stream outer join would drop records that are logged after their deadline has
passed; here no row is ever too late.  Each micro-batch reads only the months whose deadlines
pass in it, and the months of the shifts concerned.  A micro-batch that Spark repeats after a
failure finds the alerts that it wrote before, so each is written once.

Without new reports the clock stands still.  A feed that can be quiet for long should send a
report without a machine now and then.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plantpulse.operators.machine_ids import machine_key
from plantpulse.operators.prepare import with_downtime_pct
from plantpulse.schemas import DOWNTIME_ALERT_THRESHOLD
from plantpulse.streaming.incidents import incident_stream
from plantpulse.streaming.production import production_stream

HOUR = 3_600_000_000  # in microseconds, as all times below
DEADLINE = 24 * HOUR
REPORT_DELAY = HOUR

ALERT_COLUMNS = ["production_id", "logged_at", "machine_id", "shift_date", "shift", "downtime_pct"]
ALERT = (
    "production_id long, logged_at timestamp, machine_id string, shift_date date, shift string, downtime_pct double"
)
SLOT = ["machine_key", "shift_date", "shift"]

# Tables, their schemas and the column that their folders are named for.
TABLES = {
    "alarms": (f"{ALERT}, due long, due_month date", "due_month"),
    "alerts": (f"{ALERT}, due long, due_month date", "due_month"),
    "reports": ("machine_key string, shift_date date, shift string, submitted long, shift_month date", "shift_month"),
    "clock": ("batch_id long, clock long", None),
}


def _read(spark: SparkSession, path: str, table: str) -> DataFrame:
    return spark.read.schema(TABLES[table][0]).parquet(f"{path}/{table}")


def _write(rows: DataFrame, path: str, table: str, mode: str = "append") -> None:
    folder = TABLES[table][1]
    if folder:
        # Few, evenly sized files per folder.
        rows.hint("rebalance", folder).write.mode(mode).partitionBy(folder).parquet(f"{path}/{table}")
    else:
        rows.coalesce(1).write.mode(mode).parquet(f"{path}/{table}")


def _month(micros: Column) -> Column:
    """First day of the month of a time, in UTC."""
    return F.trunc(F.date_from_unix_date(F.floor(micros / (24 * HOUR)).cast("int")), "month")


def watched_events(
    production: DataFrame, incidents: DataFrame, threshold: float, deadline: int
) -> DataFrame:
    """Alarming records with their deadline, and reports with their time, in one stream."""
    due = F.unix_micros("logged_at") + F.lit(deadline)
    alarms = (
        with_downtime_pct(production)
        .where(F.col("downtime_pct") > F.lit(float(threshold)))
        .select(*ALERT_COLUMNS, due.alias("due"), _month(due).alias("due_month"))
    )
    reports = incidents.select(
        machine_key().alias("machine_key"),
        "shift_date",
        "shift",
        F.unix_micros("submitted_at").alias("submitted"),
        F.trunc("shift_date", "month").alias("shift_month"),
    )
    return alarms.unionByName(reports, allowMissingColumns=True)


def alert_writer(path: str, report_delay: int = REPORT_DELAY) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that keeps the tables under ``path`` up to date."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        alarms = batch.where("due IS NOT NULL").select(*ALERT_COLUMNS, "due", "due_month")
        reports = batch.where("submitted IS NOT NULL").select(*SLOT, "submitted", "shift_month")
        _write(alarms, path, "alarms")
        _write(reports, path, "reports")

        before = _read(spark, path, "clock").where(F.col("batch_id") < batch_id).agg(F.max("clock")).first()[0] or 0
        newest = reports.agg(F.max("submitted")).first()[0]
        clock = before if newest is None else max(before, newest - report_delay)
        waiting = _read(spark, path, "alarms").where(F.col("due_month") >= _month(F.lit(before)))
        passed = (
            waiting.unionByName(alarms)
            .where(F.col("due") < clock)
            .dropDuplicates(["production_id", "logged_at"])
            .withColumn("machine_key", machine_key())
        )
        first, last = passed.agg(F.min("shift_date"), F.max("shift_date")).first()
        if first is not None:
            month = F.col("shift_month")
            near = month.between(F.trunc(F.lit(first), "month"), F.lit(last))
            earliest = _read(spark, path, "reports").where(near).groupBy(*SLOT).agg(F.min("submitted").alias("submitted"))
            reported = [passed[c] == earliest[c] for c in SLOT] + [earliest["submitted"] <= passed["due"]]
            overdue = passed.join(earliest, reported, "left_anti").drop("machine_key")
            written = _read(spark, path, "alerts").select("production_id", "logged_at", "due_month")
            new = overdue.join(written, ["production_id", "logged_at", "due_month"], "left_anti")
            _write(new.select(*ALERT_COLUMNS, "due", "due_month"), path, "alerts")
        _write(spark.createDataFrame([(batch_id, clock)], TABLES["clock"][0]), path, "clock")
        batch.unpersist()

    return write


def run_overdue_reports(
    spark: SparkSession,
    production_dir: str,
    incident_dir: str,
    table_path: str,
    checkpoint: str,
    bytes_per_trigger: int | None = None,
    until_idle: bool = True,
    threshold: float = DOWNTIME_ALERT_THRESHOLD,
    deadline: int = DEADLINE,
    report_delay: int = REPORT_DELAY,
) -> StreamingQuery:
    """Write an alert for each alarming record without a report up to ``deadline`` after its
    log time, once that has passed.

    Exact copies of a record alert once; a correction is a record of its own.  A record
    without a machine or shift matches no report.
    """
    for table, (schema, _) in TABLES.items():
        _write(spark.createDataFrame([], schema), table_path, table, mode="ignore")
    events = watched_events(
        production_stream(spark, production_dir, bytes_per_trigger),
        incident_stream(spark, incident_dir, bytes_per_trigger),
        threshold,
        deadline,
    )
    writer = events.writeStream.option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(alert_writer(table_path, report_delay))
    writer = writer.trigger(availableNow=True) if until_idle else writer
    query = writer.start()
    if until_idle:
        query.awaitTermination()
    return query


def read_overdue_reports(spark: SparkSession, table_path: str) -> DataFrame:
    """All alerts so far."""
    return _read(spark, table_path, "alerts").select(*ALERT_COLUMNS)
