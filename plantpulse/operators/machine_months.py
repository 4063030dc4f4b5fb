"""A stored machine-month OEE table, kept up to date batch by batch.

Both the current records and the totals per machine and month are stored by calendar
month.  A merge writes the months that a batch changes to a new generation and then enters
them in the list of months; readers take each month from its latest generation.  So a merge
that fails half-way changes nothing, and unchanged months are neither read nor written.

The list also holds each month's range of record ids.  Ids are given out in order of
logging, so the range tells which months may hold earlier versions of a batch's records.
One merge runs at a time.
"""

from __future__ import annotations

import time
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.functions import measures as m
from plantpulse.operators.versions import current_production_records
from plantpulse.schemas import IDEAL_RATE
from plantpulse.session import work_path

KEPT = [
    "production_id", "logged_at", "machine_id", "shift_date", "planned_time_min", "run_time_min",
    "downtime_min", "units_produced", "defects",
]
RECORDS, TOTALS, MONTHS = "records", "totals", "months"
RECORD_SCHEMA = (
    "production_id long, logged_at timestamp, machine_id string, shift_date date, planned_time_min double, "
    "run_time_min double, downtime_min double, units_produced long, defects long, generation long, month date"
)
TOTAL_SCHEMA = (
    "machine_id string, records long, total_downtime_min double, total_units long, total_defects long, "
    "oee double, generation long, month date"
)
MONTH_SCHEMA = "month date, generation long, first_id long, last_id long"


def _live_months(spark: SparkSession, path: str) -> list:
    """The latest entry of every month: one row per calendar month."""
    listed = spark.read.schema(MONTH_SCHEMA).parquet(f"{path}/{MONTHS}")
    entry = F.max(F.struct("generation", "first_id", "last_id")).alias("e")
    return listed.groupBy("month").agg(entry).select("month", "e.*").collect()


def _stored(spark: SparkSession, path: str, table: str, schema: str, months: list) -> DataFrame:
    """Rows of the given months, each from its own generation; other folders are not opened."""
    rows = spark.read.schema(schema).parquet(f"{path}/{table}")
    by_generation: dict[int, list] = {}
    for entry in months:
        by_generation.setdefault(entry["generation"], []).append(entry["month"])
    chosen = [(F.col("generation") == g) & F.col("month").isin(d) for g, d in by_generation.items()]
    return rows.where(reduce(Column.__or__, chosen, F.lit(False)))


def _totals(records: DataFrame) -> DataFrame:
    units, defects, run = F.col("total_units"), F.col("total_defects"), F.col("run")
    sums = records.where(F.col("machine_id").isNotNull()).groupBy("generation", "month", "machine_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.coalesce(m.total_downtime(), F.lit(0.0)).alias("total_downtime_min"),
        F.coalesce(m.total_units(), F.lit(0)).alias("total_units"),
        F.coalesce(m.total_defects(), F.lit(0)).alias("total_defects"),
        m.total_run().alias("run"),
        m.total_planned().alias("planned"),
    )
    oee = (
        m.safe_divide(run, F.col("planned"))
        * m.safe_divide(units, run * F.lit(IDEAL_RATE))
        * m.safe_divide(units - defects, units)
    )
    return sums.withColumn("oee", oee).drop("run", "planned")


def create_machine_months(spark: SparkSession, path: str) -> None:
    """An empty table at ``path``."""
    for table, schema in ((RECORDS, RECORD_SCHEMA), (TOTALS, TOTAL_SCHEMA)):
        spark.createDataFrame([], schema).write.partitionBy("generation", "month").parquet(f"{path}/{table}")
    spark.createDataFrame([], MONTH_SCHEMA).write.parquet(f"{path}/{MONTHS}")


def merge_into_machine_months(spark: SparkSession, batch: DataFrame, path: str) -> list:
    """Merge a batch of production records; returns the months that it changed.

    Per ``production_id`` the latest logged version counts, whichever batch brings it, so
    the order of batches doesn't matter and merging one again changes nothing.
    """
    latest = current_production_records(batch.select(*KEPT))
    ids = latest.agg(F.min("production_id"), F.max("production_id")).first()
    if ids[0] is None:
        return []
    live = _live_months(spark, path)
    near = [e for e in live if e["first_id"] is not None and e["first_id"] <= ids[1] and ids[0] <= e["last_id"]]
    stored = _stored(spark, path, RECORDS, RECORD_SCHEMA, near).select(
        "production_id", F.col("logged_at").alias("stored_at"), F.col("month").alias("stored_month")
    )
    changes = work_path(spark, "changes")
    newer = latest.join(stored, "production_id", "left").where("stored_at IS NULL OR logged_at > stored_at")
    newer.withColumn("month", F.trunc("shift_date", "month")).write.parquet(changes)
    newer = spark.read.parquet(changes)
    touched = newer.select(F.explode(F.array("month", "stored_month")).alias("month")).distinct().collect()
    months = sorted(r["month"] for r in touched if r["month"] is not None)
    if not months:
        return []

    generation = max([time.time_ns(), *(e["generation"] + 1 for e in live)])
    before = [e for e in live if e["month"] in months]
    kept = _stored(spark, path, RECORDS, RECORD_SCHEMA, before).join(newer, "production_id", "left_anti")
    merged = kept.select(*KEPT, "month").unionByName(newer.select(*KEPT, "month"))
    merged = merged.withColumn("generation", F.lit(generation))
    _append(merged.repartitionByRange("month", "production_id"), f"{path}/{RECORDS}")

    written = spark.read.schema(RECORD_SCHEMA).parquet(f"{path}/{RECORDS}").where(F.col("generation") == generation)
    _append(_totals(written), f"{path}/{TOTALS}")
    ranges = written.groupBy("month").agg(
        F.min("production_id").alias("first_id"), F.max("production_id").alias("last_id")
    )
    changed = spark.createDataFrame([(month, generation) for month in months], "month date, generation long")
    listed = changed.join(ranges, "month", "left").select("month", "generation", "first_id", "last_id")
    listed.coalesce(1).write.mode("append").parquet(f"{path}/{MONTHS}")
    return months


def _append(rows: DataFrame, path: str) -> None:
    rows.write.mode("append").partitionBy("generation", "month").parquet(path)


def read_machine_months(spark: SparkSession, path: str) -> DataFrame:
    """OEE and totals per machine and calendar month over the current records."""
    totals = _stored(spark, path, TOTALS, TOTAL_SCHEMA, _live_months(spark, path))
    return totals.select(
        "machine_id", "month", "records", "total_downtime_min", "total_units", "total_defects", "oee"
    )
