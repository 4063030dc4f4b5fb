"""Streaming jobs over the production record feed.

The feed is a folder where new Parquet files of production records arrive
(read by an explicit schema).  Every job keeps its progress in a checkpoint
folder on shared storage, so it can be stopped and restarted any number of
times: Spark resumes from the last committed offsets and replays at most the
last unfinished micro-batch, which the sinks below absorb idempotently.

No watermark is set: records arriving 45 days late must still count.  The
state of the aggregations is one row per machine and production day, a size
bounded by the calendar, not by the number of records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plantpulse.functions import measures as m
from plantpulse.schemas import IDEAL_RATE, PRODUCTION_COLUMNS, PRODUCTION_RECORDS
from plantpulse.sources.readers import normalize_failure_type
from plantpulse.streaming.changelog import changelog_writer, read_latest


def production_stream(
    spark: SparkSession, source_dir: str, bytes_per_trigger: int | None = None
) -> DataFrame:
    """Production records arriving as Parquet files under ``source_dir``."""
    reader = spark.readStream.schema(PRODUCTION_RECORDS).option("recursiveFileLookup", "true")
    if bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", int(bytes_per_trigger))
    return normalize_failure_type(reader.parquet(source_dir))


def _run(query: StreamingQuery, until_idle: bool) -> StreamingQuery:
    if until_idle:
        query.awaitTermination()
    return query


def ingest_production_stream(
    spark: SparkSession,
    source_dir: str,
    table_path: str,
    checkpoint: str,
    bytes_per_trigger: int | None = None,
    until_idle: bool = True,
) -> StreamingQuery:
    """Append arriving records to the fact table, partitioned by shift month.

    The Parquet file sink records committed files in its own metadata log, so
    a restarted job never writes a record twice and readers of ``table_path``
    only see committed files.  Copies in the input stay copies.
    """
    rows = production_stream(spark, source_dir, bytes_per_trigger).withColumn(
        "shift_month", F.date_format("shift_date", "yyyy-MM")
    )
    writer = (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("shift_month")
        .option("checkpointLocation", checkpoint)
        .option("path", table_path)
    )
    writer = writer.trigger(availableNow=True) if until_idle else writer
    return _run(writer.start(), until_idle)


def read_fact_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The ingested fact table (committed files only), without the partition column."""
    return spark.read.schema(PRODUCTION_RECORDS).parquet(table_path).select(*PRODUCTION_COLUMNS)


def machine_day_totals(records: DataFrame) -> DataFrame:
    """Running totals per machine and production day (null machines left out)."""
    return (
        records.where(F.col("machine_id").isNotNull())
        .groupBy("machine_id", "shift_date")
        .agg(
            F.count(F.lit(1)).alias("records"),
            m.minutes_sum("planned_time_min").alias("total_planned"),
            m.minutes_sum("run_time_min").alias("total_run"),
            m.minutes_sum("downtime_min").alias("total_downtime"),
            F.sum("units_produced").alias("total_units"),
            F.sum("defects").alias("total_defects"),
        )
    )


def _start_changelog(
    frame: DataFrame, table_path: str, checkpoint: str, until_idle: bool
) -> StreamingQuery:
    writer = (
        frame.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(changelog_writer(table_path))
    )
    writer = writer.trigger(availableNow=True) if until_idle else writer
    return _run(writer.start(), until_idle)


def run_machine_day_kpis(
    spark: SparkSession,
    source_dir: str,
    table_path: str,
    checkpoint: str,
    bytes_per_trigger: int | None = None,
    until_idle: bool = True,
) -> StreamingQuery:
    """Maintain per machine and day totals as records (late ones too) arrive."""
    totals = machine_day_totals(production_stream(spark, source_dir, bytes_per_trigger))
    return _start_changelog(totals, table_path, checkpoint, until_idle)


def read_machine_day_kpis(
    spark: SparkSession, table_path: str, rate: float = IDEAL_RATE
) -> DataFrame:
    """Current per machine and day totals with OEE from the group's sums."""
    cur = read_latest(spark, table_path, ["machine_id", "shift_date"])
    run = F.col("total_run")
    planned = F.col("total_planned")
    units = F.col("total_units").cast("double")
    defects = F.col("total_defects").cast("double")
    a = m.safe_divide(run, planned)
    p = m.safe_divide(units, run * F.lit(rate))
    q = m.safe_divide(units - defects, units)
    return cur.select(
        "machine_id",
        "shift_date",
        F.col("records").cast("bigint").alias("records"),
        planned.alias("total_planned"),
        run.alias("total_run"),
        "total_downtime",
        F.col("total_units").cast("bigint").alias("total_units"),
        F.col("total_defects").cast("bigint").alias("total_defects"),
        (a * p * q).alias("oee"),
    )


def run_downtime_alerts(
    spark: SparkSession,
    source_dir: str,
    table_path: str,
    checkpoint: str,
    bytes_per_trigger: int | None = None,
    until_idle: bool = True,
) -> StreamingQuery:
    """Maintain per machine and day downtime shares, flagged above 15%."""
    records = production_stream(spark, source_dir, bytes_per_trigger)
    shares = (
        records.where(F.col("machine_id").isNotNull())
        .groupBy("machine_id", "shift_date")
        .agg(
            F.count(F.lit(1)).alias("records"),
            m.minutes_sum("downtime_min").alias("_down"),
            m.minutes_sum("planned_time_min").alias("_plan"),
        )
        .withColumn(
            "downtime_pct",
            m.safe_divide(F.col("_down"), F.col("_plan")),
        )
        .withColumn("alert", F.coalesce(F.col("downtime_pct") > 0.15, F.lit(False)))
        .drop("_down", "_plan")
    )
    return _start_changelog(shares, table_path, checkpoint, until_idle)


def read_downtime_alerts(spark: SparkSession, table_path: str) -> DataFrame:
    """Machine-days whose current downtime share is above the threshold."""
    cur = read_latest(spark, table_path, ["machine_id", "shift_date"])
    return cur.where(F.col("alert")).select(
        "machine_id", "shift_date", "downtime_pct", F.col("records").cast("bigint")
    )
