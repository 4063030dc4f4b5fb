"""Streaming jobs over the sensor reading feed.

Re-sent readings (same udi) can arrive arbitrarily far apart, so duplicate
removal keeps every seen udi in the streaming state (no watermark); use the
RocksDB state store provider so that state lives off-heap and on local disk
with checkpointed snapshots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plantpulse.schemas import FAILURE_FLAG_COLUMNS, SENSOR_READINGS
from plantpulse.streaming.changelog import changelog_writer, read_latest


def sensor_stream(
    spark: SparkSession, source_dir: str, bytes_per_trigger: int | None = None
) -> DataFrame:
    reader = spark.readStream.schema(SENSOR_READINGS).option("recursiveFileLookup", "true")
    if bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", int(bytes_per_trigger))
    return reader.parquet(source_dir)


def ingest_sensor_stream(
    spark: SparkSession,
    source_dir: str,
    table_path: str,
    checkpoint: str,
    bytes_per_trigger: int | None = None,
    until_idle: bool = True,
) -> StreamingQuery:
    """Store each reading once: drop re-sent udis across batches, append the rest."""
    readings = sensor_stream(spark, source_dir, bytes_per_trigger).dropDuplicates(["udi"])
    writer = (
        readings.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", table_path)
    )
    writer = writer.trigger(availableNow=True) if until_idle else writer
    query = writer.start()
    if until_idle:
        query.awaitTermination()
    return query


def read_reading_table(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.schema(SENSOR_READINGS).parquet(table_path)


def run_failure_counts(
    spark: SparkSession,
    source_dir: str,
    table_path: str,
    checkpoint: str,
    bytes_per_trigger: int | None = None,
    until_idle: bool = True,
) -> StreamingQuery:
    """Running counts of distinct readings, failures and each mode flag."""
    readings = sensor_stream(spark, source_dir, bytes_per_trigger).dropDuplicates(["udi"])
    counts = readings.groupBy(F.lit(0).alias("_k")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("machine_failure") == 1).alias("failures"),
        *[F.count_if(F.col(f) == 1).alias(f) for f in FAILURE_FLAG_COLUMNS],
    )
    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(changelog_writer(table_path))
    )
    writer = writer.trigger(availableNow=True) if until_idle else writer
    query = writer.start()
    if until_idle:
        query.awaitTermination()
    return query


def read_failure_counts(spark: SparkSession, table_path: str) -> DataFrame:
    cur = read_latest(spark, table_path, ["_k"])
    return cur.select(
        *[F.col(c).cast("bigint").alias(c) for c in ["readings", "failures", *FAILURE_FLAG_COLUMNS]]
    )
