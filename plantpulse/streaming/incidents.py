"""Current incident table from the form submission stream.

Submissions are appended as they arrive, without any streaming state. Readers get
the one with the greatest ``submitted_at`` per incident_id, so exact copies,
out-of-order re-submissions and replayed micro-batches cannot change the result.
``compact_incident_feed`` writes these rows to a new folder, which can take the old
one's place between two runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from plantpulse.operators.versions import latest_per_key
from plantpulse.schemas import SHIFT_INCIDENTS


def incident_stream(
    spark: SparkSession, source_dir: str, bytes_per_trigger: int | None = None
) -> DataFrame:
    reader = spark.readStream.schema(SHIFT_INCIDENTS).option("recursiveFileLookup", "true")
    if bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", int(bytes_per_trigger))
    return reader.parquet(source_dir)


def run_incident_feed(
    spark: SparkSession,
    source_dir: str,
    table_path: str,
    checkpoint: str,
    bytes_per_trigger: int | None = None,
    until_idle: bool = True,
) -> StreamingQuery:
    submissions = incident_stream(spark, source_dir, bytes_per_trigger)
    writer = submissions.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, _: batch.write.mode("append").parquet(table_path)
    )
    writer = writer.trigger(availableNow=True) if until_idle else writer
    query = writer.start()
    if until_idle:
        query.awaitTermination()
    return query


def read_incident_feed(spark: SparkSession, table_path: str) -> DataFrame:
    """The latest submission of every incident."""
    stored = spark.read.schema(SHIFT_INCIDENTS).parquet(table_path)
    return latest_per_key(stored, "incident_id", "submitted_at")


def compact_incident_feed(spark: SparkSession, table_path: str, compacted_path: str) -> None:
    """Write the feed's table anew with one row per incident."""
    read_incident_feed(spark, table_path).write.parquet(compacted_path)
