"""A changelog table written by ``foreachBatch``, read as its latest state.

Stateful streaming aggregations in update mode emit, per micro-batch, the full
current value of every key that changed.  Each micro-batch is appended with its
id.  The current state is, per key, the row of the highest id, one grouped
aggregate with partial aggregation.  When Spark replays a micro-batch after a
failure, it appends the same rows under the same id, which changes no key's
latest row, so nothing is ever counted twice.

``compact`` writes the current state to a new folder, one row per key.  Between
two runs of a stream, that folder can take the old one's place.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "batch_id"


def changelog_writer(table_path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each micro-batch with its id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn(BATCH_COLUMN, F.lit(int(batch_id)).cast("long"))
        rows.write.mode("append").parquet(table_path)

    return write


def _latest(spark: SparkSession, table_path: str, keys: Sequence[str]) -> DataFrame:
    log = spark.read.parquet(table_path)
    others = [c for c in log.columns if c not in (*keys, BATCH_COLUMN)]
    latest = log.groupBy(*keys).agg(F.max(F.struct(BATCH_COLUMN, *others)).alias("_v"))
    return latest.select(*keys, "_v.*")


def read_latest(spark: SparkSession, table_path: str, keys: Sequence[str]) -> DataFrame:
    """Current state: for every key, its row from the latest micro-batch."""
    return _latest(spark, table_path, keys).drop(BATCH_COLUMN)


def compact(spark: SparkSession, table_path: str, compacted_path: str, keys: Sequence[str]) -> None:
    """Write the current state as a changelog with one row per key."""
    _latest(spark, table_path, keys).write.parquet(compacted_path)
