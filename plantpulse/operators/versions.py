"""Record versions: current state of re-sent and corrected records, merging
batches into a stored current-state table, and quarantine of failing rows.

The latest version of a key is found with one grouped aggregate: the maximum
of a struct led by the version timestamp.  It aggregates partially on each
executor before the shuffle, so a record re-sent many times costs one row per
task, not one row per copy, and no global sort or window is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.operators.prepare import machine_dimension
from plantpulse.schemas import PRODUCTION_COLUMNS, PRODUCTION_RECORDS
from plantpulse.sources.readers import normalize_failure_type


def latest_per_key(df: DataFrame, key: str, version: str) -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``.

    Rows sharing key and version must be identical, so ties do not matter.
    """
    others = [c for c in df.columns if c not in (key, version)]
    latest = df.groupBy(key).agg(F.max(F.struct(version, *others)).alias("_v"))
    return latest.select(key, *[F.col(f"_v.{c}").alias(c) for c in [version, *others]]).select(
        *df.columns
    )


def current_production_records(production: DataFrame) -> DataFrame:
    """The latest logged version of every production_id, columns as given."""
    return latest_per_key(production, "production_id", "logged_at")


# -- Merging batches into a stored current-state table ----------------------
#
# Merged batches are appended to the stored table, and readers get the latest
# version per production_id.  So the result does not depend on how the records were
# split, in which order batches arrive, or on repeats after a failed merge; an older
# version never wins over a newer one.  Compaction writes the current state to a new
# folder with one row per production_id, which takes further merges in turn.


def merge_production_batch(batch: DataFrame, table_path: str) -> None:
    """Merge one batch of production records into the stored table."""
    rows = normalize_failure_type(batch.select(*PRODUCTION_COLUMNS))
    rows.write.mode("append").parquet(table_path)


def read_current_state(spark: SparkSession, table_path: str) -> DataFrame:
    """One row per production_id: its latest logged version across merged batches."""
    return current_production_records(spark.read.schema(PRODUCTION_RECORDS).parquet(table_path))


def compact_current_state(spark: SparkSession, table_path: str, compacted_path: str) -> DataFrame:
    """Write the table anew with one row per production_id, and return it."""
    read_current_state(spark, table_path).write.parquet(compacted_path)
    return spark.read.schema(PRODUCTION_RECORDS).parquet(compacted_path)


def upsert_production_records(
    spark: SparkSession, batches: Sequence[DataFrame], table_path: str, compacted_path: str
) -> DataFrame:
    """Merge batches in the given order, then return the compacted table."""
    for batch in batches:
        merge_production_batch(batch, table_path)
    return compact_current_state(spark, table_path, compacted_path)


# -- Quarantine -------------------------------------------------------------

REQUIRED_VALUES = [
    "shift",
    "planned_time_min",
    "run_time_min",
    "downtime_min",
    "units_produced",
    "defects",
]


def with_check_reasons(production: DataFrame, machines: DataFrame) -> DataFrame:
    """Adds ``reasons``: sorted codes of every basic check the row fails."""
    known = machine_dimension(machines).select("machine_id", F.lit(True).alias("_known"))
    joined = production.join(known, on="machine_id", how="left")
    mid = F.col("machine_id")
    codes = [
        F.when(mid.isNull(), F.lit("null_machine")),
        F.when(mid.isNotNull() & F.col("_known").isNull(), F.lit("unknown_machine")),
        F.when(
            F.greatest(*[F.col(c).isNull() for c in REQUIRED_VALUES]), F.lit("missing_value")
        ),
        F.when(F.col("downtime_min") < 0, F.lit("negative_downtime")),
        F.when(F.col("defects") > F.col("units_produced"), F.lit("defects_exceed_units")),
    ]
    reasons = F.array_sort(F.array_distinct(F.array_compact(F.array(*codes))))
    return joined.withColumn("reasons", reasons).select(*production.columns, "reasons")


def split_quarantine(production: DataFrame, machines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, failing rows with reasons); together they hold every input row."""
    checked = with_check_reasons(production, machines)
    clean = checked.where(F.size("reasons") == 0).drop("reasons")
    failing = checked.where(F.size("reasons") > 0)
    return clean, failing


def quarantine_production_records(
    spark: SparkSession, production: DataFrame, machines: DataFrame, path: str
) -> DataFrame:
    """Write the records to a new folder, apart by whether they pass the checks.

    One pass checks and writes them all: ``path`` gets the partitions ``passed=true``
    and ``passed=false``, so that readers of either never open the other.  Returns
    the stored quarantine, one row per distinct (production_id, logged_at).
    """
    checked = with_check_reasons(production, machines).withColumn("passed", F.size("reasons") == 0)
    checked.write.partitionBy("passed").parquet(path)
    stored = spark.read.schema(checked.schema).parquet(path).where(~F.col("passed"))
    return stored.select("production_id", "logged_at", "reasons").dropDuplicates(
        ["production_id", "logged_at"]
    )


CURRENT_PRODUCTION_RECORDS_SQL = """
SELECT * FROM production_records
QUALIFY ROW_NUMBER() OVER (PARTITION BY production_id ORDER BY logged_at DESC) = 1
"""

QUARANTINE_PRODUCTION_RECORDS_SQL = """
WITH dim AS (SELECT DISTINCT machine_id FROM machine_registry WHERE machine_id IS NOT NULL),
tagged AS (
  SELECT p.production_id, p.logged_at, list_sort(list_distinct([
      CASE WHEN p.machine_id IS NULL THEN 'null_machine' END,
      CASE WHEN p.machine_id IS NOT NULL AND d.machine_id IS NULL THEN 'unknown_machine' END,
      CASE WHEN p.shift IS NULL OR p.planned_time_min IS NULL OR p.run_time_min IS NULL
                OR p.downtime_min IS NULL OR p.units_produced IS NULL OR p.defects IS NULL
           THEN 'missing_value' END,
      CASE WHEN p.downtime_min < 0 THEN 'negative_downtime' END,
      CASE WHEN p.defects > p.units_produced THEN 'defects_exceed_units' END])) AS reasons
  FROM production_records p LEFT JOIN dim d ON p.machine_id = d.machine_id
)
SELECT DISTINCT production_id, logged_at, reasons FROM tagged WHERE len(reasons) > 0
"""
