"""The warehouse star schema: production fact, machine and date dimensions.

``load_star_schema`` is a full refresh: every load writes all tables to a folder
of its own and, once they are complete, enters it in a list of loads.  Readers
open the latest one listed, so they never see a load half done, and an earlier
one can be removed as soon as nobody reads it.  The fact is written partitioned
by shift month; unless they come in date order, rows are range-partitioned on
(month, production_id) first, so each task writes few, large files even when one
month or machine holds a large share of the rows.  Files are sorted by machine and
date so Parquet statistics let readers skip row groups.
"""

from __future__ import annotations

import logging
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from plantpulse.functions.calendar import build_dim_date
from plantpulse.operators.checks import table_row_counts, validate_fact
from plantpulse.operators.prepare import MONTH_PARTITION
from plantpulse.operators.reports import oee_by_machine_month
from plantpulse.schemas import DIM_DATE, FACT_COLUMNS, MACHINE_REGISTRY, PRODUCTION_RECORDS
from plantpulse.sources.readers import normalize_failure_type

LOG = logging.getLogger(__name__)

FACT_TABLE = "fact_production"
MACHINE_TABLE = "dim_machine"
DATE_TABLE = "dim_date"
LOAD_CHECKS = "load_checks"
LOADS = "loads"
OEE_VIEW = "vw_oee_by_machine_month"

FACT_SCHEMA = StructType(
    [PRODUCTION_RECORDS[c] for c in ("production_id", *FACT_COLUMNS)] + [StructField(MONTH_PARTITION, DateType())]
)


@dataclass(frozen=True)
class LoadResult:
    row_counts: DataFrame
    fact_checks: DataFrame


def to_fact(production: DataFrame) -> DataFrame:
    """Fact columns: production_id plus the fourteen fact columns, no log time."""
    return normalize_failure_type(production).select("production_id", *FACT_COLUMNS)


def load_star_schema(
    spark: SparkSession, production: DataFrame, machines: DataFrame, path: str, by_date: bool = False
) -> LoadResult:
    """Full refresh of the star schema under ``path``; returns row counts and checks.

    ``by_date`` tells that the records are stored in order of their shift date.  Each task
    then reads few months anyway, and rows are not moved to bring months together.
    """
    folder = f"load-{uuid.uuid4().hex[:12]}"
    root = f"{path.rstrip('/')}/{folder}"
    fact = to_fact(production).withColumn(MONTH_PARTITION, F.trunc("shift_date", "month"))
    if not by_date:
        fact = fact.repartitionByRange(MONTH_PARTITION, "production_id")
    (
        # The partitioned write sorts by month; a sort that begins with it is kept.
        fact.sortWithinPartitions(MONTH_PARTITION, "machine_id", "shift_date")
        .write.partitionBy(MONTH_PARTITION)
        .parquet(f"{root}/{FACT_TABLE}")
    )
    machines.select(*MACHINE_REGISTRY.fieldNames()).write.parquet(f"{root}/{MACHINE_TABLE}")
    stored_fact = spark.read.schema(FACT_SCHEMA).parquet(f"{root}/{FACT_TABLE}")
    build_dim_date(spark, production=stored_fact).write.parquet(f"{root}/{DATE_TABLE}")
    validate_fact(stored_fact).write.parquet(f"{root}/{LOAD_CHECKS}")
    load = spark.createDataFrame([(time.time_ns(), folder)], "loaded_at long, folder string")
    load.coalesce(1).write.mode("append").parquet(f"{path.rstrip('/')}/{LOADS}")
    star = open_star_schema(spark, path)
    counts = table_row_counts(
        {FACT_TABLE: star.fact, MACHINE_TABLE: star.machines, DATE_TABLE: star.dates}
    )
    checks = spark.read.parquet(f"{root}/{LOAD_CHECKS}")
    LOG.info("load checks of %s: %s", root, checks.first().asDict())
    return LoadResult(counts, checks)


@dataclass(frozen=True)
class StarSchema:
    fact: DataFrame
    machines: DataFrame
    dates: DataFrame


def latest_load(spark: SparkSession, path: str) -> str:
    """Folder of the latest complete load under ``path``."""
    root = path.rstrip("/")
    loads = spark.read.parquet(f"{root}/{LOADS}")
    return f"{root}/{loads.agg(F.max_by('folder', 'loaded_at')).first()[0]}"


def open_star_schema(spark: SparkSession, path: str, register: bool = True) -> StarSchema:
    """Read the latest load; optionally register its tables and the OEE view for SQL."""
    root = latest_load(spark, path)
    # The month partition column stays, so date slicers can prune folders.
    fact = spark.read.schema(FACT_SCHEMA).parquet(f"{root}/{FACT_TABLE}")
    machines = spark.read.schema(MACHINE_REGISTRY).parquet(f"{root}/{MACHINE_TABLE}")
    dates = spark.read.schema(DIM_DATE).parquet(f"{root}/{DATE_TABLE}")
    if register:
        fact.createOrReplaceTempView(FACT_TABLE)
        machines.createOrReplaceTempView(MACHINE_TABLE)
        dates.createOrReplaceTempView(DATE_TABLE)
        oee_by_machine_month(fact, machines).createOrReplaceTempView(OEE_VIEW)
    return StarSchema(fact, machines, dates)


LOAD_STAR_SCHEMA_SQL = """
SELECT 'fact_production' AS table_name, COUNT(*) AS row_count FROM production_records
UNION ALL SELECT 'dim_machine', COUNT(*) FROM machine_registry
UNION ALL SELECT 'dim_date', CAST(MAX(shift_date) - MIN(shift_date) + 1 AS BIGINT) FROM production_records
"""
