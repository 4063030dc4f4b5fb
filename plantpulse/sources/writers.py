"""Exports of production records, incident reports and the machine table.

Exports are CSV with a header, RFC 4180 quoting and UTF-8, readable by the
readers in ``plantpulse.sources.readers``: a NULL is written as an empty
field and an empty string as a quoted ``""``, so the two stay apart.  Sorted
exports use a global ``orderBy`` (range partitioning), so the files of the
output folder, read in name order, are in the requested order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantpulse.schemas import SHIFT_INCIDENTS
from plantpulse.sources.readers import (
    CSV_WRITE_OPTIONS,
    TIMESTAMP_FORMAT,
    read_shift_incidents,
)

ENRICHED_EXPORT_COLUMNS = [
    "udi",
    "product_id",
    "product_type",
    "machine_id",
    "shift_date",
    "shift",
    "planned_time_min",
    "run_time_min",
    "downtime_min",
    "units_produced",
    "defects",
    "failure_type",
    "air_temp_k",
    "process_temp_k",
    "rotational_speed_rpm",
    "torque_nm",
    "tool_wear_min",
    "availability",
    "performance",
    "quality",
    "oee",
]


def write_csv(df: DataFrame, path: str) -> None:
    (
        df.write
        .options(**CSV_WRITE_OPTIONS)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .csv(path)
    )


def export_production(df: DataFrame, path: str, fmt: str = "csv") -> None:
    """Enriched production records ordered by shift_date, then machine_id."""
    ordered = df.select(*ENRICHED_EXPORT_COLUMNS).orderBy("shift_date", "machine_id", "udi")
    if fmt == "csv":
        write_csv(ordered, path)
    else:
        ordered.write.parquet(path)


def export_machines(machines: DataFrame, path: str) -> None:
    write_csv(machines.orderBy("machine_id"), path)


def export_incidents(incidents: DataFrame, path: str) -> None:
    """Incident reports ordered by shift_date, then incident_id."""
    write_csv(incidents.select(*SHIFT_INCIDENTS.fieldNames()).orderBy("shift_date", "incident_id"), path)


def read_exported_incidents(spark: SparkSession, path: str) -> DataFrame:
    return read_shift_incidents(spark, path, fmt="csv")


INCIDENT_LOG_IMPORT_SQL = "SELECT * FROM shift_incidents ORDER BY shift_date, incident_id"
