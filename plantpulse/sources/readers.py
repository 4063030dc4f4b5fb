"""Readers for the plant tables, always by an explicit schema.

Parquet tables are read with their fixed schema so a drifting file fails loudly
instead of changing types.  CSV exports are read as text first and converted
with ``try_cast``-style rules, so an empty or unconvertible cell becomes NULL
and strings are kept exactly as written (no trimming, no case change).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantpulse.schemas import (
    MACHINE_REGISTRY,
    PRODUCTION_RECORDS,
    SENSOR_CSV_HEADERS,
    SENSOR_READINGS,
    SHIFT_INCIDENTS,
)

# CSV dialect of every export: header row, RFC 4180 quoting, UTF-8.  An unquoted
# empty field is NULL and a quoted "" is an empty string: the null marker is a
# text no cell holds, so Spark does not also turn "" into NULL.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\u0001null\u0001",
    "emptyValue": "",
    "mode": "PERMISSIVE",
}
# Written files mark NULL as empty and an empty string as a quoted "", so the
# difference between null and empty survives a round trip.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "quoteAll": "false",
}
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def read_parquet_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table projected onto ``schema``."""
    return spark.read.schema(schema).parquet(path)


def convert_text(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Typed columns from all-string columns: unconvertible cells become NULL."""
    cols = []
    for field in schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.StringType):
            cols.append(c.alias(field.name))
        else:
            cols.append(typed_or_null(c, field.dataType).alias(field.name))
    return df.select(*cols)


# What a whole cell must look like; casts alone would take "12.5d" for a number and
# "2023-01-05 junk" for a date.
NUMBER = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|[+-]?Infinity"
WHOLE_NUMBER = r"[+-]?\d+"
DATE = r"\d{4}-\d{1,2}-\d{1,2}"
TIMESTAMP = DATE + r"([ T]\d{1,2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?)?"


def typed_or_null(c, data_type: T.DataType):
    """``c`` (a string) converted to ``data_type``, NULL when it does not convert."""
    value = c.try_cast(data_type)
    if isinstance(data_type, T.TimestampType):
        value, pattern = F.coalesce(F.try_to_timestamp(c, F.lit(TIMESTAMP_FORMAT)), value), TIMESTAMP
    elif isinstance(data_type, T.DateType):
        pattern = DATE
    elif isinstance(data_type, T.IntegralType):
        pattern = WHOLE_NUMBER
    else:
        pattern = NUMBER
    return F.when(c.rlike(rf"^\s*({pattern})\s*$"), value)


def read_csv_text(
    spark: SparkSession, path: str, names: Sequence[str] | Mapping[str, str], multi_line: bool = False
) -> DataFrame:
    """Read columns of a headed CSV as text, found by their header in any order.

    ``names`` lists the headers, or maps them to our names; a missing one raises
    ``ValueError``.  Only with ``multi_line`` may cells hold line breaks: such files
    can't be split among tasks.
    """
    raw = spark.read.options(**CSV_OPTIONS, multiLine=multi_line).csv(path)
    renamed = names if isinstance(names, Mapping) else {n: n for n in names}
    missing = [header for header in renamed if header not in raw.columns]
    if missing:
        raise ValueError(f"{path} has no columns {missing}")
    return raw.select(*[F.col(f"`{header}`").alias(name) for header, name in renamed.items()])


def read_sensor_readings(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Controller readings with clean names (``udi`` ... ``rnf``).

    ``fmt="csv"`` reads the raw export whose header uses the source names
    ("Air temperature [K]" ...); its columns are found by these
    names and cells are converted, unconvertible ones becoming NULL.
    """
    if fmt == "parquet":
        return read_parquet_table(spark, path, SENSOR_READINGS)
    return convert_text(read_csv_text(spark, path, SENSOR_CSV_HEADERS), SENSOR_READINGS)


def read_production_records(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Production records, typed; an empty failure type becomes NULL."""
    if fmt == "parquet":
        df = read_parquet_table(spark, path, PRODUCTION_RECORDS)
    else:
        names = PRODUCTION_RECORDS.fieldNames()
        df = convert_text(read_csv_text(spark, path, names), PRODUCTION_RECORDS)
    return normalize_failure_type(df)


def read_machine_registry(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Machine registry rows exactly as given (no trim, no dedup)."""
    if fmt == "parquet":
        return read_parquet_table(spark, path, MACHINE_REGISTRY)
    return read_csv_text(spark, path, MACHINE_REGISTRY.fieldNames())


def read_shift_incidents(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Operator incident reports; quoted commas, quotes and line breaks intact."""
    if fmt == "parquet":
        return read_parquet_table(spark, path, SHIFT_INCIDENTS)
    names = SHIFT_INCIDENTS.fieldNames()
    return convert_text(read_csv_text(spark, path, names, multi_line=True), SHIFT_INCIDENTS)


def normalize_failure_type(df: DataFrame) -> DataFrame:
    """An empty failure type means no failure: store it as NULL."""
    ft = F.col("failure_type")
    return df.withColumn("failure_type", F.when(ft == "", F.lit(None)).otherwise(ft))


READ_SENSOR_READINGS_SQL = "SELECT * FROM sensor_readings"
READ_PRODUCTION_RECORDS_SQL = (
    "SELECT * REPLACE (NULLIF(failure_type, '') AS failure_type) FROM production_records"
)
READ_MACHINE_REGISTRY_SQL = "SELECT * FROM machine_registry"
