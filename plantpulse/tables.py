"""Access to the plant tables stored as ``<folder>/<table>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from plantpulse.sources import readers


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


@dataclass(frozen=True)
class PlantTables:
    """Lazily read plant tables of one folder."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return table_path(self.folder, name)

    @property
    def sensors(self) -> DataFrame:
        return readers.read_sensor_readings(self.spark, self.path("sensor_readings"))

    @property
    def production(self) -> DataFrame:
        """Production records as logged, empty failure types as NULL."""
        return readers.read_production_records(self.spark, self.path("production_records"))

    @property
    def production_raw(self) -> DataFrame:
        """Production records exactly as stored."""
        return readers.read_parquet_table(
            self.spark, self.path("production_records"), readers.PRODUCTION_RECORDS
        )

    @property
    def machines(self) -> DataFrame:
        return readers.read_machine_registry(self.spark, self.path("machine_registry"))

    @property
    def incidents(self) -> DataFrame:
        return readers.read_shift_incidents(self.spark, self.path("shift_incidents"))


def open_tables(spark: SparkSession, folder: str) -> PlantTables:
    return PlantTables(spark, folder)
