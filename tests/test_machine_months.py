"""The incremental machine-month table equals a rebuild, and leaves other months alone."""

from __future__ import annotations

import glob
import datetime as dt

from pyspark.sql import functions as F

from plantpulse.operators import machine_months as mm
from plantpulse.session import work_path
from plantpulse.tables import open_tables


def rows(df):
    return {tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in df.collect()}


def test_batches_in_any_order_equal_a_rebuild(spark, odd):
    log = open_tables(spark, odd).production_raw
    paths = [work_path(spark, "test-months") for _ in range(2)]
    for path in paths:
        mm.create_machine_months(spark, path)
    part = F.pmod(F.xxhash64("production_id", "logged_at"), F.lit(3))
    for k in (2, 0, 1):
        mm.merge_into_machine_months(spark, log.where(part == k), paths[0])
    mm.merge_into_machine_months(spark, log, paths[1])
    assert mm.merge_into_machine_months(spark, log.where(part == 0), paths[0]) == []
    assert rows(mm.read_machine_months(spark, paths[0])) == rows(mm.read_machine_months(spark, paths[1]))


def test_a_correction_moves_a_record_and_rewrites_only_its_months(spark):
    path = work_path(spark, "test-months")
    mm.create_machine_months(spark, path)
    schema = ", ".join(mm.RECORD_SCHEMA.split(", ")[:9])

    def batch(*records):
        return spark.createDataFrame(
            [(i, dt.datetime(2024, 6, day), machine, date, 480.0, 240.0, 60.0, 120, 0) for i, day, machine, date in records], schema
        )

    april, may, june = (dt.date(2024, month, 1) for month in (4, 5, 6))
    first = batch((1, 1, "M001", april), (2, 1, "M001", may), (3, 1, "M002", june))
    assert mm.merge_into_machine_months(spark, first, path) == [april, may, june]
    folders = set(glob.glob(f"{path.removeprefix('file:')}/records/*/month=2024-06-01"))
    assert mm.merge_into_machine_months(spark, batch((1, 9, "M003", may)), path) == [april, may]
    assert set(glob.glob(f"{path.removeprefix('file:')}/records/*/month=2024-06-01")) == folders
    got = {(r.machine_id, r.month, r.records) for r in mm.read_machine_months(spark, path).collect()}
    assert got == {("M001", may, 1), ("M003", may, 1), ("M002", june, 1)}
