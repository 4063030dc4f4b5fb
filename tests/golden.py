"""Seven hand-made production records with answers worked out by hand."""

from __future__ import annotations

import datetime as dt

from plantpulse.operators.enrich import plant_machines
from plantpulse.schemas import PRODUCTION_RECORDS
from plantpulse.sources.readers import normalize_failure_type

# machine, date, shift, planned, run, downtime, units, defects, failure type
GOLDEN_ROWS = [
    ("M001", "2023-01-01", "Day", 480.0, 460.0, 20.0, 200, 0, ""),
    ("M001", "2023-01-01", "Day", 480.0, 420.0, 60.0, 170, 3, "HDF"),
    ("M003", "2023-01-02", "Night", 480.0, 470.0, 10.0, 220, 1, None),
    ("M003", "2023-03-15", "Day", 480.0, 400.0, 80.0, 161, 5, "HDF"),
    ("M006", "2023-03-16", "Night", 480.0, 430.0, 50.0, 180, 2, "TWF"),
    ("M006", "2023-12-31", "Night", 480.0, 440.0, 40.0, 190, 4, "PWF"),
    ("M010", "2023-12-25", "Day", 480.0, 0.0, 480.0, 0, 0, ""),
]


def golden_production(spark):
    rows = []
    for i, (mid, d, shift, plan, run, down, units, defects, ft) in enumerate(GOLDEN_ROWS, start=1):
        day = dt.date.fromisoformat(d)
        logged = dt.datetime(day.year, day.month, day.day, 20, 0, 0)
        rows.append(
            (i, mid, day, shift, plan, run, down, units, defects, ft, None, None, None, None, None, logged)
        )
    return normalize_failure_type(spark.createDataFrame(rows, PRODUCTION_RECORDS))


def golden_machines(spark):
    return plant_machines(spark)
