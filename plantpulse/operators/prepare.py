"""Row-level preparation of production records: dimension lookup, slicing,
star join, row-level KPIs and the dashboard's cleaning step.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantpulse.functions.calendar import calendar_columns
from plantpulse.functions.measures import safe_divide
from plantpulse.schemas import IDEAL_RATE, PRODUCTION_COLUMNS, PRODUCTION_RECORDS
from plantpulse.sources.readers import typed_or_null

STAR_COLUMNS = PRODUCTION_COLUMNS + [
    "machine_type",
    "line",
    "plant_section",
    "year",
    "month",
    "month_name",
    "quarter",
    "week_number",
    "is_weekend",
]


def machine_dimension(machines: DataFrame) -> DataFrame:
    """One row per registered machine_id, compared exactly.

    A machine listed more than once keeps each attribute's least non-null
    value, so the dimension never multiplies fact rows.  The registry is a
    small, slowly changing list; Spark sizes it from file statistics and
    broadcasts it when it is below the broadcast threshold, falling back to a
    shuffle join otherwise.
    """
    return (
        machines.where(F.col("machine_id").isNotNull())
        .groupBy("machine_id")
        .agg(
            F.min("machine_type").alias("machine_type"),
            F.min("line").alias("line"),
            F.min("plant_section").alias("plant_section"),
        )
    )


def star_join(production: DataFrame, machines: DataFrame) -> DataFrame:
    """Production rows with machine and calendar attributes; unknown machines drop.

    Matching is exact (case and spaces count).  Calendar attributes are
    computed from ``shift_date`` rather than joined from a date table.
    """
    dim = machine_dimension(machines)
    joined = production.join(dim, on="machine_id", how="inner")
    # The stored fact has no log time; keep the star columns the input has.
    with_calendar = joined.withColumns(calendar_columns(F.col("shift_date")))
    return with_calendar.select(*[c for c in STAR_COLUMNS if c in with_calendar.columns])


@dataclass(frozen=True)
class Slicers:
    """Dashboard slicers; every given one must hold (logical AND)."""

    date_from: dt.date | str | None = None
    date_to: dt.date | str | None = None
    sections: list[str] | None = None
    machine_types: list[str] | None = None
    shifts: list[str] | None = None

    def has_machine_filter(self) -> bool:
        return self.sections is not None or self.machine_types is not None

    def whole_months(self, before: int = 0) -> Slicers:
        """The same slicers with dates widened to whole months, and ``before`` more months first."""
        first, last = self.date_from, self.date_to
        if first is not None:
            first = _month_start(first)
            for _ in range(before):
                first = _month_start(first - dt.timedelta(days=1))
        if last is not None:
            last = _month_start(_month_start(last) + dt.timedelta(days=31)) - dt.timedelta(days=1)
        return replace(self, date_from=first, date_to=last)

    def date_condition(self) -> Column | None:
        conds = []
        if self.date_from is not None:
            conds.append(F.col("shift_date") >= F.lit(dt.date.fromisoformat(str(self.date_from))))
        if self.date_to is not None:
            conds.append(F.col("shift_date") <= F.lit(dt.date.fromisoformat(str(self.date_to))))
        return _and(conds)

    def row_condition(self, with_dates: bool = True) -> Column | None:
        """Condition over star-joined rows (section and type columns present)."""
        conds = []
        if with_dates:
            dc = self.date_condition()
            if dc is not None:
                conds.append(dc)
        if self.sections is not None:
            conds.append(F.col("plant_section").isin(list(self.sections)))
        if self.machine_types is not None:
            conds.append(F.col("machine_type").isin(list(self.machine_types)))
        if self.shifts is not None:
            conds.append(F.col("shift").isin(list(self.shifts)))
        return _and(conds)


def _month_start(day: dt.date | str) -> dt.date:
    return dt.date.fromisoformat(str(day)).replace(day=1)


def _and(conds: list[Column]) -> Column | None:
    if not conds:
        return None
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


NO_SLICERS = Slicers()


def apply_slicers(star: DataFrame, slicers: Slicers | None, with_dates: bool = True) -> DataFrame:
    """Filter star-joined rows by the slicers (pushed down to the scan by Catalyst)."""
    cond = (slicers or NO_SLICERS).row_condition(with_dates)
    return star if cond is None else star.where(cond)


MONTH_PARTITION = "shift_month"


def prune_months(production: DataFrame, slicers: Slicers | None) -> DataFrame:
    """Restrict a month-partitioned fact to the months a date slicer touches.

    The stored fact is partitioned by ``shift_month`` (first day of the
    month); filtering that column lets Spark skip whole partition folders
    before reading any file.  Frames without the column pass unchanged.
    """
    s = slicers or NO_SLICERS
    if MONTH_PARTITION not in production.columns:
        return production
    month = F.col(MONTH_PARTITION)
    if s.date_from is not None:
        start = F.trunc(F.lit(dt.date.fromisoformat(str(s.date_from))), "month")
        production = production.where(month >= start)
    if s.date_to is not None:
        production = production.where(month <= F.lit(dt.date.fromisoformat(str(s.date_to))))
    return production


def sliced_star(
    production: DataFrame, machines: DataFrame, slicers: Slicers | None = None
) -> DataFrame:
    """The dashboard's kept rows: star join, then slicers."""
    return apply_slicers(star_join(prune_months(production, slicers), machines), slicers)


def slice_fact(
    production: DataFrame, machines: DataFrame, slicers: Slicers | None = None
) -> DataFrame:
    """Production rows meeting every given slicer, columns unchanged.

    Section and machine-type slicers look the machine up in the registry with a
    left semi join (rows never multiply); without them, unmatched and null
    machine ids stay.
    """
    s = slicers or NO_SLICERS
    out = prune_months(production, s)
    cond = _and(
        [c for c in [s.date_condition()] if c is not None]
        + ([F.col("shift").isin(list(s.shifts))] if s.shifts is not None else [])
    )
    if cond is not None:
        out = out.where(cond)
    if s.has_machine_filter():
        dim = machine_dimension(machines)
        if s.sections is not None:
            dim = dim.where(F.col("plant_section").isin(list(s.sections)))
        if s.machine_types is not None:
            dim = dim.where(F.col("machine_type").isin(list(s.machine_types)))
        out = out.join(dim.select("machine_id"), on="machine_id", how="left_semi")
    # The stored fact has no log time; keep the production columns the input has.
    return out.select(*[c for c in PRODUCTION_COLUMNS if c in production.columns])


def clip01(c: Column) -> Column:
    """Clip to [0, 1], keeping NULL as NULL."""
    return F.when(c < 0, F.lit(0.0)).when(c > 1, F.lit(1.0)).otherwise(c)


def row_kpi_columns(rate: float = IDEAL_RATE) -> dict[str, Column]:
    """Per-row availability, performance, quality and OEE, clipped to [0, 1].

    OEE is the product of the unclipped factors; clipping comes last.  A zero
    unit count is replaced by 1 in quality's denominator only.
    """
    run = F.col("run_time_min")
    units = F.col("units_produced").cast("double")
    a = safe_divide(run, F.col("planned_time_min"))
    p = safe_divide(units, run * F.lit(rate))
    q = safe_divide(
        units - F.col("defects").cast("double"),
        F.when(units == 0, F.lit(1.0)).otherwise(units),
    )
    return {
        "availability": clip01(a),
        "performance": clip01(p),
        "quality": clip01(q),
        "oee": clip01(a * p * q),
    }


def with_row_kpis(df: DataFrame, rate: float = IDEAL_RATE) -> DataFrame:
    return df.withColumns(row_kpi_columns(rate))


def row_oee(production: DataFrame, rate: float = IDEAL_RATE) -> DataFrame:
    """Row-level KPIs of every production record, keyed by id and log time."""
    return with_row_kpis(production, rate).select(
        "production_id", "logged_at", "availability", "performance", "quality", "oee"
    )


def with_downtime_pct(df: DataFrame) -> DataFrame:
    """Per-row downtime share of planned time, as a fraction."""
    return df.withColumn(
        "downtime_pct", safe_divide(F.col("downtime_min"), F.col("planned_time_min"))
    )


def remove_error_rows(text: DataFrame, schema: T.StructType = PRODUCTION_RECORDS) -> DataFrame:
    """Typed rows from text cells, dropping rows with an unconvertible cell.

    A NULL or empty cell is not an error and becomes NULL.  Adds the row's downtime share.
    """
    typed_cols = []
    bad_cells = []
    for fld in schema.fields:
        c = F.col(fld.name)
        if isinstance(fld.dataType, T.StringType):
            typed_cols.append(F.nullif(c, F.lit("")).alias(fld.name))
            continue
        given = c.isNotNull() & (c != "")
        value = F.when(given, typed_or_null(c, fld.dataType))
        typed_cols.append(value.alias(fld.name))
        bad_cells.append(given & value.isNull())
    bad = bad_cells[0]
    for b in bad_cells[1:]:
        bad = bad | b
    kept = text.where(~bad) if bad_cells else text
    return with_downtime_pct(kept.select(*typed_cols))


STAR_JOIN_SQL = """
SELECT p.*, d.machine_type, d.line, d.plant_section,
       CAST(year(p.shift_date) AS INTEGER) AS year, CAST(month(p.shift_date) AS INTEGER) AS month,
       monthname(p.shift_date) AS month_name, 'Q' || quarter(p.shift_date) AS quarter,
       CAST(weekofyear(p.shift_date) AS INTEGER) AS week_number,
       CAST(isodow(p.shift_date) >= 6 AS INTEGER) AS is_weekend
FROM production_records p
JOIN (SELECT machine_id, MIN(machine_type) AS machine_type, MIN(line) AS line,
             MIN(plant_section) AS plant_section
      FROM machine_registry WHERE machine_id IS NOT NULL GROUP BY machine_id) d
  ON p.machine_id = d.machine_id
"""

SLICE_FACT_SQL = "SELECT * FROM production_records"

ROW_OEE_SQL = """
SELECT production_id, logged_at,
  CASE WHEN a < 0 THEN 0e0 WHEN a > 1 THEN 1e0 ELSE a END AS availability,
  CASE WHEN p < 0 THEN 0e0 WHEN p > 1 THEN 1e0 ELSE p END AS performance,
  CASE WHEN q < 0 THEN 0e0 WHEN q > 1 THEN 1e0 ELSE q END AS quality,
  CASE WHEN a * p * q < 0 THEN 0e0 WHEN a * p * q > 1 THEN 1e0 ELSE a * p * q END AS oee
FROM (SELECT production_id, logged_at, run_time_min / NULLIF(planned_time_min, 0) AS a,
             units_produced / NULLIF(run_time_min * 5e-1, 0) AS p,
             (units_produced - defects) / CASE WHEN units_produced = 0 THEN 1 ELSE units_produced END AS q
      FROM production_records)
"""
