"""Summaries of the row-level KPIs (clipped per-row ratios).

These average per-row ratios, so their OEE differs by design from the
ratio-of-sums OEE of the reports.  Weekly resampling fills weeks without
production with zero sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantpulse.functions import measures as m
from plantpulse.functions.calendar import month_start, week_ending_sunday
from plantpulse.operators.prepare import with_row_kpis
from plantpulse.operators.profile import histograms
from plantpulse.schemas import OEE_TARGET

ROW_KPI_COLUMNS = ["availability", "performance", "quality", "oee"]


def mean_oee_summary(production: DataFrame) -> DataFrame:
    """Means of the four row KPIs with unit and defect totals and defect rate."""
    rows = with_row_kpis(production)
    return rows.agg(
        F.avg("availability").alias("avg_availability"),
        F.avg("performance").alias("avg_performance"),
        F.avg("quality").alias("avg_quality"),
        F.avg("oee").alias("avg_oee"),
        m.total_units().alias("total_units"),
        m.total_defects().alias("total_defects"),
        m.defect_rate().alias("defect_rate"),
    )


def mean_oee_by_machine(production: DataFrame) -> DataFrame:
    """Mean row OEE per machine against the plant mean and the 85% target.

    One aggregate per machine (the null machine included); the plant mean is
    the ratio of the summed sums over those few rows, not a mean of means.
    """
    per_machine = with_row_kpis(production).groupBy("machine_id").agg(
        F.sum("oee").alias("_s"), F.count("oee").alias("_n")
    )
    everyone = Window.partitionBy()
    return (
        per_machine.withColumn(
            "plant_mean_oee", m.safe_divide(F.sum("_s").over(everyone), F.sum("_n").over(everyone))
        )
        .where(F.col("machine_id").isNotNull())
        .select(
            "machine_id",
            m.safe_divide(F.col("_s"), F.col("_n")).alias("mean_oee"),
            "plant_mean_oee",
            F.lit(OEE_TARGET).alias("target_oee"),
        )
        .orderBy(F.col("mean_oee").desc_nulls_last(), "machine_id")
    )


def mean_oee_by_month(production: DataFrame) -> DataFrame:
    """Mean row OEE per calendar month with records."""
    return (
        with_row_kpis(production)
        .groupBy(month_start(F.col("shift_date")).alias("month"))
        .agg(m.records().alias("records"), F.avg("oee").alias("mean_oee"))
        .orderBy("month")
    )


def resample_weekly_defects(production: DataFrame) -> DataFrame:
    """Defects, units and rate per Monday-Sunday week labelled by its Sunday.

    Every week from the first to the last production week appears: each week with
    records is followed by the empty weeks up to the next one.  The window that finds
    the next one holds one row per week.
    """
    weekly = production.groupBy(week_ending_sunday(F.col("shift_date")).alias("week")).agg(
        F.sum("defects").alias("_d"), F.sum("units_produced").alias("_u")
    )
    last = F.coalesce(F.date_sub(F.lead("week").over(Window.orderBy("week")), 7), "week")
    weeks = weekly.where(F.col("week").isNotNull()).withColumn("_last", last)
    own = F.col("week") == F.col("week_end")
    return (
        weeks.withColumn("week_end", F.explode(F.sequence("week", "_last", F.expr("INTERVAL 7 DAYS"))))
        .select(
            "week_end",
            F.coalesce(F.when(own, F.col("_d")), F.lit(0)).cast("bigint").alias("defects"),
            F.coalesce(F.when(own, F.col("_u")), F.lit(0)).cast("bigint").alias("units"),
        )
        .withColumn(
            "defect_rate",
            m.safe_divide(F.col("defects").cast("double"), F.col("units").cast("double")),
        )
        .orderBy("week_end")
    )


def oee_histograms(production: DataFrame, bins: int = 40) -> DataFrame:
    """Forty-bin histograms and means of the four clipped row KPIs."""
    return histograms(with_row_kpis(production), ROW_KPI_COLUMNS, bins)


# ---------------------------------------------------------------------------
# SQL statements of the same summaries (DuckDB dialect).

_A = "(run_time_min / NULLIF(planned_time_min, 0))"
_P = "(units_produced / NULLIF(run_time_min * 5e-1, 0))"
_Q = "((units_produced - defects) / CASE WHEN units_produced = 0 THEN 1 ELSE units_produced END)"


def _clip(x: str) -> str:
    return f"CASE WHEN {x} < 0 THEN 0e0 WHEN {x} > 1 THEN 1e0 ELSE {x} END"


_ROW = f"""(SELECT *, {_clip(_A)} AS availability, {_clip(_P)} AS performance,
  {_clip(_Q)} AS quality, {_clip(f'({_A} * {_P} * {_Q})')} AS oee
  FROM production_records)"""

MEAN_OEE_SUMMARY_SQL = f"""
SELECT AVG(availability) AS avg_availability, AVG(performance) AS avg_performance,
       AVG(quality) AS avg_quality, AVG(oee) AS avg_oee,
       CAST(SUM(units_produced) AS BIGINT) AS total_units, CAST(SUM(defects) AS BIGINT) AS total_defects,
       CAST(SUM(defects) AS DOUBLE) / NULLIF(CAST(SUM(units_produced) AS DOUBLE), 0) AS defect_rate
FROM {_ROW} r
"""

MEAN_OEE_BY_MACHINE_SQL = f"""
SELECT machine_id, AVG(oee) AS mean_oee,
       (SELECT AVG(oee) FROM {_ROW} x) AS plant_mean_oee, 0.85::DOUBLE AS target_oee
FROM {_ROW} r WHERE machine_id IS NOT NULL
GROUP BY machine_id
ORDER BY mean_oee DESC NULLS LAST, machine_id
"""

MEAN_OEE_BY_MONTH_SQL = f"""
SELECT date_trunc('month', shift_date)::DATE AS month, COUNT(*) AS records, AVG(oee) AS mean_oee
FROM {_ROW} r GROUP BY 1 ORDER BY 1
"""

RESAMPLE_WEEKLY_DEFECTS_SQL = """
WITH w AS (
  SELECT (shift_date + ((7 - isodow(shift_date)) % 7) * INTERVAL 1 DAY)::DATE AS week_end,
         defects, units_produced
  FROM production_records
), spine AS (
  SELECT unnest(generate_series(MIN(week_end), MAX(week_end), INTERVAL 7 DAY))::DATE AS week_end FROM w
), agg AS (
  SELECT week_end, SUM(defects) AS d, SUM(units_produced) AS u FROM w GROUP BY 1
)
SELECT s.week_end, CAST(COALESCE(d, 0) AS BIGINT) AS defects, CAST(COALESCE(u, 0) AS BIGINT) AS units,
       CAST(COALESCE(d, 0) AS DOUBLE) / NULLIF(CAST(COALESCE(u, 0) AS DOUBLE), 0) AS defect_rate
FROM spine s LEFT JOIN agg a ON s.week_end = a.week_end
ORDER BY 1
"""


def _kpi_histogram_sql(bins: int = 40) -> str:
    parts = []
    for i, c in enumerate(ROW_KPI_COLUMNS):
        parts.append(
            f"""SELECT '{c}' AS column_name, {i} AS _o, b.bin,
       s.lo + (b.bin - 1) * s.w AS bin_low, s.lo + b.bin * s.w AS bin_high,
       (SELECT COUNT(*) FROM {_ROW} x WHERE x.{c} IS NOT NULL AND
          CASE WHEN s.w > 0 THEN x.{c} >= s.lo + (b.bin - 1) * s.w
             AND (x.{c} < s.lo + b.bin * s.w OR b.bin = {bins}) ELSE b.bin = 1 END) AS count,
       s.mean AS column_mean
FROM (SELECT MIN({c}) AS lo, (MAX({c}) - MIN({c})) / {bins}e0 AS w, AVG({c}) AS mean FROM {_ROW} r) s,
     (SELECT unnest(range(1, {bins + 1})) AS bin) b"""
        )
    return (
        "SELECT column_name, CAST(bin AS INTEGER) AS bin, bin_low, bin_high, count, column_mean FROM ("
        + " UNION ALL ".join(parts)
        + ") ORDER BY _o, bin"
    )


OEE_HISTOGRAMS_SQL = _kpi_histogram_sql()
