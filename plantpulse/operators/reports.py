"""The warehouse reports: the machine-month OEE view and the SQL report set.

Each report is one lazy plan: scan (pruned to the columns it needs) ->
lookup of the small machine dimension -> partial aggregate -> shuffle on the
group key -> final aggregate, then an optional window or top-k over the small
aggregated result.  Windows without a partition key only ever run over
aggregated rows (one per failure type or per month), never over the fact.

Every report also accepts the report cube (``report_cube``): all records
pre-aggregated once to day x machine x shift x failure type, with exact
integer minute sums.  Passing ``weight="records"`` tells a report that each
row is such a cell, so a refresh that writes many reports scans the fact once.

Ratios follow the report convention: a zero or null denominator gives NULL.
Percentages are rounded half away from zero.  The ``*_SQL`` constants state
the same results in plain SQL over the raw tables (DuckDB dialect), as an
independent check of each report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantpulse.functions import measures as m
from plantpulse.functions.calendar import iso_week, month_name
from plantpulse.operators.prepare import machine_dimension


CUBE_WEIGHT = "records"


def report_cube(production: DataFrame) -> DataFrame:
    """All records pre-aggregated to one cell per day, machine id, shift and failure type.

    Machine ids are kept exactly as logged (unknown ones included), so reports
    that match the registry and reports over all records both roll it up.
    ``n_<col>`` columns count the non-null values behind each sum, for means.
    """
    return production.groupBy("shift_date", "machine_id", "shift", "failure_type").agg(
        m.records().alias(CUBE_WEIGHT),
        m.total_planned().alias("planned_time_min"),
        m.total_run().alias("run_time_min"),
        m.total_downtime().alias("downtime_min"),
        m.total_units().alias("units_produced"),
        m.total_defects().alias("defects"),
        F.count("downtime_min").alias("n_downtime_min"),
        F.count("units_produced").alias("n_units_produced"),
        F.count("defects").alias("n_defects"),
    )


def _with_machine(production: DataFrame, machines: DataFrame) -> DataFrame:
    return production.join(machine_dimension(machines), on="machine_id", how="inner")


def _month_name_of(year: str, month: str):
    """Month name from year and month, computed per group rather than per record."""
    return month_name(F.make_date(F.col(year), F.col(month), F.lit(1)))


def _pct(col, digits: int = 2):
    return m.round_half_up(col * 100, digits)


def oee_by_machine_month(
    production: DataFrame, machines: DataFrame, weight: str | None = None
) -> DataFrame:
    """KPIs and totals per registered machine and calendar month (4-dp fractions)."""
    d = F.col("shift_date")
    return (
        _with_machine(production, machines)
        .groupBy(
            "machine_id",
            "machine_type",
            "plant_section",
            F.year(d).cast("int").alias("year"),
            F.month(d).cast("int").alias("month"),
        )
        .agg(
            m.round_half_up(m.availability(), 4).alias("availability"),
            m.round_half_up(m.performance(), 4).alias("performance"),
            m.round_half_up(m.quality(), 4).alias("quality"),
            m.round_half_up(m.oee(), 4).alias("oee"),
            m.total_downtime().alias("total_downtime_min"),
            m.total_units().alias("total_units"),
            m.total_defects().alias("total_defects"),
            m.records(weight).alias("shift_count"),
        )
        .select(
            "machine_id",
            "machine_type",
            "plant_section",
            "year",
            "month",
            _month_name_of("year", "month").alias("month_name"),
            "availability",
            "performance",
            "quality",
            "oee",
            "total_downtime_min",
            "total_units",
            "total_defects",
            "shift_count",
        )
    )


def oee_scorecard(production: DataFrame) -> DataFrame:
    """Plant-wide A, P, Q and OEE percentages from summed minutes and units."""
    return production.agg(
        _pct(m.availability()).alias("availability_pct"),
        _pct(m.performance()).alias("performance_pct"),
        _pct(m.quality()).alias("quality_pct"),
        _pct(m.oee()).alias("oee_pct"),
    )


def _downtime_by_registered_machine(
    production: DataFrame, machines: DataFrame, weight: str | None = None
) -> DataFrame:
    return _with_machine(production, machines).groupBy(
        "machine_id", "machine_type", "plant_section"
    ).agg(
        m.round_half_up(m.total_downtime(), 1).alias("total_downtime_min"),
        _pct(m.downtime_pct()).alias("downtime_pct"),
        m.failure_count(weight).alias("failure_count"),
    )


def top_downtime_machines(
    production: DataFrame, machines: DataFrame, n: int = 5, weight: str | None = None
) -> DataFrame:
    """The ``n`` machines with the most (rounded) downtime; ties by machine id."""
    return (
        _downtime_by_registered_machine(production, machines, weight)
        .orderBy(F.col("total_downtime_min").desc_nulls_last(), F.col("machine_id").asc())
        .limit(n)
        .select(
            "machine_id",
            "machine_type",
            "plant_section",
            "total_downtime_min",
            "downtime_pct",
            "failure_count",
        )
    )


def top_downtime_machines_loader(
    production: DataFrame, machines: DataFrame, n: int = 5, weight: str | None = None
) -> DataFrame:
    """Short top-five downtime report: machine, section, downtime, share."""
    return top_downtime_machines(production, machines, n, weight).select(
        "machine_id",
        "plant_section",
        F.col("total_downtime_min").alias("total_downtime"),
        "downtime_pct",
    )


def weekly_defect_trend(production: DataFrame, iso_year: bool = False) -> DataFrame:
    """Defects and units per (year, ISO week) with the first date seen.

    By default ``year`` is the calendar year, so the first days of January
    share week 52 or 53 with the end of the same calendar year; with
    ``iso_year=True`` the year is the ISO week-numbering year and every ISO
    week is one group.
    """
    d = F.col("shift_date")
    year = F.expr("extract(YEAROFWEEK FROM shift_date)") if iso_year else F.year(d)
    return (
        production.groupBy(year.cast("int").alias("year"), iso_week(d).alias("week_number"))
        .agg(
            F.min(d).alias("week_start"),
            m.total_defects().alias("total_defects"),
            m.total_units().alias("total_produced"),
            m.round_half_up(m.defect_rate() * 100, 3).alias("defect_rate_pct"),
        )
        .orderBy("year", "week_number")
    )


def shift_comparison(production: DataFrame, weight: str | None = None) -> DataFrame:
    """Day against Night: records, average downtime, units, defects and OEE."""
    return (
        production.groupBy("shift")
        .agg(
            m.records(weight).alias("total_shifts"),
            m.round_half_up(m.mean_exact("downtime_min", weight), 1).alias("avg_downtime_min"),
            m.round_half_up(m.mean_exact("units_produced", weight), 1).alias("avg_units"),
            m.round_half_up(m.mean_exact("defects", weight), 2).alias("avg_defects"),
            _pct(m.oee()).alias("oee_pct"),
        )
        .orderBy("shift")
    )


def shift_comparison_loader(production: DataFrame, weight: str | None = None) -> DataFrame:
    """Short shift comparison: records, average downtime and units per shift."""
    return (
        production.groupBy("shift")
        .agg(
            m.records(weight).alias("shifts"),
            m.round_half_up(m.mean_exact("downtime_min", weight), 1).alias("avg_downtime"),
            m.round_half_up(m.mean_exact("units_produced", weight), 1).alias("avg_units"),
        )
        .orderBy("shift")
    )


def _failure_counts(production: DataFrame, weight: str | None = None) -> DataFrame:
    return (
        production.where(F.col("failure_type").isNotNull())
        .groupBy("failure_type")
        .agg(m.records(weight).alias("occurrence_count"))
    )


def failure_pareto(production: DataFrame, weight: str | None = None) -> DataFrame:
    """Failure types by count; tied counts share a cumulative share.

    The window runs over one row per failure type.  Its default RANGE frame
    makes peers (equal counts) share the running total.
    """
    counts = _failure_counts(production, weight)
    total = F.sum("occurrence_count").over(Window.partitionBy())
    running = F.sum("occurrence_count").over(Window.orderBy(F.col("occurrence_count").desc()))
    return counts.select(
        "failure_type",
        "occurrence_count",
        m.round_half_up(100.0 * F.col("occurrence_count") / total, 1).alias("pct_of_total"),
        m.round_half_up(100.0 * running / total, 1).alias("cumulative_pct"),
    ).orderBy(F.col("occurrence_count").desc(), "failure_type")


def failure_pareto_running(production: DataFrame, weight: str | None = None) -> DataFrame:
    """Loader's Pareto: row-by-row running share, whole percents, halves to even."""
    counts = _failure_counts(production, weight)
    order = Window.orderBy(F.col("occurrence_count").desc(), F.col("failure_type").asc())
    total = F.sum("occurrence_count").over(Window.partitionBy())
    running = F.sum("occurrence_count").over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return counts.select(
        "failure_type",
        "occurrence_count",
        m.round_half_even(100.0 * F.col("occurrence_count") / total, 0).alias("pct_of_total"),
        m.round_half_even(100.0 * running / total, 0).alias("cumulative_pct"),
    ).orderBy(F.col("occurrence_count").desc(), "failure_type")


def machine_month_report(
    production: DataFrame, machines: DataFrame, weight: str | None = None
) -> DataFrame:
    """The view's KPIs per machine and month as 1-dp percentages of the 4-dp values."""
    view = oee_by_machine_month(production, machines, weight)
    return view.select(
        "machine_id",
        "year",
        "month_name",
        *[
            m.round_half_up(F.col(k) * 100, 1).alias(f"{k}_pct")
            for k in ("availability", "performance", "quality", "oee")
        ],
        "total_downtime_min",
        "total_units",
        "total_defects",
        "month",
    ).orderBy("machine_id", "year", "month").drop("month")


def machine_shift_failure_matrix(
    production: DataFrame, machines: DataFrame, weight: str | None = None
) -> DataFrame:
    """Records, downtime and defects per machine, shift and failure type (long form)."""
    return (
        _with_machine(production, machines)
        .groupBy(
            "machine_id",
            "plant_section",
            "shift",
            F.coalesce(F.col("failure_type"), F.lit("No Failure")).alias("failure_type"),
        )
        .agg(
            m.records(weight).alias("record_count"),
            m.total_downtime().alias("total_downtime"),
            m.total_defects().alias("total_defects"),
        )
        .orderBy("machine_id", "shift", "failure_type")
    )


def monthly_oee_change(production: DataFrame) -> DataFrame:
    """Monthly OEE % and its change against the previous month with production."""
    d = F.col("shift_date")
    monthly = production.groupBy(
        F.year(d).cast("int").alias("year"),
        F.month(d).cast("int").alias("month"),
    ).agg(_pct(m.oee()).alias("oee_pct")).withColumn(
        "month_name", _month_name_of("year", "month")
    )
    prev = F.lag("oee_pct").over(Window.orderBy("year", "month"))
    change = m.safe_divide(F.col("oee_pct") - F.col("prev_month_oee"), F.col("prev_month_oee"))
    return (
        monthly.withColumn("prev_month_oee", prev)
        .withColumn("mom_change_pct", m.round_half_up(change * 100, 2))
        .select("year", "month", "month_name", "oee_pct", "prev_month_oee", "mom_change_pct")
        .orderBy("year", "month")
    )


def plant_section_summary(production: DataFrame, machines: DataFrame) -> DataFrame:
    """Per plant section: machines with production, totals, rates and OEE."""
    return (
        _with_machine(production, machines)
        .groupBy("plant_section")
        .agg(
            F.count_distinct("machine_id").cast("bigint").alias("machines"),
            m.total_units().alias("total_units"),
            m.total_defects().alias("total_defects"),
            _pct(m.defect_rate()).alias("defect_rate_pct"),
            _pct(m.downtime_pct()).alias("downtime_pct"),
            _pct(m.oee()).alias("oee_pct"),
        )
        .orderBy(F.col("oee_pct").desc_nulls_last(), "plant_section")
    )


def downtime_by_machine(production: DataFrame) -> DataFrame:
    """Total downtime per non-null machine id (exact ids), smallest first."""
    return (
        production.where(F.col("machine_id").isNotNull())
        .groupBy("machine_id")
        .agg(F.coalesce(m.total_downtime(), F.lit(0.0)).alias("total_downtime_min"))
        .orderBy("total_downtime_min", "machine_id")
    )


# ---------------------------------------------------------------------------
# The same reports in SQL over the raw tables (DuckDB dialect).

_PROD = "(SELECT * REPLACE (NULLIF(failure_type, '') AS failure_type) FROM production_records)"
_DIM = (
    "(SELECT machine_id, MIN(machine_type) AS machine_type, MIN(line) AS line,"
    " MIN(plant_section) AS plant_section FROM machine_registry"
    " WHERE machine_id IS NOT NULL GROUP BY machine_id)"
)
_SUM_RUN = "CAST(SUM(CAST(run_time_min AS DECIMAL(18,6))) AS DOUBLE)"
_SUM_PLAN = "CAST(SUM(CAST(planned_time_min AS DECIMAL(18,6))) AS DOUBLE)"
_SUM_DOWN = "CAST(SUM(CAST(downtime_min AS DECIMAL(18,6))) AS DOUBLE)"
_SUM_UNITS = "CAST(SUM(units_produced) AS DOUBLE)"
_SUM_DEF = "CAST(SUM(defects) AS DOUBLE)"
_A = f"({_SUM_RUN} / NULLIF({_SUM_PLAN}, 0))"
_P = f"({_SUM_UNITS} / NULLIF({_SUM_RUN} * 5e-1, 0))"
_Q = f"(({_SUM_UNITS} - {_SUM_DEF}) / NULLIF({_SUM_UNITS}, 0))"
_OEE = f"({_A} * {_P} * {_Q})"


def _r(expr: str, digits: int) -> str:
    return f"CAST(ROUND(CAST({expr} AS DECIMAL(38,12)), {digits}) AS DOUBLE)"


OEE_BY_MACHINE_MONTH_SQL = f"""
SELECT p.machine_id, d.machine_type, d.plant_section,
       CAST(year(shift_date) AS INTEGER) AS year, CAST(month(shift_date) AS INTEGER) AS month,
       monthname(shift_date) AS month_name,
       {_r(_A, 4)} AS availability, {_r(_P, 4)} AS performance,
       {_r(_Q, 4)} AS quality, {_r(_OEE, 4)} AS oee,
       {_SUM_DOWN} AS total_downtime_min,
       CAST(SUM(units_produced) AS BIGINT) AS total_units,
       CAST(SUM(defects) AS BIGINT) AS total_defects,
       COUNT(*) AS shift_count
FROM {_PROD} p JOIN {_DIM} d ON p.machine_id = d.machine_id
GROUP BY ALL
"""

OEE_SCORECARD_SQL = f"""
SELECT {_r(_A + ' * 100', 2)} AS availability_pct, {_r(_P + ' * 100', 2)} AS performance_pct,
       {_r(_Q + ' * 100', 2)} AS quality_pct, {_r(_OEE + ' * 100', 2)} AS oee_pct
FROM {_PROD} p
"""

TOP_DOWNTIME_MACHINES_SQL = f"""
SELECT p.machine_id, d.machine_type, d.plant_section,
       {_r(_SUM_DOWN, 1)} AS total_downtime_min,
       {_r(f'100 * {_SUM_DOWN} / NULLIF({_SUM_PLAN}, 0)', 2)} AS downtime_pct,
       COUNT(failure_type) AS failure_count
FROM {_PROD} p JOIN {_DIM} d ON p.machine_id = d.machine_id
GROUP BY ALL
ORDER BY total_downtime_min DESC NULLS LAST, machine_id
LIMIT 5
"""

TOP_DOWNTIME_MACHINES_LOADER_SQL = f"""
SELECT machine_id, plant_section, total_downtime_min AS total_downtime, downtime_pct
FROM ({TOP_DOWNTIME_MACHINES_SQL})
"""

WEEKLY_DEFECT_TREND_SQL = f"""
SELECT CAST(year(shift_date) AS INTEGER) AS year, CAST(weekofyear(shift_date) AS INTEGER) AS week_number,
       MIN(shift_date) AS week_start,
       CAST(SUM(defects) AS BIGINT) AS total_defects,
       CAST(SUM(units_produced) AS BIGINT) AS total_produced,
       {_r(f'100 * {_SUM_DEF} / NULLIF({_SUM_UNITS}, 0)', 3)} AS defect_rate_pct
FROM {_PROD} p
GROUP BY 1, 2
ORDER BY 1, 2
"""


def _avg_sql(col: str, digits: int) -> str:
    return _r(f"AVG(CAST({col} AS DECIMAL(18,6)))", digits)


SHIFT_COMPARISON_SQL = f"""
SELECT shift, COUNT(*) AS total_shifts,
       {_avg_sql('downtime_min', 1)} AS avg_downtime_min,
       {_avg_sql('units_produced', 1)} AS avg_units,
       {_avg_sql('defects', 2)} AS avg_defects,
       {_r(_OEE + ' * 100', 2)} AS oee_pct
FROM {_PROD} p
GROUP BY shift
ORDER BY shift
"""

SHIFT_COMPARISON_LOADER_SQL = f"""
SELECT shift, COUNT(*) AS shifts,
       {_avg_sql('downtime_min', 1)} AS avg_downtime,
       {_avg_sql('units_produced', 1)} AS avg_units
FROM {_PROD} p
GROUP BY shift
ORDER BY shift
"""

FAILURE_PARETO_SQL = f"""
WITH c AS (
  SELECT failure_type, COUNT(*) AS occurrence_count
  FROM {_PROD} p WHERE failure_type IS NOT NULL GROUP BY failure_type
)
SELECT failure_type, occurrence_count,
       {_r('100e0 * occurrence_count / SUM(occurrence_count) OVER ()', 1)} AS pct_of_total,
       {_r('100e0 * SUM(occurrence_count) OVER (ORDER BY occurrence_count DESC) / SUM(occurrence_count) OVER ()', 1)} AS cumulative_pct
FROM c
ORDER BY occurrence_count DESC, failure_type
"""

FAILURE_PARETO_RUNNING_SQL = f"""
WITH c AS (
  SELECT failure_type, COUNT(*) AS occurrence_count
  FROM {_PROD} p WHERE failure_type IS NOT NULL GROUP BY failure_type
)
SELECT failure_type, occurrence_count,
       CAST(ROUND_EVEN(CAST(100e0 * occurrence_count / SUM(occurrence_count) OVER () AS DECIMAL(38,12)), 0) AS DOUBLE) AS pct_of_total,
       CAST(ROUND_EVEN(CAST(100e0 * SUM(occurrence_count) OVER (
            ORDER BY occurrence_count DESC, failure_type ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            / SUM(occurrence_count) OVER () AS DECIMAL(38,12)), 0) AS DOUBLE) AS cumulative_pct
FROM c
ORDER BY occurrence_count DESC, failure_type
"""

MACHINE_MONTH_REPORT_SQL = f"""
SELECT machine_id, year, month_name,
       {_r('availability * 100', 1)} AS availability_pct,
       {_r('performance * 100', 1)} AS performance_pct,
       {_r('quality * 100', 1)} AS quality_pct,
       {_r('oee * 100', 1)} AS oee_pct,
       total_downtime_min, total_units, total_defects
FROM ({OEE_BY_MACHINE_MONTH_SQL})
ORDER BY machine_id, year, month
"""

MACHINE_SHIFT_FAILURE_MATRIX_SQL = f"""
SELECT p.machine_id, d.plant_section, p.shift,
       COALESCE(p.failure_type, 'No Failure') AS failure_type,
       COUNT(*) AS record_count, {_SUM_DOWN} AS total_downtime,
       CAST(SUM(defects) AS BIGINT) AS total_defects
FROM {_PROD} p JOIN {_DIM} d ON p.machine_id = d.machine_id
GROUP BY ALL
ORDER BY 1, 3, 4
"""

MONTHLY_OEE_CHANGE_SQL = f"""
WITH mth AS (
  SELECT CAST(year(shift_date) AS INTEGER) AS year, CAST(month(shift_date) AS INTEGER) AS month,
         monthname(shift_date) AS month_name, {_r(_OEE + ' * 100', 2)} AS oee_pct
  FROM {_PROD} p GROUP BY 1, 2, 3
), lagged AS (
  SELECT *, LAG(oee_pct) OVER (ORDER BY year, month) AS prev_month_oee FROM mth
)
SELECT year, month, month_name, oee_pct, prev_month_oee,
       {_r('100 * (oee_pct - prev_month_oee) / NULLIF(prev_month_oee, 0)', 2)} AS mom_change_pct
FROM lagged
ORDER BY year, month
"""

PLANT_SECTION_SUMMARY_SQL = f"""
SELECT d.plant_section, COUNT(DISTINCT p.machine_id) AS machines,
       CAST(SUM(units_produced) AS BIGINT) AS total_units,
       CAST(SUM(defects) AS BIGINT) AS total_defects,
       {_r(f'100 * {_SUM_DEF} / NULLIF({_SUM_UNITS}, 0)', 2)} AS defect_rate_pct,
       {_r(f'100 * {_SUM_DOWN} / NULLIF({_SUM_PLAN}, 0)', 2)} AS downtime_pct,
       {_r(_OEE + ' * 100', 2)} AS oee_pct
FROM {_PROD} p JOIN {_DIM} d ON p.machine_id = d.machine_id
GROUP BY d.plant_section
ORDER BY oee_pct DESC NULLS LAST, plant_section
"""

DOWNTIME_BY_MACHINE_SQL = f"""
SELECT machine_id, COALESCE({_SUM_DOWN}, 0) AS total_downtime_min
FROM production_records
WHERE machine_id IS NOT NULL
GROUP BY machine_id
ORDER BY total_downtime_min, machine_id
"""
