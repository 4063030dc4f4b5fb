"""Datasets behind the plant dashboard: measures at any grain, the executive
page, trend cards, drill-downs and KPI targets.

All of them start from the dashboard's kept rows: production records joined
to the registered machines (unknown machines drop), filtered by the slicers.
Ratios follow the dashboard convention: a zero or null denominator gives 0.
Every aggregate is a partial + final hash aggregate over the fact; windows and
self-joins only run over the aggregated monthly rows.

Each dataset can also be computed from a production cube (see
``production_cube``): the kept rows pre-aggregated once to day x machine x
shift x failure type.  Minute totals are exact integer sums, so rolling the
cube up gives the same figures as the records, and a dashboard refresh scans
the fact once instead of once per dataset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantpulse.functions import measures as m
from plantpulse.functions.calendar import calendar_columns
from plantpulse.operators.prepare import (
    Slicers,
    apply_slicers,
    prune_months,
    sliced_star,
    star_join,
)
from plantpulse.schemas import (
    DOWNTIME_ALERT_THRESHOLD,
    FAILURE_MODES,
    KPI_TARGETS,
    OEE_GREEN_ABOVE,
    OEE_TARGET,
    OEE_YELLOW_ABOVE,
)

DEFAULT_GRAIN = ("plant_section", "machine_type")

# Column of a cube cell holding how many records it stands for.
CUBE_WEIGHT = "records"
# Cell key of the production cube: day, machine with its attributes, shift and
# failure type, plus the calendar attributes of the day.
CUBE_KEYS = [
    "shift_date",
    "machine_id",
    "machine_type",
    "line",
    "plant_section",
    "shift",
    "failure_type",
    "year",
    "month",
    "month_name",
    "quarter",
    "week_number",
    "is_weekend",
]


def production_cube(
    production: DataFrame, machines: DataFrame, slicers: Slicers | None = None
) -> DataFrame:
    """Kept rows pre-aggregated to one cell per day, machine, shift and failure type.

    Its size is bounded by calendar x machines x shifts x failure types, not by
    the number of records.  Date slicers are not applied here, so one cube
    also serves month-over-month figures that need the month before a range.
    Calendar attributes are added per cell after the aggregation, not per
    record.
    """
    s = slicers or Slicers()
    star = apply_slicers(star_join(production, machines), s, with_dates=False)
    keys = ["shift_date", "machine_id", "machine_type", "line", "plant_section", "shift", "failure_type"]
    cells = star.groupBy(*keys).agg(
        m.records().alias(CUBE_WEIGHT),
        m.total_planned().alias("planned_time_min"),
        m.total_run().alias("run_time_min"),
        m.total_downtime().alias("downtime_min"),
        m.total_units().alias("units_produced"),
        m.total_defects().alias("defects"),
    )
    return cells.withColumns(calendar_columns(F.col("shift_date"))).select(
        *CUBE_KEYS,
        CUBE_WEIGHT,
        "planned_time_min",
        "run_time_min",
        "downtime_min",
        "units_produced",
        "defects",
    )


def _kept(
    production: DataFrame | None,
    machines: DataFrame | None,
    slicers: Slicers | None,
    cube: DataFrame | None,
    with_dates: bool = True,
) -> tuple[DataFrame, str | None]:
    """Kept rows and the weight column (None for single records)."""
    if cube is not None:
        return apply_slicers(cube, slicers, with_dates), CUBE_WEIGHT
    if with_dates:
        return sliced_star(production, machines, slicers), None
    return apply_slicers(star_join(production, machines), slicers, with_dates=False), None


def kpis_by_grain(
    production: DataFrame | None,
    machines: DataFrame | None,
    by: Sequence[str] = DEFAULT_GRAIN,
    slicers: Slicers | None = None,
    measures: Sequence[str] | None = None,
    cube: DataFrame | None = None,
) -> DataFrame:
    """The dashboard measures grouped by any star-join columns (nulls group).

    ``measures`` picks a subset by name (records, availability, performance,
    quality, oee, defect_rate, total_downtime, downtime_pct, total_units,
    failure_count); by default all are computed in the same aggregate.
    ``mom_change`` can be asked for as well: the OEE change of the group's latest
    month against the month before, at any grain but the month itself.
    """
    if measures is not None and "mom_change" in measures:
        rows, available = _monthly_kpis(production, machines, by, slicers, cube), _monthly_measures()
    else:
        rows, weight = _kept(production, machines, slicers, cube)
        available = m.dashboard_measure_columns(weight)
    names = list(available) if measures is None else list(measures)
    unknown = [x for x in names if x not in available]
    if unknown:
        raise ValueError(f"unknown measures: {unknown}")
    return rows.groupBy(*by).agg(*[available[x].alias(x) for x in names])


def executive_summary(
    production: DataFrame | None,
    machines: DataFrame | None,
    slicers: Slicers | None = None,
    cube: DataFrame | None = None,
) -> DataFrame:
    """One row: OEE with target and colour band, A, P, Q, units and failures."""
    rows, weight = _kept(production, machines, slicers, cube)
    row = rows.agg(
        m.oee(0.0).alias("oee"),
        m.availability(0.0).alias("availability"),
        m.performance(0.0).alias("performance"),
        m.quality(0.0).alias("quality"),
        m.total_units().alias("total_units"),
        m.failure_count(weight).alias("failure_count"),
    )
    band = oee_band(F.col("oee"))
    return row.select(
        "oee",
        F.lit(OEE_TARGET).alias("oee_target"),
        band.alias("oee_band"),
        "availability",
        "performance",
        "quality",
        "total_units",
        "failure_count",
    )


def monthly_kpi_trend(
    production: DataFrame | None,
    machines: DataFrame | None,
    slicers: Slicers | None = None,
    cube: DataFrame | None = None,
) -> DataFrame:
    """Availability, performance and quality per calendar month with rows."""
    rows, _ = _kept(production, machines, slicers, cube)
    return (
        rows.groupBy("year", "month")
        .agg(
            m.availability(0.0).alias("availability"),
            m.performance(0.0).alias("performance"),
            m.quality(0.0).alias("quality"),
        )
        .orderBy("year", "month")
    )


def downtime_alerts(
    production: DataFrame | None,
    machines: DataFrame | None,
    threshold: float = DOWNTIME_ALERT_THRESHOLD,
    slicers: Slicers | None = None,
    cube: DataFrame | None = None,
) -> DataFrame:
    """Downtime share per machine, largest first, flagged above ``threshold``."""
    rows, _ = _kept(production, machines, slicers, cube)
    return (
        rows.groupBy("machine_id")
        .agg(m.downtime_pct(0.0).alias("downtime_pct"))
        .withColumn("alert", F.col("downtime_pct") > F.lit(float(threshold)))
        .orderBy(F.col("downtime_pct").desc(), "machine_id")
    )


def defect_rate_trendline(
    production: DataFrame | None,
    machines: DataFrame | None,
    slicers: Slicers | None = None,
    cube: DataFrame | None = None,
) -> DataFrame:
    """Monthly defect rate with an ordinary least-squares line over month index.

    ``month_index`` is 1 for the first month with rows and advances through
    gaps.  The fit weights each month equally; with fewer than two months the
    line is NULL.
    """
    rows, _ = _kept(production, machines, slicers, cube)
    monthly = rows.groupBy("year", "month").agg(m.defect_rate(0.0).alias("defect_rate"))
    all_months = Window.partitionBy()
    month_no = F.col("year") * 12 + F.col("month")
    indexed = monthly.withColumn(
        "month_index", (month_no - F.min(month_no).over(all_months) + 1).cast("int")
    )
    n = F.count(F.lit(1)).over(all_months)
    slope = F.when(n >= 2, F.regr_slope("defect_rate", "month_index").over(all_months))
    intercept = F.when(n >= 2, F.regr_intercept("defect_rate", "month_index").over(all_months))
    return (
        indexed.withColumn("slope", slope)
        .withColumn("intercept", intercept)
        .withColumn("trend", F.col("intercept") + F.col("slope") * F.col("month_index"))
        .select("year", "month", "month_index", "defect_rate", "slope", "intercept", "trend")
        .orderBy("year", "month")
    )


# Drill-down column groups: name suffix and the failure type it holds (None = no failure).
FAILURE_GROUPS = [("no_failure", None)] + [(mode.lower(), mode) for mode in FAILURE_MODES]


def failure_pivot(
    production: DataFrame | None,
    machines: DataFrame | None,
    slicers: Slicers | None = None,
    cube: DataFrame | None = None,
) -> DataFrame:
    """Machine x shift rows, failure-type columns: record count and downtime share.

    The records are summed by machine, shift and failure type first, so that only
    those few rows are spread over the columns.  A cell without rows is NULL.
    """
    rows, weight = _kept(production, machines, slicers, cube)
    cells = rows.groupBy("machine_id", "shift", "failure_type").agg(
        m.records(weight).alias(CUBE_WEIGHT),
        m.total_downtime().alias("downtime_min"),
        m.total_planned().alias("planned_time_min"),
    )
    ft = F.col("failure_type")
    counts, shares = [], []
    for suffix, mode in FAILURE_GROUPS:
        cond = ft.isNull() if mode is None else (ft == mode)
        n = F.sum(F.when(cond, F.col(CUBE_WEIGHT)))
        down = m.minutes_sum(F.when(cond, F.col("downtime_min")))
        plan = m.minutes_sum(F.when(cond, F.col("planned_time_min")))
        counts.append(F.when(n > 0, n.cast("bigint")).alias(f"records_{suffix}"))
        shares.append(
            F.when(n > 0, m.safe_divide(down, plan, 0.0)).alias(f"downtime_pct_{suffix}")
        )
    return cells.groupBy("machine_id", "shift").agg(*counts, *shares).orderBy("machine_id", "shift")


DECOMPOSITION_PATH = ("plant_section", "line", "machine_id", "shift")


def oee_decomposition(
    production: DataFrame | None,
    machines: DataFrame | None,
    path: Sequence[str] = DECOMPOSITION_PATH,
    slicers: Slicers | None = None,
    cube: DataFrame | None = None,
) -> DataFrame:
    """OEE at every node of the drill path, each from its own sums (a rollup).

    ``level`` is the depth of the node: 0 for the plant, then one per path
    column.  A genuine NULL value at or above the level stays NULL and is told
    apart from a rolled-up column by the level.
    """
    rows, weight = _kept(production, machines, slicers, cube)
    depth = len(path)
    # Aggregate to the leaves of the path first, so the rollup expands a few
    # rows per leaf instead of every record; sums re-aggregate exactly.
    leaves = rows.groupBy(*path).agg(
        m.records(weight).alias(CUBE_WEIGHT),
        m.total_planned().alias("planned_time_min"),
        m.total_run().alias("run_time_min"),
        m.total_units().alias("units_produced"),
        m.total_defects().alias("defects"),
    )
    rolled = m.with_blank_row(leaves, CUBE_WEIGHT).rollup(*path).agg(
        F.grouping_id().alias("_gid"),
        m.records(CUBE_WEIGHT).alias("records"),
        m.oee(0.0).alias("oee"),
    )
    level = F.lit(depth) - F.bit_count(F.col("_gid"))
    nodes = rolled.select(level.cast("int").alias("level"), *path, "records", "oee")
    return nodes.where((F.col("records") > 0) | (F.col("level") == 0)).orderBy("level", *path)


def oee_band(col: Column) -> Column:
    """The dashboard's colour band of an OEE value."""
    return (
        F.when(col > OEE_GREEN_ABOVE, "Green").when(col > OEE_YELLOW_ABOVE, "Yellow").otherwise("Red")
    )


def oee_band_counts(
    production: DataFrame | None,
    machines: DataFrame | None,
    slicers: Slicers | None = None,
    cube: DataFrame | None = None,
) -> DataFrame:
    """Machines per calendar month in each OEE colour band (Green, Yellow, Red).

    Each machine's monthly OEE comes from its own sums; the months' band
    counts add up to the machines with kept rows in that month.
    """
    rows, _ = _kept(production, machines, slicers, cube)
    per_machine = rows.groupBy(
        F.trunc("shift_date", "month").alias("month"), "machine_id"
    ).agg(m.oee(0.0).alias("oee"))
    order = F.array_position(F.array(F.lit("Green"), F.lit("Yellow"), F.lit("Red")), F.col("band"))
    return (
        per_machine.groupBy("month", oee_band(F.col("oee")).alias("band"))
        .agg(F.count(F.lit(1)).alias("machines"), F.avg("oee").alias("mean_oee"))
        .orderBy("month", order)
    )


def monthly_failure_mix(
    production: DataFrame | None,
    machines: DataFrame | None,
    slicers: Slicers | None = None,
    cube: DataFrame | None = None,
) -> DataFrame:
    """Failure counts by calendar month and failure type (stacked bars)."""
    rows, weight = _kept(production, machines, slicers, cube)
    return (
        rows.where(F.col("failure_type").isNotNull())
        .groupBy("year", "month", "failure_type")
        .agg(m.records(weight).alias("failure_count"))
        .orderBy("year", "month", "failure_type")
    )


def _monthly_kpis(
    production: DataFrame | None,
    machines: DataFrame | None,
    by: Sequence[str],
    slicers: Slicers | None,
    cube: DataFrame | None,
) -> DataFrame:
    """Per month with kept rows: its OEE, the change, and sums of the rows in the date range.

    The OEE is that of whole months, so with a date range the scan also covers the rest of
    its first and last month and the month before.
    """
    if "month" in by:
        raise ValueError("a month can't be compared within itself: leave it out of by")
    s = slicers or Slicers()
    if production is not None:
        production = prune_months(production, s.whole_months(before=1))
    rows, weight = _kept(production, machines, s, cube, with_dates=False)
    day, chosen = F.col("shift_date"), F.lit(True)
    if s.date_from is not None:
        first = F.lit(str(s.date_from)).cast("date")
        rows = rows.where(day >= F.add_months(F.trunc(first, "month"), -1))
        chosen = chosen & (day >= first)
    if s.date_to is not None:
        last = F.lit(str(s.date_to)).cast("date")
        rows = rows.where(day <= F.last_day(last))
        chosen = chosen & (day <= last)
    count = F.lit(1) if weight is None else F.col(weight)
    minutes = ("planned_time_min", "run_time_min", "downtime_min")
    monthly = rows.groupBy(*by, F.trunc("shift_date", "month").alias("month")).agg(
        m.oee(0.0).alias("month_oee"),
        F.sum(F.when(chosen, count)).alias(CUBE_WEIGHT),
        *[m.minutes_sum(F.when(chosen, F.col(c))).alias(c) for c in minutes],
        *[F.sum(F.when(chosen, F.col(c))).alias(c) for c in ("units_produced", "defects")],
        F.sum(F.when(chosen & (F.col("failure_type") != ""), count)).alias("failures"),
    )
    months = Window.partitionBy(*by).orderBy("month")
    follows = F.lag("month").over(months) == F.add_months("month", -1)
    prior = F.when(follows, F.lag("month_oee").over(months)).otherwise(0.0)
    change = m.safe_divide(F.col("month_oee") - F.col("prior_oee"), F.col("prior_oee"), 0.0)
    return (
        monthly.withColumn("prior_oee", prior)
        .withColumn("mom_change", change)
        .where(F.col(CUBE_WEIGHT) > 0)
    )


def _monthly_measures() -> dict[str, Column]:
    """The dashboard's measures and the latest monthly change, over monthly sums."""
    measures = m.dashboard_measure_columns(CUBE_WEIGHT)
    measures["failure_count"] = F.coalesce(F.sum("failures"), F.lit(0)).cast("bigint")
    measures["mom_change"] = F.max_by("mom_change", "month")
    return measures


def mom_oee_change(
    production: DataFrame | None,
    machines: DataFrame | None,
    slicers: Slicers | None = None,
    cube: DataFrame | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Month-over-month OEE change against the calendar month before.

    Section, type and shift slicers apply to both months; a date range only
    selects which months are reported, so the month before the range still
    supplies the prior value.  A month without rows has OEE 0 (a gap is not
    skipped).  ``by`` names star-join columns to compare months within.
    """
    monthly = _monthly_kpis(production, machines, by, slicers, cube)
    return monthly.select(
        *by, "month", F.col("month_oee").alias("oee"), "prior_oee", "mom_change"
    ).orderBy(*by, "month")


def kpi_targets(
    production: DataFrame | None,
    machines: DataFrame | None,
    slicers: Slicers | None = None,
    cube: DataFrame | None = None,
    by: Sequence[str] = (),
    targets: Sequence[tuple[str, str, float]] = tuple(KPI_TARGETS),
) -> DataFrame:
    """Plant KPIs against their targets, with a met/missed flag.

    ``mom_change`` is the month-over-month OEE change of the latest month with
    kept rows.  ``by`` gives each group its own rows; ``targets`` holds (KPI,
    at_least, at_most or above, target).
    """
    available = _monthly_measures()
    unknown = [kpi for kpi, _, _ in targets if kpi not in available]
    if unknown:
        raise ValueError(f"no targets for {unknown}")
    monthly = _monthly_kpis(production, machines, by, slicers, cube)
    totals = monthly.groupBy(*by).agg(*[available[kpi].alias(kpi) for kpi in dict.fromkeys(t[0] for t in targets)])
    return with_target_flags(totals, by, targets)


def with_target_flags(
    kpis: DataFrame, by: Sequence[str], targets: Sequence[tuple[str, str, float]]
) -> DataFrame:
    """One row per KPI column and target, with a met/missed flag; ``by`` columns stay."""
    entries = [
        F.struct(
            F.lit(kpi).alias("kpi"),
            F.col(kpi).cast("double").alias("value"),
            F.lit(float(target)).alias("target"),
            F.lit(direction).alias("direction"),
        )
        for kpi, direction, target in targets
    ]
    meets = (
        F.when(F.col("direction") == "at_least", F.col("value") >= F.col("target"))
        .when(F.col("direction") == "at_most", F.col("value") <= F.col("target"))
        .otherwise(F.col("value") > F.col("target"))
    )
    return kpis.select(*by, F.inline(F.array(*entries))).withColumn("meets", meets)


# ---------------------------------------------------------------------------
# The same datasets in SQL over the raw tables (DuckDB dialect), no slicers.

_STAR = (
    "(SELECT p.* REPLACE (NULLIF(p.failure_type, '') AS failure_type),"
    " d.machine_type, d.line, d.plant_section,"
    " CAST(year(p.shift_date) AS INTEGER) AS year, CAST(month(p.shift_date) AS INTEGER) AS month"
    " FROM production_records p JOIN (SELECT machine_id, MIN(machine_type) AS machine_type,"
    " MIN(line) AS line, MIN(plant_section) AS plant_section FROM machine_registry"
    " WHERE machine_id IS NOT NULL GROUP BY machine_id) d ON p.machine_id = d.machine_id)"
)
_RUN = "CAST(SUM(CAST(run_time_min AS DECIMAL(18,6))) AS DOUBLE)"
_PLAN = "CAST(SUM(CAST(planned_time_min AS DECIMAL(18,6))) AS DOUBLE)"
_DOWN = "CAST(SUM(CAST(downtime_min AS DECIMAL(18,6))) AS DOUBLE)"
_UNITS = "CAST(SUM(units_produced) AS DOUBLE)"
_DEF = "CAST(SUM(defects) AS DOUBLE)"


def _z(num: str, den: str) -> str:
    return f"COALESCE(({num}) / NULLIF({den}, 0), 0)"


_A0 = _z(_RUN, _PLAN)
_P0 = _z(_UNITS, f"{_RUN} * 5e-1")
_Q0 = _z(f"{_UNITS} - {_DEF}", _UNITS)
_OEE0 = f"({_A0}) * ({_P0}) * ({_Q0})"
_MEASURES0 = f"""COUNT(*) AS records, {_A0} AS availability, {_P0} AS performance, {_Q0} AS quality,
       {_OEE0} AS oee, {_z(_DEF, _UNITS)} AS defect_rate, {_DOWN} AS total_downtime,
       {_z(_DOWN, _PLAN)} AS downtime_pct, CAST(SUM(units_produced) AS BIGINT) AS total_units,
       COUNT(failure_type) AS failure_count"""

KPIS_BY_GRAIN_SQL = f"""
SELECT plant_section, machine_type, {_MEASURES0}
FROM {_STAR} s GROUP BY plant_section, machine_type
"""

EXECUTIVE_SUMMARY_SQL = f"""
WITH t AS (
  SELECT {_OEE0} AS oee, {_A0} AS availability, {_P0} AS performance, {_Q0} AS quality,
         CAST(SUM(units_produced) AS BIGINT) AS total_units, COUNT(failure_type) AS failure_count
  FROM {_STAR} s
)
SELECT oee, 0.85::DOUBLE AS oee_target,
       CASE WHEN oee > 0.85 THEN 'Green' WHEN oee > 0.65 THEN 'Yellow' ELSE 'Red' END AS oee_band,
       availability, performance, quality, total_units, failure_count
FROM t
"""

MONTHLY_KPI_TREND_SQL = f"""
SELECT year, month, {_A0} AS availability, {_P0} AS performance, {_Q0} AS quality
FROM {_STAR} s GROUP BY year, month ORDER BY year, month
"""

DOWNTIME_ALERTS_SQL = f"""
SELECT machine_id, {_z(_DOWN, _PLAN)} AS downtime_pct, {_z(_DOWN, _PLAN)} > 0.15 AS alert
FROM {_STAR} s GROUP BY machine_id ORDER BY downtime_pct DESC, machine_id
"""

DEFECT_RATE_TRENDLINE_SQL = f"""
WITH mth AS (
  SELECT year, month, {_z(_DEF, _UNITS)} AS defect_rate FROM {_STAR} s GROUP BY year, month
), idx AS (
  SELECT *, CAST(year * 12 + month - MIN(year * 12 + month) OVER () + 1 AS INTEGER) AS month_index,
         COUNT(*) OVER () AS n
  FROM mth
), fit AS (
  SELECT *, CASE WHEN n >= 2 THEN REGR_SLOPE(defect_rate, month_index) OVER () END AS slope,
            CASE WHEN n >= 2 THEN REGR_INTERCEPT(defect_rate, month_index) OVER () END AS intercept
  FROM idx
)
SELECT year, month, month_index, defect_rate, slope, intercept, intercept + slope * month_index AS trend
FROM fit ORDER BY year, month
"""


def _pivot_cells_sql() -> str:
    counts, shares = [], []
    for suffix, mode in FAILURE_GROUPS:
        cond = "failure_type IS NULL" if mode is None else f"failure_type = '{mode}'"
        n = f"COUNT(*) FILTER (WHERE {cond})"
        down = f"CAST(SUM(CAST(downtime_min AS DECIMAL(18,6))) FILTER (WHERE {cond}) AS DOUBLE)"
        plan = f"CAST(SUM(CAST(planned_time_min AS DECIMAL(18,6))) FILTER (WHERE {cond}) AS DOUBLE)"
        counts.append(f"CASE WHEN {n} > 0 THEN {n} END AS records_{suffix}")
        shares.append(f"CASE WHEN {n} > 0 THEN {_z(down, plan)} END AS downtime_pct_{suffix}")
    return ",\n       ".join(counts + shares)


FAILURE_PIVOT_SQL = f"""
SELECT machine_id, shift,
       {_pivot_cells_sql()}
FROM {_STAR} s GROUP BY machine_id, shift ORDER BY machine_id, shift
"""

OEE_DECOMPOSITION_SQL = f"""
SELECT CAST(4 - bit_count(GROUPING(plant_section, line, machine_id, shift)) AS INTEGER) AS level,
       plant_section, line, machine_id, shift, COUNT(*) AS records, {_OEE0} AS oee
FROM {_STAR} s
GROUP BY ROLLUP (plant_section, line, machine_id, shift)
"""

MONTHLY_FAILURE_MIX_SQL = f"""
SELECT year, month, failure_type, COUNT(*) AS failure_count
FROM {_STAR} s WHERE failure_type IS NOT NULL
GROUP BY year, month, failure_type ORDER BY year, month, failure_type
"""

MOM_OEE_CHANGE_SQL = f"""
WITH mth AS (
  SELECT date_trunc('month', shift_date)::DATE AS month, {_OEE0} AS oee FROM {_STAR} s GROUP BY 1
)
SELECT a.month, a.oee, COALESCE(b.oee, 0) AS prior_oee,
       COALESCE((a.oee - COALESCE(b.oee, 0)) / NULLIF(COALESCE(b.oee, 0), 0), 0) AS mom_change
FROM mth a LEFT JOIN mth b ON b.month = (a.month - INTERVAL 1 MONTH)::DATE
ORDER BY a.month
"""

KPI_TARGETS_SQL = f"""
WITH t AS (SELECT {_MEASURES0} FROM {_STAR} s),
mom AS (SELECT arg_max(mom_change, month) AS mom_change FROM ({MOM_OEE_CHANGE_SQL}))
SELECT kpi, value, target, direction,
       CASE direction WHEN 'at_least' THEN value >= target WHEN 'at_most' THEN value <= target
                      ELSE value > target END AS meets
FROM (
  SELECT 'availability' AS kpi, availability AS value, 0.90::DOUBLE AS target, 'at_least' AS direction FROM t
  UNION ALL SELECT 'performance', performance, 0.95, 'at_least' FROM t
  UNION ALL SELECT 'quality', quality, 0.99, 'at_least' FROM t
  UNION ALL SELECT 'oee', oee, 0.85, 'at_least' FROM t
  UNION ALL SELECT 'defect_rate', defect_rate, 0.01, 'at_most' FROM t
  UNION ALL SELECT 'downtime_pct', downtime_pct, 0.10, 'at_most' FROM t
  UNION ALL SELECT 'mom_change', mom_change, 0.0, 'above' FROM mom
)
"""

OEE_BAND_COUNTS_SQL = f"""
WITH mm AS (
  SELECT date_trunc('month', shift_date)::DATE AS month, machine_id, {_OEE0} AS oee
  FROM {_STAR} s GROUP BY 1, 2
)
SELECT month, CASE WHEN oee > 0.85 THEN 'Green' WHEN oee > 0.65 THEN 'Yellow' ELSE 'Red' END AS band,
       COUNT(*) AS machines, AVG(oee) AS mean_oee
FROM mm GROUP BY 1, 2
"""
