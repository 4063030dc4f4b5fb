"""Months compared: KPI reviews with the plant's own rates, what drove a change of OEE,
and how later corrections restated it.

Records are summed per group and month in one aggregate; all comparisons between months
run over those few rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantpulse.functions import measures as m
from plantpulse.operators.dashboard import DEFAULT_GRAIN, with_target_flags
from plantpulse.operators.prepare import Slicers, sliced_star
from plantpulse.schemas import IDEAL_RATE, KPI_TARGETS


def ideal_rate(rates: Mapping[str, float] | None, default: float = IDEAL_RATE) -> Column:
    """Units per minute that a row's machine type could make."""
    rate = F.lit(float(default))
    for machine_type, value in (rates or {}).items():
        rate = F.when(F.col("machine_type") == machine_type, F.lit(float(value))).otherwise(rate)
    return rate


def monthly_factors(
    production: DataFrame,
    machines: DataFrame,
    by: Sequence[str],
    slicers: Slicers | None = None,
    rates: Mapping[str, float] | None = None,
) -> DataFrame:
    """OEE and its parts per group and calendar month, beside those of the month before.

    ``before`` is null where the month before has no rows.  Date slicers pick the months
    that are returned, always whole; the scan also covers the month before the first one.
    """
    if "month" in by:
        raise ValueError("months are compared within each group: leave month out of by")
    s = slicers or Slicers()
    rows = sliced_star(production, machines, s.whole_months(before=1))
    possible = m.minutes_sum(F.col("run_time_min") * ideal_rate(rates))
    monthly = rows.groupBy(*by, F.trunc("shift_date", "month").alias("month")).agg(
        m.availability(0.0).alias("availability"),
        m.safe_divide(m.total_units().cast("double"), possible, 0.0).alias("performance"),
        m.quality(0.0).alias("quality"),
        m.defect_rate(0.0).alias("defect_rate"),
        m.downtime_pct(0.0).alias("downtime_pct"),
    )
    factors = [F.col(c) for c in ("availability", "performance", "quality")]
    monthly = monthly.withColumn("oee", factors[0] * factors[1] * factors[2])
    months = Window.partitionBy(*by).orderBy("month")
    follows = F.lag("month").over(months) == F.add_months("month", -1)
    before = F.lag(F.struct("oee", *factors)).over(months)
    compared = monthly.withColumn("before", F.when(follows, before))
    if s.date_from is not None:
        compared = compared.where(F.col("month") >= F.lit(s.whole_months().date_from))
    return compared


def kpi_target_review(
    production: DataFrame,
    machines: DataFrame,
    by: Sequence[str] = DEFAULT_GRAIN,
    targets: Sequence[tuple[str, str, float]] = tuple(KPI_TARGETS),
    ideal_rates: Mapping[str, float] | None = None,
    slicers: Slicers | None = None,
) -> DataFrame:
    """Every KPI against its target, for each month and group.

    ``by`` names star-join columns; ``targets`` holds (KPI, at_least, at_most or above,
    target); ``ideal_rates`` holds units per minute by machine type, ``IDEAL_RATE`` for
    all others.  The monthly change is 0 without a month before.
    """
    monthly = monthly_factors(production, machines, by, slicers, ideal_rates)
    prior = F.col("before.oee")
    change = m.safe_divide(F.col("oee") - prior, prior, 0.0)
    return with_target_flags(monthly.withColumn("mom_change", change), ["month", *by], targets)


def oee_change_drivers(
    production: DataFrame,
    machines: DataFrame,
    by: Sequence[str] = ("plant_section",),
    slicers: Slicers | None = None,
) -> DataFrame:
    """Each group's monthly change of OEE, split into the parts of its three factors.

    A factor's effect is its change times the other two, averaged over every order in
    which the factors could have changed one after the other.  So the effects add up to
    the change, and a factor that stays the same has none.
    """
    compared = monthly_factors(production, machines, by, slicers).where(F.col("before").isNotNull())
    names = ("availability", "performance", "quality")

    def effect(factor: str) -> Column:
        x, y = (n for n in names if n != factor)
        x0, y0, x1, y1 = F.col(f"before.{x}"), F.col(f"before.{y}"), F.col(x), F.col(y)
        mean = (2 * x0 * y0 + x0 * y1 + x1 * y0 + 2 * x1 * y1) / 6
        return (F.col(factor) - F.col(f"before.{factor}")) * mean

    return compared.select(
        *by,
        "month",
        F.col("before.oee").alias("prior_oee"),
        "oee",
        (F.col("oee") - F.col("before.oee")).alias("change"),
        *(effect(n).alias(f"{n}_effect") for n in names),
    )


_MICROS_PER_DAY = 86_400_000_000


def monthly_oee_restatement(production: DataFrame, close_days: int = 3) -> DataFrame:
    """Each month's OEE as known when it was closed, and as it stands now.

    A month closes ``close_days`` days after the next one begins, at midnight UTC.  Its
    closing figure covers the versions of records that were the latest ones then;
    ``late_records`` were first logged later, ``corrected_records`` were corrected later.
    """
    columns = ["shift_date", "planned_time_min", "run_time_min", "units_produced", "defects"]
    # Copies collapse before the shuffle, so a record re-sent very often stays small.
    versions = (
        production.groupBy("production_id", "logged_at")
        .agg(F.max(F.struct(*columns)).alias("v"))
        .select("production_id", "logged_at", "v.*")
    )
    history = Window.partitionBy("production_id").orderBy("logged_at")
    month = F.trunc("shift_date", "month")
    closing_day = F.date_add(F.add_months(month, 1), close_days)
    versions = versions.select(
        *columns,
        month.alias("month"),
        (F.unix_date(closing_day) * F.lit(_MICROS_PER_DAY)).alias("closes"),
        F.unix_micros("logged_at").alias("logged"),
        F.unix_micros(F.lead("logged_at").over(history)).alias("replaced"),
        F.unix_micros(F.first("logged_at").over(history)).alias("first_logged"),
    )
    current = F.col("replaced").isNull()
    at_closing = (F.col("logged") < F.col("closes")) & (current | (F.col("replaced") >= F.col("closes")))
    late = F.col("first_logged") >= F.col("closes")

    def oee(rows: Column) -> Column:
        run, planned = (m.minutes_sum(F.when(rows, F.col(c))) for c in ("run_time_min", "planned_time_min"))
        units, defects = (F.sum(F.when(rows, F.col(c))) for c in ("units_produced", "defects"))
        performance = m.safe_divide(units, run * F.lit(IDEAL_RATE))
        return m.safe_divide(run, planned) * performance * m.safe_divide(units - defects, units)

    monthly = versions.groupBy("month").agg(
        oee(at_closing).alias("closing_oee"),
        oee(current).alias("final_oee"),
        F.count_if(current).alias("records"),
        F.count_if(current & late).alias("late_records"),
        F.count_if(current & ~late & (F.col("logged") >= F.col("closes"))).alias("corrected_records"),
    )
    change = m.round_half_up(F.col("final_oee") - F.col("closing_oee"), 6)
    return monthly.where("records > 0").select(
        "month", "closing_oee", "final_oee", change.alias("change"), "records", "late_records", "corrected_records"
    )


def _ratio(num: str, den: str) -> str:
    return f"COALESCE(({num}) / NULLIF({den}, 0), 0)"


def _monthly_sql(by: str) -> str:
    """Monthly KPIs per group in SQL, all machines at the usual rate."""
    return f"""
WITH star AS (
  SELECT p.*, d.machine_type, d.plant_section, date_trunc('month', p.shift_date)::DATE AS month
  FROM production_records p JOIN (
    SELECT machine_id, MIN(machine_type) AS machine_type, MIN(plant_section) AS plant_section
    FROM machine_registry GROUP BY machine_id) d ON p.machine_id = d.machine_id
), sums AS (
  SELECT {by}, month, SUM(run_time_min) AS run, SUM(planned_time_min) AS planned, SUM(downtime_min) AS down,
         SUM(units_produced)::DOUBLE AS units, SUM(defects)::DOUBLE AS defects
  FROM star GROUP BY {by}, month
), kpis AS (
  SELECT {by}, month, {_ratio("run", "planned")} AS availability, {_ratio("units", "run * 0.5")} AS performance,
         {_ratio("units - defects", "units")} AS quality, {_ratio("defects", "units")} AS defect_rate,
         {_ratio("down", "planned")} AS downtime_pct
  FROM sums
), now AS (SELECT *, availability * performance * quality AS oee FROM kpis)"""


KPI_TARGET_REVIEW_SQL = f"""
{_monthly_sql("plant_section, machine_type")}, full_set AS (
  SELECT n.*, {_ratio("n.oee - b.oee", "b.oee")} AS mom_change
  FROM now n LEFT JOIN now b ON b.month = (n.month - INTERVAL 1 MONTH)::DATE
    AND b.plant_section IS NOT DISTINCT FROM n.plant_section AND b.machine_type IS NOT DISTINCT FROM n.machine_type
), targets(kpi, target, direction) AS (
  VALUES ('availability', 0.90::DOUBLE, 'at_least'), ('performance', 0.95, 'at_least'), ('quality', 0.99, 'at_least'),
         ('oee', 0.85, 'at_least'), ('defect_rate', 0.01, 'at_most'), ('downtime_pct', 0.10, 'at_most'),
         ('mom_change', 0.0, 'above')
), long AS (
  UNPIVOT full_set ON availability, performance, quality, oee, defect_rate, downtime_pct, mom_change
  INTO NAME kpi VALUE value
)
SELECT month, plant_section, machine_type, kpi, value, target, direction,
       CASE direction WHEN 'at_least' THEN value >= target WHEN 'at_most' THEN value <= target
                      ELSE value > target END AS meets
FROM long JOIN targets USING (kpi)
"""

OEE_CHANGE_DRIVERS_SQL = f"""
{_monthly_sql("plant_section")}
SELECT n.plant_section, n.month, b.oee AS prior_oee, n.oee, n.oee - b.oee AS change,
       (n.availability - b.availability) * (2 * b.performance * b.quality + b.performance * n.quality
         + n.performance * b.quality + 2 * n.performance * n.quality) / 6 AS availability_effect,
       (n.performance - b.performance) * (2 * b.availability * b.quality + b.availability * n.quality
         + n.availability * b.quality + 2 * n.availability * n.quality) / 6 AS performance_effect,
       (n.quality - b.quality) * (2 * b.availability * b.performance + b.availability * n.performance
         + n.availability * b.performance + 2 * n.availability * n.performance) / 6 AS quality_effect
FROM now n JOIN now b ON b.month = (n.month - INTERVAL 1 MONTH)::DATE
  AND b.plant_section IS NOT DISTINCT FROM n.plant_section
"""

_OEE = """SUM(run_time_min) / NULLIF(SUM(planned_time_min), 0)
       * SUM(units_produced) / NULLIF(0.5 * SUM(run_time_min), 0)
       * (SUM(units_produced) - SUM(defects)) / NULLIF(SUM(units_produced), 0)"""

MONTHLY_OEE_RESTATEMENT_SQL = f"""
WITH months AS (
  SELECT DISTINCT date_trunc('month', shift_date)::DATE AS month FROM production_records
), closing AS (
  SELECT month, (month + INTERVAL 1 MONTH + INTERVAL 3 DAY)::TIMESTAMP AS closes FROM months
), current_rows AS (
  SELECT *, MIN(logged_at::TIMESTAMP) OVER (PARTITION BY production_id) AS first_logged FROM production_records
  QUALIFY ROW_NUMBER() OVER (PARTITION BY production_id ORDER BY logged_at DESC) = 1
), final AS (
  SELECT c.month, {_OEE} AS final_oee, COUNT(*) AS records,
         COUNT(*) FILTER (WHERE first_logged >= closes) AS late_records,
         COUNT(*) FILTER (WHERE first_logged < closes AND logged_at::TIMESTAMP >= closes) AS corrected_records
  FROM current_rows JOIN closing c ON c.month = date_trunc('month', shift_date) GROUP BY c.month
), known AS (
  SELECT c.month, p.* FROM closing c JOIN production_records p ON p.logged_at::TIMESTAMP < c.closes
  QUALIFY ROW_NUMBER() OVER (PARTITION BY c.month, production_id ORDER BY logged_at DESC) = 1
), closed AS (
  SELECT month, {_OEE} AS closing_oee FROM known WHERE date_trunc('month', shift_date) = month GROUP BY month
)
SELECT month, closing_oee, final_oee, ROUND(final_oee - closing_oee, 6) AS change,
       records, late_records, corrected_records
FROM final LEFT JOIN closed USING (month)
"""
