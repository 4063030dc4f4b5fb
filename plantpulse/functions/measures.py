"""KPI formulas as aggregate Columns, defined once and reused by every report.

Sums of minutes are taken as whole thousandths of a minute in 64-bit integers, plus
a sum of what that leaves of each value.  The rest is exactly zero for values with up
to three decimals, so their totals are exact and do not depend on how Spark split the
rows into partitions; finer values count in full, and a NaN shows in the total.  Both
sums stay in the fast hash aggregate (a decimal sum would not).  Ratios follow two conventions, one for reports and one
for dashboards:

* reports (``default=None``): a zero or null denominator gives NULL, and so does
  OEE;
* dashboard (``default=0.0``): a zero or null denominator gives 0.

OEE is always availability x performance x quality of the group's sums, never an
average of row ratios.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantpulse.schemas import IDEAL_RATE

# Minutes are summed as whole thousandths of a minute.
MINUTE_SCALE = 1000


def safe_divide(num: Column, den: Column, default: float | None = None) -> Column:
    """num / den; NULL (or ``default``) when den is zero or null."""
    ratio = F.try_divide(num, den)
    if default is None:
        return ratio
    return F.coalesce(ratio, F.lit(float(default)))


def minutes_sum(col: str | Column) -> Column:
    """Sum of a minutes column, as double; NULL if it holds no value."""
    c = (F.col(col) if isinstance(col, str) else col).cast("double")
    scale = F.lit(float(MINUTE_SCALE))
    whole = F.rint(c * scale).try_cast("long")
    # NaN and values beyond 64 bits have no whole part and count as rest.
    rest = F.coalesce(c - whole / scale, c)
    return F.coalesce(F.sum(whole), F.lit(0)) / scale + F.sum(rest)


def minutes_avg(col: str) -> Column:
    """Mean of a minutes column (nulls skipped), as double."""
    return safe_divide(minutes_sum(col), F.count(col))


def mean_exact(col: str, weight: str | None = None) -> Column:
    """Exact mean of the non-null values of a column (minutes or counts).

    For pre-aggregated rows (``weight`` given), ``col`` holds each cell's sum
    and ``n_<col>`` the number of non-null values behind it.
    """
    if weight is None:
        return minutes_avg(col)
    return safe_divide(minutes_sum(col), F.sum(f"n_{col}"))


def count_sum(col: str) -> Column:
    """Sum of a 64-bit count column (units, defects)."""
    return F.sum(F.col(col)).cast("bigint")


def total_run() -> Column:
    return minutes_sum("run_time_min")


def total_planned() -> Column:
    return minutes_sum("planned_time_min")


def total_downtime() -> Column:
    return minutes_sum("downtime_min")


def total_units() -> Column:
    return count_sum("units_produced")


def total_defects() -> Column:
    return count_sum("defects")


def availability(default: float | None = None) -> Column:
    """Σrun / Σplanned."""
    return safe_divide(total_run(), total_planned(), default)


def performance(default: float | None = None, rate: float = IDEAL_RATE) -> Column:
    """Σunits / (Σrun x ideal rate)."""
    return safe_divide(total_units().cast("double"), total_run() * F.lit(rate), default)


def quality(default: float | None = None) -> Column:
    """(Σunits - Σdefects) / Σunits."""
    return safe_divide(
        (total_units() - total_defects()).cast("double"), total_units().cast("double"), default
    )


def oee(default: float | None = None, rate: float = IDEAL_RATE) -> Column:
    """Availability x performance x quality from unrounded, unclipped factors."""
    return availability(default) * performance(default, rate) * quality(default)


def defect_rate(default: float | None = None) -> Column:
    """Σdefects / Σunits."""
    return safe_divide(total_defects().cast("double"), total_units().cast("double"), default)


def downtime_pct(default: float | None = None) -> Column:
    """Σdowntime / Σplanned, as a fraction."""
    return safe_divide(total_downtime(), total_planned(), default)


def failure_count(weight: str | None = None) -> Column:
    """Records with a failure type (an empty type counts as none).

    ``weight`` names a column holding how many records each row stands for,
    for rows that are pre-aggregated cells rather than single records.
    """
    failed = F.col("failure_type").isNotNull() & (F.col("failure_type") != "")
    if weight is None:
        return F.count_if(failed).cast("bigint")
    return F.coalesce(F.sum(F.when(failed, F.col(weight))), F.lit(0)).cast("bigint")


def records(weight: str | None = None) -> Column:
    """Number of records (the sum of ``weight`` for pre-aggregated rows)."""
    if weight is None:
        return F.count(F.lit(1)).cast("bigint")
    return F.coalesce(F.sum(weight), F.lit(0)).cast("bigint")


def with_blank_row(rows: DataFrame, weight: str) -> DataFrame:
    """``rows`` and one row of NULLs that counts nothing (``weight`` is 0).

    A rollup over an empty table has no rows at all, not even the grand total; over
    these rows it has one, and the groups that hold the blank row alone count nothing.
    """
    blank = rows.sparkSession.range(1).select(
        *[F.lit(0 if f.name == weight else None).cast(f.dataType).alias(f.name) for f in rows.schema.fields]
    )
    return rows.unionByName(blank)


def round_half_up(col: Column, digits: int) -> Column:
    """Round half away from zero on the value's shortest decimal form.

    Going through a decimal makes ``round(1.005, 2)`` give 1.01, as a person
    reading the number expects, and matches SQL engines that round decimals.
    """
    return F.round(col.cast("decimal(38,12)"), digits).cast("double")


def round_half_even(col: Column, digits: int) -> Column:
    """Round halves to even (banker's rounding) on the decimal form."""
    return F.bround(col.cast("decimal(38,12)"), digits).cast("double")


def dashboard_measure_columns(weight: str | None = None) -> dict[str, Column]:
    """The dashboard's measure set by name, zero on empty denominators."""
    return {
        "records": records(weight),
        "availability": availability(0.0),
        "performance": performance(0.0),
        "quality": quality(0.0),
        "oee": oee(0.0),
        "defect_rate": defect_rate(0.0),
        "total_downtime": total_downtime(),
        "downtime_pct": downtime_pct(0.0),
        "total_units": total_units(),
        "failure_count": failure_count(weight),
    }


def dashboard_measures(prefix: str = "") -> list[Column]:
    """The dashboard's measure set as aliased aggregate columns."""
    return [c.alias(prefix + name) for name, c in dashboard_measure_columns().items()]
