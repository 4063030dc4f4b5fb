"""Calendar attributes of a date, as column expressions.

Computing attributes from the date itself avoids a join to a date table on
every report; ``build_dim_date`` materialises the same attributes for the
warehouse.  ``year`` is the calendar year and ``week_number`` the ISO 8601 week,
so 2023-01-01 has year 2023 and week 52 (the ISO week of the previous year).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.schemas import DIM_DATE


def day_of_week(d: Column) -> Column:
    return F.date_format(d, "EEEE")


def month_name(d: Column) -> Column:
    """Full English month name (``monthname`` would abbreviate)."""
    return F.date_format(d, "MMMM")


def quarter_label(d: Column) -> Column:
    return F.concat(F.lit("Q"), F.quarter(d).cast("string"))


def iso_week(d: Column) -> Column:
    return F.weekofyear(d).cast("int")


def is_weekend(d: Column) -> Column:
    """1 for Saturday and Sunday (``dayofweek`` is 1 for Sunday, 7 for Saturday)."""
    return F.dayofweek(d).isin(1, 7).cast("int")


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def week_ending_sunday(d: Column) -> Column:
    """Sunday closing the Monday-to-Sunday week that holds ``d``."""
    return F.next_day(F.date_sub(d, 1), "Sun")


def calendar_columns(d: Column) -> dict[str, Column]:
    """Attributes attached to each fact row by the star join."""
    return {
        "year": F.year(d).cast("int"),
        "month": F.month(d).cast("int"),
        "month_name": month_name(d),
        "quarter": quarter_label(d),
        "week_number": iso_week(d),
        "is_weekend": is_weekend(d),
    }


def dim_date_from_days(days: DataFrame, date_col: str = "date_key") -> DataFrame:
    """Full date-dimension columns for a one-column frame of dates."""
    d = F.col(date_col)
    return days.select(
        d.alias("date_key"),
        day_of_week(d).alias("day_of_week"),
        F.dayofmonth(d).cast("int").alias("day_of_month"),
        F.month(d).cast("int").alias("month"),
        month_name(d).alias("month_name"),
        quarter_label(d).alias("quarter"),
        F.year(d).cast("int").alias("year"),
        iso_week(d).alias("week_number"),
        is_weekend(d).alias("is_weekend"),
    )


def build_dim_date(
    spark: SparkSession,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
    production: DataFrame | None = None,
) -> DataFrame:
    """One row per calendar day from ``start`` to ``end`` inclusive.

    Without explicit bounds the range is the earliest to the latest
    ``shift_date`` of ``production`` (one small aggregate).  Days are generated
    by ``spark.range`` so the work is spread over executors; the result has one
    row per day, a size bounded by the calendar span.
    """
    if start is None or end is None:
        if production is None:
            raise ValueError("give start and end, or a production table to derive them")
        bounds = production.agg(
            F.min("shift_date").alias("lo"), F.max("shift_date").alias("hi")
        ).first()
        start = start if start is not None else bounds["lo"]
        end = end if end is not None else bounds["hi"]
    if start is None or end is None:
        return spark.createDataFrame([], DIM_DATE)
    start_d = dt.date.fromisoformat(str(start))
    end_d = dt.date.fromisoformat(str(end))
    n_days = (end_d - start_d).days + 1
    if n_days <= 0:
        return spark.createDataFrame([], DIM_DATE)
    days = spark.range(n_days).select(
        F.date_add(F.lit(start_d), F.col("id").cast("int")).alias("date_key")
    )
    return dim_date_from_days(days)


def build_report_calendar(
    spark: SparkSession, start: dt.date | str, n_days: int, first_day: str = "Monday"
) -> DataFrame:
    """Dashboard calendar: date, year, month, month name, quarter, week, weekend.

    The week number counts weeks of the calendar year starting on
    ``first_day`` (``Monday`` or ``Sunday``); the weekend flag marks the last
    two days of such a week, so a Sunday-first week flags Friday and Saturday.
    """
    if first_day not in ("Monday", "Sunday"):
        raise ValueError("first_day must be Monday or Sunday")
    start_d = dt.date.fromisoformat(str(start))
    d = F.col("date")
    # 0-based position of the day inside its week.
    if first_day == "Monday":
        weekday = F.weekday(d)
        jan1_weekday = F.weekday(F.trunc(d, "year"))
    else:
        weekday = F.dayofweek(d) - 1
        jan1_weekday = F.dayofweek(F.trunc(d, "year")) - 1
    days = spark.range(max(int(n_days), 0)).select(
        F.date_add(F.lit(start_d), F.col("id").cast("int")).alias("date")
    )
    return days.select(
        d,
        F.year(d).cast("int").alias("year"),
        F.month(d).cast("int").alias("month"),
        month_name(d).alias("month_name"),
        quarter_label(d).alias("quarter"),
        (F.floor((F.dayofyear(d) - 1 + jan1_weekday) / 7) + 1).cast("int").alias("week_number"),
        (weekday >= 5).cast("int").alias("is_weekend"),
    )


BUILD_DIM_DATE_SQL = """
SELECT d::DATE AS date_key, dayname(d) AS day_of_week, CAST(day(d) AS INTEGER) AS day_of_month,
       CAST(month(d) AS INTEGER) AS month, monthname(d) AS month_name, 'Q' || quarter(d) AS quarter,
       CAST(year(d) AS INTEGER) AS year, CAST(weekofyear(d) AS INTEGER) AS week_number,
       CAST(isodow(d) >= 6 AS INTEGER) AS is_weekend
FROM (SELECT unnest(generate_series(MIN(shift_date)::TIMESTAMP, MAX(shift_date)::TIMESTAMP, INTERVAL 1 DAY)) AS d
      FROM production_records)
"""

REPORT_CALENDAR_SQL = """
SELECT d::DATE AS date, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       monthname(d) AS month_name, 'Q' || quarter(d) AS quarter,
       CAST(FLOOR((dayofyear(d) - 1 + isodow(date_trunc('year', d)) - 1) / 7) + 1 AS INTEGER) AS week_number,
       CAST(isodow(d) >= 6 AS INTEGER) AS is_weekend
FROM (SELECT unnest(generate_series(MIN(shift_date)::TIMESTAMP, MAX(shift_date)::TIMESTAMP, INTERVAL 1 DAY)) AS d
      FROM production_records)
"""
