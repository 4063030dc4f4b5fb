"""Incident reports: current submissions and their link to production downtime."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantpulse.functions import measures as m
from plantpulse.operators.versions import latest_per_key


def current_incidents(incidents: DataFrame) -> DataFrame:
    """The latest submission of every incident_id (exact copies collapse)."""
    return latest_per_key(incidents, "incident_id", "submitted_at")


def incident_downtime_by_machine_month(production: DataFrame, incidents: DataFrame) -> DataFrame:
    """Reported incident minutes next to recorded downtime per machine and month.

    Both sides are aggregated to (machine, year, month) first, so the full
    outer join only meets aggregated rows.
    """
    d = F.col("shift_date")
    keys = [F.year(d).cast("int").alias("year"), F.month(d).cast("int").alias("month")]
    # Only the columns the totals need travel through the shuffle (notes can be long).
    needed = incidents.select("incident_id", "submitted_at", "machine_id", "shift_date", "duration_min")
    inc = (
        current_incidents(needed)
        .where(F.col("machine_id").isNotNull())
        .groupBy("machine_id", *keys)
        .agg(
            F.count(F.lit(1)).alias("incidents"),
            F.sum("duration_min").cast("bigint").alias("incident_minutes"),
        )
    )
    down = (
        production.where(F.col("machine_id").isNotNull())
        .groupBy("machine_id", *keys)
        .agg(m.total_downtime().alias("production_downtime_min"))
    )
    joined = inc.join(down, on=["machine_id", "year", "month"], how="full_outer")
    minutes = F.coalesce("incident_minutes", F.lit(0)).cast("bigint")
    downtime = F.coalesce("production_downtime_min", F.lit(0.0))
    return joined.select(
        "machine_id",
        "year",
        "month",
        F.coalesce("incidents", F.lit(0)).cast("bigint").alias("incidents"),
        minutes.alias("incident_minutes"),
        downtime.alias("production_downtime_min"),
        F.when(downtime != 0, minutes / downtime).alias("incident_share"),
    ).orderBy("machine_id", "year", "month")


INCIDENT_DOWNTIME_BY_MACHINE_MONTH_SQL = """
WITH cur AS (
  SELECT * FROM shift_incidents QUALIFY ROW_NUMBER() OVER (PARTITION BY incident_id ORDER BY submitted_at DESC) = 1
), inc AS (
  SELECT machine_id, CAST(year(shift_date) AS INTEGER) AS year, CAST(month(shift_date) AS INTEGER) AS month,
         COUNT(*) AS incidents, SUM(duration_min) AS incident_minutes
  FROM cur WHERE machine_id IS NOT NULL GROUP BY 1, 2, 3
), down AS (
  SELECT machine_id, CAST(year(shift_date) AS INTEGER) AS year, CAST(month(shift_date) AS INTEGER) AS month,
         CAST(SUM(CAST(downtime_min AS DECIMAL(18,6))) AS DOUBLE) AS production_downtime_min
  FROM production_records WHERE machine_id IS NOT NULL GROUP BY 1, 2, 3
)
SELECT COALESCE(i.machine_id, d.machine_id) AS machine_id, COALESCE(i.year, d.year) AS year,
       COALESCE(i.month, d.month) AS month, COALESCE(i.incidents, 0) AS incidents,
       CAST(COALESCE(i.incident_minutes, 0) AS BIGINT) AS incident_minutes,
       COALESCE(d.production_downtime_min, 0) AS production_downtime_min,
       COALESCE(i.incident_minutes, 0) / NULLIF(COALESCE(d.production_downtime_min, 0), 0) AS incident_share
FROM inc i FULL OUTER JOIN down d ON i.machine_id = d.machine_id AND i.year = d.year AND i.month = d.month
ORDER BY 1, 2, 3
"""

CURRENT_INCIDENTS_SQL = """
SELECT * FROM shift_incidents
QUALIFY ROW_NUMBER() OVER (PARTITION BY incident_id ORDER BY submitted_at DESC) = 1
"""


SEVERITY_ORDER = ["Low", "Medium", "High", "Critical"]


def normalized_severity(col: str = "severity"):
    """Severity with case and surrounding spaces made uniform ('high ' -> 'High')."""
    return F.initcap(F.trim(F.col(col)))


def incident_severity_trend(incidents: DataFrame) -> DataFrame:
    """Current incident reports per calendar month and normalised severity.

    Counts reports and sums their minutes; re-submissions count once (latest
    wins), and severities differing only in case or spaces fall together.
    """
    cur = current_incidents(
        incidents.select("incident_id", "submitted_at", "shift_date", "severity", "duration_min")
    )
    rank = F.array_position(F.array(*[F.lit(s) for s in SEVERITY_ORDER]), F.col("severity"))
    return (
        cur.groupBy(
            F.trunc("shift_date", "month").alias("month"),
            normalized_severity().alias("severity"),
        )
        .agg(
            F.count(F.lit(1)).alias("incidents"),
            F.sum("duration_min").cast("bigint").alias("incident_minutes"),
            F.avg("duration_min").alias("avg_duration_min"),
        )
        .orderBy("month", rank, "severity")
    )


INCIDENT_SEVERITY_TREND_SQL = """
WITH cur AS (
  SELECT * FROM shift_incidents
  QUALIFY ROW_NUMBER() OVER (PARTITION BY incident_id ORDER BY submitted_at DESC) = 1
)
SELECT date_trunc('month', shift_date)::DATE AS month,
       CASE WHEN severity IS NULL THEN NULL
            ELSE upper(substr(trim(severity), 1, 1)) || lower(substr(trim(severity), 2)) END AS severity,
       COUNT(*) AS incidents, CAST(SUM(duration_min) AS BIGINT) AS incident_minutes,
       AVG(duration_min) AS avg_duration_min
FROM cur GROUP BY 1, 2
"""
