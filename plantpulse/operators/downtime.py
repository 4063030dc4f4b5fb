"""Where downtime comes from: failure types, reported incidents, or nobody knows.

The two logs meet by slot: machine, date and shift.  Machine ids are compared by
``machine_key``, as both logs hold variants.  Each side is reduced to its slots before
they meet, so a machine that holds a large share of all rows costs no more than another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantpulse.functions import measures as m
from plantpulse.operators.incidents import current_incidents
from plantpulse.operators.machine_ids import machine_key
from plantpulse.operators.prepare import machine_dimension, with_downtime_pct
from plantpulse.operators.versions import current_production_records
from plantpulse.schemas import DOWNTIME_ALERT_THRESHOLD

SLOT = ["machine_key", "shift_date", "shift"]


def unreported_downtime(
    production: DataFrame, incidents: DataFrame, threshold: float = DOWNTIME_ALERT_THRESHOLD
) -> DataFrame:
    """Current production records with alarming downtime and no incident report.

    Downtime is alarming above ``threshold`` of the planned time.  One report, whatever it
    says, covers all records of its slot.  A record without a machine or shift can't be
    covered and is listed.
    """
    columns = ["production_id", "machine_id", "shift_date", "shift", "downtime_min"]
    current = current_production_records(production.select(*columns, "planned_time_min", "logged_at"))
    alarming = with_downtime_pct(current).where(F.col("downtime_pct") > F.lit(float(threshold)))
    reports = current_incidents(
        incidents.select("incident_id", "submitted_at", "machine_id", "shift_date", "shift")
    )
    reported = reports.select(machine_key().alias("machine_key"), "shift_date", "shift").distinct()
    return (
        alarming.withColumn("machine_key", machine_key())
        .join(reported, SLOT, "left_anti")
        .select(*columns, "downtime_pct")
    )


def downtime_by_incident_type(production: DataFrame, incidents: DataFrame) -> DataFrame:
    """Recorded downtime shared out among the incident types reported for it.

    A slot's downtime goes to its incidents in proportion to their reported minutes, or
    equally if those are all zero.  The row without a type holds what no report explains,
    so the rows add up to all recorded downtime.
    """
    current = current_production_records(
        production.select("production_id", "logged_at", "machine_id", "shift_date", "shift", "downtime_min")
    )
    recorded = current.groupBy(machine_key().alias("machine_key"), "shift_date", "shift").agg(
        F.coalesce(m.total_downtime(), F.lit(0.0)).alias("slot_downtime")
    )
    reports = current_incidents(
        incidents.select(
            "incident_id", "submitted_at", "machine_id", "shift_date", "shift", "incident_type", "duration_min"
        )
    )
    by_type = reports.groupBy(
        machine_key().alias("machine_key"), "shift_date", "shift", "incident_type"
    ).agg(
        F.count(F.lit(1)).alias("incidents"),
        F.sum("duration_min").alias("reported_min"),
        F.sum(F.greatest("duration_min", F.lit(0))).alias("weight"),
    )
    # One row per incident type and slot is left, so these windows are small.
    slot = Window.partitionBy(*SLOT)
    all_minutes, all_incidents = F.sum("weight").over(slot), F.sum("incidents").over(slot)
    by_type = by_type.withColumn(
        "part",
        F.when(all_minutes > 0, F.col("weight") / all_minutes).otherwise(F.col("incidents") / all_incidents),
    )
    shared = recorded.join(by_type, SLOT, "full_outer").select(
        "incident_type",
        "incidents",
        "reported_min",
        (F.col("slot_downtime") * F.coalesce("part", F.lit(1.0))).alias("downtime_min"),
    )
    unexplained = shared.sparkSession.range(1).select(F.lit(None).cast("string").alias("incident_type"))
    totals = (
        shared.unionByName(unexplained, allowMissingColumns=True)
        .groupBy("incident_type")
        .agg(
            *(F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("incidents", "reported_min")),
            F.coalesce(F.sum("downtime_min"), F.lit(0.0)).alias("downtime_min"),
        )
    )
    total = F.sum("downtime_min").over(Window.partitionBy())
    return totals.withColumn("downtime_share", m.safe_divide(F.col("downtime_min"), total))


def downtime_by_failure_mode(production: DataFrame, machines: DataFrame) -> DataFrame:
    """Downtime per machine type and failure type, the costliest first.

    Every record of a registered machine counts as given.  The shares of a machine type
    add up to 1.
    """
    failures = production.where(F.col("failure_type").isNotNull() & (F.col("failure_type") != ""))
    by_mode = (
        failures.join(machine_dimension(machines).select("machine_id", "machine_type"), "machine_id")
        .groupBy("machine_type", "failure_type")
        .agg(
            F.count(F.lit(1)).alias("failure_count"),
            F.coalesce(m.total_downtime(), F.lit(0.0)).alias("total_downtime_min"),
        )
    )
    total = F.sum("total_downtime_min").over(Window.partitionBy("machine_type"))
    return by_mode.withColumn(
        "downtime_share", m.safe_divide(F.col("total_downtime_min"), total)
    ).orderBy("machine_type", F.col("total_downtime_min").desc(), "failure_type")


_CURRENT = """
WITH production AS (
  SELECT *, upper(trim(machine_id)) AS machine_key FROM production_records
  QUALIFY ROW_NUMBER() OVER (PARTITION BY production_id ORDER BY logged_at DESC) = 1
), incidents AS (
  SELECT *, upper(trim(machine_id)) AS machine_key FROM shift_incidents
  QUALIFY ROW_NUMBER() OVER (PARTITION BY incident_id ORDER BY submitted_at DESC) = 1
)"""

UNREPORTED_DOWNTIME_SQL = f"""
{_CURRENT}
SELECT production_id, machine_id, shift_date, shift, downtime_min,
       downtime_min / NULLIF(planned_time_min, 0) AS downtime_pct
FROM production p
WHERE downtime_min / NULLIF(planned_time_min, 0) > 0.15
  AND NOT EXISTS (SELECT 1 FROM incidents i WHERE i.machine_key = p.machine_key
                  AND i.shift_date = p.shift_date AND i.shift = p.shift)
"""

DOWNTIME_BY_INCIDENT_TYPE_SQL = f"""
{_CURRENT}, recorded AS (
  SELECT machine_key, shift_date, shift, COALESCE(SUM(downtime_min), 0) AS slot_downtime
  FROM production GROUP BY ALL
), parts AS (
  SELECT incident_type, duration_min, machine_key, shift_date, shift,
         CASE WHEN SUM(GREATEST(duration_min, 0)) OVER slot > 0
              THEN GREATEST(duration_min, 0) / SUM(GREATEST(duration_min, 0)) OVER slot
              ELSE 1.0 / COUNT(*) OVER slot END AS part
  FROM incidents WINDOW slot AS (PARTITION BY machine_key, shift_date, shift)
), shared AS (
  SELECT p.incident_type, 1 AS n, p.duration_min, COALESCE(p.part * r.slot_downtime, 0) AS downtime_min
  FROM parts p LEFT JOIN recorded r USING (machine_key, shift_date, shift)
  UNION ALL
  SELECT NULL, 0, 0, slot_downtime FROM recorded r
  WHERE NOT EXISTS (SELECT 1 FROM incidents i WHERE i.machine_key = r.machine_key
                    AND i.shift_date = r.shift_date AND i.shift = r.shift)
  UNION ALL SELECT NULL, 0, 0, 0
)
SELECT incident_type, CAST(SUM(n) AS BIGINT) AS incidents, CAST(SUM(duration_min) AS BIGINT) AS reported_min,
       CAST(SUM(downtime_min) AS DOUBLE) AS downtime_min,
       SUM(downtime_min) / NULLIF(SUM(SUM(downtime_min)) OVER (), 0) AS downtime_share
FROM shared GROUP BY incident_type
"""

DOWNTIME_BY_FAILURE_MODE_SQL = """
SELECT d.machine_type, p.failure_type, COUNT(*) AS failure_count,
       COALESCE(SUM(p.downtime_min), 0) AS total_downtime_min,
       COALESCE(SUM(p.downtime_min), 0)
         / NULLIF(SUM(COALESCE(SUM(p.downtime_min), 0)) OVER (PARTITION BY d.machine_type), 0) AS downtime_share
FROM production_records p
JOIN (SELECT machine_id, MIN(machine_type) AS machine_type FROM machine_registry GROUP BY machine_id) d
  ON p.machine_id = d.machine_id
WHERE p.failure_type <> ''
GROUP BY d.machine_type, p.failure_type
ORDER BY 1, 4 DESC
"""
