"""How reliable machines are, and signs that they are about to fail.

All figures come from the current version of each production record.  Records are
reduced to machine shifts or machine days first, so what runs through a machine's
history in order is bounded by the calendar and not by the number of records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantpulse.functions import measures as m
from plantpulse.operators.incidents import current_incidents
from plantpulse.operators.machine_ids import machine_key
from plantpulse.operators.prepare import machine_dimension
from plantpulse.operators.versions import current_production_records


def _failed() -> Column:
    return F.coalesce(F.col("failure_type") != "", F.lit(False))


def machine_reliability(production: DataFrame, machines: DataFrame) -> DataFrame:
    """Running time between failures and downtime per failure, least reliable first.

    Covers registered machines with records.  A machine without failures has no mean time
    between them and comes last.
    """
    current = current_production_records(
        production.select("production_id", "logged_at", "machine_id", "failure_type", "run_time_min", "downtime_min")
    )
    known = current.join(machine_dimension(machines).select("machine_id"), "machine_id", "left_semi")
    repair = F.when(_failed(), F.col("downtime_min"))
    totals = known.groupBy("machine_id").agg(
        F.count_if(_failed()).alias("failures"),
        F.coalesce(m.total_run(), F.lit(0.0)).alias("run_time_min"),
        m.safe_divide(m.minutes_sum(repair), F.count(repair)).alias("mttr_min"),
    )
    return totals.select(
        "machine_id",
        "failures",
        "run_time_min",
        m.safe_divide(F.col("run_time_min"), F.col("failures")).alias("mtbf_min"),
        "mttr_min",
    ).orderBy(F.col("mtbf_min").asc_nulls_last(), "machine_id")


def failure_episodes(production: DataFrame) -> DataFrame:
    """Unbroken runs of failing shifts per machine, with their length and downtime.

    A shift fails if any of its records does.  Only a shift with production and no failure
    ends an episode; idle time doesn't.  Records without a machine or with a shift other
    than Day and Night are left out.
    """
    current = current_production_records(
        production.select(
            "production_id", "logged_at", "machine_id", "shift_date", "shift", "failure_type", "downtime_min"
        )
    )
    shifts = (
        current.where(F.col("machine_id").isNotNull() & F.col("shift").isin("Day", "Night"))
        .groupBy(machine_key().alias("machine_id"), "shift_date", "shift")
        .agg(
            F.count_if(_failed()).alias("failures"),
            F.coalesce(m.total_downtime(), F.lit(0.0)).alias("downtime_min"),
            F.collect_set(F.when(_failed(), F.col("failure_type"))).alias("types"),
        )
    )
    # Day sorts before Night.  Failing shifts between the same two sound ones share a number.
    history = Window.partitionBy("machine_id").orderBy("shift_date", "shift")
    numbered = shifts.withColumn("episode", F.count_if(F.col("failures") == 0).over(history))
    at = F.struct("shift_date", "shift")
    episodes = (
        numbered.where("failures > 0")
        .groupBy("machine_id", "episode")
        .agg(
            F.min(at).alias("first"),
            F.max(at).alias("last"),
            F.count(F.lit(1)).alias("shifts"),
            F.sum("failures").alias("failures"),
            m.total_downtime().alias("downtime_min"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("types")))).alias("failure_types"),
        )
    )
    return episodes.select(
        "machine_id",
        F.col("first.shift_date").alias("start_date"),
        F.col("first.shift").alias("start_shift"),
        F.col("last.shift_date").alias("end_date"),
        F.col("last.shift").alias("end_shift"),
        "shifts",
        "failures",
        "downtime_min",
        "failure_types",
    )


def defect_rate_warnings(production: DataFrame, tolerance: float = 1.5, limit: float = 10.0) -> DataFrame:
    """Excess defects carried along each machine's days, with a warning above ``limit``.

    Each day adds its defects beyond ``tolerance`` times the machine's usual rate, and a
    day below that takes some away, so a lasting drift adds up while single bad days fade.
    The count starts again from zero after a warning.
    """
    current = current_production_records(
        production.select("production_id", "logged_at", "machine_id", "shift_date", "units_produced", "defects")
    )
    days = (
        current.where(F.col("machine_id").isNotNull())
        .groupBy(machine_key().alias("machine_id"), "shift_date")
        .agg(
            F.coalesce(m.total_units(), F.lit(0)).alias("units"),
            F.coalesce(m.total_defects(), F.lit(0)).alias("defects"),
        )
    )
    histories = days.groupBy("machine_id").agg(
        m.safe_divide(F.sum("defects"), F.sum("units"), 0.0).alias("usual_rate"),
        F.array_sort(F.collect_list(F.struct("shift_date", "units", "defects"))).alias("days"),
    )
    allowed = F.lit(float(tolerance)) * F.col("usual_rate")
    given = ("shift_date", "units", "defects")

    def carry(done: Column, day: Column) -> Column:
        before = F.element_at(done, -1)["excess_defects"]
        before = F.when((F.size(done) == 0) | (before > limit), 0.0).otherwise(before)
        excess = F.greatest(before + day["defects"] - allowed * day["units"], F.lit(0.0))
        return F.concat(done, F.array(F.struct(*(day[c].alias(c) for c in given), excess.alias("excess_defects"))))

    start = F.array().cast("array<struct<shift_date:date,units:bigint,defects:bigint,excess_defects:double>>")
    carried = histories.select("machine_id", "usual_rate", F.inline(F.aggregate("days", start, carry)))
    return carried.select(
        "machine_id",
        "shift_date",
        "units",
        "defects",
        "usual_rate",
        "excess_defects",
        (F.col("excess_defects") > limit).alias("warning"),
    )


def failures_after_incidents(production: DataFrame, incidents: DataFrame, days: int = 7) -> DataFrame:
    """Per incident type: how often its machines fail in the ``days`` days that follow.

    Each record counts once per type, however many incidents precede it.  ``usual_rate``
    is the machines' failure rate over their whole history, weighted as the records are;
    a ``lift`` above 1 means that failures follow such incidents more often than usual.
    """
    current = current_production_records(
        production.select("production_id", "logged_at", "machine_id", "shift_date", "failure_type")
    )
    machine_days = (
        current.where(F.col("machine_id").isNotNull())
        .groupBy(machine_key().alias("machine_key"), "shift_date")
        .agg(F.count(F.lit(1)).alias("records"), F.count_if(_failed()).alias("failures"))
    )
    usual = machine_days.groupBy("machine_key").agg(
        (F.sum("failures") / F.sum("records")).alias("machine_rate")
    )
    reports = current_incidents(
        incidents.select("incident_id", "submitted_at", "machine_id", "shift_date", "incident_type")
    )
    by_day = reports.groupBy("incident_type", machine_key().alias("machine_key"), "shift_date").agg(
        F.count(F.lit(1)).alias("incidents")
    )
    following = by_day.where(F.col("machine_key").isNotNull()).select(
        "incident_type",
        "machine_key",
        F.explode(F.sequence(F.date_add("shift_date", 1), F.date_add("shift_date", days))).alias("shift_date"),
    )
    followed = (
        following.distinct()
        .join(machine_days, ["machine_key", "shift_date"])
        .join(usual, "machine_key")
        .groupBy("incident_type")
        .agg(
            F.sum("records").alias("records"),
            F.sum("failures").alias("failures"),
            F.sum(F.col("records") * F.col("machine_rate")).alias("expected"),
        )
    )
    counts = (
        by_day.select("incident_type", "incidents")
        .unionByName(followed, allowMissingColumns=True)
        .groupBy("incident_type")
        .agg(
            *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("incidents", "records", "failures")),
            F.sum("expected").alias("expected"),
        )
    )
    return (
        counts.withColumn("failure_rate", m.safe_divide(F.col("failures"), F.col("records")))
        .withColumn("usual_rate", m.safe_divide(F.col("expected"), F.col("records")))
        .withColumn("lift", m.safe_divide(F.col("failure_rate"), F.col("usual_rate")))
        .drop("expected")
    )


_CURRENT = """
WITH RECURSIVE production AS (
  SELECT *, upper(trim(machine_id)) AS machine_key, COALESCE(failure_type <> '', FALSE) AS failed
  FROM production_records
  QUALIFY ROW_NUMBER() OVER (PARTITION BY production_id ORDER BY logged_at DESC) = 1
)"""

MACHINE_RELIABILITY_SQL = f"""
{_CURRENT}
SELECT machine_id, COUNT(*) FILTER (WHERE failed) AS failures, COALESCE(SUM(run_time_min), 0) AS run_time_min,
       COALESCE(SUM(run_time_min), 0) / NULLIF(COUNT(*) FILTER (WHERE failed), 0) AS mtbf_min,
       AVG(downtime_min) FILTER (WHERE failed) AS mttr_min
FROM production WHERE machine_id IN (SELECT machine_id FROM machine_registry)
GROUP BY machine_id ORDER BY mtbf_min NULLS LAST
"""

FAILURE_EPISODES_SQL = f"""
{_CURRENT}, shifts AS (
  SELECT machine_key, shift_date, shift, COUNT(*) FILTER (WHERE failed) AS failures,
         COALESCE(SUM(downtime_min), 0) AS downtime_min
  FROM production WHERE machine_key IS NOT NULL AND shift IN ('Day', 'Night') GROUP BY ALL
), numbered AS (
  SELECT *, COUNT(*) FILTER (WHERE failures = 0) OVER (PARTITION BY machine_key ORDER BY shift_date, shift) AS episode
  FROM shifts
), types AS (
  SELECT n.machine_key, n.episode, list_sort(list(DISTINCT p.failure_type)) AS failure_types
  FROM numbered n JOIN production p USING (machine_key, shift_date, shift)
  WHERE p.failed GROUP BY ALL
)
SELECT machine_key AS machine_id, MIN(shift_date) AS start_date, arg_min(shift, (shift_date, shift)) AS start_shift,
       MAX(shift_date) AS end_date, arg_max(shift, (shift_date, shift)) AS end_shift, COUNT(*) AS shifts,
       CAST(SUM(failures) AS BIGINT) AS failures, SUM(downtime_min) AS downtime_min, ANY_VALUE(t.failure_types) AS failure_types
FROM numbered n JOIN types t USING (machine_key, episode)
WHERE failures > 0 GROUP BY machine_key, episode
"""

DEFECT_RATE_WARNINGS_SQL = f"""
{_CURRENT}, days AS (
  SELECT machine_key, shift_date, CAST(COALESCE(SUM(units_produced), 0) AS BIGINT) AS units,
         CAST(COALESCE(SUM(defects), 0) AS BIGINT) AS defects
  FROM production WHERE machine_key IS NOT NULL GROUP BY ALL
), numbered AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY machine_key ORDER BY shift_date) AS n,
         COALESCE(SUM(defects) OVER (PARTITION BY machine_key)
                  / NULLIF(SUM(units) OVER (PARTITION BY machine_key), 0), 0) AS usual_rate
  FROM days
), carried AS (
  SELECT *, GREATEST(defects - 1.5 * usual_rate * units, 0) AS excess_defects FROM numbered WHERE n = 1
  UNION ALL
  SELECT d.*, GREATEST(CASE WHEN c.excess_defects > 10 THEN 0 ELSE c.excess_defects END
                       + d.defects - 1.5 * d.usual_rate * d.units, 0)
  FROM carried c JOIN numbered d ON d.machine_key = c.machine_key AND d.n = c.n + 1
)
SELECT machine_key AS machine_id, shift_date, units, defects, usual_rate, excess_defects,
       excess_defects > 10 AS warning
FROM carried
"""

FAILURES_AFTER_INCIDENTS_SQL = f"""
{_CURRENT}, incidents AS (
  SELECT *, upper(trim(machine_id)) AS machine_key FROM shift_incidents
  QUALIFY ROW_NUMBER() OVER (PARTITION BY incident_id ORDER BY submitted_at DESC) = 1
), rates AS (
  SELECT machine_key, AVG(CAST(failed AS INTEGER)) AS machine_rate FROM production GROUP BY machine_key
), followed AS (
  SELECT i.incident_type, COUNT(*) AS records, COUNT(*) FILTER (WHERE p.failed) AS failures,
         AVG(r.machine_rate) AS usual_rate
  FROM (SELECT DISTINCT incident_type FROM incidents) i, production p JOIN rates r USING (machine_key)
  WHERE EXISTS (SELECT 1 FROM incidents x WHERE x.incident_type = i.incident_type
                AND x.machine_key = p.machine_key AND p.shift_date - x.shift_date BETWEEN 1 AND 7)
  GROUP BY i.incident_type
)
SELECT t.incident_type, t.incidents, COALESCE(f.records, 0) AS records, COALESCE(f.failures, 0) AS failures,
       f.failures / f.records AS failure_rate, f.usual_rate,
       f.failures / f.records / NULLIF(f.usual_rate, 0) AS lift
FROM (SELECT incident_type, COUNT(*) AS incidents FROM incidents GROUP BY 1) t
LEFT JOIN followed f USING (incident_type)
"""
