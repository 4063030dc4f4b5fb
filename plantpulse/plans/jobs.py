"""Runnable jobs: each takes a session and the folder holding the plant tables
(``<folder>/<table>.parquet``) and returns the job's result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.functions import calendar
from plantpulse.operators import (
    checks,
    dashboard,
    downtime,
    enrich,
    failure_risk,
    incidents,
    machine_ids,
    monthly,
    prepare,
    profile,
    reliability,
    reports,
    row_kpis,
    versions,
)
from plantpulse.plans import refresh
from plantpulse.session import checkpoint_dir, work_path
from plantpulse.sources import star_schema, writers
from plantpulse.tables import open_tables

# The star schema's folder under the session's shared folder.
STAR_FOLDER = "plantpulse-star"


def oee_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Plant-wide A, P, Q and OEE percentages from summed minutes and units."""
    return reports.oee_scorecard(open_tables(spark, folder).production)


def oee_by_machine_month(spark: SparkSession, folder: str) -> DataFrame:
    """KPIs and totals per registered machine and calendar month (4-dp fractions)."""
    t = open_tables(spark, folder)
    return reports.oee_by_machine_month(t.production, t.machines)


def top_downtime_machines(spark: SparkSession, folder: str) -> DataFrame:
    """The ``n`` machines with the most (rounded) downtime; ties by machine id."""
    t = open_tables(spark, folder)
    return reports.top_downtime_machines(t.production, t.machines)


def top_downtime_machines_loader(spark: SparkSession, folder: str) -> DataFrame:
    """Short top-five downtime report: machine, section, downtime, share."""
    t = open_tables(spark, folder)
    return reports.top_downtime_machines_loader(t.production, t.machines)


def weekly_defect_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Defects and units per (year, ISO week) with the first date seen."""
    return reports.weekly_defect_trend(open_tables(spark, folder).production)


def shift_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Day against Night: records, average downtime, units, defects and OEE."""
    return reports.shift_comparison(open_tables(spark, folder).production)


def shift_comparison_loader(spark: SparkSession, folder: str) -> DataFrame:
    """Short shift comparison: records, average downtime and units per shift."""
    return reports.shift_comparison_loader(open_tables(spark, folder).production)


def failure_pareto(spark: SparkSession, folder: str) -> DataFrame:
    """Failure types by count; tied counts share a cumulative share."""
    return reports.failure_pareto(open_tables(spark, folder).production)


def failure_pareto_running(spark: SparkSession, folder: str) -> DataFrame:
    """Loader's Pareto: row-by-row running share, whole percents, halves to even."""
    return reports.failure_pareto_running(open_tables(spark, folder).production)


def machine_month_report(spark: SparkSession, folder: str) -> DataFrame:
    """The view's KPIs per machine and month as 1-dp percentages of the 4-dp values."""
    t = open_tables(spark, folder)
    return reports.machine_month_report(t.production, t.machines)


def machine_shift_failure_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Records, downtime and defects per machine, shift and failure type (long form)."""
    t = open_tables(spark, folder)
    return reports.machine_shift_failure_matrix(t.production, t.machines)


def monthly_oee_change(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly OEE % and its change against the previous month with production."""
    return reports.monthly_oee_change(open_tables(spark, folder).production)


def plant_section_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per plant section: machines with production, totals, rates and OEE."""
    t = open_tables(spark, folder)
    return reports.plant_section_summary(t.production, t.machines)


def downtime_by_machine(spark: SparkSession, folder: str) -> DataFrame:
    """Total downtime per non-null machine id (exact ids), smallest first."""
    return reports.downtime_by_machine(open_tables(spark, folder).production)


def star_join(spark: SparkSession, folder: str) -> DataFrame:
    """Production rows with machine and calendar attributes; unknown machines drop."""
    t = open_tables(spark, folder)
    return prepare.star_join(t.production_raw, t.machines)


def slice_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Production rows meeting every given slicer, columns unchanged."""
    t = open_tables(spark, folder)
    return prepare.slice_fact(t.production_raw, t.machines)


def row_oee(spark: SparkSession, folder: str) -> DataFrame:
    """Row-level KPIs of every production record, keyed by id and log time."""
    return prepare.row_oee(open_tables(spark, folder).production)


def kpis_by_grain(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard measures grouped by any star-join columns (nulls group)."""
    t = open_tables(spark, folder)
    return dashboard.kpis_by_grain(t.production, t.machines)


def executive_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row: OEE with target and colour band, A, P, Q, units and failures."""
    t = open_tables(spark, folder)
    return dashboard.executive_summary(t.production, t.machines)


def monthly_kpi_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Availability, performance and quality per calendar month with rows."""
    t = open_tables(spark, folder)
    return dashboard.monthly_kpi_trend(t.production, t.machines)


def downtime_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Downtime share per machine, largest first, flagged above ``threshold``."""
    t = open_tables(spark, folder)
    return dashboard.downtime_alerts(t.production, t.machines)


def defect_rate_trendline(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly defect rate with an ordinary least-squares line over month index."""
    t = open_tables(spark, folder)
    return dashboard.defect_rate_trendline(t.production, t.machines)


def failure_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Machine x shift rows, failure-type columns: record count and downtime share."""
    t = open_tables(spark, folder)
    return dashboard.failure_pivot(t.production, t.machines)


def oee_decomposition(spark: SparkSession, folder: str) -> DataFrame:
    """OEE at every node of the drill path, each from its own sums (a rollup)."""
    t = open_tables(spark, folder)
    return dashboard.oee_decomposition(t.production, t.machines)


def monthly_failure_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Failure counts by calendar month and failure type (stacked bars)."""
    t = open_tables(spark, folder)
    return dashboard.monthly_failure_mix(t.production, t.machines)


def mom_oee_change(spark: SparkSession, folder: str) -> DataFrame:
    """Month-over-month OEE change against the calendar month before."""
    t = open_tables(spark, folder)
    return dashboard.mom_oee_change(t.production, t.machines)


def kpi_targets(spark: SparkSession, folder: str) -> DataFrame:
    """The seven plant KPIs against their targets, with a met/missed flag."""
    t = open_tables(spark, folder)
    return dashboard.kpi_targets(t.production, t.machines)


def mean_oee_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Means of the four row KPIs with unit and defect totals and defect rate."""
    return row_kpis.mean_oee_summary(open_tables(spark, folder).production)


def mean_oee_by_machine(spark: SparkSession, folder: str) -> DataFrame:
    """Mean row OEE per machine against the plant mean and the 85% target."""
    return row_kpis.mean_oee_by_machine(open_tables(spark, folder).production)


def mean_oee_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Mean row OEE per calendar month with records."""
    return row_kpis.mean_oee_by_month(open_tables(spark, folder).production)


def resample_weekly_defects(spark: SparkSession, folder: str) -> DataFrame:
    """Defects, units and rate per Monday-Sunday week labelled by its Sunday."""
    return row_kpis.resample_weekly_defects(open_tables(spark, folder).production)


def oee_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Forty-bin histograms and means of the four clipped row KPIs."""
    return row_kpis.oee_histograms(open_tables(spark, folder).production)


def profile_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Each column's position, SQL type, null count and the table's row count."""
    return profile.profile_columns(open_tables(spark, folder).sensors)


def describe_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max, rounded to 2 dp."""
    return profile.describe_numeric(open_tables(spark, folder).sensors)


def approx_describe_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """As ``describe_numeric`` with sketch quartiles, unrounded: for very large tables."""
    return profile.approx_describe_numeric(open_tables(spark, folder).sensors)


def duplicate_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rows beyond the first of each set of fully equal rows, per table."""
    t = open_tables(spark, folder)
    return profile.duplicate_row_count(
        {"sensor_readings": t.sensors, "production_records": t.production_raw}
    )


def value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Non-null value frequencies of categorical columns, exact comparison."""
    t = open_tables(spark, folder)
    return profile.value_counts(
        {
            ("sensor_readings", "product_type"): t.sensors,
            ("production_records", "shift"): t.production_raw,
            ("shift_incidents", "severity"): t.incidents,
        }
    )


def failure_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of readings with the overall failure flag, in percent."""
    return profile.failure_rate(open_tables(spark, folder).sensors)


def sensor_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Forty-bin equal-width histograms and means of the five sensor columns."""
    return profile.sensor_histograms(open_tables(spark, folder).sensors)


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of every pair below the diagonal, over pairwise non-null rows."""
    return profile.correlation_matrix(open_tables(spark, folder).sensors)


def failure_flag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Readings carrying each failure-mode flag (a reading may count under several)."""
    return profile.failure_flag_counts(open_tables(spark, folder).sensors)


def iqr_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Values strictly outside the exact interquartile fences, counted, never removed."""
    return profile.iqr_outliers(open_tables(spark, folder).sensors)


def approx_iqr_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """As ``iqr_outliers`` with sketch quartiles, for tables too large for exact ones."""
    return profile.approx_iqr_outliers(open_tables(spark, folder).sensors)


def production_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Records, distinct machine ids (exact), first and last shift dates."""
    return profile.production_coverage(open_tables(spark, folder).production_raw)


def incident_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Reports and distinct incident types per severity, plus a total row."""
    return profile.incident_summary(open_tables(spark, folder).incidents)


def validate_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Rows without a machine id and rows with negative downtime."""
    return checks.validate_fact(open_tables(spark, folder).production_raw)


def check_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Violations of declared primary keys, NOT NULL columns and the machine foreign key."""
    t = open_tables(spark, folder)
    return checks.check_constraints(t.production_raw, t.machines)


def current_production_records(spark: SparkSession, folder: str) -> DataFrame:
    """The latest logged version of every production_id, columns as given."""
    return versions.current_production_records(open_tables(spark, folder).production_raw)


def quarantine_production_records(spark: SparkSession, folder: str) -> DataFrame:
    """Writes sound and quarantined records under the session's shared folder."""
    t = open_tables(spark, folder)
    out = work_path(spark, "quarantine")
    return versions.quarantine_production_records(spark, t.production_raw, t.machines, out)


def incident_downtime_by_machine_month(spark: SparkSession, folder: str) -> DataFrame:
    """Reported incident minutes next to recorded downtime per machine and month."""
    t = open_tables(spark, folder)
    return incidents.incident_downtime_by_machine_month(t.production_raw, t.incidents)


def incident_log_import(spark: SparkSession, folder: str) -> DataFrame:
    """Export incidents as CSV in date order, write their summary, return the export."""
    t = open_tables(spark, folder)
    out = work_path(spark, "incident-log")
    writers.export_incidents(t.incidents, f"{out}/shift_incident_log")
    exported = writers.read_exported_incidents(spark, f"{out}/shift_incident_log")
    profile.incident_summary(exported).write.parquet(f"{out}/incident_summary")
    # Reading a folder does not keep the order of its files, so sort again.
    return exported.orderBy("shift_date", "incident_id")


def build_dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """One row per calendar day from ``start`` to ``end`` inclusive."""
    return calendar.build_dim_date(spark, production=open_tables(spark, folder).production_raw)


def read_sensor_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Controller readings read by their fixed schema."""
    return open_tables(spark, folder).sensors


def read_production_records(spark: SparkSession, folder: str) -> DataFrame:
    """Production records read by their fixed schema, empty failure types as NULL."""
    return open_tables(spark, folder).production


def read_machine_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Machine registry rows exactly as stored."""
    return open_tables(spark, folder).machines


def load_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Full refresh of the star schema under the session's shared folder.

    Each run replaces the one before for readers of the star schema's folder.  The row
    counts of the load are returned; its checks lie beside the tables.
    """
    t = open_tables(spark, folder)
    result = star_schema.load_star_schema(
        spark, t.production, t.machines, f"{checkpoint_dir(spark)}/{STAR_FOLDER}"
    )
    return result.row_counts


def first_failure_type(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading's id and first failure type (copies included)."""
    return enrich.first_failure_types(open_tables(spark, folder).sensors)


def enrich_sensor_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich readings into production records, export them and the machine table."""
    t = open_tables(spark, folder)
    out = work_path(spark, "enrich")
    return refresh.enrich_and_export(spark, t.path("sensor_readings"), out)


def end_to_end_oee_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Readings -> enriched records -> star schema -> every report."""
    return refresh.end_to_end_oee_refresh(
        spark, open_tables(spark, folder).path("sensor_readings"), work_path(spark, "oee-refresh")
    )


def loader_sample_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Load the star schema, then run the loader's four sample reports on it."""
    t = open_tables(spark, folder)
    return refresh.loader_sample_reports(
        spark, t.production, t.machines, work_path(spark, "loader")
    )


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Every dataset behind the dashboard pages, under the chosen slicers."""
    t = open_tables(spark, folder)
    return refresh.dashboard_refresh(
        spark, t.production, t.machines, work_path(spark, "dashboard")
    )


def sensor_profile_report(spark: SparkSession, folder: str) -> DataFrame:
    """Schema, nulls, duplicates, statistics, frequencies, failure rate, histograms,"""
    return refresh.sensor_profile_report(
        spark, open_tables(spark, folder).sensors, work_path(spark, "sensor-profile")
    )


def report_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard calendar (Monday-first weeks) spanning the production dates."""
    bounds = open_tables(spark, folder).production_raw.agg(
        F.min("shift_date").alias("a"), F.max("shift_date").alias("b")
    ).first()
    if bounds["a"] is None:
        return calendar.build_report_calendar(spark, "1970-01-01", 0)
    n_days = (bounds["b"] - bounds["a"]).days + 1
    return calendar.build_report_calendar(spark, bounds["a"], n_days)


def current_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Latest submission of every incident report (batch form of the incident feed)."""
    return incidents.current_incidents(open_tables(spark, folder).incidents)


def incident_severity_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Current incident reports per calendar month and normalised severity."""
    return incidents.incident_severity_trend(open_tables(spark, folder).incidents)


def oee_by_product_variant(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich the readings, then compare OEE across product variants."""
    return enrich.oee_by_product_variant(enrich.production_figures(open_tables(spark, folder).sensors))


def oee_band_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Machines per calendar month in each OEE colour band (Green, Yellow, Red)."""
    t = open_tables(spark, folder)
    return dashboard.oee_band_counts(t.production, t.machines)


def failure_modes_by_variant(spark: SparkSession, folder: str) -> DataFrame:
    """Failure rate and failure-mode counts per product variant, each reading once."""
    return profile.failure_modes_by_variant(open_tables(spark, folder).sensors)


def failure_risk_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Failure probability of every reading; keeps the model and its held-out quality."""
    sensors = open_tables(spark, folder).sensors
    return failure_risk.failure_risk_scores(spark, sensors, work_path(spark, "failure-risk"))


def unreported_downtime(spark: SparkSession, folder: str) -> DataFrame:
    """Current records with alarming downtime and no incident report."""
    t = open_tables(spark, folder)
    return downtime.unreported_downtime(t.production_raw, t.incidents)


def downtime_by_incident_type(spark: SparkSession, folder: str) -> DataFrame:
    """Recorded downtime shared out among the incident types reported for it."""
    t = open_tables(spark, folder)
    return downtime.downtime_by_incident_type(t.production_raw, t.incidents)


def downtime_by_failure_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Downtime per machine type and failure type, the costliest first."""
    t = open_tables(spark, folder)
    return downtime.downtime_by_failure_mode(t.production, t.machines)


def machine_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """Running time between failures and downtime per failure, least reliable first."""
    t = open_tables(spark, folder)
    return reliability.machine_reliability(t.production_raw, t.machines)


def failure_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Unbroken runs of failing shifts per machine, with their length and downtime."""
    return reliability.failure_episodes(open_tables(spark, folder).production_raw)


def defect_rate_warnings(spark: SparkSession, folder: str) -> DataFrame:
    """Excess defects carried along each machine's days, with warnings."""
    return reliability.defect_rate_warnings(open_tables(spark, folder).production_raw)


def failures_after_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Failure rate in the week after each type of incident against the usual rate."""
    t = open_tables(spark, folder)
    return reliability.failures_after_incidents(t.production_raw, t.incidents)


def machine_id_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Ids that match no registered machine and their repairs; writes both repaired logs."""
    t = open_tables(spark, folder)
    logs = (t.production_raw, t.incidents)
    machine_ids.write_repaired_logs(spark, *logs, t.machines, work_path(spark, "repaired-logs"))
    return machine_ids.machine_id_repairs(*logs, t.machines)


def kpi_target_review(spark: SparkSession, folder: str) -> DataFrame:
    """Every KPI against its target, for each month, plant section and machine type."""
    t = open_tables(spark, folder)
    return monthly.kpi_target_review(t.production, t.machines)


def oee_change_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Each section's monthly change of OEE, split into the parts of its three factors."""
    t = open_tables(spark, folder)
    return monthly.oee_change_drivers(t.production, t.machines)


def monthly_oee_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's OEE when it was closed, and as it stands now."""
    return monthly.monthly_oee_restatement(open_tables(spark, folder).production_raw)
