"""Composed refresh jobs: enrichment with export, the whole OEE chain, the
loader's sample reports, the dashboard datasets and the sensor profile.

Every dataset is written as its own table under the job's output folder and
the job returns one summary row per dataset (name and row count), read back
from what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plantpulse.functions.calendar import build_report_calendar
from plantpulse.operators import dashboard, enrich, profile, reports, row_kpis
from plantpulse.operators.prepare import Slicers, slice_fact, with_downtime_pct
from plantpulse.sources import readers, star_schema, writers

ENRICHED_SCHEMA = (
    "udi bigint, product_id string, product_type string, machine_id string, shift_date date,"
    " shift string, planned_time_min double, run_time_min double, downtime_min double,"
    " units_produced bigint, defects bigint, failure_type string, air_temp_k double,"
    " process_temp_k double, rotational_speed_rpm bigint, torque_nm double, tool_wear_min bigint,"
    " availability double, performance double, quality double, oee double"
)


def write_datasets(spark: SparkSession, datasets: dict[str, DataFrame], out: str) -> DataFrame:
    """Write each dataset to ``out/<name>`` and summarise row counts."""
    summary = []
    for name, df in datasets.items():
        path = f"{out.rstrip('/')}/{name}"
        df.write.parquet(path)
        summary.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(summary, "dataset string, row_count bigint")


def enrich_and_export(spark: SparkSession, sensor_path: str, out: str, fmt: str = "parquet") -> DataFrame:
    """Read readings by explicit schema, enrich, export records and machine table.

    The records are exported as CSV ordered by shift_date then machine_id; the
    machine table used for the mapping is written beside them.  Returns the
    exported records read back with their explicit schema.
    """
    sensors = readers.read_sensor_readings(spark, sensor_path, fmt=fmt)
    enriched = enrich.enrich_production(sensors)
    root = out.rstrip("/")
    writers.export_production(enriched, f"{root}/cleaned_production")
    writers.export_machines(enrich.plant_machines(spark), f"{root}/dim_machine")
    names = [part.split()[0] for part in ENRICHED_SCHEMA.split(",")]
    text = readers.read_csv_text(spark, f"{root}/cleaned_production", names)
    return readers.convert_text(text, StructType.fromDDL(ENRICHED_SCHEMA))


def end_to_end_oee_refresh(spark: SparkSession, sensor_path: str, out: str) -> DataFrame:
    """Readings -> enriched records -> star schema -> every report.

    The reports roll up one written pre-aggregate of the fact (the report
    cube), so the fact is scanned once for all of them.
    """
    root = out.rstrip("/")
    enriched = enrich_and_export(spark, sensor_path, f"{root}/enriched")
    records = enrich.to_production_records(enriched)
    machines = enrich.plant_machines(spark)
    # The export is in date order.
    star_schema.load_star_schema(spark, records, machines, f"{root}/star", by_date=True)
    star = star_schema.open_star_schema(spark, f"{root}/star")
    fact, dims = star.fact, star.machines
    # One scan of the fact feeds every report: pre-aggregate, write, roll up.
    reports.report_cube(fact).write.parquet(f"{root}/report_cube")
    cube, w = spark.read.parquet(f"{root}/report_cube"), reports.CUBE_WEIGHT
    datasets = {
        "oee_by_machine_month": reports.oee_by_machine_month(cube, dims, w),
        "oee_scorecard": reports.oee_scorecard(cube),
        "top_downtime_machines": reports.top_downtime_machines(cube, dims, weight=w),
        "weekly_defect_trend": reports.weekly_defect_trend(cube),
        "shift_comparison": reports.shift_comparison(cube, w),
        "failure_pareto": reports.failure_pareto(cube, w),
        "machine_month_report": reports.machine_month_report(cube, dims, w),
        "machine_shift_failure_matrix": reports.machine_shift_failure_matrix(cube, dims, w),
        "monthly_oee_change": reports.monthly_oee_change(cube),
        "plant_section_summary": reports.plant_section_summary(cube, dims),
        "failure_pareto_running": reports.failure_pareto_running(cube, w),
        "downtime_by_machine": reports.downtime_by_machine(cube),
        # Row-level summaries need the single records.
        "mean_oee_summary": row_kpis.mean_oee_summary(fact),
        "mean_oee_by_machine": row_kpis.mean_oee_by_machine(fact),
        "mean_oee_by_month": row_kpis.mean_oee_by_month(fact),
        "resample_weekly_defects": row_kpis.resample_weekly_defects(fact),
        "oee_histograms": row_kpis.oee_histograms(fact),
    }
    return write_datasets(spark, datasets, f"{root}/reports")


def _as_lines(name: str, df: DataFrame) -> DataFrame:
    return df.select(
        F.lit(name).alias("report"),
        F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("content"),
    )


def loader_sample_reports(
    spark: SparkSession, production: DataFrame, machines: DataFrame, out: str
) -> DataFrame:
    """Load the star schema, then run the loader's four sample reports on it.

    Returns every report row as (report, JSON content).
    """
    root = out.rstrip("/")
    star_schema.load_star_schema(spark, production, machines, f"{root}/star")
    star = star_schema.open_star_schema(spark, f"{root}/star")
    reports.report_cube(star.fact).write.parquet(f"{root}/report_cube")
    cube, w = spark.read.parquet(f"{root}/report_cube"), reports.CUBE_WEIGHT
    samples = {
        "oee_scorecard": reports.oee_scorecard(cube),
        "top_downtime_machines": reports.top_downtime_machines_loader(cube, star.machines, weight=w),
        "shift_comparison": reports.shift_comparison_loader(cube, w),
        "failure_pareto": reports.failure_pareto_running(cube, w),
    }
    out_df = None
    for name, df in samples.items():
        lines = _as_lines(name, df)
        out_df = lines if out_df is None else out_df.unionByName(lines)
    return out_df


def dashboard_refresh(
    spark: SparkSession,
    production: DataFrame,
    machines: DataFrame,
    out: str,
    slicers: Slicers | None = None,
) -> DataFrame:
    """Every dataset behind the dashboard pages, under the chosen slicers.

    The fact is scanned once: the kept rows are pre-aggregated into the
    production cube (one cell per day, machine, shift and failure type), which
    is written first and read back as the source of every other dataset.
    """
    root = out.rstrip("/")
    s = slicers or Slicers()
    dashboard.production_cube(production, machines, s).write.parquet(
        f"{root}/production_cube"
    )
    cube = spark.read.parquet(f"{root}/production_cube")
    bounds = production.agg(F.min("shift_date").alias("a"), F.max("shift_date").alias("b")).first()
    n_days = 0 if bounds["a"] is None else (bounds["b"] - bounds["a"]).days + 1
    start = bounds["a"] if bounds["a"] is not None else "1970-01-01"
    datasets = {
        "cleaned_fact": with_downtime_pct(slice_fact(production, machines, s)),
        "calendar": build_report_calendar(spark, start, n_days),
        "measures": dashboard.kpis_by_grain(None, None, slicers=s, cube=cube),
        "executive_summary": dashboard.executive_summary(None, None, s, cube=cube),
        "monthly_kpi_trend": dashboard.monthly_kpi_trend(None, None, s, cube=cube),
        "downtime_alerts": dashboard.downtime_alerts(None, None, slicers=s, cube=cube),
        "defect_rate_trendline": dashboard.defect_rate_trendline(None, None, s, cube=cube),
        "mom_oee_change": dashboard.mom_oee_change(None, None, s, cube=cube),
        "failure_pivot": dashboard.failure_pivot(None, None, s, cube=cube),
        "oee_decomposition": dashboard.oee_decomposition(None, None, slicers=s, cube=cube),
        "monthly_failure_mix": dashboard.monthly_failure_mix(None, None, s, cube=cube),
        "kpi_targets": dashboard.kpi_targets(None, None, s, cube=cube),
    }
    summary = write_datasets(spark, datasets, root)
    cube_rows = spark.createDataFrame([("production_cube", cube.count())], summary.schema)
    return cube_rows.unionByName(summary)


def sensor_profile_report(spark: SparkSession, sensors: DataFrame, out: str) -> DataFrame:
    """Schema, nulls, duplicates, statistics, frequencies, failure rate, histograms,
    correlations, failure modes and outliers of the raw readings.

    Column statistics and exact quartiles are computed once and shared by the
    describe, histogram and outlier sections.
    """
    columns = profile.SENSOR_NUMERIC_COLUMNS
    stats_rows = profile.column_statistics(sensors, columns)
    quartiles = profile.exact_quartiles(sensors, columns, stats_rows)
    datasets = {
        "profile_columns": profile.profile_columns(sensors),
        "duplicate_rows": profile.duplicate_row_count({"sensor_readings": sensors}),
        "describe_numeric": profile.describe_numeric(sensors, columns, stats_rows, quartiles),
        "product_type_counts": profile.value_counts({("sensor_readings", "product_type"): sensors}),
        "failure_rate": profile.failure_rate(sensors),
        "sensor_histograms": profile.sensor_histograms(sensors, stats_rows=stats_rows),
        "correlation_matrix": profile.correlation_matrix(sensors),
        "failure_flag_counts": profile.failure_flag_counts(sensors),
        "iqr_outliers": profile.iqr_outliers(sensors, quartiles=quartiles),
    }
    return write_datasets(spark, datasets, out)


def _loader_reports_sql() -> str:
    parts = [
        ("oee_scorecard", reports.OEE_SCORECARD_SQL),
        ("top_downtime_machines", reports.TOP_DOWNTIME_MACHINES_LOADER_SQL),
        ("shift_comparison", reports.SHIFT_COMPARISON_LOADER_SQL),
        ("failure_pareto", reports.FAILURE_PARETO_RUNNING_SQL),
    ]
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS report, CAST(to_json(t) AS VARCHAR) AS content FROM ({sql}) t"
        for name, sql in parts
    )


# The loader's sample reports as JSON lines, in SQL (DuckDB dialect).
LOADER_SAMPLE_REPORTS_SQL = _loader_reports_sql()


# Row counts of the sensor profile sections, in SQL (DuckDB dialect).
SENSOR_PROFILE_REPORT_SQL = f"""
SELECT * FROM (VALUES
  ('profile_columns', {len(profile.SENSOR_NUMERIC_COLUMNS) + 2}),
  ('duplicate_rows', 1),
  ('describe_numeric', {len(profile.SENSOR_NUMERIC_COLUMNS)}),
  ('product_type_counts', (SELECT COUNT(DISTINCT product_type) FROM sensor_readings)),
  ('failure_rate', 1),
  ('sensor_histograms', {len(profile.SENSOR_COLUMNS) * 40}),
  ('correlation_matrix', {len(profile.CORRELATION_COLUMNS) * (len(profile.CORRELATION_COLUMNS) - 1) // 2}),
  ('failure_flag_counts', 5),
  ('iqr_outliers', {len(profile.SENSOR_COLUMNS)})
) AS t(dataset, row_count)
"""

_STAR_SQL = """(SELECT p.* REPLACE (NULLIF(p.failure_type, '') AS failure_type), d.machine_type, d.line,
  d.plant_section FROM production_records p JOIN (SELECT machine_id, MIN(machine_type) AS machine_type,
  MIN(line) AS line, MIN(plant_section) AS plant_section FROM machine_registry
  WHERE machine_id IS NOT NULL GROUP BY machine_id) d ON p.machine_id = d.machine_id)"""

# Row counts of the dashboard datasets (no slicers), in SQL (DuckDB dialect).
DASHBOARD_REFRESH_SQL = f"""
SELECT * FROM (VALUES
  ('production_cube', (SELECT COUNT(*) FROM (SELECT DISTINCT shift_date, machine_id, shift, failure_type FROM {_STAR_SQL}))),
  ('cleaned_fact', (SELECT COUNT(*) FROM production_records)),
  ('calendar', (SELECT CAST(MAX(shift_date) - MIN(shift_date) + 1 AS BIGINT) FROM production_records)),
  ('measures', (SELECT COUNT(*) FROM (SELECT DISTINCT plant_section, machine_type FROM {_STAR_SQL}))),
  ('executive_summary', 1),
  ('monthly_kpi_trend', (SELECT COUNT(DISTINCT date_trunc('month', shift_date)) FROM {_STAR_SQL})),
  ('downtime_alerts', (SELECT COUNT(DISTINCT machine_id) FROM {_STAR_SQL})),
  ('defect_rate_trendline', (SELECT COUNT(DISTINCT date_trunc('month', shift_date)) FROM {_STAR_SQL})),
  ('mom_oee_change', (SELECT COUNT(DISTINCT date_trunc('month', shift_date)) FROM {_STAR_SQL})),
  ('failure_pivot', (SELECT COUNT(*) FROM (SELECT DISTINCT machine_id, shift FROM {_STAR_SQL}))),
  ('oee_decomposition', (SELECT COUNT(*) FROM (SELECT 1 FROM {_STAR_SQL} s
      GROUP BY ROLLUP (plant_section, line, machine_id, shift)))),
  ('monthly_failure_mix', (SELECT COUNT(*) FROM (SELECT DISTINCT date_trunc('month', shift_date), failure_type
      FROM {_STAR_SQL} WHERE failure_type IS NOT NULL))),
  ('kpi_targets', 7)
) AS t(dataset, row_count)
"""
