"""Small inputs with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from plantpulse.functions import measures
from plantpulse.functions.indexing import dense_index
from plantpulse.operators import dashboard, profile
from plantpulse.operators.prepare import Slicers
from plantpulse.schemas import MACHINE_REGISTRY, PRODUCTION_RECORDS, SENSOR_CSV_HEADERS, SHIFT_INCIDENTS
from plantpulse.sources import readers, star_schema


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def table(spark, schema, rows: list[dict]):
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def production(spark, rows: list[tuple]):
    """Records from (machine, date, run minutes, units), with 100 planned minutes each."""
    return table(
        spark,
        PRODUCTION_RECORDS,
        [
            {
                "production_id": i,
                "machine_id": machine,
                "shift_date": day(date),
                "shift": "Day",
                "planned_time_min": 100.0,
                "run_time_min": run,
                "downtime_min": 100.0 - run,
                "units_produced": units,
                "defects": 0,
            }
            for i, (machine, date, run, units) in enumerate(rows)
        ],
    )


@pytest.fixture(scope="module")
def machines(spark):
    rows = [{"machine_id": m, "machine_type": "Press", "line": "L1", "plant_section": s} for m, s in (("M1", "A"), ("M2", "B"))]
    return table(spark, MACHINE_REGISTRY, rows)


def test_minutes_count_in_full(spark):
    def total(values):
        return spark.createDataFrame([(v,) for v in values], "v double").agg(measures.minutes_sum("v")).first()[0]

    assert total([0.0004] * 10_000) == pytest.approx(4.0)
    assert total([0.1, 0.2, None]) == 0.3
    assert total([1e30, 1.0]) == pytest.approx(1e30)
    assert total([None]) is None
    assert str(total([1.0, float("nan")])) == "nan"


def test_month_over_month_by_section(spark, machines):
    rows = [
        ("M1", "2023-01-10", 50.0, 25),  # OEE 0.5
        ("M1", "2023-02-10", 100.0, 50),  # OEE 1
        ("M2", "2023-01-10", 100.0, 50),
        ("M2", "2023-03-10", 50.0, 25),  # February has no rows
    ]
    got = dashboard.mom_oee_change(production(spark, rows), machines, by=["plant_section"]).collect()
    assert [tuple(r) for r in got] == [
        ("A", day("2023-01-01"), 0.5, 0.0, 0.0),
        ("A", day("2023-02-01"), 1.0, 0.5, 1.0),
        ("B", day("2023-01-01"), 1.0, 0.0, 0.0),
        ("B", day("2023-03-01"), 0.5, 0.0, 0.0),
    ]


def test_targets_of_a_date_range(spark, machines):
    rows = [("M1", "2023-01-10", 50.0, 25), ("M1", "2023-02-10", 100.0, 50), ("M1", "2023-02-20", 0.0, 0)]
    records = production(spark, rows)
    chosen = Slicers(date_from="2023-02-01", date_to="2023-02-15")
    targets = [("availability", "at_least", 0.9), ("mom_change", "above", 0.5)]
    got = dashboard.kpi_targets(records, machines, chosen, targets=targets).collect()
    # The days chosen have availability 1; February as a whole has 0.5 and OEE 0.5, as January.
    assert [tuple(r) for r in got] == [
        ("availability", 1.0, 0.9, "at_least", True),
        ("mom_change", 0.0, 0.5, "above", False),
    ]
    nothing = Slicers(date_from="2023-02-11", date_to="2023-02-12")
    assert dashboard.mom_oee_change(records, machines, nothing).count() == 0
    assert {r.kpi: r.value for r in dashboard.kpi_targets(records, machines, nothing).collect()}["mom_change"] is None


def test_month_changes_scan_the_fact_once(spark, machines, tmp_path):
    path = str(tmp_path / "fact")
    production(spark, [("M1", "2023-01-10", 50.0, 25)]).write.parquet(path)
    records = spark.read.schema(PRODUCTION_RECORDS).parquet(path)
    for job in (dashboard.mom_oee_change, dashboard.kpi_targets):
        plan = job(records, machines)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("Relation [production_id") == 1


def test_empty_tables_keep_their_rows(spark, machines):
    sensors = spark.createDataFrame([], "a double, b double, c double")
    columns = ["a", "b", "c"]
    assert [(r.column_name, r["count"], r.p50) for r in profile.describe_numeric(sensors, columns).collect()] == [
        ("a", 0, None), ("b", 0, None), ("c", 0, None),
    ]
    assert [r["count"] for r in profile.histograms(sensors, columns, bins=2).collect()] == [0] * 6
    assert [tuple(r) for r in profile.correlation_matrix(sensors, columns).collect()] == [
        ("b", "a", 0, None), ("c", "a", 0, None), ("c", "b", 0, None),
    ]
    for outliers in (profile.iqr_outliers, profile.approx_iqr_outliers):
        assert [(r.column_name, r.outlier_count, r.outlier_pct) for r in outliers(sensors, columns).collect()] == [
            ("a", 0, None), ("b", 0, None), ("c", 0, None),
        ]
    reports = table(spark, SHIFT_INCIDENTS, [])
    assert [tuple(r) for r in profile.incident_summary(reports).collect()] == [(None, True, 0, 0)]
    nodes = dashboard.oee_decomposition(production(spark, []), machines).collect()
    assert [tuple(r) for r in nodes] == [(0, None, None, None, None, 0, 0.0)]


def test_values_on_bin_edges(spark):
    """With bins a tenth wide, 0.3 lies on the edge 3 * 0.1, which is a little above 0.3."""
    values = [i / 10 for i in range(11)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    bins = profile.histograms(df, ["v"], bins=10).collect()
    for b in bins[:-1]:
        assert b["count"] == sum(b.bin_low <= v < b.bin_high for v in values)
    assert sum(b["count"] for b in bins) == 11


def test_outliers(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 4, 100)], "v double")
    # Quartiles 2 and 4, so the fences are -1 and 7.
    assert [tuple(r) for r in profile.iqr_outliers(df, ["v"]).collect()] == [("v", 2.0, 4.0, -1.0, 7.0, 1, 20.0)]


def test_profile_of_columns(spark):
    df = spark.createDataFrame([(1, None), (None, None), (3, "x")], "n bigint, s string")
    assert [tuple(r) for r in profile.profile_columns(df).collect()] == [
        ("n", 1, "bigint", 1, 3),
        ("s", 2, "string", 2, 3),
    ]


def test_dense_index(spark):
    df = spark.range(1000).select((F.col("id") * 7 % 1000 * 3).alias("k")).repartition(7)
    assert all(r.k == 3 * r.i for r in dense_index(df, "k", "i").collect())
    assert dense_index(df.where("k < 0"), "k", "i").count() == 0


def test_csv_columns_are_found_by_header(spark, tmp_path):
    headers = list(SENSOR_CSV_HEADERS)[::-1]
    cells = {"UDI": "7", "Product ID": "L1", "Air temperature [K]": "300.5", "Process temperature [K]": "310.1"}
    file = tmp_path / "sensors.csv"
    file.write_text(",".join(headers) + "\n" + ",".join(cells.get(h, "") for h in headers) + "\n")
    row = readers.read_sensor_readings(spark, str(file), fmt="csv").first()
    assert (row.udi, row.product_id, row.air_temp_k, row.process_temp_k, row.twf) == (7, "L1", 300.5, 310.1, None)
    file.write_text(",".join(headers[1:]) + "\n")
    with pytest.raises(ValueError, match="RNF"):
        readers.read_sensor_readings(spark, str(file), fmt="csv")


def test_load_keeps_its_checks(spark, machines, tmp_path):
    records = production(spark, [(None, "2023-01-10", 50.0, 25), ("M1", "2023-01-11", 150.0, 25)])
    star_schema.load_star_schema(spark, records, machines, str(tmp_path))
    stored = spark.read.parquet(f"{star_schema.latest_load(spark, str(tmp_path))}/{star_schema.LOAD_CHECKS}").collect()
    assert [tuple(r) for r in stored] == [(1, 1)]
