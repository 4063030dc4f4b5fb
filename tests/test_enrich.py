"""Enrichment invariants: one record per reading, formulas, even day spread,
independence from partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from plantpulse.functions.indexing import dense_index
from plantpulse.operators.enrich import enrich_production, first_failure_types
from plantpulse.schemas import SENSOR_READINGS
from plantpulse.tables import open_tables
from tests.conftest import sf_dir


def _sensors(spark):
    return open_tables(spark, sf_dir("odd")).sensors


def test_one_record_per_reading_and_formulas(spark):
    sensors = _sensors(spark)
    out = enrich_production(sensors).cache()
    n_udi = sensors.select("udi").distinct().count()
    assert out.count() == n_udi
    assert out.select("udi").distinct().count() == n_udi
    bad = out.where(
        (F.abs(F.col("run_time_min") + F.col("downtime_min") - 480.0) > 1e-9)
        | (F.col("downtime_min") < 0)
        | (F.col("downtime_min") > 180)
        | (F.col("units_produced") > F.floor(F.col("run_time_min") * 0.5 * 0.95))
        | (F.col("units_produced") < F.floor(F.col("run_time_min") * 0.5 * 0.75) - 1)
        | ((F.col("machine_failure") == 1) & ~F.col("defects").between(1, 5))
        | ((F.col("machine_failure") == 0) & ~F.col("defects").isin(0, 1))
        | (F.col("shift_date") < F.lit("2023-01-01").cast("date"))
        | (F.col("shift_date") > F.lit("2023-12-31").cast("date"))
    )
    assert bad.count() == 0
    days = out.groupBy("shift_date").count().agg(F.min("count"), F.max("count"), F.count("*")).first()
    assert days[2] == 365 and days[1] - days[0] <= 1
    share = out.agg(F.avg((F.col("shift") == "Day").cast("double"))).first()[0]
    assert 0.5 < share < 0.6
    per_product = out.groupBy("product_id").agg(F.count_distinct("machine_id").alias("m"))
    assert per_product.where("m > 1").count() == 0
    assert out.where(~F.col("machine_id").rlike("^M0(0[1-9]|10)$")).count() == 0
    out.unpersist()


def test_independent_of_partitioning(spark):
    sensors = _sensors(spark)
    a = enrich_production(sensors)
    b = enrich_production(sensors.repartition(7, "product_id"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_first_failure_type_priority(spark):
    # made-up readings covering flag combinations
    rows = [
        (1, 0, 0, 0, 0, 0, 1),
        (2, 1, 1, 0, 0, 0, 0),
        (3, 0, 0, 1, 1, 1, 1),
        (4, 0, 0, 0, 0, 1, 0),
        (5, 0, 0, 0, 0, 0, 0),
        (6, None, None, None, 1, None, 1),
    ]
    df = spark.createDataFrame(rows, "udi long, twf int, hdf int, pwf int, osf int, rnf int, machine_failure int")
    got = {r.udi: r.failure_type for r in first_failure_types(df).collect()}
    assert got == {1: None, 2: "TWF", 3: "PWF", 4: "RNF", 5: None, 6: "OSF"}


def test_oee_by_product_variant_partitions_records(spark):
    from plantpulse.operators.enrich import oee_by_product_variant

    sensors = _sensors(spark)
    enriched = enrich_production(sensors)
    got = oee_by_product_variant(enriched).collect()
    assert {r.product_variant for r in got} <= {"L", "M", "H"}
    assert sum(r.records for r in got) == sensors.select("udi").distinct().count()
    for r in got:
        assert abs(r.oee - r.availability * r.performance * r.quality) < 1e-12


def test_index_counts_each_key_once(spark):
    # made-up ids with copies and wide gaps
    ids = [7, 7, 7, -5, 10**15, 10**15 + 1, 3, 40, 40, 41]
    got = dense_index(spark.createDataFrame([(i,) for i in ids], "id long"), "id", "place").collect()
    assert sorted((r.place, r.id) for r in got) == list(enumerate(sorted(set(ids))))
    assert dense_index(spark.createDataFrame([], "id long"), "id").isEmpty()


def test_sorted_export_moves_whole_records_twice(spark):
    blank = [F.lit(None).cast(f.dataType).alias(f.name) for f in SENSOR_READINGS if f.name != "udi"]
    readings = spark.range(100).select(F.col("id").alias("udi"), *blank).withColumn("product_id", F.hex("udi"))
    ordered = enrich_production(readings).orderBy("shift_date", "machine_id", "udi")
    plan = ordered._jdf.queryExecution().executedPlan().toString()
    # Once to index them, once to sort them; what is broadcast holds a row per range of ids.
    whole = [line for line in plan.split("BroadcastExchange")[0].splitlines() if " Exchange " in line]
    assert len(whole) == 2
