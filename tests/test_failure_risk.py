"""Failure prediction: quality on unseen readings, storage, and readings without values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from plantpulse.functions.forest import grow_forest
from plantpulse.operators import failure_risk
from plantpulse.session import work_path
from plantpulse.tables import open_tables


@pytest.fixture(scope="module")
def sensors(spark, sf001):
    return open_tables(spark, sf001).sensors


@pytest.fixture(scope="module")
def trained(spark, sensors):
    path = work_path(spark, "test-risk")
    return path, failure_risk.failure_risk_scores(spark, sensors, path)


def test_unseen_readings_are_ranked_well(spark, sensors, trained):
    path, scores = trained
    assert scores.count() == sensors.select("udi").distinct().count()
    rows = scores.where("held_out").collect()
    failed = [r.failure_probability for r in rows if r.machine_failure == 1]
    sound = sorted(r.failure_probability for r in rows if r.machine_failure == 0)
    won = sum((s < f) + (s == f) / 2 for f in failed for s in sound) / len(failed) / len(sound)
    report = spark.read.parquet(f"{path}/held_out_quality").first()
    assert won >= 0.85 and report["area_under_roc"] == pytest.approx(won, abs=0.01)
    mean = sum(r.failure_probability for r in rows) / len(rows)
    assert 0.5 * len(failed) / len(rows) <= mean <= 1.5 * len(failed) / len(rows)


def test_unseen_failures_change_no_score(spark, sensors, trained):
    held_out = F.col("udi") % 5 == 0
    flipped = F.when(held_out, 1 - F.col("machine_failure")).otherwise(F.col("machine_failure")).cast("int")
    again = failure_risk.failure_risk_scores(
        spark, sensors.withColumn("machine_failure", flipped), work_path(spark, "test-risk")
    )
    columns = ["udi", "failure_probability"]
    assert again.select(columns).exceptAll(trained[1].select(columns)).isEmpty()


def test_the_stored_model_scores_new_readings(spark, sensors, trained):
    path, scores = trained
    model = failure_risk.load_failure_risk(f"{path}/model")
    blank = sensors.limit(1).select(
        *(F.lit(None).cast(f.dataType).alias(f.name) if f.name in failure_risk.INPUTS else f.name for f in sensors.schema)
    )
    rows = failure_risk.score_readings(sensors.where("udi < 50").unionByName(blank), model).collect()
    known = {r.udi: r.failure_probability for r in scores.where("udi < 50").collect()}
    assert all(0 <= r.failure_probability <= 1 for r in rows)
    assert all(r.failure_probability == known[r.udi] for r in rows[:-1])


def test_nothing_to_learn_from_gives_no_risk(spark, sensors):
    scores = failure_risk.failure_risk_scores(spark, sensors.where("udi = 5"), work_path(spark, "test-risk"))
    assert [r.failure_probability for r in scores.collect()] == [0.0]


def test_the_model_depends_on_the_readings_alone(spark, sensors, trained):
    few = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = failure_risk.failure_risk_scores(spark, sensors.repartition(5), work_path(spark, "test-risk"))
        columns = ["udi", "failure_probability"]
        assert again.select(columns).exceptAll(trained[1].select(columns)).isEmpty()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", few)


def test_a_tree_finds_the_cut_that_parts_the_classes(spark):
    rows = spark.range(2000).select("id", (F.col("id") % 100).cast("double").alias("x"), F.lit(0.0).alias("same"))
    rows = rows.withColumn("bad", (F.col("x") >= 75).cast("int"))
    forest = grow_forest(rows, "id", "bad", ["x", "same"], trees=3, depth=5, least=1, seed=1)
    scored = rows.select("x", "bad", forest.score([F.col("x"), F.col("same")]).alias("risk")).collect()
    # Bins are about three values wide.
    assert all(r.risk == r.bad for r in scored if abs(r.x - 75) > 4)
