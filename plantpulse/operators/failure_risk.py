"""How likely a machine failure is, learnt from past sensor readings.

A random forest learns the failure flag from the product type and the five sensors.  Its
trees count readings in whole numbers, so the model depends on the readings alone and not
on how Spark split them.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantpulse.functions import measures as m
from plantpulse.functions.forest import Forest, grow_forest
from plantpulse.schemas import SENSOR_COLUMNS

LOG = logging.getLogger(__name__)

TREES = 40
DEPTH = 9
LEAST = 5
SEED = 7

INPUTS = ["product_type", *SENSOR_COLUMNS]
# Trees put readings without a value apart, as no sensor reads as low as this.
MISSING = -1000.0


def _features() -> dict[str, Column]:
    """Model inputs: the sensors, what wears a machine out, and the product type."""
    sensor = {c: F.col(c).cast("double") for c in SENSOR_COLUMNS}
    load = sensor["torque_nm"] * sensor["rotational_speed_rpm"]
    quality = F.upper(F.trim("product_type"))
    derived = {
        "heat_gap": sensor["process_temp_k"] - sensor["air_temp_k"],
        "load": load,
        "strain": sensor["torque_nm"] * sensor["tool_wear_min"],
    }
    usable = {
        name: F.when(value.isNotNull() & ~F.isnan(value), value).otherwise(F.lit(MISSING))
        for name, value in (sensor | derived).items()
    }
    return usable | {f"is_{t}": F.coalesce((quality == t).cast("double"), F.lit(0.0)) for t in ("L", "M", "H")}


def train_failure_risk(readings: DataFrame, path: str) -> Forest | None:
    """Learn from all readings given, one per ``udi``, and write the model to ``path``.

    Returns None, and writes nothing, if there is nothing to learn from.
    """
    once = readings.groupBy("udi").agg(F.max(F.struct("machine_failure", *INPUTS)).alias("r")).select("udi", "r.*")
    failed = F.coalesce((F.col("machine_failure") == 1).cast("int"), F.lit(0))
    features = _features()
    rows = once.select("udi", failed.alias("failed"), *(value.alias(name) for name, value in features.items()))
    model = grow_forest(rows, "udi", "failed", list(features), TREES, DEPTH, LEAST, SEED)
    if model is not None:
        model.save(readings.sparkSession, path)
    return model


def load_failure_risk(path: str) -> Forest:
    return Forest.load(SparkSession.active(), path)


def score_readings(readings: DataFrame, model: Forest | None, into: str = "failure_probability") -> DataFrame:
    """Add each reading's failure probability; 0 for all without a model."""
    return readings.withColumn(into, F.lit(0.0) if model is None else model.score(_features().values()))


def ranking_quality(scored: DataFrame, score: str = "failure_probability") -> DataFrame:
    """One row: readings, failures, mean score and the area under the ROC curve.

    The area is the chance that a failed reading scores above a sound one, ties counting
    half.  It is summed over 10,000 equal steps of the score, each a tie; null without both
    kinds of readings.
    """
    failed = F.coalesce(F.col("machine_failure"), F.lit(0)) == 1
    steps = scored.groupBy(F.floor(F.col(score) * 10_000).alias("step")).agg(
        F.count_if(failed).alias("failed"), F.count_if(~failed).alias("sound"), F.sum(score).alias("total")
    )
    below = F.sum("sound").over(Window.orderBy("step")) - F.col("sound") / 2
    return steps.withColumn("won", F.col("failed") * below).agg(
        F.coalesce(F.sum(F.col("failed") + F.col("sound")), F.lit(0)).alias("readings"),
        F.coalesce(F.sum("failed"), F.lit(0)).alias("failures"),
        m.safe_divide(F.sum("total"), F.sum(F.col("failed") + F.col("sound"))).alias("mean_score"),
        m.safe_divide(F.sum("won"), F.sum("failed") * F.sum("sound")).alias("area_under_roc"),
    )


def failure_risk_scores(spark: SparkSession, readings: DataFrame, path: str) -> DataFrame:
    """Learn from four fifths of the readings, score all of them once, and report how well
    the model ranks the fifth that it never saw.

    Writes ``model``, ``scores`` and ``held_out_quality`` under ``path``.  Readings whose
    ``udi`` is divisible by 5 are held out.
    """
    held_out = F.col("udi") % 5 == 0
    model = train_failure_risk(readings.where(~held_out), f"{path}/model")
    once = readings.select("udi", "machine_failure", *INPUTS).dropDuplicates(["udi"])
    score_readings(once, model).select(
        "udi", held_out.alias("held_out"), "machine_failure", "failure_probability"
    ).write.parquet(f"{path}/scores")
    scores = spark.read.parquet(f"{path}/scores")
    ranking_quality(scores.where("held_out")).write.parquet(f"{path}/held_out_quality")
    report = spark.read.parquet(f"{path}/held_out_quality").first()
    LOG.info("failure risk over held-out readings: %s", report.asDict())
    return scores
