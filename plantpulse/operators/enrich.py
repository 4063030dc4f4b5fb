"""Enrichment: turn controller readings into shift production records.

Each reading becomes one production record with a machine, shift date and
shift, planned and run minutes, downtime, units, defects, a failure type and
row-level OEE.  The random terms of the model are keyed draws: a uniform value
from a 64-bit hash of (salt, udi).  They depend only on the reading id, never
on partitioning or execution order, so a retried task or a re-run reproduces
every row.  All derivations are built-in column expressions (no Python UDF).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantpulse.functions import measures as m
from plantpulse.functions.indexing import dense_index
from plantpulse.operators.prepare import with_row_kpis
from plantpulse.schemas import FAILURE_MODES, IDEAL_RATE, PLANNED_SHIFT_MIN

# The enrichment's plant layout: machine id, type, line and plant section.
PLANT_MACHINES = [
    ("M001", "L", "Line A", "Section 1"),
    ("M002", "L", "Line A", "Section 1"),
    ("M003", "M", "Line A", "Section 2"),
    ("M004", "M", "Line B", "Section 2"),
    ("M005", "M", "Line B", "Section 2"),
    ("M006", "H", "Line B", "Section 3"),
    ("M007", "H", "Line C", "Section 3"),
    ("M008", "L", "Line C", "Section 1"),
    ("M009", "M", "Line C", "Section 2"),
    ("M010", "H", "Line A", "Section 3"),
]
SHIFT_YEAR_START = "2023-01-01"
SHIFT_YEAR_DAYS = 365
# Step through the days with a stride coprime to 365, so consecutive readings
# land on scattered days while every day still gets its even share.
DATE_STRIDE = 97
DAY_SHIFT_SHARE = 0.55
BASE_DOWNTIME_MAX = 30.0
FAILURE_PENALTY = (15.0, 60.0)
NOISE_MEAN, NOISE_SD = 5.0, 3.0
DOWNTIME_CAP = 180.0
EFFICIENCY = (0.75, 0.95)
NO_FAILURE_DEFECT_CHANCE = 0.2

_TWO_53 = float(2**53)


def keyed_uniform(key: Column, salt: str) -> Column:
    """Uniform draw in (0, 1) determined by ``key`` and ``salt`` alone."""
    h = F.pmod(F.xxhash64(F.lit(salt), key), F.lit(2**53))
    return (h.cast("double") + 0.5) / F.lit(_TWO_53)


def keyed_normal(key: Column, salt: str, mean: float, sd: float) -> Column:
    """Normal draw (Box-Muller on two keyed uniforms)."""
    u1 = keyed_uniform(key, salt + ":1")
    u2 = keyed_uniform(key, salt + ":2")
    z = F.sqrt(-2.0 * F.log(u1)) * F.cos(2.0 * math.pi * u2)
    return F.lit(mean) + F.lit(sd) * z


def assign_machine(product_id: Column, n_machines: int = len(PLANT_MACHINES)) -> Column:
    """A machine ``M001`` ... from a stable hash of the product id."""
    return F.format_string("M%03d", F.pmod(F.xxhash64(product_id), F.lit(n_machines)) + 1)


def first_failure_type(flags: list[str] | None = None) -> Column:
    """Name of the first set failure-mode flag in priority order, else NULL."""
    modes = FAILURE_MODES if flags is None else flags
    return F.coalesce(*[F.when(F.col(m.lower()) == 1, F.lit(m)) for m in modes])


def first_failure_types(sensors: DataFrame) -> DataFrame:
    """Each reading's id and first failure type (copies included)."""
    return sensors.select("udi", first_failure_type().alias("failure_type"))


def production_figures(sensors: DataFrame, rate: float = IDEAL_RATE) -> DataFrame:
    """Machine, shift, minutes, units, defects and KPIs of each distinct reading, without a date."""
    return _with_figures(_with_machine(sensors.dropDuplicates(["udi"])), _longest_wear(sensors), rate)


def enrich_production(sensors: DataFrame, rate: float = IDEAL_RATE) -> DataFrame:
    """Production records from sensor readings, one per distinct udi.

    A dense index of the readings spreads them evenly over the days of the year.
    """
    indexed = dense_index(sensors, "udi", "_idx")
    day = F.pmod(F.col("_idx") * DATE_STRIDE, F.lit(SHIFT_YEAR_DAYS)).cast("int")
    dated = _with_machine(indexed).withColumn("shift_date", F.date_add(F.lit(SHIFT_YEAR_START).cast("date"), day))
    # Exports are in this order.  Rows are moved before they get their figures, while they are small.
    dealt = dated.drop("_idx").repartitionByRange("shift_date", "machine_id", "udi")
    return _with_figures(dealt, _longest_wear(sensors), rate).select(
        "udi",
        "product_id",
        "product_type",
        "machine_id",
        "shift_date",
        "shift",
        "planned_time_min",
        "run_time_min",
        "downtime_min",
        "units_produced",
        "defects",
        "failure_type",
        "air_temp_k",
        "process_temp_k",
        "rotational_speed_rpm",
        "torque_nm",
        "tool_wear_min",
        "availability",
        "performance",
        "quality",
        "oee",
    )


def _longest_wear(sensors: DataFrame) -> int | None:
    # Copies carry identical values, so the raw table gives the same maximum.
    return sensors.agg(F.max("tool_wear_min").alias("m")).first()["m"]


def _with_machine(readings: DataFrame) -> DataFrame:
    return readings.withColumn("machine_id", assign_machine(F.col("product_id")))


def _with_figures(readings: DataFrame, max_wear: int | None, rate: float) -> DataFrame:
    udi = F.col("udi")
    wear = F.coalesce(F.col("tool_wear_min"), F.lit(0)).cast("double")
    base = wear / F.lit(float(max_wear)) * BASE_DOWNTIME_MAX if max_wear else F.lit(0.0)
    lo, hi = FAILURE_PENALTY
    penalty = F.col("machine_failure").cast("double") * (
        F.lit(lo) + F.lit(hi - lo) * keyed_uniform(udi, "failure_penalty")
    )
    raw_down = base + penalty + keyed_normal(udi, "downtime_noise", NOISE_MEAN, NOISE_SD)
    downtime = F.bround(
        F.when(raw_down < 0, 0.0).when(raw_down > DOWNTIME_CAP, DOWNTIME_CAP).otherwise(raw_down), 1
    )
    e_lo, e_hi = EFFICIENCY
    efficiency = F.lit(e_lo) + F.lit(e_hi - e_lo) * keyed_uniform(udi, "efficiency")
    failed = F.col("machine_failure") == 1
    defects = F.when(failed, 1 + F.floor(5 * keyed_uniform(udi, "defects_failed"))).otherwise(
        F.when(keyed_uniform(udi, "defects_ok") < NO_FAILURE_DEFECT_CHANCE, 1).otherwise(0)
    )
    out = (
        readings.withColumn("shift", F.when(keyed_uniform(udi, "shift") < DAY_SHIFT_SHARE, "Day").otherwise("Night"))
        .withColumn("planned_time_min", F.lit(PLANNED_SHIFT_MIN))
        .withColumn("downtime_min", downtime)
        .withColumn("run_time_min", F.bround(F.lit(PLANNED_SHIFT_MIN) - F.col("downtime_min"), 1))
        .withColumn(
            "units_produced",
            F.floor(F.col("run_time_min") * F.lit(rate) * efficiency).cast("bigint"),
        )
        .withColumn("defects", defects.cast("bigint"))
        .withColumn("failure_type", first_failure_type())
    )
    return with_row_kpis(out, rate)


def plant_machines(spark) -> DataFrame:
    """The machine table behind ``assign_machine``."""
    return spark.createDataFrame(
        PLANT_MACHINES, "machine_id string, machine_type string, line string, plant_section string"
    )


def to_production_records(enriched: DataFrame) -> DataFrame:
    """Enriched readings as production records (the reading id becomes the record id)."""
    return enriched.select(
        F.col("udi").alias("production_id"),
        "machine_id",
        "shift_date",
        "shift",
        "planned_time_min",
        "run_time_min",
        "downtime_min",
        "units_produced",
        "defects",
        "failure_type",
        "air_temp_k",
        "process_temp_k",
        F.col("rotational_speed_rpm").alias("rotational_speed"),
        "torque_nm",
        "tool_wear_min",
        F.lit(None).cast("timestamp").alias("logged_at"),
    )


FIRST_FAILURE_TYPE_SQL = """
SELECT udi, CASE WHEN twf = 1 THEN 'TWF' WHEN hdf = 1 THEN 'HDF' WHEN pwf = 1 THEN 'PWF'
                 WHEN osf = 1 THEN 'OSF' WHEN rnf = 1 THEN 'RNF' END AS failure_type
FROM sensor_readings
"""


def oee_by_product_variant(enriched: DataFrame) -> DataFrame:
    """OEE and defect rate per product variant of the enriched records.

    The variant is the type letter that leads the product id (L, M or H),
    which stays reliable where the separate type column is missing, in lower
    case or disagrees with the id.
    """
    variant = F.upper(F.substring("product_id", 1, 1))
    return (
        enriched.groupBy(variant.alias("product_variant"))
        .agg(
            m.records().alias("records"),
            m.availability().alias("availability"),
            m.performance().alias("performance"),
            m.quality().alias("quality"),
            m.oee().alias("oee"),
            m.defect_rate().alias("defect_rate"),
        )
        .orderBy("product_variant")
    )
