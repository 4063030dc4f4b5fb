"""Exact and approximate quantiles of many columns at once, distributed.

``exact_quantiles`` never holds a whole column in one task.  It narrows, for
each wanted rank, a value band known to contain that rank's value: one pass counts
the values in equal steps of every band, and the step with the rank is the next
band.  That ends once a band holds at most ``band_limit`` values, or only equal
ones.  The final pass ranks only the values inside the bands, one window partition
per band.  On small tables the first band already fits and the whole computation
is two passes: one for counts and bounds, one over the bands.

Input is a long frame ``(column_name, value)``, or the columns of a table as they are,
which is cheaper: tasks then count steps over whole column batches, without a row per
value.  NULL values are ignored.
Quantile ``q`` of ``n`` values is linear interpolation between the values at
0-based ranks floor((n-1)q) and ceil((n-1)q) of the ascending order.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

APPROX_ACCURACY = 10000
BAND_LIMIT = 2_000_000
# Steps that a task counts at once, over all bands (24 bytes each).
MOST_STEPS = 1_000_000

_TARGETS = T.StructType(
    [
        T.StructField("tid", T.IntegerType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("lo", T.DoubleType()),
        T.StructField("hi", T.DoubleType()),
    ]
)


def to_long(df: DataFrame, columns: Sequence[str], keep_nulls: bool = False) -> DataFrame:
    """Unpivot ``columns`` into ``(column_name, value double)``, NULLs dropped unless kept."""
    wide = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
    long = wide.unpivot([], list(columns), "column_name", "value")
    return long if keep_nulls else long.where(F.col("value").isNotNull())


def _quoted(column: str) -> str:
    return f"`{column.replace('`', '``')}`"


def _in_bands(long: DataFrame, bands: list[tuple]) -> DataFrame:
    """Values of ``long`` that lie in a band of their column, each with the band's columns."""
    # One row per band: at most columns x quantiles x 2.
    table = F.broadcast(long.sparkSession.createDataFrame(bands, _TARGETS))
    inside = F.col("value").between(F.col("lo"), F.col("hi"))
    return long.join(table, "column_name").where(inside)


def _count_steps(bands: list[tuple], columns: list[str], parts: int) -> Callable:
    """Count the values of every step of the bands, and find their bounds, within a task.

    Bands of one column don't overlap.  Step -1 holds a band's lowest value, step ``parts``
    its highest one, and the equal steps between them the others.
    """
    of_column = {}
    for at, name in enumerate(columns):
        own = sorted((band for band in bands if band[1] == name), key=lambda band: band[2])
        width = np.array([hi / parts - lo / parts for *_, lo, hi in own])
        usable = (width > 1e-300) & (width < math.inf)
        scale = np.divide(1.0, width, out=np.zeros(len(own)), where=usable)
        of_column[at] = (*(np.array([band[i] for band in own]) for i in (0, 2, 3)), scale)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = np.zeros(len(bands) * (parts + 2), np.int64)
        low, high = np.full(len(size), math.inf), np.full(len(size), -math.inf)
        for batch in batches:
            for at, (tid, lo, hi, scale) in of_column.items():
                value = batch.column(at).drop_null().to_numpy(zero_copy_only=False)
                # Sorted search puts NaN above all numbers, as Spark does.
                band = np.searchsorted(lo, value, "right") - 1
                inside = (band >= 0) & (np.searchsorted(hi, value, "left") == band)
                if not inside.all():
                    value, band = value[inside], band[inside]
                with np.errstate(invalid="ignore", over="ignore"):
                    step = np.nan_to_num(np.floor(value * scale[band] - (lo * scale)[band]))
                step = np.clip(step, 0, parts - 1).astype(np.int64)
                step[value == lo[band]] = -1
                step[(value == hi[band]) | np.isnan(value)] = parts
                place = tid[band] * (parts + 2) + step + 1
                np.add.at(size, place, 1)
                np.minimum.at(low, place, value)
                np.maximum.at(high, place, value)
        held = np.flatnonzero(size)
        found = [held // (parts + 2), held % (parts + 2) - 1, size[held], low[held], high[held]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["tid", "step", "size", "lo", "hi"])

    return run


def _narrow_bands(spark: SparkSession, values: DataFrame, wide: list[dict], parts: int) -> None:
    """Narrow the band of each wanted rank to the values of one of its ``parts`` equal steps.

    One pass counts the values of every step and finds their bounds.  A band's lowest and
    highest value have steps of their own, so every round narrows every band.
    """
    bands: dict[tuple, list[dict]] = {}
    for w in wide:
        bands.setdefault((w["column_name"], w["lo"], w["hi"]), []).append(w)
    parts = max(2, min(parts, MOST_STEPS // len(bands)))
    columns = sorted({name for name, *_ in bands})
    count = _count_steps([(tid, *band) for tid, band in enumerate(bands)], columns, parts)
    counted = (
        values.select(*(_quoted(c) for c in columns))
        .mapInArrow(count, "tid long, step long, size long, lo double, hi double")
        .groupBy("tid", "step")
        .agg(F.sum("size").alias("size"), F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    )
    # At most parts + 2 rows per band.
    earlier = Window.partitionBy("tid").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    placed = counted.withColumn("below", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
    asked = spark.createDataFrame(
        [(i, tid, w["rank"] - w["below"]) for tid, ws in enumerate(bands.values()) for i, w in enumerate(ws)],
        "i int, tid long, place long",
    )
    here = (F.col("place") >= F.col("below")) & (F.col("place") < F.col("below") + F.col("size"))
    members = list(bands.values())
    for r in placed.join(F.broadcast(asked), "tid").where(here).collect():
        w = members[r["tid"]][r["i"]]
        w.update(lo=r["lo"], hi=r["hi"], size=r["size"], below=w["below"] + r["below"])


def _all_equal(band: dict) -> bool:
    # NaN is above all numbers, so a band that starts with it holds nothing else.
    return band["lo"] == band["hi"] or math.isnan(band["lo"])


def _select_ranks(
    spark: SparkSession, values: DataFrame, wanted: list[dict], band_limit: int, parts: int
) -> dict[int, float]:
    """Value at each wanted rank: ``wanted`` holds tid, column_name, rank, lo, hi, below, size."""
    while wide := [w for w in wanted if w["size"] > band_limit and not _all_equal(w)]:
        _narrow_bands(spark, values, wide, parts)
    # All values of a band may be equal, however many they are.
    found = {w["tid"]: w["lo"] for w in wanted if _all_equal(w)}
    wanted = [w for w in wanted if w["tid"] not in found]
    if not wanted:
        return found
    # Ranks of one column that share a band are answered from one ranked copy.
    band_ids: dict[tuple, int] = {}
    for w in wanted:
        w["bid"] = band_ids.setdefault((w["column_name"], w["lo"], w["hi"]), len(band_ids))
    bands = [(bid, *band) for band, bid in band_ids.items()]
    long = values.unpivot([], [_quoted(c) for c in sorted({name for _, name, *_ in bands})], "column_name", "value")
    per_value = _in_bands(long, bands).groupBy("tid", "value").agg(F.count(F.lit(1)).alias("c"))
    running = F.sum("c").over(
        Window.partitionBy("tid").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    )
    ranked = per_value.withColumn("end", running)
    asks = spark.createDataFrame(
        [(w["tid"], w["bid"], w["rank"] - w["below"]) for w in wanted], "ask int, tid int, place long"
    )
    here = (F.col("place") >= F.col("end") - F.col("c")) & (F.col("place") < F.col("end"))
    hit = ranked.join(F.broadcast(asks), "tid").where(here)
    return found | {r["ask"]: r["value"] for r in hit.collect()}


def exact_quantiles(
    df: DataFrame,
    probs: Sequence[float],
    band_limit: int = BAND_LIMIT,
    accuracy: int = APPROX_ACCURACY,
    stats: list[tuple[str, int, float, float]] | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """``(column_name, q, value)`` for each of ``columns`` and each q.

    Without ``columns``, ``df`` is a long frame, and each of its column names is answered.

    Columns without values give NULL.  The per-column counts and bounds are a
    small driver-side result (one row per column); rows themselves never leave
    the executors.  Callers that already hold ``(column_name, count, min,
    max)`` per column pass them as ``stats`` to save a pass.  ``accuracy`` is the
    number of steps into which a round divides a band.
    """
    spark = df.sparkSession
    if stats is None:
        long = df if columns is None else to_long(df, columns)
        stats = [
            (r["column_name"], r["n"], r["lo"], r["hi"])
            for r in long.groupBy("column_name")
            .agg(F.count(F.lit(1)).alias("n"), F.min("value").alias("lo"), F.max("value").alias("hi"))
            .collect()
        ]
    if columns is None:
        by_name = {name: F.when(F.col("column_name") == name, F.col("value")) for name, *_ in stats}
    else:
        by_name = {name: F.col(name) for name in columns}
    table = df.select(*(value.cast("double").alias(name) for name, value in by_name.items()))
    wanted: list[dict] = []
    plan: list[tuple[str, float, int | None, int | None, float]] = []
    for name, count, lo, hi in stats:
        n = int(count or 0)
        if n == 0:
            continue
        row = {"column_name": name, "lo": lo, "hi": hi}
        by_rank: dict[int, int] = {}
        for q in probs:
            pos = (n - 1) * float(q)
            k0, k1 = math.floor(pos), math.ceil(pos)
            tids = []
            for k in (k0, k1):
                if k not in by_rank:
                    by_rank[k] = len(wanted)
                    wanted.append(
                        {
                            "tid": len(wanted),
                            "column_name": row["column_name"],
                            "rank": k,
                            "lo": float(row["lo"]),
                            "hi": float(row["hi"]),
                            "below": 0,
                            "size": n,
                        }
                    )
                tids.append(by_rank[k])
            plan.append((row["column_name"], float(q), tids[0], tids[1], pos - k0))
    values = _select_ranks(spark, table, wanted, band_limit, accuracy) if wanted else {}
    out = []
    for name, q, t0, t1, frac in plan:
        v0, v1 = values.get(t0), values.get(t1)
        out.append((name, q, None if v0 is None else v0 + frac * (v1 - v0)))
    schema = "column_name string, q double, value double"
    return spark.createDataFrame(out, schema)


def approx_quantiles(
    long: DataFrame, probs: Sequence[float], accuracy: int = APPROX_ACCURACY
) -> DataFrame:
    """``(column_name, q, value)`` from ``percentile_approx`` sketches.

    Each value is an actual column value whose rank is within ``n / accuracy``
    of the exact rank; memory per column is bounded by the sketch.
    """
    probs = [float(q) for q in probs]
    sk = long.groupBy("column_name").agg(
        F.percentile_approx("value", F.array(*[F.lit(q) for q in probs]), accuracy).alias("v")
    )
    qs = F.array(*[F.lit(q) for q in probs])
    exploded = sk.select("column_name", F.posexplode("v").alias("i", "value"))
    return exploded.select("column_name", F.element_at(qs, F.col("i") + 1).alias("q"), "value")
