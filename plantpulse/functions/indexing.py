"""Dense 0-based index of the distinct keys of a table, without a global window.

A window ``row_number() OVER (ORDER BY key)`` moves every row into one task.
Here approximate quantiles cut the keys into ranges of about equal size.  A row's
index is the number of distinct keys in earlier ranges plus its key's rank within its
own range, so it depends on the keys alone.  The whole rows are shuffled once; the
keys in each range are counted beforehand, from the key column only.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGES = 1000


def _with_range(df: DataFrame, key: str, edges: list[float]) -> DataFrame:
    """``df`` plus ``_range``, the number of the key's range; null keys come first."""
    infinity = float("inf")
    if not edges:
        return df.withColumn("_range", F.lit(0.0))
    ranges = Bucketizer(splits=[-infinity, *edges, infinity], inputCol="_key", outputCol="_range")
    number = F.coalesce(F.col(key).cast("double"), F.lit(-infinity))
    return ranges.transform(df.withColumn("_key", number)).drop("_key")


def dense_index(df: DataFrame, key: str, index_col: str = "row_index") -> DataFrame:
    """One row of each value of the numeric column ``key``, plus ``index_col``: 0..n-1 in its order."""
    cuts = [i / RANGES for i in range(1, RANGES)]
    edges = df.agg(F.percentile_approx(key, cuts, 10 * RANGES)).first()[0] or []
    edges = sorted({float(e) for e in edges})
    # One row per range.
    sizes = _with_range(df.select(key).distinct(), key, edges).groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    within = Window.partitionBy("_range").orderBy(key)
    return (
        _with_range(df, key, edges)
        .withColumn("_rank", F.dense_rank().over(within))
        .withColumn("_copy", (F.row_number().over(within) > 1) & F.col(key).eqNullSafe(F.lag(key).over(within)))
        .where(~F.col("_copy"))
        .join(F.broadcast(starts), "_range")
        .withColumn(index_col, F.col("_start") + F.col("_rank") - 1)
        .drop("_range", "_rank", "_copy", "_start")
    )
