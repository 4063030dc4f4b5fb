"""Profiling of the raw tables: schema and nulls, duplicates, statistics,
frequencies, failure rate and modes, histograms, correlations and outliers.

Each profile is written so that one scan answers many columns: statistics and
outlier counts of all columns come from a single aggregate.  Histograms and
correlations are counted over whole column batches within the tasks, which leaves
a few rows per task to add up.  Nothing is collected to the driver except the
bounds and statistics of each column.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantpulse.functions.measures import round_half_up, safe_divide, with_blank_row
from plantpulse.functions.quantiles import approx_quantiles, exact_quantiles, to_long
from plantpulse.schemas import FAILURE_FLAG_COLUMNS, SENSOR_COLUMNS

# Numeric columns of the sensor table: id, five sensors, overall flag, five mode flags.
SENSOR_NUMERIC_COLUMNS = ["udi"] + SENSOR_COLUMNS + ["machine_failure"] + FAILURE_FLAG_COLUMNS
CORRELATION_COLUMNS = SENSOR_COLUMNS + ["machine_failure"]


def _rows(*structs: Column) -> Column:
    return F.inline(F.array(*structs))


def profile_columns(df: DataFrame) -> DataFrame:
    """Each column's position, SQL type, null count and the table's row count."""
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)],
    )
    entries = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(i + 1).alias("position"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"_n{i}").cast("bigint").alias("null_count"),
            F.col("_rows").cast("bigint").alias("row_count"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return counts.select(_rows(*entries))


_STATS_SCHEMA = "column_name string, count bigint, mean double, std double, min double, max double"


def _quartiles_wide(quantiles: DataFrame) -> DataFrame:
    return quantiles.groupBy("column_name").agg(
        F.max(F.when(F.col("q") == 0.25, F.col("value"))).alias("p25"),
        F.max(F.when(F.col("q") == 0.5, F.col("value"))).alias("p50"),
        F.max(F.when(F.col("q") == 0.75, F.col("value"))).alias("p75"),
    )


QUARTILES = [0.25, 0.5, 0.75]


def column_statistics(df: DataFrame, columns: Sequence[str]) -> list:
    """Count, mean, std, min and max per column, collected (one row per column).

    One aggregate over the whole rows serves every column, and gives each its row
    even if the table is empty.
    """
    stats = []
    for c in columns:
        value = F.col(c).cast("double")
        stats.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.count(value).alias("count"),
                F.avg(value).alias("mean"),
                F.stddev_samp(value).alias("std"),
                F.min(value).alias("min"),
                F.max(value).alias("max"),
            )
        )
    return df.agg(F.array(*stats).alias("stats")).select(F.inline("stats")).collect()


def exact_quartiles(df: DataFrame, columns: Sequence[str], stats_rows: list | None = None) -> DataFrame:
    """Exact quartiles of ``columns`` as ``(column_name, q, value)`` (a small frame)."""
    rows = stats_rows if stats_rows is not None else column_statistics(df, columns)
    bounds = [(r["column_name"], r["count"], r["min"], r["max"]) for r in rows]
    return exact_quantiles(df, QUARTILES, stats=bounds, columns=columns)


def _describe(
    df: DataFrame,
    columns: Sequence[str],
    exact: bool,
    digits: int | None,
    stats_rows: list | None = None,
    quartiles: DataFrame | None = None,
) -> DataFrame:
    spark = df.sparkSession
    # One row per column: small enough to hold on the driver and reuse.
    if stats_rows is None:
        stats_rows = column_statistics(df, columns)
    stats = spark.createDataFrame(stats_rows, _STATS_SCHEMA)
    if quartiles is not None:
        q = quartiles
    elif exact:
        q = exact_quartiles(df, columns, stats_rows)
    else:
        q = approx_quantiles(to_long(df, columns), QUARTILES)
    out = stats.join(_quartiles_wide(q), on="column_name", how="left")
    cols = ["mean", "std", "min", "p25", "p50", "p75", "max"]
    rounded = [
        (round_half_up(F.col(c), digits) if digits is not None else F.col(c)).alias(c)
        for c in cols
    ]
    order = F.array_position(F.array(*[F.lit(c) for c in columns]), F.col("column_name"))
    return out.orderBy(order).select("column_name", "count", *rounded)


def describe_numeric(
    df: DataFrame,
    columns: Sequence[str] = SENSOR_NUMERIC_COLUMNS,
    stats_rows: list | None = None,
    quartiles: DataFrame | None = None,
) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max, rounded to 2 dp.

    ``stats_rows`` (from ``column_statistics``) and ``quartiles`` (from
    ``exact_quartiles``) may be passed in when a report shares them.
    """
    return _describe(df, columns, True, 2, stats_rows, quartiles)


def approx_describe_numeric(
    df: DataFrame, columns: Sequence[str] = SENSOR_NUMERIC_COLUMNS
) -> DataFrame:
    """As ``describe_numeric`` with sketch quartiles, unrounded: for very large tables."""
    return _describe(df, columns, exact=False, digits=None)


def duplicate_row_count(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows beyond the first of each set of fully equal rows, per table.

    Grouping by every column collapses copies map-side (partial aggregation),
    so a heavily repeated row does not concentrate in one task.
    """
    out = None
    for name, df in tables.items():
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
        one = groups.agg(
            F.lit(name).alias("table_name"),
            F.coalesce(F.sum("_c"), F.lit(0)).cast("bigint").alias("total_rows"),
            (F.coalesce(F.sum("_c"), F.lit(0)) - F.count(F.lit(1))).cast("bigint").alias(
                "duplicate_rows"
            ),
        )
        out = one if out is None else out.unionByName(one)
    return out


def value_counts(columns: dict[tuple[str, str], DataFrame]) -> DataFrame:
    """Non-null value frequencies of categorical columns, exact comparison.

    ``columns`` maps (table_name, column_name) to the table holding it.
    """
    out = None
    for (table, column), df in columns.items():
        one = (
            df.where(F.col(column).isNotNull())
            .groupBy(F.col(column).cast("string").alias("value"))
            .agg(F.count(F.lit(1)).alias("count"))
            .select(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                "value",
                "count",
            )
        )
        out = one if out is None else out.unionByName(one)
    return out.orderBy("table_name", "column_name", F.col("count").desc(), "value")


def failure_rate(sensors: DataFrame) -> DataFrame:
    """Share of readings with the overall failure flag, in percent."""
    flag = F.col("machine_failure")
    return sensors.agg(
        F.count(flag).alias("readings"),
        F.count_if(flag == 1).cast("bigint").alias("failures"),
    ).select(
        "readings",
        "failures",
        (F.lit(100.0) * safe_divide(F.col("failures").cast("double"), F.col("readings"))).alias(
            "failure_rate_pct"
        ),
    )


def failure_flag_counts(sensors: DataFrame, flags: Sequence[str] = FAILURE_FLAG_COLUMNS) -> DataFrame:
    """Readings carrying each failure-mode flag (a reading may count under several)."""
    wide = sensors.agg(*[F.count_if(F.col(f) == 1).cast("bigint").alias(f) for f in flags])
    entries = [F.struct(F.lit(f.upper()).alias("flag"), F.col(f).alias("count")) for f in flags]
    return wide.select(_rows(*entries)).orderBy("count", "flag")


def failure_modes_by_variant(sensors: DataFrame) -> DataFrame:
    """Failure rate and failure-mode counts per product variant, each reading once.

    The variant is the type letter leading the product id (L, M or H).  Re-sent
    copies of a reading collapse first (grouped, so copies combine map-side).
    """
    readings = sensors.dropDuplicates(["udi"])
    variant = F.upper(F.substring("product_id", 1, 1)).alias("product_variant")
    counts = readings.groupBy(variant).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("machine_failure") == 1).cast("bigint").alias("failures"),
        *[F.count_if(F.col(f) == 1).cast("bigint").alias(f) for f in FAILURE_FLAG_COLUMNS],
    )
    rate = F.lit(100.0) * safe_divide(F.col("failures").cast("double"), F.col("readings"))
    return counts.select(
        "product_variant", "readings", "failures", rate.alias("failure_rate_pct"), *FAILURE_FLAG_COLUMNS
    ).orderBy("product_variant")


def _count_bins(edges: list[list[float]]) -> Callable:
    """Count the values of each bin within a task; ``edges`` holds each column's inner edges."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = [np.zeros(len(inner) + 1, np.int64) for inner in edges]
        for batch in batches:
            for at, inner in enumerate(edges):
                value = batch.column(at).drop_null().to_numpy(zero_copy_only=False)
                counts[at] += np.bincount(np.searchsorted(inner, value, "right"), minlength=len(inner) + 1)
        for at, found in enumerate(counts):
            columns = [np.full(len(found), at), np.arange(1, len(found) + 1), found]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["at", "bin", "count"])

    return run


def histograms(
    df: DataFrame, columns: Sequence[str], bins: int = 40, stats_rows: list | None = None
) -> DataFrame:
    """Equal-width histograms (last bin closed) and means, empty bins included.

    Bin i spans its low edge up to, not including, its high edge.  Bounds come
    from one aggregate (one row per column); values are binned in one pass and
    counted within each task; a spine of ``bins`` rows per column supplies the
    empty bins.
    """
    rows = stats_rows if stats_rows is not None else column_statistics(df, columns)
    rows = [r for r in rows if r["column_name"] in columns]
    stats = df.sparkSession.createDataFrame(rows, _STATS_SCHEMA).select(
        "column_name",
        F.col("min").alias("lo"),
        F.col("max").alias("hi"),
        F.col("mean").alias("column_mean"),
    )
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    stats = stats.withColumn("w", width)
    edge_lo = F.col("lo") + (F.col("bin") - 1) * F.col("w")
    edge_hi = F.col("lo") + F.col("bin") * F.col("w")
    edges = []
    for r in rows:
        w = 0.0 if r["min"] is None else (r["max"] - r["min"]) / bins
        # Equal values all belong to the first bin.
        edges.append([r["min"] + i * w for i in range(1, bins)] if w > 0 else [])
    names = F.array(*[F.lit(r["column_name"]) for r in rows])
    counts = (
        df.select(*[F.col(r["column_name"]).cast("double").alias(f"_{i}") for i, r in enumerate(rows)])
        .mapInArrow(_count_bins(edges), "at long, bin long, count long")
        .groupBy(names[F.col("at")].alias("column_name"), F.col("bin").cast("int").alias("bin"))
        .agg(F.sum("count").alias("count"))
    )
    spine = stats.select(
        "column_name", "lo", "w", "column_mean", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin")
    )
    order = F.array_position(F.array(*[F.lit(c) for c in columns]), F.col("column_name"))
    return (
        spine.join(counts, on=["column_name", "bin"], how="left")
        .select(
            "column_name",
            "bin",
            edge_lo.alias("bin_low"),
            edge_hi.alias("bin_high"),
            F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
            "column_mean",
        )
        .orderBy(order, "bin")
    )


def sensor_histograms(sensors: DataFrame, bins: int = 40, stats_rows: list | None = None) -> DataFrame:
    return histograms(sensors, SENSOR_COLUMNS, bins, stats_rows)


_MOMENTS = ["n", "x", "y", "xx", "yy", "xy"]


def _pair_moments(pairs: list[tuple[int, int]]) -> Callable:
    """Per pair of columns and task: rows with both values, their means, and the summed
    squares and products of the distances to the means."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(pairs), len(_MOMENTS)))
        for batch in batches:
            known = [c.is_valid().to_numpy(zero_copy_only=False) for c in batch.columns]
            values = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            for pair, (a, b) in enumerate(pairs):
                both = known[a] & known[b]
                x, y = values[a][both], values[b][both]
                if not len(x):
                    continue
                # Distances to a value of the batch are exactly zero in a constant column.
                dx, dy = x - x[0], y - y[0]
                mx, my = dx.mean(), dy.mean()
                dx, dy = dx - mx, dy - my
                n, sx, sy, *_ = total[pair]
                m = len(x)
                gx, gy, weight = x[0] + mx - sx, y[0] + my - sy, n * m / (n + m)
                total[pair] += (
                    m,
                    gx * m / (n + m) if n else gx,
                    gy * m / (n + m) if n else gy,
                    dx @ dx + gx * gx * weight,
                    dy @ dy + gy * gy * weight,
                    dx @ dy + gx * gy * weight,
                )
        columns = [np.arange(len(pairs)), *total.T]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["pair", *_MOMENTS])

    return run


def correlation_matrix(df: DataFrame, columns: Sequence[str] = CORRELATION_COLUMNS) -> DataFrame:
    """Pearson correlation of every pair below the diagonal, over pairwise non-null rows.

    NULL when fewer than two such rows or either column is constant over them;
    clamped to [-1, 1] against rounding.  Each task sums up its rows around their own
    means, which is numerically stable, and leaves one row per pair.
    """
    pairs = [(i, j) for i in range(len(columns)) for j in range(i)]
    parts = (
        df.select(*[F.col(c).cast("double").alias(f"_{i}") for i, c in enumerate(columns)])
        .mapInArrow(_pair_moments(pairs), "pair long, " + ", ".join(f"{c} double" for c in _MOMENTS))
        .where("n > 0")
    )
    # One row per task and pair.  Means are taken from the pair's lowest one, so equal means differ by zero.
    of_pair = Window.partitionBy("pair")
    n, x, y = F.col("n"), F.col("x") - F.min("x").over(of_pair), F.col("y") - F.min("y").over(of_pair)
    parts = parts.select("pair", "n", "xx", "yy", "xy", x.alias("x"), y.alias("y"))

    def joined(a: str, b: str) -> Column:
        between = F.sum(n * F.col(a) * F.col(b)) - F.sum(n * F.col(a)) * F.sum(n * F.col(b)) / F.sum(n)
        return F.sum(a + b) + between

    stats = parts.groupBy("pair").agg(
        F.sum("n").cast("bigint").alias("pairs"),
        joined("x", "y").alias("_cv"),
        F.sqrt(joined("x", "x")).alias("_sx"),
        F.sqrt(joined("y", "y")).alias("_sy"),
    )
    r = safe_divide(F.col("_cv"), F.col("_sx") * F.col("_sy"))
    r = F.when((F.col("pairs") >= 2) & (F.col("_sx") > 0) & (F.col("_sy") > 0), r)
    clamped = F.when(r < -1.0, F.lit(-1.0)).when(r > 1.0, F.lit(1.0)).otherwise(r)
    known = stats.select("pair", "pairs", clamped.alias("correlation"))
    # Every pair has its row, even over an empty table.
    names = [
        F.struct(F.lit(i).alias("pair"), F.lit(a).alias("column_a"), F.lit(b).alias("column_b"))
        for i, (a, b) in enumerate((a, b) for k, a in enumerate(columns) for b in columns[:k])
    ]
    every = df.sparkSession.range(1).select(F.inline(F.array(*names)))
    return (
        every.join(known, "pair", "left")
        .orderBy("pair")
        .select("column_a", "column_b", F.coalesce("pairs", F.lit(0)).alias("pairs"), "correlation")
    )


def _iqr(
    df: DataFrame, columns: Sequence[str], k: float, exact: bool, quartiles: DataFrame | None = None
) -> DataFrame:
    if quartiles is not None:
        q = quartiles.where(F.col("column_name").isin(list(columns)))
    else:
        q = exact_quartiles(df, columns) if exact else approx_quantiles(to_long(df, columns), [0.25, 0.75])
    # Two values per column.
    found = {(r["column_name"], r["q"]): r["value"] for r in q.collect()}
    entries = []
    for c in columns:
        q1, q3 = found.get((c, 0.25)), found.get((c, 0.75))
        lower = upper = None
        if q1 is not None and q3 is not None:
            lower, upper = q1 - k * (q3 - q1), q3 + k * (q3 - q1)
        value = F.col(c).cast("double")
        outside = (value < F.lit(lower).cast("double")) | (value > F.lit(upper).cast("double"))
        n = F.count_if(outside)
        limits = {"q1": q1, "q3": q3, "lower_fence": lower, "upper_fence": upper}
        entries.append(
            F.struct(
                F.lit(c).alias("column_name"),
                *[F.lit(v).cast("double").alias(name) for name, v in limits.items()],
                n.cast("bigint").alias("outlier_count"),
                (F.lit(100.0) * safe_divide(n.cast("double"), F.count(F.lit(1)))).alias("outlier_pct"),
            )
        )
    return df.agg(F.array(*entries).alias("columns")).select(F.inline("columns"))


def iqr_outliers(
    df: DataFrame,
    columns: Sequence[str] = SENSOR_COLUMNS,
    k: float = 1.5,
    quartiles: DataFrame | None = None,
) -> DataFrame:
    """Values strictly outside the exact interquartile fences, counted, never removed."""
    return _iqr(df, columns, k, exact=True, quartiles=quartiles)


def approx_iqr_outliers(
    df: DataFrame, columns: Sequence[str] = SENSOR_COLUMNS, k: float = 1.5
) -> DataFrame:
    """As ``iqr_outliers`` with sketch quartiles, for tables too large for exact ones."""
    return _iqr(df, columns, k, exact=False)


def production_coverage(production: DataFrame) -> DataFrame:
    """Records, distinct machine ids (exact), first and last shift dates."""
    return production.agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("machine_id").cast("bigint").alias("machines"),
        F.min("shift_date").alias("first_date"),
        F.max("shift_date").alias("last_date"),
    )


def incident_summary(incidents: DataFrame) -> DataFrame:
    """Reports and distinct incident types per severity, plus a total row."""
    kinds = incidents.groupBy("severity", "incident_type").agg(F.count(F.lit(1)).alias("_n"))
    rolled = with_blank_row(kinds, "_n").rollup("severity").agg(
        (F.grouping("severity") == 1).alias("is_total"),
        F.sum("_n").alias("incidents"),
        F.count_distinct("incident_type").cast("bigint").alias("incident_types"),
    )
    kept = rolled.where(F.col("is_total") | F.col("severity").isNotNull())
    return kept.select("severity", "is_total", "incidents", "incident_types").orderBy("is_total", "severity")


# ---------------------------------------------------------------------------
# SQL statements of the same profiles (DuckDB dialect).


def _round2_sql(expr: str) -> str:
    return f"CAST(ROUND(CAST({expr} AS DECIMAL(38,12)), 2) AS DOUBLE)"


def _describe_sql(columns: Sequence[str]) -> str:
    r = _round2_sql
    parts = []
    for i, c in enumerate(columns):
        v = f"CAST({c} AS DOUBLE)"
        parts.append(
            f"SELECT '{c}' AS column_name, COUNT({v}) AS count, {r(f'AVG({v})')} AS mean,"
            f" {r(f'STDDEV_SAMP({v})')} AS std, {r(f'MIN({v})')} AS min,"
            f" {r(f'QUANTILE_CONT({v}, 0.25)')} AS p25, {r(f'QUANTILE_CONT({v}, 0.5)')} AS p50,"
            f" {r(f'QUANTILE_CONT({v}, 0.75)')} AS p75, {r(f'MAX({v})')} AS max,"
            f" {i} AS _o FROM sensor_readings"
        )
    return "SELECT * EXCLUDE (_o) FROM (" + " UNION ALL ".join(parts) + ") ORDER BY _o"


DESCRIBE_NUMERIC_SQL = _describe_sql(SENSOR_NUMERIC_COLUMNS)

DUPLICATE_ROW_COUNT_SQL = """
SELECT 'sensor_readings' AS table_name, COUNT(*) AS total_rows,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM sensor_readings)) AS duplicate_rows
FROM sensor_readings
UNION ALL
SELECT 'production_records', COUNT(*),
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM production_records))
FROM production_records
"""

VALUE_COUNTS_SQL = """
SELECT * FROM (
  SELECT 'sensor_readings' AS table_name, 'product_type' AS column_name, product_type AS value, COUNT(*) AS count
  FROM sensor_readings WHERE product_type IS NOT NULL GROUP BY product_type
  UNION ALL
  SELECT 'production_records', 'shift', shift, COUNT(*) FROM production_records WHERE shift IS NOT NULL GROUP BY shift
  UNION ALL
  SELECT 'shift_incidents', 'severity', severity, COUNT(*) FROM shift_incidents WHERE severity IS NOT NULL GROUP BY severity
) ORDER BY table_name, column_name, count DESC, value
"""

FAILURE_RATE_SQL = """
SELECT COUNT(machine_failure) AS readings, COUNT(*) FILTER (WHERE machine_failure = 1) AS failures,
       100e0 * COUNT(*) FILTER (WHERE machine_failure = 1) / NULLIF(COUNT(machine_failure), 0) AS failure_rate_pct
FROM sensor_readings
"""

FAILURE_FLAG_COUNTS_SQL = """
SELECT flag, count FROM (
  SELECT 'TWF' AS flag, COUNT(*) FILTER (WHERE twf = 1) AS count FROM sensor_readings
  UNION ALL SELECT 'HDF', COUNT(*) FILTER (WHERE hdf = 1) FROM sensor_readings
  UNION ALL SELECT 'PWF', COUNT(*) FILTER (WHERE pwf = 1) FROM sensor_readings
  UNION ALL SELECT 'OSF', COUNT(*) FILTER (WHERE osf = 1) FROM sensor_readings
  UNION ALL SELECT 'RNF', COUNT(*) FILTER (WHERE rnf = 1) FROM sensor_readings
) ORDER BY count, flag
"""


def _histogram_sql(table: str, columns: Sequence[str], bins: int = 40) -> str:
    parts = []
    for i, c in enumerate(columns):
        parts.append(
            f"""SELECT '{c}' AS column_name, {i} AS _o, b.bin,
       s.lo + (b.bin - 1) * s.w AS bin_low, s.lo + b.bin * s.w AS bin_high,
       (SELECT COUNT(*) FROM {table} x WHERE x.{c} IS NOT NULL AND
          CASE WHEN s.w > 0 THEN CAST(x.{c} AS DOUBLE) >= s.lo + (b.bin - 1) * s.w
             AND (CAST(x.{c} AS DOUBLE) < s.lo + b.bin * s.w OR b.bin = {bins}) ELSE b.bin = 1 END) AS count,
       s.mean AS column_mean
FROM (SELECT MIN(CAST({c} AS DOUBLE)) AS lo, (MAX(CAST({c} AS DOUBLE)) - MIN(CAST({c} AS DOUBLE))) / {bins}e0 AS w,
             AVG(CAST({c} AS DOUBLE)) AS mean FROM {table}) s,
     (SELECT unnest(range(1, {bins + 1})) AS bin) b"""
        )
    return (
        "SELECT column_name, CAST(bin AS INTEGER) AS bin, bin_low, bin_high, count, column_mean FROM ("
        + " UNION ALL ".join(parts)
        + ") ORDER BY _o, bin"
    )


SENSOR_HISTOGRAMS_SQL = _histogram_sql("sensor_readings", SENSOR_COLUMNS)


def _correlation_sql(columns: Sequence[str]) -> str:
    parts = []
    for i, a in enumerate(columns):
        for j in range(i):
            b = columns[j]
            both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
            x, y = f"CAST({a} AS DOUBLE)", f"CAST({b} AS DOUBLE)"
            parts.append(
                f"""SELECT '{a}' AS column_a, '{b}' AS column_b, COUNT(*) FILTER (WHERE {both}) AS pairs,
  CASE WHEN COUNT(*) FILTER (WHERE {both}) >= 2
        AND STDDEV_SAMP({x}) FILTER (WHERE {both}) > 0 AND STDDEV_SAMP({y}) FILTER (WHERE {both}) > 0
       THEN LEAST(GREATEST(COVAR_SAMP({x}, {y}) / (STDDEV_SAMP({x}) FILTER (WHERE {both})
                                                  * STDDEV_SAMP({y}) FILTER (WHERE {both})), -1), 1) END AS correlation
FROM sensor_readings"""
            )
    return " UNION ALL ".join(parts)


CORRELATION_MATRIX_SQL = _correlation_sql(CORRELATION_COLUMNS)


def _iqr_sql(columns: Sequence[str], k: float = 1.5) -> str:
    parts = []
    for i, c in enumerate(columns):
        parts.append(
            f"""SELECT '{c}' AS column_name, {i} AS _o, q1, q3, q1 - {k} * (q3 - q1) AS lower_fence,
       q3 + {k} * (q3 - q1) AS upper_fence,
       (SELECT COUNT(*) FROM sensor_readings x WHERE x.{c} < q1 - {k} * (q3 - q1) OR x.{c} > q3 + {k} * (q3 - q1)) AS outlier_count,
       100e0 * (SELECT COUNT(*) FROM sensor_readings x WHERE x.{c} < q1 - {k} * (q3 - q1) OR x.{c} > q3 + {k} * (q3 - q1))
             / (SELECT COUNT(*) FROM sensor_readings) AS outlier_pct
FROM (SELECT QUANTILE_CONT(CAST({c} AS DOUBLE), 0.25) AS q1, QUANTILE_CONT(CAST({c} AS DOUBLE), 0.75) AS q3 FROM sensor_readings)"""
        )
    return "SELECT * EXCLUDE (_o) FROM (" + " UNION ALL ".join(parts) + ") ORDER BY _o"


IQR_OUTLIERS_SQL = _iqr_sql(SENSOR_COLUMNS)

PRODUCTION_COVERAGE_SQL = """
SELECT COUNT(*) AS records, COUNT(DISTINCT machine_id) AS machines,
       MIN(shift_date) AS first_date, MAX(shift_date) AS last_date
FROM production_records
"""

INCIDENT_SUMMARY_SQL = """
SELECT severity, false AS is_total, COUNT(*) AS incidents, COUNT(DISTINCT incident_type) AS incident_types
FROM shift_incidents WHERE severity IS NOT NULL GROUP BY severity
UNION ALL
SELECT NULL, true, COUNT(*), COUNT(DISTINCT incident_type) FROM shift_incidents
"""

PROFILE_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {i + 1} AS position, '{t}' AS data_type,"
    f" COUNT(*) FILTER (WHERE {c} IS NULL) AS null_count, COUNT(*) AS row_count FROM sensor_readings"
    for i, (c, t) in enumerate(
        [
            ("udi", "bigint"),
            ("product_id", "string"),
            ("product_type", "string"),
            ("air_temp_k", "double"),
            ("process_temp_k", "double"),
            ("rotational_speed_rpm", "bigint"),
            ("torque_nm", "double"),
            ("tool_wear_min", "bigint"),
            ("machine_failure", "int"),
            ("twf", "int"),
            ("hdf", "int"),
            ("pwf", "int"),
            ("osf", "int"),
            ("rnf", "int"),
        ]
    )
)

FAILURE_MODES_BY_VARIANT_SQL = """
SELECT upper(substr(product_id, 1, 1)) AS product_variant, COUNT(*) AS readings,
       COUNT(*) FILTER (WHERE machine_failure = 1) AS failures,
       100e0 * COUNT(*) FILTER (WHERE machine_failure = 1) / COUNT(*) AS failure_rate_pct,
       COUNT(*) FILTER (WHERE twf = 1) AS twf, COUNT(*) FILTER (WHERE hdf = 1) AS hdf,
       COUNT(*) FILTER (WHERE pwf = 1) AS pwf, COUNT(*) FILTER (WHERE osf = 1) AS osf,
       COUNT(*) FILTER (WHERE rnf = 1) AS rnf
FROM (SELECT DISTINCT * FROM sensor_readings)
GROUP BY 1 ORDER BY 1
"""
