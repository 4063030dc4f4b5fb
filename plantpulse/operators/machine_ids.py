"""Machine ids as people type them: comparing and repairing them.

Both logs hold ids in lower case or with stray spaces, and some that no registered
machine has.  ``machine_key`` makes variants of one id equal; ``machine_id_repairs``
lists the ids that match no registered one, with what they could stand for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def machine_key(machine_id: str | Column = "machine_id") -> Column:
    """The id without regard to letter case and surrounding spaces."""
    col = F.col(machine_id) if isinstance(machine_id, str) else machine_id
    return F.upper(F.trim(col))


def _registered(machines: DataFrame) -> DataFrame:
    """Registry ids by key: the least spelling and all of them."""
    return (
        machines.where(F.col("machine_id").isNotNull())
        .groupBy(machine_key().alias("machine_key"))
        .agg(F.min("machine_id").alias("registered"), F.collect_set("machine_id").alias("spellings"))
    )


def repair_machine_ids(log: DataFrame, machines: DataFrame) -> DataFrame:
    """The log with every id that differs from a registered one in case or spaces only
    replaced by it.

    All rows and other values stay.  Null ids, ids spelt as registered and ids that match
    nothing stay as given.
    """
    known = _registered(machines)
    joined = log.withColumn("machine_key", machine_key()).join(known, "machine_key", "left")
    as_given = F.array_contains("spellings", F.col("machine_id"))
    repaired = F.when(as_given, F.col("machine_id")).otherwise(F.coalesce("registered", "machine_id"))
    return joined.withColumn("machine_id", repaired).select(*log.columns)


def _one_character_less(key: Column) -> Column:
    """The key and every string that it becomes when one character is deleted.

    Two strings that are one edit apart always share one of these, so an equality join
    finds all neighbours without comparing every pair.
    """
    shorter = F.transform(
        F.sequence(F.lit(1), F.greatest(F.char_length(key), F.lit(1))),
        lambda i: F.concat(F.substr(key, F.lit(1), i - 1), F.substr(key, i + 1)),
    )
    return F.array_distinct(F.concat(F.array(key), shorter))


def machine_id_repairs(production: DataFrame, incidents: DataFrame, machines: DataFrame) -> DataFrame:
    """Ids of either log that no registered machine has exactly, and how to repair them.

    ``repaired_id`` is the registered id that differs in letter case or surrounding spaces
    only.  An id without one is not guessed: ``candidates`` lists the registered ids one
    inserted, deleted or replaced character away, for a person to choose from.
    """
    def counted(log: DataFrame, column: str) -> DataFrame:
        used = log.where(F.col("machine_id").isNotNull()).groupBy("machine_id")
        return used.agg(F.count(F.lit(1)).alias(column))

    rows = ("production_rows", "incident_rows")
    used = counted(production, rows[0]).join(counted(incidents, rows[1]), "machine_id", "full_outer")
    exact = machines.select("machine_id").distinct()
    known = _registered(machines)
    unknown = (
        used.join(exact, "machine_id", "left_anti")
        .withColumn("machine_key", machine_key())
        .join(known.select("machine_key", "registered"), "machine_key", "left")
    )
    near = known.select(
        F.col("machine_key").alias("near_key"),
        "spellings",
        F.explode(_one_character_less(F.col("machine_key"))).alias("part"),
    )
    keys = unknown.where("registered IS NULL").select("machine_key").distinct()
    candidates = (
        keys.withColumn("part", F.explode(_one_character_less(F.col("machine_key"))))
        .join(near, "part")
        .where(F.levenshtein("machine_key", "near_key") == 1)
        .groupBy("machine_key")
        .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("spellings")))).alias("candidates"))
    )
    return unknown.join(candidates, "machine_key", "left").select(
        "machine_id",
        F.col("registered").alias("repaired_id"),
        F.coalesce("candidates", F.array().cast("array<string>")).alias("candidates"),
        *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in rows),
    )


def write_repaired_logs(
    spark: SparkSession, production: DataFrame, incidents: DataFrame, machines: DataFrame, path: str
) -> tuple[DataFrame, DataFrame]:
    """Write both logs with repaired machine ids under ``path``, and return them."""
    logs = {"production_records": production, "shift_incidents": incidents}
    for name, log in logs.items():
        repair_machine_ids(log, machines).write.parquet(f"{path}/{name}")
    return tuple(spark.read.schema(log.schema).parquet(f"{path}/{name}") for name, log in logs.items())


MACHINE_ID_REPAIR_SQL = """
WITH logs AS (
  SELECT machine_id, 1 AS p, 0 AS i FROM production_records
  UNION ALL SELECT machine_id, 0, 1 FROM shift_incidents
), used AS (
  SELECT machine_id, CAST(SUM(p) AS BIGINT) AS production_rows, CAST(SUM(i) AS BIGINT) AS incident_rows
  FROM logs WHERE machine_id IS NOT NULL AND machine_id NOT IN (SELECT machine_id FROM machine_registry)
  GROUP BY machine_id
), repaired AS (
  SELECT u.*, (SELECT MIN(r.machine_id) FROM machine_registry r
               WHERE upper(trim(r.machine_id)) = upper(trim(u.machine_id))) AS repaired_id
  FROM used u
)
SELECT machine_id, repaired_id,
       CASE WHEN repaired_id IS NOT NULL THEN CAST([] AS VARCHAR[]) ELSE COALESCE((
         SELECT list_sort(list(DISTINCT r.machine_id)) FROM machine_registry r
         WHERE levenshtein(upper(trim(r.machine_id)), upper(trim(d.machine_id))) = 1), []) END AS candidates,
       production_rows, incident_rows
FROM repaired d
"""
