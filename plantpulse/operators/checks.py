"""Data checks: the loader's fact checks and the declared key constraints.

Checks report, they never remove rows.  Each table is scanned once for all of
its not-null and foreign-key checks (the foreign key is a left join to the
small set of registered ids) and once more for its primary key (a grouped
count with partial aggregation).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRODUCTION_NOT_NULL = [
    "machine_id",
    "shift_date",
    "shift",
    "planned_time_min",
    "run_time_min",
    "downtime_min",
    "units_produced",
    "defects",
]
REGISTRY_NOT_NULL = ["machine_type", "line", "plant_section"]


def validate_fact(production: DataFrame) -> DataFrame:
    """Rows without a machine id and rows with negative downtime."""
    return production.agg(
        F.count_if(F.col("machine_id").isNull()).cast("bigint").alias("null_machine_ids"),
        F.count_if(F.col("downtime_min") < 0).cast("bigint").alias("negative_downtime"),
    )


def _primary_key_violations(df: DataFrame, table: str, key: str) -> DataFrame:
    """Rows whose key is NULL or shared with another row."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    bad = F.when(F.col(key).isNull() | (F.col("_n") > 1), F.col("_n")).otherwise(F.lit(0))
    return per_key.agg(
        F.lit(table).alias("table_name"),
        F.lit(key).alias("column_name"),
        F.lit("primary_key").alias("rule"),
        F.coalesce(F.sum(bad), F.lit(0)).cast("bigint").alias("violations"),
    )


def _rule_rows(table: str, counts: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    entries = [
        F.struct(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.lit(rule).alias("rule"),
            F.col(alias).cast("bigint").alias("violations"),
        )
        for column, rule, alias in rules
    ]
    return counts.select(F.inline(F.array(*entries)))


def check_constraints(production: DataFrame, machines: DataFrame) -> DataFrame:
    """Violations of declared primary keys, NOT NULL columns and the machine foreign key."""
    registered = machines.where(F.col("machine_id").isNotNull()).select("machine_id").distinct()
    registered = registered.withColumn("_known", F.lit(True))
    prod = production.join(registered, on="machine_id", how="left")
    prod_counts = prod.agg(
        *[F.count_if(F.col(c).isNull()).alias(f"nn_{c}") for c in PRODUCTION_NOT_NULL],
        F.count_if(F.col("machine_id").isNotNull() & F.col("_known").isNull()).alias("fk"),
    )
    prod_rules = [(c, "not_null", f"nn_{c}") for c in PRODUCTION_NOT_NULL] + [
        ("machine_id", "foreign_key", "fk")
    ]
    reg_counts = machines.agg(
        *[F.count_if(F.col(c).isNull()).alias(f"nn_{c}") for c in REGISTRY_NOT_NULL]
    )
    reg_rules = [(c, "not_null", f"nn_{c}") for c in REGISTRY_NOT_NULL]
    return (
        _primary_key_violations(production, "production_records", "production_id")
        .unionByName(_primary_key_violations(machines, "machine_registry", "machine_id"))
        .unionByName(_rule_rows("production_records", prod_counts, prod_rules))
        .unionByName(_rule_rows("machine_registry", reg_counts, reg_rules))
    )


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per table, one output row per table."""
    out = None
    for name, df in tables.items():
        one = df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
        out = one if out is None else out.unionByName(one)
    return out


VALIDATE_FACT_SQL = """
SELECT COUNT(*) FILTER (WHERE machine_id IS NULL) AS null_machine_ids,
       COUNT(*) FILTER (WHERE downtime_min < 0) AS negative_downtime
FROM production_records
"""


def _nn_sql(table: str, cols: list[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}', '{c}', 'not_null', COUNT(*) FILTER (WHERE {c} IS NULL) FROM {table}"
        for c in cols
    )


CHECK_CONSTRAINTS_SQL = f"""
SELECT 'production_records' AS table_name, 'production_id' AS column_name, 'primary_key' AS rule,
       COALESCE(SUM(n) FILTER (WHERE production_id IS NULL OR n > 1), 0)::BIGINT AS violations
FROM (SELECT production_id, COUNT(*) AS n FROM production_records GROUP BY production_id)
UNION ALL
SELECT 'machine_registry', 'machine_id', 'primary_key',
       COALESCE(SUM(n) FILTER (WHERE machine_id IS NULL OR n > 1), 0)::BIGINT
FROM (SELECT machine_id, COUNT(*) AS n FROM machine_registry GROUP BY machine_id)
UNION ALL {_nn_sql('production_records', PRODUCTION_NOT_NULL)}
UNION ALL {_nn_sql('machine_registry', REGISTRY_NOT_NULL)}
UNION ALL
SELECT 'production_records', 'machine_id', 'foreign_key', COUNT(*)
FROM production_records p
WHERE p.machine_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM machine_registry r WHERE r.machine_id = p.machine_id)
"""
