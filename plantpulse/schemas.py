"""Fixed schemas and plant constants.

Every table is read by an explicit schema, never by inference, so a dirty file
cannot silently change a column's type.  Names are snake_case; the raw sensor
export uses spaced, bracketed headers, mapped in ``SENSOR_CSV_HEADERS``.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Ideal production rate in units per minute (30 units an hour).
IDEAL_RATE = 0.5
# Planned minutes of one shift (8 hours, no planned stops).
PLANNED_SHIFT_MIN = 480.0
# World-class OEE target and the dashboard's colour bands.
OEE_TARGET = 0.85
OEE_GREEN_ABOVE = 0.85
OEE_YELLOW_ABOVE = 0.65
# Downtime share above which a machine is flagged on the dashboard.
DOWNTIME_ALERT_THRESHOLD = 0.15

# Failure-mode flags in priority order: the first set flag names the failure.
FAILURE_MODES = ["TWF", "HDF", "PWF", "OSF", "RNF"]
FAILURE_FLAG_COLUMNS = [m.lower() for m in FAILURE_MODES]

# The five continuous sensor columns of a controller reading.
SENSOR_COLUMNS = [
    "air_temp_k",
    "process_temp_k",
    "rotational_speed_rpm",
    "torque_nm",
    "tool_wear_min",
]

# Plant KPI targets: (kpi, direction, target).
KPI_TARGETS = [
    ("availability", "at_least", 0.90),
    ("performance", "at_least", 0.95),
    ("quality", "at_least", 0.99),
    ("oee", "at_least", 0.85),
    ("defect_rate", "at_most", 0.01),
    ("downtime_pct", "at_most", 0.10),
    ("mom_change", "above", 0.0),
]


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SENSOR_READINGS = _struct(
    [
        ("udi", T.LongType()),
        ("product_id", T.StringType()),
        ("product_type", T.StringType()),
        ("air_temp_k", T.DoubleType()),
        ("process_temp_k", T.DoubleType()),
        ("rotational_speed_rpm", T.LongType()),
        ("torque_nm", T.DoubleType()),
        ("tool_wear_min", T.LongType()),
        ("machine_failure", T.IntegerType()),
        ("twf", T.IntegerType()),
        ("hdf", T.IntegerType()),
        ("pwf", T.IntegerType()),
        ("osf", T.IntegerType()),
        ("rnf", T.IntegerType()),
    ]
)

# Header of the raw sensor CSV export, in column order, and our name for each.
SENSOR_CSV_HEADERS = {
    "UDI": "udi",
    "Product ID": "product_id",
    "Type": "product_type",
    "Air temperature [K]": "air_temp_k",
    "Process temperature [K]": "process_temp_k",
    "Rotational speed [rpm]": "rotational_speed_rpm",
    "Torque [Nm]": "torque_nm",
    "Tool wear [min]": "tool_wear_min",
    "Machine failure": "machine_failure",
    "TWF": "twf",
    "HDF": "hdf",
    "PWF": "pwf",
    "OSF": "osf",
    "RNF": "rnf",
}

PRODUCTION_RECORDS = _struct(
    [
        ("production_id", T.LongType()),
        ("machine_id", T.StringType()),
        ("shift_date", T.DateType()),
        ("shift", T.StringType()),
        ("planned_time_min", T.DoubleType()),
        ("run_time_min", T.DoubleType()),
        ("downtime_min", T.DoubleType()),
        ("units_produced", T.LongType()),
        ("defects", T.LongType()),
        ("failure_type", T.StringType()),
        ("air_temp_k", T.DoubleType()),
        ("process_temp_k", T.DoubleType()),
        ("rotational_speed", T.LongType()),
        ("torque_nm", T.DoubleType()),
        ("tool_wear_min", T.LongType()),
        ("logged_at", T.TimestampType()),
    ]
)

PRODUCTION_COLUMNS = [f.name for f in PRODUCTION_RECORDS.fields]
# The fourteen fact columns loaded into the warehouse (no id, no log time).
FACT_COLUMNS = PRODUCTION_COLUMNS[1:-1]

MACHINE_REGISTRY = _struct(
    [
        ("machine_id", T.StringType()),
        ("machine_type", T.StringType()),
        ("line", T.StringType()),
        ("plant_section", T.StringType()),
    ]
)

SHIFT_INCIDENTS = _struct(
    [
        ("incident_id", T.StringType()),
        ("machine_id", T.StringType()),
        ("shift_date", T.DateType()),
        ("shift", T.StringType()),
        ("incident_type", T.StringType()),
        ("duration_min", T.LongType()),
        ("severity", T.StringType()),
        ("reported_by", T.StringType()),
        ("notes", T.StringType()),
        ("submitted_at", T.TimestampType()),
    ]
)

DIM_DATE = _struct(
    [
        ("date_key", T.DateType()),
        ("day_of_week", T.StringType()),
        ("day_of_month", T.IntegerType()),
        ("month", T.IntegerType()),
        ("month_name", T.StringType()),
        ("quarter", T.StringType()),
        ("year", T.IntegerType()),
        ("week_number", T.IntegerType()),
        ("is_weekend", T.IntegerType()),
    ]
)

TABLE_SCHEMAS = {
    "sensor_readings": SENSOR_READINGS,
    "production_records": PRODUCTION_RECORDS,
    "machine_registry": MACHINE_REGISTRY,
    "shift_incidents": SHIFT_INCIDENTS,
}
