"""Table readers and the declared schemas of the clinic tables.

Tables are Parquet, one folder or file per table, read by name from a folder
given by the caller.  Reading with ``spark.read.parquet`` lets Catalyst push
filters and column pruning into the scan; callers select the columns they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# Booking event topic: arrival number, arrival time, raw JSON text.
EVENT_MESSAGES = StructType(
    [
        StructField("seq", LongType(), False),
        StructField("clock", TimestampType(), False),
        StructField("value", StringType(), True),
    ]
)

APPOINTMENTS = StructType(
    [
        StructField("id", LongType(), False),
        StructField("patient_id", StringType(), True),
        StructField("doctor_id", StringType(), True),
        StructField("time", TimestampNTZType(), True),
    ]
)

INVOICES = StructType(
    [
        StructField("id", LongType(), False),
        StructField("appointment_id", StringType(), False),
        StructField("amount", DecimalType(10, 2), False),
        StructField("status", StringType(), False),
        StructField("pdf_url", StringType(), True),
        StructField("patient_id", StringType(), True),
        StructField("created_at", TimestampType(), True),
    ]
)

# The invoice layout before the document and patient columns were added.
INVOICES_LEGACY = StructType([f for f in INVOICES.fields if f.name not in ("pdf_url", "patient_id")])

PAY_REQUESTS = StructType(
    [
        StructField("seq", LongType(), False),
        StructField("clock", TimestampType(), False),
        StructField("invoice_id", LongType(), False),
    ]
)

PATIENTS = StructType([StructField("id", StringType(), False), StructField("item", StringType(), False)])

PATIENT_WRITES = StructType(
    [
        StructField("seq", LongType(), False),
        StructField("clock", TimestampType(), False),
        StructField("path_id", StringType(), True),
        StructField("body", StringType(), False),
    ]
)

USERS = StructType(
    [
        StructField("id", LongType(), False),
        StructField("email", StringType(), False),
        StructField("password_hash", StringType(), False),
    ]
)

AUTH_REQUESTS = StructType(
    [
        StructField("seq", LongType(), False),
        StructField("clock", TimestampType(), False),
        StructField("route", StringType(), False),
        StructField("email", StringType(), True),
        StructField("password_hash", StringType(), True),
    ]
)

BOOKING_REQUESTS = StructType(
    [
        StructField("seq", LongType(), False),
        StructField("clock", TimestampType(), False),
        StructField("patientId", StringType(), True),
        StructField("doctorId", StringType(), True),
        StructField("time", StringType(), True),
    ]
)

PORTAL_MESSAGES = EVENT_MESSAGES

LOG_LINES = StructType(
    [
        StructField("clock", TimestampType(), False),
        StructField("pod_uid", StringType(), False),
        StructField("container", StringType(), False),
        StructField("value", StringType(), True),
    ]
)

PODS = StructType(
    [
        StructField("pod_uid", StringType(), False),
        StructField("namespace", StringType(), False),
        StructField("pod", StringType(), False),
        StructField("node", StringType(), False),
        StructField("app", StringType(), True),
    ]
)

SCHEMAS = {
    "appointment_events": EVENT_MESSAGES,
    "appointments": APPOINTMENTS,
    "invoices": INVOICES,
    "pay_requests": PAY_REQUESTS,
    "patients": PATIENTS,
    "patient_writes": PATIENT_WRITES,
    "users": USERS,
    "auth_requests": AUTH_REQUESTS,
    "booking_requests": BOOKING_REQUESTS,
    "portal_messages": PORTAL_MESSAGES,
    "log_lines": LOG_LINES,
    "pods": PODS,
}


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` inside ``folder`` (``<folder>/<name>.parquet``)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def topic_glob(folder: str, name: str) -> str:
    """Glob of the files of table ``name``, for a file stream source.

    Matches both a single ``<name>.parquet`` file and a folder of that name.
    """
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over all cores when it has fewer partitions than cores.

    Parsing text is CPU-bound; a table stored as a single small file is read
    by one task.  A round-robin repartition then lets every core parse.  Large
    tables are split by the scan itself and are returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_table(spark: SparkSession, folder: str, name: str, spread_out: bool = False) -> DataFrame:
    """Read table ``name`` from ``folder``, columns in declared order.

    Missing columns of a known table are added as NULL, so older layouts read
    with the current schema.  ``spread_out`` applies ``spread`` to the scan.
    """
    df = spark.read.parquet(table_path(folder, name))
    if spread_out:
        df = spread(df)
    schema = SCHEMAS.get(name)
    if schema is None:
        return df
    cols = []
    present = set(df.columns)
    for f in schema.fields:
        if f.name in present:
            c = F.col(f.name)
            if df.schema[f.name].dataType != f.dataType:
                c = c.cast(f.dataType)
            cols.append(c.alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def read_optional(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    """Like ``read_table`` but returns None when the table is missing or unreadable."""
    try:
        df = read_table(spark, folder, name)
        _ = df.schema
        return df
    except Exception:
        return None


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    lower_id: int,
    upper_id: int,
    partitions: int,
) -> DataFrame:
    """Read a relational table over JDBC, split into ranges of its ``id`` key.

    Each of the ``partitions`` tasks reads one id range, so the scan is
    parallel; filters on the result are pushed into the database query.
    Connection settings and credentials come from the caller.
    """
    return spark.read.jdbc(
        url, table, column="id", lowerBound=lower_id, upperBound=upper_id,
        numPartitions=partitions, properties=properties,
    )
