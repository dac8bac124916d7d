"""Exactly-once outputs for ``foreachBatch`` without deleting anything.

Each micro-batch writes its outputs into a fresh attempt folder
``<root>/<name>/batch_id=<n>/attempt=<id>`` and then appends one row to the
commit table ``<root>/_commits``.  Readers take only committed attempts, so a
batch that fails half-way and is run again leaves no duplicates, and a batch
that was already committed is skipped when the stream replays it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

COMMITS = StructType(
    [
        StructField("batch_id", LongType(), False),
        StructField("attempt", StringType(), False),
        StructField("rows", LongType(), False),
    ]
)


def read_or_empty(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The table at ``path``, empty only where the path does not exist; other errors are raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def commits(spark: SparkSession, root: str) -> DataFrame:
    """The commit table: one row per committed batch."""
    return read_or_empty(spark, f"{root}/_commits", COMMITS)


def is_committed(spark: SparkSession, root: str, batch_id: int) -> bool:
    return commits(spark, root).where(F.col("batch_id") == F.lit(batch_id)).limit(1).count() > 0


def rows_before(spark: SparkSession, root: str, batch_id: int) -> int:
    """Rows of the counted output in committed batches before ``batch_id``."""
    row = commits(spark, root).where(F.col("batch_id") < F.lit(batch_id)).agg(F.sum("rows").alias("n")).first()
    return int(row["n"]) if row and row["n"] is not None else 0


def last_id(spark: SparkSession, root: str, table: DataFrame) -> int:
    """Largest id of ``table`` when the job first started, remembered across restarts."""
    path, schema = f"{root}/_base", "base_id long"
    row = read_or_empty(spark, path, schema).first()
    if row is not None:
        return int(row["base_id"])
    found = table.agg(F.max("id")).first()
    base = int(found[0] or 0)
    spark.createDataFrame([(base,)], schema).write.mode("errorifexists").parquet(path)
    return base


def write_batch(
    spark: SparkSession,
    root: str,
    batch_id: int,
    outputs: Callable[[], dict[str, DataFrame]],
    counted: str | None = None,
    publish: Callable[[DataFrame], None] | None = None,
    partition_by: dict[str, list[str]] | None = None,
) -> bool:
    """Write the outputs of one micro-batch once; returns False when skipped.

    ``outputs`` builds the DataFrames to write (called only when the batch is
    not committed yet); they are written side by side, so that none waits for a
    slow one.  ``counted`` names the output whose row count goes
    into the commit row.  ``publish`` is called with that output, read back,
    just before the commit: a batch that fails there is published again.
    ``partition_by`` names the columns that part an output into folders.
    """
    if is_committed(spark, root, batch_id):
        return False
    attempt = uuid.uuid4().hex
    n, written = 0, None

    def path(name: str) -> str:
        return f"{root}/{name}/batch_id={batch_id}/attempt={attempt}"

    def write(name: str, df: DataFrame) -> None:
        df.write.mode("errorifexists").partitionBy(*(partition_by or {}).get(name, [])).parquet(path(name))

    found = outputs()
    with ThreadPoolExecutor(len(found)) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(write), *output) for output in found.items()]
    for one in running:
        one.result()
    if counted in found:
        written = spark.read.parquet(path(counted))
        n = written.count()
    if publish is not None and written is not None:
        publish(written)
    spark.createDataFrame([(batch_id, attempt, n)], COMMITS).write.mode("append").parquet(f"{root}/_commits")
    return True


def read_committed(spark: SparkSession, root: str, name: str, schema: StructType) -> DataFrame:
    """Rows of output ``name`` from committed attempts only."""
    data = read_or_empty(
        spark,
        f"{root}/{name}",
        StructType(list(schema.fields) + [StructField("batch_id", LongType()), StructField("attempt", StringType())]),
    )
    done = commits(spark, root).select("batch_id", "attempt")
    return data.join(done, ["batch_id", "attempt"], "left_semi").select(*schema.fieldNames())


def read_previous(spark: SparkSession, root: str, name: str, batch_id: int, schema: StructType) -> DataFrame:
    """Rows of output ``name`` from the last committed batch before ``batch_id``; none before the first."""
    last = commits(spark, root).where(F.col("batch_id") < F.lit(batch_id)).orderBy(F.desc("batch_id")).first()
    if last is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/{name}/batch_id={last['batch_id']}/attempt={last['attempt']}")


def read_since_whole(spark: SparkSession, root: str, name: str, batch_id: int, schema: StructType, every: int) -> DataFrame:
    """Rows of output ``name`` in the committed batches before ``batch_id``, from the last whole one on.

    For an output that holds everything known in each batch whose number is a
    multiple of ``every``, and only what changed in the others.
    """
    before = commits(spark, root).where(F.col("batch_id") < F.lit(batch_id))
    recent = before.where(F.col("batch_id") >= F.lit((batch_id - 1) // every * every)).collect()
    paths = [f"{root}/{name}/batch_id={c['batch_id']}/attempt={c['attempt']}" for c in recent]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
