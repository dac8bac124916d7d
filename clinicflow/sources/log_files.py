"""Container log files as the runtime lays them out.

``<root>/<namespace>_<pod>_<uid>/<container>/<n>.log``: the pod's id ends the name
of its folder, and lines end with a line feed.  Names that a path cannot carry are
written as ``path_name`` gives them, which leaves usual pod ids and container
names as they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Text read by one micro-batch, about.
BATCH_BYTES = 4 << 30
# Stands for empty text; in other text it is encoded, as it parts the names of a pod's folder.
_EMPTY = "_"


def path_name(text: Column) -> Column:
    """``text`` as one part of a path: percent-encoded but for letters, digits, ``-`` and inner dots."""
    encoded = F.replace(F.replace(F.url_encode(text), F.lit("_"), F.lit("%5F")), F.lit("*"), F.lit("%2A"))
    return F.when(text == "", F.lit(_EMPTY)).otherwise(F.regexp_replace(encoded, r"^\.", "%2E"))


def path_text(name: Column) -> Column:
    """The text that ``path_name`` turned into ``name``."""
    return F.url_decode(F.replace(name, F.lit(_EMPTY), F.lit("")))


_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def listing_by_cores(spark: SparkSession) -> Iterator[None]:
    """Streams started inside list their files in a few tasks per core.

    Spark otherwise takes a task per file or folder, up to 10,000 for each
    listing, which costs far more than the listing itself.  A stream keeps the
    settings with which it started; the session gets its own back.
    """
    before = spark.conf.get(_LISTING_TASKS)
    spark.conf.set(_LISTING_TASKS, str(4 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(_LISTING_TASKS, before)


def read_log_files(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the lines of all log files under ``root``, as new files appear.

    Columns as in the table of log lines: ``clock`` (when the file was last
    written), ``pod_uid``, ``container`` and ``value``, the line without its line
    feed.  Nothing else is trimmed or dropped.  A query's checkpoint remembers
    the files read, so a file must be complete when it appears: move rotated
    files here, not the one that the runtime still writes.

    A micro-batch takes about ``BATCH_BYTES`` of text, however many small files hold
    it, or at most ``max_files_per_trigger`` files where that is given.
    """
    limit = ("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else ("maxBytesPerTrigger", BATCH_BYTES)
    lines = spark.readStream.format("text").option("lineSep", "\n").option(*limit)
    # The file's address is percent-encoded once more than its name.
    parts = F.split(F.replace(F.col("_metadata.file_path"), F.lit("%25"), F.lit("%")), "/")
    pod = F.element_at(F.split(F.element_at(parts, -3), "_(?=[^_]*$)"), -1)
    return lines.load(f"{root.rstrip('/')}/*/*/*.log").select(
        F.col("_metadata.file_modification_time").alias("clock"),
        path_text(pod).alias("pod_uid"),
        path_text(F.element_at(parts, -2)).alias("container"),
        "value",
    )
