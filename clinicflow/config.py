"""Constants of the business rules and session-level settings."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# One hour in milliseconds: the length of an anchored booking window.
HOUR_MS = 3_600_000
# Hours below which the hourly rate stops shrinking (a thousandth of an hour).
RATE_FLOOR_HOURS = 0.001
# Consultation fee: base plus a per-unit charge times the doctor number.
FEE_BASE = 50
FEE_PER_UNIT = 10
# Largest absolute amount an invoice row can hold, DECIMAL(10,2).
AMOUNT_LIMIT = 99_999_999.99
# Default public address of stored invoice documents.
DEFAULT_DOCUMENT_BASE_URL = "https://files.clinic-docs.invalid"
# Declared disorder of the event stream, in milliseconds.
WATERMARK_MS = 5_000
# Log entries older than this on arrival are rejected (168 hours).
LOG_MAX_AGE_HOURS = 168
# Constant job label given to every shaped log line.
LOG_JOB_LABEL = "kubernetes-pods"
# Container name of the pause container whose lines are dropped.
PAUSE_CONTAINER = "POD"
# Metric type written into and expected from metrics messages.
METRIC_TYPE = "AppointmentAnalytics"
# Event type that billing turns into invoices.
BILLABLE_EVENT = "AppointmentCreated"

# Rows per block for the distributed prefix computations (running counts,
# running maxima, serial ids).  Blocks are contiguous ranges of the ordering
# column, so one block is one sort task; the table of block offsets holds one
# row per block and is broadcast, which MAX_BLOCKS keeps small.
ROWS_PER_BLOCK = 1 << 20
MAX_BLOCKS = 1 << 17
# Files per micro-batch when a stream does not say otherwise, so that a backlog
# is committed in steps.
MAX_FILES_PER_TRIGGER = 64


def work_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset and
    Spark runs in local mode, a fresh folder under the system temporary
    directory is taken and set as the checkpoint folder; on a cluster an unset
    value is an error, because a machine-local folder is not shared.
    """
    conf = spark.sparkContext.getConf()
    root = spark.conf.get("spark.checkpoint.dir", None) or conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="clinicflow-")
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a folder; returns it."""
    root = work_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared work root for one run of one job."""
    path = f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)
    return path


def cut_lineage(df):
    """Checkpoint ``df`` into the shared checkpoint folder.

    The returned DataFrame reads the written files, so its plan no longer
    holds the steps that produced it and a lost executor recomputes nothing
    upstream.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()
