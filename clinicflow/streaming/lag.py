"""How far message clocks lag behind the event stream, per micro-batch.

The report sizes the watermark of the metrics stream.  Each micro-batch adds one
committed row to a ledger and goes on from the largest clock in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from clinicflow import config
from clinicflow.functions.numbering import plan_blocks, prefix_scan
from clinicflow.sources.streams import read_stream
from clinicflow.sources.tables import EVENT_MESSAGES
from clinicflow.streaming import commits as cm

COLUMNS = ("batch", "first_seq", "last_seq", "events", "late", "max_lag_ms", "max_clock")
LEDGER = StructType([StructField(c, TimestampType() if c == "max_clock" else LongType()) for c in COLUMNS])


def lag_row(messages: DataFrame, earlier: DataFrame, disorder_ms: int = config.WATERMARK_MS) -> DataFrame:
    """The ledger row of one micro-batch after the ``earlier`` rows; none for an empty one."""
    last = earlier.agg(F.max("batch").alias("batch"), F.max(F.unix_micros("max_clock")).alias("clock")).first()
    clock = F.unix_micros("clock")
    scanned = prefix_scan(messages.select("seq", "clock"), "seq", plan_blocks(messages, "seq"), maxima={"latest": clock})
    latest = F.greatest("latest", F.lit(last["clock"]).cast("bigint"))
    lag = latest - clock
    row = scanned.agg(
        F.lit(0 if last["batch"] is None else last["batch"] + 1).cast("bigint").alias("batch"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.count("*").alias("events"),
        F.count_if(lag > disorder_ms * 1000).alias("late"),
        F.floor(F.max(lag) / 1000).alias("max_lag_ms"),
        F.timestamp_micros(F.max(latest)).alias("max_clock"),
    )
    return row.where("events > 0")


def start_lag_report(
    spark: SparkSession,
    source: str | DataFrame,
    out_root: str,
    checkpoint_root: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Report on the event topic ``source``, valid messages or not, which must arrive in seq order."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select("seq", "clock").persist()
        try:
            cm.write_batch(spark, out_root, batch_id, lambda: {"lag": lag_row(batch, lag_report(spark, out_root))})
        finally:
            batch.unpersist()

    w = read_stream(spark, source, EVENT_MESSAGES, max_files_per_trigger).writeStream.foreachBatch(each_batch)
    w = w.option("checkpointLocation", f"{checkpoint_root}/lag")
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 second")
    return w.start()


def lag_report(spark: SparkSession, out_root: str) -> DataFrame:
    return cm.read_committed(spark, out_root, "lag", LEDGER)
