"""The portal's live analytics panel as a Structured Streaming query.

The feed is read as a stream; empty messages are skipped, metrics messages of
the booking-analytics type are typed, and a global ``max_by`` over seq keeps
the latest one in the state store.  Each micro-batch writes the current best
row once; the view is the row with the largest seq among committed rows, so it
does not depend on micro-batch boundaries or restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from clinicflow.operators.dashboard import latest_metrics, parse_metrics_messages
from clinicflow.sources.streams import read_stream
from clinicflow.sources.tables import PORTAL_MESSAGES
from clinicflow.streaming import commits as cm

LIVE = StructType(
    [
        StructField("seq", LongType()),
        StructField("total_events_created", LongType()),
        StructField("avg_appointments_per_hour", DoubleType()),
        StructField("window_start_time", LongType()),
        StructField("window_end_time", LongType()),
        StructField("emitted_at", LongType()),
    ]
)


def start_live_view(
    spark: SparkSession,
    source: str | DataFrame,
    out_root: str,
    checkpoint_root: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    feed = read_stream(spark, source, PORTAL_MESSAGES, max_files_per_trigger).where(F.length("value") > 0)
    typed = parse_metrics_messages(feed)
    best = typed.agg(F.max_by(F.struct(*LIVE.fieldNames()), F.col("seq")).alias("latest"))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("latest").isNotNull()).select("latest.*")
        cm.write_batch(spark, out_root, batch_id, lambda: {"latest": rows}, counted="latest")

    w = best.writeStream.outputMode("update").foreachBatch(each_batch).option(
        "checkpointLocation", f"{checkpoint_root}/live"
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 second")
    return w.start()


def live_view(spark: SparkSession, out_root: str) -> DataFrame:
    """At most one row: the latest booking-analytics message seen."""
    return latest_metrics(cm.read_committed(spark, out_root, "latest", LIVE))
