"""Ready-made streaming jobs over a folder of tables.

Each function treats a table of the folder as a topic, runs the streaming job
over everything available (``availableNow``) in a fresh run folder under the
shared work root (``spark.checkpoint.dir``), and returns the job's result as a
DataFrame read back from its sink.  A deployment runs the same ``start_*``
functions with a processing-time trigger over a topic folder or Kafka.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow import config
from clinicflow.sources.tables import read_table, topic_glob
from clinicflow.streaming import billing as sb
from clinicflow.streaming import bookings as so
from clinicflow.streaming import lag as sg
from clinicflow.streaming import logs as sl
from clinicflow.streaming import metrics as sm
from clinicflow.streaming import portal as sp

# Files per micro-batch where all files that have arrived are to be read at once.
WHOLE_TOPIC = (1 << 31) - 1


def _run_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    root = config.new_run_dir(spark, name)
    return f"{root}/out", f"{root}/checkpoints"


def _await(queries) -> None:
    for q in queries:
        q.awaitTermination()


def booking_metrics_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Metrics of every kept event, computed by the streaming job."""
    out, ck = _run_dirs(spark, "booking-metrics")
    _await(sm.start_metrics_stream(spark, topic_glob(folder, "appointment_events"), out, ck, max_files_per_trigger))
    return sm.read_metrics(spark, out)


def invoice_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The invoice table after the billing job has read the whole event topic."""
    out, ck = _run_dirs(spark, "billing")
    invoices = read_table(spark, folder, "invoices")
    q = sb.start_invoice_stream(
        spark, topic_glob(folder, "appointment_events"), invoices, out, ck,
        max_files_per_trigger=max_files_per_trigger,
    )
    _await([q])
    return sb.invoice_table(spark, out, invoices)


def booking_chain(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Booking requests through the whole live chain: one row per accepted booking.

    The booking job publishes to a topic that metrics and billing then read side
    by side.  Each row has the new appointment's id, the metrics of its event,
    and its invoice, which is null where billing refused the event.
    """
    out, ck = _run_dirs(spark, "booking-chain")
    appointments, invoices = read_table(spark, folder, "appointments"), read_table(spark, folder, "invoices")
    topic = f"{out}/topic"
    _await([so.start_booking_stream(spark, topic_glob(folder, "booking_requests"), appointments, f"{out}/bookings", ck, topic, max_files_per_trigger)])
    # A micro-batch of the booking job may have several files, which belong together.
    events = f"{topic}/batch-*"
    consumers = sm.start_metrics_stream(spark, events, f"{out}/metrics", ck, WHOLE_TOPIC)
    consumers.append(sb.start_invoice_stream(spark, events, invoices, f"{out}/billing", ck, max_files_per_trigger=WHOLE_TOPIC))
    _await(consumers)
    booked = so.new_appointments(spark, f"{out}/bookings").select("seq", F.col("id").alias("appointment_id"))
    metrics = sm.read_metrics(spark, f"{out}/metrics").select("seq", "total_events", "window_start", "window_count", "avg_per_hour")
    billed = sb.new_invoices(spark, f"{out}/billing").select("seq", F.col("id").alias("invoice_id"), "amount")
    return booked.join(metrics, "seq").join(billed, "seq", "left")


def stream_lag_report(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """How far message clocks lag behind the event stream, one row per micro-batch."""
    out, ck = _run_dirs(spark, "lag")
    _await([sg.start_lag_report(spark, topic_glob(folder, "appointment_events"), out, ck, max_files_per_trigger)])
    return sg.lag_report(spark, out)


def live_metrics_view(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The latest booking-analytics message of the portal feed, kept by a stream."""
    out, ck = _run_dirs(spark, "live-view")
    _await([sp.start_live_view(spark, topic_glob(folder, "portal_messages"), out, ck, max_files_per_trigger)])
    return sp.live_view(spark, out)


def log_shaping(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Shaped log lines written by day by the log stream, read back; it counts the old ones too."""
    out, ck = _run_dirs(spark, "logs")
    pods = read_table(spark, folder, "pods")
    q = sl.start_log_stream(spark, topic_glob(folder, "log_lines"), pods, out, ck, max_files_per_trigger)
    _await([q])
    return sl.read_shaped(spark, out)


def event_fanout(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Metrics and billing consumers over one topic, each with its own position.

    Both queries run at the same time from their own checkpoints; the result
    lists, per consumer, the rows it produced and the last seq it reached.
    """
    out, ck = _run_dirs(spark, "fanout")
    source = topic_glob(folder, "appointment_events")
    invoices = read_table(spark, folder, "invoices")
    queries = sm.start_metrics_stream(spark, source, f"{out}/metrics", f"{ck}/metrics", max_files_per_trigger)
    queries.append(
        sb.start_invoice_stream(
            spark, source, invoices, f"{out}/billing", f"{ck}/billing", max_files_per_trigger=max_files_per_trigger
        )
    )
    _await(queries)
    metrics = sm.read_metrics(spark, f"{out}/metrics").agg(
        F.lit("metrics").alias("consumer"), F.count(F.lit(1)).alias("rows"), F.max("seq").alias("last_seq")
    )
    billing = sb.new_invoices(spark, f"{out}/billing").agg(
        F.lit("billing").alias("consumer"), F.count(F.lit(1)).alias("rows"), F.max("seq").alias("last_seq")
    )
    return metrics.unionByName(billing)


def doctor_metrics_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-doctor metrics of every kept event, computed by the streaming job."""
    out, ck = _run_dirs(spark, "doctor-metrics")
    for q in sm.start_doctor_metrics_stream(
        spark, topic_glob(folder, "appointment_events"), out, ck, max_files_per_trigger
    ):
        q.awaitTermination()
    return sm.read_doctor_metrics(spark, out)
