"""The live booking metrics jobs as Structured Streaming queries.

Every event advances the same running total and window, so the metrics of a
micro-batch go on from those of the one before.  Each micro-batch runs the
distributed operators of ``clinicflow.operators.metrics`` over its messages;
what it takes from earlier ones is small: the largest clock so far, and the
last metrics row (of each doctor, for the metrics per doctor), which holds the
total and the open window.  No task sees a whole micro-batch, whatever its size.
A micro-batch writes the last rows of the doctors it has events of; every
``WHOLE_EVERY``-th one writes those of all doctors, which bounds what is read.

Metrics, rejects and the carried rows are committed together (see
``clinicflow.streaming.commits``), so a restart or a replayed micro-batch
neither loses nor repeats anything.

A watermark of five seconds (the declared disorder of the topic) is set on
the clock and shows in the query's progress.  It drops nothing: a late row
counts at the largest clock seen so far.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from clinicflow import config
from clinicflow.operators import metrics as me
from clinicflow.operators.events import classify_events
from clinicflow.sources.streams import read_stream
from clinicflow.sources.tables import EVENT_MESSAGES, spread
from clinicflow.streaming import commits as cm

METRIC_COLUMNS = ["seq", "total_events", "window_start", "window_end", "window_count", "avg_per_hour"]
DOCTOR_COLUMNS = ["seq", "doctor_id", *METRIC_COLUMNS[1:]]
_TYPES = {"doctor_id": StringType(), "avg_per_hour": DoubleType()}
# Micro-batches from one that writes every doctor's last row to the next.
WHOLE_EVERY = 32
_CLOCK = StructType([StructField("max_ms", LongType())])


def _schema(columns: Sequence[str]) -> StructType:
    return StructType([StructField(c, _TYPES.get(c, LongType())) for c in columns])


def _last_rows(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The newest of the metrics rows of each key."""
    last = rows.groupBy(*keys).agg(F.max_by(F.struct(*rows.columns), "total_events").alias("last"))
    return last.where(F.col("last").isNotNull()).select("last.*")


def metrics_batch(
    batch: DataFrame,
    clock: DataFrame,
    earlier: DataFrame,
    keys: Sequence[str] = (),
    held: list[DataFrame] | None = None,
    whole: bool = True,
) -> dict[str, DataFrame]:
    """The outputs of one micro-batch: metrics, rejects, and what the next one goes on from.

    ``clock`` holds the largest clock of earlier micro-batches and ``earlier``
    their last metrics row of each key, older ones of a key beside it or not.
    ``last_rows`` covers all keys if ``whole``, else those with new events.  The
    messages are parsed once; tables kept for several outputs are appended to
    ``held`` so the caller can release them.
    """
    held = [] if held is None else held
    spark = batch.sparkSession
    reject = F.when(F.col("reason").isNotNull(), F.col("value"))
    classified = classify_events(spread(batch)).select("seq", "clock", reject.alias("value"), "reason", *keys).persist()
    held.append(classified)
    stats = me.event_stats(classified)
    row = clock.first()
    clocks = [ms for ms in (row and row["max_ms"], stats.max_ms) if ms is not None]
    events = me.with_running_clock(classified, stats, keys)
    if row and row["max_ms"] is not None:
        before = row["max_ms"]
        events = events.withColumn("now", F.greatest("now", F.lit(before)))
    # Only keys with new events go on; the others' windows stay as they are.
    touched = classified.where(F.col("reason").isNull()).select(*keys).distinct()
    going_on = earlier.join(touched, list(keys), "left_semi") if keys else earlier
    rows = me.metrics_rows(events, stats, keys, earlier=_last_rows(going_on, keys)).persist()
    held.append(rows)
    new = rows.select(*earlier.columns)
    return {
        "metrics": rows,
        "rejects": classified.where(F.col("reason").isNotNull()).select("seq", "value", "reason"),
        "last_rows": _last_rows(earlier.unionByName(new) if whole else new, keys),
        "clock": spark.createDataFrame([(max(clocks, default=None),)], _CLOCK),
    }


def read_topic(spark: SparkSession, source: str | DataFrame, max_files_per_trigger: int | None = None) -> DataFrame:
    """The event topic as a stream of ``seq``, ``clock`` and ``value``.

    ``source`` is a folder or glob of Parquet files, or a stream with these
    columns, such as a Kafka topic read with ``sources.streams.read_kafka_topic``.
    """
    return read_stream(spark, source, EVENT_MESSAGES, max_files_per_trigger)


def latest_position(spark: SparkSession, source: str, out_root: str) -> int:
    """The newest seq on the topic when the job first started.

    Recorded at the first start under ``<out_root>/_start`` and read back on
    every restart, so a resumed job keeps its original starting point.  With
    Kafka the same role is played by ``startingOffsets=latest``.
    """
    path = f"{out_root}/_start"
    schema = "start_seq long"
    row = cm.read_or_empty(spark, path, schema).first()
    if row is not None:
        return int(row["start_seq"])
    row = cm.read_or_empty(spark, source, EVENT_MESSAGES).agg(F.max("seq").alias("m")).first()
    start = int(row["m"]) if row and row["m"] is not None else -(1 << 62)
    spark.createDataFrame([(start,)], schema).write.mode("errorifexists").parquet(path)
    return start


def _start(
    src: DataFrame,
    out_root: str,
    checkpoint: str,
    name: str,
    keys: Sequence[str],
    available_now: bool,
    publish: Callable[[DataFrame], None] | None = None,
) -> StreamingQuery:
    """Start one query that writes the metrics of ``keys`` to ``<out_root>/<name>``."""
    carried = _schema([*keys, "total_events", "window_start", "window_count"])

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        own = batch.sparkSession
        held: list[DataFrame] = []

        def outputs() -> dict[str, DataFrame]:
            clock = cm.read_previous(own, out_root, "clock", batch_id, _CLOCK)
            if batch_id and clock.isEmpty():
                raise ValueError(f"{out_root} does not hold the micro-batches before {batch_id} of {checkpoint}")
            earlier = cm.read_since_whole(own, out_root, "last_rows", batch_id, carried, WHOLE_EVERY)
            found = metrics_batch(batch, clock, earlier, keys, held, whole=batch_id % WHOLE_EVERY == 0)
            rows = found.pop("metrics")
            return {name: rows if keys else rows.withColumn("value", me.message_text())} | found

        try:
            cm.write_batch(own, out_root, batch_id, outputs, counted=name, publish=publish)
        finally:
            for df in held:
                df.unpersist()

    src = src.withWatermark("clock", f"{config.WATERMARK_MS // 1000} seconds")
    w = src.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 second")
    return w.start()


def start_metrics_stream(
    spark: SparkSession,
    source: str | DataFrame,
    out_root: str,
    checkpoint_root: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    start_after_seq: int | None = None,
    from_latest: bool = False,
    message_sink: dict[str, str] | None = None,
) -> list[StreamingQuery]:
    """Start the metrics query over the event topic.

    Metrics rows with their message text go to ``<out_root>/metrics`` and
    rejected messages to ``<out_root>/rejects``; ``read_metrics`` reads the
    committed rows, and a restart resumes without loss or repeats.
    ``start_after_seq`` skips messages at or before a starting position;
    ``from_latest`` sets it to the newest message present in the folder at the
    first start (a Kafka stream says ``startingOffsets=latest`` instead).
    ``message_sink`` (Kafka writer options, e.g. ``kafka.bootstrap.servers``
    and ``topic``) also publishes the message text of each row to a topic, at
    least once.
    """
    if from_latest:
        start_after_seq = latest_position(spark, source, out_root)
    src = read_topic(spark, source, max_files_per_trigger)
    if start_after_seq is not None:
        src = src.where(F.col("seq") > F.lit(start_after_seq))

    def publish(rows: DataFrame) -> None:
        rows.select("value").write.format("kafka").options(**message_sink).save()

    return [_start(src, out_root, f"{checkpoint_root}/metrics", "metrics", (), available_now, publish if message_sink else None)]


def read_metrics(spark: SparkSession, out_root: str) -> DataFrame:
    """Metrics rows of committed micro-batches."""
    return cm.read_committed(spark, out_root, "metrics", _schema(METRIC_COLUMNS))


def start_doctor_metrics_stream(
    spark: SparkSession,
    source: str | DataFrame,
    out_root: str,
    checkpoint_root: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Start the per-doctor metrics query, which writes ``<out_root>/doctor_metrics``.

    The running clock is that of all messages; each doctor has a total and
    windows of their own.  ``read_doctor_metrics`` reads the committed rows.
    """
    src = read_topic(spark, source, max_files_per_trigger)
    return [_start(src, out_root, f"{checkpoint_root}/doctor_metrics", "doctor_metrics", ("doctor_id",), available_now)]


def read_doctor_metrics(spark: SparkSession, out_root: str) -> DataFrame:
    """Per-doctor metrics rows of committed micro-batches."""
    return cm.read_committed(spark, out_root, "doctor_metrics", _schema(DOCTOR_COLUMNS))
