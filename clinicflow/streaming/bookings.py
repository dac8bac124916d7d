"""The booking job as a Structured Streaming query.

Each micro-batch of booking requests becomes new appointments, whose ids continue
after the largest stored one, and their creation events are published to the topic
that metrics and billing read.  Appointments and refusals of a micro-batch are
committed together; see ``clinicflow.streaming.commits``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from clinicflow.operators import appointments as ap
from clinicflow.sources.sinks import publish_messages, publish_once
from clinicflow.sources.streams import read_stream
from clinicflow.sources.tables import APPOINTMENTS, BOOKING_REQUESTS
from clinicflow.streaming import commits as cm

NEW_APPOINTMENTS = StructType(
    [*APPOINTMENTS.fields, StructField("time_text", StringType()), StructField("seq", LongType()), StructField("clock", TimestampType())]
)
REFUSALS = StructType([StructField("seq", LongType()), StructField("reason", StringType())])


def start_booking_stream(
    spark: SparkSession,
    source: str | DataFrame,
    appointments: DataFrame,
    out_root: str,
    checkpoint_root: str,
    topic: str | dict[str, str],
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Store the requests of ``source`` as appointments and publish their events.

    ``topic`` is a folder, where every event appears exactly once, or the Kafka
    writer options of a broker's topic (``kafka.bootstrap.servers``, ``topic``,
    ...), which may get the events of one micro-batch again after a crash.
    """
    base = cm.last_id(spark, out_root, appointments)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()

        def outputs() -> dict[str, DataFrame]:
            new = ap.numbered_bookings(batch, base + cm.rows_before(spark, out_root, batch_id))
            return {"appointments": new.select(*NEW_APPOINTMENTS.fieldNames()), "refusals": ap.booking_refusals(batch)}

        def publish(new: DataFrame) -> None:
            messages = ap.booking_event_messages(new, "clock")
            if isinstance(topic, str):
                publish_once(messages, topic, batch_id)
            else:
                publish_messages(messages, "", "kafka", topic)

        try:
            cm.write_batch(spark, out_root, batch_id, outputs, counted="appointments", publish=publish)
        finally:
            batch.unpersist()

    requests = read_stream(spark, source, BOOKING_REQUESTS, max_files_per_trigger)
    w = requests.writeStream.foreachBatch(each_batch).option("checkpointLocation", f"{checkpoint_root}/bookings")
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 second")
    return w.start()


def new_appointments(spark: SparkSession, out_root: str) -> DataFrame:
    """Appointments of committed micro-batches, with the seq and clock of their request."""
    return cm.read_committed(spark, out_root, "appointments", NEW_APPOINTMENTS)


def appointment_table(spark: SparkSession, out_root: str, appointments: DataFrame) -> DataFrame:
    """The appointments table after the stream: given rows plus committed new rows."""
    columns = APPOINTMENTS.fieldNames()
    return appointments.select(*columns).unionByName(new_appointments(spark, out_root).select(*columns))


def refusals(spark: SparkSession, out_root: str) -> DataFrame:
    return cm.read_committed(spark, out_root, "refusals", REFUSALS)
