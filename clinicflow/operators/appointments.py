"""Appointments: booking, validation, listings and schedule checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicflow import config
from clinicflow.functions import times as ft
from clinicflow.functions.numbering import Blocks, plan_blocks, serial_ids
from clinicflow.operators.events import billing_fields


def _blank(c: Column) -> Column:
    return c.isNull() | (F.length(c) == 0)


def booking_validation(requests: DataFrame) -> DataFrame:
    """First failing reason of each booking form post, or NULL when valid.

    Order: missing_patient, missing_doctor, missing_time (NULL or empty; white
    space alone is not empty), bad_time (does not parse as a booking time).
    """
    t = F.col("time")
    reason = (
        F.when(_blank(F.col("patientId")), F.lit("missing_patient"))
        .when(_blank(F.col("doctorId")), F.lit("missing_doctor"))
        .when(_blank(t), F.lit("missing_time"))
        .when(~ft.booking_time_ok(t), F.lit("bad_time"))
    )
    return requests.select("seq", reason.isNull().alias("valid"), reason.alias("reason"))


def booking_outcomes(requests: DataFrame) -> DataFrame:
    """Each booking request with its parsed time and refusal reason.

    A request is refused only when its time is present but does not parse
    (empty text included); other fields are stored as sent.
    """
    t = F.col("time")
    parsed = ft.booking_time(t)
    reason = F.when(t.isNotNull() & parsed.isNull(), F.lit("bad_time"))
    return requests.select(
        "seq", "clock", "patientId", "doctorId", "time", parsed.alias("parsed_time"), reason.alias("reason")
    )


def booking_refusals(requests: DataFrame) -> DataFrame:
    """Refused booking requests with seq and reason."""
    return booking_outcomes(requests).where(F.col("reason").isNotNull()).select("seq", "reason")


def _max_id(table: DataFrame) -> int:
    row = table.agg(F.max("id").alias("m")).first()
    return int(row["m"]) if row and row["m"] is not None else 0


def new_appointments(
    appointments: DataFrame, requests: DataFrame, blocks: Blocks | None = None
) -> DataFrame:
    """Accepted booking requests as new appointment rows.

    Ids continue after the largest stored id, dense in seq order.  Columns:
    seq, clock, id, patient_id, doctor_id, time, and the request's raw time text.
    """
    return numbered_bookings(requests, _max_id(appointments), blocks)


def numbered_bookings(requests: DataFrame, last_id: int, blocks: Blocks | None = None) -> DataFrame:
    """``new_appointments`` after ``last_id``, with the clock of each request."""
    accepted = booking_outcomes(requests).where(F.col("reason").isNull())
    blocks = blocks or plan_blocks(requests, "seq")
    numbered = serial_ids(accepted, "seq", blocks, last_id)
    return numbered.select(
        "seq",
        "clock",
        "id",
        F.col("patientId").alias("patient_id"),
        F.col("doctorId").alias("doctor_id"),
        F.col("parsed_time").alias("time"),
        F.col("time").alias("time_text"),
    )


def book_appointments(appointments: DataFrame, requests: DataFrame, blocks: Blocks | None = None) -> DataFrame:
    """The next appointments table: stored rows plus accepted bookings."""
    new = new_appointments(appointments, requests, blocks)
    return appointments.select("id", "patient_id", "doctor_id", "time").unionByName(
        new.select("id", "patient_id", "doctor_id", "time")
    )


def booking_event_messages(new: DataFrame, *extra: str) -> DataFrame:
    """The AppointmentCreated message of each new appointment, with ``extra`` columns.

    ``new`` comes from ``new_appointments``.  Null request fields are written
    as JSON null; time is the request text exactly as sent.
    """
    body = F.struct(
        F.lit(config.BILLABLE_EVENT).alias("event"),
        F.col("id").alias("appointmentId"),
        F.col("patient_id").alias("patientId"),
        F.col("doctor_id").alias("doctorId"),
        F.col("time_text").alias("time"),
    )
    value = F.to_json(body, {"ignoreNullFields": "false"})
    return new.select("seq", F.col("id").alias("appointment_id"), value.alias("value"), *extra)


def _form_time(time: Column) -> Column:
    """A stored time as the booking form writes it, to the second or finer only where it has them."""
    seconds = F.regexp_replace(F.date_format(time, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), r"\.?0+$", "")
    return F.when(F.date_format(time, "ss.SSSSSS") == "00.000000", F.date_format(time, "yyyy-MM-dd'T'HH:mm")).otherwise(seconds)


def missing_event_messages(appointments: DataFrame, messages: DataFrame) -> DataFrame:
    """The creation message of every stored appointment that no billable message names.

    A message names an appointment when the text of its ``appointmentId`` is the
    id in decimal.  Other event types and malformed messages name none.
    """
    named = billing_fields(messages).select(F.col("appointment_id").alias("__named"))
    missing = appointments.join(named, F.col("id").cast("string") == F.col("__named"), "left_anti")
    rows = missing.select(F.col("id").alias("seq"), "id", "patient_id", "doctor_id", _form_time(F.col("time")).alias("time_text"))
    return booking_event_messages(rows).select(F.col("appointment_id").alias("id"), "value")


def list_appointments(appointments: DataFrame) -> DataFrame:
    """All appointments, latest time first and those without a time on top.

    ``position`` numbers the rows from 1 in the order (time descending with
    NULL first, then id descending) by a distributed sort; see ``position``.
    """
    ordered = appointments.select(
        "id", "patient_id", "doctor_id", "time",
        F.when(F.col("time").isNull(), F.lit(0)).otherwise(F.lit(1)).alias("__has_time"),
    )
    return position(ordered, [F.col("__has_time").asc(), F.col("time").desc(), F.col("id").desc()]).select(
        "position", "id", "patient_id", "doctor_id", "time"
    )


def position(df: DataFrame, order: list[Column], keys: Sequence[str] = ()) -> DataFrame:
    """Number the rows of each key 1..n in ``order`` without a task that sees all of them.

    A range-partitioned global sort spreads the rows over tasks, those of a busy
    key too; the sorted rows, tagged with their partition, are checkpointed so
    that every later step sees the same partitioning.  Each partition's row count
    gives an offset (without keys, a table with one row per partition, broadcast),
    and a row number within the partition completes the position.  ``keys`` must
    not be null.
    """
    sorted_df = config.cut_lineage(df.sort(*keys, *order).withColumn("__part", F.spark_partition_id()))
    sizes = sorted_df.groupBy(*keys, "__part").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(*keys).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, "__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    within = Window.partitionBy(*keys, "__part").orderBy(*order)
    numbered = sorted_df.join(offsets if keys else F.broadcast(offsets), [*keys, "__part"]).withColumn(
        "position", (F.col("__off") + F.row_number().over(within)).cast("bigint")
    )
    return numbered.drop("__part", "__off")


def appointment_schedule(appointments: DataFrame) -> DataFrame:
    """Schedule view: patient, doctor, date, 24-hour time and a constant status."""
    t = F.col("time")
    return appointments.select(
        "id",
        "patient_id",
        "doctor_id",
        F.date_format(t, "yyyy-MM-dd").alias("date"),
        F.date_format(t, "HH:mm").alias("time_of_day"),
        F.lit("Confirmed").alias("status"),
    )


def double_bookings(appointments: DataFrame) -> DataFrame:
    """Doctors booked more than once for the same scheduled time."""
    a = appointments.where(F.col("doctor_id").isNotNull() & F.col("time").isNotNull())
    g = a.groupBy("doctor_id", "time").agg(
        F.count(F.lit(1)).alias("bookings"), F.min("id").alias("first_id"), F.max("id").alias("last_id")
    )
    return g.where(F.col("bookings") >= 2)


def unknown_patient_bookings(appointments: DataFrame, patients: DataFrame) -> DataFrame:
    """Appointments whose patient id is missing or names no stored patient."""
    pid = F.col("patient_id")
    missing = appointments.where(_blank(pid)).select("id", "patient_id", F.lit("missing").alias("reason"))
    named = appointments.where(~_blank(pid)).select("id", "patient_id")
    # Not made distinct: Spark splits a busy patient id only in a join of plain rows.
    known = patients.select(F.col("id").alias("patient_id"))
    unknown = named.join(known, "patient_id", "left_anti").select("id", "patient_id", F.lit("unknown").alias("reason"))
    return missing.unionByName(unknown)


def unbilled_appointments(appointments: DataFrame, invoices: DataFrame) -> DataFrame:
    """Appointments that no invoice refers to by id text."""
    refs = invoices.select(F.col("appointment_id").alias("__ref")).where(F.col("__ref").isNotNull())
    keyed = appointments.withColumn("__ref", F.col("id").cast("string"))
    return keyed.join(refs, "__ref", "left_anti").select("id", "patient_id", "doctor_id", "time")


def doctor_day_load(appointments: DataFrame) -> DataFrame:
    """Appointments per doctor and calendar day of the scheduled time."""
    a = appointments.where(F.col("time").isNotNull())
    return a.groupBy("doctor_id", F.to_date(F.col("time")).alias("day")).agg(
        F.count(F.lit(1)).alias("appointments"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )


def appointment_count(appointments: DataFrame) -> DataFrame:
    """One row: the number of stored appointments."""
    return appointments.agg(F.count(F.lit(1)).alias("appointments"))
