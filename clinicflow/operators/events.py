"""Booking event messages: parsing, rejects, billing selection and event counts.

The event topic carries JSON text.  The analytics consumer keeps a message when
it is a JSON object with all five keys and coerces fields leniently; billing
only needs the event type.  Both parse the text once, with ``from_json`` into
VARIANT fields, so the checks below are plain column expressions that run
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicflow import config
from clinicflow.functions import json as fj
from clinicflow.functions import numbers as fn
from clinicflow.functions import times as ft
from clinicflow.functions.numbering import Blocks, plan_blocks, prefix_scan

EVENT_KEYS = ("event", "appointmentId", "patientId", "doctorId", "time")
_J = "__event"


def with_parsed(messages: DataFrame) -> DataFrame:
    """Add the parsed event struct (column ``__event``) to event messages.

    The text is parsed exactly once per row: see ``fj.with_parsed_column``.
    """
    return fj.with_parsed_column(messages, _J, fj.parse_object(F.col("value"), EVENT_KEYS))


def reject_reason(value: Column, parsed: Column) -> Column:
    """Why parsing drops a message, or NULL when it is kept.

    ``empty`` for NULL or zero-length text, ``malformed`` when the text is not
    a JSON object, ``missing_key`` when one of the five keys is absent.
    """
    missing = F.lit(False)
    for k in EVENT_KEYS:
        missing = missing | parsed[k].isNull()
    return (
        F.when(value.isNull() | (F.length(value) == 0), F.lit("empty"))
        .when(~fj.is_object(parsed), F.lit("malformed"))
        .when(missing, F.lit("missing_key"))
    )


def _coerced(parsed: Column) -> list[Column]:
    return [
        fj.jackson_text(parsed["event"]).alias("event"),
        fj.jackson_long(parsed["appointmentId"]).alias("appointment_id"),
        fj.jackson_text(parsed["patientId"]).alias("patient_id"),
        fj.jackson_text(parsed["doctorId"]).alias("doctor_id"),
        fj.jackson_text(parsed["time"]).alias("time"),
    ]


def classify_events(messages: DataFrame) -> DataFrame:
    """Every message with its reject reason and, when kept, its coerced fields.

    Columns: seq, clock, value, reason, event, appointment_id, patient_id,
    doctor_id, time.  Batch and streaming jobs share it.
    """
    p = with_parsed(messages)
    j = F.col(_J)
    return p.select("seq", "clock", "value", reject_reason(F.col("value"), j).alias("reason"), *_coerced(j))


def parse_events(messages: DataFrame) -> DataFrame:
    """Kept event messages with fields coerced as the analytics consumer reads them.

    A message is kept when its text is a JSON object holding all five keys,
    whatever their values; the event type is not checked and redeliveries stay.
    """
    c = classify_events(messages)
    return c.where(F.col("reason").isNull()).select(
        "seq", "clock", "event", "appointment_id", "patient_id", "doctor_id", "time"
    )


def event_rejects(messages: DataFrame) -> DataFrame:
    """Messages that parsing drops, with the raw text and a reason."""
    c = classify_events(messages)
    return c.where(F.col("reason").isNotNull()).select("seq", "value", "reason")


def _billable(value: Column, parsed: Column) -> Column:
    return (
        value.isNotNull()
        & (F.length(value) > 0)
        & fj.is_object(parsed)
        & (fj.as_string(parsed["event"]) == F.lit(config.BILLABLE_EVENT))
    )


def billing_fields(messages: DataFrame) -> DataFrame:
    """Billable messages with the text of each field as billing stores it.

    A message is billable when its text is a JSON object whose event is
    exactly the string ``AppointmentCreated``; no other key is required.
    Adds appointment_id, patient_id and doctor_text (JavaScript-style text,
    NULL when missing or JSON null), plus id_text and patient_text as a
    template literal renders them.  The text is parsed once.
    """
    return billing_intake(messages).where(~F.col("malformed")).drop("malformed")


def billing_intake(messages: DataFrame) -> DataFrame:
    """``billing_fields`` of the billable messages, and the malformed ones marked as such."""
    p = with_parsed(messages)
    j = F.col(_J)
    malformed = F.coalesce(reject_reason(F.col("value"), j) == "malformed", F.lit(False))
    return p.where(malformed | _billable(F.col("value"), j)).select(
        "seq",
        "clock",
        "value",
        malformed.alias("malformed"),
        fj.js_text(j["appointmentId"]).alias("appointment_id"),
        fj.js_text(j["patientId"]).alias("patient_id"),
        fj.js_text(j["doctorId"]).alias("doctor_text"),
        fj.template_text(j["appointmentId"]).alias("id_text"),
        fj.template_text(j["patientId"]).alias("patient_text"),
    )


def billable_events(messages: DataFrame) -> DataFrame:
    """Messages whose event is exactly the string ``AppointmentCreated``.

    No other key is required; unparseable text is not billable.
    """
    return billing_fields(messages).select("seq", "clock", "value")


def priced_events(messages: DataFrame) -> DataFrame:
    """Billable messages with their consultation fee (NULL when it cannot be stored)."""
    return price(billing_fields(messages))


def price(fields: DataFrame) -> DataFrame:
    """Billing fields with the consultation fee added as ``amount``."""
    return fj.with_parsed_column(fields, "amount", fn.consultation_fee(F.col("doctor_text")))


def derive_invoices(messages: DataFrame) -> DataFrame:
    """The pending invoice row each billable message produces.

    Rows the invoice table would refuse (no appointment id, or an amount that
    does not fit DECIMAL(10,2)) are dropped; redeliveries give a row each.
    """
    return invoices_from_priced(priced_events(messages))


def invoices_from_priced(p: DataFrame, *extra: str) -> DataFrame:
    """Invoice rows of priced billable messages with ``extra`` columns, refused rows dropped."""
    return p.where(F.col("appointment_id").isNotNull() & F.col("amount").isNotNull()).select(
        "seq",
        "appointment_id",
        "patient_id",
        "amount",
        F.lit("PENDING").alias("status"),
        F.col("clock").alias("created_at"),
        *extra,
    )


def invoice_refusals(messages: DataFrame) -> DataFrame:
    """Billable messages that give no invoice, with the reason."""
    return refusals_from_priced(priced_events(messages))


def refusals_from_priced(p: DataFrame) -> DataFrame:
    """Priced billable messages that give no invoice, with the reason."""
    reason = (
        F.when(F.col("appointment_id").isNull(), F.lit("missing_appointment_id"))
        .when(F.col("amount").isNull(), F.lit("amount_out_of_range"))
    )
    return p.select("seq", "value", reason.alias("reason")).where(F.col("reason").isNotNull())


def consultation_fees(messages: DataFrame) -> DataFrame:
    """Fee applied per distinct doctor id text in billable messages, with counts."""
    f = billing_fields(messages)
    g = f.groupBy(F.col("doctor_text").alias("doctor_id")).agg(F.count(F.lit(1)).alias("events"))
    n = fn.leading_int(F.col("doctor_id"))
    return g.select(
        "doctor_id",
        n.alias("leading_int"),
        fn.consultation_fee(F.col("doctor_id")).alias("amount"),
        "events",
    )


def late_events(messages: DataFrame, blocks: Blocks | None = None, disorder_ms: int = config.WATERMARK_MS) -> DataFrame:
    """Messages whose clock is more than the declared disorder behind the stream.

    ``max_clock_before`` is the largest clock among rows with a smaller seq;
    a row is late when it is more than ``disorder_ms`` behind it.
    """
    base = messages.select("seq", "clock")
    blocks = blocks or plan_blocks(base, "seq")
    us = F.unix_micros(F.col("clock"))
    scanned = prefix_scan(base, "seq", blocks, maxima={"running_max_us": us})
    lag_us = F.col("running_max_us") - us
    return scanned.where(lag_us > F.lit(disorder_ms * 1000)).select(
        "seq",
        "clock",
        F.timestamp_micros(F.col("running_max_us")).alias("max_clock_before"),
        F.floor(lag_us / F.lit(1000)).cast("bigint").alias("lag_ms"),
    )


def created_events(messages: DataFrame) -> DataFrame:
    """Kept events whose event is exactly ``AppointmentCreated``."""
    return parse_events(messages).where(F.col("event") == F.lit(config.BILLABLE_EVENT))


def doctor_bookings(messages: DataFrame) -> DataFrame:
    """Created events counted per doctor id (exact text)."""
    return created_events(messages).groupBy("doctor_id").agg(F.count(F.lit(1)).alias("bookings"))


def top_doctors(messages: DataFrame, k: int = 10) -> DataFrame:
    """Doctors with rank at most ``k`` by created events, all ties at the cut kept.

    rank = 1 + number of doctors with strictly more bookings.  The counts per
    doctor (one row per doctor id) are written once, so the events are parsed
    once; the cut value comes from a distributed top-k (each partition keeps
    ``k`` rows), and ranks are computed over the at most ``k`` distinct
    booking counts that pass it.
    """
    counts = config.cut_lineage(doctor_bookings(messages))
    cut_row = counts.orderBy(F.desc("bookings")).limit(k).agg(F.min("bookings").alias("cut")).first()
    cut = cut_row["cut"] if cut_row else None
    if cut is None:
        return counts.select("doctor_id", "bookings", F.lit(None).cast("bigint").alias("rank")).limit(0)
    kept = counts.where(F.col("bookings") >= F.lit(cut))
    levels = kept.groupBy("bookings").agg(F.count(F.lit(1)).alias("__n"))
    higher = Window.orderBy(F.desc("bookings")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = levels.select(
        "bookings", (F.lit(1) + F.coalesce(F.sum("__n").over(higher), F.lit(0))).cast("bigint").alias("rank")
    )
    out = kept.join(F.broadcast(ranks), "bookings").where(F.col("rank") <= F.lit(k))
    return out.select("doctor_id", "bookings", "rank")


def bookings_per_minute(messages: DataFrame) -> DataFrame:
    """Created events per UTC clock minute; late rows count in their own minute."""
    c = created_events(messages)
    return c.groupBy(ft.utc_minute(F.col("clock")).alias("minute_start")).agg(
        F.count(F.lit(1)).alias("bookings")
    )


def daily_patients_approx(messages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct patients booking per UTC day (HyperLogLog++).

    The sketch is merged map-side, so a hot day costs one small buffer per
    task instead of shuffling its patient ids; ``rsd`` is the relative
    standard deviation of the estimate.
    """
    c = created_events(messages)
    return c.groupBy(ft.utc_date(F.col("clock")).alias("day")).agg(
        F.approx_count_distinct("patient_id", rsd).alias("patients")
    )


def event_type_mix(messages: DataFrame) -> DataFrame:
    """Kept events per UTC day and event type text (case kept, so variants show)."""
    p = parse_events(messages)
    return p.groupBy(ft.utc_date(F.col("clock")).alias("day"), "event").agg(F.count(F.lit(1)).alias("events"))
