"""Keyed-write jobs that write their results: the operational form of the jobs.

Each runner computes the next state of a table from its requests, writes it
without overwriting what it read (a new snapshot, or an append of new rows),
publishes the messages other jobs consume, and writes the refused
requests with their reasons.  Rows computed from a table that the runner then
appends to are checkpointed first, so a recomputation after the append cannot
see the appended rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow import config
from clinicflow.functions.numbering import plan_blocks, serial_ids
from clinicflow.operators import appointments as ap
from clinicflow.operators import billing as bi
from clinicflow.operators import patients as pa
from clinicflow.operators import users as us
from clinicflow.sources import sinks
from clinicflow.sources.tables import EVENT_MESSAGES


def run_booking_job(
    spark: SparkSession,
    appointments_path: str,
    requests: DataFrame,
    events_target: str,
    rejects_path: str,
    events_format: str = "parquet",
    events_options: dict[str, str] | None = None,
) -> DataFrame:
    """Append accepted bookings, publish their events, record refusals.

    Returns the new appointment rows.  Events are published only for the rows
    appended, so a refused request publishes nothing.
    """
    current = spark.read.parquet(appointments_path)
    new = config.cut_lineage(ap.new_appointments(current, requests))
    sinks.append_table(ap.booking_refusals(requests), rejects_path)
    sinks.append_table(new.select("id", "patient_id", "doctor_id", "time"), appointments_path)
    messages = ap.booking_event_messages(new, "clock")
    sinks.publish_messages(messages, events_target, events_format, events_options)
    return new


def run_republish_job(topic: str, appointments: DataFrame) -> DataFrame:
    """Append the creation messages of appointments that the topic folder does not name.

    Returns the appended messages.  They go on after the topic's last seq, in
    order of the appointments' ids, and carry its latest clock.  They are written
    out before the append, so they come from the topic as it was.
    """
    messages = appointments.sparkSession.read.schema(EVENT_MESSAGES).parquet(topic)
    missing = config.cut_lineage(ap.missing_event_messages(appointments, messages))
    last = messages.agg(F.max("seq").alias("seq"), F.max("clock").alias("clock"))
    numbered = serial_ids(missing, "id", plan_blocks(missing, "id"), 0, "seq")
    clock = F.coalesce("clock", F.current_timestamp()).alias("clock")
    rows = numbered.join(F.broadcast(last.withColumnRenamed("seq", "last"))).select((F.col("seq") + F.coalesce("last", F.lit(0))).alias("seq"), clock, "value")
    sinks.publish_messages(config.cut_lineage(rows), topic)
    return missing


def run_pay_job(invoices: DataFrame, requests: DataFrame, root: str) -> str:
    """Write the next invoice snapshot with paid invoices; returns its path."""
    return sinks.write_snapshot(bi.pay_invoices(invoices, requests), root, "invoices")


def run_patient_job(patients: DataFrame, writes: DataFrame, root: str) -> str:
    """Write the next patient store snapshot and the refused writes; returns the store path."""
    sinks.append_table(pa.patient_write_refusals(writes), f"{root.rstrip('/')}/patient_write_rejects")
    return sinks.write_snapshot(pa.patient_upserts(patients, writes), root, "patients")


def run_registration_job(spark: SparkSession, users_path: str, requests: DataFrame, rejects_path: str) -> DataFrame:
    """Append new users to the users table and record refused registrations.

    Returns the new user rows.
    """
    users = spark.read.parquet(users_path)
    refusals = config.cut_lineage(us.registration_refusals(users, requests))
    new = config.cut_lineage(us.new_users(users, requests))
    sinks.append_table(refusals, rejects_path)
    sinks.append_table(new, users_path)
    return new
