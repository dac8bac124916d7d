"""Ready-made batch jobs: each reads the tables it needs from a folder.

Every function takes ``(spark, folder)`` where ``folder`` holds one Parquet
table per name (``<folder>/<table>.parquet``) and returns the result as a
DataFrame; nothing is collected.  Jobs that change a table write the next one,
with the events and refusals that go with it, into a new folder under
``spark.checkpoint.dir`` and return that table; the folder read is left as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow import config
from clinicflow.functions import times as ft
from clinicflow.operators import appointments as ap
from clinicflow.operators import billing as bi
from clinicflow.operators import dashboard as da
from clinicflow.operators import documents as do
from clinicflow.operators import events as ev
from clinicflow.operators import logs as lg
from clinicflow.operators import metrics as me
from clinicflow.operators import patients as pa
from clinicflow.operators import users as us
from clinicflow.plans import runners
from clinicflow.sources.sinks import append_table, publish_messages, write_document_objects
from clinicflow.sources.tables import read_optional, read_table


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def _text(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table whose text the job parses: the scan is spread over all cores
    when its files are too few to give every core a split."""
    return read_table(spark, folder, name, spread_out=True)


# Booking events and metrics

def parse_events(spark: SparkSession, folder: str) -> DataFrame:
    return ev.parse_events(_text(spark, folder, "appointment_events"))


def event_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return ev.event_rejects(_text(spark, folder, "appointment_events"))


def booking_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return me.booking_metrics(_text(spark, folder, "appointment_events"))


def running_total(spark: SparkSession, folder: str) -> DataFrame:
    return me.running_total(_text(spark, folder, "appointment_events"))


def anchored_windows(spark: SparkSession, folder: str) -> DataFrame:
    return me.anchored_windows(booking_metrics(spark, folder))


def hourly_rate(spark: SparkSession, folder: str) -> DataFrame:
    return me.hourly_rate(booking_metrics(spark, folder))


def metrics_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the message of every metrics row to a new topic folder; returns the messages on it."""
    topic = f"{config.new_run_dir(spark, 'metrics-messages')}/topic"
    publish_messages(me.metrics_messages(booking_metrics(spark, folder)), topic)
    return spark.read.parquet(topic)


def doctor_booking_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return me.doctor_booking_metrics(_text(spark, folder, "appointment_events"))


def late_events(spark: SparkSession, folder: str) -> DataFrame:
    return ev.late_events(_t(spark, folder, "appointment_events"))


def bookings_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    return ev.bookings_per_minute(_text(spark, folder, "appointment_events"))


def top_doctors(spark: SparkSession, folder: str) -> DataFrame:
    return ev.top_doctors(_text(spark, folder, "appointment_events"))


def daily_patients_approx(spark: SparkSession, folder: str) -> DataFrame:
    return ev.daily_patients_approx(_text(spark, folder, "appointment_events"))


# Invoicing

def billable_events(spark: SparkSession, folder: str) -> DataFrame:
    return ev.billable_events(_text(spark, folder, "appointment_events"))


def derive_invoices(spark: SparkSession, folder: str) -> DataFrame:
    return ev.derive_invoices(_text(spark, folder, "appointment_events"))


def consultation_fees(spark: SparkSession, folder: str) -> DataFrame:
    return ev.consultation_fees(_text(spark, folder, "appointment_events"))


def render_invoice_documents(spark: SparkSession, folder: str) -> DataFrame:
    return do.render_invoice_documents(_text(spark, folder, "appointment_events"))


def store_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the latest document of each key as an object into a new folder; returns those documents."""
    rows = do.document_rows(_text(spark, folder, "appointment_events"))
    stored = write_document_objects(rows, f"{config.new_run_dir(spark, 'documents')}/objects")
    return do.with_content(stored.select("key", "seq", "url", "text"))


def duplicate_invoices(spark: SparkSession, folder: str) -> DataFrame:
    return bi.duplicate_invoices(_t(spark, folder, "invoices"))


def invoice_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    expected = ev.derive_invoices(_text(spark, folder, "appointment_events"))
    return bi.invoice_reconciliation(expected, _t(spark, folder, "invoices"))


def invoice_audit(spark: SparkSession, folder: str) -> DataFrame:
    return bi.invoice_audit(_t(spark, folder, "invoices"), _text(spark, folder, "appointment_events"))


def doctor_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return bi.doctor_revenue(_t(spark, folder, "invoices"), _t(spark, folder, "appointments"))


def patient_activity(spark: SparkSession, folder: str) -> DataFrame:
    return bi.patient_activity(
        _t(spark, folder, "patients"), _t(spark, folder, "appointments"), _t(spark, folder, "invoices")
    )


def invoice_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return bi.invoice_amount_quantiles(_t(spark, folder, "invoices"))


def pay_invoices(spark: SparkSession, folder: str) -> DataFrame:
    root = config.new_run_dir(spark, "pay-invoices")
    return spark.read.parquet(runners.run_pay_job(_t(spark, folder, "invoices"), _t(spark, folder, "pay_requests"), root))


def pay_request_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return bi.pay_request_outcomes(_t(spark, folder, "invoices"), _t(spark, folder, "pay_requests"))


def evolve_invoice_schema(spark: SparkSession, folder: str) -> DataFrame:
    raw = spark.read.option("mergeSchema", "true").parquet(f"{folder.rstrip('/')}/invoices.parquet")
    return bi.evolve_invoice_schema(raw)


def latest_invoice_date(invoices: DataFrame) -> str:
    """UTC date of the newest invoice, the default ``as_of`` of the listings."""
    row = invoices.agg(F.max(ft.utc_date_text(F.col("created_at"))).alias("d")).first()
    return row["d"] if row and row["d"] else "1970-01-01"


def invoice_view(spark: SparkSession, folder: str, as_of: str | None = None) -> DataFrame:
    inv = _t(spark, folder, "invoices")
    return bi.invoice_view(inv, as_of or latest_invoice_date(inv))


def list_invoices(spark: SparkSession, folder: str, as_of: str | None = None) -> DataFrame:
    inv = _t(spark, folder, "invoices")
    return bi.list_invoices(inv, as_of or latest_invoice_date(inv))


def invoice_flags(spark: SparkSession, folder: str) -> DataFrame:
    return bi.invoice_flags(_t(spark, folder, "invoices"))


# Dashboard

def patient_count(spark: SparkSession, folder: str) -> DataFrame:
    return pa.patient_count(_t(spark, folder, "patients"))


def appointment_count(spark: SparkSession, folder: str) -> DataFrame:
    return ap.appointment_count(_t(spark, folder, "appointments"))


def billed_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return bi.billed_revenue(_t(spark, folder, "invoices"))


def billing_totals(spark: SparkSession, folder: str) -> DataFrame:
    return bi.billing_totals(_t(spark, folder, "invoices"))


def billing_figures_text(spark: SparkSession, folder: str) -> DataFrame:
    return bi.billing_figures_text(billing_totals(spark, folder))


def revenue_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return bi.revenue_by_day(_t(spark, folder, "invoices"))


def dashboard_summary(spark: SparkSession, folder: str) -> DataFrame:
    return da.dashboard_summary(
        read_optional(spark, folder, "patients"),
        read_optional(spark, folder, "appointments"),
        read_optional(spark, folder, "invoices"),
    )


def filter_metric_type(spark: SparkSession, folder: str) -> DataFrame:
    return da.parse_metrics_messages(_text(spark, folder, "portal_messages"))


def analytics_figures_text(spark: SparkSession, folder: str) -> DataFrame:
    return da.analytics_figures_text(filter_metric_type(spark, folder))


def latest_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return da.latest_metrics(filter_metric_type(spark, folder))


def dashboard_live_merge(spark: SparkSession, folder: str) -> DataFrame:
    return da.dashboard_live_merge(
        _text(spark, folder, "portal_messages"), ap.appointment_count(_t(spark, folder, "appointments"))
    )


# Appointments

def book_appointments(spark: SparkSession, folder: str) -> DataFrame:
    root = config.new_run_dir(spark, "book-appointments")
    append_table(_t(spark, folder, "appointments"), f"{root}/appointments")
    requests = _t(spark, folder, "booking_requests")
    runners.run_booking_job(spark, f"{root}/appointments", requests, f"{root}/events", f"{root}/rejects")
    return spark.read.parquet(f"{root}/appointments")


def booking_event_messages(spark: SparkSession, folder: str) -> DataFrame:
    new = ap.new_appointments(_t(spark, folder, "appointments"), _t(spark, folder, "booking_requests"))
    return ap.booking_event_messages(new)


def republish_missing_events(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the events that stored appointments lack to a copy of the topic; returns these messages."""
    topic = f"{config.new_run_dir(spark, 'republish')}/topic"
    append_table(_t(spark, folder, "appointment_events"), topic)
    return runners.run_republish_job(topic, _t(spark, folder, "appointments"))


def booking_validation(spark: SparkSession, folder: str) -> DataFrame:
    return ap.booking_validation(_t(spark, folder, "booking_requests"))


def list_appointments(spark: SparkSession, folder: str) -> DataFrame:
    return ap.list_appointments(_t(spark, folder, "appointments"))


def appointment_schedule(spark: SparkSession, folder: str) -> DataFrame:
    return ap.appointment_schedule(_t(spark, folder, "appointments"))


def double_bookings(spark: SparkSession, folder: str) -> DataFrame:
    return ap.double_bookings(_t(spark, folder, "appointments"))


def unknown_patient_bookings(spark: SparkSession, folder: str) -> DataFrame:
    return ap.unknown_patient_bookings(_t(spark, folder, "appointments"), _t(spark, folder, "patients"))


def unbilled_appointments(spark: SparkSession, folder: str) -> DataFrame:
    return ap.unbilled_appointments(_t(spark, folder, "appointments"), _t(spark, folder, "invoices"))


def doctor_day_load(spark: SparkSession, folder: str) -> DataFrame:
    return ap.doctor_day_load(_t(spark, folder, "appointments"))


# Patients and users

def patient_upserts(spark: SparkSession, folder: str) -> DataFrame:
    root = config.new_run_dir(spark, "patient-upserts")
    return spark.read.parquet(runners.run_patient_job(_t(spark, folder, "patients"), _text(spark, folder, "patient_writes"), root))


def patient_write_history(spark: SparkSession, folder: str) -> DataFrame:
    return pa.patient_write_history(_t(spark, folder, "patients"), _text(spark, folder, "patient_writes"))


def patient_history(spark: SparkSession, folder: str) -> DataFrame:
    tables = (_t(spark, folder, name) for name in ("patients", "appointments", "invoices", "pay_requests"))
    return pa.patient_history(*tables)


def scan_patients(spark: SparkSession, folder: str) -> DataFrame:
    return pa.scan_patients(_text(spark, folder, "patients"))


def lookup_patients(spark: SparkSession, folder: str) -> DataFrame:
    return pa.lookup_patients(_t(spark, folder, "patients"), _t(spark, folder, "patient_writes"))


def patient_roster(spark: SparkSession, folder: str) -> DataFrame:
    return pa.patient_roster(_text(spark, folder, "patients"))


def patient_intake(spark: SparkSession, folder: str) -> DataFrame:
    return pa.patient_intake(_text(spark, folder, "patient_writes"))


def register_users(spark: SparkSession, folder: str) -> DataFrame:
    root = config.new_run_dir(spark, "register-users")
    append_table(_t(spark, folder, "users"), f"{root}/users")
    runners.run_registration_job(spark, f"{root}/users", _t(spark, folder, "auth_requests"), f"{root}/rejects")
    return spark.read.parquet(f"{root}/users")


def lookup_users(spark: SparkSession, folder: str) -> DataFrame:
    return us.lookup_users(_t(spark, folder, "users"), _t(spark, folder, "auth_requests"))


def email_case_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return us.email_case_conflicts(_t(spark, folder, "users"))


# Logs

def logs_parse(spark: SparkSession, folder: str) -> DataFrame:
    return lg.logs_parse(_text(spark, folder, "log_lines"))


def logs_relabel(spark: SparkSession, folder: str) -> DataFrame:
    return lg.logs_relabel(logs_parse(spark, folder), _t(spark, folder, "pods"))


def logs_reject_old(spark: SparkSession, folder: str) -> DataFrame:
    return lg.logs_reject_old(logs_parse(spark, folder))


def shaped_logs(spark: SparkSession, folder: str) -> DataFrame:
    return lg.shape_logs(_text(spark, folder, "log_lines"), _t(spark, folder, "pods"))


def logs_select(spark: SparkSession, folder: str, selector: dict[str, str] | None = None) -> DataFrame:
    return lg.logs_select(shaped_logs(spark, folder), selector)


def log_volume_by_app_day(spark: SparkSession, folder: str) -> DataFrame:
    return lg.log_volume_by_app_day(shaped_logs(spark, folder))


def stderr_by_app_hour(spark: SparkSession, folder: str) -> DataFrame:
    return lg.stderr_by_app_hour(shaped_logs(spark, folder))


def log_repeats(spark: SparkSession, folder: str) -> DataFrame:
    return lg.log_repeats(_t(spark, folder, "log_lines"))


# Refusal reports: what each keyed-write job turns away, and why

def booking_refusals(spark: SparkSession, folder: str) -> DataFrame:
    return ap.booking_refusals(_t(spark, folder, "booking_requests"))


def registration_refusals(spark: SparkSession, folder: str) -> DataFrame:
    return us.registration_refusals(_t(spark, folder, "users"), _t(spark, folder, "auth_requests"))


def patient_write_refusals(spark: SparkSession, folder: str) -> DataFrame:
    return pa.patient_write_refusals(_text(spark, folder, "patient_writes"))


def invoice_refusals(spark: SparkSession, folder: str) -> DataFrame:
    return ev.invoice_refusals(_text(spark, folder, "appointment_events"))


def log_rejects_by_app_day(spark: SparkSession, folder: str) -> DataFrame:
    return lg.rejects_by_app_day(
        lg.logs_too_old(lg.logs_relabel(lg.logs_parse(_text(spark, folder, "log_lines")), _t(spark, folder, "pods")))
    )


# Further reports of the same domain

def patient_demographics(spark: SparkSession, folder: str) -> DataFrame:
    return pa.patient_demographics(_text(spark, folder, "patients"))


def invoice_aging(spark: SparkSession, folder: str, as_of: str | None = None) -> DataFrame:
    inv = _t(spark, folder, "invoices")
    return bi.invoice_aging(inv, as_of or latest_invoice_date(inv))


def event_type_mix(spark: SparkSession, folder: str) -> DataFrame:
    return ev.event_type_mix(_text(spark, folder, "appointment_events"))
