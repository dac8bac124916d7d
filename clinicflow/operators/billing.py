"""Invoices: payment, listing, schema evolution and billing reports.

All money sums are exact decimals; they are widened to DECIMAL(20,2) so a sum
over a large table cannot overflow the column type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicflow import config
from clinicflow.functions import numbers as fn
from clinicflow.functions import times as ft
from clinicflow.operators.appointments import position
from clinicflow.operators.documents import document_url
from clinicflow.operators.events import priced_events
from clinicflow.sources.tables import INVOICES

MONEY = "decimal(20,2)"


def _money_sum(amount: Column, where: Column | None = None) -> Column:
    a = amount if where is None else F.when(where, amount)
    return F.coalesce(F.sum(a.cast(MONEY)), F.lit(0).cast(MONEY)).cast(MONEY)


def _is(status: str) -> Column:
    return F.col("status") == F.lit(status)


def evolve_invoice_schema(invoices: DataFrame) -> DataFrame:
    """Any invoice layout brought to the current schema, in its column order.

    Missing columns are NULL, present values are kept; applying it again
    changes nothing.  Readers of a folder that mixes old and new files should
    read with ``mergeSchema`` or with the full schema, which also fills NULLs.
    """
    present = set(invoices.columns)
    cols = []
    for f in INVOICES.fields:
        if f.name in present:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return invoices.select(*cols)


def pay_invoices(invoices: DataFrame, requests: DataFrame) -> DataFrame:
    """Invoices with status PAID wherever a pay request names their id.

    Repeated requests act once and unknown ids change nothing: the requests
    are reduced to distinct ids before a left join, so the row count and all
    other columns stay as they were.
    """
    paid = requests.select(F.col("invoice_id").alias("id")).distinct().withColumn("__paid", F.lit(True))
    j = invoices.join(paid, "id", "left")
    status = F.when(F.col("__paid").isNotNull(), F.lit("PAID")).otherwise(F.col("status"))
    return j.select(*[status.alias("status") if c == "status" else F.col(c) for c in invoices.columns])


def pay_request_outcomes(invoices: DataFrame, requests: DataFrame) -> DataFrame:
    """Each pay request classified: unknown, repeat, already_paid or paid.

    What is known of each requested invoice (its first request and its state)
    is written out before the requests meet it, so Spark can split the requests
    of a hot invoice id.
    """
    inv = invoices.select("id", (F.col("status") == F.lit("PAID")).alias("__was_paid"))
    firsts = requests.groupBy("invoice_id").agg(F.min("seq").alias("__first"))
    known = config.cut_lineage(firsts.join(inv, firsts["invoice_id"] == inv["id"]).drop("invoice_id"))
    j = requests.select("seq", "invoice_id").join(known, F.col("invoice_id") == F.col("id"), "left")
    outcome = (
        F.when(F.col("id").isNull(), F.lit("unknown"))
        .when(F.col("seq") != F.col("__first"), F.lit("repeat"))
        .when(F.col("__was_paid"), F.lit("already_paid"))
        .otherwise(F.lit("paid"))
    )
    return j.select("seq", "invoice_id", outcome.alias("outcome"))


def invoice_view(invoices: DataFrame, as_of: str) -> DataFrame:
    """Invoices shaped for listing.

    patient_id falls back to the appointment id when NULL or empty; amount as
    a double; date is the UTC date of created_at, or ``as_of`` (yyyy-MM-dd)
    when it is NULL.
    """
    pid = F.col("patient_id")
    patient = F.when(pid.isNull() | (F.length(pid) == 0), F.col("appointment_id")).otherwise(pid)
    date = F.coalesce(ft.utc_date_text(F.col("created_at")), F.lit(as_of))
    return invoices.select(
        "id",
        patient.alias("patient_id"),
        F.col("amount").cast("double").alias("amount"),
        "status",
        "pdf_url",
        date.alias("date"),
    )


def list_invoices(invoices: DataFrame, as_of: str) -> DataFrame:
    """The invoice view numbered from the largest id down (position 1 first)."""
    view = invoice_view(invoices, as_of)
    numbered = position(view, [F.col("id").desc()])
    return numbered.select("position", "id", "patient_id", "amount", "status", "pdf_url", "date")


def invoice_flags(invoices: DataFrame) -> DataFrame:
    """Payable when status is exactly PENDING; document ready when the URL is non-empty."""
    url = F.col("pdf_url")
    return invoices.select(
        "id",
        F.coalesce(_is("PENDING"), F.lit(False)).alias("payable"),
        (url.isNotNull() & (F.length(url) > 0)).alias("document_ready"),
    )


def billed_revenue(invoices: DataFrame) -> DataFrame:
    """One row: the exact sum of every invoice amount, whatever the status."""
    return invoices.agg(_money_sum(F.col("amount")).alias("revenue"))


def billing_totals(invoices: DataFrame) -> DataFrame:
    """One row of three exact sums over statuses exactly PAID, PENDING, OVERDUE.

    One aggregate computes all three in a single pass.
    """
    a = F.col("amount")
    return invoices.agg(
        _money_sum(a, _is("PAID")).alias("paid"),
        _money_sum(a, _is("PENDING")).alias("pending"),
        _money_sum(a, _is("OVERDUE")).alias("overdue"),
    )


def billing_figures_text(totals: DataFrame) -> DataFrame:
    """The billing totals as display text: grouped thousands, at most three decimals."""
    return totals.select(
        fn.grouped_text(F.col("paid")).alias("paid_text"),
        fn.grouped_text(F.col("pending")).alias("pending_text"),
        fn.grouped_text(F.col("overdue")).alias("overdue_text"),
    )


def revenue_by_day(invoices: DataFrame) -> DataFrame:
    """Daily totals by UTC creation date, split by status."""
    a = F.col("amount")
    return invoices.groupBy(ft.utc_date(F.col("created_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("invoices"),
        _money_sum(a).alias("billed"),
        _money_sum(a, _is("PAID")).alias("paid"),
        _money_sum(a, _is("PENDING")).alias("pending"),
        _money_sum(a, _is("OVERDUE")).alias("overdue"),
    )


def duplicate_invoices(invoices: DataFrame) -> DataFrame:
    """Appointments billed more than once, with count, sum and id range."""
    g = invoices.groupBy("appointment_id").agg(
        F.count(F.lit(1)).alias("invoices"),
        _money_sum(F.col("amount")).alias("amount"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
    )
    return g.where(F.col("invoices") >= 2)


def invoice_reconciliation(expected: DataFrame, invoices: DataFrame) -> DataFrame:
    """Appointments whose expected and stored invoice counts differ.

    ``expected`` holds derived invoice rows (appointment_id).  Both sides are
    counted per appointment id before the full outer join, so the join sees
    one row per id and side.
    """
    e = expected.groupBy("appointment_id").agg(F.count(F.lit(1)).alias("expected"))
    s = invoices.groupBy("appointment_id").agg(F.count(F.lit(1)).alias("stored"))
    j = e.join(s, e["appointment_id"].eqNullSafe(s["appointment_id"]), "full_outer")
    ex = F.coalesce(F.col("expected"), F.lit(0)).cast("bigint")
    st = F.coalesce(F.col("stored"), F.lit(0)).cast("bigint")
    out = j.select(
        F.coalesce(e["appointment_id"], s["appointment_id"]).alias("appointment_id"),
        ex.alias("expected"),
        st.alias("stored"),
        (ex - st).alias("gap"),
    )
    return out.where(F.col("gap") != 0)


def invoice_audit(invoices: DataFrame, messages: DataFrame, base_url: str = config.DEFAULT_DOCUMENT_BASE_URL) -> DataFrame:
    """Invoices that no booking explains, whose amount no booking gives, or whose link leads nowhere.

    Bookings are the invoice rows that billable messages give, matched by
    appointment id; ``expected`` is the amount of the latest one.  Stored
    documents are known by their address, so none is rendered.

    The tables joined to the invoices grow with the topic, and Spark takes what
    is parsed from JSON for far smaller than it is, so they are never broadcast.
    """
    priced = priced_events(messages).select("seq", "appointment_id", "amount", document_url(F.col("id_text"), base_url).alias("url"))
    priced = config.cut_lineage(priced)
    bookings = priced.where("appointment_id IS NOT NULL AND amount IS NOT NULL")
    latest = bookings.groupBy("appointment_id").agg(F.max_by("amount", "seq").alias("expected"))
    prices = bookings.select("appointment_id", "amount", F.lit(True).alias("__priced")).distinct()
    stored = priced.select(F.col("url").alias("__url"), F.lit(True).alias("__stored")).distinct()
    # Invoices without a link match nothing; their ids spread them over the tasks.
    linked = F.coalesce("pdf_url", F.lit("")) != ""
    j = invoices.withColumn("__url", F.when(linked, F.col("pdf_url")).otherwise(F.col("id").cast("string")))
    for known, keys in ((latest, ["appointment_id"]), (prices, ["appointment_id", "amount"]), (stored, ["__url"])):
        j = j.join(known.hint("merge"), keys, "left")
    judged = j.select(
        "id",
        "appointment_id",
        "amount",
        "expected",
        "pdf_url",
        F.col("expected").isNull().alias("unbooked"),
        (F.col("expected").isNotNull() & F.col("__priced").isNull()).alias("mispriced"),
        (linked & F.col("__stored").isNull()).alias("broken_link"),
    )
    return judged.where("unbooked OR mispriced OR broken_link")


def doctor_revenue(invoices: DataFrame, appointments: DataFrame) -> DataFrame:
    """Invoices matched to appointments by id text, summed per appointment doctor.

    Invoices are first reduced to one row per appointment id (count, billed,
    paid), so the join moves one row per appointment however many invoices a
    redelivered event produced.
    """
    a = F.col("amount")
    per_appt = invoices.groupBy("appointment_id").agg(
        F.count(F.lit(1)).alias("__n"),
        _money_sum(a).alias("__billed"),
        _money_sum(a, _is("PAID")).alias("__paid"),
    )
    appts = appointments.select(F.col("id").cast("string").alias("appointment_id"), "doctor_id")
    j = per_appt.join(appts, "appointment_id")
    return j.groupBy("doctor_id").agg(
        F.sum("__n").cast("bigint").alias("invoices"),
        F.sum("__billed").cast(MONEY).alias("billed"),
        F.sum("__paid").cast(MONEY).alias("paid"),
    )


def invoice_amount_quantiles(invoices: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of invoice amounts per status.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so a
    status holding most of the invoices is summarised map-side; with the
    default accuracy the rank error is at most 1/10000 of the group.
    """
    a = invoices.where(F.col("amount").isNotNull())
    qs = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    g = a.groupBy("status").agg(F.count(F.lit(1)).alias("invoices"), qs.alias("__q"))
    return g.select(
        "status",
        "invoices",
        F.col("__q")[0].alias("p50"),
        F.col("__q")[1].alias("p90"),
        F.col("__q")[2].alias("p99"),
    )


def patient_activity(patients: DataFrame, appointments: DataFrame, invoices: DataFrame) -> DataFrame:
    """One line per stored patient: appointments, invoices, billed and last visit.

    Appointments and invoices are aggregated per patient id first, then joined
    to the patients, so each join moves one row per patient id.
    """
    ap = appointments.groupBy(F.col("patient_id").alias("id")).agg(
        F.count(F.lit(1)).alias("appointments"), F.max("time").alias("last_visit")
    )
    inv = invoices.groupBy(F.col("patient_id").alias("id")).agg(
        F.count(F.lit(1)).alias("invoices"), _money_sum(F.col("amount")).alias("billed")
    )
    p = patients.select("id").join(ap, "id", "left").join(inv, "id", "left")
    return p.select(
        "id",
        F.coalesce("appointments", F.lit(0)).cast("bigint").alias("appointments"),
        F.coalesce("invoices", F.lit(0)).cast("bigint").alias("invoices"),
        F.coalesce("billed", F.lit(0).cast(MONEY)).cast(MONEY).alias("billed"),
        "last_visit",
    )


def invoice_aging(invoices: DataFrame, as_of: str) -> DataFrame:
    """Open invoices (exactly PENDING or OVERDUE) by status and age in days on ``as_of``.

    ``age_bucket`` is 0-30, 31-60, 61-90 or 90+ days since the UTC creation
    date; invoices without a creation time fall in ``unknown``.
    """
    open_ = invoices.where(F.col("status").isin("PENDING", "OVERDUE"))
    days = F.datediff(F.to_date(F.lit(as_of)), ft.utc_date(F.col("created_at")))
    bucket = (
        F.when(days.isNull(), F.lit("unknown"))
        .when(days <= 30, F.lit("0-30"))
        .when(days <= 60, F.lit("31-60"))
        .when(days <= 90, F.lit("61-90"))
        .otherwise(F.lit("90+"))
    )
    return open_.groupBy("status", bucket.alias("age_bucket")).agg(
        F.count(F.lit(1)).alias("invoices"), _money_sum(F.col("amount")).alias("amount")
    )
