"""Keyed writes, lookups and dashboard figures on small hand-made tables."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from clinicflow.operators import appointments as ap
from clinicflow.operators import billing as bi
from clinicflow.operators import users as us
from clinicflow.sources.tables import INVOICES, INVOICES_LEGACY, read_table

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def invoices(spark, rows):
    full = [(i, a, Decimal(m), s, u, p, T0) for i, a, m, s, u, p in rows]
    return spark.createDataFrame(full, INVOICES)


def test_revenue_and_totals(spark):
    inv = invoices(spark, [(1, "1", "80", "PAID", None, "p"), (2, "2", "60", "PENDING", "", "p"),
                           (3, "3", "70", "OVERDUE", "u", None), (4, "4", "5", "VOID", None, "")])
    assert bi.billed_revenue(inv).first()["revenue"] == Decimal("215.00")
    t = bi.billing_totals(inv).first()
    assert (t["paid"], t["pending"], t["overdue"]) == (Decimal("80.00"), Decimal("60.00"), Decimal("70.00"))
    empty = spark.createDataFrame([], INVOICES)
    assert bi.billing_totals(empty).first().asDict() == {"paid": 0, "pending": 0, "overdue": 0}
    assert bi.billed_revenue(empty).first()["revenue"] == 0


def test_pay_invoices_is_idempotent_and_keeps_revenue(spark):
    inv = invoices(spark, [(1, "1", "80", "OVERDUE", None, "p"), (2, "2", "60", "PAID", None, "p"),
                           (3, "3", "70", "PENDING", None, "p")])
    pays = spark.createDataFrame([(1, T0, 1), (2, T0, 2), (3, T0, 99), (4, T0, 1)], "seq long, clock timestamp, invoice_id long")
    once = bi.pay_invoices(inv, pays)
    twice = bi.pay_invoices(once, pays)
    assert {r["id"]: r["status"] for r in once.collect()} == {1: "PAID", 2: "PAID", 3: "PENDING"}
    assert sorted(once.collect()) == sorted(twice.collect())
    assert bi.billed_revenue(once).first()[0] == bi.billed_revenue(inv).first()[0]
    outcomes = {r["seq"]: r["outcome"] for r in bi.pay_request_outcomes(inv, pays).collect()}
    assert outcomes == {1: "paid", 2: "already_paid", 3: "unknown", 4: "repeat"}


def test_invoice_view_falls_back_to_appointment(spark):
    inv = invoices(spark, [(1, "11", "80", "PAID", None, None), (2, "12", "60", "PENDING", None, ""),
                           (3, "13", "70", "PENDING", None, " ")])
    rows = {r["id"]: r["patient_id"] for r in bi.invoice_view(inv, "2026-03-31").collect()}
    assert rows == {1: "11", 2: "12", 3: " "}


def test_evolve_schema_mixed_files(spark, scratch):
    legacy = spark.createDataFrame([(1, "1", Decimal("10"), "PAID", T0)], INVOICES_LEGACY)
    current = invoices(spark, [(2, "2", "20", "PENDING", "u", "p")])
    legacy.write.parquet(f"{scratch}/inv/part=a")
    current.write.parquet(f"{scratch}/inv/part=b")
    mixed = spark.read.option("mergeSchema", "true").parquet(f"{scratch}/inv").drop("part")
    out = bi.evolve_invoice_schema(mixed)
    assert out.columns == INVOICES.fieldNames()
    assert sorted(out.collect()) == sorted(bi.evolve_invoice_schema(out).collect())
    assert {r["id"]: r["pdf_url"] for r in out.collect()} == {1: None, 2: "u"}


def test_register_case_sensitive_first_wins(spark):
    users = spark.createDataFrame([(5, "old@x", "h")], "id long, email string, password_hash string")
    reqs = spark.createDataFrame(
        [(1, T0, "/register", "A@x", "h1"), (2, T0, "/register", "a@x", "h2"), (3, T0, "/register", "a@x", "h3"),
         (4, T0, "/register", "old@x", "h4"), (5, T0, "/register", "", "h5"), (6, T0, "/login", "a@x", "h")],
        "seq long, clock timestamp, route string, email string, password_hash string")
    out = {r["email"]: (r["id"], r["password_hash"]) for r in us.register_users(users, reqs).collect()}
    assert out == {"old@x": (5, "h"), "A@x": (6, "h1"), "a@x": (7, "h2")}
    found = {r["seq"]: r["user_id"] for r in us.lookup_users(users, reqs).collect()}
    assert found == {6: None}


def test_refused_registrations(spark):
    users = spark.createDataFrame([(5, "old@x", "h")], "id BIGINT, email STRING, password_hash STRING")
    # Made-up credentials.
    reqs = spark.createDataFrame(
        [(1, T0, "/register", "a@x", "h1"), (2, T0, "/register", "a@x", "h2"), (3, T0, "/register", "old@x", "h3"),
         (4, T0, "/register", None, "h4"), (5, T0, "/register", "b@x", ""), (6, T0, "/login", "a@x", "h")],
        "seq BIGINT, clock TIMESTAMP, route STRING, email STRING, password_hash STRING",
    )
    refused = {r["seq"]: r["reason"] for r in us.registration_refusals(users, reqs).collect()}
    assert refused == {2: "duplicate_request", 3: "email_taken", 4: "missing_credentials", 5: "missing_credentials"}


def test_pay_request_outcomes(spark):
    invoices = spark.createDataFrame([(1, "PENDING"), (2, "PAID")], "id BIGINT, status STRING")
    requests = spark.createDataFrame([(1, 1), (2, 1), (3, 2), (4, 9), (5, None)], "seq BIGINT, invoice_id BIGINT")
    found = {r["seq"]: r["outcome"] for r in bi.pay_request_outcomes(invoices, requests).collect()}
    assert found == {1: "paid", 2: "repeat", 3: "already_paid", 4: "unknown", 5: "unknown"}


def test_appointments_listing_and_booking(spark):
    appts = spark.createDataFrame(
        [(1, "p", "d", dt.datetime(2026, 3, 1, 9)), (2, "p", "d", None), (3, "p", "d", dt.datetime(2026, 3, 2, 9))],
        "id long, patient_id string, doctor_id string, time timestamp_ntz")
    listed = [r["id"] for r in ap.list_appointments(appts).orderBy("position").collect()]
    assert listed == [2, 3, 1]
    reqs = spark.createDataFrame(
        [(1, T0, "p", "d", "2026-03-04T10:30+02:00"), (2, T0, "p", None, None), (3, T0, "p", "d", "soon"),
         (4, T0, "", "d", " 2026-03-05 11:00 ")],
        "seq long, clock timestamp, patientId string, doctorId string, time string")
    booked = {r["id"]: r["time"] for r in ap.book_appointments(appts, reqs).collect()}
    assert booked[4] == dt.datetime(2026, 3, 4, 10, 30) and booked[5] is None and booked[6] == dt.datetime(2026, 3, 5, 11)
    assert len(booked) == 6
    msgs = ap.booking_event_messages(ap.new_appointments(appts, reqs)).orderBy("seq").collect()
    assert msgs[1]["value"] == '{"event":"AppointmentCreated","appointmentId":5,"patientId":"p","doctorId":null,"time":null}'
    valid = {r["seq"]: r["reason"] for r in ap.booking_validation(reqs).collect()}
    assert valid == {1: None, 2: "missing_doctor", 3: "bad_time", 4: "missing_patient"}


def test_quantiles_within_rank_error(spark, data_dir):
    inv = read_table(spark, f"{data_dir}/sf0.01", "invoices")
    got = {r["status"]: r for r in bi.invoice_amount_quantiles(inv).collect()}
    pdf = inv.select("status", F.col("amount").cast("double").alias("a")).toPandas()
    for status, g in pdf.groupby("status"):
        vals = sorted(g["a"])
        n = len(vals)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            import math
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got[status][col]]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_dashboard_summary_job_with_missing_tables(spark, data_dir, scratch):
    from clinicflow.plans import batch as b

    read_table(spark, f"{data_dir}/sf0.001", "appointments").write.parquet(f"{scratch}/appointments.parquet")
    row = b.dashboard_summary(spark, scratch).first()
    assert row["patients"] == 0 and row["revenue"] == 0
    assert row["appointments"] == read_table(spark, f"{data_dir}/sf0.001", "appointments").count()
