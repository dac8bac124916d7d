"""Histories, audits and repairs against plain Python over the same tables."""

import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from clinicflow.operators import billing as bi
from clinicflow.operators import events as ev
from clinicflow.plans import runners
from clinicflow.plans import streams as s
from clinicflow.sources.tables import read_table
from clinicflow.streaming import lag
from test_streams import _bounds, write_parts


@pytest.fixture()
def table(spark, data_dir):
    return lambda name: read_table(spark, f"{data_dir}/sf0.001", name)


def test_streamed_invoices_pass_the_audit(spark, data_dir, table):
    billed = s.invoice_stream(spark, f"{data_dir}/sf0.001").join(table("invoices").select("id"), "id", "left_anti")
    assert billed.count() and bi.invoice_audit(billed, table("appointment_events")).isEmpty()


def test_republished_events_are_missing_once(spark, table, scratch):
    appointments, messages = table("appointments"), table("appointment_events")
    # Made up for the test: times with seconds and fractions, and nulls.
    odd = spark.sql("""SELECT * FROM VALUES (-1L, 'p', NULL, TIMESTAMP_NTZ'2026-03-01 10:00:05'), (-2L, NULL, 'd', TIMESTAMP_NTZ'2026-03-01 10:00:00.050'),
        (-3L, 'p"', '', NULL), (-4L, 'p', 'd', TIMESTAMP_NTZ'2026-03-01 10:20:00'), (-5L, 'p', 'd', TIMESTAMP_NTZ'2026-03-01 10:20:10') AS t(id, patient_id, doctor_id, time)""")
    appointments = appointments.unionByName(odd)
    messages.write.parquet(f"{scratch}/topic")
    named = {r["appointment_id"] for r in ev.billing_fields(messages).collect()}
    found = {r["id"]: json.loads(r["value"]) for r in runners.run_republish_job(f"{scratch}/topic", appointments).collect()}
    assert set(found) == {r["id"] for r in appointments.collect() if str(r["id"]) not in named}
    assert [found[-i]["time"] for i in range(1, 6)] == ["2026-03-01T10:00:05", "2026-03-01T10:00:00.05", None, "2026-03-01T10:20", "2026-03-01T10:20:10"]
    assert found[-3] == {"event": "AppointmentCreated", "appointmentId": -3, "patientId": 'p"', "doctorId": "", "time": None}
    topic = spark.read.parquet(f"{scratch}/topic")
    assert topic.count() == messages.count() + len(found) == topic.select("seq").distinct().count()
    assert runners.run_republish_job(f"{scratch}/topic", appointments).isEmpty()


def test_lag_report_over_micro_batches_and_restarts(spark, data_dir, scratch):
    messages = read_table(spark, f"{data_dir}/odd", "appointment_events")
    bounds = _bounds(messages, 4)
    write_parts(messages, f"{scratch}/topic", bounds[:3])
    lag.start_lag_report(spark, f"{scratch}/topic/*", f"{scratch}/out", f"{scratch}/ck", 1).awaitTermination()
    messages.where(F.col("seq") > bounds[3][0]).coalesce(1).write.parquet(f"{scratch}/topic/part-003")
    lag.start_lag_report(spark, f"{scratch}/topic/*", f"{scratch}/out", f"{scratch}/ck", 1).awaitTermination()
    rows = [(r["seq"], r["us"]) for r in messages.select("seq", F.unix_micros("clock").alias("us")).orderBy("seq").collect()]
    expected, latest = [], 0
    for i, (low, high) in enumerate(bounds):
        lags, own = [], [r for r in rows if low < r[0] <= high]
        for _, us in own:
            latest = max(latest, us)
            lags.append(latest - us)
        expected.append((i, own[0][0], own[-1][0], len(own), sum(us > 5_000_000 for us in lags), max(lags) // 1000, latest))
    found = lag.lag_report(spark, f"{scratch}/out").withColumn("max_clock", F.unix_micros("max_clock"))
    assert sorted(tuple(r) for r in found.collect()) == expected
    assert sum(e[4] for e in expected) == ev.late_events(messages).count() > 0
