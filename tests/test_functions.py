"""Column functions: lenient JSON coercion, leading integers, fees, times."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from clinicflow.functions import json as fj
from clinicflow.functions import times as ft
from clinicflow.operators import events as ev

FEES = [
    ("3", Decimal("80.00")), ("3.9", Decimal("80.00")), ("d1", Decimal("60.00")), ("0", Decimal("60.00")),
    ("", Decimal("60.00")), (None, Decimal("60.00")), ("1e3", Decimal("60.00")), ("12abc", Decimal("170.00")),
    (" 7", Decimal("120.00")), ("+4", Decimal("90.00")), ("-9", Decimal("-40.00")), ("0x1A", Decimal("310.00")),
    ("9999994", Decimal("99999990.00")), ("9999995", None), ("0x", Decimal("60.00")), ("٣", Decimal("60.00")),
    ("123456789012345678901234567890", None),
]


# Message texts made up for the test, covering each parsing rule.
MESSAGES = [
    (1, '{"event":"A","appointmentId":7,"patientId":"p","doctorId":"3","time":"t","x":1}', None),
    (2, '{"event":"A","appointmentId":7,"patientId":"p","doctorId":"3"}', "missing_key"),
    (3, "not json", "malformed"),
    (4, "", "empty"),
    (5, "null", "malformed"),
    (6, "[1]", "malformed"),
    (7, "{'event':'A','appointmentId':7,'patientId':'p','doctorId':'3','time':'t'}", "malformed"),
    (8, '{"event":"A","appointmentId":7,"patientId":null,"doctorId":"3","time":"t"}', None),
    (9, '{"event":"A","appointmentId":7,"patientId":{"a":1},"doctorId":3,"time":"soon"}', None),
    (10, '{"event":"A","appointmentId":"7","patientId":"p","doctorId":"3","time":"t"}', None),
    (11, '{"event":"A","appointmentId":7.9,"patientId":"p","doctorId":"3","time":"t"}', None),
    (12, '{"event":"A","appointmentId":"abc","patientId":"p","doctorId":"3","time":"t"}', None),
    (13, '{"event":"A","appointmentId":null,"patientId":"p","doctorId":"3","time":"t"}', None),
    (14, '{"event":"A","appointmentId":7,"patientId":"p","doctorId":"3","time":"t"} junk', None),
    (15, None, "empty"),
    (16, "   ", "malformed"),
    (17, '{"event":"A","appointmentId":7,"patientId":"p","doctorId":"3","time":"t"', "malformed"),
    (18, '{"event":"A","appointmentId":true,"patientId":"p","doctorId":"3","time":"t"}', None),
    (19, '{"event":"A","event":"B","appointmentId":1,"patientId":"p","doctorId":"3","time":"t"}', None),
]


@pytest.fixture()
def messages(spark):
    rows = [(seq, dt.datetime(2026, 3, 1, 0, 0, seq, tzinfo=dt.timezone.utc), v) for seq, v, _ in MESSAGES]
    return spark.createDataFrame(rows, "seq long, clock timestamp, value string")


def test_reject_reasons(messages):
    got = {r["seq"]: r["reason"] for r in ev.classify_events(messages).select("seq", "reason").collect()}
    assert got == {seq: reason for seq, _, reason in MESSAGES}


def test_parse_coercion(messages):
    rows = {r["seq"]: r for r in ev.parse_events(messages).collect()}
    assert rows[8]["patient_id"] == "null"
    assert rows[9]["patient_id"] == "" and rows[9]["doctor_id"] == "3" and rows[9]["time"] == "soon"
    assert [rows[i]["appointment_id"] for i in (10, 11, 12, 13, 18)] == [7, 7, 0, 0, 1]
    assert 14 in rows and rows[19]["event"] == "B"


def test_parse_and_rejects_partition_the_input(messages):
    kept = {r[0] for r in ev.parse_events(messages).select("seq").collect()}
    dropped = {r[0] for r in ev.event_rejects(messages).select("seq").collect()}
    assert kept.isdisjoint(dropped) and kept | dropped == {seq for seq, _, _ in MESSAGES}


def test_booking_time(spark):
    cases = [
        ("2026-03-04T10:30", dt.datetime(2026, 3, 4, 10, 30)),
        (" 2026-03-04 10:30 ", dt.datetime(2026, 3, 4, 10, 30)),
        ("2026-03-04T10:30+02:00", dt.datetime(2026, 3, 4, 10, 30)),
        ("2026-03-04T10:30:15.5Z", dt.datetime(2026, 3, 4, 10, 30, 15, 500000)),
        ("2026-03-04T24:30", None), ("2026-02-30T10:30", None), ("2026-03-04T9:30", None),
        ("03/04/2026 10:30", None), ("soon", None), ("", None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string")
    got = [r[0] for r in df.select(ft.booking_time(F.col("t"))).collect()]
    assert got == [want for _, want in cases]


def test_utc_calendar_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 3, 1, 23, 30, tzinfo=dt.timezone.utc),)], "ts timestamp")
    prior = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert df.select(ft.utc_date_text(F.col("ts"))).first()[0] == "2026-03-01"
    finally:
        spark.conf.set("spark.sql.session.timeZone", prior)


def test_numeric_text_is_truncated_exactly(spark):
    cases = {"5.9999999999": 5, "-5.9999999999": -5, "59999999999e-10": 5, ".5": 0, "1.25e2": 125, "+7": 7, "7.": 7, "1e30": None,
             "9223372036854775807.9": 9223372036854775807, "-0.1": 0, "0e99": 0, "12x": None}
    rows = spark.createDataFrame([(text,) for text in cases], "text string")
    assert {r.text: r.n for r in rows.select("text", fj.text_to_long(F.col("text")).alias("n")).collect()} == cases
