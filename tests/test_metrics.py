"""Booking metrics against a plain sequential fold, on hand-made and real rows."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from clinicflow.operators import events as ev
from clinicflow.operators import metrics as me
from clinicflow.sources.tables import read_table

BASE_MS = 1704067200000


def fold(rows: pd.DataFrame, key: str | None = None) -> pd.DataFrame:
    """Sequential reference: rows (seq, ms, kept[, key]) in seq order."""
    rows = rows.sort_values("seq")
    now = rows["ms"].cummax()
    state: dict = {}
    out = []
    for seq, n, kept, k in zip(rows["seq"], now, rows["kept"], rows[key] if key else [None] * len(rows)):
        if not kept:
            continue
        total, ws, wc = state.get(k, (0, None, 0))
        total += 1
        if ws is None or n - ws > 3_600_000:
            ws, wc = n, 1
        else:
            wc += 1
        state[k] = (total, ws, wc)
        out.append((seq, total, ws, n, wc, wc / max(0.001, (n - ws) / 3_600_000.0)))
    return pd.DataFrame(out, columns=["seq", "total_events", "window_start", "window_end", "window_count", "avg_per_hour"])


def messages_at(spark, offsets_ms, values=None):
    valid = '{"event":"AppointmentCreated","appointmentId":1,"patientId":"p","doctorId":"7","time":"t"}'
    rows = []
    for i, off in enumerate(offsets_ms):
        ts = dt.datetime.fromtimestamp((BASE_MS + off) / 1000, tz=dt.timezone.utc)
        rows.append((i + 1, ts, valid if values is None else values[i]))
    return spark.createDataFrame(rows, "seq long, clock timestamp, value string")


EDGE = [  # clock offset, total, window start, window count, rate
    (0, 1, 0, 1, 1000.0), (1000, 2, 0, 2, 2000.0), (3600, 3, 0, 3, 3000.0), (1_800_000, 4, 0, 4, 8.0),
    (3_600_000, 5, 0, 5, 5.0), (3_600_001, 6, 3_600_001, 1, 1000.0), (5_400_001, 7, 3_600_001, 2, 4.0),
    (14_400_000, 8, 14_400_000, 1, 1000.0),
]


@pytest.mark.parametrize("rows_per_block", [1 << 20, 2])
def test_edge_table(spark, rows_per_block):
    msgs = messages_at(spark, [e[0] for e in EDGE])
    stats = me.event_stats(msgs, rows_per_block=rows_per_block)
    got = me.booking_metrics(msgs, stats).orderBy("seq").collect()
    for r, (off, total, ws, wc, rate) in zip(got, EDGE):
        assert (r["total_events"], r["window_start"] - BASE_MS, r["window_count"]) == (total, ws, wc)
        assert r["window_end"] - BASE_MS == off and r["avg_per_hour"] == pytest.approx(rate, rel=1e-12)


def test_empty_input(spark):
    msgs = spark.createDataFrame([], "seq long, clock timestamp, value string")
    assert me.booking_metrics(msgs).count() == 0


def test_equal_clocks_and_late_rows_count(spark):
    # Rows 3 and 4 share a clock; row 5 is late (behind row 4) and counts at row 4's time.
    msgs = messages_at(spark, [0, 10_000, 20_000, 20_000, 5_000, 4_000_000])
    got = me.booking_metrics(msgs).orderBy("seq").collect()
    assert [r["total_events"] for r in got] == [1, 2, 3, 4, 5, 6]
    assert got[4]["window_end"] - BASE_MS == 20_000 and got[4]["window_count"] == 5
    assert got[5]["window_count"] == 1


def _reference(spark, msgs, key=None):
    c = ev.classify_events(msgs).select(
        "seq", (F.unix_micros("clock") / 1000).cast("long").alias("ms"), F.col("reason").isNull().alias("kept"),
        *(["doctor_id"] if key else []),
    ).toPandas()
    return fold(c, key)


def _frame(df, cols):
    return df.toPandas()[cols].sort_values("seq").reset_index(drop=True)


@pytest.mark.parametrize("rows_per_block", [1 << 20, 500])
def test_real_table_matches_fold(spark, data_dir, rows_per_block):
    msgs = read_table(spark, f"{data_dir}/sf0.01", "appointment_events")
    stats = me.event_stats(msgs, rows_per_block=rows_per_block)
    want = _reference(spark, msgs)
    got = _frame(me.booking_metrics(msgs, stats), list(want.columns))
    assert len(got) == len(want)
    for c in want.columns:
        if c == "avg_per_hour":
            assert np.allclose(got[c], want[c], rtol=1e-12)
        else:
            assert (got[c].to_numpy() == want[c].to_numpy()).all(), c


def test_doctor_metrics_match_fold(spark, data_dir):
    msgs = read_table(spark, f"{data_dir}/odd", "appointment_events")
    want = _reference(spark, msgs, key="doctor_id")
    got = _frame(me.doctor_booking_metrics(msgs), list(want.columns))
    assert len(got) == len(want)
    assert (got["window_start"].to_numpy() == want["window_start"].to_numpy()).all()
    assert (got["total_events"].to_numpy() == want["total_events"].to_numpy()).all()
    assert np.allclose(got["avg_per_hour"], want["avg_per_hour"], rtol=1e-12)


def test_windows_laws(spark, data_dir):
    msgs = read_table(spark, f"{data_dir}/sf0.001", "appointment_events")
    w = me.anchored_windows(me.booking_metrics(msgs)).orderBy("window_start").toPandas()
    assert (w["window_end"] - w["window_start"] <= 3_600_000).all()
    assert (w["window_start"].iloc[1:].to_numpy() > w["window_end"].iloc[:-1].to_numpy()).all()
    assert w["events"].sum() == ev.parse_events(msgs).count()
