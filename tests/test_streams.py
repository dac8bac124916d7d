"""Streaming jobs: equal to batch however input is cut, and safe to restart."""

import datetime as dt
import glob
import os
import time

import numpy as np
from pyspark.sql import functions as F
from clinicflow.operators import metrics as me
from clinicflow.sources.tables import read_table
from clinicflow.streaming import commits as cm
from clinicflow.streaming import metrics as sm
from frames import compare
from sequential_metrics import advance_metrics

METRIC_COLS = ["seq", "total_events", "window_start", "window_end", "window_count", "avg_per_hour"]


def write_parts(df, topic, bounds):
    """Write ``df`` as one folder of files per seq range (in arrival order)."""
    for i, (lo, hi) in enumerate(bounds):
        df.where((F.col("seq") > lo) & (F.col("seq") <= hi)).coalesce(1).write.parquet(f"{topic}/part-{i:03d}")


def _bounds(df, n):
    qs = df.approxQuantile("seq", [i / n for i in range(1, n)], 0.0)
    edges = [-1] + [int(q) for q in qs] + [1 << 62]
    return list(zip(edges[:-1], edges[1:]))


def _rows(df, cols):
    return [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]


def test_stream_equals_batch_over_many_batches(spark, data_dir, scratch):
    msgs = read_table(spark, f"{data_dir}/sf0.001", "appointment_events")
    write_parts(msgs, f"{scratch}/topic", _bounds(msgs, 5))
    for q in sm.start_metrics_stream(spark, f"{scratch}/topic/*", f"{scratch}/out", f"{scratch}/ck",
                                     max_files_per_trigger=1):
        q.awaitTermination()
    got = spark.read.parquet(f"{scratch}/out/metrics")
    want = me.booking_metrics(msgs)
    assert compare(_rows(got, METRIC_COLS), _rows(want, METRIC_COLS)) is None
    rejects = spark.read.parquet(f"{scratch}/out/rejects")
    assert rejects.count() + want.count() == msgs.count()


def test_stream_resumes_without_loss_or_repeat(spark, data_dir, scratch):
    msgs = read_table(spark, f"{data_dir}/sf0.001", "appointment_events")
    bounds = _bounds(msgs, 4)
    topic, out, ck = f"{scratch}/topic", f"{scratch}/out", f"{scratch}/ck"
    write_parts(msgs, topic, bounds[:2])
    for q in sm.start_metrics_stream(spark, f"{topic}/*", out, ck, max_files_per_trigger=1):
        q.awaitTermination()
    first = spark.read.parquet(f"{out}/metrics").count()
    for i, b in enumerate(bounds[2:], start=2):
        msgs.where((F.col("seq") > b[0]) & (F.col("seq") <= b[1])).coalesce(1).write.parquet(f"{topic}/part-{i:03d}")
    for q in sm.start_metrics_stream(spark, f"{topic}/*", out, ck, max_files_per_trigger=1):
        q.awaitTermination()
    got = spark.read.parquet(f"{out}/metrics")
    assert 0 < first < got.count()
    assert compare(_rows(got, METRIC_COLS), _rows(me.booking_metrics(msgs), METRIC_COLS)) is None


def test_no_task_sees_a_whole_micro_batch(spark, scratch, monkeypatch):
    """A micro-batch of many blocks goes on from the one before, and no group takes all its rows."""
    valid = '{"event":"AppointmentCreated","appointmentId":1,"patientId":"p","doctorId":"7","time":"t"}'
    t0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    steps = [0, 30, 61, 50, 121, 122, 182, 500, 499, 560, 561, 562]  # minutes
    rows = [(i, t0 + dt.timedelta(minutes=m), "not json" if i == 7 else valid) for i, m in enumerate(steps)]
    df = spark.createDataFrame(rows, "seq long, clock timestamp, value string")
    write_parts(df, f"{scratch}/topic", [(-1, 3), (3, 7), (7, 11)])
    widest, stats = [], me.event_stats
    monkeypatch.setattr(me, "event_stats", lambda messages: stats(messages, rows_per_block=1))
    scan = me.prefix_scan

    def watched(df, order_col, blocks, *rest, **options):
        widest.append(blocks.width)
        return scan(df, order_col, blocks, *rest, **options)

    monkeypatch.setattr(me, "prefix_scan", watched)
    for q in sm.start_metrics_stream(spark, f"{scratch}/topic/*", f"{scratch}/out", f"{scratch}/ck",
                                     max_files_per_trigger=1):
        q.awaitTermination()
    assert widest == [1, 1, 1]
    ms = [int(r[1].timestamp() * 1000) for r in rows]
    want, _ = advance_metrics((0, 0, 0, None), np.arange(len(rows)), np.array(ms), np.array([r[2] == valid for r in rows]))
    got = _rows(sm.read_metrics(spark, f"{scratch}/out"), METRIC_COLS)
    assert compare(got, list(want[METRIC_COLS].itertuples(index=False, name=None))) is None


def test_late_row_in_later_batch_counts(spark, scratch):
    valid = '{"event":"AppointmentCreated","appointmentId":1,"patientId":"p","doctorId":"7","time":"t"}'
    t0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(1, t0, valid), (2, t0 + dt.timedelta(minutes=10), valid), (3, t0 + dt.timedelta(minutes=1), valid)]
    df = spark.createDataFrame(rows, "seq long, clock timestamp, value string")
    write_parts(df, f"{scratch}/topic", [(0, 2), (2, 3)])
    for q in sm.start_metrics_stream(spark, f"{scratch}/topic/*", f"{scratch}/out", f"{scratch}/ck",
                                     max_files_per_trigger=1):
        q.awaitTermination()
    got = spark.read.parquet(f"{scratch}/out/metrics").orderBy("seq").collect()
    assert [r["total_events"] for r in got] == [1, 2, 3]
    assert got[2]["window_end"] == got[1]["window_end"]


def test_no_output_of_a_micro_batch_waits_for_a_slow_one(spark, scratch):
    def once_quick_is_written(batches):
        end = time.monotonic() + 60
        while not glob.glob(f"{scratch}/quick/*/*/_SUCCESS"):
            assert time.monotonic() < end, "the other output was not written meanwhile"
            time.sleep(0.1)
        yield from batches

    rows = spark.range(3).coalesce(1)
    outputs = {"slow": rows.mapInArrow(once_quick_is_written, rows.schema), "quick": rows}
    assert cm.write_batch(spark, scratch, 0, lambda: outputs, counted="slow")
    assert cm.rows_before(spark, scratch, 1) == 3
    assert all(cm.read_committed(spark, scratch, name, rows.schema).count() == 3 for name in outputs)


def test_doctor_stream_equals_batch(spark, data_dir, scratch):
    msgs = read_table(spark, f"{data_dir}/odd", "appointment_events")
    write_parts(msgs, f"{scratch}/topic", _bounds(msgs, 4))
    for q in sm.start_doctor_metrics_stream(spark, f"{scratch}/topic/*", f"{scratch}/out", f"{scratch}/ck",
                                            max_files_per_trigger=1):
        q.awaitTermination()
    got = spark.read.parquet(f"{scratch}/out/doctor_metrics")
    want = me.doctor_booking_metrics(msgs)
    cols = sm.DOCTOR_COLUMNS
    assert compare(_rows(got, cols), _rows(want, cols)) is None


def test_only_doctors_with_new_events_are_carried_anew(spark, scratch, monkeypatch):
    """Totals and windows go on over restarts, also for a doctor who pauses past a whole micro-batch."""
    monkeypatch.setattr(sm, "WHOLE_EVERY", 3)
    t0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    parts = ["ab", "bb", "c", "b", "ac", "a"]  # the doctors of each micro-batch's messages
    rows = [
        (i, t0 + dt.timedelta(minutes=7 * i), f'{{"event":"AppointmentCreated","appointmentId":{i},"patientId":"p","doctorId":"{d}","time":"t"}}')
        for i, d in enumerate("".join(parts))
    ]
    msgs = spark.createDataFrame(rows, "seq long, clock timestamp, value string")
    done = 0
    for i, part in enumerate(parts):
        msgs.where(F.col("seq").between(done, done + len(part) - 1)).coalesce(1).write.parquet(f"{scratch}/topic/part-{i}")
        done += len(part)
        for q in sm.start_doctor_metrics_stream(spark, f"{scratch}/topic/*", f"{scratch}/out", f"{scratch}/ck"):
            q.awaitTermination()
    carried = spark.read.parquet(f"{scratch}/out/last_rows").groupBy("batch_id").agg(F.sort_array(F.collect_list("doctor_id")).alias("doctors"))
    assert {r.batch_id: "".join(r.doctors) for r in carried.collect()} == {0: "ab", 1: "b", 2: "c", 3: "abc", 4: "ac", 5: "a"}
    columns = ["doctor_id", *METRIC_COLS]
    assert compare(_rows(sm.read_doctor_metrics(spark, f"{scratch}/out"), columns), _rows(me.doctor_booking_metrics(msgs), columns)) is None
