"""Property tests: batch metrics equal a sequential fold on random inputs."""

import datetime as dt

import numpy as np
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from clinicflow.operators import metrics as me
from sequential_metrics import advance_metrics
from test_metrics import BASE_MS, fold

VALID = '{"event":"AppointmentCreated","appointmentId":1,"patientId":"p","doctorId":"%s","time":"t"}'

# Random message streams: clock steps (some backwards, some zero), validity and doctor.
streams = st.lists(
    st.tuples(
        st.integers(min_value=-600_000, max_value=5_000_000),
        st.booleans(),
        st.sampled_from(["7", "d3", " 7", "null"]),
    ),
    min_size=1,
    max_size=40,
)


def _frame(spark, steps):
    rows, t = [], BASE_MS
    for i, (step, valid, doc) in enumerate(steps):
        t = max(BASE_MS, t + step)
        value = VALID % doc if valid else "not json"
        rows.append((i * 3 + 1, dt.datetime.fromtimestamp(t / 1000, tz=dt.timezone.utc), value, t, valid, doc))
    df = spark.createDataFrame([r[:3] for r in rows], "seq long, clock timestamp, value string")
    import pandas as pd

    ref = pd.DataFrame([(r[0], r[3], r[4], r[5]) for r in rows], columns=["seq", "ms", "kept", "doctor_id"])
    return df, ref


# Each example runs Spark jobs, so examples are few and failures are not shrunk.
NO_SHRINK = (Phase.explicit, Phase.reuse, Phase.generate)


@settings(max_examples=6, deadline=None, phases=NO_SHRINK, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(steps=streams, rows_per_block=st.sampled_from([1, 3, 1 << 20]))
def test_batch_metrics_equal_fold(spark, steps, rows_per_block):
    df, ref = _frame(spark, steps)
    stats = me.event_stats(df, rows_per_block=rows_per_block)
    got = me.booking_metrics(df, stats).toPandas().sort_values("seq").reset_index(drop=True)
    want = fold(ref)
    assert list(got["seq"]) == list(want["seq"])
    for c in ("total_events", "window_start", "window_end", "window_count"):
        assert list(got[c]) == list(want[c]), c
    assert np.allclose(got["avg_per_hour"].astype(float), want["avg_per_hour"].astype(float), rtol=1e-12)


@settings(max_examples=4, deadline=None, phases=NO_SHRINK, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(steps=streams)
def test_doctor_metrics_equal_fold(spark, steps):
    df, ref = _frame(spark, steps)
    got = me.doctor_booking_metrics(df).toPandas().sort_values("seq").reset_index(drop=True)
    want = fold(ref, key="doctor_id")
    assert list(got["total_events"]) == list(want["total_events"])
    assert list(got["window_start"]) == list(want["window_start"])
    assert list(got["window_count"]) == list(want["window_count"])


@settings(max_examples=50, deadline=None)
@given(steps=streams, cuts=st.lists(st.integers(min_value=0, max_value=40), max_size=5))
def test_state_function_independent_of_batching(steps, cuts):
    seq = np.arange(len(steps), dtype=np.int64)
    ms = BASE_MS + np.cumsum([s for s, _, _ in steps]).astype(np.int64)
    kept = np.array([v for _, v, _ in steps], dtype=bool)
    whole, _ = advance_metrics((0, 0, 0, None), seq, ms, kept)
    bounds = sorted({0, len(steps), *[c for c in cuts if c < len(steps)]})
    state, parts = (0, 0, 0, None), []
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        out, state = advance_metrics(state, seq[lo:hi], ms[lo:hi], kept[lo:hi])
        parts.append(out)
    import pandas as pd

    pieced = pd.concat(parts, ignore_index=True) if parts else whole.iloc[0:0]
    assert pieced[["seq", "total_events", "window_start", "window_end", "window_count"]].equals(
        whole[["seq", "total_events", "window_start", "window_end", "window_count"]])
