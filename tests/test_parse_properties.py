"""Lenient message parsing against an independent Python implementation."""

import datetime as dt
import json
import math

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from clinicflow.operators import events as ev

KEYS = ["event", "appointmentId", "patientId", "doctorId", "time"]

scalars = st.one_of(
    st.text(alphabet="ab 7dX-.0123456789", max_size=6),
    st.integers(min_value=-10**6, max_value=10**6),
    st.floats(min_value=-1e6, max_value=1e6, allow_nan=False).map(lambda f: round(f, 2)),
    st.booleans(),
    st.none(),
)
values = st.one_of(scalars, st.dictionaries(st.sampled_from(["a", "b"]), scalars, max_size=2),
                   st.lists(scalars, max_size=2))
docs = st.dictionaries(st.sampled_from(KEYS + ["extra"]), values, max_size=6)
messages = st.lists(
    st.tuples(docs, st.sampled_from(["", " junk", "", "}"]), st.booleans()),
    min_size=1, max_size=25,
)


def _text(v):
    """Analytics-consumer text of a value (reference model)."""
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return ""
    if isinstance(v, float):
        return repr(v) if not v.is_integer() else None  # decimals print as written; skip comparing
    return str(v)


def _long(v):
    if isinstance(v, bool):
        return 1 if v else 0
    if isinstance(v, int):
        return v
    if isinstance(v, float):
        return math.trunc(v)
    if isinstance(v, str):
        s = v.strip()
        try:
            return int(s)
        except ValueError:
            try:
                f = float(s)
                return math.trunc(f) if math.isfinite(f) else 0
            except ValueError:
                return 0
    return 0


def reference(text):
    """Reason and coerced fields for one message text, from the stated rules."""
    if text is None or text == "":
        return "empty", None
    try:
        doc, _ = json.JSONDecoder().raw_decode(text)
    except ValueError:
        return "malformed", None
    if not isinstance(doc, dict):
        return "malformed", None
    if any(k not in doc for k in KEYS):
        return "missing_key", None
    return None, {
        "event": _text(doc["event"]), "patient_id": _text(doc["patientId"]),
        "doctor_id": _text(doc["doctorId"]), "time": _text(doc["time"]),
        "appointment_id": _long(doc["appointmentId"]),
    }


@settings(max_examples=5, deadline=None, phases=(Phase.explicit, Phase.reuse, Phase.generate),
          suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(batch=messages)
def test_parse_matches_model(spark, batch):
    rows = []
    for i, (doc, tail, cut) in enumerate(batch):
        text = json.dumps(doc, separators=(",", ":"))
        if cut and len(text) > 2:
            text = text[:-1]
        rows.append((i, dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc), text + tail))
    df = spark.createDataFrame(rows, "seq long, clock timestamp, value string")
    got = {r["seq"]: r for r in ev.classify_events(df).collect()}
    for seq, _, text in rows:
        reason, fields = reference(text)
        assert got[seq]["reason"] == reason, text
        if fields:
            assert got[seq]["appointment_id"] == fields["appointment_id"], text
            for k in ("event", "patient_id", "doctor_id", "time"):
                if fields[k] is not None:
                    assert got[seq][k] == fields[k], (text, k)
