"""Jobs without a reference query, checked against brute force or a round trip."""

import json
import math

import pandas as pd
from pyspark.sql import functions as F

from clinicflow.operators import billing as bi
from clinicflow.operators import events as ev
from clinicflow.plans import streams as s
from clinicflow.sources.tables import read_table


def test_daily_patients_within_five_percent(spark, data_dir):
    msgs = read_table(spark, f"{data_dir}/sf0.1", "appointment_events")
    approx = {r["day"]: r["patients"] for r in ev.daily_patients_approx(msgs).collect()}
    created = ev.created_events(msgs)
    exact = created.groupBy(F.to_date(F.col("clock")).alias("day")).agg(F.countDistinct("patient_id").alias("n"))
    exact = {r["day"]: r["n"] for r in exact.collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def _scan_row(item):
    try:
        doc = json.loads(item)
    except ValueError:
        return None, None, None, None
    if not isinstance(doc, dict):
        return None, None, None, None
    name = doc.get("name") if isinstance(doc.get("name"), str) else None
    gender = doc.get("gender") if isinstance(doc.get("gender"), str) else None
    a = doc.get("age")
    age = int(a) if isinstance(a, (int, float)) and not isinstance(a, bool) and float(a).is_integer() and abs(a) < 2**31 else None
    attrs = {}
    for k, v in doc.items():
        fits = (k == "name" and name is not None) or (k == "gender" and gender is not None) or (k == "age" and age is not None)
        if not fits:
            attrs[k] = v
    return name, age, gender, attrs


def test_list_invoices_positions(spark, data_dir):
    inv = read_table(spark, f"{data_dir}/odd", "invoices")
    listed = bi.list_invoices(inv, "2026-03-31").toPandas().sort_values("position")
    assert list(listed["position"]) == list(range(1, len(listed) + 1))
    assert listed["id"].is_monotonic_decreasing and listed["id"].is_unique


def test_fanout_consumers_see_the_whole_topic(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    out = {r["consumer"]: r for r in s.event_fanout(spark, folder).collect()}
    msgs = read_table(spark, folder, "appointment_events")
    assert out["metrics"]["rows"] == ev.parse_events(msgs).count()
    assert out["billing"]["rows"] == ev.derive_invoices(msgs).count()
    assert out["metrics"]["last_seq"] == ev.parse_events(msgs).agg(F.max("seq")).first()[0]


def test_added_reports_match_pandas(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    from clinicflow.plans import batch as b

    mix = b.event_type_mix(spark, folder).toPandas()
    parsed = ev.parse_events(read_table(spark, folder, "appointment_events")).toPandas()
    assert mix["events"].sum() == len(parsed)
    assert set(mix["event"]) == set(parsed["event"])
    demo = b.patient_demographics(spark, folder).toPandas()
    assert demo["patients"].sum() == read_table(spark, folder, "patients").count()
    aging = b.invoice_aging(spark, folder).toPandas()
    inv = read_table(spark, folder, "invoices").where(F.col("status").isin("PENDING", "OVERDUE"))
    assert aging["invoices"].sum() == inv.count()
