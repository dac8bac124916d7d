"""Number text, patient documents, published bookings and read errors at their edges.

All values are made up for the tests.
"""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from clinicflow.functions import json as fj
from clinicflow.operators import appointments as ap
from clinicflow.streaming import commits


def _one(spark, values, column, kind="string"):
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {kind}")
    return [r[0] for r in rows.orderBy("i").select(column(F.col("v"))).collect()]


def test_only_decimal_text_is_a_number(spark):
    assert _one(spark, ["7d", "0x1p3", "9007199254740993.5", " -8.9 ", "1e3", "", "Infinity"], fj.text_to_long) == [None, None, 9007199254740993, -8, 1000, None, None]


def test_appointments_are_listed_by_wall_time_in_any_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    rows = spark.sql("SELECT * FROM VALUES (1L, 'p', 'd', TIMESTAMP_NTZ'2026-03-08 02:30:00'), (2L, 'p', 'd', TIMESTAMP_NTZ'2026-03-08 03:10:00') AS t(id, patient_id, doctor_id, time)")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert [r["id"] for r in ap.list_appointments(rows).orderBy("position").collect()] == [2, 1]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_only_a_missing_path_counts_as_an_empty_table(spark, tmp_path):
    assert commits.read_or_empty(spark, f"{tmp_path}/none", "a long").count() == 0
    (tmp_path / "damaged").mkdir()
    (tmp_path / "damaged" / "part.parquet").write_bytes(b"not a table")
    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
        commits.read_or_empty(spark, f"{tmp_path}/damaged", "a long").collect()
