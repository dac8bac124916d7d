"""Sinks and the operational keyed-write jobs."""

import glob
import os

from clinicflow import config
from clinicflow.operators import events as ev
from clinicflow.plans import batch, runners
from clinicflow.sources.streams import from_kafka_rows, kafka_options
from clinicflow.sources.tables import read_table


def _copy(spark, src_folder, name, dst):
    read_table(spark, src_folder, name).write.parquet(dst)
    return dst


def test_booking_job_appends_and_publishes(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    appts = _copy(spark, folder, "appointments", f"{scratch}/appointments")
    before = spark.read.parquet(appts).count()
    requests = read_table(spark, folder, "booking_requests")
    new = runners.run_booking_job(spark, appts, requests, f"{scratch}/topic", f"{scratch}/rejects")
    n_new = new.count()
    assert spark.read.parquet(appts).count() == before + n_new
    published = spark.read.parquet(f"{scratch}/topic")
    assert published.count() == n_new
    assert ev.parse_events(published).count() == n_new
    assert published.where("clock IS NULL").count() == 0
    refused = spark.read.parquet(f"{scratch}/rejects").count()
    assert refused + n_new == requests.count()


def test_registration_job_appends_new_users(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    users = _copy(spark, folder, "users", f"{scratch}/users")
    before = spark.read.parquet(users).count()
    requests = read_table(spark, folder, "auth_requests")
    new = runners.run_registration_job(spark, users, requests, f"{scratch}/rejects")
    after = spark.read.parquet(users)
    assert after.count() == before + new.count()
    assert after.select("id").distinct().count() == after.count()


def test_kafka_option_mapping(spark):
    # Credentials made up for the test.
    opts = kafka_options("broker:9092", "appointment-events", "latest", username="svc", password="not-a-secret")
    assert opts["startingOffsets"] == "latest" and opts["subscribe"] == "appointment-events"
    assert opts["kafka.security.protocol"] == "SASL_SSL" and 'username="svc"' in opts["kafka.sasl.jaas.config"]
    assert "kafka.security.protocol" not in kafka_options("broker:9092", "t")
    rows = spark.createDataFrame([(5, "2026-03-01 00:00:00", bytearray(b'{"a":1}'))],
                                 "offset long, timestamp string, value binary")
    r = from_kafka_rows(rows).first()
    assert (r["seq"], r["value"]) == (5, '{"a":1}')


def test_stored_documents_are_objects_too(spark, data_dir):
    stored = batch.store_documents(spark, f"{data_dir}/sf0.001").select("key", "content").collect()
    root = max(glob.glob(f"{config.work_root(spark)}/documents-*/objects"), key=os.path.getmtime)
    for row in stored:
        with open(f"{root}/{row['key']}", "rb") as written:
            assert written.read() == row["content"]
