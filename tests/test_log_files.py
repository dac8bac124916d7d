"""Log files are tailed with the names in their paths, each line once."""

import os

from pyspark.sql import functions as F

from clinicflow.sources.log_files import path_name, path_text

# Names made up for the test; real ones need no encoding.
NAMES = ["3f1c-9a", "", "..", ".", "a/b", "a_b", "_", "%2F", "é ü", "x*y+z", "q?#&=", "a\\b", "{1}", "[x]", "tab\there"]
LINES = ["", " padded ", "carriage\r", "twice", "twice", "2026-03-10T11:59:59Z stdout F text"]


def _write(spark, root, names, file):
    rows = spark.createDataFrame([(n,) for n in names], "name string")
    parts = rows.select("name", path_name(F.col("name")).alias("part")).collect()
    for pod in parts:
        for container in parts[:4]:
            folder = f"{root}/clinic_some-pod_{pod['part']}/{container['part']}"
            os.makedirs(folder, exist_ok=True)
            with open(f"{folder}/{file}.log", "w", newline="") as out:
                out.writelines(f"{line}\n" for line in LINES)
    return [(pod["name"], container["name"], line) for pod in parts for container in parts[:4] for line in LINES]


def test_usual_names_stay_as_they_are(spark):
    rows = spark.createDataFrame([("0b1e-44.x",), ("é_",)], "name string")
    name = path_name(F.col("name"))
    assert [tuple(r) for r in rows.select(name, path_text(name)).collect()] == [("0b1e-44.x", "0b1e-44.x"), ("%C3%A9%5F", "é_")]
