"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from clinicflow.config import work_root


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table under ``spark.checkpoint.dir`` and read it back.

    The result's plan starts at the files: nothing before it runs again when it
    is used twice or when an executor is lost.  Unlike ``checkpoint()`` it also
    forgets what the optimizer derived about the old plan, which in loops grows
    with every round.  The table stays until the folder is cleaned.
    """
    path = f"{work_root(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
