"""From raw documents to encoded training texts.

Every stage takes ``(spark, docs, folder)`` and returns the documents that stay;
the last one adds their piece ids.  ``run`` writes each stage's result before the
next begins.

Nulls in any column, repeated rows and extra columns of any name pass through
unchanged.  Null and empty texts have no words, so the first stage drops them; a
table without rows gives one without rows.  Of equal texts the one with the
smallest id stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.llm.contamination import with_contamination
from clinicflow.llm.credentials import mask_secrets
from clinicflow.llm.near_duplicates import drop_near_duplicates
from clinicflow.llm.piece_encoding import with_pieces
from clinicflow.llm.repetition import with_repetition
from clinicflow.llm.storage import stored


def _free_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``docs`` has it."""
    taken = {column.lower() for column in docs.columns}
    while name in taken:
        name += "_"
    return name


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are too short or repeat themselves."""
    into = _free_name(docs, "repetition")
    return with_repetition(docs, into=into).where(F.col(into)["kept"]).drop(into)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold passages of benchmark items."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    into = _free_name(docs, "contamination")
    return with_contamination(docs, items, into=into).where(~F.col(into)["contaminated"]).drop(into)


def secret_scans(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask secrets in the texts."""
    return mask_secrets(docs)


def piece_encoding(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the texts' piece ids, as ``piece_ids`` unless a column has that name."""
    return with_pieces(docs, into=_free_name(docs, "piece_ids"))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("secret scans", secret_scans),
    ("piece encoding", piece_encoding),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"pipeline-{name.replace(' ', '-')}")
    return docs
