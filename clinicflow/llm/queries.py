"""Ready-made jobs over the tables of a folder: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.config import work_root
from clinicflow.llm.archives import read_archives, write_archives
from clinicflow.llm.contamination import with_contamination
from clinicflow.llm.credentials import find_secrets
from clinicflow.llm.language import train, with_language
from clinicflow.llm.licenses import with_licenses
from clinicflow.llm.near_duplicates import near_duplicates
from clinicflow.llm.piece_encoding import with_pieces
from clinicflow.llm.repetition import with_repetition
from clinicflow.llm.sharding import shard_of, with_slots
from clinicflow.llm.source_divergence import source_divergence
from clinicflow.llm.text_columns import hex_digest
from clinicflow.llm.url_filters import ALLOW, BLOCK, judge_pages

SHARDS = 40
URL_RULES = [
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
]


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of benchmark items found in each document, and a digest of the items."""
    judged = with_contamination(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))
    own = judged.select("doc_id", "contamination.*")
    items = hex_digest(F.array_join("items", ","))
    return own.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), items.alias("items_sha256"), "contaminated")


def repetition_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the repetition rules for each document."""
    judged = with_repetition(_read(spark, folder, "documents").select("doc_id", "text"))
    return judged.select("doc_id", "repetition.*")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_duplicates(_read(spark, folder, "documents"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document: counts of the strong kinds, and where all spans are."""
    found = find_secrets(_read(spark, folder, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))
    counts = [count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, hex_digest(joined(base)).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as piece ids of the default vocabulary."""
    encoded = with_pieces(_read(spark, folder, "documents").select("doc_id", "text"))
    return encoded.select("doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "piece_ids")


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as web archives that hold each payload once, and list the records read back."""
    path = f"{work_root(spark)}/page-archives-{uuid.uuid4().hex}"
    write_archives(_read(spark, folder, "pages"), path)
    return read_archives(spark, path)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document and its slot there, and its shard if there were one more."""
    text = F.coalesce("text", F.lit(""))
    rows = _read(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), [1.0] * SHARDS).alias("shard"),
        shard_of(F.col("doc_id"), [1.0] * (SHARDS + 1)).alias("grown_shard"),
    )
    return with_slots(rows).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document by a model that never saw the held-out fifth."""
    docs = _read(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train(docs.where(~held_out))
    found = with_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score", "language.ambiguous")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return judge_pages(_read(spark, folder, "pages"), URL_RULES)


def document_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far apart the word use of the sources of each language is, and their marking terms."""
    return source_divergence(_read(spark, folder, "documents"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named in each document, and where the notices stand."""
    found = with_licenses(_read(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "licenses.*")
    return found.withColumns({c: F.array_join(c, ",") for c in ("base_labels", "labels")})
