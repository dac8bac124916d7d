"""The billing job as a Structured Streaming query.

For each micro-batch of event messages: select the billable ones, price them,
store their documents as objects, and append the new invoices, whose ids continue after
the largest id of the invoice table at the first start, dense in seq order.
Outputs of a batch are written once (see ``clinicflow.streaming.commits``), so
a restart or a replayed batch never adds a row twice or changes given ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from clinicflow import config
from clinicflow.functions.numbering import plan_blocks, serial_ids
from clinicflow.operators import documents as do
from clinicflow.operators import events as ev
from clinicflow.sources.sinks import document_objects
from clinicflow.sources.tables import INVOICES, spread
from clinicflow.streaming import commits as cm
from clinicflow.streaming.metrics import read_topic

NEW_INVOICES = StructType(list(INVOICES.fields) + [StructField("seq", LongType())])
STORED = StructType([StructField(c, LongType() if c == "seq" else StringType()) for c in ("key", "seq", "url", "text", "path")])
REJECTS = StructType(
    [StructField("seq", LongType()), StructField("value", StringType()), StructField("reason", StringType())]
)


def invoice_batch(batch: DataFrame, last_id: int, base_url: str, objects: str, held: list[DataFrame]) -> dict[str, DataFrame]:
    """The outputs of one micro-batch: new invoices, stored documents and rejects.

    The batch is parsed once; its priced rows are kept for the three outputs and
    appended to ``held`` for the caller to release.  Documents are stored as
    objects under ``objects`` while the output that lists them is written.
    """
    intake = ev.price(ev.billing_intake(batch)).persist()
    held.append(intake)
    priced = intake.where(~F.col("malformed"))
    url = do.document_url(F.col("id_text"), base_url)
    derived = ev.invoices_from_priced(priced.withColumn("pdf_url", url), "pdf_url")
    invoices = serial_ids(derived, "seq", plan_blocks(derived, "seq"), last_id)
    malformed = intake.where("malformed").select("seq", "value", F.lit("malformed").alias("reason"))
    documents = document_objects(do.document_rows_from_fields(priced, base_url), objects)
    return {
        "invoices": invoices.select(*NEW_INVOICES.fieldNames()),
        "documents": documents.select(*STORED.fieldNames()),
        "rejects": malformed.unionByName(ev.refusals_from_priced(priced)),
    }


def start_invoice_stream(
    spark: SparkSession,
    source: str | DataFrame,
    invoices: DataFrame,
    out_root: str,
    checkpoint_root: str,
    base_url: str = config.DEFAULT_DOCUMENT_BASE_URL,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    objects: str | None = None,
) -> StreamingQuery:
    """Start the billing query over the event topic, from its earliest message.

    ``objects`` is the folder or object store that gets the documents, by default
    ``<out_root>/objects``.
    """
    base = cm.last_id(spark, out_root, invoices)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        held: list[DataFrame] = []
        try:
            offset = cm.rows_before(spark, out_root, batch_id)
            cm.write_batch(
                spark, out_root, batch_id, lambda: invoice_batch(spread(batch), base + offset, base_url, objects or f"{out_root}/objects", held),
                counted="invoices",
            )
        finally:
            for df in held:
                df.unpersist()

    src = read_topic(spark, source, max_files_per_trigger)
    w = src.writeStream.foreachBatch(each_batch).option("checkpointLocation", f"{checkpoint_root}/billing")
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 second")
    return w.start()


def new_invoices(spark: SparkSession, out_root: str) -> DataFrame:
    """Invoices appended by committed batches (with the seq of their message)."""
    return cm.read_committed(spark, out_root, "invoices", NEW_INVOICES)


def stored_documents(spark: SparkSession, out_root: str) -> DataFrame:
    """The documents that the committed batches stored, the latest per key, with the ``path`` of each object."""
    rows = cm.read_committed(spark, out_root, "documents", STORED)
    return rows.groupBy("key").agg(F.max_by(F.struct(*STORED.fieldNames()), "seq").alias("last")).select("last.*")


def billing_rejects(spark: SparkSession, out_root: str) -> DataFrame:
    return cm.read_committed(spark, out_root, "rejects", REJECTS)


def invoice_table(spark: SparkSession, out_root: str, invoices: DataFrame) -> DataFrame:
    """The invoice table after the stream: given rows plus committed new rows."""
    new = new_invoices(spark, out_root).select(*INVOICES.fieldNames())
    return invoices.select(*INVOICES.fieldNames()).unionByName(new)
