"""Event topic readers: Parquet topic folders here, Kafka in a deployment.

Both give the columns the jobs expect: ``seq`` (the message offset),
``clock`` (the message time) and ``value`` (the text).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clinicflow import config


def read_stream(spark: SparkSession, source: str | DataFrame, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of rows of ``schema``: Parquet files, picked up as they arrive, or a stream as it is.

    ``source`` is a folder or glob of files, or a streaming DataFrame with these columns.
    """
    if isinstance(source, DataFrame):
        return source
    limit = max_files_per_trigger or config.MAX_FILES_PER_TRIGGER
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", str(limit)).parquet(source)


def kafka_options(
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    username: str | None = None,
    password: str | None = None,
    mechanism: str = "PLAIN",
    max_offsets_per_trigger: int = 1_000_000,
) -> dict[str, str]:
    """Reader options for the event topic; credentials come from the caller.

    ``starting_offsets`` is ``earliest`` for the billing consumer (it reads
    the topic from the beginning) and ``latest`` for the live metrics.  With a
    user name the connection uses SASL over TLS.  ``max_offsets_per_trigger``
    bounds each micro-batch.  Messages that the topic lost before they were read
    stop the query, as totals would be wrong without them.
    """
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "maxOffsetsPerTrigger": str(max_offsets_per_trigger),
    }
    if username is not None:
        login = (
            "org.apache.kafka.common.security.plain.PlainLoginModule required "
            f'username="{username}" password="{password or ""}";'
        )
        opts.update(
            {
                "kafka.security.protocol": "SASL_SSL",
                "kafka.sasl.mechanism": mechanism,
                "kafka.sasl.jaas.config": login,
            }
        )
    return opts


def from_kafka_rows(df: DataFrame) -> DataFrame:
    """Kafka rows (offset, timestamp, value bytes) as event messages."""
    return df.select(
        F.col("offset").cast("bigint").alias("seq"),
        F.col("timestamp").cast("timestamp").alias("clock"),
        F.col("value").cast("string").alias("value"),
    )


def read_kafka_topic(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """The event topic from Kafka as a stream of event messages.

    The message offset stands in for ``seq``; a topic with one partition (as
    the booking topic is) keeps offsets in arrival order.
    """
    return from_kafka_rows(spark.readStream.format("kafka").options(**options).load())
