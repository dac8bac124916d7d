"""Rendezvous hashing: records keep their shard when the number of shards changes.

Every shard draws a number for every key, scaled by the shard's weight, and the
smallest wins.  A new shard can only win keys for itself, so adding one to n
equal shards moves about one record in n + 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.llm.storage import stored

BLOCK_ROWS = 100_000  # numbered by one task


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The shard (from 0) of each key.  Weights are shares of the records; a shard of weight 0 gets none.

    A key's shard depends on the key and the weights only; null is a key too.
    """
    text = F.coalesce(key.cast("string"), F.lit("\0"))

    def draw(shard: int) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(text, F.lit(shard)), 11) + 0.5) / float(1 << 53)
        return F.struct((-F.log(uniform) / weights[shard]).alias("draw"), F.lit(shard).alias("shard"))

    drawn = [draw(shard) for shard in range(len(weights)) if weights[shard] > 0]
    return F.array_min(F.array(*drawn))["shard"]


def with_slots(rows: DataFrame, shard: str = "shard", into: str = "slot") -> DataFrame:
    """``rows`` with their place in their shard, from 0 without gaps.

    The rows are written out once and numbered in blocks of their files, so that
    neither a large shard nor a key with many rows meets in one task.
    """
    columns = [c for c in rows.columns if c != into]
    kept = stored(rows.select(F.struct(*columns).alias("row"), F.col(shard).alias("shard")), "sharding")
    at = F.col("_metadata.row_index")
    placed = kept.select("row", "shard", F.col("_metadata.file_path").alias("file"), F.floor(at / BLOCK_ROWS).alias("block"), at.alias("at"))
    block = ["shard", "file", "block"]
    counts = placed.groupBy(*block).agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("file", "block")) - F.col("n")
    offsets = stored(counts.select(*block, before.alias("before")), "sharding")
    number = F.row_number().over(Window.partitionBy(*block).orderBy("at")) - 1
    numbered = placed.withColumn("number", number).join(offsets, block)
    return numbered.select(*(F.col("row")[c].alias(c) for c in columns), (F.col("number") + F.col("before")).alias(into))
