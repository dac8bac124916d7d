"""Distributed prefix computations: running counts, running maxima, serial ids.

A running aggregate in arrival order (``seq``) is a window without partition,
which Spark evaluates in one task.  Here the ordering column is cut into
contiguous blocks of bounded width instead:

1. aggregate each block (a small table: one row per block and key);
2. turn the block aggregates into offsets of all earlier blocks with a window
   over that small table;
3. join the offsets back (broadcast when only the block count bounds the
   table) and finish with a running window partitioned by block.

Every window partition over data then holds at most one block, so the work
spreads over as many tasks as there are blocks.  Blocks are arithmetic ranges
of the ordering column, so a re-run gives the same blocks and the same result.
Because the ordering column is unique, a block never holds more rows than its
width.  The width follows from how many blocks hold rows at all, not from the
distance between the smallest and the largest value: a gap, or one value far
from the others, adds no block and widens none.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from clinicflow import config

_BLK = "__blk"


# Each width that is tried is this many times the one before.
_STEP = 16


@dataclass(frozen=True)
class Blocks:
    """Arithmetic blocks over an ordering column: all values with the same ``x div width``."""

    width: int

    def of(self, order: Column) -> Column:
        return F.floor(order / F.lit(self.width)).cast("bigint")


def _widths(rows_per_block: int) -> list[int]:
    """Widths to choose from; one block of the last holds every value of one sign."""
    widths = [max(1, rows_per_block)]
    while widths[-1] * _STEP < 1 << 63:
        widths.append(widths[-1] * _STEP)
    return [*widths, (1 << 63) - 1]


def block_counts(order_col: str, rows_per_block: int = config.ROWS_PER_BLOCK) -> list[Column]:
    """Aggregates from which ``blocks_for`` chooses: the rows, and the blocks in use at each width."""
    used = [F.approx_count_distinct(Blocks(w).of(F.col(order_col))).alias(f"__used_{w}") for w in _widths(rows_per_block)]
    return [F.count(order_col).alias("__rows"), *used]


def blocks_for(
    counts: Row, rows_per_block: int = config.ROWS_PER_BLOCK, max_blocks: int = config.MAX_BLOCKS
) -> Blocks:
    """The narrowest blocks that are few: 16 times as many as full ones, and about ``max_blocks`` at most."""
    allowed = min(_STEP * max(1, math.ceil(counts["__rows"] / max(1, rows_per_block))), max_blocks)
    widths = _widths(rows_per_block)
    return Blocks(next((w for w in widths if counts[f"__used_{w}"] <= allowed), widths[-1]))


def plan_blocks(
    df: DataFrame,
    order_col: str,
    rows_per_block: int = config.ROWS_PER_BLOCK,
    max_blocks: int = config.MAX_BLOCKS,
) -> Blocks:
    """Choose the block width from one aggregate row of ``df``."""
    return blocks_for(df.agg(*block_counts(order_col, rows_per_block)).first(), rows_per_block, max_blocks)


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on the block and ``keys``, where NULL keys match each other."""
    if not keys:
        return left.join(right, [_BLK])
    r = right.withColumnRenamed(_BLK, "__r_blk")
    for k in keys:
        r = r.withColumnRenamed(k, f"__r_{k}")
    cond = left[_BLK] == r["__r_blk"]
    for k in keys:
        cond = cond & left[k].eqNullSafe(r[f"__r_{k}"])
    return left.join(r, cond).drop("__r_blk", *[f"__r_{k}" for k in keys])


def prefix_scan(
    df: DataFrame,
    order_col: str,
    blocks: Blocks,
    keys: Sequence[str] = (),
    counts: dict[str, Column] | None = None,
    maxima: dict[str, Column] | None = None,
    broadcast_offsets: bool | None = None,
) -> DataFrame:
    """Add running aggregates over ``order_col`` within ``keys``.

    ``counts`` maps an output name to a boolean column: the output counts the
    rows up to and including this one where it is true.  ``maxima`` maps an
    output name to a value column: the output is its running maximum.
    ``broadcast_offsets`` defaults to broadcasting when there are no keys, in
    which case the offsets table has one row per block in use.
    """
    counts = counts or {}
    maxima = maxima or {}
    keys = list(keys)
    d = df.withColumn(_BLK, blocks.of(F.col(order_col)))
    for name, cond in counts.items():
        d = d.withColumn(f"__c_{name}", F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("bigint"))
    for name, val in maxima.items():
        d = d.withColumn(f"__m_{name}", val)

    per_block = d.groupBy(*keys, _BLK).agg(
        *[F.sum(f"__c_{n}").alias(f"__bc_{n}") for n in counts],
        *[F.max(f"__m_{n}").alias(f"__bm_{n}") for n in maxima],
        F.count(F.lit(1)).alias("__rows"),
    )
    before = Window.partitionBy(*keys).orderBy(_BLK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_block.select(
        *keys,
        _BLK,
        *[F.coalesce(F.sum(f"__bc_{n}").over(before), F.lit(0)).alias(f"__oc_{n}") for n in counts],
        *[F.max(f"__bm_{n}").over(before).alias(f"__om_{n}") for n in maxima],
    )
    if broadcast_offsets is None:
        broadcast_offsets = not keys
    if broadcast_offsets:
        offsets = F.broadcast(offsets)
    d = _null_safe_join(d, offsets, keys)

    running = Window.partitionBy(*keys, _BLK).orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    for n in counts:
        d = d.withColumn(n, F.col(f"__oc_{n}") + F.sum(f"__c_{n}").over(running))
    for n in maxima:
        d = d.withColumn(n, F.greatest(F.col(f"__om_{n}"), F.max(f"__m_{n}").over(running)))
    helper = [c for c in d.columns if c.startswith("__")]
    return d.drop(*helper)


def running_count(
    df: DataFrame, order_col: str, blocks: Blocks, keys: Sequence[str] = (), out: str = "n"
) -> DataFrame:
    """Number of rows within ``keys`` whose ``order_col`` is at most this row's."""
    return prefix_scan(df, order_col, blocks, keys, counts={out: F.lit(True)})


def serial_ids(df: DataFrame, order_col: str, blocks: Blocks, start_after: Column | int, out: str = "id") -> DataFrame:
    """Dense ids ``start_after + 1, + 2, ...`` in ``order_col`` order."""
    numbered = running_count(df, order_col, blocks, out="serial_rank")
    return numbered.withColumn(out, (F.lit(start_after) + F.col("serial_rank")).cast("bigint")).drop("serial_rank")
