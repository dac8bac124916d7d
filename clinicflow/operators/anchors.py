"""Anchors of booking windows: each is the first event time more than an hour after the one before.

Each anchor depends on its predecessor, which no window frame expresses.  What a
span of time does to the search can be computed without knowing where the search
stands, though.  The search enters a span with a bound, the time that the next
anchor must exceed, and leaves it with another.  As the bound on entry is less
than an hour into the span, a step table holds all answers: for each event time
``upto``, the bound on leaving where the bound on entry is below it.

1. One row per clock hour holds its distinct event times, as a step table.
2. Tables of neighbouring spans are merged into those of longer ones, ``SPANS`` at
   a time.
3. From the top down, the known bound of a span gives those of its parts, and in
   the end the anchor of each hour.

The steps are as many for a day as for a century.  A task reads its tables one by
one, so it holds two of them at most; they have up to 3.6 million entries each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from clinicflow import config
from clinicflow.session import ship_package

H = config.HOUR_MS
# Hours in a span, and spans in one of the next level: about a week and a year.
SPANS = (168, 52)

Table = tuple[np.ndarray, np.ndarray]  # upto, leave


def merge(first: Table, then: Table, limit: int) -> Table:
    """The step table of two spans, for bounds on entry below ``limit``."""
    upto, leave = first
    after, out = then
    if len(upto):
        found = np.searchsorted(after, leave, side="right")
        inside = found < len(after)
        leave = np.where(inside, out[np.where(inside, found, 0)], leave)
    if not len(upto) or upto[-1] < limit:
        begin = np.searchsorted(after, upto[-1], side="right") if len(upto) else 0
        end = np.searchsorted(after, limit) + 1
        upto, leave = np.r_[upto, after[begin:end]], np.r_[leave, out[begin:end]]
    last = np.r_[leave[1:] != leave[:-1], True]  # of those that leave alike
    return upto[last], leave[last]


def _rows(batch: pa.RecordBatch) -> Iterator[tuple[tuple, int, int | None, Table]]:
    """Each row's group, place, known bound and step table."""
    *groups, places, bounds, uptos, leaves = batch.columns
    ends, upto, leave = uptos.offsets.to_pylist(), uptos.values.to_numpy(), leaves.values.to_numpy()
    named = zip(zip(*(c.to_pylist() for c in groups), strict=True), places.to_pylist(), bounds.to_pylist(), strict=True)
    for (group, place, bound), a, b in zip(named, ends[:-1], ends[1:], strict=True):
        yield group, place, bound, (upto[a:b], leave[a:b])


def _in_order(tables: DataFrame, keys: Sequence[str], work: Callable[[int, Iterator[tuple]], Iterator[tuple]], schema: str) -> DataFrame:
    """Run ``work`` on the tables of each parent span, one by one in their order."""
    group = [*keys, "parent"]
    rows = tables.select(*group, "place", "bound", "upto", "leave")
    out = StructType([rows.schema[k] for k in keys] + StructType.fromDDL(schema).fields)
    types = [to_arrow_type(field.dataType) for field in out.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (*own, parent), spans in groupby(chain.from_iterable(map(_rows, batches)), key=lambda row: row[0]):
            found = [(*own, *row) for row in work(parent, spans)]
            columns = [pa.array(column, kind) for column, kind in zip(zip(*found, strict=True), types, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, out.fieldNames())

    return rows.repartition(*group).sortWithinPartitions(*group, "place").mapInArrow(run, out)


def _bounds(tables: DataFrame, keys: Sequence[str], spans: Sequence[int], length: int = H) -> DataFrame:
    """For each table that the search does not just pass: ``keys``, ``place``, the ``bound`` on entry and on leaving."""

    def merged(parent: int, rows: Iterator[tuple]) -> Iterator[tuple]:
        table = (np.empty(0, dtype=np.int64),) * 2
        for _, _, _, own in rows:
            table = merge(table, own, parent * length * spans[0] + H)
        yield parent, *table

    def entered(parent: int, rows: Iterator[tuple]) -> Iterator[tuple]:
        at = None
        for _, place, bound, (upto, leave) in rows:
            at = bound if at is None else at
            before, found = at, 0 if at is None else int(np.searchsorted(upto, at, side="right"))
            if found < len(upto):
                at = int(leave[found])
            yield place, before, at

    if not spans:
        top = tables.withColumns({"parent": F.lit(0).cast("long"), "bound": F.lit(None).cast("long")})
        return _in_order(top, keys, entered, "place long, bound long, leave long")
    parts = tables.withColumn("parent", F.floor(F.col("place") / spans[0]))
    whole = _in_order(parts.withColumn("bound", F.lit(None).cast("long")), keys, merged, "place long, upto array<long>, leave array<long>")
    above = _bounds(config.cut_lineage(whole), keys, spans[1:], length * spans[0])
    known = parts.join(above.select(*keys, F.col("place").alias("parent"), "bound"), [*keys, "parent"])
    return _in_order(known, keys, entered, "place long, bound long, leave long")


def anchor_chain(events: DataFrame, keys: Sequence[str] = (), spans: Sequence[int] = SPANS) -> DataFrame:
    """``keys`` and ``a`` for each anchor of each key, from ``events`` (``keys``, ``now`` in milliseconds).

    The first anchor of a key is its first event time.
    """
    ship_package(events.sparkSession)
    hours = events.groupBy(*keys, F.floor(F.col("now") / H).alias("place")).agg(F.sort_array(F.collect_set("now")).alias("upto"))
    hours = config.cut_lineage(hours.withColumn("leave", F.transform("upto", lambda now: now + H)))
    bounds = _bounds(hours, keys, spans)
    return bounds.where(~F.col("bound").eqNullSafe(F.col("leave"))).select(*keys, (F.col("leave") - H).alias("a"))
