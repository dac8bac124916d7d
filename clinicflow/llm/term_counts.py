"""Occurrences of words over a whole table of texts."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.session import ship_package

PIECE_BYTES = 1 << 20  # of a long text, searched at a time
TASK_TERMS = 1 << 20  # counted in a task's memory before they are sent on


def _pieces(data: bytes) -> Iterator[bytes]:
    """Cut a long text behind spaces."""
    at = 0
    while at < len(data):
        end = data.find(b" ", at + PIECE_BYTES) + 1 or len(data)
        yield data[at:end]
        at = end


def count_terms(docs: DataFrame, pattern: bytes, text: str = "text", by: Sequence[str] = ()) -> DataFrame:
    """Columns ``by``, ``term``, ``n`` (occurrences) and ``n_docs`` (rows that hold the term).

    ``pattern`` matches a term in UTF-8 text whose letters A-Z are lower-cased;
    it must match whole characters and no space.  Null texts have no terms, and
    a null in ``by`` counts as empty text.  Every task adds up its own terms
    first, so common ones reach the shuffle once per task.
    """
    ship_package(docs.sparkSession)
    keys = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in by]
    rows = docs.where(F.col(text).isNotNull()).select(F.col(text).cast("string").alias("text"), *keys)
    names = [*by, "term", "n", "n_docs"]
    search = re.compile(pattern)

    def flush(found: dict[tuple, Counter], seen: dict[tuple, Counter]) -> Iterator[pa.RecordBatch]:
        for key, counts in found.items():
            columns = [pa.repeat(pa.scalar(k, pa.string()), len(counts)) for k in key]
            terms = pa.array(list(counts), pa.binary()).cast(pa.string())
            n_docs = pa.array([seen[key][term] for term in counts], pa.int64())
            yield pa.RecordBatch.from_arrays([*columns, terms, pa.array(list(counts.values()), pa.int64()), n_docs], names)
        found.clear()
        seen.clear()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, seen, held = defaultdict(Counter), defaultdict(Counter), 0
        for batch in batches:
            groups = zip(*(c.to_pylist() for c in batch.columns[1:]), strict=True) if by else [()] * batch.num_rows
            for value, key in zip(batch.column(0).cast(pa.binary()), groups, strict=True):
                own: set[bytes] = set()
                for piece in _pieces(value.as_py().lower()):
                    terms = search.findall(piece)
                    found[key].update(terms)
                    own.update(terms)
                seen[key].update(own)
                held += len(own)
                if held > TASK_TERMS:
                    held = sum(map(len, found.values()))
                    if 2 * held > TASK_TERMS:
                        yield from flush(found, seen)
                        held = 0
        yield from flush(found, seen)

    schema = rows.select(*by).schema.add("term", "string").add("n", "long").add("n_docs", "long")
    return rows.mapInArrow(count, schema).groupBy(*by, "term").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))
