"""Quality rules on repetition inside a document, from a suffix array of its words.

Neighbours in the suffix array share their longest common prefix.  A prefix of
at least ``MIN_REPEAT`` words that no longer repeat contains is a maximal
repeated passage.  The union of all such passages is the repeated part of the
text.  Documents are rejected when that part is too large, when one passage is
too long a share of the text, or when there are too few words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.llm.word_hashes import Texts, read_texts
from clinicflow.session import ship_package

MIN_REPEAT = 5  # words
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20  # of the words
MAX_LONGEST_PERCENT = 10  # of the words, for the longest single repeated passage
SYMBOLS = "#*$%&|<>"

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[[ord(c) for c in SYMBOLS]] = True
_NEWLINE = 10

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat", "n_repeats")


def suffix_levels(keys: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4 ... words, until all differ.

    ``keys`` tell the words apart (across documents too) and ``ends`` holds the
    end of each word's document.  Equal ranks mean equal beginnings.  Only
    suffixes that still tie are sorted again.
    """
    at = np.arange(len(keys))
    _, rank = np.unique(keys, return_inverse=True)
    counts = np.bincount(rank)
    rank = (np.cumsum(counts) - counts)[rank]
    levels, width = [rank], 1
    open_ = at[np.bincount(rank, minlength=len(keys))[rank] > 1]
    while len(open_):
        later = open_ + width
        inside = later < ends[open_]
        second = np.where(inside, rank[np.where(inside, later, 0)] + 1, 0)
        order = np.lexsort((second, rank[open_]))
        open_, second = open_[order], second[order]
        head = rank[open_]
        new_head = np.r_[True, head[1:] != head[:-1]]
        new = new_head | np.r_[True, second[1:] != second[:-1]]
        place = np.arange(len(open_))
        group = np.maximum.accumulate(np.where(new_head, place, 0))
        own = np.maximum.accumulate(np.where(new, place, 0))
        rank = rank.copy()
        rank[open_] = head + own - group
        levels.append(rank)
        last = np.r_[new[1:], True]
        open_ = open_[~(new & last)]
        width *= 2
    return levels


def common_prefixes(levels: list[np.ndarray], ends: np.ndarray) -> np.ndarray:
    """For each word, the longest repeat that starts there: the longer of the
    common prefixes with its two neighbours in the suffix array."""
    order = np.argsort(levels[-1], kind="stable")
    left, right = order[:-1].copy(), order[1:].copy()
    shared = np.zeros(len(left), dtype=np.int64)
    for k in range(len(levels) - 1, -1, -1):
        inside = (left < ends[order[:-1]]) & (right < ends[order[1:]])
        same = inside & (levels[k][np.where(inside, left, 0)] == levels[k][np.where(inside, right, 0)])
        step = same * (1 << k)
        shared += step
        left += step
        right += step
    longest = np.zeros(len(order), dtype=np.int64)
    longest[order[:-1]] = shared
    longest[order[1:]] = np.maximum(longest[order[1:]], shared)
    return longest


def repeats(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Start and length, in words, of every maximal repeated passage."""
    counts = np.diff(texts.first)
    doc = np.repeat(np.arange(len(counts)), counts)
    ends = np.repeat(texts.first[1:], counts)
    keys = texts.hashes + doc.astype(np.uint64) * np.uint64(0xD1342543DE82EF95)
    longest = common_prefixes(suffix_levels(keys, ends), ends)
    before = np.r_[0, longest[:-1]]
    before[texts.first[:-1][counts > 0]] = 0
    starts = np.flatnonzero((longest >= MIN_REPEAT) & (before <= longest))
    return starts, longest[starts]


def _sum_by_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.zeros(len(values) + 1, dtype=np.int64)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def _repeated_lines(texts: Texts) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text."""
    data, out = texts.data.tobytes(), np.zeros(len(texts.offsets) - 1, dtype=np.int64)
    for t, (a, b) in enumerate(zip(texts.offsets[:-1], texts.offsets[1:], strict=True)):
        lines = [line for line in data[a:b].split(b"\n") if line.strip(b" \t\n\x0b\x0c\r")]
        out[t] = len(lines) - len(set(lines))
    return out


def count_repetition(texts: Texts) -> dict[str, np.ndarray]:
    """The counts of ``_COUNTS`` for each text."""
    n = len(texts.offsets) - 1
    words = np.diff(texts.first)
    head = (texts.data & 0xC0) != 0x80  # a code point's first byte
    points = np.zeros(len(texts.data) + 1, dtype=np.int64)
    np.cumsum(head, out=points[1:])
    out = {
        "n_words": words,
        "word_chars": _sum_by_text(points[texts.ends] - points[texts.starts], texts.first),
        "n_symbols": _sum_by_text(_SYMBOL[texts.data], texts.offsets),
        "n_dup_lines": _repeated_lines(texts),
    }
    longest, passages, covered = np.zeros(n, dtype=np.int64), np.zeros(n, dtype=np.int64), np.zeros(0, dtype=bool)
    if len(texts.hashes):
        starts, lengths = repeats(texts)
        depth = np.zeros(len(texts.hashes) + 1, dtype=np.int64)
        np.add.at(depth, starts, 1)
        np.add.at(depth, starts + lengths, -1)
        covered = np.cumsum(depth[:-1]) > 0
        doc = np.searchsorted(texts.first, starts, side="right") - 1
        np.maximum.at(longest, doc, lengths)
        passages = np.bincount(doc, minlength=n)
    return out | {"n_repeat_words": _sum_by_text(covered, texts.first), "longest_repeat": longest, "n_repeats": passages}


def with_repetition(docs: DataFrame, text: str = "text", into: str = "repetition") -> DataFrame:
    """``docs`` with a struct column ``into`` (replaced if it exists).

    It holds the counts (``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``longest_repeat``, ``n_repeats``),
    ``base_failed`` and ``kept``.  A null or empty text has no words and is not
    kept.  Rows are judged one by one, so repeated rows get equal results.
    """
    ship_package(docs.sparkSession)
    columns = [c for c in docs.columns if c != into]
    row = docs.select(F.struct(*columns).alias("row"), F.col(text).cast("string").alias("text"))

    def batches(arrow: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrow:
            for texts in read_texts(batch.column(1)):
                counts = count_repetition(texts)
                own = batch.column(0).slice(texts.rows.start, texts.rows.stop - texts.rows.start)
                yield pa.RecordBatch.from_arrays([own, *(pa.array(counts[c], pa.int64()) for c in _COUNTS)], ["row", *_COUNTS])

    schema = row.select("row").schema
    for name in _COUNTS:
        schema = schema.add(name, "long")
    counted = row.mapInArrow(batches, schema)
    few = F.col("n_words") < MIN_WORDS
    failed = few | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    long_passage = 100 * F.col("longest_repeat") > MAX_LONGEST_PERCENT * F.col("n_words")
    verdict = F.struct(*_COUNTS, failed.alias("base_failed"), (~failed & ~long_passage).alias("kept"))
    return counted.select(*(F.col("row")[c].alias(c) for c in columns), verdict.alias(into))
