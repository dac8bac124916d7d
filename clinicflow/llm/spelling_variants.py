"""Spelling variants: rare words that are one edit away from a common one.

A word's letters are a multiset, or a binary vector with one place for "holds
this letter at least k times".  Words one edit apart differ in at most two
places.  The letters are dealt to ``PARTS`` parts, so at least ``PARTS - 2`` of
them are equal in both words: every choice of that many parts gives a signature,
and near words share one of them.  One edit also leaves the first or the second
half of the shorter word as it is; with that half in the key, words that only
share common letters do not meet.  Words are joined on equal keys and compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from clinicflow.llm.storage import stored
from clinicflow.llm.term_counts import count_terms
from clinicflow.llm.word_hashes import mix
from clinicflow.session import ship_package

PARTS = 4
MIN_LENGTH = 5  # code points
MIN_COUNT = 3
# A word is a variant of a near one that is at least this many times as frequent.
MIN_RATIO = 2

# Letters a-z and U+00C0 to U+00FF in UTF-8.
_WORD = rb"(?:[a-z]+|\xC3[\x80-\xBF])+"
_CHUNK = 1 << 20  # code points hashed at a time


def letter_signatures(words: list[str]) -> np.ndarray:
    """One row of hashes per word: its letters outside each pair of parts."""
    points = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32)
    owner_ends = np.cumsum([len(w) for w in words])
    parts = np.zeros((len(words), PARTS), dtype=np.uint64)
    for at in range(0, len(points), _CHUNK):
        letters = mix(points[at : at + _CHUNK].astype(np.uint64) + np.uint64(1))
        owners = np.searchsorted(owner_ends, np.arange(at, at + len(letters)), side="right")
        np.add.at(parts, (owners, (letters % np.uint64(PARTS)).astype(np.int64)), mix(letters))
    whole = parts.sum(axis=1, dtype=np.uint64)
    return np.stack([whole - parts[:, i] - parts[:, j] for i, j in combinations(range(PARTS), 2)], axis=1)


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        signatures = letter_signatures(batch.column(0).to_pylist()).view(np.int64)
        lists = pa.FixedSizeListArray.from_arrays(pa.array(signatures.ravel()), signatures.shape[1]).cast(pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([*batch.columns, lists], ["word", "n", "signatures"])


def _keys(length: Column) -> Column:
    """Join keys of a word, seen as one whose shorter partner has ``length`` letters."""
    head, tail = F.left("word", F.floor(length / 2)), F.right("word", F.ceil(length / 2))

    def of_choice(signature: Column, choice: Column) -> Column:
        return F.array(*(F.xxhash64(choice, signature, length, F.lit(side), half) for side, half in enumerate((head, tail))))

    return F.flatten(F.transform("signatures", of_choice))


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of distinct words that differ by one inserted, deleted or replaced letter.

    Takes ``word`` (distinct, not null) and ``n``; returns ``a``, ``a_n``, ``b``,
    ``b_n`` with each pair once.
    """
    ship_package(words.sparkSession)
    rows = words.select("word", F.col("n").cast("long").alias("n"))
    schema = rows.select("*").schema.add("signatures", ArrayType(LongType()))
    signed = stored(rows.mapInArrow(_signed, schema), "near-words")
    length = F.char_length("word")
    signed = signed.withColumn("length", length)
    shorter = signed.select(F.explode(_keys(F.col("length"))).alias("key"), F.struct("length", "word", "n").alias("a"))
    longer = signed.select(F.explode(F.concat(_keys(F.col("length")), _keys(F.col("length") - 1))).alias("key"), F.struct("length", "word", "n").alias("b"))
    one_edit = F.levenshtein(F.col("a.word"), F.col("b.word"), 1) == 1
    pairs = shorter.join(longer, (shorter["key"] == longer["key"]) & (F.col("a") < F.col("b")) & one_edit)
    return pairs.select(F.col("a.word").alias("a"), F.col("a.n").alias("a_n"), F.col("b.word").alias("b"), F.col("b.n").alias("b_n")).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """The last word that forms lead to from each ``word``, doubling the steps in each round."""
    found = stored(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "word-roots")
    while not found.where("moved").isEmpty():
        ahead = found.select(F.col("word").alias("at"), F.col("root").alias("next"))
        found = found.join(ahead, found["root"] == ahead["at"], "left")
        found = stored(found.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
    return found.select("word", "root")


def spelling_variants(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row per word of at least ``MIN_LENGTH`` letters and ``MIN_COUNT`` occurrences.

    Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF, with A-Z
    lower-cased.  ``n`` counts a word's occurrences and ``n_near`` the words one
    edit away.  ``form`` is the most frequent of these (of equal ones, the first
    in code-point order), with its count ``form_n``, where it is at least
    ``MIN_RATIO`` times as frequent; else both are null.  ``root`` is where forms
    lead in the end.  Null and empty texts have no words, repeated rows count
    each time, and other columns are not read.
    """
    counted = count_terms(docs, _WORD, text).where((F.char_length("term") >= MIN_LENGTH) & (F.col("n") >= MIN_COUNT))
    words = stored(counted.select(F.col("term").alias("word"), "n"), "spelling-variants")
    pairs = stored(near_words(words), "spelling-variants")
    both = pairs.select(F.col("a").alias("of"), F.col("b").alias("near"), F.col("b_n").alias("near_n"))
    both = both.union(pairs.select("b", "a", "a_n"))
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near", "near_n"))
    nearest = both.groupBy("of").agg(F.count("*").alias("n_near"), best.alias("best"))
    judged = words.join(nearest, words["word"] == nearest["of"], "left")
    common = F.col("best.near_n") >= MIN_RATIO * F.col("n")
    judged = judged.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, F.col("best.near")).alias("form"), F.when(common, F.col("best.near_n")).alias("form_n")
    )
    judged = stored(judged, "spelling-variants")
    roots = _roots(judged.where("form IS NOT NULL")).withColumnRenamed("word", "variant")
    out = judged.join(roots, judged["word"] == roots["variant"], "left")
    return out.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
