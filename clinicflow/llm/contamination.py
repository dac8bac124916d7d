"""Benchmark passages in training documents, found by winnowing.

A benchmark item counts as leaked where ``WINDOW`` consecutive words of it occur
in a document.  Every window of a text keeps one fingerprint: the smallest hash
of the ``GRAM``-word sequences in it.  Equal windows keep equal fingerprints, so
joining documents and items on fingerprints misses no shared window, though
only about one word in three has one.  Each hit is then extended: the whole
window around the fingerprint must be equal.

All steps are Spark SQL functions and joins.  Only fingerprints and hits are
joined; texts meet the hits of their own document once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicflow.llm.storage import stored
from clinicflow.llm.text_columns import let, lower_ascii

WINDOW = 13
GRAM = 9
# A document is contaminated when leaked words are at least this share of it.
MIN_HIT_PERCENT = 5

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SEPARATORS_ANY_CASE = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# A fingerprint is one number: hash bits above, the sequence's position below.
_POSITION_BITS = 31


def words(text: Column) -> Column:
    """Runs of digits, letters a-z and all characters beyond ASCII, A-Z lower-cased."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text.cast("string"), F.lit(""))), _SEPARATORS), "")


def count_words(text: Column) -> Column:
    """The size of ``words(text)``."""
    runs = F.split(F.coalesce(text.cast("string"), F.lit("")), _SEPARATORS_ANY_CASE)
    return F.size(F.array_remove(runs, "")).cast("long")


def _least(*values: Column) -> Column:
    return F.least(*values) if len(values) > 1 else values[0]


def fingerprints(words: Column, window: int, gram: int) -> Column:
    """The distinct fingerprints of all windows: hash bits and 1-based position."""

    def sequence(i: Column) -> Column:
        hashed = F.xxhash64(F.lit(window), *(F.get(words, i + j) for j in range(gram)))
        return F.shiftleft(hashed, _POSITION_BITS).bitwiseOR((i + 1).cast("long"))

    def smallest(hashes: Column) -> Column:
        inside = window - gram + 1
        starts = F.sequence(F.lit(0), F.size(hashes) - inside)
        return F.array_distinct(F.transform(starts, lambda i: _least(*(F.get(hashes, i + j) for j in range(inside)))))

    hashes = F.transform(F.sequence(F.lit(0), F.size(words) - gram), sequence)
    return F.when(F.size(words) >= window, let(hashes, smallest)).otherwise(F.array().cast("array<bigint>"))


def _hash_bits(mark: Column) -> Column:
    return F.shiftright(mark, _POSITION_BITS)


def _position(mark: Column) -> Column:
    return mark.bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)).cast("int")


def _gram(window: int) -> int:
    """Items of fewer words than a window are matched whole."""
    return GRAM if window == WINDOW else window


def item_windows(items: DataFrame, id: str, text: str) -> DataFrame:
    """Every window of every item: ``length``, ``mark`` (hash bits of its
    fingerprint), ``offset`` of the fingerprint in it, ``content`` and ``item``."""
    rows = items.select(F.col(id).cast("string").alias("item"), words(F.col(text)).alias("words")).where(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(WINDOW))
    starts = F.explode(F.sequence(F.lit(1), F.size("words") - length + 1))
    cut = rows.select("item", length.alias("length"), F.col("words"), starts.alias("start"))
    cut = cut.select("item", "length", F.slice("words", F.col("start"), F.col("length")).alias("words"))
    mark = F.coalesce(*(F.when(F.col("length") == n, fingerprints(F.col("words"), n, _gram(n))[0]) for n in range(1, WINDOW + 1)))
    marked = cut.select("item", "length", F.xxhash64("words").alias("content"), mark.alias("mark"))
    return marked.select("length", _hash_bits(F.col("mark")).alias("mark"), (_position(F.col("mark")) - 1).alias("offset"), "content", "item").distinct()


def _covered(hits: Column) -> Column:
    """Words inside at least one of the hits, which are sorted by their start."""
    start = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))

    def add(done: Column, hit: Column) -> Column:
        end = F.greatest(done["end"], hit["start"] + hit["length"] - 1)
        return F.struct((done["words"] + end - F.greatest(done["end"], F.least(hit["start"] - 1, end))).alias("words"), end.alias("end"))

    return F.aggregate(hits, start, add, lambda done: done["words"])


def with_contamination(docs: DataFrame, items: DataFrame, id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text", into: str = "contamination") -> DataFrame:
    """``docs`` with a struct column ``into`` (replaced if it exists).

    ``n_words``; ``n_hit``, the words inside shared windows; ``hits``, the start
    and length of each shared window, in words; ``items``, the sorted ids of the
    items they come from; and ``contaminated``.  An item of fewer words than a
    window is one window.  Null and empty texts have no words and are clean, and
    items without words match nothing.  Each row is judged by its own text, also
    where an id is repeated or null.
    """
    known = stored(item_windows(items, item_id, item_text), "contamination")
    lengths = [row[0] for row in known.select("length").distinct().collect()]  # WINDOW numbers at most
    columns = [c for c in docs.columns if c != into]
    # With the text in the key, rows that share an id meet only their own hits.
    rows = docs.select(F.xxhash64(F.col(id), F.col(text).cast("string")).alias("id"), F.struct(*docs.columns).alias("row"))
    own_text = F.col("row")[text]

    def of_length(own: Column, length: int) -> Column:
        return F.transform(fingerprints(own, length, _gram(length)), lambda m: F.struct(F.lit(length).alias("length"), m.alias("at")))

    def marks(own: Column) -> Column:
        found = [of_length(own, length) for length in sorted(lengths)]
        return F.concat(*found) if found else F.array().cast("array<struct<length:int,at:bigint>>")

    marked = rows.select("id", F.explode(let(words(own_text), marks)).alias("own"))
    marked = marked.select("id", "own.length", _hash_bits(F.col("own.at")).alias("mark"), _position(F.col("own.at")).alias("position"))
    near = marked.join(known, ["length", "mark"]).where("position > offset")
    hit = F.struct((F.col("position") - F.col("offset")).alias("start"), "length", "content", "item")
    near = near.groupBy("id").agg(F.collect_set(hit).alias("near"))

    def judge(own: Column) -> Column:
        same = F.filter(F.col("near"), lambda h: F.xxhash64(F.slice(own, h["start"], h["length"])) == h["content"])
        return F.struct(F.size(own).cast("long").alias("n_words"), same.alias("same"))

    joined = rows.join(near.withColumnRenamed("id", "near_id"), F.col("id") == F.col("near_id"), "left")
    # Most texts have no hit: counting their words needs no lower case.
    clean = F.struct(count_words(own_text).alias("n_words"), F.lit(None).cast("array<struct<start:int,length:int,content:bigint,item:string>>").alias("same"))
    judged = joined.select("row", F.when(F.col("near").isNull(), clean).otherwise(let(words(own_text), judge)).alias("own"))
    spans = F.array_sort(F.array_distinct(F.transform("own.same", lambda h: F.struct(h["start"].alias("start"), h["length"].alias("length")))))
    found = F.array_sort(F.array_distinct(F.transform("own.same", lambda h: h["item"])))
    judged = judged.select("row", F.col("own.n_words").alias("n_words"), F.coalesce(spans, F.array()).alias("hits"), F.coalesce(found, F.array()).alias("items"))
    judged = judged.withColumn("n_hit", _covered(F.col("hits")).cast("long"))
    contaminated = (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= MIN_HIT_PERCENT * F.col("n_words"))
    verdict = F.struct("n_words", "n_hit", "hits", "items", contaminated.alias("contaminated"))
    return judged.select(*(F.col("row")[c].alias(c) for c in columns), verdict.alias(into))
