"""How differently the sources of a language use its words.

Word shares of all sources of a language are compared pairwise, by the row-wise
way of multiplying sparse matrices: for each source, its terms are looked up in a
term-major index, and what each term adds goes straight into one running sum per
other source.  Pairs of postings are never written out.  A source has a small
share of terms that it lacks too, and what those add is worked out per source,
not per term.

The index is cut into blocks of whole terms.  One task sums up one block, and
Spark adds the blocks.  A block gives a row for every two sources, so it has at
least that many postings.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.llm.storage import stored
from clinicflow.llm.term_counts import count_terms
from clinicflow.session import ship_package

MIN_DOCS = 30  # of its language that hold a term
SCALE = 1_000_000_000  # shares are whole numbers of this part of one
PRIOR = 5  # added to every count
TOP_TERMS = 50
BLOCK_POSTINGS = 1 << 14

# Letters a-z and all characters beyond ASCII, in UTF-8.
_TERM = rb"[a-z\x80-\xFF]+"


def _share(count: Column, total: Column, terms: Column) -> Column:
    """1 + floor(SCALE * (count + PRIOR) / (total + PRIOR * terms)), in whole numbers of any size."""
    top = F.lit(SCALE).cast("decimal(10,0)") * (count + PRIOR).cast("decimal(20,0)")
    below = F.nullif((total + PRIOR * terms).cast("decimal(20,0)"), F.lit(0).cast("decimal(20,0)"))
    return F.call_function("div", top, below) + 1


def block_sums(postings: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
    """What one block of terms adds to the distances between sources.

    ``postings`` has ``term``, ``source`` (a number from 0) and ``share``;
    ``sources`` has every ``source`` with ``base``, its share of terms that it
    lacks.  Beyond the distance of the two bases, which every term adds once,
    source ``a`` with postings adds ``value`` for each other source ``b``.
    """
    base = sources.sort_values("source")["base"].to_numpy()
    postings = postings.sort_values(["term", "source"])
    source, share = postings["source"].to_numpy(), postings["share"].to_numpy()
    term = postings["term"].to_numpy()
    ends = np.searchsorted(term, term, side="right")
    rows = np.argsort(source, kind="stable")
    bounds = np.searchsorted(source[rows], np.arange(len(base) + 1))
    out = []
    for a in np.unique(source):
        own = rows[bounds[a] : bounds[a + 1]]
        # Where only ``a`` has the term: distances of its shares from every other base.
        ordered = np.sort(share[own])
        below = np.searchsorted(ordered, base)
        sums = np.r_[0, np.cumsum(ordered)]
        value = base * (2 * below - len(own)) + sums[-1] - 2 * sums[below] - len(own) * np.abs(base - base[a])
        # Where a later source has it too: the true distance instead of both of those.
        counts = ends[own] - own - 1
        mine = np.repeat(share[own], counts)
        later = np.arange(len(mine)) - np.repeat(np.cumsum(counts) - counts - own - 1, counts)
        b, other = source[later], share[later]
        np.add.at(value, b, np.abs(mine - other) - np.abs(mine - base[b]) - np.abs(other - base[a]) + np.abs(base[a] - base[b]))
        out.append(pd.DataFrame({"a": a, "b": np.arange(len(base)), "value": value})[np.arange(len(base)) != a])
    return pd.concat(out) if out else pd.DataFrame({"a": [], "b": [], "value": []}, dtype="int64")


def _distances(index: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``item`` and ``value`` for every two sources of a language."""
    pairs = groups.groupBy("lang").agg((F.count("*") * F.count("*")).alias("pairs"))
    sizes = index.groupBy("lang").agg(F.sum(F.size("postings")).alias("postings")).join(pairs, "lang")
    # Written out, as Spark then sees that it is small and does not gather a language's terms to join them.
    sizes = stored(sizes.select("lang", F.ceil(F.col("postings") / F.greatest("pairs", F.lit(BLOCK_POSTINGS))).alias("blocks")), "source-divergence")
    block = F.pmod(F.xxhash64("term"), F.col("blocks")).alias("block")
    postings = index.join(sizes, "lang").select("lang", block, "term", F.explode("postings").alias("own"))
    shares = groups.select("lang", "source", "number", "total", "terms")
    postings = postings.select("lang", "block", "term", F.col("own.source").alias("source"), F.col("own.n").alias("n")).join(shares, ["lang", "source"])
    postings = postings.select("lang", "block", "term", F.col("number").alias("source"), _share(F.col("n"), F.col("total"), F.col("terms")).alias("share"))
    bases = groups.join(sizes, "lang").select("lang", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"), F.col("number").alias("source"), "base")

    def add(key: tuple, own: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
        return block_sums(own, sources).assign(lang=key[0])[["lang", "a", "b", "value"]]

    parts = postings.groupBy("lang", "block").cogroup(bases.groupBy("lang", "block")).applyInPandas(add, "lang string, a long, b long, value long")
    both = parts.select("lang", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "value")
    sums = stored(both.groupBy("lang", "a", "b").agg(F.sum("value").alias("value")), "source-divergence")
    one = groups.select("lang", F.col("number").alias("a"), F.col("source").alias("one"), F.col("base").alias("one_base"), "terms")
    two = groups.select("lang", F.col("number").alias("b"), F.col("source").alias("two"), F.col("base").alias("two_base"))
    pairs = one.join(two, "lang").where("a < b").join(sums, ["lang", "a", "b"], "left")
    apart = F.coalesce(F.col("terms") * F.abs(F.col("one_base") - F.col("two_base")), F.lit(0))
    pairs = pairs.select("lang", "one", "two", (apart + F.coalesce("value", F.lit(0))).alias("value"))
    ways = F.explode(F.array(F.struct(F.col("one").alias("source"), F.col("two").alias("item")), F.struct(F.col("two").alias("source"), F.col("one").alias("item"))))
    return pairs.select("lang", ways.alias("way"), "value").select("lang", "way.source", "way.item", "value")


def source_divergence(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """Distances between the sources of each language, and the terms that mark each source.

    Terms are runs of letters a-z (A-Z lower-cased) and characters beyond ASCII;
    a language keeps those in at least ``MIN_DOCS`` of its rows.  Part ``pair``
    has a row for each source and other source (``item``) of a language with the
    summed distance of their shares of all terms.  Part ``term`` has the up to
    ``TOP_TERMS`` terms of each source whose share is furthest above the
    language's.  ``rank`` counts from 1, by falling ``value``, then by ``item``.

    Null and empty texts have no terms, but their source is compared; a null
    language or source is one of the name ''.  Repeated rows count each time.
    Only the named columns are read, and a table without rows gives none.
    """
    ship_package(docs.sparkSession)
    named = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((lang, "lang"), (source, "source"))]
    rows = docs.select(*named, F.col(text).alias("text"))
    counts = count_terms(rows, _TERM, by=("lang", "source"))
    index = counts.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "n")).alias("postings"), F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))
    index = stored(index.where(F.col("n_docs") >= MIN_DOCS).drop("n_docs"), "source-divergence")

    langs = index.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("lang_total"))
    postings = index.select("lang", "term", F.col("n").alias("lang_n"), F.explode("postings").alias("own"))
    postings = postings.select("lang", "term", "lang_n", "own.source", "own.n")
    totals = postings.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = rows.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    zero = F.lit(0).cast("long")
    groups = groups.select("lang", "source", F.coalesce("total", zero).alias("total"), F.coalesce("terms", zero).alias("terms"), "lang_total")
    number = (F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1).cast("long")
    groups = stored(groups.select("*", number.alias("number"), _share(zero, F.col("total"), F.col("terms")).alias("base")), "source-divergence")

    marks = postings.join(groups, ["lang", "source"])
    above = _share(F.col("n"), F.col("total"), F.col("terms")) - _share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    marks = marks.select("lang", "source", F.col("term").alias("item"), above.alias("value")).where("value > 0")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    marks = marks.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP_TERMS)
    pairs = _distances(index, groups).withColumn("rank", F.row_number().over(order))
    columns = ["item", "value", "rank"]
    return pairs.select("lang", "source", F.lit("pair").alias("part"), *columns).union(marks.select("lang", "source", F.lit("term").alias("part"), *columns))
