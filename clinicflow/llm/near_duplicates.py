"""Near-duplicate documents by HyperMinHash sketches and exact confirmation.

1. Every text becomes its set of distinct five-word shingles.  Texts with equal
   sets form one class, and only one of them goes on.
2. Each of ``BANDS`` hash functions deals the shingles to four buckets.  A
   bucket keeps its smallest hash as a 16-bit register: the number of leading
   zeros and ten mantissa bits.  The four registers of a function are a band.
3. Classes that share a band are joined into rough clusters.
4. Inside a cluster, pairs whose estimated similarity (corrected for registers
   that agree by chance) may reach the limit are confirmed on the full sets.
   A cluster too large for one task is compared block by block.
5. Components of the confirmed links are the groups of near copies.

A pair at the limit of 0.75 shares at least one of the 32 bands with
probability 1 - (1 - 0.75**4)**32, over 0.99999.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from clinicflow.llm.components import connected_components
from clinicflow.llm.storage import stored
from clinicflow.llm.word_hashes import mix, read_texts, windows
from clinicflow.session import ship_package

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
BANDS = 32
BUCKETS = 4  # per band
MANTISSA_BITS = 10
# Blocks of a large cluster: at most about this many texts and shingles in one.
BLOCK_TEXTS = 2_000
BLOCK_SHINGLES = 2_000_000

_EMPTY = np.uint16(0xFFFF)
_SEEDS = mix(np.arange(1, BANDS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_CHUNK = 1 << 14  # shingles hashed at a time


def registers(shingles: np.ndarray) -> np.ndarray:
    """The sketch of a set of shingle hashes: BANDS x BUCKETS registers of 16 bits."""
    least = np.full((BANDS, BUCKETS), ~np.uint64(0), dtype=np.uint64)
    for at in range(0, len(shingles), _CHUNK):
        hashed = mix(shingles[None, at : at + _CHUNK] ^ _SEEDS[:, None])
        bucket, value = hashed & np.uint64(BUCKETS - 1), hashed >> np.uint64(2)
        for k in range(BUCKETS):
            own = np.where(bucket == k, value, ~np.uint64(0)).min(axis=1)
            np.minimum(least[:, k], own, out=least[:, k])
    # A float's exponent counts the leading zeros, and its mantissa follows them.
    bits = least.astype(np.float64).view(np.uint64) >> np.uint64(52 - MANTISSA_BITS)
    return np.where(least == ~np.uint64(0), _EMPTY, (bits - np.uint64(1023 << MANTISSA_BITS)).astype(np.uint16))


def estimate(one: np.ndarray, many: np.ndarray, size: int, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated similarity of one sketch to many, and its standard error at the limit.

    Buckets empty in both say nothing.  Two different smallest hashes agree in
    exponent and mantissa with a chance of about 0.72 * 2**-MANTISSA_BITS
    * n * m / (n + m)**2, which is taken out.
    """
    used = ((many != _EMPTY) | (one != _EMPTY)).sum(axis=1)
    equal = ((many == one) & (many != _EMPTY)).sum(axis=1)
    chance = 0.72 * 2.0**-MANTISSA_BITS * size * sizes / (size + sizes) ** 2
    limit = SIMILAR_PERCENT / 100
    return (equal / used - chance) / (1 - chance), np.sqrt(limit * (1 - limit) / used)


def _sets(column: pa.Array) -> Iterator[np.ndarray]:
    for texts in read_texts(column, lower=True):
        for a, b in zip(texts.first[:-1], texts.first[1:], strict=True):
            yield np.unique(windows(texts.hashes[a:b], SHINGLE_WORDS))


def _digest(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests, bands = [], [], []
        for shingles in _sets(batch.column(1)):
            sizes.append(len(shingles))
            digests.append(_digest(shingles) if len(shingles) else None)
            sketch = registers(shingles)
            own = mix(sketch.view(np.uint64)[:, 0] ^ _SEEDS)
            bands.append(own[(sketch != _EMPTY).any(axis=1)].view(np.int64))
        columns = [batch.column(0), batch.column(2), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["id", "text_hash", "n_shingles", "set_id", "bands"])


def _with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the rows whose text still has the expected set, and attach it."""
    for batch in batches:
        sets = [s.tobytes() for s in _sets(batch.column("text"))]
        right = [hashlib.blake2b(s, digest_size=16).digest() == d for s, d in zip(sets, batch.column("set_id").to_pylist(), strict=True)]
        out = pa.RecordBatch.from_arrays([batch.column("set_id"), batch.column("cluster"), pa.array(sets, pa.binary())], ["set_id", "cluster", "shingles"])
        yield out.filter(pa.array(right))


def similar_links(members: pd.DataFrame) -> pd.DataFrame:
    """Links that connect whatever is connected among the given sets.

    Pairs already connected are not confirmed again.  When rows come from two
    blocks, other tasks see the pairs inside each block; seeing them here too
    only saves work.
    """
    sets = [np.frombuffer(s, dtype=np.uint64) for s in members["shingles"]]
    sizes = np.array([len(s) for s in sets])
    sketches = np.stack([registers(s).ravel() for s in sets])
    starts = np.cumsum(sizes) - sizes
    _, ids = np.unique(np.concatenate(sets), return_inverse=True)
    marked = np.zeros(ids.max() + 1, dtype=np.int32)
    group = np.arange(len(sets))
    left, right = [], []
    for i in range(len(sets) - 1):
        near, error = estimate(sketches[i], sketches[i + 1 :], sizes[i], sizes[i + 1 :])
        near = i + 1 + np.flatnonzero((near >= SIMILAR_PERCENT / 100 - 5 * error) & (group[i + 1 :] != group[i]))
        if not len(near):
            continue
        own = ids[starts[i] : starts[i] + sizes[i]]
        marked[own] = 1
        shared = np.array([marked[ids[starts[j] : starts[j] + sizes[j]]].sum() for j in near])
        marked[own] = 0
        for j in near[100 * shared >= SIMILAR_PERCENT * (sizes[i] + sizes[near] - shared)]:
            if group[i] != group[j]:
                group[group == group[j]] = group[i]
                left.append(i)
                right.append(j)
    names = members["set_id"].to_numpy()
    return pd.DataFrame({"a": names[left], "b": names[right]})


def _in_blocks(members: DataFrame) -> DataFrame:
    """Deal each cluster's rows to pairs of blocks; a small cluster is one block."""
    size = F.length("shingles") / 8
    weight = members.groupBy("cluster").agg(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum(size) / BLOCK_SHINGLES).alias("weight"))
    blocks = stored(weight.select("cluster", F.ceil("weight").cast("int").alias("blocks")), "near-duplicates")
    own = F.pmod(F.xxhash64("set_id"), "blocks").cast("int")
    pairs = members.join(blocks, "cluster").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return pairs.select("set_id", "shingles", "cluster", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id``, ``n_shingles``, ``component_id``, ``kept``.

    Words are runs of other characters than space and the control characters 9
    to 13, with A-Z lower-cased.  A text of fewer than five words is one shingle.
    Two documents are linked when 100 * common >= 75 * united shingles;
    ``component_id`` is the smallest id that links reach.  Null and empty texts
    are linked with nothing and kept.  Rows that repeat an id are compared by
    their own texts, and the id stands for all of them.  Rows without an id are
    compared too; a group without any id has a null ``component_id``, and all
    its rows are kept.
    """
    ship_package(docs.sparkSession)
    own = F.col(text).cast("string")
    # Where there is no id, a hash of the text finds the row again.
    source = docs.select(F.col(id).alias("id"), own.alias("text"), F.when(F.col(id).isNull(), F.md5(own)).alias("text_hash"))
    schema = source.select("id", "text_hash").schema.add("n_shingles", "long").add("set_id", "binary").add("bands", ArrayType(LongType()))
    sketches = stored(source.mapInArrow(_sketched, schema), "near-duplicates")

    classes = sketches.where("set_id IS NOT NULL").groupBy("set_id").agg(
        F.min("id").alias("id"), F.when(F.min("id").isNull(), F.min("text_hash")).alias("text_hash"), F.min("bands").alias("bands")
    )
    classes = stored(classes, "near-duplicates")
    banded = classes.select("set_id", F.explode("bands").alias("band"))
    shared = stored(banded.groupBy("band").agg(F.min("set_id").alias("hub"), F.count("*").alias("n")).where("n > 1").select("band", "hub"), "near-duplicates")
    clusters = connected_components(banded.join(shared, "band").where("set_id <> hub"), "set_id", "hub")

    members = clusters.select(F.col("node").alias("set_id"), F.col("component").alias("cluster")).join(classes.select("id", "text_hash", "set_id"), "set_id")
    same = source["id"].eqNullSafe(members["id"]) & source["text_hash"].eqNullSafe(members["text_hash"])
    texts = source.join(members, same).select("text", "set_id", "cluster")
    with_sets = texts.mapInArrow(_with_sets, "set_id binary, cluster binary, shingles binary")
    with_sets = stored(with_sets.dropDuplicates(["set_id"]), "near-duplicates")
    links = _in_blocks(with_sets).groupBy("cluster", "i", "j").applyInPandas(similar_links, "a binary, b binary")
    groups = connected_components(links, "a", "b")

    labelled = classes.select("set_id", "id").join(groups, classes["set_id"] == groups["node"], "left")
    labelled = labelled.select("set_id", "id", F.coalesce("component", "set_id").alias("component"))
    smallest = stored(labelled.groupBy("component").agg(F.min("id").alias("component_id")), "near-duplicates")
    named = stored(labelled.join(smallest, "component").select("set_id", "component_id"), "near-duplicates")
    out = sketches.join(named, "set_id", "left")
    component = F.coalesce("component_id", "id")
    return out.select(F.col("id").alias(id), "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near copies: the one with the smallest id.

    Rows are told apart even where ids are null or repeated.
    """
    key = F.struct(F.col(id).alias("id"), F.monotonically_increasing_id().alias("row"))
    rows = stored(docs.select(key.alias("key"), F.struct(*docs.columns).alias("row")), "near-duplicates")
    kept = near_duplicates(rows, "key", f"row.{text}").where("kept")
    return rows.join(kept.select(F.col("key.row").alias("kept_row")), F.col("key.row") == F.col("kept_row"), "left_semi").select(*(F.col("row")[c].alias(c) for c in docs.columns))
