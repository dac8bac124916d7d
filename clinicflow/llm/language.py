"""Language identification with error-correcting output codes.

Every language has a codeword of bits.  One linear classifier over byte n-grams
per bit predicts it, and the language whose codeword costs the least logistic
loss wins, so that a few wrong bits are outvoted.  A prediction is ambiguous when
the runner-up is close.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicflow.llm.word_hashes import Texts, read_texts
from clinicflow.session import ship_package

FEATURES = 4096
LONGEST_GRAM = 3  # bytes
SAMPLE_TEXTS = 400  # per language, about; the models are fitted on these
ROUNDS = 150
CLEAR_MARGIN = 0.2  # least lead of the score for a clear prediction
UNDETERMINED = "und"


def _grams(data: np.ndarray) -> np.ndarray:
    """Features of the grams that begin at each byte: one row per gram length.

    ASCII letters are lower-cased, and other ASCII characters count as blanks.
    """
    letters = data.astype(np.int64)
    letters[(letters >= 65) & (letters <= 90)] += 32
    letters[(letters < 97) | ((letters > 122) & (letters < 128))] = 32
    out, value = [], np.zeros(len(data), dtype=np.int64)
    for k in range(LONGEST_GRAM):
        value = value * 1_000_003 + np.r_[letters[k:], np.full(min(k, len(data)), 32)] + k + 1
        out.append((value ^ (value >> 13)) % FEATURES)
    return np.stack(out)


def codewords(languages: int) -> np.ndarray:
    """A row of +1 and -1 per language.

    Few languages get every possible split in two; many get random splits.
    """
    if languages <= 6:
        splits = [(1, *rest) for rest in product((1, -1), repeat=languages - 1)][1:]
        return np.array(splits, dtype=float).T.reshape(languages, -1)
    bits = int(np.ceil(10 * np.log2(languages)))
    return np.random.default_rng(1).choice([-1.0, 1.0], size=(languages, bits))


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray  # features x bits
    bias: np.ndarray

    def predict(self, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Language, score and lead over the runner-up from the bits' margins."""
        loss = np.log1p(np.exp(-np.clip(sums[:, None, :] * self.codes[None], -30, 30))).sum(axis=2)
        share = np.exp(loss.min(axis=1, keepdims=True) - loss)
        share /= share.sum(axis=1, keepdims=True)
        ranked = np.sort(share, axis=1)
        lead = ranked[:, -1] - (ranked[:, -2] if len(self.languages) > 1 else 0)
        return share.argmax(axis=1), ranked[:, -1], lead


def fit(counts: np.ndarray, labels: list[str]) -> LanguageModel:
    """Logistic regression for each bit, from gram counts per text."""
    languages = sorted(set(labels))
    codes = codewords(len(languages))
    target = codes[np.searchsorted(languages, labels)] if len(languages) > 1 else np.zeros((len(labels), 0))
    shares = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    mean, spread = shares.mean(axis=0), shares.std(axis=0) + 1e-4
    x = (shares - mean) / spread / np.sqrt(FEATURES)
    weights, bias, step = np.zeros((FEATURES, target.shape[1])), np.zeros(target.shape[1]), 4.0
    for _ in range(ROUNDS):
        pull = target / (1 + np.exp(np.clip(target * (x @ weights + bias), -30, 30)))
        weights += step * (x.T @ pull / len(x) - 1e-4 * weights)
        bias += step * pull.mean(axis=0)
    weights = weights / spread[:, None] / np.sqrt(FEATURES)
    return LanguageModel(languages, codes, weights, bias - mean @ weights)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in read_texts(batch.column(1)):
            labels = batch.column(0).slice(texts.rows.start, texts.rows.stop - texts.rows.start)
            spans = zip(texts.offsets[:-1], texts.offsets[1:], strict=True)
            counts = [np.bincount(_grams(texts.data[a:b]).ravel(), minlength=FEATURES).astype(np.float32).tobytes() for a, b in spans]
            yield pa.RecordBatch.from_arrays([labels, pa.array(counts, pa.binary())], ["lang", "counts"])


def train(labelled: DataFrame, id: str = "doc_id", text: str = "text", lang: str = "lang") -> LanguageModel:
    """Fit the model on about SAMPLE_TEXTS whole texts of each language, picked by a hash of their id.

    Rows without text or language are left out.
    """
    ship_package(labelled.sparkSession)
    rows = labelled.select(F.col(id).alias("id"), F.col(text).alias("text"), F.col(lang).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = rows.groupBy("lang").agg(F.count("*").alias("n"))
    place = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) / 1_000_000
    picked = rows.join(F.broadcast(sizes), "lang").where(place < SAMPLE_TEXTS / F.col("n")).select("lang", "text")
    limit = 2 * SAMPLE_TEXTS * max(1, sizes.count())
    sample = picked.mapInArrow(_counted, "lang string, counts binary").limit(limit).toPandas().sort_values(["lang", "counts"])
    if not len(sample):
        return LanguageModel([], np.zeros((0, 0)), np.zeros((FEATURES, 0)), np.zeros(0))
    return fit(np.stack([np.frombuffer(c, dtype=np.float32) for c in sample["counts"]]).astype(float), sample["lang"].tolist())


def with_language(docs: DataFrame, model: LanguageModel, text: str = "text", into: str = "language") -> DataFrame:
    """``docs`` with a struct column ``into`` (replaced if it exists): ``lang``, ``score`` (0 to 1), ``ambiguous``.

    Only the whole text counts.  A text that is null or has no letter is
    UNDETERMINED with score 0, as is every text when the model knows no language.
    """
    ship_package(docs.sparkSession)
    columns = [c for c in docs.columns if c != into]
    rows = docs.select(F.struct(*columns).alias("row"), F.col(text).cast("string").alias("text"))

    def margins(texts: Texts) -> np.ndarray:
        grams, bounds = _grams(texts.data), texts.offsets
        out = np.empty((len(bounds) - 1, len(model.bias)))
        for bit in range(len(model.bias)):
            sums = np.zeros(len(texts.data) + 1)
            np.cumsum(model.weights[:, bit][grams].sum(axis=0), out=sums[1:])
            out[:, bit] = (sums[bounds[1:]] - sums[bounds[:-1]]) / np.maximum(LONGEST_GRAM * np.diff(bounds), 1)
        return out + model.bias

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in read_texts(batch.column(1)):
                own = batch.column(0).slice(texts.rows.start, texts.rows.stop - texts.rows.start)
                best, score, lead = model.predict(margins(texts))
                columns = [own, pa.array([model.languages[i] for i in best], pa.string()), pa.array(score), pa.array(lead < CLEAR_MARGIN)]
                yield pa.RecordBatch.from_arrays(columns, ["row", "lang", "score", "ambiguous"])

    none: Column = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"), F.lit(True).alias("ambiguous"))
    if not model.languages:
        return docs.select(*columns, none.alias(into))
    schema = rows.select("row").schema.add("lang", "string").add("score", "double").add("ambiguous", "boolean")
    found = rows.mapInArrow(predicted, schema)
    letters = F.coalesce(F.col("row")[text].rlike(r"\p{L}"), F.lit(False))
    return found.select(*(F.col("row")[c].alias(c) for c in columns), F.when(letters, F.struct("lang", "score", "ambiguous")).otherwise(none).alias(into))
