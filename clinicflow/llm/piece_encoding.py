"""Encoding texts into the pieces of a SentencePiece vocabulary, and back.

The best segmentation of a text has the highest sum of piece scores.  No piece
crosses from a word into the next blank, so each marked word (its leading blanks
and the characters up to the next one) is segmented on its own, and each distinct
word once.  Sorted, the words are the depth-first order of their trie: a word
keeps the forward scores of the prefix that it shares with the one before.

Characters without a piece become byte pieces, so every text can be decoded
exactly.  Vocabularies are read, never trained, and must leave texts as they are
(no normalization beyond the mark for blanks).
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from clinicflow.session import ship_package

MARK = "▁"  # stands for a blank in the vocabulary
MODEL_FILE = "piece_bpe_32k.model"
# Segmented words that a task remembers; beyond that it starts anew.
REMEMBERED_WORDS = 500_000
_UNKNOWN_PENALTY = 10.0
_NO_PIECE = "￿"


class Vocabulary:
    """Pieces and scores of a model; small enough to travel with every task."""

    def __init__(self, path: str) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
        if len(self.bytes) != 256:
            raise ValueError("the vocabulary has no piece for every byte")
        usual = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.pieces = {model.id_to_piece(i): (model.get_score(i), i) for i in usual}
        if any(MARK in piece.lstrip(MARK) for piece in self.pieces):
            raise ValueError("the vocabulary has pieces that cross word boundaries")
        self.unknown = min(score for score, _ in self.pieces.values()) - _UNKNOWN_PENALTY
        self.texts = [b""] * len(ids)
        for piece, (_, i) in self.pieces.items():
            self.texts[i] = piece.replace(MARK, " ").encode()
        for byte, i in self.bytes.items():
            self.texts[i] = bytes([byte])
        # Line ends have no piece of their own in most vocabularies: words then end there too.
        apart = "" if any("\n" in piece for piece in self.pieces) else "\n"
        self.words = re.compile(f" +[^ {apart}]*|[^ {apart}]+|{apart or ' '}")

    @cached_property
    def endings(self) -> dict:
        """The pieces as a trie that is read from their ends; built where it is used."""
        root: dict = {}
        for piece, own in self.pieces.items():
            node = root
            for letter in reversed(piece):
                node = node.setdefault(letter, {})
            node[""] = own
        return root

    def segment(self, words: Iterable[str]) -> dict[str, list[int]]:
        """The best pieces of each distinct word."""
        out: dict[str, list[int]] = {}
        endings, unknown = self.endings, self.unknown
        scores, back, before = [0.0], [(0, -1)], ""
        for word in sorted(set(words)):
            marked = word.replace(MARK, _NO_PIECE).replace(" ", MARK)
            shared = len(os.path.commonprefix((before, word)))
            del scores[shared + 1 :], back[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                start, node = end - 1, endings
                best, way = scores[start] + unknown, (start, -1)
                while start >= 0 and (node := node.get(marked[start])) is not None:
                    if (piece := node.get("")) is not None and scores[start] + piece[0] >= best:
                        best, way = scores[start] + piece[0], (start, piece[1])
                    start -= 1
                scores.append(best)
                back.append(way)
            ids, end = [], len(word)
            while end:
                start, piece = back[end]
                ids += [piece] if piece >= 0 else [self.bytes[b] for b in reversed(word[start:end].encode())]
                end = start
            out[word], before = ids[::-1], word
        return out

    def split(self, text: str) -> list[str]:
        """Marked words; a text begins with one more blank, which decoding takes away."""
        return self.words.findall(f" {text}") if text else []

    def encode(self, texts: list[str], known: dict[str, list[int]]) -> list[np.ndarray]:
        """Piece ids of each text; ``known`` keeps segmented words for the next call."""
        split = [self.split(text) for text in texts]
        known.update(self.segment(set(chain.from_iterable(split)).difference(known)))
        return [np.fromiter(chain.from_iterable(map(known.__getitem__, words)), dtype=np.int32) for words in split]

    def decode(self, ids: Iterable[int]) -> str:
        return b"".join(map(self.texts.__getitem__, ids)).decode()[1:]


def with_pieces(docs: DataFrame, model: str | None = None, text: str = "text", into: str = "piece_ids") -> DataFrame:
    """``docs`` with the array column ``into`` (replaced if it exists).

    ``model`` is a file that the calling process can read; by default
    ``MODEL_FILE`` in the folder that TOKENIZER_DIR names.  A null text has null
    pieces and an empty one has none.  Every text is decoded again at once, and
    a difference stops the job.
    """
    spark = docs.sparkSession
    ship_package(spark)
    vocabulary = spark.sparkContext.broadcast(Vocabulary(model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)))
    columns = [c for c in docs.columns if c != into]
    rows = docs.select(F.struct(*columns).alias("row"), F.col(text).cast("string").alias("text"))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, known = vocabulary.value, {}
        for whole in batches:
            step = max(1, whole.num_rows * (1 << 21) // max(1, whole.nbytes))
            for at in range(0, whole.num_rows, step):
                batch = whole.slice(at, step)
                texts = batch.column(1).to_pylist()
                ids = own.encode([t or "" for t in texts], known)
                if any(own.decode(i.tolist()) != (t or "") for i, t in zip(ids, texts, strict=True)):
                    raise ValueError("a text does not survive encoding and decoding")
                pieces = [None if t is None else i for i, t in zip(ids, texts, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(pieces, pa.list_(pa.int32()))], ["row", into])
                if len(known) > REMEMBERED_WORDS:
                    known.clear()

    out = rows.mapInArrow(encoded, rows.select("row").schema.add(into, ArrayType(IntegerType())))
    return out.select(*(F.col("row")[c].alias(c) for c in columns), into)
