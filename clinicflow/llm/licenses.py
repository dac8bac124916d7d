"""Licences that texts name, in notice phrases and in identifier tags.

One Aho-Corasick automaton finds all phrases and tags in a single pass over the
words of a text.  After a tag stands an expression such as ``MIT OR (Apache-2.0
AND GPL-2.0-only WITH Classpath-exception-2.0)``; a shunting-yard parser puts its
operators in order, and its value is how much the cheapest choice restricts reuse.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType

from clinicflow.session import ship_package

# Notice phrases, in words, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "apache license": "apache",
    "mit license": "mit",
    "bsd license": "bsd",
    "isc license": "isc",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "boost software license": "bsl",
    "cc by": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "creative commons attribution": "cc-by",
    "all rights reserved": "proprietary",
}
BASE_PHRASES = ("gnu general public license", "apache license", "cc by", "mit license")
TAG = "spdx license identifier"

# How much a licence restricts reuse, by the beginning of its label; the longest one counts.
NOTICE_ONLY, SHARE_CHANGES, SHARE_ALL, LIMITED_USE = 0.25, 0.5, 0.75, 1.0
RESTRICTION = {
    "apache": NOTICE_ONLY,
    "mit": NOTICE_ONLY,
    "bsd": NOTICE_ONLY,
    "isc": NOTICE_ONLY,
    "bsl": NOTICE_ONLY,
    "cc0": NOTICE_ONLY,
    "cc-by": NOTICE_ONLY,
    "lgpl": SHARE_CHANGES,
    "mpl": SHARE_CHANGES,
    "epl": SHARE_CHANGES,
    "gpl": SHARE_ALL,
    "agpl": SHARE_ALL,
    "cc-by-sa": SHARE_ALL,
    "cc-by-nc": LIMITED_USE,
    "cc-by-nd": LIMITED_USE,
    "proprietary": LIMITED_USE,
}
UNKNOWN = LIMITED_USE

# Operators by how tightly they bind.
_BINDS = {"or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(r"[ \t]*([A-Za-z0-9.+:-]+|[()])")
_TAGGED = re.compile(r"spdx-license-identifier:", re.IGNORECASE | re.ASCII)

# All ASCII characters but digits and letters part words; A-Z become a-z.
_SPACED = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def restriction(label: str) -> float:
    known = [start for start in RESTRICTION if label.startswith(start)]
    return RESTRICTION[max(known, key=len)] if known else UNKNOWN


def parse_expression(text: str, at: int = 0) -> list[str]:
    """The licence expression that begins at ``at``, in postfix order and lower case.

    It ends where the text stops being one: at a line's end, or at a name that
    follows a name.  Unclosed parentheses close there, and operators without a
    right side are left out.
    """
    out: list[str] = []
    waiting: list[str] = []
    name_next = True
    while found := _TOKEN.match(text, at):
        token = found[1].lower()
        if name_next != (token == "(" or token not in _BINDS and token != ")"):
            break
        if token == "(":
            waiting.append(token)
        elif token == ")":
            if "(" not in waiting:
                break
            while (operator := waiting.pop()) != "(":
                out.append(operator)
        elif token in _BINDS:
            while waiting and _BINDS.get(waiting[-1], 0) >= _BINDS[token]:
                out.append(waiting.pop())
            waiting.append(token)
            name_next = True
        else:
            out.append(token)
            name_next = False
        at = found.end()
    if name_next:
        while waiting and waiting[-1] == "(":
            waiting.pop()
        if waiting:
            waiting.pop()
    return out + [token for token in reversed(waiting) if token != "("]


def evaluate(expression: list[str]) -> tuple[set[str], float]:
    """The licences of a postfix expression, and how much it restricts reuse.

    ``or`` leaves the choice, ``and`` binds to both sides, and an exception
    (``with``) eases a licence that asks to share by one step.
    """
    labels: set[str] = set()
    values: list[tuple[str, float]] = []
    for token in expression:
        if token not in _BINDS:
            values.append((token, restriction(token)))
            labels.add(token)
            continue
        (right, b), (left, a) = values.pop(), values.pop()
        if token == "with":
            labels.discard(right)
            values.append((left, a - 0.25 if a in (SHARE_CHANGES, SHARE_ALL) else a))
        else:
            values.append(("", min(a, b) if token == "or" else max(a, b)))
    return labels, values[-1][1] if values else 0.0


@dataclass
class Licenses:
    """What one text says; places are counted in words from 0."""

    n_words: int = 0
    n_base: int = 0
    first_word: int | None = None
    last_word: int | None = None
    base_labels: set[str] = field(default_factory=set)
    labels: set[str] = field(default_factory=set)
    score: float = 0.0


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in (*PHRASES, TAG):
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def scan(text: str, automaton: ahocorasick.Automaton) -> Licenses:
    spaced = text.encode().translate(_SPACED)
    while b"  " in spaced:
        spaced = spaced.replace(b"  ", b" ")
    spaced = f" {spaced.decode().strip(' ')} "
    if spaced == "  ":
        return Licenses()
    out, at, word, tagged = Licenses(n_words=spaced.count(" ") - 1), 0, -1, False
    for end, phrase in automaton.iter(spaced):
        word += spaced.count(" ", at, end + 1)
        at = end + 1
        if phrase == TAG:
            tagged = True
            continue
        label = PHRASES[phrase]
        out.labels.add(label)
        out.score = max(out.score, restriction(label))
        if phrase in BASE_PHRASES:
            start = word - len(phrase.split())
            out.n_base += 1
            out.base_labels.add(label)
            out.first_word = start if out.first_word is None else min(out.first_word, start)
            out.last_word = start if out.last_word is None else max(out.last_word, start)
    if tagged:
        for tag in _TAGGED.finditer(text):
            labels, value = evaluate(parse_expression(text, tag.end()))
            out.labels |= labels
            out.score = max(out.score, value)
    return out


def with_licenses(docs: DataFrame, text: str = "text", into: str = "licenses") -> DataFrame:
    """``docs`` with a struct column ``into`` (replaced if it exists).

    ``n_words``; ``n_base``, ``first_word`` and ``last_word`` for the places of
    ``BASE_PHRASES``; ``base_labels`` for these and ``labels`` for all phrases and
    tags, sorted; and ``score``, from 0 for texts that name no licence to 1 for
    those that must not be used freely.  Where a text names several licences, all
    of them bind.  Null and empty texts have no words and name none.  Rows are
    judged one by one, so repeated rows get equal results.
    """
    ship_package(docs.sparkSession)
    columns = [c for c in docs.columns if c != into]
    rows = docs.select(F.struct(*columns).alias("row"), F.col(text).cast("string").alias("text"))
    fields = {c: LongType() for c in ("n_words", "n_base", "first_word", "last_word")}
    fields |= {"base_labels": ArrayType(StringType()), "labels": ArrayType(StringType()), "score": DoubleType()}

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton()
        for batch in batches:
            found = [scan(value.as_py() or "", automaton) for value in batch.column(1)]
            own = [pa.array([sorted(v) if isinstance(v := getattr(f, name), set) else v for f in found], to_arrow_type(kind)) for name, kind in fields.items()]
            yield pa.RecordBatch.from_arrays([batch.column(0), *own], ["row", *fields])

    schema = rows.select("row").schema
    for name, kind in fields.items():
        schema = schema.add(name, kind)
    return rows.mapInArrow(scanned, schema).select(*(F.col("row")[c].alias(c) for c in columns), F.struct(*fields).alias(into))
