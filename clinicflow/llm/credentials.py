"""Secrets in texts: strong patterns, and weak parts that only count together.

Strong patterns (assigned passwords and tokens, access keys, long hex numbers)
are reported wherever they occur.  Random-looking strings, named accounts and
endpoints are common in clean texts, so they are reported only when they
complete a credential: an access identifier and a secret with at most ``SCOPE``
characters between them, and endpoints as near to such a secret.  Random-looking
strings on neighbouring lines, such as those of a private key, are one secret.

All steps are Spark SQL functions and joins.  The parts are found in one pass
over the texts; only their positions are joined.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicflow.llm.storage import stored
from clinicflow.llm.text_columns import let, running

SCOPE = 400  # characters between the parts of one credential
MASK = "[secret]"

# Strong patterns, in the order of their kinds, with the least length of a match or of its value.
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{24,}"
MIN_ASSIGNED, MIN_ACCESS = 6, 20
# Weak parts.
WEAK_SECRET = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])[A-Za-z0-9+/_-]{32,}={0,2}"
_BREAK = r"(?:\\[nr]|\s)"  # white space, or a line break written as an escape
KEY_END = rf"(?:{_BREAK}{{1,9}}[A-Za-z0-9+/]+={{0,2}}(?={_BREAK}{{0,9}}-----END))?"  # the short last line of a key
BETWEEN_LINES = r"""^(?:\\[nr]|[\s\\"'+]){1,40}$"""
ACCOUNT = r"""(?i:access_?key_?id|client_?id|account|username|login)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}"""
ENDPOINT = r"""(?i:https?|s3|jdbc:[a-z]+|postgres|mysql|mongodb|redis|amqp)://[^\s"'<>]+"""

KINDS = ("assign", "access", "hex", "secret", "account", "endpoint")
_BLOCK = 8192  # characters masked together
_SPAN = "array<struct<start:int,kind:int,end:int>>"


def _spans(text: Column, pattern: str, kind: str, good: Callable[[Column], Column] | None = None, between: str | None = None) -> Column:
    """Start, kind and end of all matches, in code points, end exclusive.

    The texts between the matches give their positions.  Matches that are not
    ``good`` are left out, and those with a text like ``between`` between them
    become one span.
    """

    def measure(gap: Column, match: Column) -> Column:
        return F.struct(
            F.char_length(match).alias("length"),
            (F.char_length(gap) + F.char_length(match)).alias("step"),
            (good(match) if good is not None else F.lit(True)).alias("good"),
            (gap.rlike(between) if between is not None else F.lit(False)).alias("goes_on"),
        )

    def place(measured: Column) -> Column:
        ends = running(F.transform(measured, lambda m: m["step"]), F.lit(0), lambda a, b: a + b)
        number = F.lit(KINDS.index(kind))

        def span(m: Column, end: Column) -> Column:
            return F.struct((end - m["length"]).alias("start"), number.alias("kind"), end.alias("end"), m["good"].alias("good"), m["goes_on"].alias("goes_on"))

        return let(F.zip_with(measured, ends, span), join_lines)

    def join_lines(spans: Column) -> Column:
        heads = F.filter(spans, lambda s, i: s["good"] & ((i == 0) | ~s["goes_on"]))
        tails = F.filter(spans, lambda s, i: s["good"] & ~F.coalesce(F.get(spans, i + 1)["goes_on"], F.lit(False)))
        return F.zip_with(heads, tails, lambda head, tail: F.struct(head["start"].alias("start"), head["kind"].alias("kind"), tail["end"].alias("end")))

    def find(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(matches))
        return F.when(F.size(matches) > 0, let(F.zip_with(gaps, matches, measure), place)).otherwise(F.array().cast(_SPAN))

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), find)


def _assigned(match: Column) -> Column:
    """Whether an assignment's value is long enough; shorter ones still use up their text."""
    return F.char_length(F.regexp_extract(match, ASSIGN, 1)) >= MIN_ASSIGNED


def _linked(parts: DataFrame) -> DataFrame:
    """Weak parts that complete a credential, by ``content``.

    An interval join: parts are dealt to the cells of SCOPE characters that they
    touch, and a part meets those of its own and both neighbouring cells, each
    in the first cell that they share.
    """
    one = parts.select("content", F.explode("parts").alias("part"))

    def cell(position: str) -> Column:
        return F.floor(F.col(position) / SCOPE)

    def of(*kinds: str) -> DataFrame:
        return one.where(F.col("part.kind").isin([KINDS.index(kind) for kind in kinds]))

    def near(left: DataFrame, right: DataFrame) -> DataFrame:
        own = left.withColumn("cell", F.explode(F.sequence(cell("part.start"), cell("part.end"))))
        spread = right.withColumn("cell", F.explode(F.sequence(cell("part.start") - 1, cell("part.end") + 1))).withColumnRenamed("part", "other")
        gap = F.greatest("part.start", "other.start") - F.least("part.end", "other.end")
        first = F.greatest(cell("part.start"), cell("other.start") - 1)
        return own.join(spread, ["content", "cell"]).where((gap <= SCOPE) & (F.col("cell") == first))

    pairs = near(of("secret", "assign", "hex"), of("access", "account")).select("content", "part", "other")
    pairs = stored(pairs.distinct(), "credentials")
    ends = near(of("endpoint"), pairs.select("content", "part").distinct()).select("content", "part")
    found = pairs.select("content", F.explode(F.array("part", "other")).alias("part")).union(ends)
    return found.where(F.col("part.kind") >= KINDS.index("secret")).groupBy("content").agg(F.collect_set("part").alias("linked"))


def find_secrets(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id``, ``content`` (a hash of the text) and ``spans``.

    A span has ``start``, ``end`` (code points, end exclusive) and ``kind``;
    they are sorted by start, then by the order of ``KINDS``.  Matches of one
    pattern never overlap.  Null and empty texts have no spans.  Rows that
    repeat an id are searched by their own texts.  The work on a text grows with
    its length and its matches.
    """
    own = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rows = docs.select(F.col(id).alias("id"), own.alias("text"))
    own = F.col("text")
    strong = F.concat(
        _spans(own, ASSIGN, "assign", _assigned), _spans(own, ACCESS, "access", lambda match: F.char_length(match) >= MIN_ACCESS), _spans(own, HEX, "hex")
    )
    weak = F.concat(_spans(own, WEAK_SECRET + KEY_END, "secret", between=BETWEEN_LINES), _spans(own, ACCOUNT, "account"), _spans(own, ENDPOINT, "endpoint"))
    parts = stored(rows.select("id", F.md5("text").alias("content"), strong.alias("strong"), weak.alias("weak")), "credentials")
    some = parts.where(F.size("weak") > 0).select("content", F.concat("strong", "weak").alias("parts")).distinct()
    # Written out first, so that Spark can split the join where many texts are equal.
    joined = parts.join(stored(_linked(some), "credentials"), "content", "left")
    every = F.array_sort(F.concat("strong", F.coalesce("linked", F.array().cast(_SPAN))))
    names = F.array(*map(F.lit, KINDS))
    named = F.transform(every, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.get(names, s["kind"]).alias("kind")))
    return joined.select(F.col("id").alias(id), "content", named.alias("spans"))


def _masked(text: Column, spans: Column) -> Column:
    """The text with every stretch of overlapping spans replaced by MASK.

    The text is cut into blocks first, as finding a position in a text takes
    longer the further back it is.
    """

    def stretches(ends: Column) -> Column:
        def begins(i: Column) -> Column:
            return (i == 0) | (F.get(spans, i)["start"] >= F.get(ends, i - 1))

        places = F.zip_with(spans, ends, lambda span, end: F.struct(span["start"].alias("start"), end.alias("end")))
        heads = F.filter(places, lambda place, i: begins(i))
        tails = F.filter(places, lambda place, i: (i == F.size(spans) - 1) | begins(i + 1))
        return F.zip_with(heads, tails, lambda head, tail: F.struct(head["start"].alias("start"), tail["end"].alias("end")))

    def mask_blocks(secrets: Column) -> Column:
        blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK}}}"), F.lit(0))
        return F.array_join(F.transform(blocks, lambda block, i: mask_block(block, i * _BLOCK, secrets)), "")

    def mask_block(block: Column, base: Column, secrets: Column) -> Column:
        def cut(own: Column) -> Column:
            def piece(i: Column) -> Column:
                begin = F.greatest(F.coalesce(F.get(own, i - 1)["end"] - base, F.lit(0)), F.lit(0))
                start = F.get(own, i)["start"] - base
                kept = F.substring(block, begin + 1, F.greatest(F.coalesce(start, F.lit(_BLOCK)) - begin, F.lit(0)))
                return F.concat(kept, F.when(start >= 0, MASK).otherwise(""))

            return F.when(F.size(own) == 0, block).otherwise(F.array_join(F.transform(F.sequence(F.lit(0), F.size(own)), piece), ""))

        return let(F.filter(secrets, lambda s: (s["end"] > base) & (s["start"] < base + _BLOCK)), cut)

    ends = running(F.transform(spans, lambda span: span["end"]), F.lit(0), F.greatest)
    return let(let(ends, stretches), mask_blocks)


def mask_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``MASK``; other rows and columns stay as they are."""
    found = find_secrets(docs, docs.columns[0], text).where(F.size("spans") > 0).dropDuplicates(["content"])
    found = stored(found.select("content", "spans"), "credentials")
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    same = F.md5(F.col("row")[text].cast("string")) == F.col("content")
    clean = F.when(F.col("spans").isNull(), F.col("row")[text]).otherwise(_masked(F.col("row")[text], F.col("spans")))
    return rows.join(found, same, "left").select(*((clean if c == text else F.col("row")[c]).alias(c) for c in docs.columns))
