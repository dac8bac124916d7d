"""Strong secrets against plain regular expressions, and the stages of the corpus pipeline on odd rows.

All texts and credentials are made up for the tests.
"""

import random
import re
import time

import corpus_pipeline
from pyspark.sql import functions as F

from clinicflow.llm import credentials
from clinicflow.llm.contamination import with_contamination

STRONG = (
    ("assign", credentials.ASSIGN, lambda match: len(match[1]) >= 6),
    ("access", credentials.ACCESS, lambda match: len(match[0]) >= 20),
    ("hex", credentials.HEX, lambda match: True),
)


def _hex(draw, n):
    return "".join(draw.choice("0123456789abcdef") for _ in range(n))


def _texts():
    draw = random.Random(2)
    parts = ["word ", "é😀 ", "password: hunter22x ", 'token = "ab" ', "AKIA" + "A" * 16 + " ", "AKIA12 ", _hex(draw, 24) + " ",
             _hex(draw, 30) + ",", "secret=AKIA" + "B" * 20 + "\n", "apikey:'" + _hex(draw, 40) + "' ", "long " * 30]
    return [None, "", "x", *("".join(draw.choice(parts) for _ in range(draw.randint(1, 900))) for _ in range(60))]


def test_strong_secrets_and_their_masks(spark):
    texts = _texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.spans for r in credentials.find_secrets(docs).collect()}
    masked = {r.doc_id: r.text for r in credentials.mask_secrets(docs).collect()}
    for i, text in enumerate(texts):
        expected = [(m.start(), k, m.end()) for k, (_, p, good) in enumerate(STRONG) for m in re.finditer(p, text or "") if good(m)]
        strong = [(s.start, credentials.KINDS.index(s.kind), s.end) for s in found[i] if s.kind in ("assign", "access", "hex")]
        assert strong == sorted(expected)
        out, end = "", 0
        for span in found[i]:
            if span.start >= end:
                out += text[end : span.start] + credentials.MASK
            end = max(end, span.end)
        assert masked[i] == (text and out + text[end:])


def test_a_text_full_of_secrets_takes_seconds(spark):
    draw = random.Random(3)
    docs = spark.createDataFrame([(1, " ".join(_hex(draw, 30) for _ in range(40_000)))], "doc_id long, text string")
    begin = time.monotonic()
    assert credentials.mask_secrets(docs).first().text == " ".join([credentials.MASK] * 40_000)
    assert time.monotonic() - begin < 60


def test_rows_that_share_an_id_have_their_own_contamination(spark):
    passage = " ".join(f"w{i}" for i in range(20))
    docs = spark.createDataFrame([(None, passage), (None, "clean words"), (7, passage), (7, None), (7, passage)], "doc_id long, text string")
    items = spark.createDataFrame([("i", passage)], "item_id string, text string")
    found = [(r.doc_id, r.text == passage, r.contamination.contaminated, r.contamination.n_hit) for r in with_contamination(docs, items).collect()]
    assert sorted(found, key=str) == sorted([(None, True, True, 20), (None, False, False, 0), (7, True, True, 20), (7, False, False, 0), (7, True, True, 20)], key=str)


def test_pipeline_keeps_columns_and_clean_rows(spark, scratch):
    draw = random.Random(4)
    clean = [" ".join(f"w{draw.randrange(10_000)}" for _ in range(60)) for _ in range(8)]
    passage = " ".join(f"b{i}" for i in range(30))
    texts = [*clean, clean[0], None, "", "too short", "again and again " * 50, passage, clean[7] + " password: hunter22x"]
    rows = [(i, t, None if i % 3 else "en", "src", i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    # Names that the stages use themselves.
    docs = docs.withColumns({"repetition": F.lit("r"), "contamination": F.lit(1), "piece_ids": F.lit("p"), "row": F.lit(2)})
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([("i", passage), (None, None)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    out = corpus_pipeline.run(spark, scratch)
    assert out.columns == [*docs.columns, "piece_ids_"]
    kept = {r.doc_id: r for r in out.collect()}
    assert set(kept) == set(range(8))
    assert all(r.text == clean[i] and (r.repetition, r.contamination, r.piece_ids, r.row) == ("r", 1, "p", 2) for i, r in kept.items())
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.where("false"), scratch).count() == 0
