"""Spelling variants, source divergence and licence scans against brute force.

All texts are made up for the tests.
"""

import random
import re
from collections import Counter, defaultdict

import pytest

from clinicflow.llm import licenses, source_divergence, spelling_variants

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, lang string, source string, term string, row int, n int, licenses string"


def _docs(spark, rows):
    # The last columns carry names that the operators use themselves.
    return spark.createDataFrame([(*row, "t", 1, 2, "l") for row in rows], SCHEMA)


def _edited(word, draw):
    at = draw.randrange(len(word))
    letter = draw.choice("aeéxÿ")
    return draw.choice([word[:at] + word[at + 1 :], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1 :]])


def _rows(seed=7):
    """Texts with common words, their variants, and odd rows."""
    draw = random.Random(seed)
    common = ["".join(draw.choice("abcdeéÀrst") for _ in range(draw.randint(1, 9))) for _ in range(60)]
    rows = [(None, None, None, None), (1, "", "en", "quiet"), (2, None, "en", "quiet"), (3, "a" * 3000 + " " + "b" * 3000, None, "x"), (4, "...", "xx", "y")]
    for i in range(5, 300):
        words = [draw.choice(common[: draw.choice((5, 20, 60))]) for _ in range(draw.randint(1, 40))]
        words = [_edited(w, draw) if draw.random() < 0.2 else w for w in words]
        rows.append((i, draw.choice((" ", ", ", "Ā", "1")).join(w.upper() if draw.random() < 0.1 else w for w in words), draw.choice(("en", "fr")), f"s{draw.randrange(5)}"))
    return rows + rows[-20:]


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    return any(a[:i] + b[i : i + len(b) - len(a)] + a[i:] == b for i in range(len(a) + 1)) if len(a) + 1 == len(b) else len(a) == len(b) and sum(x != y for x, y in zip(a, b, strict=True)) == 1


def test_spelling_variants_are_those_of_all_pairs(spark):
    rows = _rows()
    counts = Counter(w.translate(LOWER) for row in rows for w in re.findall("[A-Za-zÀ-ÿ]+", row[1] or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in counts if _one_edit(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v)) for w in counts if near[w]}
    forms = {w: v for w, v in best.items() if counts[v] >= 2 * counts[w]}
    expected = set()
    for word, n in counts.items():
        root = word
        while root in forms:
            root = forms[root]
        form = forms.get(word)
        expected.add((word, form, root, n, len(near[word]), counts.get(form)))
    assert len(forms) > 20 and len({row[2] for row in expected}) < len(expected)
    assert {tuple(r) for r in spelling_variants.spelling_variants(_docs(spark, rows)).collect()} == expected


def test_forms_are_followed_to_the_end_of_a_chain(spark):
    chain = ["aaaaaaa", "aaaaaab", "aaaaabb", "aaaabbb", "aaabbbb", "aabbbbb"]
    text = " ".join(f"{word} " * (3 * 2**i) for i, word in enumerate(chain))
    found = spelling_variants.spelling_variants(_docs(spark, [(1, text, "en", "s")])).collect()
    assert {r.root for r in found} == {chain[-1]}
    assert {r.word: r.form for r in found} == dict(zip(chain, [*chain[1:], None], strict=True))


def _divergence(rows):
    """Every share of every term, in Python's whole numbers."""
    counts, docs, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source in rows:
        lang, source = lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        groups[lang].add(source)
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
    for lang, sources in groups.items():
        kept = [t for t, n in docs[lang].items() if n >= source_divergence.MIN_DOCS]

        def shares(own, kept=kept):
            total = sum(own[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (own[t] + 5) // total for t in kept}

        whole = shares(sum((counts[lang, s] for s in sources), Counter()))
        own = {s: shares(counts[lang, s]) for s in sources}
        for s in sources:
            pairs = [(sum(abs(own[s][t] - own[o][t]) for t in kept), o) for o in sources if o != s]
            marks = [(own[s][t] - whole[t], t) for t in kept if counts[lang, s][t] and own[s][t] > whole[t]]
            for part, found, limit in (("pair", pairs, None), ("term", marks, source_divergence.TOP_TERMS)):
                ranked = sorted(found, key=lambda f: (-f[0], f[1].encode()))[:limit]
                yield from ((lang, s, part, item, value, i) for i, (value, item) in enumerate(ranked, 1))


@pytest.mark.parametrize("postings", [1, source_divergence.BLOCK_POSTINGS])
def test_divergence_is_that_of_dense_shares(spark, monkeypatch, postings):
    monkeypatch.setattr(source_divergence, "BLOCK_POSTINGS", postings)
    rows = _rows()
    found = [tuple(r) for r in source_divergence.source_divergence(_docs(spark, rows)).collect()]
    expected = list(_divergence(rows))
    assert len(expected) > 100
    assert sorted(found) == sorted(expected)


def test_licence_notices_are_those_of_a_word_by_word_search(spark):
    phrases = [*licenses.PHRASES, "Apache-License", "MIT  license,", "gnu general public", "GNU GENERAL\nPUBLIC LICENSE", "cc by cc by", "ÉMIT license"]
    draw = random.Random(5)
    texts = [None, "", " ", "mit", *(draw.choice((" ", ". ", "x ")).join(draw.choice([*phrases, "word", "É"]) for _ in range(draw.randint(1, 12))) for _ in range(200))]
    texts += texts[-5:] + ["word, " * 200_000 + "MIT License"]
    found = {r.doc_id: r for r in licenses.with_licenses(_docs(spark, [(i, t, "en", "s") for i, t in enumerate(texts)])).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        joined = " ".join(words)
        places = {p: [j for j in range(len(words)) if words[j : j + len(p.split())] == p.split()] for p in licenses.PHRASES if p in joined}
        base = sorted(j for p in licenses.BASE_PHRASES for j in places.get(p, []))
        got = found[i].licenses
        assert (got.n_words, got.n_base) == (len(words), len(base)), text
        assert (got.first_word, got.last_word) == ((base[0], base[-1]) if base else (None, None))
        assert got.base_labels == sorted({licenses.PHRASES[p] for p in licenses.BASE_PHRASES if places.get(p)})
        assert got.labels == sorted({licenses.PHRASES[p] for p in places if places[p]})
        assert (got.score > 0) == bool(got.labels)
        assert found[i].row == 1


@pytest.mark.parametrize(
    ("text", "postfix", "score"),
    [
        ("MIT OR GPL-3.0-only AND LGPL-2.1", "mit gpl-3.0-only lgpl-2.1 and or", 0.25),
        ("(MIT OR GPL-3.0-only) AND LGPL-2.1", "mit gpl-3.0-only or lgpl-2.1 and", 0.5),
        ("GPL-2.0-only WITH Classpath-exception-2.0", "gpl-2.0-only classpath-exception-2.0 with", 0.5),
        ("MIT */", "mit", 0.25),
        ("(MIT AND (", "mit", 0.25),
        ("MIT Apache-2.0", "mit", 0.25),
        ("MIT\nAND GPL-3.0", "mit", 0.25),
        (") OR", "", 0.0),
        ("", "", 0.0),
    ],
)
def test_licence_expressions(text, postfix, score):
    assert licenses.parse_expression(text) == postfix.split()
    assert licenses.evaluate(postfix.split())[1] == score


def test_tags_are_read_with_their_expression(spark):
    text = "// SPDX-License-Identifier: (MIT OR GPL-3.0-only)\ncode\n# spdx-license-identifier: Zlib"
    (row,) = licenses.with_licenses(_docs(spark, [(1, text, "en", "s")])).collect()
    assert row.licenses.labels == ["gpl-3.0-only", "mit", "zlib"]
    assert row.licenses.score == licenses.UNKNOWN


def test_empty_tables(spark):
    none = _docs(spark, [(1, "x", "en", "s")]).where("false")
    assert spelling_variants.spelling_variants(none).count() == 0
    assert source_divergence.source_divergence(none).count() == 0
    assert licenses.with_licenses(none).count() == 0
