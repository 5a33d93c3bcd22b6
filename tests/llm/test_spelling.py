"""Spelling variants against a comparison of all pairs, on texts made up here."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import pytest

from veilink.llm import spelling


def one_edit(a: str, b: str) -> bool:
    """By trying every edit of the longer word."""
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def expected(counts: dict[str, int]) -> dict[str, tuple]:
    forms, rows = {}, {}
    for word, n in counts.items():
        near = sorted((-counts[other], other) for other in counts if other != word and one_edit(word, other))
        form = near[0] if near and -near[0][0] >= 10 * n else None
        forms[word] = form[1] if form else None
        rows[word] = (forms[word], n, len(near), -form[0] if form else None)
    out = {}
    for word, (form, n, n_near, form_n) in rows.items():
        root = word
        while forms[root]:
            root = forms[root]
        out[word] = (form, root, n, n_near, form_n)
    return out


def test_variants_equal_all_pairs(spark):
    draw = random.Random(7)
    counts = {"aaaaaaa": 5, "aaaaaaaa": 60, "aaaaaaaaa": 900, "éèêëìíî": 3, "éèêëìí": 2, "éèêëìíïî": 40, "q" * 70: 2, "q" * 69: 30, "q" * 40 + "z" + "q" * 29: 2}
    for _ in range(1500):
        word = "".join(draw.choice("abcé") for _ in range(draw.randint(7, 10)))
        counts[word] = draw.choice([2, 2, 3, 25, 400, 5000])
    words = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(5)
    found = {r["word"]: tuple(r)[1:] for r in spelling.group_spellings(words).collect()}
    assert found == expected(counts)


def test_small_batches_give_the_same(spark, monkeypatch):
    words = [f"{a}{b}{c}abcde" for a in "abcde" for b in "xyz" for c in "uvw"]
    rows = [(w, 2 + i**2) for i, w in enumerate(words)]
    monkeypatch.setattr(spelling, "CELLS_AT_ONCE", 64)
    import pandas as pd

    places = pd.DataFrame({"word": words, "n": [n for _, n in rows], "longer": 8, "first": 0, "last": 3, "meet": 1})
    found = {r.word: (r.n_near, r.form_n, r.form) for r in spelling.compare_groups(places).itertuples()}
    for word, n in rows:
        near = sorted((-m, w) for w, m in rows if w != word and one_edit(w, word))
        assert found[word] == (len(near), -near[0][0], near[0][1])


TEXTS = ["Strasse STRASSE strasse", None, "", "ÉCOLEXYZ École× naïveté naïveté", "a1b2 wordword" * 40, "antidisestablishment " * 9]


@pytest.mark.parametrize("damage", [None, 2])
def test_words_are_counted_over_whole_texts(spark, damage):
    rows = [(i, t, "own") for i, t in enumerate(TEXTS)] + [(None, TEXTS[0], "own"), (5, TEXTS[5], "own")]
    want: Counter[str] = Counter()
    for doc_id, text, _ in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = "".join(c.lower() if "A" <= c <= "Z" else c for c in run)
            drawn = zlib.crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
            if damage and drawn % damage == 0:
                word = word[: drawn % len(word)] + word[drawn % len(word) + 1 :]
            if len(word) >= 7:
                want[word] += 1
    found = spelling.count_words(spark.createDataFrame(rows, "doc_id long, text string, n string"), damage=damage)
    assert {r["word"]: r["n"] for r in found.collect()} == want


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert spelling.group_spellings(spelling.count_words(docs)).collect() == []
