"""Repeated passages against a comparison of every byte string, on texts made up here."""

from __future__ import annotations

import random

import numpy as np
import pytest

from veilink.llm import passages

LENGTH = 50


def expected(rows: list[tuple]) -> dict[tuple, tuple]:
    """(n_bytes, spans, kept) by looking every passage up in all earlier documents."""
    first: dict[bytes, int] = {}
    texts = [(i, (t or "").encode()) for i, t in rows]
    for i, text in texts:
        for at in range(len(text) - LENGTH + 1) if i is not None else ():
            passage = text[at : at + LENGTH]
            first[passage] = min(i, first.get(passage, i))
    out = {}
    for i, text in texts:
        covered = np.zeros(len(text) + 2, bool)
        for at in range(len(text) - LENGTH + 1) if i is not None else ():
            if first[text[at : at + LENGTH]] < i:
                covered[at + 1 : at + 1 + LENGTH] = True
        edges = np.flatnonzero(covered[1:] != covered[:-1]).tolist()
        kept = bytes(b for b, c in zip(text, covered[1:]) if not c)
        out[i, text] = (len(text), list(zip(edges[::2], edges[1::2])), kept)
    return out


def sample_texts() -> list[tuple]:
    """Texts that share passages of about 50 bytes, near copies, periodic texts and odd rows."""
    draw = random.Random(3)
    words = ["".join(draw.choice("abcdeé") for _ in range(draw.randint(1, 9))) for _ in range(300)]
    text = lambda n: " ".join(draw.choice(words) for _ in range(n))
    passage, rows = [text(draw.randint(6, 14)) for _ in range(12)], []
    for i in range(120):
        rows.append((i * 3 - 40, " ".join(draw.choice([text(9), draw.choice(passage), draw.choice(passage)[draw.randint(0, 9) :]]) for _ in range(6))))
    base = text(200)
    for i in range(400, 440):
        at = draw.randint(0, len(base) - 10)
        rows.append((i, base[:at] + draw.choice("xyz") + base[at + draw.randint(0, 3) :]))
    rows += [(500, "a" * 400), (501, "a" * 180), (502, "ab" * 120), (503, "b" + "ab" * 90 + "c"), (504, None), (505, ""), (506, "é" * 25), (507, "xé" + "é" * 25), (508, "a" * 49)]
    return [*rows, rows[5], (rows[7][0], "another text of this id " + base[:99]), (None, base), (None, None)]


@pytest.fixture
def frame(spark):
    return lambda rows: spark.createDataFrame([(i, t, "own") for i, t in rows], "doc_id long, text string, Kept string").repartition(5)


def compare(df, rows):
    # Texts are told apart by what is left and cut, since the result has no text.
    found = sorted((repr((r["doc_id"], r["n_bytes"], [tuple(s) for s in r["spans"]], bytes(r["kept"]))) for r in df.collect()))
    want = expected(rows)
    assert found == sorted(repr((i, *want[i, (t or "").encode()])) for i, t in rows)


@pytest.mark.parametrize("frequent,held", [(20_000, 200_000), (3, 200_000), (3, 40)], ids=["blocks", "single", "many runs"])
def test_cut_text_equals_brute_force(frame, monkeypatch, frequent, held):
    rows = sample_texts()
    for name, value in (("FREQUENT_TEXTS", frequent), ("SUFFIXES_AT_ONCE", held), ("MARKS_AT_ONCE", held), ("SECTION_BYTES", 3000 if held > 40 else 150)):
        monkeypatch.setattr(passages, name, value)
    compare(passages.cut_repeats(frame(rows)), rows)


def test_empty_table_and_no_repeats(frame):
    assert passages.cut_repeats(frame([])).collect() == []
    compare(passages.cut_repeats(frame([(1, "short"), (2, None)])), [(1, "short"), (2, None)])


def test_runs_merge_in_order():
    draw = random.Random(5)
    texts = [bytes(draw.choice(b"ab") for _ in range(draw.randint(0, 30))) for _ in range(900)]
    for n in (1, 2, 3, 7):
        runs = [sorted(texts[i::n]) for i in range(n)]
        merged = list(passages.merge_runs([passages.decoded(*passages.front_coded(r), r) for r in runs]))
        assert [t for _, t, _ in merged] == [item for *_, item in merged] == sorted(texts)
        assert [k for k, *_ in merged] == passages.front_coded(sorted(texts))[0]
