"""Fill-in-the-middle forms against plain slicing, on texts made up here."""

from __future__ import annotations

import hashlib

from veilink.llm.middle import move_middles, restored_text
from pyspark.sql import functions as F

TEXTS = [
    None, "", "a", "🎉é́\n\x00$1\\2", "holds <S> already", "<", "line\r\nline \x85 end", "P><S", "日本語" * 3000,
    *(f"text number {i} with 😀 and <P a mark cut short" for i in range(150)), "x" * 300_000,
]


def expected(doc_id, text):
    """The same form by slicing."""
    digits = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draws = [int(digits[8 * i : 8 * i + 8], 16) for i in range(4)]
    text = text or ""
    n = len(text)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or draws[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((draws[0] % (n + 1), draws[1] % (n + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if draws[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_forms_equal_slicing_and_texts_come_back(spark):
    rows = [(i, t, "own", t) for i, t in enumerate(TEXTS)] + [(None, "no id at all", "own", "no id at all"), (3, TEXTS[3], "own", TEXTS[3])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, Form string, original string")
    moved = move_middles(docs)
    assert moved.columns == ["doc_id", "original", "n", "form", "prefix_chars", "middle_chars", "output"]
    found = moved.withColumn("back", restored_text(F.col("output"), F.col("form"))).collect()
    assert len(found) == len(rows)
    for row in found:
        assert tuple(row[2:7]) == expected(row["doc_id"], row["original"])
        assert row["back"] == (row["original"] or "")
    assert {r["form"] for r in found} == {"plain", "psm", "spm"}


def test_empty_table(spark):
    assert move_middles(spark.createDataFrame([], "doc_id long, text string")).count() == 0
