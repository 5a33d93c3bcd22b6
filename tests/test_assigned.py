"""One-to-one assignment and neighbours in sorted order against plain Python, on rows made up here."""

from __future__ import annotations

import random

import pytest

from pyspark.sql import functions as F
from veilink.functions import code_number
from veilink.operators.neighbours import with_rows_before


def greedy(pairs):
    chosen, used = set(), set()
    for a, b, score in sorted(pairs, key=lambda p: (-p[2], p[0], p[1])):
        if ("a", a) not in used and ("b", b) not in used:
            chosen.add((a, b, score))
            used |= {("a", a), ("b", b)}
    return chosen


@pytest.mark.parametrize("section", [3, 7, 1000])
def test_rows_before_whatever_the_sections(spark, section):
    values = random.Random(4).sample(range(1000), 40) + [5, 5]
    df = spark.createDataFrame([(v,) for v in values], "v int").repartition(6)
    found = sorted((r["v"], [x["v"] for x in r["before"]]) for r in with_rows_before(df, ["v"], 3, section=section).collect())
    ordered = sorted(values)
    assert found == sorted((v, ordered[max(0, i - 3) : i]) for i, v in enumerate(ordered))


def test_people_travel_with_their_codes_only_once_placed(spark):
    df = spark.createDataFrame([("b", 2), ("a", 1), ("c", 3)], "name string, v int")
    near = with_rows_before(df, ["name"], 1, keep=["v", (F.col("v") * 10).alias("w")])
    assert near.columns == ["v", "w", "before"]
    assert sorted((r["v"], r["w"], [tuple(x) for x in r["before"]]) for r in near.collect()) == [(1, 10, []), (2, 20, [(1, 10)]), (3, 30, [(2, 20)])]


def test_codes_have_numbers_of_their_own(spark):
    codes = ["", "\x00000", "A000", "A001", "B000", "É250", " 253", "4000", "\U0001f600666", None]
    found = [r[0] for r in spark.createDataFrame([(c,) for c in codes], "c string").select(code_number("c")).collect()]
    assert found[-1] is None and len(set(found)) == len(codes) and None not in found[:-1]
