"""Releases in groups of people against a plain recursive version."""

from __future__ import annotations

import random

import pytest

from tests.conftest import ODD, SMALL
from tests.test_plans import plan_text
from veilink import ATTRIBUTES
from veilink.operators.partitioning import _cut_large_groups, part_people
from veilink.plans.link import register_codes
from veilink.plans.release import k_anonymous_release
from veilink.sources.tables import load_table


def plain_groups(people: list[tuple], least: int) -> list[tuple]:
    """Every cut of every group tried out."""
    cuts = []
    for column in range(len(people[0]) if people else 0):
        for code in {p[column] for p in people}:
            low = sum(p[column] <= code for p in people)
            if min(low, len(people) - low) >= least:
                cuts.append((abs(len(people) - 2 * low), column, code))
    if not cuts:
        ranges = [f(c) for c in zip(*people) for f in (min, max)]
        return [(*ranges, len(people))] if len(people) >= least else []
    _, column, code = min(cuts)
    sides = [p for p in people if p[column] <= code], [p for p in people if p[column] > code]
    return [g for side in sides for g in plain_groups(side, least)]


@pytest.mark.parametrize("n,least,task_rows", [(0, 5, 1), (4, 5, 1), (5, 5, 1), (700, 2, 1), (700, 2, 10_000), (400, 7, 50)])
def test_groups_equal_the_plain_version(spark, n, least, task_rows):
    draw = random.Random(n)
    # Few codes, one of them very frequent, one beyond the ASCII letters and an empty one.
    codes = ["A000"] * 6 + ["", "B100", "B200", "C300", "É250", "Z999"]
    people = [tuple(draw.choice(codes) for _ in range(3)) for _ in range(n)]
    found = part_people(spark.createDataFrame(people, "x string, y string, z string"), ["x", "y", "z"], least, task_rows)
    assert sorted(map(tuple, found.collect())) == sorted(plain_groups(people, least))


@pytest.mark.parametrize("folder", [SMALL, ODD], ids=["sf0.001", "odd"])
def test_release_of_a_register(spark, folder):
    register = load_table(spark, folder, "register_a")
    smallest = {}
    for person, *codes in register_codes(register).collect():
        smallest[person] = min(smallest.get(person, tuple(codes)), tuple(codes))
    want = sorted(plain_groups(list(smallest.values()), 5))
    for task_rows in (60, 100_000):
        assert sorted(map(tuple, k_anonymous_release(register, task_rows=task_rows).collect())) == want
    again = k_anonymous_release(register.unionAll(register))
    assert sorted(map(tuple, again.collect())) == want
    assert again.columns[-1] == "people" and len(again.columns) == 2 * len(ATTRIBUTES) + 1


def test_a_large_group_is_cut_where_its_rows_are(spark, no_guessed_broadcast):
    rows = spark.createDataFrame([("g", f"A{i:03}", 1) for i in range(20)], "group string, x string, people long")
    cut = _cut_large_groups(rows, rows.select("group").distinct(), ["x"], 5)
    assert "SortMergeJoin" not in plan_text(cut)
    assert sorted((r["group"], r["count"]) for r in cut.groupBy("group").count().collect()) == [("gl", 10), ("gr", 10)]
