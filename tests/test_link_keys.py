"""Encoded tables meet on one short key, which tells apart all that the digests tell apart."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import SMALL
from tests.test_plans import plan_text
from veilink import ATTRIBUTES
from veilink.functions import packed_digest
from veilink.operators.linking import link_join
from veilink.operators.metrics import pair_totals
from veilink.plans.quality import run_partial_agreement_link
from veilink.plans.resolve import resolve_matches
from veilink.sources.tables import load_table


def test_values_that_only_look_alike_when_joined_do_not_meet(spark):
    a = spark.createDataFrame([("1", "ab", "c"), ("2", "", "1:x"), ("3", None, "c"), ("4", "q", "r")], "NCID string, x string, y string")
    b = spark.createDataFrame([("5", "a", "bc"), ("6", "1:x", ""), ("7", None, "c"), ("8", "q", "r")], "NCID string, x string, y string")
    assert [tuple(r) for r in link_join(a, b).collect()] == [("4", "8", "q", "r")]
    assert pair_totals(a, b, ["x", "y"]).first()["total_matches"] == 1


def test_digests_are_no_join_keys(spark):
    a, b = (load_table(spark, SMALL, f"received_{p}") for p in "ab")
    for df in (link_join(a, b, ATTRIBUTES, keep_keys=False), pair_totals(a, b, ATTRIBUTES)):
        moved = [line for line in plan_text(df).splitlines() if "Exchange hashpartitioning" in line]
        assert moved and not any("last_name" in line for line in moved)


def test_relaxed_links_reduce_rows_before_giving_them_seven_keys(spark):
    text = plan_text(run_partial_agreement_link(spark, SMALL))
    assert "HashAggregate" in text.rsplit("Generate inline", 1)[1]


def test_digests_travel_as_bytes_and_come_back_unchanged(spark):
    # Made up for this test: a digest, damaged ones and other texts.
    whole = "0a" * 32
    values = [whole, whole.upper(), whole[:63], whole[:32], "", "é", "x" * 32]
    a, b = (spark.createDataFrame([(f"{p}{i}", v) for i, v in enumerate(values)], "NCID string, k string") for p in "ab")
    found = link_join(a, b, ["k"])
    assert "unhex(k" in plan_text(found)
    assert sorted(tuple(r) for r in found.collect()) == [(f"a{i}", f"b{i}", v) for i, v in enumerate(values)]
    assert a.select(F.octet_length(packed_digest("k"))).first()[0] == 32


@pytest.mark.parametrize(("how", "times"), [("semi", [1, 1, 1, 0]), ("left", [2, 1, 0, 1])])
def test_an_owners_digests_travel_as_bytes_and_come_back_unchanged(spark, no_guessed_broadcast, how, times):
    # Made up for this test: a digest, a damaged one, a missing one and another text.
    own = [("1", "x1", "0a" * 32), ("2", "x2", "0A" * 32), ("3", "x3", None), ("4", "x4", "é")]
    pairs = spark.createDataFrame([("x1", "y1"), ("x1", "y2"), ("x2", "y2"), ("x3", "y3")], "id_a string, id_b string")
    found = resolve_matches(spark.createDataFrame(own, "_c0 string, NCID string, k string"), pairs, "A", how=how)
    assert sorted(map(tuple, found.collect())) == [row for row, n in zip(own, times) for _ in range(n)]
    assert "unhex(k" in plan_text(found)
