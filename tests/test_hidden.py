"""The hidden round: what the third party can see, refusals, and agreement with the open link."""

from __future__ import annotations

import gzip

import pytest
from tests.test_plans import plan_text
from veilink.operators.linking import link_join
from veilink.plans.link import run_link_registers


def test_rows_with_ids_of_their_own_link_without_being_reduced(spark):
    a = spark.createDataFrame([("1", "x"), ("2", "x"), ("3", None), ("4", "y")], "record_id string, k string")
    b = spark.createDataFrame([("5", "x"), ("6", None), ("7", "z")], "record_id string, k string")
    found = link_join(a, b, ["k"], "record_id", unique_ids=True)
    assert "Aggregate" not in plan_text(found)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, link_join(a, b, ["k"], "record_id").collect())) == [("1", "5", "x"), ("2", "5", "x")]
