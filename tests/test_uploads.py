"""Encoded uploads: small while they move and when stored, and still in the order of their digests."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.conftest import SMALL, rows_of_spark
from tests.test_plans import plan_text
from veilink import ATTRIBUTES, ID_COLUMN
from veilink.operators import ordering
from veilink.operators.ordering import pick_sort_attribute
from veilink.plans.encode import encode_dataset, write_encoded
from veilink.sources.tables import load_table


def test_codes_move_and_digests_do_not(spark):
    register = load_table(spark, SMALL, "register_a")
    below = plan_text(encode_dataset(register, noise=0, seed="a")).split("Exchange rangepartitioning")[1].split("\n", 1)[1]
    assert "soundex" in below and "sha2" not in below


def test_rows_are_in_the_order_of_their_digests(spark):
    upload = encode_dataset(load_table(spark, SMALL, "register_a"), noise=20, seed="a")
    first = pick_sort_attribute(ATTRIBUTES, "a")
    order = [first, *(a for a in ATTRIBUTES if a != first), ID_COLUMN]
    rows = rows_of_spark(upload.select(*order))
    assert rows and rows == sorted(rows)


def test_a_stored_upload_takes_less_than_half_of_its_text(spark, tmp_path):
    upload = encode_dataset(load_table(spark, SMALL, "register_a"), noise=20, seed="a")
    write_encoded(upload, str(tmp_path), "A")
    stored = sum(f.stat().st_size for f in (tmp_path / "pretransformed_data").rglob("part-*") if "data" in f.parts)
    assert 0 < stored < upload.count() * 64 * len(ATTRIBUTES) / 2


def test_a_task_sorts_no_more_rows_of_a_large_table(spark, monkeypatch):
    monkeypatch.setattr(ordering, "SORTED_ROWS", 4)
    names = [F.concat(F.char(F.lit(65) + F.col("id") % (i + 20)), F.lit("ab")).alias(a) for i, a in enumerate(ATTRIBUTES)]
    upload = encode_dataset(spark.range(1000).select(F.col("id").cast("string").alias(ID_COLUMN), *names), noise=20, seed="a")
    sizes = [r["count"] for r in upload.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 1200 and len(sizes) > 200 and max(sizes) < 40
