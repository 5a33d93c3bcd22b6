"""Cases at the edges of the jobs: awkward names, time zones, columns without values, tables stored as folders."""

from __future__ import annotations


from pyspark.sql import functions as F

from tests.conftest import SMALL
from veilink import ATTRIBUTES, ID_COLUMN
from veilink.functions import digest, is_ascii_digits, is_digest
from veilink.plans import exposure, feed, profiles, quality, sizing
from veilink.sources.catalog import header_names
from veilink.sources.storage import read_current, write_version
from veilink.streaming import feed as streams


def test_projects_with_pattern_characters_keep_apart(spark, tmp_path):
    for name in ("alpha", "al{p}ha", "x[1]", "x1", "a*"):
        write_version(spark.createDataFrame([(name,)], "v string"), str(tmp_path / name))
    for name in ("alpha", "al{p}ha", "x[1]", "x1", "a*"):
        assert [r.v for r in read_current(spark, str(tmp_path / name)).collect()] == [name]


def test_streams_read_a_table_stored_as_a_folder(spark, tmp_path):
    spark.read.parquet(f"{SMALL}/register_feed.parquet").repartition(3).write.parquet(str(tmp_path / "register_feed.parquet"))
    one, parts = (streams.run_stream_dedupe_feed(spark, str(f)) for f in (SMALL, tmp_path))
    assert one.count() == parts.count() > 0 and one.exceptAll(parts).count() == 0


def test_hours_are_utc_in_any_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    table = spark.read.parquet(f"{SMALL}/register_feed.parquet")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        assert feed.hourly_counts(table).where(F.unix_seconds("window_start") % 3600 != 0).count() == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_a_final_line_break_is_no_part_of_a_digest_or_number(spark):
    row = spark.range(1).select(is_digest(F.lit("a" * 64 + "\n")), is_digest(F.lit("a" * 64)), is_ascii_digits(F.lit("12\n")))
    assert tuple(row.first()) == (False, True, False)


def test_known_digest(spark):
    assert spark.range(1).select(digest(F.lit(""))).first()[0] == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"


def test_columns_without_values_have_a_row(spark):
    columns = ", ".join(f"{c} string" for c in (ID_COLUMN, *ATTRIBUTES))
    table = spark.createDataFrame([("AB1", None, "x", None, "y", "z", "1")], columns)
    assert exposure.digest_reversal(table).count() == exposure.decoy_detectability(table).count() == len(ATTRIBUTES)
    found = {r.column_name: r for r in profiles.column_profile(table, "A").collect()}
    assert len(found) == 1 + len(ATTRIBUTES) and found["last_name"]["values"] == 0 and found["last_name"]["min_length"] is None


def test_headers_of_any_length_split_alike():
    long = "n" * 140_000
    assert header_names(f'"a, b",c,{long}') == ["a, b", "c", long]
    assert header_names('"a, b",c\rd,e') == ["a, b", "c\rd", "e"]


def test_small_overlap_of_large_sides(spark):
    side = spark.range(1_500_000).select(F.concat(F.lit("AB"), "id").alias(ID_COLUMN))
    other = spark.range(1_499_900, 3_000_000).select(F.concat(F.lit("AB"), "id").alias(ID_COLUMN))
    assert tuple(sizing.approx_shared_ids(side, other).first()) == (1_500_000, 1_500_100, 100)


def test_one_key_shared_by_many_people_gives_one_cluster(spark):
    same = [F.lit("smith").alias(a) for a in ATTRIBUTES]
    a, b = (spark.range(n).select(F.concat(F.lit(p), "id").alias(ID_COLUMN), *same) for n, p in ((3000, "a"), (2000, "b")))
    found = quality.match_clusters(a, b).groupBy("cluster_id", "cluster_size").count().collect()
    assert [tuple(r) for r in found] == [("A:a0", 5000, 5000)]
    assert quality.unique_pairs(a, b).count() == 0
