"""Streaming jobs: same rows as the batch definition, and exactly once across restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import MEDIUM, ODD, SMALL, assert_same_bag, duck_views, rows_of_spark, rows_of_sql
from veilink.sources.storage import read_batch, read_batches, write_batch
from veilink.sources.tables import load_table
from veilink.streaming import feed as S


def _root(spark):
    return tempfile.mkdtemp(prefix="veilink-stream-")


@pytest.mark.parametrize(
    "run,sql",
    [
        (S.run_stream_dedupe_feed, S.STREAM_DEDUPE_FEED_SQL),
        (S.run_stream_encode_feed, S.STREAM_ENCODE_FEED_SQL),
        (S.run_stream_link_feed, S.STREAM_LINK_FEED_SQL),
    ],
    ids=["dedupe", "encode", "link"],
)
@pytest.mark.parametrize("folder", [SMALL, MEDIUM, ODD], ids=["sf0.001", "sf0.01", "odd"])
def test_stream_matches_sql(spark, folder, run, sql):
    assert_same_bag(run(spark, folder, _root(spark)), duck_views(folder), sql)


def test_restart_over_growing_folder(spark):
    """Files added after a run are processed by the next run, and nothing twice.

    Redeliveries can straddle the two runs, which only the stream's state
    catches.
    """
    feed = load_table(spark, MEDIUM, "register_feed")
    cut = feed.agg(F.percentile_approx("ingest_time", 0.5)).first()[0]
    work = _root(spark)
    incoming = os.path.join(work, "incoming")
    sink, ckpt = os.path.join(work, "sink"), os.path.join(work, "ckpt")
    feed.where(F.col("ingest_time") <= cut).write.parquet(os.path.join(incoming, "early"))
    S.run_batches_once(S.encode_feed(S.feed_stream(spark, incoming + "/*")), sink, ckpt)
    after_first = read_batches(spark, sink).count()
    feed.where(F.col("ingest_time") > cut).write.parquet(os.path.join(incoming, "late"))
    S.run_batches_once(S.encode_feed(S.feed_stream(spark, incoming + "/*")), sink, ckpt)
    S.run_batches_once(S.encode_feed(S.feed_stream(spark, incoming + "/*")), sink, ckpt)
    got = read_batches(spark, sink)
    want = duck_views(MEDIUM).sql(f"SELECT count(*) FROM ({S.STREAM_ENCODE_FEED_SQL})").fetchall()[0][0]
    assert after_first < want
    assert got.count() == want
    assert got.select("change_id").distinct().count() == want


def test_dedupe_restart_keeps_earliest_once(spark):
    """Redeliveries split over two runs are passed on once, as the earliest delivery."""
    feed = load_table(spark, MEDIUM, "register_feed")
    cut = feed.agg(F.percentile_approx("ingest_time", 0.5)).first()[0]
    work = _root(spark)
    incoming = os.path.join(work, "incoming")
    sink, ckpt = os.path.join(work, "sink"), os.path.join(work, "ckpt")
    feed.where(F.col("ingest_time") <= cut).write.parquet(os.path.join(incoming, "early"))
    S.run_batches_once(S.dedupe_feed(S.feed_stream(spark, incoming + "/*")), sink, ckpt)
    feed.where(F.col("ingest_time") > cut).write.parquet(os.path.join(incoming, "late"))
    S.run_batches_once(S.dedupe_feed(S.feed_stream(spark, incoming + "/*")), sink, ckpt)
    S.run_batches_once(S.dedupe_feed(S.feed_stream(spark, incoming + "/*")), sink, ckpt)
    assert_same_bag(read_batches(spark, sink), duck_views(MEDIUM), S.STREAM_DEDUPE_FEED_SQL)


def test_replayed_batch_replaces_its_attempt(spark):
    """A micro-batch written twice, as after a failure, is read once."""
    location = os.path.join(_root(spark), "table")
    rows = spark.range(5).withColumnRenamed("id", "x")
    write_batch(rows, location, 0)
    write_batch(rows.where("x < 3"), location, 1)
    write_batch(rows.where("x < 3"), location, 1)
    got = sorted(r["x"] for r in read_batches(spark, location).collect())
    assert got == [0, 0, 1, 1, 2, 2, 3, 4]


@pytest.mark.parametrize("folder", [SMALL, MEDIUM, ODD], ids=["sf0.001", "sf0.01", "odd"])
def test_stream_hourly_counts_match_sql(spark, folder):
    from veilink.plans.feed import FEED_HOURLY_COUNTS_SQL

    got = S.run_stream_feed_hourly_counts(spark, folder, _root(spark))
    assert_same_bag(got, duck_views(folder), FEED_HOURLY_COUNTS_SQL)


def test_hourly_windows_are_final_when_emitted(spark):
    """Across a restart each window is emitted once, only after it closed, with its final counts."""
    from veilink.plans.feed import FEED_HOURLY_COUNTS_SQL

    feed = load_table(spark, MEDIUM, "register_feed")
    cut = feed.agg(F.percentile_approx("ingest_time", 0.5)).first()[0]
    work = _root(spark)
    incoming, location = os.path.join(work, "incoming"), os.path.join(work, "hourly")
    ckpt = os.path.join(work, "ckpt")
    feed.where(F.col("ingest_time") <= cut).write.parquet(os.path.join(incoming, "early"))
    S.run_hourly_counts_once(S.feed_stream(spark, incoming + "/*"), location, ckpt)
    first = {r["window_start"] for r in S.read_hourly_counts(spark, location, closed=False).collect()}
    feed.where(F.col("ingest_time") > cut).write.parquet(os.path.join(incoming, "late"))
    S.run_hourly_counts_once(S.feed_stream(spark, incoming + "/*"), location, ckpt)
    S.run_hourly_counts_once(S.feed_stream(spark, incoming + "/*"), location, ckpt)
    emitted = S.read_hourly_counts(spark, location, closed=False)
    rows = {r[0]: r for r in rows_of_spark(emitted)}
    assert emitted.count() == len(rows) > len(first) > 0
    final = {r[0]: r for r in rows_of_sql(duck_views(MEDIUM), FEED_HOURLY_COUNTS_SQL, emitted.columns)}
    clock = feed.agg(F.max("ingest_time")).first()[0]
    for start, row in rows.items():
        assert start + dt.timedelta(hours=25) < clock
        assert row[2:] == final[start][2:]
    S.close_hourly_counts(spark, location)
    assert_same_bag(S.read_hourly_counts(spark, location), duck_views(MEDIUM), FEED_HOURLY_COUNTS_SQL)


def test_dedupe_with_horizon_passes_closed_changes_once(spark):
    """With a horizon, each change whose session closed is passed on once, as its earliest delivery."""
    feed = load_table(spark, MEDIUM, "register_feed")
    cut = feed.agg(F.percentile_approx("ingest_time", 0.5)).first()[0]
    work = _root(spark)
    incoming = os.path.join(work, "incoming")
    sink, ckpt = os.path.join(work, "sink"), os.path.join(work, "ckpt")
    feed.where(F.col("ingest_time") <= cut).write.parquet(os.path.join(incoming, "early"))
    S.run_once(S.dedupe_feed(S.feed_stream(spark, incoming + "/*"), horizon="1 day"), sink, ckpt)
    feed.where(F.col("ingest_time") > cut).write.parquet(os.path.join(incoming, "late"))
    S.run_once(S.dedupe_feed(S.feed_stream(spark, incoming + "/*"), horizon="1 day"), sink, ckpt)
    S.run_once(S.dedupe_feed(S.feed_stream(spark, incoming + "/*"), horizon="1 day"), sink, ckpt)
    got = spark.read.parquet(sink)
    # Sessions close once the latest arrival is a day past a change's last delivery.
    closed = (
        f"SELECT * FROM ({S.STREAM_DEDUPE_FEED_SQL}) WHERE change_id IN (SELECT change_id FROM register_feed "
        "GROUP BY change_id HAVING max(ingest_time) + INTERVAL 1 DAY < (SELECT max(ingest_time) FROM register_feed))"
    )
    assert_same_bag(got, duck_views(MEDIUM), closed)


def test_replayed_hourly_batch_emits_windows_once(spark):
    """Replaying a micro-batch's commit, as after a failure, leaves each window emitted once."""
    from veilink.plans.feed import first_deliveries, hour_counts
    from veilink.sources.storage import write_batch as commit

    feed = load_table(spark, MEDIUM, "register_feed")
    location = os.path.join(_root(spark), "hourly")
    for _ in range(2):
        commit(hour_counts(first_deliveries(feed)), f"{location}/hour_counts", 0)
        S.emit_closed_windows(spark, location, 0)
    emitted = S.read_hourly_counts(spark, location, closed=False)
    assert emitted.count() == emitted.select("window_start").distinct().count() > 0


def test_a_late_batch_reads_only_open_windows(spark):
    """After many batches, one more needs none of the older counts, and the result is that of the whole feed."""
    from veilink.plans.feed import FEED_HOURLY_COUNTS_SQL, first_deliveries, hour_counts

    location = os.path.join(_root(spark), "hourly")
    feed = first_deliveries(load_table(spark, SMALL, "register_feed"))
    cuts = feed.agg(F.percentile(F.unix_timestamp("ingest_time"), [0.25, 0.5, 0.75])).first()[0]
    part = sum((F.unix_timestamp("ingest_time") > c).cast("int") for c in cuts)
    for batch in range(4):
        write_batch(hour_counts(feed.where(part == batch)), f"{location}/hour_counts", batch)
        S.emit_closed_windows(spark, location, batch)
        left = read_batch(spark, f"{location}/open", batch, S._HOUR_COUNTS)
        assert 0 < left.count() < hour_counts(feed).count()
    # The next batch works without the counts of any earlier one.
    other = os.path.join(_root(spark), "hourly")
    write_batch(left, f"{other}/open", 3)
    write_batch(left.limit(0), f"{other}/hour_counts", 4)
    S.emit_closed_windows(spark, other, 4)
    assert sorted(read_batch(spark, f"{other}/open", 4, S._HOUR_COUNTS).collect()) == sorted(left.collect())
    S.close_hourly_counts(spark, location)
    assert_same_bag(S.read_hourly_counts(spark, location), duck_views(SMALL), FEED_HOURLY_COUNTS_SQL)
