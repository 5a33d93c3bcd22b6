"""Continuous jobs over owner A's change feed.

Each job reads the feed as a file stream and keeps its progress in a
checkpoint.  Append-mode jobs write to a file sink, whose commit log makes
every micro-batch land exactly once; the update-mode dedupe writes each
micro-batch through ``write_batch``, whose commit log does the same.  After a
restart a stream resumes from its checkpoint and neither repeats nor loses a
change.  ``run_once`` and ``run_batches_once`` drain what is available
(``availableNow``) and are what batch callers and tests use.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from veilink import ATTRIBUTES, ID_COLUMN
from veilink.functions import encoded
from veilink.functions.sql_text import encoded_sql
from veilink.operators.linking import all_present, key_counts
from veilink.operators.cleaning import drop_incomplete
from veilink.operators.encoding import encode_attributes
from veilink.operators.repeats import repeat_rows
from veilink.plans.feed import LATE_AFTER, hour_counts, window_rows
from veilink.sources.storage import last_batch, literal_path, read_batch, read_batches, read_current, shared_root, write_batch, write_version
from veilink.sources.tables import as_text, load_table

FEED_SCHEMA = (
    "change_id bigint, NCID string, op string, last_name string, first_name string, midl_name string, "
    "street_name string, res_city_desc string, birth_age string, event_time timestamp, ingest_time timestamp"
)


def feed_stream(spark: SparkSession, directory: str, files: str = "*.parquet", files_per_trigger: int | None = None) -> DataFrame:
    """The feed as a stream of the Parquet files in ``directory`` matching ``files``.

    Files are taken oldest first, so the stream follows arrival order.
    """
    reader = spark.readStream.schema(FEED_SCHEMA).option("pathGlobFilter", files)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(directory)


def run_once(stream: DataFrame, sink: str, checkpoint: str, fmt: str = "parquet") -> None:
    """Process everything available now into ``sink``, then stop."""
    query = (
        stream.writeStream.format(fmt)
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(sink)
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------- dedupe


def dedupe_feed(stream: DataFrame, horizon: str | None = None, disorder: str = "0 seconds") -> DataFrame:
    """Each change once: the delivery with the earliest ingest time.

    Without a ``horizon``, one streaming aggregation keyed by change id keeps,
    per change, its earliest delivery and the first and last micro-batch
    that brought it (``current_timestamp()`` is the batch's time).  Run in
    update mode, a micro-batch outputs only the changes it touched; those
    whose first and last batch are this one are new and are passed on,
    redeliveries of changes passed on before are not.  Deliveries of one
    change within one micro-batch are reduced to the earliest by the
    aggregate itself, which Spark computes partially before the shuffle, so
    a change delivered many times is one row per task before it moves.  The
    state keeps every change ever seen.

    With a ``horizon`` such as '1 day' (all deliveries of a change arrive
    within that time of each other, which the feed must guarantee), the
    deliveries of a change form one session window on arrival time.  The
    change is passed on when its session closes, once the arrival watermark
    (latest arrival less ``disorder``) passes its last delivery plus the
    horizon, and its state is then dropped, so state holds only the changes
    of about one horizon.  The result runs in append mode.
    """
    earliest = F.min_by(F.struct(*stream.columns), F.struct("ingest_time")).alias("row")
    if horizon:
        sessions = stream.withWatermark("ingest_time", disorder).groupBy(
            "change_id", F.session_window("ingest_time", horizon)
        )
        return sessions.agg(earliest).select("row.*")
    stamped = stream.withColumn("_batch_time", F.current_timestamp())
    latest = stamped.groupBy("change_id").agg(
        earliest,
        F.min("_batch_time").alias("first_batch"),
        F.max("_batch_time").alias("last_batch"),
    )
    return latest.where(F.col("first_batch") == F.col("last_batch")).select("row.*")


def run_batches_once(stream: DataFrame, location: str, checkpoint: str, output_mode: str = "update") -> None:
    """Process everything available now, committing each micro-batch to ``location``.

    For results that only an update-mode query can produce; every batch is
    written with :func:`write_batch`, which makes a replayed batch replace its
    earlier attempt, so the table holds each batch exactly once.
    """

    def commit(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, location, batch_id)

    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(commit)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------- hourly counts

_HOUR_COUNTS = "window_start timestamp, upserts bigint, deletes bigint, late bigint, clock timestamp"
_WINDOWS = "window_start timestamp, window_end timestamp, upserts bigint, deletes bigint, late bigint"


def closing_time(window_start: Column, disorder: str = "0 seconds") -> Column:
    """Arrival time after which no change can still count in an hour window.

    An on-time change arrives at most 24 hours after its event, a late one
    counts in the hour it arrives; ``disorder`` adds slack for feeds that
    are not read strictly in arrival order.
    """
    return window_start + F.expr("INTERVAL 1 HOUR") + F.expr(LATE_AFTER) + F.expr(f"INTERVAL {disorder}")


def emit_closed_windows(spark: SparkSession, location: str, batch_id: int, disorder: str = "0 seconds") -> None:
    """Commit, as micro-batch ``batch_id``, the hour windows that closed with it.

    The batch's own counts are added to the windows that the batch before left
    open.  The arrival clock is the latest arrival counted so far; the window
    that holds it is always open, so the open windows also carry the clock.  A
    window closes in the first batch whose clock passes its closing time, so
    each window is emitted once, with every change it can ever hold.  However
    long the feed runs, a batch reads only its own counts and the open windows.
    """
    counted = read_batch(spark, f"{location}/hour_counts", batch_id, _HOUR_COUNTS)
    now = counted
    if batch_id:
        opened = read_batch(spark, f"{location}/open", batch_id - 1, _HOUR_COUNTS)
        now = counted.unionByName(opened)
    running = now.groupBy("window_start").agg(*(F.sum(c).alias(c) for c in ("upserts", "deletes", "late")), F.max("clock").alias("clock"))
    closes = closing_time(F.col("window_start"), disorder)
    closed = closes < now.agg(F.max("clock")).scalar()
    if batch_id:
        before = opened.agg(F.max("clock")).scalar()
        # Changes for a window that closed earlier stay behind; closing the feed settles them.
        closed = closed & (before.isNull() | (closes >= before))
    write_batch(window_rows(running.where(closed)), f"{location}/windows", batch_id)
    write_batch(running.where(~closed), f"{location}/open", batch_id)


def run_hourly_counts_once(stream: DataFrame, location: str, checkpoint: str, disorder: str = "0 seconds") -> None:
    """Count the feed per hour as it arrives, emitting each window once it is final.

    Each micro-batch's new changes (each change once, as its earliest
    delivery) are reduced to per-hour counts and committed; then the windows
    whose closing time the arrival clock has passed are committed as
    output.  A replayed micro-batch recomputes both from the same inputs and
    replaces its earlier attempt, so a restart counts no change twice.
    """
    spark = stream.sparkSession

    def commit(batch: DataFrame, batch_id: int) -> None:
        write_batch(hour_counts(batch), f"{location}/hour_counts", batch_id)
        emit_closed_windows(spark, location, batch_id, disorder)

    query = (
        dedupe_feed(stream).writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(commit)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def close_hourly_counts(spark: SparkSession, location: str) -> None:
    """For a feed that has ended: store every window not yet emitted.

    A pure function of the committed windows, so running it again stores the
    same table.
    """
    counts = read_batch(spark, f"{location}/open", last_batch(spark, f"{location}/open"), _HOUR_COUNTS)
    emitted = read_batches(spark, f"{location}/windows", schema=_WINDOWS)
    rest = window_rows(counts).join(emitted.select("window_start"), "window_start", "left_anti")
    write_version(rest, f"{location}/closing", "parquet")


def read_hourly_counts(spark: SparkSession, location: str, closed: bool = True) -> DataFrame:
    """Emitted windows, plus those stored when the feed was closed."""
    out = read_batches(spark, f"{location}/windows", schema=_WINDOWS)
    return out.unionByName(read_current(spark, f"{location}/closing")) if closed else out


# ---------------------------------------------------------------- encode


def encode_feed(
    stream: DataFrame, attributes: Sequence[str] = ATTRIBUTES, id_col: str = ID_COLUMN, horizon: str | None = None
) -> DataFrame:
    """Encoded rows for complete upserts, one per change id, no decoys.

    A change is its earliest delivery (:func:`dedupe_feed`), so a
    redelivery that differs from it changes nothing; the change gives a row
    when that delivery is an upsert with no null among the ID and the
    attributes.  Runs in update mode, through :func:`run_batches_once`, or
    with a ``horizon`` in append mode, through :func:`run_once`.
    """
    first = dedupe_feed(stream, horizon)
    upserts = first.where((F.col("op") == "upsert") & all_present([id_col, *attributes]))
    return upserts.select("change_id", id_col, "event_time", *[encoded(a).alias(a) for a in attributes])


def encoded_register_keys(register: DataFrame, attributes: Sequence[str] = ATTRIBUTES, id_col: str = ID_COLUMN) -> DataFrame:
    """(digests..., ID, n): a register's complete rows encoded and counted per key and ID."""
    enc = encode_attributes(drop_incomplete(as_text(register)).select(id_col, *attributes), attributes)
    return key_counts(enc, attributes, [id_col], "n")


def link_feed(encoded_changes: DataFrame, static_keys: DataFrame, attributes: Sequence[str] = ATTRIBUTES, id_col: str = ID_COLUMN) -> DataFrame:
    """Pairs of each arriving change with the static register's rows on all digests.

    The static side is reduced to (digests, ID) -> rows beforehand; repeats
    of a register row are restored after the join.
    """
    right = static_keys.withColumnRenamed(id_col, "id_b")
    j = encoded_changes.join(right, list(attributes), "inner")
    return repeat_rows(j.select("change_id", F.col(id_col).alias("id_a"), "id_b", "event_time", "n"), "n")


# ---------------------------------------------------------------- runs


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    """The feed table as a stream, stored as one file or as a folder of parts.

    A stream reads a single file only by a pattern; this one matches just the table.
    """
    return spark.readStream.schema(FEED_SCHEMA).parquet(f"{literal_path(folder.rstrip('/'))}/register_feed.parque[t]")


def run_stream_dedupe_feed(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    root = root or shared_root(spark)
    run_batches_once(dedupe_feed(_feed(spark, folder)), f"{root}/feed/deduped", f"{root}/checkpoints/deduped")
    return read_batches(spark, f"{root}/feed/deduped")


def run_stream_encode_feed(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    root = root or shared_root(spark)
    run_batches_once(encode_feed(_feed(spark, folder)), f"{root}/feed/encoded", f"{root}/checkpoints/encoded")
    return read_batches(spark, f"{root}/feed/encoded")


def run_stream_feed_hourly_counts(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Hourly counts of the whole feed read as a stream, then closed as ended."""
    location = f"{root or shared_root(spark)}/feed/hourly"
    run_hourly_counts_once(_feed(spark, folder), location, f"{location}/_checkpoint")
    close_hourly_counts(spark, location)
    return read_hourly_counts(spark, location)


def run_stream_link_feed(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Link arriving changes against owner B's encoded register, appending to the project."""
    root = root or shared_root(spark)
    static = f"{root}/static/register_b_keys"
    write_version(encoded_register_keys(load_table(spark, folder, "register_b")), static, "parquet")
    pairs = link_feed(encode_feed(_feed(spark, folder)), read_current(spark, static))
    sink = f"{root}/joined_data/myproject/stream_pairs"
    run_batches_once(pairs, sink, f"{root}/checkpoints/stream_pairs")
    return read_batches(spark, sink)


# ---------------------------------------------------------------- reference SQL

STREAM_DEDUPE_FEED_SQL = (
    "SELECT * FROM register_feed QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY ingest_time) = 1"
)
_ENCODED = ", ".join(f"{encoded_sql(a)} AS {a}" for a in ATTRIBUTES)
_COMPLETE = " AND ".join(f"{c} IS NOT NULL" for c in (ID_COLUMN, *ATTRIBUTES))
STREAM_ENCODE_FEED_SQL = (
    f"SELECT change_id, NCID, event_time, {_ENCODED} FROM ({STREAM_DEDUPE_FEED_SQL}) WHERE op = 'upsert' AND {_COMPLETE}"
)
STREAM_LINK_FEED_SQL = (
    f"SELECT a.change_id, a.NCID AS id_a, b.NCID AS id_b, a.event_time FROM ({STREAM_ENCODE_FEED_SQL}) a JOIN "
    f"(SELECT NCID, {_ENCODED} FROM register_b WHERE {_COMPLETE}) b ON "
    + " AND ".join(f"a.{k} = b.{k}" for k in ATTRIBUTES)
)
