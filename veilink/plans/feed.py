"""Owner A's change feed: keeping the register current, and watching the feed.

Changes arrive out of event order, some hours or days late, and about one in
fifty twice.  Merges are decided by event time (then change id), never by
arrival order, so replaying the feed always gives the same register.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from veilink import ATTRIBUTES, ID_COLUMN
from veilink.plans.encode import DEFAULT_NOISE, SEED_A, encode_dataset, encoded_table_sql, read_encoded, write_encoded
from veilink.plans.link import DEFAULT_PROJECT, LINK_REGISTERS_SQL, link_registers, project_location
from veilink.sources.storage import LINKED_STAGE, read_current, shared_root, write_version
from veilink.sources.tables import as_text, load_table

# A change is late when it arrives more than this after it happened.
LATE_AFTER = "INTERVAL 24 HOURS"
# Lag above which a change is listed for follow-up, in seconds.
FOLLOW_UP_LAG = 6 * 3600


def deciding_changes(feed: DataFrame, id_col: str = ID_COLUMN, attributes: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """The change that decides each ID: latest event time, then larger change id.

    Each change is first its earliest delivery (:func:`first_deliveries`), so
    a redelivery that differs from it decides nothing.  Both steps are
    partially aggregated max_by / min_by, so a change delivered many times or
    an ID with very many changes is reduced per task before the shuffle.
    """
    return first_deliveries(feed).groupBy(id_col).agg(
        F.max_by(F.struct("op", *attributes), F.struct("event_time", "change_id")).alias("c")
    ).select(id_col, "c.op", *[F.col(f"c.{a}").alias(a) for a in attributes])


def upsert_feed(register: DataFrame, feed: DataFrame, id_col: str = ID_COLUMN, attributes: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """The current register after merging the feed.

    IDs without changes keep all their rows (repeats and null IDs included);
    an ID whose deciding change is a delete has no rows; an upsert leaves
    exactly one row with the change's values.
    """
    decided = deciding_changes(feed, id_col, attributes)
    # Rows without an ID match no change; in the join they would all meet in one task.
    with_id = register.where(F.col(id_col).isNotNull()).join(decided.select(id_col), id_col, "left_anti")
    kept = with_id.select(id_col, *attributes).unionByName(register.where(F.col(id_col).isNull()).select(id_col, *attributes))
    upserts = decided.where(F.col("op") == "upsert").select(id_col, *attributes)
    return kept.select(id_col, *attributes).unionByName(upserts)


def first_deliveries(feed: DataFrame) -> DataFrame:
    """One row per change id: its earliest delivery, all columns unchanged."""
    cols = [c for c in feed.columns if c != "change_id"]
    return feed.groupBy("change_id").agg(F.min_by(F.struct(*cols), F.col("ingest_time")).alias("d")).select(
        "change_id", *[F.col(f"d.{c}").alias(c) for c in cols]
    ).select(feed.columns)


def lag_seconds(ingest: Column, event: Column) -> Column:
    """Whole seconds from event to arrival, rounded toward zero."""
    # Microsecond differences stay below 2^53, so the double quotient is exact
    # enough and the cast truncates toward zero.
    return ((F.unix_micros(ingest) - F.unix_micros(event)) / 1_000_000).cast("bigint")


def late_arrivals(feed: DataFrame, threshold: int = FOLLOW_UP_LAG) -> DataFrame:
    """Changes that arrived over ``threshold`` seconds late, or claim a future time."""
    first = first_deliveries(feed)
    lag = lag_seconds(F.col("ingest_time"), F.col("event_time"))
    return (
        first.select("change_id", ID_COLUMN, "event_time", "ingest_time", lag.alias("lag_seconds"))
        .withColumn("kind", F.when(F.col("lag_seconds") > threshold, "late").when(F.col("lag_seconds") < 0, "future"))
        .where(F.col("kind").isNotNull())
    )


def hour_counts(changes: DataFrame) -> DataFrame:
    """(window_start, upserts, deletes, late, clock) per UTC hour of one change per row.

    An on-time change counts in the hour of its event, a late one (arrived
    more than 24 hours after the event) in the hour of its arrival.
    ``clock`` is the latest arrival among the rows counted.
    """
    late = F.col("ingest_time") > F.col("event_time") + F.expr(LATE_AFTER)
    seconds = F.unix_seconds(F.when(late, F.col("ingest_time")).otherwise(F.col("event_time")))
    hour = F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))  # whole UTC hours in any session time zone
    return changes.select(hour.alias("window_start"), late.alias("late"), "op", "ingest_time").groupBy("window_start").agg(
        F.count_if(~F.col("late") & (F.col("op") == "upsert")).cast("bigint").alias("upserts"),
        F.count_if(~F.col("late") & (F.col("op") == "delete")).cast("bigint").alias("deletes"),
        F.count_if(F.col("late")).cast("bigint").alias("late"),
        F.max("ingest_time").alias("clock"),
    )


def window_rows(counts: DataFrame) -> DataFrame:
    """Summed hour counts as output rows, hours with no count left out."""
    per = counts.groupBy("window_start").agg(
        F.sum("upserts").alias("upserts"), F.sum("deletes").alias("deletes"), F.sum("late").alias("late")
    )
    return per.select(
        "window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        F.col("upserts").cast("bigint"), F.col("deletes").cast("bigint"), F.col("late").cast("bigint"),
    ).where("upserts + deletes + late > 0")


def hourly_counts(feed: DataFrame) -> DataFrame:
    """Per UTC hour: on-time upserts and deletes by event time, late changes by arrival.

    A change counts once, by its first delivery; it is late when that
    delivery came more than 24 hours after the event.
    """
    return window_rows(hour_counts(first_deliveries(feed)))


# ---------------------------------------------------------------- jobs writing tables


def current_register_location(root: str, party: str = "A") -> str:
    return f"{root.rstrip('/')}/current_register/{party.lower()}"


def store_current_register(register: DataFrame, feed: DataFrame, root: str, party: str = "A") -> DataFrame:
    """Merge the feed and store the result as the party's current register.

    The merge is a pure function of the register and the whole feed, so a
    rerun with the same feed commits an identical table, and a run stopped
    before its commit leaves the previous current register in place.
    """
    location = current_register_location(root, party)
    write_version(upsert_feed(register, feed), location, "parquet")
    return read_current(register.sparkSession, location)


def feed_inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Owner A's register and its change feed."""
    return as_text(load_table(spark, folder, "register_a")), load_table(spark, folder, "register_feed")


def run_register_upsert_feed(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    reg, feed = feed_inputs(spark, folder)
    return store_current_register(reg, feed, root or shared_root(spark))


def run_encode_current_register(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Re-encode the merged register and replace owner A's encoded table."""
    reg, feed = feed_inputs(spark, folder)
    root = root or shared_root(spark)
    current = store_current_register(reg, feed, root)
    write_encoded(encode_dataset(current, ID_COLUMN, list(ATTRIBUTES), DEFAULT_NOISE, SEED_A), root, "A")
    return read_encoded(spark, root, "A")


def run_relink_after_feed(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Merge the feed, store the current register, link it with register B, store the pairs."""
    reg, feed = feed_inputs(spark, folder)
    root = root or shared_root(spark)
    current = store_current_register(reg, feed, root)
    pairs = link_registers(current, as_text(load_table(spark, folder, "register_b")))
    location = f"{project_location(root, LINKED_STAGE, DEFAULT_PROJECT)}/register_pairs"
    write_version(pairs, location, "parquet")
    return read_current(spark, location)


def run_feed_late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return late_arrivals(load_table(spark, folder, "register_feed"))


def run_feed_hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    return hourly_counts(load_table(spark, folder, "register_feed"))


# ---------------------------------------------------------------- reference SQL

_A = ", ".join(ATTRIBUTES)
_FIRST_DELIVERIES = (
    "SELECT * FROM register_feed QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY ingest_time) = 1"
)
_DECIDED = (
    "SELECT NCID, arg_max((op, " + _A + f"), (event_time, change_id)) AS c FROM ({_FIRST_DELIVERIES}) GROUP BY NCID"
)
REGISTER_UPSERT_FEED_SQL = (
    f"SELECT NCID, {_A} FROM register_a WHERE NCID IS NULL OR NCID NOT IN (SELECT NCID FROM register_feed) "
    f"UNION ALL SELECT NCID, {', '.join(f'c[{i + 2}] AS {a}' for i, a in enumerate(ATTRIBUTES))} "
    f"FROM ({_DECIDED}) WHERE c[1] = 'upsert'"
)
_FIRST = (
    "SELECT change_id, arg_min(NCID, ingest_time) AS NCID, arg_min(op, ingest_time) AS op, "
    "arg_min(event_time, ingest_time) AS event_time, min(ingest_time) AS ingest_time FROM register_feed GROUP BY change_id"
)
FEED_LATE_ARRIVALS_SQL = (
    "SELECT change_id, NCID, event_time, ingest_time, lag_seconds, CASE WHEN lag_seconds > 21600 THEN 'late' ELSE 'future' END AS kind "
    "FROM (SELECT *, CAST(trunc((epoch_us(ingest_time) - epoch_us(event_time)) / 1000000) AS BIGINT) AS lag_seconds "
    f"FROM ({_FIRST})) WHERE lag_seconds > 21600 OR lag_seconds < 0"
)
FEED_HOURLY_COUNTS_SQL = (
    "SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, "
    "count(*) FILTER (WHERE NOT late AND op = 'upsert') AS upserts, count(*) FILTER (WHERE NOT late AND op = 'delete') AS deletes, "
    "count(*) FILTER (WHERE late) AS late FROM (SELECT date_trunc('hour', CASE WHEN late THEN ingest_time ELSE event_time END) AS window_start, "
    f"late, op FROM (SELECT *, ingest_time > event_time + INTERVAL 24 HOURS AS late FROM ({_FIRST}))) GROUP BY window_start "
    "HAVING count(*) FILTER (WHERE NOT late AND op IN ('upsert', 'delete')) + count(*) FILTER (WHERE late) > 0"
)
_CURRENT = f"({REGISTER_UPSERT_FEED_SQL}) current_a"
ENCODE_CURRENT_REGISTER_SQL = encoded_table_sql(_CURRENT, SEED_A)
RELINK_AFTER_FEED_SQL = LINK_REGISTERS_SQL.replace("FROM register_a WHERE", f"FROM {_CURRENT} WHERE")
