"""What the change feed did: every version of a person's record, and the links that changed with it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from veilink import ATTRIBUTES, ID_COLUMN
from veilink.functions import phonetic_code
from veilink.functions.sql_text import complete_sql, phonetic_sql
from veilink.operators.linking import all_present, key_counts
from veilink.plans.feed import RELINK_AFTER_FEED_SQL, deciding_changes, feed_inputs, first_deliveries
from veilink.plans.link import DEFAULT_PROJECT, LINK_REGISTERS_SQL, project_location, register_codes
from veilink.sources.storage import LINKED_STAGE, read_current, shared_root, stored, write_version
from veilink.sources.tables import as_text, load_table

DAY = 86_400


def with_next_time(df: DataFrame, keys: Sequence[str], time: str, name: str, ties: Sequence[str] = ()) -> DataFrame:
    """``df`` with the ``time`` of the next row of its ``keys`` in ``name``; rows without a time come first.

    The rows are first ordered within each day and then the days of the keys,
    so that keys with very many rows are no single task.
    """
    dated = df.withColumn("_day", F.floor(F.unix_seconds(time) / DAY))
    days = dated.groupBy(*(F.col(k).alias(f"_{i}") for i, k in enumerate(keys)), F.col("_day").alias("_of")).agg(F.min(time).alias("_first"))
    own = [f"_{i}" for i in range(len(keys))]
    days = days.withColumn("_later", F.lead("_first").over(Window.partitionBy(*own).orderBy("_of")))
    same = F.col("_day").eqNullSafe(F.col("_of"))
    for k, o in zip(keys, own):
        same = same & F.col(k).eqNullSafe(F.col(o))
    in_day = Window.partitionBy(*keys, "_day").orderBy(time, *ties)
    placed = dated.withColumn("_next", F.lead(time).over(in_day)).join(days, same, "left")
    return placed.select(*df.columns, F.coalesce("_next", "_later").alias(name))


def change_periods(feed: DataFrame, id_col: str = ID_COLUMN) -> DataFrame:
    """Each change, as its earliest delivery, with ``valid_to``: when the person's next change happened.

    The changes of a person are ordered by event time, then change id.
    """
    return with_next_time(first_deliveries(feed).select(feed.columns), [id_col], "event_time", "valid_to", ["change_id"])


def register_history(
    register: DataFrame, feed: DataFrame, id_col: str = ID_COLUMN, attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Every version of the register's records with the period in which it held.

    Rows of ``register`` hold until their person's first change, an upsert
    from its event until the person's next change; deletes only end a
    period.  The rows without ``valid_to`` are the current register.
    """
    periods = change_periods(feed, id_col)
    starts = first_deliveries(feed).groupBy(id_col).agg(F.min("event_time").alias("valid_to"))
    # Rows without an ID have no changes; in the join they would all meet in one task.
    known = register.where(F.col(id_col).isNotNull()).join(starts, id_col, "left")
    unknown = register.where(F.col(id_col).isNull()).withColumn("valid_to", F.lit(None).cast("timestamp"))
    original = known.unionByName(unknown).withColumns(
        {"change_id": F.lit(None).cast("bigint"), "valid_from": F.lit(None).cast("timestamp")}
    )
    columns = ["change_id", id_col, *attributes, "valid_from", "valid_to"]
    upserts = periods.where(F.col("op") == "upsert").withColumnRenamed("event_time", "valid_from")
    return original.select(columns).unionByName(upserts.select(columns))


def link_counts(a: DataFrame, b: DataFrame, attributes: Sequence[str] = ATTRIBUTES, id_col: str = ID_COLUMN) -> DataFrame:
    """(id_a, id_b, pairs): linked IDs of two clear registers with the number of row pairs behind each."""
    left = key_counts(register_codes(a, attributes, id_col), attributes, [id_col], "m").withColumnRenamed(id_col, "id_a")
    right = key_counts(register_codes(b, attributes, id_col), attributes, [id_col], "n").withColumnRenamed(id_col, "id_b")
    return left.join(right, list(attributes)).groupBy("id_a", "id_b").agg(F.sum(F.col("m") * F.col("n")).alias("pairs"))


def link_changes(
    register: DataFrame, feed: DataFrame, other: DataFrame, attributes: Sequence[str] = ATTRIBUTES, id_col: str = ID_COLUMN
) -> DataFrame:
    """(id_a, id_b, pairs_before, pairs_after) of the links that merging ``feed`` into ``register`` alters.

    Only people with a change can gain or lose links, so only their rows,
    old and new, are linked with ``other``.
    """
    columns = [id_col, *attributes]
    decided = stored(deciding_changes(feed, id_col, attributes), "deciding_changes")
    before = register.join(decided.select(id_col), id_col, "left_semi").select(columns)
    after = decided.where(F.col("op") == "upsert").select(columns)
    pairs = [
        link_counts(rows, other, attributes, id_col).select("id_a", "id_b", *(F.col("pairs").alias(n) if n == name else F.lit(0).cast("bigint").alias(n) for n in ("pairs_before", "pairs_after")))
        for rows, name in ((before, "pairs_before"), (after, "pairs_after"))
    ]
    both = pairs[0].unionByName(pairs[1]).groupBy("id_a", "id_b")
    return both.agg(*(F.sum(n).alias(n) for n in ("pairs_before", "pairs_after"))).where("pairs_before <> pairs_after")


def link_periods(
    history: DataFrame, other: DataFrame, attributes: Sequence[str] = ATTRIBUTES, id_col: str = ID_COLUMN
) -> DataFrame:
    """(id_a, id_b, linked_from, linked_to): when the people of a :func:`register_history` were linked with ``other``.

    A null means that the link always held, or still holds.  The versions of a
    person never overlap, so a link goes on where one period ends and another
    begins: these ends and beginnings cancel out, and what is left are the
    times at which the link really began or ended.
    """
    codes = [phonetic_code(a).alias(a) for a in attributes]
    held = F.coalesce(F.col("valid_from") < F.col("valid_to"), F.lit(True))
    versions = history.where(all_present([id_col, *attributes]) & held)
    a = versions.select(F.col(id_col).alias("id_a"), *codes, "valid_from", "valid_to").distinct()
    b = register_codes(other, attributes, id_col).withColumnRenamed(id_col, "id_b").distinct()
    periods = a.join(b, list(attributes)).select("id_a", "id_b", "valid_from", "valid_to").distinct()
    begins = F.struct(F.col("valid_from").alias("at"), F.lit(1).alias("links"))
    ends = F.struct(F.col("valid_to").alias("at"), F.lit(-1).alias("links"))
    turns = F.when(F.col("valid_to").isNull(), F.array(begins)).otherwise(F.array(begins, ends))
    real = periods.select("id_a", "id_b", F.inline(turns)).groupBy("id_a", "id_b", "at").agg(F.sum("links").alias("links"))
    # Two results are joined to find the next turn; both must see the same rows.
    real = stored(real.where("links <> 0"), "link_turns")
    found = with_next_time(real, ["id_a", "id_b"], "at", "linked_to").where("links > 0")
    return found.select("id_a", "id_b", F.col("at").alias("linked_from"), "linked_to")


def updated_links(links: DataFrame, changes: DataFrame) -> DataFrame:
    """Stored :func:`link_counts` brought up to date with :func:`link_changes`."""
    kept = links.join(changes.select("id_a", "id_b"), ["id_a", "id_b"], "left_anti")
    return kept.unionByName(changes.where("pairs_after > 0").select("id_a", "id_b", F.col("pairs_after").alias("pairs")))


# ---------------------------------------------------------------- runs


def run_register_history(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Write the history of owner A's register as a table and read it back."""
    location = f"{(root or shared_root(spark)).rstrip('/')}/register_history/a"
    write_version(register_history(*feed_inputs(spark, folder)), location, "parquet")
    return read_current(spark, location)


def run_link_changes_after_feed(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The links that owner A's feed alters, after bringing the project's stored links up to date with them."""
    register, feed = feed_inputs(spark, folder)
    other = as_text(load_table(spark, folder, "register_b"))
    location = f"{project_location(root or shared_root(spark), LINKED_STAGE, DEFAULT_PROJECT)}/register_links"
    write_version(link_counts(register, other), location, "parquet")
    changes = stored(link_changes(register, feed, other), "link_changes")
    write_version(updated_links(read_current(spark, location), changes), location, "parquet")
    return changes


def run_link_history(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Since when and until when every link between the two registers held, from owner A's stored history."""
    history = run_register_history(spark, folder, root)
    return link_periods(history, load_table(spark, folder, "register_b"))


# ---------------------------------------------------------------- reference SQL

_A = ", ".join(ATTRIBUTES)
_FIRST = "SELECT * FROM register_feed QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY ingest_time) = 1"
REGISTER_HISTORY_SQL = (
    f"WITH changes AS ({_FIRST}) SELECT CAST(NULL AS BIGINT) AS change_id, NCID, {_A}, CAST(NULL AS TIMESTAMP) AS valid_from, valid_to "
    "FROM register_a LEFT JOIN (SELECT NCID, min(event_time) AS valid_to FROM changes GROUP BY NCID) USING (NCID) "
    f"UNION ALL SELECT change_id, NCID, {_A}, event_time, valid_to FROM (SELECT *, lead(event_time) OVER "
    "(PARTITION BY NCID ORDER BY event_time, change_id) AS valid_to FROM changes) WHERE op = 'upsert'"
)
LINK_CHANGES_AFTER_FEED_SQL = (
    "SELECT id_a, id_b, coalesce(m, 0) AS pairs_before, coalesce(n, 0) AS pairs_after "
    f"FROM (SELECT id_a, id_b, count(*) AS m FROM ({LINK_REGISTERS_SQL}) GROUP BY ALL) "
    f"FULL JOIN (SELECT id_a, id_b, count(*) AS n FROM ({RELINK_AFTER_FEED_SQL}) GROUP BY ALL) USING (id_a, id_b) "
    "WHERE m IS DISTINCT FROM n"
)
_CODES = ", ".join(f"{phonetic_sql(a)} AS {a}" for a in ATTRIBUTES)
_COMPLETE = complete_sql([ID_COLUMN, *ATTRIBUTES])
LINK_HISTORY_SQL = (
    "WITH a AS (SELECT NCID AS id_a, coalesce(valid_from, '-infinity'::TIMESTAMP) AS f, coalesce(valid_to, 'infinity'::TIMESTAMP) AS t, "
    f"{_CODES} FROM ({REGISTER_HISTORY_SQL}) WHERE {_COMPLETE}), b AS (SELECT NCID AS id_b, {_CODES} FROM register_b WHERE {_COMPLETE}), "
    f"p AS (SELECT DISTINCT id_a, id_b, f, t FROM a JOIN b USING ({_A}) WHERE f < t), "
    "q AS (SELECT *, max(t) OVER (PARTITION BY id_a, id_b ORDER BY f, t ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM p), "
    "r AS (SELECT *, count(*) FILTER (before IS NULL OR before < f) OVER (PARTITION BY id_a, id_b ORDER BY f, t) AS period FROM q) "
    "SELECT id_a, id_b, nullif(min(f), '-infinity'::TIMESTAMP) AS linked_from, nullif(max(t), 'infinity'::TIMESTAMP) AS linked_to "
    "FROM r GROUP BY id_a, id_b, period"
)
