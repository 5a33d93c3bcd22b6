"""Global order with positions, computed without a single-partition window."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from veilink.sources.storage import stored

# Rows with their digests that one task sorts, some 250 MB.
SORTED_ROWS = 500_000


def with_positions(
    df: DataFrame, order: Sequence[str], name: str = "row_position", partitions: int | None = None, keep: Sequence[Column | str] | None = None
) -> DataFrame:
    """Add the 0-based place of each row in ascending ``order``.

    The rows are range-partitioned and sorted inside each partition on the
    sort key plus a row tiebreaker, so a long run of equal rows can be split
    over several partitions and still takes consecutive places.  A small
    table of per-partition row counts (one row per partition) gives each
    partition its offset.  Strings compare by code point.  ``keep`` are the
    columns of the result besides the place, all of ``df`` if not given.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = df.withColumn("_tie", F.monotonically_increasing_id())
    full = [*order, "_tie"]
    ranged = (
        keyed.repartitionByRange(n, *full)
        .sortWithinPartitions(*full)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33))
    )
    # Positions come from the row tiebreaker, so they are fixed once, in the
    # session's shared storage, before the offsets are counted.
    ranged = stored(ranged.select("_part", "_local", *(df.columns if keep is None else keep)), "positions")
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, ["_offset"])
    # At most one row per partition: a bounded broadcast.
    return ranged.join(F.broadcast(offsets), "_part").select(
        (F.col("_offset") + F.col("_local")).alias(name), *ranged.columns[2:]
    )


def mix_rows(
    coded: DataFrame, sort_attribute: str, attributes: Sequence[str], id_col: str, value: Callable[[str], Column] = F.col, rows: int = 0
) -> DataFrame:
    """The table with ``value`` of each attribute, sorted on one attribute, then the others, then the ID.

    Decoys and real rows share the attribute's value space, so a sort on an
    attribute spreads decoys among real rows; sorting on the ID would group
    them, so the ID is never the leading key.  The order is that of the
    values, but rows move between tasks as they came: short codes travel, and
    their long digests are made where they arrive.  With the number of
    ``rows``, large tables go to so many tasks that each sorts in memory.
    """
    if sort_attribute == id_col or sort_attribute not in attributes:
        raise ValueError("the leading sort key must be an attribute")
    order = [sort_attribute, *[a for a in attributes if a != sort_attribute]]
    # The row tiebreaker lets range partitioning split runs of equal rows.
    keyed = coded.withColumn("_tie", F.monotonically_increasing_id())
    tasks = -(-rows // SORTED_ROWS)
    # Spark gives each core a task, and more of them by the size of the codes, which their digests exceed many times.
    number = [tasks] if tasks > coded.sparkSession.sparkContext.defaultParallelism else []
    ranged = keyed.repartitionByRange(*number, *map(value, order), id_col, "_tie")
    valued = ranged.select(*(value(c).alias(c) if c in attributes else F.col(c) for c in coded.columns))
    return valued.sortWithinPartitions(*order, id_col)


def pick_sort_attribute(attributes: Sequence[str], seed: str) -> str:
    """The attribute an owner sorts on, derived from its seed."""
    import hashlib

    h = int(hashlib.sha256(seed.encode("utf-8")).hexdigest()[:8], 16)
    return list(attributes)[h % len(attributes)]
