"""An owner's view of the linked pairs: which of its own rows were matched."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veilink import DECOY_ID, ID_COLUMN
from veilink.operators.cleaning import drop_decoys
from veilink.operators.repeats import repeat_rows


def linked_ids(pairs: DataFrame, side: str, id_col: str = ID_COLUMN) -> DataFrame:
    """Distinct IDs of one side ('id_a' or 'id_b') of the pairs, under ``id_col``."""
    return pairs.select(F.col(side).alias(id_col)).where(F.col(id_col).isNotNull()).distinct()


def matched_records(own: DataFrame, pairs: DataFrame, side: str, id_col: str = ID_COLUMN) -> DataFrame:
    """Own rows whose ID occurs on ``side`` of some pair, each as often as it is stored.

    A left semi join: the owner's rows are never multiplied by the number of
    pairs.  Decoys are removed from both inputs first, since all decoys share
    one ID and would otherwise match each other.
    """
    ids = linked_ids(drop_decoys(pairs.select(F.col(side).alias(id_col)), id_col), id_col, id_col)
    return drop_decoys(own, id_col).join(ids, id_col, "left_semi").select(own.columns)


def reconcile_left(own: DataFrame, pairs: DataFrame, side: str, id_col: str = ID_COLUMN) -> DataFrame:
    """Each own row repeated max(1, k) times, k = pairs whose ``side`` ID is its ID.

    The pairs are first reduced to (ID, k), so the join is one-to-one on the
    ID and the repeats are produced next to the owner's row.  All decoys
    share one ID, which would send every decoy row to one task; those rows
    (and null IDs, which match nothing) instead meet the at most one count
    row of the decoy ID through a broadcast.
    """
    counts = (
        pairs.select(F.col(side).alias("_id"))
        .where(F.col("_id").isNotNull())
        .groupBy("_id")
        .agg(F.count(F.lit(1)).alias("_k"))
    )
    hot = F.col(id_col).isNull() | (F.col(id_col) == F.lit(DECOY_ID))
    cold_rows = own.where(~hot).join(counts, F.col(id_col) == counts["_id"], "left")
    decoy_count = F.broadcast(counts.where(F.col("_id") == F.lit(DECOY_ID)))
    hot_rows = own.where(hot).join(decoy_count, F.col(id_col) == decoy_count["_id"], "left")
    times = F.greatest(F.lit(1), F.coalesce(F.col("_k"), F.lit(0)))

    def expand(df: DataFrame) -> DataFrame:
        return repeat_rows(df.select(*[F.col(f"`{c}`") for c in own.columns], times.alias("_times")), "_times")

    return expand(cold_rows).unionByName(expand(hot_rows))
