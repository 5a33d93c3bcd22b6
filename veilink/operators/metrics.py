"""Linkage quality for owners who share IDs for the same people.

All counts come from per-key aggregates of the two inputs, so no pair is
ever listed: pairs = sum(m*n) over keys and true positives = sum(m*n) over
(key, ID) with the ID on both sides and not the decoy ID.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veilink import DECOY_ID, ID_COLUMN
from veilink.operators.linking import all_present, digests_key

METRIC_COLUMNS = ["size", "total_matches", "TP", "FP", "precision", "recall", "noise", "prediction"]


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double, null when den is 0 or null."""
    return F.try_divide(num.cast("double"), F.when(den != 0, den.cast("double")))


def shared_id_count(a: DataFrame, b: DataFrame, id_col: str = ID_COLUMN) -> DataFrame:
    """One row ``true``: distinct non-null IDs, other than the decoy ID, in both."""
    ia = a.select(id_col).where(F.col(id_col) != F.lit(DECOY_ID)).distinct()
    ib = b.select(id_col).where(F.col(id_col) != F.lit(DECOY_ID)).distinct()
    return ia.join(ib, id_col, "inner").agg(F.count(F.lit(1)).alias("true"))


def pair_totals(a: DataFrame, b: DataFrame, keys: Sequence[str], id_col: str = ID_COLUMN) -> DataFrame:
    """One row: total pairs and true-positive pairs on ``keys``, never listing pairs.

    Both tables are reduced once, together, to (keys, ID) -> rows of each side;
    the true pairs are products of those counts and all pairs products of
    their sums per key.
    """

    def side(df: DataFrame, m: int, n: int) -> DataFrame:
        return df.where(all_present(keys)).select(digests_key(keys).alias("_key"), id_col, F.lit(m).alias("m"), F.lit(n).alias("n"))

    per_id = side(a, 1, 0).unionByName(side(b, 0, 1)).groupBy("_key", id_col).agg(F.sum("m").alias("m"), F.sum("n").alias("n"))
    true = F.when(F.col(id_col) != F.lit(DECOY_ID), F.col("m") * F.col("n")).otherwise(0)
    per_key = per_id.groupBy("_key").agg(F.sum("m").alias("m"), F.sum("n").alias("n"), F.sum(true).alias("true"))
    total = F.sum(F.col("m") * F.col("n"))
    return per_key.agg(F.coalesce(total, F.lit(0)).alias("total_matches"), F.coalesce(F.sum("true"), F.lit(0)).alias("TP"))


def linkage_metrics(
    a: DataFrame,
    b: DataFrame,
    keys: Sequence[str],
    id_col: str = ID_COLUMN,
    size: Column | int | None = None,
    true_ids: DataFrame | int | None = None,
    noise: int | None = None,
    prediction: float | None = None,
) -> DataFrame:
    """One metrics row for the link of ``a`` and ``b`` on ``keys``, decoys included.

    size defaults to the rows of ``a``; ``true_ids`` (a number, or one row with
    the column ``true``) defaults to the IDs shared by the two inputs.  The one-row
    inputs enter as scalar subqueries, so nothing is joined without a key.
    """
    totals = pair_totals(a, b, keys, id_col)
    true_ids = true_ids if true_ids is not None else shared_id_count(a, b, id_col)
    size_col = a.agg(F.count(F.lit(1))).scalar() if size is None else F.lit(size)
    true = F.lit(true_ids) if isinstance(true_ids, int) else true_ids.select("true").scalar()
    one = totals.select("total_matches", "TP", size_col.alias("size"), true.alias("true"))
    return one.select(
        F.col("size").cast("bigint").alias("size"),
        F.col("total_matches").cast("bigint").alias("total_matches"),
        F.col("TP").cast("bigint").alias("TP"),
        (F.col("total_matches") - F.col("TP")).cast("bigint").alias("FP"),
        ratio(F.col("TP"), F.col("total_matches")).alias("precision"),
        ratio(F.col("TP"), F.col("true")).alias("recall"),
        F.lit(noise).cast("bigint").alias("noise"),
        F.lit(prediction).cast("double").alias("prediction"),
    )
