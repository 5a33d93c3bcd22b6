"""Sizing a link before running it: pairs per key set, hot keys, block sizes.

Nothing here lists pairs.  Each side is reduced to key -> rows with partial
aggregation, and pair counts are sums of m*n over a one-to-one join of the
two reductions, so a key held by a third of all rows costs one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilink import ATTRIBUTES, DECOY_ID, ID_COLUMN
from veilink.operators.linking import all_present, key_counts
from veilink.sources.tables import load_table

QUANTILES = (0.5, 0.9, 0.99, 0.999)


def key_sets(attributes: Sequence[str] = ATTRIBUTES) -> list[tuple[str, tuple[str, ...]]]:
    """Each attribute alone, and all of them (named 'all')."""
    return [(a, (a,)) for a in attributes] + [("all", tuple(attributes))]


def _keyed(df: DataFrame, sets, fingerprint: bool) -> DataFrame:
    """One row per (row, key set) whose key columns are all present."""
    variants = []
    for name, cols in sets:
        key = F.array(*[F.col(c) for c in cols])
        key = F.xxhash64(key).cast("string") if fingerprint else key
        variants.append(F.when(all_present(cols), F.struct(F.lit(name).alias("key_set"), key.alias("key"))))
    return df.select(F.inline(F.filter(F.array(*variants), lambda x: x.isNotNull())))


def _block_pairs(a: DataFrame, b: DataFrame, sets, fingerprint: bool) -> DataFrame:
    ka = _keyed(a, sets, fingerprint).groupBy("key_set", "key").agg(F.count(F.lit(1)).alias("m"))
    kb = _keyed(b, sets, fingerprint).groupBy("key_set", "key").agg(F.count(F.lit(1)).alias("n"))
    return ka.join(kb, ["key_set", "key"]).select("key_set", (F.col("m") * F.col("n")).alias("p"))


def exact_pair_counts(a: DataFrame, b: DataFrame, attributes: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """Per key set: pairs, keys present on both sides, largest block's pairs."""
    sets = key_sets(attributes)
    per = _block_pairs(a, b, sets, False).groupBy("key_set").agg(
        F.sum("p").alias("pairs"), F.count(F.lit(1)).alias("keys_in_both"), F.max("p").alias("max_block_pairs")
    )
    names = a.sparkSession.createDataFrame([(n,) for n, _ in sets], "key_set string")
    return F.broadcast(names).join(per, "key_set", "left").select(
        "key_set", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("pairs", "keys_in_both", "max_block_pairs")]
    )


def approx_pair_counts(a: DataFrame, b: DataFrame, attributes: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """Per key set: pairs counted on 64-bit fingerprints of the keys.

    Shuffles 8 bytes per key instead of up to six 64-character digests.  The
    count differs from the exact one only when two different keys share a
    fingerprint, which for n keys happens with probability about n^2 / 2^64.
    """
    sets = key_sets(attributes)
    per = _block_pairs(a, b, sets, True).groupBy("key_set").agg(F.sum("p").alias("pairs_estimate"))
    names = a.sparkSession.createDataFrame([(n,) for n, _ in sets], "key_set string")
    return F.broadcast(names).join(per, "key_set", "left").select(
        "key_set", F.coalesce(F.col("pairs_estimate"), F.lit(0)).cast("double").alias("pairs_estimate")
    )


def link_fanout(a: DataFrame, b: DataFrame, attributes: Sequence[str] = ATTRIBUTES, id_col: str = ID_COLUMN) -> DataFrame:
    """Keys on both sides with more than one pair: rows per side, pairs, decoy rows."""
    def side(df: DataFrame, rows: str, decoys: str) -> DataFrame:
        return df.where(all_present(attributes)).groupBy(*attributes).agg(
            F.count(F.lit(1)).alias(rows), F.count_if(F.col(id_col) == F.lit(DECOY_ID)).alias(decoys)
        )

    j = side(a, "rows_a", "da").join(side(b, "rows_b", "db"), list(attributes))
    return j.where(F.col("rows_a") * F.col("rows_b") > 1).select(
        *attributes, F.col("rows_a").cast("bigint"), F.col("rows_b").cast("bigint"),
        (F.col("rows_a") * F.col("rows_b")).cast("bigint").alias("pairs"), (F.col("da") + F.col("db")).cast("bigint").alias("decoy_rows"),
    )


def block_size_quantiles(df: DataFrame, column: str = "last_name", quantiles: Sequence[float] = QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of block sizes (rows per non-null value) and the exact largest block.

    ``percentile_approx`` merges per-task sketches; its rank error is at most
    1/accuracy of the number of blocks, and it returns an actual block size.
    """
    sizes = key_counts(df, [column], (), "size")
    one = sizes.agg(
        F.percentile_approx("size", list(quantiles), accuracy).alias("qs"), F.max("size").alias("max_size")
    )
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return one.select(F.inline(F.arrays_zip(qs.alias("q"), F.col("qs").alias("block_size"))), "max_size").select(
        F.col("q").cast("double"), F.col("block_size").cast("bigint"), F.col("max_size").cast("bigint")
    )


def approx_shared_ids(a: DataFrame, b: DataFrame, id_col: str = ID_COLUMN) -> DataFrame:
    """Distinct real IDs per side and IDs in both, without a join.

    Both sides' IDs are reduced to 64-bit hashes with the sides they occur on.
    Repeats collapse before the shuffle, and the counts are off only where
    two IDs share a hash, so small overlaps of large sides are right too.
    """

    def hashes(df: DataFrame, side: int) -> DataFrame:
        real = df.where(F.col(id_col) != F.lit(DECOY_ID))
        return real.select(F.xxhash64(id_col).alias("h"), F.lit(side == 0).alias("in_a"), F.lit(side == 1).alias("in_b"))

    seen = hashes(a, 0).unionByName(hashes(b, 1)).groupBy("h").agg(F.max("in_a").alias("in_a"), F.max("in_b").alias("in_b"))
    counts = {"ids_a_estimate": F.col("in_a"), "ids_b_estimate": F.col("in_b"), "shared_estimate": F.col("in_a") & F.col("in_b")}
    return seen.agg(*(F.count_if(c).cast("double").alias(n) for n, c in counts.items()))


# ---------------------------------------------------------------- runs


def _received(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, folder, "received_a"), load_table(spark, folder, "received_b")


def run_exact_pair_count(spark: SparkSession, folder: str) -> DataFrame:
    return exact_pair_counts(*_received(spark, folder))


def run_approx_pair_count(spark: SparkSession, folder: str) -> DataFrame:
    return approx_pair_counts(*_received(spark, folder))


def run_link_fanout_by_key(spark: SparkSession, folder: str) -> DataFrame:
    return link_fanout(*_received(spark, folder))


def run_approx_block_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return block_size_quantiles(_received(spark, folder)[0])


def run_approx_shared_ids(spark: SparkSession, folder: str) -> DataFrame:
    return approx_shared_ids(*_received(spark, folder))


# ---------------------------------------------------------------- reference SQL


def _pairs_sql(name: str, cols: Sequence[str]) -> str:
    keep = " AND ".join(f"{c} IS NOT NULL" for c in cols)
    key = ", ".join(cols)
    return (
        f"SELECT '{name}' AS key_set, coalesce(sum(m * n), 0) AS pairs, count(*) AS keys_in_both, coalesce(max(m * n), 0) AS max_block_pairs "
        f"FROM (SELECT {key}, count(*) AS m FROM received_a WHERE {keep} GROUP BY ALL) JOIN "
        f"(SELECT {key}, count(*) AS n FROM received_b WHERE {keep} GROUP BY ALL) USING ({key})"
    )


EXACT_PAIR_COUNT_SQL = " UNION ALL ".join(_pairs_sql(n, c) for n, c in key_sets())
APPROX_PAIR_COUNT_SQL = f"SELECT key_set, CAST(pairs AS DOUBLE) AS pairs_estimate FROM ({EXACT_PAIR_COUNT_SQL})"
_KEYS = ", ".join(ATTRIBUTES)
_PRESENT = " AND ".join(f"{c} IS NOT NULL" for c in ATTRIBUTES)
LINK_FANOUT_BY_KEY_SQL = (
    f"SELECT {_KEYS}, rows_a, rows_b, rows_a * rows_b AS pairs, da + db AS decoy_rows FROM "
    f"(SELECT {_KEYS}, count(*) AS rows_a, count(*) FILTER (WHERE NCID = 'Fake Index') AS da FROM received_a WHERE {_PRESENT} GROUP BY ALL) "
    f"JOIN (SELECT {_KEYS}, count(*) AS rows_b, count(*) FILTER (WHERE NCID = 'Fake Index') AS db FROM received_b WHERE {_PRESENT} GROUP BY ALL) "
    f"USING ({_KEYS}) WHERE rows_a * rows_b > 1"
)
APPROX_SHARED_IDS_SQL = (
    "SELECT CAST((SELECT count(DISTINCT NCID) FROM received_a WHERE NCID <> 'Fake Index') AS DOUBLE) AS ids_a_estimate, "
    "CAST((SELECT count(DISTINCT NCID) FROM received_b WHERE NCID <> 'Fake Index') AS DOUBLE) AS ids_b_estimate, "
    "CAST((SELECT count(*) FROM (SELECT DISTINCT NCID FROM received_a WHERE NCID <> 'Fake Index' INTERSECT "
    "SELECT DISTINCT NCID FROM received_b WHERE NCID <> 'Fake Index')) AS DOUBLE) AS shared_estimate"
)
