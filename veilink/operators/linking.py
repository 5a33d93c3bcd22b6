"""Equi-joins of two encoded tables, and pair counts that never list pairs.

Pairs are (row of A, row of B) with every key present and equal; a key held
by m rows of A and n rows of B gives m*n pairs.

Both sides are first reduced to (key, ID) -> rows.  Map-side partial
aggregation collapses repeated rows before the shuffle, so a hot group of
identical rows (all decoys of one code, or an uploaded file repeated) is one
row in the join rather than a hot partition; the join is then on distinct
(key, ID) combinations and the m*n repeats are restored locally afterwards.
Skew that remains (many distinct IDs on one key) is split by adaptive query
execution's skew-join handling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veilink import DECOY_ID, ID_COLUMN, ROW_NUMBER_COLUMN
from veilink.functions import is_digest, packed_digest, unpacked_digest
from veilink.operators.repeats import repeat_rows


def all_present(columns: Sequence[str]) -> Column:
    """True when none of ``columns`` is null."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def key_counts(df: DataFrame, keys: Sequence[str], extra: Sequence[str] = (), name: str = "rows") -> DataFrame:
    """Rows per key (and per ``extra`` columns), for rows with every key present."""
    return df.where(all_present(keys)).groupBy(*keys, *extra).agg(F.count(F.lit(1)).alias(name))


def digests_key(columns: Sequence[str]) -> Column:
    """32 bytes that stand for the values of all ``columns``, none of them null: the SHA-256 of the values with their lengths.

    Rows meet on it instead of on one 64-character digest for each attribute.
    """
    values = F.concat(*(F.concat(F.length(c).cast("string"), F.lit(":"), F.col(c)) for c in columns))
    # Never null, which spares a join the filter that would make the key twice.
    return F.coalesce(F.unhex(F.sha2(values, 256)), F.lit("").cast("binary"))


def default_keys(df: DataFrame, id_col: str) -> list[str]:
    """Every column except the ID and the row-number column."""
    return [c for c in df.columns if c not in (id_col, ROW_NUMBER_COLUMN)]


def link_join(
    a: DataFrame,
    b: DataFrame,
    keys: Sequence[str] | None = None,
    id_col: str = ID_COLUMN,
    id_col_b: str | None = None,
    keep_keys: bool = True,
    short_keys: bool = False,
    unique_ids: bool = False,
) -> DataFrame:
    """Inner equi-join on every key, keeping both IDs: (id_a, id_b, keys...).

    Nulls never match, decoys take part like any other row, and repeats
    multiply.  The row-number column is never a key.  Keys are taken to be
    digests, for which a shorter common key travels; with ``short_keys``, for
    instance phonetic codes, they travel themselves.  With ``unique_ids`` each
    ID is known to stand on one row of its table, so no rows are reduced.
    """
    id_col_b = id_col_b or id_col
    keys = list(keys) if keys is not None else default_keys(a, id_col)
    if short_keys:
        meet, kept = keys, []
    else:
        meet, kept = ["_key"], keys if keep_keys else []
        a, b = (side.where(all_present(keys)).withColumn("_key", digests_key(keys)) for side in (a, b))
        a = a.select(id_col, "_key", *(packed_digest(k).alias(k) for k in kept))
    out = ["id_a", "id_b", *(F.col(k) if short_keys else unpacked_digest(k).alias(k) for k in (keys if keep_keys else []))]
    if unique_ids:
        a, b = a.select(F.col(id_col).alias("id_a"), *meet, *kept), b.select(F.col(id_col_b).alias("id_b"), *meet)
        return a.join(b, meet).select(*out)
    ka = key_counts(a, meet, [id_col, *kept], "m").withColumnRenamed(id_col, "id_a")
    kb = key_counts(b, meet, [id_col_b], "n").withColumnRenamed(id_col_b, "id_b")
    joined = ka.join(kb, meet, "inner")
    # Restore the m*n repeats next to the data; most keys have m*n = 1.
    return repeat_rows(joined.select(*out, (F.col("m") * F.col("n")).alias("_times")), "_times")


def drop_decoy_pairs(pairs: DataFrame) -> DataFrame:
    """Pairs where neither ID is the decoy ID (null IDs are dropped too)."""
    return pairs.where((F.col("id_a") != F.lit(DECOY_ID)) & (F.col("id_b") != F.lit(DECOY_ID)))


def pair_count(
    a: DataFrame,
    b: DataFrame,
    keys: Sequence[str],
    by_a: Sequence[str] = (),
) -> DataFrame:
    """Pairs per key without listing them: (keys..., by_a..., pairs).

    ``by_a`` are columns that also take part in the equality (for instance the
    ID, to count true matches).
    """
    ka = key_counts(a, [*keys, *by_a], (), "m")
    kb = key_counts(b, [*keys, *by_a], (), "n")
    return ka.join(kb, [*keys, *by_a], "inner").select(
        *keys, *by_a, (F.col("m") * F.col("n")).alias("pairs"), "m", "n"
    )


def party_projection(pairs: DataFrame, id_col: str = ID_COLUMN, party: str | None = None) -> DataFrame:
    """Each owner's view of linked pairs: its own ID under the ID name, plus keys.

    With ``party`` 'A' or 'B' the view of that owner alone; without, both views
    in one pass, tagged by a ``party`` column (two rows per pair).
    """
    keys = [c for c in pairs.columns if c not in ("id_a", "id_b")]
    if party is not None:
        own = {"A": "id_a", "B": "id_b"}[party.upper()]
        return pairs.select(F.col(own).alias(id_col), *keys)
    both = F.array(
        F.struct(F.lit("A").alias("party"), F.col("id_a").alias(id_col)),
        F.struct(F.lit("B").alias("party"), F.col("id_b").alias(id_col)),
    )
    return pairs.select(F.inline(both), *keys).select("party", id_col, *keys)


def id_column_profile(df: DataFrame) -> DataFrame:
    """Per column other than the row number: non-null and digest-like values.

    One aggregation over all rows; ``candidate`` marks columns holding some
    value that is not a digest, which is what the clear ID column does.
    """
    cols = [c for c in df.columns if c != ROW_NUMBER_COLUMN]
    aggs = []
    for c in cols:
        aggs.append(F.count(F.col(f"`{c}`")).alias(f"n{len(aggs)}"))
        aggs.append(F.count_if(is_digest(F.col(f"`{c}`"))).alias(f"n{len(aggs)}"))
    one = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"n{2 * i}").alias("non_null"),
                F.col(f"n{2 * i + 1}").alias("digest_like"),
            )
            for i, c in enumerate(cols)
        ]
    )
    return one.select(F.inline(rows)).withColumn("candidate", F.col("digest_like") < F.col("non_null"))


def infer_id_column(df: DataFrame, id_col: str | None = None) -> str:
    """The ID column: the given one, or the single column that is not all digests.

    Checks every row (one aggregation, one small row to the Spark driver) and
    raises ``ValueError`` unless exactly one column qualifies.
    """
    if id_col is not None:
        if id_col not in df.columns:
            raise ValueError(f"unknown ID column {id_col!r}")
        return id_col
    found = [r["column_name"] for r in id_column_profile(df).where("candidate").collect()]
    if len(found) != 1:
        raise ValueError(f"cannot infer the ID column: candidates {found}")
    return found[0]
