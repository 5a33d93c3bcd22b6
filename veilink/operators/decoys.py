"""Decoy rows that owners mix into their encoded tables.

A decoy has the decoy ID and, per attribute, a code drawn from a seeded hash
of (seed, row number, attribute name).  Decoys are therefore reproducible and
independent of partitioning, and the decoys for a smaller noise level are a
prefix of those for a larger one.
"""

from __future__ import annotations

import secrets
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilink import DECOY_ID, ID_COLUMN
from veilink.functions import decoy_code

MAX_NOISE = 1000
# Decoy rows generated per task; bounds the size of each generating task.
ROWS_PER_PARTITION = 2_000_000


def check_noise(noise: int | None) -> int:
    """Noise is an integer percentage in 0..1000; anything else raises."""
    if noise is None or isinstance(noise, bool) or int(noise) != noise or not 0 <= noise <= MAX_NOISE:
        raise ValueError(f"noise must be an integer percentage in 0..{MAX_NOISE}, got {noise!r}")
    return int(noise)


def decoy_budget(clean_rows: int, noise: int) -> int:
    """floor(clean_rows * noise / 100) in exact integer arithmetic."""
    return clean_rows * check_noise(noise) // 100


def budget_column(clean_rows: str, noise: str) -> F.Column:
    """Column form of :func:`decoy_budget`, for tables of noise levels."""
    return F.expr(f"(`{clean_rows}` * `{noise}`) div 100")


def fresh_seed() -> str:
    """A random seed for owners that give none; each owner must use its own."""
    return secrets.token_hex(16)


def generate_decoys(
    spark: SparkSession,
    n: int,
    seed: str,
    attributes: Sequence[str],
    id_col: str = ID_COLUMN,
    with_index: bool = False,
) -> DataFrame:
    """``n`` decoy rows: the decoy ID and one code per attribute.

    Rows come from ``spark.range``, split into tasks of at most
    ``ROWS_PER_PARTITION`` rows, so no row passes through the Spark driver.
    """
    parts = max(1, -(-n // ROWS_PER_PARTITION))
    rows = spark.range(0, n, 1, parts).withColumnRenamed("id", "i")
    cols = [F.col("i")] if with_index else []
    cols += [F.lit(DECOY_ID).alias(id_col)]
    cols += [decoy_code(F.lit(seed), F.col("i"), F.lit(a)).alias(a) for a in attributes]
    return rows.select(cols)


def inject_decoys(coded: DataFrame, decoys: DataFrame) -> DataFrame:
    """Append decoys to coded rows by column name, keeping every row."""
    return coded.unionByName(decoys.select(coded.columns))
