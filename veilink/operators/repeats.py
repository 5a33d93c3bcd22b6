"""Rows that stand for several identical rows, expanded back into copies.

Joins here run on rows reduced to (key, ID) -> count, so a group of copies
is one row while it moves.  The copies are produced at the end, next to the
data, in chunks of at most ``REPEAT_CHUNK``: a row standing for billions of
copies never builds one huge array and never overflows an int.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Copies produced per generated array.
REPEAT_CHUNK = 1024


def repeat_rows(df: DataFrame, times: str) -> DataFrame:
    """Each row of ``df`` as often as its column ``times`` says, without that column.

    Rows whose count is 0 or null give no row.
    """
    rest = [F.col(f"`{c}`") for c in df.columns if c != times]
    counted = df.select(*rest, F.col(f"`{times}`").cast("bigint").alias("_t")).where(F.col("_t") > 0)
    chunks = counted.select(
        *rest, "_t", F.explode(F.sequence(F.lit(0).cast("bigint"), F.expr(f"(_t - 1) div {REPEAT_CHUNK}"))).alias("_k")
    )
    size = F.least(F.lit(REPEAT_CHUNK).cast("bigint"), F.col("_t") - F.col("_k") * F.lit(REPEAT_CHUNK)).cast("int")
    return chunks.select(*rest, F.explode(F.array_repeat(F.lit(0), size)).alias("_r")).drop("_r")
