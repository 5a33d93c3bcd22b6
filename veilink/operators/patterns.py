"""Agreement patterns of candidate pairs, counted without listing the pairs.

For blocking columns B and compared columns C, a candidate pair agrees on B
and has an agreement pattern S (the subset of C on which it agrees).  With
N(T) = pairs agreeing on B and on every column of T, a sum of m*n over the
values of (B, T) with their m rows of one side and n of the other, the exact count of pairs with pattern
S is E(S) = sum over T containing S of (-1)^(|T|-|S|) N(T).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veilink.functions import code_number
from veilink.sources.storage import stored

# Rows that one task counts under all masks.
TASK_ROWS = 1_000_000


def count_subsets(group: np.ndarray, codes: np.ndarray, m: np.ndarray, n: np.ndarray, first: int = 0, mask: int = 0) -> dict[int, int]:
    """Pairs by mask, for ``mask`` and every larger one with columns of ``codes`` from ``first`` on.

    A pair has the same number in ``group`` and the same codes in the mask's
    columns; a row stands for ``m`` rows of one side and ``n`` of the other.
    """
    order = np.argsort(group)
    group = group[order]
    starts = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    ms, ns = np.add.reduceat(m[order], starts), np.add.reduceat(n[order], starts)
    found = {mask: int((ms * ns).sum())}
    # A group of one side only has no pairs, and neither has any part of it.
    both = np.repeat((ms > 0) & (ns > 0), np.diff(np.append(starts, len(group))))
    rows = order[both]
    if len(rows) and first < codes.shape[1]:
        group, codes, m, n = group[both], codes[rows], m[rows], n[rows]
        for i in range(first, codes.shape[1]):
            found |= count_subsets(_parts(group, codes[:, i]), codes, m, n, i + 1, mask | 1 << i)
    return found


def _parts(group: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Numbers that are equal where both ``group`` and ``codes`` are, and small enough to be parted again."""
    both = group * (int(codes.max()) + 1) + codes
    return both if both.max() < 1 << 31 else np.unique(both, return_inverse=True)[1]


def _count_moved(block: Sequence[str], compare: Sequence[str]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = pd.concat(list(batches) or [pd.DataFrame({"leading": []})])
        for leading, rows in table.groupby("leading"):
            rest = compare[leading + 1 :]
            group = np.zeros(len(rows), dtype=np.int64)
            for c in (*block, compare[leading]):
                group = _parts(group, np.unique(rows[c], return_inverse=True)[1])
            codes = np.column_stack([np.zeros(len(rows), dtype=np.int64), *(np.unique(rows[c], return_inverse=True)[1] for c in rest)])
            found = count_subsets(group, codes, rows["m"].to_numpy(), rows["n"].to_numpy(), 1, 1)
            yield pd.DataFrame({"mask": [k << leading for k in found], "N": list(found.values())})

    return count


def subset_pair_counts(a: DataFrame, b: DataFrame, block: Sequence[str], compare: Sequence[str]) -> DataFrame:
    """(mask, N): pairs agreeing on ``block`` and on the compared columns in ``mask``; masks without pairs are left out.

    The columns hold phonetic codes, none of them null.  Equal rows are first
    made one.  Rows then move once for each compared column, to those they
    share it with, and all masks that start with that column are counted
    where the rows are.
    """
    sides = [
        df.select(*(code_number(c).alias(c) for c in (*block, *compare)), F.lit(m).cast("bigint").alias("m"), F.lit(1 - m).cast("bigint").alias("n"))
        for df, m in ((a, 1), (b, 0))
    ]
    sums = [F.sum("m").alias("m"), F.sum("n").alias("n")]
    rows = stored(sides[0].unionByName(sides[1]).groupBy(*block, *compare).agg(*sums), "codes")
    # The number of tasks follows the rows, so that each holds about as many whatever the size of the tables.
    tasks = max(int(a.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-rows.count() * len(compare) // TASK_ROWS))
    moved = rows.select("*", F.explode(F.array(*map(F.lit, range(len(compare))))).alias("leading"))
    # Columns before the leading one are not needed, so they don't travel.
    moved = moved.select("leading", *block, *(F.when(F.col("leading") <= i, F.col(c)).otherwise(0).alias(c) for i, c in enumerate(compare)), "m", "n")
    near = moved.repartition(tasks, "leading", *block, F.get(F.array(*compare), F.col("leading")))
    counted = near.mapInPandas(_count_moved(block, compare), "mask int, N bigint")
    all_pairs = rows.groupBy(*block).agg(*sums).select(F.lit(0).alias("mask"), (F.col("m") * F.col("n")).alias("N"))
    return all_pairs.unionByName(counted).where(F.col("N") > 0).groupBy("mask").agg(F.sum("N").alias("N"))


def exact_pattern_counts(subset_counts: dict[int, int], width: int) -> dict[int, int]:
    """Inclusion-exclusion from 'agrees at least on T' to 'agrees exactly on S'."""
    out = {}
    full = (1 << width) - 1
    for s in range(1 << width):
        total = 0
        rest = full & ~s
        t = rest
        while True:
            sign = -1 if bin(t).count("1") % 2 else 1
            total += sign * subset_counts.get(s | t, 0)
            if t == 0:
                break
            t = (t - 1) & rest
        out[s] = total
    return out
