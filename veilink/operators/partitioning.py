"""People parted into groups by their codes until no group can be parted without falling below a least size.

A group is cut at a code of one attribute: codes up to it on one side, larger
ones on the other.  Among the cuts that leave both sides large enough, the most
even one is made.  Rows are distinct combinations of codes with their number of
people.  Groups of many combinations are cut by Spark, all of them in one step;
smaller ones are finished by one task each.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from veilink.operators.ranking import unpivot_values
from veilink.sources.storage import stored

# Combinations of codes that one task parts on its own.
TASK_ROWS = 100_000


def even_cut(codes: np.ndarray, people: np.ndarray, least: int) -> tuple[int, int] | None:
    """(column, code) of the most even cut with ``least`` people on both sides; ties: earlier column, then smaller code."""
    total, best, found = people.sum(), None, None
    for column in range(codes.shape[1]):
        order = np.argsort(codes[:, column], kind="stable")
        values = codes[order, column]
        last = np.flatnonzero(values[1:] != values[:-1])
        below = np.cumsum(people[order])[last]
        allowed = (below >= least) & (total - below >= least)
        if not allowed.any():
            continue
        last, uneven = last[allowed], np.abs(total - 2 * below[allowed])
        at = int(np.argmin(uneven))
        if best is None or uneven[at] < best:
            best, found = uneven[at], (column, values[last[at]])
    return found


def parted(codes: np.ndarray, people: np.ndarray, least: int) -> list[np.ndarray]:
    """Row numbers of each final group."""
    final, waiting = [], [np.arange(len(people))]
    while waiting:
        rows = waiting.pop()
        cut = even_cut(codes[rows], people[rows], least)
        if cut is None:
            final.append(rows)
            continue
        low = codes[rows, cut[0]] <= cut[1]
        waiting += [rows[low], rows[~low]]
    return final


def _cut_large_groups(rows: DataFrame, large: DataFrame, attributes: Sequence[str], least: int) -> DataFrame:
    """``rows`` with each group of ``large`` cut in two; a side is a letter at the end of the group's name."""
    places = F.create_map(*(F.lit(x) for i, a in enumerate(attributes) for x in (a, i)))
    # Few groups are large, so every task gets their list.  Rows dealt by their group would all meet in one task.
    cells = unpivot_values(rows.join(F.broadcast(large), "group", "left_semi"), attributes, ["group", "people"])
    counts = cells.groupBy("group", "attribute", "value").agg(F.sum("people").alias("people"))
    # A window sees the distinct codes of one attribute, never the people.
    of = Window.partitionBy("group", "attribute")
    below, total = F.sum("people").over(of.orderBy("value")), F.sum("people").over(of)
    sides = counts.select("group", F.element_at(places, F.col("attribute")).alias("column"), "value", below.alias("below"), total.alias("total"))
    allowed = sides.where((F.col("below") >= least) & (F.col("total") - F.col("below") >= least))
    cut = F.min(F.struct(F.abs(F.col("total") - 2 * F.col("below")).alias("uneven"), "column", "value")).alias("cut")
    cuts = allowed.groupBy("group").agg(cut)
    own = F.get(F.array(*attributes), F.col("cut")["column"])
    side = F.when(F.col("cut").isNull(), "").when(own <= F.col("cut")["value"], "l").otherwise("r")
    return rows.join(F.broadcast(cuts), "group", "left").select(F.concat("group", side).alias("group"), *attributes, "people")


def _finish(attributes: Sequence[str], least: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def finish(group: pd.DataFrame) -> pd.DataFrame:
        names = [np.unique(group[a].to_numpy(dtype=object), return_inverse=True) for a in attributes]
        codes = np.column_stack([numbers for _, numbers in names])
        people = group["people"].to_numpy()
        final = parted(codes, people, least)
        found = {}
        for i, a in enumerate(attributes):
            found[f"{a}_min"] = [names[i][0][codes[rows, i].min()] for rows in final]
            found[f"{a}_max"] = [names[i][0][codes[rows, i].max()] for rows in final]
        return pd.DataFrame(found | {"people": [people[rows].sum() for rows in final]})

    return finish


def part_people(people: DataFrame, attributes: Sequence[str], least: int, task_rows: int = TASK_ROWS) -> DataFrame:
    """One row per final group: each attribute's smallest and largest code (``_min``, ``_max``) and ``people``.

    ``people`` has one row per person, without nulls in ``attributes``.  Codes
    compare by code point.  Fewer than ``least`` people in all give no rows.
    ``task_rows`` changes where the work is done, not the result.
    """
    # With many more combinations than this, some attribute always has a cut, so the steps below come to an end.
    task_rows = max(task_rows, 2 * least * len(attributes))
    rows = people.groupBy(*attributes).agg(F.count(F.lit(1)).alias("people")).select(F.lit("g").alias("group"), *attributes, "people")
    rows = stored(rows, "groups")
    while True:
        large = rows.groupBy("group").count().where(F.col("count") > task_rows).select("group")
        if large.isEmpty():
            break
        rows = stored(_cut_large_groups(rows, large, attributes, least), "groups")
    schema = ", ".join(f"{a}_min string, {a}_max string" for a in attributes) + ", people long"
    return rows.groupBy("group").applyInPandas(_finish(attributes, least), schema).where(F.col("people") >= least)
