"""Small column helpers shared by the text jobs that run in the JVM only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space as the word rules here take it: space, tab and the line breaks.
SPACE = r"[\x20\x09-\x0D]"


def other_columns(df: DataFrame, *names: str) -> list[str]:
    """The columns of ``df`` that have none of these names; like Spark, it takes letter case as no difference."""
    taken = {n.lower() for n in names}
    return [c for c in df.columns if c.lower() not in taken]


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` reads it for every element of an array."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def located(text: Column, pattern: str, group: int = 0) -> Column:
    """Matches of ``pattern``, leftmost first: ``array<struct<start, end, value>>`` in characters.

    ``value`` is the group's text; ``end`` is exclusive.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    lengths = let(
        matches,
        lambda m: F.zip_with(
            F.slice(F.split(text, pattern, -1), F.lit(1), F.size(m)),
            m,
            lambda before, match: F.struct(F.length(before).alias("gap"), F.length(match).alias("size")),
        ),
    )
    walked = F.aggregate(
        lengths,
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("found")),
        lambda acc, x: F.struct(
            (acc["at"] + x["gap"] + x["size"]).alias("at"),
            F.concat(
                acc["found"],
                F.array(F.struct((acc["at"] + x["gap"]).alias("start"), (acc["at"] + x["gap"] + x["size"]).alias("end"))),
            ).alias("found"),
        ),
        lambda acc: acc["found"],
    )
    found = F.zip_with(
        walked, values, lambda p, v: F.struct(p["start"].alias("start"), p["end"].alias("end"), v.alias("value"))
    )
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    return F.when(F.rlike(text, F.lit(pattern)), found).otherwise(none)
