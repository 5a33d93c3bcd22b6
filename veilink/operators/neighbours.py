"""Rows that stand close to each other in a global order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from veilink.operators.ordering import with_positions

#: Places compared by one task at a time.
SECTION = 50_000


def with_rows_before(
    df: DataFrame, order: Sequence[str], reach: int, name: str = "before", section: int = SECTION, keep: Sequence[Column | str] | None = None
) -> DataFrame:
    """``df`` with the up to ``reach`` rows right before each row in ascending ``order``, as an array of structs.

    The order is cut into sections that tasks handle apart.  The last rows of
    a section are copied to the next one, so that the cuts change nothing.
    ``keep`` are the columns of the result and of the structs, all of ``df``
    if not given; columns that only give the order need not travel on.
    """
    if not 0 < reach <= section:
        raise ValueError(f"rows reach at least 1 and at most {section} places back")
    placed = with_positions(df, order, "_place", keep=keep)
    columns = placed.columns[1:]
    placed = placed.withColumn("_section", F.expr(f"_place div {section}"))
    copied = F.col("_place") % section >= section - reach
    sections = F.when(copied, F.array("_section", F.col("_section") + 1)).otherwise(F.array("_section"))
    dealt = placed.withColumn("_copy", F.explode(sections))
    window = Window.partitionBy("_copy").orderBy("_place").rowsBetween(-reach, -1)
    found = dealt.withColumn(name, F.collect_list(F.struct(*columns)).over(window))
    return found.where(F.col("_copy") == F.col("_section")).select(*columns, name)
