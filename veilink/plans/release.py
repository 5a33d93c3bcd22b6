"""A register published as ranges of codes in which nobody stands alone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilink import ATTRIBUTES, ID_COLUMN
from veilink.operators.partitioning import TASK_ROWS, part_people
from veilink.plans.link import register_codes
from veilink.sources.tables import load_table

#: People that must be alike in what is published.
LEAST_PEOPLE = 5


def k_anonymous_release(
    register: DataFrame,
    least: int = LEAST_PEOPLE,
    attributes: Sequence[str] = ATTRIBUTES,
    id_col: str = ID_COLUMN,
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Groups of ``least`` people or more of a clear register, as ranges of phonetic codes that cannot be made finer.

    Each ID is one person, with the smallest of its complete rows by codes in
    the order of ``attributes``.
    """
    own = F.min(F.struct(*attributes)).alias("codes")
    people = register_codes(register, attributes, id_col).groupBy(id_col).agg(own).select("codes.*")
    return part_people(people, attributes, least, task_rows)


def run_k_anonymous_release(spark: SparkSession, folder: str) -> DataFrame:
    """Owner A's people in groups of five or more."""
    return k_anonymous_release(load_table(spark, folder, "register_a"))
