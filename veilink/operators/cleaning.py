"""Row filters and projections applied before encoding."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veilink import DECOY_ID, ID_COLUMN


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null in any of ``columns`` (all by default).

    Empty strings, blanks and 'NA' are values, not nulls.  Repeated rows stay.
    """
    return df.dropna(how="any", subset=list(columns) if columns is not None else None)


def is_complete(df: DataFrame, columns: Sequence[str]) -> Column:
    """True for the rows that :func:`drop_incomplete` keeps, where these are counted and not dropped."""
    numbers = {c for c, kind in df.dtypes if kind in ("float", "double")}
    return reduce(and_, (F.col(c).isNotNull() & ~F.isnan(c) if c in numbers else F.col(c).isNotNull() for c in columns))


def check_columns(df: DataFrame, id_col: str, attributes: Sequence[str] | None) -> list[str]:
    """Validate an ID column and an attribute selection; return the attributes.

    ``None`` or an empty selection means every column but the ID (and the
    row-number column some uploads carry).  Unknown names, repeats of the ID or
    an unknown ID column raise ``ValueError``.
    """
    if id_col not in df.columns:
        raise ValueError(f"unknown ID column {id_col!r}")
    if not attributes:
        return [c for c in df.columns if c not in (id_col, "_c0")]
    unknown = [c for c in attributes if c not in df.columns]
    if unknown:
        raise ValueError(f"unknown attribute columns {unknown}")
    if id_col in attributes:
        raise ValueError("the ID column cannot be an attribute")
    return list(dict.fromkeys(attributes))


def select_attributes(
    df: DataFrame, id_col: str = ID_COLUMN, attributes: Sequence[str] | None = None
) -> DataFrame:
    """Keep the ID and the ticked attributes, then drop rows with a null in them.

    A null in a column that was not selected does not drop the row.
    """
    attrs = check_columns(df, id_col, attributes)
    return drop_incomplete(df.select(id_col, *attrs))


def drop_decoys(df: DataFrame, id_col: str = ID_COLUMN) -> DataFrame:
    """Rows whose ID is not null and differs from the decoy ID, case-sensitively."""
    return df.where(F.col(id_col) != F.lit(DECOY_ID))
