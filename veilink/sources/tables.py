"""Scanning registers and encoded tables with every column as text."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql import types as T

from veilink import ID_COLUMN


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def as_text(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Cast the given columns (all by default) to string, keeping names and order.

    A numeric ID becomes its decimal text; string columns are left untouched, so
    leading zeros and blanks survive.
    """
    wanted = set(df.columns if columns is None else columns)
    return df.select(
        [
            F.col(f"`{c}`").cast("string").alias(c)
            if c in wanted and not isinstance(df.schema[c].dataType, T.StringType)
            else F.col(f"`{c}`")
            for c in df.columns
        ]
    )


def _require_id(df: DataFrame, id_col: str) -> None:
    if id_col not in df.columns:
        raise ValueError(f"ID column {id_col!r} is not among the columns {df.columns}")


def read_csv_table(
    spark: SparkSession, path: str, multi_line: bool = True, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read CSV files with a header, every column as text, nothing inferred.

    An empty field is null and a quoted empty field stays ''.  With
    ``multi_line`` quoted values may span lines, and Spark then reads each
    file in one task; files known to hold no line break inside a value can
    be read with ``multi_line=False``, which splits large files over tasks.
    With ``columns`` the header is not read for the names.
    """
    reader = spark.read
    if columns is not None:
        reader = reader.schema(StructType([StructField(c, StringType()) for c in columns]))
    return (
        reader.option("header", True)
        .option("inferSchema", False)
        .option("multiLine", multi_line)
        .option("escape", '"')
        .option("nullValue", None)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_register(
    spark: SparkSession, path: str, id_col: str = ID_COLUMN, fmt: str | None = None, multi_line: bool = True
) -> DataFrame:
    """Read a person register as its owner uploaded it.

    CSV is read with an all-text schema taken from its header (see
    :func:`read_csv_table` for ``multi_line``); Parquet keeps its columns and
    any non-text column is cast to text.  Input whose header lacks the ID
    column is refused.
    """
    fmt = fmt or ("parquet" if path.rstrip("/").endswith(".parquet") else "csv")
    df = read_csv_table(spark, path, multi_line) if fmt == "csv" else spark.read.format(fmt).load(path)
    _require_id(df, id_col)
    return as_text(df)


def scan_register(df: DataFrame, id_col: str = ID_COLUMN) -> DataFrame:
    """Check and normalise an already loaded register: ID present, all text."""
    _require_id(df, id_col)
    return as_text(df)
