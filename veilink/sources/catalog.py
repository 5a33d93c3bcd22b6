"""The catalog of stored CSV files: each file with the column names of its header."""

from __future__ import annotations

import csv
from collections.abc import Iterator
from typing import IO

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Bytes read at a time while looking for the end of a first line.
CHUNK_BYTES = 16_384
BOM = "﻿"


def _header_parser():
    """Build the header parser as a closure, so Spark ships it to Python
    workers whole and they need not import this package."""
    bom = BOM
    breaks = "\ue00d\ue00a"

    def names(line: str | None) -> list[str] | None:
        if line is None:
            return None
        if line.startswith(bom):
            line = line[1:]
        if line == "":
            return []
        # Line breaks inside the line belong to its names; the CSV module would end the record there.
        csv.field_size_limit(2**31 - 1)
        record = next(csv.reader([line.replace("\r", breaks[0]).replace("\n", breaks[1])]), [])
        fields = [f.replace(breaks[0], "\r").replace(breaks[1], "\n") for f in record]
        named = [f if f != "" else f"Unnamed: {i}" for i, f in enumerate(fields)]
        seen: dict[str, int] = {}
        out = []
        for name in named:
            k = seen.get(name, 0)
            out.append(name if k == 0 else f"{name}.{k}")
            seen[name] = k + 1
        return out

    return names


header_names = _header_parser()
header_names.__doc__ = """Column names of a header line as a CSV reader shows them.

One leading byte-order mark is dropped; the line is split as one CSV record
(commas, double-quote quoting, quotes removed, no trimming); an empty line
has no names; an empty name at position i (from 0) becomes 'Unnamed: i';
repeats get '.1', '.2' ... in order of appearance.
"""


def header_columns(lines):
    """:func:`header_names` as a column expression, over Arrow batches."""
    parse = _header_parser()

    def batch(values: pd.Series) -> pd.Series:
        return values.map(parse)

    return F.pandas_udf(batch, T.ArrayType(T.StringType()))(lines)


def csv_catalog(listing: DataFrame) -> DataFrame:
    """(owner, directory, name, columns) for the latest upload of each CSV file.

    ``listing`` has owner, directory, file_name, header_line, uploaded_at and
    file_id.  Files count as CSV when the name ends in '.csv' in any case; the
    latest upload (then the larger file_id) of each (owner, directory, name)
    wins.  The reduction is a partially aggregated max_by, so a file uploaded
    very many times is one row per task before the shuffle.
    """
    latest = (
        listing.where(F.endswith(F.lower("file_name"), F.lit(".csv")))
        .groupBy("owner", "directory", "file_name")
        .agg(F.max_by("header_line", F.struct("uploaded_at", "file_id")).alias("header_line"))
    )
    return latest.select(
        "owner",
        "directory",
        F.col("file_name").alias("name"),
        header_columns("header_line").alias("columns"),
    )


def first_line(stream: IO[bytes]) -> bytes:
    """The first line of a file, without its line end; no more than ``CHUNK_BYTES`` behind it are read."""
    line = b""
    while chunk := stream.read(CHUNK_BYTES):
        head, end, _ = chunk.partition(b"\n")
        line += head
        if end:
            break
    return line.removesuffix(b"\r")


def _folders(root: str) -> list[tuple[str, str]]:
    """(owner, directory) of every folder ``<root>/<owner>/<directory>``."""
    store, base = fs.FileSystem.from_uri(root)

    def inside(path: str) -> list[fs.FileInfo]:
        return [f for f in store.get_file_info(fs.FileSelector(path)) if f.type == fs.FileType.Directory]

    return [(owner.base_name, d.base_name) for owner in inside(base) for d in inside(owner.path)]


def stored_catalog(spark: SparkSession, root: str) -> DataFrame:
    """(owner, directory, name, columns) of the CSV files that lie in ``<root>/<owner>/<directory>``.

    Files count as CSV when the name ends in '.csv' in any case, and any other
    character of a name is just that.  Tasks list the folders and read the
    start of each file, up to the end of its first line; the listing is dealt
    out anew before, so that a folder of very many files is read by many.
    All machines must reach ``root``, a path or an address that Arrow can open.
    """
    names = _header_parser()

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = fs.FileSystem.from_uri(root)
        for batch in batches:
            for owner, directory in zip(batch["owner"], batch["directory"]):
                files = store.get_file_info(fs.FileSelector(f"{base}/{owner}/{directory}"))
                found = [f.base_name for f in files if f.type == fs.FileType.File and f.base_name.lower().endswith(".csv")]
                if found:
                    yield pd.DataFrame({"owner": owner, "directory": directory, "name": found})

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = fs.FileSystem.from_uri(root)
        for batch in batches:
            columns = []
            for path in base + "/" + batch["owner"] + "/" + batch["directory"] + "/" + batch["name"]:
                with store.open_input_file(path) as stream:
                    columns.append(names(first_line(stream).decode("utf-8", "replace")))
            yield batch.assign(columns=columns)

    key = "owner string, directory string, name string"
    folders = spark.createDataFrame(_folders(root), "owner string, directory string")
    files = folders.repartition("owner", "directory").mapInPandas(listed, key)
    return files.repartition(F.xxhash64("owner", "directory", "name")).mapInPandas(read, f"{key}, columns array<string>")
