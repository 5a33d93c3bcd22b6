"""The file catalog and request checks against plain pandas / Python versions."""

from __future__ import annotations

import io

import pandas as pd
import pytest

from tests.conftest import  duck_views
from veilink.sources.catalog import header_names


def pandas_names(line: str) -> list[str]:
    line = line[1:] if line.startswith("﻿") else line
    try:
        return list(pd.read_csv(io.StringIO(line), nrows=0, dtype=str).columns)
    except pd.errors.EmptyDataError:
        return []


@pytest.mark.parametrize(
    "line",
    [
        "NCID,last_name",
        ',NCID,name',
        '"name, full",zid,city',
        "﻿NCID,a",
        "a,a,a,b",
        " NCID , last_name ",
        "a;b;c",
        "",
        "_c0,NCID",
    ],
)
def test_header_names_agree_with_pandas(line):
    assert header_names(line) == pandas_names(line)


def brute_catalog(folder):
    files = duck_views(folder).sql("SELECT * FROM uploaded_files").df()
    files = files[files.file_name.str.lower().str.endswith(".csv")]
    files = files.sort_values(["uploaded_at", "file_id"]).groupby(["owner", "directory", "file_name"]).tail(1)
    return {(r.owner, r.directory, r.file_name): header_names(r.header_line) for r in files.itertuples()}
