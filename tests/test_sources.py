"""Registers read from CSV: every value as text, exactly as written."""

from __future__ import annotations

import os
import tempfile

import pytest

from veilink.sources.storage import write_version
from veilink.sources.tables import read_register

# Made-up register rows with the awkward values uploads carry: a null, an
# empty string, blanks, 'NA', padding, quotes, commas, accents and a line
# break inside a quoted value.
ROWS = [
    ("1", "SMITH", "ANN", None, "12 MAIN ST", "RALEIGH", "45"),
    ("2", "", "  ", "NA", " PADDED ", 'SAID "HI"', "007"),
    ("3", "O'NEIL, JR", "ÉMILE", "X", "LINE ONE\nLINE TWO", "DURHAM", ""),
    ("3", "O'NEIL, JR", "ÉMILE", "X", "LINE ONE\nLINE TWO", "DURHAM", ""),
]
SCHEMA = "NCID string, last_name string, first_name string, midl_name string, street_name string, res_city_desc string, birth_age string"


def _written(spark, rows) -> str:
    location = os.path.join(tempfile.mkdtemp(prefix="veilink-csv-"), "register")
    version = write_version(spark.createDataFrame(rows, SCHEMA).coalesce(1), location, "csv")
    return f"{location}/data/{version}"


def test_register_round_trips_through_csv(spark):
    got = read_register(spark, _written(spark, ROWS))
    assert got.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(ROWS, key=repr)


def test_splittable_read_matches_without_line_breaks(spark):
    rows = [r for r in ROWS if "\n" not in r[4]]
    path = _written(spark, rows)
    got = read_register(spark, path, multi_line=False)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(rows, key=repr)


def test_register_without_id_is_refused(spark):
    with pytest.raises(ValueError):
        read_register(spark, _written(spark, ROWS), id_col="ID")
