"""The catalog of files in a folder: names, headers, and how much of a file is read."""

from __future__ import annotations

import io

from veilink.sources.catalog import CHUNK_BYTES, first_line, stored_catalog

FILES = {
    "A/input/people.csv": "NCID,last_name\n1,x\n",
    "A/input/PEOPLE 2 é*[x]?.CSV": '"name, full",a,a\r\n1,2,3\r\n',
    "A/input/_hidden.csv": "a",
    "A/input/notes.txt": "no,csv",
    "A/input/empty.csv": "",
    "A/joined_data/blank.csv": "\nNCID,later\n",
    "B/input/people.csv": ",".join(f"c{i}" for i in range(9000)) + "\n" + "1," * 10,
}


def test_catalog_of_real_files(spark, tmp_path):
    for name, text in FILES.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())
    (tmp_path / "A/input/folder.csv").mkdir()
    found = {(r["owner"], r["directory"], r["name"]): r["columns"] for r in stored_catalog(spark, str(tmp_path)).collect()}
    assert found == {
        ("A", "input", "people.csv"): ["NCID", "last_name"],
        ("A", "input", "PEOPLE 2 é*[x]?.CSV"): ["name, full", "a", "a.1"],
        ("A", "input", "_hidden.csv"): ["a"],
        ("A", "input", "empty.csv"): [],
        ("A", "joined_data", "blank.csv"): [],
        ("B", "input", "people.csv"): [f"c{i}" for i in range(9000)],
    }


def test_empty_storage(spark, tmp_path):
    assert stored_catalog(spark, str(tmp_path)).collect() == []


def test_data_lines_are_not_read():
    stream = io.BytesIO(b"a,b\n" + b"1,2\n" * 1_000_000)
    assert first_line(stream) == b"a,b" and stream.tell() <= CHUNK_BYTES
