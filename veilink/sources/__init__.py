"""Reading and writing tables: registers, encoded uploads, project results."""

from veilink.sources.storage import (
    UnsafeProjectName,
    project_folder,
    project_path_column,
    read_current,
    shared_root,
    write_version,
)
from veilink.sources.tables import as_text, load_table, read_csv_table, read_register

__all__ = [
    "UnsafeProjectName",
    "as_text",
    "load_table",
    "project_folder",
    "project_path_column",
    "read_csv_table",
    "read_current",
    "read_register",
    "shared_root",
    "write_version",
]
