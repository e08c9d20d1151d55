"""Sources and sinks: table folders, CSV text, ranges and the shared work folder."""

from tabfit.sources.csv import read_text_csv, write_text_files
from tabfit.sources.ranges import row_range
from tabfit.sources.tables import read_table, table_path
from tabfit.sources.workspace import shared_dir, work_path

__all__ = [
    "read_table",
    "read_text_csv",
    "row_range",
    "shared_dir",
    "table_path",
    "work_path",
    "write_text_files",
]
