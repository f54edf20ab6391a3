"""Readers for delivered files, stored parquet tables and message streams."""

from cabstar.sources.files import (
    scan_csv_glob,
    scan_csv_inferred,
    scan_json_lines,
    scan_json_multiline,
    scan_tsv_month,
)
from cabstar.sources.tables import read_table

__all__ = [
    "read_table",
    "scan_csv_glob",
    "scan_csv_inferred",
    "scan_json_lines",
    "scan_json_multiline",
    "scan_tsv_month",
]
