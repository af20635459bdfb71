"""Readers and writers for offer data: landed raw lines, typed tables and result files."""

from farelens.sources.landed import scan_landed_files, scan_lines
from farelens.sources.sinks import write_result_csv, write_table
from farelens.sources.tables import read_distance_labels, read_itineraries, read_offer_lines, table_path

__all__ = [
    "read_distance_labels",
    "read_itineraries",
    "read_offer_lines",
    "scan_landed_files",
    "scan_lines",
    "table_path",
    "write_result_csv",
    "write_table",
]
