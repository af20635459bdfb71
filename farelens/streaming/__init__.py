"""Structured Streaming jobs over landed offer lines.

Landed lines arrive as files of (file_name, line_no, landed_at, value) rows in
a landing folder. Every job keeps its progress in a checkpoint folder, so a
stopped job restarts where it left off: no line is lost and none is counted
twice. No watermark drops data: a file that lands late is processed like any
other.
"""

from farelens.streaming.alerts import read_fare_drops
from farelens.streaming.coverage import read_late_lines, read_sessions
from farelens.streaming.jobs import (
    daily_landed_counts,
    landed_lines_stream,
    start_current_fares,
    start_daily_landed_counts,
    start_fare_drop_alerts,
    start_monthly_volume,
    start_offer_ingest,
    start_search_sessions,
    start_seasonal_fares,
)
from farelens.streaming.publishing import read_published

__all__ = [
    "daily_landed_counts",
    "landed_lines_stream",
    "read_fare_drops",
    "read_late_lines",
    "read_published",
    "read_sessions",
    "start_current_fares",
    "start_daily_landed_counts",
    "start_fare_drop_alerts",
    "start_monthly_volume",
    "start_offer_ingest",
    "start_search_sessions",
    "start_seasonal_fares",
]
