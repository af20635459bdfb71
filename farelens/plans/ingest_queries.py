"""Ingest queries over the landed raw lines of a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelens.operators import ingest
from farelens.plans.fare_queries import VALID_LINES_SQL
from farelens.schema import LINE_KEY
from farelens.session import fresh_folder, prepare_session
from farelens.sources.sinks import write_table
from farelens.sources.tables import read_offer_lines


def ingest_offer_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bulk ingest: the typed offers of every valid line, written as a table and read back."""
    prepare_session(spark)
    out = fresh_folder(spark, "offers")
    write_table(ingest.ingest_offer_lines(read_offer_lines(spark, tables_dir), LINE_KEY), out)
    return spark.read.parquet(out)


def rejected_offer_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine of the lines the ingest drops, written to a folder and read back."""
    prepare_session(spark)
    out = fresh_folder(spark, "quarantine")
    write_table(ingest.rejected_offer_lines(read_offer_lines(spark, tables_dir)), out)
    return spark.read.parquet(out)


def valid_line_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All landed lines and the valid ones."""
    prepare_session(spark)
    return ingest.valid_line_count(read_offer_lines(spark, tables_dir))


def valid_line_count_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: landing time, lines and valid lines."""
    prepare_session(spark)
    return ingest.valid_line_count_by_file(read_offer_lines(spark, tables_dir))


# Reference SQL (DuckDB) for the queries above.

INGEST_OFFER_LINES_SQL = f"""WITH {VALID_LINES_SQL}
SELECT file_name, line_no, t[1] AS legId, searchDate, flightDate, t[4] AS startingAirport,
       t[5] AS destinationAirport, t[6] AS fareBasisCode, t[7] AS travelDuration, elapsedDays,
       isBasicEconomy, isRefundable, isNonStop, baseFare, totalFare, seatsRemaining,
       totalTravelDistance, t[16] AS segmentsDepartureTimeEpochSeconds,
       t[17] AS segmentsDepartureTimeRaw, t[18] AS segmentsArrivalTimeEpochSeconds,
       t[19] AS segmentsArrivalTimeRaw, t[20] AS segmentsArrivalAirportCode,
       t[21] AS segmentsDepartureAirportCode, t[22] AS segmentsAirlineName,
       t[23] AS segmentsAirlineCode, t[24] AS segmentsEquipmentDescription,
       t[25] AS segmentsDurationInSeconds, t[26] AS segmentsDistance, t[27] AS segmentsCabinCode
FROM valid"""

REJECTED_OFFER_LINES_SQL = f"""WITH {VALID_LINES_SQL}
SELECT file_name, line_no, value FROM flagged WHERE NOT is_valid"""

VALID_LINE_COUNT_SQL = f"""WITH {VALID_LINES_SQL}
SELECT count(*) AS n_lines, count(*) FILTER (WHERE is_valid) AS n_valid FROM flagged"""

VALID_LINE_COUNT_BY_FILE_SQL = f"""WITH {VALID_LINES_SQL}
SELECT file_name, min(landed_at) AS landed_at, count(*) AS n_lines,
       count(*) FILTER (WHERE is_valid) AS n_valid
FROM flagged GROUP BY file_name"""
