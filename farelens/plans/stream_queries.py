"""Streaming queries run to completion over the landed lines of a table folder.

Each function starts its streaming job on the folder's landed-line table with
an available-now trigger, waits until every landed line is processed, and
returns the published result. Output and checkpoint folders are new for each
call, under the session's checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelens.plans.fare_queries import VALID_LINES_SQL, label_list
from farelens.session import fresh_folder, prepare_session
from farelens.sources.tables import table_path
from farelens.streaming import jobs
from farelens.streaming.alerts import read_fare_drops
from farelens.streaming.coverage import read_sessions
from farelens.streaming.publishing import read_published


def _landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare_session(spark)
    return jobs.landed_lines_stream(spark, table_path(tables_dir, "offer_lines"))


def incremental_offer_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed offers appended by the streaming ingest, read back from its table."""
    out, ckpt = fresh_folder(spark, "offers-stream"), fresh_folder(spark, "offers-stream-checkpoint")
    jobs.start_offer_ingest(_landed(spark, tables_dir), out, ckpt).awaitTermination()
    return spark.read.parquet(out)


def streaming_monthly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running valid-line counts per year and month of flight, as last published."""
    out, ckpt = fresh_folder(spark, "monthly-volume"), fresh_folder(spark, "monthly-volume-checkpoint")
    jobs.start_monthly_volume(_landed(spark, tables_dir), out, ckpt).awaitTermination()
    return read_published(spark, out)


def streaming_seasonal_fares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seasonal fare averages as last published by the streaming job."""
    labels = label_list(spark, tables_dir)
    out, ckpt = fresh_folder(spark, "seasonal-fares-stream"), fresh_folder(spark, "seasonal-fares-checkpoint")
    jobs.start_seasonal_fares(_landed(spark, tables_dir), labels, out, ckpt).awaitTermination()
    return read_published(spark, out)


def daily_landed_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, lines and valid lines per landing day, summed from the streaming partials."""
    out, ckpt = fresh_folder(spark, "landed-counts"), fresh_folder(spark, "landed-counts-checkpoint")
    jobs.start_daily_landed_counts(_landed(spark, tables_dir), out, ckpt).awaitTermination()
    return jobs.daily_landed_counts(spark.read.parquet(out))


def fare_drop_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landing at which a flight became cheaper than ever before."""
    out, ckpt = fresh_folder(spark, "fare-drops"), fresh_folder(spark, "fare-drops-checkpoint")
    jobs.start_fare_drop_alerts(_landed(spark, tables_dir), out, ckpt).awaitTermination()
    return read_fare_drops(spark.read.parquet(out))


def current_route_fares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each route costs now per month of flight, by its flights' latest known fares."""
    out, ckpt = fresh_folder(spark, "current-fares"), fresh_folder(spark, "current-fares-checkpoint")
    jobs.start_current_fares(_landed(spark, tables_dir), out, ckpt).awaitTermination()
    return read_published(spark, out)


def search_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The periods in which each route was searched without a break, the open ones too."""
    out, late = fresh_folder(spark, "search-sessions"), fresh_folder(spark, "late-lines")
    ckpt = fresh_folder(spark, "search-sessions-checkpoint")
    jobs.start_search_sessions(_landed(spark, tables_dir), out, late, ckpt).awaitTermination()
    return read_sessions(spark, out)


# Reference SQL (DuckDB): the final result of each stream equals a batch query.

STREAMING_MONTHLY_VOLUME_SQL = f"""WITH {VALID_LINES_SQL}
SELECT strftime(flightDate, '%Y-%m') AS year_month, count(*) AS n FROM valid GROUP BY 1"""

DAILY_LANDED_COUNTS_SQL = f"""WITH {VALID_LINES_SQL}
SELECT CAST(timezone('UTC', landed_at) AS DATE) AS landing_day, count(DISTINCT file_name) AS n_files,
       count(*) AS n_lines, count(*) FILTER (WHERE is_valid) AS n_valid
FROM flagged GROUP BY 1"""

FARE_DROP_ALERTS_SQL = f"""WITH {VALID_LINES_SQL},
landings AS (
  SELECT t[1] AS legId, flightDate, landed_at, min(totalFare) AS new_fare FROM valid GROUP BY ALL
), beside AS (
  SELECT *, min(new_fare) OVER (PARTITION BY legId, flightDate ORDER BY landed_at
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_fare
  FROM landings
)
SELECT * FROM beside WHERE new_fare < previous_fare"""

CURRENT_ROUTE_FARES_SQL = f"""WITH {VALID_LINES_SQL},
searches AS (
  SELECT t[1] AS legId, flightDate, t[4] AS a, t[5] AS b, searchDate, min(CAST(totalFare AS DECIMAL(28, 2))) AS fare
  FROM valid GROUP BY ALL
), flights AS (
  SELECT legId, flightDate, a, b, arg_max(fare, searchDate) AS fare FROM searches GROUP BY ALL
)
SELECT a AS startingAirport, b AS destinationAirport, CAST(year(flightDate) AS INTEGER) AS year,
       CAST(month(flightDate) AS INTEGER) AS month, count(*) AS n_flights, CAST(sum(fare) AS DOUBLE) / count(*) AS avg_fare
FROM flights GROUP BY ALL"""

SEARCH_SESSIONS_SQL = f"""WITH {VALID_LINES_SQL},
days AS (
  SELECT t[4] AS a, t[5] AS b, searchDate AS day, count(*) AS n FROM valid
  WHERE CAST(timezone('UTC', landed_at) AS DATE) - searchDate <= 7 GROUP BY ALL
), opened AS (
  SELECT *, coalesce(day - lag(day) OVER (PARTITION BY a, b ORDER BY day) > 3, true) AS opens FROM days
), numbered AS (
  SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY a, b ORDER BY day) AS session FROM opened
)
SELECT a AS startingAirport, b AS destinationAirport, min(day) AS first_day, max(day) AS last_day,
       count(*) AS n_days, CAST(sum(n) AS BIGINT) AS n_offers
FROM numbered GROUP BY a, b, session"""
