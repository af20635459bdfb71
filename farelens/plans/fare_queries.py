"""Fare-seasonality queries over a folder of tables.

Each function takes the session and the folder holding ``offer_lines``,
``itineraries`` and ``distance_labels`` (one Parquet table per name) and
returns a DataFrame. Jobs that publish files write them under the session's
checkpoint root and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.operators import fares
from farelens.operators.ingest import ingest_offer_lines
from farelens.plans.seasonal_job import RESULT_SCHEMA, run_seasonal_job
from farelens.session import fresh_folder, prepare_session
from farelens.sources.tables import (
    read_distance_labels,
    read_itineraries,
    read_offer_lines,
)


def _facts(spark: SparkSession, tables_dir: str, keep: list[str] | None = None) -> DataFrame:
    prepare_session(spark)
    offers = ingest_offer_lines(read_offer_lines(spark, tables_dir), keep, fares.FACT_FIELDS)
    return fares.route_facts(offers, keep)


def label_list(spark: SparkSession, tables_dir: str) -> list[str]:
    """The distance-class labels of the folder's label table, in ordinal order."""
    return fares.class_labels(read_distance_labels(spark, tables_dir))


def route_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route, distance, flight month and fare of every valid landed line."""
    return _facts(spark, tables_dir, ["file_name", "line_no"])


def route_avg_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean distance per directed route over the valid lines."""
    return fares.route_avg_distance(_facts(spark, tables_dir))


def distance_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least and greatest route mean and the width of each of the three bands."""
    return fares.distance_bounds(fares.route_avg_distance(_facts(spark, tables_dir)), k=3)


def route_distance_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route means classed by the truncated band index."""
    return fares.route_distance_classes(_facts(spark, tables_dir), label_list(spark, tables_dir))


def route_distance_classes_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route means classed by strict less-than thresholds."""
    return fares.route_distance_classes(
        _facts(spark, tables_dir), label_list(spark, tables_dir), fares.THRESHOLD_RULE
    )


def preview_classified_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first ten classified routes in origin, destination order."""
    return fares.preview_routes(route_distance_classes(spark, tables_dir), 10)


def classified_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid line's route facts with its route's distance class."""
    labels = label_list(spark, tables_dir)
    facts = _facts(spark, tables_dir, ["file_name", "line_no"])
    classes = fares.route_distance_classes(facts.drop("file_name", "line_no"), labels)
    return fares.attach_distance_class(facts, classes).select(
        "file_name", "line_no", "startingAirport", "destinationAirport",
        "totalTravelDistance", "flightMonth", "totalFare", "distance_class",
    )


def monthly_fare_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact cent sums and line counts per flight month and distance class."""
    totals = fares.seasonal_totals_single_scan(_facts(spark, tables_dir), label_list(spark, tables_dir))
    return totals.withColumn("fare_sum", totals.fare_sum.try_cast(fares.FARE_SUM_TYPE))


def seasonal_fares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job 1 over the landed lines, published as one headerless CSV file."""
    return _run_job(spark, tables_dir, job=1)


def seasonal_fares_single_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job 2 over the landed lines, published as one headerless CSV file."""
    return _run_job(spark, tables_dir, job=2)


def seasonal_fares_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seasonal fare job with routes classed by strict thresholds."""
    return fares.seasonal_fares_single_scan(
        _facts(spark, tables_dir), label_list(spark, tables_dir), fares.THRESHOLD_RULE
    )


def seasonal_fares_itineraries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seasonal fare job over the typed offer table instead of raw lines."""
    prepare_session(spark)
    facts = fares.usable_offer_facts(read_itineraries(spark, tables_dir))
    return fares.seasonal_fares_single_scan(facts, label_list(spark, tables_dir))


def route_monthly_fares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drill-down behind the seasonal curves: each route's class, offers and average fare per month."""
    return fares.route_monthly_fares(_facts(spark, tables_dir), label_list(spark, tables_dir))


def lead_time_fares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average fare by booking lead time in days and route distance class, over the typed offers."""
    prepare_session(spark)
    return fares.lead_time_fares(read_itineraries(spark, tables_dir), label_list(spark, tables_dir))


def fare_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months by class of the seasonal average fares."""
    labels = label_list(spark, tables_dir)
    result = fares.seasonal_fares_single_scan(_facts(spark, tables_dir), labels)
    return fares.fare_matrix(result, labels)


def fare_seasonality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per class: mean monthly fare, dearest and cheapest month, and spread."""
    result = fares.seasonal_fares_single_scan(_facts(spark, tables_dir), label_list(spark, tables_dir))
    return fares.fare_seasonality(result)


def _run_job(spark: SparkSession, tables_dir: str, job: int) -> DataFrame:
    prepare_session(spark)
    out = fresh_folder(spark, f"seasonal-fares-job{job}")
    run_seasonal_job(
        spark,
        job=job,
        lines=read_offer_lines(spark, tables_dir),
        labels=read_distance_labels(spark, tables_dir),
        output_uri=out,
    )
    return spark.read.schema(RESULT_SCHEMA).csv(out)


# Reference SQL (DuckDB) for the queries above, over views named after the tables.

# Valid landed lines with their trimmed, typed fields, by the bulk-ingest rules.
VALID_LINES_SQL = r"""
split_lines AS (
  SELECT file_name, line_no, landed_at, value,
         string_split(regexp_replace(value, ',+$', ''), ',') AS f
  FROM offer_lines
),
trimmed AS (
  SELECT file_name, line_no, landed_at, value, len(f) AS n_fields,
         list_transform(f, lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS t
  FROM split_lines
),
typed AS (
  SELECT file_name, line_no, landed_at, value, n_fields, t,
    CASE WHEN regexp_matches(t[2], '^(\d{1,4})-(\d{1,4})-(\d{1,4})(\D|$)') THEN
      CAST(make_date(CAST(regexp_extract(t[2], '^(\d{1,4})-(\d{1,4})-(\d{1,4})', 1) AS INTEGER), 1, 1)
        + to_months(CAST(regexp_extract(t[2], '^(\d{1,4})-(\d{1,4})-(\d{1,4})', 2) AS INTEGER) - 1)
        + to_days(CAST(regexp_extract(t[2], '^(\d{1,4})-(\d{1,4})-(\d{1,4})', 3) AS INTEGER) - 1) AS DATE)
    END AS searchDate,
    CASE WHEN regexp_matches(t[3], '^(\d{1,4})-(\d{1,4})-(\d{1,4})(\D|$)') THEN
      CAST(make_date(CAST(regexp_extract(t[3], '^(\d{1,4})-(\d{1,4})-(\d{1,4})', 1) AS INTEGER), 1, 1)
        + to_months(CAST(regexp_extract(t[3], '^(\d{1,4})-(\d{1,4})-(\d{1,4})', 2) AS INTEGER) - 1)
        + to_days(CAST(regexp_extract(t[3], '^(\d{1,4})-(\d{1,4})-(\d{1,4})', 3) AS INTEGER) - 1) AS DATE)
    END AS flightDate,
    CASE WHEN regexp_full_match(t[8], '[+-]?[0-9]+')
          AND TRY_CAST(t[8] AS HUGEINT) BETWEEN -2147483648 AND 2147483647
         THEN CAST(t[8] AS INTEGER) END AS elapsedDays,
    CASE lower(t[9]) WHEN 'true' THEN true WHEN 'false' THEN false END AS isBasicEconomy,
    CASE lower(t[10]) WHEN 'true' THEN true WHEN 'false' THEN false END AS isRefundable,
    CASE lower(t[11]) WHEN 'true' THEN true WHEN 'false' THEN false END AS isNonStop,
    CASE WHEN regexp_full_match(t[12], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
          AND isfinite(TRY_CAST(t[12] AS DOUBLE)) THEN TRY_CAST(t[12] AS DOUBLE) END AS baseFare,
    CASE WHEN regexp_full_match(t[13], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
          AND isfinite(TRY_CAST(t[13] AS DOUBLE)) THEN TRY_CAST(t[13] AS DOUBLE) END AS totalFare,
    CASE WHEN regexp_full_match(t[14], '[+-]?[0-9]+')
          AND TRY_CAST(t[14] AS HUGEINT) BETWEEN -2147483648 AND 2147483647
         THEN CAST(t[14] AS INTEGER) END AS seatsRemaining,
    CASE WHEN regexp_full_match(t[15], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
          AND isfinite(TRY_CAST(t[15] AS DOUBLE)) THEN TRY_CAST(t[15] AS DOUBLE) END AS totalTravelDistance
  FROM trimmed
),
flagged AS (
  SELECT *, coalesce(n_fields >= 27 AND searchDate IS NOT NULL AND flightDate IS NOT NULL
      AND elapsedDays IS NOT NULL AND isBasicEconomy IS NOT NULL AND isRefundable IS NOT NULL
      AND isNonStop IS NOT NULL AND baseFare IS NOT NULL AND totalFare IS NOT NULL
      AND seatsRemaining IS NOT NULL AND totalTravelDistance IS NOT NULL, false) AS is_valid
  FROM typed
),
valid AS (SELECT * FROM flagged WHERE is_valid),
facts AS (
  SELECT file_name, line_no, t[4] AS startingAirport, t[5] AS destinationAirport,
         totalTravelDistance, CAST(month(flightDate) AS INTEGER) AS flightMonth, totalFare
  FROM valid
)
"""

# Route means, bounds and band indexes (truncated-index rule) over the facts above.
_ROUTE_CLASSES_SQL = r"""
routes AS (
  SELECT startingAirport, destinationAirport, sum(totalTravelDistance) / count(*) AS avg_distance
  FROM facts GROUP BY startingAirport, destinationAirport
),
bounds AS (
  SELECT min(avg_distance) AS lo, max(avg_distance) AS hi, (max(avg_distance) - min(avg_distance)) / 3.0 AS width
  FROM routes
),
classes AS (
  SELECT r.startingAirport, r.destinationAirport, r.avg_distance,
         CASE WHEN b.width = 0 THEN 0
              ELSE CAST(least(floor((r.avg_distance - b.lo) / b.width), 2) AS INTEGER) END AS idx,
         CASE WHEN r.avg_distance < b.lo + b.width THEN 0
              WHEN r.avg_distance < b.lo + 2.0 * b.width THEN 1 ELSE 2 END AS idx_threshold
  FROM routes r, bounds b
)
"""

ROUTE_FACTS_SQL = f"WITH {VALID_LINES_SQL} SELECT * FROM facts"

ROUTE_AVG_DISTANCE_SQL = f"WITH {VALID_LINES_SQL}, {_ROUTE_CLASSES_SQL} SELECT * FROM routes"

DISTANCE_BOUNDS_SQL = f"""WITH {VALID_LINES_SQL}, {_ROUTE_CLASSES_SQL}
SELECT lo AS min_distance, hi AS max_distance, width FROM bounds WHERE lo IS NOT NULL"""

ROUTE_DISTANCE_CLASSES_SQL = f"""WITH {VALID_LINES_SQL}, {_ROUTE_CLASSES_SQL}
SELECT c.startingAirport, c.destinationAirport, c.avg_distance, l.label AS distance_class
FROM classes c JOIN distance_labels l ON l.ordinal = c.idx"""

ROUTE_DISTANCE_CLASSES_THRESHOLD_SQL = f"""WITH {VALID_LINES_SQL}, {_ROUTE_CLASSES_SQL}
SELECT c.startingAirport, c.destinationAirport, c.avg_distance, l.label AS distance_class
FROM classes c JOIN distance_labels l ON l.ordinal = c.idx_threshold"""

PREVIEW_CLASSIFIED_ROUTES_SQL = f"""{ROUTE_DISTANCE_CLASSES_SQL}
ORDER BY c.startingAirport COLLATE "binary", c.destinationAirport COLLATE "binary" LIMIT 10"""

CLASSIFIED_OFFERS_SQL = f"""WITH {VALID_LINES_SQL}, {_ROUTE_CLASSES_SQL}
SELECT f.file_name, f.line_no, f.startingAirport, f.destinationAirport, f.totalTravelDistance,
       f.flightMonth, f.totalFare, l.label AS distance_class
FROM facts f JOIN classes c USING (startingAirport, destinationAirport)
JOIN distance_labels l ON l.ordinal = c.idx"""

# Fares rounded half-up to cents from their shortest decimal text.
_CENTS = "CAST(CAST(f.totalFare AS VARCHAR) AS DECIMAL(18,2))"

MONTHLY_FARE_TOTALS_SQL = f"""WITH {VALID_LINES_SQL}, {_ROUTE_CLASSES_SQL}
SELECT f.flightMonth AS month, l.label AS distance_class,
       CAST(sum({_CENTS}) AS DECIMAL(18,2)) AS fare_sum, count(*) AS n
FROM facts f JOIN classes c USING (startingAirport, destinationAirport)
JOIN distance_labels l ON l.ordinal = c.idx
GROUP BY f.flightMonth, l.label"""


def _seasonal_sql(index_column: str) -> str:
    return f"""WITH {VALID_LINES_SQL}, {_ROUTE_CLASSES_SQL}
SELECT f.flightMonth AS month, l.label AS distance_class,
       CAST(sum({_CENTS}) AS DOUBLE) / count(*) AS avg_fare
FROM facts f JOIN classes c USING (startingAirport, destinationAirport)
JOIN distance_labels l ON l.ordinal = c.{index_column}
GROUP BY f.flightMonth, l.label"""


SEASONAL_FARES_SQL = _seasonal_sql("idx")
SEASONAL_FARES_THRESHOLD_SQL = _seasonal_sql("idx_threshold")

ROUTE_MONTHLY_FARES_SQL = f"""WITH {VALID_LINES_SQL}, {_ROUTE_CLASSES_SQL}
SELECT f.startingAirport, f.destinationAirport, f.flightMonth AS month, l.label AS distance_class,
       count(*) AS n, CAST(sum({_CENTS}) AS DOUBLE) / count(*) AS avg_fare
FROM facts f JOIN classes c USING (startingAirport, destinationAirport)
JOIN distance_labels l ON l.ordinal = c.idx
GROUP BY f.startingAirport, f.destinationAirport, f.flightMonth, l.label"""

FARE_MATRIX_SQL = f"""WITH result AS ({SEASONAL_FARES_SQL})
SELECT month,
       max(avg_fare) FILTER (WHERE distance_class = 'short') AS short,
       max(avg_fare) FILTER (WHERE distance_class = 'medium') AS medium,
       max(avg_fare) FILTER (WHERE distance_class = 'long') AS long
FROM result GROUP BY month"""

FARE_SEASONALITY_SQL = f"""WITH result AS ({SEASONAL_FARES_SQL})
SELECT distance_class, avg(avg_fare) AS mean_fare,
       arg_max(month, (avg_fare, -month)) AS peak_month,
       arg_max(month, (-avg_fare, -month)) AS low_month,
       max(avg_fare) - min(avg_fare) AS spread
FROM result GROUP BY distance_class"""

SEASONAL_FARES_ITINERARIES_SQL = """
WITH facts AS (
  SELECT startingAirport, destinationAirport, totalTravelDistance,
         CAST(month(flightDate) AS INTEGER) AS flightMonth, totalFare
  FROM itineraries
  WHERE startingAirport IS NOT NULL AND destinationAirport IS NOT NULL AND flightDate IS NOT NULL
    AND isfinite(totalTravelDistance) AND isfinite(totalFare)
),
routes AS (
  SELECT startingAirport, destinationAirport, sum(totalTravelDistance) / count(*) AS avg_distance
  FROM facts GROUP BY startingAirport, destinationAirport
),
bounds AS (
  SELECT min(avg_distance) AS lo, (max(avg_distance) - min(avg_distance)) / 3.0 AS width FROM routes
),
classes AS (
  SELECT r.startingAirport, r.destinationAirport,
         CASE WHEN b.width = 0 THEN 0
              ELSE CAST(least(floor((r.avg_distance - b.lo) / b.width), 2) AS INTEGER) END AS idx
  FROM routes r, bounds b
)
SELECT f.flightMonth AS month, l.label AS distance_class,
       CAST(sum(CAST(CAST(f.totalFare AS VARCHAR) AS DECIMAL(18,2))) AS DOUBLE) / count(*) AS avg_fare
FROM facts f JOIN classes c USING (startingAirport, destinationAirport)
JOIN distance_labels l ON l.ordinal = c.idx
GROUP BY f.flightMonth, l.label
"""

LEAD_TIME_FARES_SQL = """
WITH facts AS (
  SELECT startingAirport, destinationAirport, totalTravelDistance, totalFare,
         date_diff('day', searchDate, flightDate) AS lead_days
  FROM itineraries
  WHERE startingAirport IS NOT NULL AND destinationAirport IS NOT NULL AND flightDate IS NOT NULL
    AND searchDate IS NOT NULL AND isfinite(totalTravelDistance) AND isfinite(totalFare)
),
routes AS (
  SELECT startingAirport, destinationAirport, sum(totalTravelDistance) / count(*) AS avg_distance
  FROM facts GROUP BY startingAirport, destinationAirport
),
bounds AS (
  SELECT min(avg_distance) AS lo, (max(avg_distance) - min(avg_distance)) / 3.0 AS width FROM routes
),
classes AS (
  SELECT r.startingAirport, r.destinationAirport,
         CASE WHEN b.width = 0 THEN 0
              ELSE CAST(least(floor((r.avg_distance - b.lo) / b.width), 2) AS INTEGER) END AS idx
  FROM routes r, bounds b
)
SELECT CAST(f.lead_days AS INTEGER) AS lead_days, l.label AS distance_class, count(*) AS n,
       CAST(sum(CAST(CAST(f.totalFare AS VARCHAR) AS DECIMAL(18,2))) AS DOUBLE) / count(*) AS avg_fare
FROM facts f JOIN classes c USING (startingAirport, destinationAirport)
JOIN distance_labels l ON l.ordinal = c.idx
GROUP BY f.lead_days, l.label
"""
