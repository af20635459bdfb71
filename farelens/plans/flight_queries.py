"""Carriers, single flights, split tickets, fare forecasts and the offer audit, from the typed offer table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelens.functions.text import split_list
from farelens.functions.time import lead_days
from farelens.operators import audit, fare_model, split_tickets
from farelens.operators.fares import fare_cents
from farelens.session import fresh_folder, prepare_session
from farelens.sources.tables import read_itineraries

# Searches from this day on are forecast from the earlier ones.
FORECAST_FROM = "2022-09-01"

def priced_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offers with a finite total fare."""
    prepare_session(spark)
    return read_itineraries(spark, tables_dir).where(F.abs("totalFare") < F.lit(float("inf")))


def airline_fare_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offers, mean fare and basic-economy share per carrier.

    An offer counts once, with its whole fare, for each distinct carrier among its legs.
    """
    codes = split_list("segmentsAirlineCode")
    offers = priced_offers(spark, tables_dir).where("segmentsAirlineCode is not null")
    carriers = offers.select(
        fare_cents().alias("fare"),
        "isBasicEconomy",
        codes.alias("codes"),
        split_list("segmentsAirlineName").alias("names"),
        F.explode(F.array_distinct(codes)).alias("airline_code"),
    )
    own = F.filter("names", lambda name, leg: (F.get("codes", leg) == F.col("airline_code")) & (name != ""))
    return carriers.groupBy("airline_code").agg(
        F.min(F.array_min(own)).alias("airline_name"),
        F.count(F.lit(1)).alias("n_offers"),
        (F.sum("fare").cast("double") / F.count(F.lit(1))).alias("avg_fare"),
        F.avg(F.coalesce("isBasicEconomy", F.lit(False)).cast("double")).alias("basic_economy_share"),
    )


def flight_fare_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cheapest fare of every flight on each day it was searched, beside earlier days."""
    daily = priced_offers(spark, tables_dir).groupBy("legId", "flightDate", "searchDate").agg(
        F.count(F.lit(1)).alias("n_offers"), F.min("totalFare").alias("lowest_fare")
    )
    earlier = Window.partitionBy("legId", "flightDate").orderBy("searchDate")
    return daily.select(
        "legId", "flightDate", "searchDate", lead_days("flightDate", "searchDate").alias("days_to_flight"),
        "n_offers", "lowest_fare",
        F.lag("lowest_fare").over(earlier).alias("previous_fare"),
        F.min("lowest_fare").over(earlier).alias("lowest_so_far"),
    )


def split_ticket_fares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cheapest trip made of two separate tickets, beside the cheapest single ticket."""
    return split_tickets.split_ticket_fares(priced_offers(spark, tables_dir))


def fare_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every offer found from September 2022 on, with the fare predicted from all earlier searches."""
    offers = priced_offers(spark, tables_dir)
    earlier = offers.where(F.col("searchDate") < F.lit(FORECAST_FROM).cast("date"))
    later = offers.where(F.col("searchDate") >= F.lit(FORECAST_FROM).cast("date"))
    if earlier.isEmpty():
        predicted = later.where(F.lit(False)).withColumn(fare_model.PREDICTED_FARE, F.lit(0.0))
    else:
        predicted = fare_model.predict_fares(later, fare_model.learn_fares(earlier))
    return predicted.select(
        "legId", "searchDate", "flightDate", "startingAirport", "destinationAirport", "totalFare",
        fare_model.PREDICTED_FARE,
    )


def write_contradictory_offers(spark: SparkSession, tables_dir: str, quarantine_uri: str) -> None:
    """Writes the offers that contradict themselves, with the rules they break, to ``quarantine_uri``."""
    prepare_session(spark)
    audit.contradictory_offers(read_itineraries(spark, tables_dir)).write.parquet(quarantine_uri)


def itinerary_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offers checked and found contradictory per rule; the offending ones go to a quarantine folder."""
    write_contradictory_offers(spark, tables_dir, fresh_folder(spark, "contradictory-offers"))
    return audit.audit_counts(read_itineraries(spark, tables_dir))


# Reference SQL (DuckDB) for the queries above.

AIRLINE_FARE_SUMMARY_SQL = """
WITH offers AS (
  SELECT row_number() OVER () AS id, CAST(totalFare AS DECIMAL(28, 2)) AS fare, isBasicEconomy AS basic,
         string_split(segmentsAirlineCode, '||') AS codes, string_split(segmentsAirlineName, '||') AS names
  FROM itineraries WHERE isfinite(totalFare) AND segmentsAirlineCode IS NOT NULL
), legs AS (
  SELECT id, fare, basic, codes[i] AS code, nullif(names[i], '') AS name
  FROM (SELECT *, unnest(range(1, len(codes) + 1)) AS i FROM offers)
), once AS (
  SELECT id, code, any_value(fare) AS fare, any_value(basic) AS basic, min(name) AS name FROM legs GROUP BY id, code
)
SELECT code AS airline_code, min(name) AS airline_name, count(*) AS n_offers,
       CAST(sum(fare) AS DOUBLE) / count(*) AS avg_fare,
       avg(CASE WHEN basic THEN 1.0 ELSE 0.0 END) AS basic_economy_share
FROM once GROUP BY code
"""

FLIGHT_FARE_HISTORY_SQL = """
WITH daily AS (
  SELECT legId, flightDate, searchDate, count(*) AS n_offers, min(totalFare) AS lowest_fare
  FROM itineraries WHERE isfinite(totalFare) GROUP BY ALL
)
SELECT legId, flightDate, searchDate, CAST(flightDate - searchDate AS INTEGER) AS days_to_flight, n_offers, lowest_fare,
       lag(lowest_fare) OVER w AS previous_fare, min(lowest_fare) OVER w AS lowest_so_far
FROM daily WINDOW w AS (PARTITION BY legId, flightDate ORDER BY searchDate)
"""

SPLIT_TICKET_FARES_SQL = """
WITH tickets AS (
  SELECT searchDate, flightDate, startingAirport AS a, destinationAirport AS b, CAST(totalFare AS DECIMAL(28, 2)) AS fare,
         string_split(segmentsArrivalTimeEpochSeconds, '||')[-1] AS arr,
         string_split(segmentsDepartureTimeEpochSeconds, '||')[1] AS dep
  FROM itineraries WHERE isfinite(totalFare)
), timed AS (
  SELECT searchDate, flightDate, a, b, fare,
         CASE WHEN regexp_full_match(arr, '[+-]?[0-9]+') THEN TRY_CAST(arr AS BIGINT) END AS arrival,
         CASE WHEN regexp_full_match(dep, '[+-]?[0-9]+') THEN TRY_CAST(dep AS BIGINT) END AS departure
  FROM tickets
), firsts AS (
  SELECT searchDate, flightDate, a, b, arrival, min(fare) AS fare FROM timed GROUP BY ALL
), seconds AS (
  SELECT searchDate, a, b, departure, min(fare) AS fare FROM timed GROUP BY ALL
), trips AS (
  SELECT f.searchDate, f.flightDate, f.a AS start, f.b AS via, s.b AS stop, f.fare + s.fare AS fare
  FROM firsts f JOIN seconds s ON f.searchDate = s.searchDate AND f.b = s.a
  WHERE s.departure - f.arrival BETWEEN 7200 AND 86400
    AND f.a <> '' AND f.b <> '' AND s.b <> '' AND f.a <> f.b AND f.b <> s.b AND f.a <> s.b
), best AS (
  SELECT searchDate, flightDate, start, stop, min({'fare': fare, 'via': via}) AS trip FROM trips GROUP BY ALL
), singles AS (
  SELECT searchDate, flightDate, a, b, min(fare) AS fare FROM tickets GROUP BY ALL
)
SELECT t.searchDate, t.flightDate, start AS startingAirport, stop AS destinationAirport, trip.via AS via_airport,
       CAST(trip.fare AS DOUBLE) AS split_fare, CAST(s.fare AS DOUBLE) AS single_fare
FROM best t LEFT JOIN singles s
  ON s.searchDate = t.searchDate AND s.flightDate IS NOT DISTINCT FROM t.flightDate AND s.a = start AND s.b = stop
"""

ITINERARY_AUDIT_SQL = r"""
WITH lists AS (
  SELECT *, string_split(segmentsDepartureAirportCode, '||') AS deps, string_split(segmentsArrivalAirportCode, '||') AS arrs,
         list_transform(string_split(segmentsDistance, '||'),
                        lambda t: CASE WHEN regexp_full_match(t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                                       THEN TRY_CAST(t AS DOUBLE) END) AS miles,
         TRY_CAST(string_split(segmentsArrivalTimeEpochSeconds, '||')[-1] AS BIGINT)
           - TRY_CAST(string_split(segmentsDepartureTimeEpochSeconds, '||')[1] AS BIGINT) AS elapsed,
         CASE WHEN regexp_full_match(travelDuration, 'P([0-9]+D)?(T([0-9]+H)?([0-9]+M)?([0-9]+S)?)?')
               AND regexp_matches(travelDuration, '[0-9]')
              THEN 86400 * coalesce(TRY_CAST(regexp_extract(travelDuration, '([0-9]+)D', 1) AS BIGINT), 0)
                 + 3600 * coalesce(TRY_CAST(regexp_extract(travelDuration, '([0-9]+)H', 1) AS BIGINT), 0)
                 + 60 * coalesce(TRY_CAST(regexp_extract(travelDuration, '([0-9]+)M', 1) AS BIGINT), 0)
                 + coalesce(TRY_CAST(regexp_extract(travelDuration, '([0-9]+)S', 1) AS BIGINT), 0) END AS seconds
  FROM itineraries
), checks AS (
  SELECT searchDate <= flightDate AS search_date,
         CASE WHEN isfinite(baseFare) AND isfinite(totalFare) THEN baseFare <= totalFare END AS fare,
         isNonStop = (len(deps) = 1) AS non_stop,
         CASE WHEN startingAirport IS NOT NULL AND destinationAirport IS NOT NULL AND deps IS NOT NULL AND arrs IS NOT NULL
              THEN startingAirport = deps[1] AND destinationAirport = arrs[-1] END AS end_points,
         CASE WHEN deps IS NOT NULL AND arrs IS NOT NULL THEN deps[2:] = arrs[:-2] END AS connections,
         CASE WHEN isfinite(totalTravelDistance) AND len(list_filter(miles, lambda m: m IS NULL)) = 0
              THEN abs(totalTravelDistance - list_sum(miles)) <= 0.01 END AS distance,
         seconds = elapsed AS duration
  FROM lists
), marks AS (UNPIVOT checks ON COLUMNS(*) INTO NAME rule VALUE kept)
SELECT names.rule, count(kept) AS n_checked, count(*) FILTER (WHERE NOT kept) AS n_broken
FROM (SELECT unnest(['search_date', 'fare', 'non_stop', 'end_points', 'connections', 'distance', 'duration']) AS rule) names
LEFT JOIN marks USING (rule) GROUP BY names.rule
"""
