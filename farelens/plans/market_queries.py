"""Markets and schedules from the typed offer table: ticket chains, rivals, repricing and traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.operators import (
    combinations,
    competition,
    importance,
    price_index,
    repricing,
    route_chains,
    traffic,
    wait_model,
)
from farelens.operators.fares import fare_cents
from farelens.plans.flight_queries import FORECAST_FROM, flight_fare_history, priced_offers
from farelens.session import prepare_session
from farelens.sources.tables import read_itineraries


def cheapest_route_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cheapest way between two airports with up to four separate tickets."""
    return route_chains.cheapest_chains(priced_offers(spark, tables_dir))


def fare_in_force(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each carrier's cheapest fare per search day, beside its cheapest rival's at that time."""
    return competition.fares_in_force(priced_offers(spark, tables_dir))


def offer_skyline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offers that no other one of their route beats on fare, travel time and legs."""
    return competition.unbeaten_offers(priced_offers(spark, tables_dir))


def fare_change_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every flight's price history, cut into stretches of steady fares."""
    history = flight_fare_history(spark, tables_dir).select(
        "legId", "flightDate", "searchDate", fare_cents("lowest_fare").alias("lowest_fare")
    )
    return repricing.fare_change_points(history.where("lowest_fare is not null"))


def concurrent_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many flights each carrier has in the air, hour by hour."""
    prepare_session(spark)
    return traffic.concurrent_flights(read_itineraries(spark, tables_dir))


def carrier_combinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carriers and cabins that at least one offer in a thousand sells together."""
    prepare_session(spark)
    return combinations.carrier_combinations(read_itineraries(spark, tables_dir))


def airport_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of the flight network hangs on each airport."""
    prepare_session(spark)
    return importance.airport_importance(importance.flight_links(read_itineraries(spark, tables_dir)))


def fare_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly price index of fares, free of changes in what is searched and how early."""
    return price_index.weekly_fare_index(priced_offers(spark, tables_dir))


def buy_or_wait(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every flight searched from September 2022 on, with the chance that it gets cheaper within two weeks."""
    chances = wait_model.fall_chances(priced_offers(spark, tables_dir), F.lit(FORECAST_FROM).cast("date"))
    return chances.select("legId", "flightDate", "searchDate", "lowest_fare", "fell", wait_model.FALL_PROBABILITY)


# Reference SQL (DuckDB) for the queries above.

_TIMES_SQL = """
  CASE WHEN regexp_full_match(string_split(segmentsDepartureTimeEpochSeconds, '||')[1], '[+-]?[0-9]+')
       THEN TRY_CAST(string_split(segmentsDepartureTimeEpochSeconds, '||')[1] AS BIGINT) END AS dep,
  CASE WHEN regexp_full_match(string_split(segmentsArrivalTimeEpochSeconds, '||')[-1], '[+-]?[0-9]+')
       THEN TRY_CAST(string_split(segmentsArrivalTimeEpochSeconds, '||')[-1] AS BIGINT) END AS arr"""

CHEAPEST_ROUTE_CHAINS_SQL = f"""
WITH t AS (
  SELECT DISTINCT searchDate AS s, flightDate AS f, startingAirport AS a, destinationAirport AS b,
         CAST(totalFare AS DECIMAL(28, 2)) AS fare, {_TIMES_SQL}
  FROM itineraries
  WHERE isfinite(totalFare) AND startingAirport <> '' AND destinationAirport <> '' AND startingAirport <> destinationAirport
), c1 AS (SELECT s, f, a, b, fare, arr, [a, b] AS stops FROM t),
c2 AS (SELECT c.s, c.f, c.a, t.b, c.fare + t.fare AS fare, t.arr, list_append(stops, t.b) AS stops FROM c1 c JOIN t
       ON t.s = c.s AND t.a = c.b AND t.dep - c.arr BETWEEN 7200 AND 86400 WHERE NOT list_contains(stops, t.b)),
c3 AS (SELECT c.s, c.f, c.a, t.b, c.fare + t.fare AS fare, t.arr, list_append(stops, t.b) AS stops FROM c2 c JOIN t
       ON t.s = c.s AND t.a = c.b AND t.dep - c.arr BETWEEN 7200 AND 86400 WHERE NOT list_contains(stops, t.b)),
c4 AS (SELECT c.s, c.f, c.a, t.b, c.fare + t.fare AS fare, t.arr, list_append(stops, t.b) AS stops FROM c3 c JOIN t
       ON t.s = c.s AND t.a = c.b AND t.dep - c.arr BETWEEN 7200 AND 86400 WHERE NOT list_contains(stops, t.b)),
trips AS (FROM c1 UNION ALL FROM c2 UNION ALL FROM c3 UNION ALL FROM c4),
best AS (
  SELECT s, f, a, b, min({{'fare': fare, 'n': len(stops) - 1, 'route': array_to_string(stops, '>')}}) AS trip FROM trips GROUP BY ALL
)
SELECT s AS searchDate, f AS flightDate, a AS startingAirport, b AS destinationAirport,
       CAST(trip.fare AS DOUBLE) AS total_fare, CAST(trip.n AS INTEGER) AS n_tickets, trip.route AS route
FROM best
"""

FARE_IN_FORCE_SQL = """
WITH daily AS (
  SELECT startingAirport AS a, destinationAirport AS b, flightDate AS f, string_split(segmentsAirlineCode, '||')[1] AS code,
         searchDate AS s, min(totalFare) AS fare
  FROM itineraries WHERE isfinite(totalFare) AND string_split(segmentsAirlineCode, '||')[1] <> '' GROUP BY ALL
), latest AS (
  SELECT d.a, d.b, d.f, d.code, d.s, o.code AS rival, max({'s': o.s, 'fare': o.fare}) AS force
  FROM daily d JOIN daily o ON o.a IS NOT DISTINCT FROM d.a AND o.b IS NOT DISTINCT FROM d.b
   AND o.f IS NOT DISTINCT FROM d.f AND o.code <> d.code AND o.s <= d.s
  GROUP BY ALL
), best AS (
  SELECT a, b, f, code, s, min({'fare': force.fare, 'code': rival, 's': force.s}) AS r FROM latest GROUP BY ALL
)
SELECT d.a AS startingAirport, d.b AS destinationAirport, d.f AS flightDate, d.code AS airline_code, d.s AS searchDate,
       d.fare AS lowest_fare, r.fare AS rival_fare, r.code AS rival_code, r.s AS rival_date
FROM daily d LEFT JOIN best ON best.a IS NOT DISTINCT FROM d.a AND best.b IS NOT DISTINCT FROM d.b
 AND best.f IS NOT DISTINCT FROM d.f AND best.code = d.code AND best.s = d.s
"""

OFFER_SKYLINE_SQL = """
WITH o AS (
  SELECT startingAirport, destinationAirport, legId, searchDate, flightDate, totalFare,
         CASE WHEN regexp_full_match(travelDuration, 'P([0-9]+D)?(T([0-9]+H)?([0-9]+M)?([0-9]+S)?)?')
               AND regexp_matches(travelDuration, '[0-9]')
              THEN 86400 * coalesce(TRY_CAST(regexp_extract(travelDuration, '([0-9]+)D', 1) AS BIGINT), 0)
                 + 3600 * coalesce(TRY_CAST(regexp_extract(travelDuration, '([0-9]+)H', 1) AS BIGINT), 0)
                 + 60 * coalesce(TRY_CAST(regexp_extract(travelDuration, '([0-9]+)M', 1) AS BIGINT), 0)
                 + coalesce(TRY_CAST(regexp_extract(travelDuration, '([0-9]+)S', 1) AS BIGINT), 0) END AS travel_seconds,
         CAST(len(string_split(segmentsDepartureAirportCode, '||')) AS INTEGER) AS n_legs
  FROM itineraries WHERE isfinite(totalFare) AND segmentsDepartureAirportCode IS NOT NULL
), usable AS (SELECT * FROM o WHERE travel_seconds IS NOT NULL)
SELECT * FROM usable u WHERE NOT EXISTS (
  SELECT 1 FROM usable v
  WHERE v.startingAirport = u.startingAirport AND v.destinationAirport = u.destinationAirport
    AND v.totalFare <= u.totalFare AND v.travel_seconds <= u.travel_seconds AND v.n_legs <= u.n_legs
    AND (v.totalFare < u.totalFare OR v.travel_seconds < u.travel_seconds OR v.n_legs < u.n_legs))
"""

CONCURRENT_FLIGHTS_SQL = """
WITH lists AS (
  SELECT string_split(segmentsAirlineCode, '||') AS c, string_split(segmentsDepartureAirportCode, '||') AS a,
         string_split(segmentsArrivalAirportCode, '||') AS b, string_split(segmentsDepartureTimeEpochSeconds, '||') AS d,
         string_split(segmentsArrivalTimeEpochSeconds, '||') AS e
  FROM itineraries
), tokens AS (
  SELECT c[i] AS code, a[i] AS a, b[i] AS b, d[i] AS d, e[i] AS e FROM (SELECT *, unnest(range(1, len(c) + 1)) AS i FROM lists)
), legs AS (
  SELECT DISTINCT code, a, b, TRY_CAST(d AS BIGINT) AS t0, TRY_CAST(e AS BIGINT) AS t1 FROM tokens
  WHERE code <> '' AND a <> '' AND b <> '' AND regexp_full_match(d, '[+-]?[0-9]+') AND regexp_full_match(e, '[+-]?[0-9]+')
), flown AS (SELECT * FROM legs WHERE t1 > t0 AND t1 - t0 <= 86400 AND t0 >= -62135596800 AND t1 <= 253402300799
), parts AS (
  SELECT code, t0, t1, unnest(range(CAST(floor(t0 / 3600) AS BIGINT), CAST(floor((t1 - 1) / 3600) AS BIGINT) + 1)) AS h FROM flown
), moments AS (SELECT DISTINCT code, h, greatest(t0, h * 3600) AS m FROM parts
), counted AS (
  SELECT p.code, p.h, m, count(*) AS n FROM moments q JOIN parts p ON p.code = q.code AND p.h = q.h AND p.t0 <= m AND m < p.t1 GROUP BY ALL
), totals AS (SELECT code, h, count(*) AS n FROM parts GROUP BY ALL)
SELECT t.code AS airline_code, make_timestamp(t.h * 3600000000) AS hour_start, t.n AS n_flights, max(c.n) AS peak_flights
FROM totals t JOIN counted c ON c.code = t.code AND c.h = t.h GROUP BY ALL
"""

CARRIER_COMBINATIONS_SQL = """
WITH lists AS (
  SELECT row_number() OVER () AS id, string_split(segmentsAirlineCode, '||') AS c, string_split(segmentsCabinCode, '||') AS k FROM itineraries
), legs AS (SELECT id, c[i] AS code, k[i] AS cabin FROM (SELECT *, unnest(range(1, len(c) + 1)) AS i FROM lists)
), sets AS (
  SELECT id, list_sort(list(DISTINCT code || ':' || cabin)) AS items FROM legs WHERE code <> '' AND cabin <> '' GROUP BY id
), parts AS (
  SELECT list_filter(items, lambda x, i: (mask >> (i - 1)) & 1 = 1) AS combo
  FROM (SELECT items, unnest(range(1, 1 << len(items))) AS mask FROM sets)
)
SELECT array_to_string(combo, ' + ') AS combination, CAST(len(combo) AS INTEGER) AS n_items, count(*) AS n_offers,
       count(*) / (SELECT count(*) FROM sets) AS share
FROM parts GROUP BY combo HAVING count(*) * 1000 >= (SELECT count(*) FROM sets)
"""

FARE_INDEX_SQL = """
WITH offers AS (
  SELECT *, CAST(totalFare AS DECIMAL(28, 2)) AS fare, (flightDate - searchDate) // 7 AS ahead,
         CAST(date_trunc('week', searchDate) AS DATE) AS week
  FROM itineraries WHERE isfinite(totalFare) AND searchDate <= flightDate
), beside AS (
  SELECT week, fare, CAST(sum(fare) OVER alike AS DOUBLE) / count(*) OVER alike AS usual
  FROM offers WINDOW alike AS (PARTITION BY startingAirport, destinationAirport, ahead)
)
SELECT week, count(*) AS n_offers, CAST(sum(fare) AS DOUBLE) / count(*) AS avg_fare,
       CASE WHEN sum(usual) <> 0 THEN 100 * CAST(sum(fare) AS DOUBLE) / sum(usual) END AS fare_index
FROM beside GROUP BY week"""
