"""Profile queries over the typed offer table of a table folder.

Each function takes the session and the folder holding ``itineraries`` and
returns a DataFrame. Queries on the wide table prepare it with five leg
positions, the most any offer has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.operators import prepare, profile, segments
from farelens.operators.dictionary import category_dictionary as _category_dictionary
from farelens.operators.fares import fare_cents
from farelens.operators.ingest import extract_months
from farelens.schema import (
    AIRPORT_COLUMNS,
    CORRELATION_COLUMNS,
    DATE_COLUMNS,
    FLAG_COLUMNS,
    MAX_LEGS,
    OFFER_COLUMNS,
    OFFER_FIELDS,
    REDUNDANT_COLUMNS,
    SEGMENT_COLUMNS,
    SEGMENT_NUMBER_COLUMNS,
    SEGMENT_TIME_COLUMNS,
)
from farelens.session import prepare_session
from farelens.sources.tables import read_itineraries


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare_session(spark)
    return read_itineraries(spark, tables_dir)


def _wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare.prepare_itineraries(_raw(spark, tables_dir), MAX_LEGS)


def numeric_wide_columns(wide: DataFrame) -> list[str]:
    """Numbers and the duration in seconds; booleans and timestamps are not numeric here."""
    return prepare.wide_columns_of(wide, "numeric")


def histogram_wide_columns(wide: DataFrame) -> list[str]:
    """Numbers and timestamps; the duration and booleans are left out."""
    kept = set(prepare.exclude_columns(wide, ["travelDuration"]).columns)
    kinds = prepare.wide_columns_of(wide, "numeric") + prepare.wide_columns_of(wide, "timestamp")
    return [c for c in wide.columns if c in kept and c in kinds]


def dictionary_columns() -> list[str]:
    """Text columns of the wide table that get a category dictionary."""
    scalars = ["legId", "startingAirport", "destinationAirport", "fareBasisCode"]
    lists = [c for c in SEGMENT_COLUMNS if c not in SEGMENT_TIME_COLUMNS + SEGMENT_NUMBER_COLUMNS]
    return scalars + [f"{c}_{i}" for c in lists for i in range(1, MAX_LEGS + 1)]


def prepare_itineraries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned 65-column wide table."""
    return _wide(spark, tables_dir)


def search_flight_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offers and average fare per calendar month of search and of flight: when trips of a season are looked for."""
    offers = extract_months(_raw(spark, tables_dir)).where("searchMonth is not null and flightMonth is not null")
    priced = F.when(F.abs("totalFare") < F.lit(float("inf")), fare_cents())
    return offers.groupBy("searchMonth", "flightMonth").agg(
        F.count(F.lit(1)).alias("n_offers"), (F.sum(priced).cast("double") / F.count(priced)).alias("avg_fare")
    )


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _raw(spark, tables_dir)
    return profile.table_shape(raw, prepare.prepare_itineraries(raw, MAX_LEGS))


def column_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.column_info(_raw(spark, tables_dir))


def wide_column_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.column_info(_wide(spark, tables_dir))


def duplicate_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.duplicate_count(_raw(spark, tables_dir))


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.null_counts(_wide(spark, tables_dir))


def describe_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    wide = _wide(spark, tables_dir)
    return profile.describe_columns(wide, numeric_wide_columns(wide), exact=True)


def describe_columns_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    wide = _wide(spark, tables_dir)
    return profile.describe_columns(wide, numeric_wide_columns(wide), exact=False)


def histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    wide = _wide(spark, tables_dir)
    return profile.histograms(wide, histogram_wide_columns(wide), bins=10)


def boolean_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.boolean_counts(_raw(spark, tables_dir), FLAG_COLUMNS)


def airport_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.airport_counts(_raw(spark, tables_dir), AIRPORT_COLUMNS)


def airport_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.rank_frequencies(profile.airport_counts(_raw(spark, tables_dir), AIRPORT_COLUMNS))


def value_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.value_shares(_raw(spark, tables_dir), FLAG_COLUMNS + AIRPORT_COLUMNS)


def monthly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.monthly_volume(_raw(spark, tables_dir))


def lead_time_box(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.lead_time_box(_raw(spark, tables_dir), exact=True)


def lead_time_box_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.lead_time_box(_raw(spark, tables_dir), exact=False)


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.correlation_matrix(_wide(spark, tables_dir), CORRELATION_COLUMNS)


def approx_distinct_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.approx_distinct_values(_raw(spark, tables_dir))


def category_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _category_dictionary(_wide(spark, tables_dir), dictionary_columns())


def preview_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.preview(_raw(spark, tables_dir), 5)


def travel_duration_seconds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.travel_duration_seconds(_raw(spark, tables_dir))


def segment_route_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.segment_route_labels(_wide(spark, tables_dir))


def segment_route_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.segment_route_counts(_wide(spark, tables_dir))


def top_segment_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.top_segment_routes(segments.segment_route_counts(_wide(spark, tables_dir)), 10)


def segment_distance_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.segment_distance_duration(_wide(spark, tables_dir))


def itinerary_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.itinerary_legs(_raw(spark, tables_dir))


# Reference SQL (DuckDB) for the queries above, over a view named itineraries.
# The wide-table SQL is generated from the column lists: 15 scalars, then
# positions 1-5 of each leg list.

_NULL_TOKENS_SQL = "('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a')"
_DURATION_RE = r"P(([0-9]+)D)?(T(([0-9]+)H)?(([0-9]+)M)?(([0-9]+)S)?)?"


def _duration_sql(c: str) -> str:
    def part(group: int) -> str:
        return f"coalesce(TRY_CAST(nullif(regexp_extract({c}, '^{_DURATION_RE}$', {group}), '') AS BIGINT), 0)"

    return (
        f"CASE WHEN regexp_full_match({c}, '{_DURATION_RE}') AND regexp_matches({c}, '[0-9]') "
        f"THEN {part(2)} * 86400 + {part(5)} * 3600 + {part(7)} * 60 + {part(9)} END"
    )


def _wide_select_sql() -> str:
    cols = []
    for name, _ in OFFER_FIELDS:
        if name in REDUNDANT_COLUMNS or name in SEGMENT_COLUMNS:
            continue
        if name in DATE_COLUMNS:
            cols.append(f"CAST({name} AS TIMESTAMP) AS {name}")
        elif name == "travelDuration":
            cols.append(f"{_duration_sql(name)} AS {name}")
        else:
            cols.append(name)
    for c in SEGMENT_COLUMNS:
        for i in range(1, MAX_LEGS + 1):
            tok = f"string_split({c}, '||')[{i}]"
            if c in SEGMENT_TIME_COLUMNS:
                expr = f"CAST(TRY_CAST({tok} AS TIMESTAMPTZ) AS TIMESTAMP)"
            elif c in SEGMENT_NUMBER_COLUMNS:
                expr = f"TRY_CAST(CASE WHEN {tok} IN {_NULL_TOKENS_SQL} THEN NULL ELSE {tok} END AS DOUBLE)"
            else:
                expr = tok
            cols.append(f"{expr} AS {c}_{i}")
    return "SELECT " + ",\n  ".join(cols) + "\nFROM itineraries"


WIDE_SQL = _wide_select_sql()

_WIDE_TYPES = (
    [("legId", "string"), ("searchDate", "timestamp"), ("flightDate", "timestamp"),
     ("startingAirport", "string"), ("destinationAirport", "string"), ("fareBasisCode", "string"),
     ("travelDuration", "bigint"), ("elapsedDays", "int"), ("isBasicEconomy", "boolean"),
     ("isRefundable", "boolean"), ("isNonStop", "boolean"), ("baseFare", "double"),
     ("totalFare", "double"), ("seatsRemaining", "int"), ("totalTravelDistance", "double")]
    + [
        (f"{c}_{i}", "timestamp" if c in SEGMENT_TIME_COLUMNS else "double" if c in SEGMENT_NUMBER_COLUMNS else "string")
        for c in SEGMENT_COLUMNS
        for i in range(1, MAX_LEGS + 1)
    ]
)


def _q(name: str) -> str:
    return f'"{name}"'


def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


TABLE_SHAPE_SQL = f"""WITH wide AS ({WIDE_SQL})
SELECT 'raw' AS stage, (SELECT count(*) FROM itineraries) AS n_rows, 27 AS n_columns
UNION ALL
SELECT 'wide', (SELECT count(*) FROM wide), {len(_WIDE_TYPES)}"""

COLUMN_INFO_SQL = _union(
    [
        f"SELECT {i} AS position, '{name}' AS column_name, '{kind}' AS data_type, count({_q(name)}) AS n_non_null FROM itineraries"
        for i, (name, kind) in enumerate(OFFER_FIELDS)
    ]
)

WIDE_COLUMN_INFO_SQL = f"WITH wide AS ({WIDE_SQL})\n" + _union(
    [
        f"SELECT {i} AS position, '{name}' AS column_name, '{kind}' AS data_type, count({_q(name)}) AS n_non_null FROM wide"
        for i, (name, kind) in enumerate(_WIDE_TYPES)
    ]
)

DUPLICATE_COUNT_SQL = """
SELECT (SELECT count(*) FROM itineraries) - (SELECT count(*) FROM (SELECT DISTINCT * FROM itineraries)) AS n_duplicates
"""

NULL_COUNTS_SQL = f"WITH wide AS ({WIDE_SQL})\n" + _union(
    [
        f"SELECT '{name}' AS column_name, count(*) FILTER (WHERE {_q(name)} IS NULL"
        + (f" OR isnan({_q(name)})" if kind == "double" else "")
        + ") AS n_null FROM wide"
        for name, kind in _WIDE_TYPES
    ]
)

_NUMERIC_WIDE = [name for name, kind in _WIDE_TYPES if kind in ("int", "bigint", "double")]


def _describe_part(name: str) -> str:
    v = f"CAST(CASE WHEN isnan(CAST({_q(name)} AS DOUBLE)) THEN NULL ELSE {_q(name)} END AS DOUBLE)"
    return (
        f"SELECT '{name}' AS column_name, count({v}) AS n, avg({v}) AS mean, stddev_samp({v}) AS std, "
        f"min({v}) AS min, quantile_cont({v}, 0.25) AS p25, quantile_cont({v}, 0.5) AS p50, "
        f"quantile_cont({v}, 0.75) AS p75, max({v}) AS max FROM wide"
    )


DESCRIBE_COLUMNS_SQL = f"WITH wide AS ({WIDE_SQL})\n" + _union([_describe_part(n) for n in _NUMERIC_WIDE])

_HIST_COLUMNS = [
    (name, kind) for name, kind in _WIDE_TYPES if kind in ("int", "double", "timestamp")
]


def _hist_value(name: str, kind: str) -> str:
    if kind == "timestamp":
        return f"CAST(epoch_us({_q(name)}) AS DOUBLE) / 1000000.0"
    return f"CASE WHEN isnan(CAST({_q(name)} AS DOUBLE)) THEN NULL ELSE CAST({_q(name)} AS DOUBLE) END"


HISTOGRAMS_SQL = (
    f"WITH wide AS ({WIDE_SQL}),\nvals AS (\n"
    + _union([f"SELECT '{n}' AS column_name, {_hist_value(n, k)} AS v FROM wide" for n, k in _HIST_COLUMNS])
    + """
),
present AS (SELECT * FROM vals WHERE v IS NOT NULL),
bounds AS (
  SELECT column_name,
         CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS start,
         CASE WHEN min(v) = max(v) THEN 1.0 / 10 ELSE (max(v) - min(v)) / 10.0 END AS step
  FROM present GROUP BY column_name
),
guessed AS (
  SELECT p.column_name, p.v, b.start, b.step, CAST(floor((p.v - b.start) / b.step) AS INTEGER) AS g
  FROM present p JOIN bounds b USING (column_name)
),
binned AS (
  SELECT column_name,
         greatest(0, least(9, CASE WHEN start + CAST(g AS DOUBLE) * step > v THEN g - 1
                                   WHEN start + CAST(g + 1 AS DOUBLE) * step <= v THEN g + 1
                                   ELSE g END)) AS bin
  FROM guessed
),
counts AS (SELECT column_name, bin, count(*) AS n FROM binned GROUP BY ALL),
grid AS (SELECT column_name, start, step, CAST(unnest(range(10)) AS INTEGER) AS bin FROM bounds)
SELECT g.column_name, g.bin, g.start + CAST(g.bin AS DOUBLE) * g.step AS lo,
       g.start + CAST(g.bin + 1 AS DOUBLE) * g.step AS hi, coalesce(c.n, 0) AS n
FROM grid g LEFT JOIN counts c USING (column_name, bin)"""
)

BOOLEAN_COUNTS_SQL = _union(
    [
        f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS n FROM itineraries WHERE {c} IS NOT NULL GROUP BY {c}"
        for c in FLAG_COLUMNS
    ]
)

AIRPORT_COUNTS_SQL = _union(
    [
        f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS n FROM itineraries WHERE {c} IS NOT NULL GROUP BY {c}"
        for c in AIRPORT_COLUMNS
    ]
)

AIRPORT_RANKS_SQL = f"""WITH counts AS ({AIRPORT_COUNTS_SQL})
SELECT column_name, value, n,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value COLLATE "binary" ASC) AS INTEGER) AS rank
FROM counts"""

VALUE_SHARES_SQL = (
    "WITH counts AS (\n"
    + _union(
        [
            f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS n "
            f"FROM itineraries WHERE {c} IS NOT NULL GROUP BY {c}"
            for c in FLAG_COLUMNS + AIRPORT_COLUMNS
        ]
    )
    + "\n)\nSELECT column_name, value, n, 100.0 * n / sum(n) OVER (PARTITION BY column_name) AS pct FROM counts"
)

MONTHLY_VOLUME_SQL = """
SELECT strftime(flightDate, '%Y-%m') AS year_month, count(*) AS n
FROM itineraries WHERE flightDate IS NOT NULL GROUP BY 1
"""

LEAD_TIME_BOX_SQL = """
WITH leads AS (
  SELECT CAST(date_diff('day', searchDate, flightDate) AS DOUBLE) AS lead
  FROM itineraries WHERE searchDate IS NOT NULL AND flightDate IS NOT NULL
),
q AS (
  SELECT count(*) AS n, quantile_cont(lead, 0.25) AS q1, quantile_cont(lead, 0.5) AS median,
         quantile_cont(lead, 0.75) AS q3 FROM leads
),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo_f, q3 + 1.5 * (q3 - q1) AS hi_f FROM q)
SELECT f.n, f.q1, f.median, f.q3,
       least(f.q1, (SELECT min(lead) FROM leads WHERE lead >= f.lo_f)) AS whisker_lo,
       greatest(f.q3, (SELECT max(lead) FROM leads WHERE lead <= f.hi_f)) AS whisker_hi,
       CASE WHEN f.n > 0 THEN (SELECT count(*) FROM leads WHERE lead < f.lo_f OR lead > f.hi_f) END AS n_outliers
FROM f
"""


def _corr_value(name: str) -> str:
    return f"CASE WHEN isnan(CAST({name} AS DOUBLE)) THEN NULL ELSE CAST({name} AS DOUBLE) END"


def _corr_part(a: str, b: str) -> str:
    x, y = _corr_value(a), _corr_value(b)
    if a == b:
        r = f"CASE WHEN regr_sxx({y}, {x}) > 0 THEN 1.0 END"
    else:
        r = (
            f"CASE WHEN regr_sxx({y}, {x}) > 0 AND regr_syy({y}, {x}) > 0 "
            f"THEN regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})) END"
        )
    return f"SELECT '{a}' AS column_a, '{b}' AS column_b, {r} AS r FROM wide"


CORRELATION_MATRIX_SQL = f"WITH wide AS ({WIDE_SQL})\n" + _union(
    [_corr_part(a, b) for a in CORRELATION_COLUMNS for b in CORRELATION_COLUMNS]
)

CATEGORY_DICTIONARY_SQL = (
    f"WITH wide AS ({WIDE_SQL}),\nvals AS (\n"
    + _union([f"SELECT DISTINCT '{c}' AS column_name, {_q(c)} AS value FROM wide WHERE {_q(c)} IS NOT NULL" for c in dictionary_columns()])
    + """
)
SELECT column_name, value,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY value COLLATE "binary") - 1 AS INTEGER) AS code
FROM vals"""
)

PREVIEW_OFFERS_SQL = (
    "SELECT * FROM itineraries ORDER BY "
    + ", ".join(f"{_q(c)} {'COLLATE \"binary\" ' if k == 'string' else ''}ASC NULLS FIRST" for c, k in OFFER_FIELDS)
    + " LIMIT 5"
)

TRAVEL_DURATION_SECONDS_SQL = f"""
SELECT travelDuration, {_duration_sql('travelDuration')} AS travel_seconds
FROM (SELECT DISTINCT travelDuration FROM itineraries WHERE travelDuration IS NOT NULL)
"""

SEGMENT_ROUTE_LABELS_SQL = f"WITH wide AS ({WIDE_SQL})\n" + _union(
    [
        f"SELECT legId, {i} AS segment, coalesce(segmentsDepartureAirportCode_{i}, 'nan') || ' -> ' || "
        f"coalesce(segmentsArrivalAirportCode_{i}, 'nan') AS route FROM wide"
        for i in range(1, MAX_LEGS + 1)
    ]
)

SEGMENT_ROUTE_COUNTS_SQL = f"""WITH labels AS ({SEGMENT_ROUTE_LABELS_SQL})
SELECT segment, route, count(*) AS n FROM labels GROUP BY segment, route"""

TOP_SEGMENT_ROUTES_SQL = f"""WITH counts AS ({SEGMENT_ROUTE_COUNTS_SQL})
SELECT segment, rank, route, n FROM (
  SELECT segment, CAST(row_number() OVER (PARTITION BY segment ORDER BY n DESC, route COLLATE "binary") AS INTEGER) AS rank,
         route, n FROM counts)
WHERE rank <= 10"""

SEGMENT_DISTANCE_DURATION_SQL = (
    f"WITH wide AS ({WIDE_SQL}),\npoints AS (\n"
    + _union(
        [
            f"SELECT {i} AS segment, segmentsDistance_{i} AS distance, segmentsDurationInSeconds_{i} AS duration_seconds FROM wide"
            for i in range(1, MAX_LEGS + 1)
        ]
    )
    + """
)
SELECT segment, distance, duration_seconds, count(*) AS n FROM points
WHERE distance IS NOT NULL AND NOT isnan(distance) AND duration_seconds IS NOT NULL AND NOT isnan(duration_seconds)
GROUP BY ALL"""
)


def _leg_token(c: str) -> str:
    return f"string_split({c}, '||')[leg]"


def _leg_number(c: str) -> str:
    tok = _leg_token(c)
    return f"TRY_CAST(CASE WHEN {tok} IN {_NULL_TOKENS_SQL} THEN NULL ELSE {tok} END AS DOUBLE)"


ITINERARY_LEGS_SQL = f"""
WITH legs AS (
  SELECT *, CAST(unnest(range(1, len(string_split(segmentsDepartureAirportCode, '||')) + 1)) AS INTEGER) AS leg
  FROM itineraries WHERE segmentsDepartureAirportCode IS NOT NULL
)
SELECT legId, searchDate, leg,
       {_leg_token('segmentsDepartureAirportCode')} AS departure_airport,
       {_leg_token('segmentsArrivalAirportCode')} AS arrival_airport,
       CAST(TRY_CAST({_leg_token('segmentsDepartureTimeRaw')} AS TIMESTAMPTZ) AS TIMESTAMP) AS departure_utc,
       CAST(TRY_CAST({_leg_token('segmentsArrivalTimeRaw')} AS TIMESTAMPTZ) AS TIMESTAMP) AS arrival_utc,
       {_leg_token('segmentsAirlineName')} AS airline_name,
       {_leg_token('segmentsAirlineCode')} AS airline_code,
       {_leg_token('segmentsEquipmentDescription')} AS equipment,
       {_leg_token('segmentsCabinCode')} AS cabin,
       {_leg_number('segmentsDurationInSeconds')} AS duration_seconds,
       {_leg_number('segmentsDistance')} AS distance
FROM legs
"""

SEARCH_FLIGHT_MONTHS_SQL = """
SELECT CAST(month(searchDate) AS INTEGER) AS searchMonth, CAST(month(flightDate) AS INTEGER) AS flightMonth,
       count(*) AS n_offers,
       CAST(sum(CASE WHEN isfinite(totalFare) THEN CAST(totalFare AS DECIMAL(28, 2)) END) AS DOUBLE)
         / count(*) FILTER (WHERE isfinite(totalFare)) AS avg_fare
FROM itineraries WHERE searchDate IS NOT NULL AND flightDate IS NOT NULL GROUP BY ALL
"""
