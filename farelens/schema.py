"""Column names and schemas of the airfare offer data.

An offer is one purchasable ticket seen in a search. The raw files carry 27
comma-separated fields in a fixed order; the typed offer table keeps the same
names (camel case, as in the source files).
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 27 offer fields in file order, with the type each one takes once parsed.
OFFER_FIELDS: list[tuple[str, str]] = [
    ("legId", "string"),
    ("searchDate", "date"),
    ("flightDate", "date"),
    ("startingAirport", "string"),
    ("destinationAirport", "string"),
    ("fareBasisCode", "string"),
    ("travelDuration", "string"),
    ("elapsedDays", "int"),
    ("isBasicEconomy", "boolean"),
    ("isRefundable", "boolean"),
    ("isNonStop", "boolean"),
    ("baseFare", "double"),
    ("totalFare", "double"),
    ("seatsRemaining", "int"),
    ("totalTravelDistance", "double"),
    ("segmentsDepartureTimeEpochSeconds", "string"),
    ("segmentsDepartureTimeRaw", "string"),
    ("segmentsArrivalTimeEpochSeconds", "string"),
    ("segmentsArrivalTimeRaw", "string"),
    ("segmentsArrivalAirportCode", "string"),
    ("segmentsDepartureAirportCode", "string"),
    ("segmentsAirlineName", "string"),
    ("segmentsAirlineCode", "string"),
    ("segmentsEquipmentDescription", "string"),
    ("segmentsDurationInSeconds", "string"),
    ("segmentsDistance", "string"),
    ("segmentsCabinCode", "string"),
]

OFFER_COLUMNS: list[str] = [name for name, _ in OFFER_FIELDS]
N_OFFER_FIELDS = len(OFFER_FIELDS)

_SPARK_TYPES = {
    "string": T.StringType(),
    "date": T.DateType(),
    "int": T.IntegerType(),
    "boolean": T.BooleanType(),
    "double": T.DoubleType(),
}

OFFER_SCHEMA = T.StructType(
    [T.StructField(name, _SPARK_TYPES[kind], True) for name, kind in OFFER_FIELDS]
)

# Landed raw lines: one row per text line of a landed CSV file.
LINE_KEY = ["file_name", "line_no"]
LANDED_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("landed_at", T.TimestampType(), True),
        T.StructField("value", T.StringType(), True),
    ]
)

# The five fields the seasonal fare job works on.
ROUTE_COLUMNS = ["startingAirport", "destinationAirport"]
DISTANCE = "totalTravelDistance"
FARE = "totalFare"
FLIGHT_MONTH = "flightMonth"

# The two epoch-second lists repeat the ISO time lists and are dropped before profiling.
REDUNDANT_COLUMNS = ["segmentsDepartureTimeEpochSeconds", "segmentsArrivalTimeEpochSeconds"]

# Leg lists that are widened into one column per leg position, in widening order.
SEGMENT_COLUMNS = [
    "segmentsDepartureTimeRaw",
    "segmentsArrivalTimeRaw",
    "segmentsArrivalAirportCode",
    "segmentsDepartureAirportCode",
    "segmentsAirlineName",
    "segmentsAirlineCode",
    "segmentsEquipmentDescription",
    "segmentsDurationInSeconds",
    "segmentsDistance",
    "segmentsCabinCode",
]
SEGMENT_TIME_COLUMNS = ["segmentsDepartureTimeRaw", "segmentsArrivalTimeRaw"]
SEGMENT_NUMBER_COLUMNS = ["segmentsDurationInSeconds", "segmentsDistance"]
DATE_COLUMNS = ["searchDate", "flightDate"]
DURATION_COLUMN = "travelDuration"
FLAG_COLUMNS = ["isBasicEconomy", "isRefundable", "isNonStop"]
AIRPORT_COLUMNS = ["startingAirport", "destinationAirport"]

# Leg positions the profile reports on (the data has at most five legs).
MAX_LEGS = 5

# Columns of the correlation matrix, in report order.
CORRELATION_COLUMNS = [
    "baseFare",
    "elapsedDays",
    "seatsRemaining",
    "totalFare",
    "totalTravelDistance",
    "travelDuration",
]
