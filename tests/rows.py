"""Small offer rows built by the tests themselves."""

from __future__ import annotations

from farelens.schema import OFFER_COLUMNS

# A valid landed line, invented for the tests: two legs BOS -> LGA -> ATL.
VALID_FIELDS = [
    "leg1", "2022-04-16", "2022-04-17", "BOS", "ATL", "X1", "PT4H30M", "0", "False", "False", "False",
    "180.00", "210.50", "7", "950", "1650196800||1650204000",
    "2022-04-17T08:00:00.000-04:00||2022-04-17T10:00:00.000-04:00", "1650200400||1650213000",
    "2022-04-17T09:00:00.000-04:00||2022-04-17T12:30:00.000-04:00", "LGA||ATL", "BOS||LGA",
    "Alpha Air||Alpha Air", "AX||AX", "Type-1||Type-2", "3600||9000", "190||760", "coach||coach",
]
VALID_LINE = ",".join(VALID_FIELDS)
HEADER_LINE = ",".join(OFFER_COLUMNS)


def with_field(i: int, value: str) -> str:
    fields = list(VALID_FIELDS)
    fields[i] = value
    return ",".join(fields)


def offer_row(**overrides):
    """A typed offer (27 values in column order) with a few fields replaced."""
    import datetime as dt

    base = {
        "legId": "leg1", "searchDate": dt.date(2022, 4, 16), "flightDate": dt.date(2022, 4, 17),
        "startingAirport": "BOS", "destinationAirport": "ATL", "fareBasisCode": "X1",
        "travelDuration": "PT4H30M", "elapsedDays": 0, "isBasicEconomy": False, "isRefundable": False,
        "isNonStop": False, "baseFare": 180.0, "totalFare": 210.5, "seatsRemaining": 7,
        "totalTravelDistance": 950.0, "segmentsDepartureTimeEpochSeconds": VALID_FIELDS[15],
        "segmentsDepartureTimeRaw": VALID_FIELDS[16], "segmentsArrivalTimeEpochSeconds": VALID_FIELDS[17],
        "segmentsArrivalTimeRaw": VALID_FIELDS[18], "segmentsArrivalAirportCode": VALID_FIELDS[19],
        "segmentsDepartureAirportCode": VALID_FIELDS[20], "segmentsAirlineName": VALID_FIELDS[21],
        "segmentsAirlineCode": VALID_FIELDS[22], "segmentsEquipmentDescription": VALID_FIELDS[23],
        "segmentsDurationInSeconds": VALID_FIELDS[24], "segmentsDistance": VALID_FIELDS[25],
        "segmentsCabinCode": VALID_FIELDS[26],
    }
    base.update(overrides)
    return tuple(base[c] for c in OFFER_COLUMNS)
