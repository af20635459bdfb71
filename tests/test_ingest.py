import datetime as dt

import pytest
from pyspark.sql import functions as F

from farelens.operators.ingest import (
    ingest_offer_lines,
    rejected_offer_lines,
    valid_line_count,
    valid_line_count_by_file,
)
from farelens.schema import OFFER_COLUMNS
from rows import HEADER_LINE, VALID_FIELDS, VALID_LINE, with_field


def _lines(spark, values):
    return spark.createDataFrame(
        [("f.csv", i + 1, dt.datetime(2022, 4, 17), v) for i, v in enumerate(values)],
        "file_name string, line_no bigint, landed_at timestamp, value string",
    )


def _ingest(spark, values):
    return ingest_offer_lines(_lines(spark, values)).collect()


def test_valid_line_is_typed_in_header_order(spark):
    rows = _ingest(spark, [VALID_LINE])
    assert len(rows) == 1
    r = rows[0]
    assert r.file_name == "f.csv" and r.line_no == 1
    assert list(r.asDict())[2:] == OFFER_COLUMNS
    assert r.searchDate == dt.date(2022, 4, 16) and r.flightDate == dt.date(2022, 4, 17)
    assert (r.elapsedDays, r.seatsRemaining) == (0, 7)
    assert (r.baseFare, r.totalFare, r.totalTravelDistance) == (180.0, 210.5, 950.0)
    assert r.isNonStop is False and r.segmentsCabinCode == "coach||coach"


@pytest.mark.parametrize(
    "line",
    [
        HEADER_LINE,
        "",
        ",".join(VALID_FIELDS[:26]),
        ",".join(VALID_FIELDS[:26]) + ",",
        with_field(14, ""),
        with_field(13, "7.0"),
        with_field(13, "x"),
        with_field(8, "yes"),
        with_field(8, "1"),
        with_field(5, '"X,1"'),
        with_field(2, "2022/04/05"),
        with_field(12, "NaN"),
        with_field(14, "Infinity"),
    ],
)
def test_invalid_lines_are_dropped(spark, line):
    assert _ingest(spark, [line]) == []


@pytest.mark.parametrize(
    "line,column,expected",
    [
        (with_field(26, " "), "segmentsCabinCode", ""),
        (VALID_LINE + ",extra", "segmentsCabinCode", "coach||coach"),
        (with_field(3, ""), "startingAirport", ""),
        (with_field(23, ""), "segmentsEquipmentDescription", ""),
        (with_field(8, "TRUE"), "isBasicEconomy", True),
        (with_field(3, " \tBOS\t "), "startingAirport", "BOS"),
        (with_field(2, "2022-02-30"), "flightDate", dt.date(2022, 3, 2)),
        (with_field(2, "2022-13-01"), "flightDate", dt.date(2023, 1, 1)),
        (with_field(2, "2022-00-10"), "flightDate", dt.date(2021, 12, 10)),
        (with_field(2, "2022-4-5"), "flightDate", dt.date(2022, 4, 5)),
        (with_field(2, "2022-04-05x"), "flightDate", dt.date(2022, 4, 5)),
    ],
)
def test_lenient_lines_are_kept(spark, line, column, expected):
    rows = _ingest(spark, [line])
    assert len(rows) == 1
    assert rows[0][column] == expected


def test_ingest_and_quarantine_cover_every_line_once(spark):
    values = [HEADER_LINE, VALID_LINE, "", VALID_LINE, with_field(13, "x"), HEADER_LINE, with_field(2, "2022-4-5")]
    lines = _lines(spark, values)
    kept = {r.line_no for r in ingest_offer_lines(lines).select("line_no").collect()}
    dropped = rejected_offer_lines(lines).collect()
    assert kept == {2, 4, 7}
    assert {r.line_no for r in dropped} == {1, 3, 5, 6}
    assert {r.line_no: r.value for r in dropped}[5] == with_field(13, "x")
    assert valid_line_count(lines).first().asDict() == {"n_lines": 7, "n_valid": 3}
    per_file = valid_line_count_by_file(lines).first()
    assert (per_file.file_name, per_file.n_lines, per_file.n_valid) == ("f.csv", 7, 3)


def test_empty_input_counts_zero(spark):
    empty = _lines(spark, []).filter(F.lit(False))
    assert valid_line_count(empty).first().asDict() == {"n_lines": 0, "n_valid": 0}


def test_months_drop_the_year(spark):
    from farelens.operators.ingest import extract_months

    rows = extract_months(ingest_offer_lines(_lines(spark, [with_field(2, "2022-13-01")]))).first()
    assert (rows.searchMonth, rows.flightMonth) == (4, 1)
