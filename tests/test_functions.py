import datetime as dt

from pyspark.sql import functions as F

from farelens.functions import (
    control_trim,
    is_int32_text,
    iso_duration_seconds,
    iso_to_utc,
    lenient_date,
    strict_bool,
    to_finite_double,
)


def _one(spark, expr, values, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_control_trim_strips_tabs_and_spaces_but_keeps_case(spark):
    assert _one(spark, control_trim, [" \tBos \t", "\x01x\x1f", "", None]) == ["Bos", "x", "", None]


def test_lenient_dates_roll_over_and_ignore_trailing_text(spark):
    got = _one(spark, lenient_date, ["2022-02-30", "2022-13-01", "2022-00-10", "2022-4-5", "2022-04-05x",
                                     "2022/04/05", "", None, "20222-01-01", "2022-04-05555"])
    assert got == [dt.date(2022, 3, 2), dt.date(2023, 1, 1), dt.date(2021, 12, 10), dt.date(2022, 4, 5),
                   dt.date(2022, 4, 5), None, None, None, None, None]


def test_integer_text_is_signed_ascii_and_fits_32_bits(spark):
    got = _one(spark, is_int32_text, ["7", "+5", "-3", "7.0", "x", "", "2147483647", "2147483648", " 7", "1e3", "0007"])
    assert got == [True, True, True, False, False, False, True, False, False, False, True]


def test_flags_are_true_or_false_in_any_case(spark):
    assert _one(spark, strict_bool, ["TRUE", "false", "True", "yes", "1", ""]) == [True, False, True, None, None, None]


def test_doubles_are_finite_decimal_numbers(spark):
    got = _one(spark, to_finite_double, ["190", "1.5", ".5", "-2e3", "NaN", "Infinity", "1e999", "0x10", "1.5d", "",
                                         "5.", "+.5e-3", "0x1p3", "1 2", " 2", "-Infinity", ".", "1e", "1.5D"])
    assert got == [190.0, 1.5, 0.5, -2000.0, None, None, None, None, None, None,
                   5.0, 0.0005, None, None, None, None, None, None, None]


def test_iso_durations_to_seconds(spark):
    got = _one(spark, iso_duration_seconds, ["PT2H29M", "PT45M", "P1D", "P1DT2H", "PT10S", "P", "PT", "junk", "pt2h", None])
    assert got == [8940, 2700, 86400, 93600, 10, None, None, None, None, None]


def test_local_times_with_offsets_become_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    got = _one(spark, iso_to_utc, ["2022-04-17T12:57:00.000-04:00", "bad", ""])
    assert got == [dt.datetime(2022, 4, 17, 16, 57), None, None]


def test_times_need_date_time_and_offset(spark):
    from farelens.functions.time import iso_duration_seconds, iso_to_utc

    texts = ["2022-04-17T12:57:00.000-04:00", "12:57", "2022", "2022-04-17T12:57:00", "2022-04-17T12:57:00Z\n", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(iso_to_utc("t").cast("string").alias("u"))
    assert [r.u for r in rows.collect()] == ["2022-04-17 16:57:00", None, None, None, None, None]
    durations = spark.createDataFrame([("PT2H",), ("PT2H\n",)], "t string").select(iso_duration_seconds("t").alias("s"))
    assert [r.s for r in durations.collect()] == [7200, None]


def test_integers_hold_sign_and_digits_alone(spark):
    from farelens.functions.text import to_int32, to_int32_trimmed

    rows = spark.createDataFrame([("5",), ("5\x7f",), ("-7",)], "t string")
    assert [tuple(r) for r in rows.select(to_int32("t"), to_int32_trimmed("t")).collect()] == [(5, 5), (None, None), (-7, -7)]
