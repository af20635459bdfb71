import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from farelens.operators import prepare, profile, segments
from farelens.operators.dictionary import category_dictionary
from farelens.schema import OFFER_SCHEMA
from rows import offer_row


def _values(spark, values, kind="double"):
    return spark.createDataFrame([(v,) for v in values], f"x {kind}")


def _offers(spark, rows):
    return spark.createDataFrame(rows, OFFER_SCHEMA)


def test_split_pads_with_null_and_keeps_empty_tokens(spark):
    df = spark.createDataFrame([("a||b",), ("||b",), ("a",), (None,)], "segmentsCabinCode string")
    got = df.select(*prepare.widened_columns("segmentsCabinCode", 2)).collect()
    assert [tuple(r) for r in got] == [("a", "b"), ("", "b"), ("a", None), (None, None)]


def test_wide_table_has_65_typed_columns(spark):
    wide = prepare.prepare_itineraries(_offers(spark, [offer_row()]))
    assert len(wide.columns) == 65
    r = wide.first()
    assert r.searchDate == dt.datetime(2022, 4, 16, 0, 0)
    assert r.travelDuration == 16200
    assert r.segmentsDistance_1 == 190.0 and r.segmentsDistance_3 is None
    assert r.segmentsDepartureTimeRaw_1 == dt.datetime(2022, 4, 17, 12, 0)
    kinds = dict((f.name, f.dataType.simpleString()) for f in wide.schema.fields)
    assert kinds["travelDuration"] == "bigint" and kinds["segmentsArrivalTimeRaw_5"] == "timestamp"


def test_leg_labels_and_lead_time(spark):
    wide = prepare.prepare_itineraries(_offers(spark, [offer_row()]))
    labels = [r.route for r in segments.segment_route_labels(wide).orderBy("segment").collect()]
    assert labels == ["BOS -> LGA", "LGA -> ATL", "nan -> nan", "nan -> nan", "nan -> nan"]
    box = profile.lead_time_box(_offers(spark, [offer_row()])).first()
    assert box.n == 1 and box.median == 1.0


def test_duplicates_count_nulls_as_equal(spark):
    df = _values(spark, [None, None, None, 1.0])
    assert profile.duplicate_count(df).first().n_duplicates == 2
    assert profile.duplicate_count(df.filter(F.lit(False))).first().n_duplicates == 0


def test_summary_statistics(spark):
    df = _values(spark, [1.0, 2.0, 4.0, 9.0, 100.0, None, float("nan")])
    r = profile.describe_columns(df, ["x"]).first()
    assert r.n == 5 and r.mean == pytest.approx(23.2) and r.std == pytest.approx(43.043002, abs=1e-6)
    assert (r.min, r.p25, r.p50, r.p75, r.max) == (1.0, 2.0, 4.0, 9.0, 100.0)
    q = profile.describe_columns(_values(spark, [1.0, 2.0, 4.0, 9.0]), ["x"]).first()
    assert (q.p25, q.p50, q.p75) == (1.75, 3.0, 5.25)
    one = profile.describe_columns(_values(spark, [3.0]), ["x"]).first()
    assert one.std is None and one.p50 == 3.0
    none = profile.describe_columns(_values(spark, [None]), ["x"]).first()
    assert none.n == 0 and none.mean is None and none.p25 is None


def test_approximate_quartiles_are_values_of_the_column(spark):
    vals = [float(i) for i in range(1, 1001)]
    r = profile.describe_columns(_values(spark, vals), ["x"], exact=False).first()
    for got, q in ((r.p25, 0.25), (r.p50, 0.5), (r.p75, 0.75)):
        assert got in vals and abs(vals.index(got) - 999 * q) <= 0.01 * 1000


def test_exact_quartiles_of_a_column_sorted_over_many_partitions(spark):
    # Values with very different counts, so that quartiles fall inside and between partitions.
    rows = [(float(i * i % 997), float(i) if i % 3 else None) for i in range(4000)] + [(5.0, 1.5)] * 2000
    df = spark.createDataFrame(rows, "x double, y double").repartition(6)
    for r in profile.describe_columns(df, ["x", "y"]).collect():
        ordered = sorted(row["xy".index(r.column_name)] for row in rows if row["xy".index(r.column_name)] is not None)
        for got, q in ((r.p25, 0.25), (r.p50, 0.5), (r.p75, 0.75)):
            place = (len(ordered) - 1) * q
            low, high = ordered[math.floor(place)], ordered[math.ceil(place)]
            assert got == pytest.approx(low + (place - math.floor(place)) * (high - low))


def test_duplicates_differ_in_any_value(spark):
    t = dt.datetime(2022, 4, 1, 0, 0, 0, 1)
    rows = [(None, "a", 0.0, t), ("a", None, 0.0, t), ("a", None, -0.0, t), ("a", "", 0.0, t), ("a", "null", 0.0, t),
            ("a", None, 0.0, t.replace(microsecond=2)), ("a", None, float("nan"), t), ("a", None, float("nan"), t)]
    df = spark.createDataFrame(rows, "`x.1` string, b string, d double, t timestamp")
    assert profile.duplicate_count(df).first().n_duplicates == 2


def test_approximate_box_plot(spark):
    start = dt.date(2022, 4, 1)
    leads = [i % 61 for i in range(610)] + [400]
    # One offer per lead time.
    rows = [offer_row(searchDate=start, flightDate=start + dt.timedelta(days=d)) for d in leads]
    r = profile.lead_time_box(_offers(spark, rows), exact=False).first()
    assert r.n == 611 and (r.whisker_lo, r.whisker_hi, r.n_outliers) == (0.0, 60.0, 1)
    for got, q in ((r.q1, 0.25), (r.median, 0.5), (r.q3, 0.75)):
        assert abs(sorted(leads).index(got) - 610 * q) <= 0.01 * 611 + leads.count(got)


def test_box_plot_whiskers_and_outliers(spark):
    searches = [dt.date(2022, 4, 1)] * 5
    leads = [1, 2, 4, 9, 100]
    rows = [offer_row(searchDate=s, flightDate=s + dt.timedelta(days=d)) for s, d in zip(searches, leads)]
    rows.append(offer_row(searchDate=None))
    r = profile.lead_time_box(_offers(spark, rows)).first()
    assert (r.n, r.q1, r.median, r.q3) == (5, 2.0, 4.0, 9.0)
    assert (r.whisker_lo, r.whisker_hi, r.n_outliers) == (1.0, 9.0, 1)
    empty = profile.lead_time_box(_offers(spark, rows).filter(F.lit(False))).first()
    assert empty.n == 0 and empty.q1 is None and empty.n_outliers is None


def test_histograms(spark):
    h = profile.histograms(_values(spark, [1.0, 2.0, 4.0, 9.0, 100.0, None]), ["x"]).orderBy("bin").collect()
    assert [r.n for r in h] == [4, 0, 0, 0, 0, 0, 0, 0, 0, 1]
    assert h[0].lo == 1.0 and h[-1].hi == pytest.approx(100.0)
    c = profile.histograms(_values(spark, [5.0, 5.0]), ["x"]).orderBy("bin").collect()
    assert (c[0].lo, c[-1].hi) == (4.5, 5.5) and c[5].n == 2 and sum(r.n for r in c) == 2
    assert profile.histograms(_values(spark, [None]), ["x"]).count() == 0


def test_correlation(spark):
    df = spark.createDataFrame(
        [(1.0, 2.0, 7.0), (2.0, 3.0, 7.0), (5.0, 4.0, 7.0), (None, 9.0, 7.0), (7.0, None, 7.0)],
        "a double, b double, c double",
    )
    got = {(r.column_a, r.column_b): r.r for r in profile.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert len(got) == 9
    assert got[("a", "b")] == pytest.approx(0.960769, abs=1e-6) and got[("a", "b")] == got[("b", "a")]
    assert got[("a", "c")] is None and got[("c", "c")] is None and got[("a", "a")] == 1.0


def test_value_counts_shares_and_ranks(spark):
    rows = [offer_row(startingAirport=a) for a in ["LAX", "LAX", "SFO", "OAK", "OAK", " LAX", ""]]
    rows.append(offer_row(startingAirport=None))
    df = _offers(spark, rows)
    counts = {r.value: r.n for r in profile.airport_counts(df, ["startingAirport"]).collect()}
    assert counts == {"LAX": 2, "SFO": 1, "OAK": 2, " LAX": 1, "": 1}
    ranks = {r.value: r.rank for r in profile.rank_frequencies(profile.airport_counts(df, ["startingAirport"])).collect()}
    assert ranks == {"LAX": 1, "OAK": 2, "": 3, " LAX": 4, "SFO": 5}
    shares = profile.value_shares(df, ["startingAirport", "isNonStop"]).collect()
    by_col = {}
    for r in shares:
        by_col.setdefault(r.column_name, 0.0)
        by_col[r.column_name] += r.pct
    assert by_col == pytest.approx({"startingAirport": 100.0, "isNonStop": 100.0})
    assert {r.value for r in shares if r.column_name == "isNonStop"} == {"false"}


def test_category_dictionary_matches_a_sorted_numbering(spark):
    values = ["b", "a", "", "B", "a", None, "é", "ab"] * 3
    df = spark.createDataFrame([(v, v and v.upper()) for v in values], "c1 string, c2 string").repartition(5)
    got = {(r.column_name, r.value): r.code for r in category_dictionary(df, ["c1", "c2"], checkpoint=False).collect()}
    for col, vals in (("c1", values), ("c2", [v and v.upper() for v in values])):
        ordered = sorted({v for v in vals if v is not None}, key=lambda s: s.encode("utf-8"))
        assert {v: got[(col, v)] for v in ordered} == {v: i for i, v in enumerate(ordered)}


def test_approx_distinct_values_within_tolerance(spark):
    df = spark.range(20000).select((F.col("id") % 5000).cast("string").alias("a"), (F.col("id") % 7).alias("b"))
    got = {r.column_name: r.n_distinct for r in profile.approx_distinct_values(df).collect()}
    assert abs(got["a"] - 5000) <= 0.05 * 5000 and abs(got["b"] - 7) <= 2


def test_monthly_volume_keeps_years_apart(spark):
    rows = [offer_row(flightDate=d) for d in [dt.date(2022, 5, 1), dt.date(2023, 5, 2), dt.date(2022, 5, 30)]]
    rows.append(offer_row(flightDate=None))
    got = {r.year_month: r.n for r in profile.monthly_volume(_offers(spark, rows)).collect()}
    assert got == {"2022-05": 2, "2023-05": 1}


def test_preview_orders_by_all_columns_nulls_first(spark):
    rows = [offer_row(legId=x) for x in ["b", "a", None, "c"]]
    got = [r.legId for r in profile.preview(_offers(spark, rows), 3).collect()]
    assert got == [None, "a", "b"]


def test_itinerary_legs_long_form(spark):
    rows = [offer_row(), offer_row(segmentsDepartureAirportCode=None),
            offer_row(segmentsDistance="190", segmentsEquipmentDescription="||x")]
    legs = segments.itinerary_legs(_offers(spark, rows)).orderBy("leg").collect()
    assert len(legs) == 4
    assert legs[0].departure_airport == "BOS" and legs[0].arrival_airport == "LGA"
    assert legs[0].departure_utc == dt.datetime(2022, 4, 17, 12, 0)
    missing = [r for r in legs if r.leg == 2 and r.distance is None]
    assert missing and missing[0].equipment == "x"
    assert not any(isinstance(r.distance, float) and math.isnan(r.distance) for r in legs)


def test_select_by_type_and_exclusion(spark):
    wide = prepare.prepare_itineraries(_offers(spark, [offer_row()]))
    numeric = prepare.select_by_type(wide, "numeric").columns
    assert "travelDuration" in numeric and "isNonStop" not in numeric and "searchDate" not in numeric
    kept = prepare.exclude_columns(wide, ["legId"], pattern="_[2-5]$").columns
    assert kept == sorted(kept) and "legId" not in kept and "segmentsDistance_2" not in kept
    assert "segmentsDistance_1" in kept


def test_profile_report_has_every_section_and_every_leg(spark, sf_tiny):
    from pyspark.sql import functions as F

    from farelens.operators import prepare
    from farelens.plans.profile_job import profile_report
    from farelens.sources.tables import read_itineraries

    # One offer of the table is given a sixth leg for the test.
    raw = read_itineraries(spark, sf_tiny).limit(40).cache()
    codes = ("segmentsDepartureAirportCode", "segmentsArrivalAirportCode")
    longer = raw.limit(1).withColumns({c: F.lit("QQA||QQB||QQC||QQD||QQE||QQF") for c in codes})
    raw = raw.unionByName(longer)
    report = {(r.section, r.column_name, r["item"]): r.value for r in profile_report(raw, prepare.prepare_itineraries(raw, 6)).collect()}
    assert report["shape", "raw", "n_rows"] == 41 and report["shape", "raw", "n_columns"] == 27
    assert report["raw_type", "totalFare", "double"] == 41
    assert report["top_segment_route", "segment 6", "QQF -> QQF"] == 1
    fares = [r.totalFare for r in raw.collect()]
    assert report["histogram", "totalFare", "bin 0 lo"] == min(fares)
    assert abs(report["histogram", "totalFare", "bin 9 hi"] - max(fares)) < 1e-6
    assert sum(report["histogram", "totalFare", f"bin {i} n"] for i in range(10)) == 41
    flags = [v for (s, c, i), v in report.items() if s == "value_frequency" and c == "isNonStop" and i.endswith(" n")]
    assert sum(flags) == 41
