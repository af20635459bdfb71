import csv
import io
import os

import pytest
from pyspark.sql import functions as F

from farelens.operators import sampling
from farelens.sources.csv_table import load_itinerary_csv
from farelens.sources.landed import scan_landed_files
from farelens.sources.tables import read_itineraries, read_offer_lines, table_path
from rows import HEADER_LINE, VALID_LINE, with_field


def test_line_numbers_are_exact_across_splits(spark, tmp_dir):
    folder = os.path.join(tmp_dir, "landing")
    os.makedirs(folder)
    expected = {}
    for k in range(3):
        text = [HEADER_LINE] + [with_field(0, f"leg{k}-{i}") for i in range(400)] + ["", VALID_LINE]
        path = os.path.join(folder, f"itineraries_{k:03d}.csv")
        with open(path, "w") as fh:
            fh.write("\n".join(text) + "\n")
        expected[k] = text
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        rows = scan_landed_files(spark, folder).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(rows) == sum(len(t) for t in expected.values())
    for r in rows:
        k = int(r.file_name.rsplit("_", 1)[1][:3])
        assert expected[k][r.line_no - 1] == r.value


_TOKENS = {"", "NA", "N/A", "NULL", "null", "NaN", "nan", "None", "n/a"}


def _csv_reference(value):
    """Brute-force reading of one CSV line with Python's csv module."""
    fields = next(csv.reader(io.StringIO(value)))
    return fields + [None] * (27 - len(fields))


def _convert_reference(kind, v):
    """The loader's value rules written out in plain Python."""
    import datetime as dt
    import math
    import re

    if v is None or v in _TOKENS:
        return None
    if kind == "date":
        m = re.fullmatch(r"(\d{4})-(\d{1,2})-(\d{1,2})", v)
        if not m:
            return None
        try:
            return dt.date(int(m[1]), int(m[2]), int(m[3]))
        except ValueError:
            return None
    if kind == "int":
        if not re.fullmatch(r"[+-]?[0-9]+", v):
            return None
        x = int(v)
        return x if -(2**31) <= x < 2**31 else None
    if kind == "boolean":
        return {"true": True, "false": False}.get(v.lower())
    if kind == "double":
        if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", v):
            return None
        x = float(v)
        return x if math.isfinite(x) else None
    return v


def test_quote_aware_load_matches_a_brute_force_reading(spark, sf_small):
    from farelens.schema import OFFER_FIELDS

    lines = read_offer_lines(spark, sf_small)
    got = {(r.file_name, r.line_no): r for r in load_itinerary_csv(lines).collect()}
    checked = 0
    for line in lines.collect():
        if line.line_no == 1 or line.value == "":
            assert (line.file_name, line.line_no) not in got
            continue
        want = _csv_reference(line.value)
        row = got[(line.file_name, line.line_no)]
        for i, (name, kind) in enumerate(OFFER_FIELDS):
            assert row[name] == _convert_reference(kind, want[i]), (line.value, name)
        checked += 1
    assert checked == len(got)


def test_quoted_comma_and_stray_header(spark):
    quoted = with_field(5, '"KX,1"')
    lines = spark.createDataFrame(
        [("f", 1, HEADER_LINE), ("f", 2, quoted), ("f", 3, HEADER_LINE), ("f", 4, ""), ("f", 5, "a,2022-02-30")],
        "file_name string, line_no bigint, value string",
    )
    rows = {r.line_no: r for r in load_itinerary_csv(lines).collect()}
    assert set(rows) == {2, 3, 5}
    assert rows[2].fareBasisCode == "KX,1" and rows[2].totalFare == 210.5
    assert rows[3].legId == "legId" and rows[3].searchDate is None and rows[3].baseFare is None
    assert rows[5].searchDate is None and rows[5].segmentsCabinCode is None


def test_sample_depends_on_the_rows_alone(spark, sf_small, tmp_dir):
    src = read_itineraries(spark, sf_small)
    a = sampling.sample_rows(src, 0.16, 7).collect()
    src.repartition(3).write.parquet(f"{tmp_dir}/copy")
    b = sampling.sample_rows(spark.read.parquet(f"{tmp_dir}/copy"), 0.16, 7).collect()
    assert sorted(map(repr, a)) == sorted(map(repr, b))
    n = src.count()
    assert abs(len(a) - n * 0.16) <= 4 * (n * 0.16 * 0.84) ** 0.5


def test_copies_of_a_row_are_drawn_separately(spark):
    copies = spark.range(2000).selectExpr("1 AS a", "cast(null AS string) AS b")
    assert 300 < sampling.sample_rows(copies, 0.2, 1).count() < 500


def test_only_drawn_rows_are_shuffled(spark, sf_small):
    src = read_itineraries(spark, sf_small)
    plan = sampling.sample_rows(src, 0.02, 1)._jdf.queryExecution().optimizedPlan().toString()
    # Rows that occur once are drawn before they meet the table of repeated ones.
    below = plan[plan.index("LeftAnti") :].splitlines()[1:4]
    assert any("Filter" in line and "pmod(xxhash64" in line for line in below)


@pytest.mark.parametrize("fraction", [0.0, 1.0])
def test_sample_edges(spark, sf_tiny, fraction):
    src = read_itineraries(spark, sf_tiny)
    assert sampling.sample_rows(src, fraction, 1).count() == (0 if fraction == 0.0 else src.count())


def test_the_three_extracts(spark, sf_tiny):
    from farelens.plans.load_queries import sample_itineraries

    found = sample_itineraries(spark, sf_tiny)
    assert found.columns[0] == "fraction" and len(found.columns) == 28
    n = {r.fraction: r["count"] for r in found.groupBy("fraction").count().collect()}
    assert n[0.02] < n[0.16] < n[0.33]


def test_quotes_may_open_and_close_inside_a_field(spark):
    from farelens.sources.csv_table import split_quoted

    # Made-up lines with their expected fields.
    cases = {
        'K"X,1",z': ["KX,1", "z"], '"a"b,1': ["ab", "1"], '"a""b",c': ['a"b', "c"], '"",x,': ["", "x", ""],
        "a,b": ["a", "b"], '"open,x': ["open,x"],
    }
    rows = spark.createDataFrame([(c,) for c in cases], "line string")
    found = rows.select("line", split_quoted(rows.line).alias("f")).collect()
    assert {r.line: r.f for r in found} == cases


def test_csv_files_load_like_the_landed_lines(spark, tmp_dir):
    from farelens.sources.csv_table import read_itinerary_csv

    folder = os.path.join(tmp_dir, "csv")
    os.makedirs(folder)
    quoted = with_field(5, '"KX,1"')
    with open(os.path.join(folder, "a.csv"), "w") as fh:
        fh.write("\n".join([HEADER_LINE, VALID_LINE, "", quoted, with_field(13, "x")]) + "\n")
    rows = read_itinerary_csv(spark, folder).collect()
    assert len(rows) == 3
    assert sorted(r.fareBasisCode for r in rows) == ["KX,1", "X1", "X1"]
    assert sorted((r.seatsRemaining is None) for r in rows) == [False, False, True]


def test_many_copies_of_a_row_are_drawn_in_several_tasks(spark):
    copies = spark.range(50_000).selectExpr("'x' AS a", "cast(NULL AS int) AS b")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        drawn = sampling.sample_rows(copies, 1.0, 1).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(r["count"] for r in drawn) == 50_000
    assert len(drawn) > 1
