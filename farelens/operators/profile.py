"""Data profile of the offer table: shape, types, duplicates, nulls, summaries,
histograms, frequencies, monthly volume, booking lead time and correlations.

Each profile is one or two distributed aggregations over the whole table.
Column-wise statistics are computed for all columns in a single aggregate and
then turned into one row per column, so a 65-column table costs one pass, not
65. Only aggregated rows are shuffled.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelens.functions.time import lead_days, year_month
from farelens.operators.quantiles import approximate_quantiles, exact_quantiles, merge_group

# Quartile positions reported by the summaries and the box plot.
QUANTILES = [0.25, 0.5, 0.75]
# percentile_approx accuracy: rank error at most n / 10000.
APPROX_ACCURACY = 10_000


def _rows_from_struct_array(agg_row: DataFrame, structs: list[Column]) -> DataFrame:
    """Turns one aggregated row into one row per struct (a local unpivot)."""
    return agg_row.select(F.inline(F.array(*structs)))


def _kinds(df: DataFrame, cols: list[str]) -> tuple[tuple[str, str], ...]:
    """(name, type name) of each column: the key the expression builders are cached by."""
    return tuple((c, df.schema[c].dataType.simpleString()) for c in cols)


def _is_missing(c: str, t: str) -> Column:
    if t in ("double", "float"):
        return F.col(c).isNull() | F.isnan(F.col(c))
    return F.col(c).isNull()


def _present(c: str, t: str) -> Column:
    """The column's value, with NaN read as missing."""
    if t in ("double", "float"):
        return F.when(~F.isnan(F.col(c)), F.col(c))
    return F.col(c)


def table_shape(raw: DataFrame, wide: DataFrame) -> DataFrame:
    """Row and column counts before (``raw``) and after (``wide``) widening.

    The wide table is a row-for-row projection of the raw one, so one count serves both.
    """
    counted = raw.agg(F.count(F.lit(1)).alias("n"))
    return _rows_from_struct_array(
        counted,
        [
            F.struct(F.lit("raw").alias("stage"), F.col("n").alias("n_rows"), F.lit(len(raw.columns)).alias("n_columns")),
            F.struct(F.lit("wide").alias("stage"), F.col("n").alias("n_rows"), F.lit(len(wide.columns)).alias("n_columns")),
        ],
    )


def column_info(df: DataFrame) -> DataFrame:
    """Position, name, lower-case type name and non-null count of every column."""
    aggs, structs = _column_info_exprs(_kinds(df, df.columns))
    return _rows_from_struct_array(df.agg(*aggs), list(structs))


@lru_cache(maxsize=64)
def _column_info_exprs(kinds):
    aggs = tuple(F.count(F.col(c)).alias(f"c{i}") for i, (c, _) in enumerate(kinds))
    structs = tuple(
        F.struct(
            F.lit(i).alias("position"),
            F.lit(c).alias("column_name"),
            F.lit(t).alias("data_type"),
            F.col(f"c{i}").alias("n_non_null"),
        )
        for i, (c, t) in enumerate(kinds)
    )
    return aggs, structs


def _row_text(df: DataFrame) -> Column:
    """All values of a row as one text, equal for equal rows only."""

    def value(i: int, t: str) -> Column:
        c = F.col(f"`{df.columns[i].replace('`', '``')}`")
        if t in ("double", "float"):
            c = F.when(c == 0, F.lit(0.0).cast(t)).otherwise(c)  # -0.0 equals 0.0
        elif t == "timestamp":
            c = F.unix_micros(c)
        return c.alias(f"c{i}")

    return F.to_json(F.struct(*[value(i, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]))


def duplicate_count(df: DataFrame) -> DataFrame:
    """Rows minus distinct rows over all columns; nulls (and NaNs) equal each other.

    Rows are compared by the SHA-256 of their values, so 32 bytes a row are shuffled
    and not the row. Copies are combined map-side first, so a group of copies
    however large never reaches one task whole.
    """
    groups = df.select(F.unhex(F.sha2(_row_text(df), 256)).alias("row")).groupBy("row").agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("n_duplicates"))


def null_counts(df: DataFrame) -> DataFrame:
    """Missing values per column: null, or NaN for doubles."""
    aggs, structs = _null_count_exprs(_kinds(df, df.columns))
    return _rows_from_struct_array(df.agg(*aggs), list(structs))


@lru_cache(maxsize=64)
def _null_count_exprs(kinds):
    aggs = tuple(F.count_if(_is_missing(c, t)).alias(f"c{i}") for i, (c, t) in enumerate(kinds))
    structs = tuple(
        F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("n_null")) for i, (c, _) in enumerate(kinds)
    )
    return aggs, structs


def describe_columns(df: DataFrame, cols: list[str], exact: bool = True) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of each column.

    Exact quartiles interpolate linearly at (n - 1) * q and come from a sort
    across the cluster. With ``exact=False`` they are values of the column whose rank
    is within 1% of the rows, from mergeable sketches.
    """
    kinds = _kinds(df, cols)
    aggs, structs = _describe_exprs(kinds)
    numbers = {c: _present(c, t).cast("double") for c, t in kinds}
    if exact:
        quartiles = exact_quantiles(unpivot_values(df, cols, numbers.get), QUANTILES)
    else:
        quartiles = approximate_quantiles(df, numbers, QUANTILES)
    return _rows_from_struct_array(df.agg(*aggs), list(structs)).join(quartiles, "column_name", "left").select(
        "column_name", "n", "mean", "std", "min", *[F.col("q")[i].alias(p) for i, p in enumerate(("p25", "p50", "p75"))], "max"
    )


@lru_cache(maxsize=64)
def _describe_exprs(kinds):
    measures = {"n": F.count, "mean": F.avg, "std": F.stddev_samp, "min": F.min, "max": F.max}
    aggs = [
        measure(_present(c, t).cast("double")).alias(f"{name}{i}")
        for i, (c, t) in enumerate(kinds)
        for name, measure in measures.items()
    ]
    structs = [
        F.struct(F.lit(c).alias("column_name"), *[F.col(f"{name}{i}").alias(name) for name in measures])
        for i, (c, _) in enumerate(kinds)
    ]
    return tuple(aggs), tuple(structs)


def numeric_value(df: DataFrame, c: str) -> Column:
    """A column as a double for binning: timestamps as epoch seconds, NaN as missing."""
    return _numeric_value(c, df.schema[c].dataType.simpleString())


def _numeric_value(c: str, t: str) -> Column:
    if t.startswith("timestamp"):
        return F.unix_micros(F.col(c)) / F.lit(1_000_000.0)
    if t == "date":
        return F.unix_date(F.col(c)).cast("double") * F.lit(86400.0)
    return _present(c, t).cast("double")


def unpivot_values(df: DataFrame, cols: list[str], value_of=None) -> DataFrame:
    """Long form (column_name, value) of the chosen columns, nulls dropped."""
    value_of = value_of or (lambda c: F.col(c))
    long = df.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), value_of(c).alias("value")) for c in cols]))
    )
    return long.filter(F.col("value").isNotNull())


def histograms(df: DataFrame, cols: list[str], bins: int = 10) -> DataFrame:
    """Equal-width histogram of each column between its min and max.

    Bins are closed on the left and the last bin also holds the maximum; a
    constant column spans value +- 0.5. Empty bins are kept. The first pass
    finds all bounds in one aggregate. The second turns each row into the numbers of
    its bins, found by comparing with the edges ``lo + i * step``, and counts those;
    values are neither copied nor joined, and a task passes on one row per bin.
    """
    values = df.select(*[numeric_value(df, c).alias(f"v{i}") for i, c in enumerate(cols)])
    ends = values.agg(*[f(v).alias(f"{f.__name__}_{v}") for v in values.columns for f in (F.min, F.max)]).first()
    grid, places = [], []
    for i, name in enumerate(cols):
        low, high = ends[f"min_v{i}"], ends[f"max_v{i}"]
        if low is None:
            continue
        start, step = (low - 0.5, 1.0 / bins) if low == high else (low, (high - low) / bins)
        places.append(_bin_of(F.col(f"v{i}"), start, step, bins) + i * bins)
        grid += [(i * bins + b, name, b, start + b * step, start + (b + 1) * step) for b in range(bins)]
    counted = "place int, column_name string, bin int, lo double, hi double"
    table = df.sparkSession.createDataFrame(grid, counted)
    if not grid:
        return table.select("column_name", "bin", "lo", "hi", F.lit(0).cast("long").alias("n"))
    counts = values.select(F.explode(F.array(*places)).alias("place")).groupBy("place").agg(F.count("place").alias("n"))
    return table.join(counts, "place", "left").select("column_name", "bin", "lo", "hi", F.coalesce("n", F.lit(0)).alias("n"))


def _bin_of(value: Column, start: float, step: float, bins: int) -> Column:
    """Number of the bin that holds a value; rounding in the division is put right by the edges."""
    guess = F.floor((value - start) / step).cast("int")
    edge = F.lit(start) + guess * F.lit(step)
    after = F.lit(start) + (guess + 1) * F.lit(step)
    fixed = F.when(edge > value, guess - 1).when(after <= value, guess + 1).otherwise(guess)
    # greatest and least skip nulls, which must stay.
    return F.when(value.isNotNull(), F.greatest(F.lit(0), F.least(F.lit(bins - 1), fixed)))


def value_counts(df: DataFrame, cols: list[str], as_text: bool = False) -> DataFrame:
    """Rows per column and distinct non-null value; repeated rows count each time."""
    value_of = (lambda c: F.col(c).cast("string")) if as_text else None
    long = unpivot_values(df, cols, value_of)
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def boolean_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    return value_counts(df, cols)


def airport_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    return value_counts(df, cols)


def value_shares(df: DataFrame, cols: list[str]) -> DataFrame:
    """Each value's percentage of the non-null rows of its column (values as text)."""
    counts = value_counts(df, cols, as_text=True)
    total = F.sum("n").over(Window.partitionBy("column_name"))
    return counts.select("column_name", "value", "n", (F.lit(100.0) * F.col("n") / total).alias("pct"))


def rank_frequencies(counts: DataFrame) -> DataFrame:
    """Rank 1 is the commonest value of a column; ties go to the smaller value."""
    w = Window.partitionBy("column_name").orderBy(F.desc("n"), F.asc("value"))
    return counts.select("column_name", "value", "n", F.row_number().over(w).alias("rank"))


def monthly_volume(df: DataFrame, date_col: str = "flightDate") -> DataFrame:
    """Rows per year and month of the date; null dates left out."""
    ym = year_month(date_col)
    return df.filter(F.col(date_col).isNotNull()).groupBy(ym.alias("year_month")).agg(
        F.count(F.lit(1)).alias("n")
    )


def lead_time_box(df: DataFrame, exact: bool = True) -> DataFrame:
    """Box-plot numbers of the days from search to flight.

    Quartiles first (one aggregate, exact or approximate), then one more pass
    for the whiskers and outliers against the fences q1 - 1.5 iqr and q3 + 1.5 iqr.
    """
    lead = df.select(lead_days("flightDate", "searchDate").alias("lead")).filter(F.col("lead").isNotNull())
    q = (
        F.percentile(F.col("lead").cast("double"), QUANTILES)
        if exact
        else F.percentile_approx(F.col("lead"), QUANTILES, APPROX_ACCURACY)
    )
    quart = lead.select(q.alias("q")).scalar()
    q1, med, q3 = (quart[i].cast("double") for i in range(3))
    iqr = q3 - q1
    lo_fence, hi_fence = q1 - 1.5 * iqr, q3 + 1.5 * iqr
    x = F.col("lead").cast("double")
    agg = lead.agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.when(x >= lo_fence, x)).alias("lo_in"),
        F.max(F.when(x <= hi_fence, x)).alias("hi_in"),
        F.count_if((x < lo_fence) | (x > hi_fence)).alias("out"),
    )
    some = F.col("n") > 0
    return agg.select(
        "n",
        F.when(some, q1).alias("q1"),
        F.when(some, med).alias("median"),
        F.when(some, q3).alias("q3"),
        F.when(some, F.least(q1, F.col("lo_in"))).alias("whisker_lo"),
        F.when(some, F.greatest(q3, F.col("hi_in"))).alias("whisker_hi"),
        F.when(some, F.col("out")).alias("n_outliers"),
    )


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pairwise-complete Pearson correlation of every ordered pair, in one aggregate.

    Each unordered pair is computed once and reported both ways, so the matrix
    is exactly symmetric. A pair with fewer than two complete rows or a
    constant column on them gives null; a defined diagonal entry is 1.
    """
    aggs, structs = _correlation_exprs(_kinds(df, cols))
    return _rows_from_struct_array(df.agg(*aggs), list(structs))


@lru_cache(maxsize=16)
def _correlation_exprs(kinds):
    cols = [c for c, _ in kinds]
    vals = {c: _present(c, t).cast("double") for c, t in kinds}
    aggs, pairs = [], []
    for i, a in enumerate(cols):
        for j in range(i, len(cols)):
            b = cols[j]
            sxy = F.regr_sxy(vals[b], vals[a])
            sxx = F.regr_sxx(vals[b], vals[a])
            syy = F.regr_syy(vals[b], vals[a])
            if i == j:
                r = F.when(sxx > 0, F.lit(1.0))
            else:
                r = F.when((sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))
            aggs.append(r.alias(f"r{i}_{j}"))
            pairs.append((i, j))
    structs = []
    for i, j in pairs:
        structs.append(F.struct(F.lit(cols[i]).alias("column_a"), F.lit(cols[j]).alias("column_b"), F.col(f"r{i}_{j}").alias("r")))
        if i != j:
            structs.append(F.struct(F.lit(cols[j]).alias("column_a"), F.lit(cols[i]).alias("column_b"), F.col(f"r{i}_{j}").alias("r")))
    return tuple(aggs), tuple(structs)


def approx_distinct_values(df: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct non-null values of every column, from mergeable HLL sketches.

    Values are compared as text (a constant prefix keeps the empty string a
    value). Each task builds one small sketch per column and only sketches are
    shuffled, to be merged in two steps; with ``lg_config_k`` 14 the relative standard
    error is about 0.8%.
    """
    sketches = df.withColumn("_group", merge_group()).groupBy("_group").agg(
        *[
            F.hll_sketch_agg(F.concat(F.lit("v"), F.col(c).cast("string")), lg_config_k).alias(f"s{i}")
            for i, c in enumerate(df.columns)
        ]
    )
    agg = sketches.agg(
        *[
            F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(f"s{i}")), F.lit(0)).alias(f"c{i}")
            for i in range(len(df.columns))
        ]
    )
    structs = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").cast("long").alias("n_distinct"))
        for i, c in enumerate(df.columns)
    ]
    return _rows_from_struct_array(agg, structs)


def preview(df: DataFrame, n: int, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows in a repeatable order (all columns ascending, nulls first, by default)."""
    order_by = order_by or df.columns
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by]).limit(n)


def travel_duration_seconds(df: DataFrame, col: str = "travelDuration") -> DataFrame:
    """Each distinct duration text with its whole seconds."""
    from farelens.functions.time import iso_duration_seconds

    return (
        df.select(F.col(col).alias(col))
        .filter(F.col(col).isNotNull())
        .distinct()
        .select(col, iso_duration_seconds(col).alias("travel_seconds"))
    )
