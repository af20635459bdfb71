"""Quantiles of many columns at once, without gathering a column's values in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelens.session import settled

# Sketches of all tasks are merged in this many groups before the last merge.
MERGE_GROUPS = 256
# Size parameter of the quantile sketches; the rank error is about 0.3% of the rows.
SKETCH_SIZE = 1000


def merge_group() -> Column:
    """Spreads a task's partial sketches over the groups of the first merge."""
    return F.pmod(F.spark_partition_id(), F.lit(MERGE_GROUPS))


def exact_quantiles(values: DataFrame, quantiles: Sequence[float]) -> DataFrame:
    """(column_name, q) of the long form (column_name, value double): exact quantiles.

    The quantile at position (n - 1) * q is interpolated linearly between its
    neighbours. Values are counted before they are shuffled and sorted across the
    cluster. The row counts of the sorted partitions tell which ones hold a
    wanted rank, and only those are read again. A column without values has no row.
    """
    counts = values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    ranged = settled(
        counts.repartitionByRange("column_name", "value").withColumn("part", F.spark_partition_id()), "value-counts"
    )
    column = Window.partitionBy("column_name")
    parts = ranged.groupBy("column_name", "part").agg(F.sum("n").alias("inside")).select(
        "column_name", "part", "inside",
        (F.sum("inside").over(column.orderBy("part")) - F.col("inside")).alias("before"),
        F.sum("inside").over(column).alias("total"),
    )
    places = [(F.col("total") - 1) * F.lit(float(q)) for q in quantiles]
    ranks = F.array_distinct(F.array(*[f(p) for p in places for f in (F.floor, F.ceil)]))
    here = F.filter(ranks, lambda r: (r >= F.col("before")) & (r < F.col("before") + F.col("inside")))
    wanted = settled(parts.withColumn("ranks", here).where("size(ranks) > 0").drop("inside"), "quantile-ranks")
    end = F.col("before") + F.sum("n").over(Window.partitionBy("column_name", "part").orderBy("value"))
    found = (
        ranged.join(wanted, ["column_name", "part"])
        .withColumn("end", end)
        .select(
            "column_name", "total", "value",
            F.explode(F.filter("ranks", lambda r: (r < F.col("end")) & (r >= F.col("end") - F.col("n")))).alias("rank"),
        )
    )
    at = found.groupBy("column_name", "total").agg(
        F.map_from_entries(F.collect_list(F.struct("rank", "value"))).alias("at")
    )

    def between(place: Column) -> Column:
        low, high = F.col("at")[F.floor(place)], F.col("at")[F.ceil(place)]
        return F.when(low == high, low).otherwise((F.ceil(place) - place) * low + (place - F.floor(place)) * high)

    return at.select("column_name", F.array(*[between(p) for p in places]).alias("q"))


def approximate_quantiles(df: DataFrame, values: dict[str, Column], quantiles: Sequence[float]) -> DataFrame:
    """(column_name, q) per entry of ``values``: a value near each quantile, null without values.

    Every task builds one mergeable sketch per column; sketches are merged in two steps.
    """
    names = list(values)
    sketched = df.withColumn("_group", merge_group()).groupBy("_group").agg(
        *[F.kll_sketch_agg_double(values[c], F.lit(SKETCH_SIZE)).alias(f"s{i}") for i, c in enumerate(names)]
    )
    merged = sketched.agg(*[F.kll_merge_agg_double(f"s{i}", F.lit(SKETCH_SIZE)).alias(f"s{i}") for i in range(len(names))])
    rows = merged.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"s{i}").alias("s")) for i, c in enumerate(names)]))
    )
    picked = F.array(*[F.kll_sketch_get_quantile_double("s", F.lit(float(q))) for q in quantiles])
    return rows.select("column_name", F.when(F.kll_sketch_get_n_double("s") > 0, picked).alias("q"))
