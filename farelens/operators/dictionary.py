"""Categorical encoding: each distinct value of a text column numbered in sorted order.

Id-like columns have as many distinct values as the table has flights, so the
numbering must not sort a whole column in one task. Distinct values are range
partitioned and sorted across the cluster; each partition counts its values
per column, a prefix sum over those counts (one row per partition and column)
gives every partition its first code, and each value adds its position within
the partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelens.operators.profile import unpivot_values
from farelens.session import enable_checkpoints, settled


def category_dictionary(df: DataFrame, cols: list[str], checkpoint: bool = True) -> DataFrame:
    """(column_name, value, code): codes run from 0 in ascending code-point order per column."""
    distinct_values = unpivot_values(df, cols).distinct()
    ranged = (
        distinct_values.repartitionByRange("column_name", "value")
        .sortWithinPartitions("column_name", "value")
        .select(
            "column_name",
            "value",
            F.spark_partition_id().alias("_part"),
            F.monotonically_increasing_id().alias("_pos"),
        )
    )
    # Partition ids and positions are fixed by writing the sorted values once.
    if checkpoint:
        enable_checkpoints(df.sparkSession)
        ranged = ranged.checkpoint(eager=True)
    per_part = ranged.groupBy("_part", "column_name").agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    earlier = Window.partitionBy("column_name").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "_part", "column_name", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
    )
    # One row per partition and column: written, so that Spark knows how small it is and moves no value for the join.
    if checkpoint:
        offsets = settled(offsets, "code-offsets")
    return ranged.join(offsets, ["_part", "column_name"]).select(
        "column_name",
        "value",
        (F.col("_before") + F.col("_pos") - F.col("_first")).cast("int").alias("code"),
    )
