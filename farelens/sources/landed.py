"""Landed CSV files read as lines.

The landed-lines form (file_name, line_no, landed_at, value) is what the ingest
jobs consume. ``scan_landed_files`` builds it from a folder of text files; a
table already in that form can be read directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def scan_lines(spark: SparkSession, uri: str) -> DataFrame:
    """One row per text line of every file under ``uri``, header lines included."""
    return spark.read.text(uri)


def scan_landed_files(spark: SparkSession, uri: str) -> DataFrame:
    """Lines of every file under ``uri`` with their file, 1-based line number and landing time.

    The landing time is the file's modification time. Line numbers are exact
    without sending a whole file through one task: each input split counts its
    lines, a small per-file prefix sum over the split counts gives each split's
    first line number, and every line adds its position within the split.
    Splits of one file are read in offset order, which the scan keeps.
    """
    raw = spark.read.text(uri).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
        "value",
    )
    splits = raw.groupBy("file_name", "_block").agg(
        F.min("_pos").alias("_first_pos"), F.count(F.lit(1)).alias("_n")
    )
    before = Window.partitionBy("file_name").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    splits = splits.select(
        "file_name",
        "_block",
        "_first_pos",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_lines_before"),
    )
    return raw.join(splits, ["file_name", "_block"]).select(
        "file_name",
        (F.col("_lines_before") + F.col("_pos") - F.col("_first_pos") + 1).alias("line_no"),
        "landed_at",
        "value",
    )
