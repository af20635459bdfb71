"""Parquet tables of a data folder: one file or folder per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelens.schema import OFFER_COLUMNS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_offer_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed raw CSV lines: file_name, line_no, landed_at, value."""
    return spark.read.parquet(table_path(tables_dir, "offer_lines")).select(
        "file_name", "line_no", "landed_at", "value"
    )


def read_itineraries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed, nullable 27-column offer table."""
    return spark.read.parquet(table_path(tables_dir, "itineraries")).select(*OFFER_COLUMNS)


def read_distance_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ordered distance classes: ordinal, label."""
    return spark.read.parquet(table_path(tables_dir, "distance_labels")).select("ordinal", "label")
