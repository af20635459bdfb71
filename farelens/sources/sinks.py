"""Writers for results and intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_result_csv(df: DataFrame, uri: str, single_file: bool = True) -> None:
    """Overwrite ``uri`` with the rows as headerless CSV, in one part file by default.

    Only small results (such as the 12 x 3 seasonal fare table) should be
    written as one file: the final stage then runs in a single task.
    """
    out = df.repartition(1) if single_file else df
    out.write.mode("overwrite").option("header", "false").csv(uri)


def write_table(df: DataFrame, uri: str, mode: str = "overwrite") -> None:
    """Write a table as Parquet."""
    df.write.mode(mode).parquet(uri)
