"""The seasonal fare job as an application: landed lines in, one CSV file out.

Run it with ``spark-submit``::

    spark-submit farelens/plans/seasonal_job.py JOB INPUT OUTPUT [--labels PATH] [--input-format text|lines]

``JOB`` is 1 (route classes joined back to every offer) or 2 (a single scan,
no join). ``INPUT`` is a folder of landed CSV files (``text``) or a Parquet
table of landed lines (``lines``). The output folder is overwritten with one
headerless CSV file of (month, distance_class, avg_fare) rows.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from farelens.operators import fares
from farelens.operators.ingest import ingest_offer_lines
from farelens.session import prepare_session
from farelens.sources.landed import scan_lines
from farelens.sources.sinks import write_result_csv

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("month", T.IntegerType(), True),
        T.StructField("distance_class", T.StringType(), True),
        T.StructField("avg_fare", T.DoubleType(), True),
    ]
)

# The class labels in ordinal order, used when no label table is given.
DEFAULT_LABELS = ["short", "medium", "long"]


def seasonal_result(lines: DataFrame, labels: list[str], job: int, rule: str = fares.INDEX_RULE) -> DataFrame:
    """The (month, distance_class, avg_fare) rows of job 1 or job 2 over landed lines."""
    facts = fares.route_facts(ingest_offer_lines(lines, [], fares.FACT_FIELDS))
    if job == 1:
        return fares.seasonal_fares(facts, labels, rule)
    if job == 2:
        return fares.seasonal_fares_single_scan(facts, labels, rule)
    raise ValueError(f"job must be 1 or 2, not {job!r}")


def run_seasonal_job(
    spark: SparkSession,
    job: int,
    lines: DataFrame,
    labels: DataFrame | list[str],
    output_uri: str,
    rule: str = fares.INDEX_RULE,
) -> None:
    """Compute the seasonal fares and overwrite ``output_uri`` with one headerless CSV file."""
    prepare_session(spark)
    label_list = labels if isinstance(labels, list) else fares.class_labels(labels)
    result = seasonal_result(lines, label_list, job, rule)
    write_result_csv(result.select("month", "distance_class", "avg_fare"), output_uri)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Average fare per flight month and route distance class")
    parser.add_argument("job", type=int, choices=[1, 2])
    parser.add_argument("input")
    parser.add_argument("output")
    parser.add_argument("--input-format", choices=["text", "lines"], default="text")
    parser.add_argument("--labels", help="Parquet table of (ordinal, label)")
    parser.add_argument("--rule", choices=[fares.INDEX_RULE, fares.THRESHOLD_RULE], default=fares.INDEX_RULE)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("seasonal-fares").getOrCreate()
    if args.input_format == "text":
        lines = scan_lines(spark, args.input)
    else:
        lines = spark.read.parquet(args.input).select("value")
    labels = spark.read.parquet(args.labels) if args.labels else DEFAULT_LABELS
    run_seasonal_job(spark, args.job, lines, labels, args.output, args.rule)
    return 0


if __name__ == "__main__":
    sys.exit(main())
