"""Loading and sampling queries over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelens.operators import fares, sampling
from farelens.plans.fare_queries import label_list
from farelens.schema import OFFER_COLUMNS
from farelens.session import fresh_folder, prepare_session
from farelens.sources.csv_table import load_itinerary_csv as _load_itinerary_csv
from farelens.sources.tables import read_itineraries, read_offer_lines

# The extracts the jobs were timed on, as fractions of all offers.
SAMPLE_FRACTIONS = (0.02, 0.16, 0.33)
SAMPLE_SEED = 42


def load_itinerary_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed lines loaded as the nullable offer table, quote-aware."""
    prepare_session(spark)
    return _load_itinerary_csv(read_offer_lines(spark, tables_dir))


def write_samples(
    spark: SparkSession,
    tables_dir: str,
    out_root: str,
    fractions: tuple[float, ...] = SAMPLE_FRACTIONS,
    seed: int = SAMPLE_SEED,
) -> None:
    """Writes each extract of the offer table to its own folder, ``fraction=<f>`` under ``out_root``."""
    prepare_session(spark)
    extracts = sampling.sample_extracts(read_itineraries(spark, tables_dir), list(fractions), seed)
    extracts.write.partitionBy("fraction").parquet(out_root)


def sample_itineraries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2%, 16% and 33% extracts of the offer table, written to their folders and read back."""
    folder = fresh_folder(spark, "samples")
    write_samples(spark, tables_dir, folder)
    schema = read_itineraries(spark, tables_dir).schema.add("fraction", "double")
    return spark.read.schema(schema).parquet(folder).select("fraction", *OFFER_COLUMNS)


def seasonal_fares_on_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seasonal fare job on the 2% extract of the offer table."""
    prepare_session(spark)
    picked = sampling.sample_rows(read_itineraries(spark, tables_dir), SAMPLE_FRACTIONS[0], SAMPLE_SEED)
    return fares.seasonal_fares_single_scan(fares.usable_offer_facts(picked), label_list(spark, tables_dir))
