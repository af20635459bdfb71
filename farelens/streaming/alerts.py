"""Price alerts: a flight has become cheaper than ever before."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelens.session import hadoop_path
from farelens.streaming.publishing import complete_versions

FLIGHT = ["legId", "flightDate"]
_ALERT = [*FLIGHT, "landed_at", "new_fare", "previous_fare"]


def fare_drops(offers: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Newest prices and alerts of offers (legId, flightDate, totalFare, landed_at) that land after the ``known`` prices.

    A row is a landing of a flight, with its lowest fare and the lowest of all landings before
    it. ``is_newest`` marks one row per flight, to be given as ``known`` with the next offers,
    and ``is_alert`` the landings that made a flight cheaper than ever before. An offer
    that comes out of order lowers the known price without an alert.
    """
    fares = offers.where("landed_at is not null").select(
        *FLIGHT, "landed_at", F.col("totalFare").alias("new_fare"), F.lit(False).alias("is_known")
    )
    if known is not None:
        newest = F.struct("landed_at", "new_fare")
        # All that landed before: without a time, it sorts first.
        before = F.struct(F.lit(None).cast("timestamp").alias("landed_at"), F.col("previous_fare").alias("new_fare"))
        known_fares = known.where("is_newest").select(*FLIGHT, F.inline(F.array(newest, before)), F.lit(True).alias("is_known"))
        fares = fares.union(known_fares.where("new_fare is not null"))
    # The first row of a landing has its lowest fare, and is a known one if no new one is lower.
    by_time = Window.partitionBy(*FLIGHT).orderBy("landed_at", "new_fare", F.desc("is_known"))
    earlier = by_time.rowsBetween(Window.unboundedPreceding, -1)
    all_times = by_time.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    last_known = F.max(F.when(F.col("is_known"), F.col("landed_at"))).over(all_times)
    in_order = last_known.isNull() | (F.col("landed_at") >= last_known)
    is_drop = F.col("new_fare") < F.min("new_fare").over(earlier)
    return (
        fares.select(
            *FLIGHT, "landed_at", "new_fare", F.min("new_fare").over(earlier).alias("previous_fare"),
            (~F.equal_null(F.lag("landed_at").over(by_time), F.col("landed_at"))).alias("is_first"),
            (F.col("landed_at") == F.max("landed_at").over(all_times)).alias("is_newest"),
            F.coalesce(~F.col("is_known") & in_order & is_drop, F.lit(False)).alias("is_alert"),
        )
        .where("is_first and (is_newest or is_alert)")
        .drop("is_first")
    )


class FareDropWriter:
    """Appends the alerts of each micro-batch to a table.

    The prices of all flights known so far are stored beside them, in a new folder for each
    batch, hidden from readers of the table. A batch that is repeated after a stop starts
    again from the same prices and skips what is complete.
    """

    def __init__(self, table_uri: str):
        self.table_uri = table_uri.rstrip("/")
        self.prices_uri = f"{self.table_uri}/_prices"
        self.written: list[str] = []

    def add(self, offers: DataFrame, batch_id: int) -> None:
        spark = offers.sparkSession
        prices = _batches(spark, self.prices_uri)
        name = f"{batch_id:012d}-{uuid.uuid4().hex}"
        if batch_id not in prices:
            known = spark.read.parquet(prices[max(prices)]) if prices else None
            prices[batch_id] = f"{self.prices_uri}/batch={name}"
            _write(fare_drops(offers, known), prices[batch_id])
            self.written.append(prices[batch_id])
        if batch_id not in _batches(spark, self.table_uri):
            alerts = spark.read.parquet(prices[batch_id]).where("is_alert")
            _write(alerts.select(*_ALERT), f"{self.table_uri}/batch={name}")
        while len(self.written) > 1:
            path, files = hadoop_path(spark, self.written.pop(0))
            files.delete(path, True)


def _write(rows: DataFrame, folder: str) -> None:
    rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(folder)


def _batches(spark: SparkSession, uri: str) -> dict[int, str]:
    """The complete folder of every batch."""
    return {int(name.removeprefix("batch=").split("-")[0]): f"{uri}/{name}" for name in complete_versions(spark, uri)}


def read_fare_drops(alerts: DataFrame) -> DataFrame:
    """One alert per flight and landing, with the lowest fare of the landing."""
    return alerts.groupBy(*FLIGHT, "landed_at").agg(
        F.min("new_fare").alias("new_fare"), F.min_by("previous_fare", "new_fare").alias("previous_fare")
    )
