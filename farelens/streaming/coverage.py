"""Search coverage: the periods in which a route was searched without a break."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelens.schema import LANDED_LINES_SCHEMA, ROUTE_COLUMNS
from farelens.streaming.publishing import complete_versions

LATE_DAYS = 7
GAP_DAYS = 3
SEARCH_FIELDS = [*ROUTE_COLUMNS, "searchDate"]
_SESSION = [*ROUTE_COLUMNS, "first_day", "last_day", "n_days", "n_offers"]


def is_late(search_date: str = "searchDate", landed_at: str = "landed_at") -> Column:
    """Whether a search lands more than a week after its day."""
    return F.date_add(search_date, LATE_DAYS) < F.to_date(landed_at)


def sessions_of(days: DataFrame) -> DataFrame:
    """Sessions of the searched days (route, day, n), each with its list of ``days``.

    A day continues a session if the route was searched at most three days earlier.
    """
    counted = days.groupBy(*ROUTE_COLUMNS, "day").agg(F.sum("n").alias("n"))
    in_order = Window.partitionBy(*ROUTE_COLUMNS).orderBy("day")
    opens = F.coalesce(F.datediff("day", F.lag("day").over(in_order)) > GAP_DAYS, F.lit(True))
    numbered = counted.withColumn("opens", opens.cast("int")).withColumn("session", F.sum("opens").over(in_order))
    return numbered.groupBy(*ROUTE_COLUMNS, "session").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        F.count(F.lit(1)).alias("n_days"), F.sum("n").alias("n_offers"),
        F.collect_list(F.struct("day", "n")).alias("days"),
    ).drop("session")


class CoverageWriter:
    """Adds micro-batches of searches to the session and late-line tables.

    Each batch writes one complete folder of sessions: those that became final, and those
    still open with their days, from which the next batch goes on. A batch that is repeated
    after a stop finds its folder complete, or starts again from the same earlier one, so
    nothing is lost or doubled.
    """

    def __init__(self, sessions_uri: str, late_uri: str):
        self.sessions_uri, self.late_uri = sessions_uri.rstrip("/"), late_uri.rstrip("/")

    def add(self, searches: DataFrame, batch_id: int) -> None:
        spark = searches.sparkSession
        done = _batches(spark, self.sessions_uri)
        if batch_id in done:
            return
        searches.persist()
        try:
            latest = searches.agg(F.max(F.to_date("landed_at"))).first()[0]
            if latest is None:
                return
            name = f"{batch_id:012d}-{uuid.uuid4().hex}"
            late = searches.where(is_late()).select(*LANDED_LINES_SCHEMA.names)
            _write(late, f"{self.late_uri}/{name}")
            days = searches.where(~is_late()).groupBy(*ROUTE_COLUMNS, F.col("searchDate").alias("day"))
            days = days.agg(F.count(F.lit(1)).alias("n"))
            if done:
                before = spark.read.parquet(done[max(done)]).where("not final")
                days = days.union(before.select(*ROUTE_COLUMNS, F.inline("days")))
            # Lines still to come land no earlier, so they reach back no further than a week before this landing.
            final = F.date_add("last_day", GAP_DAYS + LATE_DAYS) < F.lit(latest)
            sessions = sessions_of(days).withColumn("final", final)
            _write(sessions.withColumn("days", F.when(~F.col("final"), F.col("days"))), f"{self.sessions_uri}/{name}")
        finally:
            searches.unpersist()


def _write(rows: DataFrame, folder: str) -> None:
    rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(folder)


def _batches(spark: SparkSession, uri: str) -> dict[int, str]:
    """The complete folder of every batch; of a batch written twice, one."""
    return {int(name.split("-")[0]): f"{uri.rstrip('/')}/{name}" for name in complete_versions(spark, uri)}


def read_sessions(spark: SparkSession, sessions_uri: str, with_open: bool = True) -> DataFrame:
    """The final sessions and, unless ``with_open`` is false, those that later lines may still change."""
    batches = _batches(spark, sessions_uri)
    if not batches:
        raise FileNotFoundError(f"no sessions have been written under {sessions_uri} yet")
    final = spark.read.parquet(*batches.values()).where("final").select(*_SESSION)
    if not with_open:
        return final
    return final.union(spark.read.parquet(batches[max(batches)]).where("not final").select(*_SESSION))


def read_late_lines(spark: SparkSession, late_uri: str) -> DataFrame:
    """The landed lines that came too late to count."""
    return spark.read.schema(LANDED_LINES_SCHEMA).parquet(*_batches(spark, late_uri).values())
