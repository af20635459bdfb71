"""Streaming ingest, running counts and continuously published fare averages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farelens.functions.time import year_month
from farelens.operators import fares
from farelens.operators.ingest import VALID, ingest_offer_lines, line_validity
from farelens.schema import FARE, LANDED_LINES_SCHEMA, LINE_KEY, ROUTE_COLUMNS
from farelens.session import temporary_tables
from farelens.streaming.alerts import FLIGHT, FareDropWriter
from farelens.streaming.coverage import SEARCH_FIELDS, CoverageWriter
from farelens.streaming.publishing import Publisher


def landed_lines_stream(
    spark: SparkSession, landing_uri: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of the landed-line files that appear under ``landing_uri``.

    ``landing_uri`` is a folder, a glob of files, or one ``.parquet`` file,
    which is read through a one-name glob because the stream source expects
    a folder or a pattern.
    """
    reader = spark.readStream.schema(LANDED_LINES_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = landing_uri.rstrip("/")
    if path.endswith(".parquet") and not any(ch in path for ch in "{}[]*?"):
        parent, name = path.rsplit("/", 1)
        path = f"{parent}/{{{name}}}"
    return reader.load(path)


def _start(writer, available_now: bool, processing_time: str | None) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def start_offer_ingest(
    lines: DataFrame,
    table_uri: str,
    checkpoint_uri: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Appends the typed offers of every valid landed line to a Parquet table.

    The file sink commits each micro-batch in its own log, and the source
    offsets live in the checkpoint, so a restarted job writes each line exactly once.
    """
    offers = ingest_offer_lines(lines, LINE_KEY)
    writer = (
        offers.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_uri)
        .option("path", table_uri)
    )
    return _start(writer, available_now, processing_time)


def start_fare_drop_alerts(
    lines: DataFrame,
    table_uri: str,
    checkpoint_uri: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Appends an alert to a Parquet table whenever a flight lands cheaper than in all earlier landings.

    ``read_fare_drops`` reads the table. Each micro-batch reads and writes the prices of all
    flights once, so a restarted job neither loses nor repeats an alert.
    """
    offers = ingest_offer_lines(lines, ["landed_at"], [*FLIGHT, "totalFare"])
    writer = offers.writeStream.option("checkpointLocation", checkpoint_uri).foreachBatch(FareDropWriter(table_uri).add)
    return _start(writer, available_now, processing_time)


def start_monthly_volume(
    lines: DataFrame,
    result_uri: str,
    checkpoint_uri: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Running count of valid lines per year and month of flight, republished after each batch.

    The counts live in the state store (one row per month); each batch
    publishes the complete, current counts, which ``read_published`` reads.
    """
    months = ingest_offer_lines(lines, [], ["flightDate"]).select(year_month("flightDate").alias("year_month"))
    counts = months.groupBy("year_month").agg(F.count(F.lit(1)).alias("n"))

    publisher = Publisher(result_uri)

    def publish(batch: DataFrame, batch_id: int) -> None:
        publisher.publish(batch)

    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_uri)
        .foreachBatch(publish)
    )
    return _start(writer, available_now, processing_time)


def start_seasonal_fares(
    lines: DataFrame,
    labels: list[str],
    result_uri: str,
    checkpoint_uri: str,
    rule: str = fares.INDEX_RULE,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keeps the seasonal fare averages current while landed files keep arriving.

    The state holds the additive (route, month) sums: distance sum, line count
    and fare cent sum, one row per route and month. After each batch the
    route classes are recomputed from those sums, because a new route can move
    the bounds, and the result is published anew for ``read_published``.
    """
    facts = fares.route_facts(ingest_offer_lines(lines, [], fares.FACT_FIELDS))
    sums = fares.route_month_totals(facts)

    publisher = Publisher(result_uri)

    def publish(batch: DataFrame, batch_id: int) -> None:
        with temporary_tables(batch.sparkSession):
            totals = fares.classify_route_month_totals(batch, labels, rule)
            publisher.publish(fares.monthly_avg_fare(totals))

    writer = (
        sums.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_uri)
        .foreachBatch(publish)
    )
    return _start(writer, available_now, processing_time)


def start_current_fares(
    lines: DataFrame,
    result_uri: str,
    checkpoint_uri: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keeps what each route costs now: the mean of its flights' latest known fares per month of flight.

    The state holds one row per flight, the lowest fare of its latest search, so a newer
    search replaces an older fare in whatever order files land, and repeated lines change
    nothing. Each batch adds up the flights where their state lies, without shuffling them,
    and publishes the averages anew for ``read_published``.
    """
    flight = ["legId", "flightDate", *ROUTE_COLUMNS]
    offers = ingest_offer_lines(lines, [], [*flight, "searchDate", FARE])
    # The greatest of (day, -fare) is the cheapest fare of the last day.
    latest = F.max(F.struct("searchDate", (-fares.fare_cents()).alias("negated"))).alias("latest")
    publisher = Publisher(result_uri)

    def publish(batch: DataFrame, batch_id: int) -> None:
        month = [F.year("flightDate").alias("year"), F.month("flightDate").alias("month")]
        averages = batch.groupBy(*ROUTE_COLUMNS, *month).agg(
            F.count(F.lit(1)).alias("n_flights"),
            (-F.sum("latest.negated").cast("double") / F.count(F.lit(1))).alias("avg_fare"),
        )
        publisher.publish(averages)

    writer = (
        offers.groupBy(*flight).agg(latest).writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_uri)
        .foreachBatch(publish)
    )
    return _start(writer, available_now, processing_time)


def start_search_sessions(
    lines: DataFrame,
    sessions_uri: str,
    late_uri: str,
    checkpoint_uri: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Publishes each period in which a route was searched without a break, once it is final.

    Lines must come in order of landing. Those that land more than a week after their
    search are set aside under ``late_uri``. ``coverage.read_sessions`` and
    ``coverage.read_late_lines`` read the tables.
    """
    searches = ingest_offer_lines(lines, LANDED_LINES_SCHEMA.names, SEARCH_FIELDS)
    writer = (
        searches.writeStream.option("checkpointLocation", checkpoint_uri)
        .foreachBatch(CoverageWriter(sessions_uri, late_uri).add)
    )
    return _start(writer, available_now, processing_time)


def start_daily_landed_counts(
    lines: DataFrame,
    partials_uri: str,
    checkpoint_uri: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Per landing day and file, the lines and valid lines of each micro-batch.

    Each batch writes its partial counts to its own folder, replacing any
    earlier attempt at the same batch, so a replayed batch after a restart
    never counts twice. ``daily_landed_counts`` sums the partials.
    """
    flagged = line_validity(lines, ["file_name", "landed_at"])

    def write_partials(batch: DataFrame, batch_id: int) -> None:
        partial = batch.groupBy(F.to_date("landed_at").alias("landing_day"), "file_name").agg(
            F.count(F.lit(1)).alias("n_lines"), F.count_if(F.col(VALID)).alias("n_valid")
        )
        partial.write.mode("overwrite").parquet(f"{partials_uri}/batch={batch_id}")

    writer = flagged.writeStream.option("checkpointLocation", checkpoint_uri).foreachBatch(write_partials)
    return _start(writer, available_now, processing_time)


def daily_landed_counts(partials: DataFrame) -> DataFrame:
    """Per UTC landing day: distinct files, all lines and valid lines."""
    return partials.groupBy("landing_day").agg(
        F.count_distinct("file_name").alias("n_files"),
        F.sum("n_lines").cast("long").alias("n_lines"),
        F.sum("n_valid").cast("long").alias("n_valid"),
    )

