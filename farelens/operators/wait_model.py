"""Whether a flight will soon be cheaper, learnt from how earlier fares went on."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelens.functions.time import lead_days
from farelens.schema import ROUTE_COLUMNS
from farelens.session import settled

FLIGHT = ["legId", "flightDate"]
FALL_PROBABILITY = "fall_probability"
DAYS_AHEAD = 14
_FEATURES = 4096
_TRAITS = ["level", "above_low", "move", "lead", "searches", "offers", "level_and_offers", "level_and_lead", "low_and_searches"]


def daily_fares(offers: DataFrame) -> DataFrame:
    """Per flight and search day: its route, offers and lowest fare."""
    return offers.groupBy(*FLIGHT, "searchDate").agg(
        *[F.min(c).alias(c) for c in ROUTE_COLUMNS],
        F.count(F.lit(1)).alias("n_offers"), F.min("totalFare").alias("lowest_fare"),
    )


def with_outcome(searches: DataFrame) -> DataFrame:
    """Adds ``fell``: whether one of these searches finds the flight cheaper within two weeks.

    It is null for a flight that isn't searched again in that time.
    """
    ahead = Window.partitionBy(*FLIGHT).orderBy(F.unix_date("searchDate")).rangeBetween(1, DAYS_AHEAD)
    return searches.withColumn("fell", F.min("lowest_fare").over(ahead) < F.col("lowest_fare"))


def usual_fares(searches: DataFrame) -> DataFrame:
    """Per route, the mean logarithm of its flights' lowest fares."""
    return searches.groupBy(*ROUTE_COLUMNS).agg(F.avg(_log("lowest_fare")).alias("usual"))


def _log(fare: str) -> Column:
    return F.log(F.greatest(F.col(fare), F.lit(0.01)))


def _step(value: Column, size: float, most: int) -> Column:
    """The value as one of a few named steps; a missing one has a name of its own."""
    step = F.greatest(F.least(F.round(value / size), F.lit(most)), F.lit(-most)).cast("int")
    return F.coalesce(step.cast("string"), F.lit("none"))


def with_traits(searches: DataFrame, usual: DataFrame) -> DataFrame:
    """Adds what is known about each search on its own day: nothing comes from later ones."""
    past = Window.partitionBy(*FLIGHT).orderBy(F.unix_date("searchDate"))
    known = (
        searches.withColumn("low", F.min("lowest_fare").over(past.rangeBetween(Window.unboundedPreceding, -1)))
        .withColumn("last", F.lag("lowest_fare").over(past))
        .withColumn("recent", F.count(F.lit(1)).over(past.rangeBetween(-DAYS_AHEAD, -1)))
        .join(usual, ROUTE_COLUMNS, "left")
    )
    fare = _log("lowest_fare")
    stepped = known.select(
        *searches.columns,
        _step(fare - F.col("usual"), 0.15, 12).alias("level"),
        _step(fare - _log("low"), 0.1, 8).alias("above_low"),
        _step(fare - _log("last"), 0.1, 5).alias("move"),
        _step(lead_days("flightDate", "searchDate"), 4, 15).alias("lead"),
        _step(F.col("recent"), 1, 8).alias("searches"),
        _step(F.col("n_offers"), 1, 6).alias("offers"),
    )
    return stepped.withColumns({
        "level_and_offers": F.concat_ws("/", "level", "offers"),
        "level_and_lead": F.concat_ws("/", "level", "lead"),
        "low_and_searches": F.concat_ws("/", "above_low", "searches"),
    })


def learn_falls(searches: DataFrame) -> PipelineModel | None:
    """Fits the chance of a fall to all searches whose outcome is known; none if there are no such searches."""
    known = settled(searches.where("fell is not null").select(*_TRAITS, F.col("fell").cast("double").alias("label")), "fare-outcomes")
    if known.isEmpty():
        return None
    hasher = FeatureHasher(inputCols=_TRAITS, outputCol="features", numFeatures=_FEATURES)
    return Pipeline(stages=[hasher, LogisticRegression(regParam=0.03, maxIter=60)]).fit(known)


def fall_chances(offers: DataFrame, first_day: Column) -> DataFrame:
    """Every search from ``first_day`` on, with the chance that waiting up to two weeks pays off.

    Learns from all earlier searches and from what became of them before that day. With
    earlier searches of unknown outcome only, every chance is a half; without any there are no rows.
    """
    searches = settled(daily_fares(offers), "daily-fares")
    earlier = searches.where(F.col("searchDate") < first_day)
    usual = settled(usual_fares(earlier), "usual-fares")
    model = learn_falls(with_traits(with_outcome(earlier), usual))
    later = with_traits(with_outcome(searches), usual).where(F.col("searchDate") >= first_day)
    if usual.isEmpty():
        later = later.where(F.lit(False))
    if model is None:
        return later.withColumn(FALL_PROBABILITY, F.lit(0.5))
    return model.transform(later).withColumn(FALL_PROBABILITY, F.get(vector_to_array("probability"), F.lit(1)))
