"""A fare model: what a ticket costs by route, lead time, cabin and number of legs."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.functions.text import split_list
from farelens.functions.time import lead_days

PREDICTED_FARE = "predicted_fare"
_FEATURES = 2048
_LARGEST_LOG_FARE = 700.0  # its exponential is still finite


def _traits(offers: DataFrame) -> DataFrame:
    """The offers in one struct column, beside what the model knows of each; missing values have no trait.

    No fare is among the traits.
    """
    lead = F.greatest(F.least(lead_days("flightDate", "searchDate"), F.lit(60)), F.lit(-1))
    cabins = split_list("segmentsCabinCode")
    route = F.concat_ws(">", "startingAirport", "destinationAirport")
    return offers.select(
        F.struct(*offers.columns).alias("offer"),
        # Hashed under three names, so that two routes hardly ever share all their weights.
        route.alias("route"), route.alias("route_2"), route.alias("route_3"),
        lead.cast("string").alias("lead_day"),
        F.get(cabins, F.lit(0)).alias("first_cabin"),
        F.array_size(cabins).cast("string").alias("legs"),
    )


def learn_fares(offers: DataFrame) -> PipelineModel:
    """Fits the logarithm of the fare by least squares, in one distributed pass over all offers.

    Fares below a cent count as a cent. Needs at least one offer.
    """
    traits = _traits(offers).withColumn("log_fare", F.log(F.greatest("offer.totalFare", F.lit(0.01))))
    names = [c for c in traits.columns if c not in ("offer", "log_fare")]
    hasher = FeatureHasher(inputCols=names, outputCol="features", numFeatures=_FEATURES)
    fit = LinearRegression(labelCol="log_fare", predictionCol="predicted_log", solver="normal", regParam=0.001)
    return Pipeline(stages=[hasher, fit]).fit(traits)


def predict_fares(offers: DataFrame, model: PipelineModel) -> DataFrame:
    """The offers with ``predicted_fare``; values unseen in training or missing add nothing to it."""
    predicted = F.exp(F.least("predicted_log", F.lit(_LARGEST_LOG_FARE)))
    return model.transform(_traits(offers)).select("offer.*", predicted.alias(PREDICTED_FARE))
