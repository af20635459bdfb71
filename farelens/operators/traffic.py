"""Flights in the air: how many aircraft a carrier needs at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelens.functions.text import split_list, to_int64

_HOUR = 3600
_FIRST_SECOND, _LAST_SECOND = -62135596800, 253402300799  # years 1 to 9999


def flown_legs(offers: DataFrame) -> DataFrame:
    """Every different flight leg with its carrier, airports and times in Unix seconds.

    Legs with a missing part are left out, and so are those that don't last up to 24 hours.
    """
    lists = {
        "airline_code": "segmentsAirlineCode", "origin": "segmentsDepartureAirportCode", "destination": "segmentsArrivalAirportCode",
        "departure": "segmentsDepartureTimeEpochSeconds", "arrival": "segmentsArrivalTimeEpochSeconds",
    }
    split = offers.select(*[split_list(column).alias(name) for name, column in lists.items()])
    legs = split.select("*", F.posexplode("airline_code").alias("leg", "code")).select(
        *[F.get(name, F.col("leg")).alias(name) for name in lists]
    )
    times = legs.withColumns({name: to_int64(F.col(name)) for name in ("departure", "arrival")})
    in_range = [F.col(name).between(_FIRST_SECOND, _LAST_SECOND) for name in ("departure", "arrival")]
    return (
        times.where("airline_code != '' and origin != '' and destination != ''")
        .where(in_range[0] & in_range[1])
        .where((F.col("arrival") - F.col("departure")).between(1, 24 * _HOUR))
        .distinct()
    )


def concurrent_flights(offers: DataFrame) -> DataFrame:
    """Per carrier and hour with flights in the air: how many there are, and the most at one moment.

    Every flight is cut at full hours, so each hour is swept on its own and a large carrier
    is no single group. A flight that lands as another leaves doesn't overlap it.
    """
    legs = flown_legs(offers)
    hours = F.sequence(F.floor(F.col("departure") / _HOUR), F.floor((F.col("arrival") - 1) / _HOUR))
    parts = legs.select("airline_code", "departure", "arrival", F.explode(hours).alias("hour"))
    starts = F.struct(F.greatest("departure", F.col("hour") * _HOUR).alias("at"), F.lit(1).alias("step"), F.lit(1).alias("flight"))
    ends = F.struct(F.col("arrival").alias("at"), F.lit(-1).alias("step"), F.lit(0).alias("flight"))
    changes = (
        parts.select("airline_code", "hour", F.inline(F.array(starts, ends)))
        .groupBy("airline_code", "hour", "at")
        .agg(F.sum("step").alias("step"), F.sum("flight").alias("flights"))
    )
    sweep = Window.partitionBy("airline_code", "hour").orderBy("at")
    return (
        changes.withColumn("flying", F.sum("step").over(sweep))
        .groupBy("airline_code", "hour")
        .agg(F.sum("flights").alias("n_flights"), F.max("flying").alias("peak_flights"))
        .select("airline_code", F.timestamp_seconds(F.col("hour") * _HOUR).alias("hour_start"), "n_flights", "peak_flights")
    )
