"""When flights were repriced: price histories cut into stretches of steady fares."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# What a further stretch must save, in cents.
PENALTY = 100_00
_STRETCH = "legId string, flightDate date, first_search date, last_search date, n_searches long, level double, change double"


def cut_history(fares: list[int], penalty: int = PENALTY) -> list[tuple[int, int, int]]:
    """The cheapest cut of a fare history, as (first, end, level) per stretch.

    A cut costs the distance of every fare from its stretch's median (the lower one of two)
    and ``penalty`` per stretch after the first. On equal costs the fewest stretches win, then
    those that start earliest.
    """
    n = len(fares)
    # Of the best cut from each place on: its cost, its number of stretches, the end and level of the first.
    best: list[tuple[int, int, int, int]] = [(0, 0, n, 0)] * (n + 1)
    for first in range(n - 1, -1, -1):
        held: list[int] = []
        cost, level, found = 0, 0, None
        for end in range(first + 1, n + 1):
            fare = fares[end - 1]
            if held:
                # Another fare costs its distance from the range of medians.
                low, high = held[(len(held) - 1) // 2], held[len(held) // 2]
                cost += max(low - fare, fare - high, 0)
            insort(held, fare, bisect_left(held, fare))
            level = held[(len(held) - 1) // 2]
            if found and cost > found[0]:
                break
            rest = best[end]
            total = (cost + rest[0] + (penalty if end < n else 0), rest[1] + 1)
            if found is None or total < found[:2]:
                found = (*total, end, level)
        best[first] = found
    stretches, first = [], 0
    while first < n:
        _, _, end, level = best[first]
        stretches.append((first, end, level))
        first = end
    return stretches


def fare_change_points(history: DataFrame) -> DataFrame:
    """The stretches of every flight's history (legId, flightDate, searchDate, lowest_fare in exact cents).

    A history has one row per search day, so a flight's days fit in one row. Most histories
    stray from their median by less than a further stretch would cost; they stay whole and
    are settled without leaving Spark's own expressions.
    """
    searches = F.array_sort(F.collect_list(F.struct("searchDate", "lowest_fare")))
    flights = history.groupBy("legId", "flightDate").agg(searches.alias("searches"))
    fares = F.array_sort(F.col("searches.lowest_fare"))
    median = F.get("fares", F.floor((F.size("fares") - 1) / 2).cast("int"))
    far = F.aggregate(
        "fares", F.lit(0).cast("decimal(38,2)"), lambda total, fare: (total + F.abs(fare - F.col("level"))).cast("decimal(38,2)")
    )
    measured = flights.withColumn("fares", fares).withColumn("level", median).withColumn("steady", far * 100 <= PENALTY)
    steady = measured.where("steady").select(
        "legId", "flightDate", F.get("searches.searchDate", F.lit(0)).alias("first_search"),
        F.element_at("searches.searchDate", -1).alias("last_search"), F.size("searches").cast("long").alias("n_searches"),
        F.col("level").cast("double").alias("level"), F.lit(None).cast("double").alias("change"),
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for leg, flight, days, paid in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                before = None
                for first, end, level in cut_history([int(fare.scaleb(2)) for fare in paid]):
                    change = None if before is None else (level - before) / 100
                    rows.append((leg, flight, days[first], days[end - 1], end - first, level / 100, change))
                    before = level
            if rows:
                kinds = (pa.string(), pa.date32(), pa.date32(), pa.date32(), pa.int64(), pa.float64(), pa.float64())
                arrays = [pa.array(values, kind) for values, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, [field.split()[0] for field in _STRETCH.split(", ")])

    repriced = measured.where("not steady").select("legId", "flightDate", F.col("searches.searchDate").alias("days"), "searches.lowest_fare")
    return steady.union(repriced.mapInArrow(cut, _STRETCH))
