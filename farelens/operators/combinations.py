"""Carriers and cabins that are sold together on one ticket."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.functions.text import split_list
from farelens.session import settled


def carrier_combinations(offers: DataFrame, min_share: tuple[int, int] = (1, 1000)) -> DataFrame:
    """Every set of CARRIER:CABIN items that at least ``min_share`` (a fraction) of the offers contain.

    Offers are first reduced to their different item sets with counts. Sets then grow one
    item at a time in sorted order, like paths of a prefix tree; a set that is too rare
    isn't grown further, since nothing that contains it can be frequent.
    """
    cabins = split_list("segmentsCabinCode")
    items = F.transform(
        split_list("segmentsAirlineCode"),
        lambda code, leg: F.when((code != "") & (F.get(cabins, leg) != ""), F.concat(code, F.lit(":"), F.get(cabins, leg))),
    )
    found = offers.select(F.array_sort(F.array_distinct(F.filter(items, lambda item: item.isNotNull()))).alias("items"))
    sets = settled(found.where(F.size("items") > 0).groupBy("items").agg(F.count(F.lit(1)).alias("n")), "item-sets")
    total = sets.agg(F.sum("n")).first()[0] or 0
    grown = sets.select("items", "n", F.array().cast("array<string>").alias("combination"), F.lit(0).alias("used"))
    frequent = []
    while True:
        later = F.expr("slice(items, used + 1, size(items))")
        longer = grown.select("items", "n", "combination", "used", F.posexplode(later).alias("skipped", "item")).select(
            "items", "n", F.concat("combination", F.array("item")).alias("combination"), (F.col("used") + F.col("skipped") + 1).alias("used")
        )
        counted = longer.groupBy("combination").agg(F.sum("n").alias("n_offers"))
        counted = settled(counted.where(F.col("n_offers") * min_share[1] >= total * min_share[0]), "frequent-combinations")
        frequent.append(counted)
        if counted.isEmpty():
            break
        grown = settled(longer.join(counted, "combination", "left_semi").select(*grown.columns), "grown-combinations")
    every = frequent[0]
    for level in frequent[1:]:
        every = every.union(level)
    return every.select(
        F.array_join("combination", " + ").alias("combination"), F.size("combination").alias("n_items"), "n_offers",
        (F.col("n_offers") / F.lit(max(total, 1))).alias("share"),
    )
