"""Fare seasonality: average fare per flight month and route distance class.

Routes are ordered (origin, destination) pairs. Each route's mean distance
places it in one of k equal-width bands between the smallest and largest route
mean; every offer inherits its route's class, and fares are averaged per
flight month and class, with each fare first rounded half-up to cents.

Two plans give the same rows:

* ``seasonal_fares`` (job 1) computes route means, classifies them, and joins
  the class back to every offer; the class table is broadcast after a size
  check, so the offers are never shuffled.
* ``seasonal_fares_single_scan`` (job 2) reads the offers once. It first
  aggregates to (route, month) sums, which are additive, classifies those
  rows by their route's mean and rolls them up. Only aggregated rows cross the
  network, and a hot route is collapsed by the map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelens.session import settled
from farelens.schema import DISTANCE, FARE, FLIGHT_MONTH, ROUTE_COLUMNS

AVG_DISTANCE = "avg_distance"
DISTANCE_CLASS = "distance_class"
FARE_SUM_TYPE = "decimal(18,2)"
# Type of one fare in cents: any fare a line can hold, and sums of many. Reports narrow sums to FARE_SUM_TYPE.
_CENTS_TYPE = "decimal(28,2)"
# Distances are summed exactly too, so that no mean depends on the order of the rows.
_MILES_TYPE = "decimal(28,6)"
# A label table is small by construction; refuse anything that is not.
MAX_LABELS = 1000

INDEX_RULE = "index"
THRESHOLD_RULE = "threshold"


def class_labels(labels: DataFrame) -> list[str]:
    """The ordered class labels (by ordinal) of a distance-label table."""
    rows = labels.orderBy("ordinal").select("label").limit(MAX_LABELS + 1).collect()
    if len(rows) > MAX_LABELS:
        raise ValueError(f"a distance-label table has at most {MAX_LABELS} rows")
    if not rows:
        raise ValueError("the distance-label table is empty")
    return [r["label"] for r in rows]


# Offer fields the fare job reads.
FACT_FIELDS = [*ROUTE_COLUMNS, DISTANCE, "flightDate", FARE]


def route_facts(offers: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The five fields the fare job uses: route, distance, flight month and total fare."""
    keep = keep or []
    return offers.select(
        *keep, *ROUTE_COLUMNS, DISTANCE, F.month("flightDate").alias(FLIGHT_MONTH), FARE
    )


def usable_offer_facts(itineraries: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Route facts of typed offers that have every field the fare job needs.

    Codes are taken as stored; distance and fare must be finite.
    """
    finite = F.lit(float("inf"))
    return route_facts(
        itineraries.filter(
            F.col("startingAirport").isNotNull()
            & F.col("destinationAirport").isNotNull()
            & F.col("flightDate").isNotNull()
            & (F.abs(F.col(DISTANCE)) < finite)
            & (F.abs(F.col(FARE)) < finite)
        ),
        keep,
    )


def _miles_sum() -> Column:
    return F.sum(F.col(DISTANCE).try_cast(_MILES_TYPE))


def route_avg_distance(facts: DataFrame) -> DataFrame:
    """Mean distance of every directed route, each offer weighing once."""
    return facts.groupBy(*ROUTE_COLUMNS).agg(
        (_miles_sum().cast("double") / F.count(F.lit(1))).alias(AVG_DISTANCE)
    )


def distance_bounds(routes: DataFrame, k: int = 3) -> DataFrame:
    """One row: least and greatest route mean and the band width; no routes, no row."""
    b = routes.agg(F.min(AVG_DISTANCE).alias("min_distance"), F.max(AVG_DISTANCE).alias("max_distance"))
    return b.filter(F.col("min_distance").isNotNull()).select(
        "min_distance", "max_distance", _width(F.col("min_distance"), F.col("max_distance"), k).alias("width")
    )


def _width(lo: Column, hi: Column, k: int) -> Column:
    return (hi - lo) / F.lit(float(k))


def class_index(value: Column, lo: Column, width: Column, k: int, rule: str = INDEX_RULE) -> Column:
    """Band index 0..k-1 of a route mean.

    ``index``: ``min(floor((value - lo) / width), k - 1)``, and 0 when the width is 0.
    ``threshold``: the first band i with ``value < lo + (i + 1) * width``, else k - 1;
    so every route is in the last band when the width is 0.
    """
    if rule == INDEX_RULE:
        raw = F.floor((value - lo) / width)
        return F.when(width == 0, F.lit(0)).otherwise(F.least(raw, F.lit(k - 1)).cast("int"))
    if rule == THRESHOLD_RULE:
        expr = F.lit(k - 1)
        for i in reversed(range(k - 1)):
            expr = F.when(value < lo + F.lit(float(i + 1)) * width, F.lit(i)).otherwise(expr)
        return expr.cast("int")
    raise ValueError(f"unknown class rule {rule!r}")


def _label(index: Column, labels: list[str]) -> Column:
    return F.element_at(F.array(*[F.lit(x) for x in labels]), index + 1)


def _bounds_of(df: DataFrame, mean_col: str) -> tuple[Column, Column]:
    """Least and greatest route mean as one scalar subquery, evaluated once per query."""
    bounds = df.select(
        F.struct(F.min(mean_col).alias("lo"), F.max(mean_col).alias("hi")).alias("b")
    ).scalar()
    return bounds.getField("lo"), bounds.getField("hi")


def classify_routes(routes: DataFrame, labels: list[str], rule: str = INDEX_RULE) -> DataFrame:
    """Route means with their distance class label."""
    k = len(labels)
    lo, hi = _bounds_of(routes, AVG_DISTANCE)
    idx = class_index(F.col(AVG_DISTANCE), lo, _width(lo, hi, k), k, rule)
    return routes.select(*ROUTE_COLUMNS, AVG_DISTANCE, _label(idx, labels).alias(DISTANCE_CLASS))


def route_distance_classes(facts: DataFrame, labels: list[str], rule: str = INDEX_RULE) -> DataFrame:
    """Route means and classes from one read of the offers.

    The route means, one row per route, are written to the shared folder, so
    the bounds and the classification read them instead of the offers, and Spark
    knows their size when they are joined.
    """
    return classify_routes(settled(route_avg_distance(facts), "route-means"), labels, rule)


def attach_distance_class(facts: DataFrame, classes: DataFrame) -> DataFrame:
    """Every offer with its route's class; each offer matches exactly one route.

    Spark broadcasts the classes if their size allows it and shuffles otherwise.
    """
    return facts.join(classes.select(*ROUTE_COLUMNS, DISTANCE_CLASS), ROUTE_COLUMNS)


def fare_cents(c: Column | str = FARE) -> Column:
    """The fare rounded half-up to cents, as an exact decimal."""
    col = F.col(c) if isinstance(c, str) else c
    return col.try_cast(_CENTS_TYPE)


def monthly_fare_totals(classified: DataFrame) -> DataFrame:
    """Exact cent sum and offer count per flight month and distance class."""
    return classified.groupBy(F.col(FLIGHT_MONTH).alias("month"), DISTANCE_CLASS).agg(
        F.sum(fare_cents()).alias("fare_sum"),
        F.count(F.lit(1)).alias("n"),
    )


def monthly_avg_fare(totals: DataFrame) -> DataFrame:
    """Mean fare from the additive totals: sum over count, not rounded."""
    return totals.select(
        "month", DISTANCE_CLASS, (F.col("fare_sum").cast("double") / F.col("n")).alias("avg_fare")
    )


def seasonal_fares(facts: DataFrame, labels: list[str], rule: str = INDEX_RULE) -> DataFrame:
    """Job 1: classify routes, attach each offer's class, average fares per month and class."""
    classes = route_distance_classes(facts, labels, rule)
    return monthly_avg_fare(monthly_fare_totals(attach_distance_class(facts, classes)))


def route_month_totals(facts: DataFrame) -> DataFrame:
    """Additive sums per (route, month): distance sum, offer count and fare cent sum."""
    return facts.groupBy(*ROUTE_COLUMNS, FLIGHT_MONTH).agg(
        _miles_sum().alias("distance_sum"),
        F.count(F.lit(1)).alias("n"),
        F.sum(fare_cents()).alias("fare_sum"),
    )


def classify_route_months(rm: DataFrame, labels: list[str], rule: str = INDEX_RULE) -> DataFrame:
    """Additive (route, month) sums with each route's mean distance and class.

    A route's mean is its distance sum over its line count across months. The
    rows, at most twelve per route, are written to the shared folder, so
    the bounds (one scalar subquery over the means) and every later use share
    one read of the input.
    """
    k = len(labels)
    per_route = Window.partitionBy(*ROUTE_COLUMNS)
    rm = rm.withColumn(AVG_DISTANCE, F.sum("distance_sum").over(per_route).cast("double") / F.sum("n").over(per_route))
    rm = settled(rm, "route-months")
    lo, hi = _bounds_of(rm, AVG_DISTANCE)
    idx = class_index(F.col(AVG_DISTANCE), lo, _width(lo, hi, k), k, rule)
    return rm.withColumn(DISTANCE_CLASS, _label(idx, labels))


def classify_route_month_totals(rm: DataFrame, labels: list[str], rule: str = INDEX_RULE) -> DataFrame:
    """Monthly fare totals per class from additive (route, month) sums, rolled up to (month, class)."""
    classed = classify_route_months(rm, labels, rule).select(
        F.col(FLIGHT_MONTH).alias("month"), DISTANCE_CLASS, "n", "fare_sum"
    )
    return classed.groupBy("month", DISTANCE_CLASS).agg(
        F.sum("fare_sum").alias("fare_sum"), F.sum("n").cast("long").alias("n")
    )


def route_monthly_fares(facts: DataFrame, labels: list[str], rule: str = INDEX_RULE) -> DataFrame:
    """Per route and flight month: its class, offer count and average fare (cents summed exactly)."""
    classed = classify_route_months(route_month_totals(facts), labels, rule)
    return classed.select(
        *ROUTE_COLUMNS,
        F.col(FLIGHT_MONTH).alias("month"),
        DISTANCE_CLASS,
        F.col("n").cast("long").alias("n"),
        (F.col("fare_sum").cast("double") / F.col("n")).alias("avg_fare"),
    )


def seasonal_totals_single_scan(facts: DataFrame, labels: list[str], rule: str = INDEX_RULE) -> DataFrame:
    """Monthly fare totals per class from one read of the offers and no join."""
    return classify_route_month_totals(route_month_totals(facts), labels, rule)


def seasonal_fares_single_scan(facts: DataFrame, labels: list[str], rule: str = INDEX_RULE) -> DataFrame:
    """Job 2: the same rows as ``seasonal_fares`` from a single scan of the offers."""
    return monthly_avg_fare(seasonal_totals_single_scan(facts, labels, rule))


def fare_matrix(result: DataFrame, labels: list[str]) -> DataFrame:
    """Month-by-class table of average fares; a class without offers that month is null."""
    return result.groupBy("month").pivot(DISTANCE_CLASS, labels).agg(F.max("avg_fare"))


def fare_seasonality(result: DataFrame) -> DataFrame:
    """Per class: mean of the monthly means, dearest and cheapest month (earliest on ties), spread."""
    # Ordering keys: highest fare first, then the earliest month.
    peak_key = F.struct(F.col("avg_fare"), -F.col("month"))
    low_key = F.struct(-F.col("avg_fare"), -F.col("month"))
    return result.groupBy(DISTANCE_CLASS).agg(
        F.avg("avg_fare").alias("mean_fare"),
        F.max_by("month", peak_key).alias("peak_month"),
        F.max_by("month", low_key).alias("low_month"),
        (F.max("avg_fare") - F.min("avg_fare")).alias("spread"),
    )


def preview_routes(classes: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` classified routes in origin, then destination order."""
    return classes.orderBy(*ROUTE_COLUMNS).limit(n)


def lead_time_fares(itineraries: DataFrame, labels: list[str], rule: str = INDEX_RULE) -> DataFrame:
    """Average fare by booking lead time (days from search to flight) and route distance class.

    Uses the typed offers that have both dates and every field the fare job
    needs. Routes are classed by their mean distance over those offers; the
    additive (route, lead) sums are classified and rolled up like the monthly
    ones, so only aggregated rows are shuffled.
    """
    usable = usable_offer_facts(itineraries.filter(F.col("searchDate").isNotNull()).withColumn(
        "lead_days", F.datediff("flightDate", "searchDate")
    ), keep=["lead_days"])
    sums = usable.groupBy(*ROUTE_COLUMNS, "lead_days").agg(
        _miles_sum().alias("distance_sum"),
        F.count(F.lit(1)).alias("n"),
        F.sum(fare_cents()).alias("fare_sum"),
    )
    classed = classify_route_months(sums, labels, rule)
    totals = classed.groupBy("lead_days", DISTANCE_CLASS).agg(
        F.sum("fare_sum").alias("fare_sum"), F.sum("n").cast("long").alias("n")
    )
    return totals.select(
        "lead_days", DISTANCE_CLASS, "n", (F.col("fare_sum").cast("double") / F.col("n")).alias("avg_fare")
    )
