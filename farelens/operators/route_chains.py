"""Cheapest trips made of up to four tickets bought separately, 2 to 24 hours apart.

Trips of one search day that begin within a few days of each other are built together, from
the tickets of the days they can reach. Trips grow from their end: for every ticket and
destination, the cheapest way on is the lowest value among the tickets that leave in time,
looked up in a table of minima. So the work follows the number of tickets, not of their
combinations.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.functions.text import split_list, to_int64
from farelens.operators.fares import fare_cents
from farelens.session import settled

_MIN_CHANGE, _MAX_CHANGE, _DAY = 2 * 3600, 24 * 3600, 86400
# Flight days whose trips are built together.
_DAYS = 4
# Values held at once for one table of minima.
_HELD = 1 << 20
_TRIPS = (
    "searchDate date, flightDate date, startingAirport string, destinationAirport string, "
    "total_fare double, n_tickets int, route string"
)


def cheapest_chains(offers: DataFrame) -> DataFrame:
    """Per search day, flight day of the first ticket, origin and destination: the cheapest trip.

    ``route`` lists its airports. On equal fares fewer tickets win, then the first route by
    code point. No airport is visited twice. A ticket without a usable time can only be the
    first or the last one.
    """
    usable = "startingAirport != '' and destinationAirport != '' and startingAirport != destinationAirport"
    tickets = settled(
        offers.where(usable)
        .select(
            "searchDate", "flightDate", F.col("startingAirport").alias("start"), F.col("destinationAirport").alias("end"),
            to_int64(F.get(split_list("segmentsDepartureTimeEpochSeconds"), F.lit(0))).alias("departure"),
            to_int64(F.element_at(split_list("segmentsArrivalTimeEpochSeconds"), -1)).alias("arrival"),
            (fare_cents() * 100).cast("long").alias("cents"),
        )
        .groupBy("searchDate", "flightDate", "start", "end", "departure", "arrival")
        .agg(F.min("cents").alias("cents")),
        "tickets",
    )
    part = F.coalesce(F.floor(F.unix_date("flightDate") / _DAYS), F.lit(0)).alias("part")
    first = tickets.select("searchDate", part, "flightDate", "start", "end", "arrival", "cents")
    further = tickets.where("departure is not null").withColumn("day", F.floor(F.col("departure") / _DAY))
    # Days on which the second, third and fourth tickets of a part's trips can depart.
    onward = settled(further.select("searchDate", "day", _next_days().alias("next_day")).distinct(), "onward-days")
    reached = first.select("searchDate", "part", _next_days().alias("day")).distinct()
    days = reached
    for _ in range(2):
        reached = reached.join(onward, ["searchDate", "day"]).select("searchDate", "part", F.col("next_day").alias("day")).distinct()
        days = days.union(reached)
    further = further.join(settled(days.distinct(), "reached-days"), ["searchDate", "day"])
    # Named anew, as both sides of a grouping must have columns of their own.
    further = further.select("searchDate", "part", "start", "end", "departure", "arrival", "cents").toDF(
        "searchDate", "part", "start", "end", "departure", "arrival", "cents"
    )
    keys = ["searchDate", "part"]
    return first.groupBy(*keys).cogroup(further.groupBy(*keys)).applyInArrow(_cheapest_trips, _TRIPS)


def _next_days() -> Column:
    """The days on which a ticket that follows can depart."""
    earliest, latest = (F.floor((F.col("arrival") + change) / _DAY) for change in (_MIN_CHANGE, _MAX_CHANGE))
    return F.explode(F.sequence(earliest, latest))


class _Changes(NamedTuple):
    """Further tickets that can follow a ticket, as one range per airport they lead to."""

    ticket: np.ndarray
    to: np.ndarray
    low: np.ndarray
    high: np.ndarray


class _Timetable:
    """Further tickets ordered by route and departure."""

    def __init__(self, routes: np.ndarray, departures: np.ndarray, n_airports: int):
        self.n_airports = n_airports
        self.times, ranks = np.unique(departures, return_inverse=True)
        self.routes = np.unique(routes)
        keys = routes * (len(self.times) + 1) + ranks
        self.order = np.argsort(keys, kind="stable")
        self.keys = keys[self.order]

    def changes(self, start: np.ndarray, end: np.ndarray, arrival: pa.ChunkedArray) -> _Changes:
        """What can follow each ticket without going back to its start."""
        n, known = self.n_airports, arrival.is_valid().to_numpy()
        arrival = arrival.fill_null(0).to_numpy()
        low = np.searchsorted(self.times, arrival + _MIN_CHANGE, "left")
        high = np.searchsorted(self.times, arrival + _MAX_CHANGE, "right")
        first, last = np.searchsorted(self.routes, end * n), np.searchsorted(self.routes, end * n + n)
        counts = np.where(known & (low < high), last - first, 0)
        # Places in 32 bits, as there are many changes.
        ticket = np.repeat(np.arange(len(end), dtype=np.int32), counts)
        route = self.routes[np.arange(len(ticket)) + np.repeat(first - np.cumsum(counts) + counts, counts)]
        base = route * (len(self.times) + 1)
        low, high = (np.searchsorted(self.keys, base + edge[ticket]).astype(np.int32) for edge in (low, high))
        to = (route % n).astype(np.int32)
        del base, route
        usable = (low < high) & (to != start[ticket])
        return _Changes(ticket[usable], to[usable], low[usable], high[usable])


def _lowest(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The minimum of each range of rows; ranges aren't empty."""
    found = np.empty((len(low), *values.shape[1:]), values.dtype)
    size, width = high - low, 1
    while len(low):
        # Two overlapping runs of ``width`` rows cover a range.
        fits = np.flatnonzero((size >= width) & (size < 2 * width))
        found[fits] = np.minimum(values[low[fits]], values[high[fits] - width])
        if size.max() < 2 * width:
            break
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return found


def _cheapest_trips(first: pa.Table, further: pa.Table) -> pa.Table:
    """The cheapest trips that begin with one of the ``first`` tickets.

    A trip is one number: its fare, then its number of tickets, then the airports between
    them, so that the lowest number is the trip wanted.
    """
    names = {name for table in (first, further) for side in ("start", "end") for name in table[side].unique().to_pylist()}
    airports = sorted(names, key=lambda name: name + ">")
    n = len(airports)
    unit = 4 * n**3

    def numbered(column: pa.ChunkedArray) -> np.ndarray:
        return pc.index_in(column, value_set=pa.array(airports, pa.string())).to_numpy().astype(np.int64)

    first = first.sort_by([("flightDate", "ascending"), ("start", "ascending")])
    start, end = numbered(first["start"]), numbered(first["end"])
    days = first["flightDate"].cast(pa.int32()).cast(pa.int64()).fill_null(1 << 40).to_numpy()
    new = np.append(True, (np.diff(days) != 0) | (np.diff(start) != 0))
    group, heads = np.cumsum(new) - 1, np.flatnonzero(new)

    table = _Timetable(numbered(further["start"]) * n + numbered(further["end"]), further["departure"].to_numpy(), n)
    further = further.take(pa.array(table.order))
    leaves, lands = numbered(further["start"]), numbered(further["end"])
    cents = [t["cents"].to_numpy() for t in (first, further)]
    bound = (max(abs(int(c)) for part in cents if len(part) for c in (part.min(), part.max())) + 1) * unit
    # Fares too high for 64 bits are added as Python's integers.
    kind = np.int64 if 16 * bound < 1 << 63 else object
    none = 8 * bound
    fare, next_fare = (part.astype(kind) * unit for part in cents)

    begun, onward = table.changes(start, end, first["arrival"]), table.changes(leaves, lands, further["arrival"])
    direct, last = (_lowest(next_fare, changes.low, changes.high) for changes in (begun, onward))
    owners = np.flatnonzero(np.diff(onward.ticket, prepend=-1))
    having = onward.ticket[owners]
    repeats = np.diff(np.append(owners, len(onward.ticket)))

    def trips(value: np.ndarray, tickets: int) -> np.ndarray:
        return value + value % unit * (n ** (4 - tickets) - 1) + (tickets - 1) * n**3

    found = []
    step = max(1, _HELD // (len(begun.ticket) + len(onward.ticket) + len(first) + 1))
    for low in range(0, n, step):
        width = min(step, n - low)

        def inside(airport: np.ndarray, low=low, width=width) -> np.ndarray:
            return np.flatnonzero((airport >= low) & (airport < low + width))

        best = np.full((len(heads), width), none, kind)
        at = inside(end)
        np.minimum.at(best, (group[at], end[at] - low), fare[at])
        if len(begun.ticket):
            at, ticket = inside(begun.to), begun.ticket
            np.minimum.at(best, (group[ticket[at]], begun.to[at] - low), trips(fare[ticket[at]] + direct[at] + end[ticket[at]], 2))
            # The last two tickets, by the first of them and the destination.
            two = np.full((len(further), width), none, kind)
            at = inside(onward.to)
            from_ticket = onward.ticket[at]
            two[from_ticket, onward.to[at] - low] = next_fare[from_ticket] + last[at] + lands[from_ticket]
            longer = trips(_lowest(two, begun.low, begun.high) + (fare + end * n)[ticket, None], 3)
            if len(having):
                # The last three: the cheapest, and the cheapest by another airport if the trip began at that one.
                ways = _lowest(two, onward.low, onward.high)
                cheapest = np.minimum.reduceat(ways, owners)
                ways[ways == np.repeat(cheapest, repeats, axis=0)] = none
                other = np.minimum.reduceat(ways, owners)
                via = cheapest % n
                before = (next_fare + lands * n)[having, None]
                cheapest, other = cheapest + before, other + before
                back = inside(leaves[having])
                for values in (cheapest, other):
                    values[back, leaves[having[back]] - low] = none
                three = np.full((len(further), width), none, kind)
                for origin in np.unique(start[ticket]):
                    three[having] = np.where(via == origin, other, cheapest)
                    at = np.flatnonzero(start[ticket] == origin)
                    four = _lowest(three, begun.low[at], begun.high[at]) + (fare + end * n * n)[ticket[at], None]
                    longer[at] = np.minimum(longer[at], trips(four, 4))
            edges = np.flatnonzero(np.diff(group[ticket], prepend=-1))
            reached = group[ticket[edges]]
            best[reached] = np.minimum(best[reached], np.minimum.reduceat(longer, edges))
        at = inside(start[heads])
        best[at, start[heads[at]] - low] = none
        rows, columns = np.nonzero(best < 4 * bound + bound // 2)
        found.append((heads[rows], columns + low, best[rows, columns]))

    head, to, trip = (np.concatenate(part) for part in zip(*found, strict=True))
    n_tickets = (trip % unit // n**3 + 1).astype(np.int32)
    names = np.array([*airports, None], object)
    stops = [(trip // n**power % n).astype(np.int64) for power in (2, 1, 0)]
    routes = [
        ">".join([a, *between[: count - 1], b])
        for a, b, count, *between in zip(names[start[head]], names[to], n_tickets, *(names[s] for s in stops), strict=True)
    ]
    columns = [
        *(first.take(pa.array(head))[name] for name in ("searchDate", "flightDate", "start")),
        pa.array(names[to], pa.string()), pa.array((trip // unit / 100).astype(np.float64)), pa.array(n_tickets), pa.array(routes, pa.string()),
    ]
    return pa.table(columns, names=[field.split()[0] for field in _TRIPS.split(", ")])
