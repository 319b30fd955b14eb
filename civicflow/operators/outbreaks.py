"""Clusters of events that are close in place and time.

Two events are linked when they lie within some distance and some days of each
other; a cluster holds what is connected over any number of links. Events at one
point are first drawn together into spells: stretches of days without a longer
gap. Two spells at different points have linked events exactly when the time
between them is short enough, so links are made between spells, never between
all events of a busy place.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicflow.operators.graph import components
from civicflow.session import materialize

EARTH_RADIUS = 6_371_000.0


def _spells(points: DataFrame, days: int) -> DataFrame:
    """Per point and day with events: node (the smallest id of its spell) and
    the day's events, first and last time. Days are made up before the window,
    so a busy point is no larger than its calendar."""
    daily = points.groupBy("lat", "lon", F.to_date("ts").alias("day")).agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("n"), F.min("ts").alias("first"), F.max("ts").alias("last")
    )
    place = Window.partitionBy("lat", "lon").orderBy("day")
    gap = F.make_dt_interval(F.lit(days))
    begins = F.coalesce(F.col("first") > F.lag("last").over(place) + gap, F.lit(True))
    numbered = daily.withColumn("spell", F.sum(begins.cast("int")).over(place))
    return numbered.withColumn("node", F.min("id").over(Window.partitionBy("lat", "lon", "spell")))


def _links(spells: DataFrame, distance: float, days: int) -> DataFrame:
    """Pairs (u, v) of spells at different points that are near enough. Points
    are laid on a grid in space, with x, y and z in metres, which has neither
    poles nor a date line. Each spell is sent to the cells and months that it
    could reach, and meets there those that lie in them."""
    lat, lon = F.radians("lat"), F.radians("lon")
    axes = {
        "x": F.cos(lat) * F.cos(lon) * EARTH_RADIUS, "y": F.cos(lat) * F.sin(lon) * EARTH_RADIUS, "z": F.sin(lat) * EARTH_RADIUS,
    }
    placed = spells.select("node", "first", "last", *[c.alias(a) for a, c in axes.items()])
    cell, month = 4 * distance, 28
    reach = distance + 0.01
    gap = F.make_dt_interval(F.lit(days))

    def span(low, high, size):
        return F.explode(F.sequence(F.floor(low / size), F.floor(high / size)))

    def day(ts):
        return F.unix_date(F.to_date(ts))

    here = placed.select("*", *[F.floor(F.col(a) / cell).alias(f"c{a}") for a in axes])
    here = here.withColumn("month", span(day("first"), day("last"), month))
    there = placed
    for a in axes:
        there = there.withColumn(f"c{a}", span(F.col(a) - reach, F.col(a) + reach, cell))
    there = there.withColumn("month", span(day(F.col("first") - gap), day(F.col("last") + gap), month))
    there = there.select(*[F.col(c).alias(f"{c}_") if c in placed.columns else c for c in there.columns])
    chord = 2 * EARTH_RADIUS * math.sin(distance / (2 * EARTH_RADIUS))
    apart = sum((F.col(a) - F.col(f"{a}_")) ** 2 for a in axes)
    near = (
        (F.col("node") < F.col("node_")) & (apart <= chord**2)
        & (F.col("first") <= F.col("last_") + gap) & (F.col("first_") <= F.col("last") + gap)
    )
    return here.join(there, ["cx", "cy", "cz", "month"]).filter(near).select(F.col("node").alias("u"), F.col("node_").alias("v")).distinct()


def clusters(events: DataFrame, distance: float, days: int, least: int) -> DataFrame:
    """``events``: id (unique), lat and lon in degrees, ts. Events without a
    place on earth are left out. Two are linked within ``distance`` metres and
    ``days`` times 24 hours. Per event in a cluster of at least ``least``: id,
    cluster (its smallest id), size, first and last time."""
    points = events.filter(F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180))
    daily = materialize(_spells(points, days), "clusters")
    spells = daily.groupBy("node", "lat", "lon").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n")
    )
    labels = components(_links(spells, distance, days))
    joined = materialize(
        spells.join(labels, F.col("node") == F.col("u"), "left").select("node", F.coalesce("m", "node").alias("cluster"), "n", "first", "last"),
        "clusters",
    )
    large = joined.groupBy("cluster").agg(
        F.sum("n").alias("size"), F.min("first").alias("first"), F.max("last").alias("last")
    ).filter(F.col("size") >= least)
    days_in = daily.select("lat", "lon", "day", "node").join(joined.select("node", "cluster"), "node").join(large, "cluster")
    return points.withColumn("day", F.to_date("ts")).join(days_in, ["lat", "lon", "day"]).select("id", "cluster", "size", "first", "last")
