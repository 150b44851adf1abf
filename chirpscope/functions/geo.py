"""Geometry predicates as Column expressions."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class Box(NamedTuple):
    min_lat: float
    max_lat: float
    min_lon: float
    max_lon: float


# Rough continental United States, ends included.
CONTINENTAL_BOX = Box(25.5, 49.0, -125.0, -67.0)


def in_box(lat: Column, lon: Column, box: Box = CONTINENTAL_BOX) -> Column:
    """True when both coordinates are set and inside the box (ends included)."""
    return (lat.isNotNull() & lon.isNotNull()
            & lat.between(box.min_lat, box.max_lat) & lon.between(box.min_lon, box.max_lon))


def edge_crossed(lat: Column, lon: Column, e: Column) -> Column:
    """Does the eastward ray from (lat, lon) cross edge ``e`` (x1, y1, x2, y2)?

    Exactly one end lies above the point's latitude and the crossing's
    longitude, ``(x2 - x1) * (lat - y1) / (y2 - y1) + x1``, is east of it.
    The division only happens for edges that straddle the latitude.
    """
    straddles = (e["y1"] > lat) != (e["y2"] > lat)
    x_cross = (e["x2"] - e["x1"]) * (lat - e["y1"]) / (e["y2"] - e["y1"]) + e["x1"]
    return F.when(straddles, lon < x_cross).otherwise(F.lit(False))


def crossing_count(lat: Column, lon: Column, edges: Column) -> Column:
    """Number of edges in ``edges`` crossed by the point's eastward ray."""
    return F.aggregate(edges, F.lit(0),
                       lambda acc, e: acc + edge_crossed(lat, lon, e).cast("int"))
