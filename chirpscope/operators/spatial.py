"""Offline reverse geocoding: place points in regions by an even-odd ring test.

Regions arrive as one row per ring (closed or not; edges join consecutive
vertices and the last vertex to the first).  All rings of one region_id are one
region; should their names differ, it takes the smallest (state_name, country).
A point is inside a region when its eastward ray crosses an odd number of the region's edges, summed
over all of its rings, so holes, islands and enclaves work.  When several
regions contain a point, the smallest region_id wins.

Plan: the region table is turned into a grid index -- one row per
one-degree cell listing the regions that hold or cross the cell, ordered by
region_id.  Where a border crosses a cell the cell is divided again, and only
parts that the border touches list edges; everywhere else a point's cell
answers by itself.  The index depends only on the region geometry.  Its bytes are measured, and within the limit it is
broadcast; every point then finds its region inside its own row, with no
shuffle.  A larger index is joined by shuffle, where adaptive execution
splits the busy cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chirpscope.functions.geo import crossing_count
from chirpscope.operators.joins import sized_broadcast

CELL_DEGREES = 1.0
# A cell that a border crosses has this many parts to a side.
PARTS = 4
# Borders this close to a part count as touching it, so rounding never decides.
MARGIN_DEGREES = 1e-9


def _ring_edges(ring: Column) -> Column:
    n = F.size(ring)
    return F.transform(
        F.sequence(F.lit(0), n - 1),
        lambda i: F.named_struct(
            F.lit("x1"), F.get(ring, i)["longitude"], F.lit("y1"), F.get(ring, i)["latitude"],
            F.lit("x2"), F.get(ring, (i + 1) % n)["longitude"], F.lit("y2"), F.get(ring, (i + 1) % n)["latitude"]))


def _cell(value: Column, size: float) -> Column:
    return F.floor(value / F.lit(size))


def named_rings(regions: DataFrame) -> DataFrame:
    """The rings with one state_name and country for each region_id, the smallest pair."""
    names = regions.groupBy("region_id").agg(F.min(F.struct("state_name", "country")).alias("_name"))
    return (regions.select("region_id", "ring").join(names, "region_id")
            .select("region_id", F.col("_name.state_name").alias("state_name"), F.col("_name.country").alias("country"), "ring"))


def _part(edges: Column, south: Column, west: Column, size: float) -> Column:
    """What a square needs to place its points in a region: ``inside`` (0 or 1) and the ``edges`` to test.

    A square that no edge touches lies wholly inside or outside, so its centre answers for
    all its points and no edges are kept.
    """
    north, east = south + size + MARGIN_DEGREES, west + size + MARGIN_DEGREES

    def in_reach(e: Column) -> Column:
        return ((F.greatest(e["y1"], e["y2"]) >= south - MARGIN_DEGREES) & (F.least(e["y1"], e["y2"]) <= north)
                & (F.greatest(e["x1"], e["x2"]) >= west - MARGIN_DEGREES))

    touched = F.exists(edges, lambda e: in_reach(e) & (F.least(e["x1"], e["x2"]) <= east))
    centre = crossing_count(south + size / 2, west + size / 2, edges) % 2
    return F.struct(F.when(touched, 0).otherwise(centre).cast("int").alias("inside"),
                    F.when(touched, F.filter(edges, in_reach)).otherwise(F.slice(edges, 1, 0)).alias("edges"))


def region_index(regions: DataFrame, cell_degrees: float = CELL_DEGREES) -> DataFrame:
    """Grid index: cell_lat, cell_lon, candidates (regions that hold or cross the cell, by region_id).

    An eastward ray from inside a cell can only cross edges whose latitude
    span meets the cell's band and that reach its west side.  Every edge is
    sent to just those cells, from the west end of its ring on (further west
    the ring is crossed an even number of times), so the work grows in
    proportion to the border and not with its square.  A candidate has one part
    when its border does not touch the cell, else PARTS * PARTS of them by row and column.
    """
    region = ["region_id", "state_name", "country"]
    edges = (named_rings(regions).where(F.size("ring") > 0)
             .select(*region, F.array_min("ring.longitude").alias("west"), F.explode(_ring_edges(F.col("ring"))).alias("e")))
    bands = edges.select(*region, "west", "e", F.explode(F.sequence(
        _cell(F.least("e.y1", "e.y2"), cell_degrees), _cell(F.greatest("e.y1", "e.y2"), cell_degrees))).alias("cell_lat"))
    placed = bands.select(*region, "e", "cell_lat", F.explode(F.sequence(
        _cell(F.col("west"), cell_degrees), _cell(F.greatest("e.x1", "e.x2"), cell_degrees))).alias("cell_lon"))
    south, west, side = F.col("cell_lat") * cell_degrees, F.col("cell_lon") * cell_degrees, cell_degrees / PARTS
    # exploding a list of one computes the whole cell once
    cells = (placed.groupBy("cell_lat", "cell_lon", *region).agg(F.collect_list("e").alias("edges"))
             .withColumn("whole", F.explode(F.array(_part(F.col("edges"), south, west, cell_degrees))))
             .where((F.col("whole.inside") == 1) | (F.size("whole.edges") > 0)))
    divided = F.transform(F.sequence(F.lit(0), F.lit(PARTS * PARTS - 1)), lambda i: _part(
        F.col("whole.edges"), south + F.floor(i / PARTS) * side, west + i % PARTS * side, side))
    parts = F.when(F.size("whole.edges") > 0, divided).otherwise(F.array("whole"))
    return (cells.select("cell_lat", "cell_lon", *region, parts.alias("parts")).groupBy("cell_lat", "cell_lon")
                 .agg(F.array_sort(F.collect_list(F.struct(*region, "parts"))).alias("candidates")))


def _index_bytes(candidates: str) -> Column:
    """Estimated size of an index row; an edge takes about 48 bytes."""
    return F.aggregate(candidates, F.lit(64).cast("long"), lambda total, r: total + 64 + F.aggregate(
        r["parts"], F.lit(0).cast("long"), lambda size, part: size + 32 + 48 * F.size(part["edges"])))


def _edge_distance(lat: Column, lon: Column, squeeze: Column, e: Column) -> Column:
    """Distance from a point to an edge, with longitudes multiplied by ``squeeze``."""
    along, up = (e["x2"] - e["x1"]) * squeeze, e["y2"] - e["y1"]
    right, above = (lon - e["x1"]) * squeeze, lat - e["y1"]
    length = along * along + up * up
    share = F.when(length > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), (right * along + above * up) / length))).otherwise(0.0)
    return F.hypot(right - share * along, above - share * up)


def nearest(points: DataFrame, regions: DataFrame, limit: float, lat: str = "latitude", lon: str = "longitude",
            cell_degrees: float = 0.5, tie: float = 1e-9) -> DataFrame:
    """Add region_id, state_name, country and ``distance`` of the nearest border within ``limit`` degrees.

    Distances are on a plane, with differences in longitude multiplied by the cosine of the
    point's latitude.  Regions less than ``tie`` farther than the nearest tie with it, and the smallest
    region_id wins.  Points farther from all borders, or with a null coordinate, are dropped.

    Every edge is filed under the cells that it can be near to, so a point looks at the
    edges of its own cell only.  As in ``locate`` the index is measured and then broadcast.
    """
    region = ["region_id", "state_name", "country"]
    edges = named_rings(regions).where(F.size("ring") > 0).select(*region, F.explode(_ring_edges(F.col("ring"))).alias("e"))
    south, north = F.least("e.y1", "e.y2") - limit, F.greatest("e.y1", "e.y2") + limit
    # a degree of longitude is shortest, so the reach in degrees widest, at the latitude farthest from the equator
    narrowest = F.cos(F.radians(F.least(F.greatest(F.abs(south), F.abs(north)), F.lit(90.0))))
    reach = F.least(F.lit(360.0), limit / F.greatest(narrowest, F.lit(1e-9)))
    west, east = F.least("e.x1", "e.x2") - reach, F.greatest("e.x1", "e.x2") + reach
    placed = (edges.select(*region, "e", west.alias("west"), east.alias("east"),
                           F.explode(F.sequence(_cell(south, cell_degrees), _cell(north, cell_degrees))).alias("cell_lat"))
              .select(*region, "e", "cell_lat", F.explode(F.sequence(_cell(F.col("west"), cell_degrees), _cell(F.col("east"), cell_degrees))).alias("cell_lon")))
    index = sized_broadcast(
        placed.groupBy("cell_lat", "cell_lon", *region).agg(F.collect_list("e").alias("edges"))
              .groupBy("cell_lat", "cell_lon").agg(F.collect_list(F.struct(*region, "edges")).alias("candidates")),
        row_bytes=F.aggregate("candidates", F.lit(64).cast("long"), lambda total, r: total + 64 + 48 * F.size(r["edges"])))
    la, lo = F.col(lat), F.col(lon)
    joined = (points.where(la.isNotNull() & lo.isNotNull()).withColumn("cell_lat", _cell(la, cell_degrees)).withColumn("cell_lon", _cell(lo, cell_degrees))
              .join(index, ["cell_lat", "cell_lon"]).withColumn("_squeeze", F.cos(F.radians(la))))

    def away(r: Column) -> Column:
        least = F.aggregate(r["edges"], F.lit(float("inf")), lambda d, e: F.least(d, _edge_distance(la, lo, F.col("_squeeze"), e)))
        return F.struct(r["region_id"].alias("region_id"), r["state_name"].alias("state_name"), r["country"].alias("country"), least.alias("distance"))

    # exploding lists of one computes each step once
    measured = joined.withColumn("_away", F.explode(F.array(F.transform("candidates", away)))).drop("candidates", "_squeeze", "cell_lat", "cell_lon")
    first = measured.withColumn("_least", F.array_min(F.transform("_away", lambda r: r["distance"]))).where(F.col("_least") <= limit)
    chosen = F.array_min(F.filter("_away", lambda r: r["distance"] < F.col("_least") + tie))
    return first.withColumn("_hit", chosen).select(*points.columns, "_hit.region_id", "_hit.state_name", "_hit.country", "_hit.distance")


def locate(points: DataFrame, regions: DataFrame, lat: str = "latitude", lon: str = "longitude",
           cell_degrees: float = CELL_DEGREES, keep_unmatched: bool = False) -> DataFrame:
    """Add region_id, state_name and country of the region holding each point.

    Points with a null coordinate or in no region are dropped unless
    ``keep_unmatched`` (then the region columns are null).
    """
    index = sized_broadcast(region_index(regions, cell_degrees), row_bytes=_index_bytes("candidates"))
    la, lo = F.col(lat), F.col(lon)
    keyed = (points.where(la.isNotNull() & lo.isNotNull()) if not keep_unmatched else points) \
        .withColumn("cell_lat", _cell(la, cell_degrees)).withColumn("cell_lon", _cell(lo, cell_degrees))
    joined = keyed.join(index, ["cell_lat", "cell_lon"], "left" if keep_unmatched else "inner")

    def step(value: Column, cell: str) -> Column:
        return F.least(F.floor((value - F.col(cell) * cell_degrees) * PARTS / cell_degrees), F.lit(PARTS - 1))

    place = (step(la, "cell_lat") * PARTS + step(lo, "cell_lon")).cast("int")

    def contains(r: Column) -> Column:
        part = F.get(r["parts"], F.when(F.size(r["parts"]) == 1, 0).otherwise(place))
        return (part["inside"] + crossing_count(la, lo, part["edges"])) % 2 == 1

    # exploding the first hit computes it once; a plain column would be copied into every later use
    hit = F.slice(F.filter(F.coalesce("candidates", F.array()), contains), 1, 1)
    first = F.explode_outer(hit) if keep_unmatched else F.explode(hit)
    located = joined.withColumn("_hit", first).drop("candidates", "cell_lat", "cell_lon")
    return (located.withColumn("region_id", F.col("_hit.region_id"))
                   .withColumn("state_name", F.col("_hit.state_name"))
                   .withColumn("country", F.col("_hit.country"))
                   .drop("_hit"))
