"""The divided region grid places every point as a test against all borders does."""

import math
import random

import pytest
from pyspark.sql import functions as F

from chirpscope.operators import spatial

SCHEMA = "region_id int, state_name string, country string, ring array<struct<latitude double, longitude double>>"


def star(draw, lat, lon, size, corners):
    """A made-up border with spikes around a centre."""
    turns = sorted(draw.uniform(0, 2 * math.pi) for _ in range(corners))
    return [(lat + size * r * math.sin(t), lon + size * r * math.cos(t)) for t in turns for r in [draw.uniform(0.3, 1.0)]]


def inside(lat, lon, ring):
    odd = False
    for (y1, x1), (y2, x2) in zip(ring, ring[1:] + ring[:1]):
        if (y1 > lat) != (y2 > lat) and lon < (x2 - x1) * (lat - y1) / (y2 - y1) + x1:
            odd = not odd
    return odd


@pytest.fixture(scope="module")
def rings():
    draw = random.Random(5)
    found = [(1, star(draw, 0.2, 0.3, 6.0, 60)), (1, star(draw, 0.1, 0.2, 1.5, 9)), (2, star(draw, -4.0, 5.0, 4.0, 40)),
             (3, [(2.0, 8.0), (2.0, 12.0), (5.0, 12.0), (5.0, 8.0)]), (4, star(draw, 3.3, 9.9, 0.05, 5))]
    return found


@pytest.mark.parametrize("cell", [1.0, 0.7, 5.0])
def test_points_are_placed_as_by_brute_force(spark, rings, cell):
    draw = random.Random(6)
    points = [(draw.uniform(-9, 9), draw.uniform(-8, 14)) for _ in range(4000)]
    points += [(x / 4 + 1e-13, y / 4 - 1e-13) for x in range(-8, 8) for y in range(-8, 50)] + [(-1e-20, -1e-20), (None, 1.0)]
    regions = spark.createDataFrame([(i, f"s{i}", "c", ring) for i, ring in rings], SCHEMA)
    table = spark.createDataFrame(points, "latitude double, longitude double")
    got = {(r.latitude, r.longitude): r.region_id for r in spatial.locate(table, regions, cell_degrees=cell).collect()}
    expected = {}
    for lat, lon in points[:-1]:
        hits = [i for i in (1, 2, 3, 4) if sum(inside(lat, lon, ring) for j, ring in rings if j == i) % 2]
        if hits:
            expected[lat, lon] = hits[0]
    assert got == expected


def test_only_parts_on_a_border_list_edges(spark, rings):
    square = [(i, f"s{i}", "c", ring) for i, ring in rings if i == 3]
    index = spatial.region_index(spark.createDataFrame(square, SCHEMA))
    parts = index.select("cell_lat", "cell_lon", F.explode("candidates").alias("r")).select("*", F.explode("r.parts").alias("p"))
    inner = parts.where("cell_lat = 3 AND cell_lon IN (9, 10)").collect()
    assert [(r.p.inside, r.p.edges) for r in inner] == [(1, []), (1, [])]
    assert parts.where("cell_lon < 7").count() == 0
