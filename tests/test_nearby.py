"""The distance join against a check of all pairs; places are made up for the test."""

from __future__ import annotations

import math
import random

import pytest

from revisit.operators.nearby import EARTH_RADIUS_M, neighbour_means


def metres(a, b):
    (lat1, lon1), (lat2, lon2) = ([math.radians(v) for v in p[:2]] for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(min(h, 1.0)))


def places(rng):
    """Crowds around a city, both poles, the date line and the equator."""
    for centre_lat, centre_lon in [(40.7, -74.0), (89.999, 10.0), (-89.9985, -170.0), (60.0, 179.9995), (-17.0, -179.9999), (0.001, 0.001)]:
        for _ in range(40):
            lat = centre_lat + rng.uniform(-0.006, 0.006)
            spread = 180 if abs(centre_lat) > 89 else 0.006 / math.cos(math.radians(centre_lat))
            lon = centre_lon + rng.uniform(-spread, spread)
            yield max(-90.0, min(90.0, lat)), (lon + 180) % 360 - 180, rng.uniform(0, 100)
    yield from [(52.0, 13.0, float(i)) for i in range(300)]
    yield from [(90.0, 1.0, 5.0), (90.0, 99.0, 7.0), (10.0, 180.0, 1.0), (10.0, -180.0, 3.0)]


@pytest.mark.parametrize("radius", [500.0, 120.0])
def test_neighbours_match_all_pairs(spark, radius):
    rows = [(i, *place) for i, place in enumerate(places(random.Random(radius)))]
    found = neighbour_means(spark.createDataFrame(rows, "id long, latitude double, longitude double, v double"), "v", radius)
    assert found.columns == ["id", "latitude", "longitude", "v", "neighbours", "neighbour_mean"]
    found = {r.id: (r.neighbours, r.neighbour_mean) for r in found.collect()}
    assert len(found) == len(rows)
    for i, *place, _ in rows:
        near = [v for j, *other, v in rows if j != i and metres(place, other) <= radius]
        assert found[i][0] == len(near)
        assert found[i][1] == (pytest.approx(sum(near) / len(near)) if near else None)


def test_no_places(spark):
    assert neighbour_means(spark.createDataFrame([], "latitude double, longitude double, v double"), "v", 500).count() == 0
