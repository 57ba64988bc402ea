"""Point in polygon, ZIP assignment, reprojection and union geometry."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from revisit.operators.cleaning import assign_zip
from revisit.operators.spatial import point_in_polygon_matches, polygon_zip
from revisit.sources.boundaries import NY_LONG_ISLAND_FT, boundary_vertices, load_boundaries

GEOM = "feature_id bigint, zipcode string, geometry array<array<array<array<double>>>>"

# The square (0,0)-(4,4) with a square hole (1,1)-(2,2).
HOLED = [[[[0.0, 0.0], [4.0, 0.0], [4.0, 4.0], [0.0, 4.0], [0.0, 0.0]],
          [[1.0, 1.0], [2.0, 1.0], [2.0, 2.0], [1.0, 2.0], [1.0, 1.0]]]]


def square(x0, y0, x1, y1):
    x0, y0, x1, y1 = float(x0), float(y0), float(x1), float(y1)
    return [[[[x0, y0], [x1, y0], [x1, y1], [x0, y1], [x0, y0]]]]


def points(spark, pts):
    return spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(pts)], "id long, x double, y double")


@pytest.mark.parametrize("cell", [0.3, 1.0, 2.5])
def test_holed_square(spark, cell):
    feats = spark.createDataFrame([(1, "A", HOLED)], GEOM)
    pts = [(3, 3), (0.5, 1), (1.5, 1.5), (0, 2), (4, 4), (5, 1), (1, 1.5), (2, 3)]
    expected = [True, True, False, False, False, False, False, True]
    got = point_in_polygon_matches(points(spark, pts), "x", "y", feats, cell).orderBy("id").collect()
    assert [r["feature_id"] == 1 for r in got] == expected


def test_overlaps_repeat_rows_and_smallest_zip_wins(spark):
    feats = spark.createDataFrame(
        [(1, "10002", square(0, 0, 2, 2)), (2, "10001", square(1, 1, 3, 3)), (3, "10003", square(5, 5, 6, 6))], GEOM
    )
    pts = points(spark, [(1.5, 1.5), (0.5, 0.5), (9, 9), (2, 2.5)])
    matches = point_in_polygon_matches(pts, "x", "y", feats, 0.5).groupBy("id").agg(F.count("feature_id").alias("n"))
    assert {r["id"]: r["n"] for r in matches.collect()} == {0: 2, 1: 1, 2: 0, 3: 1}
    zipped = {r["id"]: r["polygon_zipcode"] for r in polygon_zip(pts, "x", "y", feats, 0.5).collect()}
    assert zipped == {0: "10001", 1: "10002", 2: None, 3: "10001"}


def brute_force_inside(poly, x, y):
    """Even-odd ray test over every ring, with points on an edge outside."""
    crossings = 0
    for ring in poly:
        for (ax, ay), (bx, by) in zip(ring, ring[1:] + ring[:1]):
            if min(ax, bx) <= x <= max(ax, bx) and min(ay, by) <= y <= max(ay, by):
                if (bx - ax) * (y - ay) - (by - ay) * (x - ax) == 0:
                    return False
            if (ay > y) != (by > y) and x < (bx - ax) * (y - ay) / (by - ay) + ax:
                crossings += 1
    return crossings % 2 == 1


def test_random_points_match_brute_force(spark):
    rng = random.Random(7)
    star = [[[[5.0, 0.0], [6.0, 4.0], [10.0, 5.0], [6.0, 6.0], [5.0, 10.0], [4.0, 6.0], [0.0, 5.0], [4.0, 4.0], [5.0, 0.0]]]]
    feats = spark.createDataFrame([(7, "S", star)], GEOM)
    pts = [(rng.uniform(-1, 11), rng.uniform(-1, 11)) for _ in range(400)] + [(5, 5), (6, 4), (4.5, 2)]
    got = {r["id"]: r["feature_id"] is not None for r in point_in_polygon_matches(points(spark, pts), "x", "y", feats, 0.7).collect()}
    for i, (x, y) in enumerate(pts):
        assert got[i] == brute_force_inside(star[0], x, y), (x, y)


def test_assign_zip_keeps_rows_and_falls_back(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/inspection_rows.parquet")
    bounds = load_boundaries(spark.read.parquet(f"{small_dir}/zip_boundaries.parquet"))
    a = assign_zip(rows, bounds)
    assert a.count() == rows.count()
    assert a.where(F.col("polygon_zipcode").isNull() & (F.col("zipcode") != F.col("stated_zipcode"))).count() == 0
    no_fallback = assign_zip(rows, bounds, fallback=False)
    assert no_fallback.where(F.col("polygon_zipcode").isNull() & F.col("zipcode").isNotNull()).count() == 0


def test_grid_size_does_not_change_matches(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/inspection_rows.parquet").select(
        "source_page", "source_line", F.col("longitude").try_cast("double").alias("x"), F.col("latitude").try_cast("double").alias("y")
    )
    bounds = load_boundaries(spark.read.parquet(f"{small_dir}/zip_boundaries.parquet"))
    fine = point_in_polygon_matches(rows, "x", "y", bounds, 0.0025).select("source_line", "feature_id")
    coarse = point_in_polygon_matches(rows, "x", "y", bounds, 0.02).select("source_line", "feature_id")
    assert fine.exceptAll(coarse).count() == 0 and coarse.exceptAll(fine).count() == 0


def test_reprojection_round_trip(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/zip_boundaries.parquet")
    converted = boundary_vertices(raw).collect()
    assert converted, "the table holds projected features"
    source = {}
    for r in raw.where(F.col("crs") == "EPSG:2263").collect():
        for p, poly in enumerate(r["geometry"]):
            for q, ring in enumerate(poly):
                for v, xy in enumerate(ring):
                    source[(r["feature_id"], p, q, v)] = xy
    assert len(source) == len(converted)
    for r in converted:
        x, y = NY_LONG_ISLAND_FT.forward(r["lon"], r["lat"])
        sx, sy = source[(r["feature_id"], r["polygon"], r["ring"], r["vertex"])]
        assert abs(x - sx) < 1e-6 and abs(y - sy) < 1e-6
        assert -75 < r["lon"] < -73 and 40 < r["lat"] < 41.5


def test_load_boundaries_rejects_empty_geometry(spark):
    bad = spark.createDataFrame(
        [(42, "10001", "X", "EPSG:4326", [])],
        "feature_id bigint, zipcode string, po_name string, crs string, geometry array<array<array<array<double>>>>",
    )
    with pytest.raises(Exception, match="42"):
        load_boundaries(bad).collect()


def test_geojson_round_trip(spark, small_dir, tmp_path):
    from revisit.operators.layers import geojson_features, map_layer
    from revisit.sources.boundaries import read_geojson_features
    from revisit.sources.sinks import write_text

    bounds = load_boundaries(spark.read.parquet(f"{small_dir}/zip_boundaries.parquet"))
    latest = spark.createDataFrame([("10001", None, 1.0)], "zipcode string, period timestamp_ntz, mean_hygiene_index double")
    layer = map_layer(bounds, latest)
    path = str(tmp_path / "features")
    write_text(geojson_features(layer), "feature", path)
    back = load_boundaries(read_geojson_features(spark, path))
    left = bounds.select("feature_id", "zipcode", "geometry")
    right = back.select("feature_id", "zipcode", "geometry")
    assert left.exceptAll(right).count() == 0 and right.exceptAll(left).count() == 0


def test_geojson_collection(spark, tmp_path):
    import json

    from revisit.sources.boundaries import read_geojson

    # Made-up feature collection with one Polygon and one MultiPolygon.
    fc = {"type": "FeatureCollection", "features": [
        {"type": "Feature", "id": "7", "properties": {"ZIPCODE": "10001", "po_name": "A"},
         "geometry": {"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [1, 1], [0, 1], [0, 0]]]}},
        {"type": "Feature", "properties": {"zip": "123", "po_name": "B"},
         "geometry": {"type": "MultiPolygon", "coordinates": [[[[2, 2], [3, 2], [3, 3], [2, 2]]], [[[5, 5], [6, 5], [6, 6], [5, 5]]]]}},
    ]}
    path = tmp_path / "b.geojson"
    path.write_text(json.dumps(fc))
    rows = {r["zipcode"]: r for r in load_boundaries(read_geojson(spark, str(path))).collect()}
    assert rows["10001"]["feature_id"] == 7 and len(rows["10001"]["geometry"]) == 1
    assert len(rows["00123"]["geometry"]) == 2


def test_zip_column_is_found_by_name(spark):
    df = spark.createDataFrame(
        [(5, "123", "X", "EPSG:4326", square(0, 0, 1, 1))],
        "feature_id bigint, ZIP string, po_name string, crs string, geometry array<array<array<array<double>>>>",
    )
    assert load_boundaries(df).first()["zipcode"] == "00123"
    with pytest.raises(ValueError, match="no ZIP column"):
        load_boundaries(df.drop("ZIP"))


def exact_inside(poly, x, y):
    """Even-odd test in exact rational arithmetic on the float coordinates."""
    from fractions import Fraction as Q

    X, Y = Q(x), Q(y)
    crossings = 0
    for ring in poly:
        for (ax, ay), (bx, by) in zip(ring, ring[1:] + ring[:1]):
            AX, AY, BX, BY = Q(ax), Q(ay), Q(bx), Q(by)
            turn = (BX - AX) * (Y - AY) - (BY - AY) * (X - AX)
            if min(AX, BX) <= X <= max(AX, BX) and min(AY, BY) <= Y <= max(AY, BY) and turn == 0:
                return False
            if (AY > Y) != (BY > Y) and (turn > 0 if BY > AY else turn < 0):
                crossings += 1
    return crossings % 2 == 1


def test_points_next_to_edges_are_decided_exactly(spark):
    rng = random.Random(21)
    ring = [[-73.95 + 0.01 * rng.random(), 40.70 + 0.01 * rng.random()] for _ in range(3)]
    ring = [[-73.96, 40.69], [-73.91, 40.695], *sorted(ring), [-73.93, 40.74], [-73.96, 40.69]]
    poly = [ring]
    feats = spark.createDataFrame([(1, "Z", [poly])], GEOM)
    pts = []
    for (ax, ay), (bx, by) in zip(ring, ring[1:]):
        for t in (0.5, 0.25, 1 / 3):
            pts.append((ax + t * (bx - ax), ay + t * (by - ay)))
    pts += [(x + d, y) for x, y in pts for d in (1e-15, -1e-15)]
    got = {r["id"]: r["feature_id"] is not None for r in point_in_polygon_matches(points(spark, pts), "x", "y", feats).collect()}
    for i, (x, y) in enumerate(pts):
        assert got[i] == exact_inside(poly, x, y), (x, y)
