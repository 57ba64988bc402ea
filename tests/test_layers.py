"""Map tables: colour classes, GeoJSON text and the latest row per area."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from revisit.operators.layers import choropleth_classes, equal_width_class, geojson_features, map_layer
from revisit.operators.summary import latest_per_area

GEOM = "feature_id bigint, zipcode string, po_name string, geometry array<array<array<array<double>>>>, crs string"
SQ = [[[[0.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 1.0], [0.0, 0.0]]]]


def features(spark, zips):
    return spark.createDataFrame([(i, z, "P", SQ, "EPSG:4326") for i, z in enumerate(zips)], GEOM)


def latest(spark, rows):
    return spark.createDataFrame(rows, "zipcode string, period timestamp_ntz, mean_hygiene_index double")


def test_classes_cover_min_to_max(spark):
    df = spark.createDataFrame([(float(v),) for v in (0, 10, 20, 50, 60)], "v double")
    got = [r[0] for r in df.select(equal_width_class(F.col("v"), F.lit(0.0), F.lit(60.0))).collect()]
    assert got == [1, 2, 3, 6, 6]


def test_constant_value_is_class_one_and_missing_values_stay_null(spark):
    t = dt.datetime(2024, 1, 1)
    layer = map_layer(features(spark, ["10001", "10002", "10003"]), latest(spark, [("10001", t, 5.0), ("10002", t, 5.0)]))
    classes = {r["zipcode"]: r["class"] for r in layer.collect()}
    assert classes == {"10001": 1, "10002": 1, "10003": None}
    counts = {r["class"]: r["features"] for r in choropleth_classes(layer).collect()}
    assert counts == {1: 2, 2: 0, 3: 0, 4: 0, 5: 0, 6: 0}


def test_no_values_no_classes(spark):
    layer = map_layer(features(spark, ["10001"]), latest(spark, [("99999", dt.datetime(2024, 1, 1), 5.0)]))
    assert layer.first()["class"] is None
    assert choropleth_classes(layer).count() == 0


def test_geojson_text(spark):
    t = dt.datetime(2024, 3, 1)
    layer = map_layer(features(spark, ["10001", "10002"]), latest(spark, [("10001", t, 42.5)]))
    feats = {json.loads(r["feature"])["properties"]["zipcode"]: json.loads(r["feature"]) for r in geojson_features(layer).collect()}
    one = feats["10001"]
    assert one["type"] == "Feature" and one["geometry"]["type"] == "MultiPolygon"
    assert one["geometry"]["coordinates"] == SQ
    assert one["properties"]["period"] == "2024-03-01T00:00:00"
    assert one["properties"]["mean_hygiene_index"] == pytest.approx(42.5)
    assert feats["10002"]["properties"]["period"] is None and feats["10002"]["properties"]["class"] is None


def test_latest_row_per_area(spark):
    summary = spark.createDataFrame(
        [("a", dt.datetime(2024, 1, 1), 1.0), ("a", dt.datetime(2024, 3, 1), 3.0), ("b", dt.datetime(2023, 5, 1), 7.0)],
        "zipcode string, period timestamp_ntz, mean_hygiene_index double",
    )
    got = {r["zipcode"]: (r["period"].month, r["mean_hygiene_index"]) for r in latest_per_area(summary).collect()}
    assert got == {"a": (3, 3.0), "b": (5, 7.0)}
