"""Queries behind the ZIP map: feature values, colour classes and GeoJSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revisit.operators import layers
from revisit.operators.summary import latest_per_area
from revisit.plans import common, visits
from revisit.sources import dataset_slug, output_dir
from revisit.sources.sinks import write_text


def _latest(spark: SparkSession, data_dir: str) -> DataFrame:
    # One row per area, read several times by the layer: computed once.
    return common.materialize(latest_per_area(visits.area_month_summary(spark, data_dir)))


def boundary_value_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every boundary feature with its ZIP's newest monthly summary row, or nulls."""
    feats = common.boundaries(spark, data_dir).select("feature_id", "zipcode")
    return layers.boundary_value_join(feats, _latest(spark, data_dir))


def map_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feature with its newest monthly mean index, colour class and lon/lat geometry."""
    return layers.map_layer(common.boundaries(spark, data_dir), _latest(spark, data_dir))


def choropleth_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six equal-width colour classes of the map and the features in each."""
    return layers.choropleth_classes(map_layer(spark, data_dir))


def geojson_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The map layer as one GeoJSON Feature text per boundary feature, also written as a text file of features."""
    features = common.materialize(layers.geojson_features(map_layer(spark, data_dir)))
    write_text(features, "feature", output_dir(spark, "map_layer_geojson", dataset_slug(data_dir)))
    return features


# DuckDB SQL stating the same results, used as test oracles (see ``common``).
_LATEST = visits.LATEST_PERIOD_PER_AREA_SQL

BOUNDARY_VALUE_JOIN_SQL = f"""
SELECT f.feature_id, f.zipcode, l.period, l.mean_hygiene_index, l.median_hygiene_index, l.inspections,
       l.unique_establishments, l.mean_score, l.mean_critical_violations, l.closure_share
FROM (SELECT feature_id, lpad(substring(zipcode, 1, 5), 5, '0') AS zipcode FROM zip_boundaries) f
LEFT JOIN ({_LATEST}) l ON lpad(substring(l.zipcode, 1, 5), 5, '0') = f.zipcode"""

MAP_LAYER_SQL = f"""WITH {common.BOUNDARY_VERTICES_SQL},
rings AS (SELECT feature_id, pi, ri, list([x, y] ORDER BY vi) AS ring FROM vertices GROUP BY ALL),
polys AS (SELECT feature_id, pi, list(ring ORDER BY ri) AS poly FROM rings GROUP BY ALL),
geoms AS (SELECT feature_id, list(poly ORDER BY pi) AS geometry FROM polys GROUP BY feature_id),
joined AS (SELECT j.feature_id, j.zipcode, j.period, j.mean_hygiene_index, g.geometry
           FROM ({BOUNDARY_VALUE_JOIN_SQL}) j JOIN geoms g USING (feature_id)),
bounds AS (SELECT min(mean_hygiene_index) AS lo, max(mean_hygiene_index) AS hi FROM joined)
SELECT feature_id, zipcode, period, mean_hygiene_index,
       CASE WHEN mean_hygiene_index IS NULL THEN NULL
            WHEN (SELECT hi FROM bounds) = (SELECT lo FROM bounds) THEN 1
            ELSE CAST(least(1 + floor(6 * (mean_hygiene_index - (SELECT lo FROM bounds))
                                      / ((SELECT hi FROM bounds) - (SELECT lo FROM bounds))), 6) AS INTEGER) END AS class,
       geometry
FROM joined"""

CHOROPLETH_CLASSES_SQL = f"""WITH layer AS ({MAP_LAYER_SQL}),
bounds AS (SELECT min(mean_hygiene_index) AS lo, max(mean_hygiene_index) AS hi FROM layer),
classes AS (SELECT CAST(range AS INTEGER) AS class FROM range(1, 7))
SELECT c.class,
       (SELECT lo FROM bounds) + (c.class - 1) * ((SELECT hi FROM bounds) - (SELECT lo FROM bounds)) / 6 AS lower,
       (SELECT lo FROM bounds) + c.class * ((SELECT hi FROM bounds) - (SELECT lo FROM bounds)) / 6 AS upper,
       (SELECT count(*) FROM layer WHERE layer.class = c.class) AS features
FROM classes c WHERE (SELECT lo FROM bounds) IS NOT NULL"""
