"""Tables behind the ZIP map: latest values per feature, colour classes, GeoJSON.

The boundary table has one row per feature and the latest-period table one row
per area, so both sides of the joins here are bounded by the number of areas,
not by the number of records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revisit.functions import normalize_zip

CLASSES = 6


def boundary_value_join(boundaries: DataFrame, latest: DataFrame, zip_col: str = "zipcode") -> DataFrame:
    """Every boundary feature with the latest summary row of its ZIP, or nulls.

    Both keys are normalised to five characters before they are compared.
    """
    right = latest.withColumn("_key", normalize_zip(zip_col)).drop(zip_col)
    left = boundaries.withColumn("_key", normalize_zip(zip_col))
    return left.join(right, "_key", "left").drop("_key")


def equal_width_class(value: Column, lo: Column, hi: Column, classes: int = CLASSES) -> Column:
    """Class 1..classes of ``value`` on equal-width bins from ``lo`` to ``hi``.

    The maximum falls in the top class; if ``hi == lo`` every value is class 1.
    Null stays null.
    """
    raw = F.floor(F.try_divide(F.lit(float(classes)) * (value - lo), hi - lo)) + 1
    banded = F.least(raw, F.lit(classes)).cast("int")
    return F.when(value.isNull(), F.lit(None).cast("int")).when(hi == lo, F.lit(1)).otherwise(banded)


def map_layer(boundaries: DataFrame, latest: DataFrame, value_col: str = "mean_hygiene_index") -> DataFrame:
    """Each feature with its ZIP's newest period, value and colour class, plus geometry."""
    joined = boundary_value_join(boundaries, latest.select("zipcode", "period", value_col))
    bounds = joined.select(F.struct(F.min(value_col).alias("lo"), F.max(value_col).alias("hi"))).scalar()
    staged = joined.withColumn("_bounds", bounds)
    return staged.select(
        "feature_id",
        "zipcode",
        "period",
        F.col(value_col),
        equal_width_class(F.col(value_col), F.col("_bounds.lo"), F.col("_bounds.hi")).alias("class"),
        "geometry",
    )


def choropleth_classes(layer: DataFrame, value_col: str = "mean_hygiene_index", classes: int = CLASSES) -> DataFrame:
    """One row per class 1..classes with its bounds and feature count; none without values."""
    spark = layer.sparkSession
    bounds = layer.select(F.struct(F.min(value_col).alias("lo"), F.max(value_col).alias("hi"))).scalar()
    counts = layer.where(F.col("class").isNotNull()).groupBy("class").agg(F.count(F.lit(1)).alias("features"))
    lo, hi = F.col("_bounds.lo"), F.col("_bounds.hi")
    width = (hi - lo) / F.lit(float(classes))
    grid = spark.range(1, classes + 1).select(F.col("id").cast("int").alias("class"), bounds.alias("_bounds"))
    return (
        grid.join(counts, "class", "left")
        .select(
            "class",
            (lo + (F.col("class") - 1) * width).alias("lower"),
            (lo + F.col("class") * width).alias("upper"),
            F.coalesce(F.col("features"), F.lit(0)).cast("long").alias("features"),
        )
        .where(lo.isNotNull())
    )


def geojson_features(layer: DataFrame, properties: tuple = ("feature_id", "zipcode", "period", "mean_hygiene_index", "class")) -> DataFrame:
    """One GeoJSON Feature text per layer row, nulls written as JSON null."""
    props = [
        F.date_format(F.col(p), "yyyy-MM-dd'T'HH:mm:ss").alias(p) if p == "period" else F.col(p)
        for p in properties
    ]
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.struct(F.lit("MultiPolygon").alias("type"), F.col("geometry").alias("coordinates")).alias("geometry"),
        F.struct(*props).alias("properties"),
    )
    return layer.select("feature_id", F.to_json(feature, {"ignoreNullFields": "false"}).alias("feature"))
