"""Area boundary features: validation, reprojection to lon/lat, ZIP tidying.

Boundaries arrive as a table with a multipolygon column shaped
``array<array<array<array<double>>>>`` (polygons, rings, vertices, ``[x, y]``)
and a ``crs`` label per feature.  Features in a projected grid are converted
vertex by vertex with nested ``transform`` calls, so the conversion runs inside
the JVM on the executors and keeps the polygon, ring and vertex order.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revisit.functions import normalize_zip

LONLAT = "EPSG:4326"


@dataclass(frozen=True)
class LambertConic:
    """Lambert conformal conic with two standard parallels on an ellipsoid.

    Angles are in degrees, false easting and northing in metres, and
    ``unit_m`` is the length of one grid unit in metres.
    """

    a: float
    inv_f: float
    lat1: float
    lat2: float
    lat0: float
    lon0: float
    false_easting_m: float
    false_northing_m: float
    unit_m: float

    def constants(self) -> dict:
        f = 1.0 / self.inv_f
        e = math.sqrt(2 * f - f * f)

        def m(phi):
            return math.cos(phi) / math.sqrt(1 - (e * math.sin(phi)) ** 2)

        def t(phi):
            es = e * math.sin(phi)
            return math.tan(math.pi / 4 - phi / 2) / ((1 - es) / (1 + es)) ** (e / 2)

        p1, p2, p0 = (math.radians(v) for v in (self.lat1, self.lat2, self.lat0))
        n = (math.log(m(p1)) - math.log(m(p2))) / (math.log(t(p1)) - math.log(t(p2)))
        big_f = m(p1) / (n * t(p1) ** n)
        rho0 = self.a * big_f * t(p0) ** n
        return {"e": e, "n": n, "aF": self.a * big_f, "rho0": rho0}

    def inverse(self, x: Column, y: Column, iterations: int = 8) -> tuple[Column, Column]:
        """Grid coordinates to (lon, lat) degrees as column expressions."""
        k = self.constants()
        e, n, a_f, rho0 = k["e"], k["n"], k["aF"], k["rho0"]
        sign = 1.0 if n > 0 else -1.0
        dx = x * self.unit_m - self.false_easting_m
        dy = rho0 - (y * self.unit_m - self.false_northing_m)
        rho = F.sqrt(dx * dx + dy * dy) * sign
        t = F.pow(rho / a_f, 1.0 / n)
        theta = F.atan2(dx * sign, dy * sign)
        lon = F.degrees(theta / n) + self.lon0

        def step(phi, _):
            es = F.sin(phi) * e
            return F.lit(math.pi / 2) - F.atan(t * F.pow((1 - es) / (1 + es), e / 2)) * 2

        start = F.lit(math.pi / 2) - F.atan(t) * 2
        phi = F.aggregate(F.array_repeat(F.lit(0), iterations), start, step)
        return lon, F.degrees(phi)

    def forward(self, lon_deg: float, lat_deg: float) -> tuple[float, float]:
        """(lon, lat) degrees to grid coordinates, in plain Python for checks."""
        k = self.constants()
        e, n, a_f, rho0 = k["e"], k["n"], k["aF"], k["rho0"]
        phi = math.radians(lat_deg)
        es = e * math.sin(phi)
        t = math.tan(math.pi / 4 - phi / 2) / ((1 - es) / (1 + es)) ** (e / 2)
        rho = a_f * t**n
        theta = n * math.radians(lon_deg - self.lon0)
        x = self.false_easting_m + rho * math.sin(theta)
        y = self.false_northing_m + rho0 - rho * math.cos(theta)
        return x / self.unit_m, y / self.unit_m


# EPSG:2263, the New York Long Island state plane grid in US survey feet:
# GRS80 ellipsoid, standard parallels 41°02'N and 40°40'N, origin 40°10'N 74°W,
# false easting 300000 m, false northing 0, foot of 1200/3937 m, no datum shift.
NY_LONG_ISLAND_FT = LambertConic(
    a=6378137.0,
    inv_f=298.257222101,
    lat1=41.0 + 2.0 / 60.0,
    lat2=40.0 + 40.0 / 60.0,
    lat0=40.0 + 10.0 / 60.0,
    lon0=-74.0,
    false_easting_m=300000.0,
    false_northing_m=0.0,
    unit_m=1200.0 / 3937.0,
)

PROJECTIONS = {"EPSG:2263": NY_LONG_ISLAND_FT}


def reproject_geometry(geometry: Column, projection: LambertConic) -> Column:
    """Convert every vertex of a multipolygon column to ``[lon, lat]``."""

    def vertex(v):
        lon, lat = projection.inverse(v[0], v[1])
        return F.array(lon, lat)

    return F.transform(geometry, lambda p: F.transform(p, lambda r: F.transform(r, vertex)))


def _vertex_count(geometry: Column) -> Column:
    return F.size(F.flatten(F.flatten(geometry)))


def load_boundaries(
    df: DataFrame,
    id_col: str = "feature_id",
    zip_col: str = "zipcode",
    projections: dict | None = None,
) -> DataFrame:
    """Validated lon/lat boundary features with a normalised ZIP.

    The ZIP is read from ``zip_col``, or else from the first of
    ``ZIP_PROPERTIES`` the table has.  Every input row is kept, duplicates included.  A feature with null or empty
    geometry, or in a grid not listed in ``projections``, fails the job with its
    id in the message.  Returns ``feature_id, zipcode, po_name, geometry, crs``.
    """
    projections = PROJECTIONS if projections is None else projections
    if zip_col not in df.columns:
        found = [c for c in ZIP_PROPERTIES if c in df.columns]
        if not found:
            raise ValueError(f"boundaries have no ZIP column; looked for {zip_col!r} and {list(ZIP_PROPERTIES)}")
        zip_col = found[0]
    fid = F.col(id_col).cast("string")
    geometry = F.col("geometry")
    empty = geometry.isNull() | (F.coalesce(_vertex_count(geometry), F.lit(0)) == 0)
    converted = F.when(F.col("crs") == LONLAT, geometry)
    for name, projection in projections.items():
        converted = converted.when(F.col("crs") == name, reproject_geometry(geometry, projection))
    converted = converted.otherwise(
        F.raise_error(F.concat(F.lit("boundary feature "), fid, F.lit(" has unsupported crs "), F.coalesce(F.col("crs"), F.lit("null"))))
    )
    checked = F.when(empty, F.raise_error(F.concat(F.lit("boundary feature "), fid, F.lit(" has no geometry")))).otherwise(converted)
    return df.select(
        F.col(id_col).alias("feature_id"),
        normalize_zip(zip_col).alias("zipcode"),
        F.col("po_name"),
        checked.alias("geometry"),
        F.lit(LONLAT).alias("crs"),
    )


def boundary_vertices(df: DataFrame, projections: dict | None = None) -> DataFrame:
    """One row per vertex of each projected feature, converted to lon/lat.

    Positions count from 0.  Features already in lon/lat are left out.
    Returns ``feature_id, polygon, ring, vertex, lon, lat``.
    """
    projections = PROJECTIONS if projections is None else projections
    projected = df.where(F.col("crs").isin(list(projections)))
    converted = projected
    for name, projection in projections.items():
        converted = converted.withColumn(
            "geometry",
            F.when(F.col("crs") == name, reproject_geometry(F.col("geometry"), projection)).otherwise(F.col("geometry")),
        )
    return (
        converted.select("feature_id", F.posexplode("geometry").alias("polygon", "rings"))
        .select("feature_id", "polygon", F.posexplode("rings").alias("ring", "vertices"))
        .select("feature_id", "polygon", "ring", F.posexplode("vertices").alias("vertex", "xy"))
        .select(
            "feature_id",
            F.col("polygon").cast("int"),
            F.col("ring").cast("int"),
            F.col("vertex").cast("int"),
            F.col("xy")[0].alias("lon"),
            F.col("xy")[1].alias("lat"),
        )
    )


# Property names that may hold an area's ZIP, tried in this order.
ZIP_PROPERTIES = ("ZIPCODE", "ZIP", "zip", "zipcode")

_FEATURE = (
    "type string, id string, properties map<string, string>, "
    "geometry struct<type string, coordinates string>"
)


def _features_to_boundaries(feats: DataFrame, crs: str, id_property: str | None) -> DataFrame:
    polygon = "array<array<array<double>>>"
    multi = "array<array<array<array<double>>>>"
    coords = F.col("f.geometry.coordinates")
    geometry = (
        F.when(F.col("f.geometry.type") == "Polygon", F.array(F.from_json(coords, polygon)))
        .when(F.col("f.geometry.type") == "MultiPolygon", F.from_json(coords, multi))
    )
    zip_value = F.coalesce(*[F.col("f.properties").getItem(p) for p in ZIP_PROPERTIES])
    fid = F.col("f.properties").getItem(id_property) if id_property else F.col("f.id")
    return feats.select(
        F.coalesce(fid.try_cast("long"), F.col("_pos").cast("long")).alias("feature_id"),
        zip_value.alias("zipcode"),
        F.col("f.properties").getItem("po_name").alias("po_name"),
        F.lit(crs).alias("crs"),
        geometry.alias("geometry"),
    )


def read_geojson(spark, paths, crs: str = LONLAT, id_property: str | None = None) -> DataFrame:
    """Boundary features from GeoJSON FeatureCollection files.

    Polygon geometries become one-polygon multipolygons.  The ZIP comes from the
    first property of ``ZIP_PROPERTIES`` that a feature has, and the feature id
    from ``id_property`` (or the feature's ``id``), else its position in the
    file.  Returns the columns ``load_boundaries`` expects, in grid ``crs``.
    """
    coll = spark.read.schema(f"type string, features array<struct<{_FEATURE}>>").option("multiLine", "true").json(paths)
    return _features_to_boundaries(coll.select(F.posexplode("features").alias("_pos", "f")), crs, id_property)


def read_geojson_features(spark, paths, crs: str = LONLAT, id_property: str | None = "feature_id") -> DataFrame:
    """Boundary features from text files holding one GeoJSON Feature per line.

    This is the layout ``geojson_features`` output is written in, so a written
    map layer reads back as boundaries.  Properties are read as text.
    """
    lines = spark.read.schema(_FEATURE).json(paths)
    feats = lines.select(F.struct(*[F.col(c) for c in ("type", "id", "properties", "geometry")]).alias("f"))
    return _features_to_boundaries(feats.withColumn("_pos", F.monotonically_increasing_id()), crs, id_property)
