"""Point-in-polygon join of landed rows to area boundary features.

Spark has no spatial index, so the join is an equi-join on a grid cell:

1. Each feature is listed under every grid cell its bounding box touches, and
   the features of one cell are gathered into a single candidate array.
2. Each point gets its one cell, ``floor(x / size), floor(y / size)``, and is
   left-joined to that cell's candidate array.  A point meets each feature at
   most once, and the number of rows never changes.
3. Containment is an even-odd ray test over all rings of a polygon, written with
   ``filter`` and ``exists`` so it runs in the JVM.  A point on an edge or vertex
   of any ring lies in no feature.

The candidate table grows with the number of boundary features, not with the
records.  Spark broadcasts it when its stored size is below the session's limit and
otherwise shuffles on the cell key, where adaptive execution splits a hot cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revisit.sources.storage import RunFolder

# Default grid cell size in degrees (about 500 m): small enough that many points
# fall in a cell that no boundary crosses, large enough that the cells of a city
# are listed in well under a second.
DEFAULT_CELL = 0.005
# Cells are widened by this many degrees when edges are assigned to them, so
# rounding in floor(x / size) can never put a point outside its cell's edges.
CELL_MARGIN = 1e-9
# Near an edge's line the orientation test falls back to coordinates scaled by
# 2**47: lon/lat doubles of magnitude 32 to 128 then become exact integers,
# whose cross products are exact in decimal(38, 0), so "on an edge" and "left of
# an edge" are decided without rounding.  Smaller magnitudes are rounded to
# 2**-47 degrees.
EXACT_SCALE = 2.0**47
# Cell column left of every possible coordinate, for rows without a point.
NOWHERE = -(1 << 40)
# Columns that tell landed rows apart.
ROW_PLACE = ("source_file", "source_page", "source_line", "download_id", "row_order")


def exact(v: Column) -> Column:
    """A coordinate as a scaled integer for exact orientation tests."""
    return (v * F.lit(EXACT_SCALE)).cast("decimal(38,0)")


def feature_edges(geometry: Column) -> Column:
    """All ring edges of a multipolygon as ``struct(poly, ax, ay, bx, by)``.

    The last vertex of a ring joins back to the first, so open and closed rings
    both work; a closed ring gives one zero-length edge, which is harmless.
    """

    def ring_edges(ring, poly):
        n = F.size(ring)
        return F.transform(
            F.sequence(F.lit(0), n - 1),
            lambda i: F.struct(
                poly.alias("poly"),
                ring[i][0].alias("ax"),
                ring[i][1].alias("ay"),
                ring[(i + 1) % n][0].alias("bx"),
                ring[(i + 1) % n][1].alias("by"),
            ),
        )

    return F.flatten(
        F.transform(
            geometry,
            lambda polygon, poly: F.flatten(
                F.transform(F.filter(polygon, lambda r: F.size(r) > 0), lambda r: ring_edges(r, poly))
            ),
        )
    )


# Relative error bound of the floating-point orientation (Shewchuk's orient2d
# bound is about 3.3e-16); beyond it the sign of the double result is certain.
ORIENTATION_BOUND = 1e-15


def _orientation_sign(e, x: Column, y: Column) -> Column:
    """Sign of (bx - ax)(y - ay) - (by - ay)(x - ax): 1 left of the edge, -1 right, 0 on its line.

    Computed in doubles and trusted when the result is clear of the rounding
    bound; otherwise, only for points next to the edge's line, recomputed
    exactly on scaled integers.
    """
    t1 = (e["bx"] - e["ax"]) * (y - e["ay"])
    t2 = (e["by"] - e["ay"]) * (x - e["ax"])
    det = t1 - t2
    bound = (F.abs(t1) + F.abs(t2)) * F.lit(ORIENTATION_BOUND)
    ax, ay, bx, by = exact(e["ax"]), exact(e["ay"]), exact(e["bx"]), exact(e["by"])
    exact_det = (bx - ax) * (exact(y) - ay) - (by - ay) * (exact(x) - ax)
    return (
        F.when(det > bound, F.lit(1))
        .when(det < -bound, F.lit(-1))
        .otherwise(F.signum(exact_det).cast("int"))
    )


def _on_edge(e, x: Column, y: Column) -> Column:
    in_box = (
        (x >= F.least(e["ax"], e["bx"]))
        & (x <= F.greatest(e["ax"], e["bx"]))
        & (y >= F.least(e["ay"], e["by"]))
        & (y <= F.greatest(e["ay"], e["by"]))
    )
    return in_box & (_orientation_sign(e, x, y) == 0)


def _crosses(e, x: Column, y: Column) -> Column:
    # The edge straddles the horizontal line through the point and meets it to
    # the point's right: the point is on the edge's left when it runs upwards,
    # on its right when it runs downwards.
    straddles = (e["ay"] > y) != (e["by"] > y)
    upward = F.when(e["by"] > e["ay"], F.lit(1)).otherwise(F.lit(-1))
    return straddles & (_orientation_sign(e, x, y) == upward)


def contains(edges: Column, polygons: Column, x: Column, y: Column) -> Column:
    """True when (x, y) is strictly inside one polygon of the feature.

    Inside means an odd number of crossings over the polygon's rings (holes
    excluded) and no edge or vertex of any ring through the point, both
    decided exactly.
    """
    on_boundary = F.exists(edges, lambda e: _on_edge(e, x, y))
    inside = F.exists(
        F.sequence(F.lit(0), polygons - 1),
        lambda p: F.size(F.filter(edges, lambda e: (e["poly"] == p) & _crosses(e, x, y))) % 2 == 1,
    )
    return ~on_boundary & inside


def feature_index(boundaries: DataFrame) -> DataFrame:
    """Per feature: edges, polygon count and bounding box."""
    xs = F.transform(F.flatten(F.flatten("geometry")), lambda v: v[0])
    ys = F.transform(F.flatten(F.flatten("geometry")), lambda v: v[1])
    return boundaries.select(
        "feature_id",
        "zipcode",
        F.size("geometry").alias("polygons"),
        feature_edges(F.col("geometry")).alias("edges"),
        F.array_min(xs).alias("xmin"),
        F.array_max(xs).alias("xmax"),
        F.array_min(ys).alias("ymin"),
        F.array_max(ys).alias("ymax"),
    )


def cell_candidates(boundaries: DataFrame, cell_size: float = DEFAULT_CELL) -> DataFrame:
    """One row per grid cell touched by a feature's box, with its candidate features.

    For each (cell, feature) only the edges that reach the cell's horizontal
    band are kept: no other edge can cross the horizontal ray from a point in
    the cell or pass through the point.  When none of those edges reaches the
    cell itself, the whole cell lies on one side of the boundary: the answer for
    its centre (``inside``) holds for every point in it, no edges are stored, and a
    cell outside is left out.  Candidates are ordered by (zipcode, feature_id).
    """
    size = F.lit(cell_size)
    margin = F.lit(CELL_MARGIN)
    # A row of cells shares the edges that reach its band, so these are picked once per row.
    rows = feature_index(boundaries).select(
        F.explode(F.sequence(F.floor(F.col("ymin") / size), F.floor(F.col("ymax") / size))).alias("cell_y"), F.col("*")
    )
    y0 = F.col("cell_y") * size - margin
    y1 = (F.col("cell_y") + 1) * size + margin
    band = F.filter("edges", lambda e: (F.greatest(e["ay"], e["by"]) >= y0) & (F.least(e["ay"], e["by"]) <= y1))
    cells = rows.withColumn("edges", band).select(
        F.explode(F.sequence(F.floor(F.col("xmin") / size), F.floor(F.col("xmax") / size))).alias("cell_x"), F.col("*")
    )
    x0 = F.col("cell_x") * size - margin
    x1 = (F.col("cell_x") + 1) * size + margin
    touches = F.exists("edges", lambda e: (F.greatest(e["ax"], e["bx"]) >= x0) & (F.least(e["ax"], e["bx"]) <= x1))
    centre_x = (F.col("cell_x") + 0.5) * size
    centre_y = (F.col("cell_y") + 0.5) * size
    centre_inside = contains(F.col("edges"), F.col("polygons"), centre_x, centre_y)
    placed = cells.withColumn("touches", touches).withColumn("inside", F.when(~F.col("touches"), centre_inside))
    feature = F.struct(
        "zipcode",
        "feature_id",
        "polygons",
        F.when(F.col("touches"), F.col("edges")).alias("edges"),
        "touches",
        "inside",
        "xmin",
        "xmax",
        "ymin",
        "ymax",
    )
    reached = placed.where(F.col("touches") | F.col("inside"))
    return reached.groupBy("cell_x", "cell_y").agg(F.array_sort(F.collect_list(feature)).alias("candidates"))


def attach_candidates(
    points: DataFrame,
    x: str,
    y: str,
    boundaries: DataFrame,
    cell_size: float = DEFAULT_CELL,
) -> DataFrame:
    """Left-join each point row to its cell's candidate features.

    Adds ``candidates`` (null when the point is missing or no feature box
    reaches its cell).  The row count never changes.  The cell table is stored
    first, so Spark knows its size when it chooses how to join.
    """
    cells = RunFolder(points.sparkSession, "boundary-cells").keep(cell_candidates(boundaries, cell_size), "cells")
    size = F.lit(cell_size)
    # Rows without a point get one of many cells that no feature reaches, not one shared null key.
    # Their place in the landed table tells them apart, so that no other column has to be read for it.
    place = [c for c in ROW_PLACE if c in points.columns] or points.columns
    nowhere = NOWHERE - F.pmod(F.xxhash64(*place), F.lit(100_000))
    keyed = points.withColumn("_cx", F.coalesce(F.floor(F.col(x) / size), nowhere)).withColumn(
        "_cy", F.coalesce(F.floor(F.col(y) / size), F.lit(0))
    )
    joined = keyed.join(
        cells,
        (keyed["_cx"] == cells["cell_x"]) & (keyed["_cy"] == cells["cell_y"]),
        "left",
    )
    return joined.drop("_cx", "_cy", "cell_x", "cell_y")


def containing_features(x: str, y: str) -> Column:
    """Candidates whose interior strictly contains the point, in candidate order."""
    px, py = F.col(x), F.col(y)
    return F.filter(
        "candidates",
        lambda f: (px > f["xmin"])
        & (px < f["xmax"])
        & (py > f["ymin"])
        & (py < f["ymax"])
        & F.when(f["touches"], contains(f["edges"], f["polygons"], px, py)).otherwise(f["inside"]),
    )


def point_in_polygon_matches(
    points: DataFrame, x: str, y: str, boundaries: DataFrame, cell_size: float = DEFAULT_CELL
) -> DataFrame:
    """One row per (point row, containing feature); unmatched rows once with nulls.

    Adds ``feature_id`` and ``boundary_zipcode``.
    """
    with_cands = attach_candidates(points, x, y, boundaries, cell_size)
    matched = with_cands.withColumn("_match", F.explode_outer(containing_features(x, y)))
    return matched.withColumn("feature_id", F.col("_match.feature_id")).withColumn(
        "boundary_zipcode", F.col("_match.zipcode")
    ).drop("_match", "candidates")


def containing_feature(points: DataFrame, x: str, y: str, boundaries: DataFrame, cell_size: float = DEFAULT_CELL) -> DataFrame:
    """Add ``boundary_feature_id`` and ``boundary_zipcode`` of the one feature chosen for each point.

    Of several containing features it is the one with the smallest ZIP, then the
    smallest id; without any, both are null.
    """
    with_cands = attach_candidates(points, x, y, boundaries, cell_size)
    chosen = with_cands.withColumn("_match", F.get(containing_features(x, y), 0)).drop("candidates")
    return chosen.withColumns(
        {"boundary_feature_id": F.col("_match.feature_id"), "boundary_zipcode": F.col("_match.zipcode")}
    ).drop("_match")


def polygon_zip(points: DataFrame, x: str, y: str, boundaries: DataFrame, cell_size: float = DEFAULT_CELL) -> DataFrame:
    """Add ``polygon_zipcode``: the smallest ZIP among features containing the point."""
    with_cands = attach_candidates(points, x, y, boundaries, cell_size)
    zips = F.transform(containing_features(x, y), lambda f: f["zipcode"])
    return with_cands.withColumn("polygon_zipcode", F.array_min(zips)).drop("candidates")
