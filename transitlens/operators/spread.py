"""Largest great-circle distance between the points of each group, without pairing every point.

The farthest pair of a group of points that lie within a quarter circle of
each other is a pair of vertices of their spherical convex hull: a cap of
radius at most 90 degrees is convex, so the point farthest from any point is a
hull vertex.  Hull vertices are found in the gnomonic projection about the
group's mean direction, where great circles are straight lines, so the
spherical hull is the planar hull there.  The hull is taken first over hash
pieces of bounded size of each group (any number of rows per group is spread
over many tasks), then once more per group over the pieces' hull vertices;
only the final vertices are compared pairwise.

A group whose hull vertices span more than a quarter circle, or with a point
at least 90 degrees from the mean direction (which implies such a span), is
measured by comparing its distinct points directly.  Those are locations a
quarter of the globe apart, which a table of places never holds for one key.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlens.functions import geo
from transitlens.operators.lookups import small_side
from transitlens.plans.storage import shared_root

# Ship this module's Python code with the tasks that run it, so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Target number of points in one hull piece of a group.
PIECE_POINTS = 50_000
# Points closer than this (as a cosine) to 90 degrees from the mean direction are not projected.
MIN_CENTRE_COSINE = 1e-6
# Block edge of the pairwise comparison of hull vertices.
# Side of the cells into which the points of a very wide key are gathered.
WIDE_CELL_DEGREES = 0.05
PAIR_BLOCK = 2048
QUARTER_CIRCLE = np.pi / 2


def _cross(o: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a[..., 0] - o[..., 0]) * (b[..., 1] - o[..., 1]) - (a[..., 1] - o[..., 1]) * (b[..., 0] - o[..., 0])


def hull_indices(uv: np.ndarray) -> np.ndarray:
    """Indices of the vertices of the planar convex hull of the points `uv` (n x 2)."""
    n = len(uv)
    if n <= 3:
        return np.arange(n)
    # Points strictly inside the quadrilateral of the four extreme points are never vertices.
    ext = [int(np.argmin(uv[:, 0])), int(np.argmin(uv[:, 1])), int(np.argmax(uv[:, 0])), int(np.argmax(uv[:, 1]))]
    inside = np.ones(n, dtype=bool)
    for a, b in zip(ext, ext[1:] + ext[:1]):
        if a != b:
            inside &= _cross(uv[a], uv[b], uv) > 0
    candidates = np.flatnonzero(~inside)
    order = candidates[np.lexsort((uv[candidates, 1], uv[candidates, 0]))]

    def chain(seq):
        out: list[int] = []
        for i in seq:
            while len(out) >= 2 and _cross(uv[out[-2]], uv[out[-1]], uv[i]) <= 0:
                out.pop()
            out.append(int(i))
        return out

    lower, upper = chain(order), chain(order[::-1])
    return np.unique(np.array(lower[:-1] + upper[:-1] or lower, dtype=np.int64))


def _hull_piece(pdf: pd.DataFrame) -> pd.DataFrame:
    """Hull vertices of one piece; a piece with a point too far from the centre yields one marker row."""
    far = (pdf["centre_cos"] <= MIN_CENTRE_COSINE).to_numpy()
    if far.any():
        return pdf.iloc[:1].assign(latitude=np.nan, longitude=np.nan, u=np.nan, v=np.nan, far=True)
    keep = hull_indices(pdf[["u", "v"]].to_numpy(dtype=np.float64))
    return pdf.iloc[keep].assign(far=False)


def _largest_angle(lat: np.ndarray, lon: np.ndarray) -> float:
    """Largest central angle (radians) between any two of the points, by blocks."""
    phi, lmb = np.radians(lat), np.radians(lon)
    best = 0.0
    for s in range(0, len(phi), PAIR_BLOCK):
        p1, l1 = phi[s:s + PAIR_BLOCK, None], lmb[s:s + PAIR_BLOCK, None]
        a = np.sin((phi[None, :] - p1) / 2) ** 2 + np.cos(p1) * np.cos(phi[None, :]) * np.sin((lmb[None, :] - l1) / 2) ** 2
        best = max(best, float(2 * np.arcsin(np.minimum(1.0, np.sqrt(a.max())))))
    return best


def _group_spread(key: str):
    radius = geo.EARTH_RADIUS_M

    def spread(pdf: pd.DataFrame) -> pd.DataFrame:
        k = pdf[key].iloc[0]
        if pdf["far"].any():
            return pd.DataFrame({key: [k], "max_offset_m": [np.nan], "exact": [False]})
        keep = hull_indices(pdf[["u", "v"]].to_numpy(dtype=np.float64))
        angle = _largest_angle(pdf["latitude"].to_numpy()[keep], pdf["longitude"].to_numpy()[keep])
        ok = angle <= QUARTER_CIRCLE
        return pd.DataFrame({key: [k], "max_offset_m": [angle * radius if ok else np.nan], "exact": [ok]})
    return spread


def farthest_pair_m(points: DataFrame, key: str = "stop_id", piece_points: int = PIECE_POINTS) -> DataFrame:
    """(key, max_offset_m): largest great-circle distance in metres between two points of each key.

    `points` holds (key, latitude, longitude) rows with non-null coordinates;
    repeated rows are allowed.  A key with one distinct point gets 0.  Each
    key's distinct points are split into hash pieces of about `piece_points`.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    pts = (points.select(key, "latitude", "longitude").distinct()
           .withColumns({"_x": F.cos(lat) * F.cos(lon), "_y": F.cos(lat) * F.sin(lon), "_z": F.sin(lat)}))
    centres = pts.groupBy(key).agg(F.sum("_x").alias("_cx"), F.sum("_y").alias("_cy"), F.sum("_z").alias("_cz"),
                                   F.count(F.lit(1)).alias("_n"))
    norm = F.sqrt(F.col("_cx") ** 2 + F.col("_cy") ** 2 + F.col("_cz") ** 2)
    horiz = F.sqrt(F.col("_cx") ** 2 + F.col("_cy") ** 2)
    centres = centres.select(
        key, "_n",
        *[(F.col(c) / norm).alias(c) for c in ("_cx", "_cy", "_cz")],
        # East-pointing tangent at the centre; any horizontal axis at a pole.
        F.when(horiz > 1e-12, -F.col("_cy") / horiz).otherwise(F.lit(1.0)).alias("_ex"),
        F.when(horiz > 1e-12, F.col("_cx") / horiz).otherwise(F.lit(0.0)).alias("_ey"))
    cx, cy, cz, ex, ey = (F.col(c) for c in ("_cx", "_cy", "_cz", "_ex", "_ey"))
    # North-pointing tangent: centre x east.
    nx, ny, nz = -cz * ey, cz * ex, cx * ey - cy * ex
    x, y, z = F.col("_x"), F.col("_y"), F.col("_z")
    dot = x * cx + y * cy + z * cz
    projected = pts.join(small_side(centres), key).select(
        key, "latitude", "longitude",
        F.pmod(F.xxhash64("latitude", "longitude"), F.greatest(F.lit(1), F.ceil(F.col("_n") / piece_points))).alias("_piece"),
        dot.alias("centre_cos"),
        ((x * ex + y * ey) / dot).alias("u"),
        ((x * nx + y * ny + z * nz) / dot).alias("v"))
    piece_schema = (f"{key} string, latitude double, longitude double, _piece long, centre_cos double, "
                    "u double, v double, far boolean")
    vertices = projected.groupBy(key, "_piece").applyInPandas(_hull_piece, piece_schema)
    # One small row per key, read by both branches below: checkpointed so the hulls are computed once.
    shared_root(points.sparkSession)
    spread = (vertices.groupBy(key)
              .applyInPandas(_group_spread(key), f"{key} string, max_offset_m double, exact boolean")).checkpoint()
    exact = spread.where(F.col("exact")).select(key, "max_offset_m")
    wide = spread.where(~F.col("exact")).select(key)
    return exact.unionByName(_farthest_of_wide(pts.join(wide, key, "left_semi").select(key, "latitude", "longitude"), key))


def _farthest_of_wide(points: DataFrame, key: str) -> DataFrame:
    """Largest distance for keys that span a quarter circle or more.

    The points are gathered into small cells.  Two points lie as far apart as any
    two of their cells' points, give or take four cell widths, so only points
    of the pairs of cells that can hold the largest distance are compared.
    """
    lat, lon = F.col("latitude"), F.col("longitude")
    cell = F.struct(F.floor(lat / WIDE_CELL_DEGREES).alias("y"), F.floor(lon / WIDE_CELL_DEGREES).alias("x"))
    celled = points.withColumn("_cell", cell)
    one_of = celled.groupBy(key, "_cell").agg(F.min(F.struct("latitude", "longitude")).alias("p"))
    other = one_of.select(F.col(key), F.col("_cell").alias("_other"), F.col("p").alias("q"))
    pairs = one_of.join(other, key).where(F.col("_cell") <= F.col("_other")).withColumn(
        "_m", geo.haversine_m(F.col("p.latitude"), F.col("p.longitude"), F.col("q.latitude"), F.col("q.longitude")))
    largest = F.max("_m").over(Window.partitionBy(key))
    slack = 4 * WIDE_CELL_DEGREES * math.pi / 180 * geo.EARTH_RADIUS_M
    able = pairs.withColumn("_largest", largest).where(F.col("_m") + slack >= F.col("_largest")).select(key, "_cell", "_other")
    b = celled.select(F.col(key), F.col("_cell").alias("_other"), lat.alias("_lat"), lon.alias("_lon"))
    return (able.join(celled, [key, "_cell"]).join(b, [key, "_other"]).groupBy(key)
            .agg(F.max(geo.haversine_m(lat, lon, F.col("_lat"), F.col("_lon"))).alias("max_offset_m")))
