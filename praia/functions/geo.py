"""Great-circle distances and the nearest beach point.

``haversine_m`` is a plain column expression.  The nearest point is found
through nested boxes: of the boxes around a position only those that may hold
its nearest point are opened, so few points are compared.  A shoreline of
checked size is sent to the tasks as such a tree, and an Arrow-batched pandas
UDF searches it for each task's own rows, with no shuffle.  Beyond
``MAX_IN_MEMORY`` points the same search runs as a series of joins.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Earth radius of the haversine distance, in metres.
EARTH_RADIUS_M = 6_367_000.0

# Largest shoreline kept in each task's memory; larger ones are joined.
MAX_IN_MEMORY = 200_000

# Sides of the nested boxes of the joined search, in earth radii (3,200 km to 780 m).
BOX_SIDES = (1 / 2, 1 / 16, 1 / 128, 1 / 1024, 1 / 8192)

# Rounding allowance when boxes are compared, in earth radii (6 mm).
_SLACK = 1e-9

# Points in the smallest boxes of the tree, at most.
LEAF_POINTS = 16


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius_m: float = EARTH_RADIUS_M) -> Column:
    """Haversine distance in metres between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2.0 * radius_m) * F.asin(F.sqrt(h))


def round_half_up(c: Column, places: int = 2) -> Column:
    """Round half up (on the double's decimal value) to ``places`` decimals."""
    return F.round(c, places)


def is_finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def on_sphere(points: DataFrame) -> DataFrame:
    """Add ``x, y, z``: the position on a sphere of radius one, free of poles and date line."""
    phi, lmb = F.radians("lat"), F.radians("lon")
    return points.withColumns({"x": F.cos(phi) * F.cos(lmb), "y": F.cos(phi) * F.sin(lmb), "z": F.sin(phi)})


def _box(side: float) -> Column:
    """Code of the cube of this side that holds ``(x, y, z)``."""
    index = lambda c: F.floor((F.col(c) + 1) / F.lit(side)).cast("long")
    return (index("x") * 2**20 + index("y")) * 2**20 + index("z")


def nearest_by_boxes(points: DataFrame, landmarks: DataFrame, radius_m: float = EARTH_RADIUS_M) -> DataFrame:
    """``lat, lon, landmark_id, distance_m`` of the nearest landmark to every distinct finite ``(lat, lon)``.

    Landmarks lie in nested boxes.  From level to level each point keeps the
    boxes that may hold its nearest landmark: those no farther away than the
    far corner of some other box.  Any number of landmarks will do, and ties
    go to the lowest ``landmark_id``.
    """
    marks = on_sphere(landmarks.groupBy("lat", "lon").agg(F.min("landmark_id").alias("landmark_id")))
    found = on_sphere(points.select("lat", "lon").distinct()).withColumn("box", F.lit(0).cast("long"))
    outer = F.lit(0).cast("long")
    total = lambda terms: F.sqrt(reduce(lambda a, b: a + b, [t * t for t in terms]))
    per_point = Window.partitionBy("lat", "lon")
    for side in BOX_SIDES:
        boxes = marks.groupBy(outer.alias("box"), _box(side).alias("inner")).agg(
            *[f(c).alias(f"{c}_{f.__name__}") for c in "xyz" for f in (F.min, F.max)])
        if side == BOX_SIDES[0]:
            boxes = F.broadcast(boxes)  # at most 5 x 5 x 5 boxes surround the globe
        gap = total([F.greatest(F.col(f"{c}_min") - F.col(c), F.col(c) - F.col(f"{c}_max"), F.lit(0.0)) for c in "xyz"])
        reach = total([F.greatest(F.abs(F.col(c) - F.col(f"{c}_min")), F.abs(F.col(c) - F.col(f"{c}_max"))) for c in "xyz"])
        found = found.join(boxes, "box").select("lat", "lon", "x", "y", "z", F.col("inner").alias("box"),
                                                gap.alias("gap"), F.min(reach).over(per_point).alias("reach"))
        found = found.where(F.col("gap") <= F.col("reach") + _SLACK).drop("gap", "reach")
        outer = _box(side)
    marks = marks.select(outer.alias("box"), "landmark_id", F.col("lat").alias("mark_lat"), F.col("lon").alias("mark_lon"))
    distance = haversine_m(F.col("lat"), F.col("lon"), F.col("mark_lat"), F.col("mark_lon"), radius_m)
    best = found.join(marks, "box").groupBy("lat", "lon").agg(F.min(F.struct(distance.alias("d"), "landmark_id")).alias("best"))
    return best.select("lat", "lon", "best.landmark_id", F.col("best.d").alias("distance_m"))


def _unit_vectors(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    phi, lmb = np.radians(lat), np.radians(lon)
    return np.stack([np.cos(phi) * np.cos(lmb), np.cos(phi) * np.sin(lmb), np.sin(phi)], axis=1)


class PointTree:
    """Points on the globe in nested boxes, each level halving those of the one above."""

    def __init__(self, ids: np.ndarray, lat: np.ndarray, lon: np.ndarray) -> None:
        place, order = _unit_vectors(lat, lon), np.arange(len(ids))
        self.starts = [np.array([0, len(ids)])]
        while np.diff(self.starts[-1]).max() > LEAF_POINTS:
            edges = self.starts[-1]
            low, high = (f.reduceat(place[order], edges[:-1]) for f in (np.minimum, np.maximum))
            node = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
            order = order[np.lexsort((place[order, np.argmax(high - low, axis=1)[node]], node))]  # along the longest side
            self.starts.append(np.unique(np.concatenate([edges, (edges[:-1] + edges[1:]) // 2])))
        self.boxes = [tuple(f.reduceat(place[order], e[:-1]) for f in (np.minimum, np.maximum)) for e in self.starts]
        self.ids, self.lat, self.lon = ids[order], np.radians(lat[order]), np.radians(lon[order])

    def nearest(self, lat: np.ndarray, lon: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        """Id of the nearest point to each position (ties: the lowest), the haversine of the distance, and the number of comparisons."""
        place, phi, lmb = _unit_vectors(lat, lon), np.radians(lat), np.radians(lon)
        row, node, compared = np.arange(len(lat)), np.zeros(len(lat), np.int64), 0
        for above, edges, (low, high) in zip(self.starts, self.starts[1:], self.boxes[1:]):
            inner = np.searchsorted(edges, above)  # boxes of this level in each one above
            row, node = _opened(row, inner[node], inner[node + 1])
            here = place[row]
            gap = np.linalg.norm(np.maximum(np.maximum(low[node] - here, here - high[node]), 0), axis=1)
            reach = np.linalg.norm(np.maximum(np.abs(here - low[node]), np.abs(here - high[node])), axis=1)
            best = np.full(len(lat), np.inf)
            np.minimum.at(best, row, reach)
            near = gap <= best[row] + _SLACK
            row, node, compared = row[near], node[near], compared + len(row)
        row, point = _opened(row, self.starts[-1][node], self.starts[-1][node + 1])
        h = np.sin((self.lat[point] - phi[row]) / 2) ** 2 + np.cos(phi[row]) * np.cos(self.lat[point]) * np.sin((self.lon[point] - lmb[row]) / 2) ** 2
        order = np.lexsort((self.ids[point], h, row))
        first = order[np.searchsorted(row[order], np.arange(len(lat)))]
        return self.ids[point[first]], h[first], compared + len(row)


def _opened(row: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every number from ``start`` to before ``end``, beside its row."""
    count = end - start
    return np.repeat(row, count), np.arange(count.sum()) - np.repeat(np.cumsum(count) - count - start, count)


class Shoreline:
    """A validated shoreline, from a DataFrame of ``(landmark_id, lat, lon)``.

    Fails on an empty table or a point without coordinates.  Up to
    ``max_in_memory`` points are held as a tree.
    """

    def __init__(self, landmarks: DataFrame, max_in_memory: int = MAX_IN_MEMORY):
        self.landmarks = landmarks.select("landmark_id", F.col("lat").cast("double"), F.col("lon").cast("double"))
        good = F.col("landmark_id").isNotNull() & is_finite(F.col("lat")) & is_finite(F.col("lon"))
        seen = self.landmarks.agg(F.count(F.lit(1)).alias("n"), F.count_if(good).alias("good"),
                                  F.min_by(F.struct("lat", "lon"), "landmark_id").alias("first")).first()
        if not seen.n:
            raise ValueError("shoreline is empty")
        if seen.good < seen.n:
            raise ValueError("shoreline has a point without coordinates")
        self._first = (seen.first.lat, seen.first.lon)
        self.in_memory = seen.n <= max_in_memory
        if self.in_memory:
            pdf = self.landmarks.toPandas()
            self.tree = PointTree(pdf["landmark_id"].to_numpy(dtype="int64"), pdf["lat"].to_numpy(), pdf["lon"].to_numpy())

    def first(self) -> tuple[float, float]:
        """Coordinates of the point with the lowest landmark_id."""
        return self._first

    def with_nearest(self, rows: DataFrame, name: str = "nearest", radius_m: float = EARTH_RADIUS_M) -> DataFrame:
        """``rows`` plus a struct ``(landmark_id, distance_m)`` of the shoreline point nearest to ``lat, lon``.

        The distance is unrounded; ties go to the lowest landmark_id.  Rows
        with a null, NaN or infinite coordinate get a null struct.
        """
        lat, lon = F.col("lat"), F.col("lon")
        if self.in_memory:
            return rows.withColumn(name, self._search(lat, lon, radius_m))
        found = nearest_by_boxes(rows.where(is_finite(lat) & is_finite(lon)), self.landmarks, radius_m).select(
            F.col("lat").alias("_near_lat"), F.col("lon").alias("_near_lon"), F.struct("landmark_id", "distance_m").alias(name))
        return rows.join(found, (lat == F.col("_near_lat")) & (lon == F.col("_near_lon")), "left").drop("_near_lat", "_near_lon")

    def _search(self, lat: Column, lon: Column, radius_m: float) -> Column:
        """The nearest point's struct, found in the tree."""
        tree = self.tree

        @F.pandas_udf("landmark_id bigint, distance_m double")
        def _nearest(la: pd.Series, lo: pd.Series) -> pd.DataFrame:
            places = np.stack([x.to_numpy(dtype="float64", na_value=np.nan) for x in (la, lo)], axis=1)
            ids, distance = pd.array(np.zeros(len(places), "int64"), dtype="Int64"), np.full(len(places), np.nan)
            ok = np.isfinite(places).all(axis=1)
            if ok.any():
                distinct, own = np.unique(places[ok], axis=0, return_inverse=True)
                found, h, _ = tree.nearest(distinct[:, 0], distinct[:, 1])
                ids[ok] = found[own.reshape(-1)]
                distance[ok] = (2.0 * radius_m * np.arcsin(np.sqrt(np.clip(h, 0.0, 1.0))))[own.reshape(-1)]
            ids[~ok] = pd.NA
            return pd.DataFrame({"landmark_id": ids, "distance_m": distance})

        found = _nearest(lat, lon)
        return F.when(is_finite(lat) & is_finite(lon), found)


def beach_distance(nearest: Column, lat: Column, lon: Column, missing: float | None = 0.0) -> Column:
    """Curated ``dist_from_beach``: nearest distance rounded half up to cm.

    A null or NaN coordinate gives ``missing`` (0.0 by default, which the
    curated layer has always used; pass None to keep such rows null).
    """
    bad = lat.isNull() | lon.isNull() | F.isnan(lat) | F.isnan(lon)
    fallback = F.lit(missing).cast("double")
    return F.when(bad, fallback).otherwise(round_half_up(nearest.getField("distance_m")))


def legacy_first_point_distance(lat: Column, lon: Column, first: tuple[float, float],
                                radius_m: float = EARTH_RADIUS_M) -> Column:
    """Distance to one fixed point, rounded half up and narrowed to float.

    Reproduces the older enrichment, which in effect only measured to the
    shoreline point with the lowest id; 0.0 for a null or NaN coordinate.
    """
    d = haversine_m(lat, lon, F.lit(first[0]), F.lit(first[1]), radius_m)
    bad = lat.isNull() | lon.isNull() | F.isnan(lat) | F.isnan(lon)
    return F.when(bad, F.lit(0.0)).otherwise(round_half_up(d)).cast("float")
