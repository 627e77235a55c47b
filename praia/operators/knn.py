"""Exact k nearest neighbours within groups, without comparing all pairs.

Points lie on a sphere of radius one, cut into cubes, so neither the poles nor
the date line need a rule of their own.  Each unresolved point is matched only
with the points of its own group in the 2×2×2 block of cubes nearest to it; its
k best are final once the k-th distance is below half a cube's side (no point
outside the block can be closer) or once the block holds every other member of
its group.  Unresolved points move to cubes twice as large.  Dense areas
resolve in the first rounds on small cubes, so work stays near-linear, and
every answer is exact.

Before matching, points sharing one exact position keep only the entries
that can appear in someone's top k (the first ``k + 1`` distinct ids, ``k``
entries each), so a hot position cannot fan out quadratically.  Each point
starts on the finest grid that has enough neighbours in its own cell.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from praia.functions.geo import EARTH_RADIUS_M, haversine_m, on_sphere
from praia.session import cut_lineage

# Cube sides are 2**level earth radii: from about 1.5 m up to cubes whose block holds the globe.
FINEST, COARSEST = -22, 2
AXES = ("x", "y", "z")


def _cells(level: F.Column) -> dict[str, F.Column]:
    """Numbers ``cx, cy, cz`` of the cube that holds a point."""
    return {f"c{a}": F.floor(F.col(a) / F.pow(F.lit(2.0), level)).cast("long") for a in AXES}


def _block(level: F.Column) -> F.Column:
    """The eight cubes around a point that hold everything within half a side of it."""
    places = [F.col(a) / F.pow(F.lit(2.0), level) for a in AXES]
    own = [F.floor(p).cast("long") for p in places]
    beside = [o + F.when(p - o < 0.5, -1).otherwise(1) for o, p in zip(own, places)]
    return F.array(*[F.struct(*[c.alias(f"c{a}") for a, c in zip(AXES, cells)]) for cells in product(*zip(own, beside))])


def start_levels(points: DataFrame, group_cols: list[str], k: int) -> DataFrame:
    """Per finest cube ``(cx, cy, cz)`` of a group, the finest ``level`` at which the cube around it holds over ``k`` points.

    ``points`` holds ``group_cols`` and ``x, y, z``.  Cubes follow the density
    around each place, whatever the group's extent: a few stray positions do
    not coarsen the cubes of a city.
    """
    cube = [f"c{a}" for a in AXES]
    fine = points.withColumns(_cells(F.lit(FINEST))).groupBy(*group_cols, *cube).agg(F.count(F.lit(1)).alias("n"))
    # A coarser cube's number is a prefix of the finer one's.
    outer = {f"o{a}": F.call_function("shiftright", F.col(f"c{a}"), F.col("level") - F.lit(FINEST)) for a in AXES}
    levels = fine.withColumn("level", F.explode(F.sequence(F.lit(FINEST), F.lit(COARSEST)))).withColumns(outer)
    crowded = levels.groupBy(*group_cols, "level", *outer).agg(F.sum("n").alias("n")).where(F.col("n") > k).drop("n")
    found = levels.drop("n").join(crowded, [*group_cols, "level", *outer]).groupBy(*group_cols, *cube).agg(
        F.min("level").alias("level"))
    return fine.drop("n").join(found, [*group_cols, *cube], "left").withColumn(
        "level", F.coalesce("level", F.lit(COARSEST)))


def k_nearest(
    points: DataFrame,
    group_cols: list[str],
    id_col: str,
    tie_cols: list[str],
    k: int = 5,
    radius_m: float = EARTH_RADIUS_M,
) -> DataFrame:
    """For every point, its ``k`` nearest other points of the same group.

    ``points`` holds ``group_cols``, ``id_col`` (points with the same id are
    never each other's neighbours), ``tie_cols`` (order among equal
    distances, after the neighbour's id) and finite ``lat``/``lon``.  The
    point key is ``id_col`` plus ``tie_cols``.  Returns the point key,
    ``rank`` (1..k) and the neighbour's key prefixed ``comp_`` plus
    ``distance_m``.
    """
    key = [id_col, *tie_cols]
    cube = [f"c{a}" for a in AXES]
    base = on_sphere(points.select(*group_cols, *key, "lat", "lon"))
    # Entries that can reach any top-k list from one exact position.
    pos = [*group_cols, "lat", "lon"]
    id_rank = F.dense_rank().over(Window.partitionBy(*pos).orderBy(id_col))
    per_id = F.row_number().over(Window.partitionBy(*pos, id_col).orderBy(*tie_cols))
    cands = base.withColumn("_ir", id_rank).where(F.col("_ir") <= k + 1).withColumn("_pr", per_id).where(
        F.col("_pr") <= k
    ).drop("_ir", "_pr")
    cands = cut_lineage(cands)

    group_size = cands.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_gn"))
    own = cands.groupBy(*group_cols, id_col).agg(F.count(F.lit(1)).alias("_own"))
    pending = base.join(group_size, group_cols).join(own, [*group_cols, id_col], "left").withColumn(
        "_others", F.col("_gn") - F.coalesce(F.col("_own"), F.lit(0))
    ).drop("_gn", "_own")
    levels = start_levels(cands, group_cols, k)
    pending = cut_lineage(pending.withColumns(_cells(F.lit(FINEST))).join(levels, [*group_cols, *cube]).drop(*cube))

    results = []
    # An arc is longer than its chord, so this arc reaches no farther than the block; a thousandth is left for rounding.
    sure_m = F.lit(0.999 * radius_m / 2) * F.pow(F.lit(2.0), F.col("level"))
    while True:
        used = [r.level for r in pending.select("level").distinct().collect()] or [COARSEST]  # one row per level
        q = pending.withColumn("_b", F.explode(_block(F.col("level")))).select("*", "_b.*").drop("_b")
        c = cands.withColumn("level", F.explode(F.array(*[F.lit(x) for x in used]))).withColumns(_cells(F.col("level"))).select(
            *group_cols, "level", *cube, *[F.col(x).alias(f"comp_{x}") for x in key],
            F.col("lat").alias("_clat"), F.col("lon").alias("_clon"),
        )
        pairs = q.join(c, [*group_cols, "level", *cube]).where(F.col(f"comp_{id_col}") != F.col(id_col))
        pairs = pairs.withColumn("distance_m", haversine_m(F.col("lat"), F.col("lon"), F.col("_clat"), F.col("_clon"), radius_m))
        w = Window.partitionBy(*key).orderBy("distance_m", *[f"comp_{x}" for x in key])
        ranked = pairs.withColumn("rank", F.row_number().over(w)).withColumn(
            "_found", F.count(F.lit(1)).over(Window.partitionBy(*key))
        ).where(F.col("rank") <= k)
        ranked = ranked.withColumn("_r", sure_m)
        status = ranked.groupBy(*key).agg(
            F.max("rank").alias("_n"), F.max("distance_m").alias("_kth"), F.first("_found").alias("_found"),
            F.first("_others").alias("_others"), F.first("_r").alias("_r"),
        )
        done_keys = status.where(
            ((F.col("_n") == k) & (F.col("_kth") <= F.col("_r"))) | (F.col("_found") >= F.col("_others"))
        ).select(*key)
        # Small per-round key sets are cached; only the carried-over set is checkpointed.
        done_keys = done_keys.cache()
        results.append(ranked.join(done_keys, key, "left_semi").select(
            *key, F.col("rank").cast("int"), *[f"comp_{x}" for x in key], "distance_m"
        ).cache())
        # Points with no other member in their group never get neighbours.
        pending = pending.join(done_keys, key, "left_anti").where(F.col("_others") > 0)
        pending = cut_lineage(pending.withColumn("level", F.col("level") + 1))
        # Cubes double until a block of them covers every point, so all resolve in the end.
        if pending.isEmpty():
            break
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out
