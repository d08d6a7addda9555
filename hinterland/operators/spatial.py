"""Distance joins and nearest-neighbour search as equi-joins on grid cells.

A theta join ``distance(a, b) <= r`` would be a nested loop in Spark. Here
every point becomes a unit vector from the centre of the sphere, and space
is cut into cubes whose side is the chord of ``r``. Two points within ``r``
differ by at most one cell on each axis, so each point of the smaller side
is copied to its 27 neighbouring cells and equi-joined on the cell with the
larger side, which stays in one cell; the exact distance then filters the
candidates. The 3-D grid needs no special case at the poles or across the
antimeridian.

Dense places put many rows in one cell. Cells holding more than
``rows_per_task`` rows of the larger side are salted: their rows are spread
over several salt values by a hash of their key, and the smaller side is
copied once per salt, so no single task receives a hot cell whole. Only the
list of hot cells reaches the driver, and its length is bounded.
"""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hinterland.functions.geo import EARTH_RADIUS_M, chord_for_distance, haversine_m, unit_vector
from hinterland.session import ensure_checkpoint_dir

# A cell holding more rows of the larger side than this is split by salting.
DEFAULT_ROWS_PER_TASK = 200_000
# At most this many hot cells are salted; the rest are left to adaptive
# execution's skew-join splitting.
MAX_HOT_CELLS = 100_000
# Widening of the cell so that rounding never moves a pair out of reach.
_CELL_PAD = 1.0 + 1e-9

_OFFSETS = list(product((-1, 0, 1), repeat=3))
_CELL = ("_cell_x", "_cell_y", "_cell_z")


def _cells(vector: list[Column], size: float) -> dict[str, Column]:
    return {name: F.floor(v / F.lit(size)).cast("bigint") for name, v in zip(_CELL, vector)}


def _neighbour_cells(vector: list[Column], size: float) -> Column:
    """Array of the 27 cells around a vector, as structs of the cell columns."""
    base = [F.floor(v / F.lit(size)).cast("bigint") for v in vector]
    return F.array(
        *[
            F.struct(*[(b + F.lit(d)).alias(n) for b, d, n in zip(base, off, _CELL)])
            for off in _OFFSETS
        ]
    )


def _hot_cells(spark: SparkSession, large: DataFrame, rows_per_task: int) -> DataFrame | None:
    """Cells of ``large`` with more than ``rows_per_task`` rows and their salt counts.

    The per-cell counts are partially aggregated before the shuffle; only
    cells above the threshold are collected, at most ``MAX_HOT_CELLS``.
    """
    hot = (
        large.groupBy(*_CELL)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > rows_per_task)
        .orderBy(F.desc("_n"))
        .limit(MAX_HOT_CELLS)
        .collect()
    )
    if not hot:
        return None
    rows = [(r[_CELL[0]], r[_CELL[1]], r[_CELL[2]], int(math.ceil(r["_n"] / rows_per_task))) for r in hot]
    return spark.createDataFrame(
        rows, "_cell_x bigint, _cell_y bigint, _cell_z bigint, _salts bigint"
    )


def cell_join(
    small: DataFrame,
    large: DataFrame,
    small_vector: list[Column],
    large_vector: list[Column],
    cell_size: float,
    large_key: str,
    rows_per_task: int = DEFAULT_ROWS_PER_TASK,
    density: tuple[DataFrame, list[Column]] | None = None,
) -> DataFrame:
    """Pairs of ``small`` and ``large`` rows whose 3-D vectors lie in adjacent cells.

    Every pair closer than ``cell_size`` (on each axis) is returned once;
    callers filter by the exact distance. ``large_key`` identifies rows of
    ``large`` for salting. ``density`` optionally gives a cheaper table and
    its vector that hold at least every row of ``large``; crowded cells are
    then counted there, since an upper bound on a cell's rows is enough to
    decide its salts. Output has the columns of both inputs.
    """
    spark = large.sparkSession
    large_c = large.withColumns(_cells(large_vector, cell_size))
    small_c = small.withColumn("_cells", F.explode(_neighbour_cells(small_vector, cell_size)))
    small_c = small_c.select("*", *[F.col("_cells")[n].alias(n) for n in _CELL]).drop("_cells")

    counted = large_c if density is None else density[0].withColumns(_cells(density[1], cell_size))
    hot = _hot_cells(spark, counted, rows_per_task) if rows_per_task else None
    if hot is None:
        joined = small_c.join(large_c, list(_CELL), "inner")
        return joined.drop(*_CELL)

    # Hot cells: a bounded, collected list, so broadcasting it is safe.
    hot_b = F.broadcast(hot)
    large_s = large_c.join(hot_b, list(_CELL), "left").withColumn(
        "_salt",
        F.pmod(F.xxhash64(F.col(f"`{large_key}`")), F.coalesce(F.col("_salts"), F.lit(1))),
    ).drop("_salts")
    small_s = small_c.join(hot_b, list(_CELL), "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0).cast("bigint"), F.coalesce(F.col("_salts"), F.lit(1)) - 1))
    ).drop("_salts")
    joined = small_s.join(large_s, [*_CELL, "_salt"], "inner")
    return joined.drop(*_CELL, "_salt")


def within_distance_join(
    small: DataFrame,
    large: DataFrame,
    radius_m: float,
    small_point: str,
    large_point: str,
    large_key: str,
    distance_col: str = "distance_m",
    rows_per_task: int = DEFAULT_ROWS_PER_TASK,
    density: DataFrame | None = None,
) -> DataFrame:
    """Every pair of points at most ``radius_m`` metres apart (great circle, inclusive).

    ``small`` is the side copied to neighbouring cells (the sites), ``large``
    the side that stays put (the areas). NULL points never pair. Columns of
    both sides are kept and ``distance_col`` is added. Column names of the
    two sides must not clash. ``density`` is an optional cheaper table with a
    point column of the same name holding at least every point of ``large``
    (such as all centroids), used only to count crowded cells.
    """
    chord = chord_for_distance(radius_m) * _CELL_PAD
    s = small.where(F.col(small_point).isNotNull())
    l = large.where(F.col(large_point).isNotNull())
    pairs = cell_join(
        s,
        l,
        unit_vector(F.col(small_point)),
        unit_vector(F.col(large_point)),
        min(chord, 2.0 * _CELL_PAD),
        large_key,
        rows_per_task,
        # No filter on the density table: NULL points fall in a NULL cell that
        # never matches, and a filter over a long projection chain would make
        # the optimizer's constraint inference grow with every stage.
        None if density is None else (density, unit_vector(F.col(large_point))),
    )
    pairs = pairs.withColumn(distance_col, haversine_m(F.col(small_point), F.col(large_point)))
    return pairs.where(F.col(distance_col) <= F.lit(float(radius_m)))


def _typical_spacing(points: DataFrame, point: str, floor_m: float = 500.0) -> float:
    """Square root of the bounding box's area per point, in metres."""
    r = points.agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.col(point)["lat"]).alias("lat0"),
        F.max(F.col(point)["lat"]).alias("lat1"),
        F.min(F.col(point)["lon"]).alias("lon0"),
        F.max(F.col(point)["lon"]).alias("lon1"),
    ).collect()[0]
    if not r["n"]:
        return math.pi * EARTH_RADIUS_M
    height = math.radians(r["lat1"] - r["lat0"]) * EARTH_RADIUS_M
    mid = math.radians((r["lat0"] + r["lat1"]) / 2)
    width = math.radians(r["lon1"] - r["lon0"]) * EARTH_RADIUS_M * max(math.cos(mid), 0.01)
    return max(floor_m, math.sqrt(max(height, floor_m) * max(width, floor_m) / r["n"]))


def nearest_neighbour(
    queries: DataFrame,
    candidates: DataFrame,
    query_key: str,
    query_point: str,
    candidate_key: str,
    candidate_point: str,
    start_radius_m: float | None = None,
    growth: float = 4.0,
    distance_col: str = "distance_m",
    queries_are_small: bool = False,
) -> DataFrame:
    """For each query point, the nearest candidate at any distance.

    Ring search: join within a radius, keep the nearest match of each query,
    and retry only unmatched queries with a radius ``growth`` times larger,
    up to half the Earth's circumference. A match within the searched radius
    is exact because every candidate within it was compared. Ties go to the
    smaller candidate key. Each round's result is checkpointed, so the
    lineage stays short and a lost executor recomputes only one round.

    ``queries_are_small`` says which side is copied to neighbouring cells.
    Without ``start_radius_m`` the first radius is the typical spacing of
    the candidates (the square root of their bounding box's area per
    candidate, from one small aggregate), so most queries finish in the
    first round.
    Returns ``query_key, candidate_key, distance_col``; queries with a NULL
    point, or with no candidate at all, have no row.
    """
    ensure_checkpoint_dir(queries.sparkSession)
    # Both sides are reduced to key and point and stored once, so later
    # rounds do not re-run the plans that produced them.
    remaining = queries.select(query_key, query_point).where(F.col(query_point).isNotNull()).checkpoint()
    cands = candidates.select(candidate_key, candidate_point).where(F.col(candidate_point).isNotNull()).checkpoint()
    radius = float(start_radius_m) if start_radius_m else _typical_spacing(cands, candidate_point)
    max_radius = math.pi * EARTH_RADIUS_M
    found: list[DataFrame] = []
    while True:
        radius = min(radius, max_radius)
        if queries_are_small:
            pairs = within_distance_join(remaining, cands, radius, query_point, candidate_point, candidate_key, distance_col)
        else:
            pairs = within_distance_join(cands, remaining, radius, candidate_point, query_point, query_key, distance_col)
        best = (
            pairs.groupBy(query_key)
            .agg(F.min(F.struct(F.col(distance_col), F.col(candidate_key))).alias("_best"))
            .select(query_key, F.col("_best")[candidate_key].alias(candidate_key), F.col("_best")[distance_col].alias(distance_col))
            .checkpoint()
        )
        found.append(best)
        if radius >= max_radius:
            break
        remaining = remaining.join(best.select(query_key), query_key, "left_anti").checkpoint()
        if remaining.isEmpty():
            break
        radius *= growth
    out = found[0]
    for f in found[1:]:
        out = out.unionByName(f)
    return out
