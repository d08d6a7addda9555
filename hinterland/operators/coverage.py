"""Who is within reach of whom, and the place that reaches most, without comparing every two points.

Points are gathered to tiles: cubes of space, each with the box around its
points. Most tiles lie wholly within reach of a place or wholly outside, so
they count as one. Only tiles at the edge are divided, down to their points,
which the exact distance decides.

Points are rows with a ``point`` and the position ``x, y, z`` in metres from
the centre of the sphere, see :func:`with_position`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from hinterland.functions.geo import EARTH_RADIUS_M, chord_for_distance, haversine_m, unit_vector
from hinterland.operators.spatial import cell_join
from hinterland.session import materialize

AXES = "xyz"
# Sides of tiles are powers of two, so that a tile is cut into whole smaller ones.
LARGEST_TILE_M = 2048
SMALLEST_TILE_M = 8
SITE_TILE_M = 512
# Areas are compared with the sites around them by tiles of this side, so many at most in one step.
SHARED_TILE_M = 4096
AREAS_PER_STEP = 16_384
# Sites and areas of one matrix product.
_SITES_AT_ONCE = 128
_AREAS_AT_ONCE = 4096
# Below this many pairs, points are compared and tiles are not divided further.
PAIRS_TO_COMPARE = 20_000_000
# Bounds by boxes leave this much to the exact distance, far more than rounding.
_SLACK_M = 0.01


def with_position(df: DataFrame, point: str = "point") -> DataFrame:
    """Add ``x, y, z``, the position of ``point`` in metres from the centre of the sphere."""
    return df.withColumns({a: v * EARTH_RADIUS_M for a, v in zip(AXES, unit_vector(F.col(point)))})


def tile(side_m: int) -> Column:
    """Number of the cube that holds a position."""
    x, y, z = (F.floor(F.col(a) / side_m).cast("bigint") + 2**20 for a in AXES)
    return (x * 2**21 + y) * 2**21 + z


def _box(prefix: str) -> list[Column]:
    return [f(a).alias(f"{prefix}_{a}{end}") for a in AXES for end, f in ((0, F.min), (1, F.max))]


def _apart(a: str, b: str) -> tuple[Column, Column]:
    """Least and greatest possible distance, in a straight line, of points in the boxes ``a`` and ``b``."""
    least, most = F.lit(0.0), F.lit(0.0)
    for axis in AXES:
        below = F.col(f"{a}_{axis}0") - F.col(f"{b}_{axis}1")
        above = F.col(f"{b}_{axis}0") - F.col(f"{a}_{axis}1")
        gap, span = F.greatest(below, above, F.lit(0.0)), F.least(below, above)
        least, most = least + gap * gap, most + span * span
    return F.sqrt(least), F.sqrt(most)


def _reach(a: str, b: str, radius_m: float) -> tuple[Column, Column]:
    """Whether all points of two boxes are within the radius of each other, and whether any may be."""
    chord = EARTH_RADIUS_M * chord_for_distance(radius_m)
    least, most = _apart(a, b)
    return most <= chord - _SLACK_M, least <= chord + _SLACK_M


def _near_boxes(small: DataFrame, large: DataFrame, a: str, b: str, key: str, radius_m: float) -> DataFrame:
    """Pairs of boxes with points that may be within the radius, and whether ``all`` of them are."""
    every, some = _reach(a, b, radius_m)
    middles = [[(F.col(f"{p}_{axis}0") + F.col(f"{p}_{axis}1")) / 2 for axis in AXES] for p in (a, b)]
    side = EARTH_RADIUS_M * chord_for_distance(radius_m) + LARGEST_TILE_M + 1
    return cell_join(small, large, *middles, side, key).where(some).withColumn("all", every)


def with_owners_in_reach(areas: DataFrame, sites: DataFrame, radius_m: float) -> DataFrame:
    """``areas`` within reach of a site, once each, with ``owners``: the distinct ``owner`` of the sites that reach it.

    ``sites`` has ``owner`` and ``site_point``. A site that reaches a whole
    tile settles it for its owner; the others are compared with its areas.
    """
    areas = areas.withColumn("tile", tile(SITE_TILE_M))
    tiles = areas.groupBy("tile").agg(*_box("b"))
    spots = with_position(sites.where("site_point is not null").distinct(), "site_point")
    spots = spots.select("owner", "site_point", *[F.col(a).alias(f"a_{a}{end}") for a in AXES for end in (0, 1)])
    pairs = _near_boxes(spots, tiles, "a", "b", "tile", radius_m)
    settled = pairs.groupBy("tile", "owner").agg(
        F.max("all").alias("all"), F.collect_list(F.when(~F.col("all"), F.col("site_point"))).alias("points")
    )
    owners = settled.groupBy("tile").agg(
        F.collect_list(F.when(F.col("all"), F.col("owner"))).alias("sure"),
        F.collect_list(F.when(~F.col("all"), F.struct("owner", "points"))).alias("others"),
    )
    near = F.filter("others", lambda o: F.exists(o["points"], lambda p: haversine_m(p, F.col("point")) <= radius_m))
    found = areas.join(owners, "tile").withColumn("owners", F.array_sort(F.concat("sure", F.transform(near, lambda o: o["owner"]))))
    return found.where(F.size("owners") > 0).drop("tile", "sure", "others")


def _within(lon: np.ndarray, lat: np.ndarray, lons: np.ndarray, lats: np.ndarray, radius_m: float) -> np.ndarray:
    """Which of the places ``lons, lats`` (columns) are within the radius of ``lon, lat`` (rows); see ``haversine_m``."""
    lat1, lat2 = np.radians(lat)[:, None], np.radians(lats)
    across = np.sin((np.radians(lons) - np.radians(lon)[:, None]) / 2) ** 2
    h = np.sin((lat2 - lat1) / 2) ** 2 + np.cos(lat1) * np.cos(lat2) * across
    return 2.0 * EARTH_RADIUS_M * np.arcsin(np.sqrt(np.minimum(h, 1.0))) <= radius_m


def _shared_in_step(radius_m: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each step, the pairs of its sites that share areas: how many, those with known residents, and the residents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                sites = batch.column("sites")[row].values
                places = ("site_lons", "site_lats", "lons", "lats", "residents")
                lon, lat, lons, lats, residents = (batch.column(c)[row].values.to_numpy(zero_copy_only=False) for c in places)
                starts = range(0, len(sites), _SITES_AT_ONCE)
                reach = np.concatenate([_within(*[x[at : at + _SITES_AT_ONCE] for x in (lon, lat)], lons, lats, radius_m) for at in starts])
                known = ~np.isnan(residents)
                weights = np.stack([np.ones(len(lons)), known, np.where(known, residents, 0)])
                for at in starts:
                    sums = np.zeros((3, len(reach[at : at + _SITES_AT_ONCE]), len(sites) - at))
                    for cut in range(0, len(lons), _AREAS_AT_ONCE):
                        here = slice(cut, cut + _AREAS_AT_ONCE)
                        own, others = reach[at : at + _SITES_AT_ONCE, here], reach[at:, here].T.astype(float)
                        for total, weight in zip(sums, weights[:, here]):
                            total += (own * weight) @ others
                    a, b = np.nonzero(np.triu(sums[0], 1))
                    columns = [sites.take(pa.array(a + at)), sites.take(pa.array(b + at)), *[pa.array(x[a, b].astype(np.int64)) for x in sums]]
                    yield pa.RecordBatch.from_arrays(columns, ["store_a", "store_b", "areas", "known", "residents"])

    return run


def shared_reach(areas: DataFrame, sites: DataFrame, radius_m: float) -> DataFrame:
    """Pairs of sites that reach the same areas, with ``shared_areas`` and their ``shared_population``.

    ``areas`` has ``area``, ``point`` and ``residents``, ``sites`` has ``site``
    and ``site_point``; ``store_a`` is the smaller site. The areas of a tile
    meet the sites around it in one task. A product of matrices counts there
    what every two sites share, so no area is joined to pairs of sites.
    """
    tasks = 8 * areas.sparkSession.sparkContext.defaultParallelism
    placed = with_position(areas.where("point is not null")).withColumn("tile", tile(SHARED_TILE_M))
    placed = materialize(placed.select("area", "tile", "point", "residents", *AXES), "areas_by_tile")
    tiles = materialize(placed.groupBy("tile").agg(F.count(F.lit(1)).alias("n"), *_box("b")), "tiles")
    spots = with_position(sites.where("site_point is not null"), "site_point")
    spots = spots.select("site", "site_point", *[F.col(a).alias(f"a_{a}{end}") for a in AXES for end in (0, 1)])
    near = _near_boxes(spots, tiles, "a", "b", "tile", radius_m).groupBy("tile").agg(F.array_sort(F.collect_list(F.struct("site", "site_point"))).alias("s"))
    near = near.where(F.size("s") > 1).select("tile", F.col("s.site").alias("sites"), F.col("s.site_point.lon").alias("site_lons"), F.col("s.site_point.lat").alias("site_lats"))
    step = F.pmod(F.xxhash64("area"), F.ceil(F.col("n") / AREAS_PER_STEP))
    steps = placed.join(tiles.select("tile", "n"), "tile").groupBy("tile", step.alias("step")).agg(F.collect_list(F.struct("point", "residents")).alias("p"))
    steps = steps.select("tile", "step", F.col("p.point.lon").alias("lons"), F.col("p.point.lat").alias("lats"), F.col("p.residents").alias("residents"))
    found = steps.join(near, "tile").repartition(tasks, "tile", "step").drop("tile", "step").mapInArrow(
        _shared_in_step(radius_m), "store_a string, store_b string, areas long, known long, residents long"
    )
    return found.where("store_a < store_b").groupBy("store_a", "store_b").agg(
        F.sum("areas").alias("shared_areas"), F.sum(F.when(F.col("known") > 0, F.col("residents"))).alias("shared_population")
    )


def neighbouring_tiles(places: DataFrame, radius_m: float) -> DataFrame:
    """Pairs of the largest tiles, ``a`` and ``b``, that may hold points within reach, stored; ``places`` counts those of ``a``."""
    boxes = places.groupBy(tile(LARGEST_TILE_M).alias("a"))
    a = materialize(boxes.agg(F.count(F.lit(1)).alias("places"), *_box("a")), "tiles")
    b = a.select(F.col("a").alias("b"), *[F.col(f"a_{x}{end}").alias(f"b_{x}{end}") for x in AXES for end in (0, 1)])
    return materialize(_near_boxes(a, b, "a", "b", "b", radius_m).select("a", "places", "b", "all"), "neighbouring_tiles")


def _sums() -> list[Column]:
    """Residents of a tile, and the most and least that a part of it can have."""
    residents = F.col("residents")
    parts = {"total": residents, "most": F.greatest(residents, F.lit(0)), "least": F.least(residents, F.lit(0))}
    return [F.sum(c).alias(n) for n, c in parts.items()] + [F.count(F.lit(1)).alias("n")]


def _bounds(pairs: DataFrame, every: Column, some: Column) -> DataFrame:
    """Per tile ``a`` the bounds of what a place in it reaches, what all reach, and the tiles at the ``edge``."""
    inside, edge = F.coalesce(every, F.lit(False)), F.coalesce(some & ~every, F.lit(False))

    def total(column: str, where: Column) -> Column:
        return F.coalesce(F.sum(F.when(where, F.col(column))), F.lit(0))

    sure = F.first("sure") + total("total", inside)
    return pairs.groupBy("a").agg(
        sure.alias("sure"),
        (sure + total("least", edge)).alias("low"),
        (sure + total("most", edge)).alias("high"),
        (F.first("places") * total("n", edge)).alias("work"),
        F.collect_list(F.when(edge, F.col("b"))).alias("edge"),
    )


def best_place(places: DataFrame, unreached: DataFrame, neighbours: DataFrame, radius_m: float) -> Row | None:
    """The one of ``places`` with most ``residents`` of ``unreached`` within the radius, ties to the smaller ``place``.

    Returns ``gain`` and ``best`` (``place``, ``authority``, ``point``), or
    None without places. ``neighbours`` is :func:`neighbouring_tiles` of the
    places; ``unreached`` is a part of them.
    """
    side, tasks = LARGEST_TILE_M, 4 * places.sparkSession.sparkContext.defaultParallelism
    sums = unreached.groupBy(tile(side).alias("b")).agg(*_sums())
    pairs = neighbours.join(sums, "b", "left").withColumn("sure", F.lit(0).cast("bigint"))
    while True:
        bounds = materialize(_bounds(pairs, F.col("all"), F.lit(True)) if side == LARGEST_TILE_M else _bounds(pairs, *_reach("a", "b", radius_m)), "bounds")
        least = bounds.agg(F.max("low")).first()[0]
        if least is None:
            return None
        # Tiles whose places all reach fewer than some other place are out.
        bounds = bounds.where(F.col("high") >= least)
        work = bounds.agg(F.sum("work")).first()[0]
        parents = bounds.select("a", "sure", F.explode_outer("edge").alias("b"))
        own = places.join(bounds.select("a"), tile(side) == F.col("a"))
        edges = unreached.join(parents.select("b").distinct(), tile(side) == F.col("b"))
        if work <= PAIRS_TO_COMPARE or side == SMALLEST_TILE_M:
            break
        side //= 4
        own = own.groupBy("a", tile(side).alias("own")).agg(F.count(F.lit(1)).alias("places"), *_box("a"))
        edges = edges.groupBy("b", tile(side).alias("part")).agg(*_sums(), *_box("b"))
        pairs = own.join(parents, "a").repartition(tasks, "b").join(edges.repartition(tasks, "b"), "b", "left").drop("a", "b")
        pairs = pairs.withColumnsRenamed({"own": "a", "part": "b"})
    # Places at one point reach the same, and residents at one point are reached together.
    own = own.groupBy("a", "point").agg(F.min(F.struct("place", "authority", "point")).alias("best"))
    edges = edges.groupBy("b", F.col("point").alias("there")).agg(F.sum("residents").alias("residents"))
    pairs = own.join(parents, "a").repartition(tasks, "b").join(edges.repartition(tasks, "b"), "b", "left")
    near = F.when(haversine_m(F.col("point"), F.col("there")) <= radius_m, F.col("residents"))
    gains = pairs.groupBy("best").agg((F.first("sure") + F.coalesce(F.sum(near), F.lit(0))).alias("gain"))
    return gains.orderBy(F.desc("gain"), "best.place").first()
