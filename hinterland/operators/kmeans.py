"""Standardisation, k-means and the Davies-Bouldin index as distributed aggregates.

Points are rows with an id and a feature vector (``array<double>``) in
model space. Every seeding round and every Lloyd round is one aggregate
over the points; only the k centres (per group) reach the driver. Models
are small immutable objects saved as Parquet.

Seeding is reproducible and independent of partitioning: round ``r`` gives
each point ``u = (h + 0.5) / 2^32``, with ``h`` the first 8 hex digits of
``md5("<seed>:<r>:<id>")``. The first centre has the least ``u``; each later
one the least ``-ln(u) / D²`` among points with ``D² > 0``, where ``D`` is
the distance to the nearest chosen centre. That draws points with
probability proportional to ``D²`` (k-means++, by exponential-clock
sampling), so a chosen vector or its copy is never drawn again.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hinterland.session import materialize

# Most groups fitted at once by the grouped fit; their centres travel with each round.
MAX_GROUPS = 100_000
# Most points that are compared with the centres at once.
POINTS_PER_BLOCK = 4096
# How far a centre may move before all points are compared again: in steps as long as its last one, at first,
# and at least this share of the longest step of any centre.
FIRST_REACH = 8.0
LEAST_SHARE = 0.3
# Comparing a point with one of its own candidates takes as long as this many comparisons in a whole block.
PAIR_COST = 5
# Distances are taken as equal within this share, so that rounding never settles a point.
ROUNDING = 1e-9

ALL = "__all__"


# Standardisation -----------------------------------------------------------------


@dataclass(frozen=True)
class Standardizer:
    """Means and sample deviations of features; a constant feature scales to 0."""

    features: tuple[str, ...]
    means: tuple[float, ...]
    scales: tuple[float, ...]

    def columns(self, source: dict[str, Column] | None = None) -> list[Column]:
        out = []
        for f, m, s in zip(self.features, self.means, self.scales):
            x = (source or {}).get(f, F.col(f"`{f}`")).cast("double")
            if s is None or s == 0 or m is None or math.isnan(s):
                out.append(F.when(x.isNotNull(), F.lit(0.0)))
            else:
                out.append((x - F.lit(m)) / F.lit(s))
        return out

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace each feature by its z-score; NULL stays NULL."""
        z = dict(zip(self.features, self.columns()))
        return df.withColumns({f: c.alias(f) for f, c in z.items()})

    def to_dict(self) -> dict:
        return {"features": list(self.features), "means": list(self.means), "scales": list(self.scales)}

    @staticmethod
    def from_dict(d: dict) -> "Standardizer":
        return Standardizer(tuple(d["features"]), tuple(d["means"]), tuple(d["scales"]))


def fit_standardizer(df: DataFrame, features: Sequence[str]) -> Standardizer:
    """Mean and sample standard deviation of each feature over its non-null values."""
    aggs = []
    for i, f in enumerate(features):
        x = F.col(f"`{f}`").cast("double")
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}")]
    row = df.agg(*aggs).collect()[0]
    means = tuple(row[f"m{i}"] for i in range(len(features)))
    scales = tuple(row[f"s{i}"] for i in range(len(features)))
    return Standardizer(tuple(features), means, tuple(0.0 if s is None else s for s in scales))


def identity_standardizer(features: Sequence[str]) -> Standardizer:
    return Standardizer(tuple(features), tuple(0.0 for _ in features), tuple(1.0 for _ in features))


def complete_rows(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Rows with no NULL feature."""
    cond = F.lit(True)
    for f in features:
        cond = cond & F.col(f"`{f}`").isNotNull()
    return df.where(cond)


# Vectors and distances -------------------------------------------------------------


def squared_distance(v: Column, c: Column) -> Column:
    """Squared Euclidean distance of two equal-length double arrays."""
    return F.aggregate(F.zip_with(v, c, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x)


def literal_vector(values: Sequence[float]) -> Column:
    return F.array(*[F.lit(float(v)) for v in values])


def literal_centres(centres: Sequence[Sequence[float]]) -> Column:
    """``array<struct<centroid_id, c>>`` with ids 1..k."""
    return F.array(
        *[F.struct(F.lit(i + 1).cast("bigint").alias("centroid_id"), literal_vector(c).alias("c")) for i, c in enumerate(centres)]
    )


def ranked_distances(v: Column, centres: Column) -> Column:
    """``array<struct<distance, centroid_id>>`` ascending by distance, then id."""
    d = F.transform(
        centres,
        lambda s: F.struct(F.sqrt(squared_distance(v, s["c"])).alias("distance"), s["centroid_id"].alias("centroid_id")),
    )
    return F.array_sort(d)


def _nearest_id(centres: Sequence[Sequence[float]]):
    """Function from a vector column to the id of the nearest centre, 1..k; NULL for a NULL vector."""
    array = np.array(centres, float)

    @F.arrow_udf("bigint")
    def nearest(v: pa.Array) -> pa.Array:
        known = v.drop_null()
        ids = np.zeros(len(v), np.int64)
        missing = v.is_null().to_numpy(zero_copy_only=False)
        if len(known):
            ids[~missing] = _nearest(known.flatten().to_numpy().reshape(len(known), -1).T, array)[0] + 1
        return pa.array(ids, mask=missing)

    return nearest


# Models ------------------------------------------------------------------------


@dataclass(frozen=True)
class KMeansModel:
    """Centres in model space (z-scores when standardised), ids 1..k."""

    standardizer: Standardizer
    centres: tuple[tuple[float, ...], ...]
    standardized: bool = True
    init: str = "kmeans++"
    seed: int = 0
    iterations: int = 0
    extra: dict = field(default_factory=dict)

    @property
    def features(self) -> tuple[str, ...]:
        return self.standardizer.features

    @property
    def k(self) -> int:
        return len(self.centres)

    def vector(self) -> Column:
        """The model-space vector of a row; NULL when any feature is NULL."""
        cols = self.standardizer.columns()
        any_null = F.lit(False)
        for f in self.features:
            any_null = any_null | F.col(f"`{f}`").isNull()
        return F.when(~any_null, F.array(*cols))

    def distances(self, v: Column | None = None) -> Column:
        """``array<struct<centroid_id, distance>>`` over all centres, nearest first, then id."""
        v = self.vector() if v is None else v
        ranked = ranked_distances(v, literal_centres(self.centres))
        return F.when(
            v.isNotNull(),
            F.transform(ranked, lambda s: F.struct(s["centroid_id"].alias("centroid_id"), s["distance"].alias("distance"))),
        )

    def predict(self, df: DataFrame, out: str = "CENTROID_ID", distances_col: str | None = None) -> DataFrame:
        """Add the nearest centre's id (ties to the lower id); NULL for a row with a NULL feature."""
        if not distances_col:
            return df.withColumn(out, _nearest_id(self.centres)(self.vector()))
        result = df.withColumn(distances_col, self.distances())
        return result.withColumn(out, F.col(f"`{distances_col}`")[0]["centroid_id"])

    # Persistence -----------------------------------------------------------------

    def to_rows(self) -> list[tuple]:
        meta = json.dumps(
            {
                "standardizer": self.standardizer.to_dict(),
                "standardized": self.standardized,
                "init": self.init,
                "seed": self.seed,
                "iterations": self.iterations,
                "extra": self.extra,
            }
        )
        return [(i + 1, [float(x) for x in c], meta) for i, c in enumerate(self.centres)]

    def save(self, spark: SparkSession, path: str) -> None:
        """Write (or replace) the model as Parquet at ``path``."""
        spark.createDataFrame(self.to_rows(), "centroid_id bigint, centre array<double>, meta string").coalesce(1).write.mode(
            "overwrite"
        ).parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> "KMeansModel":
        rows = sorted(spark.read.parquet(path).collect(), key=lambda r: r["centroid_id"])
        meta = json.loads(rows[0]["meta"])
        return KMeansModel(
            Standardizer.from_dict(meta["standardizer"]),
            tuple(tuple(r["centre"]) for r in rows),
            meta["standardized"],
            meta["init"],
            meta["seed"],
            meta["iterations"],
            meta.get("extra", {}),
        )


# Points ------------------------------------------------------------------------


def model_points(
    df: DataFrame,
    id_col: str,
    standardizer: Standardizer,
    group_col: str | None = None,
) -> DataFrame:
    """``_id``, ``_group`` and the model-space vector ``_v`` of rows without NULL features."""
    complete = complete_rows(df, standardizer.features)
    group = F.col(f"`{group_col}`").cast("string") if group_col else F.lit(ALL)
    return complete.select(
        F.col(f"`{id_col}`").cast("string").alias("_id"),
        group.alias("_group"),
        F.array(*standardizer.columns()).alias("_v"),
    )


def _uniform(seed: int, round_no: int) -> Column:
    """Reproducible uniform number in (0, 1) per point and round, from md5 of the id."""
    text = F.concat(F.lit(f"{seed}:{round_no}:"), F.col("_id"))
    h = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double")
    return (h + F.lit(0.5)) / F.lit(float(2**32))


def _per_group(values: dict, column: str = "_group") -> Column:
    """A CASE expression giving each group's value (for a handful of groups)."""
    expr = None
    for g, v in values.items():
        cond = F.col(column).isNull() if g is None else (F.col(column) == F.lit(g))
        expr = F.when(cond, F.lit(v)) if expr is None else expr.when(cond, F.lit(v))
    return expr


def _vectors_by_group(batch: pa.RecordBatch) -> Iterator[tuple[str | None, np.ndarray, np.ndarray]]:
    """For each group in a batch of points: its name, its rows' positions, and its vectors with a row per coordinate."""
    if not batch.num_rows:
        return
    vectors = batch.column("_v").flatten().to_numpy().reshape(batch.num_rows, -1)
    codes = batch.column("_group").dictionary_encode().indices.fill_null(-1).to_numpy()
    order = np.argsort(codes, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(codes[order])) + 1):
        yield batch.column("_group")[int(rows[0])].as_py(), rows, np.ascontiguousarray(vectors[rows].T)


def _squared_distances(vectors: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Squared distance of each point to one centre."""
    distance = np.zeros(vectors.shape[1])
    for x, c in zip(vectors, centre):
        apart = x - c
        apart *= apart
        distance += apart
    return distance


def _nearest(vectors: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each point's nearest centre (ties to the lower one) and its squared distance."""
    best, least = np.zeros(vectors.shape[1], np.int64), np.full(vectors.shape[1], np.inf)
    for i, centre in enumerate(centres):
        distance = _squared_distances(vectors, centre)
        best[distance < least] = i
        np.minimum(least, distance, out=least)
    return best, least


def _with_squared_distance(points: DataFrame, centres: dict) -> DataFrame:
    """Points of the groups in ``centres`` with ``_d2``, the squared distance to the nearest centre of their group."""
    arrays = {g: np.array(cs, float) for g, cs in centres.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group, rows, vectors in _vectors_by_group(batch):
                if group in arrays:
                    own = batch.take(pa.array(rows))
                    yield pa.RecordBatch.from_arrays([*own.columns, pa.array(_nearest(vectors, arrays[group])[1])], ["_id", "_group", "_v", "_d2"])

    return points.select("_id", "_group", "_v").mapInArrow(run, "_id string, _group string, _v array<double>, _d2 double")


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join points of one group to blocks: their vectors and hashes as bytes, one coordinate after the other."""
    for batch in batches:
        hashes = batch.column("_hash").to_numpy()
        for group, rows, vectors in _vectors_by_group(batch):
            starts = range(0, len(rows), POINTS_PER_BLOCK)
            columns = [
                pa.array([group] * len(starts), pa.string()),
                pa.array([vectors[:, at : at + POINTS_PER_BLOCK].tobytes() for at in starts], pa.binary()),
                pa.array([hashes[rows[at : at + POINTS_PER_BLOCK]].tobytes() for at in starts], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["_group", "_vectors", "_hashes"])


def seed_centres(
    points: DataFrame,
    k: int | dict,
    seed: int = 0,
    init: str = "kmeans++",
) -> dict:
    """Initial centres of each group: ``{group: [(id, vector), ...]}``.

    ``k`` is one number for every group or ``{group: k}``. ``kmeans++``
    draws by ``D²`` as described in the module, one aggregate per round for
    all groups together; ``random`` takes the ``k`` distinct vectors with the
    least ``u``. A group with fewer than ``k`` distinct vectors gets ``None``.
    """
    groups = [r["_group"] for r in points.select("_group").distinct().collect()]
    ks = {g: (k[g] if isinstance(k, dict) else k) for g in groups}
    if not groups:
        return {}
    if init == "random":
        ranked = (
            points.withColumn("_u", _uniform(seed, 1))
            .groupBy("_group", "_v")
            .agg(F.min(F.struct("_u", "_id")).alias("_m"))
        )
        # At most k rows per group survive; Spark limits each group before the shuffle.
        w = Window.partitionBy("_group").orderBy(F.col("_m"))
        top = (
            ranked.withColumn("_r", F.row_number().over(w))
            .where(F.col("_r") <= _per_group(ks))
            .collect()
        )
        out: dict = {}
        for r in top:
            out.setdefault(r["_group"], []).append((r["_r"], r["_m"]["_id"], list(r["_v"])))
        result = {}
        for g in groups:
            rows = sorted(out.get(g, []))
            result[g] = [(i, v) for _, i, v in rows] if len(rows) == ks[g] else None
        return result
    if init != "kmeans++":
        raise ValueError("init must be 'kmeans++' or 'random'")

    first = (
        points.withColumn("_u", _uniform(seed, 1))
        .groupBy("_group")
        .agg(F.min(F.struct("_u", "_id", "_v")).alias("_m"))
        .collect()
    )
    chosen = {r["_group"]: [(r["_m"]["_id"], list(r["_m"]["_v"]))] for r in first}
    for round_no in range(2, max(ks.values()) + 1):
        active = {g: [c for _, c in cs] for g, cs in chosen.items() if cs is not None and len(cs) < ks[g]}
        if not active:
            break
        scored = _with_squared_distance(points, active).where(F.col("_d2") > 0)
        key = -F.log(_uniform(seed, round_no)) / F.col("_d2")
        picks = {
            r["_group"]: r["_m"]
            for r in scored.groupBy("_group").agg(F.min(F.struct(key.alias("_key"), F.col("_id"), F.col("_v"))).alias("_m")).collect()
        }
        for g in active:
            if g in picks:
                chosen[g].append((picks[g]["_id"], list(picks[g]["_v"])))
            else:
                chosen[g] = None
    return chosen


class _Totals(NamedTuple):
    """Of each cluster of a group: its members, their hashes combined, and the sum of their vectors."""

    counts: np.ndarray
    members: np.ndarray
    sums: np.ndarray

    @staticmethod
    def of(vectors: np.ndarray, hashes: np.ndarray, nearest: np.ndarray, k: int) -> _Totals:
        members = np.zeros(k, np.int64)
        np.bitwise_xor.at(members, nearest, hashes)
        return _Totals(np.bincount(nearest, minlength=k), members, np.stack([np.bincount(nearest, x, k) for x in vectors], axis=1))

    def plus(self, other: _Totals) -> _Totals:
        return _Totals(self.counts + other.counts, self.members ^ other.members, self.sums + other.sums)


class _Open(NamedTuple):
    """Points with several centres that may be their nearest, and those pairs by point and centre."""

    vectors: np.ndarray
    hashes: np.ndarray
    point: np.ndarray
    centre: np.ndarray

    def nearest(self, centres: np.ndarray) -> np.ndarray:
        """Index of each point's nearest centre, ties to the lower one."""
        distance = np.zeros(len(self.point))
        for x, c in zip(self.vectors, centres.T):
            apart = x[self.point] - c[self.centre]
            apart *= apart
            distance += apart
        distance[np.isnan(distance)] = np.inf
        starts = np.flatnonzero(np.diff(self.point, prepend=-1))
        least = np.flatnonzero(distance == np.minimum.reduceat(distance, starts)[self.point])
        return self.centre[least[np.diff(self.point[least], prepend=-1) > 0]]


def _narrow(centres: dict, allowances: dict):
    """Split blocks of points into totals of settled points and the open points.

    A settled point keeps its nearest centre as long as no centre is further
    from where it is now than its allowance.
    """

    def run(blocks: Iterator[tuple]) -> Iterator[tuple]:
        settled: dict = {}
        for group, vectors, hashes in blocks:
            if group not in centres:
                continue
            own, allowance = centres[group], allowances[group][:, None]
            distances = np.stack([_squared_distances(vectors, centre) for centre in own])
            distances = np.sqrt(np.where(np.isnan(distances), np.inf, distances))
            near = distances * (1 - ROUNDING) - allowance <= (distances + allowance).min(axis=0)
            point, centre = np.nonzero(np.ascontiguousarray(near.T))
            is_open = near.sum(axis=0) > 1
            of_open = is_open[point]
            totals = _Totals.of(vectors[:, ~is_open], hashes[~is_open], centre[~of_open], len(own))
            settled[group] = settled[group].plus(totals) if group in settled else totals
            if of_open.any():
                number = np.cumsum(is_open) - 1
                yield group, _Open(vectors[:, is_open], hashes[is_open], number[point[of_open]], centre[of_open])
        yield from settled.items()

    return run


def _cluster_totals(centres: dict):
    """Per task and group: the totals of its clusters, and how many distances were compared for them."""

    def run(parts: Iterator[tuple]) -> Iterator[tuple]:
        found: dict = {}
        for group, part in parts:
            if group in centres:
                totals, compared = part, 0
                if isinstance(part, _Open):
                    own = centres[group]
                    totals, compared = _Totals.of(part.vectors, part.hashes, part.nearest(own), len(own)), len(part.point)
                before = found.get(group)
                found[group] = (before[0].plus(totals), before[1] + compared) if before else (totals, compared)
        yield from found.items()

    return run


def lloyd(points: DataFrame, centres: dict, max_iter: int | None = None) -> tuple[dict, int]:
    """Lloyd rounds from ``{group: [vector, ...]}``; returns final centres and rounds run.

    Each round assigns points to the nearest centre (ties to the lower id)
    and averages per group and cluster in one aggregate. An empty cluster
    keeps its centre. A group is finished, and leaves the rounds, when its
    clusters have the same members as in an earlier round. Reaching
    ``max_iter`` before that is an error.

    Late rounds move centres by little, so few points can change their
    centre. The others are summed once. All points are compared again when a
    centre has left its allowance, or when the rounds since then have cost as
    much; allowances grow in the first case and shrink in the second. Points
    are packed to blocks once, since many rounds read them.
    """
    current = {g: np.array(cs, float) for g, cs in centres.items() if cs}
    live, seen, rounds = set(current), {g: set() for g in current}, 0
    if not live:
        return {}, 0
    tasks = min(points.sparkSession.sparkContext.defaultParallelism, points.count() // POINTS_PER_BLOCK + 1)
    hashed = points.select("_group", "_v", F.xxhash64("_id").alias("_hash"))
    packed = hashed.mapInArrow(_pack, "_group string, _vectors binary, _hashes binary").repartition(tasks)
    dim = len(next(iter(current.values()))[0])
    blocks = packed.rdd.map(
        lambda r: (r[0], np.frombuffer(r[1], np.float64).reshape(dim, -1), np.frombuffer(r[2], np.int64))
    ).persist(StorageLevel.MEMORY_AND_DISK)
    parts, start, allowances = None, {}, {}
    moved = {g: np.zeros(len(cs)) for g, cs in current.items()}
    reach, compared, everything = FIRST_REACH, 0, 0
    try:
        while live:
            if rounds == max_iter:
                raise RuntimeError(f"k-means has not converged after {max_iter} rounds")
            rounds += 1
            costly = compared * PAIR_COST > everything
            if parts is None or costly or any(not (np.linalg.norm(current[g] - start[g], axis=1) <= allowances[g]).all() for g in live):
                if parts is not None:
                    parts.unpersist()
                    reach = max(reach / 2, 1.0) if costly else reach * 2
                start = {g: current[g].copy() for g in live}
                allowances = {g: np.nan_to_num(reach * np.maximum(moved[g], moved[g].max() * LEAST_SHARE)) for g in live}
                parts = blocks.mapPartitions(_narrow(start, allowances)).persist(StorageLevel.MEMORY_AND_DISK)
                compared = 0
            # A row for each task and group, with as many vectors as the centres that each round sends out.
            merged: dict = {}
            for group, (totals, pairs) in parts.mapPartitions(_cluster_totals({g: current[g].copy() for g in live})).collect():
                merged[group] = merged[group].plus(totals) if group in merged else totals
                compared += pairs
            everything = sum(int(t.counts.sum()) * len(t.counts) for t in merged.values())
            for g in list(live):
                counts, members, sums = merged[g]
                filled = counts > 0
                means = current[g].copy()
                means[filled] = sums[filled] / counts[filled, None]
                moved[g], current[g] = np.linalg.norm(means - current[g], axis=1), means
                state = counts.tobytes() + members.tobytes()
                if state in seen[g]:
                    live.remove(g)
                seen[g].add(state)
    finally:
        if parts is not None:
            parts.unpersist()
        blocks.unpersist()
    return {g: cs.tolist() for g, cs in current.items()}, rounds


def fit_kmeans(
    df: DataFrame,
    id_col: str,
    features: Sequence[str],
    k: int = 10,
    standardize: bool = True,
    init: str = "kmeans++",
    seed: int = 0,
    max_iter: int | None = None,
) -> KMeansModel:
    """Fit k-means on the rows without NULL features; raise if fewer than k distinct vectors."""
    complete = complete_rows(df, features)
    std = fit_standardizer(complete, features) if standardize else identity_standardizer(features)
    points = model_points(complete, id_col, std).persist()
    try:
        s = _parallel_seeds(points, k, seed) if init == "parallel" else seed_centres(points, k, seed, init).get(ALL)
        if s is None:
            raise ValueError(f"fewer than {k} distinct feature vectors")
        centres, rounds = lloyd(points, {ALL: [v for _, v in s]}, max_iter)
    finally:
        points.unpersist()
    return KMeansModel(std, tuple(tuple(c) for c in centres[ALL]), standardize, init, seed, rounds, {"seed_ids": [i for i, _ in s]})


def _parallel_seeds(points: DataFrame, k: int, seed: int) -> list[tuple[None, list[float]]] | None:
    """``k`` seeds by MLlib's k-means||, or None with fewer than ``k`` distinct vectors.

    k-means++ needs one pass per centre; k-means|| takes a few oversampling
    passes for any ``k``. The seeds come after one Lloyd round and depend on
    partitioning, unlike the hash-drawn ones. They are no points, so they
    have no ids.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    if points.select("_v").distinct().limit(k).count() < k:
        return None
    vectors = points.select(array_to_vector("_v").alias("features"))
    fitted = KMeans(k=k, initMode="k-means||", seed=seed, maxIter=1).fit(vectors)
    seeds = [[float(x) for x in c] for c in fitted.clusterCenters()]
    if len(seeds) < k:
        seeds = _vectors_around(points, seeds, k)
    return [(None, seed) for seed in seeds]


def _vectors_around(points: DataFrame, centres: list[list[float]], k: int) -> list[list[float]]:
    """``k`` distinct vectors of ``points``: the one nearest to each centre, then those furthest from all centres.

    MLlib may draw fewer than ``k`` candidates, mostly when there are few
    distinct vectors.
    """
    vectors = points.select("_v").distinct().withColumn("_cs", literal_centres(centres))
    distances = F.transform("_cs", lambda s: F.struct(squared_distance(F.col("_v"), s["c"]).alias("d"), s["centroid_id"].alias("id")))
    scored = vectors.select("_v", F.array_min(distances).alias("_near"))
    nearest = scored.groupBy("_near.id").agg(F.min(F.struct("_near.d", "_v")).alias("_first")).collect()
    chosen = [list(r["_first"]["_v"]) for r in nearest]
    furthest = scored.orderBy(F.desc("_near.d"), "_v").limit(k).collect()
    others = [list(r["_v"]) for r in furthest if list(r["_v"]) not in chosen]
    return chosen + others[: k - len(chosen)]


def fit_kmeans_by_group(
    df: DataFrame,
    id_col: str,
    group_col: str,
    features: Sequence[str],
    k: int = 10,
    init: str = "kmeans++",
    seed: int = 0,
    max_iter: int | None = None,
) -> dict:
    """One standardised k-means per group, all groups fitted by the same aggregates.

    Returns ``{group: KMeansModel or None}``; ``None`` when the group has
    fewer than ``k`` distinct vectors. Each group is standardised with its
    own statistics.
    """
    complete = complete_rows(df, features)
    aggs = []
    for i, f in enumerate(features):
        x = F.col(f"`{f}`").cast("double")
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}")]
    stats = complete.groupBy(F.col(f"`{group_col}`").cast("string").alias("_group")).agg(*aggs).collect()
    if len(stats) > MAX_GROUPS:
        raise ValueError(f"more than {MAX_GROUPS} groups")
    stds = {
        r["_group"]: Standardizer(
            tuple(features),
            tuple(r[f"m{i}"] for i in range(len(features))),
            tuple(0.0 if r[f"s{i}"] is None else r[f"s{i}"] for i in range(len(features))),
        )
        for r in stats
    }
    # Per-group z-scores from a small broadcast table of the statistics.
    spark = df.sparkSession
    stat_rows = [(g, list(s.means), list(s.scales)) for g, s in stds.items()]
    stat_df = spark.createDataFrame(stat_rows, "_group string, _means array<double>, _scales array<double>")
    keyed = complete.select(
        F.col(f"`{id_col}`").cast("string").alias("_id"),
        F.col(f"`{group_col}`").cast("string").alias("_group"),
        F.array(*[F.col(f"`{f}`").cast("double") for f in features]).alias("_x"),
    )
    joined = keyed.join(F.broadcast(stat_df), keyed["_group"].eqNullSafe(stat_df["_group"]), "inner").drop(stat_df["_group"])
    z = F.zip_with(
        F.zip_with(F.col("_x"), F.col("_means"), lambda x, m: F.struct(x.alias("x"), m.alias("m"))),
        F.col("_scales"),
        lambda xm, s: F.when((s == 0) | s.isNull(), F.lit(0.0)).otherwise((xm["x"] - xm["m"]) / s),
    )
    points = joined.select("_id", "_group", z.alias("_v")).persist()
    try:
        seeds = seed_centres(points, k, seed, init)
        ok = {g: [v for _, v in s] for g, s in seeds.items() if s is not None}
        centres, rounds = lloyd(points, ok, max_iter) if ok else ({}, 0)
    finally:
        points.unpersist()
    return {
        g: (KMeansModel(stds[g], tuple(tuple(c) for c in centres[g]), True, init, seed, rounds) if g in centres else None)
        for g in stds
    }


# Scores ------------------------------------------------------------------------


def assignment_stats(model: KMeansModel, df: DataFrame) -> dict[int, tuple[int, float, float]]:
    """Per cluster: members, mean distance to the centre, summed squared distance."""
    points = complete_rows(df, model.features).select(F.lit(ALL).alias("_group"), F.array(*model.standardizer.columns()).alias("_v"))
    return grouped_assignment_stats(points, {ALL: model.centres}).get(ALL, {})


def davies_bouldin_from_stats(model: KMeansModel, stats: dict) -> float | None:
    """Mean over non-empty clusters of the worst ``(s_i + s_j) / d(c_i, c_j)``."""
    ids = sorted(stats)
    if len(ids) < 2:
        return None
    c = np.array(model.centres)
    worst = []
    for i in ids:
        best = None
        for j in ids:
            if j == i:
                continue
            d = float(np.linalg.norm(c[i - 1] - c[j - 1]))
            if d == 0:
                continue
            r = (stats[i][1] + stats[j][1]) / d
            best = r if best is None else max(best, r)
        if best is not None:
            worst.append(best)
    return float(np.mean(worst)) if worst else None


def davies_bouldin(model: KMeansModel, df: DataFrame) -> tuple[int, float | None]:
    """``(non-empty clusters, Davies-Bouldin index)`` of the model on ``df``; lower is better."""
    stats = assignment_stats(model, df)
    return len(stats), davies_bouldin_from_stats(model, stats)


def grouped_assignment_stats(points: DataFrame, centres: dict) -> dict:
    """Per group and cluster: members, mean distance, summed squared distance (one aggregate)."""
    arrays = {g: np.array(cs, float) for g, cs in centres.items()}
    kinds = [("_group", pa.string()), ("cid", pa.int64()), ("n", pa.int64()), ("s", pa.float64()), ("sse", pa.float64())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for group, _, vectors in _vectors_by_group(batch):
                if group in arrays:
                    nearest, squared = _nearest(vectors, arrays[group])
                    figures = np.bincount(nearest), np.bincount(nearest, np.sqrt(squared)), np.bincount(nearest, squared)
                    rows += [(group, i + 1, *(f[i] for f in figures)) for i in np.flatnonzero(figures[0]).tolist()]
            yield pa.RecordBatch.from_pylist([dict(zip([name for name, _ in kinds], row)) for row in rows], pa.schema(kinds))

    parts = points.select("_group", "_v").mapInArrow(run, "_group string, cid long, n long, s double, sse double")
    rows = parts.groupBy("_group", "cid").agg(F.sum("n").alias("n"), (F.sum("s") / F.sum("n")).alias("s"), F.sum("sse").alias("sse")).collect()
    out: dict = {}
    for r in rows:
        out.setdefault(r["_group"], {})[r["cid"]] = (r["n"], r["s"], r["sse"])
    return out


def fit_kmeans_many(
    df: DataFrame,
    id_col: str,
    features: Sequence[str],
    configs: Sequence[tuple[int, bool, str]],
    seed: int = 0,
    max_iter: int | None = None,
) -> list[tuple[KMeansModel | None, dict]]:
    """Fit several ``(k, standardize, init)`` configurations in the same rounds.

    The points are copied once per configuration (in that configuration's
    model space) and each seeding or Lloyd round is one aggregate over all
    copies, grouped by configuration. Returns ``(model, stats)`` per
    configuration, where ``stats`` is :func:`assignment_stats` of the final
    centres; ``model`` is ``None`` if there are fewer than k distinct vectors.
    """
    complete = complete_rows(df, features)
    fitted = fit_standardizer(complete, features) if any(c[1] for c in configs) else None
    stds = [fitted if c[1] else identity_standardizer(features) for c in configs]
    # One copy of each row per configuration, made by a single explode and
    # stored, so every round plans against a plain scan.
    copies = F.explode(
        F.array(*[F.struct(F.lit(str(i)).alias("g"), F.array(*std.columns()).alias("v")) for i, std in enumerate(stds)])
    )
    exploded = complete.select(F.col(f"`{id_col}`").cast("string").alias("_id"), copies.alias("_c")).select(
        "_id", F.col("_c")["g"].alias("_group"), F.col("_c")["v"].alias("_v")
    )
    points = materialize(exploded, "kmeans_points").persist()
    try:
        seeds: dict = {}
        for init in sorted({c[2] for c in configs}):
            groups = [str(i) for i, c in enumerate(configs) if c[2] == init]
            ks = {str(i): c[0] for i, c in enumerate(configs) if c[2] == init}
            seeds.update(seed_centres(points.where(F.col("_group").isin(groups)), ks, seed, init))
        start = {g: [v for _, v in s] for g, s in seeds.items() if s}
        centres, rounds = lloyd(points, start, max_iter) if start else ({}, 0)
        stats = grouped_assignment_stats(points, centres) if centres else {}
    finally:
        points.unpersist()
    out = []
    for i, (k, standardize, init) in enumerate(configs):
        g = str(i)
        if g not in centres:
            out.append((None, {}))
            continue
        model = KMeansModel(stds[i], tuple(tuple(c) for c in centres[g]), standardize, init, seed, rounds)
        out.append((model, stats.get(g, {})))
    return out
