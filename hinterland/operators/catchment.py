"""Catchment aggregation: per-site sums and ratios over the areas in range.

An area counts in full for every site within the radius. Features are sums
over a site's pairs or ratios of such sums, never means of ratios. The
aggregation is a hash aggregate with map-side partial sums, so the pairs
are never materialised or shuffled whole.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hinterland import census
from hinterland.functions.geo import make_point
from hinterland.operators.spatial import DEFAULT_ROWS_PER_TASK, within_distance_join


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def site_points(sites: DataFrame, key: str = "store_id", lon: str = "longitude", lat: str = "latitude") -> DataFrame:
    """``(key, point)`` of sites with both coordinates."""
    return sites.where(_c(lon).isNotNull() & _c(lat).isNotNull()).select(
        _c(key).alias("_site"), make_point(lon, lat).alias("_site_point")
    )


def catchment_pairs(
    sites: DataFrame,
    areas: DataFrame,
    radius_m: float = census.CATCHMENT_RADIUS_M,
    site_key: str = "store_id",
    site_lon: str = "longitude",
    site_lat: str = "latitude",
    area_key: str = census.AREA_KEY,
    area_point: str = census.CENTROID,
    rows_per_task: int = DEFAULT_ROWS_PER_TASK,
    density: DataFrame | None = None,
) -> DataFrame:
    """Site-area pairs within ``radius_m``: ``_site``, the area columns, ``distance_m``.

    ``density`` is an optional cheaper table holding (at least) every area
    point, used only to find crowded cells; see :func:`within_distance_join`.
    """
    pts = site_points(sites, site_key, site_lon, site_lat)
    return within_distance_join(
        pts, areas, radius_m, "_site_point", area_point, area_key, "distance_m", rows_per_task, density
    )


def catchment_aggregate(
    pairs: DataFrame,
    sums: Mapping[str, Column],
    finals: Mapping[str, Column],
    group: Sequence[str] = ("_site",),
) -> DataFrame:
    """Group pairs by site: first the named ``sums`` (aggregate expressions), then
    ``finals`` computed from those sums (ratios and the like).

    A site with no pair has no row.
    """
    agg = pairs.groupBy(*group).agg(*[expr.alias(name) for name, expr in sums.items()])
    return agg.select(*group, *[expr.alias(name) for name, expr in finals.items()])


def _pop(a: str = "TS001Code_1", b: str = "TS001Code_2") -> Column:
    return _c(a) + _c(b)


def feature_sums() -> dict[str, Column]:
    """Aggregate expressions behind the twelve features."""
    sums: dict[str, Column] = {
        "_n": F.count(_c(census.AREA_KEY)),
        "_pop": F.sum(_pop()),
        "_comm": F.sum(_c("TS001Code_2")),
        "_total": F.sum(_c(census.AGE_TOTAL)),
        "_hect": F.sum(_c(census.LAND_HECTARES)),
        "_occ": F.sum(_c("TS044Code_1") + _c("TS044Code_2")),
    }
    for i, band in enumerate(census.AGE_BANDS):
        sums[f"_b{i}"] = F.sum(_c(band))
    return sums


def _band(name: str) -> Column:
    return F.col(f"_b{census.AGE_BANDS.index(name)}")


def _age_share(bands: list[str], corrected: bool) -> Column:
    """Share of the bands in the age total.

    As written, only the last band is divided and the others are added as
    head counts; ``corrected`` divides the whole sum.
    """
    total = F.col("_total")
    cols = [_band(b) for b in bands]
    if corrected or len(cols) == 1:
        s = cols[0]
        for c in cols[1:]:
            s = s + c
        return ratio(s, total)
    head = cols[0].cast("double")
    for c in cols[1:-1]:
        head = head + c
    return head + ratio(cols[-1], total)


def feature_finals(corrected: bool = False) -> dict[str, Column]:
    """The twelve features computed from :func:`feature_sums`."""
    return {
        "k10_OAs": F.col("_n"),
        "K10Totalpop": F.col("_pop"),
        "K10PercComm": ratio(F.col("_comm"), F.col("_pop")),
        "K10NumPerHect": ratio(F.col("_total"), F.col("_hect")),
        "K10Perc0_4": _age_share(census.band_columns(0, 4), corrected),
        "K10Percc5_14": _age_share(census.band_columns(5, 14), corrected),
        "K10Percc25_44": _age_share(census.band_columns(25, 44), corrected),
        "K10Percc45_64": _age_share(census.band_columns(45, 64), corrected),
        "K10Percc65_84": _age_share(census.band_columns(65, 84), corrected),
        "K10PercOver85": _age_share(census.band_columns(85, 200), corrected),
        "K10L1to6Occ": F.col("_occ"),
        "K101to6prop": ratio(F.col("_occ"), F.col("_pop")),
    }


def catchment_profile(
    sites: DataFrame,
    areas: DataFrame,
    radius_m: float = census.CATCHMENT_RADIUS_M,
    corrected: bool = False,
    site_key: str = "store_id",
    rows_per_task: int = DEFAULT_ROWS_PER_TASK,
    order: bool = True,
    density: DataFrame | None = None,
) -> DataFrame:
    """``Store`` and the twelve catchment features, by population descending.

    ``areas`` is the attached area table (counts, ages, hectares, centroid).
    """
    pairs = catchment_pairs(sites, areas, radius_m, site_key=site_key, rows_per_task=rows_per_task, density=density)
    out = catchment_aggregate(pairs, feature_sums(), feature_finals(corrected))
    out = out.withColumnRenamed("_site", "Store").select("Store", *census.FEATURES)
    if order:
        out = out.orderBy(F.desc_nulls_last("K10Totalpop"), F.asc("Store"))
    return out


def multi_radius_pairs(pairs: DataFrame, radii: Sequence[float], distance_col: str = "distance_m") -> DataFrame:
    """Copy each pair once per radius it falls within, with ``radius_m``.

    Run the distance join once at the largest radius, then group by site and
    radius; no second join is needed.
    """
    arr = F.array(*[F.lit(int(r)).cast("bigint") for r in sorted(radii)])
    return pairs.withColumn(
        "radius_m", F.explode(F.filter(arr, lambda r: F.col(distance_col) <= r))
    )
