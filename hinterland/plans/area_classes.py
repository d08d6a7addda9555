"""Area classification: census areas grouped by their residents and homes.

Nine shares and densities describe each area. They are compressed with the
inverse hyperbolic sine and scaled to 0..1, as official area classifications
do, so that no variable with a long tail decides the classes alone.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hinterland import census
from hinterland.operators.catchment import ratio
from hinterland.operators.kmeans import assignment_stats, fit_kmeans
from hinterland.plans.common import Inputs, pop_expr, workspace_for
from hinterland.sources.workspace import Workspace


def _residents_aged(first: int, last: int) -> Column:
    return reduce(add, [F.col(f"`{c}`") for c in census.band_columns(first, last)])


def area_variables() -> dict[str, Column]:
    """The nine variables of an area; a missing part or a zero denominator gives NULL."""
    everyone = F.col(f"`{census.AGE_TOTAL}`")
    return {
        "PercComm": ratio(F.col("TS001Code_2"), pop_expr()),
        "NumPerHect": ratio(everyone, F.col(census.LAND_HECTARES)),
        "Perc0_4": ratio(_residents_aged(0, 4), everyone),
        "Perc5_14": ratio(_residents_aged(5, 14), everyone),
        "Perc25_44": ratio(_residents_aged(25, 44), everyone),
        "Perc45_64": ratio(_residents_aged(45, 64), everyone),
        "Perc65_84": ratio(_residents_aged(65, 84), everyone),
        "PercOver85": ratio(_residents_aged(85, 200), everyone),
        "PropDetachedSemi": ratio(F.col("TS044Code_1") + F.col("TS044Code_2"), pop_expr()),
    }


def scale_to_range(rows: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` scaled to 0..1 over all rows; a constant column becomes 0 and NULL stays NULL."""
    bounds = rows.agg(*[f(c).alias(f"{f.__name__}_{c}") for c in columns for f in (F.min, F.max)]).first()

    def scaled(name: str) -> Column:
        low, high = bounds[f"min_{name}"], bounds[f"max_{name}"]
        if low is None or low == high:
            return F.col(name) * 0.0
        return (F.col(name) - F.lit(low)) / F.lit(high - low)

    return rows.withColumns({c: scaled(c) for c in columns})


def standardised_areas(spark: SparkSession, base_dir: str, ws: Workspace) -> DataFrame:
    """The nine standardised variables of every area, written to the workspace."""
    variables = {name: F.asinh(value) for name, value in area_variables().items()}
    areas = Inputs(spark, base_dir).areas.select(census.AREA_KEY, *[v.alias(n) for n, v in variables.items()])
    compressed = ws.save(areas, "area_variables")
    return ws.save(scale_to_range(compressed, list(variables)), "area_variables_scaled")


def classify_census_areas(
    spark: SparkSession, base_dir: str, workspace: Workspace | None = None, k: int = 10, seed: int = 42
) -> DataFrame:
    """The class of every area with its standardised variables; areas with a NULL variable have no class.

    Saves the model and writes the table ``area_classes``.
    """
    ws = workspace_for(spark, workspace, "classes")
    areas = standardised_areas(spark, base_dir, ws)
    model = fit_kmeans(areas, census.AREA_KEY, list(area_variables()), k=k, standardize=False, seed=seed)
    model.save(spark, ws.path("models", "area_classes"))
    classes = model.predict(areas, "area_class").select(*areas.columns, "area_class")
    return ws.save(classes, "area_classes")


def kmeans_parallel_seeding(
    spark: SparkSession, base_dir: str, workspace: Workspace | None = None, k: int = 100, seed: int = 42
) -> DataFrame:
    """A fine area classification: ``k`` classes seeded by k-means||, one row per centre with its size.

    Saves the model. Areas with a NULL variable take no part; fewer than
    ``k`` distinct areas are an error.
    """
    ws = workspace_for(spark, workspace, "fine_classes")
    areas = standardised_areas(spark, base_dir, ws)
    variables = list(area_variables())
    model = fit_kmeans(areas, census.AREA_KEY, variables, k=k, standardize=False, init="parallel", seed=seed)
    model.save(spark, ws.path("models", "fine_area_classes"))
    sizes = assignment_stats(model, areas)
    rows = [(i, list(c), sizes[i][0] if i in sizes else 0) for i, c in enumerate(model.centres, 1)]
    return spark.createDataFrame(rows, "centroid_id bigint, centre array<double>, n_areas bigint")
