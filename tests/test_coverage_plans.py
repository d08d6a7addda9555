"""Coverage reports read the long census table once."""

import pytest

from hinterland.plans import catchments, geography


@pytest.mark.parametrize(
    "job",
    [
        geography.area_site_reach,
        geography.uncovered_areas,
        geography.uncovered_population_by_authority,
        catchments.approx_reached_area_count,
    ],
)
def test_one_scan_of_the_census_counts(spark, data_dir, job):
    plan = job(spark, str(data_dir / "sf0.001"))._jdf.queryExecution().optimizedPlan()
    leaves = plan.collectLeaves()
    outputs = [leaves.apply(i).output().mkString(",") for i in range(leaves.size())]
    assert sum("category_code" in columns for columns in outputs) == 1
