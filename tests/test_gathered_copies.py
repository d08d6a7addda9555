"""Long tables are grouped by tasks of bounded size, on rows made up for the test."""

from hinterland.operators import quality
from hinterland.plans import census_jobs


def test_tasks_grow_in_number_and_hold_all_copies(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(quality, "ROWS_PER_TASK", 100)
    rows = spark.range(6000).selectExpr(
        "'TS001' as topic", "concat('E', id % 3000) as output_areas_code", "concat('E', id % 3000) as output_areas",
        "1L as category_code", "'text' as category", "if(id % 3000 = 0, null, 7L) as observation",
    )
    rows.coalesce(1).write.parquet(str(tmp_path / "area_counts.parquet"))
    stored = spark.read.parquet(str(tmp_path / "area_counts.parquet"))
    gathered = quality.gather_copies(stored, *stored.columns)
    assert gathered.rdd.getNumPartitions() >= 60
    assert max(gathered.rdd.glom().map(len).collect()) < 400
    assert census_jobs.dedupe_census_counts(spark, str(tmp_path)).count() == 3000
    assert [tuple(r) for r in census_jobs.census_topic_coverage(spark, str(tmp_path)).collect()] == [("TS001", 3000, 6000, 1, 2, 3000)]
    reasons = census_jobs.quarantine_census_rows(spark, str(tmp_path)).groupBy("reason").count().collect()
    assert {r["reason"]: r["count"] for r in reasons} == {None: 2999, "repeat": 2999, "null_observation": 2}
