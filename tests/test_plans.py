"""Physical plans: broadcast place joins, no Python in the hot path, pruned scans, per-task limits."""

from __future__ import annotations

from geocyte.plans import cytometry_jobs, photo_jobs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_locality_counts_plan(spark, folder):
    plan = plan_of(photo_jobs.photos_per_locality(spark, folder))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    # Only the two photo columns the count needs are read.
    assert "ReadSchema: struct<place_id:string,accuracy:int>" in plan


def test_tag_report_limits_each_task(spark, folder):
    plan = plan_of(photo_jobs.top_localities_with_tags(spark, folder))
    assert "WindowGroupLimit" in plan
    assert "EvalPython" not in plan
    # The top list is worked out first and kept, so only the tag counts read the photos here.
    assert plan.count("photos.parquet") == 1


def test_cell_jobs_stay_in_the_jvm(spark, folder):
    for job in (cytometry_jobs.assign_clusters, cytometry_jobs.rank_researchers,
                cytometry_jobs.classify_cells, cytometry_jobs.measurement_rejects):
        plan = plan_of(job(spark, folder))
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_trimming_reads_the_cells_once(spark, folder):
    # The assigned cells are kept for the run, so the result no longer reads the table.
    for job in (cytometry_jobs.trim_outliers, cytometry_jobs.trimmed_cells):
        plan = plan_of(job(spark, folder))
        assert "measurements.parquet" not in plan and "ExistingRDD" in plan
