"""Every non-iterative cytometry job equals its reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from geocyte.plans import cytometry_jobs as cj
from geocyte.plans import cytometry_sql as cs
from tests.compare import rows_equal

CASES = {
    "valid_measurements": (cj.valid_measurements, cs.VALID_MEASUREMENTS_SQL),
    "measurement_intake": (cj.measurement_intake, cs.MEASUREMENT_INTAKE_SQL),
    "experiment_intake": (cj.experiment_intake, cs.EXPERIMENT_INTAKE_SQL),
    "sample_researchers": (cj.sample_researchers, cs.SAMPLE_RESEARCHERS_SQL),
    "measurements_per_sample": (cj.measurements_per_sample, cs.MEASUREMENTS_PER_SAMPLE_SQL),
    "researcher_sample_counts": (cj.researcher_sample_counts, cs.RESEARCHER_SAMPLE_COUNTS_SQL),
    "measurements_per_researcher": (cj.measurements_per_researcher, cs.MEASUREMENTS_PER_RESEARCHER_SQL),
    "rank_researchers": (cj.rank_researchers, cs.RANK_RESEARCHERS_SQL),
    "researcher_counts_text": (cj.researcher_counts_text, cs.RESEARCHER_COUNTS_TEXT_SQL),
    "measurement_rejects": (cj.measurement_rejects, cs.MEASUREMENT_REJECTS_SQL),
    "marker_features": (cj.marker_features, cs.MARKER_FEATURES_SQL),
    "assign_clusters": (cj.assign_clusters, cs.ASSIGN_CLUSTERS_SQL),
    "cluster_sizes": (cj.cluster_sizes, cs.CLUSTER_SIZES_SQL),
    "cluster_means": (cj.cluster_means, cs.CLUSTER_MEANS_SQL),
    "cluster_summary": (cj.cluster_summary, cs.CLUSTER_SUMMARY_SQL),
    "classify_cells": (cj.classify_cells, cs.CLASSIFY_CELLS_SQL),
    "sample_cluster_composition": (cj.sample_cluster_composition, cs.SAMPLE_CLUSTER_COMPOSITION_SQL),
    "cluster_model_intake": (cj.cluster_model_intake, cs.CLUSTER_MODEL_INTAKE_SQL),
    "attach_trim_quota": (cj.attach_trim_quota, cs.ATTACH_TRIM_QUOTA_SQL),
    "trim_outliers": (cj.trim_outliers, cs.TRIM_OUTLIERS_SQL),
    "trimmed_cells": (cj.trimmed_cells, cs.TRIMMED_CELLS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_cytometry_job_matches_sql(spark, any_duck, any_folder, name):
    job, sql = CASES[name]
    ok, detail = rows_equal(job(spark, any_folder), any_duck, sql)
    assert ok, detail


@pytest.mark.parametrize("name", ["trimmed_cells", "trim_outliers"])
def test_trimming_at_larger_scale(spark, name):
    # Here each cluster is trimmed in part, so the cut itself is checked.
    import duckdb

    from geocyte.operators import trimming as tr
    from tests.conftest import TABLES, data_folder

    folder = data_folder("sf0.1")
    con = duckdb.connect()
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    quota = cj.attach_trim_quota(spark, folder)
    job = tr.trimmed_cells if name == "trimmed_cells" else tr.trim_outliers
    sql = cs.TRIMMED_CELLS_SQL if name == "trimmed_cells" else cs.TRIM_OUTLIERS_SQL
    ok, detail = rows_equal(job(quota, 3), con, sql)
    assert ok, detail
