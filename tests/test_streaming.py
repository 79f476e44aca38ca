"""Streaming jobs end equal to their batch counterparts and survive a rerun."""

from __future__ import annotations

import pytest

from geocyte.plans import cytometry_sql as cs
from geocyte.plans import photo_sql as ps
from geocyte.streaming import jobs
from tests.compare import rows_equal

CASES = {
    "photos_per_locality_stream": ps.PHOTOS_PER_LOCALITY_SQL,
    "locality_tag_counts_stream": ps.LOCALITY_TAG_COUNTS_SQL,
    "top_localities_with_tags_stream": ps.TOP_LOCALITIES_WITH_TAGS_SQL,
    "researcher_counts_stream": cs.MEASUREMENTS_PER_RESEARCHER_SQL,
    "classify_cells_stream": cs.CLASSIFY_CELLS_SQL,
    "marker_means_per_cluster_stream": cs.MARKER_MEANS_PER_CLUSTER_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_matches_batch_sql_and_rerun_adds_nothing(spark, any_duck, any_folder, name):
    job = jobs.STREAM_JOBS[name]
    ok, detail = rows_equal(job(spark, any_folder), any_duck, CASES[name])
    assert ok, detail
    # A second run over the same checkpoint finds no new input: nothing is counted twice.
    ok, detail = rows_equal(job(spark, any_folder), any_duck, CASES[name])
    assert ok, detail


def test_stream_picks_up_new_files_once(spark, folder):
    import os
    import shutil
    import tempfile

    from pyspark.sql import functions as F

    from geocyte.plans import photo_jobs

    work = tempfile.mkdtemp(prefix="geocyte-stream-")
    shutil.copy(os.path.join(folder, "places.parquet"), os.path.join(work, "places.parquet"))
    os.makedirs(os.path.join(work, "photos.parquet"))
    shutil.copy(os.path.join(folder, "photos.parquet"), os.path.join(work, "photos.parquet", "part-0.parquet"))
    once = {r["locality_key"]: r["n_photos"] for r in photo_jobs.photos_per_locality(spark, folder).collect()}
    first = {r["locality_key"]: r["n_photos"] for r in jobs.photos_per_locality_stream(spark, work).collect()}
    assert first == once
    # A second export file arrives (the same rows again): every count doubles, once.
    shutil.copy(os.path.join(folder, "photos.parquet"), os.path.join(work, "photos.parquet", "part-1.parquet"))
    second = jobs.photos_per_locality_stream(spark, work)
    assert {r["locality_key"]: r["n_photos"] for r in second.collect()} == {k: 2 * v for k, v in once.items()}
    third = jobs.photos_per_locality_stream(spark, work).agg(F.sum("n_photos")).first()[0]
    assert third == 2 * sum(once.values())


def test_stream_starts_afresh_when_its_table_is_replaced(spark, folder, tmp_path):
    from geocyte.plans import photo_jobs
    from geocyte.sources.tables import load

    photos = load(spark, folder, "photos")
    load(spark, folder, "places").write.parquet(f"{tmp_path}/places.parquet")
    for part in (photos, photos.where("owner < '2000005'")):
        part.write.mode("overwrite").parquet(f"{tmp_path}/photos.parquet")
        batch, stream = (sorted(map(tuple, job(spark, str(tmp_path)).collect()))
                         for job in (photo_jobs.photos_per_locality, jobs.photos_per_locality_stream))
        assert stream == batch
