"""Every photo job equals its reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from geocyte.plans import photo_jobs, photo_sql
from tests.compare import rows_equal

CASES = {
    "valid_places": (photo_jobs.valid_places, photo_sql.VALID_PLACES_SQL),
    "place_locality_key": (photo_jobs.place_locality_key, photo_sql.PLACE_LOCALITY_KEY_SQL),
    "place_stop_words": (photo_jobs.place_stop_words, photo_sql.PLACE_STOP_WORDS_SQL),
    "place_locality_names": (photo_jobs.place_locality_names, photo_sql.PLACE_LOCALITY_NAMES_SQL),
    "photos_with_locality": (photo_jobs.photos_with_locality, photo_sql.PHOTOS_WITH_LOCALITY_SQL),
    "clean_photo_tags": (photo_jobs.clean_photo_tags, photo_sql.CLEAN_PHOTO_TAGS_SQL),
    "photos_per_locality_key": (photo_jobs.photos_per_locality_key, photo_sql.PHOTOS_PER_LOCALITY_KEY_SQL),
    "photos_per_locality": (photo_jobs.photos_per_locality, photo_sql.PHOTOS_PER_LOCALITY_SQL),
    "top_localities": (photo_jobs.top_localities, photo_sql.TOP_LOCALITIES_SQL),
    "locality_tag_counts": (photo_jobs.locality_tag_counts, photo_sql.LOCALITY_TAG_COUNTS_SQL),
    "top_tags_per_locality": (photo_jobs.top_tags_per_locality, photo_sql.TOP_TAGS_PER_LOCALITY_SQL),
    "top_localities_with_tags": (photo_jobs.top_localities_with_tags, photo_sql.TOP_LOCALITIES_WITH_TAGS_SQL),
    "photo_reports": (photo_jobs.photo_reports, photo_sql.TOP_LOCALITIES_WITH_TAGS_SQL),
    "photo_rejects": (photo_jobs.photo_rejects, photo_sql.PHOTO_REJECTS_SQL),
    "photo_intake": (photo_jobs.photo_intake, photo_sql.PHOTO_INTAKE_SQL),
    "photos_per_country": (photo_jobs.photos_per_country, photo_sql.PHOTOS_PER_COUNTRY_SQL),
    "top_localities_per_country": (photo_jobs.top_localities_per_country,
                                   photo_sql.TOP_LOCALITIES_PER_COUNTRY_SQL),
    "top_tags_per_country": (photo_jobs.top_tags_per_country, photo_sql.TOP_TAGS_PER_COUNTRY_SQL),
    "localities_sharing_name": (photo_jobs.localities_sharing_name, photo_sql.LOCALITIES_SHARING_NAME_SQL),
    "locality_counts_text": (photo_jobs.locality_counts_text, photo_sql.LOCALITY_COUNTS_TEXT_SQL),
    "tag_report_text": (photo_jobs.tag_report_text, photo_sql.TAG_REPORT_TEXT_SQL),
    "locality_shards": (photo_jobs.locality_shards, photo_sql.LOCALITY_SHARDS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_photo_job_matches_sql(spark, any_duck, any_folder, name):
    job, sql = CASES[name]
    ok, detail = rows_equal(job(spark, any_folder), any_duck, sql)
    assert ok, detail


def test_photo_reports_counts_and_top_list(spark, any_duck, any_folder):
    from geocyte.operators import photos as ph
    from geocyte.operators import places as pl
    from geocyte.sources.tables import load

    dim = ph.locality_dimension(pl.valid_places(load(spark, any_folder, "places")))
    reports = ph.photo_reports(load(spark, any_folder, "photos"), dim)
    for df, sql in ((reports.counts, photo_sql.PHOTOS_PER_LOCALITY_SQL),
                    (reports.top, photo_sql.TOP_LOCALITIES_SQL),
                    (reports.report, photo_sql.TOP_LOCALITIES_WITH_TAGS_SQL)):
        ok, detail = rows_equal(df, any_duck, sql)
        assert ok, detail
