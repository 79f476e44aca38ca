"""Reports that are built from other results, worked out again from the reference SQL."""

from __future__ import annotations

import math
from collections import defaultdict
from functools import partial

import pytest

from geocyte.operators.joins import join_dimension
from geocyte.plans import cytometry_jobs, photo_jobs, photo_sql
from geocyte.sources.tables import PHOTOS, PLACES


def test_place_names_are_lines(spark, any_duck, any_folder):
    want = [f"{place}\t{name or ''}" for place, name in any_duck.execute(photo_sql.PLACE_LOCALITY_NAMES_SQL).fetchall()]
    assert sorted(r["line"] for r in photo_jobs.place_names_text(spark, any_folder).collect()) == sorted(want)


def test_report_run_writes_counts_and_top_list(spark, duck, folder):
    rows = photo_jobs.photo_reports_counts(spark, folder).collect()
    counts = {("counts", None, *r) for r in duck.execute(photo_sql.PHOTOS_PER_LOCALITY_SQL).fetchall()}
    top = {("top", *r) for r in duck.execute(photo_sql.TOP_LOCALITIES_SQL).fetchall()}
    assert {tuple(r) for r in rows} == counts | top and len(rows) == len(counts) + len(top)


def test_distinctive_tags_follow_their_formula(spark, duck, folder):
    counts = duck.execute(photo_sql.LOCALITY_TAG_COUNTS_SQL).fetchall()
    per_locality, per_tag, scored = defaultdict(int), defaultdict(int), defaultdict(list)
    for key, tag, n in counts:
        per_locality[key] += n
        per_tag[tag] += n
    total = sum(per_tag.values())
    for key, tag, n in counts:
        score = n * math.log(n * total / (per_locality[key] * per_tag[tag]))
        if round(score, 6) > 0:
            scored[key].append((-round(score, 6), tag, n))
    got = photo_jobs.distinctive_tags(spark, folder).collect()
    assert len(got) == sum(min(10, len(tags)) for tags in scored.values())
    for r in got:
        score, _, _ = sorted(scored[r["locality_key"]])[r["rank"] - 1]
        assert r["score"] == pytest.approx(-score, abs=2e-6)
        assert any(tag == r["tag"] and n == r["n"] for _, tag, n in scored[r["locality_key"]])


@pytest.mark.parametrize(("small", "shuffles"), [(True, 1), (False, 2)])
def test_distinctive_tags_are_shuffled_by_locality_once(spark, folder, monkeypatch, small, shuffles):
    want = {tuple(r) for r in photo_jobs.distinctive_tags(spark, folder).collect()}
    monkeypatch.setattr(photo_jobs, "join_dimension", partial(join_dimension, small=small))
    tags = photo_jobs.distinctive_tags(spark, folder)
    plan = tags._jdf.queryExecution().executedPlan().toString()
    # Totals too large to broadcast are moved too, and the ranking then moves nothing more.
    assert plan.count("Exchange hashpartitioning(locality_key") == shuffles
    assert {tuple(r) for r in tags.collect()} == want


def test_distinctive_tags_of_photos_without_tags(spark, tmp_path):
    def write(places, photos):
        spark.createDataFrame(places, PLACES).write.mode("overwrite").parquet(f"{tmp_path}/places.parquet")
        spark.createDataFrame(photos, PHOTOS).write.mode("overwrite").parquet(f"{tmp_path}/photos.parquet")
        return {tuple(r) for r in photo_jobs.distinctive_tags(spark, str(tmp_path)).collect()}

    places = [(p, None, None, None, p, "7", f"/X/Y/{p}") for p in ("A", "B", "C")]
    bare = [("1", "o", tags, None, "C", None) for tags in (None, "", " ", "2001", "c C")]
    assert write(places, bare) == set()
    tagged = [("2", "o", "sea sea Sea", None, "A", None), ("2", "o", "sea", None, "B", None), ("3", "o", "sea", None, None, None)]
    # Sea is only in A; sea has a larger share of B's tags than of all.
    assert write(places, bare + tagged) == {
        ("A, Y, X", 1, "Sea", 1, round(math.log(4 / 3), 6)), ("B, Y, X", 1, "sea", 1, round(math.log(4 / 3), 6))}


def test_model_lines_hold_the_model(spark, folder):
    model = {r["cluster_id"]: r for r in cytometry_jobs.kmeans(spark, folder).collect()}
    lines = [r["line"].split("\t") for r in cytometry_jobs.cluster_model_text(spark, folder).orderBy("seq").collect()]
    assert [int(line[0]) for line in lines] == sorted(model)
    for cluster_id, n, *centre in lines:
        row = model[int(cluster_id)]
        assert int(n) == row["n"] and [float(v) for v in centre] == pytest.approx([row["ly6c"], row["cd11b"], row["sca1"]])
