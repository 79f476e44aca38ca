"""Complete runs write their folders, and a rerun replaces them."""

from __future__ import annotations

import os
import tempfile

import pytest

from geocyte.plans import runs
from geocyte.sources import text as tio
from geocyte.sources.tables import load


def _lines(folder):
    out = []
    for part in sorted(f for f in os.listdir(folder) if f.startswith("part-")):
        with open(os.path.join(folder, part), encoding="utf-8") as f:
            out.extend(f.read().splitlines())
    return out


def test_photo_reports_write_three_folders_and_rerun(spark, folder):
    out = tempfile.mkdtemp(prefix="geocyte-reports-")
    places, photos = load(spark, folder, "places"), load(spark, folder, "photos")
    runs.run_photo_reports(spark, places, photos, out, n=5, k=3)
    first = {d: _lines(os.path.join(out, d)) for d in ("locality_counts", "top_localities", "tag_report")}
    assert len(first["top_localities"]) == 5 and len(first["tag_report"]) == 5
    assert all(line.count("\t") == 2 for line in first["tag_report"])
    runs.run_photo_reports(spark, places, photos, out, n=5, k=3)
    assert {d: _lines(os.path.join(out, d)) for d in first} == first
    # The saved counts feed the ranking step on their own.
    top_out = os.path.join(out, "from_counts")
    runs.run_top_localities_from_counts(spark, os.path.join(out, "locality_counts"), top_out, n=5)
    counts = [int(line.rsplit("\t", 1)[1]) for line in _lines(top_out)]
    assert counts == sorted(counts, reverse=True) and len(counts) == 5


def test_clean_places_accounts_for_every_row(spark, folder):
    out = tempfile.mkdtemp(prefix="geocyte-places-")
    counts = runs.run_clean_places(spark, load(spark, folder, "places"), out)
    assert counts["kept"] + counts["rejected"] == counts["input"]


def test_measurement_intake_modes(spark, folder):
    out = tempfile.mkdtemp(prefix="geocyte-cells-")
    m = load(spark, folder, "measurements")
    runs.run_measurement_intake(spark, m, out)
    assert spark.read.parquet(f"{out}/rejects").count() > 0
    with pytest.raises(Exception):
        runs.run_measurement_intake(spark, m, os.path.join(out, "strict"), on_error="fail")


def test_kmeans_model_lines_read_back(spark, folder):
    out = tempfile.mkdtemp(prefix="geocyte-model-")
    markers, start = runs.standard_start(spark, folder)
    runs.run_kmeans(spark, load(spark, folder, "measurements"), start, markers, f"{out}/model")
    lines = _lines(f"{out}/model")
    assert [int(line.split("\t")[0]) for line in lines] == sorted(int(line.split("\t")[0]) for line in lines)
    model = tio.read_cluster_model(spark, f"{out}/model")
    runs.run_kmeans_trimmed(spark, load(spark, folder, "measurements"), f"{out}/model", start, f"{out}/trimmed")
    assert model.count() == len(lines) and len(_lines(f"{out}/trimmed")) >= 1
