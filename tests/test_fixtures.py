"""Hand-sized cases with results worked out by hand.

All rows here are invented for the tests.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from geocyte.operators import clustering as cl
from geocyte.operators import cytometry as cy
from geocyte.operators import photos as ph
from geocyte.operators import places as pl
from geocyte.operators import trimming as tr
from geocyte.plans import photo_jobs
from geocyte.sources import text as tio
from geocyte.sources.tables import MARKERS

PLACES_TXT = """p1|1|51.5|-0.1|London, England, United Kingdom|7|/United+Kingdom/England/London
p2|2|51.5|-0.1|Soho, London, England, United Kingdom|22|/United+Kingdom/England/London/Soho
p3|3|42.9|-81.2|London, Ontario, Canada|7|/Canada/Ontario/London
p4|4|40.7|-74.0|New York, NY, United States|7|/United+States/New+York/New+York/
p5|5|52.0|-1.0|England, United Kingdom|8|/United+Kingdom/England
p6|6|1.3|103.8|Singapore, Singapore|7|/Singapore/Singapore
p7|7|0|0|Short row|7
"""

PHOTOS_TXT = """1|u1|london uk 2009 bridge night|2009-01-01|p1|16
2|u1|soho pub night night|2009-01-02|p2|16
3|u2|soho Bridge unitedkingdom|2009-01-03|p1|11
4|u3|c canada snow|2009-01-04|p3|16
5|u4|newyork ny us usa 5th|2009-01-05|p4|16
6|u4|usa|2009-01-06|p4
7|u5|castle|2009-01-07|p5|6
8|u5|merlion|2009-01-08|p6|16
9|u6|lost|2009-01-09|p99|16
10|u6|short
"""

MEASUREMENTS_TXT = """sample,FSC-A,SSC-A,CD48,Ly6G,CD117,SCA1,CD11b,CD150,CD11c,B220,Ly6C,m9,m10,m11,m12,m13
s1,1,1,0,0,0,0,0,0,0,0,0,0,0,0,0,0
s1,150000,150000,0,0,0,0,0,0,0,0,0,0,0,0,0,0
s1,0,10,0,0,0,0,0,0,0,0,0,0,0,0,0,0
s1,10,150001,0,0,0,0,0,0,0,0,0,0,0,0,0,0
s2,500,500,0,0,0,0,0,0,0,0,0,0,0,0,0,0,
s2,500,500,0,0,0,0,0,0,0,0,0,0,0,0,0,
s3,500,500,0,0,0,0,0,0,0,0,0,0,0,0,0,0
s9,500,500,0,0,0,0,0,0,0,0,0,0,0,0,0,0
"""

EXPERIMENTS_TXT = """sample,date,experiment,day,subject,kind,instrument,researchers
s1,d,e,1,m,k,i,Ann; Bob
s2,d,e,1,m,k,i,Bob;Cy;
s3,d,e,1,m,k,i,
s4,d,e,1,m,k,i,Dee
"""


def write(folder: str, name: str, body: str, tab: bool = True) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(body.replace("|", "\t") if tab else body)
    return path


@pytest.fixture(scope="module")
def scratch():
    return tempfile.mkdtemp(prefix="geocyte-fixtures-")


@pytest.fixture(scope="module")
def photo_inputs(spark, scratch):
    places = tio.read_places(spark, write(scratch, "places.tsv", PLACES_TXT))
    half = PHOTOS_TXT.splitlines(keepends=True)
    a = write(scratch, "photos_a.tsv", "".join(half[:5]))
    b = write(scratch, "photos_b.tsv", "".join(half[5:]))
    photos = tio.read_photos(spark, [a, b])
    return places, photos


def test_valid_places_and_names(spark, photo_inputs):
    places, _ = photo_inputs
    dim = {r["place_id"]: r["locality_key"] for r in pl.valid_places(places).collect()}
    assert dim == {
        "p1": "London, England, United Kingdom",
        "p2": "London, England, United Kingdom",
        "p3": "London, Ontario, Canada",
        "p4": "New York, New York, United States",
    }
    names = {r["place_id"]: r["locality"] for r in pl.place_locality_names(places).collect()}
    assert names == {"p1": "London", "p2": "London", "p3": "London", "p4": "New York",
                     "p6": "Singapore"}


def test_locality_counts_keep_same_names_apart(spark, photo_inputs, scratch):
    places, photos = photo_inputs
    joined = ph.photos_with_locality(photos, pl.valid_places(places))
    counts = ph.photos_per_locality(joined)
    rows = sorted((r["locality_key"], r["locality"], r["n_photos"]) for r in counts.collect())
    assert [(loc, n) for _, loc, n in rows] == [("London", 3), ("London", 1), ("New York", 1)]
    assert sum(n for *_, n in rows) == joined.where(F.col("accuracy").isNotNull()).count()


def test_tag_report(spark, photo_inputs, scratch):
    places, photos = photo_inputs
    dim = ph.locality_dimension(pl.valid_places(places))
    report = ph.top_localities_with_tags(photos, dim)
    items = F.array_join(F.transform("top_tags", lambda t: F.concat(
        F.lit(" ("), t["tag"], F.lit(":"), t["n"].cast("string"), F.lit(")"))), " ")
    lines = report.select(F.col("rank").cast("bigint").alias("seq"), F.concat_ws(
        "\t", "locality", F.col("n_photos").cast("string"), items).alias("line"))
    out = os.path.join(scratch, "report")
    tio.write_lines(lines, out)
    parts = sorted(f for f in os.listdir(out) if f.startswith("part-"))
    written = []
    for part in parts:
        with open(os.path.join(out, part), encoding="utf-8") as f:
            written.extend(f.read().splitlines())
    assert written == [
        "London\t3\t (night:3)  (Bridge:1)  (bridge:1)  (pub:1)  (soho:1)",
        "New York\t2\t (usa:2)  (5th:1)",
        "London\t1\t (snow:1)",
    ]


def test_saved_counts_feed_the_ranking(spark, scratch):
    path = write(scratch, "counts.tsv", "Paris\t5\nRome\t7\nA\tB\t7\n")
    counts = tio.read_locality_counts(spark, path)
    assert sorted(tuple(r) for r in counts.collect()) == [("A\tB", 7), ("Paris", 5), ("Rome", 7)]


def test_researcher_totals(spark, scratch):
    m = tio.read_measurements(spark, write(scratch, "cells.csv", MEASUREMENTS_TXT, tab=False))
    e = tio.read_experiments(spark, write(scratch, "experiments.csv", EXPERIMENTS_TXT, tab=False))
    valid = cy.valid_measurements(m)
    assert valid.count() == 5
    totals = cy.rank_researchers(cy.measurements_per_researcher(
        cy.researcher_sample_counts(cy.measurements_per_sample(valid), cy.sample_researchers(e))))
    assert [tuple(r) for r in totals.orderBy("rank").collect()] == [(1, "Bob", 3), (2, "Ann", 2), (3, "Cy", 1)]


def test_researcher_edge_cases(spark):
    rows = [("s1", "d", "e", "1", "m", "k", "i", "A;A"),
            ("s2", "d", "e", "1", "m", "k", "i", "A;;B"),
            ("s3", "d", "e", "1", "m", "k", "i", "\tC ;"),
            ("s4", "d", "e", "1", "m", "k", "i", ";"),
            ("s5", "d", "e", "1", "m", "k", "i", None),
            ("sample", "date", "experiment", "day", "subject", "kind", "instrument", "researchers")]
    exp = spark.createDataFrame(rows, "sample string, date string, experiment string, day string, "
                                      "subject string, kind string, instrument string, researchers string")
    pairs = sorted(tuple(r) for r in cy.sample_researchers(exp).collect())
    assert pairs == [("s1", "A"), ("s1", "A"), ("s2", ""), ("s2", "A"), ("s2", "B"), ("s3", "C")]
    lists = {r["sample"]: r["researcher_list"] for r in cy.experiment_rows(exp).collect()}
    assert lists["s4"] == [] and "s5" not in lists and "sample" not in lists


def _cells(spark, values, fsc="500"):
    cols = {m: 0.0 for m in MARKERS}
    rows = []
    for v in values:
        row = dict(cols, ly6c=float(v))
        rows.append(("s", fsc, "500", *[row[m] for m in MARKERS]))
    schema = "sample string, fsc_a string, ssc_a string, " + ", ".join(f"{m} double" for m in MARKERS)
    return spark.createDataFrame(rows, schema)


def test_scatter_that_is_not_an_integer(spark):
    # Made-up rows: one padded integer, one decimal scatter value.
    good = _cells(spark, [1.0], fsc=" 512")
    bad = _cells(spark, [1.0], fsc="12.5")
    assert cy.valid_measurements(good.unionByName(bad)).count() == 1
    assert cy.scatter_rejects(bad).count() == 1
    with pytest.raises(Exception):
        cy.cell_rows(bad, on_error="fail").collect()


@pytest.mark.parametrize("max_iter,steps,expected", [
    (1, 1, [(1, 2, 0.0), (2, 2, 8.0)]),
    (10, 3, [(1, 2, 1.0), (2, 2, 11.0)]),
])
def test_kmeans_stopping_and_sizes(spark, max_iter, steps, expected):
    points = _cells(spark, [0, 2, 10, 12])
    run = cl.kmeans(points, ["ly6c", "cd11b", "sca1"], {1: [0.0, 0, 0], 2: [2.0, 0, 0]}, max_iter=max_iter)
    assert run.steps == steps
    assert [(c, n, x[0]) for c, n, x in run.model_rows()] == expected
    assert [round(s, 9) for _, s, _ in run.trace] == ([6.0] if max_iter == 1 else [6.0, 4.0, 0.0])


def test_kmeans_twin_centres_and_tie(spark):
    points = _cells(spark, [1, 5, 6])
    run = cl.kmeans(points, ["ly6c"], {1: [0.0], 2: [0.0], 3: [2.0]}, max_iter=1)
    # The point at 1 is as far from 0 as from 2 and goes to the lower id; cluster 2 is empty.
    assert run.sizes[2] == 0 and run.centres[2] == [0.0]


def test_kmeans_resumes_from_saved_steps(spark):
    points = _cells(spark, [0, 2, 10, 12])
    state = tempfile.mkdtemp(prefix="geocyte-km-")
    start = {1: [0.0, 0, 0], 2: [2.0, 0, 0]}
    first = cl.kmeans(points, ["ly6c", "cd11b", "sca1"], start, max_iter=2, state_dir=state)
    again = cl.kmeans(points, ["ly6c", "cd11b", "sca1"], start, max_iter=10, state_dir=state)
    fresh = cl.kmeans(points, ["ly6c", "cd11b", "sca1"], start, max_iter=10)
    assert first.steps == 2
    assert again.model_rows() == fresh.model_rows() and again.trace == fresh.trace


@pytest.mark.parametrize("as_coded,removed,centres", [
    (False, [-9.0, 91.0], [1.0, 101.0]),
    (True, [4.0, 91.0], [-4 / 9, 101.0]),
])
def test_trimming_modes(spark, as_coded, removed, centres):
    values = [-9, -2, -1, 0, 0, 1, 2, 2, 3, 4]
    points = _cells(spark, values + [v + 100 for v in values])
    model = spark.createDataFrame([(1, 10, [0.0, 0.0, 0.0]), (2, 10, [100.0, 0.0, 0.0])],
                                  "cluster_id int, n bigint, centre array<double>")
    quota = tr.attach_trim_quota(points, ["ly6c", "cd11b", "sca1"], model)
    gone = tr.trimmed_cells(quota, 3, first_cluster_by_feature=as_coded)
    assert sorted(r["features"][0] for r in gone.collect()) == removed
    kept = tr.trim_outliers(quota, 3, first_cluster_by_feature=as_coded)
    assert kept.count() == 18
    survivors = kept.select(*[F.col("features")[i].alias(m) for i, m in enumerate(["ly6c", "cd11b", "sca1"])])
    run = cl.kmeans(survivors, ["ly6c", "cd11b", "sca1"], {1: [0.0, 0, 0], 2: [100.0, 0, 0]})
    assert [round(x[0], 9) for _, _, x in run.model_rows()] == [round(c, 9) for c in centres]


def test_quota_rounding_and_oversized_quota(spark):
    points = _cells(spark, [0, 1, 2, 100, 101])
    model = spark.createDataFrame([(1, 9, [0.0, 0.0, 0.0]), (2, 1000, [100.0, 0.0, 0.0])],
                                  "cluster_id int, n bigint, centre array<double>")
    quota = tr.attach_trim_quota(points, ["ly6c", "cd11b", "sca1"], model)
    kept = tr.trim_outliers(quota, 3)
    assert sorted(r["features"][0] for r in kept.collect()) == [0.0, 1.0, 2.0]


def test_ties_at_the_cut_follow_the_order(spark):
    counts = spark.createDataFrame([(f"K{i:02d}, R, C", 5) for i in range(51)], "locality_key string, n_photos long")
    top = ph.top_localities(counts, 50).collect()
    assert len(top) == 50 and max(r["locality_key"] for r in top) == "K49, R, C"
    tags = spark.createDataFrame([("L", f"t{i:02d}", 3) for i in range(11)], "locality_key string, tag string, n long")
    kept = ph.top_tags_per_locality(tags, 10).collect()
    assert len(kept) == 10 and "t10" not in {r["tag"] for r in kept}


def test_tags_kept_whole_and_empty_lists(spark):
    # Made-up place and photo rows.
    places = spark.createDataFrame(
        [("q1", "1", 0.0, 0.0, "Vel, Mor, Isles of Tam", "7", "/Isles+of+Tam/Mor/Vel"),
         ("q1", "1", 0.0, 0.0, "Vel, Mor, Isles of Tam", "7", "/Isles+of+Tam/Mor/Vel"),
         ("q2", "2", 0.0, 0.0, "Ard, Mor, Isles of Tam", "7", "/Isles+of+Tam/Mor/Ard")],
        "place_id string, woeid string, latitude double, longitude double, place_name string, "
        "place_type_id string, place_url string")
    photos = spark.createDataFrame(
        [("1", "u", "a,b geo:lat=1 x-=x iot vel", "d", "q1", 1),
         ("2", "u", "ard mor 2010", "d", "q2", 1)],
        "photo_id string, owner string, tags string, date_taken string, place_id string, accuracy int")
    dim = ph.locality_dimension(pl.valid_places(places))
    report = {r["locality"]: [tuple(t) for t in r["top_tags"]] for r in ph.top_localities_with_tags(photos, dim).collect()}
    assert report == {"Vel": [("a,b", 1), ("geo:lat=1", 1), ("x-=x", 1)], "Ard": []}


def test_place_rejects_account_for_every_row(spark):
    places = spark.createDataFrame(
        [("a", "1", 0.0, 0.0, "X, Y, Z", "7", "/Z/Y/X"),
         ("a", "1", 0.0, 0.0, "X, Y, Z", "7", "/Z/Y/X"),
         ("a", "1", 0.0, 0.0, "Old, Y, Z", "7", "/Z/Y/Old"),
         ("b", "2", 0.0, 0.0, "N, X, Y, Z", " 7", "/Z/Y/X/N"),
         ("c", "3", 0.0, 0.0, "N, X, Y, Z", "22", "/Z/Y/X"),
         ("d", "4", 0.0, 0.0, "N", None, None)],
        "place_id string, woeid string, latitude double, longitude double, place_name string, "
        "place_type_id string, place_url string")
    dim = pl.valid_places(places)
    rejects = pl.place_rejects(places, dim)
    reasons = sorted((r["place_id"], r["reason"]) for r in rejects.collect())
    assert reasons == [("a", "superseded"), ("a", "superseded"), ("b", "type"), ("c", "depth"), ("d", "short")]
    assert dim.count() + rejects.count() == places.count()


def test_several_photo_folders_read_as_one(spark, photo_inputs):
    _, photos = photo_inputs
    assert photos.count() == 10
    assert photos.where(F.col("accuracy").isNull()).count() == 2


def test_shard_export(spark, scratch):
    counts = spark.createDataFrame(
        [("Alpha, R, C", 1), ("Oslo, R, C", 2), ("Paris, R, C", 3), ("Vega, R, C", 4), ("York, R, C", 5),
         ("Zed, R, C", 6), ("apple, R, C", 7), ("", 8)], "locality_key string, n_photos long")
    first = F.substring("locality_key", 1, 1)
    sharded = counts.withColumn("shard", F.when(first < "I", 0).when(first < "P", 1).when(first < "U", 2)
                                .when(first < "Y", 3).when(first < "Z", 4).otherwise(5))
    out = os.path.join(scratch, "shards")
    tio.write_shards(sharded, out)
    got = {}
    for d in sorted(os.listdir(out)):
        if d.startswith("shard="):
            lines = []
            for part in sorted(os.listdir(os.path.join(out, d))):
                if part.startswith("part-"):
                    with open(os.path.join(out, d, part), encoding="utf-8") as f:
                        lines.extend(x.split("\t")[0] for x in f.read().splitlines())
            got[int(d.split("=")[1])] = lines
    assert got == {0: ["", "Alpha, R, C"], 1: ["Oslo, R, C"], 2: ["Paris, R, C"], 3: ["Vega, R, C"],
                   4: ["York, R, C"], 5: ["Zed, R, C", "apple, R, C"]}


def test_cluster_model_lines_round_trip(spark, scratch):
    path = write(scratch, "model.tsv", "1\t9\t3.5\t3.75\t0.5\t\n2\t120\t0.5\t0.5\t3.25\n")
    model = sorted(tuple(r) for r in tio.read_cluster_model(spark, path).collect())
    assert model == [(1, 9, [3.5, 3.75, 0.5]), (2, 120, [0.5, 0.5, 3.25])]
    quotas = {r["cluster_id"]: r["quota"] for r in tr.model_quotas(tio.read_cluster_model(spark, path)).collect()}
    assert quotas == {1: 0, 2: 12}


def test_photo_intake_tag_counts(spark, photo_inputs):
    _, photos = photo_inputs
    assert photo_jobs.text.count_pieces is not None
    counts = photos.select(photo_jobs.text.count_pieces(F.col("tags")).alias("n")).collect()
    assert sorted(r["n"] for r in counts) == [1, 1, 1, 1, 1, 3, 3, 4, 5, 5]


@pytest.mark.parametrize("as_coded", [False, True])
def test_trimming_equals_full_ranking(spark, as_coded):
    import random
    rng = random.Random(3)
    # Cluster 1 (near 0) holds most points; distances repeat so ties occur.
    values = [rng.randint(-40, 40) / 8 for _ in range(3000)] + [100 + rng.randint(-40, 40) / 8 for _ in range(600)]
    points = _cells(spark, values).repartition(6)
    model = spark.createDataFrame([(1, 2000, [0.0, 0.0, 0.0]), (2, 70, [100.0, 0.0, 0.0]), (3, 5, [50.0, 0.0, 0.0])],
                                  "cluster_id int, n bigint, centre array<double>")
    quota = tr.attach_trim_quota(points, ["ly6c", "cd11b", "sca1"], model)

    key = (lambda r: (-r["features"][0],)) if as_coded else (lambda r: (-r["dist"], -r["features"][0]))
    rows = quota.collect()
    want_removed, want_kept = [], []
    for cid in {r["cluster_id"] for r in rows}:
        own = sorted((r for r in rows if r["cluster_id"] == cid),
                     key=key if cid == 1 else lambda r: (-r["dist"], -r["features"][0]))
        want_removed += [(cid, i + 1, r["features"][0], r["dist"]) for i, r in enumerate(own[: own[0]["quota"]])]
        want_kept += [(cid, r["features"][0]) for r in own[own[0]["quota"]:]]
    removed = tr.trimmed_cells(quota, 3, as_coded).collect()
    kept = tr.trim_outliers(quota, 3, as_coded).collect()
    assert sorted((r["cluster_id"], r["pos"], r["features"][0], r["dist"]) for r in removed) == sorted(want_removed)
    assert sorted((r["cluster_id"], r["features"][0]) for r in kept) == sorted(want_kept)
    assert len(removed) == 200 + 7


def test_shard_bounds_and_marker_indices(spark):
    from geocyte.functions import text as fx
    from geocyte.sources.tables import markers_by_index
    keys = spark.createDataFrame([("",), ("Alpha",), ("Paris",), ("Quito",), ("Zed",), ("apple",), ("Ørsted",)], "k string")
    got = {r["k"]: (r["six"], r["three"]) for r in keys.select(
        "k", fx.shard_of(F.col("k")).alias("six"), fx.shard_of(F.col("k"), fx.THREE_SHARDS).alias("three")).collect()}
    assert got == {"": (0, 0), "Alpha": (0, 0), "Paris": (2, 0), "Quito": (2, 1), "Zed": (5, 1),
                   "apple": (5, 2), "Ørsted": (5, 2)}
    assert markers_by_index((8, 4, 3)) == ("ly6c", "cd11b", "sca1")


def test_batches_count_once_and_the_latest_rows_stand(spark):
    from geocyte.operators.incremental import read_latest, read_sums, write_batch

    def rows(*values):
        return spark.createDataFrame(values, "k string, n bigint")

    schema, counts = "k string, n bigint", tempfile.mkdtemp(prefix="geocyte-table-")
    assert read_sums(spark, counts, ["k"], "n", schema).collect() == []
    write_batch(rows(("a", 1), ("b", 2), (None, 1)), counts, "a/1: first")
    write_batch(rows(("b", 99)), counts, "two")
    write_batch(rows(("b", 5), ("c", 1)), counts, "two")  # the same batch again, after a stop
    write_batch(rows(("a", 1), ("b", 2), (None, 1)), counts, "a/1: first")
    assert dict(map(tuple, read_sums(spark, counts, ["k"], "n", schema).collect())) == {"a": 1, "b": 7, "c": 1, None: 1}
    totals = tempfile.mkdtemp(prefix="geocyte-table-")
    for batch, n in ((2, 20), (10, 100), (9, 90)):
        write_batch(rows(("a", n), (str(batch), n)), totals, batch)
    assert dict(map(tuple, read_latest(spark, totals, ["k"], ["n"], schema).collect())) == {"a": 100, "2": 20, "9": 90, "10": 100}


def test_per_group_kmeans_resumes_and_handles_groups_apart(spark):
    from geocyte.operators.grouped_kmeans import kmeans_per_group
    # Made-up cells of two samples with different shapes.
    rows = [("a", float(v), 0.0, 0.0) for v in (0, 2, 10, 12)] + [("b", float(v), 0.0, 0.0) for v in (0, 1, 2)]
    points = spark.createDataFrame(rows, "sample string, ly6c double, cd11b double, sca1 double")
    start = {1: [0.0, 0.0, 0.0], 2: [2.0, 0.0, 0.0]}
    state = tempfile.mkdtemp(prefix="geocyte-group-")
    first = kmeans_per_group(points, "sample", ["ly6c", "cd11b", "sca1"], start, max_iter=1, state_dir=state)
    assert sorted((r["sample"], r["cluster_id"], r["n"], r["ly6c"]) for r in first.collect()) == [
        ("a", 1, 2, 0.0), ("a", 2, 2, 8.0), ("b", 1, 2, 0.5), ("b", 2, 1, 2.0)]
    resumed = kmeans_per_group(points, "sample", ["ly6c", "cd11b", "sca1"], start, max_iter=10, state_dir=state)
    fresh = kmeans_per_group(points, "sample", ["ly6c", "cd11b", "sca1"], start, max_iter=10,
                             state_dir=tempfile.mkdtemp(prefix="geocyte-group-"))
    assert sorted(map(tuple, resumed.collect())) == sorted(map(tuple, fresh.collect()))
    assert ("a", 2, 2, 11.0) in {(r["sample"], r["cluster_id"], r["n"], r["ly6c"]) for r in fresh.collect()}
    empty = kmeans_per_group(points.limit(0), "sample", ["ly6c", "cd11b", "sca1"], start,
                             state_dir=tempfile.mkdtemp(prefix="geocyte-group-"))
    assert empty.count() == 0
