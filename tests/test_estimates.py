"""Estimating jobs stay within their stated error bounds of the exact answers."""

from __future__ import annotations

from geocyte.operators.sketches import frequent_keys
from geocyte.plans import cytometry_jobs as cj
from geocyte.plans import cytometry_sql as cs
from geocyte.plans import photo_jobs as pj
from geocyte.plans import photo_sql as ps


def test_approx_top_localities_bounds(spark, duck, folder):
    exact = dict(duck.execute(f"SELECT * FROM ({ps.PHOTOS_PER_LOCALITY_KEY_SQL})").fetchall())
    total, eps, n = sum(exact.values()), 0.001, 50
    rows = pj.approx_top_localities(spark, folder).collect()
    assert len(rows) <= n and [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    ests = [r["n_photos_est"] for r in rows]
    assert ests == sorted(ests, reverse=True)
    for r in rows:
        assert exact[r["locality_key"]] <= r["n_photos_est"] <= exact[r["locality_key"]] + eps * total
    nth = sorted(exact.values(), reverse=True)[min(n, len(exact)) - 1]
    must = {k for k, v in exact.items() if v > nth + 2 * eps * total}
    assert must <= {r["locality_key"] for r in rows}


def test_approx_locality_tag_counts_bounds(spark, duck, folder):
    exact = {(k, t): n for k, t, n in duck.execute(ps.LOCALITY_TAG_COUNTS_SQL).fetchall()}
    total, eps = sum(exact.values()), 0.0005
    rows = pj.approx_locality_tag_counts(spark, folder).collect()
    got = {(r["locality_key"], r["tag"]): r["n_est"] for r in rows}
    assert len(got) == len(rows)
    for key, est in got.items():
        true = exact.get(key, 0)
        assert true <= est <= true + eps * total
    assert {k for k, v in exact.items() if v > 2 * eps * total} <= set(got)


def test_approx_distinct_tags_per_locality(spark, duck, folder):
    exact = dict(duck.execute(
        f"SELECT locality_key, count(*) FROM ({ps.LOCALITY_TAG_COUNTS_SQL}) GROUP BY locality_key").fetchall())
    got = {r["locality_key"]: r["n_distinct_est"] for r in pj.approx_distinct_tags_per_locality(spark, folder).collect()}
    assert set(got) == set(exact)
    errors = [abs(got[k] - v) / v for k, v in exact.items()]
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    assert max(errors) <= 0.15


def test_approx_distinct_vectors_per_sample(spark, duck, folder):
    exact = {s: (n, d) for s, n, d in duck.execute(
        f"SELECT sample, count(*), count(DISTINCT [{', '.join(cs._MARKERS.split(', '))}]) "
        f"FROM ({cs.VALID_MEASUREMENTS_SQL}) GROUP BY sample").fetchall()}
    rows = cj.approx_cells_per_sample_distinct_vectors(spark, folder).collect()
    assert {r["sample"] for r in rows} == set(exact)
    errors = []
    for r in rows:
        n, d = exact[r["sample"]]
        assert r["n"] == n
        errors.append(abs(r["n_distinct_est"] - d) / d)
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors) and max(errors) <= 0.15


def test_approx_cluster_distance_quantiles(spark, duck, folder):
    rows = cj.approx_cluster_distance_quantiles(spark, folder).collect()
    dists = {}
    for cid, d in duck.execute(f"SELECT cluster_id, dist FROM ({cs.ATTACH_TRIM_QUOTA_SQL})").fetchall():
        dists.setdefault(cid, []).append(d)
    assert {(r["cluster_id"], r["q"]) for r in rows} == {(c, q) for c in dists for q in (0.5, 0.9, 0.99)}
    for r in rows:
        values = sorted(dists[r["cluster_id"]])
        m = len(values)
        ranks = [i + 1 for i, v in enumerate(values) if v == r["dist_est"]]
        assert ranks, "estimate must be one of the cluster's distances"
        assert any(abs(rank - r["q"] * m) <= 0.01 * m + 1 for rank in ranks)


def test_frequent_keys_on_skewed_rows(spark):
    # One key holds a third of the rows; the rest are spread thin.
    rows = [("hot",)] * 3000 + [(f"k{i % 1500}",) for i in range(6000)]
    df = spark.createDataFrame(rows, "key string").repartition(7)
    got = {r["key"]: r["n_est"] for r in frequent_keys(df, "key", 0.01).collect()}
    assert 3000 <= got["hot"] <= 3000 + 0.01 * len(rows)
    for key, est in got.items():
        true = 3000 if key == "hot" else 4
        assert true <= est <= true + 0.01 * len(rows)
