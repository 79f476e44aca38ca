"""K-means jobs against a brute-force NumPy version of the same rules."""

from __future__ import annotations

import math

import numpy as np
import pytest

from geocyte.plans import cytometry_jobs as cj
from geocyte.plans import cytometry_sql as cs
from geocyte.sources.tables import MARKERS


def brute_kmeans(x: np.ndarray, start: dict[int, list[float]], max_iter: int = 10, tol: float = 1e-4):
    """Lloyd's loop exactly as specified: returns (means, sized_against, sizes, steps, trace)."""
    ids = sorted(start)
    c = np.array([start[i] for i in ids], dtype=float)

    def nearest(centres):
        acc = None
        for f in range(x.shape[1]):
            t = (x[:, f][:, None] - centres[None, :, f]) * (x[:, f][:, None] - centres[None, :, f])
            acc = t if acc is None else acc + t
        dist = np.sqrt(acc)
        return dist.argmin(axis=1), dist.min(axis=1)

    trace = []
    for step in range(1, max_iter + 1):
        label, dist = nearest(c)
        m = c.copy()
        n = np.bincount(label, minlength=len(ids))
        for j in range(len(ids)):
            if n[j] > 0:
                m[j] = x[label == j].sum(axis=0) / n[j]
        shift = 0.0
        for j in range(len(ids)):
            shift += math.sqrt(sum((c[j, f] - m[j, f]) * (c[j, f] - m[j, f]) for f in range(x.shape[1])))
        trace.append((step, shift, float((dist * dist).sum())))
        if shift < tol:
            return m, c, n, step, trace
        c = m
    label, _ = nearest(c)
    return c, c, np.bincount(label, minlength=len(ids)), max_iter, trace


@pytest.fixture(scope="module")
def valid(duck):
    return duck.execute(cs.VALID_MEASUREMENTS_SQL).df()


def start_set(duck, set_id):
    rows = duck.execute(
        f"SELECT DISTINCT cluster_id, markers, centre FROM start_centres WHERE set_id = '{set_id}'").fetchall()
    return list(rows[0][1]), {r[0]: list(r[2]) for r in rows}


def close(a, b):
    return abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))


def test_kmeans(spark, duck, folder, valid):
    markers, start = start_set(duck, "s3_k4")
    m, _, n, _, _ = brute_kmeans(valid[markers].to_numpy(), start)
    got = {r["cluster_id"]: r for r in cj.kmeans(spark, folder).collect()}
    expected = {cid: (n[j], m[j]) for j, cid in enumerate(sorted(start)) if n[j] > 0}
    assert set(got) == set(expected)
    for cid, (size, centre) in expected.items():
        assert got[cid]["n"] == size
        assert all(close(got[cid][mk], centre[i]) for i, mk in enumerate(markers))


def test_kmeans_nd(spark, duck, folder, valid):
    markers, start = start_set(duck, "s14_k6")
    assert markers == list(MARKERS)
    m, _, n, _, _ = brute_kmeans(valid[markers].to_numpy(), start)
    got = {r["cluster_id"]: r for r in cj.kmeans_nd(spark, folder).collect()}
    expected = {cid: (n[j], m[j]) for j, cid in enumerate(sorted(start)) if n[j] > 0}
    assert set(got) == set(expected)
    for cid, (size, centre) in expected.items():
        assert got[cid]["n"] == size
        assert all(close(a, b) for a, b in zip(got[cid]["centre"], centre))


def test_many_centres(spark, folder, valid):
    from geocyte.operators import clustering as cl

    x = valid[list(MARKERS)].to_numpy()
    start = {i + 1: [float(v) for v in x[i * (len(x) // 200)]] for i in range(200)}
    m, _, n, steps, _ = brute_kmeans(x, start, max_iter=2)
    run = cl.kmeans(cj.valid_measurements(spark, folder), MARKERS, start, max_iter=2)
    assert run.steps == steps and [run.sizes[c] for c in sorted(start)] == list(n)
    assert all(close(a, b) for c in sorted(start) for a, b in zip(run.centres[c], m[c - 1]))


def test_kmeans_from_centres_twin(spark, duck, folder, valid):
    markers, start = start_set(duck, "s3_k4_twin")
    m, against, n, steps, _ = brute_kmeans(valid[markers].to_numpy(), start)
    rows = {r["cluster_id"]: r for r in cj.kmeans_from_centres(spark, folder).collect()}
    assert set(rows) == set(start)
    for j, cid in enumerate(sorted(start)):
        assert rows[cid]["n"] == n[j]
        assert rows[cid]["steps"] == steps
        assert all(close(a, b) for a, b in zip(rows[cid]["centre"], m[j]))
        assert all(close(a, b) for a, b in zip(rows[cid]["sized_against"], against[j]))


def test_kmeans_trace(spark, duck, folder, valid):
    markers, start = start_set(duck, "s3_k6")
    _, _, _, steps, trace = brute_kmeans(valid[markers].to_numpy(), start)
    got = sorted(tuple(r) for r in cj.kmeans_trace(spark, folder).collect())
    assert len(got) == steps
    for (s1, sh1, e1), (s2, sh2, e2) in zip(got, trace):
        assert s1 == s2 and close(sh1, sh2) and abs(e1 - e2) <= 1e-6 * max(1.0, e2)
    sses = [e for _, _, e in got]
    assert all(b <= a * (1 + 1e-12) for a, b in zip(sses, sses[1:]))


def test_kmeans_per_sample(spark, duck, folder, valid):
    markers, start = start_set(duck, "s3_k4")
    got = {(r["sample"], r["cluster_id"]): r for r in cj.kmeans_per_sample(spark, folder).collect()}
    expected = {}
    for sample, part in valid.groupby("sample"):
        m, _, n, _, _ = brute_kmeans(part[markers].to_numpy(), start)
        for j, cid in enumerate(sorted(start)):
            if n[j] > 0:
                expected[(sample, cid)] = (n[j], m[j])
    assert set(got) == set(expected)
    for key, (size, centre) in expected.items():
        assert got[key]["n"] == size
        assert all(close(got[key][mk], centre[i]) for i, mk in enumerate(markers))


def trimmed_points(x, model, by_feature=False):
    """The rows of x that survive removing each cluster's first quota points, farthest first."""
    centres = np.array([c for _, _, c in model])
    dist = np.sqrt(((x[:, None, :] - centres[None]) ** 2).sum(axis=2))
    nearest, kept = dist.argmin(axis=1), []
    for j, (cid, n, _) in enumerate(model):
        mine = np.flatnonzero(nearest == j)
        key = x[mine, 0] if by_feature and cid == 1 else dist[mine, j]
        order = np.lexsort([*(-x[mine]).T[::-1], -key])
        kept.append(mine[order[int(np.floor(n * 0.1)):]])
    return x[np.concatenate(kept)]


@pytest.mark.parametrize("job, by_feature", [(cj.kmeans_trimmed, False), (cj.kmeans_trimmed_as_coded, True)])
def test_kmeans_trimmed(spark, duck, folder, job, by_feature):
    markers, start = start_set(duck, "s3_k4")
    x = np.array(duck.execute(f"SELECT {', '.join(markers)} FROM ({cs.VALID_MEASUREMENTS_SQL})").fetchall(), dtype=float)
    model = duck.execute(f"SELECT cluster_id, n, centre FROM read_parquet('{folder}/marker_models.parquet') "
                         "WHERE model_id = 'mm3_k4' ORDER BY cluster_id").fetchall()
    left = trimmed_points(x, model, by_feature)
    assert 0 < len(left) < len(x)
    m, _, n, _, _ = brute_kmeans(left, start)
    expected = {cid: (n[j], m[j]) for j, cid in enumerate(sorted(start)) if n[j] > 0}
    got = {r["cluster_id"]: r for r in job(spark, folder).collect()}
    assert set(got) == set(expected)
    for cid, (size, centre) in expected.items():
        assert got[cid]["n"] == size
        assert all(close(got[cid][mk], centre[i]) for i, mk in enumerate(markers))


def test_recluster_report_accounts_for_every_cell(spark, duck, folder):
    rows = cj.recluster_report(spark, folder).collect()
    first = {r["cluster_id"]: r["n"] for r in cj.kmeans(spark, folder).collect()}
    assert sum(r["n_cells"] for r in rows) == sum(first.values())
    assert {r["old_id"]: r["n_cells"] for r in rows if r["new_id"] is None} == {c: n // 10 for c, n in first.items() if n >= 10}


def test_sample_centres_are_distinct_points(spark, folder, valid):
    rows = cj.sample_centres(spark, folder).collect()
    again = cj.sample_centres(spark, folder).collect()
    assert [r["cluster_id"] for r in rows] == [1, 2, 3, 4]
    assert rows == again
    points = {tuple(p) for p in valid[["ly6c", "cd11b", "sca1"]].to_numpy().tolist()}
    centres = [tuple(r["centre"]) for r in rows]
    assert len(set(centres)) == 4 and all(c in points for c in centres)


def test_kmeans_elbow_one_cluster_is_total_spread(spark, folder, valid):
    rows = sorted(tuple(r) for r in cj.kmeans_elbow(spark, folder).collect())
    assert [r[0] for r in rows] == list(range(1, 11))
    assert all(1 <= steps <= 10 and sse >= 0 for _, steps, sse in rows)
    x = valid[["ly6c", "cd11b", "sca1"]].to_numpy()
    total = float(((x - x.mean(axis=0)) ** 2).sum())
    assert abs(rows[0][2] - total) <= 1e-6 * total


def test_kmeans_random_start_follows_the_drawn_centres(spark, folder, valid):
    drawn = {r["cluster_id"]: list(r["centre"]) for r in cj.sample_centres(spark, folder).collect()}
    m, _, n, _, _ = brute_kmeans(valid[["ly6c", "cd11b", "sca1"]].to_numpy(), drawn)
    got = {r["cluster_id"]: r for r in cj.kmeans_random_start(spark, folder).collect()}
    expected = {cid: (n[j], m[j]) for j, cid in enumerate(sorted(drawn)) if n[j] > 0}
    assert set(got) == set(expected)
    for cid, (size, centre) in expected.items():
        assert got[cid]["n"] == size and close(got[cid]["ly6c"], centre[0])


def test_kmeans_on_sample_sizes_cover_all_cells(spark, folder, valid):
    rows = cj.kmeans_on_sample(spark, folder).collect()
    assert sum(r["n"] for r in rows) == len(valid)


def test_cluster_spread_and_model_on_any_markers(spark, duck, folder, valid):
    markers, start = start_set(duck, "s3_k4")
    x = valid[markers].to_numpy()
    m, *_ = brute_kmeans(x, start)
    dist = np.sqrt(((x[:, None] - m[None]) ** 2).sum(axis=2))
    nearest = dist.argmin(axis=1)
    got = {r["cluster_id"]: r for r in cj.cluster_spread(spark, folder).collect()}
    for j, cid in enumerate(sorted(start)):
        own = dist[nearest == j, j]
        if len(own):
            assert got[cid]["n"] == len(own) and got[cid]["sse"] == pytest.approx((own**2).sum())
            assert got[cid]["max_dist"] == pytest.approx(own.max())
    rows = cj.kmeans_nd_random_start(spark, folder).collect()
    five = valid[["ly6c", "cd11b", "sca1", "cd48", "b220"]].to_numpy()
    m, _, n, _, _ = brute_kmeans(five, {r["cluster_id"]: list(r["start"]) for r in rows})
    for r in rows:
        assert r["n"] == n[r["cluster_id"] - 1] and list(r["centre"]) == pytest.approx(list(m[r["cluster_id"] - 1]))


def test_step_of_many_models_is_compiled(spark):
    from geocyte.operators import clustering as cl

    points = spark.range(100).selectExpr("id * 1.0D as _f0", "id * 2.0D as _f1", "id * 3.0D as _f2")
    models = [{c: [c + 0.1, c + 0.2, c + 0.3] for c in range(1, k + 1)} for k in range(1, 11)]
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # the plan shows its generated code only when it is final
    try:
        sums = cl.assignment_sums(points, 3, models)
        debug = getattr(spark._jvm.org.apache.spark.sql.execution.debug, "package$")
        stages = getattr(debug, "MODULE$").codegenStringSeq(sums._jdf.queryExecution().executedPlan())
        sizes = [stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size())]
        assert sum(r["n"] for r in sums.collect()) == 100 * len(models)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert sizes and max(sizes) < 8000  # bytes; the JVM only interprets longer methods


def test_nearest_of_centres_that_differ_from_row_to_row(spark):
    from geocyte.functions.vectors import with_nearest

    rows = spark.createDataFrame([(1.0, 0.0, 5.0), (1.0, 9.0, 2.0), (1.0, 0.0, 2.0)], "x double, c1 double, c2 double")
    got = with_nearest(rows, ["x"], [(2, ["c2"]), (1, ["c1"])], "a").select("a.dist", "a.cluster_id").collect()
    assert [tuple(r) for r in got] == [(1.0, 1), (1.0, 2), (1.0, 1)]  # ties go to the lowest id
