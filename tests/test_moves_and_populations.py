"""Moves between localities and cell populations equal their definitions worked out row by row."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime

import pytest

from geocyte.operators import photos as ph
from geocyte.plans import cytometry_jobs as cj
from geocyte.plans import photo_jobs as pj
from geocyte.sources.tables import load


def test_locality_moves(spark, any_folder):
    keys = {r["place_id"]: r["locality_key"] for r in pj.place_locality_key(spark, any_folder).collect()}
    taken = defaultdict(list)
    for r in load(spark, any_folder, "photos").collect():
        if r["owner"] is None or r["place_id"] not in keys or len(r["date_taken"] or "") < 19:
            continue
        try:
            datetime.strptime(r["date_taken"][:19], "%Y-%m-%d %H:%M:%S")
        except ValueError:
            continue
        taken[r["owner"]].append((r["date_taken"][:19], r["photo_id"], keys[r["place_id"]]))
    moves, owners = defaultdict(int), defaultdict(set)
    for owner, rows in taken.items():
        rows.sort()
        for (*_, a), (*_, b) in zip(rows, rows[1:]):
            if a != b:
                moves[a, b] += 1
                owners[a, b].add(owner)
    got = {(r["from_key"], r["to_key"]): (r["n_moves"], r["n_owners"]) for r in pj.locality_moves(spark, any_folder).collect()}
    assert got == {pair: (n, len(owners[pair])) for pair, n in moves.items()} and got


def test_moves_shuffle_the_photos_of_a_day_once(spark, folder):
    moves = pj.locality_moves(spark, folder)
    moves.collect()
    plan = moves._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    # The moves within a day and from day to day come from one read and one shuffle of the photos.
    assert plan.count("photos.parquet") == 1 and "ReusedExchange" in plan


def test_moves_of_odd_rows(spark):
    photos = spark.createDataFrame([
        ("1", "ann", "2001-05-01 23:59:59.0", "a"), ("1", "ann", "2001-05-01 23:59:59.0", "a"),
        ("3", "ann", "2001-05-02 00:00:00.0", "b"), ("2", "ann", "2001-05-02 00:00:00.0", "c"),
        (None, "ann", "2001-05-02 00:00:00.0", "b"), ("4", "ann", "2001-02-29 10:00:00.0", "c"),
        ("5", "ann", "2001-05-02 00:00", "c"), ("6", "ann", None, "c"), ("7", "ann", "2001-05-01 23:59:59.5", "none"),
        ("8", None, "2001-05-01 10:00:00.0", "a"), ("9", None, "2001-05-01 11:00:00.0", "b"),
        ("9", "bob", "0001-01-01 00:00:00.0", "a"), ("8", "bob", "9999-12-31 23:59:59.0", "b"),
    ], "photo_id string, owner string, date_taken string, place_id string")
    places = spark.createDataFrame([("a", "A"), ("b", "B"), ("c", "C")], "place_id string, locality_key string")
    # Ann: A, A, then in one second B (no photo id), C, B. Bob: A, B.
    assert {tuple(r) for r in ph.locality_moves(photos, places).collect()} == {
        ("A", "B", 2, 2), ("B", "C", 1, 1), ("C", "B", 1, 1)}


def test_immune_response(spark, any_folder):
    cells = defaultdict(lambda: defaultdict(int))
    for r in cj.classify_cells(spark, any_folder).groupBy("sample", "cluster_id").count().collect():
        cells[r["sample"]][r["cluster_id"]] += r["count"]
    visits = defaultdict(set)
    for r in load(spark, any_folder, "experiments").collect():
        if r["sample"] != "sample" and r["kind"] is not None and r["day"] is not None and r["sample"] in cells:
            visits[r["kind"], r["day"]].add(r["sample"])
    rows = cj.immune_response(spark, any_folder).collect()
    assert len(rows) == 8 * len(visits) > 0
    for r in rows:
        samples = visits[r["kind"], r["day"]]
        of = [cells[s][r["cluster_id"]] for s in samples]
        assert (r["n_samples"], r["n_cells"]) == (len(samples), sum(of))
        assert r["mean_share"] == pytest.approx(
            sum(n / sum(cells[s].values()) for n, s in zip(of, samples)) / len(samples))
