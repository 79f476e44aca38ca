from __future__ import annotations

import base64
import gzip
import hashlib
import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest

from geocyte.llm import archives, fingerprints, languages, mixing, quality


def test_binomial_tail():
    assert quality.binomial_tail(1, 3, 0.5) == pytest.approx(0.5)
    assert quality.binomial_tail(3, 3, 0.5) == 1.0


def test_edits_take_the_next_document(spark):
    texts = {3: "é" * 41, 10: None, 11: "abc def " * 40, 50: "xyz " * 9, 70: "abc def " * 40}
    rows = {r["doc_id"]: r for r in fingerprints.compare_with_edits(
        spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").repartition(3)).collect()}
    ids = sorted(texts)
    for i, doc_id in enumerate(ids):
        own, other = texts[doc_id] or "", texts[ids[(i + 1) % len(ids)]] or ""
        half = len(own) // 2
        assert rows[doc_id]["edited_sha256"] == hashlib.sha256((own[: len(own) - half] + other[:half]).encode()).hexdigest()
        assert rows[doc_id]["n_chars"] == len(own)
    assert rows[11]["fingerprint"] == rows[70]["fingerprint"] != rows[50]["fingerprint"]


def test_languages_on_held_out_texts(spark):
    common = {"en": "the of and with that from this which have been", "fr": "le de les pour dans avec cette sont plus une"}
    rng = random.Random(8)
    rows = [(i, " ".join(rng.choice(common[lang].split()) for _ in range(40)), lang) for i in range(400) for lang in ["en", "fr"][i % 2: i % 2 + 1]]
    rows += [(1000, "123 456", "en"), (1001, None, "fr")]
    got = {r["doc_id"]: r for r in languages.identify_held_out(spark.createDataFrame(rows, "doc_id bigint, text string, lang string")).collect()}
    held_out = [(lang, got[i]["lang_pred"]) for i, _, lang in rows[:400] if got[i]["held_out"]]
    assert len(held_out) > 40 and all(a == b for a, b in held_out)
    assert got[1000]["lang_pred"] == got[1001]["lang_pred"] == "und"


def test_dictionaries_learn_from_whole_texts(spark):
    text = "header " * 300 + "".join(f"part{i:04d} " for i in range(2000))
    learned = languages.learn_dictionaries(spark.createDataFrame([(1, text, "en"), (2, "short", "en")], "doc_id bigint, text string, lang string"))
    parts = {int(p) // 400 for p in re.findall("part([0-9]{4})", learned["en"].decode())}
    assert len(parts) >= 3 and "short" in learned["en"].decode() and len(learned["en"]) < 1100


def test_budget_is_met_as_nearly_as_any_choice():
    rng = random.Random(7)
    for _ in range(60):
        sizes = rng.sample(range(3, 40), 4)
        counts = [rng.randrange(1, 4) for _ in sizes]
        budget = rng.randrange(0, sum(s * c for s, c in zip(sizes, counts)) + 1)
        taken = mixing.fit_budget(sizes, counts, budget)
        words_taken = sum(s * t for s, t in zip(sizes, taken))
        assert all(0 <= t <= c for t, c in zip(taken, counts)) and words_taken <= budget
        free = [range(c * budget // max(1, sum(s * n for s, n in zip(sizes, counts))), c + 1) for c in counts]
        assert words_taken == max(x for combo in itertools.product(*free) if (x := sum(s * t for s, t in zip(sizes, combo))) <= budget)


@pytest.mark.parametrize(("factor", "within"), [(1, 0), (1000, 0.01), (10**7, 0.01)])
def test_budget_is_met_from_either_side(factor, within):
    rng = random.Random(4)
    for _ in range(60):
        sizes = [factor * s + rng.randrange(max(1, factor // 2)) for s in rng.sample(range(3, 60), 3)]
        counts, repeats = [rng.randrange(1, 3) for _ in sizes], rng.randrange(1, 4)
        budget = rng.randrange(0, sum(s * c for s, c in zip(sizes, counts)) + 1)
        taken = mixing.fit_nearest(sizes, counts, budget, repeats)
        assert all(0 <= t <= c * repeats for t, c in zip(taken, counts))
        every = itertools.product(*(range(c * repeats + 1) for c in counts))
        best = min(abs(budget - sum(s * t for s, t in zip(sizes, x))) for x in every)
        assert abs(budget - sum(s * t for s, t in zip(sizes, taken))) <= best + within * budget
    assert mixing.fit_nearest([5_000_000, 1000], [1, 1000], 4_000_000, 3) in ([1, 0], [0, 3000])
    assert mixing.fit_nearest([1000], [1], 900, 3) == [1]
    assert mixing.fit_nearest([95_000, 560_000, 568_000], [1, 1, 1], 188_240, 2) == [2, 0, 0]


def test_mix_repeats_small_documents_beside_a_dominant_one(spark):
    rows = [(0, "w " * 900, "a"), *((i, "w " * 10, "a") for i in range(1, 11)), (20, "w " * 1100, "b"), (21, "w " * 2900, "c")]
    got = mixing.mix_sources(spark.createDataFrame(rows, "doc_id bigint, text string, source string"), weights=(3, 11, 36)).toPandas()
    own = got[got["source"] == "a"]
    assert own["target"].iloc[0] == pytest.approx(300) and (own["copies"] * own["size"]).sum() == 300
    assert set(own["copies"]) == {0, 3}


def test_mix_meets_targets_and_repeats(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(["w"] * rng.randrange(1, 60)), source) for i, source in enumerate(["a"] * 300 + ["b"] * 40 + ["c"] * 9 + [None] * 50)]
    rows += [(1000 + i, "w " * 7, "a") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    got = mixing.mix_sources(docs).toPandas()
    assert got["size"].sum() == pytest.approx(got.groupby("source", dropna=False)["target"].first().sum())
    for _, own in got.groupby("source", dropna=False):
        target = own["target"].iloc[0]
        assert target <= 3 * own["source_size"].iloc[0] + 1e-6 and own["copies"].max() <= 3
        assert abs((own["copies"] * own["size"]).sum() - target) <= 2
    again = mixing.mix_sources(docs.repartition(5)).toPandas()
    assert dict(zip(got["doc_id"], got["copies"])) == dict(zip(again["doc_id"], again["copies"]))


def _arc(version, lines):
    fields = "URL IP-address Archive-date Content-type " + ("" if version == 1 else "Result-code Checksum Location Offset Filename ") + "Archive-length"
    head = f"{version} 0 Test\n{fields}\n\n".encode()
    return b"filedesc://x.arc 0.0.0.0 20010203040506 text/plain %d\n" % len(head) + head + b"\n" + b"".join(
        line + b" %d\n" % len(block) + block + b"\n" for line, block in lines)


def test_arc_versions_become_warc(spark, tmp_path):
    page = b"HTTP/1.0 200 OK\r\nContent-Length: 21\r\n\r\n<p>WARC/1.1\r\n\r\nsame\n"
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc" / "one.arc").write_bytes(_arc(1, [
        (b"http://a.example/with space 192.0.2.1 20010203040506 text/html", page), (b"dns:a.example 192.0.2.1 20010203040500 text/dns", b"plain")]))
    (tmp_path / "arc" / "two.arc.gz").write_bytes(gzip.compress(_arc(2, [
        (b"http://b.example/ 192.0.2.2 20020203040506 text/html 200 abc - 17 two.arc", page)])))
    archives.convert_archives(spark, str(tmp_path / "arc"), str(tmp_path / "warc"))
    got = {r["target_uri"]: r for r in archives.read_warc(spark, str(tmp_path / "warc")).collect()}
    first, later = got["http://a.example/with space"], got["http://b.example/"]
    assert (first["record_type"], later["record_type"], got["dns:a.example"]["record_type"]) == ("response", "revisit", "resource")
    assert bytes(first["payload"]) == page.partition(b"\r\n\r\n")[2] and first["date"] == "2001-02-03T04:05:06Z"
    assert later["refers_to"] == first["record_id"] and later["payload_digest"] == first["payload_digest"]
    with pytest.raises(ValueError, match="declared length"):
        list(archives.parse_arc("cut.arc", _arc(1, [(b"http://a.example/ 192.0.2.1 2001 text/html", page)])[:-20]))


def test_each_payload_is_stored_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archives, "FILE_BYTES", 200)
    rng = random.Random(3)
    pages = [(rng.choice([i, i, None]), rng.choice([b"", b"one", b"two\r\n\r\n", "é".encode() * 30, b"page %d" % i])) for i in range(60)]
    pages += pages[:5]  # repeated pages

    def block(page_id, html):
        return b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\nX-Id: %s\r\n\r\n" % (len(html), b"" if page_id is None else b"%d" % page_id) + html

    (tmp_path / "arc").mkdir()
    for i in range(3):
        (tmp_path / "arc" / f"{i}.arc").write_bytes(_arc(1, [(b"http://a.example/ 192.0.2.1 2001 text/html", block(*p)) for p in pages[i::3]]))
    archives.convert_archives(spark, str(tmp_path / "arc"), str(tmp_path / "warc"), order=archives.header_number("X-Id"))
    assert len(list((tmp_path / "warc").glob("part-*"))) > 3
    got = archives.stored_payloads(spark, str(tmp_path / "warc"), "X-Id").collect()
    stored = {html: min((p for p, h in pages if h == html and p is not None), default=None) for _, html in pages}
    want = Counter((p, len(h), archives.payload_digest(h), stored[h]) for p, h in pages)
    assert Counter((r["page_id"], r["payload_bytes"], r["payload_digest"], r["refers_to"] if r["record_type"] == "revisit" else r["page_id"])
                   for r in got) == want
    assert Counter(r["payload_digest"] for r in got if r["record_type"] == "response") == Counter(map(archives.payload_digest, stored))


def test_no_records_make_empty_archives(spark, tmp_path):
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc" / "none.arc").write_bytes(_arc(1, []))
    archives.convert_archives(spark, str(tmp_path / "arc"), str(tmp_path / "warc"))
    assert archives.stored_payloads(spark, str(tmp_path / "warc"), "X-Id").collect() == []
