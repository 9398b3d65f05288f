"""Nearest neighbours against brute force, and archives against the pages they were made from."""

from __future__ import annotations

import hashlib
import zlib
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from leadtime.llm import warc
from leadtime.llm.neighbours import nearest


def brute(rows: dict[int, np.ndarray], queries: list[int], k: int = 10) -> dict[int, list[tuple[int, float]]]:
    ids = np.array(sorted(rows))
    values = np.array([rows[i] for i in ids], np.float64)
    out = {}
    for q in queries:
        away = np.sqrt(((values - rows[q]) ** 2).sum(axis=1))
        order = [j for j in np.lexsort((ids, away)) if ids[j] != q][:k]
        out[q] = [(int(ids[j]), float(away[j])) for j in order]
    return out


def test_few_vectors_are_searched_whole(spark):
    rng = np.random.default_rng(4)
    rows = {i: rng.integers(-3, 4, 6).astype(np.float32) for i in range(1, 400)}
    rows |= {i: rows[1] for i in range(400, 450)}
    rows = {i: v for i, v in rows.items() if v.any()}
    listed = [(i, v.tolist(), 0) for i, v in rows.items()] + [(7, rows[7].tolist(), 0)]
    unfit = [(1000, None, 0), (1100, [0.0] * 6, 0), (1200, [float("nan")] * 6, 0), (1300, [None, *[1.0] * 5], 0), (1400, [float("inf")] * 6, 0),
             (1500, [], 0)]
    vectors = spark.createDataFrame(listed + unfit, "vec_id long, embedding array<float>, leaf int")
    found: dict[int, list] = {}
    for r in nearest(vectors, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    want = brute(rows, [i for i in rows if i % 20 == 0])
    assert {q: [i for i, _ in near] for q, near in found.items()} == {q: [i for i, _ in near] for q, near in want.items()}
    assert np.allclose([s for q in want for _, s in found[q]], [s for q in want for _, s in want[q]], rtol=0, atol=1e-12)
    assert nearest(vectors.limit(0), F.lit(True)).collect() == []


def test_recall(spark, medium_dir):
    vectors = spark.read.parquet(f"{medium_dir}/embeddings.parquet")
    rows = {r["vec_id"]: np.array(r["embedding"], np.float64) for r in vectors.collect()
            if r["embedding"] and None not in r["embedding"] and np.isfinite(r["embedding"]).all() and any(r["embedding"])}
    queries = [i for i in rows if i % 100 == 0]
    want = {(q, i) for q, near in brute(rows, queries).items() for i, _ in near}
    got = {(r["query_id"], r["vec_id"]) for r in nearest(vectors, F.col("vec_id") % 100 == 0).collect()}
    assert len(got & want) >= 0.9 * len(want)


def test_recall_with_many_equal_vectors(spark):
    rng = np.random.default_rng(0)
    values = rng.normal(size=(20_000, 24)).astype(np.float32)
    equal = rng.random(len(values)) < 1 / 3
    values[equal] = values[0] / 4
    rows = dict(enumerate(values))
    queries = [i for i in rows if i % 100 == 0 and not equal[i]]
    want = {(q, i) for q, near in brute(rows, queries).items() for i, _ in near}
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in rows.items()], "vec_id long, embedding array<float>")
    got = {(r["query_id"], r["vec_id"]) for r in nearest(vectors, F.col("vec_id").isin(queries)).collect()}
    assert len(got & want) >= 0.9 * len(want)


def test_repeated_rows_take_no_places(spark):
    rows = [(i, [1.0, 2.0]) for i in range(1, 21)] + [(i, [float(i), 0.0]) for i in range(30, 40)]
    vectors = spark.createDataFrame(rows * 2, "vec_id long, embedding array<float>")
    got = nearest(vectors, F.col("vec_id") == 20).orderBy("rank").collect()
    assert [(r["vec_id"], r["score"]) for r in got] == [(i, 0.0) for i in range(1, 11)]


def test_pages_come_back_from_their_archives(spark):
    long = "<p>" + "é" * 100
    rows = [(3, "http://a.example/ü?q=1 2", long), (2, None, long), (9, "http://b.example", long), (4, "", None), (5, "u", ""), (6, "u", "short"),
            (7, "u", "short"), (8, "u\r\nX: y", "WARC/1.1\r\n\r\n" * 3), (10, "u", "x" * 3_000_000)]
    pages = spark.createDataFrame([(*r, "d") for r in rows], "page_id long, url string, html string, digest string")
    got = {r["page_id"]: r for r in warc.archived(pages).collect()}
    assert len(got) == len(rows)
    for page, _, html in rows:
        raw, r = (html or "").encode(), got[page]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(raw), hashlib.sha256(raw).hexdigest())
        again = page in (3, 9)
        assert (r["record_type"], r["refers_to"]) == (("revisit", 2) if again else ("response", None))
        assert (r["payload"] is None) if again else (bytes(r["payload"]) == raw)
    assert warc.archived(pages.limit(0)).collect() == []


def test_each_record_becomes_a_member(spark, scratch):
    source, target = Path(scratch, "in"), Path(scratch, "out")
    source.mkdir()
    # Records made up for this test.
    whole = [warc.record(i, f"http://h.example/{i}", b"x" * i, "0", None, "2020-01-01T00:00:00Z") for i in range(50)]
    deflate = zlib.compressobj(wbits=31)
    (source / "one.warc.gz").write_bytes(deflate.compress(b"".join(whole)) + deflate.flush())
    archives = spark.createDataFrame([("one.warc.gz",)], "archive string")
    index = warc.normalise(archives, f"file://{source}", f"file://{target}").collect()
    made = {zlib.decompress((target / r["archive"]).read_bytes()[r["offset"]: r["offset"] + r["length"]], 31) for r in index}
    assert made == set(whole)


def test_cut_off_archive_is_an_error():
    whole = warc.record(1, None, b"payload", "0", None, "2020-01-01T00:00:00Z")
    with pytest.raises(ValueError, match="ends within"):
        list(warc.records(iter([whole, whole[:-9]])))
