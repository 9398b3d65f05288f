"""Repeated passages against a search of every window, and suffix arrays against plain sorting."""

from __future__ import annotations

import random
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from leadtime.llm.repeats import MANY, MATCH, SORT_BYTES, STRETCH, settle, suffix_array, without_repeats


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdeé", k=rng.randint(2, 9))) for _ in range(n))


def expected(rows: list[tuple[int | None, str | None]]) -> dict[tuple, tuple[int, int, int, bytes]]:
    """Sizes, removed bytes, removed runs and what stays, by id and text."""
    texts = {(d is None, d or 0, zlib.crc32((t or "").encode()), d, t or "") for d, t in rows}
    seen, out = set(), {}
    for *_, doc, text in sorted(texts, key=lambda x: x[:3]):
        raw = text.encode()
        gone = bytearray(len(raw))
        for i in range(len(raw) - MATCH + 1):
            window = raw[i: i + MATCH]
            if window in seen:
                gone[i: i + MATCH] = b"\1" * MATCH
            seen.add(window)
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[doc, text] = (len(raw), sum(gone), runs, bytes(c for c, g in zip(raw, gone, strict=True) if not g))
    return out


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 3), max_size=60))
def test_suffix_array_sorts_suffixes(text):
    assert suffix_array(np.array(text, np.int64)).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def test_removed_bytes_match_a_full_search(spark):
    rng = random.Random(5)
    passages = [words(rng, n) for n in (18, 25, 60, 200)]
    rows = [(i, words(rng, 20) + rng.choice(passages) + words(rng, rng.randint(0, 30))) for i in range(60)]
    rows += [(100, passages[3] + passages[3]), (101, "x" * 5000), (102, "x" * 99), (103, "x" * 100), (104, None), (105, ""),
             (106, passages[2][:-1] + "Z"), (106, passages[2][:-1] + "Z"), (107, "one text"), (107, passages[1] + "!"),
             (None, passages[0] + " " + passages[1]), (108, "é" * 300)]
    docs = spark.createDataFrame([(d, t, "kept", i) for i, (d, t) in enumerate(rows)], "doc_id long, text string, tag string, row long")
    got = without_repeats(docs).collect()
    want = expected(rows)
    assert len(got) == len(rows)
    assert {r["row"] for r in got} == set(range(len(rows)))
    for r in got:
        assert r["tag"] == "kept"
        assert (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) == want[r["doc_id"], r["text"] or ""]


def test_no_sort_holds_an_anchor_of_very_many_texts():
    records = np.zeros(SORT_BYTES // MATCH + 3, STRETCH)
    records["doc"] = records["content"] = np.arange(len(records))
    records["key"][-3:] = 1
    leads = {doc: lead for batch in settle(records) for doc, lead in zip(batch["doc"].to_pylist(), batch["lead"].to_pylist(), strict=True)}
    assert [leads[i] for i in range(len(records))] == [MANY] * (len(records) - 3) + [0] * 3


def test_passage_in_very_many_texts(spark):
    rng = random.Random(6)
    passage = words(rng, 25)
    rows = [(i, words(rng, 3) + passage + words(rng, 3)) for i in range(SORT_BYTES // MATCH + 500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    want = expected(rows)
    for r in without_repeats(docs).collect():
        assert (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) == want[r["doc_id"], r["text"]]


def test_text_result_leaves_no_broken_characters(spark):
    passage = "é" * 80
    docs = spark.createDataFrame([(1, "a" + passage), (2, "b" + passage + "c")], "doc_id long, text string")
    kept = {r["doc_id"]: r["kept"] for r in without_repeats(docs, as_text=True).collect()}
    assert kept[2] == "bc"


def test_empty_table(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
