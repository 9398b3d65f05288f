"""Decoding of disguised words and a classifier on them.  All insults and disguises are made up for the tests."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from leadtime.llm import toxicity

PLAIN = "you are a total idiot and a real moron said the loser to the clown while that stupid trash went down the pathetic road " * 20


@pytest.fixture(scope="module")
def letters():
    kind = np.concatenate([[0, 0], toxicity.CLASS[np.frombuffer(PLAIN.encode(), np.uint8)]])
    counts = np.zeros((toxicity.CLASSES,) * 3, np.int64)
    np.add.at(counts, (kind[:-2], kind[1:-1], kind[2:]), 1)
    return toxicity.language_model(counts)


def words(text: str, letters: np.ndarray) -> set[bytes]:
    return set().union(*(w for _, w in toxicity.restored_words([text.encode()], letters)))


@pytest.mark.parametrize(("text", "word"), [
    ("what an id10t!", b"idiot"), ("i d i o t", b"idiot"), ("so, s-t-u-p-i-d.", b"stupid"), ("IDIOOOOOT", b"idiot"),
    ("a l0$er.", b"loser"), ("(tr@sh)", b"trash"), ("plain moron", b"moron"), ("x " * 600_000 + "m0r0n", b"moron"),
])
def test_disguised_words_are_read(letters, text, word):
    assert word in words(text, letters)


def test_viterbi_equals_trying_every_reading(letters):
    def cost(text: bytes, picks: tuple[int, ...]) -> float:
        total, a, b = 0.0, 0, 0
        for c, k in zip(text, picks, strict=True):
            total += toxicity.COST[c, k]
            kind = toxicity.KIND[c, k]
            if kind >= 0:
                total, a, b = total + letters[a, b, kind], b, kind
        return total + letters[a, b, 0]

    for text in (b"1d1ot", b"m0r0n", b"l0$er", b"5tup1d", b"a7", b"idiO"):
        best = max(itertools.product(range(toxicity.OPTIONS), repeat=len(text)), key=lambda picks: cost(text, picks))
        want = bytes(toxicity.WRITE[c, k] for c, k in zip(text, best, strict=True)).replace(b"\0", b"")
        assert toxicity.decoded([text, b"longer words beside it"], letters)[0] == want


def test_unseen_texts(spark):
    rng = random.Random(1)
    plain = ["".join(rng.choices(["ba", "ko", "mi", "ne", "lu", "ta", "sy", "ho"], k=3)) for _ in range(400)]
    rude = ["idiot", "moron", "trashy"]
    hidden = ["1diot", "m0ron", "tr@shy"]
    rows = []
    for i in range(900):
        own = rng.choices(plain, k=40)
        if i % 3 == 0:
            own[rng.randrange(40)] = rng.choice(rude if i < 600 else rude + hidden)
        rows.append((i, " ".join(own), "clash"))
    rows += [(900, None, None), (901, "", ""), (902, "1" * 300_000, ""), (None, "idiot", ""), (0, "twice", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(600)] + [(None, 1), (5, None), (5, 0)], "doc_id long, toxic int")
    found = toxicity.scored(docs, toxicity.train(docs, labels)).collect()
    assert len(found) == len(rows)
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in found)
    got = {r["doc_id"]: r["predicted"] for r in found[:900]}
    assert sum(got[i] == (i % 3 == 0) for i in range(600, 900)) >= 290
    assert not any(r["predicted"] for r in found[900:903])


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    clean = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    for labels in (none, clean):
        assert all(r["score"] < 1e-9 for r in toxicity.scored(docs, toxicity.train(docs, labels)).collect())
    assert toxicity.scored(docs.limit(0), toxicity.train(docs.limit(0), none)).collect() == []
