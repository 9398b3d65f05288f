"""SimHash groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import xxhash

from leadtime.llm.fingerprints import covering_masks, near_duplicates, spanning_links


def fingerprint(text: str | None, words: int) -> int:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    found = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    runs = [found[i: i + words] for i in range(len(found) - words + 1)] or ([found] if found else [])
    hashes = [xxhash.xxh64_intdigest(" ".join(run).encode(), 42) for run in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints: list[tuple[int, int]], radius: int) -> dict[int, int]:
    root = {doc: doc for doc, _ in prints}

    def top(x: int) -> int:
        while root[x] != x:
            x = root[x]
        return x

    for (a, p), (b, q) in combinations(prints, 2):
        if (p ^ q).bit_count() <= radius:
            low, high = sorted((top(a), top(b)))
            root[high] = low
    return {doc: top(doc) for doc in root}


def test_some_mask_is_clear_of_any_three_bits():
    masks = [int(m) for m in covering_masks(3)]
    for bits in combinations(range(64), 3):
        assert any(not mask & sum(1 << b for b in bits) for mask in masks)


def test_chains_in_one_bucket_stay_connected():
    prints = np.array([0, 0b111, 0b111111, 0xFFFF << 40, 0b111111111], np.uint64)
    left, right = spanning_links(np.zeros(5, np.uint64), prints, 3)
    assert len(left) == 3
    assert {*left.tolist(), *right.tolist()} == {0, 1, 2, 4}


def test_groups_match_all_pairs(spark):
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(400)]
    texts: list[str | None] = []
    for _ in range(30):
        words = rng.choices(vocabulary, k=rng.randint(3, 400))
        for _ in range(rng.randint(1, 4)):
            texts.append(" ".join(words))
            words = [*words]
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
    texts += [None, "", " \n\t", "One", "one", "two words", "ÀB c d e", texts[0], "word " * 30_000]
    rows = list(enumerate(texts, 10))
    rng.shuffle(rows)
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in rows], "doc_id long, text string, a int, component int")
    got = {r["doc_id"]: (r["fingerprint"] % (1 << 64), r["component_id"]) for r in near_duplicates(docs, 3, 3).collect()}
    prints = [(i, fingerprint(t, 3)) for i, t in rows]
    parents = groups(prints, 3)
    assert got == {i: (p, parents[i]) for i, p in prints}
    assert len(set(parents.values())) < len(rows)


def test_repeated_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(5, "a b c d"), (5, "a b c d"), (None, "a b c d")], "doc_id long, text string")
    assert [(r["component_id"]) for r in near_duplicates(docs, 3, 3).collect()] == [5, 5, 5]
    assert near_duplicates(docs.limit(0), 3, 3).collect() == []
