"""Line deduplication against a comparison of all pairs of lines."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from leadtime.llm.lines import PIECES, ShortLines, edit_distance, normal, rough_distance, similar, without_repeated_lines


def slow_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@given(st.text("abc ", max_size=25), st.text("abc ", max_size=25))
def test_edit_distance(a, b):
    assert edit_distance(a, b) == slow_distance(a, b)


@given(st.text("ab ", max_size=60), st.text("ab ", max_size=60), st.integers(0, 60))
def test_quick_distances_keep_their_side_of_the_limit(a, b, most):
    exact = slow_distance(a, b)
    assert all(found > most or found >= exact for way in PIECES for found in [rough_distance(a, b, most, *way)])
    assert (edit_distance(a, b, most) <= most) == (exact <= most)


@given(st.lists(st.text("abcé ", min_size=1, max_size=27), min_size=2, max_size=8))
def test_short_lines_compare_like_single_pairs(lines):
    own = ShortLines(lines)
    a, b = np.array(list(combinations(range(len(lines)), 2))).T
    assert own.distance(a, b).tolist() == [edit_distance(lines[i], lines[j]) for i, j in zip(a, b, strict=True)]
    assert own.similar(a, b).tolist() == [similar(lines[i], lines[j]) for i, j in zip(a, b, strict=True)]


def expected(rows: list[tuple[int, str | None]]) -> dict[int, str | None]:
    """What stays of each text when the first line of each connected group is kept."""
    places: dict[str, tuple[int, int]] = {}
    for doc, text in sorted(rows):
        for at, line in enumerate((text or "").split("\n")):
            if line.split():
                places.setdefault(normal(line), (doc, at))
    root = {line: line for line in places}

    def top(x: str) -> str:
        while root[x] != x:
            x = root[x]
        return x

    for a, b in combinations(places, 2):
        if similar(a, b):
            first, second = sorted((top(a), top(b)), key=places.get)
            root[second] = first
    out = {}
    for doc, text in rows:
        out[doc] = None if text is None else "\n".join(
            line for at, line in enumerate(text.split("\n")) if not line.split() or places[top(normal(line))] == (doc, at))
    return out


def test_result_matches_all_pairs(spark):
    rng = random.Random(11)
    vocabulary = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(200)]
    lines = [rng.choices(vocabulary, k=rng.randint(1, 30)) for _ in range(60)]
    rows: list[tuple[int, str | None]] = []
    for doc in range(50):
        own = []
        for _ in range(rng.randint(1, 6)):
            words = [*rng.choice(lines)]
            if rng.random() < 0.3:
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            if rng.random() < 0.3:
                words.append(words.pop(0))
            own.append(rng.choice(["", " ", "\t"]) + " ".join(words).capitalize())
        rows.append((doc, "\n".join(own)))
    rows += [(90, None), (91, ""), (92, "\n \n"), (93, " ".join(vocabulary * 40)), (94, " ".join(vocabulary * 40) + "\nnew")]
    docs = spark.createDataFrame([(d, t, "x", d) for d, t in rows], "doc_id long, text string, line string, gone long")
    got = {r["doc_id"]: r for r in without_repeated_lines(docs).collect()}
    assert {d: r["text"] for d, r in got.items()} == expected(rows)
    assert all(r["line"] == "x" and r["gone"] == d for d, r in got.items())
    assert sum(r["n_removed"] for r in got.values()) > 50


def short_pairs() -> list[str]:
    """Pairs of made-up lines of five to nine characters that differ in one."""
    rng = random.Random(4)
    lines = []
    for _ in range(200):
        line = rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(5, 9))
        lines.append("".join(line))
        line[rng.randrange(len(line))] = "."
        lines.append("".join(line))
    return lines


def test_search_finds_very_short_lines(spark):
    rows = list(enumerate(short_pairs()))
    got = {r["doc_id"]: r["text"] for r in without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    wanted = expected(rows)
    # The search goes by chance, so one pair in a hundred may be missed; no other line may go.
    assert sum(got[doc] != text for doc, text in wanted.items()) <= 2
    assert all(got[doc] == text for doc, text in wanted.items() if text)


def test_repeated_rows_keep_the_same_lines(spark):
    docs = spark.createDataFrame([(1, "first line\nsecond"), (1, "first line\nsecond"), (None, "FIRST  line")], "doc_id long, text string")
    got = sorted((r["doc_id"] or 9, r["text"]) for r in without_repeated_lines(docs).collect())
    assert got == [(1, "first line\nsecond"), (1, "first line\nsecond"), (9, "")]
    assert without_repeated_lines(docs.limit(0)).collect() == []
