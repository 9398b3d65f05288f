"""Differences between sources against counting every term in every source."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from leadtime.llm import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def expected(rows: list[tuple], least: int, top: int) -> set[tuple]:
    counts, docs, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        found = [x.translate(LOWER) for x in TERM.findall(text or "")]
        counts[lang or "", source or ""].update(found)
        docs[lang or ""].update(set(found))
        groups[lang or ""].add(source or "")
    out = set()
    for lang, sources in groups.items():
        kept = [t for t, n in docs[lang].items() if n >= least]

        def shares(count: Counter, kept=kept) -> dict[str, int]:
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}

        whole = shares(sum((counts[lang, s] for s in sources), Counter()))
        own = {s: shares(counts[lang, s]) for s in sources}
        for s in sources:
            far = {o: sum((own[s][t] - own[o][t]) ** 2 // (own[s][t] + own[o][t]) for t in kept) for o in sources if o != s}
            words = {t: (own[s][t] - whole[t]) ** 2 // (own[s][t] + whole[t]) for t in kept if counts[lang, s][t] and own[s][t] > whole[t]}
            for part, values, most in (("pair", far, len(far)), ("term", words, top)):
                ranked = sorted(values.items(), key=lambda x: (-x[1], x[0].encode()))[:most]
                out |= {(lang, s, part, item, value, rank) for rank, (item, value) in enumerate(ranked, 1)}
    return out


def test_equals_counting_everything(spark, monkeypatch):
    monkeypatch.setattr(divergence, "CELLS", 64)
    monkeypatch.setattr(divergence, "PIECE_BYTES", 50)
    rng = random.Random(4)
    words = ["Apple", "apple", "É", "é", "ß9ß", "x-y", "naïve", "Ωmega", "日本", "\x7f", "don't", "[k]", " ", *(f"w{chr(97 + i)}" for i in range(20))]
    rows = [(" ".join(rng.choices(words[i % 5:], k=rng.choice([0, 1, 30]))), rng.choice(["en", "de", None]), rng.choice(["a", "b", "ü", None, "z"])) for i in range(200)]
    rows += [(None, "fr", "a"), ("", "fr", "b"), ("few words", "it", "only"), ("Long " * 5000 + "apple", "en", "a")] + [rows[0]] * 15
    docs = spark.createDataFrame([(*r, 1, "clash") for r in rows], "text string, lang string, source string, n int, term string")
    got = [tuple(r) for r in divergence.divergence(docs, 5, 3).collect()]
    assert len(got) == len(set(got))
    assert set(got) == expected(rows, 5, 3)


def test_no_documents(spark):
    assert divergence.divergence(spark.createDataFrame([], "text string, lang string, source string")).collect() == []


def test_shares_of_very_large_counts(spark):
    n, total = 8 * 10**17, 3 * 10**18
    row = spark.createDataFrame([(n, total, 10**6)], "n long, total long, terms long").select(divergence.share("n", "total")).first()
    assert row[0] == 1 + 10**9 * (n + 2) // (total + 2 * 10**6)
