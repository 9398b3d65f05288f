"""Rule measurements against slow counting, policies, site quality and language identification."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from leadtime.llm import language, rules
from leadtime.llm.sites import site_quality

ODD = [None, "", " \n ", "a b c d e\na b c d e\n\n a b c d e", "x y z", "one\r\ntwo\x0bthree # $ <p>", "w " * 5000, "ÀÉ! WOW! " * 12,
       "\x1c a \x85 b", "a b c d e f a b c d e"]


def measured(text: str | None) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    places: dict[tuple, list[int]] = {}
    for i in range(len(words) - 4):
        places.setdefault(tuple(words[i: i + 5]), []).append(i)
    again = {i + k for at in places.values() if len(at) > 1 for i in at for k in range(5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            sum(x in lines[:i] for i, x in enumerate(lines)), len(again))


def test_measurements_and_base_policy(spark, small_dir):
    odd = spark.createDataFrame(list(enumerate(ODD, 1_000_000)), "doc_id long, text string")
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").unionByName(odd)
    found = rules.ledger(docs).withColumn("base", rules.fails(rules.BASE))
    got = {r["doc_id"]: r for r in found.collect()}
    for doc, text in docs.collect():
        want = measured(text)
        assert tuple(got[doc][m] for m in rules.MEASURES[:5]) == want, (doc, text)
        assert got[doc]["base"] == (want[0] < 10 or 100 * want[4] > 20 * want[0])
    assert rules.ledger(docs.limit(0)).collect() == []


def test_ablations_count_documents(spark):
    ledger = spark.createDataFrame([(0,), (1,), (1,), (2,), (3,), (4,)], "failed long")
    got = {(r["policy"], r["rule"]): (r["failing"], r["dropped"], r["only_this_rule"]) for r in rules.ablations(ledger).collect()}
    assert got["1", "few_words"] == (3, 4, 2)
    assert got["1", "repeated_windows"] == (2, 4, 1)
    assert got["2", "symbols"] == (1, 5, 1)


def test_sparse_sites_lean_on_the_whole(spark):
    rng = random.Random(2)
    vocabulary = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(300)]
    rows = []
    for i in range(600):
        site = "bad" if i < 200 else "good" if i < 400 else f"mixed{i % 10}"
        rows.append((i, " ".join(rng.choices(vocabulary, k=60)), site))
    rows += [(600, " ".join(rng.choices(vocabulary, k=60)), "new"), (601, None, None), (602, "", "bad"), (600, "twice", "new")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, site string").withColumn("good", F.lit("clash"))
    labels = spark.createDataFrame([(i, int(s == "good" or s.startswith("mixed") and i % 2 == 0)) for i, _, s in rows[:600]] + [(None, 1)],
                                   "doc_id long, quality int")
    got = site_quality(docs, labels, F.col("site"), F.lit("all")).collect()
    assert len(got) == len(rows)
    site = {r["doc_id"]: r["site_score"] for r in got}
    assert site[0] < 0.1 < 0.3 < site[600] < 0.7 < 0.9 < site[300]
    assert all(0 <= r["score"] <= 1 for r in got)
    assert len(site_quality(docs, labels.limit(0), F.col("site"), F.lit("all")).collect()) == len(rows)
    assert site_quality(docs.limit(0), labels, F.col("site"), F.lit("all")).collect() == []


def test_languages_of_unseen_texts(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet").where("lang is not null and text is not null")
    unseen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = language.train(docs.where(~unseen))
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, "12 + 3!")], "doc_id long, text string")
    got = {r["doc_id"]: r for r in language.identify(docs.where(unseen).select("doc_id", "text").unionByName(odd), model).collect()}
    for doc in (-1, -2, -3):
        assert (got[doc]["lang_pred"], got[doc]["score"]) == ("und", 0.0)
    truth = {r["doc_id"]: r["lang"] for r in docs.where(unseen).collect()}
    assert sum(got[d]["lang_pred"] == lang for d, lang in truth.items()) >= 0.95 * len(truth)
    assert all(0 <= r["score"] <= 1 for r in got.values())


def test_no_training_texts(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    model = language.train(none)
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    assert language.identify(docs, model).first()["lang_pred"] == "und"
    assert language.identify(none, model).collect() == []
