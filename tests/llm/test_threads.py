"""The prefix tree of conversations against one built turn by turn."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from leadtime.llm import queries, threads

SCHEMA = "conv_id long, turn long, role string, text string, node string, d int"


def expected(rows: list[tuple]) -> set[tuple]:
    own = defaultdict(list)
    for conv, turn, role, text in rows:
        own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    turns = {c: [(r, t) for _, _, r, t in sorted(v)] for c, v in own.items()}
    whole = {}
    for c, mine in turns.items():
        h = zlib.crc32(str(c).encode()) % 9
        whole[c] = tuple(turns.get(c - c % 5, [])[:h] + mine[h:])
    members, children = defaultdict(list), defaultdict(set)
    for c in sorted(whole):
        for d in range(len(whole[c]) + 1):
            members[whole[c][:d]].append(c)
            if d:
                children[whole[c][:d - 1]].add(whole[c][:d])

    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[k] for k in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * len(node[-1][1].encode() if node else b"") + sum(saved[k] for k in children[node])
    return {(m[0], len(n), members[n[:-1]][0] if n else None, len(m), len(children[n]), leaves[n], saved[n],
             hashlib.sha256(",".join(str(c) for c in m if len(whole[c]) == len(n)).encode()).hexdigest()) for n, m in members.items()}


def found(spark, folder, rows) -> list[tuple]:
    turns = spark.createDataFrame([(*r, "clash", 7) for r in rows], SCHEMA)
    turns.write.parquet(f"{folder}/conversations.parquet")
    return [tuple(r) for r in queries.conversation_tree(spark, folder).collect()]


def test_tree_equals_one_built_turn_by_turn(spark, scratch):
    rng = random.Random(5)
    rows = []
    for conv in rng.sample(range(400), 150):
        for turn in range(rng.choice([1, 2, 4, 9, 12])):
            rows.append((conv, turn, rng.choice(["user", "assistant"]), rng.choice(["yes", "no", "é", "long " * 30])))
    rows += [(500, None, None, None), (500, 3, "user", "same"), (500, 3, "user", "same"), (503, 0, "", ""), (504, 0, None, "x" * 200_000)]
    rows += [(600 + c, t, "user", "copy") for c in range(40) for t in range(11)]
    got = found(spark, scratch, rows)
    assert len(got) == len(set(got))
    assert set(got) == expected(rows)


def test_one_very_long_conversation(spark, scratch, monkeypatch):
    monkeypatch.setattr(threads, "RUN_TURNS", 16)
    rows = [(5, t, "user", f"{t}") for t in range(300)] + [(6, t, "user", f"{t}") for t in range(200)]
    assert set(found(spark, scratch, rows)) == expected(rows)


def test_no_conversations(spark, scratch):
    assert found(spark, scratch, []) == []


def test_sums_over_a_deep_and_wide_tree(spark):
    rng = random.Random(3)
    parent = {0: None} | {i: i - 1 if i < 60 else rng.randrange(i) for i in range(1, 200)}
    want = {i: [1, i] for i in parent}
    for i in sorted(parent, reverse=True):
        if parent[i] is not None:
            want[parent[i]] = [a + b for a, b in zip(want[parent[i]], want[i], strict=True)]
    nodes = spark.createDataFrame([(i, p, 1, i) for i, p in parent.items()], "node long, parent long, one long, n long")
    assert {r["node"]: [r["one"], r["n"]] for r in threads.subtree_sums(nodes, ["one", "n"]).collect()} == want


def test_digests_stream_over_ranges(spark):
    ids = [*range(0, 9000, 3), 123_456_789]
    got = threads.list_digests(spark.createDataFrame([(1, i) for i in ids] + [(2, 9)], "node long, member long")).orderBy(F.col("node")).collect()
    assert [r["digest"] for r in got] == [hashlib.sha256(",".join(map(str, x)).encode()).hexdigest() for x in (ids, [9])]
