"""Shared beginnings of conversations: a prefix tree over turns, and what sharing them saves.

Conversations that start with the same turns share a path from the root.  A node is
known by its depth and its smallest member, since a conversation passes one node at each depth.

Totals over subtrees come from parallel tree contraction: each round rakes all leaves
into their parents and compresses chains of nodes with one child, and the contracted nodes are expanded
again in reverse.  The number of rounds grows with the logarithm of the tree's size, not with its depth.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadtime.llm.tasks import shuffle_width, stored

#: Turns of one conversation that are summed in one task; longer conversations are split.
RUN_TURNS = 4096
#: Width of the ranges of ids that travel as one text towards a digest.
RUN_IDS = 4096
DIGEST_ROWS = 10_000


def running(rows: DataFrame, key: str, block: str, order: Sequence[Column], sums: dict[str, Column]) -> DataFrame:
    """``rows`` with running sums over each key, worked out block by block so that no key has to fit in one task.

    ``block`` must never fall along ``order``.
    """
    totals = rows.groupBy(key, block).agg(*[F.sum(v).alias(f"_{k}") for k, v in sums.items()])
    earlier = Window.partitionBy(key).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(key, block, *[F.coalesce(F.sum(f"_{k}").over(earlier), F.lit(0)).alias(f"_{k}") for k in sums])
    within = Window.partitionBy(key, block).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = rows.withColumns({k: F.sum(v).over(within) for k, v in sums.items()})
    return local.join(offsets, [key, block]).withColumns({k: F.col(k) + F.col(f"_{k}") for k in sums}).select(*rows.columns, *sums)


def numbered(turns: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Every turn as ``conv``, ``i`` (its place, from 1), ``bytes`` of the text, and ``x``, ``y``: hashes of role and text.

    Turns are ordered by number, null first; turns with the same number come in an order that rests on their
    content alone, and repeated rows count each.  Null roles and texts are empty.  The texts themselves
    are never shuffled.
    """
    role_, text_ = (F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")) for c in (role, text))
    rows = turns.select(
        F.col(f"`{conv}`").cast("long").alias("conv"), F.col(f"`{turn}`").alias("turn"), F.octet_length(text_).cast("long").alias("bytes"),
        *[F.xxhash64(F.lit(seed), role_, text_).alias(name) for seed, name in enumerate("xy")])
    rows = rows.groupBy("conv", "turn", "x", "y", "bytes").agg(F.count("*").alias("copies"))
    order = [F.col("turn").asc_nulls_first(), F.col("x"), F.col("y")]
    dealt = rows.repartitionByRange(shuffle_width(turns.sparkSession), F.col("conv"), *order)
    placed = running(stored(dealt.withColumn("part", F.spark_partition_id()), "turns"), "conv", "part", order, {"last": F.col("copies")})
    return placed.select("conv", F.explode(F.sequence(F.col("last") - F.col("copies") + 1, F.col("last"))).alias("i"), "bytes", "x", "y")


def branched(turns: DataFrame, base: Column, shared: Column, most_shared: int) -> DataFrame:
    """Every conversation with its first turns taken from another: ``conv``, ``d`` (place, from 1), ``bytes``, ``x``, ``y``.

    ``turns`` are ``numbered``.  A conversation gets the first ``shared`` turns of conversation ``base`` (all if that
    has fewer, none if it doesn't exist), then its own turns after its first ``shared``.  Both are
    expressions over ``conv``; ``shared`` is at most ``most_shared``.  A conversation left without a turn has no row.
    """
    convs = turns.select("conv").distinct().select("conv", base.alias("base"), shared.alias("h"))
    heads = turns.where(F.col("i") <= most_shared).select(F.col("conv").alias("base"), "i", "bytes", "x", "y")
    first = convs.join(heads, "base").where("i <= h").select("conv", F.col("i").alias("d"), "bytes", "x", "y")
    has = heads.groupBy("base").agg(F.max("i").alias("has"))
    own = turns.withColumns({"base": base, "h": shared}).where("i > h").join(has, "base", "left")
    at = F.col("i") - F.col("h") + F.least("h", F.coalesce("has", F.lit(0)))
    return first.unionByName(own.select("conv", at.alias("d"), "bytes", "x", "y"))


def prefixes(sequences: DataFrame) -> DataFrame:
    """``conv``, ``d``, ``bytes`` and ``p``, which is equal exactly where all turns up to this one are equal.

    A prefix is known by two sums of 64-bit hashes over place and turn, so a long conversation needs no pass from front to back.
    """
    marks = [F.xxhash64(F.lit(seed), "x", "y", "d").cast("decimal(20,0)").alias(name) for seed, name in enumerate("ab")]
    placed = sequences.select("conv", "d", "bytes", F.floor(F.col("d") / RUN_TURNS).alias("block"), *marks)
    sums = running(placed, "conv", "block", [F.col("d")], {"sa": F.col("a"), "sb": F.col("b")})
    return sums.select("conv", "d", "bytes", F.struct(*[F.col(c).cast("decimal(38,0)").alias(c) for c in ("sa", "sb")]).alias("p"))


def subtree_sums(nodes: DataFrame, values: Sequence[str]) -> DataFrame:
    """``node`` and the sums of ``values`` over its subtree, the node included, by parallel tree contraction.

    ``nodes`` has ``node``, ``parent`` (null at a root) and the values, all long.  Each round first rakes: all leaves leave
    the tree, and their parents take on what they held.  Then it compresses: of the nodes with a single child,
    those with a lower random rank than their neighbours in the chain leave too; the parent takes on child and values.
    What a raked node held is its total.  A compressed node's total is what it held plus the total of its child,
    which left in a later round; so the rounds are expanded from the last to the first.
    """
    def with_values(tree: DataFrame, gone: DataFrame) -> DataFrame:
        more = gone.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(*[F.sum(v).alias(f"_{v}") for v in values])
        return tree.join(more, "node", "left").select(
            "node", "parent", *[(F.col(v) + F.coalesce(f"_{v}", F.lit(0))).alias(v) for v in values], "rank")

    def above(tree: DataFrame) -> DataFrame:
        return tree.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
            F.count("*").alias("children"), F.min("node").alias("child"))

    # Ranks are hashed anew from round to round.
    left, rounds = nodes.select("node", "parent", *values, F.xxhash64("node").alias("rank")), []
    while True:
        left = stored(left.join(above(left), "node", "left"), "tree")
        if left.isEmpty():
            break
        leaves = left.where("children is null")
        inner = stored(with_values(left.where("children is not null"), leaves), "raked")
        chain = inner.where("parent is not null").join(above(inner).where("children = 1"), "node")
        near = chain.select(F.col("parent").alias("node"), "rank").unionByName(chain.select(F.col("child").alias("node"), "rank"))
        near = near.groupBy("node").agg(F.min("rank").alias("lowest"))
        gone = stored(chain.join(near, "node", "left").where("lowest is null or rank < lowest").select("node", "parent", "child", *values), "compressed")
        rest = with_values(inner.join(gone, "node", "left_anti"), gone)
        moved = gone.select(F.col("child").alias("node"), F.col("parent").alias("up"))
        left = rest.join(moved, "node", "left").select("node", F.coalesce("up", "parent").alias("parent"), *values, F.xxhash64("rank").alias("rank"))
        rounds.append((leaves.select("node", *values), gone))
    total = left.select("node", *values)
    for leaves, gone in reversed(rounds):
        below = total.select(F.col("node").alias("child"), *[F.col(v).alias(f"_{v}") for v in values])
        found = gone.join(below, "child").select("node", *[(F.col(v) + F.col(f"_{v}")).alias(v) for v in values])
        total = stored(total.unionByName(leaves).unionByName(found), "expanded")
    return total


def list_digests(members: DataFrame) -> DataFrame:
    """``node`` and ``digest``: the SHA-256 (hex) of its ``member`` numbers in ascending order, joined by commas.

    Members (long, each once in a node) are first joined within ranges of RUN_IDS numbers.  The pieces of a node then
    stream through one digest in order, so a node with very many members needs no memory for them.
    """
    pieces = members.groupBy("node", F.floor(F.col("member") / RUN_IDS).alias("range")).agg(
        F.array_join(F.sort_array(F.collect_list("member")).cast("array<string>"), ",").alias("piece"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest, done = None, hashlib.sha256(), []
        for batch in batches:
            for own, piece in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if own == node:
                    digest.update(b",")
                else:
                    if node is not None:
                        done.append((node, digest.hexdigest()))
                    node, digest = own, hashlib.sha256()
                digest.update(piece.encode())
            if len(done) >= DIGEST_ROWS:
                yield batch_of(done)
                done = []
        if node is not None:
            yield batch_of([*done, (node, digest.hexdigest())])

    def batch_of(rows: list[tuple[int, str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.string())],
                                          names=["node", "digest"])

    dealt = pieces.repartition(shuffle_width(members.sparkSession), "node").sortWithinPartitions("node", "range")
    return dealt.select("node", "piece").mapInArrow(run, "node long, digest string")


def prefix_tree(sequences: DataFrame, convs: DataFrame) -> DataFrame:
    """The prefix tree of all conversations, one row per node.

    ``sequences`` are the turns (``conv``, ``d``, ``bytes``, ``x``, ``y``); ``convs`` lists every ``conv``, those without a turn too,
    which are members of the root alone.  Returns ``conv_id`` (smallest member), ``depth``, ``parent_conv_id`` (null at the root), ``n_convs``
    (members), ``n_children``, ``n_leaves`` (in the subtree), ``saved_tokens`` (bytes of text in the subtree that need no
    second copy) and ``ends_sha256`` (digest of the conversations that end here).  Without conversations there is no root.
    """
    at = stored(prefixes(sequences), "prefixes")
    root = convs.agg(F.min("conv").alias("conv"), F.count("*").alias("members")).where("members > 0")
    found = at.groupBy("d", "p").agg(F.min("conv").alias("conv"), F.count("*").alias("members"), F.min("bytes").alias("bytes"))
    whole = root.select(F.lit(0).cast("long").alias("d"), F.lit(None).cast(at.schema["p"].dataType).alias("p"), "conv", "members", F.lit(0).cast("long").alias("bytes"))
    nodes = stored(whole.unionByName(found).withColumn("node", F.monotonically_increasing_id()), "prefix-nodes")

    # A node's smallest member passes the parent too, one turn earlier.
    before = at.select("conv", (F.col("d") + 1).alias("d"), F.col("p").alias("above"))
    parents = nodes.select((F.col("d") + 1).alias("d"), F.col("p").alias("above"), F.col("node").alias("parent"), F.col("conv").alias("parent_conv"))
    linked = nodes.where("d > 0").join(before, ["conv", "d"], "left")
    linked = linked.join(parents, (linked["d"] == parents["d"]) & linked["above"].eqNullSafe(parents["above"])).drop(parents["d"], parents["above"])
    children = linked.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    both = nodes.where("d = 0").unionByName(linked.drop("above"), allowMissingColumns=True).join(children, "node", "left")
    placed = stored(both.select("node", "parent", "conv", "d", "parent_conv", "members", F.coalesce("n_children", F.lit(0).cast("long")).alias("n_children"),
                                F.col("n_children").isNull().cast("long").alias("leaves"), ((F.col("members") - 1) * F.col("bytes")).alias("saved")), "placed-nodes")
    totals = subtree_sums(placed, ["leaves", "saved"])

    last = at.groupBy("conv").agg(F.max(F.struct("d", "p")).alias("end")).select(F.col("conv").alias("member"), "end.*")
    ends = last.join(nodes, ["d", "p"]).select("node", "member")
    idle = convs.join(at.where("d = 1"), "conv", "left_anti").select(nodes.where("d = 0").select("node").scalar().alias("node"), F.col("conv").alias("member"))
    digests = list_digests(ends.unionByName(idle))
    return placed.drop("leaves", "saved").join(totals, "node").join(digests, "node", "left").select(
        F.col("conv").alias("conv_id"), F.col("d").alias("depth"), F.col("parent_conv").alias("parent_conv_id"),
        F.col("members").alias("n_convs"), "n_children", F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"),
        F.coalesce("digest", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
