"""SimHash fingerprints, and the links between those that differ in few bits.

The search for close fingerprints uses covering masks: every bit gets a
non-zero code of ``radius`` + 1 bits, and the mask of each non-zero vector v
keeps the bits whose code has an odd product with v.  Any ``radius`` differing
bits give that many equations, which some v solves with even products only; under its mask the
two fingerprints are equal.  So every close pair meets in some table, with
certainty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadtime.llm.components import components
from leadtime.llm.tasks import exchange, settled, slices

SEED = 42
LINKS = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.LongType())])


def majority(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One 64-bit fingerprint for each run of hashes: the bits set in over half of them (none: zero)."""
    out = np.zeros(len(sizes), np.uint64)
    full = np.flatnonzero(sizes)
    if len(full):
        starts = (np.cumsum(sizes) - sizes)[full]
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts = np.add.reduceat(bits, starts, axis=0, dtype=np.int32)
        out[full] = np.packbits(2 * counts > sizes[full, None], axis=1, bitorder="little").view("<u8").ravel()
    return out


def text_hashes(text: bytes, words: int) -> list[int]:
    """The hashes of all runs of ``words`` lower-cased words (fewer words: of them all), repeats included."""
    found = text.lower().split()
    if not found:
        return []
    digest = xxhash.xxh64_intdigest
    if len(found) <= words:
        return [digest(b" ".join(found), SEED)]
    return [digest(b" ".join(run), SEED) for run in zip(*(found[i:] for i in range(words)), strict=False)]


def fingerprints(docs: DataFrame, words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``fingerprint`` (long) of every text; null or wordless texts have fingerprint zero."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, limit=2 << 20):
                found = [text_hashes(t or b"", words) for t in part.column(1).cast(pa.binary()).to_pylist()]
                hashes = np.array([h for hs in found for h in hs], np.uint64)
                prints = majority(hashes, np.array([len(hs) for hs in found]))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(prints.view(np.int64))],
                                                 names=[id_col, "fingerprint"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, fingerprint long")


def covering_masks(radius: int, bits: int = 64) -> np.ndarray:
    """Masks of which one at least is clear of any ``radius`` given bits."""
    vectors = np.arange(1, 1 << (radius + 1), dtype=np.uint64)
    codes = np.arange(bits, dtype=np.uint64) % np.uint64(len(vectors)) + np.uint64(1)
    odd = np.bitwise_count(vectors[:, None] & codes) & 1
    return (odd.astype(np.uint64) << np.arange(bits, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijection that spreads 64-bit values evenly."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def spanning_links(keys: np.ndarray, prints: np.ndarray, radius: int,
                   close: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints of equal key that are connected by steps of at most ``radius`` bits.

    ``close`` replaces the count of bits as the test whether two fingerprints are one step apart.

    Compares each record with the one ``step`` places further on while both have
    the same key; pairs already joined are passed over, so a group of n gives at most n - 1 links.
    """
    root = np.arange(len(keys))
    left, right = [], []
    at, step = np.arange(len(keys) - 1), 1
    while len(at):
        at = at[keys[at] == keys[at + step]]
        near = at[root[at] != root[at + step]]
        a, b = prints[near], prints[near + step]
        near = near[close(a, b) if close else np.bitwise_count(a ^ b) <= radius]
        if len(near):
            for i, j in zip(near.tolist(), (near + step).tolist(), strict=True):
                a, b = int(root[i]), int(root[j])
                while root[a] != a:
                    a = int(root[a])
                while root[b] != b:
                    b = int(root[b])
                if a != b:
                    root[max(a, b)] = min(a, b)
                    left.append(i)
                    right.append(j)
            while (root[root] != root).any():
                root = root[root]
        step += 1
        at = at[at + step < len(keys)]
    return np.array(left, np.int64), np.array(right, np.int64)


def close_links(prints: DataFrame, radius: int, column: str = "fingerprint") -> DataFrame:
    """Pairs ``a``, ``b`` of fingerprints that connect all those linked by steps of at most ``radius`` bits.

    ``prints`` holds distinct fingerprints.  The pairs are links of a spanning forest for each table
    and key, so large groups of near copies do not multiply them.
    """
    masks = covering_masks(radius)
    salts = np.arange(len(masks), dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    record = np.dtype([("key", "<u8"), ("print", "<u8")])

    def spread(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        values = np.asarray(batch.column(0)).astype(np.int64).view(np.uint64)
        for mask, salt in zip(masks, salts, strict=True):
            out = np.empty(len(values), record)
            out["key"] = mixed((values & mask) + salt)
            out["print"] = values
            yield out

    def link(records: np.ndarray) -> Iterator[pa.RecordBatch]:
        records = records[np.argsort(records["key"])]
        i, j = spanning_links(records["key"], records["print"], radius)
        prints = np.ascontiguousarray(records["print"]).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(prints[i]), pa.array(prints[j])], names=["a", "b"])

    return exchange(prints.select(column), spread, link, LINKS, record)


def near_duplicates(docs: DataFrame, words: int, radius: int, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Groups of documents whose fingerprints connect by steps of at most ``radius`` bits.

    Returns ``id_col``, ``fingerprint`` (long) and ``component_id``, the smallest id that
    can be reached (the document's own at the latest), for every row.  Equal
    fingerprints are searched once, so copies cost nothing but their own row.
    Texts without words share fingerprint zero and link like any other; rows that repeat an id stay
    rows of their own; null ids get the smallest id of their group.
    """
    prints = settled(fingerprints(docs, words, id_col, text_col))
    distinct = prints.groupBy("fingerprint").agg(F.min(id_col).alias("first"))
    groups = components(close_links(distinct, radius)).withColumnRenamed("node", "fingerprint")
    joined = settled(distinct.join(groups, "fingerprint", "left")
                     .withColumn("component", F.coalesce("component", "fingerprint")))
    firsts = joined.groupBy("component").agg(F.min("first").alias("component_id"))
    labels = joined.join(firsts, "component").select("fingerprint", "component_id")
    return prints.join(labels, "fingerprint").select(id_col, "fingerprint", "component_id")
