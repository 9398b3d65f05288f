"""Remove passages that occurred before, by suffix arrays built share by share.

A byte goes if a string of ``MATCH`` bytes around it also starts earlier in
the corpus.  Sorting the suffixes of the whole corpus would move every byte many times over,
so two exact steps come first:

* Every window of MATCH bytes has an anchor, the run of ``ANCHOR`` bytes in it with the smallest
  hash.  Equal windows have equal anchors, so windows are compared only among those that share one.
* Neighbouring windows with the same anchor form a stretch.  Stretches that are equal as
  a whole are settled by their hash.

What is left are stretches that share an anchor but differ somewhere, the borders
of repeated passages.  They are dealt out by what their windows have in common, and each share sorts its suffixes with the
difference-cover algorithm and compares neighbours.  Where an anchor has more such stretches than one sort should
hold, as at the borders of a passage in very many texts, Spark groups their windows by hash instead.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadtime.llm.fingerprints import mixed
from leadtime.llm.tasks import exchange, raw_text, slices, stored

MATCH, ANCHOR = 100, 50
#: Windows of a stretch are compared in runs of this many, which have MATCH - STEP + 1 bytes in common.
STEP = 13
NO_ID = np.iinfo(np.int64).max
SORT_BYTES = 1 << 20
#: Stands for the lead of stretches whose anchor has too many of them for one sort.
MANY = MATCH

STRETCH = np.dtype([("key", "<u8"), ("content", "<u8"), ("doc", "<i8"), ("tag", "<u4"), ("start", "<u4"), ("run", "u1"),
                    ("lead", "u1"), ("known", "u1")])
BORDER = np.dtype([("key", "<u8"), ("doc", "<i8"), ("tag", "<u4"), ("start", "<u4"), ("run", "u1"), ("text", "u1", MATCH + STEP - 1)])
FOUND = T.StructType([T.StructField("doc", T.LongType()), T.StructField("tag", T.LongType()), T.StructField("start", T.LongType()),
                      T.StructField("run", T.IntegerType()), T.StructField("lead", T.IntegerType())])


@lru_cache(maxsize=4)
def powers(size: int, salt: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random number for each byte value, and the powers of an odd factor and of its inverse modulo 2^64."""
    values = np.random.default_rng(salt).integers(0, 1 << 63, 257, dtype=np.uint64)
    factor = int(values[256]) * 8 + 5
    out = []
    for base in (factor, pow(factor, -1, 1 << 64)):
        steps = np.full(size, base & (1 << 64) - 1, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return values[:256], out[0], out[1]


class SpanHash:
    """Hashes of any spans of some bytes, from one running sum."""

    def __init__(self, data: np.ndarray, salt: int):
        values, power, self.inverse = powers(1 << max(20, int(len(data)).bit_length()), salt)
        self.total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * power[: len(data)], out=self.total[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.total[ends] - self.total[starts]) * self.inverse[starts])

    def rolling(self, size: int) -> np.ndarray:
        last = len(self.total) - size
        return mixed((self.total[size:] - self.total[:last]) * self.inverse[:last])


def stretches(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, start, number of windows, lead up to the anchor, anchor hash and content hash of all stretches of some texts."""
    none = np.zeros(0, np.int64)
    if len(data) < MATCH:
        return none, none, none, none, none.view(np.uint64), none.view(np.uint64)
    anchors = SpanHash(data, 1).rolling(ANCHOR)
    least = (anchors & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(anchors), dtype=np.uint64)
    span, width = 1, MATCH - ANCHOR + 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[: len(least) - (width - span)], least[width - span:])
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    inside = np.ones(len(anchor) + 1, bool)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        inside[max(start, end - MATCH + 1): end] = False
    inside[-1] = False
    first = inside[:-1].copy()
    first[1:] &= ~inside[:-2] | (anchor[1:] != anchor[:-1])
    start = np.flatnonzero(first)
    last = inside[:-1].copy()
    last[:-1] &= ~inside[1:-1] | (anchor[1:] != anchor[:-1])
    run = np.flatnonzero(last) - start + 1
    text = np.searchsorted(offsets, start, "right") - 1
    content = SpanHash(data, 2).of(start, start + run + MATCH - 1)
    return text, start - offsets[text], run, anchor[start] - start, anchors[anchor[start]], content


def identities(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The id of each row (null: after all others) and the CRC-32 of its text, which tells apart rows that share an id."""
    ids = np.asarray(batch.column(0).cast(pa.int64()).fill_null(NO_ID))
    return ids, np.array([zlib.crc32(t or b"") for t in batch.column(1).cast(pa.binary()).to_pylist()], np.uint32)


def spread(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """The stretches of a batch.  Repeats within a slice are settled here, so a passage in many texts stays light."""
    for part in slices(batch, limit=1 << 19):
        data, offsets = raw_text(part.column(1))
        text, start, run, lead, anchor, content = stretches(data, offsets)
        ids, tags = identities(part)
        out = np.zeros(len(text), STRETCH)
        out["key"], out["content"], out["doc"], out["tag"] = anchor, content, ids[text], tags[text]
        out["start"], out["run"], out["lead"] = start, run, lead
        out = out[np.lexsort((out["start"], out["tag"], out["doc"]))]
        again = np.ones(len(out), bool)
        again[np.unique(out["content"], return_index=True)[1]] = False
        # A row that is there twice is no repeat of itself: leave its stretches to the comparison.
        twin = np.zeros(len(out), bool)
        twin[1:] = (out["doc"][1:] == out["doc"][:-1]) & (out["tag"][1:] == out["tag"][:-1]) & (out["start"][1:] == out["start"][:-1])
        again &= ~np.isin(out["doc"], out["doc"][twin])
        out["known"] = again
        out["key"][again] = mixed(out["doc"][again].view(np.uint64) + out["start"][again])
        yield out


def found(records: np.ndarray, start: np.ndarray, run: np.ndarray, lead: np.ndarray | int = -1) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(np.ascontiguousarray(records["doc"])), pa.array(records["tag"].astype(np.int64)), pa.array(start.astype(np.int64)),
         pa.array(run.astype(np.int32)), pa.array(np.broadcast_to(np.asarray(lead, np.int32), len(records)).copy())], names=FOUND.names)


def same(a: np.ndarray, *fields: str) -> np.ndarray:
    """Whether each record equals the one before it in these fields."""
    out = np.zeros(len(a), bool)
    if len(a):
        out[1:] = np.logical_and.reduce([a[f][1:] == a[f][:-1] for f in fields])
    return out


def settle(records: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Report the stretches that are repeats as a whole (lead -1), and those that must be compared by their windows.

    The latter keep their lead, or get MANY if their anchor has more of them than fit into one sort.
    """
    known = records["known"] == 1
    if known.any():
        yield found(records[known], records["start"][known], records["run"][known])
    records = records[~known]
    records = records[np.argsort(records["key"])]
    again = same(records, "key")
    shared = again.copy()
    shared[:-1] |= again[1:]
    records = records[shared]
    records = records[np.lexsort((records["start"], records["tag"], records["doc"], records["content"], records["key"]))]
    again = same(records, "key", "content")
    head = np.maximum.accumulate(np.where(again, 0, np.arange(len(records))))
    itself = np.logical_and.reduce([records[f] == records[f][head] for f in ("doc", "tag", "start")])
    drop = records[again & ~itself]
    yield found(drop, drop["start"], drop["run"])
    left = records[~again]
    again = same(left, "key")
    mixed_keys = again.copy()
    mixed_keys[:-1] |= again[1:]
    left = left[mixed_keys]
    number = np.cumsum(~same(left, "key")) - 1
    many = np.bincount(number)[number] > SORT_BYTES // BORDER["text"].itemsize
    yield found(left, left["start"], left["run"], np.where(many, MANY, left["lead"]))


def borders(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Cut the stretches to compare out of their texts, in runs of at most STEP windows at the same place before the anchor."""
    for part in slices(batch, text=2, limit=1 << 19):
        data, offsets = raw_text(part.column(2))
        lists = part.column(3)
        sizes = np.diff(np.asarray(lists.offsets))
        fields = lists.flatten()
        text = np.repeat(np.arange(len(sizes)), sizes)
        start, run, lead = (np.asarray(fields.field(i)).astype(np.int64) for i in range(3))
        ids, tags = np.asarray(part.column(0)), np.asarray(part.column(1))
        core = SpanHash(data, 3)
        for step in range((MATCH - ANCHOR) // STEP + 1):
            # Windows that start STEP * step to STEP * step + STEP - 1 bytes before the anchor.
            anchor = start + lead
            low = np.maximum(start, anchor - STEP * step - STEP + 1)
            high = np.minimum(start + run - 1, anchor - STEP * step)
            use = np.flatnonzero(low <= high)
            at = offsets[text[use]] + anchor[use] - STEP * step
            out = np.zeros(len(use), BORDER)
            out["key"] = core.of(at, at + MATCH - STEP + 1) + np.uint64(step)
            out["doc"], out["tag"], out["start"] = ids[text[use]], tags[text[use]], low[use]
            out["run"] = high[use] - low[use] + 1
            begin = offsets[text[use]] + low[use]
            size = MATCH - 1 + out["run"].astype(np.int64)
            columns = np.arange(MATCH + STEP - 1)
            cells = np.minimum(begin[:, None] + columns, len(data) - 1)
            out["text"] = np.where(columns < size[:, None], data[cells], 0)
            yield out


def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Two hashes and the place of every window of the stretches."""
    for batch in batches:
        for part in slices(batch, text=2, limit=1 << 19):
            data, offsets = raw_text(part.column(2))
            lists = part.column(3)
            sizes = np.diff(np.asarray(lists.offsets))
            fields = lists.flatten()
            start, run = (np.asarray(fields.field(i)).astype(np.int64) for i in range(2))
            text = np.repeat(np.repeat(np.arange(len(sizes)), sizes), run)
            start = np.repeat(start - np.cumsum(run) + run, run) + np.arange(run.sum())
            at = offsets[text] + start
            hashes = [SpanHash(data, salt).of(at, at + MATCH).view(np.int64) for salt in (4, 5)]
            yield pa.RecordBatch.from_arrays([*map(pa.array, hashes), part.column(0).take(pa.array(text)), part.column(1).take(pa.array(text)),
                                              pa.array(start)], names=["h", "g", "doc", "tag", "start"])


def spread_windows(texts: DataFrame) -> DataFrame:
    """The windows of the stretches ``cuts`` that occurred before.  Each task first finds the earliest place among its own."""
    every = stored(texts.mapInArrow(windows, "h long, g long, doc long, tag long, start long"), "repeat-windows")
    place = F.struct("doc", "tag", "start")
    first = every.groupBy("h", "g").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    return every.join(first, ["h", "g"]).where(place != F.col("first")).select(
        "doc", "tag", "start", F.lit(1).alias("run"), F.lit(-1).alias("lead"))


def joined(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """One number for each pair, in the order of the pairs."""
    size = int(low.max(initial=0)) + 1
    if (int(high.max(initial=0)) + 1) * size >= 1 << 63:
        high = np.unique(high, return_inverse=True)[1]
    return high * size + low


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The starts of all suffixes of ``text`` (non-negative numbers) in sorted order.

    Difference-cover sampling: name the triples at two of every three places in sorted order, sort the
    shorter text of names the same way, sort the remaining suffixes by their first
    number and the rank behind it, and merge the two.
    """
    n = len(text)
    if n < 4:
        return np.array(sorted(range(n), key=lambda i: text[i:].tolist()), np.int64)
    padded = np.concatenate([text.astype(np.int64) + 1, np.zeros(4, np.int64)])
    ones, twos = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)
    sample = np.concatenate([ones, twos])
    names, rank = np.unique(joined(joined(padded[sample], padded[sample + 1]), padded[sample + 2]), return_inverse=True)
    if len(names) < len(sample):
        order = suffix_array(rank)
        rank = np.empty(len(sample), np.int64)
        rank[order] = np.arange(len(sample))
    else:
        order = np.argsort(rank)
    ranks = np.zeros(n + 4, np.int64)
    ranks[sample] = rank + 1
    order = sample[order]
    order = order[order < n]
    rest = np.arange(0, n, 3)
    size = int(ranks.max()) + 1
    by_one = padded[:n] * size + ranks[1: n + 1]
    rest = rest[np.argsort(by_one[rest], kind="stable")]
    one, two = order[order % 3 == 1], order[order % 3 == 2]
    pairs = joined(padded[:n], padded[1: n + 1])
    by_two = joined(pairs, ranks[2: n + 2])
    place = np.arange(len(rest)) + np.searchsorted(by_one[one], by_one[rest]) + np.searchsorted(by_two[two], by_two[rest])
    out = np.full(n, -1, np.int64)
    out[place] = rest
    out[out < 0] = order
    return out


def compare(records: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Report the windows that occurred before among stretches with the same key."""
    records = records[np.argsort(records["key"])]
    again = same(records, "key")
    shared = again.copy()
    shared[:-1] |= again[1:]
    records = records[shared]
    width = MATCH + STEP - 1
    edges = np.flatnonzero(~same(records, "key"))
    at = 0
    while at < len(records):
        # As many whole keys as fit into one sort; a key that is larger is sorted alone.
        next_edge = edges[np.searchsorted(edges, at + SORT_BYTES // width, "right") - 1] if len(edges) else at
        end = int(next_edge) if next_edge > at else int(edges[i]) if (i := np.searchsorted(edges, at, "right")) < len(edges) else len(records)
        if len(records) - at <= SORT_BYTES // width:
            end = len(records)
        yield repeated_windows(records[at:end])
        at = end


def repeated_windows(records: np.ndarray) -> pa.RecordBatch:
    """Sort the suffixes of these stretches and report every window that equals an earlier one."""
    width = MATCH + STEP - 1
    text = np.ascontiguousarray(records["text"]).ravel()
    order = suffix_array(text)
    row, shift = order // width, order % width
    real = shift < records["run"][row]
    order, row, shift = order[real], row[real], shift[real]
    equal = np.zeros(len(order), bool)
    windows = np.lib.stride_tricks.sliding_window_view(text, MATCH)
    for i in range(1, len(order), 1 << 14):
        part = windows[order[i - 1: i + (1 << 14)]]
        equal[i: i + (1 << 14)] = (part[1:] == part[:-1]).all(axis=1)
    group = np.cumsum(~equal)
    doc, tag, start = records["doc"][row], records["tag"][row], records["start"][row] + shift
    by = np.lexsort((start, tag, doc, group))
    group, doc, tag, start, row, shift = (x[by] for x in (group, doc, tag, start, row, shift))
    fresh = np.ones(len(by), bool)
    fresh[1:] = group[1:] != group[:-1]
    head = np.maximum.accumulate(np.where(fresh, np.arange(len(by)), 0))
    drop = (doc != doc[head]) | (tag != tag[head]) | (start != start[head])
    cell = np.sort(row[drop] * width + shift[drop])
    first = np.flatnonzero(np.diff(cell, prepend=-2) != 1)
    run = np.diff(np.append(first, len(cell)))
    row, shift = cell[first] // width, cell[first] % width
    return found(records[row], records["start"][row] + shift, run)


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", as_text: bool = False) -> DataFrame:
    """``docs`` without the bytes that a string of MATCH bytes covers which also starts earlier.

    Earlier means in a row with a smaller id, or further forward in the same text; strings are judged on the texts as they
    came in and never reach over two texts.  Adds ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``: the bytes
    that stay, or with ``as_text`` a string, less the characters that a cut went through.

    Null texts are empty.  Rows with the same id and text count as one text, so they do not remove each other; rows
    with the same id and different texts follow one another in the order of their checksums; null ids come last.
    Other columns are kept, whatever their names, except those four.
    """
    own = docs.select(F.col(id_col).alias("doc"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kept_found = stored(exchange(own, spread, settle, FOUND, STRETCH), "repeat-stretches")
    keyed = own.select(F.coalesce(F.col("doc").cast("long"), F.lit(int(NO_ID))).alias("doc"),
                       F.crc32(F.col("text").cast("binary")).alias("tag"), "text").where(F.octet_length("text") >= MATCH)

    def with_cuts(chosen: DataFrame) -> DataFrame:
        wanted = chosen.groupBy("doc", "tag").agg(F.collect_list(F.struct("start", "run", "lead")).alias("cuts"))
        return keyed.join(wanted, ["doc", "tag"]).select("doc", "tag", "text", "cuts")

    edges = exchange(with_cuts(kept_found.where((F.col("lead") >= 0) & (F.col("lead") < MANY))), borders, compare, FOUND, BORDER)
    many = kept_found.where(F.col("lead") == MANY)
    if not many.isEmpty():
        edges = edges.unionByName(spread_windows(with_cuts(many)))
    spans = (kept_found.where("lead < 0").unionByName(edges).groupBy("doc", "tag")
             .agg(F.collect_list(F.struct("start", "run")).alias("spans")))

    def cut(texts: pa.Array, spans: pa.Array) -> pa.StructArray:
        rows = []
        for text, drops in zip(texts.cast(pa.binary()).to_pylist(), spans.to_pylist(), strict=True):
            text = text or b""
            if not drops:
                rows.append((len(text), 0, 0, text))
                continue
            edges = np.zeros(len(text) + 2, np.int32)
            starts = np.array([d["start"] for d in drops])
            np.add.at(edges, starts + 1, 1)
            np.add.at(edges, starts + np.array([d["run"] for d in drops]) + MATCH, -1)
            gone = np.cumsum(edges)[:-1] > 0  # one place ahead: gone[0] stands before the text
            rows.append((len(text), int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum()),
                         np.frombuffer(text, np.uint8)[~gone[1:]].tobytes()))
        sizes, removed, runs, kept = zip(*rows, strict=True) if rows else ((), (), (), ())
        if as_text:
            kept = [k.decode("utf-8", "ignore") for k in kept]
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()),
                                           pa.array(kept, pa.string() if as_text else pa.binary())], ["n_bytes", "n_removed", "n_spans", "kept"])

    cut.__annotations__ = {"texts": pa.Array, "spans": pa.Array, "return": pa.Array}
    cutter = F.arrow_udf(cut, f"n_bytes long, n_removed long, n_spans long, kept {'string' if as_text else 'binary'}")
    # One column holds the whole row, so no name can clash.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    text = F.col("row")[text_col]
    rows = rows.withColumns({"doc": F.coalesce(F.col("row")[id_col].cast("long"), F.lit(int(NO_ID))),
                             "tag": F.crc32(F.coalesce(text, F.lit("")).cast("binary"))})
    out = rows.join(spans, ["doc", "tag"], "left").select("row", cutter(text, F.col("spans")).alias("cut"))
    return out.select(*[F.col("row")[c].alias(c) for c in docs.columns if c not in ("n_bytes", "n_removed", "n_spans", "kept")], "cut.*")
