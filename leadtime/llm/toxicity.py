"""Toxicity of documents, seen through disguised spelling.

Writers disguise words: ``1d10t``, ``i d i o t``, ``idiooot``.  The disguise is taken as a noisy
channel.  Each suspicious stretch of text becomes a lattice, with the letters that every
character may stand for, and Viterbi decoding finds the reading that a character language
model of the whole corpus thinks likeliest.  A classifier then scores the words so restored together with the plain ones.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadtime.llm.divergence import TABLE
from leadtime.llm.tasks import raw_text, slices

#: Most labelled documents that the classifier learns from, and most word parts it weighs.
SAMPLE_DOCS, WEIGHED_PARTS = 20_000, 4000
#: Votes taken, and documents of either kind that each vote imagines beside those seen, so that rare parts say little.
ROUNDS, CAUTION = 300, 8
#: The vote of a model that knows no toxic text, or no other.
NEVER = -500.0
#: A word part must be in this many toxic sample documents to be weighed.
LEAST_DOCS = 4
#: Lengths of word beginnings that count as word parts, so that endings don't matter.
BEGINNINGS = (4, 5, 6, 7)

#: Which letters a character may stand for.
STANDS_FOR = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c",
}
#: Natural logarithms: how likely a sign is a disguised letter, a gap between words, or nothing.  Signs that look like
#: no letter are mostly put between letters.
AS_LETTER, AS_GAP, AS_NOTHING, BETWEEN = -1.0, -5.0, -7.0, -1.0
#: Classes of bytes for the language model: 0 a gap, 1 to 26 the letters, 27 bytes of other letters.
CLASSES, OPTIONS = 28, 4
CLASS = np.array([c - 96 if 97 <= c <= 122 else c - 64 if 65 <= c <= 90 else 27 if c >= 128 else 0 for c in range(256)], np.int64)
#: Longest stretch that is decoded at once, and how many are decoded together.
STRETCH, TOGETHER = 48, 4096
#: Longest piece of a text that is read at once, and how much text waits to be decoded together.
PIECE_BYTES, HELD_BYTES = 1 << 20, 4 << 20

SPACE = re.compile(rb"\s")
SYMBOLS = "".join(STANDS_FOR).encode()
DISGUISED = re.compile(rb"[a-z\x80-\xff][%b]|[%b][a-z\x80-\xff]" % ((re.escape(SYMBOLS),) * 2))
SPACED = re.compile(rb"(?<![^\s])(?:[a-z%b][\s._*-]{1,2}){3,}[a-z%b](?![^\s.,;:?!])" % ((re.escape(SYMBOLS),) * 2))
DRAWN_OUT = re.compile(rb"([a-z])\1\1+")
EDGES = b".,;:?!\"'()[]{}<>"


def channel() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each byte its readings: the byte to write (0: none), its class (-1: nothing is written) and its cost.

    The text is in lower case; a capital stands for a drawn-out letter's second copy, which may be too much.
    """
    write, kind, cost = np.zeros((256, OPTIONS), np.uint8), np.full((256, OPTIONS), -1), np.full((256, OPTIONS), -np.inf, np.float32)
    for c in range(256):
        letter = chr(c).lower()
        if 97 <= c <= 122 or c >= 128:
            readings = [(c, 0.0)]
        elif 65 <= c <= 90:
            readings = [(c + 32, 0.0), (0, 0.0)]
        else:
            letters = STANDS_FOR.get(letter, "")
            readings = [*((ord(x), AS_LETTER) for x in letters), (32, AS_GAP if letters else BETWEEN), (0, AS_NOTHING if letters else BETWEEN)]
        for k, (byte, price) in enumerate(readings):
            write[c, k], kind[c, k], cost[c, k] = byte, CLASS[byte] if byte else -1, price
    return write, kind, cost


WRITE, KIND, COST = channel()


def letter_counts(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """How often each three classes of bytes follow each other in the whole corpus; at most CLASSES cubed numbers reach the driver."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES**3, np.int64)
        for batch in batches:
            for part in slices(batch, text=0):
                data, _ = raw_text(part.column(0))
                kind = np.concatenate([[0, 0], CLASS[data], [0]])
                total += np.bincount((kind[:-2] * CLASSES + kind[1:-1]) * CLASSES + kind[2:], minlength=CLASSES**3)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["cell", "n"])

    found = docs.select(F.col(f"`{text_col}`").cast("string").alias("text")).mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(CLASSES**3, np.int64)
    for row in found:
        counts[row["cell"]] = row["n"]
    return counts.reshape(CLASSES, CLASSES, CLASSES)


def language_model(counts: np.ndarray) -> np.ndarray:
    """Log probability of a class after two others, leaning on the shorter context where the longer one is rare."""
    one = counts.sum(axis=(0, 1)) + 1.0
    two = counts.sum(axis=0) + 5 * one / one.sum()
    three = counts + 5 * (two / two.sum(axis=1, keepdims=True))[None]
    return np.log(three / three.sum(axis=2, keepdims=True)).astype(np.float32)


def decoded(stretches: Sequence[bytes], model: np.ndarray) -> list[bytes]:
    """The likeliest reading of each stretch (at most STRETCH bytes, lower case), by Viterbi decoding.

    A state is the reading of the last two characters.  It remembers the last two letters written on its best path,
    since characters may also stand for nothing.
    """
    n, length = len(stretches), max(map(len, stretches))
    # In front of the classes, writing nothing costs nothing.
    priced = np.pad(model, ((0, 0), (0, 0), (1, 0))).ravel()
    text = np.frombuffer(b"".join(s.ljust(length, b"\0") for s in stretches), np.uint8).reshape(n, length)
    sizes = np.array([len(s) for s in stretches])
    score = np.full((n, OPTIONS, OPTIONS), -np.inf, np.float32)
    score[:, 0, 0] = 0
    before, last = np.zeros((2, n, OPTIONS, OPTIONS), np.int64)
    back = np.zeros((length, n, OPTIONS, OPTIONS), np.int8)
    rows, each = np.arange(n)[:, None, None], np.arange(OPTIONS)
    final = score.copy()
    for i in range(length):
        kind, cost = KIND[text[:, i]], COST[text[:, i]]
        step = priced[((before * CLASSES + last) * (CLASSES + 1))[..., None] + kind[:, None, None, :] + 1]
        reach = score[..., None] + step + cost[:, None, None, :]
        best = reach.argmax(axis=1)
        back[i] = best
        score = np.take_along_axis(reach, best[:, None], axis=1)[:, 0]
        old_before, old_last = before[rows, best, each[:, None]], last[rows, best, each[:, None]]
        written = np.broadcast_to(kind[:, None, :], best.shape)
        before, last = np.where(written >= 0, old_last, old_before), np.where(written >= 0, written, old_last)
        ends = sizes == i + 1
        final[ends] = (score + model[before, last, 0])[ends]
    flat = final.reshape(n, -1).argmax(axis=1)
    a, b = flat // OPTIONS, flat % OPTIONS
    out = np.zeros((n, length), np.uint8)
    for i in range(length - 1, -1, -1):
        on = sizes > i
        out[on, i] = WRITE[text[on, i], b[on]]
        a, b = np.where(on, back[i, np.arange(n), a, b], a), np.where(on, a, b)
    return [row.tobytes().replace(b"\0", b"") for row in out]


def suspicious(text: bytes) -> set[bytes]:
    """Stretches of a lower-case text that may hide a word: letters mixed with signs, spaced out or drawn out."""
    found = {m.group() for m in SPACED.finditer(text)}
    if text.translate(None, SYMBOLS) != text:
        found.update(w for w in (t.strip(EDGES) for t in set(text.split()) if t.translate(None, SYMBOLS) != t) if DISGUISED.search(w))
    if DRAWN_OUT.search(text):
        found.update(t for t in set(text.split()) if DRAWN_OUT.search(t))
    return found


def stretched(text: bytes) -> list[bytes]:
    """A suspicious stretch ready to be decoded: long runs cut to two copies, and parts of at most STRETCH bytes."""
    text = DRAWN_OUT.sub(lambda m: m[1] + m[1].upper(), text)
    return [text[i: i + STRETCH] for i in range(0, len(text), STRETCH)]


def pieces(text: bytes) -> Iterator[bytes]:
    """The text in pieces of about PIECE_BYTES, cut at white space."""
    start = 0
    while start < len(text):
        gap = SPACE.search(text, start + PIECE_BYTES)
        end = gap.start() if gap else len(text)
        yield text[start:end]
        start = end


def restored_words(texts: Iterable[bytes], model: np.ndarray) -> Iterator[tuple[int, set[bytes]]]:
    """For each piece of each text its number and its words: the plain ones, and those that were disguised."""
    held: list[tuple[int, set[bytes], list[list[bytes]]]] = []
    waiting = 0

    def release() -> Iterator[tuple[int, set[bytes]]]:
        wanted = sorted({s for _, _, stretches in held for parts in stretches for s in parts}, key=len)
        reading = {}
        for _, alike in groupby(wanted, key=lambda s: len(s).bit_length()):
            for some in batched(alike, TOGETHER):
                reading.update(zip(some, decoded(some, model), strict=True))
        for at, words, stretches in held:
            for parts in stretches:
                words.update(b"".join(reading[s] for s in parts).split())
            yield at, words

    for at, text in enumerate(texts):
        for piece in pieces(text.lower()):
            stretches = [stretched(s) for s in suspicious(piece)]
            held.append((at, set(piece.translate(TABLE).split()), stretches))
            waiting += len(piece)
            if waiting >= HELD_BYTES:
                yield from release()
                held, waiting = [], 0
    yield from release()


def word_parts(words: set[bytes]) -> set[bytes]:
    """Whole words (with a blank behind) and their beginnings."""
    return {w + b" " for w in words}.union(*({w[:k] for w in words if len(w) >= k} for k in BEGINNINGS))


@dataclass
class ToxicityModel:
    """Frozen language model, votes of word parts, and the vote of a text without any."""

    letters: np.ndarray
    votes: dict[bytes, float]
    base: float

    def evidence(self, texts: list[bytes]) -> tuple[list[set[bytes]], np.ndarray]:
        """The word parts with a vote that each text has, and which texts have a word at all."""
        found: list[set[bytes]] = [set() for _ in texts]
        worded = np.zeros(len(texts), bool)
        whole = {v[:-1] for v in self.votes if v.endswith(b" ")}
        starts = {k: {v for v in self.votes if len(v) == k and not v.endswith(b" ")} for k in BEGINNINGS}
        for at, words in restored_words(texts, self.letters):
            worded[at] |= bool(words)
            found[at].update(w + b" " for w in words & whole)
            for k, own in starts.items():
                if own:
                    found[at] |= {w[:k] for w in words} & own
        return found, worded


def boosted(has: np.ndarray, part: np.ndarray, toxic: np.ndarray, parts: int) -> tuple[dict[int, float], float]:
    """Votes of word parts by boosting: each round takes the part that best splits what earlier votes get wrong.

    ``has`` and ``part`` list which document has which part.  Returns a vote for each part used and the vote of having none.
    """
    n = max(1, len(toxic))
    weight, small = np.full(len(toxic), 1 / n), CAUTION / n
    votes: dict[int, float] = {}
    base, loss = 0.0, 1.0
    for _ in range(ROUNDS):
        if loss < 1 / n:
            break  # less is wrong than one document's worth; further votes would rest on chance
        yes = np.bincount(part, weight[has] * toxic[has], minlength=parts) + small
        no = np.bincount(part, weight[has] * ~toxic[has], minlength=parts) + small
        rest_yes, rest_no = weight[toxic].sum() + 2 * small - yes, weight[~toxic].sum() + 2 * small - no
        pick = int((np.sqrt(yes * no) + np.sqrt(rest_yes * rest_no)).argmin())
        with_, without = 0.5 * np.log(yes[pick] / no[pick]), 0.5 * np.log(rest_yes[pick] / rest_no[pick])
        votes[pick] = votes.get(pick, 0.0) + with_ - without
        base += without
        vote = np.full(len(toxic), without)
        vote[has[part == pick]] = with_
        weight = weight * np.exp(np.where(toxic, -vote, vote))
        loss *= weight.sum()
        weight /= weight.sum()
    return votes, base


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Learn letters from all of ``docs`` and toxic words from those that ``labels`` marks.

    The classifier learns from about SAMPLE_DOCS labelled documents, picked by a hash of the id; equal texts count once.
    Rows of ``labels`` without id or label are left out, and so are null texts.  With no toxic or no clean document to learn from, no text seems toxic.
    """
    letters = language_model(letter_counts(docs, text_col))
    marked = labels.where(F.col(f"`{id_col}`").isNotNull() & F.col(f"`{label_col}`").isNotNull()).groupBy(F.col(f"`{id_col}`").alias("id")).agg(
        (F.max(f"`{label_col}`") == 1).alias("toxic"))
    share = SAMPLE_DOCS / max(1, marked.count())
    drawn = F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < int(min(1.0, share) * (1 << 20))
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text")).where(drawn & F.col("text").isNotNull())
    return fitted(letters, texts.join(marked.where(drawn), "id").select("text", "toxic"))


def fitted(letters: np.ndarray, sample: DataFrame) -> ToxicityModel:
    """Fit the classifier on ``text`` and ``toxic`` (boolean)."""
    own = sample.sparkSession.sparkContext.broadcast(letters)
    sample = sample.groupBy("text").agg(F.max("toxic").alias("toxic")).persist()

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bool, set[bytes]]]:
        for batch in batches:
            for part in slices(batch, text=0):
                texts, toxic = part.column(0).cast(pa.binary()).to_pylist(), part.column(1).to_pylist()
                at, words = 0, set()
                for now, more in restored_words(texts, own.value):
                    if now != at:
                        yield toxic[at], word_parts(words)
                        at, words = now, set()
                    words |= more
                if texts:
                    yield toxic[at], word_parts(words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs_with = {True: Counter(), False: Counter()}
        for toxic, parts in documents(batches):
            docs_with[toxic].update(parts)
        for toxic, found in docs_with.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64()), pa.array(np.full(len(found), toxic))], names=["part", "n", "toxic"])

    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        sample.unpersist()
        return ToxicityModel(letters, {}, NEVER)
    yes, no = F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)), F.sum(F.when(F.col("toxic"), 0).otherwise(F.col("n")))
    lean = leaning(F.col("yes"), F.col("no"), sizes[True], sizes[False])
    counted = sample.mapInArrow(count, "part binary, n long, toxic boolean").groupBy("part").agg(yes.alias("yes"), no.alias("no"))
    weighed = [bytes(r["part"]) for r in counted.where(F.col("yes") >= LEAST_DOCS).orderBy(lean.desc(), "part").limit(WEIGHED_PARTS).select("part").collect()]
    number = {part: i for i, part in enumerate(weighed)}

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for toxic, parts in documents(batches):
            yield pa.RecordBatch.from_arrays([pa.array([toxic]), pa.array([[number[p] for p in parts if p in number]], pa.list_(pa.int32()))], names=["toxic", "parts"])

    rows = sample.mapInArrow(present, "toxic boolean, parts array<int>").toArrow()
    sample.unpersist()
    parts = rows.column("parts").combine_chunks()
    has = np.repeat(np.arange(len(parts)), np.diff(np.asarray(parts.offsets)))
    votes, base = boosted(has, np.asarray(parts.flatten()), np.asarray(rows.column("toxic")).astype(bool), max(1, len(weighed)))
    return ToxicityModel(letters, {weighed[i]: v for i, v in votes.items()}, base)


def leaning(yes: Column, no: Column, toxic: int, clean: int) -> Column:
    """How clearly a word part leans to toxic documents: its log odds, weighted by the documents that have it."""
    return F.sqrt(yes) * (F.log((yes + 0.5) / F.lit(toxic + 1.0)) - F.log((no + 0.5) / F.lit(clean + 1.0)))


def scored(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``score`` (0 to 1), ``predicted`` (1 if the score is at least a half) and ``evidence``, the word parts with a vote.

    Whole texts are read, null ones as empty.  A text without a word scores 0.  Each row is scored for itself; other columns are left out.
    """
    own = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found, worded = own.value.evidence([t or b"" for t in part.column(1).cast(pa.binary()).to_pylist()])
                total = np.array([own.value.base + sum(own.value.votes[v] for v in x) for x in found], float)
                score = np.where(worded, 1 / (1 + np.exp(-2 * np.clip(total, -350, 350))), 0.0)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(score), pa.array((score >= 0.5).astype(np.int32)),
                     pa.array([sorted(v.decode(errors="ignore").strip() for v in x) for x in found], pa.list_(pa.string()))],
                    names=[id_col, "score", "predicted", "evidence"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(f"`{id_col}`", F.col(f"`{text_col}`").cast("string")).mapInArrow(run, f"`{id_col}` {kind}, score double, predicted int, evidence array<string>")
