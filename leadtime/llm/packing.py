"""Pack documents into fixed-length training sequences of even attention cost.

Attention within a document costs time linear in its length plus a share that
grows with its square, so sequences of equal length may differ much in cost.
Documents are dealt out longest first, each to the cheapest sequence that
still has room for all of it; a document that fits nowhere is cut.  Spark
deals the documents to groups of bounded size, and each group fills its own
sequences completely: what does not fill a whole sequence goes to shorter
sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from leadtime.llm.tasks import slices

#: Words remembered during a task, and what may stay when it ends.
MEMORY, AT_REST = 1_200_000, 50_000
LINEAR, QUADRATIC = 1.0, 1.0 / 2048
GROUP_CHARS = 2_000_000
#: Letters whose lower case and composed form are one code point, besides ASCII.
LATIN = "À-ÖØ-öø-ÿ"


class WordTokenizer:
    """Ids of whole texts under a word-end BPE tokenizer, with frequent words remembered.

    The tokenizer drops white space and never joins text across it, so the
    words of a text can be encoded apart.  Words of plain Latin text are cut
    into letters, digits and signs here; all others go to the tokenizer whole.
    """

    def __init__(self, file: str):
        self.tokenizer = Tokenizer.from_file(file)
        self.plain = re.compile(f"[!-~{LATIN}]*").fullmatch
        self.cut = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+").findall
        self.ends = np.zeros(self.tokenizer.get_vocab_size(), bool)
        for token, i in self.tokenizer.get_vocab().items():
            self.ends[i] = token.endswith("</w>")
        self.words: dict[str, bytes] = {"": b""}
        self.parts: dict[str, bytes] = {}

    def library(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def learn(self, words: set[str]) -> None:
        """Add the ids of new words."""
        if len(self.parts) > MEMORY:
            self.parts = {}
        cuts = {}
        for word in words:
            if "<|" in word or not self.plain(word):
                self.words[word] = self.library(word).tobytes()
            else:
                cuts[word] = self.cut(word.lower())
        new = list({p for parts in cuts.values() for p in parts} - self.parts.keys())
        for at in range(0, len(new), 20_000):
            some = new[at: at + 20_000]
            ids = self.library(" ".join(some))
            edges = np.flatnonzero(self.ends[ids]) + 1
            if len(edges) != len(some):
                raise ValueError("the tokenizer does not end every word with a word-end token")
            raw, last = ids.tobytes(), 0
            for part, edge in zip(some, edges.tolist(), strict=True):
                self.parts[part] = raw[4 * last: 4 * edge]
                last = edge
        known = self.parts
        for word, parts in cuts.items():
            self.words[word] = b"".join([known[p] for p in parts])

    def rest(self) -> None:
        """Give a large memory back: the worker process outlives the task and goes on to other jobs."""
        if len(self.words) + len(self.parts) > AT_REST:
            self.words, self.parts = {"": b""}, {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit numbers."""
        split = [t.replace("\n", " ").split(" ") for t in texts]
        if len(self.words) > MEMORY:
            self.words = {"": b""}
        if new := {w for words in split for w in words} - self.words.keys():
            self.learn(new)
        known = self.words
        return [b"".join([known[w] for w in words]) for words in split]


@lru_cache(maxsize=2)
def word_tokenizer(file: str) -> WordTokenizer:
    return WordTokenizer(file)


def fill(lengths: np.ndarray, capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Deal documents of these lengths to sequences; returns (document, start, length, sequence, offset) pieces.

    Every sequence ends up full: whole ones of ``capacity`` and, for the rest
    of the tokens, one for each power of two in their number.
    """
    total = int(lengths.sum())
    room = np.array([capacity] * (total // capacity)
                    + [1 << b for b in reversed(range(capacity.bit_length())) if total % capacity >> b & 1], np.int64)
    used, cost = np.zeros(len(room), np.int64), np.zeros(len(room))
    pieces = []
    for doc in np.argsort(-lengths, kind="stable").tolist():
        start, left = 0, int(lengths[doc])
        while left:
            open_ = room >= left
            if open_.any():
                at, take = int(np.where(open_, cost, np.inf).argmin()), left
            else:
                at = int(room.argmax())
                take = int(room[at])
            pieces.append((doc, start, take, at, int(used[at])))
            used[at] += take
            room[at] -= take
            cost[at] += LINEAR * take + QUADRATIC * take * take
            start, left = start + take, left - take
    return pieces


def pack(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 4096, id_col: str = "doc_id",
         text_col: str = "text") -> DataFrame:
    """Pack all documents, each with ``end_id`` behind it, into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``id_col``, ``start`` (tokens of the document
    before it), ``length``, ``ids`` (binary, little-endian 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence.  A null or empty text is just its end
    id; repeated rows are packed each for itself; other columns are left out.
    ``capacity`` must be a power of two.  Groups hold about two million
    characters, so their number grows with the input and no task does.
    """
    if capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")
    chars = docs.agg(F.sum(F.length(text_col))).first()[0] or 0
    groups = max(1, round(chars / GROUP_CHARS))
    kind = docs.schema[id_col].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = word_tokenizer(tokenizer_file)
        for batch in batches:
            for part in slices(batch):
                ids = [x + end for x in own.encode([t or "" for t in part.column(1).to_pylist()])]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(2), pa.array(ids, pa.large_binary()).cast(pa.binary())],
                                                 names=[id_col, "share", "ids"])
        own.rest()

    def assign(table: pa.Table) -> pa.Table:
        share = table.column("share")[0].as_py()
        ids = table.column("ids").to_pylist()
        lengths = np.array([len(x) // 4 for x in ids], np.int64)
        pieces = fill(lengths, capacity)
        doc, start, length, sequence, offset = (np.array(x, np.int64) for x in zip(*pieces, strict=True))
        return pa.table({
            id_col: table.column(id_col).take(pa.array(doc)),
            "start": start, "length": length,
            "ids": pa.array([ids[d][4 * s: 4 * (s + n)] for d, s, n, _, _ in pieces], pa.binary()),
            "doc_tokens": lengths[doc], "sequence_id": sequence + (share << 32), "offset": offset})

    share = F.pmod(F.xxhash64(F.col(id_col), F.length(text_col)), F.lit(groups))
    return (
        docs.select(F.col(id_col), F.col(text_col), share.alias("share"))
        .mapInArrow(tokenize, f"`{id_col}` {kind}, share long, ids binary")
        .groupBy("share")
        .applyInArrow(assign, f"`{id_col}` {kind}, start long, length long, ids binary, doc_tokens long, "
                              "sequence_id long, offset long")
    )
