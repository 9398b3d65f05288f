"""SentencePiece BPE encoding and decoding by a table of last tokens.

In a BPE encoding every prefix of a text has one possible last token.  An
automaton finds all pieces that end at a position; the right one is the piece
that may follow the last token of the prefix before it, which depends on that
pair alone: merging the two strings must give the same two tokens.  One pass
fills the table, and reading it backwards gives the ids.  The time is linear in
the length of a text, however long it is.

Pieces never reach over the start of a new word, so words are encoded one by
one and frequent words are remembered.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from leadtime.llm.tasks import slices

SPACE = "▁"
#: Words remembered during a task, and what may stay when it ends.
MEMORY, AT_REST = 1_000_000, 50_000
NEVER = float("-inf")
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6


class PieceCodec:
    """Encodes and decodes text with the vocabulary of a SentencePiece BPE model.

    The model must use byte fallback, plain text without normalisation and a
    leading space, as BPE models for text generation commonly do; others raise ValueError.
    """

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        norm = proto.normalizer_spec
        kinds = {p.type for p in proto.pieces}
        if (proto.trainer_spec.model_type != 2 or norm.precompiled_charsmap or norm.remove_extra_whitespaces
                or not norm.add_dummy_prefix or not norm.escape_whitespaces
                or proto.trainer_spec.treat_whitespace_as_suffix or not kinds <= {NORMAL, UNKNOWN, CONTROL, BYTE}
                or sum(p.type == BYTE for p in proto.pieces) != 256):
            raise ValueError("only BPE models with byte fallback, a leading space and no normalisation are supported")
        self.pieces = [p.piece for p in proto.pieces]
        self.kinds = [p.type for p in proto.pieces]
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == NORMAL}
        self.scores = {p.piece: p.score for p in proto.pieces if p.type == NORMAL}
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(proto.pieces) if p.type == BYTE}
        self.byte_values = {i: b for b, i in self.bytes.items()}
        self.plain = {i: p.piece.replace(SPACE, " ") for i, p in enumerate(proto.pieces) if p.type == NORMAL}
        self.digits = [str(i) for i in range(len(proto.pieces))]
        if any(SPACE in p.lstrip(SPACE) for p in self.ids):
            raise ValueError("a piece reaches over the start of a word")
        self.splits_lines = not any("\n" in p for p in self.ids)
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            self.automaton.add_word(piece, (i + 1, len(piece) - 1))
        self.automaton.make_automaton()
        self.names = [""] + [p.piece if p.type == NORMAL else "" for p in proto.pieces]
        self.strays: dict[str, int] = {}
        self.pairs: dict[int, bool] = {}
        self.words: dict[str, tuple[int, str, str]] = {}

    def fits(self, left: str, right: str) -> bool:
        """Whether ``right`` may follow ``left`` (empty: the start of the word).

        Merges the two strings, best score first and leftmost among equals,
        until a merge reaches over the border between them or none is left.
        """
        parts, border = list(left + right), len(left)
        scores = self.scores
        gains = [scores.get(a + b, NEVER) for a, b in pairwise(parts)]
        while gains and (best := max(gains)) != NEVER:
            at = gains.index(best)
            if left and at + 1 == border:
                return False
            border -= at + 1 < border
            parts[at: at + 2] = [parts[at] + parts[at + 1]]
            del gains[at]
            if at:
                gains[at - 1] = scores.get(parts[at - 1] + parts[at], NEVER)
            if at < len(gains):
                gains[at] = scores.get(parts[at] + parts[at + 1], NEVER)
        return parts == ([left, right] if left else [right])

    def follows(self, left: int, right: int) -> bool:
        """``fits`` for token numbers, remembered."""
        if len(self.pairs) > MEMORY:
            self.pairs.clear()
        self.pairs[left << 32 | right] = known = self.fits(self.names[left], self.names[right])
        return known

    def stray(self, char: str) -> int:
        """The token number of a character that is no piece."""
        number = self.strays.get(char)
        if number is None:
            number = self.strays[char] = len(self.names)
            self.names.append(char)
        return number

    def word_ids(self, word: str) -> list[int]:
        """The ids of one word, read backwards from the table of last tokens (0: none found yet)."""
        size = len(word)
        last, known = [0] * size, self.pairs.get
        done = 0
        for end, (token, back) in self.automaton.iter(word):
            if last[end]:
                continue
            while done < end:
                if not last[done]:
                    self.fill(word, last, done)
                done += 1
            before = end - back
            left = last[before - 1] if before else 0
            if before and not left:
                continue
            fits = known(left << 32 | token)
            if fits or fits is None and self.follows(left, token):
                last[end] = token
        for at in range(done, size):
            if not last[at]:
                self.fill(word, last, at)
        out, at = [], size - 1
        while at >= 0:
            token = last[at]
            name = self.names[token]
            if token <= len(self.pieces):
                out.append(token - 1)
            else:
                out.extend(self.bytes[b] for b in reversed(name.encode()))
            at -= len(name)
        out.reverse()
        return out

    def fill(self, word: str, last: list[int], at: int) -> None:
        """Let the character at ``at``, which no piece could end, stand alone if it is no piece."""
        if word[at] not in self.ids and (not at or last[at - 1]):
            char = self.stray(word[at])
            if self.follows(last[at - 1] if at else 0, char):
                last[at] = char

    def split(self, text: str) -> Iterable[str]:
        """Cut a text, its spaces marked, where no piece can reach over."""
        marked = SPACE + text.replace(" ", SPACE) if text else ""
        if self.splits_lines:
            return re.findall(f"\n|{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+", marked)
        return re.findall(f"{SPACE}*[^{SPACE}]+|{SPACE}+", marked)

    def encode(self, text: str) -> list[int]:
        return [i for word in self.split(text) for i in self.word_ids(word)]

    def decode(self, ids: Iterable[int], first: bool = True) -> str:
        """The text of ``ids``; bytes that are no UTF-8 become U+FFFD each. ``first``: drop the leading space."""
        ids = list(ids)
        try:
            text = "".join([self.plain[i] for i in ids])
            return text[1:] if first and text.startswith(" ") else text
        except KeyError:  # some ids are no plain pieces
            pass
        out: list[str] = []
        pending = bytearray()
        for i in [*ids, None]:
            if i is not None and self.kinds[i] == BYTE:
                pending.append(self.byte_values[i])
                continue
            if pending:
                out.append(_lenient(bytes(pending)))
                pending.clear()
            if i is None or self.kinds[i] == CONTROL:
                continue
            piece = " ⁇ " if self.kinds[i] == UNKNOWN else self.pieces[i].replace(SPACE, " ")
            if first and not out and piece.startswith(" ") and self.kinds[i] == NORMAL:
                piece = piece[1:]
                out.append("")
            out.append(piece)
        return "".join(out)

    def remember(self, word: str, marked: str) -> tuple[int, str, str]:
        """Number of ids, the ids as text, and their decoded text, kept for the next time."""
        ids = self.word_ids(marked)
        if len(self.words) >= MEMORY:
            self.words.clear()
        self.words[word] = known = (len(ids), ",".join([self.digits[i] for i in ids]), self.decode(ids, first=False))
        return known

    def rest(self) -> None:
        """Give a large memory back: the worker process outlives the task and goes on to other jobs."""
        if len(self.words) + len(self.pairs) > AT_REST:
            self.words, self.pairs = {}, {}

    def round_trip(self, text: str) -> tuple[int, str, str]:
        """Number of ids of a text, the ids joined by commas, and the text they decode to."""
        if not text:
            return 0, "", ""
        known = self.words.get
        # Single spaces only: each word is a key; a line break stays with the word behind it.
        plain = text.replace("\n", " \n") if self.splits_lines else text
        if "  " in plain or plain[0] == " " or plain[-1] == " " or SPACE in text:
            found = [known("\0" + w) or self.remember("\0" + w, w) for w in self.split(text)]
        else:
            found = [known(w) or self.remember_plain(w) for w in plain.split(" ")]
        counts, ids, texts = zip(*found, strict=True)
        return sum(counts), ",".join(ids), "".join(texts)[1:]

    def remember_plain(self, word: str) -> tuple[int, str, str]:
        if word[0] != "\n" or not self.splits_lines:
            return self.remember(word, SPACE + word)
        known = self.words.get
        newline = known("\0\n") or self.remember("\0\n", "\n")
        if len(word) == 1:
            return newline
        rest = known("\0" + word[1:]) or self.remember("\0" + word[1:], word[1:])
        self.words[word] = joined = (newline[0] + rest[0], f"{newline[1]},{rest[1]}", newline[2] + rest[2])
        return joined


def _lenient(data: bytes) -> str:
    """UTF-8 text, with one U+FFFD for each byte that belongs to no character."""
    out, at = [], 0
    while at < len(data):
        for size in (1, 2, 3, 4):
            try:
                out.append(data[at: at + size].decode())
                at += size
                break
            except UnicodeDecodeError:
                continue
        else:
            out.append("�")
            at += 1
    return "".join(out)


@lru_cache(maxsize=2)
def codec(model_file: str) -> PieceCodec:
    with open(model_file, "rb") as fh:
        return PieceCodec(fh.read())


def encode(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``ids`` (array of int) of every text; a null text has no ids.

    ``model_file`` is a path that every executor can open.  Repeated rows are
    encoded each for itself; other columns are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(model_file)
        for batch in batches:
            for part in slices(batch):
                ids = [own.encode(t or "") for t in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.list_(pa.int32()))],
                                                 names=[id_col, "ids"])
        own.rest()

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, F.col(text_col)).mapInArrow(run, f"`{id_col}` {kind}, ids array<int>")


def decode(encoded: DataFrame, model_file: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """``id_col`` and the ``text`` that the ids stand for; null ids give an empty text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(model_file)
        for batch in batches:
            texts = [own.decode(ids or []) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=[id_col, "text"])

    kind = encoded.schema[id_col].dataType.simpleString()
    return encoded.select(id_col, ids_col).mapInArrow(run, f"`{id_col}` {kind}, text string")


def round_trip(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text, decode the ids, and report both as digests.

    Returns ``id_col``, ``n_tokens``, ``ids_sha256`` (of the decimal ids
    joined by commas) and ``decoded_sha256`` (of the decoded text).  One pass,
    no shuffle; a null text counts as empty.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(model_file)
        for batch in batches:
            for part in slices(batch):
                found = [own.round_trip(t or "") for t in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([n for n, _, _ in found], pa.int64()),
                     pa.array([hashlib.sha256(x.encode()).hexdigest() for _, x, _ in found], pa.string()),
                     pa.array([hashlib.sha256(x.encode()).hexdigest() for _, _, x in found], pa.string())],
                    names=[id_col, "n_tokens", "ids_sha256", "decoded_sha256"])
        own.rest()

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, F.col(text_col)).mapInArrow(
        run, f"`{id_col}` {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
