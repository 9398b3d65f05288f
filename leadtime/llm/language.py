"""Language identification by prediction by partial matching (PPM).

For every language a tree of byte contexts, up to ``ORDER`` bytes deep, counts which
byte followed.  A text is coded byte by byte: a byte seen in the longest known
context costs its share there, an unseen one first pays that context's escape and is
then looked up one byte shorter.  The language whose frozen tree needs the
fewest bits wins.

After training, the code length of every byte in every context is worked out
once, escapes included, so coding a text is two table lookups per byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadtime.llm.tasks import raw_text, slices

ORDER = 3
#: Training texts per language, and the most byte values that get statistics of their own.
SAMPLE_TEXTS = 3000
OWN_BYTES = 150
#: Contexts seen less often than this are left to the shorter context.
LEAST_SEEN = 8
LETTER = regex.compile(r"\p{L}")
NONE = "und"


@dataclass
class LanguageModel:
    """Frozen code lengths: ``bits[language, row of the context, byte class]``."""

    languages: list[str]
    classes: np.ndarray
    row: np.ndarray
    bits: np.ndarray

    def code_lengths(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Bits that each text (a run of ``data``) takes under each language."""
        sizes = np.diff(offsets)
        base = int(self.bits.shape[2])
        # ORDER zeros before each text: its first bytes see the start of a text as context.
        pads = np.repeat(np.arange(1, len(sizes) + 1) * ORDER, sizes)
        symbols = np.zeros(len(data) + ORDER * len(sizes), np.int64)
        at = np.arange(len(data)) + pads
        symbols[at] = self.classes[data]
        context = np.zeros(len(data), np.int64)
        for back in range(ORDER, 0, -1):
            context = context * base + symbols[at - back]
        cell = self.row[context].astype(np.int64) * base + symbols[at]
        out = np.zeros((len(sizes), len(self.languages)))
        full = np.flatnonzero(sizes)
        if len(full):
            for k, table in enumerate(self.bits):
                out[full, k] = np.add.reduceat(table.ravel()[cell], offsets[:-1][full], dtype=np.float64)
        return out


def sampled(docs: DataFrame, lang_col: str, text_col: str, per_language: int) -> DataFrame:
    """About ``per_language`` texts of each language, picked by a hash of the text; all of a rarer one."""
    known = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    counts = known.groupBy(F.col(lang_col).alias("lang")).count().collect()
    draw = F.pmod(F.xxhash64(text_col), F.lit(1 << 20)) / float(1 << 20)
    wanted = F.lit(False)
    for row in counts:
        wanted = wanted | ((F.col(lang_col) == row["lang"]) & (draw < min(1.0, per_language / row["count"])))
    return known.where(wanted).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))


def grams(sample: DataFrame) -> DataFrame:
    """How often each run of ORDER + 1 bytes occurs in each language: ``lang``, ``gram``, ``n``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                data, offsets = raw_text(part.column(1))
                langs = np.array(part.column(0).to_pylist(), object)
                for lang in sorted(set(langs)):
                    zero = bytes(ORDER)
                    own = b"".join(zero + data[offsets[i]: offsets[i + 1]].tobytes() for i in np.flatnonzero(langs == lang))
                    text = np.frombuffer(own, np.uint8).astype(np.int64)
                    if len(text) <= ORDER:
                        continue
                    code = np.zeros(len(text) - ORDER, np.int64)
                    for i in range(ORDER + 1):
                        code = code << 8 | text[i: len(text) - ORDER + i]
                    code, n = np.unique(code[text[ORDER:] != 0], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(code), pa.string()), pa.array(code), pa.array(n)],
                                                     names=["lang", "gram", "n"])

    return sample.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def frozen(languages: np.ndarray, codes: np.ndarray, counts: np.ndarray) -> LanguageModel:
    """Work out the code length of every byte class in every known context.

    In a context with n bytes seen, d of them different, a seen byte has probability c / (n + d) and
    the escape d / (n + d); the bytes behind the escape are those not seen there.
    """
    names = sorted(set(languages.tolist()))
    symbols = np.stack([codes >> 8 * i & 255 for i in range(ORDER, -1, -1)])
    common = np.bincount(symbols[-1], weights=counts, minlength=256)
    own = np.argsort(-common, kind="stable")[:OWN_BYTES]
    own = own[common[own] > 0]
    classes = np.zeros(256, np.int64)
    classes[own] = np.arange(1, len(own) + 1)
    base = len(own) + 1
    symbols = classes[symbols]
    context = np.zeros(symbols.shape[1], np.int64)
    for i in range(ORDER):
        context = context * base + symbols[i]
    # Rows: the empty context, then those of 1, 2, ... bytes; a long context falls back to its longest known end.
    row = np.zeros(base ** ORDER, np.int32)
    known, parents, size = [np.zeros(1, np.int64)], [np.zeros(1, np.int64)], 1
    rows_of = [np.zeros(symbols.shape[1], np.int64)]
    for depth in range(1, ORDER + 1):
        short = context % base ** depth
        ids, inverse = np.unique(short, return_inverse=True)
        enough = np.bincount(inverse, weights=counts) >= LEAST_SEEN
        above = row.reshape(-1, base ** depth)[0][ids]
        number = np.where(enough, size + np.cumsum(enough) - 1, -1)
        row.reshape(-1, base ** depth)[:, ids[enough]] = number[enough]
        known.append(ids[enough])
        parents.append(above[enough].astype(np.int64))
        rows_of.append(number[inverse])
        size += int(enough.sum())
    bits = np.empty((len(names), size, base), np.float32)
    for k, name in enumerate(names):
        mine = languages == name
        seen = np.zeros((size, base))
        for rows in rows_of:
            use = mine & (rows >= 0)
            np.add.at(seen, (rows[use], symbols[-1][use]), counts[use])
        chance = np.full((1, base), 1.0 / base)
        parts, start = [], 0
        for ids, parent in zip(known, parents, strict=True):
            count = seen[start: start + len(ids)]
            below = (np.concatenate(parts) if parts else chance)[parent]
            different = (count > 0).sum(axis=1, keepdims=True)
            total = count.sum(axis=1, keepdims=True) + different
            unseen = np.where(count > 0, 0.0, below)
            left = unseen.sum(axis=1, keepdims=True)
            escape = np.where(total > 0, different / np.maximum(total, 1), 1.0)
            parts.append(np.where(total > 0, count / np.maximum(total, 1), 0.0)
                         + escape * unseen / np.where(left > 0, left, 1.0))
            start += len(ids)
        bits[k] = -np.log2(np.maximum(np.concatenate(parts), 1e-12))
    return LanguageModel(names, classes, row, bits)


def train(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", per_language: int = SAMPLE_TEXTS) -> LanguageModel:
    """Learn a model from labelled texts.

    The contexts are counted on the executors over about ``per_language`` texts of
    each language, a bound that keeps the trees small; rows without text or language are left out.
    Without any labelled text the model knows no language and answers ``und``.
    """
    found = grams(sampled(docs, lang_col, text_col, per_language)).toPandas()
    return frozen(found["lang"].to_numpy(object), found["gram"].to_numpy(np.int64), found["n"].to_numpy(np.float64))


def lettered(texts: pa.Array) -> np.ndarray:
    """Which texts have a letter; null texts have none."""
    return np.array([bool(t and LETTER.search(t)) for t in texts.to_pylist()], bool)


def verdicts(model: LanguageModel, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Language, score and bits per byte of each text."""
    letters = lettered(texts)
    if not model.languages:
        return [NONE] * len(letters), np.zeros(len(letters)), np.zeros(len(letters))
    data, offsets = raw_text(texts)
    bits = model.code_lengths(data, offsets)
    best, least = bits.argmin(axis=1), bits.min(axis=1)
    share = 1 / np.exp2(np.maximum(least[:, None] - bits, -1000)).sum(axis=1)
    return ([model.languages[b] if x else NONE for b, x in zip(best, letters, strict=True)],
            np.where(letters, share, 0.0), np.where(letters, least / np.maximum(np.diff(offsets), 1), 0.0))


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The language of every whole text: ``id_col``, ``lang_pred``, ``score``, ``bits_per_byte``.

    ``score`` is the winner's share of the probability that all languages give
    the text, equal beforehand.  Texts that are null or have no letter are ``und`` with score 0.  Ties go to
    the first language by name.  Each row is scored for itself; other columns are left out.
    """
    own = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, limit=1 << 20):
                langs, score, cost = verdicts(own.value, part.column(1))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(langs, pa.string()), pa.array(score), pa.array(cost)],
                    names=[id_col, "lang_pred", "score", "bits_per_byte"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        run, f"`{id_col}` {kind}, lang_pred string, score double, bits_per_byte double")


def identified(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text has a known language, unchanged.

    A model that knows no language cannot turn any down, so all texts with a letter stay.
    """
    own = docs.sparkSession.sparkContext.broadcast(model)

    def known(texts: pa.Array) -> pa.Array:
        if not own.value.languages:
            return pa.array(lettered(texts), pa.bool_())
        parts = slices(pa.RecordBatch.from_arrays([texts], names=["text"]), text=0, limit=1 << 20)
        return pa.array([lang != NONE for part in parts for lang in verdicts(own.value, part.column(0))[0]], pa.bool_())

    known.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return docs.where(F.arrow_udf(known, "boolean")(F.col(text_col)))
