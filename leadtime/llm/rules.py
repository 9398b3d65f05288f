"""Quality rules with a ledger: measure once, decide as often as policies change.

Every rule is one bit.  A single pass over the texts stores the measurements and, in one
number, the bits of the rules that a document fails.  Policies are masks over those bits,
so a new policy, or the question what a rule costs, never reads a text again.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadtime.llm.tasks import slices

WHITE = " \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_letters",
            "n_distinct_words", "n_marks")
#: Rule name: SQL condition under which a document fails it.  The position is the bit; new rules go to the end.
RULES = {
    "few_words": "n_words < 10",
    "repeated_windows": "100 * n_repeat_words > 20 * n_words",
    "symbols": "100 * n_symbols > 20 * n_words",
    "repeated_lines": "n_lines >= 4 and 100 * n_dup_lines > 30 * n_lines",
    "word_length": "word_chars > 20 * n_words or word_chars < 2 * n_words",
    "capitals": "n_letters >= 50 and 100 * n_upper > 60 * n_letters",
    "exclamation": "100 * n_marks > 30 * n_words",
    "few_distinct_words": "n_words >= 50 and n_words < 2000 and 100 * n_distinct_words < 20 * n_words",
}
#: Policies by version; a document is kept if it fails none of the rules named.
POLICIES = {
    "1": ("few_words", "repeated_windows"),
    "2": tuple(RULES),
}
BASE, LATEST = "1", "2"


def measure(texts: list[str]) -> np.ndarray:
    """The MEASURES of each text, one row each.

    ``n_repeat_words`` counts the words that lie in a run of five words which the text has twice or more.
    """
    out = np.zeros((len(texts), len(MEASURES)), np.int64)
    hashes: list[int] = []
    for i, text in enumerate(texts):
        raw = text.encode()
        words = raw.split()
        lines = [x for x in text.split("\n") if x.strip(WHITE)]
        upper = sum(map(str.isupper, text)) if not text.islower() else 0
        out[i, [0, 1, 2, 3, 5, 6, 7, 8, 9]] = (
            len(words), len(text) - len(raw) + sum(map(len, words)), len(raw) - len(raw.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), len(lines), upper, sum(map(str.isalpha, text)) if upper else 0,
            len(set(words)), text.count("!"))
        hashes.extend(map(hash, words))
    out[:, 4] = repeated_words(np.array(hashes, np.int64).view(np.uint64), out[:, 0])
    return out


def repeated_words(words: np.ndarray, sizes: np.ndarray, window: int = 5) -> np.ndarray:
    """For each run of hashed words, how many lie in a window that the run has more than once."""
    doc = np.repeat(np.arange(len(sizes)), sizes)
    if len(words) < window:
        return np.zeros(len(sizes), np.int64)
    last = len(words) - window + 1
    code = np.zeros(last, np.uint64)
    for i in range(window):
        code = code * np.uint64(0x9E3779B97F4A7C15) + words[i: last + i]
        code ^= code >> np.uint64(29)
    code = code * np.uint64(0xBF58476D1CE4E5B9) + doc[:last].astype(np.uint64) * np.uint64(0x94D049BB133111EB)
    whole = np.flatnonzero(doc[:last] == doc[window - 1:])
    order = whole[np.argsort(code[whole])]
    same = code[order[1:]] == code[order[:-1]]
    twice = np.zeros(len(order), bool)
    twice[1:] |= same
    twice[:-1] |= same
    edges = np.zeros(len(words) + 1, np.int64)
    edges[order[twice]] += 1
    edges[order[twice] + window] -= 1
    return np.bincount(doc, weights=np.cumsum(edges[:-1]) > 0, minlength=len(sizes)).astype(np.int64)


def ledger(docs: DataFrame, rules: Mapping[str, str] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, the MEASURES (long) and ``failed``, a bit for each rule, of every text.

    A null text has no words.  Rows are measured each for itself, repeats too; other columns are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = measure([t or "" for t in part.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays([part.column(0), *(pa.array(np.ascontiguousarray(c)) for c in found.T)],
                                                 names=[id_col, *MEASURES])

    kind = docs.schema[id_col].dataType.simpleString()
    measured = docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, " + ", ".join(f"{m} long" for m in MEASURES))
    bits = [F.when(F.expr(rule), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long") for bit, rule in enumerate(rules.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measured.withColumn("failed", failed)


def mask(names: tuple[str, ...], rules: Mapping[str, str] = RULES) -> int:
    """The bits of the rules named."""
    order = list(rules)
    return sum(1 << order.index(name) for name in names)


def fails(policy: str, failed: Column | str = "failed") -> Column:
    """Whether a document of the ledger breaks a rule of the policy."""
    return (F.col(failed) if isinstance(failed, str) else failed).bitwiseAND(F.lit(mask(POLICIES[policy]))) != 0


def ablations(records: DataFrame, policies: Mapping[str, tuple[str, ...]] = POLICIES,
              rules: Mapping[str, str] = RULES) -> DataFrame:
    """What each rule of each policy costs, from the ledger alone.

    Returns ``policy``, ``rule``, ``failing`` (documents that fail the rule), ``dropped`` (those the policy
    drops) and ``only_this_rule`` (those it would keep without the rule).  The ledger is first reduced to
    a count for each combination of bits, of which there are few.
    """
    combos = records.groupBy("failed").agg(F.count("*").alias("docs"))
    order = list(rules)
    cases = [F.struct(F.lit(p).alias("policy"), F.lit(r).alias("rule"), F.lit(mask(names, rules)).cast("long").alias("mask"),
                      F.lit(1 << order.index(r)).cast("long").alias("bit")) for p, names in policies.items() for r in names]
    hit = F.col("failed").bitwiseAND(F.col("mask"))
    return (
        combos.select("failed", "docs", F.inline(F.array(*cases)))
        .groupBy("policy", "rule")
        .agg(F.sum(F.when(F.col("failed").bitwiseAND(F.col("bit")) != 0, F.col("docs")).otherwise(0)).alias("failing"),
             F.sum(F.when(hit != 0, F.col("docs")).otherwise(0)).alias("dropped"),
             F.sum(F.when(hit == F.col("bit"), F.col("docs")).otherwise(0)).alias("only_this_rule"))
    )
