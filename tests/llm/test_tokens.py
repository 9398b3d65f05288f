"""Token ids, decoded texts and packed sequences against the tokenizer libraries."""

from __future__ import annotations

import hashlib
import os
from collections import defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from leadtime.llm import packing
from leadtime.llm.packing import fill, pack
from leadtime.llm.pieces import decode, encode, round_trip

ODD = [None, "", " ", "  two  spaces ", "\n\nline\n next\r\n\ttab", "Ünïcode ça 漢字 😀 ▁ mark", "a" * 5000, "\u0000́x", "don't STOP 123,456.78",
       "İstanbul ǅ ﬁ", "<|endoftext|> </w>", "the same", "the same", "word " * 20_000]


def tokenizer(name: str) -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


@pytest.fixture(scope="module")
def docs(spark, medium_dir):
    odd = spark.createDataFrame(list(enumerate(ODD, 1_000_000)), "doc_id long, text string")
    return spark.read.parquet(f"{medium_dir}/documents.parquet").select("doc_id", "text").unionByName(odd)


def test_pieces_match_the_library(docs):
    file = tokenizer("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=file)
    got = {r["doc_id"]: r for r in round_trip(docs, file).collect()}
    ids = encode(docs, file)
    own = {r["doc_id"]: r["ids"] for r in ids.collect()}
    texts = {r["doc_id"]: r["text"] for r in decode(ids, file).collect()}
    for row in docs.collect():
        want = library.encode(row["text"] or "")
        back, found = library.decode(want), got[row["doc_id"]]
        assert own[row["doc_id"]] == want
        assert texts[row["doc_id"]] == back
        assert found["n_tokens"] == len(want)
        assert found["ids_sha256"] == hashlib.sha256(",".join(map(str, want)).encode()).hexdigest()
        assert found["decoded_sha256"] == hashlib.sha256(back.encode()).hexdigest()


def test_every_token_is_packed_once(docs):
    file = tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_file(file)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in pack(docs, file, 2).collect():
        by_doc[r["doc_id"]].append(r)
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    for row in docs.collect():
        want = [*library.encode(row["text"] or "", add_special_tokens=False).ids, 2]
        pieces = sorted(by_doc.pop(row["doc_id"]), key=lambda r: r["start"])
        assert np.concatenate([np.frombuffer(r["ids"], "<u4") for r in pieces]).tolist() == want
        assert [r["start"] for r in pieces] == np.cumsum([0, *(r["length"] for r in pieces)])[:-1].tolist()
        assert {r["doc_tokens"] for r in pieces} == {len(want)}
    assert not by_doc
    for pieces in by_sequence.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 4096 and end & (end - 1) == 0


def test_forgotten_words_are_learned_again(monkeypatch):
    monkeypatch.setattr(packing, "MEMORY", 3)
    own = packing.WordTokenizer(tokenizer("word_bpe_49k.json"))
    first = own.encode(["one two three four five"])
    assert own.encode(["six one", "two seven"])[1][:4] == first[0][4:8]
    assert own.encode(["one two three four five"]) == first


def test_costs_are_even():
    lengths = np.random.default_rng(1).integers(1, 900, 600)
    cost = defaultdict(float)
    for _, _, length, sequence, _ in fill(lengths, 4096):
        cost[sequence] += length + length * length / 2048
    whole = [cost[s] for s in range(int(lengths.sum()) // 4096)]
    assert max(whole) < 1.3 * min(whole)


def test_empty_table(docs):
    none = docs.limit(0)
    assert round_trip(none, tokenizer("piece_bpe_32k.model")).collect() == []
    assert pack(none, tokenizer("word_bpe_49k.json"), 2).collect() == []
