"""Named jobs over the document, page and embedding tables: one per operator, ``job(spark, source_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadtime.llm import (
    divergence, fingerprints, language, lines, neighbours, packing, pieces, repeats, rules, sites, threads, toxicity, warc,
)
from leadtime.llm.tasks import stored

PACKED_TOKENS, END_OF_TEXT = 4096, 2
SHINGLE_WORDS, MOST_BITS = 3, 3
MOST_SHARED_TURNS = 8


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def piece_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """SentencePiece ids of every document and the text they decode to, as digests."""
    return pieces.round_trip(table(spark, source_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into training sequences; one row per piece, its ids as a checksum."""
    packed = packing.pack(table(spark, source_dir, "documents"), tokenizer_file("word_bpe_49k.json"), END_OF_TEXT, PACKED_TOKENS)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def held_out(id_col: str = "doc_id") -> F.Column:
    """The third of the documents that models never learn from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document under a model trained on the documents that are not held out."""
    docs = table(spark, source_dir, "documents")
    model = language.train(docs.where(~F.coalesce(held_out(), F.lit(True))))
    return language.identify(docs, model).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "lang_pred", "score", "bits_per_byte")


def rule_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's measurements and failed rules, with the verdicts of the base and the latest policy."""
    records = rules.ledger(table(spark, source_dir, "documents"))
    return records.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        rules.fails(rules.BASE).alias("base_failed"),
        (~rules.fails(rules.BASE) & ~rules.fails(rules.LATEST)).alias("kept"), "failed")


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near copies it belongs to."""
    groups = fingerprints.near_duplicates(table(spark, source_dir, "documents"), SHINGLE_WORDS, MOST_BITS)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the archives of all pages hold, read back record by record."""
    return warc.archived(table(spark, source_dir, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten nearest neighbours found for every hundredth vector."""
    return neighbours.nearest(table(spark, source_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What stays of every document when passages of 100 bytes or more that occurred before are removed."""
    cut = repeats.without_repeats(table(spark, source_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def deduplicated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with only the first of all equal or similar lines left in it."""
    return lines.without_repeated_lines(table(spark, source_dir, "documents"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each document is good.  Sources are the sites, and a source's languages its sections."""
    return sites.site_quality(table(spark, source_dir, "documents"), table(spark, source_dir, "labels"),
                              F.col("source"), F.col("lang"))


def conversation_tree(spark: SparkSession, source_dir: str) -> DataFrame:
    """The prefix tree of conversations that branch off the first one of their group of five."""
    turns = stored(threads.numbered(table(spark, source_dir, "conversations")), "numbered-turns")
    conv = F.col("conv")
    branches = threads.branched(turns, conv - F.pmod(conv, F.lit(5)), F.crc32(conv.cast("string").cast("binary")) % (MOST_SHARED_TURNS + 1), MOST_SHARED_TURNS)
    return threads.prefix_tree(branches, turns.select("conv").distinct())


def source_divergence(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far the sources of each language are apart in their words, and the words that set each one apart."""
    return divergence.divergence(table(spark, source_dir, "documents"))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each document is toxic; a fifth of the labels is held out."""
    docs = table(spark, source_dir, "documents")
    unseen = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = toxicity.train(docs, table(spark, source_dir, "labels").where(~unseen))
    return toxicity.scored(docs, model).select("doc_id", unseen.alias("held_out"), "score", "predicted", "evidence")
