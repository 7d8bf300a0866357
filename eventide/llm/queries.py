"""Ready-made runs of the text operations over the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import (licenses, mixing, packing, phrases, quality, repeats, secret_scan, shards, simhash,
                          url_filter)
from eventide.llm.common import text_or_empty, word_count
from eventide.sources.tables import read_table

SHARDS = 40
BASE_KINDS = ("assign", "access", "hex")


def tokenizer_file(folder: str | None = None) -> str:
    """The lower-casing word tokenizer in ``folder``, by default that named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token pieces packed into sequences of 2048, with a checksum of each piece."""
    pieces = packing.token_pieces(read_table(spark, tables_dir, "documents"), tokenizer_file())
    summed = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.packed(summed, ["doc_id", "piece"])


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each licence that a document names, with the closest wording's similarity."""
    return licenses.license_notices(read_table(spark, tables_dir, "documents"))


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return url_filter.judged(pages).select("page_id", "host", "path", "rule", "verdict", "blocked")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure every document and say whether the quality rules keep it."""
    return quality.judged(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and locate the secrets of every document."""
    found = read_table(spark, tables_dir, "documents").select(
        "doc_id", secret_scan.secret_spans(F.col("text")).alias("found"))
    return found.select(
        "doc_id", *[_held(kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(_listed(F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))), 256).alias("base_sha256"),
        _listed(F.col("found")).alias("spans"))


def _held(kind: str) -> Column:
    return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and its group of near duplicates."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"), shingle=3, max_bits=2).select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal all documents into 40 shards of nearly equal bytes."""
    text = text_or_empty(F.col("text"))
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", "text", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shards.sharded(docs, F.col("size"), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mixing.mixed(docs, "size").select("doc_id", "size", "source_size", "target",
                                             (F.col("copies") * F.col("size")).alias("taken"))


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 most remarkable phrases of every language."""
    return phrases.collocations(read_table(spark, tables_dir, "documents"))


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stands earlier in the corpus, and a checksum of the rest."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return repeats.without_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
