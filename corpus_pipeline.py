"""From raw documents to packed training sequences, one stage after the other.

Every stage takes the documents that the stage before it kept and returns those it keeps,
with the same columns; the last one returns token pieces with their place in a sequence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import mixing, packing, quality, secret_scan, simhash
from eventide.llm.common import word_count
from eventide.llm.queries import tokenizer_file
from eventide.session import new_scratch_folder
from eventide.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    # The whole row is set aside, so that no column of it can clash with a measure.
    rows = docs.select(F.struct("*").alias("_doc"), "text")
    return quality.judged(rows).where("kept").select("_doc.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the least id of every group of near duplicates.

    A document without an id comes before all others. Of different texts with one id either may
    stay; rows that repeat both id and text are one document.
    """
    named = docs.withColumn("_key", F.struct("doc_id", F.xxhash64("text")))
    groups = simhash.near_duplicates(named, key="_key", shingle=3, max_bits=2)
    first = groups.where("_key = component").select("_key").distinct()
    return named.join(first, "_key", "left_semi").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with every secret replaced by a placeholder."""
    return (docs.withColumn("text", secret_scan.redacted(F.col("text")))
            .withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it, as that many equal rows.

    A missing id or source counts as one of its own; rows that repeat both are taken alike.
    """
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("_size"), F.struct("*").alias("_doc"))
    taken = mixing.mixed(sized, "_size").where("copies > 0")
    return taken.select("_doc", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("_doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token pieces of all documents, each with its sequence and its offset there."""
    return packing.packed(packing.token_pieces(docs, tokenizer_file()), ["doc_id", "piece"])


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("secret scan", mask_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder.

    Each stage but the last is written to the shared checkpoint folder and read back, so a
    lost executor costs no more than the stage at work.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        written = new_scratch_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(written)
        docs = spark.read.parquet(written)
    return STAGES[-1][1](spark, docs, sf_dir)
