"""The corpus pipeline: from raw documents to packed training sequences.

Each stage reads what its predecessor kept; ``run`` writes every stage's result to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerflow.llm.decontaminate import find_items
from offerflow.llm.language import UNKNOWN, identify_languages
from offerflow.llm.packing import pack_documents
from offerflow.llm.secrets import find_secrets, redact
from offerflow.llm.simhash import near_duplicates
from offerflow.llm.tables import read_table, tokenizer_path, written


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is in no language that the labels know; a missing label is filled in."""
    found = identify_languages(docs, F.col("lang")).where(F.col("lang_pred") != UNKNOWN)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of near-duplicate documents, keep the one with the smallest doc_id (none counts as the largest).

    Ids may be missing or repeated: a document is told apart by its id and text together.
    """
    last = F.lit((1 << 63) - 1)
    keyed = docs.withColumn("_key", F.struct(F.coalesce("doc_id", last).alias("id"), F.xxhash64("text").alias("text")))
    first = near_duplicates(keyed.select(F.col("_key").alias("doc_id"), "text")).where("doc_id = component_id").select(F.col("doc_id").alias("_key"))
    return keyed.join(first.distinct(), "_key", "left_semi").dropDuplicates(["_key"]).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark, also those without an id or with a repeated one."""
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    found = find_items(keyed.select(F.col("_key").alias("doc_id"), "text"), read_table(spark, sf_dir, "benchmark"))
    leaks = written(found.select(F.col("doc_id").alias("_key")).distinct(), "leaks")
    return keyed.join(leaks, "_key", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets by a mark; the documents stay, with their new length. A null text stays null."""
    done = redact(find_secrets(docs)).drop("secrets")
    return done.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize what is left and pack it into sequences of at most 2048 tokens; ``ids`` are their pieces' tokens.

    Null and empty texts count as empty documents.
    """
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("language ID", keep_known_languages),
    ("SimHash near-dedup", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scans", redact_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.lower().replace(" ", "-"))
    return docs
