"""Jobs over a folder of tables: each runs one operator on its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerflow.llm.centroids import cluster_vectors
from offerflow.llm.decontaminate import find_items
from offerflow.llm.html_text import extract_text
from offerflow.llm.language import identify_languages
from offerflow.llm.neighbours import nearest_neighbours
from offerflow.llm.packing import pack_documents
from offerflow.llm.periodic_runs import repeated_runs
from offerflow.llm.quality import rate_documents
from offerflow.llm.secrets import find_secrets, span_list
from offerflow.llm.simhash import near_duplicates
from offerflow.llm.tables import read_table, tokenizer_path
from offerflow.llm.token_counts import count_tokens
from offerflow.llm.token_store import decode_documents, read_token_blocks, write_token_blocks
from offerflow.session import new_run_dir


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and byte-level BPE tokens of every document, and whether it exceeds 512 tokens."""
    counted = count_tokens(read_table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"))
    return counted.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as compressed token blocks and read each document's place and checksum back."""
    path = f"{new_run_dir(spark, 'token-store')}/blocks"
    write_token_blocks(read_table(spark, folder, "documents"), path, tokenizer_path("word_bpe_49k.json"), end_id=2)
    return decode_documents(read_token_blocks(spark, path)).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Place every document in sequences of at most 2048 tokens, as few as possible."""
    docs = read_table(spark, folder, "documents")
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"), keep_ids=False).drop("ids")


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document, at most three bits apart."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts per pattern, a digest of the patterns' spans, and all spans."""
    found = find_secrets(read_table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
                        F.sha2(span_list(F.filter("secrets", lambda s: s["kind"] != "entropy")), 256).alias("base_sha256"),
                        span_list(F.col("secrets")).alias("spans"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, quality and verdict of every document."""
    return rate_documents(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labels; the other third is held out."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = identify_languages(docs, F.when(~held_out, F.col("lang")))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, also with up to a fifth of their words changed."""
    return find_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page and its length in characters."""
    return extract_text(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Exact k-means of all embeddings in integers: 16 clusters after three rounds."""
    return cluster_vectors(read_table(spark, folder, "embeddings"))


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other embeddings of every twentieth one, by inner product."""
    return nearest_neighbours(read_table(spark, folder, "embeddings"), F.expr("vec_id % 20 = 0"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: how many runs of repeated words it has, the one repeated most often, and digests of all runs and of the text without them."""
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return repeated_runs(docs).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
