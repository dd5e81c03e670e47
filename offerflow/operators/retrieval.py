"""TF-IDF retrieval of policy documents: postings, top-k cosine search and grounded briefs.

The index is a postings table (doc_id, term, weight). A search scores the heaviest documents of each query
term first. The k-th best of these scores tells which other documents can still reach the top: those found by
common words alone mostly cannot, and are never paired with the query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.ml.feature import StopWordsRemover

from offerflow.functions.text import tokens
from offerflow.operators import joins

#: Allowance for sums of the same weights in another order.
ROUNDING = 1e-9


def default_stop_words() -> list[str]:
    """Spark's built-in English stop-word list."""
    return StopWordsRemover.loadDefaultStopWords("english")


def term_counts(docs: DataFrame, id_col: str, text: F.Column, stop_words: list[str]) -> DataFrame:
    toks = docs.select(F.col(id_col).alias("id"), F.explode(tokens(text)).alias("term"))
    if stop_words:
        toks = toks.filter(~F.col("term").isin(*stop_words))
    return toks.groupBy("id", "term").agg(F.count(F.lit(1)).alias("tf"))


def idf_table(counts: DataFrame, n_docs: int) -> DataFrame:
    """idf = ln((1 + N) / (1 + df)) + 1 per term."""
    df = counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    return df.select("term", (F.ln(F.lit(float(1 + n_docs)) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)).alias("idf"))


def _l2(weighted: DataFrame, key: str = "id") -> DataFrame:
    norm = F.sqrt(F.sum(F.col("w") * F.col("w")).over(Window.partitionBy(key)))
    return weighted.withColumn("weight", F.col("w") / norm)


def tfidf_index(docs: DataFrame, stop_words: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """(postings, idf): L2-normalised tf*idf weight per (doc_id, term), and idf per term.

    Document text is title + '. ' + text (NULL title as empty). Identical documents are
    indexed separately.
    """
    stop = default_stop_words() if stop_words is None else list(stop_words)
    text = F.concat(F.coalesce(F.col("title"), F.lit("")), F.lit(". "), F.coalesce(F.col("text"), F.lit("")))
    counts = term_counts(docs, "doc_id", text, stop)
    n_docs = docs.select("doc_id").distinct().count()
    idf = idf_table(counts, n_docs)
    weighted = counts.join(idf, "term").withColumn("w", F.col("tf") * F.col("idf"))
    postings = _l2(weighted).filter(F.col("weight") > 0).select(
        F.col("id").alias("doc_id"), "term", "weight")
    return postings, idf


def _scores(pairs: DataFrame, weighted: DataFrame, postings: DataFrame) -> DataFrame:
    """Cosine score of given (query_id, doc_id) pairs."""
    shared = pairs.join(weighted, "query_id").join(postings, ["doc_id", "term"])
    return shared.groupBy("query_id", "doc_id").agg(F.sum(F.col("qw") * F.col("weight")).alias("score"))


def hopeful_pairs(weighted: DataFrame, postings: DataFrame, k: int) -> DataFrame:
    """(query_id, doc_id) of all documents that may be among the k best of a query (query_id, term, qw).

    A query's terms are put in order of the most that each can add to a score. What a document can reach is then bounded
    by its weight for the last term it shares and what the terms before that one can add: at most the sum of their largest
    contributions, and, as documents have length 1, at most the length of that part of the query times what the last
    weight leaves of the document's. Only documents whose bound reaches the k-th best score found among the heaviest
    documents of each term are paired.
    """
    heaviest = Window.partitionBy("term").orderBy(F.desc("weight"), "doc_id")
    first = postings.withColumn("_n", F.row_number().over(heaviest)).where(F.col("_n") <= k).groupBy("term").agg(
        F.max("weight").alias("_most"), F.collect_list("doc_id").alias("_docs"))
    terms = weighted.join(first, "term")
    tried = _scores(terms.select("query_id", F.explode("_docs").alias("doc_id")).distinct(), weighted, postings)
    reached = tried.groupBy("query_id").agg(
        F.coalesce(F.get(F.sort_array(F.collect_list("score"), asc=False), k - 1), F.lit(0.0)).alias("_goal"))
    adds = F.col("qw") * F.col("_most")
    before = Window.partitionBy("query_id").orderBy(adds, "term").rowsBetween(Window.unboundedPreceding, -1)
    needed = terms.select("*", F.coalesce(F.sum(adds).over(before), F.lit(0.0)).alias("_sum"),
                          F.sqrt(F.coalesce(F.sum(F.col("qw") * F.col("qw")).over(before), F.lit(0.0))).alias("_length")) \
        .drop("_docs").join(reached, "query_id").withColumn("_goal", F.col("_goal") - F.lit(ROUNDING))
    left = F.sqrt(F.greatest(1 - F.col("weight") * F.col("weight"), F.lit(0.0)))
    return needed.where(adds + F.least("_sum", "_length") >= F.col("_goal")).join(postings, "term") \
        .where(F.col("qw") * F.col("weight") + F.least(F.col("_sum"), F.col("_length") * left) >= F.col("_goal")) \
        .select("query_id", "doc_id").distinct()


def retrieve_top_k(queries: DataFrame, postings: DataFrame, idf: DataFrame, k: int = 3,
                   stop_words: list[str] | None = None) -> DataFrame:
    """Top-k documents by cosine score per query (query_id, text); only scores > 0.

    Ties go to the smaller doc_id; scores are compared at 12 decimals so that exact copies
    of a document tie despite summation order. ``postings`` and ``idf`` are read several times: pass stored tables.
    """
    if not 1 <= k <= 6:
        raise ValueError("k must be between 1 and 6")
    stop = default_stop_words() if stop_words is None else list(stop_words)
    counts = term_counts(queries, "query_id", F.col("text"), stop)
    weighted = _l2(counts.join(idf, "term").withColumn("w", F.col("tf") * F.col("idf"))) \
        .select(F.col("id").alias("query_id"), "term", F.col("weight").alias("qw")).where("qw > 0")
    scores = _scores(hopeful_pairs(weighted, postings, k), weighted, postings)
    w = Window.partitionBy("query_id").orderBy(F.round("score", 12).desc(), F.col("doc_id").asc())
    ranked = scores.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("query_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score")


def ground_decisions(audit: DataFrame, postings: DataFrame, idf: DataFrame, k: int = 3,
                     stop_words: list[str] | None = None) -> DataFrame:
    """Citations (top-k doc ids in rank order) and a brief of decision facts per decision.

    Many decisions share a query text, so retrieval runs once per distinct text and the
    citations are joined back (hot texts by broadcast).
    """
    rows = audit.dropDuplicates(["audit_id"]).withColumn(
        "query", F.concat_ws(" ", F.col("offer_id"), F.array_join(F.col("reason_codes"), " ")))
    queries = rows.select(F.col("query").alias("query_id"), F.col("query").alias("text")).distinct()
    hits = retrieve_top_k(queries, postings, idf, k, stop_words)
    cites = hits.groupBy("query_id").agg(F.array_sort(F.collect_list(F.struct("rank", "doc_id"))).alias("_h")) \
        .select(F.col("query_id").alias("query"), F.transform("_h", lambda h: h["doc_id"]).alias("citations"))
    joined = joins.split_hot_join(rows, cites, "query", "left")
    brief = F.format_string(
        "Offer %s (score %s) for a client aged %s, job %s, default %s, contact %s, previous outcome %s.",
        F.col("offer_id"), F.col("score").cast("string"), F.col("context.age").cast("string"),
        F.col("context.job"), F.col("context.default"), F.col("context.contact"), F.col("context.poutcome"))
    return joined.select("audit_id", "offer_id",
                         F.coalesce(F.col("citations"), F.array().cast("array<string>")).alias("citations"),
                         brief.alias("brief"))
