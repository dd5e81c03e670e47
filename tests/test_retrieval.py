"""TF-IDF index and top-k retrieval against a plain-Python version of the same definitions."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from offerflow.operators import retrieval
from offerflow.plans import jobs
from offerflow.sources.tables import read_table

TOKEN = re.compile(r"[\w]{2,}", re.UNICODE)


def py_tokens(text: str) -> list[str]:
    return [t for t in TOKEN.findall(text.lower()) if not re.search(r"[^\w]", t)]


def py_index(docs):
    counts = {d: Counter(py_tokens(t)) for d, t in docs.items()}
    n = len(docs)
    df = Counter(term for c in counts.values() for term in c)
    idf = {t: math.log((1 + n) / (1 + k)) + 1 for t, k in df.items()}
    out = {}
    for d, c in counts.items():
        w = {t: k * idf[t] for t, k in c.items()}
        norm = math.sqrt(sum(v * v for v in w.values()))
        out[d] = {t: v / norm for t, v in w.items()} if norm else {}
    return out, idf


@pytest.fixture(scope="module")
def docs(spark, sf001):
    return read_table(spark, sf001, "policy_docs")


def test_index_matches_python(docs):
    postings, _ = retrieval.tfidf_index(docs, stop_words=[])
    got = {(r.doc_id, r.term): r.weight for r in postings.collect()}
    texts = {r.doc_id: f"{r.title or ''}. {r.text or ''}" for r in docs.collect()}
    expected, _ = py_index(texts)
    flat = {(d, t): w for d, ws in expected.items() for t, w in ws.items() if w > 0}
    assert set(got) == set(flat)
    assert all(got[k] == pytest.approx(v, rel=1e-9) for k, v in flat.items())


def test_top_k_matches_brute_force(spark, docs):
    postings, idf = retrieval.tfidf_index(docs, stop_words=[])
    texts = {r.doc_id: f"{r.title or ''}. {r.text or ''}" for r in docs.collect()}
    index, idf_py = py_index(texts)
    # Made-up queries, including one with no indexed term and one repeated text.
    queries = [("q1", "credit card eligibility rules for young clients"), ("q2", "zzzz qqqq"),
               ("q3", "pension savings senior"), ("q4", "pension savings senior")]
    qdf = spark.createDataFrame(queries, "query_id string, text string")
    got = {}
    for r in retrieval.retrieve_top_k(qdf, postings, idf, k=3, stop_words=[]).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.doc_id, r.score))
    for qid, text in queries:
        top = py_top_k(index, idf_py, text, 3)
        assert [(i + 1, d) for i, d in enumerate(top)] == [(r, d) for r, d, _ in got.get(qid, [])]


def py_top_k(index, idf, text, k):
    c = Counter(t for t in py_tokens(text) if t in idf)
    w = {t: n * idf[t] for t, n in c.items()}
    norm = math.sqrt(sum(v * v for v in w.values())) or 1.0
    scores = {d: sum(v / norm * dw.get(t, 0.0) for t, v in w.items()) for d, dw in index.items()}
    return [d for _, d in sorted((-round(s, 12), d) for d, s in scores.items() if s > 0)[:k]]


@pytest.fixture(scope="module")
def common_words(spark, tmp_path_factory):
    """Made-up documents that share a few very common words beside rarer ones, with copies; stored index and texts."""
    rng = random.Random(4)
    texts = {}
    for i in range(1200):
        rare = [f"word{int(rng.paretovariate(0.6)) % 4000}" for _ in range(rng.randint(0, 12))]
        texts[f"d{i:04}"] = " ".join([w for w in ("bank", "offer", "client") if rng.random() < 0.8] + rare)
    texts |= {f"e{i}": texts["d0007"] for i in range(5)}
    docs = spark.createDataFrame([(d, None, t) for d, t in texts.items()], "doc_id string, title string, text string")
    tables = []
    for name, df in zip(("postings", "idf"), retrieval.tfidf_index(docs, stop_words=[])):
        path = str(tmp_path_factory.mktemp("index") / name)
        df.write.parquet(path)
        tables.append(spark.read.parquet(path))
    return texts, *tables


@pytest.mark.parametrize("k", [1, 6])
def test_skipping_hopeless_documents_keeps_the_top(spark, common_words, k):
    texts, postings, idf = common_words
    index, idf_py = py_index({d: f". {t}" for d, t in texts.items()})
    queries = {d: t for d, t in texts.items() if d[-1] == "7"} | {"common": "bank offer client", "empty": ""}
    got = {}
    rows = spark.createDataFrame(list(queries.items()), "query_id string, text string")
    for r in retrieval.retrieve_top_k(rows, postings, idf, k, stop_words=[]).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.doc_id)
    assert got == {q: top for q, t in queries.items() if (top := py_top_k(index, idf_py, t, k))}


def test_documents_sharing_only_a_common_word_are_not_paired(spark):
    rows = [(f"c{i:03}", None, f"bank filler{i} filler{i + 1}") for i in range(300)] + [(f"r{i}", None, f"bank ruby stone{i}") for i in range(5)]
    postings, _ = retrieval.tfidf_index(spark.createDataFrame(rows, "doc_id string, title string, text string"), stop_words=[])
    weighted = spark.createDataFrame([("q", "bank", 0.2), ("q", "ruby", 0.96 ** 0.5)], "query_id string, term string, qw double")
    assert {r.doc_id for r in retrieval.hopeful_pairs(weighted, postings, 3).collect()} == {f"r{i}" for i in range(5)}


def test_decisions_cite_the_best_documents_for_their_reasons(spark, sf0001):
    texts = {r.doc_id: f"{r.title or ''}. {r.text or ''}" for r in read_table(spark, sf0001, "policy_docs").collect()}
    index, idf = py_index(texts)
    audit = {r.audit_id: r for r in read_table(spark, sf0001, "decision_audit").collect()}
    rows = jobs.ground_decisions(spark, sf0001, stop_words=[]).collect()
    assert sorted(r.audit_id for r in rows) == sorted(audit)
    tops = {}
    for r in rows:
        a = audit[r.audit_id]
        query = " ".join([a.offer_id, *(a.reason_codes or [])])
        tops[query] = tops.get(query) or py_top_k(index, idf, query, 3)
        assert r.citations == tops[query]
        assert all(str(x) in r.brief for x in (a.offer_id, a.context.age, a.context.job, a.context.poutcome))
