"""All stages of the corpus pipeline on a small made-up corpus with odd rows."""

from __future__ import annotations

import corpus_pipeline

EN = "the quick brown fox jumps over the lazy dog while the other animals watch it from the shade of an old tree near the river"
DE = "der schnelle braune fuchs springt über den faulen hund und die anderen tiere sehen ihm aus dem schatten eines alten baumes zu"
ITEM = "which of these planets has the longest day of all and how long does it last there"
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_keep_what_they_should(spark, tmp_path):
    # The credential is invented.
    texts = [(1, EN), (2, EN), (3, DE), (3, "something else that shares the id of the text before it but not one of its words"),
             (None, f"a text without an id that holds {ITEM} in its middle"), (None, "another text without an id that holds nothing of the kind at all"),
             (4, f"before it {ITEM} after it"), (5, "my password = 'abcd1234EFGH' is kept here with a few more words around it"), (6, None), (7, ""), (8, "12 34 !"), (1, EN)]
    rows = [(i, t, ("de" if t == DE else "en") if t and t[0].isalpha() else None, "s", len(t or "")) for i, t in texts]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).cache()
        kept.append(sorted(docs.collect(), key=str))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    languages, groups, leaks, secrets = kept
    assert len(languages) == 9 and {r.doc_id for r in languages} == {None, 1, 2, 3, 4, 5}
    assert sorted((r.doc_id or 0, r.text) for r in groups) == sorted((i or 0, t) for i, t in texts[:1] + texts[2:8])
    assert sorted((r.doc_id or 0, r.text) for r in leaks) == sorted((i or 0, t) for i, t in texts[:1] + texts[2:4] + texts[5:6] + texts[7:8])
    assert [(r.text, r.n_chars) for r in secrets if r.doc_id == 5] == [("my [secret]' is kept here with a few more words around it", 57)]
    assert sorted(r.text for r in secrets if r.doc_id != 5) == sorted(r.text for r in leaks if r.doc_id != 5)
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert len(packed) == len(secrets) and len({r.sequence_id for r in packed}) == 1
    for table in ("documents", "benchmark"):
        spark.read.parquet(f"{tmp_path}/{table}.parquet").limit(0).write.parquet(f"{tmp_path}/none/{table}.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").collect() == []
