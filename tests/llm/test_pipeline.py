"""The stages from documents to packed sequences on made-up documents."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from marketlens.llm.token_counts import count_tokens
from tests.llm.test_documents import words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_keep_clean_documents(spark, tmp_path):
    shared = "this line stands in very many documents"
    clean = {i: " ".join(words(i, 80, "abcdefgh" if i % 2 else "fghijklm")) for i in range(120)}
    rows = [(i, t + (f"\n{shared}" if i % 3 == 0 else ""), "aa" if i % 2 else "bb", "small" if i < 20 else "large") for i, t in clean.items()]
    rows += [(500 + i, rows[i][1], None, "large") for i in range(1, 30, 3)]               # exact copies
    rows += [(600 + i, " ".join(words(900 + i, 80, "qrstuvwxyz")), None, "large") for i in range(5)]  # no known language
    rows += [(700, None, None, None), (701, "", "aa", None), (702, " \n", None, "small"), (703, shared, "aa", None), rows[8]]
    spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))

    docs, found = spark.read.parquet(str(tmp_path / "documents.parquet")), {}
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        if i < 4:
            assert docs.columns == corpus_pipeline.COLUMNS
            found[name] = docs.toPandas()
    assert set(clean) <= set(found["language"].doc_id) and found["language"].doc_id.between(600, 702).sum() == 0
    kept = found["lines"]
    assert kept.text.str.contains(shared).sum() == 1 and set(clean) <= set(kept.doc_id)
    assert set(found["near_duplicates"].doc_id) - {703} == set(clean)
    times = Counter(found["mixture"].doc_id)
    assert set(times) == set(found["near_duplicates"].doc_id) and max(times.values()) == 2
    packed = docs.toPandas()
    assert set(packed.doc_id) == set(times) and packed.groupby("sequence_id").length.sum().max() <= 4096

    unlabelled = spark.createDataFrame([(1, "some text", None, None, 9)], SCHEMA)
    assert corpus_pipeline.keep_known_languages(spark, unlabelled, "").count() == 1
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, unlabelled.limit(0), "").count() == 0
    assert count_tokens(unlabelled).first()["n_tokens"] == 2
