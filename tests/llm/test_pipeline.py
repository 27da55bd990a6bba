"""The corpus pipeline over the smallest tables and over odd rows."""

import os
from collections import Counter

import pytest

import corpus_pipeline


def test_stages_keep_columns_and_lose_only_rejected_rows(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, tables), "stage")
        assert docs.columns == columns, name
        assert 0 < docs.count() <= before
        before = docs.count()
    assert corpus_pipeline.run(spark, tables).filter("size(ids) = n_tokens").count() == before


def test_documents_without_lines_of_their_own_go(spark):
    text = "The first line of a text that stands here twice\n\nand its second line"
    docs = spark.createDataFrame([(1, text, 0), (2, text, 0), (3, f"{text}\nmore", 0), (4, "", 0)], "doc_id bigint, text string, n_chars bigint")
    kept = corpus_pipeline.drop_repeated_lines(spark, docs, "")
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(1, text), (3, "\nmore"), (4, "")}


#: Keys and texts' lengths that stay of the odd rows: two equal rows of 68 characters, null and empty texts, long copies.
STAY = {
    "quality rules": {(5, "w0x0"), (6, "w0x0"), (7, "w0x0")},
    "near copies": {(1, "The "), (2, None), (3, ""), (4, " \n\t\n"), (5, "w0x0"), (8, "…!"), (9, "été "), (None, "a te")},
}


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES, ids=[name for name, _ in corpus_pipeline.STAGES])
def test_stages_take_odd_rows_and_empty_tables(spark, odd_docs, name, stage):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = odd_docs.selectExpr("doc_id", "text", "lang", "'web' as source", "cast(length(text) as bigint) as n_chars")
    found = stage(spark, docs, tables).collect()
    if name in STAY:
        assert {(r.doc_id, r.text and r.text[:4]) for r in found} == STAY[name]
    elif name == "token ids":
        assert len(found) == docs.count()
        assert all(r.n_tokens == len(r.ids or []) for r in found)
        assert {r.n_tokens for r in found if r.doc_id in (2, 3)} == {0}
    else:
        assert not Counter(r.doc_id for r in found) - Counter(r.doc_id for r in docs.collect())
        assert {2, 3, 5, 8, 9, None} <= {r.doc_id for r in found}
    assert stage(spark, docs.limit(0), tables).count() == 0
