"""The stages of the corpus pipeline on made-up rows with nulls, copies and clashing columns."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tessera.session import work_dir
from tests.llm.test_text_operators import KEY, sentences

# The last columns have the names of columns that the stages use themselves.
COLUMNS = ("doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars INT, kept STRING, "
           "row STRING, node STRING, hash INT, row_key STRING, component STRING, `a.b` STRING")
OWN = ("k", "r", "n", 7, "q", "c", "dot")
# Made-up documents; the credential is no real one.
TEXTS = {
    1: sentences(1, 90),
    2: sentences(1, 90).upper(),
    3: sentences(1, 90) + " more",
    4: f"{sentences(4, 60)}\npassword = {KEY}",
    5: None,
    6: "",
    7: "too short",
    8: sentences(8, 30_000),
}


def _documents(spark, rows):
    root = work_dir(spark, "pipeline_test")
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{root}/documents.parquet")
    return root


@pytest.fixture(scope="module")
def kept(spark):
    """The documents after every stage but the last."""
    rows = [(i, text, None, None, len(text or ""), *OWN) for i, text in TEXTS.items()]
    rows += [rows[3], (None, sentences(9, 50), "en", "s", None, *[None] * len(OWN))]
    root = _documents(spark, rows)
    docs = corpus_pipeline.documents(spark, root)
    before = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.store(stage(spark, docs, root), f"test-{name}")
        assert docs.columns == before
    return docs.collect()


def test_one_document_of_each_text_stays_with_its_own_columns(kept):
    rows = {r.doc_id: r for r in kept}
    assert len(rows) == len(kept)
    # Of 1 and 2, which are equal but for their case, 2 stays; its capitals tell it from 3.
    assert set(rows) == {2, 3, 4, 8, None}
    assert all(tuple(r)[5:] == OWN for key, r in rows.items() if key is not None)
    assert rows[8].text == TEXTS[8] and rows[8].n_chars == len(TEXTS[8])
    assert KEY not in rows[4].text and rows[4].n_chars == len(rows[4].text)


def test_the_whole_pipeline_packs_what_stays(spark):
    rows = [(i, text, None, None, 0, *OWN) for i, text in TEXTS.items()]
    packed = corpus_pipeline.run(spark, _documents(spark, rows)).collect()
    assert {r.doc_id for r in packed} == {2, 3, 4, 8}
    assert all(len(r.ids) == 4 * r.length for r in packed)


def test_an_empty_table_stays_empty(spark):
    assert corpus_pipeline.run(spark, _documents(spark, [])).count() == 0
