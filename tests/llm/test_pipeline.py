"""The stages on documents with odd texts and clashing columns."""

import pytest

import corpus_pipeline
from marketlane.llm.textbatch import stored
from tests.llm import corpus

CLASHING = ["score", "lang_pred", "familiar", "kept", "posterior", "base_failed", "_m", "chance", "chosen", "_topic", "component_id"]


def test_each_stage_keeps_rows_whole(spark):
    rows = corpus.odd_texts() + [(100 + i, corpus.prose("en", 60, 100 + i)) for i in range(60)]
    rows += [(200 + i, corpus.prose("en", 60, 100) + f" more{i}") for i in range(5)] + [(16, "中文" * 80), (301, corpus.prose("en", 60, 7).replace(" ", " ### "))]
    docs = corpus.documents(spark, rows).drop(*corpus.CLASHING)
    for i, name in enumerate(CLASHING):
        docs = docs.selectExpr("*", f"concat('{i}:', doc_id) as `{name}`")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stored(stage(spark, docs, "unused"), "test-stage")
        assert found.columns == docs.columns
        for row in found.collect():
            assert [row[c] for c in CLASHING] == [f"{i}:{row.doc_id}" for i in range(len(CLASHING))]
        kept[name], docs = {r.doc_id for r in found.collect()}, found
    assert not kept["language ID"] & {1, 2, 3, 16}
    assert set(range(100, 160)) | {200} <= kept["language ID"]
    assert not kept["quality rules"] & {4, 5, 10, 11, 13, 301} and set(range(100, 160)) <= kept["quality rules"]
    assert kept["n-gram Jaccard join"] & {100, *range(200, 205)} == {100} and set(range(100, 160)) <= kept["n-gram Jaccard join"]
    assert 0 < len(kept["mixing sources to target weights"]) < len(kept["n-gram Jaccard join"])
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, "unused")
    assert {r.doc_id for r in packed.select("doc_id").collect()} == kept["mixing sources to target weights"]


@pytest.mark.parametrize("stage", range(5))
def test_stages_take_an_empty_table(spark, stage):
    assert corpus_pipeline.STAGES[stage][1](spark, corpus.documents(spark, []), "unused").collect() == []
