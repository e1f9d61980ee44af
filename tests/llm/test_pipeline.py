"""The stages of the corpus pipeline, applied in turn to the small tables and to odd ones."""

import corpus_pipeline
from occasio.llm.common import staged, table


def test_stages_keep_columns_and_drop_rows(spark, odd_dir):
    docs = table(spark, odd_dir, "documents")
    names, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = staged(stage(spark, docs, odd_dir), "test_stage")
        assert docs.columns == names, name
        counts.append(docs.count())
    assert counts[0] >= counts[1] > counts[2] > 0.7 * counts[0]
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, odd_dir)
    assert encoded.count() == counts[-1] and encoded.where("n_tokens > 0").count() > 0


def test_empty_documents(spark, odd_dir):
    docs = table(spark, odd_dir, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = staged(stage(spark, docs, odd_dir), "test_stage")
        assert docs.count() == 0
