"""The corpus pipeline on odd rows, made up for the test."""

import corpus_pipeline
from churnlab.sources.tables import read_table


def test_every_stage_keeps_the_columns(spark, odd):
    docs = read_table(spark, odd, "documents").limit(300)
    docs = docs.union(docs.limit(20)).selectExpr("*", "1 as _row", "'x' as kept", "2 as copy_no", "text as digest", "3 as `a.b`", "4 as _metadata")
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, corpus_pipeline.staged(stage(spark, docs, odd), "test")
        assert set(docs.columns) - {"piece_ids"} == set(before.columns), name
        if "duplicates" in name or name == "quality rules":
            assert 0 < docs.count() <= before.count()


def test_empty_documents(spark, odd):
    docs = read_table(spark, odd, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, odd)
        assert docs.count() == 0
