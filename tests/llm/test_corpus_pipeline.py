"""The corpus pipeline on a small table folder, stage by stage."""

from __future__ import annotations

import corpus_pipeline
from lanerates.llm import sentencepiece_codec


def test_stages_keep_columns_and_drop_only_rejected_rows(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").selectExpr("*", "source as rejected", "lang as kept")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, small_dir)
        assert out.schema.names == docs.schema.names, name
        assert out.exceptAll(docs).count() == 0 and out.count() > 0.5 * docs.count(), name


def test_run_encodes_what_is_left(spark, small_dir):
    out = corpus_pipeline.run(spark, small_dir)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    assert 0 < out.count() < len(texts)
    codec = sentencepiece_codec.PieceEncoder(sentencepiece_codec.default_model())
    for row in out.collect():
        assert row.ids[-1] == codec.end_id and row.n_tokens == len(row.ids)
        assert codec.library.decode(row.ids) == texts[row.doc_id]


def test_rows_without_or_with_repeated_ids(spark, small_dir):
    """All texts are made up for the test."""
    words = [f"word{k}" for k in range(400)]
    clean = [" ".join(words[k:k + 60]) for k in range(0, 300, 60)]
    rows = [(None, clean[0], "x"), (None, clean[1], "x"), (1, clean[2], "x"), (1, clean[2], "x"), (2, clean[3], "y"), (2, clean[4], "z"), (3, None, "x"), (4, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, rejected_doc_id string")
    poor = corpus_pipeline.drop_poor(spark, docs, small_dir)
    assert poor.columns == docs.columns
    assert {r.text for r in poor.collect()} <= set(clean) and {r.rejected_doc_id for r in poor.collect()} <= {"x", "y", "z"}
    left = corpus_pipeline.drop_near_duplicates(spark, docs.where("text <> '' and rejected_doc_id = 'x'"), small_dir).collect()
    assert sorted(r.text for r in left) == sorted(clean[:3]) and all(r.doc_id is not None for r in left)
    assert corpus_pipeline.drop_contaminated(spark, docs.limit(0), small_dir).count() == 0
