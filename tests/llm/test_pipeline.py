"""The stages of the corpus pipeline on small documents, odd rows included."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Made up for the test.
WORDS = "the river runs past old mills and quiet farms before it meets a wide grey sea under low northern clouds".split()


def text(seed: int) -> str:
    return " ".join(WORDS[(seed * k + k // 7) % len(WORDS)] + "abcdefgh"[(seed + k) % 8] for k in range(60))


@pytest.fixture
def docs(spark):
    def make(rows):
        frame = spark.createDataFrame([(n, t, "en", "site", len(t or "")) for n, t in rows], SCHEMA)
        # Names that the operators use for columns of their own.
        return frame.withColumns({name: F.lit("own") for name in ("quality", "predicted", "key", "host", "code", "node", "copy", "component_id")})

    return make


def test_one_document_of_each_group_stays(spark, docs):
    rows = [(1, text(1)), (2, text(1)), (3, text(2)), (3, text(2)), (4, text(3)), (5, text(4)), (5, text(1)), (None, text(5)), (None, text(5)), (6, None), (7, "")]
    left = corpus_pipeline.near_duplicates(spark, docs(rows), "")
    assert left.columns == docs(rows).columns
    found = sorted(((r.doc_id or 0, r.text) for r in left.collect()), key=str)
    assert found == sorted([(1, text(1)), (3, text(2)), (4, text(3)), (5, text(4)), (5, text(1)), (0, text(5)), (6, None)], key=str)


def test_filters_keep_columns_and_clean_documents(spark, docs):
    rows = [(n, text(n)) for n in range(1, 30)] + [(40, None), (41, ""), (42, "too short"), (43, "again " * 50)]
    for name, stage in corpus_pipeline.STAGES[:2]:
        left = stage(spark, docs(rows), "")
        assert left.columns == docs(rows).columns, name
        found = left.collect()
        assert {r.doc_id for r in found} >= set(range(1, 30)) and not {40, 41} & {r.doc_id for r in found}, name
        assert {r.quality for r in found} == {r.predicted for r in found} == {"own"}, name


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")
def test_all_stages_run_on_odd_and_empty_documents(spark, docs, odd, tmp_path):
    pieces = corpus_pipeline.run(spark, odd)
    sizes = pieces.groupBy("sequence_id").agg(F.sum("length").alias("tokens"), F.max("context_length").alias("size"))
    assert pieces.count() and not sizes.where("tokens != size").count()
    docs([]).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
