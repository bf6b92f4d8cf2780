"""The corpus pipeline over the small tables and over odd rows."""

import pytest

import corpus_pipeline
from kiln.runtime import materialize
from tests.conftest import sf_dir


def test_stages_keep_the_documents_schema(spark):
    documents = spark.read.parquet(sf_dir("0.001") + "/documents.parquet")
    columns, kept = documents.dtypes, documents
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, sf_dir("0.001"))
        assert kept.dtypes == columns
    assert 0 < kept.select("doc_id").distinct().count() <= documents.count()
    packed = corpus_pipeline.run(spark, sf_dir("0.001"))
    assert packed.count() > 0


def test_repeats_lie_far_apart(spark):
    rows = [(i, f"word{i} " * 40, "en", "a" if i % 10 == 0 else "b", 0) for i in range(4000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    mixed = materialize(corpus_pipeline.mix_to_weights(spark, documents, ""), "mixed")
    packed = corpus_pipeline.pack(spark, mixed, "").toPandas()
    whole = packed[packed.start == 0]
    assert whole.doc_id.value_counts().max() == 3
    assert not whole.duplicated(["doc_id", "sequence_id"]).any()
    order = whole.sort_values(["sequence_id", "offset"])
    early, late = order[:len(order) // 2], order[len(order) // 2:]
    assert abs((early.doc_id % 10 == 0).mean() - (late.doc_id % 10 == 0).mean()) < 0.05


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES])
def test_stages_take_odd_rows(spark, stage):
    """Nulls in every column, empty texts, repeated rows (all made up), and no rows."""
    rows = [(1, None, None, None, None), (None, "some text", "en", "a", 9), (None, None, None, None, None),
            (2, "", "en", "b", 0), (3, "good words here", "en", "a", 15), (3, "good words here", "en", "a", 15)]
    odd = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    stage(spark, odd, sf_dir("0.001")).collect()
    assert stage(spark, odd.limit(0), sf_dir("0.001")).count() == 0
