import pytest

pipeline = pytest.importorskip("corpus_pipeline")


def test_stages_keep_columns_and_clean_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    sizes = [docs.count()]
    for _, stage in pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd).checkpoint()
        assert kept.schema.names == docs.schema.names
        docs = kept
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] == sizes[2] > sizes[3] > sizes[4] > 0.5 * sizes[0]
    good = spark.read.parquet(f"{odd}/labels.parquet").filter("quality = 1")
    assert pipeline.encode(spark, docs, odd).count() == sizes[4] and docs.join(good, "doc_id").count() > 0


def test_empty_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").limit(0)
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs, odd).count() == 0
