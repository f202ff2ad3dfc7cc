"""The stages of the corpus pipeline work on each other's results."""

import corpus_pipeline


def test_stages_follow_each_other(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    kept = corpus_pipeline.near_copies(spark, docs, small_dir)
    assert kept.columns == docs.columns and 0 < kept.count() < docs.count()
    cut = corpus_pipeline.repeated_passages(spark, docs, small_dir)
    assert cut.schema.simpleString() == docs.schema.simpleString() and cut.count() == docs.count()
    rows = corpus_pipeline.run(spark, small_dir).collect()
    assert 500 < len(rows) < docs.count()
    assert len({r.doc_id for r in rows}) == len(rows) and sum(r.taken for r in rows) > 0


def test_odd_rows(spark, tmp_path):
    rows = [(1, None, None, None, None), (1, None, None, None, None), (None, "a b c d e f", "s", "en", 1), (2, "a b c d e f", "s", "en", 1), (3, "", "s", "en", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    folder = str(tmp_path)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(0, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    assert sorted(str(r.doc_id) for r in corpus_pipeline.run(spark, folder).collect()) == ["1", "2", "3"]


def test_stages_take_columns_of_any_name(spark, tiny_dir):
    """Names that stages use themselves, and one with a dot."""
    from pyspark.sql import functions as F

    docs = spark.read.parquet(f"{tiny_dir}/documents.parquet").withColumns({"quality": F.lit(1), "toxic": F.lit("x"), "a.b": F.lit(2), "key": F.lit(3)})
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, tiny_dir)
        assert kept.columns == docs.columns and kept.count() > 0, name
