"""The co-trained classifiers: accuracy on documents whose labels they have not seen."""

import numpy as np
from pyspark.sql import functions as F

from lakekit.llm.quality_model import FEATURES, TARGETS, keep_good, score, teach, train


def test_held_out_accuracy(spark, small_dir):
    folder = small_dir.replace("sf0.01", "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    unseen = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4)) == 0
    scored = score(docs, train(docs, labels.filter(~unseen)))
    rows = scored.select("row.doc_id", "low_quality", "toxic", "kept").join(labels.filter(unseen).select("doc_id", "quality", F.col("toxic").alias("is_toxic")), "doc_id").collect()
    good = [r for r in rows if r.quality == 1 and not r.is_toxic]
    assert len(rows) > 800
    assert sum(r.kept for r in good) > 0.97 * len(good)
    bad = [r for r in rows if r.quality == 0]
    assert sum(r.low_quality > 0.5 for r in bad) > 0.8 * len(bad)
    toxic = [r for r in rows if r.is_toxic]
    assert sum(r.toxic > 0.5 for r in toxic) > 0.6 * len(toxic)


def test_odd_rows_and_missing_labels(spark):
    rows = [(1, None, None, None, None, "x"), (1, "", "s", "en", 0, "x"), (None, "text " * 9000, "s", None, 5, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long, kept string")
    labels = spark.createDataFrame([(1, 0, None), (1, None, 1), (7, 1, 0)], "doc_id long, quality int, toxic int")
    for known in (labels, labels.limit(0)):
        assert sorted(map(str, keep_good(docs, known).collect())) == sorted(map(str, docs.collect()))
    assert keep_good(docs.limit(0), labels).collect() == []


def test_size_of_the_sample_is_a_parameter(spark):
    rows = [(i, "bad words here" if i % 2 else "good text there", "s", "en", 15) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long")
    labels = spark.createDataFrame([(i, 1 - i % 2, 0) for i in range(300)], "doc_id long, quality int, toxic int")
    assert {r.doc_id for r in keep_good(docs, labels, max_labelled=300).collect()} == set(range(0, 400, 2))
    assert keep_good(docs, labels, max_labelled=0).count() == 400


def test_every_unlabelled_document_teaches(spark):
    rows = [(i, "word", "a" if i % 4 else "b", "en", 4) for i in range(10_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long").repartition(5)
    sure, unsure = (np.zeros(FEATURES), -9.0), (np.zeros(FEATURES), 0.0)
    taught = teach(docs, {target: [sure, unsure] for target in TARGETS})
    for words, page in taught.values():
        assert not words.any() and page[-1].tolist() == [0, 10_000]
        assert {2_500, 7_500, 10_000} == set(page[:-1, 1].tolist()) - {0} and not page[:, 0].any()
