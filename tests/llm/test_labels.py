"""Joining labels to documents (rows made up for the test)."""

from eddy.llm.splits import with_label


def test_labels_meet_their_documents_once(spark):
    docs = spark.createDataFrame(
        [(1, "a", 9), (2, None, 9), (3, "c", 9), (None, "d", 9)], "doc_id long, text string, label int")
    labels = spark.createDataFrame(
        [(1, 0), (1, 1), (2, 0), (3, None), (None, 1), (7, 1)], "doc_id long, toxic int")
    found = with_label(docs, labels, "toxic")
    assert sorted(map(tuple, found.collect())) == [(1, "a", 1), (2, "", 0)]
    assert with_label(docs, labels.limit(0), "toxic").count() == 0


def test_at_most_about_so_many_labels_are_used(spark):
    docs = spark.range(4_000).selectExpr("id as doc_id", "'x' as text")
    labels = spark.range(4_000).selectExpr("id as doc_id", "1 as quality")
    assert with_label(docs, labels, "quality", max_marks=4_000).count() == 4_000
    assert 800 < with_label(docs, labels, "quality", max_marks=1_000).count() < 1_200
