"""Stages of the corpus pipeline on small made-up tables."""
import corpus_pipeline


def test_nothing_is_toxic_without_labels(spark, scratch):
    documents = spark.createDataFrame([(k, f"document number {k}") for k in range(5)] + [(5, None)], "doc_id bigint, text string")
    for name, labels in [("empty", []), ("null", [(k, None) for k in range(5)]), ("few", [(0, 0), (1, 1)])]:
        spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(f"{scratch}/{name}/labels.parquet")
        left = corpus_pipeline.without_toxic(spark, documents, f"{scratch}/{name}")
        assert sorted(r["doc_id"] for r in left.collect()) == [0, 1, 2, 3, 4, 5], name


def test_rows_that_repeat_an_id(spark, scratch):
    """A table that was loaded twice gives what it gives once; rows without an id all stay."""
    words = lambda k: " ".join(f"w{k}x{n}" for n in range(20))
    once = [(1, words(1)), (2, words(2)), (3, words(1)), (4, None)]
    rows = [*once, *once, (2, "another text"), *[(5, words(5))] * 50, (None, words(6)), (None, words(6))]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string")
    left = corpus_pipeline.one_of_each_group(spark, documents, scratch).collect()
    want = [(1, words(1)), (2, "another text"), (4, None), (5, words(5)), (None, words(6)), (None, words(6))]
    assert sorted(map(tuple, left), key=str) == sorted(want, key=str)
