"""Stages of the corpus pipeline on small texts made up for the tests."""

import corpus_pipeline

SCHEMA = "doc_id long, text string, n_chars long"


def test_one_copy_of_a_frequent_text_stays(spark):
    text = "one line of a text that many documents hold\nand another line of the same text"
    docs = spark.createDataFrame([(i, text if i > 2 else f"own text {i}", 0) for i in range(1, 16)], SCHEMA).repartition(3)
    lines = corpus_pipeline.remove_common_lines(spark, docs, "")
    assert {(r["doc_id"], r["text"], r["n_chars"]) for r in lines.collect()} == {(1, "own text 1", 10), (2, "own text 2", 10), (3, text, len(text))}


def test_short_lines_stay(spark):
    docs = spark.createDataFrame([(i, f"Yes, please.\nown text {i}", 0) for i in range(12)], SCHEMA)
    assert {r["text"] for r in corpus_pipeline.remove_common_lines(spark, docs, "").collect()} == {f"Yes, please.\nown text {i}" for i in range(12)}


def test_documents_without_an_id_stay(spark):
    docs = spark.createDataFrame([(1, "a text", 6), (2, "a text", 6), (None, "a text", 6), (None, "another", 7)], SCHEMA)
    kept = corpus_pipeline.remove_near_duplicates(spark, docs, "").collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept) == [(0, "a text"), (0, "another"), (1, "a text")]


def test_unlabelled_documents_stay(spark):
    docs = spark.createDataFrame([(1, "a text", None), (2, "1 2 3", None), (3, None, None), (4, "été", None)], "doc_id long, text string, lang string")
    assert sorted(r["doc_id"] for r in corpus_pipeline.identify_language(spark, docs, "").collect()) == [1, 4]
