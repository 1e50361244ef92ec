"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, root): the documents that the stage before kept,
and the folder of the corpus tables. All but the last return the columns of
``documents``. ``run`` stores each stage's result as Parquet and reads it for
the next, so a lost executor never reaches back beyond one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunefair.llm import language_id, line_dedup, ngram_join, packing, quality
from tunefair.llm.queries import tokenizer_file, trusted_documents
from tunefair.llm.tables import corpus_table, stored


def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that resemble none of the languages labelled in them; if
    none is labelled, only documents without letters."""
    return language_id.keep_identified(docs, language_id.training_text(docs))


def filter_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that are short, repetitive or unlike trusted ones."""
    return docs.where(quality.good_text(F.col("text"), quality.ngram_weights(docs, trusted_documents(spark, root))))


def remove_common_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps lines found in ten documents or more only in the first of these, so
    that no text is lost with all its copies; ``n_chars`` follows the text.
    Lines under 30 characters always stay: the larger a corpus, the more of them
    recur by chance. Documents that lose all their text are dropped."""
    kept = line_dedup.drop_common_lines(docs, min_docs=10, min_length=30, keep_first=True)
    kept = kept.where(r"n_dropped = 0 OR text RLIKE '\\S'")
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of similar ones, and
    every document without an id."""
    others = ngram_join.similar_documents(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The place of each tokenised document in sequences of 2048 tokens."""
    return packing.packed_documents(docs, tokenizer_file("word_bpe_49k.json").read_text())


STAGES = [
    ("language identification", identify_language),
    ("quality rules", filter_quality),
    ("line deduplication", remove_common_lines),
    ("near-duplicate removal", remove_near_duplicates),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` table under ``root``."""
    docs = corpus_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
