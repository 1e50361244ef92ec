"""The operators applied to the corpus tables under one folder."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunefair.llm import byte_bpe, credential_scan, exact_dedup, language_id, language_model, lexical_search, licence_scan, line_dedup, ngram_join, packing, quality, url_reputation
from tunefair.llm.tables import corpus_table, stored

URL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


def languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document, learned from labelled documents
    outside the held-out quarter."""
    docs = corpus_table(spark, root, "documents")
    out = language_id.held_out(F.col("doc_id"), 4, 2)
    found = language_id.identify_language(docs, language_id.training_text(docs.where(~out)))
    return found.select("doc_id", out.alias("held_out"), "lang_pred", "score", "phrase_chars")


def page_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """(host, bad) of each page whose document is labelled. A page's URL ends in
    its language and document number; low quality and toxic documents are bad."""
    number = F.regexp_extract("url", r"://[^/?#]*/[^/?#]+/(\d+)", 1).try_cast("long")
    pages = corpus_table(spark, root, "pages").select(url_reputation.url_host(F.col("url")).alias("host"), number.alias("doc_id"))
    labels = corpus_table(spark, root, "labels").select("doc_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).cast("int").alias("bad"))
    return pages.join(labels, "doc_id").select("host", "bad")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by its host's reputation."""
    return url_reputation.judge_urls(corpus_table(spark, root, "pages"), page_outcomes(spark, root), URL_RULES)


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which of the documents with equal texts stays: the one with the largest id."""
    return exact_dedup.exact_owners(corpus_table(spark, root, "documents"), keep="largest")


def common_line_removal(spark: SparkSession, root: str) -> DataFrame:
    """Lines before and lines dropped per document, and a digest of what stays."""
    docs = corpus_table(spark, root, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    n_lines = (F.length("text") - F.length(F.replace("text", F.lit("\n"))) + 1).cast("long")
    kept = line_dedup.drop_common_lines(docs.withColumn("n_lines", n_lines), min_docs=10)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def trusted_documents(spark: SparkSession, root: str) -> DataFrame:
    """Ids of the documents labelled as good and harmless."""
    return corpus_table(spark, root, "labels").where("quality = 1 AND toxic = 0").select("doc_id")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts and the keep decision for every document."""
    docs = corpus_table(spark, root, "documents")
    return quality.judge_quality(docs, quality.ngram_weights(docs, trusted_documents(spark, root)))


def tokenizer_file(name: str) -> Path:
    """A tokenizer's file in the folder that the environment variable TOKENIZER_DIR names."""
    return Path(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The place of every tokenised document in training sequences of 2048 tokens."""
    return packing.packed_documents(corpus_table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json").read_text())


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents linked by a similarity of 0.8 on five-word runs."""
    return ngram_join.similar_documents(corpus_table(spark, root, "documents"))


def licence_passages(spark: SparkSession, root: str) -> DataFrame:
    """Licence texts and notices found in the documents."""
    return licence_scan.find_licences(corpus_table(spark, root, "documents"))


def text_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """The log10 probability of every document under a language model learned
    from six sevenths of them."""
    out = language_id.held_out(F.col("doc_id"), 7, 2)
    scored = language_model.score_texts(corpus_table(spark, root, "documents").withColumn("learn", ~out), "learn")
    return scored.select("doc_id", out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the text decoded from them."""
    ranks = byte_bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken").read_text())
    found = byte_bpe.encode_documents(corpus_table(spark, root, "documents"), ranks)
    return found.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("bytes", 256).alias("decoded_sha256"))


def credentials(spark: SparkSession, root: str) -> DataFrame:
    """Credential spans of every document, with counts and a digest of those that need no other part."""
    spans = F.col("spans")
    base = F.filter(spans, lambda s: s["kind"].isin(credential_scan.BASE_KINDS))
    listed = lambda some: F.array_join(F.transform(some, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    found = credential_scan.find_credentials(corpus_table(spark, root, "documents"))
    return found.select("doc_id", *map(count, credential_scan.BASE_KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(spans).alias("spans"))


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    index = stored(lexical_search.build_index(corpus_table(spark, root, "documents")), "search-index")
    return lexical_search.search(index, corpus_table(spark, root, "benchmark"))
