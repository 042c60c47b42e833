"""Corpus jobs over a folder of tables: each takes (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm import bpe_tree, decontaminate, exact_dedup, hash_ring, jaccard_join, language_id, packing, prefix_trie, quality, secrets, suffix_dedup, toxicity, zone_clusters
from hirelens.llm.columns import in_part
from hirelens.sources.tables import TableFolder


def equal_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with equal text and the row of each group that stays."""
    docs = TableFolder(spark, tables_dir).read("documents").select("doc_id", "text")
    return exact_dedup.equal_texts(exact_dedup.with_rows(docs)).drop("row")


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents spread over 16 shards whose row counts differ by one at most."""
    return hash_ring.assign_shards(TableFolder(spark, tables_dir).read("documents"), 16)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = (TableFolder(spark, tables_dir).read("documents")
            .select("doc_id", "text", "lang", in_part("doc_id", 4, 2).alias("held_out")))
    models = language_id.fit(docs.where(~F.col("held_out")))
    return language_id.identify(docs, models, ["doc_id", "held_out"])


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from two thirds of the labels."""
    tables = TableFolder(spark, tables_dir)
    docs = tables.read("documents").select("doc_id", "text", in_part("doc_id", 3, 1).alias("held_out"))
    labels = tables.read("labels").where(~in_part("doc_id", 3, 1))
    scored = toxicity.score(docs, toxicity.fit(docs, labels), ["doc_id", "held_out"])
    return scored.withColumn("predicted", (F.col("score") >= toxicity.REJECT).cast("int"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passwords, keys and other secrets in every document, as spans of its text."""
    return secrets.scan_secrets(TableFolder(spark, tables_dir).read("documents"), ["doc_id"])


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document once passages of earlier documents are removed."""
    docs = TableFolder(spark, tables_dir).read("documents")
    return suffix_dedup.drop_repeated_passages(docs).drop("kept")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their five-word shingles."""
    docs = TableFolder(spark, tables_dir).read("documents").select("doc_id", "text")
    return jaccard_join.similar_documents(exact_dedup.with_rows(docs)).drop("row", "first")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that occur in documents."""
    tables = TableFolder(spark, tables_dir)
    return decontaminate.contaminated(tables.read("documents"), tables.read("benchmark"))


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training sequences of 2048 tokens, filled with lexically similar documents.

    The vocabulary file is in the folder that TOKENIZER_DIR names.
    """
    return packing.pack(TableFolder(spark, tables_dir).read("documents"),
                        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learned from three quarters of the labels."""
    tables = TableFolder(spark, tables_dir)
    docs = tables.read("documents")
    model = quality.fit(docs, tables.read("labels").where(~in_part("doc_id", 4, 3)))
    return quality.score(docs, model)


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's tokens in a word-based BPE vocabulary, and the text they give, as digests.

    The vocabulary file is in the folder that TOKENIZER_DIR names.
    """
    coded = bpe_tree.encode(TableFolder(spark, tables_dir).read("documents"),
                            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), ["doc_id"])
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return coded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                        F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def conversation_prefixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every beginning that conversations share, once each has branched off an earlier one."""
    turns = prefix_trie.turn_sequences(TableFolder(spark, tables_dir).read("conversations"))
    return prefix_trie.prefix_nodes(prefix_trie.branch_off(turns))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest of eight centroids for every embedding, after ten rounds of exact k-means."""
    return zone_clusters.cluster(TableFolder(spark, tables_dir).read("embeddings"))
