"""Prepares a document corpus for training, stage by stage.

Each stage takes (spark, docs, tables_dir) and works on all documents that the
stage before it kept.  Toxic documents go first, then exact copies, near copies
and documents that hold benchmark items; what is left is packed into sequences.

A stage's result is to be written before the next stage is called, as ``run`` does:
the next stage first deletes the working tables that the one before has left.

Each stage takes an empty table, nulls in any column, and further columns, which all
stages but the last pass on.  Null texts count as empty.  Such documents are never
toxic, similar or contaminated, and all but one of them go as equal texts.  Repeated
rows go as equal texts.  Among documents that tie, the first two kinds of copies keep
the largest and the smallest doc_id.
"""

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm import decontaminate, exact_dedup, jaccard_join, packing, toxicity
from hirelens.llm.columns import in_part
from hirelens.llm.stored import free_name, remove_made, stored, tables_made
from hirelens.sources.tables import TableFolder

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
_left_over: list[str] = []


def tidy(stage: Stage) -> Stage:
    """``stage``, which first deletes the working tables of the stage called before it."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        remove_made(spark, _left_over)
        with tables_made() as made:
            result = stage(spark, docs, tables_dir)
        _left_over.extend(made)
        return result

    return run_stage


@tidy
def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the limit."""
    labels = TableFolder(spark, tables_dir).read("labels").where(~in_part("doc_id", 3, 1))
    score = free_name(docs, "toxicity")
    scored = toxicity.score(docs, toxicity.fit(docs, labels), docs.columns, score)
    return scored.where(F.col(score) < toxicity.REJECT).select(docs.columns)


@tidy
def drop_equal(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group with equal text."""
    return exact_dedup.drop_equal_texts(docs)


@tidy
def drop_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return jaccard_join.drop_similar(docs)


@tidy
def drop_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without any item of the benchmark."""
    return decontaminate.drop_contaminated(docs, TableFolder(spark, tables_dir).read("benchmark"))


@tidy
def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Training sequences of the documents' tokens."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_equal),
    ("near_dedup", drop_similar),
    ("decontamination", drop_benchmark),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``, each written before the next reads it."""
    docs = TableFolder(spark, tables_dir).read("documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
