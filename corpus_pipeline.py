"""From raw documents to packed training sequences.

Each stage works on everything that the one before it kept: rejected documents
go, repeated runs of lines and repeated passages are cut out of the texts, one
document of each near-duplicate group stays, and the rest is packed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tripscope.llm.jaccard_join import near_duplicates
from tripscope.llm.line_dedup import repeated_line_spans
from tripscope.llm.packing import pack_documents
from tripscope.llm.quality_rules import quality_verdicts
from tripscope.llm.repeated_passages import repeated_spans
from tripscope.llm.spans import cut_from_texts
from tripscope.llm.storage import stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, with cutoffs certified on the labelled ones."""
    verdicts = quality_verdicts(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.join(verdicts.where("kept").select("doc_id"), "doc_id", "left_semi").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without the runs of lines that occurred in an earlier document or earlier in the text."""
    return cut_from_texts(docs, repeated_line_spans(docs))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the least id of every near-duplicate group."""
    first = near_duplicates(docs).where("component_id = doc_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without the long passages that more than one place has."""
    return cut_from_texts(docs, repeated_spans(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of text in sequences of equal length."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_near_duplicates),
    ("suffix-array dedup", drop_repeated_passages),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
