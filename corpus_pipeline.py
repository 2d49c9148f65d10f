"""The corpus pipeline: from raw documents to packed training sequences.

``run(spark, sf_dir)`` applies STAGES in order to ``<sf_dir>/documents.parquet``.
Every stage reads the table that the one before it wrote, so a failed run costs
one stage at most.  A stage takes and returns documents with all their columns;
the last returns the place of every document's tokens in the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keepwise.llm.mixing import mix_documents
from keepwise.llm.near_duplicates import keep_one_of_similar
from keepwise.llm.packing import pack_documents
from keepwise.llm.quality import keep_good_documents
from keepwise.llm.repeated_lines import without_repeated_lines
from keepwise.llm.storage import stored
from keepwise.llm.tokenizing import tokenizer_file


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return keep_good_documents(docs)


def repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that many of them share."""
    return without_repeated_lines(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of similar texts."""
    return keep_one_of_similar(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mix_documents(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document's tokens stand in sequences of fixed length."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", repeated_lines),
    ("near duplicates", near_duplicates),
    ("source mix", source_mix),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of all stages over the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
