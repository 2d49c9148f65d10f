"""The corpus operators applied to a folder of tables.

Each function takes ``(spark, root)``, reads ``<root>/<table>.parquet`` as a whole
and returns one row per document, page or piece.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keepwise.llm import exact_duplicates as exact
from keepwise.llm import near_duplicates as near
from keepwise.llm.fill_in_middle import fill_in_middle, original_text
from keepwise.llm.html_text import extract_pages
from keepwise.llm.language_id import identify_languages, train_languages
from keepwise.llm.licenses import scan_licenses
from keepwise.llm.mixing import sample_copies
from keepwise.llm.packing import pack_documents
from keepwise.llm.quality import judge_documents
from keepwise.llm.repeated_lines import drop_repeated_lines
from keepwise.llm.storage import stored
from keepwise.llm.token_counts import token_counts
from keepwise.llm.tokenizing import tokenizer_file
from keepwise.llm.vector_codes import compress_vectors
from keepwise.llm.words import word_count

#: Parts that the vectors of one label are dealt to when they meet its total.
LABEL_PARTS = 64

#: Documents in one of so many groups are kept from language training, and the group they are in.
LANGUAGE_GROUPS, HELD_OUT_GROUP = 4, 2


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def near_duplicate_components(spark: SparkSession, root: str) -> DataFrame:
    """The group of similar texts that each document belongs to."""
    return near.near_duplicates(_documents(spark, root))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from each document."""
    sized = _documents(spark, root).select("doc_id", "source", word_count("text").alias("size"))
    return sample_copies(sized).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def exact_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """For each document, the one that stays of all with the same text."""
    return exact.exact_duplicates(_documents(spark, root))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The training sequence and the place in it of each document's tokens."""
    return pack_documents(_documents(spark, root), tokenizer_file("word_bpe_49k.json"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of each document, and whether they exceed the budget."""
    return token_counts(_documents(spark, root), tokenizer_file("byte_bpe_50k.json"))


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Digest of each document's text after lines shared by many documents are dropped."""
    cleaned = drop_repeated_lines(_documents(spark, root).select("doc_id", "text"))
    return cleaned.select("doc.doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article text of each web page."""
    return extract_pages(spark.read.parquet(f"{root}/pages.parquet"))


def license_labels(spark: SparkSession, root: str) -> DataFrame:
    """The licences that each document declares."""
    return scan_licenses(_documents(spark, root))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures of each document, and whether the quality rules keep it."""
    return judge_documents(_documents(spark, root))


def vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """The short code of each vector, its error and that of all vectors with its label."""
    coded, books = compress_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
    coded = stored(coded, "vector-codes").withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(LABEL_PARTS)))
    totals = coded.groupBy("label").agg(F.sum("error").alias("label_error")).select(
        F.col("label").alias("of_label"), "label_error", F.explode(F.sequence(F.lit(0), F.lit(LABEL_PARTS - 1))).alias("of_part"))
    digest = sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of_label")) & (F.col("part") == F.col("of_part"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def middle_last_documents(spark: SparkSession, root: str) -> DataFrame:
    """How each document is cut for fill-in-the-middle training, with digests of the new and the restored text."""
    changed = fill_in_middle(_documents(spark, root))
    return changed.select(
        "doc_id", F.col("n_lines").alias("n"), "form", "prefix_chars", "middle_chars", F.sha2("text", 256).alias("output_sha256"),
        F.sha2(original_text("text", "form"), 256).alias("restored_sha256"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document, learned from the labelled ones that are not held out."""
    docs = _documents(spark, root)
    held_out = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(LANGUAGE_GROUPS)) == HELD_OUT_GROUP
    found = identify_languages(docs, train_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")
