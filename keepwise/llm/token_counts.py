"""Token counts of documents: in all, at every prefix, and against a budget."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keepwise.llm.tokenizing import shared_counter

TOKEN_LIMIT = 512


def token_counts(docs: DataFrame, tokenizer_json: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Count the tokens of every whole text under a byte-level BPE tokenizer.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Returns one row per
    input row: ``doc_id, n_bytes`` (UTF-8), ``n_tokens, over_limit`` (more than
    ``limit`` tokens) and ``fitting_chars``, the code points of the text's leading
    words that keep within the limit.  A null text counts as empty: zero bytes and
    tokens.  Special tokens' strings inside a text count as one token each.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = shared_counter(tokenizer.value)
        for batch in batches:
            found = [counter.count(text or "", limit) for text in batch.column("text").to_pylist()]
            totals, fitting = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(totals, pa.int64()), pa.array(fitting, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens", "fitting_chars"])

    texts = docs.select(
        F.col("doc_id").cast("long"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    counted = texts.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, fitting_chars long")
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"), "fitting_chars")


def prefix_token_counts(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """``doc_id, counts``: the tokens of each text's prefixes of 1, 2, ... code points.

    Where to cut a text for any budget, or how many tokens a span's start has
    before it, can be read from the array.  A null or empty text has an empty one.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = shared_counter(tokenizer.value)
        for batch in batches:
            counts = [counter.prefix_counts(text or "") for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.list_(pa.int32()))], ["doc_id", "counts"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, counts array<int>")
