"""Removal of lines that many documents share, such as menus and notices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keepwise.llm.words import line_key

MIN_DOCUMENTS = 10
MIN_KEY_CHARS = 1

#: Parts that the copies of one line are dealt to when they meet its verdict, as one line may be a large share of all.
KEY_PARTS = 16


def drop_repeated_lines(
    docs: DataFrame, *, min_documents: int = MIN_DOCUMENTS, min_key_chars: int = MIN_KEY_CHARS,
) -> DataFrame:
    """Drop every line whose key occurs in at least ``min_documents`` documents.

    Reads ``doc_id`` and ``text``.  Lines end at ``\\n``; a key is the line without
    white space at its ends and with A-Z in lower case, and keys shorter than
    ``min_key_chars`` code points always stay.  Returns one row per input row:
    ``doc`` (a struct of the row as it came), ``text`` (the other lines in their
    order), ``n_lines`` and ``n_dropped``.  A null or empty text is one empty
    line.  A document that repeats a line counts once; rows without an id count
    as one document.  An empty table gives no rows.
    """
    lines = F.split(F.coalesce("text", F.lit("")), "\n", -1)
    keys = F.array_distinct(F.transform(lines, lambda line: _line_hash(line, min_key_chars)))
    common = (docs.select("doc_id", F.explode(keys).alias("key")).where("key is not null").distinct()
              .groupBy("key").count().where(F.col("count") >= min_documents)
              .select("key", F.lit(True).alias("common"), F.explode(F.sequence(F.lit(0), F.lit(KEY_PARTS - 1))).alias("part")))

    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("doc"),
        F.monotonically_increasing_id().alias("row"), lines.alias("lines"))
    rows = rows.select("doc", "row", F.posexplode("lines").alias("place", "line"))
    marked = (rows.withColumn("doc", F.when(F.col("place") == 0, F.col("doc")))
              .withColumns({"key": _line_hash(F.col("line"), min_key_chars), "part": F.pmod("row", F.lit(KEY_PARTS)).cast("int")})
              .join(common, ["key", "part"], "left"))
    kept = F.collect_list(F.when(F.col("common").isNull(), F.struct("place", "line")))
    return (marked.groupBy("row")
            .agg(F.first("doc", ignorenulls=True).alias("doc"), F.count("*").alias("n_lines"),
                 F.count("common").alias("n_dropped"), F.array_sort(kept).alias("kept"))
            .select("doc", F.array_join("kept.line", "\n").alias("text"), "n_lines", "n_dropped"))


def without_repeated_lines(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with their own columns and the text that ``drop_repeated_lines`` leaves.

    A length in ``n_chars`` is brought up to date.
    """
    cleaned = drop_repeated_lines(docs, **options)
    columns = {c: F.col(f"doc.`{c}`") for c in docs.columns if c != "text"} | {"text": F.col("text")}
    if "n_chars" in columns:
        columns["n_chars"] = F.char_length("text").cast(docs.schema["n_chars"].dataType)
    return cleaned.select(*[columns[c].alias(c) for c in docs.columns])


def _line_hash(line: Column, min_key_chars: int) -> Column:
    """Two independent 64-bit hashes that stand for a line's key; null for keys that are too short to count."""
    key = line_key(line)
    return F.when(F.char_length(key) >= min_key_chars, F.struct(F.xxhash64(key).alias("a"), F.xxhash64(F.lit(1), key).alias("b")))
