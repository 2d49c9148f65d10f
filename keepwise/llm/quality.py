"""Quality rules: counts with fixed limits, and distance from the language as the corpus writes it.

Running text uses characters and common words in proportions that hardly vary
within a language.  Each language's proportions are summed over the documents that
read as running text, and documents far from those of their language are tables,
lists of symbols, shouting, repetition or word salad rather than text.

What reads as running text does not depend on the other documents' characters:
these must come near WRITING.  Among those, documents whose share of common words is far
from the language's median do not count, and a long document counts no more than one of
LONGEST words.  So neither tables nor one huge text move a language's proportions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keepwise.llm.shingles import WIDTH, word_hashes, word_runs
from keepwise.llm.storage import stored

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

#: Greatest distances of long texts, from 0 (the language's own proportions) to 1 (nothing in
#: common).  Proportions of short texts vary by chance, so the allowance over the square root of
#: their words comes on top; below some 20 words it lets every text pass.
MAX_CHARACTER_DISTANCE, CHARACTER_ALLOWANCE = 0.12, 1.4
MAX_WORD_DISTANCE, WORD_ALLOWANCE = 0.12, 2.4

#: Characters other than white space in running text of any language, in hundredths: letters without
#: capitals, capitals, digits, symbols and punctuation; and how far a text that shows its language's
#: proportions may be from them.
WRITING = (93, 3, 1, 0, 3)
MAX_WRITING_DISTANCE = 0.2

#: A language's proportions come from texts whose common words are at most so many hundredths of all
#: words away from the median text's, and no text counts as more than LONGEST words.
COMMON_WORDS_RANGE = 15
LONGEST = 1000

#: Common words of English, German, French and Spanish.
COMMON_WORDS = (
    "a an and are as at be by for from in is it of on that the this to was with "
    "auf das dem den der des die ein eine für im ist mit nicht sich und von zu "
    "au avec dans de du en est et la le les par pas pour que qui sur un une "
    "con del el es las lo los no para por se su una y").split()

SYMBOLS = "#*$%&|<>"

_LOWER, _UPPER, _DIGIT, _SPACE, _SYMBOL, _POINT, _OTHER, _INNER = range(8)


def _character_classes() -> np.ndarray:
    """The class of each byte; bytes inside a multi-byte character have one of their own."""
    classes = np.full(256, _POINT)
    classes[97:123], classes[65:91], classes[48:58] = _LOWER, _UPPER, _DIGIT
    classes[[9, 10, 11, 12, 13, 32]] = _SPACE
    classes[[ord(c) for c in SYMBOLS]] = _SYMBOL
    classes[128:192], classes[192:] = _INNER, _OTHER
    return classes


_CLASSES = _character_classes()
_common_hashes = np.unique(word_hashes(np.frombuffer(" ".join(COMMON_WORDS).encode(), np.uint8))[1])
_COUNTS = "n_chars long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def judge_documents(docs: DataFrame) -> DataFrame:
    """Measure every document and say whether it is kept.

    Reads ``doc_id, lang`` and ``text``; other columns are ignored.  Returns one row
    per input row: ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, character_distance`` and ``word_distance``.
    A null text has no words and fails.  A language seen for the first time, or a
    null one, is its own reference like any other; where none of its documents reads
    as running text, ``character_distance`` is that from WRITING and ``word_distance``
    is null.  An empty table gives no rows.
    """
    return _judged(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "character_distance", "word_distance")


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``judge_documents`` keeps, with their own columns.

    Each row is judged by itself, whether its id is missing, repeated or its own.
    """
    good = _judged(docs).where("kept").select(
        F.col("doc_id").alias("kept_id"), F.col("lang").alias("kept_lang"), F.col("text_key").alias("kept_text"))
    same = [docs["doc_id"].cast("long").eqNullSafe(good["kept_id"]), docs["lang"].cast("string").eqNullSafe(good["kept_lang"]),
            _text_key(docs["text"]) == good["kept_text"]]
    return docs.join(good, same, "left_semi")


def _text_key(text: Column) -> Column:
    """Tells the texts of rows apart that have one id or none."""
    return F.xxhash64(text)


def _judged(docs: DataFrame) -> DataFrame:
    """The verdicts of ``judge_documents`` with ``lang`` and ``text_key``, which together with the id decide them."""
    texts = docs.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"), _text_key(F.col("text")).alias("text_key"), "text")
    measured = stored(texts.mapInArrow(
        _measure, f"doc_id long, lang string, text_key long, n_words long, {_COUNTS}, characters array<long>, common array<long>"), "measures")
    return judge_measures(measured)


def judge_measures(measured: DataFrame) -> DataFrame:
    """Verdicts from counts: ``measured`` with ``base_failed``, both distances and ``kept``."""
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    judged = measured.withColumn("base_failed", base_failed)
    characters = F.col("characters")
    judged = judged.withColumns({
        "written": F.array(characters[_LOWER] + characters[_OTHER], *[characters[i] for i in (_UPPER, _DIGIT, _SYMBOL, _POINT)]),
        "writing": F.array(*[F.lit(share) for share in WRITING]), "all_writing": F.lit(sum(WRITING))})
    judged = judged.withColumn("writing_distance", jensen_shannon("written", "word_chars", "writing", "all_writing"))
    references = _usual_proportions(judged.where(~F.col("base_failed") & (F.col("writing_distance") <= MAX_WRITING_DISTANCE)))
    compared = judged.join(references, F.col("lang").eqNullSafe(F.col("language")), "left")
    compared = compared.withColumns({
        "character_distance": F.coalesce(
            jensen_shannon("characters", "n_chars", "usual_characters", "all_chars"), "writing_distance"),
        "word_distance": jensen_shannon("common", "n_words", "usual_common", "all_words")})
    by_chance = 1 / F.sqrt(F.greatest("n_words", F.lit(1)))
    strange = (F.col("character_distance") > MAX_CHARACTER_DISTANCE + CHARACTER_ALLOWANCE * by_chance) | (
        F.col("word_distance") > MAX_WORD_DISTANCE + WORD_ALLOWANCE * by_chance)
    return compared.withColumn("kept", ~F.col("base_failed") & ~F.coalesce(strange, F.lit(False))).drop(
        "language", "all_chars", "all_words", "usual_characters", "usual_common", "written", "writing", "all_writing",
        "writing_distance")


def _usual_proportions(texts: DataFrame) -> DataFrame:
    """Each language's characters and common words, summed over the texts with a usual share of common words."""
    places = [("characters", i) for i in range(_INNER)] + [("common", i) for i in range(len(_common_hashes) + 1)]
    counts = {"all_chars": F.col("n_chars"), "all_words": F.col("n_words")} | {f"{n}_{i}": F.col(n)[i] for n, i in places}
    # whole numbers, so that the sums do not depend on the order of rows
    weighted = [F.sum(F.floor(count * 1_000_000 / F.greatest("n_words", F.lit(LONGEST)))).alias(name) for name, count in counts.items()]
    percent = F.round(100 - 100 * F.col("common")[len(_common_hashes)] / F.col("n_words")).cast("int")
    by_percent = texts.groupBy("lang", percent.alias("percent")).agg(F.count("*").alias("texts"), *weighted)
    language = Window.partitionBy("lang")  # at most 101 rows each
    ranked = by_percent.withColumns({
        "up_to_here": F.sum("texts").over(language.orderBy("percent")), "all_texts": F.sum("texts").over(language)})
    median = F.min(F.when(2 * F.col("up_to_here") >= F.col("all_texts"), F.col("percent"))).over(language)
    usual = ranked.withColumn("median", median).where(F.abs(F.col("percent") - F.col("median")) <= COMMON_WORDS_RANGE)
    return usual.groupBy("lang").agg(*[F.sum(name).alias(name) for name in counts]).select(
        F.col("lang").alias("language"), "all_chars", "all_words",
        *[F.array(*[F.col(f"{n}_{i}") for n, i in places if n == name]).alias(f"usual_{name}") for name in ("characters", "common")])


def jensen_shannon(one: str, one_total: str, other: str, other_total: str) -> Column:
    """Jensen-Shannon distance of two arrays of counts with their sums; null when either has none."""
    def term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    n, m = F.col(one_total), F.col(other_total)
    terms = F.zip_with(one, other, lambda a, b: term(a / n, b / m) + term(b / m, a / n))
    sum_of_terms = F.aggregate(terms, F.lit(0.0), lambda s, x: s + x)
    return F.when((n > 0) & (m > 0), F.sqrt(F.greatest(sum_of_terms / 2, F.lit(0.0))))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [_measure_text(text or "") for text in batch.column("text").to_pylist()]
        columns = list(zip(*rows)) if rows else [()] * 8
        kinds = [pa.int64()] * 6 + [pa.list_(pa.int64())] * 2
        names = ["doc_id", "lang", "text_key", "n_words", "n_chars", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                 "characters", "common"]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in names[:3]), *(pa.array(c, k) for c, k in zip(columns, kinds))], names)


def _measure_text(text: str) -> tuple:
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    characters = np.bincount(_CLASSES[data], minlength=8)[:_INNER]
    words = word_hashes(data, fold_case=False)[1]
    folded = word_hashes(data)[1]
    at = np.minimum(np.searchsorted(_common_hashes, folded), len(_common_hashes) - 1)
    at[_common_hashes[at] != folded] = len(_common_hashes)
    common = np.bincount(at, minlength=len(_common_hashes) + 1)
    n_chars = int(characters.sum())
    return (len(words), n_chars, n_chars - int(characters[_SPACE]), int(characters[_SYMBOL]), _repeated_lines(text), _repeated_words(words), characters, common)


def _repeated_lines(text: str) -> int:
    """Lines with a word that are equal to an earlier line."""
    lines = text.split("\n")
    if len(set(lines)) == len(lines):
        return 0
    lines = [line for line in lines if line.strip(" \t\n\x0b\x0c\r")]
    return len(lines) - len(set(lines))


def _repeated_words(words: np.ndarray) -> int:
    """Words that stand in a run of WIDTH words found at least twice in the text."""
    runs = word_runs(words)
    order = np.argsort(runs, kind="stable")
    equal = runs[order][1:] == runs[order][:-1]
    if not equal.any():
        return 0
    repeated = np.zeros(len(runs), bool)
    repeated[order[1:][equal]] = repeated[order[:-1][equal]] = True
    covered = np.zeros(len(words), bool)
    for place in range(WIDTH):
        covered[place:place + len(runs)] |= repeated
    return int(covered.sum())
