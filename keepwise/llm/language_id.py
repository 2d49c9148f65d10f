"""Language identification by character language models.

Each language has an interpolated Kneser-Ney model of its letters: how likely a letter is
after the two before it.  A text belongs to the language whose model needs the least
information for each of its letters.  Texts set aside from training say how far apart
languages must be for a sure answer, and how much information a language's texts usually
need; a text that needs far more is in no language that was learned.

Letters become one of 64 symbols, so a model has at most 64**3 runs of letters however large
the corpus is, and every text of it can be counted.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keepwise.llm.storage import stored

SYMBOLS = 64
ORDER = 3
UNDETERMINED = "und"

#: One in so many labelled texts is kept from training and calibrates the answers.
CALIBRATING = 16
#: Values tried for how fast the score rises with the distance between languages.
SHARPNESS = (1, 2, 3, 5, 8, 13, 21, 34, 55, 89)
#: Standard deviations above a language's mean information for each letter at which a text is rejected.
REJECTED_FROM = 4

#: Symbols that are looked up at once.
BLOCK = 1 << 18


@dataclass(frozen=True)
class LanguageModels:
    """Log-probabilities of letter runs under every language.

    ``runs`` are the hashes of all runs of letters that any language has, in ascending order,
    and ``logs`` has a row for each and a last one for all others.
    """

    languages: list[str]
    runs: np.ndarray
    logs: np.ndarray
    sharpness: float = 1.0
    limits: tuple[float, ...] = ()

    def entropies(self, text: str) -> np.ndarray | None:
        """Information for each letter of ``text`` under every language, in nats; None without letters."""
        symbols = letter_symbols(text)
        if symbols is None:
            return None
        total = np.zeros(len(self.languages))
        runs = letter_runs(symbols)
        for at in range(0, len(runs), BLOCK):
            block = runs[at:at + BLOCK]
            places = np.searchsorted(self.runs, block)
            places[self.runs[np.minimum(places, len(self.runs) - 1)] != block] = len(self.runs)
            total -= self.logs[places].sum(axis=0, dtype=np.float64)
        return total / max(1, len(runs))


def train_languages(labelled: DataFrame) -> LanguageModels:
    """Learn a model for each language from all texts of ``labelled``.

    Reads ``lang`` and ``text``; other columns are ignored.  Rows without a language or without
    letters teach nothing.  No rows give models without languages.  Every text counts as a
    whole; what reaches the driver is at most 64**3 counts for each language.
    """
    texts = labelled.where("lang is not null and text is not null").select("lang", "text")
    aside = F.pmod(F.xxhash64("text"), F.lit(CALIBRATING)) == 0
    counts = (texts.where(~aside).mapInArrow(_count_runs, "lang string, run int, n long")
              .groupBy("lang", "run").agg(F.sum("n").alias("n")).toPandas())
    models = fit_models({lang: (of["run"].to_numpy(np.int64), of["n"].to_numpy(np.int64))
                         for lang, of in counts.groupby("lang", sort=True)})
    return _calibrated(models, texts.where(aside)) if models.languages else models


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """The language of each text: ``doc_id, lang_pred, score, accepted``.

    Reads ``doc_id`` and ``text``.  ``score`` (0 to 1) is how likely the language is among those
    learned, and ``accepted`` says whether the text looks like that language at all.  A null text
    or one without a letter is UNDETERMINED with a score of 0, and so is every text when no
    language was learned.  An empty table gives no rows.
    """
    return docs.select("doc_id", F.col("text").cast("string")).withColumn("doc_id", F.col("doc_id").cast("long")).mapInArrow(
        lambda batches: _identify(batches, models), "doc_id long, lang_pred string, score double, accepted boolean")


def fit_models(counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> LanguageModels:
    """Models from each language's runs of ORDER symbols and how often they occur."""
    runs = np.unique(np.concatenate([of[0] for of in counts.values()])) if counts else np.zeros(0, np.int64)
    logs = np.zeros((len(runs) + 1, len(counts)), np.float32)
    for column, (seen, n) in enumerate(counts.values()):
        table = np.zeros(SYMBOLS ** ORDER, np.int64)
        table[seen] = n
        probabilities = kneser_ney(table.reshape((SYMBOLS,) * ORDER)).ravel()
        logs[:-1, column] = np.log(probabilities[runs])
        logs[-1, column] = np.log(1 / SYMBOLS ** 2)  # a run that no language has
    return LanguageModels(list(counts), runs.astype(np.uint32), logs)


def kneser_ney(counts: np.ndarray) -> np.ndarray:
    """Interpolated Kneser-Ney probabilities of the last symbol after those before it.

    ``counts`` has a dimension for each symbol of a run.  A discount is taken from every run that
    occurs and given to the shorter run, whose own weight is the number of different
    symbols that it follows.
    """
    if counts.ndim == 0:
        return np.array(1 / SYMBOLS)
    shorter = kneser_ney((counts > 0).sum(axis=0) if counts.ndim > 1 else np.zeros(()))
    once, twice = (counts == 1).sum(), (counts == 2).sum()
    discount = once / (once + 2 * twice) if once and twice else 0.5
    total = counts.sum(axis=-1, keepdims=True)
    kept = np.maximum(counts - discount, 0)
    freed = discount * (counts > 0).sum(axis=-1, keepdims=True)
    return np.where(total > 0, (kept + freed * shorter) / np.maximum(total, 1), shorter)


@cache
def _symbol_table() -> np.ndarray:
    """The symbol of every UTF-16 unit: 0 for what is no letter, 1 to 26 for a to z, 32 and more for other letters."""
    units = np.arange(1 << 16)
    letters = np.array([chr(u).isalpha() for u in units])
    return np.where(letters, (units & 31) | np.where(units > 127, 32, 0), 0).astype(np.uint8)


def letter_symbols(text: str) -> np.ndarray | None:
    """The text's letters as symbols, with one 0 for everything between two words; None without letters."""
    units = np.frombuffer(text.lower().encode("utf-16-le", "surrogatepass"), np.uint16)
    symbols = _symbol_table()[units]
    kept = symbols > 0
    if not kept.any() and not any(c.isalpha() for c in text):
        return None
    kept[1:] |= kept[:-1]
    return symbols[kept]


def letter_runs(symbols: np.ndarray) -> np.ndarray:
    """For each symbol, the hash of the run of ORDER symbols that ends with it; before the text there are zeros."""
    padded = np.concatenate((np.zeros(ORDER - 1, np.uint32), symbols.astype(np.uint32)))
    runs = padded[:len(symbols)]
    for place in range(1, ORDER):
        runs = runs * np.uint32(SYMBOLS) + padded[place:place + len(symbols)]
    return runs


def _count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(SYMBOLS ** ORDER, np.int64))
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            symbols = letter_symbols(text.as_py())
            if symbols is None:
                continue
            runs, table = letter_runs(symbols), counts[lang]
            if len(runs) > len(table) // 8:
                table += np.bincount(runs, minlength=len(table))
            else:
                np.add.at(table, runs, 1)
    for lang, table in counts.items():
        seen = np.flatnonzero(table)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(seen), pa.string()), pa.array(seen, pa.int32()), pa.array(table[seen])], ["lang", "run", "n"])


def _calibrated(models: LanguageModels, aside: DataFrame) -> LanguageModels:
    """``models`` with the sharpness that fits the texts set aside best, and each language's limit."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(models.languages.index(lang), entropies) for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text"))
                     if lang in models.languages and (entropies := models.entropies(text.as_py())) is not None]
            yield pa.RecordBatch.from_arrays([pa.array([lang for lang, _ in found], pa.int32()),
                                              pa.array([e.tolist() for _, e in found], pa.list_(pa.float64()))], ["lang", "entropies"])

    measured = stored(aside.mapInArrow(measure, "lang int, entropies array<double>"), "languages")
    own = F.col("entropies")[F.col("lang")]

    def loss(sharpness: int):
        odds = F.transform("entropies", lambda e: F.exp(F.least((own - e) * sharpness, F.lit(700.0))))
        return F.avg(F.log(F.aggregate(odds, F.lit(0.0), lambda total, x: total + x)))

    losses = measured.agg(*[loss(s).alias(str(s)) for s in SHARPNESS]).first()
    limits = {row.lang: row.limit for row in
              measured.groupBy("lang").agg((F.avg(own) + REJECTED_FROM * F.stddev(own)).alias("limit")).where("limit is not null").collect()}
    best = min(SHARPNESS, key=lambda s: losses[str(s)]) if losses[0] is not None else SHARPNESS[0]
    return replace(models, sharpness=float(best), limits=tuple(limits.get(i, np.inf) for i in range(len(models.languages))))


def _identify(batches: Iterator[pa.RecordBatch], models: LanguageModels) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [_answer(text.as_py(), models) for text in batch.column("text")]
        names, scores, accepted = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(accepted, pa.bool_())],
            ["doc_id", "lang_pred", "score", "accepted"])


def _answer(text: str | None, models: LanguageModels) -> tuple[str, float, bool]:
    entropies = models.entropies(text) if text and models.languages else None
    if entropies is None:
        return UNDETERMINED, 0.0, False
    best = int(entropies.argmin())
    score = 1 / np.exp((entropies[best] - entropies) * models.sharpness).sum()
    return models.languages[best], float(score), bool(entropies[best] <= models.limits[best])
