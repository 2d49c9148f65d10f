"""Licence notices in documents: fixed phrases and near-complete template texts.

Templates are found by an exact set-similarity join.  The words of all templates
are ordered by how many documents of the corpus have them, rarest first.  A text
that holds enough of a template's words must hold one of its rarest few, so only
texts with such a word are looked at; those that are too short, or whose first
match comes too late to leave enough words, are ruled out.  In the rest, the words
must stand close together: every run of words little longer than the template is
compared, across line ends, as notices are usually wrapped.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Phrases that name a licence by themselves.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Notices that licences ask for or that are customary.
TEMPLATES = {
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction"),
    "apache-2": "you may not use this file except in compliance with the License. You may obtain a copy of the License at apache org licenses",
    "gpl-3": "licensed under the GNU General Public License, version 3",
    "gpl-2": "licensed under the GNU General Public License, version 2",
    "lgpl-3": "licensed under the GNU Lesser General Public License, version 3",
    "agpl-3": "licensed under the GNU Affero General Public License, version 3",
    "mpl-2": "subject to the terms of the Mozilla Public License",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted",
    "cc-by-sa": "licensed under Creative Commons Attribution ShareAlike",
    "cc0": "dedicated to the public domain under CC0",
    "gpl-2-or-later": (
        "under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License"),
    "gpl-3-or-later": (
        "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License"),
    "lgpl-2.1-or-later": (
        "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License"),
    "lgpl-3-or-later": (
        "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License"),
    "agpl-3-or-later": (
        "under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License"),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies"),
    "unlicense": "This is free and unencumbered software released into the public domain",
    "cc0-1": "has waived all copyright and related or neighboring rights to this work",
    "cc-by-4": "licensed under a Creative Commons Attribution 4.0 International License",
    "cc-by-sa-4": "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    "cc-by-nd-4": "licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License",
    "cc-by-nc-4": "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    "cc-by-nc-sa-4": "licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    "cc-by-nc-nd-4": "licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
}

#: Share of a template's words that a run of words must hold.
CONTAINMENT = 0.95

#: Length of such a run, in lengths of the template: room for comment marks and for "the terms of".
RUN_LENGTH = 1.5

_not_word = bytes(32 if b < 128 and not chr(b).isalnum() else b for b in range(256))


def words_of(text: str) -> list[bytes]:
    """Runs of ASCII letters, digits and other characters beyond ASCII, with A-Z in lower case."""
    return text.encode("utf-8", "surrogatepass").lower().translate(_not_word).split()


class TemplateIndex:
    """Templates by their rarest words, for looking up texts that contain them."""

    def __init__(self, templates: dict[str, str], frequency: dict[bytes, int], containment: float):
        self.sets = {label: frozenset(words_of(text)) for label, text in templates.items()}
        self.run_lengths = {label: int(RUN_LENGTH * len(words_of(text))) for label, text in templates.items()}
        self.needed = {label: ceil(containment * len(words)) for label, words in self.sets.items()}
        self.prefixes: dict[bytes, list[tuple[str, int]]] = {}
        for label, words in self.sets.items():
            ordered = sorted(words, key=lambda w: (frequency.get(w, 0), w))
            for place, word in enumerate(ordered[:len(words) - self.needed[label] + 1]):
                self.prefixes.setdefault(word, []).append((label, place))
        self.rare = frozenset(self.prefixes)

    def matches(self, block: set[bytes]) -> dict[str, float]:
        """Templates of which the block holds enough words, with the share of their words found."""
        first: dict[str, int] = {}
        for word in self.rare & block:
            for label, place in self.prefixes[word]:
                first[label] = min(place, first.get(label, place))
        found = {}
        for label, place in first.items():
            words, needed = self.sets[label], self.needed[label]
            if len(block) >= needed and len(words) - place >= needed and (shared := len(words & block)) >= needed:
                found[label] = shared / len(words)
        return found

    def find(self, words: list[bytes]) -> dict[str, float]:
        """Templates that a run of the words contains, with the largest share of their words found.

        A place counts for no template whose words all belong to another one found there.
        """
        if self.rare.isdisjoint(words):
            return {}
        runs = {label: found for label in self.matches(set(words)) if (found := self._runs(label, words))}
        shares = {}
        for label, found in runs.items():
            larger = [runs[other] for other in runs if self.sets[label] < self.sets[other]]
            if larger:
                taken = bytearray(len(words))
                for start, end, _ in chain.from_iterable(larger):
                    taken[start:end] = b"\1" * (end - start)
                found = [run for run in found if taken.find(0, run[0], run[1]) >= 0]
            if found:
                shares[label] = max(count for _, _, count in found) / len(self.sets[label])
        return shares

    def _runs(self, label: str, words: list[bytes]) -> list[tuple[int, int, int]]:
        """Start, end and number of template words of the runs that hold enough of them."""
        template, needed, length = self.sets[label], self.needed[label], self.run_lengths[label]
        runs = []
        last: dict[bytes, int] = {}  # where each template word stood last, the earliest first
        for at, word in enumerate(words):
            if word not in template:
                continue
            last.pop(word, None)
            last[word] = at
            while last[first := next(iter(last))] <= at - length:
                del last[first]
            if len(last) >= needed:
                runs.append((last[first], at + 1, len(last)))
        return runs


def scan_licenses(
    docs: DataFrame, *, phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES,
    containment: float = CONTAINMENT,
) -> DataFrame:
    """Name the licences that each document's text declares.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Line ends count as
    spaces.  Returns one row per input row: ``doc_id, n_words, n_base`` (places of
    phrases), ``first_word`` and ``last_word`` (the smallest and largest word number,
    from 0, at which a phrase starts; else null), ``base_labels`` (of phrases),
    ``labels`` (of phrases and templates) and ``score``: 1 with a phrase, else the
    largest share of a template found, else 0.  A null text has no words.  An
    empty table gives no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    vocabulary = frozenset(w for text in templates.values() for w in words_of(text))
    counted = (texts.mapInArrow(lambda batches: _count_words(batches, vocabulary), "word binary, docs long")
               .groupBy("word").agg(F.sum("docs").alias("docs")))
    frequency = {bytes(row.word): row.docs for row in counted.collect()}  # at most one row per template word
    index = TemplateIndex(templates, frequency, containment)
    return texts.mapInArrow(
        lambda batches: _scan(batches, phrases, index),
        "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")


def _count_words(batches: Iterator[pa.RecordBatch], vocabulary: frozenset[bytes]) -> Iterator[pa.RecordBatch]:
    """In how many documents each template word occurs."""
    counts: Counter[bytes] = Counter()
    for batch in batches:
        for text in batch.column("text").to_pylist():
            counts.update(vocabulary.intersection(words_of(text or "")))
    yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "docs"])


def _scan(batches: Iterator[pa.RecordBatch], phrases: dict[str, str], index: TemplateIndex) -> Iterator[pa.RecordBatch]:
    searched = {b" " + phrase.encode() + b" ": label for phrase, label in phrases.items()}
    kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
    names = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    for batch in batches:
        rows = [_scan_text(text or "", searched, index) for text in batch.column("text").to_pylist()]
        columns = zip(*rows) if rows else [()] * len(kinds)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds))], names)


def _scan_text(text: str, phrases: dict[bytes, str], index: TemplateIndex) -> tuple:
    words = words_of(text)
    joined = b" " + b" ".join(words) + b" "
    places, base = [], set()
    for phrase, label in phrases.items():
        at = joined.find(phrase)
        while at >= 0:
            places.append(at)
            base.add(label)
            at = joined.find(phrase, at + 1)
    first, last = (joined.count(b" ", 0, at) if places else None for at in (min(places, default=0), max(places, default=0)))
    found = index.find(words)
    return (len(words), len(places), first, last, ",".join(sorted(base)),
            ",".join(sorted(base | found.keys())), 1.0 if base else max(found.values(), default=0.0))
