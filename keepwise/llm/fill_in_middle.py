"""Fill-in-the-middle: documents whose middle moves behind prefix and suffix.

Cuts fall between lines, so a document's lines must be counted before any is chosen,
and the characters before each cut must be counted after.  Texts repeat passages, so
they are read in chunks whose borders depend on their content alone: a rolling hash over
a few bytes starts a chunk wherever it has a certain value, and the same passage gives the
same chunks in every document.  What a chunk says about its lines is kept under its
content; the sums of these summaries then tell in which chunk a cut falls.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
SEED = 7
#: Hundredths of the documents that are rearranged, and of these, those whose suffix comes first.
REARRANGED_PERCENT = 100
SUFFIX_FIRST_PERCENT = 50

#: Bytes of the rolling hash's window, and of chunks: the least, on average beyond it, and the most.
WINDOW = 8
CHUNK_LEAST, CHUNK_BEYOND, CHUNK_MOST = 512, 2048, 1 << 16

#: Bytes of text whose chunks a task remembers, and bytes of output that it hands on at once.
REMEMBERED_BYTES = 64 << 20
OUTPUT_BYTES = 32 << 20

_SCHEMA = "doc_id long, n_lines long, form string, prefix_chars long, middle_chars long, text string"


def fill_in_middle(
    docs: DataFrame, *, seed: int = SEED, rearranged_percent: int = REARRANGED_PERCENT,
    suffix_first_percent: int = SUFFIX_FIRST_PERCENT,
) -> DataFrame:
    """Cut each text into prefix, middle and suffix and put the middle last.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Returns one row per input row:
    ``doc_id, n_lines, form, prefix_chars, middle_chars`` and ``text``.  The form is ``psm``
    (prefix, suffix, middle), ``spm`` (suffix first) or ``plain``: an empty or null text, or one
    that contains a marker, stays as it is and has null lengths.  Cuts and forms depend on
    ``seed`` and the id alone, so repeated rows come out alike; a null id counts as an empty one.
    An empty table gives no rows.  ``original_text`` undoes the change.
    """
    rule = (seed, rearranged_percent, suffix_first_percent)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary").alias("text"))
    return texts.mapInArrow(lambda batches: _rearrange(batches, *rule), _SCHEMA)


def original_text(text: Column | str, form: Column | str) -> Column:
    """The text from which ``fill_in_middle`` made ``text`` in the given ``form``."""
    text, form = (F.col(c) if isinstance(c, str) else c for c in (text, form))
    markers = "|".join(m.decode() for m in (PREFIX, SUFFIX, MIDDLE))
    parts = F.split(text, markers, -1)
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(text))


@dataclass(frozen=True, slots=True)
class ChunkLines:
    """Where the lines of a chunk end, in bytes and in characters, and how many characters it has."""

    ends: np.ndarray
    chars_to_end: np.ndarray
    chars: int


class LineCounter:
    """Line ends of whole texts from remembered summaries of their chunks."""

    def __init__(self, remembered_bytes: int = REMEMBERED_BYTES):
        self._limit = remembered_bytes
        self._bytes = 0
        self._known: dict[bytes, ChunkLines] = {}

    def read(self, text: bytes) -> TextLines:
        borders = chunk_borders(text)
        return TextLines(text, borders, [self._summary(text[a:b]) for a, b in zip(borders, borders[1:])])

    def _summary(self, chunk: bytes) -> ChunkLines:
        known = self._known.get(chunk)  # equal content, not just an equal hash
        if known is None:
            if self._bytes + len(chunk) > self._limit:
                self._known, self._bytes = {}, 0
            self._bytes += len(chunk)
            known = self._known[chunk] = _chunk_lines(chunk)
        return known


class TextLines:
    """The lines of one text, put together from its chunks."""

    def __init__(self, text: bytes, borders: list[int], chunks: list[ChunkLines]):
        self._borders, self._chunks = borders, chunks
        self._lines = np.cumsum([0, *(len(c.ends) for c in chunks)])
        self._chars = np.cumsum([0, *(c.chars for c in chunks)])
        self._whole = len(text), int(self._chars[-1])
        self.n_lines = int(self._lines[-1]) + (not text.endswith(b"\n") and bool(text))

    def after(self, lines: int) -> tuple[int, int]:
        """Bytes and characters of the first ``lines`` lines."""
        if not lines:
            return 0, 0
        if lines > self._lines[-1]:  # the last line has no end of its own
            return self._whole
        chunk = int(np.searchsorted(self._lines, lines)) - 1
        place = lines - 1 - int(self._lines[chunk])
        found = self._chunks[chunk]
        return self._borders[chunk] + int(found.ends[place]), int(self._chars[chunk] + found.chars_to_end[place])


def chunk_borders(text: bytes) -> list[int]:
    """Places where chunks begin and end, from 0 to the text's length."""
    borders, at = [0], 0
    marks = _marks(text)
    while len(text) - at > CHUNK_LEAST:
        following = int(np.searchsorted(marks, at + CHUNK_LEAST))
        at = min(int(marks[following]) if following < len(marks) else len(text), at + CHUNK_MOST, len(text))
        borders.append(at)
    return borders if borders[-1] == len(text) else [*borders, len(text)]


def _marks(text: bytes) -> np.ndarray:
    """Places behind a window whose hash is a multiple of CHUNK_BEYOND, in ascending order."""
    found = [np.zeros(0, np.int64)]
    for start in range(0, len(text) - WINDOW + 1, 1 << 20):
        rolling = np.frombuffer(text, np.uint8, min(len(text) - start, (1 << 20) + WINDOW - 1), start).astype(np.uint32)
        width, factor = 1, 0x9E3779B1
        while width < WINDOW:  # windows of twice the width from two neighbours
            rolling = rolling[:-width] * np.uint32(factor) + rolling[width:]
            width, factor = 2 * width, factor * factor % 2**32
        found.append(np.flatnonzero((rolling >> np.uint32(7)) % np.uint32(CHUNK_BEYOND) == 0) + start + WINDOW)
    return np.concatenate(found)


def _chunk_lines(chunk: bytes) -> ChunkLines:
    data = np.frombuffer(chunk, np.uint8)
    ends = np.flatnonzero(data == 10) + 1
    chars = np.cumsum(data & 0xC0 != 0x80)  # bytes that begin a character
    return ChunkLines(ends, chars[ends - 1], int(chars[-1]) if len(chars) else 0)


def _draws(seed: int, doc_id: int | None) -> list[int]:
    """Four numbers that follow from the seed and the id."""
    digits = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digits[i:i + 8], 16) for i in range(0, 32, 8)]


def _rearranged(text: bytes, doc_id: int | None, lines: LineCounter, seed: int, rearranged: int, suffix_first: int) -> tuple:
    read = lines.read(text)
    one, other, whether, which = _draws(seed, doc_id)
    if not text or whether % 100 >= rearranged or any(marker in text for marker in (PREFIX, SUFFIX, MIDDLE)):
        return read.n_lines, "plain", None, None, text
    first, last = sorted((one % (read.n_lines + 1), other % (read.n_lines + 1)))
    (a, chars_a), (b, chars_b) = read.after(first), read.after(last)
    if which % 100 < suffix_first:
        form, out = "spm", b"".join((SUFFIX, text[b:], PREFIX, text[:a], MIDDLE, text[a:b]))
    else:
        form, out = "psm", b"".join((PREFIX, text[:a], SUFFIX, text[b:], MIDDLE, text[a:b]))
    return read.n_lines, form, chars_a, chars_b - chars_a, out


def _rearrange(batches: Iterator[pa.RecordBatch], *rule: int) -> Iterator[pa.RecordBatch]:
    lines, rows, size = LineCounter(), [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            rows.append((doc_id, *_rearranged(text.as_py() or b"", doc_id, lines, *rule)))
            size += len(rows[-1][-1])
            if size >= OUTPUT_BYTES:
                yield _record_batch(rows)
                rows, size = [], 0
    if rows:
        yield _record_batch(rows)


def _record_batch(rows: list[tuple]) -> pa.RecordBatch:
    names = ["doc_id", "n_lines", "form", "prefix_chars", "middle_chars", "text"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
    columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)]
    return pa.RecordBatch.from_arrays([*columns[:-1], columns[-1].view(pa.string())], names)
