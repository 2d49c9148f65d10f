"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Components are whole numbers throughout, so sums do not depend on the order of rows
and every run gives the same codebooks.  Nearest entries come from an Orchard search:
every entry keeps all entries sorted by their distance from it.  A search walks the
list of the best entry so far, jumps to the list of a better one as soon as it meets
one, marks what it has compared, and ends beyond twice the current distance, where no
entry can be nearer.  Many vectors walk one list together, a block of entries at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keepwise.llm.storage import stored

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024

#: Scaled components stop here, so that squared distances are exact in 64-bit floating point.
LARGEST = 1 << 22

#: Entries of a list that are compared at once, and vectors that search together.
BLOCK = 64
TOGETHER = 1 << 16


def scaled_vectors(vectors: DataFrame) -> DataFrame:
    """Vectors as whole numbers, ``floor(SCALE * x)``: ``vec_id, label, components``.

    Reads ``vec_id, label`` and ``embedding``; other columns are ignored.  A vector that is
    null or empty, or that holds a null or a non-finite component, has no row.
    ``components`` are 32-bit numbers one after the other; those beyond LARGEST count as LARGEST.
    """
    schema = T.StructType([vectors.schema["vec_id"], vectors.schema["label"], T.StructField("components", T.BinaryType())])
    return vectors.select("vec_id", "label", F.col("embedding").cast("array<double>")).where("size(embedding) > 0").mapInArrow(
        _scale, schema)


def fit_codebooks(scaled: DataFrame, *, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks of each part position, as whole numbers of the shape (parts, entries, width).

    They start as the vectors with the smallest ids; each round moves every entry to the
    floor of the mean of the parts that are nearest to it, and leaves unused entries alone.
    With fewer vectors than ``entries`` the codebooks are shorter.  Vectors must be of one
    length, a multiple of ``parts``.  Only the codebooks and their sums reach the driver.
    """
    first = [np.frombuffer(row.components, np.int32) for row in scaled.orderBy("vec_id", "components").limit(entries).collect()]
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    books = np.stack([np.stack(cut) for cut in zip(*(_cut(v[None], parts)[:, 0] for v in first))]).astype(np.int64)
    for _ in range(rounds):
        sums = scaled.select("components").mapInArrow(_sums(books), "place long, total long")
        found = np.zeros((parts, len(first), books.shape[2] + 1), np.int64)
        for row in sums.groupBy("place").agg(F.sum("total").alias("total")).collect():
            found.flat[row.place] = row.total
        counts = found[:, :, :1]
        books = np.where(counts > 0, found[:, :, 1:] // np.maximum(counts, 1), books)
    return books


def encode_vectors(scaled: DataFrame, books: np.ndarray) -> DataFrame:
    """Codes of ``scaled`` vectors: ``vec_id, label, code, error``.

    ``code`` has two hex digits for each part's entry and ``error`` is the squared distance
    to the entries, summed over the parts.
    """
    schema = T.StructType([scaled.schema["vec_id"], scaled.schema["label"], T.StructField("code", T.StringType()),
                           T.StructField("error", T.LongType())])
    return scaled.mapInArrow(_codes(books), schema)


def compress_vectors(vectors: DataFrame, **options) -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable ``vectors`` and the codebooks fitted to them; an empty table gives no rows."""
    scaled = stored(scaled_vectors(vectors), "vectors")
    books = fit_codebooks(scaled, **options)
    return encode_vectors(scaled, books), books


class EntryLists:
    """A codebook whose entries know all entries by distance."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries.astype(np.float64)
        self.squares = (self.entries ** 2).sum(axis=1)
        between = self.squares[:, None] + self.squares - 2 * self.entries @ self.entries.T
        self.lists = np.argsort(between, axis=1, kind="stable")
        #: Distance at which each block of a list begins.
        self.begins = np.take_along_axis(between, self.lists, axis=1)[:, ::BLOCK]
        for at in range(0, len(entries), BLOCK):  # of equal distances in a block, the lowest number comes first
            self.lists[:, at:at + BLOCK].sort(axis=1)
        #: The entries of each block as bits.
        self.members = np.zeros((*self.begins.shape, -(-len(entries) // 64)), np.uint64)
        for place, entry in np.ndenumerate(self.lists):
            self.members[place[0], place[1] // BLOCK, entry // 64] |= np.uint64(1) << np.uint64(entry % 64)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of the entry nearest to each point; the lowest number of equal ones."""
        points = points.astype(np.float64)
        squares = (points ** 2).sum(axis=1)
        best = np.zeros(len(points), np.int64)
        distance = squares + self.squares[0] - 2 * points @ self.entries[0]
        marked = np.zeros((len(points), self.members.shape[2]), np.uint64)
        searching = np.arange(len(points))
        while len(searching):
            jumped = []
            for rows in _by_value(searching, best):
                entry = best[rows[0]]
                for block, begins in enumerate(self.begins[entry]):
                    rows = rows[begins <= 4 * distance[rows]]  # squares of twice the distance
                    members = self.members[entry, block]
                    seen = marked[rows]
                    new = rows[((seen & members) != members).any(axis=1)]
                    if not len(new):
                        if not len(rows):
                            break
                        continue
                    marked[rows] = seen | members
                    near = self.lists[entry, block * BLOCK:(block + 1) * BLOCK]
                    found = self.squares[near] - 2 * (points[new] @ self.entries[near].T)
                    place = found.argmin(axis=1)
                    found, winner = found[np.arange(len(new)), place] + squares[new], near[place]
                    better = (found < distance[new]) | ((found == distance[new]) & (winner < best[new]))
                    best[new[better]], distance[new[better]] = winner[better], found[better]
                    jumped.append(new[better])
                    rows = rows[best[rows] == entry]
            searching = np.concatenate(jumped) if jumped else searching[:0]
        return best, distance.astype(np.int64)


def _by_value(rows: np.ndarray, values: np.ndarray) -> list[np.ndarray]:
    """``rows`` in groups of equal ``values``."""
    rows = rows[np.argsort(values[rows], kind="stable")]
    return np.split(rows, np.flatnonzero(np.diff(values[rows])) + 1)


def _cut(components: np.ndarray, parts: int) -> np.ndarray:
    """Vectors (rows) cut into equal consecutive parts: (parts, vectors, width)."""
    if components.shape[1] % parts:
        raise ValueError(f"vectors of {components.shape[1]} components cannot be cut into {parts} equal parts")
    return components.reshape(len(components), parts, -1).swapaxes(0, 1)


def _scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        column = batch.column("embedding")
        values = column.flatten().to_numpy(zero_copy_only=False)  # nulls become NaN
        ends = np.cumsum(pa.compute.list_value_length(column).to_numpy())
        usable = np.logical_and.reduceat(np.isfinite(values), np.concatenate(([0], ends[:-1]))) if len(ends) else np.zeros(0, bool)
        with np.errstate(invalid="ignore"):
            whole = np.clip(np.floor(values * SCALE), -LARGEST, LARGEST)
        whole = np.where(np.isfinite(whole), whole, 0).astype(np.int32)
        rows = [part.tobytes() for part in np.split(whole, ends[:-1])] if len(ends) else []
        out = pa.RecordBatch.from_arrays(
            [batch.column("vec_id"), batch.column("label"), pa.array(rows, pa.binary())], ["vec_id", "label", "components"])
        yield out.filter(pa.array(usable))


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches joined to tables of about TOGETHER rows."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= TOGETHER:
            yield pa.Table.from_batches(held)
            held = []
    if held:
        yield pa.Table.from_batches(held)


def _parts(rows: pa.Table, books: np.ndarray) -> np.ndarray:
    numbers = np.frombuffer(b"".join(rows.column("components").to_pylist()), np.int32)
    return _cut(numbers.reshape(rows.num_rows, -1), len(books))


def _sums(books: np.ndarray):
    """Counts and component sums of the parts that each entry is nearest to, by their place in one flat table."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = [EntryLists(book) for book in books]
        total = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
        for rows in _gathered(batches):
            if not rows.num_rows:
                continue
            for part, points in enumerate(_parts(rows, books)):
                best, _ = lists[part].nearest(points)
                for members in _by_value(np.arange(len(best)), best):
                    total[part, best[members[0]]] += (len(members), *points[members].sum(axis=0, dtype=np.int64))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total.flat[used], pa.int64())], ["place", "total"])
    return add


def _codes(books: np.ndarray):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = [EntryLists(book) for book in books]
        for rows in _gathered(batches):
            if not rows.num_rows:
                continue
            found = [search.nearest(points) for search, points in zip(lists, _parts(rows, books))]
            digits = np.stack([best for best, _ in found], axis=1).astype(np.uint8).tobytes().hex()
            step = 2 * len(books)
            coded = pa.Table.from_arrays(
                [rows.column("vec_id"), rows.column("label"), pa.array([digits[i:i + step] for i in range(0, len(digits), step)], pa.string()),
                 pa.array(sum(distance for _, distance in found), pa.int64())], ["vec_id", "label", "code", "error"])
            yield from coded.to_batches()
    return encode
