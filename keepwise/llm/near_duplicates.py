"""Near-duplicate documents: an n-gram Jaccard join on parity sketches.

A text's set is its distinct word shingles.  Each shingle flips one bit of the
text's parity sketch, so shingles that two texts share cancel out and the Hamming
distance of two sketches is at most the size of the sets' symmetric difference.
Texts at or above the similarity differ in a small share of their shingles only,
so some segments of their sketches are untouched: segments that agree, within a
band of set sizes, bring candidates together.  Sketches then rule candidates out,
and the whole sets of the rest are compared exactly.

Texts with equal sets are one vertex from the start.  Within a segment's group,
every text is first compared with the group's smallest id; afterwards only texts
that are still in different components are compared, so a family of copies costs
about one comparison for each member instead of one for each pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keepwise.llm.components import connected_components
from keepwise.llm.shingles import WIDTH, mix, text_shingles
from keepwise.llm.storage import stored

SIMILARITY_PERCENT = 75

#: Segments compared per size band, and the shingles that a segment holds on average.  Two texts
#: at the threshold agree in a quarter of their segments; that none of 64 agrees has odds of 1e-8 for most
#: sizes, and of 4e-6 for the worst, some 35 shingles.
SEGMENTS = 64
SEGMENT_SHINGLES = 4

#: A segment whose shingles all lie within this share of a text's different shingles says that a
#: passage is shared, not the text; such segments are left out for texts of SPREAD_FROM and more.
SPREAD = 0.25
SPREAD_FROM = 32

#: Rows that share their id with others, or have none, are numbered from here on.
UNNAMED = 1 << 62

#: Bytes of sketches that one task compares with each other at a time.
CHUNK_BYTES = 32 << 20

#: Candidate pairs that a task gathers before it hands them on.
PAIR_ROWS = 1 << 16

_SEEDS = np.random.default_rng(11).integers(1, 2**63, SEGMENTS, dtype=np.uint64)
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_PROFILE = ("doc_id long, n_shingles long, set_high long, set_low long, segments array<long>, "
            "next_segments array<long>, sketch binary")


def near_duplicates(
    docs: DataFrame, *, similarity_percent: int = SIMILARITY_PERCENT, width: int = WIDTH,
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``similarity_percent`` or more.

    Reads ``doc_id`` (long) and ``text``; other columns are ignored.  Returns one
    row per input row: ``doc_id, n_shingles, component_id``, the smallest id that
    links reach.  A null, empty or blank text has no shingles and is linked with
    nothing.  Rows that repeat an id are one vertex with all their links.  A row
    without an id has a null component.  An empty table gives no rows.  Sketches and
    size bands are laid out for ``SIMILARITY_PERCENT``; a lower similarity is refused.
    """
    if similarity_percent < SIMILARITY_PERCENT:
        raise ValueError(f"similarity_percent must be at least {SIMILARITY_PERCENT}")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    profiles = stored(
        texts.mapInArrow(lambda batches: _profiles(batches, similarity_percent, width), _PROFILE), "profiles")

    with_set = profiles.where("n_shingles > 0 and doc_id is not null")
    same_set = ["n_shingles", "set_high", "set_low"]
    classes = with_set.groupBy(same_set).agg(F.min("doc_id").alias("first_id"))
    members = stored(with_set.select("doc_id", *same_set).join(classes, same_set)
                     .select("doc_id", "first_id").distinct(), "members")

    grouped = _shared_segments(profiles, members)
    leaders = grouped.groupBy("segment").agg(F.min("doc_id").alias("leader"))
    starred = (grouped.join(leaders, "segment").where("doc_id > leader")
               .select(F.col("doc_id").alias("a"), F.col("leader").alias("b")).distinct())
    copies = members.where("doc_id <> first_id").toDF("a", "b")
    links = stored(_similar(starred, texts, similarity_percent, width).union(copies), "similar")
    components = connected_components(links)

    apart = stored(_unlinked_candidates(grouped, components, profiles, similarity_percent), "candidates")
    late = _similar(apart, texts, similarity_percent, width)
    components = connected_components(components.toDF("a", "b").union(late))

    return (profiles.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def keep_one_of_similar(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` without near duplicates, with their own columns.

    Of each group the smallest id stays.  Rows that share their id with others or have
    none come after all others, and copies among them count once.
    """
    repeated = stored(docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").select(F.col("doc_id").alias("repeated_id")), "ids")
    if not repeated.isEmpty():
        return _one_of_unnamed(docs, repeated, **options)
    found = near_duplicates(docs, **options).where("doc_id <> component_id").select(F.col("doc_id").alias("similar_id"))
    return docs.join(found, docs["doc_id"] == found["similar_id"], "left_anti")


def _one_of_unnamed(docs: DataFrame, repeated: DataFrame, **options) -> DataFrame:
    """The same for tables where an id does not tell a row: such rows get a number from their id and text."""
    number = F.lit(UNNAMED) + F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2)
    rows = docs.select("doc_id", "text", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")).join(
        repeated, F.col("doc_id").eqNullSafe(F.col("repeated_id")), "left")
    unnamed = F.col("doc_id").isNull() | F.col("repeated_id").isNotNull()
    rows = rows.select("doc", F.when(unnamed, number).otherwise(F.col("doc_id")).alias("row"), "text")
    found = near_duplicates(rows.select(F.col("row").alias("doc_id"), "text"), **options).where("doc_id <> component_id")
    kept = rows.join(found.select(F.col("doc_id").alias("row")), "row", "left_anti")
    once = kept.where(F.col("row") >= UNNAMED).dropDuplicates(["row"])
    return kept.where(F.col("row") < UNNAMED).union(once).select("doc.*")


def _shared_segments(profiles: DataFrame, members: DataFrame) -> DataFrame:
    """Rows ``segment, doc_id`` of the segments that at least two different sets have in common.

    Texts also look for partners in the next size band.  Two texts that are both
    only visitors there are left out: they meet in the band of their own.
    """
    first = members.where("doc_id = first_id").select("doc_id")
    own = profiles.join(first, "doc_id", "left_semi").select(
        "doc_id", F.explode(F.array(F.struct(F.lit(True).alias("own"), "segments"),
                                    F.struct(F.lit(False).alias("own"), F.col("next_segments").alias("segments")))).alias("band"))
    rows = own.select(F.explode("band.segments").alias("segment"), "doc_id", "band.own")
    shared = rows.groupBy("segment").agg(
        F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.bool_or("own").alias("at_home"))
    return stored(rows.join(shared.where("low < high and at_home"), "segment").select("segment", "doc_id"), "segments")


def _unlinked_candidates(
    grouped: DataFrame, components: DataFrame, profiles: DataFrame, similarity_percent: int,
) -> DataFrame:
    """Pairs that share a segment, are in different components and may be similar by their sketches.

    In each segment's group, the texts outside the group's largest component are
    compared with all others.  Large groups are cut into chunks of bounded size.
    """
    placed = (grouped.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
              .withColumn("component", F.coalesce("component", "doc_id")))
    sizes = placed.groupBy("segment", "component").count()
    largest = (sizes.groupBy("segment")
               .agg(F.max_by("component", F.struct("count", "component")).alias("largest"),
                    F.count("*").alias("parts"), F.sum("count").alias("rows"))
               .where("parts > 1 and rows > 2"))
    open_rows = placed.join(largest, "segment").join(
        profiles.groupBy("doc_id").agg(F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")),
        "doc_id")
    chunks = open_rows.groupBy("segment").agg(
        F.ceil(F.sum(F.length("sketch")) / F.lit(CHUNK_BYTES)).cast("int").alias("chunks"))
    rows = open_rows.join(chunks, "segment")
    columns = ["segment", "chunk", "doc_id", "component", "n_shingles", "sketch", "asks"]
    everyone = rows.withColumn("chunk", F.pmod(F.xxhash64("doc_id"), "chunks").cast("int")).withColumn("asks", F.lit(False))
    asking = (rows.where("component <> largest")
              .withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))).withColumn("asks", F.lit(True)))
    return (everyone.select(columns).union(asking.select(columns))
            .repartition("segment", "chunk").sortWithinPartitions("segment", "chunk", "asks")
            .mapInArrow(lambda batches: _compare_sketches(batches, similarity_percent), "a long, b long")
            .distinct())


def _similar(pairs: DataFrame, texts: DataFrame, similarity_percent: int, width: int) -> DataFrame:
    """The pairs whose whole shingle sets reach the similarity."""
    involved = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    needed = texts.join(involved, "doc_id", "left_semi")
    return (pairs.join(needed.toDF("a", "text_a"), "a").join(needed.toDF("b", "text_b"), "b")
            .mapInArrow(lambda batches: _compare_texts(batches, similarity_percent, width), "a long, b long"))


def _bands() -> np.ndarray:
    """Smallest set size of each band; sizes of similar texts lie in one band or in neighbours."""
    sizes = [1]
    while sizes[-1] < 2**40:
        sizes.append(max(sizes[-1] + 1, -(-sizes[-1] * 100 // SIMILARITY_PERCENT)))
    return np.array(sizes)


_BANDS = _bands()


def _profiles(batches: Iterator[pa.RecordBatch], similarity_percent: int, width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            part = batch.slice(start, 1000)
            rows = [_profile(runs) for runs in text_shingles(part.column("text").to_pylist(), width)]
            n, high, low, own, following, sketches = zip(*rows)
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), pa.array(n, pa.int64()), pa.array(high, pa.int64()), pa.array(low, pa.int64()),
                pa.array(own, pa.list_(pa.int64())), pa.array(following, pa.list_(pa.int64())), pa.array(sketches, pa.binary()),
            ], ["doc_id", "n_shingles", "set_high", "set_low", "segments", "next_segments", "sketch"])


def _profile(runs: np.ndarray) -> tuple[int, int, int, np.ndarray, np.ndarray, bytes]:
    """Size, two fingerprints, segments for two size bands and parity sketch of one text's shingle set."""
    shingles, places = np.unique(runs, return_index=True)
    n = len(shingles)
    if not n:
        return 0, 0, 0, np.zeros(0, np.int64), np.zeros(0, np.int64), b""
    spread = mix(shingles + _GOLDEN)
    high, low = (int(x) for x in np.array([spread.sum(dtype=np.uint64), np.bitwise_xor.reduce(spread)]).view(np.int64))
    band = int(np.searchsorted(_BANDS, n, side="right")) - 1
    order = np.empty(n, np.int64)
    order[np.argsort(places)] = np.arange(n)
    own, following = (_segments(shingles, order, b).view(np.int64) for b in (band, band + 1))
    return n, high, low, own, following, _sketch(shingles)


def _segments(shingles: np.ndarray, order: np.ndarray, band: int) -> np.ndarray:
    """Fingerprints of the sketch segments by which a text is looked up in a size band.

    ``order`` says as which new shingle of the text each one comes (from 0), so
    repeated passages take no part in how far apart shingles are.

    A segment's fingerprint is the XOR of its shingles' hashes: equal when the
    same shingles have flipped its bits.  Short texts are cut several times.
    """
    parts = max(2, int(_BANDS[band]) // SEGMENT_SHINGLES)
    cuts = -(-SEGMENTS // parts)
    where = (mix(shingles ^ _SEEDS[:cuts, None]) >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
    where = (where + np.arange(cuts, dtype=np.uint64)[:, None] * np.uint64(parts)).ravel()
    chosen = np.flatnonzero(where < SEGMENTS)
    chosen = chosen[np.argsort(where[chosen], kind="stable")]
    where, source = where[chosen], chosen % len(shingles)
    if not len(where):
        return where
    starts = np.flatnonzero(np.concatenate(([True], where[1:] != where[:-1])))
    prints = np.bitwise_xor.reduceat(mix(shingles[source]), starts)
    prints = mix(prints + where[starts] * _GOLDEN + np.uint64(band))
    if len(shingles) >= SPREAD_FROM:
        at = order[source]
        prints = prints[np.maximum.reduceat(at, starts) - np.minimum.reduceat(at, starts) >= SPREAD * len(shingles)]
    return prints


def _sketch(shingles: np.ndarray) -> bytes:
    """A bit for each hash value modulo the size, set when an odd number of shingles fall on it."""
    bits = max(64, 4 << int(len(shingles) - 1).bit_length())
    flips = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits((flips & 1).astype(np.uint8), bitorder="little").tobytes()


def _folded(sketches: np.ndarray, size: int) -> np.ndarray:
    """Sketches brought down to ``size`` numbers each; folding keeps the parity of every bit."""
    if sketches.shape[1] == size:
        return sketches
    return np.bitwise_xor.reduce(sketches.reshape(len(sketches), -1, size), axis=1)


def _compare_sketches(batches: Iterator[pa.RecordBatch], similarity_percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs of different components in one (segment, chunk) that sketches allow.

    Rows come sorted, a chunk's own texts before those that ask for partners among
    them.  Only the chunk's texts are held; those that ask pass by.
    """
    key, held, chunk = None, [], None
    for batch in batches:
        columns = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("segment", "chunk", "asks")]
        changes = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
        for first, last in pairwise([0, *changes.tolist(), batch.num_rows]):
            if first == last:
                continue
            segment, number, asks = (c[first] for c in columns)
            if (segment, number) != key:
                key, held, chunk = (segment, number), [], None
            rows = batch.slice(first, last - first)
            if not asks:
                held.append(rows)
            elif held:
                chunk = chunk or _sketch_table(pa.Table.from_batches(held))
                yield from _partners(rows, chunk, similarity_percent)


def _sketch_table(rows: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Ids, components, set sizes and, folded to the length of the shortest, sketches of some texts."""
    sketches = [np.frombuffer(s, np.uint64) for s in rows.column("sketch").to_pylist()]
    size = min(map(len, sketches))
    return (*(rows.column(c).to_numpy() for c in ("doc_id", "component", "n_shingles")),
            np.stack([_folded(s[None], size)[0] for s in sketches]))


def _partners(
    rows: pa.RecordBatch, chunk: tuple[np.ndarray, ...], similarity_percent: int,
) -> Iterator[pa.RecordBatch]:
    """For each of ``rows``, the chunk's texts of other components that may be similar to it."""
    ids, components, sizes, sketches = chunk
    asking = _sketch_table(rows)
    width = min(sketches.shape[1], asking[3].shape[1])
    sketches = _folded(sketches, width)
    found: list[np.ndarray] = []
    n = 0
    for doc_id, component, size, sketch in zip(*asking[:3], _folded(asking[3], width)):
        distance = np.bitwise_count(sketches ^ sketch).sum(axis=1, dtype=np.int64)
        # |A ^ B| <= (|A| + |B|) * (1 - J) / (1 + J) for a similarity of J and more
        allowed = (sizes + size) * (100 - similarity_percent)
        near = ids[(distance * (100 + similarity_percent) <= allowed) & (components != component)]
        found.append(np.stack([np.maximum(near, doc_id), np.minimum(near, doc_id)]))
        n += len(near)
        if n >= PAIR_ROWS:
            yield pa.RecordBatch.from_arrays(list(np.hstack(found)), ["a", "b"])
            found, n = [], 0
    if n:
        yield pa.RecordBatch.from_arrays(list(np.hstack(found)), ["a", "b"])


def _compare_texts(
    batches: Iterator[pa.RecordBatch], similarity_percent: int, width: int,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        a, b, texts_a, texts_b = (batch.column(c).to_pylist() for c in ("a", "b", "text_a", "text_b"))
        found = []
        for left, right, runs_a, runs_b in zip(a, b, text_shingles(texts_a, width), text_shingles(texts_b, width)):
            set_a, set_b = np.unique(runs_a), np.unique(runs_b)
            shared = len(set_a) + len(set_b) - len(np.unique(np.concatenate((set_a, set_b))))
            if 100 * shared >= similarity_percent * (len(set_a) + len(set_b) - shared) and shared:
                found.append((left, right))
        yield _pairs(found)


def _pairs(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*pairs) if pairs else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])
