"""Packing tokenised documents into sequences of a fixed length.

Which documents share a sequence is a bin-packing problem.  Documents are dealt
into regions of bounded size, and a grouping genetic algorithm packs each: a
child inherits whole well-filled sequences from both parents, sequences that
would repeat a document are dropped, and documents left over go where they fit
best.  Several islands evolve each region apart; the best packing of every island
then migrates to one last population.
"""

from __future__ import annotations

import random
import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keepwise.llm.storage import stored
from keepwise.llm.tokenizing import shared_tokenizer

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0

#: Pieces per region, islands per region, and packings and generations of one island.
REGION_PIECES = 4096
ISLANDS = 2
POPULATION = 4
GENERATIONS = 6

_PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"

#: A packing: sequences, each with the positions of its pieces.
Packing = list[list[int]]


def pack_documents(docs: DataFrame, tokenizer_json: str, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Place every document's tokens in as few sequences of ``sequence_tokens`` as can be found.

    Reads ``doc_id`` and ``text``; other columns are ignored.  A document is its
    text's token ids and an end token, so a null or empty text is one token; only
    documents longer than a sequence are cut.  Returns one row per piece:
    ``doc_id, piece`` (from 0), ``start`` (tokens of the document before it),
    ``length, ids_crc32`` (of its ids as little-endian 32-bit numbers),
    ``sequence_id`` and ``offset`` (tokens of the sequence before it).  Repeated
    rows are packed as often as they come.  An empty table gives no rows.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    pieces = stored(texts.mapInArrow(lambda b: _cut(b, tokenizer.value, sequence_tokens), _PIECE), "pieces")

    regions = max(1, -(-pieces.count() // REGION_PIECES))
    dealt = pieces.withColumn("region", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(regions)))
    islands = dealt.withColumn("island", F.explode(F.sequence(F.lit(1), F.lit(ISLANDS))))
    packed = f"{_PIECE}, region long, island int, sequence int"
    evolved = islands.groupBy("region", "island").applyInPandas(lambda rows: _evolve_island(rows, sequence_tokens), packed)
    best = evolved.groupBy("region").applyInPandas(lambda rows: _join_islands(rows, sequence_tokens), f"{packed}, offset long")
    return best.select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.shiftleft("region", 32) + F.col("sequence")).alias("sequence_id"), "offset")


def _cut(batches: Iterator[pa.RecordBatch], tokenizer_json: str, most: int) -> Iterator[pa.RecordBatch]:
    """Tokenise texts and cut those that are longer than a sequence."""
    tokenizer = shared_tokenizer(tokenizer_json)
    end = END_OF_DOCUMENT.to_bytes(4, "little")
    for batch in batches:
        rows = []
        for doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text"))):
            ids = tokenizer.ids(text or "") + end
            for piece, start in enumerate(range(0, len(ids), 4 * most)):
                part = ids[start:start + 4 * most]
                rows.append((doc_id, piece, start // 4, len(part) // 4, zlib.crc32(part)))
        kinds = {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64()}
        columns = zip(*rows) if rows else [()] * len(kinds)
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values())], list(kinds))


def _ordered(rows: pd.DataFrame) -> pd.DataFrame:
    """The same order for the same rows, longest first."""
    return rows.sort_values(["length", "doc_id", "piece", "ids_crc32"], ascending=[False, True, True, True], ignore_index=True)


def _evolve_island(rows: pd.DataFrame, most: int) -> pd.DataFrame:
    rows = _ordered(rows)
    lengths = rows["length"].tolist()
    chance = random.Random(f"{rows['region'][0]}/{rows['island'][0]}")
    population = [best_fit(range(len(lengths)), [], lengths, most)]
    for _ in range(POPULATION - 1):
        # begin from a random half of the pieces, so that parents differ
        first = [i for i in range(len(lengths)) if chance.random() < 0.5]
        rest = sorted(set(range(len(lengths))) - set(first))
        population.append(best_fit(rest, best_fit(first, [], lengths, most), lengths, most))
    return rows.assign(sequence=_sequences(evolve(population, lengths, most, chance), len(lengths)))


def _join_islands(rows: pd.DataFrame, most: int) -> pd.DataFrame:
    """Let the islands' best packings of one region evolve together, and lay the best one out."""
    population = []
    for _, island in rows.groupby("island"):
        island = _ordered(island)
        population.append([list(g) for g in island.groupby("sequence").indices.values()])
    lengths = island["length"].tolist()
    best = evolve(population, lengths, most, random.Random(str(island["region"][0])))
    island["sequence"] = _sequences(best, len(lengths))
    island["offset"] = island.groupby("sequence")["length"].cumsum() - island["length"]
    return island


def _sequences(packing: Packing, n: int) -> list[int]:
    out = [0] * n
    for number, sequence in enumerate(packing):
        for piece in sequence:
            out[piece] = number
    return out


def evolve(population: list[Packing], lengths: list[int], most: int, chance: random.Random) -> Packing:
    """The best packing after GENERATIONS rounds of crossover; the worst makes room for each child."""
    fewest = -(-sum(lengths) // most)

    def cost(packing: Packing) -> tuple[int, int]:
        # fewer sequences first, then fuller ones: room gathered in one place is of more use
        return len(packing), -sum(sum(lengths[i] for i in s) ** 2 for s in packing)

    ranked = sorted(((cost(p), p) for p in population), key=lambda x: x[0])
    for _ in range(GENERATIONS * len(population)):
        if ranked[0][0][0] <= fewest or len(ranked) < 2:
            break
        (_, one), (_, other) = chance.sample(ranked, 2)
        child = crossover(one, other, lengths, most, chance)
        ranked = sorted([*ranked[:-1], (cost(child), child)], key=lambda x: x[0]) if (
            cost(child) < ranked[-1][0]) else ranked
    return ranked[0][1]


def crossover(one: Packing, other: Packing, lengths: list[int], most: int, chance: random.Random) -> Packing:
    """A child with the full sequences of one parent, those of the other that still fit, and the rest placed anew."""
    slack = chance.choice((0, 1, 4, 16))

    def well_filled(packing: Packing) -> Packing:
        return [s for s in packing if sum(lengths[i] for i in s) >= most - slack]

    child = well_filled(one)
    placed = {i for s in child for i in s}
    for sequence in well_filled(other):
        if placed.isdisjoint(sequence):
            child.append(sequence)
            placed.update(sequence)
    return best_fit((i for i in range(len(lengths)) if i not in placed), child, lengths, most)


def best_fit(pieces, packing: Packing, lengths: list[int], most: int) -> Packing:
    """Put each piece, in the order given, into the fullest sequence that has room for it."""
    packing = [list(s) for s in packing]
    with_room: list[list[int]] = [[] for _ in range(most + 1)]
    rooms = 0  # bit r is set when some sequence has room for exactly r tokens
    for number, sequence in enumerate(packing):
        room = most - sum(lengths[i] for i in sequence)
        with_room[room].append(number)
        rooms |= 1 << room
    for piece in pieces:
        length = lengths[piece]
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            number = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
            packing[number].append(piece)
        else:
            room, number = most, len(packing)
            packing.append([piece])
        with_room[room - length].append(number)
        rooms |= 1 << (room - length)
    return packing
