"""What crossover of packings gains over the packings it starts from."""

import random

from keepwise.llm.packing import best_fit, evolve

SEQUENCE = 200


def exactly_packable(sequences: int, chance: random.Random) -> list[int]:
    """Lengths of pieces that fill this many sequences without a gap, three to a sequence."""
    lengths = []
    for _ in range(sequences):
        first, second = sorted(chance.sample(range(1, SEQUENCE), 2))
        lengths += [first, second - first, SEQUENCE - second]
    return lengths


def test_crossover_saves_sequences_and_never_costs_any():
    saved = []
    for seed in range(12):
        chance = random.Random(seed)
        lengths = exactly_packable(200, chance)
        everything = range(len(lengths))
        parents = [best_fit(chance.sample(everything, len(lengths)), [], lengths, SEQUENCE) for _ in range(8)]
        packed = evolve(parents, lengths, SEQUENCE, chance)
        assert sorted(piece for sequence in packed for piece in sequence) == list(everything)
        assert max(sum(lengths[i] for i in sequence) for sequence in packed) <= SEQUENCE
        saved.append(min(len(p) for p in parents) - len(packed))
    assert min(saved) >= 0 and sum(s > 0 for s in saved) >= 3, saved
