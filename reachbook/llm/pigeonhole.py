"""The general pigeonhole principle for Hamming distance search (Qin et al., ICDE 2018).

The 64 bits are partitioned into parts, each with a threshold of at least -1. If the sum of
``threshold + 1`` over all parts exceeds the distance, any two fingerprints within that distance are
within the threshold in at least one part. This holds for any partitioning and any such thresholds,
so both can be tuned for speed, and estimation errors never cause false negatives.

Correlated bits are grouped together, which confines the skew from similar fingerprints to a few
parts. Each fingerprint then allocates its thresholds to parts with few candidates and skips the
dense ones.
"""

from collections.abc import Iterator, Sequence
from itertools import combinations
from math import comb

import numpy as np

BITS = 64
# Maximum number of bits per joint histogram, which bounds the histogram size.
HISTOGRAM_BITS = 13
# Sending a probe costs about as much as verifying this many candidates.
PROBE_COST = 200
_PROBES_PER_STEP = 1 << 18


def unpack_bits(fingerprints: np.ndarray) -> np.ndarray:
    """Unpack each fingerprint into a row of 64 bits, least significant first."""
    as_bytes = fingerprints.astype("<i8").view(np.uint8).reshape(-1, 8)
    return np.unpackbits(as_bytes, axis=1, bitorder="little")


def parts_for(num_fingerprints: int, distance: int) -> int:
    """Return the lowest-cost part count for uniform fingerprints. Larger inputs favour wider parts."""

    def estimate_cost(num_parts: int) -> float:
        budgets = map(len, np.array_split(range(distance + 1), num_parts))
        num_probes = sum(
            _hamming_ball_size(BITS // num_parts, budget - 1) for budget in budgets
        )
        return num_probes * (PROBE_COST + num_fingerprints / 2 ** (BITS / num_parts))

    return min(range(1, distance + 2), key=estimate_cost)


def group_bits(agreement: np.ndarray, num_parts: int) -> list[np.ndarray]:
    """Greedily group correlated bits, seeding each part with the most correlated unassigned bit.

    For each pair of bits, ``agreement`` holds how much more often they are equal than different.
    """
    affinity = agreement.astype(float) ** 2 * (1 - np.eye(BITS))
    unassigned, groups = list(range(BITS)), []
    for size in map(len, np.array_split(range(BITS), num_parts)):
        group = []
        while len(group) < size:
            group.append(
                unassigned.pop(
                    affinity[np.ix_(unassigned, group or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        groups.append(np.array(group))
    return groups


def histogram_slots(
    fingerprints: np.ndarray, parts: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """Return the fingerprints' histogram bin indices: one array per part, one row per histogram."""
    bits = unpack_bits(fingerprints)
    bins = []
    num_histograms = 0
    for part in parts:
        groups = np.array_split(part, -(-len(part) // HISTOGRAM_BITS))
        values = np.array(
            [bits[:, group] @ (1 << np.arange(len(group))) for group in groups]
        )
        bins.append(
            values
            + (num_histograms + np.arange(len(groups))[:, None] << HISTOGRAM_BITS)
        )
        num_histograms += len(groups)
    return bins


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find each row's minimum-cost thresholds by dynamic programming over the parts.

    ``costs[row, part, budget]`` is the cost of the threshold ``budget - 1``. Each row's budgets must
    sum to the maximum budget.
    """
    num_rows, num_parts, num_budgets = costs.shape
    min_costs, choices = costs[:, 0], []
    for part in range(1, num_parts):
        total_costs = np.full((num_rows, num_budgets, num_budgets), np.inf)
        for budget in range(num_budgets):
            total_costs[:, budget:, budget] = (
                min_costs[:, : num_budgets - budget] + costs[:, part, budget, None]
            )
        min_costs = total_costs.min(axis=2)
        choices.append(total_costs.argmin(axis=2))
    remaining = np.full(num_rows, num_budgets - 1)
    reversed_budgets = []
    for choice in reversed(choices):
        reversed_budgets.append(choice[np.arange(num_rows), remaining])
        remaining = remaining - reversed_budgets[-1]
    return np.column_stack([remaining, *reversed(reversed_budgets)]) - 1


class Partitioning:
    """A partitioning of the bits, with fingerprint counts for the bins from ``histogram_slots``."""

    def __init__(
        self,
        parts: Sequence[np.ndarray],
        bins: np.ndarray,
        counts: np.ndarray,
        distance: int,
    ):
        self.parts, self.distance = parts, distance
        self.masks = [int(np.bitwise_or.reduce(1 << part)) for part in parts]
        num_histograms = sum(-(-len(part) // HISTOGRAM_BITS) for part in parts)
        self._total = max(counts.sum() // num_histograms, 1)
        # Fraction of fingerprints at each exact Hamming distance from each bin, computed bit by bit.
        self._rings = np.zeros((num_histograms << HISTOGRAM_BITS, distance + 1))
        self._rings[bins, 0] = counts / self._total
        for bit in range(HISTOGRAM_BITS):
            self._rings[:, 1:] += self._rings[
                np.arange(len(self._rings)) ^ 1 << bit, :-1
            ]

    def candidates(self, fingerprints: np.ndarray) -> np.ndarray:
        """Estimate candidate counts, indexed by fingerprint, part and threshold (starting at 0).

        Counts are exact for a part with one histogram. Multiple histograms are assumed independent.
        """
        estimates = []
        for first_bins, *other_bins in histogram_slots(fingerprints, self.parts):
            distance_pmf = self._rings[first_bins]
            for other_pmf in self._rings[other_bins]:
                distance_pmf = np.column_stack(
                    [
                        (distance_pmf[:, : radius + 1] * other_pmf[:, radius::-1]).sum(
                            axis=1
                        )
                        for radius in range(self.distance + 1)
                    ]
                )
            estimates.append(self._total * distance_pmf.cumsum(axis=1))
        return np.stack(estimates, axis=1)

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the thresholds that minimize each fingerprint's combined probe and candidate cost."""
        radii = range(self.distance + 1)
        probe_counts = np.array(
            [
                [_hamming_ball_size(len(part), radius) for radius in radii]
                for part in self.parts
            ]
        )
        costs = self.candidates(fingerprints) + PROBE_COST * probe_counts.astype(float)
        return allocate_thresholds(np.pad(costs, [(0, 0), (0, 0), (1, 0)]))

    def probes(
        self, fingerprints: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (part index, signatures to look up, query fingerprints) in batches of bounded size."""
        for part_index, radii in enumerate(self.thresholds(fingerprints).T):
            bit_masks = (1 << self.parts[part_index]).tolist()
            for num_flips in range(radii.max(initial=-1) + 1):
                flip_masks = np.fromiter(
                    map(sum, combinations(bit_masks, num_flips)), np.int64
                )
                queries = fingerprints[radii >= num_flips]
                batch_size = -(-_PROBES_PER_STEP // len(flip_masks))
                for batch in np.split(
                    queries, range(batch_size, len(queries), batch_size)
                ):
                    signatures = (batch & self.masks[part_index])[:, None] ^ flip_masks
                    yield part_index, signatures.ravel(), np.repeat(
                        batch, len(flip_masks)
                    )


def _hamming_ball_size(bits: int, radius: int) -> int:
    return sum(comb(bits, num_flips) for num_flips in range(radius + 1))
