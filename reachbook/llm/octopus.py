"""Merkle multiproofs: authenticate many leaves at once by sharing nodes between their paths.

Uses Octopus authentication (Aumasson and Endignoux, CT-RSA 2018). Any node on a path from one of
the leaves to the root can be derived, so only siblings outside all such paths must be fetched. For
a contiguous range of leaves, these lie along its two boundaries, regardless of the range's size.
"""

from collections.abc import Collection, Iterator, Mapping
from hashlib import sha256

ARITY = 16
DIGEST_CHARS = 64

# The concatenated digests of a node's left siblings and of its right siblings.
ProofStep = tuple[str, str]


def missing_nodes(known: Collection[int], width: int) -> Iterator[tuple[int, int]]:
    """Yield (level, position) of the fewest nodes needed to derive the root from ``known``."""
    level, known = 0, set(known)
    while width > 1:
        parents = {position // ARITY for position in known}
        for parent in parents:
            yield from (
                (level, child)
                for child in _child_positions(parent, width)
                if child not in known
            )
        level, known, width = level + 1, parents, parent_level_width(width)


def expand_proofs(
    known: Mapping[int, str],
    width: int,
    siblings: Mapping[tuple[int, int], str],
    level: int = 0,
) -> tuple[str, dict[int, tuple[ProofStep, ...]]]:
    """Return the root and a proof for each ``known`` position, given the ``missing_nodes`` digests.

    Each internal node is hashed once, and its steps are shared by all proofs that pass through it.
    """
    if width == 1:
        return known[0], {0: ()}
    child_digests = {
        parent: "".join(
            known.get(child) or siblings[level, child]
            for child in _child_positions(parent, width)
        )
        for parent in {position // ARITY for position in known}
    }
    parents = {
        parent: sha256(digests.encode()).hexdigest()
        for parent, digests in child_digests.items()
    }
    root, parent_proofs = expand_proofs(
        parents, parent_level_width(width), siblings, level + 1
    )

    def build_proof(position: int) -> tuple[ProofStep, ...]:
        parent = position // ARITY
        start = position % ARITY * DIGEST_CHARS
        return (
            child_digests[parent][:start],
            child_digests[parent][start + DIGEST_CHARS :],
        ), *parent_proofs[parent]

    return root, {position: build_proof(position) for position in known}


def parent_level_width(width: int) -> int:
    """Return the number of parents for a level of ``width`` nodes."""
    return -(-width // ARITY)


def _child_positions(parent: int, width: int) -> range:
    return range(parent * ARITY, min((parent + 1) * ARITY, width))
