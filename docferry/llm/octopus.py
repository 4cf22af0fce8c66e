"""Merkle multiproofs using the Octopus algorithm (Aumasson and Endignoux, 2018).

The authentication paths of nearby leaves overlap, so most sibling nodes can be derived from other paths.
Only the nodes that cannot be derived are fetched, and each shared node is hashed once.

A node is identified by its level (0 for leaves) and position. ``width`` is the number of nodes in a level.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Mapping

Coordinate = tuple[int, int]
# The concatenated left and right sibling digests at each level, from leaf to root.
Proof = list[tuple[str, str]]


def missing_nodes(
    positions: Iterable[int], width: int, arity: int
) -> Iterator[Coordinate]:
    """Yield the minimal set of additional nodes needed to compute the root from the leaves at ``positions``."""
    known, level = set(positions), 0
    while width > 1:
        parents = {position // arity for position in known}
        for parent in sorted(parents):
            yield from (
                (level, child)
                for child in _children(parent, width, arity)
                if child not in known
            )
        known, width, level = parents, -(-width // arity), level + 1


def expand_proofs(
    known: Mapping[int, str],
    fetched: Mapping[Coordinate, str],
    width: int,
    arity: int,
    level: int = 0,
) -> tuple[str, dict[int, Proof]]:
    """Return the root digest and a proof for each ``known`` node, given the digests of the ``missing_nodes``."""
    if width == 1:
        return known[0], {0: []}
    child_digests = {
        parent: [
            known.get(child) or fetched[level, child]
            for child in _children(parent, width, arity)
        ]
        for parent in {position // arity for position in known}
    }
    parent_digests = {
        parent: hashlib.sha256("".join(digests).encode()).hexdigest()
        for parent, digests in child_digests.items()
    }
    root, parent_proofs = expand_proofs(
        parent_digests, fetched, -(-width // arity), arity, level + 1
    )
    proofs = {}
    for position in known:
        parent, index = divmod(position, arity)
        proofs[position] = [
            (
                "".join(child_digests[parent][:index]),
                "".join(child_digests[parent][index + 1 :]),
            ),
            *parent_proofs[parent],
        ]
    return root, proofs


def _children(parent: int, width: int, arity: int) -> range:
    return range(parent * arity, min((parent + 1) * arity, width))
