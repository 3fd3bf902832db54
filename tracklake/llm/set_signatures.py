"""Exact blocking of sets by Jaccard similarity.

Shingle hashes are 64-bit values that look random, so their leading bits form
a binary tree over all shingles.  If two sets are at least ``percent`` similar,
then at every node at least one child is also that similar: the children's
differences and unions add up to the node's.  Following such children down ends
at a node where the union is so small that one difference would already be too
much, so both sets hold exactly the same few shingles there.  A set therefore
emits one signature for each node where it could meet a partner in this way,
and two similar sets always share a signature.
"""

from __future__ import annotations

import numpy as np

from tracklake.llm.shingles import mixed

SKETCH_BITS = 7


def signatures(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of each sorted set: (index of the set, signature), by index."""
    largest = 99 // (100 - percent)  # unions up to this size allow no difference
    parent = -(-percent * (largest + 1) // 100)  # least size of a set where the union is larger
    lengths = np.fromiter(map(len, sets), np.int64, len(sets))
    owner = np.repeat(np.arange(len(sets)), lengths)
    values = np.concatenate(sets) if len(sets) else np.empty(0, np.uint64)
    content = mixed(values)
    owners, found = [], []
    for depth in range(65):
        if not len(values):
            break
        node = values >> np.uint64(64 - depth) if depth else np.zeros(len(values), np.uint64)
        first = np.flatnonzero(np.r_[True, (node[1:] != node[:-1]) | (owner[1:] != owner[:-1])])
        size = np.diff(np.r_[first, len(values)])
        small = size <= largest
        total = np.add.reduceat(content, first)
        owners.append(owner[first[small]])
        found.append(mixed(total[small] ^ np.uint64(depth)))
        deeper = np.repeat(size >= parent, size)
        values, owner, content = values[deeper], owner[deeper], content[deeper]
    if not owners:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    owner, signature = np.concatenate(owners), np.concatenate(found)
    order = np.argsort(owner, kind="stable")
    return owner[order], signature[order]


def sketch(values: np.ndarray) -> np.ndarray:
    """How many of a set's shingles fall below each node of the tree's seventh level.

    The sum of differences of two sketches is a lower bound of the number of
    shingles that only one of the two sets has.  It stays one where counts end
    at 127, the largest that a byte holds.
    """
    counts = np.bincount((values >> np.uint64(64 - SKETCH_BITS)).astype(np.int64), minlength=1 << SKETCH_BITS)
    return np.minimum(counts, 127).astype(np.int8)
