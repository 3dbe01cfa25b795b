"""Canonical, length-limited Huffman codes over token ids, on numpy arrays.

A code is fully described by one length per id: codes of equal length are consecutive
numbers in id order. Blocks are packed bit by bit, and the bit offset of every
``CHECKPOINT``-th id is kept, so that a block is decoded at all checkpoints at once with
one table look-up per id.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

CHECKPOINT = 256


def code_lengths(counts: np.ndarray, longest: int) -> np.ndarray:
    """The optimal code length of each id for its count, none over ``longest`` bits.

    Ids that never occur get length 0. The lengths come from package merging: at every
    bit level the ids and the pairs of the level below are sorted by weight, and the
    cheapest of them are taken, each id taken adding one bit.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), dtype=np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 2 ** longest:
        raise ValueError(f"{len(used)} ids do not fit codes of {longest} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    weights = counts[order].astype(np.float64)
    packages, levels = np.zeros(0), []
    for _ in range(longest):
        merged = np.concatenate([weights, packages])
        rank = np.argsort(merged, kind="stable")
        levels.append(rank < len(weights))
        merged = merged[rank]
        even = len(merged) // 2 * 2
        packages = merged[0:even:2] + merged[1:even:2]
    take = 2 * len(used) - 2
    for is_id in reversed(levels):
        ids = int(is_id[:take].sum())
        lengths[order[:ids]] += 1
        take = 2 * (take - ids)
    return lengths


@dataclass
class Code:
    """A canonical code: per id its length and bits, and the decoding table, which gives
    for the next ``longest`` bits the id they start with."""

    lengths: np.ndarray
    bits: np.ndarray
    longest: int
    table: np.ndarray

    @classmethod
    def of(cls, lengths: np.ndarray) -> Code:
        used = np.flatnonzero(lengths)
        order = used[np.argsort(lengths[used], kind="stable")]
        longest = int(lengths.max(initial=1))
        spans = 1 << (longest - lengths[order].astype(np.int64))
        starts = np.cumsum(spans) - spans
        bits = np.zeros(len(lengths), dtype=np.uint64)
        bits[order] = starts >> (longest - lengths[order].astype(np.int64))
        table = np.zeros(1 << longest, dtype=np.int32)
        table[:spans.sum()] = np.repeat(order, spans)
        return cls(lengths.astype(np.int64), bits, longest, table)

    def pack(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bits of ``ids`` and the bit offset of every ``CHECKPOINT``-th of them."""
        lengths = self.lengths[ids]
        offsets = np.cumsum(lengths) - lengths
        words = np.zeros(int(lengths.sum()) // 32 + 3, dtype=np.uint64)
        if len(ids):
            wide = self.bits[ids] << (64 - (offsets & 31) - lengths).astype(np.uint64)
            at = offsets >> 5
            firsts = np.flatnonzero(np.diff(at, prepend=-1))
            words[at[firsts]] += np.add.reduceat(wide >> np.uint64(32), firsts)
            words[at[firsts] + 1] += np.add.reduceat(wide & np.uint64(0xFFFFFFFF), firsts)
        return words.astype(">u4").tobytes(), offsets[::CHECKPOINT].astype(np.int32)

    def unpack(self, packed: bytes, checkpoints: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` ids of a block. All checkpoints advance by one id per step."""
        words = np.frombuffer(packed, dtype=">u4").astype(np.uint64)
        pairs = words[:-1] << np.uint64(32) | words[1:]
        out = np.zeros((len(checkpoints), CHECKPOINT), dtype=np.int32)
        at, last = checkpoints.astype(np.int64), len(pairs) - 1
        shift = 64 - self.longest
        for step in range(min(n, CHECKPOINT)):
            at = np.minimum(at, last << 5)  # past the end of the last, shorter stretch
            window = pairs[at >> 5] << (at & 31).astype(np.uint64)
            ids = self.table[(window >> np.uint64(shift)).astype(np.int64)]
            out[:, step] = ids
            at += self.lengths[ids]
        return out.reshape(-1)[:n]
