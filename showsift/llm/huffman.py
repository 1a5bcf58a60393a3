"""Length-limited canonical Huffman coding with independently decodable blocks."""

from __future__ import annotations

from functools import cached_property

import numpy as np

from showsift.llm.arrays import sizes_to_offsets

# A code plus its bit offset within the first byte (up to 7) must fit in 32 bits.
MAX_CODE_BITS = 25


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_bits`` using package-merge (Larmore and Hirschberg, 1990).

    Ids with a zero count get length 0, meaning no code. Ties are broken by id.
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 2**max_bits:
        raise ValueError(
            f"max_bits must be at most {MAX_CODE_BITS} and leave room for {len(used_ids)} ids: {max_bits}"
        )
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    levels, packages = [], np.empty(0, np.int64)
    for _ in range(max_bits):
        weights = np.concatenate([counts[used_ids], packages])
        order = np.argsort(weights, kind="stable")
        levels.append(order < len(used_ids))
        packages = weights[order][: len(order) // 2 * 2].reshape(-1, 2).sum(axis=1)
    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(2 * len(used_ids) - 2, 1)
    for is_leaf in reversed(levels):
        n_leaves = int(is_leaf[:n_selected].sum())
        lengths[used_ids[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


class HuffmanCode:
    """Canonical Huffman code built from per-id code lengths. Codes are assigned in order of length, then id."""

    def __init__(self, lengths: np.ndarray):
        self._lengths = lengths.astype(np.uint8)
        self._longest = int(lengths.max(initial=1))
        self._ids = np.argsort(lengths, kind="stable")[np.count_nonzero(lengths == 0) :]
        # Each code covers every maximum-length bit pattern that has it as a prefix.
        self._patterns = 1 << (self._longest - lengths[self._ids].astype(np.int64))
        self._codes = np.zeros(len(lengths), np.uint64)
        self._codes[self._ids] = sizes_to_offsets(self._patterns)[:-1].astype(
            np.uint64
        ) << np.uint64(64 - self._longest)

    def encode(self, ids: np.ndarray, block_ids: int) -> tuple[bytes, np.ndarray]:
        """Encode non-empty ``ids`` MSB first. Return the bytes and the bit offset of each block of ``block_ids`` ids."""
        bit_offsets = sizes_to_offsets(self._lengths[ids])[:-1]
        # A code may straddle two 32-bit words. At least one code starts in every word.
        aligned_codes = self._codes[ids]
        shifts = bit_offsets.astype(np.uint8) & 31
        aligned_codes >>= shifts
        spans = np.bitwise_or.reduceat(
            aligned_codes, np.flatnonzero(np.append(True, shifts[1:] < shifts[:-1]))
        )
        words = np.append(spans >> 32, np.uint64(0))
        words[1:] |= spans & 0xFFFFFFFF
        return words.astype(">u4").tobytes(), bit_offsets[::block_ids].copy()

    def decode(
        self, bits: bytes, checkpoints: np.ndarray, block_ids: int
    ) -> np.ndarray:
        """Decode ``block_ids`` ids per checkpoint, vectorized across blocks. Output past the last id is undefined."""
        ids, lengths = self._tables
        windows = np.ndarray(len(bits), ">u4", bits + bytes(3), strides=1).astype(
            np.uint32
        )
        decoded = np.empty((block_ids, len(checkpoints)), np.uint32)
        bit_offsets = checkpoints.astype(np.int64)
        for step_ids in decoded:
            patterns = windows.take(bit_offsets >> 3, mode="clip") >> (
                32 - self._longest - (bit_offsets & 7)
            ) & (len(ids) - 1)
            step_ids[:] = ids.take(patterns)
            bit_offsets += lengths.take(patterns)
        return decoded.T.ravel()

    @cached_property
    def _tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Lookup tables mapping each bit pattern to the id and length of its leading code."""
        ids = np.resize(np.repeat(self._ids, self._patterns), 2**self._longest)
        return ids.astype(np.uint32), self._lengths[ids]
