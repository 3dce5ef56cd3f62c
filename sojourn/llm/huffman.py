"""Canonical length-limited Huffman codes with vectorised encoding and decoding."""

from functools import cached_property

import numpy as np

from sojourn.llm.tasks import lengths_to_offsets, run_bounds

# Bounds the decoding table, which has 2**n entries when the longest code has n bits.
MAX_CODE_BITS = 24


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths up to ``max_bits`` using package-merge. Unused symbols get 0.

    See Larmore and Hirschberg, "A fast algorithm for optimal length-limited Huffman codes" (1990).
    """
    symbols = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(symbols) > 2**max_bits:
        raise ValueError(
            f"{len(symbols)} symbols cannot have codes of up to {max_bits} bits"
        )
    symbols = symbols[np.argsort(counts[symbols], kind="stable")]
    lengths = np.zeros(len(counts), np.uint8)
    if len(symbols) < 2:
        lengths[symbols] = 1
        return lengths

    leaves = counts[symbols]
    packages = counts[:0]
    levels = []
    for _ in range(max_bits):
        weights = np.concatenate([leaves, packages])
        order = np.argsort(weights, kind="stable")
        levels.append(order < len(leaves))
        packages = weights[order[:-1:2]] + weights[order[1::2]]
    n_selected = 2 * len(leaves) - 2
    for is_leaf in reversed(levels):
        n_leaves = np.count_nonzero(is_leaf[:n_selected])
        lengths[symbols[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


class HuffmanCode:
    """A canonical Huffman code built from code lengths, with codes ordered by length, then symbol.

    Bits are stored most significant first, padded with zeros to a multiple of 32.
    """

    def __init__(self, lengths: np.ndarray):
        self._lengths = np.asarray(lengths, np.uint8)
        self._width = int(self._lengths.max(initial=1))
        sorted_symbols = np.argsort(self._lengths, kind="stable")
        self._symbols = sorted_symbols[self._lengths[sorted_symbols] > 0]
        self._n_entries = 1 << (
            self._width - self._lengths[self._symbols].astype(np.int64)
        )

    def pack(self, symbols: np.ndarray, block_size: int) -> tuple[bytes, np.ndarray]:
        """Encode a non-empty array of symbols.

        Returns:
            The packed bytes and the bit offset of each block of ``block_size`` symbols.
        """
        bit_offsets = lengths_to_offsets(self._lengths.take(symbols))[:-1]
        shifted = self._codes.take(symbols) >> (bit_offsets & 31).view(np.uint64)
        # At least one code starts in every word but the last, and may overflow into the next word.
        word_pairs = np.bitwise_or.reduceat(shifted, run_bounds(bit_offsets >> 5)[:-1])
        words = np.append(word_pairs >> 32, np.uint64(0))
        words[1:] |= word_pairs & 0xFFFFFFFF
        return words.astype(">u4").tobytes(), bit_offsets[::block_size]

    def unpack(
        self, bits: bytes, block_offsets: np.ndarray, block_size: int
    ) -> np.ndarray:
        """Decode ``block_size`` symbols from each bit offset, vectorised across blocks.

        Output past the last encoded symbol is undefined and must be truncated by the caller.
        """
        words = np.frombuffer(bits + bytes(4), ">u4").astype(np.uint64)
        word_pairs = words[:-1] << 32 | words[1:]
        bit_offsets = np.array(block_offsets, np.int64)
        entries = np.empty((block_size, len(bit_offsets)), np.uint32)
        for step_entries in entries:
            lookahead = word_pairs.take(bit_offsets >> 5, mode="clip") << (
                bit_offsets & 31
            ).view(np.uint64)
            step_entries[:] = self._table.take(
                (lookahead >> (64 - self._width)).view(np.int64)
            )
            bit_offsets += step_entries & 31
        return (entries >> 5).T.ravel()

    @cached_property
    def _codes(self) -> np.ndarray:
        """Each symbol's code, left-aligned in a 64-bit integer."""
        codes = np.zeros(len(self._lengths), np.uint64)
        codes[self._symbols] = lengths_to_offsets(self._n_entries)[:-1]
        return codes << (64 - self._width)

    @cached_property
    def _table(self) -> np.ndarray:
        """Decoding table mapping each bit pattern to its first symbol, as ``symbol << 5 | length``."""
        entries = self._symbols << 5 | self._lengths[self._symbols]
        return np.repeat(entries.astype(np.uint32), self._n_entries)
