"""Vectorised word segmentation and hashing for batches of texts."""

import sys
from collections.abc import Sequence
from functools import cache, lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex

from sojourn.llm.tasks import SUB_BATCH_BYTES, expand_ranges, lengths_to_offsets

# Longer runs of letters, as in scripts written without spaces, are split into multiple words.
MAX_WORD_LENGTH = 32

_HASH_BASE = 0x9E3779B97F4A7C15
_SPACE = np.uint32(ord(" "))
_POWERS_STEP = SUB_BATCH_BYTES * 5 // 4


@cache
def character_class(pattern: str) -> np.ndarray:
    """Return a boolean lookup table, indexed by code point, for a regex class like ``\\p{L}``."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    is_member = np.zeros(len(code_points), bool)
    for match in regex.finditer(
        f"{pattern}+", code_points.tobytes().decode("utf-32-le", "surrogatepass")
    ):
        is_member[match.start() : match.end()] = True
    return is_member


@lru_cache(maxsize=2)
def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


class RangeHasher:
    """Computes the polynomial hash of any range of code points from precomputed prefix sums."""

    def __init__(self, code_points: np.ndarray):
        n_powers = (len(code_points) // _POWERS_STEP + 1) * _POWERS_STEP
        self._sums = np.zeros(len(code_points) + 1, np.uint64)
        np.cumsum(
            code_points * _powers(_HASH_BASE, n_powers)[: len(code_points)],
            out=self._sums[1:],
        )
        self._inverses = _powers(pow(_HASH_BASE, -1, 2**64), n_powers)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return ((self._sums[ends] - self._sums[starts]) * self._inverses[starts]).view(
            np.int64
        )


def hash_strings(strings: Sequence[str]) -> np.ndarray:
    """Hash each string, matching the result of ``Words.hash`` for a range with the same content."""
    offsets = lengths_to_offsets([len(string) for string in strings])
    return RangeHasher(_code_points("".join(strings)))(offsets[:-1], offsets[1:])


def combine_hashes(hashes: np.ndarray, other: np.ndarray | int) -> np.ndarray:
    """Combine ``hashes`` and ``other`` element-wise into one hash per pair."""
    mixed = hashes.view(np.uint64) * np.uint64(_HASH_BASE)
    return (mixed ^ mixed >> 29).view(np.int64) + other


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of one occurrence of each distinct value, and the inverse indices."""
    inverse, uniques = pd.factorize(values)
    unique_indices = np.empty(len(uniques), np.int64)
    unique_indices[inverse] = np.arange(len(values))
    return unique_indices, inverse


class Words:
    """The lowercased words (runs of Unicode letters and marks) in a batch of concatenated texts.

    Attributes:
        text: The concatenated texts, with a space before and after each.
        origins: Start offset of each input text in ``text``.
        starts: Start offset of each word.
        ends: Exclusive end offset of each word.
        rows: Index of the input text that each word belongs to.
        hash: Hashes ranges of ``text``, treating every non-word character as a space.
    """

    def __init__(self, texts: pa.Array):
        lowercased = pc.utf8_lower(texts).to_pylist()
        self.text = " ".join(["", *lowercased, ""])
        self.origins = (
            lengths_to_offsets([len(text) + 1 for text in lowercased])[:-1] + 1
        )
        self._codes = _code_points(self.text)
        in_word = character_class(r"[\p{L}\p{M}]").take(self._codes)
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts, ends = boundaries[::2], boundaries[1::2]
        segment_indices, run_indices = expand_ranges(
            np.zeros_like(starts), (ends - starts - 1) // MAX_WORD_LENGTH + 1
        )
        self.starts = starts[run_indices] + segment_indices * MAX_WORD_LENGTH
        self.ends = np.minimum(ends[run_indices], self.starts + MAX_WORD_LENGTH)
        self.rows = np.searchsorted(self.origins, self.starts, "right") - 1
        self.hash = RangeHasher(np.where(in_word, self._codes, _SPACE))

    def has_letter(self) -> np.ndarray:
        """Return a mask of the texts that contain at least one letter."""
        return np.logical_or.reduceat(
            character_class(r"\p{L}").take(self._codes), self.origins
        )
