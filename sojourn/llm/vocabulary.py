"""Load byte-level BPE tokenizers, split texts into chunks, and cache results per distinct chunk."""

import json
import re
from collections.abc import Callable, Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from sojourn.llm.tasks import binaries_of, flatten_to_bytes

# Per-worker memory budget for cached chunks and their results.
CACHE_BYTES = 48 * 1024**2
_MAX_CACHE_PARTS = 256

# Each sub-batch requires a full scan of the cache, so these sub-batches are larger than usual.
CACHE_SUB_BATCH_BYTES = 2 * 1024**2

_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")

# Covers every type of chunk boundary.
_PROBE_TEXT = "It's 3.14, or so.\n\n  Two  words!? e.g.\r\n(x:y); end. "

_LATIN_LETTERS = [chr(code) for code in range(0x180) if chr(code).isalpha()]
_NEVER_MATCH_PATTERN = "(?!)"


def _table(size: int, members: object) -> np.ndarray:
    return np.isin(np.arange(size), list(members))


_WHITESPACE_BYTES = [
    chr(code).encode() for code in range(0x3001) if chr(code).isspace()
]
_IS_BREAK = _table(256, b" \n")
_IS_PUNCTUATION = _table(256, b".,;:!?")
_IS_ALPHANUMERIC = _table(256, (byte for byte in range(128) if chr(byte).isalnum()))
_IS_WHITESPACE = _table(
    256, (space[0] for space in _WHITESPACE_BYTES if len(space) == 1)
)
_ENDS_MULTIBYTE_WHITESPACE = _table(
    65536, (int.from_bytes(space[-2:]) for space in _WHITESPACE_BYTES if space[1:])
)


def split_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts where no token can cross: before whitespace, and between a word and punctuation.

    A boundary does not depend on any later bytes, so it is also valid in every prefix of the text.

    Returns:
        A flat array of all chunks in order, and each text's offset into that array.
    """
    data, offsets = flatten_to_bytes(texts)
    candidates = np.flatnonzero((_IS_BREAK | _IS_PUNCTUATION).take(data[1:])) + 1
    previous_bytes = data[candidates - 1]
    after_whitespace = (
        _IS_WHITESPACE[previous_bytes]
        | _ENDS_MULTIBYTE_WHITESPACE[
            data[candidates - 2].astype(int) << 8 | previous_bytes
        ]
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = np.where(
        _IS_BREAK[data[candidates]], ~after_whitespace, _IS_ALPHANUMERIC[previous_bytes]
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return binaries_of(boundaries, data), np.searchsorted(boundaries, offsets)


class ChunkCache:
    """Maps texts to numeric arrays chunk by chunk, using a cache limited to ``max_bytes``."""

    def __init__(self, kind: str, max_bytes: int = CACHE_BYTES):
        self._kind = np.dtype(kind)
        self._max_bytes = max_bytes
        self._known = pa.schema(
            {"chunk": pa.binary(), "answer": pa.binary()}
        ).empty_table()

    def apply(
        self, texts: pa.Array, compute: Callable[[list[str]], Iterable[bytes]]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated values of all chunks, and each text's offset into them.

        ``compute`` receives the uncached chunks and returns the packed values for each.
        """
        chunks, text_offsets = split_chunks(texts)
        encoded = chunks.cast(pa.binary()).dictionary_encode()
        data, byte_offsets = flatten_to_bytes(
            self._answers(encoded.dictionary, compute).take(encoded.indices)
        )
        return data.view(self._kind), byte_offsets[text_offsets] // self._kind.itemsize

    def _answers(self, unique_chunks: pa.Array, compute: Callable) -> pa.Array:
        match_indices = pc.index_in(self._known["chunk"], value_set=unique_chunks)
        cached = self._known["answer"].filter(match_indices.is_valid())
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(unique_chunks)), hit_indices)
        new_chunks = unique_chunks.take(miss_indices)
        strings = new_chunks.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        computed = pa.array(compute(strings), pa.binary())

        new_entries = pa.table({"chunk": new_chunks, "answer": computed})
        self._known = pa.concat_tables([self._known, new_entries])
        while self._known.nbytes > self._max_bytes:
            # Evict the newer half, because frequent chunks tend to be cached early.
            self._known = self._known[: len(self._known) // 2]
        if self._known["chunk"].num_chunks > _MAX_CACHE_PARTS:
            self._known = self._known.combine_chunks()
        results = pa.concat_arrays([*cached.chunks, computed])
        return results.take(np.argsort(np.append(hit_indices, miss_indices)))


class WordSplitter:
    """Runs a tokenizer's preprocessing: special token matching, normaliser and pre-tokenizer.

    Attributes:
        special_ids: Maps special token strings, which always encode as one token, to their ids.
        special: Regex that matches special tokens, preferring the longest.
    """

    def __init__(self, tokenizer: Tokenizer):
        added_tokens = tokenizer.get_added_tokens_decoder()
        self.special_ids = {
            token.content: token_id for token_id, token in added_tokens.items()
        }
        alternatives = "|".join(
            map(re.escape, sorted(self.special_ids, key=len, reverse=True))
        )
        self.special = re.compile(f"({alternatives or _NEVER_MATCH_PATTERN})")
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer

        # Fast path: most chunks are one Latin-script word, which can be mapped without the library.
        words_by_letter = {letter: self._split(letter) for letter in _LATIN_LETTERS}
        char_map = {
            letter: words[0]
            for letter, words in words_by_letter.items()
            if len(words) == 1
        }
        letters = "".join(char_map)
        self._spelling = str.maketrans(char_map | {" ": "".join(self._split(" "))})
        use_fast_path = self._split(f" {letters}") == [
            f" {letters}".translate(self._spelling)
        ]
        use_fast_path = use_fast_path and not any(
            special.strip().isalpha() for special in self.special_ids
        )
        self._plain = re.compile(
            f" ?[{letters}]+" if use_fast_path else _NEVER_MATCH_PATTERN
        )

    def words(self, text: str) -> list[str | int]:
        """Split text into normalised byte-level words, returning special tokens as their ids."""
        if self._plain.fullmatch(text):
            return [text.translate(self._spelling)]
        words = []
        for index, part in enumerate(self.special.split(text)):
            words += [self.special_ids[part]] if index % 2 else self._split(part)
        return words

    def _split(self, text: str) -> list[str]:
        text = (
            text if self._normalizer is None else self._normalizer.normalize_str(text)
        )
        return [word for word, _ in self._pre_tokenizer.pre_tokenize_str(text)]


class Vocabulary:
    """A byte-level BPE tokenizer in the JSON format of the ``tokenizers`` library.

    The file is read on the driver, so the executors do not need a copy.

    Attributes:
        definition: The parsed tokenizer JSON.
        tokenizer: The underlying ``Tokenizer``, with truncation and padding disabled.
        splitter: The tokenizer's preprocessing stages.
        id_type: The smallest ``array`` and NumPy type code that fits every token id.

    Raises:
        ValueError: If the tokenizer is not plain byte-level BPE, or has tokens that span chunks.
    """

    def __init__(self, path: str):
        self.definition = json.loads(Path(path).read_text(encoding="utf-8"))
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.splitter = WordSplitter(self.tokenizer)
        self.id_type = "H" if max(self.tokenizer.get_vocab().values()) < 2**16 else "I"
        if not self._is_supported():
            raise ValueError(
                f"{path} is not a plain byte-level BPE tokenizer that splits words"
            )

    def _is_supported(self) -> bool:
        model = self.definition["model"]
        added_tokens = self.definition["added_tokens"]
        if (
            model["type"] != "BPE"
            or not set(ByteLevel.alphabet()) <= model["vocab"].keys()
        ):
            return False
        if any(map(model.get, _UNSUPPORTED_OPTIONS)):
            return False
        if any(
            token[option]
            for token in added_tokens
            for option in _UNSUPPORTED_TOKEN_OPTIONS
        ):
            return False
        probe = _PROBE_TEXT + " ".join(self.splitter.special_ids)
        chunks = [
            chunk.decode() for chunk in split_chunks(pa.array([probe]))[0].to_pylist()
        ]
        full_text_ids, *ids_per_chunk = (
            self.tokenizer.encode(text, add_special_tokens=False).ids
            for text in [probe, *chunks]
        )
        return full_text_ids == sum(ids_per_chunk, [])
