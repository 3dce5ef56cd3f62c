"""Encode texts with two tokenizers and align their token boundaries."""

import hashlib
import json
from array import array
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sojourn.llm.bpe import token_labels
from sojourn.llm.tasks import lists_of, lengths_to_offsets
from sojourn.llm.vocabulary import ChunkCache, Vocabulary, WordSplitter, split_chunks

_SPACE_MARK = "▁"

# SentencePiece prepends a space to every input. The sentinel separates that space from the chunk.
_SENTINEL = "\n"


class Tokens(NamedTuple):
    """One tokenizer's output for a batch of texts, as flat arrays.

    Attributes:
        ids: The token ids.
        closes: Whether each token ends an alignment group, meaning that a token from the other
            tokenizer ends at the same byte.
        offsets: Start offset of each text's tokens, followed by the total token count.
    """

    ids: np.ndarray
    closes: np.ndarray
    offsets: np.ndarray


def _get_piece_bytes(model: SentencePieceProcessor) -> pa.Array:
    """Return the decoded bytes of each piece in the SentencePiece vocabulary."""
    pieces = enumerate(map(model.id_to_piece, range(model.get_piece_size())))
    return pa.array(
        (
            bytes.fromhex(piece[3:5])
            if model.is_byte(piece_id)
            else piece.replace(_SPACE_MARK, " ").encode()
        )
        for piece_id, piece in pieces
    )


class TokenizerPair:
    """Aligns a byte-level BPE tokenizer (A) with a SentencePiece tokenizer (B).

    Both encode each text with a leading space. No special tokens are added, and any in the input
    are treated as plain text. The tokenizer files are read on the driver. Tokens never cross chunk
    boundaries, so each distinct chunk is encoded only once.

    Attributes:
        n_ids: Exclusive upper bound on the token ids of both tokenizers.
        id_type: The smallest NumPy type code that fits those ids.

    Raises:
        ValueError: If either tokenizer has tokens that span words, or B modifies whitespace.
    """

    def __init__(self, bpe_path: str, sentencepiece_path: str):
        self._a = Tokenizer.from_str(
            json.dumps(Vocabulary(bpe_path).definition | {"added_tokens": []})
        )
        self._b = SentencePieceProcessor(model_file=sentencepiece_path)
        self._splitter = WordSplitter(self._a)
        self._labels = token_labels(
            self._a.get_vocab(), as_bytes=True
        ), _get_piece_bytes(self._b)
        self._memo = ChunkCache("i")
        self.n_ids = max(map(len, self._labels))
        self.id_type = "H" if self.n_ids <= 2**16 else "I"
        if not self._can_chunk_b():
            raise ValueError(
                f"{sentencepiece_path} must keep white space as it is and split pieces at it"
            )

    def digest(self) -> str:
        """Return a SHA-256 fingerprint of both tokenizers, independent of their file paths."""
        definitions = self._a.to_str().encode() + self._b.serialized_model_proto()
        return hashlib.sha256(definitions).hexdigest()

    def align(self, texts: pa.Array) -> tuple[Tokens, Tokens]:
        """Return the tokens of A and B. Texts that are empty or fail either round trip get none."""
        prefixed_texts = pc.binary_join_element_wise(b" ", texts.cast(pa.binary()), b"")
        signed_ids, offsets = self._memo.apply(prefixed_texts, self._encode)
        ids, masks = np.maximum(signed_ids, ~signed_ids), (
            signed_ids >= 0,
            signed_ids < 0,
        )

        is_valid = pc.binary_length(texts).to_numpy() > 0
        for labels, mask in zip(self._labels, masks):
            decoded = pc.binary_join(
                lists_of(lengths_to_offsets(mask)[offsets], labels.take(ids[mask])), b""
            )
            is_valid &= np.asarray(pc.equal(decoded, prefixed_texts))
        masks = [mask & np.repeat(is_valid, np.diff(offsets)) for mask in masks]

        end_offsets = [
            np.cumsum(pc.binary_length(labels).to_numpy()[ids[mask]])
            for labels, mask in zip(self._labels, masks)
        ]
        return tuple(
            Tokens(
                ids[mask].astype(self.id_type),
                np.isin(ends, other_ends, kind="table"),
                lengths_to_offsets(mask)[offsets],
            )
            for mask, ends, other_ends in zip(masks, end_offsets, reversed(end_offsets))
        )

    def _encode(self, chunks: list[str]) -> Iterator[bytes]:
        """Yield each chunk's packed ids: those of A, then the bitwise complements of those of B."""
        sentinel_ids, *encoded_chunks = self._b.encode(
            [_SENTINEL + chunk for chunk in ["", *chunks]], num_threads=1
        )
        tokenize = self._a.model.tokenize
        for chunk, b_ids in zip(chunks, encoded_chunks):
            a_ids = [
                token.id
                for word in self._splitter.words(chunk)
                for token in tokenize(word)
            ]
            yield array(
                "i", a_ids + [~piece_id for piece_id in b_ids[len(sentinel_ids) :]]
            ).tobytes()

    def _can_chunk_b(self) -> bool:
        labels = self._labels[1]
        probe = f"{_SENTINEL}  a "
        decoded = b"".join(labels.take(self._b.encode(probe)).to_pylist())
        merges_sentinel = any(
            _SENTINEL.encode() in label[:-1] for label in labels.to_pylist()
        )
        spans_chunks = len(split_chunks(labels)[0]) > len(labels)
        return decoded == f" {probe}".encode() and not (merges_sentinel or spans_chunks)
