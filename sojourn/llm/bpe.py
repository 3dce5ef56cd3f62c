"""BPE encoding and decoding with a tokenization automaton; see ``automaton``.

Both are map-only operations with no shuffle. The ``tokenizers`` library is used only to normalise
the text and split it into words; the results match those of its ``encode`` and ``decode``.
"""

from array import array
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from sojourn.llm.automaton import MergeAutomaton
from sojourn.llm.tables import select_texts
from sojourn.llm.tasks import (
    Columns,
    rebatch_by_size,
    lists_of,
    map_batches,
    lengths_to_offsets,
)
from sojourn.llm.vocabulary import CACHE_BYTES, ChunkCache, Vocabulary


def _byte_values() -> dict[str, int]:
    """Map each byte-level character to its code point if below 256, else the next unused byte."""
    alphabet = sorted(ByteLevel.alphabet())
    unused_bytes = (byte for byte in range(256) if chr(byte) not in alphabet)
    return {
        char: ord(char) if ord(char) < 256 else next(unused_bytes) for char in alphabet
    }


def token_labels(vocab: dict[str, int], as_bytes: bool) -> pa.Array:
    """Return labels by token id, null if unused; ``as_bytes`` reverses the byte-level encoding."""
    char_to_byte = _byte_values()
    labels = [None] * (max(vocab.values()) + 1)
    for token, token_id in vocab.items():
        use_raw_bytes = as_bytes and all(char in char_to_byte for char in token)
        labels[token_id] = (
            bytes(map(char_to_byte.get, token)) if use_raw_bytes else token.encode()
        )
    return pa.array(labels, pa.binary())


class Codec:
    """A compiled tokenizer that encodes and decodes batches.

    Its cache is smaller than usual, as it shares worker memory with the automaton and decoded text.
    """

    def __init__(self, vocabulary: Vocabulary, memo_bytes: int = CACHE_BYTES // 2):
        decoder = (vocabulary.definition["decoder"] or {}).get("type")
        if decoder not in (None, "ByteLevel"):
            raise ValueError(f"the {decoder} decoder is not supported")
        self._splitter = vocabulary.splitter
        self._automaton = MergeAutomaton(vocabulary.definition["model"])
        self._labels = token_labels(
            vocabulary.tokenizer.get_vocab(), as_bytes=bool(decoder)
        )
        self._separator = b"" if decoder else b" "
        self._id_type = vocabulary.id_type
        self._memo = ChunkCache(self._id_type, memo_bytes)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        ids, offsets = self._memo.apply(texts, partial(map, self._encode_chunk))
        return lists_of(offsets, ids.astype(np.int32))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode ids by concatenating token bytes, or join tokens with spaces if no decoder."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        labels = self._labels.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._labels)))
        )
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        if labels.null_count:
            offsets = lengths_to_offsets(np.asarray(labels.is_valid()))[offsets]
        joined = pc.binary_join(lists_of(offsets, labels.drop_null()), self._separator)
        return pa.array(
            [data.decode(errors="replace") for data in joined.to_pylist()], pa.string()
        )

    def _encode_chunk(self, chunk: str) -> bytes:
        ids = array(self._id_type)
        for word in self._splitter.words(chunk):
            ids.extend(
                [word] if isinstance(word, int) else self._automaton.encode(word)
            )
        return ids.tobytes()


def _broadcast_codec(df: DataFrame, tokenizer_path: str) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(Codec(Vocabulary(tokenizer_path)))


def encode(
    docs: DataFrame, tokenizer_path: str, *, and_decode: bool = False
) -> DataFrame:
    """Encode full texts without adding special tokens, truncating or padding.

    Null or empty text produces no ids. A special token's string in the text encodes as that token.
    Rows are independent, so null and duplicate document ids pass through; other columns are
    ignored. Long texts are never split: one task encodes each text, and its ids must fit in a row.

    Args:
        docs: DataFrame with ``doc_id`` and ``text``.
        tokenizer_path: Path to a byte-level BPE file in the ``tokenizers`` library format.
        and_decode: Whether to add ``decoded``, the text that a model would see, in the same pass.

    Returns:
        A DataFrame with ``doc_id`` and ``ids`` for each input row.
    """
    codec = _broadcast_codec(docs, tokenizer_path)

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        ids = codec.value.encode(batch["text"])
        decoded = codec.value.decode(ids) if and_decode else None
        return {"doc_id": batch["doc_id"], "ids": ids, "decoded": decoded}

    schema = "doc_id long, ids array<int>" + (", decoded string" if and_decode else "")
    return map_batches(select_texts(docs), encode_batch, schema, rebatch_by_size())


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``ids`` to text and return ``doc_id`` and ``decoded``, keeping special tokens.

    Null and unknown ids are skipped, a null list decodes to an empty string, and invalid UTF-8
    becomes the Unicode replacement character.
    """
    codec = _broadcast_codec(encoded, tokenizer_path)

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        return {"doc_id": batch["doc_id"], "decoded": codec.value.decode(batch["ids"])}

    input_df = encoded.select(
        F.col("doc_id").cast("long"), F.col("ids").cast("array<int>")
    )
    return map_batches(input_df, decode_batch, "doc_id long, decoded string")
