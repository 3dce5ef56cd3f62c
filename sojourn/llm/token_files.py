"""Store a corpus as a single Huffman-coded stream of token ids, sorted by ascending ``doc_id``.

The output directory contains Parquet files, numbered in stream order, and ``_manifest.json``. Each
file is a *shard*, and each row is a *frame* of consecutive, complete documents:

* ``shard``, ``offset``, ``n_ids``: the frame's shard, token offset in that shard, and token count;
* ``doc_ids``, ``lengths``: the id and token count of each document;
* ``bits``: the token ids, encoded with a canonical Huffman code;
* ``checkpoints``: the bit offset of each block of ``block_size`` ids, where decoding can begin.

The manifest stores ``code_lengths`` (indexed by token id), ``block_size`` and ``shard_starts`` (the
stream offset of each shard). It is written last, so a missing manifest means an incomplete write.
Parquet is only the container format: it lets Spark commit the files safely on any file system and
skip frames when reading.
"""

from array import array
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sojourn.llm.huffman import HuffmanCode, compute_code_lengths
from sojourn.llm.tables import temporary_table, select_texts
from sojourn.llm.tasks import (
    Batches,
    Columns,
    binaries_of,
    rebatch_by_size,
    flatten_to_bytes,
    lists_of,
    map_batches,
    map_arrow_batches,
    lengths_to_offsets,
)
from sojourn.llm.vocabulary import CACHE_SUB_BATCH_BYTES, ChunkCache, Vocabulary
from sojourn.sources import files

MANIFEST = "_manifest.json"
FRAME_SCHEMA = (
    "shard int, offset long, n_ids long, doc_ids array<long>, lengths array<long>, "
    "checkpoints array<long>, bits binary"
)


class _Tokenizer:
    """Tokenizes texts with ``tokenizers``, caching by chunk, and appends ``end_id`` to each."""

    def __init__(self, vocabulary: Vocabulary, end_id: int):
        self.id_type = vocabulary.id_type if end_id < 2**16 else "I"
        self._splitter = vocabulary.splitter
        self._model = vocabulary.tokenizer.model
        self._end_id = end_id
        self._memo = ChunkCache(self.id_type)

    def __call__(self, batch: pa.RecordBatch) -> Columns:
        ids, offsets = self._memo.apply(batch["text"], partial(map, self._encode_chunk))
        terminated_ids = np.insert(ids, offsets[1:], self._end_id)
        packed = binaries_of(offsets + np.arange(len(offsets)), terminated_ids)
        return {"doc_id": batch["doc_id"], "ids": packed}

    def _encode_chunk(self, chunk: str) -> bytes:
        """Encode a chunk by calling the pipeline stages directly, 3x faster than ``encode``."""
        ids = []
        for word in self._splitter.words(chunk):
            ids += (
                [word]
                if isinstance(word, int)
                else [t.id for t in self._model.tokenize(word)]
            )
        return array(self.id_type, ids).tobytes()


def _collect_dense_vector(df: DataFrame) -> np.ndarray:
    """Collect a small DataFrame of (index, value) rows into a dense vector, summing by index."""
    index_col, value_col = df.columns
    sums = dict(df.groupBy(index_col).agg(F.sum(value_col)).collect())
    return np.array(
        [sums.get(i, 0) for i in range(max(sums, default=-1) + 1)], np.int64
    )


def _count_token_ids(encoded_df: DataFrame, id_type: str) -> np.ndarray:
    """Count the occurrences of each token id across the corpus."""

    def count_batch(batch: pa.RecordBatch) -> Columns:
        counts = np.bincount(flatten_to_bytes(batch["ids"])[0].view(id_type))
        return {"id": np.flatnonzero(counts), "n": counts[counts > 0]}

    return _collect_dense_vector(
        map_batches(
            encoded_df.select("ids"),
            count_batch,
            "id int, n long",
            rebatch_by_size("ids"),
        )
    )


def _frames(
    sorted_df: DataFrame, id_type: str, code: HuffmanCode, block_size: int
) -> DataFrame:
    """Huffman-encode the token ids into frames, producing one shard per partition."""

    def encode_partition(batches: Batches) -> Iterator[Columns]:
        offset = 0
        for batch in rebatch_by_size("ids")(batches):
            data, byte_offsets = flatten_to_bytes(batch["ids"])
            ids = data.view(id_type)
            bits, checkpoints = code.pack(ids, block_size)
            yield {
                "shard": [TaskContext.get().partitionId()],
                "offset": [offset],
                "n_ids": [len(ids)],
                "doc_ids": [batch["doc_id"].to_pylist()],
                "lengths": [np.diff(byte_offsets) // ids.itemsize],
                "checkpoints": [checkpoints],
                "bits": [bits],
            }
            offset += len(ids)

    return map_arrow_batches(sorted_df, encode_partition, FRAME_SCHEMA)


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int,
    *,
    max_code_bits: int = 20,
    block_size: int = 512,
    shard_ids: int = 2**24,
) -> "TokenFiles":
    """Tokenize full texts and write the ids with one Huffman code built from corpus-wide counts.

    A null or empty text is stored as just ``end_id``. No rows are dropped: null document ids sort
    first, and rows with duplicate ids are adjacent, in a deterministic order. Other columns are
    ignored, and empty input produces an empty stream. Even a very long text is encoded by one task.

    Args:
        docs: DataFrame with ``doc_id`` and ``text`` columns.
        output_dir: Output directory, which must not already exist.
        tokenizer_path: Path to a byte-level BPE file in the ``tokenizers`` format.
        end_id: End-of-document token id, appended to each document.
        max_code_bits: Maximum code length, which determines the size of the decoding table.
        block_size: Number of token ids between checkpoints.
        shard_ids: Approximate number of token ids per file.
    """
    spark = docs.sparkSession
    tokenizer = _Tokenizer(Vocabulary(tokenizer_path), end_id)
    tokenizer_bc = spark.sparkContext.broadcast(tokenizer)
    tokenized_df = map_batches(
        select_texts(docs),
        lambda batch: tokenizer_bc.value(batch),
        "doc_id long, ids binary",
        rebatch_by_size("text", 2 * CACHE_SUB_BATCH_BYTES),
    )
    with temporary_table(tokenized_df) as encoded_df:
        counts = _count_token_ids(encoded_df, tokenizer.id_type)
        code_lengths = compute_code_lengths(counts, max_code_bits)
        sort_keys = ["doc_id", F.xxhash64("ids")]
        n_shards = int(counts.sum()) // shard_ids + 1
        sorted_df = encoded_df.repartitionByRange(
            n_shards, *sort_keys
        ).sortWithinPartitions(*sort_keys)
        frames_df = _frames(
            sorted_df, tokenizer.id_type, HuffmanCode(code_lengths), block_size
        )
        frames_df.write.parquet(output_dir, compression="none")
    shard_sizes = _collect_dense_vector(
        spark.read.schema(FRAME_SCHEMA).parquet(output_dir).select("shard", "n_ids")
    )
    manifest = {
        "code_lengths": code_lengths.tolist(),
        "block_size": block_size,
        "shard_starts": lengths_to_offsets(shard_sizes).tolist(),
    }
    files.write_json(spark, f"{output_dir}/{MANIFEST}", manifest)
    return TokenFiles(spark, output_dir)


class TokenFiles:
    """Reads a directory of token files.

    Raises:
        FileNotFoundError: If the manifest is missing, meaning the write did not complete.
    """

    def __init__(self, spark: SparkSession, path: str):
        manifest = files.read_json(spark, f"{path}/{MANIFEST}")
        if manifest is None:
            raise FileNotFoundError(f"no finished token files at {path}")
        self._frames = spark.read.schema(FRAME_SCHEMA).parquet(path)
        self._code = HuffmanCode(manifest["code_lengths"])
        self._block_size = manifest["block_size"]
        self._shard_starts = np.array(manifest["shard_starts"])

    @property
    def n_ids(self) -> int:
        """Total number of token ids in the stream."""
        return int(self._shard_starts[-1])

    def documents(self, *, packed: bool = False) -> DataFrame:
        """Return each document's ``doc_id``, stream offset ``start``, ``n_tokens`` and ``ids``.

        The end-of-document token is included. If ``packed`` is true, ``ids`` is a single binary
        value of little-endian unsigned 32-bit integers.
        """
        code = self._code
        block_size = self._block_size
        shard_starts = self._shard_starts
        build_ids_column, ids_sql_type = (
            (binaries_of, "binary") if packed else (lists_of, "array<int>")
        )

        def decode_frame(batch: pa.RecordBatch) -> Columns:
            (frame,) = batch.to_pylist()
            offsets = lengths_to_offsets(frame["lengths"])
            ids = code.unpack(frame["bits"], frame["checkpoints"], block_size)[
                : frame["n_ids"]
            ]
            return {
                "doc_id": frame["doc_ids"],
                "start": shard_starts[frame["shard"]] + frame["offset"] + offsets[:-1],
                "n_tokens": frame["lengths"],
                "ids": build_ids_column(offsets, ids.astype("<u4", copy=False)),
            }

        schema = f"doc_id long, start long, n_tokens long, ids {ids_sql_type}"
        return map_batches(
            self._frames, decode_frame, schema, rebatch_by_size("bits", 1)
        )

    def between(self, start: int, end: int) -> DataFrame:
        """Return the stream range ``[start, end)`` as rows of ``start`` and ``ids``.

        Only shards that overlap the range are read, and only overlapping blocks are decoded.
        """
        code = self._code
        block_size = self._block_size
        shard_starts = self._shard_starts

        def decode_range(batches: Batches) -> Iterator[Columns]:
            for batch in rebatch_by_size("bits", 1)(batches):
                (frame,) = batch.to_pylist()
                frame_start = shard_starts[frame["shard"]] + frame["offset"]
                low = max(start - frame_start, 0)
                high = min(end - frame_start, frame["n_ids"])
                if low < high:
                    block_offsets = frame["checkpoints"][
                        low // block_size : (high - 1) // block_size + 1
                    ]
                    ids = code.unpack(frame["bits"], block_offsets, block_size)[
                        low % block_size :
                    ]
                    yield {
                        "start": [frame_start + low],
                        "ids": [ids[: high - low].astype(np.int32)],
                    }

        first_shard, last_shard = (
            np.searchsorted(shard_starts, [start, end - 1], "right") - 1
        )
        frames_df = self._frames.filter(
            F.col("shard").between(int(first_shard), int(last_shard))
        )
        return map_arrow_batches(
            frames_df.drop("doc_ids", "lengths"),
            decode_range,
            "start long, ids array<int>",
        )
