"""Align two tokenizers on a corpus for cross-tokenizer model distillation.

Each text is split into *groups* at the byte offsets where both tokenizers have a token boundary.
Every A token is *linked* to every B token in its group, and each linked pair of ids is counted once
per document.

Rows are deduplicated by full text, so each distinct text is tokenised and aligned once. Its pairs
are weighted by its number of copies, and its measures are joined back to every matching document.
Links are counted from the distinct ids in a group, which avoids quadratic cost on long runs of a
repeated character.

An alignment can be saved and updated incrementally; previously seen texts are not realigned.
"""

from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sojourn.llm.tables import find_weight_threshold, materialise, select_texts
from sojourn.llm.tasks import (
    Columns,
    binaries_of,
    rebatch_by_size,
    flatten_to_bytes,
    expand_ranges,
    map_batches,
    lengths_to_offsets,
    run_bounds,
)
from sojourn.llm.tokenizer_pair import TokenizerPair, Tokens
from sojourn.operators.grouping import Grouping
from sojourn.operators.joins import filter_by_keys
from sojourn.sources import files
from sojourn.sources.scratch import checkpoint

# Broadcast the most frequent pairs up to this size; the remaining pairs are looked up with a join.
MAX_BROADCAST_BYTES = 24 * 1024**2
_PAIR_BYTES = 17

# A pair of ids is packed into one int64, with the remaining bits holding the batch row index.
_ID_BITS = 20
_ID_MASK = 2**_ID_BITS - 1
_ROW_BITS = 63 - 2 * _ID_BITS

_TOKENS_PER_BATCH = 2**17
_SIDES = ("a", "b")
_PACKED_COLUMNS = [f"{side}_{part}" for side in _SIDES for part in ("ids", "closes")]
_MEASURES = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
_TABLES = ("documents", "texts", "pairs")
_METADATA_FILE = "alignment.json"


def _text_id() -> Column:
    return F.unhex(F.sha2("text", 256)).alias("text_id")


def _pair_key() -> Column:
    return F.expr(f"(bigint(a_id) << {_ID_BITS}) | b_id AS pair")


def _pack(sides: tuple[Tokens, Tokens]) -> Columns:
    arrays = (
        binaries_of(side.offsets, part)
        for side in sides
        for part in (side.ids, side.closes)
    )
    return dict(zip(_PACKED_COLUMNS, arrays))


def _unpack(texts: pa.RecordBatch, id_type: str) -> list[Tokens]:
    sides = []
    for side in _SIDES:
        (ids, _), (is_group_end, offsets) = (
            flatten_to_bytes(texts[f"{side}_{part}"]) for part in ("ids", "closes")
        )
        sides.append(Tokens(ids.view(id_type), is_group_end.view(bool), offsets))
    return sides


def _distinct_in_groups(tokens: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the group index, token id and count of each distinct (group, id), in sorted order."""
    keys = np.sort(lengths_to_offsets(tokens.closes)[:-1] << _ID_BITS | tokens.ids)
    bounds = run_bounds(keys)
    distinct_keys = keys[bounds[:-1]]
    return distinct_keys >> _ID_BITS, distinct_keys & _ID_MASK, np.diff(bounds)


def _compute_links(a: Tokens, b: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the packed id pairs in each group, their link counts, and per-text offsets."""
    (a_groups, a_ids, a_counts), (b_groups, b_ids, b_counts) = map(
        _distinct_in_groups, (a, b)
    )
    b_bounds = run_bounds(b_groups)
    fan_out = np.diff(b_bounds)[a_groups]
    b_idx, a_idx = expand_ranges(b_bounds[a_groups], fan_out)
    offsets = lengths_to_offsets(fan_out)[
        np.searchsorted(a_groups, lengths_to_offsets(a.closes)[a.offsets])
    ]
    return (
        a_ids[a_idx] << _ID_BITS | b_ids[b_idx],
        a_counts[a_idx] * b_counts[b_idx],
        offsets,
    )


def _offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def _count_pairs(texts: pa.RecordBatch, id_type: str) -> Columns:
    """Count documents per pair by summing ``copies`` over the texts that link it."""
    pairs, _, offsets = _compute_links(*_unpack(texts, id_type))
    keys = np.sort(pairs << _ROW_BITS | _offsets_to_row_indices(offsets))
    keys = keys[run_bounds(keys)[:-1]]
    pairs = keys >> _ROW_BITS
    copies = texts["copies"].to_numpy()[keys % 2**_ROW_BITS]
    bounds = run_bounds(pairs)
    return {
        "pair": pairs[bounds[:-1]],
        "count": np.diff(lengths_to_offsets(copies)[bounds]),
    }


def _compute_measures(
    texts: pa.RecordBatch, id_type: str, frequent: Broadcast
) -> Columns:
    """Compute per-text measures; ``n_best`` and ``count_sum`` cover only ``frequent`` pairs."""
    a, b = _unpack(texts, id_type)
    pairs, link_counts, offsets = _compute_links(a, b)
    pair_idx = frequent.value.index.get_indexer(pairs)

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.diff(lengths_to_offsets(values)[offsets])

    def get_pair_values(column: str) -> np.ndarray:
        values = frequent.value[column].to_numpy()
        return np.where(pair_idx >= 0, values[pair_idx], 0) if len(values) else 0

    return {
        "text_id": texts["text_id"],
        "n_a": np.diff(a.offsets),
        "n_b": np.diff(b.offsets),
        "n_groups": np.diff(lengths_to_offsets(a.closes)[a.offsets]),
        "n_links": sum_per_text(link_counts),
        "n_best": sum_per_text(link_counts * get_pair_values("is_best")),
        "count_sum": sum_per_text(link_counts * get_pair_values("count")),
    }


def _extract_rare_links(
    texts: pa.RecordBatch, id_type: str, frequent: Broadcast
) -> Columns:
    pairs, link_counts, offsets = _compute_links(*_unpack(texts, id_type))
    links = pa.table(
        {"row": _offsets_to_row_indices(offsets), "pair": pairs, "times": link_counts}
    )
    rare_links = links.filter(frequent.value.index.get_indexer(pairs) < 0)
    totals = rare_links.group_by(["row", "pair"], use_threads=False).aggregate(
        [("times", "sum")]
    )
    row_idx, pairs, link_counts = (
        totals[name].to_numpy() for name in ("row", "pair", "times_sum")
    )
    return {
        "text_id": texts["text_id"].take(row_idx),
        "pair": pairs,
        "times": link_counts,
    }


@cache
def _build_id_strings(n_ids: int) -> pa.Array:
    """Build a lookup of ids with each prefix: within group, new group, new text and new side."""
    return pa.array(
        f"{sep}{token_id}" for sep in (",", ";", "", "|") for token_id in range(n_ids)
    )


def _format_groups(texts: pa.RecordBatch, id_type: str, n_ids: int) -> Columns:
    a, b = _unpack(texts, id_type)
    a_sep_idx = np.roll(a.closes, 1) * 1
    b_sep_idx = np.roll(b.closes, 1) * 3
    a_sep_idx[a.offsets[a.offsets < len(a.ids)]] = 2
    # Interleave the tokens so that each group's B tokens follow its A tokens.
    is_b = np.zeros(len(a.ids) + len(b.ids), bool)
    is_b[
        np.arange(len(b.ids))
        + np.flatnonzero(a.closes)[lengths_to_offsets(b.closes)[:-1]]
        + 1
    ] = True
    string_idx = np.empty(len(is_b), np.int64)
    string_idx[~is_b], string_idx[is_b] = (
        a_sep_idx * n_ids + a.ids,
        b_sep_idx * n_ids + b.ids,
    )
    data, offsets = flatten_to_bytes(_build_id_strings(n_ids).take(string_idx))
    return {
        "text_id": texts["text_id"],
        "groups": binaries_of(offsets[a.offsets + b.offsets], data),
    }


@dataclass(frozen=True)
class Alignment:
    """The result of aligning two tokenizers on a corpus.

    Attributes:
        documents: Each row's ``doc_id`` and ``text_id``, the SHA-256 of its text.
        texts: Packed tokens for each ``text_id``.
        pairs: One row per linked ``a_id`` and ``b_id``, with its document ``count`` and
            ``is_best``, which is true if that count is the maximum for the ``a_id``.
        n_ids: Exclusive upper bound on the token ids of both tokenizers.
        id_type: Data type of the packed token ids.
        tokenizers: Digest identifying both tokenizers.
    """

    documents: DataFrame
    texts: DataFrame
    pairs: DataFrame
    n_ids: int
    id_type: str
    tokenizers: str

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Alignment":
        """Load a saved alignment; raise FileNotFoundError if it is missing or incomplete."""
        metadata = files.read_json(spark, f"{folder}/{_METADATA_FILE}")
        if metadata is None:
            raise FileNotFoundError(f"no finished alignment at {folder}")
        return cls(
            *(spark.read.parquet(f"{folder}/{name}") for name in _TABLES), **metadata
        )

    def write(self, folder: str) -> None:
        """Write the tables as Parquet. The folder must not already contain an alignment."""
        for name in _TABLES:
            materialise(getattr(self, name), f"{folder}/{name}")
        metadata = {
            name: value for name, value in vars(self).items() if name not in _TABLES
        }
        files.write_json(
            self.texts.sparkSession, f"{folder}/{_METADATA_FILE}", metadata
        )

    def groups(self) -> DataFrame:
        """Return ``groups`` per ``text_id`` as ``a1,a2|b1;a3|b2,b3``; empty if it has no tokens."""
        format_groups = partial(_format_groups, id_type=self.id_type, n_ids=self.n_ids)
        return _map_texts(self.texts, format_groups, "text_id binary, groups string")

    def measures(self) -> DataFrame:
        """Measure each text's alignment granularity and how common its token pairs are.

        Returns:
            One row per ``text_id`` with the token counts ``n_a`` and ``n_b``, ``n_groups``,
            ``n_links``, ``n_best`` (links whose pair is the most frequent for its A id) and
            ``count_sum`` (pair document counts summed over all links).
        """
        pairs = self.pairs.select(_pair_key(), "count", "is_best")
        count = F.col("count")
        threshold = find_weight_threshold(
            pairs, count, F.lit(_PAIR_BYTES), MAX_BROADCAST_BYTES
        )
        frequent_pairs = (
            pairs.where(count >= threshold).toArrow().to_pandas().set_index("pair")
        )
        kwargs = {
            "id_type": self.id_type,
            "frequent": pairs.sparkSession.sparkContext.broadcast(frequent_pairs),
        }
        schema = ", ".join(["text_id binary", *(f"{name} long" for name in _MEASURES)])
        base_measures = _map_texts(
            self.texts, partial(_compute_measures, **kwargs), schema
        )
        if not threshold:
            return base_measures

        schema = "text_id binary, pair long, times long"
        rare_links = materialise(
            _map_texts(self.texts, partial(_extract_rare_links, **kwargs), schema)
        )
        rare_measures = (
            Grouping.measure(rare_links, "pair")
            .attach(rare_links, pairs.where(count < threshold))
            .selectExpr(
                "text_id",
                "IF(is_best, times, 0) AS n_best",
                "times * count AS count_sum",
            )
        )
        combined = base_measures.unionByName(rare_measures, allowMissingColumns=True)
        return combined.groupBy("text_id").agg(
            *(F.sum(name).alias(name) for name in _MEASURES)
        )

    def per_document(self, text_attributes: DataFrame) -> DataFrame:
        """Join ``text_attributes`` to the documents on ``text_id``, then drop the join key."""
        grouping = Grouping.measure(self.documents, "text_id")
        return grouping.attach(self.documents, checkpoint(text_attributes)).drop(
            "text_id"
        )


def _map_texts(texts: DataFrame, batch_fn: partial, schema: str) -> DataFrame:
    return map_batches(
        texts, batch_fn, schema, rebatch_by_size("a_closes", _TOKENS_PER_BATCH)
    )


def _align_texts(
    docs: DataFrame, tokenizers: TokenizerPair, earlier: Alignment | None
) -> DataFrame:
    """Return ``copies``, tokens and ``is_new`` (not in ``earlier``) for each distinct text."""
    tokenizers_bc = docs.sparkSession.sparkContext.broadcast(tokenizers)

    def align_batch(batch: pa.RecordBatch) -> Columns:
        passthrough_columns = {"text_id": batch["text_id"], "copies": batch["copies"]}
        return passthrough_columns | _pack(tokenizers_bc.value.align(batch["text"]))

    def tokenise(texts: DataFrame) -> DataFrame:
        schema = ", ".join(
            [
                "text_id binary, copies long",
                *(f"{name} binary" for name in _PACKED_COLUMNS),
            ]
        )
        return map_batches(texts, align_batch, schema, rebatch_by_size()).withColumn(
            "is_new", F.lit(True)
        )

    # Map-side aggregation limits skew: even the most duplicated text shuffles one row per task.
    text_counts = select_texts(docs).groupBy("text").agg(F.count("*").alias("copies"))
    distinct_texts = text_counts.select("*", _text_id())
    if earlier is None:
        return materialise(tokenise(distinct_texts))
    incoming_texts = materialise(distinct_texts)
    existing_texts = materialise(
        filter_by_keys(
            earlier.texts, incoming_texts.drop("text"), Grouping.bounded("text_id")
        )
    )
    new_texts = incoming_texts.join(
        existing_texts.select("text_id"), "text_id", "left_anti"
    )
    return materialise(
        tokenise(new_texts).unionByName(
            existing_texts.withColumn("is_new", F.lit(False))
        )
    )


def _aggregate_pair_counts(partial_counts: DataFrame) -> DataFrame:
    """Sum ``count`` per pair and flag the most frequent pairs of each ``a_id`` as ``is_best``."""
    counts = checkpoint(
        partial_counts.groupBy("pair")
        .agg(F.sum("count").alias("count"))
        .selectExpr(
            f"int(pair >> {_ID_BITS}) AS a_id",
            f"int(pair & {_ID_MASK}) AS b_id",
            "count",
        )
    )
    # Small enough to broadcast: one row per A token id.
    max_counts = F.broadcast(
        counts.groupBy("a_id").agg(F.max("count").alias("highest"))
    )
    return counts.join(max_counts, "a_id").selectExpr(
        *counts.columns, "count = highest AS is_best"
    )


def align_tokenizers(
    docs: DataFrame, a_path: str, b_path: str, earlier: Alignment | None = None
) -> Alignment:
    """Encode each full text, prefixed with a space, using both tokenizers and count the links.

    A text has no tokens if it is null or empty, or if either tokenizer fails to round-trip it.
    Every row is a document, so duplicate rows count separately and ids may be null. All pairs tied
    for the highest count are marked best. Other columns are ignored, and empty input gives an empty
    alignment. Each text is aligned by a single task, using about 100 times its size in memory.

    Args:
        docs: DataFrame with ``doc_id`` and ``text``. It is read twice.
        a_path: Path to a byte-level BPE file in the ``tokenizers`` library format.
        b_path: Path to a SentencePiece model.
        earlier: An existing alignment to extend. The result covers both its documents and ``docs``,
            but only new texts are encoded, and only the links in ``docs`` are counted.

    Raises:
        ValueError: If ``earlier`` was built with different tokenizers.
    """
    tokenizers = TokenizerPair(a_path, b_path)
    if tokenizers.n_ids > 2**_ID_BITS:
        raise ValueError(f"a tokenizer has more than {2**_ID_BITS} ids")
    digest = tokenizers.digest()
    if earlier and earlier.tokenizers != digest:
        raise ValueError("the earlier alignment was made with other tokenizers")

    aligned_texts = _align_texts(docs, tokenizers, earlier)
    count_pairs = partial(_count_pairs, id_type=tokenizers.id_type)
    counts = _map_texts(aligned_texts, count_pairs, "pair long, count long")
    documents = checkpoint(select_texts(docs).select("doc_id", _text_id()))
    texts = aligned_texts.where("is_new").select("text_id", *_PACKED_COLUMNS)
    if earlier:
        counts = counts.union(earlier.pairs.select(_pair_key(), "count"))
        documents = earlier.documents.union(documents)
        texts = earlier.texts.union(texts)
    pairs = _aggregate_pair_counts(counts)
    return Alignment(
        documents, texts, pairs, tokenizers.n_ids, tokenizers.id_type, digest
    )
