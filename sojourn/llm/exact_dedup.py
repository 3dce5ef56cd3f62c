"""Incremental exact deduplication with a cuckoo filter, supporting inserts and deletes.

The filter holds the digest of every live text; see ``cuckoo``. On a filter miss, the document is new
and its text is stored without comparison. On a hit, it is compared byte for byte with the stored
texts that share its digest. Stored texts are bucketed by digest, so the join only shuffles the hits.
This comparison ensures that neither false positives nor hash collisions affect the result.

Each batch writes its texts to a separate part, and hits are joined to every part. Parts are
therefore merged by tiered compaction, which keeps their count logarithmic in the number of batches.
"""

import re
import uuid
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sojourn.llm.cuckoo import SHARD_SCHEMA, CuckooFilter
from sojourn.llm.tables import materialise, select_texts
from sojourn.llm.tasks import Batches, Columns, map_arrow_batches
from sojourn.operators.grouping import Grouping
from sojourn.operators.joins import filter_by_keys
from sojourn.session import get_shuffle_partitions
from sojourn.sources import files
from sojourn.sources.buckets import BucketLayout
from sojourn.sources.literal import create_literal_table
from sojourn.sources.scratch import checkpoint, new_scratch_path, scratch_scope
from sojourn.streaming.runner import process_available_batches

# A text's text_id is the row_id of the row that first introduced it.
_TABLE_SCHEMAS = {
    "filter": SHARD_SCHEMA,
    "texts": "digest binary, text_id string, text string",
    "members": "doc_id long, row_id string, digest binary, text_id string",
    "dead": "text_id string",
}

# Maximum copies of one text that a task emits, which limits bucket skew.
_COPIES_PER_TASK = 4

# Number of parts at one compaction level that are merged into one part at the next.
_PARTS_PER_MERGE = 4

_PART_NAME_PATTERN = re.compile(f"({'|'.join(_TABLE_SCHEMAS)})-[0-9a-f]{{32}}")


def digest_of(text: Column) -> Column:
    """Return the binary SHA-256 digest of the UTF-8 encoded text."""
    return F.unhex(F.sha2(text, 256))


def _deduplicate_sorted_batches(batches: Batches) -> Iterator[Columns]:
    """Null the text of excess duplicates in sorted batches and map each to an earlier row."""
    previous_texts = pa.nulls(_COPIES_PER_TASK, pa.string())
    last_row_id = 0
    for batch in batches:
        texts = pa.concat_arrays(
            [previous_texts.cast(batch["text"].type), batch["text"]]
        )
        is_excess = pc.equal(batch["text"], texts[:-_COPIES_PER_TASK]).fill_null(False)
        row_ids = np.maximum.accumulate(
            np.where(is_excess, last_row_id, batch["own_row"])
        )
        passthrough = {name: batch[name] for name in ("doc_id", "digest", "own_row")}
        yield passthrough | {
            "row": row_ids,
            "text": pc.if_else(is_excess, None, batch["text"]),
        }
        previous_texts = texts[-_COPIES_PER_TASK:]
        last_row_id = row_ids[-1]


def _assign_row_ids(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return all documents with their representative ``row``, and those rows with their ``text``."""
    sorted_df = (
        select_texts(docs)
        .withColumn("digest", digest_of(F.col("text")))
        .sortWithinPartitions("digest", "text")
        .withColumn("own_row", F.monotonically_increasing_id())
    )
    schema = "doc_id long, digest binary, own_row long, row long, text string"
    rows = materialise(
        map_arrow_batches(sorted_df, _deduplicate_sorted_batches, schema)
    )
    return rows.drop("text"), rows.filter("row = own_row").select(
        "row", "digest", "text"
    )


def _filter_by_rows(incoming: DataFrame, selected: DataFrame) -> DataFrame:
    return filter_by_keys(incoming, selected.select("row"), Grouping.bounded("row"))


class DuplicateIndex:
    """An exact-duplicate index in a shared folder, opened if it exists and created otherwise.

    Texts are compared byte for byte, and null text is treated as empty. Every row counts as a
    document, even if it is repeated or its id is null; other columns are ignored. Text length is
    limited only by row size. A change is committed once its versioned manifest is written, so
    interrupted changes are safe to retry. The index never deletes files: to purge removed texts,
    call ``compact`` and then delete the folders returned by ``superseded``. Assumes a single writer.

    Args:
        spark: The Spark session. Its shuffle partition count sets a new index's bucket count and
            initial shard count.
        folder: Root folder of the index.
        shard_buckets: Number of buckets per filter shard in a new index.
    """

    def __init__(self, spark: SparkSession, folder: str, shard_buckets: int = 1024):
        self._spark, self._folder = spark, folder
        self._state = self._newest_state() or {
            "version": 0,
            "n_buckets": get_shuffle_partitions(spark),
            "filter_size": [get_shuffle_partitions(spark), shard_buckets, 0],
            **dict.fromkeys(_TABLE_SCHEMAS, []),
        }
        self._buckets = BucketLayout(
            spark, _TABLE_SCHEMAS["texts"], "digest", self._state["n_buckets"]
        )

    @property
    def filter(self) -> CuckooFilter:
        """The cuckoo filter of live digests."""
        return CuckooFilter(self._read("filter"), *self._state["filter_size"])

    def add(self, docs: DataFrame, batch_id: int | None = None) -> None:
        """Add a batch of documents with ``doc_id`` and ``text`` columns.

        For idempotent retries, pass an increasing ``batch_id``. A replay of the last committed
        batch id is then skipped.

        Raises:
            ValueError: If a batch with a higher id has already been added.
        """
        last_batch_id = self._state.get("last_number")
        if None not in (batch_id, last_batch_id) and batch_id <= last_batch_id:
            if batch_id < last_batch_id:
                raise ValueError(
                    f"batch {batch_id} cannot follow batch {last_batch_id}"
                )
            return
        with scratch_scope(self._spark):
            rows, incoming = _assign_row_ids(docs)
            parts = self._state["texts"]
            cuckoo_filter, probed = self.filter.admit(
                incoming, self._live_digests(parts)
            )

            # Only a digest's first row can miss, so an inequality on row is enough. This keeps the
            # bucket column as the only join key.
            misses = probed.filter("NOT is_hit").selectExpr(
                "digest AS new", "row AS first_row"
            )
            new_texts = incoming.join(
                misses, F.expr("digest = new AND row <= first_row"), "left_semi"
            )
            parts = [*parts, self._store_texts(new_texts)]

            hits = probed.filter("is_hit")
            matches = self._verify(_filter_by_rows(incoming, hits), parts)
            false_positives = checkpoint(hits.join(matches, "row", "left_anti"))
            if not false_positives.isEmpty():
                first_row = F.min("row").over(Window.partitionBy("digest", "text"))
                unmatched = checkpoint(
                    _filter_by_rows(incoming, false_positives).withColumn(
                        "first_row", first_row
                    )
                )
                live_digests = self._live_digests(parts)
                cuckoo_filter = cuckoo_filter.insert(
                    unmatched.select("digest").subtract(live_digests), live_digests
                )
                parts.append(self._store_texts(unmatched.filter("row = first_row")))
                matches = matches.union(
                    unmatched.select("row", self._name("first_row"))
                )

            members = rows.join(matches, "row", "left").select(
                "doc_id",
                self._name("own_row"),
                "digest",
                F.coalesce("text_id", self._name("row")),
            )
            members = [*self._state["members"], self._write("members", members)]
            parts, levels = self._merge_full_levels(parts)
            last_batch_id = last_batch_id if batch_id is None else batch_id
            self._commit(
                cuckoo_filter,
                texts=parts,
                levels=levels,
                members=members,
                last_number=last_batch_id,
            )

    def follow(self, stream: DataFrame) -> None:
        """Ingest the stream's new rows since the last call, with exactly-once semantics.

        The stream's checkpoint is stored in the index folder, so an index can follow only one
        stream, and any other batches must then be added without a batch id.
        """
        process_available_batches(stream, self._folder, self.add)

    def remove(self, docs: DataFrame) -> None:
        """Remove documents by ``doc_id`` and tombstone texts that are no longer referenced.

        Null and unknown ids are ignored.
        """
        with scratch_scope(self._spark):
            members = self._read("members")
            ids = checkpoint(docs.select(F.col("doc_id").cast("long")).distinct())
            by_id = Grouping.measure(members, "doc_id")
            name = self._write("members", by_id.attach(members, ids, "left_anti"))
            remaining = self._read("members", [name])
            removed = by_id.attach(members, ids)
            tombstones, unused_digests = (
                removed.select(key)
                .distinct()
                .join(remaining.select(key).distinct(), key, "left_anti")
                for key in ("text_id", "digest")
            )
            tombstone_parts = [*self._state["dead"], self._write("dead", tombstones)]
            self._commit(
                self.filter.delete(unused_digests), members=[name], dead=tombstone_parts
            )

    def compact(self) -> None:
        """Rewrite the texts and the documents as one part each, dropping tombstoned texts."""
        with scratch_scope(self._spark):
            members = [self._write("members", self._read("members"))]
            texts = [self._merge(self._state["texts"])]
            levels = [max(self._levels(self._state["texts"]), default=0)]
            self._commit(
                self.filter, texts=texts, levels=levels, members=members, dead=[]
            )

    def superseded(self) -> list[str]:
        """List folders used only by earlier or uncommitted versions. Do not call during a write."""
        in_use = {name for table in _TABLE_SCHEMAS for name in self._state[table]}
        parts = filter(
            _PART_NAME_PATTERN.fullmatch, files.list_names(self._spark, self._folder)
        )
        if self._newest_state() not in (None, self._state):
            raise RuntimeError(f"{self._folder} has changed since it was opened")
        return [f"{self._folder}/{name}" for name in parts if name not in in_use]

    def contains(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and whether its text is indexed (``is_known``). Read-only."""
        with scratch_scope(self._spark):
            rows, incoming = _assign_row_ids(docs)
            hits = _filter_by_rows(
                incoming, self.filter.probe(incoming).filter("is_hit")
            )
            joined = rows.join(self._verify(hits, self._state["texts"]), "row", "left")
            return checkpoint(
                joined.selectExpr("doc_id", "text_id IS NOT NULL AS is_known")
            )

    def groups(self) -> DataFrame:
        """Return one row per live document, describing its duplicate group.

        In each group of identical texts, exactly one row with the largest id is marked as kept.

        Returns:
            ``doc_id``, the retained document's ``keep_id``, the ``group_size``, whether this row is
            ``kept``, and the text's ``digest``.
        """
        members = self._read("members")
        max_member = F.max(F.struct("doc_id", "row_id")).alias("last")
        group_stats = checkpoint(
            members.groupBy("text_id").agg(max_member, F.count("*").alias("group_size"))
        )
        return (
            Grouping.measure(members, "text_id")
            .attach(members, group_stats)
            .selectExpr(
                "doc_id",
                "last.doc_id AS keep_id",
                "group_size",
                "row_id = last.row_id AS kept",
                "digest",
            )
        )

    def _newest_state(self) -> dict | None:
        folder = f"{self._folder}/manifests"
        names = reversed(files.list_names(self._spark, folder))
        manifests = (files.read_json(self._spark, f"{folder}/{name}") for name in names)
        return next(filter(None, manifests), None)

    def _levels(self, parts: list[str]) -> list[int]:
        """Return each part's compaction level. Uncommitted parts come last, at level 0."""
        committed_levels = self._state.get("levels", [])
        return [*committed_levels, *[0] * (len(parts) - len(committed_levels))]

    def _merge_full_levels(self, parts: list[str]) -> tuple[list[str], list[int]]:
        """Merge parts until no level is full, and return the resulting parts and their levels."""
        compacted, levels = [], []
        for part, level in zip(parts, self._levels(parts), strict=True):
            compacted.append(part)
            levels.append(level)
            while levels.count(levels[-1]) == _PARTS_PER_MERGE:
                compacted[-_PARTS_PER_MERGE:] = [
                    self._merge(compacted[-_PARTS_PER_MERGE:])
                ]
                levels[-_PARTS_PER_MERGE:] = [levels[-1] + 1]
        return compacted, levels

    def _merge(self, parts: list[str]) -> str:
        """Merge live texts into one part. Texts are already bucketed, so only ids are shuffled."""
        part_dfs = self._in_buckets(parts)
        if self._state["dead"]:
            ids = F.collect_list("text_id").alias("ids")
            live_ids = self._live(self._read("texts", parts)).groupBy("digest").agg(ids)
            is_live = F.expr("array_contains(ids, text_id)")
            part_dfs = [
                texts.join(live_ids, "digest").filter(is_live).drop("ids")
                for texts in part_dfs
            ]
        return self._write_texts(reduce(DataFrame.union, part_dfs))

    def _in_buckets(self, parts: list[str]) -> list[DataFrame]:
        part_dfs = [self._buckets.read(f"{self._folder}/{name}") for name in parts]
        return part_dfs or [self._read("texts")]

    def _verify(self, hits: DataFrame, parts: list[str]) -> DataFrame:
        """Return the ``row`` and ``text_id`` of each filter hit that exactly matches a live text."""
        candidates = hits.withColumnRenamed("text", "arrived")
        joined_parts = (
            texts.join(candidates, "digest") for texts in self._in_buckets(parts)
        )
        compared = reduce(DataFrame.union, joined_parts).selectExpr(
            "row", "text_id", "text = arrived AS same"
        )
        # Filtering before the checkpoint would make the text a join key, and shuffle the buckets.
        return self._live(checkpoint(compared).filter("same")).select("row", "text_id")

    def _live(self, texts: DataFrame) -> DataFrame:
        return texts.join(self._read("dead"), "text_id", "left_anti")

    def _live_digests(self, parts: list[str]) -> DataFrame:
        return self._live(self._read("texts", parts)).select("digest").distinct()

    def _name(self, row: str) -> Column:
        """Prefix a row id with the index version to make it unique across batches."""
        return F.concat_ws(":", F.lit(self._state["version"]), row)

    def _store_texts(self, incoming: DataFrame) -> str:
        texts = incoming.select("digest", self._name("row"), "text")
        return self._write_texts(self._buckets.deal(texts))

    def _write_texts(self, bucketed: DataFrame) -> str:
        name = f"texts-{uuid.uuid4().hex}"
        self._buckets.write(bucketed, f"{self._folder}/{name}")
        return name

    def _write(self, table: str, df: DataFrame) -> str:
        name = f"{table}-{uuid.uuid4().hex}"
        columns = StructType.fromDDL(_TABLE_SCHEMAS[table]).names
        materialise(df.toDF(*columns), f"{self._folder}/{name}")
        return name

    def _read(self, table: str, parts: list[str] | None = None) -> DataFrame:
        schema = StructType.fromDDL(_TABLE_SCHEMAS[table])
        if not (
            paths := [f"{self._folder}/{name}" for name in parts or self._state[table]]
        ):
            return create_literal_table(self._spark, schema)
        return self._spark.read.schema(schema).parquet(*paths)

    def _commit(self, cuckoo_filter: CuckooFilter, **changes: object) -> None:
        state = (
            self._state
            | changes
            | {
                "version": self._state["version"] + 1,
                "filter": [self._write("filter", cuckoo_filter.shards)],
                "filter_size": [
                    cuckoo_filter.n_shards,
                    cuckoo_filter.n_buckets,
                    cuckoo_filter.n_keys,
                ],
            }
        )
        manifest_path = f"{self._folder}/manifests/{state['version']:09d}.json"
        files.write_json(self._spark, manifest_path, state)
        self._state = state


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Build a new ``DuplicateIndex`` of ``docs`` and return its ``groups`` (empty for empty input)."""
    index = DuplicateIndex(
        docs.sparkSession, new_scratch_path(docs.sparkSession, "duplicates")
    )
    index.add(docs)
    return index.groups()
