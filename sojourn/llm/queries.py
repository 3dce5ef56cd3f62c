"""Entry points that run the corpus operators with standard parameters on a folder of tables.

Long outputs such as ids and texts are reported as digests, so that two runs are easy to compare.
Tokenizer files are read from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sojourn.llm import (
    alignment,
    bpe,
    decontamination,
    exact_dedup,
    language,
    neighbours,
    pii,
    repeats,
    simhash,
    token_counts,
    token_files,
    toxicity,
)
from sojourn.session import LOW_RESOURCE_CONF
from sojourn.sources.scratch import new_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"

# Brute-force DuckDB reference query for ``benchmark_overlap`` that checks every position.
BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT 'document' AS side, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', item_id, text FROM benchmark
), split AS MATERIALIZED (
    SELECT side, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), places AS MATERIALIZED (
    SELECT side, id, place, list(word) OVER (
        PARTITION BY side, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (SELECT side, id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split)
), windows AS MATERIALIZED (
    SELECT id::VARCHAR AS item_id, ahead AS words
    FROM places WHERE side = 'item' AND (len(ahead) = 10 OR place = 0)
), hits AS (
    SELECT id, item_id, unnest(range(place, place + size)) AS place
    FROM (
        SELECT id, place, size, ahead[:size] AS words
        FROM places, (SELECT DISTINCT len(words) AS size FROM windows)
        WHERE side = 'document' AND size <= len(ahead)
    ) JOIN windows USING (words)
), found AS (
    SELECT id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    found.id IS NOT NULL AS contaminated
FROM split LEFT JOIN found USING (id) WHERE side = 'document'
"""

# DuckDB reference query for ``identical_texts``.
IDENTICAL_TEXTS_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = keep_id AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def apply_session_defaults(spark: SparkSession) -> None:
    """Apply any unset ``LOW_RESOURCE_CONF`` options to a session not created by ``build_session``.

    Only entry points call this. Operators never modify the session.
    """
    for key, value in LOW_RESOURCE_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Apply the session defaults and read a Parquet table from ``folder``."""
    apply_session_defaults(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Resolve the path of a tokenizer file."""
    folder = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            "give the folder of the tokenizer files, or name it in TOKENIZER_DIR"
        )
    return os.path.join(folder, name)


def _sha256(value: Column | str) -> Column:
    return F.sha2(value, 256)


def _in_fold(n_folds: int, fold: int) -> Column:
    """Test fold membership by the CRC32 of ``doc_id``, so any tool can reproduce the split."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans, holding out a third of the labels."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(3, 1)
    labeled = toxicity.mark_spans(
        docs, read_table(spark, folder, "labels").filter(~held_out)
    )
    scored = toxicity.score_toxicity(docs, toxicity.fit_tagger(labeled))
    offsets = F.transform(
        "spans", lambda span: F.concat_ws(":", span["start"], span["end"])
    )
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
        F.array_join(offsets, ",").alias("spans"),
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with base span counts by kind."""

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    def count_base_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    docs = read_table(spark, folder, "documents")
    base_spans = F.filter("spans", lambda s: s["is_base"])
    return pii.find_personal_data(docs, pii.fit_span_classifier(docs)).select(
        "doc_id",
        *(
            count_base_spans(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ),
        _sha256(format_spans(base_spans)).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.size("spans").cast("long").alias("n_spans"),
        (F.size("spans") > 0).alias("has_pii"),
    )


def prefix_token_counts(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and how much of it fits into 1024 tokens."""
    path = tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    return token_counts.count_tokens(
        read_table(spark, folder, "documents"), path, limit=1024
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(4, 2)
    predictions = language.identify_languages(
        docs, language.fit_languages(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and its group at Hamming distance <= 3."""
    groups = simhash.group_near_duplicates(read_table(spark, folder, "documents"), 3, 3)
    fingerprint = F.lpad(F.lower(F.hex("simhash")), 16, "0")
    return groups.select("doc_id", fingerprint.alias("fingerprint"), "component_id")


def huffman_token_files(
    spark: SparkSession,
    folder: str,
    tokenizer_dir: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write token files with end-of-document id 1 and return a summary of each stored document."""
    written_files = token_files.write_token_files(
        read_table(spark, folder, "documents"),
        output or new_scratch_path(spark, "tokens"),
        tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
        end_id=1,
    )
    stored_docs = written_files.documents(packed=True)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and report the matching items."""
    overlap = decontamination.find_contamination(
        read_table(spark, folder, "documents"),
        read_table(spark, folder, "benchmark"),
        10,
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _sha256(F.array_join("item_ids", ",")).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each document after removing duplicate substrings of at least 400 bytes.

    A 50-word passage is often shorter than that. Such passages are kept, but ``has_shared_passage``
    flags documents for review if they share one with another document.
    """
    docs = read_table(spark, folder, "documents")
    flagged = repeats.find_docs_with_shared_passages(docs).withColumn(
        "has_shared_passage", F.lit(True)
    )
    digests = repeats.remove_repeats(docs, min_length=400).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        _sha256("kept").alias("kept_sha256"),
        F.expr("n_removed > 0 AS has_repeat"),
        F.expr("n_removed / greatest(n_bytes, 1) AS share_removed"),
    )
    return digests.join(flagged, "doc_id", "left").fillna(False)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 10 nearest neighbours of each embedding whose id is a multiple of 100."""
    embeddings = read_table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(
        embeddings, embeddings.filter("vec_id % 100 = 0"), k=10
    )


def bpe_digests(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's token ids and decoded text."""
    path = tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    encoded = bpe.encode(read_table(spark, folder, "documents"), path, and_decode=True)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _sha256(F.concat_ws(" ", F.col("ids").cast("array<string>"))).alias(
            "ids_sha256"
        ),
        _sha256("decoded").alias("decoded_sha256"),
    )


def tokenizer_alignment(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Measure per-document alignment between a byte-level and a SentencePiece tokenizer."""
    paths = (
        tokenizer_path(name, tokenizer_dir)
        for name in (BYTE_TOKENIZER, PIECE_TOKENIZER)
    )
    aligned = alignment.align_tokenizers(read_table(spark, folder, "documents"), *paths)
    digest = F.when(F.col("groups") == "", "").otherwise(_sha256("groups"))
    digests = aligned.groups().select("text_id", digest.alias("groups_sha256"))
    return aligned.per_document(aligned.measures().join(digests, "text_id"))


def identical_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Group exact duplicate documents and mark the largest id in each group as kept."""
    groups = exact_dedup.find_exact_duplicates(read_table(spark, folder, "documents"))
    return groups.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")
