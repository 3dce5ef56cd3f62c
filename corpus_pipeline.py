"""Five-stage pipeline that converts raw documents to token ids for training.

Each stage takes the session, the previous stage's output, and the input table directory. All
stages except the last preserve the input columns. The first stage drops null and empty texts;
later stages treat them as empty when run standalone. Empty input produces empty output. Long
texts are never truncated: each stage processes the whole text in a single task.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sojourn.llm import bpe, decontamination, language, pii, simhash
from sojourn.llm.queries import (
    WORD_TOKENIZER,
    apply_session_defaults,
    read_table,
    tokenizer_path,
)
from sojourn.llm.tables import materialise
from sojourn.operators.joins import broadcast_if_small
from sojourn.session import build_session
from sojourn.sources.scratch import checkpoint, new_scratch_path, scratch_scope


def _drop_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop all rows whose ``doc_id`` is null or appears in ``rejected``."""
    rejected_ids = broadcast_if_small(checkpoint(rejected.select("doc_id")))
    docs_with_id = docs.filter(F.col("doc_id").isNotNull())
    return docs_with_id.join(
        rejected_ids, docs_with_id["doc_id"] == rejected_ids["doc_id"], "left_anti"
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train on the labelled documents and drop texts that clearly match no known language.

    Each text is scored without its own counts, so labelled gibberish is still dropped. A corpus
    with no labels raises an error instead of returning an empty result; see
    ``language.find_unknown_language_docs``.
    """
    apply_session_defaults(spark)
    return _drop_rejected(docs, language.find_unknown_language_docs(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the smallest ``doc_id`` in each connected component.

    Documents are identified by id, so all rows that share a retained id are kept.
    """
    components = simhash.group_near_duplicates(docs, shingle_words=3, max_distance=3)
    return _drop_rejected(docs, components.filter("doc_id <> component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or a whole shorter item."""
    contamination = decontamination.find_contamination(
        docs, read_table(spark, sf_dir, "benchmark"), 10
    )
    return _drop_rejected(docs, contamination.filter("n_hit > 0"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with its type label and recompute ``n_chars`` if present."""
    redacted = pii.redact(docs, pii.fit_span_classifier(docs))
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each document, returning its token ``ids``, token count and ``decoded`` text."""
    encoded = bpe.encode(docs, tokenizer_path(WORD_TOKENIZER), and_decode=True)
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", "decoded"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("pii_redaction", redact_personal_data),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing each result as Parquet.

    Results go to new subdirectories of ``output_dir``, by default under the shared checkpoint
    directory. A stage's intermediate tables are deleted as soon as its result is written.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope(spark):
            docs = materialise(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "input", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="folder in which each stage gets a new subfolder"
    )
    args = parser.parse_args()
    run(build_session(), args.input, args.output)


if __name__ == "__main__":
    main()
