"""Detect benchmark contamination in documents using a set join with prefix filtering.

Each window of a benchmark item is a set of shingles. Under a global ordering, a text that contains
all of them must contain the first, so that shingle is the only prefix token needed as a join key
(Chaudhuri et al., ICDE 2006; Xiao et al., WWW 2008). Ordering by corpus frequency selects the
shingle with the fewest candidates. Length and positional filters then restrict where the window can
occur, and candidates are verified by exact word comparison. The pipeline uses only DataFrame
operations, and only candidate documents are tokenized twice.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sojourn.llm.shingles import build_shingles, extract_words
from sojourn.llm.tables import (
    total_span_length,
    select_keyed_texts,
    evaluate_once,
    merge_ranges,
    sanitised_text,
)
from sojourn.operators.grouping import Grouping
from sojourn.operators.joins import broadcast_if_small
from sojourn.sources.scratch import checkpoint

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Broadcast the windows if their total size, including per-row overhead, is within this limit.
MAX_BROADCAST_BYTES = 64 * 1024**2
_ROW_BYTES = 64

Join = Callable[[DataFrame, DataFrame, str, str], DataFrame]


def _extract_words(text: Column) -> Column:
    return extract_words(text, _WORD_PATTERN)


def _with_shingles(rows: DataFrame, size: Column, max_size: int) -> DataFrame:
    """Explode ``words`` into n-gram hashes (``shingle``) by position (``place``); null if none."""
    words = F.col("words")
    ngrams = build_shingles(
        words, F.greatest(F.size(words) - size + 1, F.lit(0)), size, max_size
    )
    return (
        rows.select("*", F.posexplode_outer(ngrams).alias("place", "run"))
        .withColumn("shingle", F.expr("IF(run IS NULL, NULL, xxhash64(run.*))"))
        .drop("words", "run")
    )


def _item_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return the distinct windows per ``item_id``, each as a space-separated ``passage``."""

    def build_windows(words: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(words) - window_words + 1, F.lit(1))
        )
        windows = F.transform(
            starts, lambda i: F.array_join(F.slice(words, i, window_words), " ")
        )
        return F.when(F.size(words) > 0, windows)

    passages = F.explode(
        evaluate_once(_extract_words(sanitised_text()), build_windows)
    ).alias("passage")
    return benchmark.select(
        F.col("item_id").cast("string").alias("item_id"), passages
    ).distinct()


def _window_shingles(windows: DataFrame, shingle_words: int) -> DataFrame:
    """Return each ``shingle`` of each distinct window with its ``offset`` and window ``length``."""
    tokenized = (
        windows.select("passage")
        .distinct()
        .withColumn("words", F.split("passage", " "))
    )
    size = F.least("length", F.lit(shingle_words))
    shingles = _with_shingles(
        tokenized.withColumn("length", F.size("words")), size, shingle_words
    )
    return shingles.withColumnRenamed("place", "offset")


def _scan(
    texts: DataFrame, wanted: DataFrame, sizes: list[int], join: Join
) -> DataFrame:
    """Find occurrences of the ``wanted`` shingles, keeping one ``is_first`` row per document."""
    tokenized = (
        texts.select("doc", _extract_words(F.col("text")).alias("words"))
        .withColumn("n_words", F.size("words"))
        .withColumn("size", F.explode(F.lit(sizes)))
    )
    doc_shingles = _with_shingles(tokenized, F.col("size"), max(sizes))
    is_first = (F.col("size") == sizes[0]) & (F.coalesce("place", F.lit(0)) == 0)
    flagged = join(
        doc_shingles, wanted.withColumn("is_wanted", F.lit(True)), "shingle", "left"
    )
    return (
        flagged.withColumn("is_first", is_first)
        .filter("is_first OR is_wanted")
        .drop("size")
    )


def _prefix_tokens(window_shingles: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Select each window's rarest shingle, dropping windows with a shingle that never occurs."""
    frequencies = occurrences.groupBy("shingle").agg(F.count("*").alias("frequency"))
    sort_key = F.struct(
        F.coalesce("frequency", F.lit(0)).alias("frequency"), "shingle", "offset"
    )
    rarest = (
        window_shingles.join(frequencies, "shingle", "left")
        .groupBy("passage", "length")
        .agg(F.min(sort_key).alias("token"))
    )
    # Deduplicate on (shingle, offset, length) to bound the join's fan-out.
    tokens = rarest.filter("token.frequency > 0").select(
        "token.shingle", "token.offset", "length"
    )
    return tokens.distinct()


def _candidate_passages(texts: DataFrame, matches: DataFrame) -> DataFrame:
    """Extract the passage around each prefix token match whose window fits in the document."""
    start = F.col("place") - F.col("offset")
    end = start + F.col("length")
    candidate_spans = checkpoint(
        matches.filter((F.col("length") <= F.col("n_words")) & (start >= 0))
        .filter(end <= F.col("n_words"))
        .groupBy("doc")
        .agg(
            F.collect_set(F.struct(start.alias("start"), end.alias("end"))).alias(
                "places"
            )
        )
    )

    def extract_passages(words: Column) -> Column:
        def add_passage(span: Column) -> Column:
            span_words = F.slice(words, span["start"] + 1, span["end"] - span["start"])
            return span.withField("passage", F.array_join(span_words, " "))

        return F.transform("places", add_passage)

    candidate_docs = texts.join(
        broadcast_if_small(candidate_spans.select("doc")), "doc", "left_semi"
    )
    passages = F.inline(evaluate_once(_extract_words(F.col("text")), extract_passages))
    return candidate_docs.join(candidate_spans, "doc").select("doc", passages)


def _broadcast_join(rows: DataFrame, facts: DataFrame, key: str, how: str) -> DataFrame:
    return rows.join(F.broadcast(facts), key, how)


def _salted_join(rows: DataFrame, facts: DataFrame, key: str, how: str) -> DataFrame:
    return Grouping.measure(rows, key).attach(rows, facts, how)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    *,
    shingle_words: int = 4,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Find every occurrence of ``window_words`` consecutive words from a benchmark item.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. An
    item shorter than ``window_words`` forms a single window. Null and empty texts in either input
    have no words. Each document row produces one output row, even with a null or duplicate id. Rows
    sharing an ``item_id`` are treated as one item; items with a null id produce matches but are
    omitted from ``item_ids``. Other columns are ignored. Long texts are not truncated: each is
    scanned by a single task, which holds all its words in memory.

    Args:
        docs: DataFrame with ``doc_id`` and ``text``.
        benchmark: DataFrame with ``item_id`` and ``text``.
        window_words: Window length in words.
        shingle_words: Shingle length in words. Affects performance, not results.
        max_broadcast_bytes: Broadcast threshold for the windows. Salted joins are used above it.

    Returns:
        A DataFrame with ``doc_id``, ``n_words``, ``n_hit`` (number of matched words), ``spans``
        (merged ranges of matched word positions, end-exclusive) and ``item_ids`` (sorted strings).
    """
    windows = checkpoint(_item_windows(benchmark, window_words))
    n_bytes, sizes = windows.agg(
        F.coalesce(
            F.sum(F.octet_length(F.concat_ws("", *windows.columns)) + _ROW_BYTES),
            F.lit(0),
        ),
        F.collect_set(F.least(F.size(F.split("passage", " ")), F.lit(shingle_words))),
    ).first()
    join = _broadcast_join if n_bytes <= max_broadcast_bytes else _salted_join

    texts = select_keyed_texts(docs)
    shingles = _window_shingles(windows, shingle_words)
    scanned = checkpoint(
        _scan(texts, shingles.select("shingle").distinct(), sizes or [1], join)
    )
    occurrences = scanned.filter("is_wanted")
    matches = join(
        occurrences, _prefix_tokens(shingles, occurrences), "shingle", "inner"
    )
    candidates = _candidate_passages(texts, matches)
    hits = checkpoint(
        join(candidates, windows.select("passage").distinct(), "passage", "inner")
    )

    matched_items = (
        join(hits.select("doc", "passage").distinct(), windows, "passage", "inner")
        .groupBy("doc")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    spans = F.coalesce("spans", F.array())
    return (
        scanned.filter("is_first")
        .join(merge_ranges(hits).join(matched_items, "doc"), "doc", "left")
        .select(
            "doc.doc_id",
            F.col("n_words").cast("long"),
            total_span_length(spans).alias("n_hit"),
            spans.alias("spans"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
        )
    )
