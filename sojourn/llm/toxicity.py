"""Tag toxic spans and score documents with a word-level conditional random field; see ``crf``.

``fit_tagger`` trains on texts annotated with toxic spans. If only document-level labels exist,
``mark_spans`` first projects them onto words. When a toxic document has no clearly toxic word, the
CRF infers which candidate words account for the label. There is no built-in word list.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sojourn.concurrency import run_concurrently
from sojourn.llm import crf
from sojourn.llm.tables import hash_sample, select_texts, sanitised_text
from sojourn.llm.tasks import (
    Columns,
    rebatch_by_size,
    lists_of,
    map_batches,
    lengths_to_offsets,
    run_bounds,
)
from sojourn.llm.words import Words, distinct, combine_hashes
from sojourn.sources.scratch import checkpoint

# A word's features are the full word and its prefixes, which generalise to its inflected forms.
_STEM_LENGTHS = (4, 5, 6, 7)
_N_FEATURES = 1 + len(_STEM_LENGTHS)

# A term is considered toxic if it occurs in enough toxic documents, at many times its rate in clean
# ones, and with a log-likelihood ratio that is significant after correcting for multiple testing.
_MIN_DOCUMENTS = 2
_MIN_RATE_RATIO = 20
_ANY_WORD = 0

_N_SIGNATURES = 4
_PASSAGE_WORDS = 64

# Marginals below this threshold are not accumulated; otherwise any long text would score as toxic.
_MIN_CONTRIBUTION = 0.25


def _extract_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return one row of feature hashes per distinct word, and each word's index into those rows."""
    hashes = words.hash(words.starts, words.ends)
    unique_indices, word_ids = distinct(hashes)
    starts = words.starts[unique_indices]
    ends = words.ends[unique_indices]
    stems = (
        combine_hashes(words.hash(starts, np.minimum(starts + n, ends)), n)
        for n in _STEM_LENGTHS
    )
    return np.column_stack([hashes[unique_indices], *stems]), word_ids


def _tags_to_spans(words: Words, is_tagged: np.ndarray) -> pa.ListArray:
    """Merge consecutive tagged words into spans and return their offsets within each text."""
    tagged = np.flatnonzero(is_tagged)
    bounds = run_bounds(tagged - np.arange(len(tagged)) + words.rows[tagged])
    first_words = tagged[bounds[:-1]]
    last_words = tagged[bounds[1:] - 1]
    rows = words.rows[first_words]
    offsets = [
        words.starts[first_words] - words.origins[rows],
        words.ends[last_words] - words.origins[rows],
    ]
    list_offsets = np.searchsorted(rows, np.arange(len(words.origins) + 1))
    return lists_of(list_offsets, pa.StructArray.from_arrays(offsets, ["start", "end"]))


def _spans_to_tags(words: Words, spans: pa.ListArray) -> np.ndarray:
    """Return a mask of the words that start inside one of their text's spans."""
    in_span = np.zeros(len(words.text), bool)
    for text_mask, text_spans in zip(
        np.split(in_span, words.origins)[1:], spans.to_pylist()
    ):
        for span in text_spans:
            text_mask[span["start"] : span["end"]] = True
    return in_span[words.starts]


def _signatures(piece: pa.RecordBatch) -> Columns:
    """Compute MinHash signatures of each text's word trigrams for near-duplicate detection."""
    words = Words(piece["text"])
    hashes = words.hash(words.starts, words.ends)
    in_same_text = words.rows[2:] == words.rows[:-2]
    trigrams = combine_hashes(combine_hashes(hashes[:-2], hashes[1:-1]), hashes[2:])[
        in_same_text
    ]
    rows = words.rows[2:][in_same_text]
    row_starts = run_bounds(rows)[:-1]
    min_hashes = [
        np.minimum.reduceat(combine_hashes(trigrams + n, 0), row_starts)
        for n in range(_N_SIGNATURES)
    ]
    doc_indices = np.tile(rows[row_starts], _N_SIGNATURES)
    return {
        "doc_id": piece["doc_id"].take(doc_indices),
        "signature": np.concatenate(min_hashes),
    }


def _sample_training_docs(
    docs: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    """Sample labelled documents by id hash and drop near-duplicates, which add no new evidence."""
    doc_labels_df = checkpoint(
        labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("boolean"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    toxic_df, clean_df = (
        hash_sample(doc_labels_df.filter(condition), max_documents, "doc_id")
        for condition in ("toxic", "NOT toxic")
    )
    sample_df = checkpoint(
        select_texts(docs).join(F.broadcast(toxic_df.union(clean_df)), "doc_id")
    )
    signatures_df = map_batches(
        sample_df, _signatures, "doc_id long, signature long", rebatch_by_size()
    )
    min_doc_id = F.min("doc_id").over(Window.partitionBy("signature"))
    duplicates_df = (
        signatures_df.withColumn("first", min_doc_id)
        .filter("doc_id > first")
        .select("doc_id")
    )
    return checkpoint(sample_df.join(F.broadcast(duplicates_df), "doc_id", "left_anti"))


def _count_terms(piece: pa.RecordBatch) -> Columns:
    """Return each text's term frequencies, plus its word count under the term ``_ANY_WORD``.

    Repeats within a text are weak evidence, so frequencies are scaled to ``1 + log2(count)``.
    """
    words = Words(piece["text"])
    features, word_ids = _extract_features(words)
    terms = features[word_ids].ravel()
    rows = np.repeat(words.rows, _N_FEATURES)
    unique_indices, pair_ids = distinct(combine_hashes(terms, rows))
    log_counts = 1 + np.log2(np.bincount(pair_ids))
    return {
        "term": np.append(terms[unique_indices], np.full(len(piece), _ANY_WORD)),
        "n": np.append(log_counts, np.bincount(words.rows, minlength=len(piece))),
        "toxic": piece["toxic"].take(
            np.append(rows[unique_indices], np.arange(len(piece)))
        ),
    }


def _aggregate_term_counts(sample_df: DataFrame) -> DataFrame:
    counts_df = map_batches(
        sample_df, _count_terms, "term long, n double, toxic boolean", rebatch_by_size()
    )
    return counts_df.groupBy("term").agg(
        F.expr("sum(if(toxic, n, 0)) AS in_toxic"),
        F.expr("sum(if(toxic, 0, n)) AS in_clean"),
        F.count_if("toxic").alias("n_documents"),
        (F.count("*") >= _MIN_DOCUMENTS).alias("is_tested"),
    )


def _select_toxic_terms(term_counts_df: DataFrame, n_tested: int) -> np.ndarray:
    """Select terms overrepresented in toxic documents from ``_aggregate_term_counts`` output."""
    totals = term_counts_df.filter(F.col("term") == _ANY_WORD).first()
    if not (totals and totals.in_toxic and totals.in_clean):
        return np.empty(0, np.int64)
    in_toxic = F.col("in_toxic")
    in_clean = F.col("in_clean")
    pooled_rate = (in_toxic + in_clean) / (totals.in_toxic + totals.in_clean)

    def llr_component(count: Column, total_words: int) -> Column:
        return F.coalesce(
            count * F.log(count / (pooled_rate * total_words)), F.lit(0.0)
        )

    llr = llr_component(in_toxic, totals.in_toxic) + llr_component(
        in_clean, totals.in_clean
    )
    # Bonferroni correction: a log-likelihood ratio reaches x by chance with probability < exp(-x).
    min_llr = math.log(n_tested)
    toxic_terms_df = term_counts_df.filter(
        (F.col("n_documents") >= _MIN_DOCUMENTS)
        & (in_toxic / totals.in_toxic >= _MIN_RATE_RATIO * in_clean / totals.in_clean)
        & (llr >= min_llr)
    )
    return toxic_terms_df.select("term").toArrow()["term"].to_numpy()


def _mark(sample_df: DataFrame, terms: np.ndarray) -> DataFrame:
    """Return each ``text`` with the ``spans`` of the words that match any of ``terms``."""
    terms_bc = sample_df.sparkSession.sparkContext.broadcast(terms)

    def mark_batch(piece: pa.RecordBatch) -> Columns:
        words = Words(piece["text"])
        features, word_ids = _extract_features(words)
        has_term = np.isin(features, terms_bc.value).any(axis=1)[word_ids]
        return {"text": piece["text"], "spans": _tags_to_spans(words, has_term)}

    schema = "text string, spans array<struct<start: int, end: int>>"
    return map_batches(sample_df.select("text"), mark_batch, schema, rebatch_by_size())


def mark_spans(
    docs: DataFrame, labels: DataFrame, max_documents: int = 4000
) -> DataFrame:
    """Derive word labels from document labels by marking overrepresented terms in toxic documents.

    Null labels and labels with no matching document are skipped, and a document with conflicting
    labels counts as toxic. Nothing is marked unless both classes are present. Near-duplicates are
    removed from the sample.

    A second pass compares only the toxic documents with no marked word against the clean ones, so
    that rarer terms can be detected. These matches are only candidates, because the label of such a
    document may be wrong.

    Args:
        docs: DataFrame with ``doc_id`` and ``text`` columns.
        labels: DataFrame with ``doc_id`` and ``toxic`` (0 or 1) columns.
        max_documents: Training sample size per class (toxic and clean).

    Returns:
        Training data for ``fit_tagger``: each sampled ``text`` with its ``spans``, which are only
        candidates when ``is_latent`` is true.
    """
    sample_df = _sample_training_docs(docs, labels, max_documents)
    term_counts_df = checkpoint(_aggregate_term_counts(sample_df).filter("is_tested"))
    n_tested = term_counts_df.count()
    toxic_df = checkpoint(
        _mark(sample_df.filter("toxic"), _select_toxic_terms(term_counts_df, n_tested))
    )

    unmatched_df = toxic_df.filter("size(spans) = 0").select(
        "text", F.lit(True).alias("toxic")
    )
    unmatched_counts_df = (
        _aggregate_term_counts(unmatched_df)
        .drop("in_clean")
        .join(term_counts_df["term", "in_clean"], "term")
    )
    candidates_df = _mark(
        unmatched_df, _select_toxic_terms(checkpoint(unmatched_counts_df), n_tested)
    )
    return (
        toxic_df.filter("size(spans) > 0")
        .union(sample_df.filter("NOT toxic").select("text", F.array()))
        .withColumn("is_latent", F.lit(False))
        .union(candidates_df.withColumn("is_latent", F.lit(True)))
    )


def _split_into_passages(piece: pa.RecordBatch) -> Columns:
    """Split annotated texts into passages of bounded length.

    Latent texts are not split, because their label only applies to the text as a whole.
    """
    words = Words(piece["text"])
    features, word_ids = _extract_features(words)
    positions = np.arange(len(word_ids))
    is_latent = np.asarray(piece["is_latent"])[words.rows]
    index_in_text = positions - np.searchsorted(words.rows, words.rows)
    bounds = run_bounds(
        positions - np.where(is_latent, index_in_text, index_in_text % _PASSAGE_WORDS)
    )
    return {
        "features": lists_of(bounds * _N_FEATURES, features[word_ids].ravel()),
        "tags": lists_of(bounds, _spans_to_tags(words, piece["spans"])),
        "is_latent": is_latent[bounds[:-1]],
    }


def _sample_passages(passages: DataFrame, n_words: int) -> pa.Table:
    """Sample distinct passages in hash order, stopping once ``n_words`` words are reached."""
    total_words = passages.agg(F.sum(F.size("tags"))).first()[0] or 1
    hashed_df = passages.withColumn(
        "draw", F.xxhash64("features", "tags") / 2.0**64 + 0.5
    )
    oversampled = (
        hashed_df.filter(F.col("draw") <= 1.25 * n_words / total_words)
        .toArrow()
        .sort_by("draw")
    )
    deduplicated = oversampled.take(run_bounds(oversampled["draw"].to_numpy())[:-1])
    word_offsets = lengths_to_offsets(
        pc.list_value_length(deduplicated["tags"]).to_numpy()
    )[:-1]
    return deduplicated.filter(word_offsets < n_words).drop_columns("draw")


def fit_tagger(
    annotated_df: DataFrame, max_words: int = 600_000, l2_penalty: float = 0.1
) -> crf.Tagger:
    """Fit the CRF on a stratified sample of passages: tagged, untagged and latent.

    Args:
        annotated_df: DataFrame with ``text`` and ``spans`` columns. Each span is a struct of
            ``start`` and exclusive ``end``, in code points. Null spans are ignored. If the optional
            ``is_latent`` column is true, it is only known that some word in the spans is toxic.
        max_words: Sample size limit in words, split equally among the three strata.
        l2_penalty: Strength of the L2 regularisation on the weights.
    """
    spans = F.filter(
        F.coalesce("spans", F.array()), lambda span: span["start"] < span["end"]
    )
    is_latent = F.expr(
        "is_latent IS TRUE" if "is_latent" in annotated_df.columns else "false"
    )
    training_df = annotated_df.select(sanitised_text(), spans, is_latent).toDF(
        "text", "spans", "is_latent"
    )
    schema = "features array<long>, tags array<boolean>, is_latent boolean"
    passages = checkpoint(
        map_batches(training_df, _split_into_passages, schema, rebatch_by_size())
    )
    strata = ("is_latent", "array_max(tags)", "NOT (is_latent OR array_max(tags))")
    sampling_jobs = (
        partial(_sample_passages, passages.filter(condition), max_words // 3)
        for condition in strata
    )
    sample = pa.concat_tables(
        run_concurrently(annotated_df.sparkSession, sampling_jobs)
    )
    features, tags, latent_flags = (
        column.combine_chunks() for column in sample.columns
    )
    return crf.fit(
        features.flatten().to_numpy().reshape(-1, _N_FEATURES),
        np.asarray(tags.flatten()),
        tags.value_parent_indices().to_numpy(),
        np.asarray(latent_flags),
        l2_penalty,
    )


def score_toxicity(docs: DataFrame, tagger: crf.Tagger) -> DataFrame:
    """Score each document by running forward-backward over its full text, without a shuffle.

    Scores depend only on the text. A null text, or one without words, scores 0 and has no spans.
    Rows are independent, so null and duplicate ids pass through; other columns are ignored. Even a
    very long text is one sequence in one task, which needs tens of times its size in memory.

    Returns:
        A DataFrame with ``doc_id``; ``score``, the probability that at least one candidate word is
        toxic (noisy-OR), or the highest marginal if there are no candidates; and ``spans``, the
        runs of words with a marginal above 0.5, as code point offsets with exclusive ends.
    """
    tagger_bc = docs.sparkSession.sparkContext.broadcast(tagger)

    def score_batch(piece: pa.RecordBatch) -> Columns:
        model = tagger_bc.value
        words = Words(piece["text"])
        features, word_ids = _extract_features(words)
        emissions = model.emissions(features)[word_ids]
        marginals, _, _ = crf.forward_backward(emissions, model.transition, words.rows)
        max_marginal = np.zeros(len(piece))
        prob_none_toxic = np.ones(len(piece))
        np.maximum.at(max_marginal, words.rows, marginals)
        is_candidate = marginals >= _MIN_CONTRIBUTION
        np.multiply.at(
            prob_none_toxic, words.rows[is_candidate], 1 - marginals[is_candidate]
        )
        return {
            "doc_id": piece["doc_id"],
            "score": np.maximum(max_marginal, 1 - prob_none_toxic),
            "spans": _tags_to_spans(words, marginals > 0.5),
        }

    schema = "doc_id long, score double, spans array<struct<start: int, end: int>>"
    return map_batches(select_texts(docs), score_batch, schema, rebatch_by_size())
