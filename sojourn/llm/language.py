"""Language identification by word frequency, with backoff to shorter character n-grams.

Implements Jauhiainen, Lindén and Jauhiainen, "HeLI, a word-based backoff method for language
identification" (2016). A word in any language's vocabulary is scored by its log frequency in each
language. An out-of-vocabulary word gets the mean score of its longest in-vocabulary n-grams.

The vocabulary grows with the corpus, so it stays in a DataFrame and only common words are
broadcast. These are enough to classify most texts; the full vocabulary is joined only where the
remaining words could affect the result.

A word is a sequence of letters and marks. In scripts without spaces this can be a whole sentence,
so sequences longer than 32 code points are split into words of that length plus a remainder.
"""

import json
from dataclasses import dataclass
from functools import cached_property, partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sojourn.llm.tables import (
    find_weight_threshold,
    evaluate_once,
    materialise,
    select_texts,
    sanitised_text,
)
from sojourn.llm.tasks import (
    Batches,
    Columns,
    rebatch_by_size,
    expand_ranges,
    lists_of,
    map_batches,
    lengths_to_offsets,
    run_bounds,
)
from sojourn.llm.words import Words, distinct, hash_strings, combine_hashes
from sojourn.operators.grouping import Grouping
from sojourn.operators.joins import join_lookup
from sojourn.sources.scratch import checkpoint

UNDETERMINED = "und"

# Words at least this frequent are broadcast, most frequent first, up to the size limit.
COMMON_FREQUENCY = 1e-5
MAX_BROADCAST_BYTES = 32 * 1024**2
_ENTRY_BYTES = 32

# A feature is typical ("usual" in column and field names) if it is at least this frequent in some
# language. Random letter sequences never reach this threshold.
_TYPICAL_WORD_FREQUENCY = 1e-5

# Maximum number of (text, language) scores that a task holds in memory.
_MAX_TOTALS = 2**21

_WHOLE_WORD = 0
_LETTER = 1

# With this margin over every other language, the posterior rounds to 1 in double precision.
_DECISIVE_MARGIN = 45.0


class _FeatureFrequencies:
    """Lookup from feature hash to per-language gains, for features of a single size."""

    def __init__(self, features: pa.Table, languages: list[str]):
        hashes = hash_strings(features["feature"].to_pylist())
        order = np.argsort(hashes, kind="stable")
        self._bounds = run_bounds(hashes[order])
        self._index = pd.Index(hashes[order][self._bounds[:-1]])
        self._languages = pd.Index(languages).get_indexer(features["lang"].to_pylist())[
            order
        ]
        self._gains = features["gain"].to_numpy()[order]

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the index of each feature, or -1 if it is not in the lookup."""
        return self._index.get_indexer(hashes)

    def add(self, totals: np.ndarray, rows: np.ndarray, indices: np.ndarray) -> None:
        """Add the gains of the features at ``indices`` to a text-by-language matrix, in place."""
        entries, occurrences = expand_ranges(
            self._bounds[indices], self._bounds[indices + 1] - self._bounds[indices]
        )
        cells = rows[occurrences] * totals.shape[1] + self._languages[entries]
        totals += np.bincount(cells, self._gains[entries], totals.size).reshape(
            totals.shape
        )


@dataclass(frozen=True)
class LanguageModel:
    """Word and n-gram statistics for each language.

    Attributes:
        features: DataFrame of ``size`` (0 for a whole word), ``feature``, its maximum ``frequency``
            and its ``gains``. For each ``lang`` that has the feature, ``gain`` is its log frequency
            minus the log frequency assumed for unseen features. Can be saved to storage.
        max_gram: Maximum n-gram length.
        usual_shares: For each learned label, the expected fraction of maximum-length n-grams in an
            unseen text that are typical.
    """

    features: DataFrame
    max_gram: int
    usual_shares: dict[str, float]

    @property
    def languages(self) -> list[str]:
        """The learned labels, sorted."""
        return sorted(self.usual_shares)


@dataclass
class _CommonWordScorer:
    """Scores texts by their common words. Any other word changes a margin by at most ``swing``."""

    features: pa.Table
    letters: str
    languages: list[str]
    swing: float

    @cached_property
    def _known(self) -> tuple[_FeatureFrequencies, pd.Index]:
        return _FeatureFrequencies(self.features, self.languages), pd.Index(
            hash_strings(self.letters)
        )

    def score(self, piece: pa.RecordBatch, min_likeness: float) -> Columns:
        """Return each text's per-language ``totals`` and the ``pending`` words still to look up."""
        words, (common_words, letters) = Words(piece["text"]), self._known
        sum_per_text = partial(np.bincount, minlength=len(piece))
        totals = np.zeros((len(piece), len(self.languages)))
        indices = common_words.find(words.hash(words.starts, words.ends))
        common_words.add(totals, words.rows[indices >= 0], indices[indices >= 0])
        starts, ends, rows = (
            values[indices < 0] for values in (words.starts, words.ends, words.rows)
        )
        n_letters = sum_per_text(words.rows, words.ends - words.starts)
        n_typical = n_letters - sum_per_text(rows, ends - starts)

        required_margin = _DECISIVE_MARGIN + self.swing * sum_per_text(rows)
        is_ambiguous = (totals >= (totals.max(axis=1) - required_margin)[:, None]).sum(
            axis=1
        ) > 1
        is_unresolved = is_ambiguous | (n_typical < min_likeness * n_letters)
        # A word with a known first letter can always be scored; other words may reduce coverage.
        is_pending = is_unresolved[rows] | (
            letters.get_indexer(words.hash(starts, starts + 1)) < 0
        )
        slices = map(slice, starts[is_pending].tolist(), ends[is_pending].tolist())
        pending_words = pa.array(
            [words.text[word_slice] for word_slice in slices], pa.string()
        )
        return {
            "doc_id": piece["doc_id"],
            "has_letter": words.has_letter(),
            "n_words": sum_per_text(words.rows),
            "n_letters": n_letters,
            "n_usual": n_typical,
            "totals": lists_of(
                np.arange(len(piece) + 1) * totals.shape[1], totals.ravel()
            ),
            "pending": lists_of(
                lengths_to_offsets(sum_per_text(rows[is_pending])), pending_words
            ),
        }


def _count_words(piece: pa.RecordBatch) -> Columns:
    words = Words(piece["text"])
    language_ids = piece["lang"].dictionary_encode().indices.to_numpy()[words.rows]
    unique_indices, group_ids = distinct(
        combine_hashes(words.hash(words.starts, words.ends), language_ids)
    )
    slices = map(
        slice,
        words.starts[unique_indices].tolist(),
        words.ends[unique_indices].tolist(),
    )
    return {
        "lang": piece["lang"].take(words.rows[unique_indices]),
        "word": [words.text[word_slice] for word_slice in slices],
        "n": np.bincount(group_ids),
    }


def _explode_ngrams(words: DataFrame, max_gram: int) -> DataFrame:
    """Return one row per n-gram of each word. Words are padded with spaces, except for unigrams."""
    return (
        words.withColumn("size", F.explode(F.lit(list(range(1, max_gram + 1)))))
        .withColumn("padded", F.expr("if(size > 1, concat(' ', word, ' '), word)"))
        .where("length(padded) >= size")
        .withColumn("at", F.expr("explode(sequence(1, length(padded) - size + 1))"))
        .select(
            *words.columns,
            "size",
            F.expr("substring(padded, at, size)").alias("feature"),
        )
    )


def fit_languages(
    labelled_docs: DataFrame, max_gram: int = 4, min_frequency: float = 0.0
) -> LanguageModel:
    """Fit word and n-gram frequencies on all rows of ``text`` and ``lang``, skipping null labels.

    Args:
        labelled_docs: The training documents.
        max_gram: Maximum n-gram length.
        min_frequency: Features rarer than this in a language are pruned, so scoring backs off to
            shorter ones. By default nothing is pruned.
    """
    texts = labelled_docs.select(
        F.col("lang").cast("string"), sanitised_text().alias("text")
    ).dropna()
    batch_counts = map_batches(
        texts, _count_words, "lang string, word string, n long", rebatch_by_size()
    )
    word_counts = checkpoint(
        batch_counts.groupBy("lang", "word").agg(F.sum("n").alias("n"))
    )
    word_features = word_counts.selectExpr(
        "lang", f"{_WHOLE_WORD} AS size", "word AS feature", "n"
    )
    ngram_counts = (
        _explode_ngrams(word_counts, max_gram)
        .groupBy("lang", "size", "feature")
        .agg(F.sum("n").alias("n"))
    )
    counts = word_features.unionByName(checkpoint(ngram_counts))
    totals = checkpoint(counts.groupBy("lang", "size").agg(F.sum("n").alias("total")))
    # Smoothing: an unseen feature gets half the lowest frequency possible in any language.
    frequency_floor = F.greatest(1 / F.max("total"), F.lit(min_frequency))
    normalisers = totals.join(
        totals.groupBy("size").agg((frequency_floor / 2).alias("unseen")), "size"
    )
    frequency = F.col("n") / F.col("total")
    gain = F.struct("lang", F.log(frequency / F.col("unseen")).alias("gain"))
    filtered_counts = join_lookup(
        counts, normalisers, ["lang", "size"], n_facts=totals.count()
    ).where(frequency >= min_frequency)
    features = filtered_counts.groupBy("size", "feature").agg(
        F.max(frequency).alias("frequency"), F.collect_list(gain).alias("gains")
    )
    # Good-Turing: singletons estimate the probability mass of unseen n-grams (Good, 1953).
    is_recurring = (
        (F.col("size") == max_gram)
        & (F.col("n") > 1)
        & (frequency >= _TYPICAL_WORD_FREQUENCY)
    )
    typical_fractions = filtered_counts.groupBy("lang").agg(
        F.sum(F.when(is_recurring, frequency).otherwise(0.0))
    )
    return LanguageModel(
        materialise(features), max_gram, dict(typical_fractions.collect())
    )


def _build_common_word_scorer(model: LanguageModel) -> _CommonWordScorer:
    """Build the scorer to broadcast from the model's common words and known letters."""
    features = model.features
    size = F.col("size")
    frequency = F.col("frequency")
    is_common = (size == _WHOLE_WORD) & (
        frequency >= max(COMMON_FREQUENCY, _TYPICAL_WORD_FREQUENCY)
    )
    n_bytes = F.size("gains") * (F.octet_length("feature") + _ENTRY_BYTES)
    threshold = find_weight_threshold(
        features.where(is_common), frequency, n_bytes, MAX_BROADCAST_BYTES
    )
    is_broadcast = is_common & (frequency >= threshold)

    in_all_languages = F.size("gains") == len(model.languages)
    gain_range = F.array_max("gains.gain") - F.when(
        in_all_languages, F.array_min("gains.gain")
    ).otherwise(0)
    max_gain_range, letters = features.agg(
        F.max(F.when(is_broadcast, 0.0).otherwise(gain_range)),
        F.concat_ws("", F.collect_list(F.when(size == _LETTER, F.col("feature")))),
    ).first()
    broadcast_features = (
        features.where(is_broadcast).select("feature", F.inline("gains")).toArrow()
    )
    return _CommonWordScorer(
        broadcast_features, letters, model.languages, max_gain_range
    )


def _array_literal(values: list, kind: str) -> Column:
    """Build an array literal of any length from a single JSON string."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{kind}>")


def _exact_sum(column: str, scale: int = 14) -> Column:
    """Sum as decimals, so the result is independent of row order and ties are preserved."""
    return F.sum(F.col(column).cast(f"decimal(18, {scale})")).cast("double")


def _score_words(words: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute ``gains`` and ``n_usual`` per distinct ``word`` that is known or has known n-grams.

    For a typical word, ``n_usual`` is its length. Otherwise it is the length scaled by the fraction
    of the word's maximum-length n-grams that are typical.
    """
    # Force a sort-merge join: Spark goes by size on disk, but the table is far larger in memory.
    size = F.col("size")
    features = model.features.hint("merge")
    features = features.withColumn(
        "is_usual", F.col("frequency") >= _TYPICAL_WORD_FREQUENCY
    )
    word_features = features.where(size == _WHOLE_WORD).selectExpr(
        "feature AS word", "gains", "is_usual"
    )
    joined_words = checkpoint(words.join(word_features, "word", "left"))
    atypical_words = joined_words.where("is_usual IS NOT TRUE").selectExpr(
        "word", "gains IS NULL AS is_new"
    )
    ngrams = _explode_ngrams(atypical_words, model.max_gram).where(
        F.col("is_new") | (size == model.max_gram)
    )
    known_ngrams = Grouping.measure(ngrams, "size", "feature").attach(
        ngrams, features.where(size != _WHOLE_WORD)
    )
    # A whole-word match takes precedence over n-grams and, if typical, counts for all of them.
    ngram_count = F.greatest(
        F.length("word") + 2 * (model.max_gram > 1) - model.max_gram + 1, F.lit(1)
    )
    fraction = F.when(size > model.max_gram, 1).when(
        size == model.max_gram, 1 / ngram_count
    )
    matches = (
        joined_words.where("gains IS NOT NULL")
        .withColumn("size", F.lit(model.max_gram + 1))
        .union(
            known_ngrams.selectExpr(
                "word", "IF(is_new, gains, NULL)", "is_usual", "size"
            )
        )
        .withColumn("n_usual", F.when(F.col("is_usual"), fraction * F.length("word")))
    )
    longest_matches = F.filter("found", lambda entry: entry["size"] == F.col("longest"))
    return (
        matches.groupBy("word")
        .agg(
            F.max(size).alias("longest"),
            F.expr("collect_list(struct(size, gains)) AS found"),
            _exact_sum("n_usual", 6).alias("n_usual"),
        )
        .select(
            "word",
            "n_usual",
            F.size(longest_matches).alias("n_known"),
            F.inline(F.flatten(longest_matches["gains"])),
        )
        .groupBy("word", "n_usual", "lang")
        .agg((_exact_sum("gain") / F.max("n_known")).alias("gain"))
        .groupBy("word", "n_usual")
        .agg(F.collect_list(F.struct("lang", "gain")).alias("gains"))
    )


def _add_pending_scores(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the ``pending`` words' scores to ``totals`` and ``n_usual``, and count ``n_unscored``."""
    pending_words = texts.select("row", F.explode("pending").alias("word"))
    pending_scores = (
        Grouping.measure(pending_words, "word")
        .attach(
            pending_words,
            _score_words(pending_words.select("word").distinct(), model).hint("merge"),
        )
        .select("row", "n_usual", F.posexplode("gains").alias("place", "entry"))
        .withColumn("n_usual", F.expr("IF(place = 0, n_usual, NULL)"))
        .groupBy("row", "entry.lang")
        .agg(
            _exact_sum("entry.gain").alias("gain"),
            _exact_sum("n_usual", 6).alias("n_usual"),
            F.expr("count_if(place = 0) AS n_scored"),
        )
        .groupBy("row")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("lang", "gain"))).alias("added"),
            _exact_sum("n_usual", 6).alias("more_usual"),
            F.sum("n_scored").alias("n_scored"),
        )
    )
    updated_columns = {
        "totals": F.zip_with(
            "totals",
            _array_literal(model.languages, "string"),
            lambda total, lang: total + F.zeroifnull(F.try_element_at("added", lang)),
        ),
        "n_usual": F.col("n_usual") + F.zeroifnull("more_usual"),
        "n_unscored": F.size("pending") - F.zeroifnull("n_scored"),
    }
    joined = texts.join(pending_scores, "row", "left").withColumns(updated_columns)
    return joined.select(*texts.columns, "n_unscored")


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_likeness: float = 0.0
) -> DataFrame:
    """Predict the language of each document from its full text alone.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model is
    empty. Ties go to the label that sorts first. Rows are scored independently, so null and
    duplicate ids pass through; other columns are ignored. Even a very long text is scored by a
    single task, which needs tens of times the text's size in memory.

    Args:
        docs: DataFrame with ``doc_id`` and ``text``.
        model: A model returned by ``fit_languages``.
        min_likeness: A text scores 0 unless the proportion of its letters in typical words and
            n-grams is at least this fraction of the expected value for its language. This rejects
            gibberish, which strongly favours one language if it is long enough.

    Returns:
        ``doc_id``, ``lang_pred`` and ``score``: the language's posterior probability times the
        fraction of words that could be scored, so a text in an unknown script gets 0.
    """
    if not (languages := model.languages):
        undetermined = F.lit(UNDETERMINED).alias("lang_pred")
        return select_texts(docs).select(
            "doc_id", undetermined, F.lit(0.0).alias("score")
        )
    broadcast_scorer = docs.sparkSession.sparkContext.broadcast(
        _build_common_word_scorer(model)
    )
    max_rows = max(1, _MAX_TOTALS // len(languages))

    def split_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_size()(batches):
            yield from (
                batch[offset : offset + max_rows]
                for offset in range(0, len(batch), max_rows)
            )

    def score_batch(piece: pa.RecordBatch) -> Columns:
        return broadcast_scorer.value.score(piece, min_likeness)

    schema = """doc_id long, has_letter boolean, n_words long, n_letters double, n_usual double,
        totals array<double>, pending array<string>"""
    scored = map_batches(select_texts(docs), score_batch, schema, split_batches)
    texts = materialise(scored.withColumn("row", F.monotonically_increasing_id()))
    resolved = texts.where("size(pending) = 0").withColumn("n_unscored", F.lit(0))
    final_scores = resolved.unionByName(
        _add_pending_scores(texts.where("size(pending) > 0"), model)
    )

    def softmax_denominator(shift: Column) -> Column:
        return F.aggregate(
            "totals", F.lit(0.0), lambda acc, total: acc + F.exp(total - shift)
        )

    max_total = F.array_max("totals")
    has_letter = F.col("has_letter")
    best_index = F.array_position("totals", max_total).cast("int") - 1
    expected_fraction = F.get(
        _array_literal([model.usual_shares[lang] for lang in languages], "double"),
        best_index,
    )
    meets_min_likeness = F.col("n_usual") >= min_likeness * expected_fraction * F.col(
        "n_letters"
    )
    score = (1 - F.col("n_unscored") / F.col("n_words")) / evaluate_once(
        max_total, softmax_denominator
    )
    label = F.when(
        has_letter, F.get(_array_literal(languages, "string"), best_index)
    ).otherwise(UNDETERMINED)
    return final_scores.select(
        "doc_id",
        label.alias("lang_pred"),
        F.when(has_letter & meets_min_likeness, score).otherwise(0.0).alias("score"),
    )


def find_unknown_language_docs(
    docs: DataFrame, min_likeness: float = 0.4, n_folds: int = 2
) -> DataFrame:
    """Return the ``doc_id`` of each text that matches no language of a partly labelled corpus.

    A model contains every word it was trained on, so a labelled text would always match. To avoid
    this leakage, texts are split into folds, with duplicates in the same fold, and each fold is
    scored by a model trained on the others.

    Null texts and texts without letters are always flagged. Other texts are skipped if the training
    folds yield no model for their label, or an empty model. Empty input gives an empty result; see
    ``identify_languages`` for other edge cases.

    Args:
        docs: DataFrame with ``doc_id``, ``text`` and, where known, ``lang``.
        min_likeness: See ``identify_languages``.
        n_folds: Number of folds. More folds give each model more training data but take longer.

    Raises:
        ValueError: If there are texts with letters, but none of them has a label.
    """
    texts = docs.select("doc_id", "text", F.col("lang").cast("string"))
    fold = F.pmod(F.xxhash64("text"), F.lit(n_folds))
    has_letter = sanitised_text().rlike(r"\p{L}")

    def evaluate_fold(fold_id: int) -> tuple[DataFrame, list[str]]:
        model = fit_languages(texts.where(fold != fold_id))
        held_out = texts.where(fold == fold_id)
        is_known_label = F.array_contains(
            _array_literal(model.languages, "string"), F.col("lang")
        )
        should_score = (
            F.coalesce(is_known_label, F.lit(bool(model.languages))) | ~has_letter
        )
        scored = identify_languages(held_out.where(should_score), model, min_likeness)
        return checkpoint(scored.where("score = 0").select("doc_id")), model.languages

    unknown_by_fold, languages_by_fold = zip(*map(evaluate_fold, range(n_folds)))
    if not any(languages_by_fold) and not texts.where(has_letter).isEmpty():
        raise ValueError(
            "no text has a label in the column lang, so no language can be learned"
        )
    return reduce(DataFrame.union, unknown_by_fold)
