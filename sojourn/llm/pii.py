"""PII detection and redaction using weak supervision, with no hand-labelled text.

Regex, gazetteer and context labelers vote on candidate spans. Expectation-maximisation over the
votes in the whole corpus estimates each labeler's accuracy (Dawid and Skene, 1979). The resulting
soft labels train a logistic classifier that also uses a span's shape and context, so it can
decide when the labelers abstain or disagree (Ratner et al., "Data programming", 2016).
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from sojourn.llm.optimise import minimise
from sojourn.llm.pii_candidates import CANDIDATES, KINDS, propose
from sojourn.llm.pii_labelers import LABELERS, Labeler
from sojourn.llm.tables import (
    hash_sample,
    replace_byte_ranges,
    select_texts,
    sanitised_text,
)
from sojourn.llm.tasks import prepare_workers
from sojourn.sources.scratch import checkpoint

# Prior accuracy of each labeler, and the strength of that prior as a pseudo-count of votes.
_PRIOR_ACCURACY = 0.8
_PRIOR_VOTES = 20
_ACCURACY_RANGE = (0.55, 0.99)
_EM_STEPS = 100

# Log-odds of a span with no evidence either way. Negative, so such spans are not flagged.
_BIAS = -0.5

# Each PII kind has its own hash buckets, so collisions cannot mix, say, name and password features.
_BUCKETS_PER_KIND = 2**12
_N_BUCKETS = len(KINDS) * _BUCKETS_PER_KIND


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _log_odds(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))


def estimate_accuracies(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy when it does not abstain, assuming independent errors.

    Args:
        votes: One row per vote pattern and one column per labeler.
        counts: Number of spans with each pattern.
    """
    accuracies = np.full(votes.shape[1], _PRIOR_ACCURACY)
    n_votes = counts @ np.abs(votes) + _PRIOR_VOTES
    for _ in range(_EM_STEPS):
        pii_probability = _sigmoid(votes @ _log_odds(accuracies))[:, None]
        n_correct = counts @ (
            (votes > 0) * pii_probability + (votes < 0) * (1 - pii_probability)
        )
        accuracies = ((n_correct + _PRIOR_VOTES * _PRIOR_ACCURACY) / n_votes).clip(
            *_ACCURACY_RANGE
        )
    return accuracies


def _apply_labelers(span: Column, labelers: Mapping[str, Labeler]) -> Column:
    return F.array(*(labeler(span) for labeler in labelers.values()))


def _kind_index(span: Column) -> Column:
    return F.array_position(F.lit(list(KINDS)), span["kind"]) - 1


def _extract_features(span: Column) -> Column:
    """Hash a span's shape, first and last words, and adjacent words into feature buckets."""
    shape = F.regexp_replace(
        F.regexp_replace(span["value"], r"\p{L}+", "a"), r"\d", "0"
    )
    words = [
        F.regexp_extract(span["value"], r"^\p{L}+", 0),
        F.regexp_extract(span["value"], r"(?<!\p{L})\p{L}++$", 0),
        F.regexp_extract(span["before"], r"(\p{L}+)\P{L}*$", 1),
        F.regexp_extract(span["after"], r"\p{L}+", 0),
    ]
    hashes = (
        F.xxhash64(F.lit(index), F.nullif(F.lower(feature), F.lit("")))
        for index, feature in enumerate([shape, *words])
    )
    offset = _kind_index(span) * _BUCKETS_PER_KIND
    return F.array(
        *((offset + F.pmod(value, _BUCKETS_PER_KIND)).cast("int") for value in hashes)
    )


def _fit_classifier(
    votes: np.ndarray, buckets: np.ndarray, prior_vote_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit vote and bucket weights by logistic regression with a unit L2 penalty.

    Vote weights are regularised toward ``prior_vote_weights`` and bucket weights toward zero. Each
    example is also included with its votes masked. Otherwise the votes alone would explain the soft
    label, and the model would learn nothing from the text features.
    """
    soft_labels = np.tile(_sigmoid(_BIAS + votes @ prior_vote_weights), 2)
    votes, buckets = np.vstack([votes, np.zeros_like(votes)]), np.vstack(
        [buckets, buckets]
    )
    prior = np.append(prior_vote_weights, np.zeros(_N_BUCKETS))

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        vote_weights, bucket_weights = np.split(weights, [len(prior_vote_weights)])
        logits = _BIAS + votes @ vote_weights + bucket_weights[buckets].sum(axis=1)
        errors = _sigmoid(logits) - soft_labels
        deviation = weights - prior
        bucket_gradient = np.bincount(
            buckets.ravel(), np.repeat(errors, buckets.shape[1]), _N_BUCKETS
        )
        loss = (
            np.logaddexp(0, logits).sum()
            - soft_labels @ logits
            + deviation @ deviation / 2
        )
        return loss, np.append(errors @ votes, bucket_gradient) + deviation

    return tuple(np.split(minimise(objective, prior), [len(prior_vote_weights)]))


def _extract_candidates(docs: DataFrame) -> Column:
    prepare_workers(docs.sparkSession)
    return F.arrow_udf(propose, from_arrow_type(CANDIDATES))(sanitised_text())


def _array_literal(values: np.ndarray) -> Column:
    """Build an array literal from a single string to avoid one JVM call per element."""
    return F.split(F.lit(",".join(f"{value:.4g}" for value in values)), ",").cast(
        "array<double>"
    )


@dataclass(frozen=True)
class SpanClassifier:
    """Classifies candidate spans as PII or not.

    Attributes:
        labelers: The labelers, keyed by name.
        accuracies: Estimated accuracy of each labeler.
        vote_weights: Weight of each labeler's vote in a span's log-odds.
        bucket_weights: Weight of each hashed text feature.
    """

    labelers: Mapping[str, Labeler]
    accuracies: dict[str, float]
    vote_weights: np.ndarray
    bucket_weights: np.ndarray

    def log_odds(self, span: Column) -> Column:
        """Return a candidate's log-odds. Positive values are classified as PII."""
        contributions = F.concat(
            F.zip_with(
                _apply_labelers(span, self.labelers),
                _array_literal(self.vote_weights),
                lambda a, b: a * b,
            ),
            F.transform(
                _extract_features(span),
                lambda bucket: _array_literal(self.bucket_weights)[bucket],
            ),
        )
        return F.aggregate(
            contributions, F.lit(_BIAS), lambda acc, weight: acc + weight
        )

    def spans(self, docs: DataFrame) -> Column:
        """Return the base spans and accepted candidates in the ``text`` column of ``docs``."""
        return F.filter(
            _extract_candidates(docs),
            lambda span: span["is_base"] | (self.log_odds(span) > 0),
        )


def fit_span_classifier(
    docs: DataFrame,
    labelers: Mapping[str, Labeler] = LABELERS,
    max_examples: int = 20_000,
) -> SpanClassifier:
    """Fit a span classifier on the unlabelled ``text`` of a corpus.

    Accuracies are estimated from the votes on all candidates, collecting only the count of each
    vote pattern to the driver. If there are no candidates, every labeler keeps its prior accuracy.

    Args:
        docs: The corpus.
        labelers: Functions that map a candidate to a vote; see ``pii_labelers``.
        max_examples: Maximum number of distinct candidates used to train the final classifier.
    """
    span = F.col("span")
    examples = checkpoint(
        docs.select(F.explode_outer(_extract_candidates(docs)).alias("span"))
        .where(span.isNotNull())
        .groupBy(
            _apply_labelers(span, labelers).alias("votes"),
            _extract_features(span).alias("buckets"),
        )
        .count()
    )
    pattern_counts = sorted(examples.groupBy("votes").agg(F.sum("count")).collect())
    votes = np.array([pattern for pattern, _ in pattern_counts]).reshape(
        -1, len(labelers)
    )
    accuracies = estimate_accuracies(
        votes, np.array([count for _, count in pattern_counts])
    )

    weights = _log_odds(accuracies), np.zeros(_N_BUCKETS)
    if sample := hash_sample(examples, max_examples, "votes", "buckets").collect():
        votes, buckets, _ = map(np.array, zip(*sample))
        weights = _fit_classifier(votes, buckets, _log_odds(accuracies))
    return SpanClassifier(labelers, dict(zip(labelers, accuracies.tolist())), *weights)


def find_personal_data(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Detect PII spans in the full text of each document, without a shuffle.

    A null or empty text has no spans. Base spans of different kinds may overlap; spans added by the
    classifier never do. Rows are processed independently, so null and duplicate ids pass through;
    other columns are ignored. Even a very long text is scanned in full by a single task, which
    needs a few times the text's size in memory.

    Returns:
        ``doc_id`` and ``spans``. Each span has ``kind``, ``start`` and exclusive ``end`` in code
        points, and ``is_base``. Spans are sorted in ``KINDS`` order, then by start.
    """

    def with_sort_key(span: Column) -> Column:
        fields = (
            span[name].alias(name) for name in ("kind", "start", "end", "is_base")
        )
        return F.struct(_kind_index(span).alias("rank"), *fields)

    sorted_spans = F.sort_array(F.transform(classifier.spans(docs), with_sort_key))
    spans = F.transform(sorted_spans, lambda span: span.dropFields("rank"))
    return select_texts(docs).select("doc_id", spans.alias("spans"))


def redact(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans share one placeholder. Null texts stay null, and all rows and other columns
    are preserved.
    """

    def to_byte_range(span: Column) -> Column:
        bounds = (span[f"byte_{bound}"].alias(bound) for bound in ("start", "end"))
        return F.struct(
            *bounds, F.format_string("[%s]", F.upper(span["kind"])).alias("mark")
        )

    spans = F.sort_array(F.transform(classifier.spans(docs), to_byte_range))
    redacted = replace_byte_ranges(
        sanitised_text().cast("binary"), spans, lambda span: span["mark"]
    )
    return docs.withColumn(
        "text", F.when(F.col("text").isNotNull(), redacted.cast("string"))
    )
