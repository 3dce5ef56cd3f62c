"""Group spelling variants using an exact search for neighbours at edit distance 1.

Split a word at any position, optionally skipping one letter. The prefix is a node in the trie of
all words, and the suffix is a node in the trie of all reversed words (Belazzougui, "Faster and
space-optimal edit distance 1 dictionary", 2009). Two words are one edit apart if and only if they
share such a node pair: a substitution if both skip a letter, otherwise an insertion.

A pair has at most one word per letter of the alphabet plus one, all neighbours of each other. Each
pair is therefore aggregated to its counts and most frequent word, without enumerating neighbours.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sojourn.llm.shingles import extract_words
from sojourn.llm.tables import select_texts
from sojourn.llm.trie import ROOT, with_trie_paths
from sojourn.operators.grouping import Grouping
from sojourn.sources.scratch import checkpoint

LATIN_LETTER = r"[A-Za-zÀ-ÿ]"


def extract_word_occurrences(
    docs: DataFrame, min_length: int = 1, letter_pattern: str = LATIN_LETTER
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` letters.

    Only A to Z are lower-cased. Null and empty texts have no words, duplicate rows are not removed,
    and ids may be null. Other columns are ignored. One task holds all words of a long text.
    """
    words = extract_words(F.col("text"), f"{letter_pattern}{{{max(1, min_length)},}}")
    return select_texts(docs).select("doc_id", F.explode(words).alias("word"))


def count_words(
    occurrences: DataFrame, min_length: int = 6, min_count: int = 5
) -> DataFrame:
    """Return each non-null ``word`` that meets both thresholds, with its row count ``n``."""
    long_words = occurrences.filter(F.length("word") >= min_length)
    return (
        long_words.groupBy("word")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") >= min_count)
    )


def _build_trie_node_pairs(words: DataFrame) -> DataFrame:
    """Return the splits of each word whose ``prefix`` and ``suffix`` nodes other words may share.

    ``skips`` marks splits that omit a letter. Deleting any letter of a run such as ``ss`` gives the
    same shorter word, so ``shortens`` is set only for the first.
    """
    forward = with_trie_paths(words, "word", "prefixes").withColumn(
        "reversed", F.reverse("word")
    )
    return (
        with_trie_paths(forward, "reversed", "suffixes")
        .selectExpr(
            "id",
            "n",
            "split(word, '') AS letters",
            f"array_prepend(prefixes, {ROOT}L) AS prefixes",
            f"array_prepend(suffixes, {ROOT}L) AS suffixes",
        )
        .selectExpr("*", "posexplode(prefixes) AS (cut, prefix)")
        .selectExpr("*", "explode(array(false, true)) AS skips")
        .selectExpr(
            "id",
            "n",
            "prefix",
            "get(suffixes, size(letters) - cut - int(skips)) AS suffix",
            "skips",
            "skips AND get(letters, cut) IS DISTINCT FROM get(letters, cut - 1) AS shortens",
        )
        .filter("suffix IS NOT NULL")
    )


def _summarise_neighbours(words: DataFrame) -> DataFrame:
    """Return the neighbour count and ``best`` candidate for each ``id`` that has neighbours.

    ``best`` is the most frequent of the word and its neighbours. A word with a count of 0 can have
    neighbours, but does not count as one.
    """
    pair_window = Window.partitionBy("prefix", "suffix")
    aggregates = {
        "n_longer": F.expr("count_if(n > 0 AND skips)"),
        "n_shortening": F.expr("count_if(n > 0 AND shortens)"),
        "n_shorter": F.expr("count_if(n > 0 AND NOT skips)"),
        "best": F.max(F.expr("struct(n, -id AS earliness)")),
    }
    n_neighbours = (
        "IF(skips, n_longer - int(n > 0) + IF(shortens, n_shorter, 0), n_shortening)"
    )
    return (
        _build_trie_node_pairs(words)
        .withColumns(
            {
                name: aggregate.over(pair_window)
                for name, aggregate in aggregates.items()
            }
        )
        .filter("n_longer + n_shorter > int(n > 0)")
        .groupBy("id")
        .agg(F.expr(f"sum({n_neighbours}) AS n_near"), F.max("best").alias("best"))
    )


def _resolve_root_forms(variants: DataFrame) -> DataFrame:
    """Resolve each ``word``'s chain of ``form`` links to its ``root`` by pointer jumping."""
    resolved = checkpoint(variants.withColumn("root", F.col("form")))
    while True:
        next_hops = resolved.selectExpr("word AS root", "root AS further")
        joined = checkpoint(
            Grouping.measure(resolved, "root").attach(resolved, next_hops, "left")
        )
        if joined.filter("further IS NOT NULL").isEmpty():
            return resolved
        resolved = joined.withColumn("root", F.coalesce("further", "root")).drop(
            "further"
        )


def group_variants(
    vocabulary: DataFrame, min_ratio: float = 5, unlisted: DataFrame | None = None
) -> DataFrame:
    """Link each word to a much more frequent word at edit distance 1, if one exists.

    An edit inserts, deletes or substitutes one code point. Counts of duplicate words are summed.
    Rows with a null or empty word, or without a positive count, are skipped; other columns are
    ignored, and empty input gives an empty result. Time per word is linear in its length.

    Args:
        vocabulary: DataFrame with ``word`` and its count ``n``, as returned by ``count_words``.
        min_ratio: Minimum ratio of the form's count to the word's count. Must exceed 1.
        unlisted: Additional ``word`` values to look up, such as those too rare for the vocabulary.
            Each out-of-vocabulary word gets its most frequent neighbour as its form and an ``n``
            of 0. These words never count as neighbours, so they do not affect other rows.

    Returns:
        One row per ``word``. ``form`` is its most frequent neighbour, with ties broken by code
        point order, or null if that neighbour does not meet ``min_ratio``. ``root`` is the end of
        the chain of forms and identifies the group. ``n`` is the word's count, ``n_near`` its
        number of neighbours and ``form_n`` the count of its form.
    """
    if min_ratio <= 1:
        raise ValueError(
            "min_ratio must exceed 1, or two words could be each other's form"
        )
    entries = vocabulary.selectExpr("word", "bigint(n) AS n").filter("n > 0")
    if unlisted is not None:
        entries = entries.union(unlisted.selectExpr("word", "0L AS n"))
    counts = (
        entries.selectExpr("make_valid_utf8(word) AS word", "n")
        .filter("word <> ''")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    # Ids increase in code point order, so they can break ties without shuffling the word strings.
    words = checkpoint(
        counts.orderBy("word").withColumn("id", F.monotonically_increasing_id())
    )
    word_stats = checkpoint(words.join(_summarise_neighbours(words), "id", "left"))
    variants = (
        word_stats.filter(F.col("best.n") >= min_ratio * F.col("n"))
        .selectExpr("word", "-best.earliness AS id")
        .join(words.selectExpr("id", "word AS form", "n AS form_n"), "id")
        .drop("id")
    )
    return word_stats.join(_resolve_root_forms(variants), "word", "left").selectExpr(
        "word",
        "form",
        "coalesce(root, word) AS root",
        "n",
        "zeroifnull(n_near) AS n_near",
        "form_n",
    )
