"""A Bloom filter built from column expressions, to drop rows before the shuffle of a join.

Each key sets a few bits of one 64-bit word (Putze, Sanders and Singler, 2007), so a lookup reads
one array element in generated code. Spark injects runtime Bloom filters itself, but only when the
other side is a small scan with a selective predicate, which a computed table never is.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sojourn.sources.scratch import checkpoint

# Cap the filter size, because every task gets a copy.
MAX_FILTER_BYTES = 32 * 1024**2

# The false positive rate is under 1% at the maximum bits per key and 40% at the minimum.
_MAX_BITS_PER_KEY = 16
_MIN_BITS_PER_KEY = 2

_WORDS_PER_PAGE = 1024


def _collect_sorted_bits(position: str) -> Column:
    return F.sort_array(F.collect_list(F.struct(position, "bits")))["bits"].alias(
        "bits"
    )


def build_bloom_predicate(key: str, keys_df: DataFrame, n_keys: int) -> Column:
    """Build a predicate that matches every ``key`` value in ``keys_df``, with few false positives.

    The column must have the same type wherever the predicate is used. ``n_keys`` only sizes the
    filter. With too many keys for a size-capped filter to help, the predicate is always true.
    """
    bits_per_key = min(_MAX_BITS_PER_KEY, 8 * MAX_FILTER_BYTES // max(1, n_keys))
    if bits_per_key < _MIN_BITS_PER_KEY:
        return F.lit(True)
    n_words = max(1, n_keys * bits_per_key // 64)
    word_index = F.pmod(F.xxhash64(key), F.lit(n_words))
    # A 64-bit shift uses only the lowest six bits of the shift amount.
    shifts = range(0, 6 * max(1, bits_per_key // 3), 6)
    bitmask = F.expr(
        " | ".join(f"(1L << (hash({key}, 'bloom') >> {shift}))" for shift in shifts)
    )

    zero_words = keys_df.sparkSession.range(n_words).selectExpr(
        "id AS word", "0L AS bits"
    )
    pages = (
        zero_words.union(keys_df.select(word_index, bitmask))
        .groupBy("word")
        .agg(F.bit_or("bits").alias("bits"))
        .groupBy(F.expr(f"word div {_WORDS_PER_PAGE} AS page"))
        .agg(_collect_sorted_bits("word"))
    )
    words = checkpoint(
        pages.agg(_collect_sorted_bits("page")).select(F.flatten("bits"))
    ).scalar()
    return bitmask.bitwiseAND(F.bitwise_not(words[word_index.cast("int")])) == 0
