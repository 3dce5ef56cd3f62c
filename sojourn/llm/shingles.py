"""Column expressions for extracting words and building shingles (word n-grams)."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def extract_words(text: Column, pattern: str) -> Column:
    """Lowercase ASCII letters only, then return all matches of ``pattern``."""
    is_ascii = F.length(text) == F.octet_length(text)
    translated = F.translate(text, ascii_uppercase, ascii_lowercase)
    lowercased = F.when(is_ascii, F.lower(text)).otherwise(translated)
    return F.regexp_extract_all(lowercased, F.lit(pattern), 0)


def build_shingles(
    words: Column, count: Column, size: Column | int, max_size: int
) -> Column:
    """Return the first ``count`` shingles of ``size`` words as structs null-padded to ``max_size``.

    Exploded shingles are hashed in generated code, several times faster than in a ``transform``.
    """
    lengths = (F.when(F.lit(size) > n, count).otherwise(0) for n in range(max_size))
    return F.arrays_zip(
        *(F.slice(words, n + 1, length) for n, length in enumerate(lengths))
    )
