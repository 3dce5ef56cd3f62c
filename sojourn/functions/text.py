"""Helpers for cleaning and parsing codes, labels and numbers stored as strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sojourn.functions.logic import ColumnOrName, as_column, null_if_in

# Placeholder values the warehouse uses for missing codes.
PLACEHOLDERS = ("NA", "(ND)", "(NF)", "(NR)")

# Stays well below the 255-byte file system limit on names.
_MAX_FOLDER_NAME_LENGTH = 100


def without_placeholder(code: ColumnOrName) -> Column:
    """Replace codes that exactly match a warehouse placeholder with null."""
    return null_if_in(code, PLACEHOLDERS)


def zero_pad(code: ColumnOrName, width: int) -> Column:
    """Left-pad with zeros to ``width``. Unlike ``lpad``, this never truncates a longer code."""
    return F.lpad(code, F.greatest(F.length(code), F.lit(width)), "0")


def parse_unsigned_int(text: ColumnOrName, max_digits: int = 9) -> Column:
    """Parse one to ``max_digits`` ASCII digits as an integer. Any other input returns null."""
    text = as_column(text)
    return F.when(text.rlike(rf"\A[0-9]{{1,{max_digits}}}\z"), text.cast("int"))


def decimal_comma_number(text: ColumnOrName) -> Column:
    """Parse digits with an optional decimal comma (``17,2``) as a double, or null if invalid."""
    text = as_column(text)
    normalised = F.translate(text, ",", ".")
    return F.when(text.rlike(r"\A[0-9]+(,[0-9]+)?\z"), normalised.cast("double"))


def get_split_part(text: ColumnOrName, position: int, separator: str = "_") -> Column:
    """Split on ``separator`` and return the part at the 1-based ``position``."""
    return F.split_part(text, F.lit(separator), F.lit(position))


def title_case(text: ColumnOrName) -> Column:
    """Convert to title case, starting a word after anything but a letter, digit or apostrophe.

    ``initcap`` only starts a word after a space, so it mishandles ``Aix-En-Provence``.
    """

    def capitalise(word: Column) -> Column:
        return F.concat(
            F.upper(F.left(word, F.lit(1))), F.lower(F.substr(word, F.lit(2)))
        )

    words = F.split(text, r"(?<=[^\p{L}\p{Nd}'])")
    return F.array_join(F.transform(words, capitalise), "")


def safe_folder_name(text: ColumnOrName) -> Column:
    """Build a readable, portable ASCII folder name with a checksum suffix to avoid collisions."""
    slug = F.left(
        F.regexp_replace(text, "[^A-Za-z0-9]+", "_"), F.lit(_MAX_FOLDER_NAME_LENGTH)
    )
    return F.concat(slug, F.lit("-"), F.lower(F.hex(F.crc32(F.encode(text, "UTF-8")))))
