"""Split text into fields and parse typed values without raising on malformed input."""

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Report labels for a rolled-up dimension and a missing value.
ALL = "(all)"
UNKNOWN = "(unknown)"


def split_literal(text: Column | str, separator: str) -> Column:
    """Split `text` on a literal separator, preserving empty fields."""
    return F.split(text, re.escape(separator))


def split_part(text: Column | str, separator: str, index: int) -> Column:
    """Return the `split_literal` field at the zero-based `index`, or null if out of range."""
    return F.get(split_literal(text, separator), index)


def substring_after(text: Column | str, separator: str) -> Column:
    """Return the substring after the first separator, or null if the separator is not found."""
    return F.get(F.split(text, re.escape(separator), 2), 1)


def split_fields(text: Column, separator: str) -> Column:
    """Split like `split_literal`, but drop trailing empty fields. Empty text yields an empty array."""
    escaped = re.escape(separator)
    without_trailing_separators = F.regexp_replace(
        text, rf"(?<!{escaped})(?:{escaped})++\z", ""
    )
    trimmed = F.when(text.endswith(separator), without_trailing_separators).otherwise(
        text
    )
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        split_literal(trimmed, separator)
    )


def strict_cast(text: Column, pattern: str, data_type: str) -> Column:
    """Cast `text` to `data_type`, returning null if it does not fully match `pattern` or the cast fails."""
    return F.when(text.rlike(rf"^(?:{pattern})\z"), text.try_cast(data_type))


def whole_number(text: Column) -> Column:
    """Parse ASCII digits with an optional sign as a 64-bit integer, returning null for invalid input."""
    return strict_cast(text, "[+-]?[0-9]+", "bigint")


def ascii_lower(text: Column) -> Column:
    """Lowercase only ASCII letters so that the result is locale-independent."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
