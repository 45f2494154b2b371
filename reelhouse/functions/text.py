"""Text expressions: name formatting, collation-aware ordering keys and word tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Collation that ignores case and accents, used where the listings order or compare text the way
# a case- and accent-insensitive database collation would.
CASE_ACCENT_INSENSITIVE = "UNICODE_CI_AI"

# Word tokens for search: maximal runs of Unicode letters and digits.
WORD_PATTERN = r"[\p{L}\p{N}]+"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def first_upper_rest_lower(col: Column | str) -> Column:
    """First character upper-cased and the rest lower-cased: ``MARY ANN`` gives ``Mary ann``.

    Unlike ``initcap`` only the very first character is raised, whatever it is.
    """
    c = _c(col)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def full_name(first: Column | str, last: Column | str) -> Column:
    """First name, one space, last name; NULL if either part is NULL."""
    return F.concat(_c(first), F.lit(" "), _c(last))


def insensitive(col: Column | str) -> Column:
    """The text under the case- and accent-insensitive collation, for ordering or comparing."""
    return F.collate(_c(col), CASE_ACCENT_INSENSITIVE)


def word_tokens(col: Column | str) -> Column:
    """Lower-cased word tokens of a text; an empty array for NULL text.

    The text is split first, as lower case can add characters that are no letters.
    """
    return F.coalesce(F.transform(F.regexp_extract_all(_c(col), F.lit(WORD_PATTERN), 0), F.lower),
                      F.array().cast("array<string>"))
