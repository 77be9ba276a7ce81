"""String trimming and case normalization."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import btrim, concat_ws, lit, lower, nullif, replace, when

# Unicode space separators (category Zs).
SPACES = " \u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u202f\u205f\u3000"
# All characters that `str.strip` removes: spaces, tabs and line breaks.
WHITE_SPACE = SPACES + "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85\u2028\u2029"
BYTE_ORDER_MARK = "\ufeff"


def trim_spaces(text: Column | str) -> Column:
    """Trim leading and trailing Unicode spaces. Tabs and line breaks are treated as content and preserved."""
    return btrim(text, lit(SPACES))


def lower_case(text: Column | str) -> Column:
    """Lowercase a string using a one-to-one, context-independent case mapping.

    `lower` alone expands a dotted capital I into two code points and maps sigma by its position in the word,
    which would make case variants of the same email address compare unequal.
    """
    return lower(replace(replace(text, lit("İ"), lit("i")), lit("Σ"), lit("σ")))


def normal_email(email: Column | str) -> Column:
    """Normalize an email for comparison by trimming and lowercasing it."""
    return lower_case(trim_spaces(email))


def null_if_empty(text: Column) -> Column:
    return nullif(text, lit(""))


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names of all true conditions as a comma-separated string, in the given order."""
    return concat_ws(
        ",", *[when(condition, name) for name, condition in conditions.items()]
    )
