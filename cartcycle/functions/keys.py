"""Customer keys.

The feed writes customer numbers as text: ``10000346.0``, ``10000346``, padded with
blanks, or ``nan`` and empty text for anonymous buyers. Every job identifies a
customer by the integer key, never by the text.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Digits, optionally followed by a decimal point and zeros.
_INTEGRAL_TEXT = r"^([0-9]+)(\.0+)?$"
# The same and nothing else, not even a line break at the end.
_BARE_INTEGRAL = r"\A[0-9]+(\.0+)?\z"


def strip_blanks(col: Column) -> Column:
    """Remove leading and trailing white space (tabs and line breaks too)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def customer_key(col: Column) -> Column:
    """The bigint a customer-number text spells, or NULL for anonymous or non-integral text.

    Nearly all lines hold a bare number, which one match and a cut at the point
    settle. Only other texts are stripped and taken apart, at several times the cost.
    """
    text = strip_blanks(col)
    return (
        F.when(col.rlike(_BARE_INTEGRAL), F.substring_index(col, ".", 1).try_cast("bigint"))
        .when(text.rlike(_INTEGRAL_TEXT), F.regexp_extract(text, _INTEGRAL_TEXT, 1).try_cast("bigint"))
    )
