"""Text expressions: missing-value tokens and natural-key text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact cell values that the feed export uses for "no value". Matching is exact:
# no trimming and no case folding, so 'none' and ' NA' stay text.
NULL_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan", "None")


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_tokens(c: str | Column, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """The text, or null when it is one of the missing-value tokens."""
    c = col_of(c)
    return F.when(~c.isin(*tokens), c)


def key_text(c: str | Column) -> Column:
    """A key part as text with null read as the empty string.

    Stored and incoming natural keys are compared this way, so a null county
    matches a stored null or a stored ''.
    """
    return F.coalesce(col_of(c).cast("string"), F.lit(""))


def joined_key(*cols: str | Column, sep: str = "|") -> Column:
    """Key parts joined with a separator, each part as in key_text."""
    return F.concat_ws(sep, *[key_text(c) for c in cols])
