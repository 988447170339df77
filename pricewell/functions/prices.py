"""Price expressions: reading price text, storage rounding and per-kg prices."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from pricewell.functions.text import NULL_TOKENS, col_of

# A signed decimal number with an optional exponent, spaces allowed around it.
NUMBER_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

PRICE_TYPE = DecimalType(12, 2)
WEIGHT_TYPE = DecimalType(10, 3)
STAGED_PRICE_TYPE = DecimalType(16, 2)
MEAN_TYPE = DecimalType(12, 2)


def price_number(text: str | Column) -> Column:
    """The price as a double when the text is a number, else null."""
    t = col_of(text)
    # The cast itself ignores spaces around the number.
    return F.when(t.rlike(NUMBER_TEXT), t.try_cast("double"))


def price_is_bad(text: str | Column, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """True for text that is neither missing, a missing-value token nor a number."""
    t = col_of(text)
    return t.isNotNull() & ~t.isin(*tokens) & ~t.rlike(NUMBER_TEXT)


def quantize(c: str | Column, dtype: DecimalType) -> Column:
    """Round half away from zero to the type's scale; null when it does not fit."""
    return col_of(c).try_cast(dtype)


def price_per_kg(price: str | Column, weight: str | Column) -> Column:
    """Price divided by weight in doubles, a weight of 0 read as 1."""
    w = col_of(weight)
    return col_of(price) / F.when(w == 0, F.lit(1.0)).otherwise(w)


def default_weight(weight: str | Column) -> Column:
    """A stored weight, or 1.000 when it is null (kept decimal, not double)."""
    return F.coalesce(col_of(weight), F.lit(1).cast(WEIGHT_TYPE))


def price_numeric(price: str | Column) -> Column:
    """A stored price re-read from its text with thousands separators removed."""
    return F.translate(col_of(price).cast("string"), ",", "").try_cast(PRICE_TYPE)


def staged_price_per_kg(price: str | Column, weight: str | Column) -> Column:
    """Exact decimal price / weight rounded half away from zero to 2 places.

    A null weight reads as 1; a zero weight gives null instead of an error.
    """
    q = F.try_divide(col_of(price), default_weight(weight))
    return F.round(q, 2).try_cast(STAGED_PRICE_TYPE)
