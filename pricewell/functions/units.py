"""Unit-label normalisation to kilograms or litres.

Two rules are offered. ``unit_weight`` is the loader's rule and is the default,
kept as it is so stored history stays comparable: it divides by 1000 only when
the label contains ' G' or 'ML ', so '500 ML' weighs 500 and '1 GALLON' 0.001.
``unit_weight_corrected`` is the opt-in rule that reads the unit right after the
first number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricewell.functions.text import col_of

# First run of digits with an optional decimal part ('2.5', '12.', '1' of '1,000').
FIRST_NUMBER = r"(\d+\.?\d*)"
# Labels that mean grams or millilitres under the corrected rule: the first
# number, optional spaces, then G or ML not followed by another letter.
GRAM_OR_ML_AFTER_NUMBER = r"^\D*\d+\.?\d*\s*(G|ML)(?!\p{L})"


def _first_number(upper: Column) -> Column:
    # Many labels hold no number. Casting their empty match would raise and catch an error in every such row.
    number = F.when(upper.rlike(r"\d"), F.regexp_extract(upper, FIRST_NUMBER, 1).try_cast("double"))
    return F.coalesce(number, F.lit(1.0))


def unit_weight(unit: str | Column) -> Column:
    """Weight of a unit label under the loader's rule; a null label weighs 1."""
    u = F.upper(col_of(unit))
    thousandth = ~(u.contains("KG") | (u == "L")) & (u.contains(" G") | u.contains("ML "))
    weight = _first_number(u) / F.when(thousandth, F.lit(1000.0)).otherwise(F.lit(1.0))
    return F.when(u.isNull(), F.lit(1.0)).otherwise(weight)


def unit_weight_corrected(unit: str | Column) -> Column:
    """Weight of a unit label with grams and millilitres converted properly."""
    u = F.upper(col_of(unit))
    n = _first_number(u)
    weight = (
        F.when(u.contains("KG"), n)
        .when(u.rlike(GRAM_OR_ML_AFTER_NUMBER), n / 1000.0)
        .otherwise(n)
    )
    return F.when(u.isNull(), F.lit(1.0)).otherwise(weight)
