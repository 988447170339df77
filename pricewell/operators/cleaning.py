"""Cleaning: one cleaned observation per raw feed row.

Adds date parts, fills missing prices with the commodity's exact median over
the whole feed, converts the unit label to a weight and derives the price per
kilogram. Rows are never dropped or reordered by meaning; repeats stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewell.functions.dates import date_parts, day_key
from pricewell.functions.prices import price_per_kg
from pricewell.functions.units import unit_weight, unit_weight_corrected
from pricewell.operators.median import approx_median, exact_median
from pricewell.schema import CLEANED
from pricewell.session import broadcast_if_small, materialize


def commodity_fill_values(typed: DataFrame, exact: bool = True, accuracy: int = 10_000) -> DataFrame:
    """Per commodity, the value given to its missing prices: (commodity, fill).

    Commodities without any numeric price are absent; their rows get 0.
    """
    rows = typed.where(F.col("commodity").isNotNull())
    if exact:
        med = exact_median(rows, ["commodity"], "price").select("commodity", F.col("median").alias("fill"))
    else:
        med = approx_median(rows, ["commodity"], "price", accuracy).select(
            "commodity", F.col("approx_median").alias("fill")
        )
    return med


def commodity_price_medians(typed: DataFrame) -> DataFrame:
    """Per commodity: numeric, missing and unreadable price counts and the median."""
    grouped = (
        typed.where(F.col("commodity").isNotNull())
        .groupBy("commodity")
        .agg(
            F.count("price").alias("known"),
            F.sum(F.when(F.col("price").isNull() & ~F.col("price_bad"), 1).otherwise(0)).cast("long").alias("missing"),
            F.sum(F.when(F.col("price_bad"), 1).otherwise(0)).cast("long").alias("bad"),
        )
    )
    med = exact_median(typed.where(F.col("commodity").isNotNull()), ["commodity"], "price")
    return (
        grouped.join(med.select("commodity", F.col("median").alias("median_price")), "commodity", "left")
        .select(
            "commodity",
            "known",
            "missing",
            "bad",
            "median_price",
            F.coalesce("median_price", F.lit(0.0)).alias("fill_value"),
        )
    )


def clean_prices(
    typed: DataFrame,
    fills: DataFrame | None = None,
    corrected_units: bool = False,
    exact: bool = True,
    fill_keys: tuple[str, ...] = ("commodity",),
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Cleaned observations in the 14-column layout of the star loader.

    ``typed`` comes from ``read_price_feed``. ``fills`` overrides the per-
    commodity fill values (for example medians over a larger feed); by default
    they are the exact medians over ``typed`` itself. ``fill_keys`` lets
    fills vary by more than the commodity (for example by delivery), and
    ``carry`` keeps extra columns of ``typed`` in the output.
    """
    if fills is None:
        fills = commodity_fill_values(typed, exact=exact)
    # One row per commodity: stored once, counted, and broadcast when small so
    # the feed is never shuffled by commodity (a hot commodity would land in
    # one task); above the bound it stays a shuffle join split by adaptive
    # execution's skew handling.
    fills = broadcast_if_small(materialize(fills))
    weight = unit_weight_corrected("unit") if corrected_units else unit_weight("unit")
    joined = typed.join(fills, list(fill_keys), "left")
    price_value = (
        F.when(F.col("price").isNotNull(), F.col("price"))
        .when(F.col("price_bad") | F.col("commodity").isNull(), F.lit(0.0))
        .otherwise(F.coalesce(F.col("fill"), F.lit(0.0)))
    )
    parts = date_parts("date")
    out = (
        joined.withColumn("unit_weight", weight)
        .withColumn("price_value", price_value)
        .select(
            day_key("date").alias("date_key"),
            parts["year"].alias("year"),
            parts["month"].alias("month"),
            parts["day"].alias("day"),
            parts["month_name"].alias("month_name"),
            F.col("commodity").alias("commodity_name"),
            "category",
            "unit",
            F.col("unit_weight"),
            F.col("market").alias("market_name"),
            F.col("admin1").alias("region"),
            F.col("admin2").alias("county"),
            F.col("price_value"),
            price_per_kg("price_value", "unit_weight").alias("price_per_kg"),
            *carry,
        )
    )
    return out.select([F.col(f.name).cast(f.dataType) for f in CLEANED.fields] + list(carry))


def unpriced() -> Column:
    """True for typed rows whose feed price was missing (the rows cleaning imputes)."""
    return F.col("price").isNull() & ~F.col("price_bad")
