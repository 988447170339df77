"""Audits of the raw feed: units, repeated deliveries, revisions and coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewell.functions.units import unit_weight, unit_weight_corrected
from pricewell.session import broadcast_if_small, materialize

# Columns that identify one observation across export files.
OBSERVATION_COLUMNS = ("date", "admin1", "admin2", "market", "category", "commodity", "unit", "pricetype")


def unit_weights(raw: DataFrame) -> DataFrame:
    """Every distinct raw unit label with its row count and loader weight."""
    return (
        raw.groupBy("unit")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("unit", "rows", unit_weight("unit").alias("unit_weight"))
    )


def unit_weights_corrected(raw: DataFrame) -> DataFrame:
    """The unit list with the corrected weight beside the loader's weight."""
    return unit_weights(raw).select(
        "unit",
        "rows",
        unit_weight_corrected("unit").alias("unit_weight"),
        F.col("unit_weight").alias("reference_weight"),
    )


def unit_conversion_review(raw: DataFrame, typed: DataFrame) -> DataFrame:
    """Unit labels that the loader and the corrected conversion weigh differently, and what each affects.

    ``typed`` is the feed as read by the loader, with the raw label as ``label``.
    ``facts`` counts its rows. ``mart_groups`` counts the monthly-average groups
    that hold a fact with the label. A fact reaches one group for every category of
    its commodity and every county of its market name, so the groups are counted
    from those two numbers instead of writing the repeated join out.
    """
    differing = unit_weights_corrected(raw).where("unit_weight <> reference_weight").drop("rows")
    differing = broadcast_if_small(materialize(differing))
    categories = typed.groupBy("commodity").agg(_different("category").alias("categories"))
    counties = typed.groupBy("market").agg(_different("admin2").alias("counties"))
    month = F.trunc("date", "month").alias("month")
    months = (
        typed.join(differing.select(F.col("unit").alias("label")), "label", "left_semi")
        .groupBy("label", "commodity", "market", month)
        .agg(F.count("*").alias("facts"))
    )
    # Facts without a commodity or market name reach no group.
    reached = months.join(categories, "commodity", "left").join(counties, "market", "left")
    groups = F.coalesce(F.col("categories") * F.col("counties"), F.lit(0))
    totals = reached.groupBy("label").agg(F.sum("facts").alias("facts"), F.sum(groups).alias("mart_groups"))
    return differing.join(totals, F.col("unit") == F.col("label")).select(
        "unit", "reference_weight", "unit_weight", "facts", "mart_groups"
    )


def _different(column: str) -> Column:
    """How many different values a group has, null being one."""
    return F.count_distinct(column) + F.max(F.col(column).isNull().cast("int"))


def duplicate_observations(raw: DataFrame) -> DataFrame:
    """Groups of feed rows equal in every column (null equal to null), two or more rows."""
    cols = raw.columns
    return (
        raw.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select(*cols, "copies")
    )


def price_revisions(raw: DataFrame) -> DataFrame:
    """Observations found in two or more export files, with the latest price text.

    One aggregation per (observation, file) reduces rows to files first, then
    one per observation. The latest price is the greatest (received_at, price)
    pair among non-null prices, so a null price never hides an earlier text.
    """
    obs = list(OBSERVATION_COLUMNS)
    per_file = raw.groupBy(*obs, "source_file").agg(
        F.min("received_at").alias("_first"),
        F.max("received_at").alias("_last"),
        F.max(F.when(F.col("price").isNotNull(), F.struct("received_at", "price"))).alias("_latest_priced"),
        F.collect_set("price").alias("_prices"),
    )
    per_obs = per_file.groupBy(*obs).agg(
        F.count(F.lit(1)).alias("files"),
        F.size(F.array_distinct(F.flatten(F.collect_list("_prices")))).cast("long").alias("prices"),
        F.min("_first").alias("first_received"),
        F.max("_last").alias("last_received"),
        F.max("_latest_priced").alias("_lp"),
    )
    last_price = F.when(F.col("_lp.received_at") == F.col("last_received"), F.col("_lp.price"))
    return per_obs.where(F.col("files") >= 2).select(
        *obs, "files", "prices", "first_received", "last_received", last_price.alias("last_price")
    )


def market_coverage(rows: DataFrame) -> DataFrame:
    """Markets, observations and unpriced rows per (commodity, year, month).

    Takes observation rows with commodity_name, year, month, market_name and
    ``unpriced`` (the feed price was missing, the rows cleaning imputes).
    """
    return (
        rows.where(F.col("commodity_name").isNotNull())
        .groupBy("commodity_name", "year", "month")
        .agg(
            F.count_distinct("market_name").alias("markets"),
            F.count(F.lit(1)).alias("observations"),
            F.sum(F.when(F.col("unpriced"), 1).otherwise(0)).cast("long").alias("unpriced"),
        )
    )
