"""Reporting marts over the star schema.

Facts refer to dimensions by name, and dimension keys include unit, region and
county, so the name join fans out: a fact repeats once per unit of its
commodity and once per location of its market name. Every fact of one mart
group repeats equally, so means are unaffected, but sums and counts over the
joined rows are not meaningful and are never reported.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewell.functions.prices import (
    MEAN_TYPE,
    default_weight,
    price_numeric,
    staged_price_per_kg,
)
from pricewell.schema import MART_COLUMNS


def exact_rounded_mean(total: Column, count: Column, scale: int = 2) -> Column:
    """sum / count rounded half away from zero to ``scale`` places, exactly.

    The sum is taken in units of the last place and divided with integral
    division (SQL ``div``), so no intermediate rounding can move a value across
    a half-way point however many rows a group has. Null when the count is 0.
    """
    units = (total * F.lit(10**scale)).cast("decimal(38,0)")
    n = count.cast("decimal(38,0)")
    quot = F.call_function("div", F.abs(units) * F.lit(2) + n, n * F.lit(2))
    signed = F.when(units < 0, -quot).otherwise(quot)
    step = F.lit(Decimal(1).scaleb(-scale))
    return F.when(count > 0, (signed.cast("decimal(38,0)") * step).try_cast(MEAN_TYPE))


def star_join(facts: DataFrame, dim_commodity: DataFrame, dim_market: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Every fact joined to its date, market and commodity rows, fanning out as stored."""
    f = facts.alias("f")
    j = (
        f.join(dim_date.alias("d"), F.col("f.date_key") == F.col("d.date_key"))
        .join(dim_market.alias("m"), F.col("f.market_name") == F.col("m.market_name"))
        .join(dim_commodity.alias("c"), F.col("f.commodity_name") == F.col("c.commodity_name"))
    )
    return j.select(
        F.col("f.fact_id").alias("fact_id"),
        F.col("f.date_key").alias("date_key"),
        F.col("d.year").alias("year"),
        F.col("d.month").alias("month"),
        F.col("d.day").alias("day"),
        F.col("d.month_name").alias("month_name"),
        F.col("c.commodity_id").alias("commodity_id"),
        F.col("c.commodity_name").alias("commodity_name"),
        F.col("c.category").alias("category"),
        F.col("c.unit").alias("unit"),
        F.col("m.market_id").alias("market_id"),
        F.col("m.market_name").alias("market_name"),
        F.col("m.region").alias("region"),
        F.col("m.county").alias("county"),
        F.col("f.price_value").alias("price_value"),
        F.col("f.unit_weight").alias("unit_weight"),
        F.col("f.price_per_kg").alias("price_per_kg"),
    )


def avg_commodity_prices(
    facts: DataFrame, dim_commodity: DataFrame, dim_market: DataFrame, dim_date: DataFrame
) -> DataFrame:
    """Mean stored price per kg by commodity, category, county, market, month and year.

    Same result as grouping the full name join, computed without expanding
    facts: the date dimension (one row per day, so bounded by the calendar)
    is broadcast into the fact scan and the facts are summed per (commodity,
    market, year, month) in one map-side combined aggregation. Only then are
    the distinct (commodity, category) and (market, county) pairs joined.
    Within one output group every fact repeats the same number of times in
    the full join, so the mean is unchanged; repeated date rows keep their
    weight because the date join is not de-duplicated.
    """
    return _mart_from_parts(facts, dim_date, _categories(dim_commodity), _counties(dim_market))


def _categories(dim_commodity: DataFrame) -> DataFrame:
    return dim_commodity.where(F.col("commodity_name").isNotNull()).select("commodity_name", "category").distinct()


def _counties(dim_market: DataFrame) -> DataFrame:
    return dim_market.where(F.col("market_name").isNotNull()).select("market_name", "county").distinct()


def _mart_from_parts(facts: DataFrame, dim_date: DataFrame | None, categories: DataFrame, counties: DataFrame) -> DataFrame:
    f = facts.where(F.col("commodity_name").isNotNull() & F.col("market_name").isNotNull() & F.col("date_key").isNotNull())
    if dim_date is not None:
        days = F.broadcast(dim_date.select("date_key", "year", "month_name"))
        f = f.join(days, "date_key")
    # The mean is rounded once per month group, before the category and county
    # joins copy it to every repeated group.
    per_month = f.groupBy("commodity_name", "market_name", "year", "month_name").agg(
        exact_rounded_mean(F.sum("price_per_kg"), F.count("price_per_kg")).alias("average_price")
    )
    return per_month.join(categories, "commodity_name").join(counties, "market_name").select(*MART_COLUMNS, "average_price")


def feed_monthly_mart(cleaned: DataFrame, typed: DataFrame) -> DataFrame:
    """The monthly-average mart of the star a full refresh would build from ``cleaned``.

    Every fact's day is in that star's date dimension, which holds exactly one
    row per day with the day's own year and month name, so the date join is
    the identity and is skipped. The category and county pairs are the
    distinct pairs of the feed itself (``typed``), read without the median
    fill that only the prices need.
    """
    from pricewell.functions.prices import PRICE_TYPE, quantize

    facts = cleaned.select(
        "commodity_name",
        "market_name",
        F.col("date_key").alias("date_key"),
        "year",
        "month_name",
        quantize("price_per_kg", PRICE_TYPE).alias("price_per_kg"),
    )
    categories = typed.where(F.col("commodity").isNotNull()).select(
        F.col("commodity").alias("commodity_name"), "category"
    ).distinct()
    counties = typed.where(F.col("market").isNotNull()).select(
        F.col("market").alias("market_name"), F.col("admin2").alias("county")
    ).distinct()
    return _mart_from_parts(facts, None, categories, counties)


def latest_prices(
    facts: DataFrame, dim_commodity: DataFrame, dim_market: DataFrame, dim_date: DataFrame, n: int = 20
) -> DataFrame:
    """The ``n`` newest joined price rows, ties broken on every output column.

    The limit is the report itself. Every day with a fact that joins gives a row
    or more, so the n newest such days hold the whole report, and only their
    facts go through the join that repeats them.
    """
    joined = (
        facts.join(dim_date, "date_key", "left_semi")
        .join(dim_market, "market_name", "left_semi")
        .join(dim_commodity, "commodity_name", "left_semi")
    )
    newest = joined.select("date_key").distinct().orderBy(F.col("date_key").desc()).limit(n)
    # At most n rows.
    f = facts.join(F.broadcast(newest), "date_key", "left_semi").alias("f")
    j = (
        f.join(dim_date.alias("d"), F.col("f.date_key") == F.col("d.date_key"))
        .join(dim_market.alias("m"), F.col("f.market_name") == F.col("m.market_name"))
        .join(dim_commodity.alias("c"), F.col("f.commodity_name") == F.col("c.commodity_name"))
        .select(
            F.col("f.date_key").alias("_date_key"),
            F.col("d.year").alias("year"),
            F.col("d.month_name").alias("month_name"),
            F.col("m.county").alias("county"),
            F.col("m.market_name").alias("market_name"),
            F.col("c.commodity_name").alias("commodity_name"),
            F.col("f.price_value").alias("price_value"),
            F.col("f.price_per_kg").alias("price_per_kg"),
        )
    )
    order = [F.col("_date_key").desc_nulls_last()] + [
        F.col(c).asc_nulls_first()
        for c in ("year", "month_name", "county", "market_name", "commodity_name", "price_value", "price_per_kg")
    ]
    return j.orderBy(*order).limit(n).drop("_date_key")


def stg_cleaned_prices(facts: DataFrame) -> DataFrame:
    """Staging rows: decimal price, default weight and a recomputed price per kg.

    The staged price per kg divides the rounded stored decimals, so it can
    differ from the stored one; a zero weight gives null.
    """
    return facts.where(F.col("price_value").isNotNull()).select(
        F.col("date_key").cast("date").alias("date_key"),
        "commodity_name",
        "market_name",
        price_numeric("price_value").alias("price_numeric"),
        default_weight("unit_weight").alias("unit_weight"),
        staged_price_per_kg("price_value", "unit_weight").alias("price_per_kg"),
        F.col("created_at").cast("timestamp_ntz").alias("load_timestamp"),
    )


def price_trend_series(facts: DataFrame) -> DataFrame:
    """Monthly price-per-kg series per commodity with month-on-month change.

    The previous month is found by joining the monthly table to itself on the
    calendar month before, not by the previous row, so a gap month gives null.
    """
    monthly = (
        facts.where(F.col("commodity_name").isNotNull())
        .withColumn("month_start", F.trunc("date_key", "month"))
        .groupBy("commodity_name", "month_start")
        .agg(
            F.count("price_per_kg").alias("observations"),
            F.sum("price_per_kg").alias("_s"),
            F.min("price_per_kg").alias("min_price_per_kg"),
            F.max("price_per_kg").alias("max_price_per_kg"),
        )
        .withColumn("avg_price_per_kg", exact_rounded_mean(F.col("_s"), F.col("observations")))
        .drop("_s")
    )
    prev = monthly.select(
        "commodity_name",
        F.add_months("month_start", 1).alias("month_start"),
        F.col("avg_price_per_kg").alias("_prev"),
    )
    out = monthly.join(prev, ["commodity_name", "month_start"], "left")
    change = F.when(
        F.col("_prev").isNotNull() & (F.col("_prev") != 0) & F.col("avg_price_per_kg").isNotNull(),
        F.lit(100.0)
        * (F.col("avg_price_per_kg").cast("double") - F.col("_prev").cast("double"))
        / F.col("_prev").cast("double"),
    )
    return out.select(
        "commodity_name",
        "month_start",
        "observations",
        "avg_price_per_kg",
        F.col("min_price_per_kg").cast(MEAN_TYPE).alias("min_price_per_kg"),
        F.col("max_price_per_kg").cast(MEAN_TYPE).alias("max_price_per_kg"),
        change.alias("change_pct"),
    )


def price_volatility(facts: DataFrame, threshold: float = 0.3) -> DataFrame:
    """How much each commodity's monthly price per kg varied in each market over twelve months.

    ``variation`` is the sample standard deviation of the monthly averages in the
    twelve calendar months up to ``month_start``, divided by their mean. Months
    without an average are left out, not filled. It is null for a single month or
    a mean of 0; ``unstable`` tells whether it exceeds ``threshold``. Facts without
    a commodity, a market or a price per kg don't count.
    """
    monthly = (
        facts.where("commodity_name IS NOT NULL AND market_name IS NOT NULL AND price_per_kg IS NOT NULL")
        .groupBy("commodity_name", "market_name", F.trunc("date_key", "month").alias("month_start"))
        .agg(exact_rounded_mean(F.sum("price_per_kg"), F.count("price_per_kg")).alias("average_price"))
    )
    number = F.year("month_start") * 12 + F.month("month_start")
    year = Window.partitionBy("commodity_name", "market_name").orderBy(number).rangeBetween(-11, 0)
    price = F.col("average_price").cast("double")
    mean = F.avg(price).over(year)
    # A single month has no deviation, which Spark gives as null.
    variation = F.round(F.when(mean != 0, F.stddev_samp(price).over(year) / mean), 6)
    return monthly.select(
        "commodity_name",
        "market_name",
        "month_start",
        "average_price",
        F.count("average_price").over(year).cast("int").alias("months"),
        variation.alias("variation"),
    ).withColumn("unstable", F.col("variation") > threshold)


def latest_price_per_market(facts: DataFrame) -> DataFrame:
    """The most recent priced fact of each commodity in each market.

    Two map-side combined aggregations instead of a window: per (pair, day) the
    count and the greatest (price, price per kg); then per pair the greatest
    day carries its count and prices along.
    """
    priced = facts.where(
        F.col("market_name").isNotNull() & F.col("commodity_name").isNotNull() & F.col("price_value").isNotNull()
    )
    per_day = priced.groupBy("market_name", "commodity_name", "date_key").agg(
        F.count(F.lit(1)).alias("facts_on_date"),
        F.max(F.struct("price_value", "price_per_kg")).alias("_best"),
    )
    per_pair = per_day.groupBy("market_name", "commodity_name").agg(
        F.max(F.struct("date_key", "facts_on_date", "_best")).alias("_w")
    )
    return per_pair.select(
        "market_name",
        "commodity_name",
        F.col("_w.date_key").alias("latest_date"),
        F.col("_w.facts_on_date").alias("facts_on_date"),
        F.col("_w._best.price_value").alias("price_value"),
        F.col("_w._best.price_per_kg").alias("price_per_kg"),
    )


def monthly_fact_average(facts: DataFrame) -> DataFrame:
    """Mean price per kg per (commodity, market, year, month) of facts, no dimension join."""
    return (
        facts.withColumn("year", F.year("date_key"))
        .withColumn("month", F.month("date_key"))
        .groupBy("commodity_name", "market_name", "year", "month")
        .agg(F.count(F.lit(1)).alias("facts"), F.sum("price_per_kg").alias("_s"), F.count("price_per_kg").alias("_n"))
        .select(
            "commodity_name",
            "market_name",
            "year",
            "month",
            "facts",
            exact_rounded_mean(F.col("_s"), F.col("_n")).alias("average_price"),
        )
    )
