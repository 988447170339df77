"""Monthly price series of goods in markets: early warnings and forecasts.

A series is one good (commodity, unit and price type) in one market of one
county. Only rows with a positive, finite price, a market and a commodity count.
Missing counties, units and price types are values of their own.
"""

from __future__ import annotations

import datetime as _dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewell.session import broadcast_if_small, materialize

GOOD = ("commodity", "unit", "pricetype")
SERIES = ("admin2", "market", *GOOD)

# Scores from which a month is more than normal, in root mean square differences.
ALERT_LEVELS = (("stress", 0.25), ("alert", 1.0), ("crisis", 2.0))

FORECAST_MONTHS = 12
# Age in months at which a known month counts half as much in a forecast.
HALF_LIFE = 60.0
# Weight, in months, of the good's usual level against what its market shows.
PRIOR_MONTHS = 1.0
# Added to the squared months a trend is fitted over, so that a few close months give none.
TREND_PRIOR = 100.0


def usable_prices(typed: DataFrame) -> DataFrame:
    """Typed feed rows that say what a good costs in a market, with their ``month_start``."""
    # NaN compares greater than infinity.
    priced = (F.col("price") > 0) & (F.col("price") < math.inf)
    named = F.col("market").isNotNull() & F.col("commodity").isNotNull()
    return typed.where(priced & named).withColumn("month_start", F.trunc("date", "month"))


def monthly_prices(typed: DataFrame) -> DataFrame:
    """The mean price of each series in each month that has usable rows."""
    return usable_prices(typed).groupBy(*SERIES, "month_start").agg(F.avg("price").alias("average_price"))


def _month_number(day: str | Column) -> Column:
    return F.year(day) * 12 + F.month(day)


def price_spike_alerts(typed: DataFrame, min_months: int = 36) -> DataFrame:
    """Each month's price of each series against its own trend and usual season.

    Series with ``min_months`` months or more are fitted by least squares: a linear
    trend plus an effect for each month of the year. The slope comes from the months
    once both the price and the time are centred within their month of the year,
    so no equations need solving. Shorter series have no expected price, score or
    level; a series that its fit meets exactly has no score or level.

    All windows share one shuffle by series, and a series has one row a month.
    """
    series = Window.partitionBy(*SERIES)
    season = Window.partitionBy(*SERIES, F.month("month_start"))
    price, time = F.col("average_price"), _month_number("month_start")
    rows = (
        monthly_prices(typed)
        .withColumn("_months", F.count("*").over(series))
        .withColumn("_usual", F.avg(price).over(season))
        .withColumn("_time", time - F.avg(time).over(season))
    )
    moved = F.sum(F.col("_time") * (price - F.col("_usual"))).over(series)
    spread = F.sum(F.col("_time") * F.col("_time")).over(series)
    # Without a month of the year seen twice there is no trend to tell from the season.
    slope = F.when(spread > 0, moved / spread).otherwise(0.0)
    rows = rows.withColumn("_fit", F.col("_usual") + slope * F.col("_time"))
    difference = price - F.col("_fit")
    rows = rows.withColumn("_s", F.sqrt(F.avg(difference * difference).over(series)))
    rows = rows.withColumn("_mean", F.avg(price).over(series))
    long_enough = F.col("_months") >= min_months
    scored = long_enough & (F.col("_s") >= F.col("_mean") * 1e-6)
    level = F.when(F.col("score").isNotNull(), F.lit("normal"))
    for name, start in ALERT_LEVELS:
        level = F.when(F.col("score") >= start, F.lit(name)).otherwise(level)
    return rows.select(
        *SERIES,
        "month_start",
        "average_price",
        F.when(long_enough, F.col("_fit")).alias("expected_price"),
        F.when(scored, F.round(difference / F.col("_s"), 4)).alias("score"),
    ).withColumn("level", level)


def price_forecast(typed: DataFrame, cutoff: _dt.date | None = None) -> DataFrame:
    """Expected prices of every series for the twelve months after ``cutoff``.

    The logarithm of a price is taken as the good's usual level, plus a trend of its
    commodity, plus how far this market lies from that level. Older months count
    less, and a market with few months is drawn towards the good's level. Only
    months up to the cut-off are used; ``actual_price`` shows what came later. The
    cut-off is the month of the given day, by default the twelfth month before the latest one.

    Every part of the fit is a sum, so series are added up to goods and goods to
    commodities, and the feed is read once.
    """
    monthly = materialize(monthly_prices(typed))
    if cutoff is None:
        cutoff = monthly.agg(F.add_months(F.max("month_start"), -FORECAST_MONTHS)).first()[0]
    last_known = F.trunc(F.lit(cutoff).cast("date"), "month")
    age = _month_number("month_start") - _month_number(last_known)
    known = F.col("month_start") <= last_known
    ahead = age.between(1, FORECAST_MONTHS)
    w, y = F.pow(F.lit(0.5), -age / HALF_LIFE), F.log("average_price")

    def total(value: Column) -> Column:
        return F.sum(F.when(known, value))

    later = F.collect_list(F.when(ahead, F.struct(age.alias("ahead"), "average_price")))
    series = monthly.groupBy(*SERIES).agg(
        total(w).alias("w"),
        total(w * age).alias("wx"),
        total(w * y).alias("wy"),
        total(w * age * age).alias("wxx"),
        total(w * age * y).alias("wxy"),
        F.max(F.when(known, F.struct("month_start", "average_price"))).alias("last"),
        F.map_from_entries(later).alias("later"),
    )
    series = series.where(F.col("last").isNotNull())
    goods = series.groupBy(*GOOD).agg(*[F.sum(c).alias(c) for c in ("w", "wx", "wy", "wxx", "wxy")])
    # One row for each good of the catalogue.
    commodity = Window.partitionBy("commodity")
    moved = F.sum(F.expr("wxy - wx * wy / w")).over(commodity)
    spread = F.sum(F.expr("wxx - wx * wx / w")).over(commodity)
    goods = goods.withColumn("slope", moved / (spread + TREND_PRIOR))
    goods = goods.select(
        *[F.col(c).alias(f"_{c}") for c in GOOD], "slope", F.expr("(wy - slope * wx) / w").alias("level")
    )
    same_good = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in GOOD]
    fitted = series.join(broadcast_if_small(materialize(goods)), same_good)
    own = F.expr("wy - slope * wx - level * w") / (F.col("w") + PRIOR_MONTHS)
    months = fitted.withColumn("own", own).withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(FORECAST_MONTHS))))
    # Keeps the price finite and above 0 whatever the known prices were.
    exponent = F.greatest(F.lit(-700.0), F.least(F.lit(700.0), F.expr("level + own + slope * ahead")))
    return months.select(
        *SERIES,
        F.add_months(last_known, F.col("ahead")).alias("month_start"),
        F.col("last.average_price").alias("last_price"),
        F.exp(exponent).alias("forecast"),
        F.try_element_at("later", F.col("ahead")).alias("actual_price"),
    )
