"""Learned imputation of missing feed prices.

Instead of one commodity-wide median, a missing price is predicted from the
known prices of similar observations with an additive model on log prices,
fitted entirely with grouped aggregates (one backfitting pass):

    log price ~ base(commodity, unit) + market(commodity, market) + month(commodity, year-month)

Each effect is the mean residual of its group after the previous terms,
shrunk towards 0 by n / (n + k) so thin groups borrow from the commodity. A
group never seen in training contributes 0. Rows whose (commodity, unit) has
no known price fall back to the commodity median (then 0), as in cleaning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewell.operators.cleaning import clean_prices, commodity_fill_values
from pricewell.session import broadcast_if_small, materialize, stage

# Pseudo-count for shrinking group effects towards zero.
SHRINK = 5.0


def _month(df: DataFrame) -> DataFrame:
    return df.withColumn("_ym", F.date_format("date", "yyyy-MM"))


def fit_price_model(train: DataFrame, shrink: float = SHRINK) -> dict[str, DataFrame]:
    """Fit the effect tables on typed rows with a positive numeric price.

    The tables hold one row for each group. They are stored and broadcast when small,
    so the rows of a commodity never gather in one task.
    """
    t = _month(train.where(F.col("price") > 0).where(F.col("commodity").isNotNull())).withColumn("_y", F.log("price"))
    base = materialize(t.groupBy("commodity", "unit").agg(F.avg("_y").alias("_base")))
    t = t.join(broadcast_if_small(base), ["commodity", "unit"]).withColumn("_r", F.col("_y") - F.col("_base"))
    effect = F.sum("_r") / (F.count(F.lit(1)) + F.lit(shrink))
    market = materialize(t.groupBy("commodity", "market").agg(effect.alias("_market")))
    t = t.join(broadcast_if_small(market), ["commodity", "market"], "left")
    t = t.withColumn("_r", F.col("_r") - F.coalesce("_market", F.lit(0.0)))
    month = materialize(t.groupBy("commodity", "_ym").agg(effect.alias("_month")))
    return {"base": base, "market": market, "month": month}


def predict_prices(rows: DataFrame, model: dict[str, DataFrame]) -> DataFrame:
    """Rows with ``predicted_price`` (null where the (commodity, unit) was never seen)."""
    r = _month(rows)
    r = (
        r.join(broadcast_if_small(model["base"]), ["commodity", "unit"], "left")
        .join(broadcast_if_small(model["market"]), ["commodity", "market"], "left")
        .join(broadcast_if_small(model["month"]), ["commodity", "_ym"], "left")
    )
    pred = F.exp(F.col("_base") + F.coalesce("_market", F.lit(0.0)) + F.coalesce("_month", F.lit(0.0)))
    return r.withColumn("predicted_price", pred).drop("_base", "_market", "_month", "_ym")


def learned_clean_prices(typed: DataFrame) -> DataFrame:
    """Cleaned rows where missing prices come from the model; ``price_source`` tells which.

    ``price_source`` is 'observed', 'unreadable' (0, as in cleaning), 'model',
    'median' (no model for the commodity and unit) or 'zero'.
    """
    typed = stage(typed, "typed-feed")
    model = fit_price_model(typed)
    medians = materialize(commodity_fill_values(typed))
    pred = predict_prices(typed, model).join(broadcast_if_small(medians), "commodity", "left")
    missing = F.col("price").isNull() & ~F.col("price_bad") & F.col("commodity").isNotNull()
    source = (
        F.when(F.col("price").isNotNull(), F.lit("observed"))
        .when(F.col("price_bad"), F.lit("unreadable"))
        .when(missing & F.col("predicted_price").isNotNull(), F.lit("model"))
        .when(missing & F.col("fill").isNotNull(), F.lit("median"))
        .otherwise(F.lit("zero"))
    )
    filled = pred.withColumn("price_source", source).withColumn(
        "price",
        F.when(F.col("price_source") == "model", F.col("predicted_price"))
        .when(F.col("price_source") == "median", F.col("fill"))
        .otherwise(F.col("price")),
    )
    # Missing prices are now filled, so cleaning keeps them; the zero fallback stays 0.
    return clean_prices(filled.drop("predicted_price", "fill"), fills=medians, carry=("price_source",))
