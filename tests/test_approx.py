"""Approximate jobs against their stated error bounds, and the learned imputation on held-out prices."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricewell import tasks
from pricewell.operators import approx
from pricewell.operators.imputation import learned_clean_prices
from pricewell.sources.feed import read_price_feed


@pytest.fixture(scope="module")
def d(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def typed_pdf(spark, d):
    return tasks.typed_feed(spark, d).toPandas()


def _rank_ok(values, v, q, slack=0.01):
    n = len(values)
    below = int(np.sum(values < v))
    above = int(np.sum(values > v))
    return below <= (q + slack) * n and above <= (1 - q + slack) * n


def test_approx_commodity_medians_rank_error(spark, d, typed_pdf):
    got = approx.approx_commodity_medians(tasks.typed_feed(spark, d)).toPandas()
    for r in got.itertuples():
        vals = typed_pdf.loc[(typed_pdf.commodity == r.commodity) & typed_pdf.price.notna(), "price"].to_numpy()
        assert r.known == len(vals)
        if len(vals) == 0:
            assert r.approx_median is None or np.isnan(r.approx_median)
        else:
            assert _rank_ok(vals, r.approx_median, 0.5)


def test_approx_price_quantiles_rank_error(spark, d):
    facts = tasks.stored_table(spark, d, "fact_prices")
    got = approx.approx_price_quantiles(facts).toPandas()
    pdf = facts.select("commodity_name", F.col("price_per_kg").cast("double").alias("p")).toPandas()
    for r in got.itertuples():
        vals = pdf.loc[(pdf.commodity_name == r.commodity_name) & pdf.p.notna(), "p"].to_numpy()
        assert r.n == len(vals)
        qs = [r.p10, r.p25, r.p50, r.p75, r.p90]
        assert qs == sorted(qs)
        assert vals.min() <= qs[0] and qs[-1] <= vals.max()
        for q, v in zip([0.10, 0.25, 0.50, 0.75, 0.90], qs):
            assert _rank_ok(vals, v, q)


def test_approx_distinct_markets_error(spark, d, typed_pdf):
    got = approx.approx_distinct_markets(tasks.typed_feed(spark, d)).toPandas()
    errs = []
    for r in got.itertuples():
        sub = typed_pdf[typed_pdf.commodity == r.commodity]
        true = sub.market.dropna().nunique()
        assert r.rows == len(sub)
        if true < 100:
            assert r.approx_markets == true
        rel = abs(r.approx_markets - true) / max(true, 1)
        assert rel <= 0.10
        errs.append(rel <= 0.05)
    assert np.mean(errs) >= 0.95


def test_approx_clean_prices_only_changes_filled_rows(spark, d, typed_pdf):
    exact = tasks.clean_prices_job(spark, d).toPandas()
    appr = tasks.approx_clean_prices_job(spark, d).toPandas()
    missing = (typed_pdf.price.isna() & ~typed_pdf.price_bad & typed_pdf.commodity.notna()).to_numpy()
    # Rows keep their order through cleaning's broadcast lookup, so positions line up.
    same = ~missing
    assert (exact.loc[same, "price_value"].to_numpy() == appr.loc[same, "price_value"].to_numpy()).all()
    for c, grp in appr[missing].groupby("commodity_name"):
        vals = typed_pdf.loc[(typed_pdf.commodity == c) & typed_pdf.price.notna(), "price"].to_numpy()
        fills = grp.price_value.unique()
        assert len(fills) == 1
        if len(vals):
            assert _rank_ok(vals, fills[0], 0.5)
        else:
            assert fills[0] == 0


def test_learned_imputation_beats_median_on_held_out_prices(spark, d):
    typed = tasks.typed_feed(spark, d)
    # Hold out about a tenth of the known positive prices by a hash of the row's content.
    held = F.abs(F.hash("date", "market", "commodity", "unit", "price")) % 10 == 0
    known = typed.where(F.col("price") > 0).withColumn("_held", held).withColumn("_truth", F.col("price"))
    masked = known.withColumn("price", F.when(F.col("_held"), F.lit(None).cast("double")).otherwise(F.col("price")))
    learned = learned_clean_prices(masked.drop("_held", "_truth"))
    from pricewell.operators.cleaning import clean_prices

    median = clean_prices(masked.drop("_held", "_truth"))
    truth = masked.where("_held").select("date", "market", "commodity", "unit", "_truth")

    def err(cleaned):
        c = cleaned.select(
            F.to_date("date_key").alias("date"),
            F.col("market_name").alias("market"),
            F.col("commodity_name").alias("commodity"),
            "unit",
            "price_value",
        )
        j = c.join(truth, ["date", "market", "commodity", "unit"])
        j = j.where(F.col("price_value") > 0)
        return j.agg(F.percentile_approx(F.abs(F.log("price_value") - F.log("_truth")), 0.5)).first()[0]

    assert err(learned) < err(median)


def test_learned_imputation_gathers_no_commodity_in_one_task(spark):
    # Made-up prices. Without automatic broadcasts, only the model's own tables may spare a join its shuffle.
    rows = [("2024-01-15", "Maize", "KG", "Harbour", str(p)) for p in range(1, 9)] + [("2024-01-15", "Maize", "KG", "Harbour", None)]
    typed = read_price_feed(spark.createDataFrame(rows, "date string, commodity string, unit string, market string, price string"))
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        learned = learned_clean_prices(typed)
        plan = learned._jdf.queryExecution().executedPlan().toString()
        assert learned.count() == len(rows)
    finally:
        spark.conf.set(name, before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
