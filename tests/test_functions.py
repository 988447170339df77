from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pricewell.functions.dates import parse_date_strict
from pricewell.functions.prices import price_is_bad, price_number, staged_price_per_kg
from pricewell.functions.text import null_tokens
from pricewell.functions.units import unit_weight, unit_weight_corrected
from pricewell.operators.marts import exact_rounded_mean
from pricewell.operators.quality import fact_out_of_bounds
from pricewell.sources.feed import read_price_feed

BOUNDED = "commodity_name string, market_name string, price_value double, price_per_kg double, unit_weight double"

# Loader rule: surprising results are intended and pin the stored history.
UNITS = [
    ("KG", 1.0),
    ("90 KG", 90.0),
    ("2.5kg", 2.5),
    ("L", 1.0),
    ("2 L", 2.0),
    ("400 g", 0.4),
    ("400G", 400.0),
    ("500 ML", 500.0),
    ("500 ML PACK", 0.5),
    ("1 GALLON", 0.001),
    ("500 G PKG", 500.0),
    ("12 x 500 G", 0.012),
    ("1,000 KG", 1.0),
    (".5 KG", 5.0),
    ("0 KG", 0.0),
    ("Head", 1.0),
    (None, 1.0),
]

CORRECTED = [
    ("500 ML", 0.5),
    ("500 ML PACK", 0.5),
    ("400G", 0.4),
    ("400 g", 0.4),
    ("1 GALLON", 1.0),
    ("L", 1.0),
    ("500 G PKG", 500.0),
    ("12 x 500 G", 12.0),
    ("90 KG", 90.0),
    (None, 1.0),
]


def _eval(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_unit_weight_loader_rule(spark):
    got = _eval(spark, [u for u, _ in UNITS], unit_weight)
    assert got == pytest.approx([w for _, w in UNITS])


def test_unit_weight_corrected_rule(spark):
    got = _eval(spark, [u for u, _ in CORRECTED], unit_weight_corrected)
    assert got == pytest.approx([w for _, w in CORRECTED])


def test_null_tokens_are_exact(spark):
    got = _eval(spark, ["nan", "None", "NaN", "none", " NA", "", "x"], null_tokens)
    assert got == [None, None, None, "none", " NA", None, "x"]


def test_price_reading(spark):
    texts = ["12", " 12.5 ", "-3", "1e3", "3.4e+13", ".5", "12.", "1,200.50", "-", "45 KES", "12..5", "NA", None, "NaN"]
    nums = _eval(spark, texts, price_number)
    bad = _eval(spark, texts, price_is_bad)
    assert nums[:7] == pytest.approx([12.0, 12.5, -3.0, 1000.0, 3.4e13, 0.5, 12.0])
    assert nums[7:] == [None] * 7
    assert bad == [False] * 7 + [True, True, True, True, False, False, False]


def test_staged_price_per_kg_edges(spark):
    df = spark.createDataFrame(
        [(Decimal("100.00"), Decimal("3.000")), (Decimal("12.56"), None), (Decimal("10.00"), Decimal("0.000"))],
        "p decimal(12,2), w decimal(10,3)",
    )
    got = [r[0] for r in df.select(staged_price_per_kg("p", "w")).collect()]
    assert got == [Decimal("33.33"), Decimal("12.56"), None]


def test_exact_rounded_mean_half_away_from_zero(spark):
    df = spark.createDataFrame(
        [(1, Decimal("0.01")), (1, Decimal("0.00")), (2, Decimal("-0.01")), (2, Decimal("0.00")), (3, Decimal("0.01"))]
        + [(4, Decimal("0.01"))] + [(4, Decimal("0.00"))] * 999,
        "g int, x decimal(12,2)",
    )
    out = dict(
        df.groupBy("g").agg(exact_rounded_mean(F.sum("x"), F.count("x")).alias("m")).select("g", "m").collect()
    )
    assert out == {1: Decimal("0.01"), 2: Decimal("-0.01"), 3: Decimal("0.01"), 4: Decimal("0.00")}


def test_each_row_is_matched_once(spark):
    labels = spark.createDataFrame([("90 KG", "2024-01-15")], "unit string, date string")

    def plan(column):
        return labels.select(column.alias("c"))._jdf.queryExecution().optimizedPlan().toString()

    assert plan(unit_weight("unit")).count("regexp_extract") == 1
    assert plan(parse_date_strict("date")).count("RLIKE") == 1


def test_numbers_with_spaces_around(spark):
    # Made-up price texts.
    texts = [" 12.5\t", "7 ", "\n.5", "1 2", "45 KES", "NA", None]
    rows = spark.createDataFrame([("2024-01-15", "Maize", "KG", t) for t in texts], "date string, commodity string, unit string, price string")
    got = [(r.price, r.price_bad) for r in read_price_feed(rows).collect()]
    assert got == [(12.5, False), (7.0, False), (0.5, False), (None, True), (None, True), (None, False), (None, False)]


def test_labels_without_a_number_are_not_cast(spark):
    labels = spark.createDataFrame([("KG",), ("90 KG",)], "unit string")
    for weight in (unit_weight, unit_weight_corrected):
        plan = labels.select(weight("unit").alias("w"))._jdf.queryExecution().optimizedPlan().toString()
        assert 0 < plan.find("RLIKE") < plan.index("regexp_extract")


def test_bounds_hold_for_rounded_values(spark):
    values = [9_999_999_999.99, 9_999_999_999.994, 9_999_999_999.996, -1e10, 5.0, None, float("nan")]
    rows = spark.createDataFrame([("Maize", "Nairobi", v, 1.0, 1.0) for v in values], BOUNDED)
    assert [r[0] for r in rows.select(fact_out_of_bounds()).collect()] == [False, False, True, True, False, False, True]
