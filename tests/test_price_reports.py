"""Reports on prices over time, against least squares solved directly on made-up rows."""

import datetime as dt
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricewell import tasks
from pricewell.operators.markets import market_master
from pricewell.operators.price_index import food_price_index
from pricewell.operators.series import price_forecast, price_spike_alerts

FEED = "date date, admin2 string, market string, commodity string, unit string, pricetype string, price double"


def _month(number):
    return dt.date(2015 + number // 12, number % 12 + 1, 15)


def _first(day):
    return day.replace(day=1)


def _rows(seed=1, months=48):
    """Made-up prices with a trend, a season, gaps, repeats, missing keys and unusable rows."""
    rng = np.random.default_rng(seed)
    rows = []
    goods = [("Mombasa", "Harbour", "Maize", "KG", "Retail"), (None, "Camp", "Maize", None, None), ("Kitui", "Central", "Milk", "L", "Retail")]
    for g, good in enumerate(goods):
        for m in range(months):
            if rng.random() < 0.1:
                continue
            price = (20 + 30 * g) * math.exp(0.01 * m + 0.1 * math.sin(m) + rng.normal(0, 0.1))
            rows += [(_month(m), *good, price)] * int(rng.integers(1, 3))
    rows += [(_month(1), "Kitui", "Central", "Milk", "L", "Retail", p) for p in (0.0, -5.0, math.inf, math.nan, None)]
    rows += [(_month(1), "Kitui", None, "Milk", "L", "Retail", 5.0), (_month(1), "Kitui", "Central", None, "L", "Retail", 5.0)]
    return rows


def _used(rows):
    return [r for r in rows if r[2] and r[3] and r[6] is not None and 0 < r[6] < math.inf]


def _expected_index(rows):
    """Item and month effects by least squares over indicator columns."""
    items, months = sorted({r[1:6] for r in rows}, key=str), sorted({_first(r[0]) for r in rows})
    x = np.zeros((len(rows), len(items) + len(months)))
    for i, r in enumerate(rows):
        x[i, items.index(r[1:6])] = x[i, len(items) + months.index(_first(r[0]))] = 1
    effects = np.linalg.lstsq(x, np.log([r[6] for r in rows]), rcond=None)[0][len(items) :]
    count = [sum(_first(r[0]) == m for r in rows) for m in months]
    base = effects[int(np.argmax(count))]
    return {m: (n, 100 * math.exp(e - base)) for m, n, e in zip(months, count, effects)}


def test_index_equals_direct_least_squares(spark):
    rows = _rows()
    lone = (dt.date(2001, 5, 15), "Kitui", "Central", "Milk", "500 ML", "Retail", 9.0)
    got = food_price_index(spark.createDataFrame([*rows, lone], FEED)).collect()
    used = _used(rows)
    for commodity in ("Maize", "Milk", None):
        expected = _expected_index([r for r in used if commodity in (None, r[3])])
        mine = {r.month_start: r for r in got if r.commodity == commodity}
        if commodity != "Maize":
            # No item was priced both in this month and in another one.
            alone = mine.pop(dt.date(2001, 5, 1))
            assert (alone.rows, alone.items, alone.price_index) == (1, 1, None)
        assert {m: r.rows for m, r in mine.items()} == {m: n for m, (n, _) in expected.items()}
        assert all(r.price_index == pytest.approx(expected[m][1]) for m, r in mine.items())
        items = {m: len({r[1:6] for r in used if _first(r[0]) == m and commodity in (None, r[3])}) for m in expected}
        assert {m: r.items for m, r in mine.items()} == items


def test_spikes_equal_direct_least_squares(spark):
    rows = [*_rows(), *[(_month(m), "Kitui", "Central", "Salt", "KG", "Retail", 7.0) for m in range(40)]]
    rows += [(_month(m), "Kitui", "Central", "Bread", "KG", "Retail", 7.0 + m) for m in range(35)]
    rows.append((_month(60), "Mombasa", "Harbour", "Maize", "KG", "Retail", 900.0))
    got = price_spike_alerts(spark.createDataFrame(rows, FEED)).collect()
    used = _used(rows)
    assert len(got) == len({(r[1:6], _first(r[0])) for r in used})
    for key in {r[1:6] for r in used}:
        mine = sorted((r for r in got if tuple(r[:5]) == key), key=lambda r: r.month_start)
        y = np.array([np.mean([r[6] for r in used if r[1:6] == key and _first(r[0]) == m.month_start]) for m in mine])
        assert [r.average_price for r in mine] == pytest.approx(y.tolist())
        if len(mine) < 36:
            assert {(r.expected_price, r.score, r.level) for r in mine} == {(None, None, None)}
            continue
        x = np.zeros((len(mine), 13))
        for i, r in enumerate(mine):
            x[i, r.month_start.month - 1], x[i, 12] = 1, (r.month_start.year - 2015) * 12 + r.month_start.month
        fit = x @ np.linalg.lstsq(x, y, rcond=None)[0]
        assert [r.expected_price for r in mine] == pytest.approx(fit.tolist())
        if key[2] == "Salt":
            assert {(r.score, r.level) for r in mine} == {(None, None)}
            continue
        scores = (y - fit) / np.sqrt(np.mean((y - fit) ** 2))
        assert [r.score for r in mine] == pytest.approx(scores.tolist(), abs=1e-4)
        for r in mine:
            assert r.level == ("normal" if r.score < 0.25 else "stress" if r.score < 1 else "alert" if r.score < 2 else "crisis")
    assert [r.level for r in got if r.average_price == 900.0] == ["crisis"]


def test_forecast_ignores_later_rows_and_beats_the_last_price(spark, data_root):
    typed = tasks._feed_with_price_type(spark, os.path.join(data_root, "sf0.01"))
    got = price_forecast(typed).cache()
    key = ["admin2", "market", "commodity", "unit", "pricetype", "month_start"]
    assert got.count() == got.select(key).distinct().count() > 0
    assert got.where("forecast IS NULL OR NOT forecast > 0 OR forecast = double('inf') OR last_price IS NULL").count() == 0
    known = got.where("actual_price IS NOT NULL").agg(
        F.count("*"), F.avg(F.expr("abs(ln(forecast / actual_price))")), F.avg(F.expr("abs(ln(last_price / actual_price))"))
    )
    n, error, error_of_last = known.first()
    assert n >= 100 and error <= 0.9 * error_of_last

    cutoff = got.agg(F.add_months(F.min("month_start"), -1)).first()[0]
    blind = price_forecast(typed.where(F.trunc("date", "month") <= F.lit(cutoff)), cutoff)
    columns = [F.round(F.log("forecast"), 9).alias("f"), F.round("last_price", 6).alias("l")]
    assert blind.select(*key, *columns).exceptAll(got.select(*key, *columns)).count() == 0
    assert blind.count() == got.count() and blind.where("actual_price IS NOT NULL").count() == 0


def test_forecast_of_made_up_series(spark):
    rows = _rows()
    got = price_forecast(spark.createDataFrame(rows, FEED), dt.date(2017, 12, 31)).collect()
    assert len(got) == 3 * 12 and {r.month_start for r in got} == {_first(_month(m)) for m in range(36, 48)}
    used = _used(rows)
    for r in got:
        prices = [u[6] for u in used if u[1:6] == tuple(r[:5]) and _first(u[0]) == r.month_start]
        assert r.actual_price == (pytest.approx(np.mean(prices)) if prices else None)
        assert abs(math.log(r.forecast / r.last_price)) < 0.7


def test_reports_of_an_empty_feed(spark):
    empty = spark.createDataFrame([], FEED)
    for report in (food_price_index, price_spike_alerts, price_forecast):
        assert report(empty).count() == 0


def test_market_spellings(spark):
    # Made-up spellings: two markets called Central, and one id that never has a name.
    rows = [
        (1, "Central", "Eastern", "Kitui"),
        (1, "Central ", "Eastern", None),
        (1, "CENTRAL", None, "Kitui"),
        (2, "Central", "Nyanza", "Kisumu"),
        (3, "Harbour", "Coast", "Mombasa"),
        (4, None, None, None),
        (None, " central", None, "Kisumu"),
        (None, "Central", None, None),
        (None, "HARBOUR", None, None),
        (None, "Harbour", None, "Kitui"),
        (None, None, "Coast", "Mombasa"),
    ]
    feed = spark.createDataFrame(rows * 2, "market_id long, market string, admin1 string, admin2 string")
    got = {tuple(r[:4]): tuple(r[4:]) for r in market_master(feed).collect()}
    kitui, kisumu = (1, "Central", "Eastern", "Kitui"), (2, "Central", "Nyanza", "Kisumu")
    harbour, nothing = (3, "Harbour", "Coast", "Mombasa"), (None,) * 4
    masters = [kitui, kitui, kitui, kisumu, harbour, (4, None, None, None), kisumu, nothing, harbour, nothing, nothing]
    assert got == {row: (2, *master) for row, master in zip(rows, masters)}
