"""Values of jobs that run several loads, on the smallest tables and on made-up facts."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from pricewell import tasks
from pricewell.operators import marts
from pricewell.plans.load import incremental_load


@pytest.fixture(scope="module")
def loaded(spark, data_root):
    """The stored star after one load that nothing stopped."""
    d = os.path.join(data_root, "sf0.001")
    wh, _ = tasks.stored_warehouse(spark, d, "uninterrupted")
    incremental_load(spark, tasks.raw_feed(spark, d), wh, None, dt.datetime(2026, 2, 1))
    return d, {table: wh.read(table) for table in tasks.STORED}


def test_stopped_load_leaves_the_same_rows_once_run_again(spark, loaded):
    d, star = loaded
    got = {r.table_name: (r.row_count, r.key_count) for r in tasks.load_restart_job(spark, d).collect()}
    keys = {
        "dim_commodity": ["commodity_name", "unit"],
        "dim_market": ["market_name", "region", "county"],
        "dim_date": ["date_key"],
        "fact_prices": ["fact_id"],
    }
    assert got == {t: (star[t].count(), star[t].select(k).distinct().count()) for t, k in keys.items()}


def test_mart_after_a_load_averages_the_joined_star(spark, loaded):
    d, star = loaded
    joined = marts.star_join(star["fact_prices"], star["dim_commodity"], star["dim_market"], star["dim_date"])
    keys = ["commodity_name", "category", "county", "market_name", "month_name", "year"]
    expected = {tuple(r[:6]): r[6] for r in joined.groupBy(keys).agg({"price_per_kg": "avg"}).collect()}
    got = {tuple(r[k] for k in keys): r.average_price for r in tasks.incremental_then_mart_job(spark, d).collect()}
    assert got.keys() == expected.keys()
    for key, mean in expected.items():
        assert (got[key] is None) == (mean is None)
        assert mean is None or abs(got[key] - mean) <= Decimal("0.005")
