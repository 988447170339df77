"""Each job with a plain-SQL statement gives the same rows on DuckDB."""

import datetime
import decimal
import os

import duckdb
import pytest

from pricewell import tasks
from pricewell.operators import sql as statements

TABLES = ["price_feed", "wh_load_runs", "wh_quarantine", "wh_dim_commodity", "wh_dim_market", "wh_dim_date", "wh_fact_prices"]

FAST = [
    "read_price_feed",
    "clean_prices",
    "commodity_price_medians",
    "dim_commodity_build",
    "dim_market_build",
    "dim_date_build",
    "star_join",
    "stg_cleaned_prices",
    "check_unique",
    "check_not_null",
    "check_foreign_key",
    "fact_orphans",
    "market_name_collisions",
    "duplicate_observations",
    "unit_weights",
    "market_coverage",
    "market_master",
    "category_conflicts",
    "price_per_kg_mismatch",
    "high_water_mark",
    "latest_price_per_market",
    "new_commodity_rows",
    "new_market_rows",
    "new_date_rows",
    "feed_staged_prices",
    "mirror_batch_only",
    "price_trend_series",
    "price_revisions",
    "price_volatility",
    "quarantine_summary",
    "unit_conversion_review",
    "unit_weights_corrected",
    "validate_load_batch",
    "check_bounds",
    "mirror_overwrite",
    "truncate_star",
]


def _norm(v):
    if isinstance(v, (float, decimal.Decimal)):
        return round(float(v), 6)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def landed(request, data_root):
    d = os.path.join(data_root, request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{d}/{t}.parquet')")
    return d, con


def test_every_statement_has_a_job():
    for name in statements.available():
        assert hasattr(tasks, f"{name}_job") or name in {"typed_feed", "cleaned_feed", "feed_star"}
