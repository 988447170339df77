"""Scheduled jobs: the monthly full refresh and the incremental path, each with its marts.

The marts are built only after the load succeeds: the staging view is
published over the stored facts and the monthly-average mart is replaced as a
table. A failed run is retried a bounded number of times; because a full
refresh switches all tables in one commit and an incremental load is safe to
rerun, a retried run ends in the same state as one that succeeded first time.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from pricewell.operators import marts
from pricewell.plans.load import LoadResult, full_refresh_load, incremental_load
from pricewell.sources.warehouse import Mirror, Warehouse

T = TypeVar("T")

MART_TABLE = "avg_commodity_prices"
STAGING_VIEW = "stg_cleaned_prices"


VIEWS = {STAGING_VIEW: lambda warehouse: marts.stg_cleaned_prices(warehouse.read("fact_prices"))}


def open_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """The warehouse in a folder, with its published views available by name in this session."""
    warehouse = Warehouse(spark, root, VIEWS)
    warehouse.register_views()
    return warehouse


def with_retries(fn: Callable[[], T], retries: int = 2, delay_seconds: float = 300.0, sleep=time.sleep) -> T:
    """Run ``fn``; on failure retry at most ``retries`` times, ``delay_seconds`` apart."""
    for attempt in range(retries + 1):
        try:
            return fn()
        except Exception:
            if attempt == retries:
                raise
            sleep(delay_seconds)
    raise AssertionError("unreachable")


def build_marts(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Publish the staging view and replace the monthly-average mart; returns the mart."""
    warehouse.views = VIEWS | warehouse.views
    warehouse.publish(STAGING_VIEW)
    mart = marts.avg_commodity_prices(
        warehouse.read("fact_prices"),
        warehouse.read("dim_commodity"),
        warehouse.read("dim_market"),
        warehouse.read("dim_date"),
    )
    warehouse.replace({MART_TABLE: mart})
    return warehouse.read(MART_TABLE)


def monthly_refresh(
    spark: SparkSession,
    raw: DataFrame,
    warehouse: Warehouse,
    mirror: Mirror | None = None,
    load_time=None,
    retries: int = 2,
    delay_seconds: float = 300.0,
) -> DataFrame:
    """Full refresh of the star and mirror, then the staging view and mart."""

    def run() -> DataFrame:
        full_refresh_load(spark, raw, warehouse, mirror, load_time)
        return build_marts(spark, warehouse)

    return with_retries(run, retries, delay_seconds)


def incremental_then_mart(
    spark: SparkSession,
    raw: DataFrame,
    warehouse: Warehouse,
    mirror: Mirror | None = None,
    load_time=None,
) -> tuple[LoadResult, DataFrame]:
    """Incremental load first, then the staging view and mart over the updated star."""
    result = incremental_load(spark, raw, warehouse, mirror, load_time)
    return result, build_marts(spark, warehouse)
