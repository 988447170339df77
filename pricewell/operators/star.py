"""Building the star schema from cleaned observations.

Dimensions are distinct tuples of the cleaned rows; facts are one row per
cleaned row. New dimension rows are found with an anti-join on the natural key
compared as text with null equal to ''. Ids are dense and deterministic without
a single-partition window over the data (see ``assign_dense_ids``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewell.functions.prices import PRICE_TYPE, WEIGHT_TYPE, quantize
from pricewell.functions.text import key_text
from pricewell.schema import DIM_COMMODITY, DIM_MARKET, FACT_PRICES, TableSpec
from pricewell.session import broadcast_if_small, stage


def dim_commodity_rows(cleaned: DataFrame) -> DataFrame:
    """Distinct (commodity_name, category, unit) tuples."""
    return cleaned.select(*DIM_COMMODITY.tuple_columns).distinct()


def dim_market_rows(cleaned: DataFrame) -> DataFrame:
    """Distinct (market_name, region, county) tuples."""
    return cleaned.select(*DIM_MARKET.tuple_columns).distinct()


def dim_date_rows(cleaned: DataFrame) -> DataFrame:
    """One row per observed day (not a dense calendar)."""
    return cleaned.select(
        F.col("date_key").cast("date").alias("date_key"), "year", "month", "day", "month_name"
    ).distinct()


DIMENSION_BUILDERS = {
    "dim_commodity": dim_commodity_rows,
    "dim_market": dim_market_rows,
    "dim_date": dim_date_rows,
}


def fact_rows(cleaned: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One fact per cleaned row, measures rounded for storage (null when too large)."""
    return cleaned.select(
        *carry,
        F.col("date_key").cast("date").alias("date_key"),
        "commodity_name",
        "market_name",
        quantize("price_value", PRICE_TYPE).alias("price_value"),
        quantize("unit_weight", WEIGHT_TYPE).alias("unit_weight"),
        quantize("price_per_kg", PRICE_TYPE).alias("price_per_kg"),
    )


def new_dimension_rows(incoming: DataFrame, stored: DataFrame, spec: TableSpec) -> DataFrame:
    """Incoming tuples whose natural key matches no stored row.

    Each key part is compared as text with null equal to '', so null keys
    match stored nulls or empty strings instead of being re-inserted on every
    load. A new category for a stored key is not new.
    """
    keys = list(spec.natural_key)
    stored_keys = stored.select(*[key_text(k).alias(f"_k{i}") for i, k in enumerate(keys)]).distinct()
    cond = [key_text(incoming[k]) == stored_keys[f"_k{i}"] for i, k in enumerate(keys)]
    return incoming.join(stored_keys, cond, "left_anti")


def assign_dense_ids(
    df: DataFrame,
    order_by: Sequence[str | Column],
    id_column: str,
    start_after: int | Column = 0,
) -> DataFrame:
    """Ids start_after+1 .. start_after+n in the given order, without gaps.

    The rows are range-partitioned and sorted, then stored as a table with
    their partition and their position in it, and numbered as partition offset +
    position. Only a per-partition count table is aggregated; no window runs
    over the data itself. A range partitioner cannot split one key value, so each
    row's position in its input is added as a last sort key: the bounds then cut
    through a day (or a group of identical rows) holding a third of the batch.
    Callers pass a stored or checkpointed frame, or rows filtered from one, so
    that position is the same on every read.
    """
    tie = df.withColumn("_tie", F.monotonically_increasing_id())
    ordered = tie.orderBy(*order_by, F.col("_tie")).drop("_tie")
    position = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    tagged = stage(ordered.withColumn("_pid", F.spark_partition_id()).withColumn("_pos", position), "ordered")
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    start = start_after if isinstance(start_after, Column) else F.lit(int(start_after))
    out = tagged.join(F.broadcast(offsets), "_pid").withColumn(
        id_column, (start + F.col("_off") + F.col("_pos") + F.lit(1)).cast("long")
    )
    return out.drop("_pid", "_pos", "_off")


def number_dimension(rows: DataFrame, spec: TableSpec, start_after: int = 0, by: tuple[str, ...] = ()) -> DataFrame:
    """Dimension rows with ids after ``start_after`` in ascending tuple order, nulls first.

    ``by`` names columns that come before the tuple in that order and stay in the result.
    """
    if spec.id_column is None:
        return rows.select(*spec.columns)
    order = [F.col(c).asc_nulls_first() for c in (*by, *_id_order(spec))]
    return assign_dense_ids(rows, order, spec.id_column, start_after).select(*spec.columns, *by)


def _id_order(spec: TableSpec) -> tuple[str, ...]:
    if spec is DIM_COMMODITY:
        return ("commodity_name", "unit", "category")
    return spec.tuple_columns


def number_facts(facts: DataFrame, start_after: int, created_at: Column, carry: tuple[str, ...] = ()) -> DataFrame:
    """Fact rows with dense ids after ``start_after`` ascending with date_key."""
    numbered = assign_dense_ids(facts, [F.col("date_key").asc_nulls_first()], "fact_id", start_after)
    return numbered.withColumn("created_at", created_at.cast("timestamp_ntz")).select(*FACT_PRICES.columns, *carry)


def link_dimensions(cleaned: DataFrame, dim_commodity: DataFrame, dim_market: DataFrame) -> DataFrame:
    """Cleaned rows with the ids of their own commodity and market rows, null where none is stored.

    A commodity row is found by name, category and unit. Where that category was
    kept out of the dimension, the row stored for the same name and unit is
    taken. Nulls match nulls, and no row is repeated.
    """

    def lookup(dim: DataFrame, keys: tuple[str, ...], id_column: str, name: str) -> DataFrame:
        return broadcast_if_small(dim.select(*[F.col(k).alias(f"_{name}_{k}") for k in keys], F.col(id_column).alias(name)))

    def found(rows: DataFrame, dim: DataFrame, keys: tuple[str, ...], id_column: str, name: str) -> DataFrame:
        same = [F.col(k).eqNullSafe(F.col(f"_{name}_{k}")) for k in keys]
        return rows.join(lookup(dim, keys, id_column, name), same, "left").drop(*[f"_{name}_{k}" for k in keys])

    rows = found(cleaned, dim_commodity, DIM_COMMODITY.tuple_columns, "commodity_id", "_own")
    rows = found(rows, dim_commodity.where("unit IS NOT NULL"), DIM_COMMODITY.natural_key, "commodity_id", "_unit")
    rows = rows.withColumn("commodity_id", F.coalesce("_own", "_unit")).drop("_own", "_unit")
    return found(rows, dim_market, DIM_MARKET.tuple_columns, "market_id", "market_id")


def star_from_cleaned(cleaned: DataFrame) -> dict[str, DataFrame]:
    """The four star tables derived in memory, without ids or quarantine."""
    return {
        "dim_commodity": dim_commodity_rows(cleaned),
        "dim_market": dim_market_rows(cleaned),
        "dim_date": dim_date_rows(cleaned),
        "fact_prices": fact_rows(cleaned),
    }

