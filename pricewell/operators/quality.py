"""Data-quality checks: each returns the violating rows, never raises.

Parquet tables accept any row, so the constraints the star schema declares
(unique keys, required columns, the date foreign key, text lengths and decimal
ranges) are checked here. ``validate_load_batch`` applies the same rules to a
batch before a load, and its rows form the quarantine.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewell.functions.prices import STAGED_PRICE_TYPE, staged_price_per_kg
from pricewell.functions.text import joined_key
from pricewell.schema import DIM_COMMODITY, DIM_DATE, DIM_MARKET, FACT_PRICES, TableSpec
from pricewell.session import materialize

# Unique and primary keys the star schema declares, per stored table.
UNIQUE_KEYS = {
    "dim_commodity": (("commodity_id",), ("commodity_name", "unit")),
    "dim_market": (("market_id",), ("market_name", "region", "county")),
    "dim_date": (("date_key",),),
    "fact_prices": (("fact_id",),),
}

# Columns declared NOT NULL or primary key, per stored table.
REQUIRED = {
    "dim_commodity": ("commodity_id", "commodity_name"),
    "dim_market": ("market_id", "market_name"),
    "dim_date": ("date_key",),
    "fact_prices": ("fact_id",),
}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_unique(tables: dict[str, DataFrame], names: dict[str, str] | None = None) -> DataFrame:
    """Key values held by two or more rows; keys with a null part are exempt."""
    names = names or {t: t for t in tables}
    out = []
    for table, keysets in UNIQUE_KEYS.items():
        df = tables[table]
        for keys in keysets:
            nonnull = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
            out.append(
                df.where(nonnull)
                .groupBy(*keys)
                .agg(F.count(F.lit(1)).alias("rows"))
                .where(F.col("rows") > 1)
                .select(
                    F.lit(names[table]).alias("table_name"),
                    F.lit(",".join(keys)).alias("key_columns"),
                    joined_key(*keys).alias("key_value"),
                    "rows",
                )
            )
    return _union(out)


def check_not_null(tables: dict[str, DataFrame], names: dict[str, str] | None = None) -> DataFrame:
    """One row per required column with the count of rows where it is null."""
    names = names or {t: t for t in tables}
    out = []
    for table, cols in REQUIRED.items():
        counts = tables[table].agg(
            *[F.sum(F.when(F.col(c).isNull(), 1).otherwise(0)).cast("long").alias(c) for c in cols]
        )
        for c in cols:
            out.append(
                counts.select(
                    F.lit(names[table]).alias("table_name"),
                    F.lit(c).alias("column_name"),
                    F.coalesce(F.col(c), F.lit(0)).cast("long").alias("violations"),
                )
            )
    return _union(out)


def check_foreign_key(facts: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Facts whose non-null date_key has no row in the date dimension."""
    days = dim_date.select("date_key").where(F.col("date_key").isNotNull()).distinct()
    return facts.where(F.col("date_key").isNotNull()).join(days, "date_key", "left_anti").select("fact_id", "date_key")


def _row_id(spec: TableSpec) -> Column:
    if spec.id_column is None:
        return F.date_format(F.col(spec.natural_key[0]), "yyyy-MM-dd")
    return F.col(spec.id_column).cast("string")


def _violation(column: str, length: Column) -> Column:
    return F.struct(F.lit(column).alias("column_name"), length.alias("value_length"))


def check_bounds(tables: dict[str, DataFrame], names: dict[str, str] | None = None) -> DataFrame:
    """Stored text longer than its column allows, and decimals outside their type.

    One pass per table: every bound of a row is tested in one projection, the
    violations are collected into an array and exploded, so the fact table is
    scanned once however many columns are checked.
    """
    names = names or {t: t for t in tables}
    out = []
    for spec in (DIM_COMMODITY, DIM_MARKET, DIM_DATE, FACT_PRICES):
        df = tables[spec.name]
        checks = [
            F.when(F.char_length(col) > limit, _violation(col, F.char_length(col).cast("int")))
            for col, limit in spec.text_limits.items()
        ] + [
            F.when(F.abs(F.col(col)) >= F.lit(limit), _violation(col, F.lit(None).cast("int")))
            for col, limit in spec.decimal_limits.items()
        ]
        broken = df.select(
            _row_id(spec).alias("row_id"), F.filter(F.array(*checks), lambda v: v.isNotNull()).alias("_v")
        ).where(F.size("_v") > 0)
        out.append(
            broken.select("row_id", F.explode("_v").alias("_v")).select(
                F.lit(names[spec.name]).alias("table_name"),
                F.col("_v.column_name").alias("column_name"),
                "row_id",
                F.col("_v.value_length").alias("value_length"),
            )
        )
    return _union(out)


def winning_categories(cleaned: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per non-null (commodity_name, unit): rows per category and the kept category.

    The kept category is the one carried by most rows; ties go to the smallest
    text by code point, and a null category loses ties.
    """
    return _winners(_commodity_tuples(cleaned, by), by)


def _commodity_tuples(cleaned: DataFrame, by: tuple[str, ...]) -> DataFrame:
    return cleaned.groupBy(*by, "commodity_name", "unit", "category").agg(F.count(F.lit(1)).alias("rows"))


def _winners(tuples: DataFrame, by: tuple[str, ...]) -> DataFrame:
    per_cat = tuples.where(F.col("commodity_name").isNotNull() & F.col("unit").isNotNull())
    # Aggregate, not a window: the greatest (rows, not-null, -text) struct wins.
    best = per_cat.groupBy(*by, "commodity_name", "unit").agg(
        F.count(F.lit(1)).alias("categories"),
        F.min(
            F.struct(
                (-F.col("rows")).alias("neg_rows"),
                F.col("category").isNull().alias("is_null"),
                F.col("category").alias("category"),
            )
        ).alias("_w"),
    )
    return per_cat.join(best, [*by, "commodity_name", "unit"]).select(
        *by,
        "commodity_name",
        "unit",
        "category",
        "rows",
        "categories",
        F.col("_w.category").alias("kept_category"),
        F.col("_w.is_null").alias("kept_is_null"),
    )


def category_conflicts(cleaned: DataFrame) -> DataFrame:
    """(commodity_name, unit) pairs carrying two or more categories, one row per category."""
    return (
        winning_categories(cleaned)
        .where(F.col("categories") > 1)
        .select("commodity_name", "unit", "category", "rows")
    )


def _too_large(column: str, digits: int, limit: float) -> Column:
    """True when the rounded value reaches the limit; only values near it or above are rounded."""
    return (F.abs(F.col(column)) >= F.lit(limit - 1)) & (F.abs(F.round(column, digits)) >= F.lit(limit))


def fact_out_of_bounds() -> Column:
    """True for a cleaned row whose fact would not fit the stored fact columns."""
    bad = (
        (F.char_length("commodity_name") > 100)
        | (F.char_length("market_name") > 100)
        | _too_large("price_value", 2, 1e10)
        | _too_large("price_per_kg", 2, 1e10)
        | _too_large("unit_weight", 3, 1e7)
    )
    return F.coalesce(bad, F.lit(False))


def quarantine_keys(cleaned: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """(table_name, rule, natural_key, rows) for every rejected tuple of a batch.

    Fact rows break 'bounds' with names over 100 characters or values that do
    not fit their decimals. Dimension tuples break, in this order, 'not_null'
    (null name), 'bounds' (text too long) and, for commodities, 'unique' (a
    minority category of its (commodity_name, unit)). Keys join the parts with
    '|', null as ''. ``by`` validates several batches at once, one per value.
    """
    c = cleaned
    facts = (
        c.where(fact_out_of_bounds())
        .groupBy(*by, joined_key("date_key", "commodity_name", "market_name").alias("natural_key"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(*by, F.lit("fact_prices").alias("table_name"), F.lit("bounds").alias("rule"), "natural_key", "rows")
    )

    # Few rows, read three times: counted once, so the batch isn't scanned for each.
    commodity_tuples = materialize(_commodity_tuples(c, by))
    winners = (
        _winners(commodity_tuples, by).select(*by, "commodity_name", "unit", "kept_category", "kept_is_null").distinct()
    )
    # Pairs with a null part have no winner and are exempt from 'unique'.
    ct = commodity_tuples.join(winners, [*by, "commodity_name", "unit"], "left")
    loses = F.col("kept_is_null").isNotNull() & ~F.col("category").eqNullSafe(F.col("kept_category"))
    commodity_rule = (
        F.when(F.col("commodity_name").isNull(), F.lit("not_null"))
        .when(
            (F.char_length("commodity_name") > 100) | (F.char_length("category") > 50) | (F.char_length("unit") > 20),
            F.lit("bounds"),
        )
        .when(F.coalesce(loses, F.lit(False)), F.lit("unique"))
    )
    commodities = ct.select(
        *by,
        F.lit("dim_commodity").alias("table_name"),
        commodity_rule.alias("rule"),
        joined_key("commodity_name", "unit", "category").alias("natural_key"),
        "rows",
    ).where(F.col("rule").isNotNull())

    market_rule = F.when(F.col("market_name").isNull(), F.lit("not_null")).when(
        (F.char_length("market_name") > 100) | (F.char_length("region") > 100) | (F.char_length("county") > 100),
        F.lit("bounds"),
    )
    markets = (
        c.groupBy(*by, "market_name", "region", "county")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            *by,
            F.lit("dim_market").alias("table_name"),
            market_rule.alias("rule"),
            joined_key("market_name", "region", "county").alias("natural_key"),
            "rows",
        )
        .where(F.col("rule").isNotNull())
    )
    return facts.unionByName(commodities).unionByName(markets)


def quarantine_summary(loads: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Rows set aside by every load under every table and rule, zeros included.

    Loads are those of either table, and rows without a load form one more.
    ``quarantined_share`` is their part of the rows that the load checked, null if
    it checked none or isn't known.
    """
    # One row for each rule that the schema declares, so this list stays short.
    rules = [(r.table_name, r.rule) for r in quarantine.select("table_name", "rule").distinct().collect()]
    each = F.array(*[F.struct(F.lit(t).alias("table_name"), F.lit(r).alias("rule")) for t, r in rules])
    known = loads.select("load_id", "started_at", "status", "rows_checked")
    key = ["load_id", "table_name", "rule"]
    counts = quarantine.groupBy(*key).agg(F.count("*").alias("n"))
    # A grid of zeros added to the counts needs no join on a key that may be null.
    grid = loads.select("load_id").union(quarantine.select("load_id")).distinct()
    if not rules:
        grid, each = grid.limit(0), F.array(F.struct(F.lit("").alias("table_name"), F.lit("").alias("rule")))
    grid = grid.select("load_id", F.explode(each).alias("r")).select("load_id", "r.*", F.lit(0).cast("long").alias("n"))
    totals = grid.union(counts).groupBy(*key).agg(F.sum("n").alias("quarantined_rows"))
    share = F.try_divide(F.col("quarantined_rows").cast("double"), F.col("rows_checked").cast("double"))
    return totals.join(known, "load_id", "left").select(
        *key, "started_at", "status", "rows_checked", "quarantined_rows", share.alias("quarantined_share")
    )


def validate_load_batch(cleaned: DataFrame) -> DataFrame:
    """Every rejected tuple of a load batch with the rule it breaks."""
    return quarantine_keys(cleaned)


def mark_quarantine(cleaned: DataFrame) -> DataFrame:
    """Cleaned rows with ``quarantine_rule``: the fact rule the row breaks, or null.

    Facts hold neither category nor unit, so a price stays valid when its
    commodity or market tuple is rejected from a dimension.
    """
    return cleaned.withColumn("quarantine_rule", F.when(fact_out_of_bounds(), F.lit("fact_prices:bounds")))


def market_name_collisions(dim_market: DataFrame, facts: DataFrame) -> DataFrame:
    """Market names stored for two or more (region, county) locations."""
    names = (
        dim_market.where(F.col("market_name").isNotNull())
        .groupBy("market_name")
        .agg(
            F.count_distinct(F.struct(F.col("region"), F.col("county"))).alias("locations"),
            F.count(F.lit(1)).alias("dim_rows"),
        )
        .where(F.col("locations") > 1)
    )
    fact_counts = facts.where(F.col("market_name").isNotNull()).groupBy("market_name").agg(F.count(F.lit(1)).alias("facts"))
    return names.join(fact_counts, "market_name", "left").select(
        "market_name", "locations", "dim_rows", F.coalesce("facts", F.lit(0)).cast("long").alias("facts")
    )


def fact_orphans(facts: DataFrame, dim_commodity: DataFrame, dim_market: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Facts the name-based star join drops, flagged by the dimension they miss."""
    days = dim_date.select(F.col("date_key").alias("_d")).distinct().withColumn("_hd", F.lit(True))
    comms = dim_commodity.select(F.col("commodity_name").alias("_c")).distinct().withColumn("_hc", F.lit(True))
    mkts = dim_market.select(F.col("market_name").alias("_m")).distinct().withColumn("_hm", F.lit(True))
    j = (
        facts.join(days, facts.date_key == days._d, "left")
        .join(comms, facts.commodity_name == comms._c, "left")
        .join(mkts, facts.market_name == mkts._m, "left")
    )
    flagged = j.select(
        "fact_id",
        "date_key",
        "commodity_name",
        "market_name",
        F.col("_hd").isNull().alias("missing_date"),
        F.col("_hc").isNull().alias("missing_commodity"),
        F.col("_hm").isNull().alias("missing_market"),
    )
    return flagged.where(F.col("missing_date") | F.col("missing_commodity") | F.col("missing_market"))


def price_per_kg_mismatch(facts: DataFrame) -> DataFrame:
    """Facts whose stored price per kg differs from the staged recomputation."""
    staged = staged_price_per_kg("price_value", "unit_weight")
    f = facts.where(F.col("price_value").isNotNull()).withColumn("staged_price_per_kg", staged)
    differs = (
        F.col("price_per_kg").isNull()
        | F.col("staged_price_per_kg").isNull()
        | (F.col("price_per_kg") != F.col("staged_price_per_kg"))
    )
    return f.where(differs).select(
        "fact_id",
        "price_value",
        "unit_weight",
        F.col("price_per_kg").alias("stored_price_per_kg"),
        F.col("staged_price_per_kg").cast(STAGED_PRICE_TYPE).alias("staged_price_per_kg"),
    )

