"""The star schema, declared once: columns, types, natural keys and bounds."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


# Raw feed columns the loader uses; every other feed column is ignored.
FEED_COLUMNS = ("date", "admin1", "admin2", "market", "category", "commodity", "unit", "price")
FEED_TEXT_COLUMNS = ("admin1", "admin2", "market", "category", "commodity", "unit")

TYPED_FEED = _struct(
    ("date", DateType()),
    ("admin1", StringType()),
    ("admin2", StringType()),
    ("market", StringType()),
    ("category", StringType()),
    ("commodity", StringType()),
    ("unit", StringType()),
    ("price", DoubleType()),
    ("price_bad", BooleanType()),
)

CLEANED = _struct(
    ("date_key", StringType()),
    ("year", IntegerType()),
    ("month", IntegerType()),
    ("day", IntegerType()),
    ("month_name", StringType()),
    ("commodity_name", StringType()),
    ("category", StringType()),
    ("unit", StringType()),
    ("unit_weight", DoubleType()),
    ("market_name", StringType()),
    ("region", StringType()),
    ("county", StringType()),
    ("price_value", DoubleType()),
    ("price_per_kg", DoubleType()),
)


@dataclass(frozen=True)
class TableSpec:
    """A stored star table: column types, id column, natural key and limits."""

    name: str
    schema: StructType
    id_column: str | None
    natural_key: tuple[str, ...]
    tuple_columns: tuple[str, ...]
    required: tuple[str, ...]
    text_limits: dict[str, int] = field(default_factory=dict)
    decimal_limits: dict[str, float] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


DIM_COMMODITY = TableSpec(
    name="dim_commodity",
    schema=_struct(
        ("commodity_id", LongType()),
        ("commodity_name", StringType()),
        ("category", StringType()),
        ("unit", StringType()),
    ),
    id_column="commodity_id",
    natural_key=("commodity_name", "unit"),
    tuple_columns=("commodity_name", "category", "unit"),
    required=("commodity_id", "commodity_name"),
    text_limits={"commodity_name": 100, "category": 50, "unit": 20},
)

DIM_MARKET = TableSpec(
    name="dim_market",
    schema=_struct(
        ("market_id", LongType()),
        ("market_name", StringType()),
        ("region", StringType()),
        ("county", StringType()),
    ),
    id_column="market_id",
    natural_key=("market_name", "region", "county"),
    tuple_columns=("market_name", "region", "county"),
    required=("market_id", "market_name"),
    text_limits={"market_name": 100, "region": 100, "county": 100},
)

DIM_DATE = TableSpec(
    name="dim_date",
    schema=_struct(
        ("date_key", DateType()),
        ("year", IntegerType()),
        ("month", IntegerType()),
        ("day", IntegerType()),
        ("month_name", StringType()),
    ),
    id_column=None,
    natural_key=("date_key",),
    tuple_columns=("date_key", "year", "month", "day", "month_name"),
    required=("date_key",),
    text_limits={"month_name": 20},
)

FACT_PRICES = TableSpec(
    name="fact_prices",
    schema=_struct(
        ("fact_id", LongType()),
        ("date_key", DateType()),
        ("commodity_name", StringType()),
        ("market_name", StringType()),
        ("price_value", DecimalType(12, 2)),
        ("unit_weight", DecimalType(10, 3)),
        ("price_per_kg", DecimalType(12, 2)),
        ("created_at", TimestampNTZType()),
    ),
    id_column="fact_id",
    natural_key=("fact_id",),
    tuple_columns=("date_key", "commodity_name", "market_name"),
    required=("fact_id",),
    text_limits={"commodity_name": 100, "market_name": 100},
    # Largest absolute value each decimal column holds (exclusive bound).
    decimal_limits={"price_value": 1e10, "price_per_kg": 1e10, "unit_weight": 1e7},
)

STAR_TABLES = (DIM_COMMODITY, DIM_MARKET, DIM_DATE, FACT_PRICES)
DIMENSIONS = (DIM_COMMODITY, DIM_MARKET, DIM_DATE)
SPECS = {t.name: t for t in STAR_TABLES}

# Columns of the stored fact table without its id and load time.
FACT_VALUE_COLUMNS = ("date_key", "commodity_name", "market_name", "price_value", "unit_weight", "price_per_kg")

MART_COLUMNS = ("commodity_name", "category", "county", "market_name", "month_name", "year")

# Columns whose text, joined in this order, names a rejected tuple of a dimension.
DIM_KEY_PARTS = {
    "dim_commodity": ("commodity_name", "unit", "category"),
    "dim_market": ("market_name", "region", "county"),
}
