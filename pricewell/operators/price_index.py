"""A like-for-like price index: months compared over the same goods in the same markets."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewell.operators.series import SERIES, usable_prices
from pricewell.session import materialize, ship_package

# Tasks that share the items of one commodity, and tasks in all.
SPLITS = 4
TASKS = 64


def food_price_index(typed: DataFrame) -> DataFrame:
    """Monthly price index of each commodity and, with a null commodity, of all together.

    The logarithm of every usable price is fitted by least squares as an effect of its
    item (a good in a market) plus an effect of its month. The index is 100 in the month with
    the most rows, the earliest if several tie. Months that no chain of items links
    to that month have no index.

    Rows are first added up by item and month. Each item's effect then drops out of the
    equations, which leaves one equation a month. Tasks add these up over their items, so
    what reaches one task for a group is a few square tables of the calendar's
    months, however many rows, items or markets there are.
    """
    ship_package(typed.sparkSession)
    cells = materialize(
        usable_prices(typed)
        .groupBy(*SERIES, "month_start")
        .agg(F.count("*").cast("double").alias("rows"), F.sum(F.log("price")).alias("total"))
    )
    months = [r.month_start for r in cells.select("month_start").distinct().orderBy("month_start").collect()]
    position = {month: i for i, month in enumerate(months)}
    cell = F.struct("month_start", "rows", "total")
    items = cells.groupBy(*SERIES).agg(F.collect_list(cell).alias("cells"))
    items = items.select(
        "commodity",
        F.pmod(F.hash(*SERIES), F.lit(SPLITS)).alias("split"),
        F.col("cells.month_start").alias("months"),
        F.col("cells.rows").alias("rows"),
        F.col("cells.total").alias("totals"),
    )
    parts = items.repartition(TASKS, "commodity", "split").mapInPandas(
        _month_equations(position), "commodity string, equations binary"
    )
    return parts.groupBy("commodity").applyInPandas(
        _solved_index(months), "commodity string, month_start date, rows long, items long, price_index double"
    )


def _month_equations(position: dict) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Add up the equations of the months, for each commodity and for all.

    A result has a line for each month's coefficients, then one each for the right-hand
    sides, the rows and the items.
    """
    n = len(position)

    def add_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str | None, np.ndarray] = {}
        for frame in frames:
            for commodity, items in frame.groupby("commodity"):
                rows, totals = np.zeros((len(items), n)), np.zeros((len(items), n))
                for i, item in enumerate(items.itertuples()):
                    at = [position[month] for month in item.months]
                    rows[i, at], totals[i, at] = item.rows, item.totals
                share = rows / rows.sum(axis=1, keepdims=True)
                coefficients = np.diag(rows.sum(axis=0)) - share.T @ rows
                right = totals.sum(axis=0) - share.T @ totals.sum(axis=1)
                part = np.vstack([coefficients, right, rows.sum(axis=0), (rows > 0).sum(axis=0)])
                for group in (commodity, None):
                    sums[group] = sums.get(group, 0) + part
        for group, equations in sums.items():
            yield pd.DataFrame({"commodity": [group], "equations": [equations.tobytes()]})

    return add_up


def _solved_index(months: list) -> Callable[[pd.DataFrame], pd.DataFrame]:
    n = len(months)

    def solve(parts: pd.DataFrame) -> pd.DataFrame:
        equations = sum(np.frombuffer(part).reshape(n + 3, n) for part in parts["equations"])
        coefficients, (right, rows, items) = equations[:n], equations[n:]
        base = int(rows.argmax())
        linked = np.zeros(n, dtype=bool)
        linked[base] = True
        # Two months that share an item have a coefficient below 0.
        shared = coefficients < -1e-12
        while (reached := linked | shared[linked].any(axis=0)).sum() > linked.sum():
            linked = reached
        effects = np.full(n, np.nan)
        effects[base] = 0.0
        others = np.flatnonzero(linked & (np.arange(n) != base))
        effects[others] = np.linalg.solve(coefficients[np.ix_(others, others)], right[others])
        used = np.flatnonzero(rows)
        index = [None if np.isnan(e) else 100 * float(np.exp(e)) for e in effects[used]]
        return pd.DataFrame(
            {
                "commodity": parts["commodity"].iloc[0],
                "month_start": [months[i] for i in used],
                "rows": rows[used].astype("int64"),
                "items": items[used].astype("int64"),
                "price_index": pd.Series(index, dtype="object"),
            }
        )

    return solve
