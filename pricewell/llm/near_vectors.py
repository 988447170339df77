"""Near-duplicate embeddings by a forest of random-projection trees.

Each tree halves the vectors again and again along random directions. Vectors
close to a border go to both sides, so near pairs seldom part, and several
trees catch those that do. Vectors are compared within leaves only, in double
precision.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewell.llm.components import connected_components
from pricewell.session import stage

TREES = 5
# Leaves are planned for this many vectors. Larger ones are compared in blocks of BLOCK.
LEAF = 500
BLOCK = 1000
# The borders are medians of about this many vectors.
SAMPLE = 20_000
# Pairs whose leaves are compared at once; bounds the memory of a call.
_AT_ONCE = 1 << 16


class Forest:
    """Borders of every tree: a direction for each level, a threshold for each node."""

    def __init__(self, sample: np.ndarray, depth: int, cosine: float, trees: int = TREES):
        self.depth, self.trees = depth, trees
        # Half the typical distance of a pair at the threshold along a random direction, per root of a dimension.
        self.spill = np.sqrt(2 - 2 * cosine) / 2
        self.dims = sample.shape[1] if len(sample) else 0
        self.thresholds = []
        for tree in range(trees):
            seen = sample @ self._directions(tree, self.dims) if len(sample) else np.empty((0, depth))
            borders = np.zeros(1 << depth)
            nodes = np.ones(len(seen), np.int64)
            for level in range(depth):
                order = np.argsort(nodes, kind="stable")
                inner, starts = np.unique(nodes[order], return_index=True)
                for node, rows in zip(inner, np.split(order, starts[1:]), strict=True):
                    borders[node] = np.median(seen[rows, level])
                nodes = 2 * nodes + (seen[:, level] > borders[nodes])
            self.thresholds.append(borders)

    def _directions(self, tree: int, dims: int) -> np.ndarray:
        found = np.random.default_rng([tree, dims]).normal(size=(dims, max(self.depth, 1)))[:, : self.depth]
        return found / np.linalg.norm(found, axis=0)

    def leaves(self, tree: int, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, leaf) for every leaf that a row of unit vectors falls into."""
        dims = unit.shape[1]
        along = unit @ self._directions(tree, dims)
        borders = self.thresholds[tree] if dims == self.dims else np.zeros(1 << self.depth)
        spill = self.spill / np.sqrt(dims)
        rows, nodes = np.arange(len(unit)), np.ones(len(unit), np.int64)
        for level in range(self.depth):
            ahead = along[rows, level] - borders[nodes]
            low, high = ahead <= spill, ahead > -spill
            rows = np.concatenate([rows[low], rows[high]])
            nodes = np.concatenate([2 * nodes[low], 2 * nodes[high] + 1])
        return rows, nodes


def _usable(vector: Column) -> Column:
    """Whether a vector has a direction: finite, without nulls and not zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _unit(vectors: np.ndarray) -> np.ndarray:
    # Scaled first, so that very large or small components don't overflow when squared.
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _places(forest: Forest, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, place) for every leaf of every tree that a row falls into; a place names tree and leaf."""
    found = [forest.leaves(tree, unit) for tree in range(forest.trees)]
    places = [leaves + (tree << 48) for tree, (_, leaves) in enumerate(found)]
    rows, places = np.concatenate([rows for rows, _ in found]), np.concatenate(places)
    order = np.argsort(rows, kind="stable")
    return rows[order], places[order]


def _placed(vectors: DataFrame, forest: Forest) -> DataFrame:
    """One row for every leaf that a vector falls into, with the list of all its leaves."""
    id_type = vectors.schema["id"].dataType.simpleString()

    def run(batches):
        for batch in batches:
            lists = batch.column("vector")
            sizes = np.diff(lists.offsets.to_numpy())
            flat = lists.flatten().to_numpy(zero_copy_only=False)
            starts = np.concatenate([[0], np.cumsum(sizes)])[:-1]
            for dims in np.unique(sizes):
                own = np.flatnonzero(sizes == dims)
                unit = _unit(flat[starts[own][:, None] + np.arange(dims)])
                rows, places = _places(forest, unit)
                ends = np.searchsorted(rows, np.arange(len(own) + 1)).astype(np.int32)
                all_places = pa.ListArray.from_arrays(pa.array(ends), pa.array(places)).take(pa.array(rows))
                taken = batch.take(pa.array(own[rows]))
                columns = [*taken.columns, all_places, pa.array(np.full(len(rows), dims, np.int32)), pa.array(places)]
                yield pa.RecordBatch.from_arrays(columns, names=[*taken.schema.names, "places", "dims", "place"])

    schema = f"id {id_type}, vector array<double>, copies bigint, places array<bigint>, dims int, place bigint"
    return vectors.select("id", "vector", "copies").mapInArrow(run, schema)


def _first_shared(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The least place that each two lists of places, filled up with -1, have in common."""
    least = np.full(len(left), np.iinfo(np.int64).max)
    for column in left.T:
        shared = (column[:, None] == right).any(axis=1) & (column >= 0)
        least = np.where(shared, np.minimum(least, column), least)
    return least


def _links(placed: DataFrame, cosine: float) -> DataFrame:
    """Rows (id, others, root): how many vectors an id is linked with, and a vector that joins its group.

    A pair that shares several leaves counts in the first of them only, so the
    counts can be added up and no pair is ever written.
    """
    id_type = placed.schema["id"].dataType.simpleString()
    key = ["dims", "place"]
    # Large leaves are split into blocks, and every two blocks meet in a task of their own.
    sizes = placed.groupBy(*key).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    blocked = placed.join(sizes, key).withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    blocked = blocked.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    columns = ["id", "vector", "copies", "places", "own", *key]
    blocked = blocked.select(*columns, F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        unit = _unit(np.stack(rows["vector"].to_numpy()))
        own, copies = rows["own"].to_numpy(), rows["copies"].to_numpy()
        first, second = np.flatnonzero(own == rows["i"].iloc[0]), np.flatnonzero(own == rows["j"].iloc[0])
        a, b = np.nonzero(unit[first] @ unit[second].T >= cosine)
        a, b = first[a], second[b]
        if rows["i"].iloc[0] == rows["j"].iloc[0]:
            a, b = a[a < b], b[a < b]
        lists = rows["places"].to_list()
        places = np.full((len(lists), max(map(len, lists))), -1)
        for row, found in zip(places, lists, strict=True):
            row[: len(found)] = found
        here = rows["place"].iloc[0]
        parts = range(0, len(a), _AT_ONCE)
        new = [_first_shared(places[a[k : k + _AT_ONCE]], places[b[k : k + _AT_ONCE]]) == here for k in parts]
        new = np.concatenate(new) if new else np.empty(0, bool)
        others = np.bincount(a[new], copies[b[new]], len(rows)) + np.bincount(b[new], copies[a[new]], len(rows))
        low = np.arange(len(rows))
        while True:
            least, lower = np.minimum(low[a], low[b]), low.copy()
            np.minimum.at(lower, a, least)
            np.minimum.at(lower, b, least)
            if (lower == low).all():
                break
            low = lower
        linked = np.unique(np.concatenate([a, b]))
        ids = rows["id"].to_numpy()
        return pd.DataFrame({"id": ids[linked], "others": others[linked].astype(np.int64), "root": ids[low[linked]]})

    return blocked.groupBy(*key, "i", "j").applyInPandas(compare, f"id {id_type}, others bigint, root {id_type}")


def near_duplicate_vectors(
    rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = 0.95
) -> DataFrame:
    """Link vectors whose cosine is at least `cosine` and group them.

    One row per row of `rows`: id_col, n_links (other vectors linked directly),
    component_id (the least id reachable, itself included) and kept (whether
    the id is that least one). Vectors that are null, empty or zero, or hold a
    null or a number that isn't finite, link with nothing, and neither do
    vectors of different lengths. Rows without an id get no component_id and
    are kept. Equal vectors are compared once and counted as often as they
    occur. No link below the threshold is returned; a few near it may be missed.
    """
    vectors = rows.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    usable = vectors.where(_usable(F.col("vector")) & F.col("id").isNotNull())
    classes = stage(
        usable.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "vector-classes"
    )

    total = classes.count()
    depth = max(0, int(np.ceil(np.log2(max(total, 1) / LEAF))))
    steps = max(1, total // SAMPLE)
    sample = [r["vector"] for r in classes.where(F.pmod(F.xxhash64("id"), F.lit(steps)) == 0).select("vector").collect()]
    # Borders are fitted for the usual vector length; others are split at zero.
    lengths = [len(v) for v in sample]
    usual = max(set(lengths), key=lengths.count) if lengths else 0
    fitted = np.array([v for v in sample if len(v) == usual], float)
    forest = Forest(_unit(fitted) if len(fitted) else fitted, depth, cosine)

    links = stage(_links(stage(_placed(classes, forest), "leaves"), cosine), "vector-links")
    linked = links.groupBy("id").agg(F.sum("others").alias("others"))
    joins = links.select(F.col("id").alias("a"), F.col("root").alias("b"))
    groups = connected_components(joins).withColumnRenamed("a", "id")
    named = classes.join(linked, "id", "left").join(groups, "id", "left")
    named = named.select(
        F.col("vector").alias("known"),
        (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
        F.coalesce("root", "id").alias("root"),
    )
    out = vectors.join(named, (F.col("vector") == F.col("known")) & F.col("id").isNotNull(), "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("root", "id"))
    return out.select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )
