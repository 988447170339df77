"""Near-duplicate documents by MinHash with tensored banding.

Each document gets a few small collections of min-hashes. One table key is
formed from every *pair* of collections, so m collections serve m(m-1)/2
tables: as many min-hashes as a square root of what separate tables would
need. Documents that share a key are candidates, and a link counts only after
both whole shingle sets have been compared.

Large groups never meet in one task. Documents with equal sets are one class
from the start. Then the members of each bucket are compared with a few hubs, one
after another, which gathers large groups. What is still apart then is compared pair
by pair: in small buckets as rows, and in large ones, such as those of texts
built on one template, by counting the shared shingles of whole blocks of texts.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewell.llm.components import connected_components
from pricewell.llm.shingles import MinHasher, shingle_set
from pricewell.session import materialize, stage

# Min-hashes per collection; a table key joins two collections.
HASHES = 3
# Chance that a pair exactly at the threshold shares no table key.
MISS = 0.002
# Slots of the filter that keeps texts without a candidate partner out of the
# comparison: at most this many rows are ever broadcast.
SLOTS = 1 << 20
# In buckets up to this size the pairs that no link joins become rows in the end;
# in larger ones they are compared block by block.
ALL_PAIRS_SIZE = 32
# Texts of a block, about; one call compares two blocks.
BLOCK = 512
# Shared shingles, and columns of the matrix product, that are counted at once; both
# bound the memory of a call.
_COUNTED = 1 << 18
_COLUMNS = 1024
# Rounds of comparison with hubs before that; they gather large groups.
HUB_ROUNDS = 4


def collections_needed(threshold: float, hashes: int = HASHES, miss: float = MISS) -> int:
    """The fewest collections that leave a pair at the threshold apart with at most chance `miss`.

    A pair shares a key when it agrees on two collections or more.
    """
    p = threshold**hashes
    m = 2
    while (1 - p) ** m + m * p * (1 - p) ** (m - 1) > miss:
        m += 1
    return m


def least_agreement(threshold: float, count: int, miss: float = 1e-4) -> int:
    """How many of `count` min-hashes a pair at the threshold agrees on but for chance `miss`."""
    below, k = 0.0, 0
    while True:
        below += comb(count, k) * threshold**k * (1 - threshold) ** (count - k)
        if below > miss:
            return k
        k += 1


def _signatures(docs: DataFrame, id_type: str, width: int, count: int) -> DataFrame:
    """Per row: id, n (set size), two 64-bit keys of the whole set, and its min-hashes."""
    id_arrow = docs.limit(0).select("id").toArrow().schema.field("id").type

    def run(batches):
        import xxhash

        minhash = MinHasher(count)
        for batch in batches:
            sizes, keys1, keys2, sigs = [], [], [], []
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                shingles = shingle_set(text, width)
                raw = shingles.tobytes()
                sizes.append(len(shingles))
                keys1.append(xxhash.xxh3_64_intdigest(raw, 1) - 2**63)
                keys2.append(xxhash.xxh3_64_intdigest(raw, 2) - 2**63)
                sigs.append(minhash(shingles))
            flat = pa.array(np.concatenate(sigs) if sigs else np.empty(0, np.int32))
            offsets = pa.array(np.arange(len(sigs) + 1, dtype=np.int32) * count)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").cast(id_arrow),
                    pa.array(sizes, pa.int64()),
                    pa.array(keys1, pa.int64()),
                    pa.array(keys2, pa.int64()),
                    pa.ListArray.from_arrays(offsets, flat),
                ],
                names=["id", "n", "key1", "key2", "minhashes"],
            )

    return docs.mapInArrow(run, f"id {id_type}, n bigint, key1 bigint, key2 bigint, minhashes array<int>")


def _sets(docs: DataFrame, id_type: str, width: int) -> DataFrame:
    """Per row: id and the whole shingle set as an array of longs."""

    def run(batches):
        for batch in batches:
            sets = [shingle_set(t, width) for t in batch.column("text").cast(pa.binary()).to_pylist()]
            offsets = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
            flat = np.concatenate(sets).view(np.int64) if sets else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))],
                names=["id", "shingles"],
            )

    return docs.mapInArrow(run, f"id {id_type}, shingles array<bigint>")


def _table_keys(minhashes: Column, collections: int) -> Column:
    """One 64-bit key for each pair of collections."""

    def part(c: int) -> list[Column]:
        return [minhashes[c * HASHES + k] for k in range(HASHES)]

    return F.array(
        *[F.xxhash64(F.lit(i * collections + j), *part(i), *part(j)) for i, j in combinations(range(collections), 2)]
    )


def _slot(col: str) -> Column:
    return F.pmod(F.xxhash64(F.col(col)), F.lit(SLOTS))


def _sets_of(ids: DataFrame, docs: DataFrame, id_type: str, width: int) -> DataFrame:
    """The sets of the texts with these ids, and of a few others that share a slot with one."""
    slots = ids.select(_slot("id").alias("slot")).distinct()
    return _sets(docs.join(F.broadcast(slots), _slot("id") == F.col("slot"), "left_semi"), id_type, width)


def _confirmed(
    pairs: DataFrame, docs: DataFrame, classes: DataFrame, id_type: str, width: int, percent: int, agree: int
) -> DataFrame:
    """Those of the pairs (a, b) whose whole shingle sets are similar enough.

    Pairs whose min-hashes all but rule out the threshold go first. Only texts
    in a remaining pair are read into sets: a filter over fixed slots, whose
    size has a bound at any scale, keeps the others out of the shuffle.
    """
    sig = classes.select("id", "minhashes")
    likely = materialize(
        pairs.join(sig.select(F.col("id").alias("a"), F.col("minhashes").alias("ma")), "a")
        .join(sig.select(F.col("id").alias("b"), F.col("minhashes").alias("mb")), "b")
        .where(
            F.aggregate(F.zip_with("ma", "mb", lambda x, y: (x == y).cast("int")), F.lit(0), lambda s, x: s + x)
            >= agree
        )
        .select("a", "b")
    )
    sets = _sets_of(likely.select(F.explode(F.array("a", "b")).alias("id")), docs, id_type, width)
    both = likely.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("sa")), "a").join(
        sets.select(F.col("id").alias("b"), F.col("shingles").alias("sb")), "b"
    )
    shared = F.size(F.array_intersect("sa", "sb")).cast("long")
    return (
        both.select("a", "b", shared.alias("shared"), (F.size("sa") + F.size("sb")).alias("total"))
        .where(F.col("shared") * 100 >= (F.col("total") - F.col("shared")) * percent)
        .select("a", "b")
        .distinct()
    )


def shared_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many shingles each set on the left shares with each on the right, as a matrix."""
    shape = len(left), len(right)
    both = np.intersect1d(np.concatenate(left), np.concatenate(right))
    out = np.zeros(shape, np.int64)
    if not len(both):
        return out

    def entries(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Set and shingle number of every shared shingle, by shingle, and how many sets have each."""
        flat, of = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        number = np.minimum(np.searchsorted(both, flat), len(both) - 1)
        found = both[number] == flat
        of, number = of[found], number[found]
        order = np.argsort(number, kind="stable")
        return of[order], number[order], np.bincount(number, minlength=len(both))

    (of_l, number_l, times_l), (of_r, number_r, times_r) = entries(left), entries(right)
    # Shingles of many texts are counted by a matrix product, the others one by one.
    common = times_l * times_r * 100 > shape[0] * shape[1]
    column = np.cumsum(common) - 1
    for at in range(0, int(common.sum()), _COLUMNS):
        sides = []
        for of, number, size in ((of_l, number_l, shape[0]), (of_r, number_r, shape[1])):
            here = common[number] & (column[number] >= at) & (column[number] < at + _COLUMNS)
            side = np.zeros((size, _COLUMNS), np.float32)
            side[of[here], column[number[here]] - at] = 1
            sides.append(side)
        out += (sides[0] @ sides[1].T).astype(np.int64)
    starts = np.cumsum(times_r) - times_r
    rare = ~common[number_l]
    of_l, number_l = of_l[rare], number_l[rare]
    partners = times_r[number_l]
    part = np.cumsum(partners) // _COUNTED
    for k in np.unique(part):
        a, number, n = of_l[part == k], number_l[part == k], partners[part == k]
        nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        b = of_r[np.repeat(starts[number], n) + nth]
        out += np.bincount(np.repeat(a, n) * shape[1] + b, minlength=out.size).reshape(shape)
    return out


def _block_links(table: pa.Table, percent: int) -> pa.Table:
    """Links that join the components of two blocks of texts, or of one block; no more than join them."""
    flat = table.column("shingles").combine_chunks()
    values, offsets = flat.values.to_numpy().view(np.uint64), flat.offsets.to_numpy()
    sets = [values[a:b] for a, b in zip(offsets[:-1], offsets[1:])]
    roots = table.column("root").combine_chunks().dictionary_encode().indices.to_numpy()
    second = table.column("second").to_numpy()
    left = np.flatnonzero(~second)
    right = np.flatnonzero(second) if second.any() else left
    links: list[tuple[int, int]] = []
    if len(left) and len(right):
        sizes = np.diff(offsets)
        shared = shared_counts([sets[i] for i in left], [sets[i] for i in right])
        total = sizes[left][:, None] + sizes[right]
        near = (shared * 100 >= (total - shared) * percent) & (roots[left][:, None] != roots[right])
        above = list(range(len(roots)))

        def top(x: int) -> int:
            while above[x] != x:
                above[x] = x = above[above[x]]
            return x

        for i, j in zip(*(x.tolist() for x in np.nonzero(near))):
            a, b = top(roots[left[i]]), top(roots[right[j]])
            if a != b:
                above[a] = b
                links.append((left[i], right[j]))
    ids = table.column("id")
    return pa.table({"a": ids.take(pa.array([a for a, _ in links], pa.int64())), "b": ids.take(pa.array([b for _, b in links], pa.int64()))})


def _links_across(members: DataFrame, docs: DataFrame, id_type: str, width: int, percent: int) -> DataFrame:
    """Links (a, b) that join the components of a region, with every pair of texts from two of them compared.

    `members` has the columns region, id and root. The texts of a region are
    dealt into blocks, and each two blocks meet in a call of their own, so no
    task grows with the region. A component of a block's size or more has
    blocks to itself, which never meet each other.
    """
    own = F.when(F.col("n") >= BLOCK, F.xxhash64("root")).otherwise(F.lit(0).cast("long"))
    components = members.groupBy("region", "root").agg(F.count("*").alias("n")).withColumn("own", own)
    blocks = components.groupBy("region", "own").agg(F.ceil(F.sum("n") / BLOCK).alias("blocks"))
    placed = members.join(components.drop("n"), ["region", "root"]).join(blocks, ["region", "own"])
    placed = placed.select("region", "id", "root", "own", F.pmod(F.xxhash64("id"), "blocks").alias("block"))

    each = blocks.select("region", "own", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
    each = each.select("region", F.struct("own", "block").alias("x"))
    met = each.join(each.withColumnRenamed("x", "y"), "region")
    met = met.where("x = y AND x.own = 0 OR x < y AND (x.own <> y.own OR x.own = 0)")
    sides = F.array(F.struct(F.col("x").alias("at"), F.lit(False).alias("second")), F.struct(F.col("y").alias("at"), F.lit(True).alias("second")))
    sides = F.when(F.expr("x = y"), F.slice(sides, 1, 1)).otherwise(sides)
    met = met.select("region", "x", "y", F.explode(sides).alias("side"))
    met = met.select(
        "region",
        F.concat_ws(" ", "x.own", "x.block", "y.own", "y.block").alias("meeting"),
        "side.at.own",
        "side.at.block",
        "side.second",
    )
    dealt = placed.join(met, ["region", "own", "block"]).select("region", "meeting", "second", "id", "root")
    texts = dealt.join(_sets_of(members, docs, id_type, width), "id")
    return texts.groupBy("region", "meeting").applyInArrow(
        lambda table: _block_links(table, percent), f"a {id_type}, b {id_type}"
    )


def near_duplicate_texts(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents whose sets of `width`-word shingles overlap by `percent` or more.

    Returns one row per row of `docs` with the columns id_col, n_shingles,
    component_id (the least id reachable over links, itself included) and kept
    (whether the row's id is that least one).

    Documents without words link with nothing. Rows that repeat an id count as
    one document and join each other's groups. A row without an id gets no
    component_id and is kept, as nothing could name it. Other columns are
    ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    threshold = percent / 100
    collections = collections_needed(threshold)
    count = collections * HASHES
    agree = least_agreement(threshold, count)

    signed = stage(_signatures(rows, id_type, width, count), "signatures")
    classes = stage(
        signed.where("n > 0 AND id IS NOT NULL")
        .groupBy("key1", "key2")
        .agg(F.min("id").alias("id"), F.first("minhashes").alias("minhashes")),
        "text-classes",
    )

    keyed = classes.select(F.explode(_table_keys(F.col("minhashes"), collections)).alias("key"), "id")
    shared = keyed.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    buckets = stage(keyed.join(shared, "key"), "buckets")

    def confirm(pairs: DataFrame) -> DataFrame:
        return stage(_confirmed(pairs, rows, classes, id_type, width, percent, agree), "links")

    def ordered(a: str, b: str) -> list[Column]:
        return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]

    def with_roots(groups: DataFrame | None) -> DataFrame:
        if groups is None:
            return buckets.withColumn("root", F.col("id"))
        placed = buckets.join(groups.withColumnRenamed("a", "id"), "id", "left")
        return placed.withColumn("root", F.coalesce("root", "id"))

    def with_hubs(placed: DataFrame, order: Column) -> DataFrame:
        """Members of buckets that hold several components, with a hub of another one."""
        first = F.min(F.struct(order.alias("h"), "id", "root")).alias("hub")
        split = placed.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high"), first)
        split = split.where("low < high").select(F.col("key").alias("hub_key"), "hub")
        return placed.join(split, (F.col("key") == F.col("hub_key")) & (F.col("root") != F.col("hub.root")))

    tried = links = groups = None
    more = True
    turn = 0
    while more and turn < HUB_ROUNDS:
        # One order for all buckets, so that a group's buckets agree on few hubs,
        # and each member is compared with two of them at most.
        apart = with_hubs(with_roots(groups), F.xxhash64("id", F.lit(turn)))
        few = apart.groupBy("id").agg(F.min("hub").alias("first"), F.max("hub").alias("last"))
        found = few.select("id", F.explode(F.array("first.id", "last.id")).alias("hub_id"))
        found = found.select(*ordered("id", "hub_id")).distinct()
        new = stage(found if tried is None else found.join(tried, ["a", "b"], "left_anti"), "pairs")
        fresh = confirm(new)
        more = not fresh.isEmpty()
        tried = new if tried is None else tried.unionByName(new)
        links = fresh if links is None else links.unionByName(fresh)
        groups = stage(connected_components(links), "groups") if more or groups is None else groups
        turn += 1

    # Few members are left apart now. Every pair of them that shares a bucket is
    # compared, so one pass finds all links that are missing.
    placed = stage(with_roots(groups), "placed")
    small = placed.where(F.col("size") <= ALL_PAIRS_SIZE)
    other = small.select(F.col("key").alias("k"), F.col("id").alias("other"), F.col("root").alias("other_root"))
    pairs = small.join(other, F.expr("key = k AND id < other AND root <> other_root"))
    found = pairs.select(*ordered("id", "other")).distinct()
    links = links.unionByName(confirm(stage(found.join(tried, ["a", "b"], "left_anti"), "pairs")))

    # Large buckets with a member in common form a region: most texts of a
    # template share many buckets, but are compared only once.
    large = placed.where(F.col("size") > ALL_PAIRS_SIZE)
    split = large.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.min("id").alias("first"))
    apart = stage(large.join(split.where("low < high"), "key").select("id", "root", "first").distinct(), "apart")
    if not apart.isEmpty():
        regions = connected_components(apart.select(F.col("id").alias("a"), F.col("first").alias("b")))
        regions = regions.select(F.col("a").alias("id"), F.col("root").alias("region"))
        members = apart.select("id", "root").distinct().join(regions, "id", "left")
        members = stage(members.withColumn("region", F.coalesce("region", "id")), "members")
        links = links.unionByName(stage(_links_across(members, rows, id_type, width, percent), "links"))
    groups = connected_components(links)

    # Ids that repeat with different texts are linked by the id itself.
    named = classes.select("key1", "key2", "id").join(groups.withColumnRenamed("a", "id"), "id", "left")
    named = named.select("key1", "key2", F.coalesce("root", "id").alias("root"))
    out = signed.join(named, ["key1", "key2"], "left")
    component = F.when(F.col("n") > 0, F.coalesce("root", "id")).otherwise(F.col("id"))
    component = F.when(F.col("id").isNotNull(), component)
    return out.select(
        F.col("id").alias(id_col),
        F.col("n").alias("n_shingles"),
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )
