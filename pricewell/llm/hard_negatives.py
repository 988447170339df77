"""Hard negatives: rows of other labels that score close below an anchor's positives.

Every vector is stored with a few one-bit codes. A code holds the signs of the
rotated vector, and its alignment is the length of the vector along it; the next
code describes what is left over. Popcounts of the codes with the bits of an
anchor estimate a score, and what no code covers changes it by no more than the
product of both lengths (Cauchy-Schwarz). Only rows whose interval can still
reach a place in the result are scored, in whole numbers.

Anchors and rows are dealt into blocks, and each two blocks meet in a call of
their own, so no task grows with the table.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewell.llm.scaled_vectors import matrix, scaled
from pricewell.session import stage

# One-bit codes of a vector; each takes about 0.6 times the length that the last one left.
CODES = 4
# Bits that a rotated component of an anchor is rounded to.
PLANES = 6
ROWS, ANCHORS = 8192, 2048
# Anchors that are compared at once; bounds the memory of a call.
_AT_ONCE = 128
# Components beyond this size could make a score too large for a long.
LARGEST = 1 << 28


def _rotation(code: int, dims: int) -> np.ndarray:
    """A random rotation of vectors, filled up with zeros to whole 64-bit words."""
    wide = -(-dims // 64) * 64
    q, r = np.linalg.qr(np.random.default_rng([code, dims]).normal(size=(wide, wide)))
    return (q * np.sign(np.diag(r)))[:dims]


def encode(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes (rows x CODES x words), their alignments, and the length that they leave."""
    left = x.astype(float)
    bits, along = [], []
    for code in range(CODES):
        turn = _rotation(code, x.shape[1])
        turned = left @ turn
        above = turned >= 0
        signs = np.where(above, 1.0, -1.0) / np.sqrt(turn.shape[1])
        align = (turned * signs).sum(axis=1)
        left = left - (signs * align[:, None]) @ turn.T
        bits.append(np.packbits(above, axis=1, bitorder="little").view(np.uint64))
        along.append(align)
    return np.stack(bits, axis=1), np.stack(along, axis=1), np.linalg.norm(left, axis=1)


def score_bounds(
    codes: np.ndarray, along: np.ndarray, rest: np.ndarray, anchors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The least and the greatest score that each encoded row can have with each anchor."""
    guess = np.zeros((len(codes), len(anchors)))
    slack = np.linalg.norm(anchors, axis=1)[None, :] * (rest[:, None] + 1e-9 * along.sum(axis=1)[:, None])
    for code in range(CODES):
        turn = _rotation(code, anchors.shape[1])
        turned = anchors @ turn
        low = turned.min(axis=1, keepdims=True)
        step = np.maximum((turned.max(axis=1, keepdims=True) - low) / (2**PLANES - 1), 1e-12)
        whole = np.rint((turned - low) / step).astype(np.uint8)
        off = np.linalg.norm(turned - low - whole * step, axis=1)
        ones = np.zeros(guess.shape)
        size = np.zeros(guess.shape)
        for word in range(codes.shape[2]):
            part = whole[:, word * 64 : word * 64 + 64]
            own = codes[:, code, word][:, None]
            size += np.bitwise_count(own)
            for plane in range(PLANES):
                bits = np.packbits((part >> plane) & 1, axis=1, bitorder="little").view(np.uint64)[:, 0]
                ones += np.bitwise_count(own & bits) * float(1 << plane)
        # A sum over signs is twice the sum over the ones less the sum over all.
        wide = turn.shape[1]
        signed = step[:, 0] * (2 * ones - whole.sum(axis=1, dtype=float)) + low[:, 0] * (2 * size - wide)
        guess += signed / np.sqrt(wide) * along[:, code : code + 1]
        slack += along[:, code : code + 1] * off
    return guess - slack, guess + slack


def _best(group: np.ndarray, score: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Positions of the `count` highest scores of each group, the smaller id first among equals."""
    order = np.lexsort((ids, -score, group))
    sorted_groups = group[order]
    start = np.searchsorted(sorted_groups, sorted_groups)
    return order[np.arange(len(order)) - start < count]


def _reach(least: np.ndarray, certain: np.ndarray, count: int) -> np.ndarray:
    """For each anchor, a score that `count` of its certain rows have for sure."""
    if len(least) <= count:
        return np.full(least.shape[1], -np.inf)
    return np.partition(np.where(certain, least, -np.inf), -count, axis=0)[-count]


def _scored(x: np.ndarray, anchors: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    row, anchor = np.nonzero(wanted)
    parts = [np.einsum("ij,ij->i", x[row[at : at + 65536]], anchors[anchor[at : at + 65536]]) for at in range(0, len(row), 65536)]
    return row, anchor, np.concatenate(parts) if parts else np.empty(0, np.int64)


def _meetings(rows: DataFrame, anchors: DataFrame, found: Callable, schema: str, counts: tuple[int, int]) -> DataFrame:
    """`found` over every block of rows and every block of anchors."""
    blocks = [max(1, -(-n // size)) for n, size in zip(counts, (ROWS, ANCHORS), strict=True)]

    def dealt(df: DataFrame, own: int) -> DataFrame:
        mine = F.pmod(F.xxhash64("id"), F.lit(blocks[own])).cast("int")
        others = F.explode(F.sequence(F.lit(0), F.lit(blocks[1 - own] - 1)))
        out = df.withColumn("mine", mine).withColumn("other", others).withColumn("dims", F.size("x"))
        return out.withColumnsRenamed({"mine": "ab"[own], "other": "ab"[1 - own]})

    both = dealt(rows, 0).groupBy("dims", "a", "b").cogroup(dealt(anchors, 1).groupBy("dims", "a", "b"))

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        names = [part.split()[0] for part in schema.split(", ")]
        parts = []
        if left.num_rows and right.num_rows:
            x = matrix(left.column("x"))
            codes = np.frombuffer(b"".join(left.column("codes").to_pylist()), np.uint64).reshape(len(x), CODES, -1)
            along, rest = matrix(left.column("along")), left.column("rest").to_numpy()
            for at in range(0, right.num_rows, _AT_ONCE):
                some = right.slice(at, _AT_ONCE)
                bounds = score_bounds(codes, along, rest, matrix(some.column("x")).astype(float))
                parts.append(found(left, some, x, *bounds))
        columns = [np.concatenate(c) for c in zip(*parts, strict=True)] if parts else [np.empty(0, np.int64)] * len(names)
        return pa.table([pa.array(c) for c in columns], names=names)

    return both.applyInArrow(run, schema)


def _positives(count: int) -> Callable:
    def found(rows: pa.Table, anchors: pa.Table, x, least, most):
        ids, anchor_ids = rows.column("id").to_numpy(), anchors.column("id").to_numpy()
        same = rows.column("label").to_numpy()[:, None] == anchors.column("label").to_numpy()
        same &= ids[:, None] != anchor_ids
        row, anchor, score = _scored(x, matrix(anchors.column("x")), same & (most >= _reach(least, same, count)))
        keep = _best(anchor, score, ids[row], count)
        return anchor_ids[anchor[keep]], ids[row[keep]], score[keep]

    return found


def _negatives(count: int, low: int, high: int) -> Callable:
    def found(rows: pa.Table, anchors: pa.Table, x, least, most):
        ids, anchor_ids = rows.column("id").to_numpy(), anchors.column("id").to_numpy()
        other = rows.column("label").to_numpy()[:, None] != anchors.column("label").to_numpy()
        lists = anchors.column("positives").to_pylist()
        wanted = np.zeros(other.shape, bool)
        ranges = []
        for place in range(max(map(len, lists))):
            # The scores that fit are whole numbers from `floor` to `top`.
            scores = [p[place]["score"] if place < len(p) else None for p in lists]
            floor = np.array([np.inf if s is None else -(-low * s // 100) for s in scores], float)
            top = np.array([-np.inf if s is None else high * s // 100 for s in scores], float)
            fits = other & (most >= floor) & (least <= top)
            certain = other & (least >= floor) & (most <= top)
            wanted |= fits & (most >= _reach(least, certain, count))
            ranges.append((place, floor, top))
        row, anchor, score = _scored(x, matrix(anchors.column("x")), wanted)
        out = []
        for place, floor, top in ranges:
            inside = np.flatnonzero((score >= floor[anchor]) & (score <= top[anchor]))
            keep = inside[_best(anchor[inside], score[inside], ids[row[inside]], count)]
            positives = [lists[a][place] for a in anchor[keep]]
            pair = np.array([(p["id"], p["score"]) for p in positives], np.int64).reshape(-1, 2)
            out.append((anchor_ids[anchor[keep]], pair[:, 0], pair[:, 1], ids[row[keep]], score[keep]))
        return [np.concatenate(c) for c in zip(*out, strict=True)] if out else [np.empty(0, np.int64)] * 5

    return found


def hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    positives: int = 5,
    negatives: int = 10,
    low: int = 30,
    high: int = 90,
) -> DataFrame:
    """Rows of another label that score from `low` to `high` percent of a positive's score.

    A score is the inner product with the anchor, with every component x as
    floor(256 * x); higher scores come first, and the smaller id among equals.
    An anchor's positives are its first `positives` other rows of the same label.
    For each anchor and positive the first `negatives` rows that fit are returned:
    anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score. `is_anchor` is a condition on the columns of `rows`.

    Rows take no part if the id, the label or the vector is null, if the vector
    is empty, or if a component is null, not finite or beyond 2^20 in size. Rows that repeat an id
    count once, the least by label and vector. Vectors of different lengths never
    meet. A positive without a row that fits gives no rows.
    """
    usable = rows.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(label_col).cast("long").alias("label"),
        scaled(F.col(vector_col)).alias("x"),
        F.coalesce(is_anchor, F.lit(False)).alias("anchor"),
    ).where("id IS NOT NULL AND label IS NOT NULL AND size(x) > 0")
    usable = usable.where(F.forall("x", lambda v: F.abs(v) <= LARGEST))
    once = usable.groupBy("id").agg(F.min(F.struct("label", "x", "anchor")).alias("row")).select("id", "row.*")

    def add_codes(batches):
        for batch in batches:
            sizes = np.diff(batch.column("x").offsets.to_numpy())
            for dims in np.unique(sizes):
                own = batch.take(pa.array(np.flatnonzero(sizes == dims)))
                codes, along, rest = encode(matrix(own.column("x")))
                columns = [pa.array([c.tobytes() for c in codes]), pa.array(list(along)), pa.array(rest)]
                yield pa.RecordBatch.from_arrays([*own.columns, *columns], names=[*own.schema.names, "codes", "along", "rest"])

    schema = "id bigint, label bigint, x array<bigint>, anchor boolean, codes binary, along array<double>, rest double"
    coded = stage(once.mapInArrow(add_codes, schema), "coded-vectors")
    anchors = coded.where("anchor").select("id", "label", "x")
    data = coded.drop("anchor")
    counts = coded.agg(F.count("*"), F.count_if("anchor")).first()

    near = _meetings(data, anchors, _positives(positives), "anchor_id bigint, positive_id bigint, score bigint", counts)
    first = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "positive_id")
    near = near.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= positives)
    near = near.groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct(F.col("positive_id").alias("id"), "score")).alias("positives")
    )
    asked = stage(anchors.join(near, "id"), "anchors")

    schema = "anchor_id bigint, positive_id bigint, positive_score bigint, negative_id bigint, negative_score bigint"
    found = _meetings(data, asked, _negatives(negatives, low, high), schema, counts)
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= negatives)
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )
