"""Packs documents into training sequences of a fixed length, with little waste.

Documents become token ids with an end token. Longer ones are cut into full
pieces, the first of which may be shorter. Pieces are then packed by bin
completion: the largest piece left opens a sequence, and a branch-and-bound
search over undominated fillings of the rest completes it, starting from the
best-fit filling. A second search tries to save whole sequences.

The search sees only how many pieces of each length there are, a table with
as many rows as a sequence has tokens. Its plan says which lengths share a
sequence and how often. Spark numbers the pieces within each length and looks
every one up in the plan.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.window import Window

from pricewell.llm.tokens import byte_bpe
from pricewell.session import materialize, stage

END_TOKEN = 2
LENGTH = 1024
# Fillings tried to save further sequences once the plan is complete, and how
# many sequences are packed again at once. The complete plan stands after that.
SEARCH_STEPS = 2000
MAX_REOPENED = 256
# Texts whose pieces leave a worker together.
_BATCH = 64


def _pieces(docs: DataFrame, id_type: str, tokenizer_path: str, length: int, keep_ids: bool) -> DataFrame:
    """One row per piece: id, piece, start, length, ids_crc32 and, if wanted, its token ids."""

    def cut(raw: bytes):
        total = len(raw) // 4
        start, piece = 0, 0
        while start < total:
            size = (total - start) % length or length
            yield piece, start, size, raw[4 * start : 4 * (start + size)]
            start, piece = start + size, piece + 1

    def run(batches):
        tokenizer = byte_bpe(tokenizer_path)
        end = np.array([END_TOKEN], "<u4").tobytes()
        for whole in batches:
            for at in range(0, whole.num_rows, _BATCH):
                batch = whole.slice(at, _BATCH)
                texts = [t or "" for t in batch.column("text").to_pylist()]
                rows, cols = [], ([], [], [], [], [])
                for row, text in enumerate(texts):
                    for piece, start, size, ids in cut(tokenizer.encode(text) + end):
                        rows.append(row)
                        for col, v in zip(cols, (piece, start, size, zlib.crc32(ids), ids), strict=True):
                            col.append(v)
                out = [batch.column("id").take(pa.array(rows, pa.int64())), pa.array(cols[0], pa.int32())]
                out += [pa.array(c, pa.int64()) for c in cols[1:4]]
                names = ["id", "piece", "start", "length", "ids_crc32"]
                if keep_ids:
                    flat = np.frombuffer(b"".join(cols[4]), "<i4")
                    ends = np.concatenate([[0], np.cumsum(cols[2])]).astype(np.int32)
                    out.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)))
                    names.append("token_ids")
                yield pa.RecordBatch.from_arrays(out, names=names)

    schema = f"id {id_type}, piece int, start bigint, length bigint, ids_crc32 bigint"
    return docs.mapInArrow(run, schema + (", token_ids array<int>" if keep_ids else ""))


def _fillings(room: int, sizes: list[int], counts: dict[int, int], waste: list[int]) -> Iterator[tuple[int, ...]]:
    """Ways to fill `room`, largest lengths first, that waste at most waste[0].

    `sizes` are the lengths left, ascending, and `counts` how many there are of
    each. The caller may lower waste[0] between fillings. A branch ends when
    the lengths still open to it cannot add up to few enough wasted tokens.
    """
    # Bit s of sums[i] is set if pieces of the i shortest lengths can add up to s.
    whole = (1 << (room + 1)) - 1
    sums = [1]
    for size in sizes[: bisect_right(sizes, room)]:
        reached, left, step = sums[-1], min(counts[size], room // size), 1
        while left:
            step = min(step, left)
            reached |= (reached << (step * size)) & whole
            left, step = left - step, 2 * step
        sums.append(reached)

    def visit(free: int, open_: int, chosen: tuple[int, ...]) -> Iterator[tuple[int, ...]]:
        fits = (1 << (free + 1)) - 1
        for i in range(bisect_right(sizes, free, 0, open_), 0, -1):
            if free - (sums[i] & fits).bit_length() + 1 > waste[0]:
                return
            size = sizes[i - 1]
            for times in range(min(counts[size], free // size), 0, -1):
                yield from visit(free - times * size, i - 1, chosen + (size,) * times)
        if free <= waste[0]:
            yield chosen

    yield from visit(room, len(sums) - 1, ())


def _dominated(free: int, filling: tuple[int, ...], counts: dict[int, int]) -> bool:
    """Whether a longer piece that is left fits in place of one of the filling's, or into the free room."""
    taken = Counter(filling)
    return any(size < s <= size + free and n > taken[s] for size in {0, *filling} for s, n in counts.items())


def best_filling(room: int, sizes: list[int], counts: dict[int, int]) -> tuple[int, ...]:
    """The lengths, largest first, that fill `room` with the least waste.

    The first filling found is the best-fit-decreasing one. It stands until
    one with less waste replaces it, so no other filling dominates the last.
    """
    best, waste = (), [room]
    for best in _fillings(room, sizes, counts, waste):
        waste[0] = room - sum(best) - 1
        if waste[0] < 0:
            break
    return best


def fewest_sequences(counts: dict[int, int], length: int = LENGTH) -> int:
    """A number of sequences that no packing can go below.

    Pieces over half a sequence need one each. For every limit, those that
    leave no room for pieces of that limit or more take up whole sequences.
    """
    sizes = np.array(sorted(counts), np.int64)
    numbers = np.array([counts[s] for s in sizes.tolist()], np.int64)
    half = np.searchsorted(2 * sizes, length, side="right")
    small, large = sizes[:half], sizes[half:]
    limits = np.concatenate([[0], small])
    free = np.concatenate([[0], np.cumsum(numbers[half:] * (length - large))])
    free = free[np.searchsorted(large, length - limits, side="right")]
    after = np.cumsum((numbers[:half] * small)[::-1])[::-1]
    rest = np.concatenate([after[:1], after]) if half else np.zeros(1, np.int64)
    return int(numbers[half:].sum() + max(0, (-((free - rest) // length)).max()))


def _pack_into(target: int, counts: dict[int, int], length: int, steps: list[int]) -> list[tuple[int, ...]] | None:
    """Fillings that place all pieces in `target` sequences; None if none is found in steps[0] steps."""
    failed = set()

    def visit(left: dict[int, int], sequences: int) -> list[tuple[int, ...]] | None:
        if not left:
            return []
        state = (sequences, *sorted(left.items()))
        spare = sequences * length - sum(s * n for s, n in left.items())
        if spare < 0 or state in failed or fewest_sequences(left, length) > sequences:
            return None
        top = max(left)
        rest = _without(left, (top,))
        for filling in _fillings(length - top, sorted(rest), rest, [spare]):
            steps[0] -= 1
            if steps[0] < 0:
                return None
            if _dominated(length - top - sum(filling), filling, rest):
                continue
            found = visit(_without(rest, filling), sequences - 1)
            if found is not None:
                return [(top, *filling), *found]
        failed.add(state)
        return None

    return visit(counts, target)


def _without(counts: dict[int, int], lengths: tuple[int, ...]) -> dict[int, int]:
    taken = Counter(lengths)
    return {s: n - taken[s] for s, n in counts.items() if n > taken[s]}


def packing_plan(counts: dict[int, int], length: int = LENGTH) -> list[tuple[int, tuple[int, ...]]]:
    """(how many sequences, the lengths in each), until no piece is left.

    `counts` maps a piece length to the number of pieces. A filling is used as
    often as the pieces allow, so the plan stays short for any number of
    pieces. If the plan needs more sequences than the lower bound, its last
    ones are emptied, more of them each time, and packed again into fewer.
    """
    total = {size: n for size, n in counts.items() if n}
    left = dict(total)
    plan = []
    while left:
        top = max(left)
        rest = _without(left, (top,))
        lengths = (top, *best_filling(length - top, sorted(rest), rest))
        times = min(left[s] // n for s, n in Counter(lengths).items())
        plan.append((times, lengths))
        used = Counter(lengths)
        left = {s: n - times * used[s] for s, n in left.items() if n > times * used[s]}

    fewest = fewest_sequences(total, length)
    steps = [SEARCH_STEPS]
    reopened = 4
    while sum(times for times, _ in plan) > fewest and steps[0] > 0:
        tail = []
        while plan and len(tail) < reopened:
            times, lengths = plan.pop()
            taken = min(times, reopened - len(tail))
            tail += [lengths] * taken
            if times > taken:
                plan.append((times - taken, lengths))
        better = _pack_into(len(tail) - 1, Counter(s for lengths in tail for s in lengths), length, steps)
        plan += [(1, lengths) for lengths in better or reversed(tail)]
        if better is None:
            if len(tail) < reopened or reopened >= MAX_REOPENED:
                break
            reopened *= 2
    return plan


def _slots(plan: list[tuple[int, tuple[int, ...]]]) -> np.ndarray:
    """Rows (length, first rank, first sequence, offset) by length and rank: where the pieces of each length go."""
    rows, used, sequence = [], {}, 0
    for times, lengths in plan:
        offset = 0
        for size in lengths:
            rows.append((size, used.get(size, 0), sequence, offset))
            used[size] = used.get(size, 0) + times
            offset += size
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    length: int = LENGTH,
    keep_ids: bool = False,
) -> DataFrame:
    """Place every document's tokens in sequences of at most `length` tokens.

    One row per piece: id_col, piece, start (tokens of the document before it),
    length, ids_crc32, sequence_id and offset, and token_ids if keep_ids is
    set. Offsets leave no gap. A null or empty text is a lone end token. Rows
    with a null or repeated id are packed like any other. Other columns are
    ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    pieces = _pieces(rows, id_type, tokenizer_path, length, keep_ids)
    # The number is stored with the piece, so ranks stay the same if a task runs again.
    pieces = stage(pieces.withColumn("nr", F.monotonically_increasing_id()), "pieces")

    # Ranks within a length, built from small blocks: a length that a third of
    # all pieces share is still numbered by many tasks.
    blocks = 16 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block = F.pmod(F.xxhash64("nr"), F.lit(blocks))
    blocked = pieces.withColumn("block", block)
    sizes = materialize(blocked.groupBy("length", "block").agg(F.count("*").alias("n")))
    before = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("length", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = _slots(packing_plan(counts, length))

    in_block = Window.partitionBy("length", "block").orderBy("nr")
    ranked = blocked.withColumn("rank", F.row_number().over(in_block) - 1).join(firsts, ["length", "block"])
    ranked = ranked.withColumn("rank", F.col("rank") + F.col("first")).drop("first", "block", "nr")
    schema = StructType([*ranked.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    # Length and rank as one sorted number; lengths up to 2**20 and ranks up to 2**43 fit.
    keys = (slots[:, 0] << 43) + slots[:, 1]

    def place(batches):
        for batch in batches:
            size, rank = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "rank"))
            at = np.searchsorted(keys, (size.astype(np.int64) << 43) + rank, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(slots[at, 2] + rank - slots[at, 1]), pa.array(slots[at, 3])],
                names=[*batch.schema.names, "sequence_id", "offset"],
            )

    packed = ranked.mapInArrow(place, schema)
    names = ["piece", "start", "length", "ids_crc32", "sequence_id", "offset", *["token_ids"] * keep_ids]
    return packed.select(F.col("id").alias(id_col), *names)
