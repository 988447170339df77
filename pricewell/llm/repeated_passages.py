"""Passages of 400 bytes or more that occur twice, found with a sorted suffix array and cut out.

A suffix for every byte would be far too many to sort, so texts are first cut into
phrases at borders that depend only on the bytes around them: a passage has the
same borders wherever it stands. The difference-cover algorithm then runs over the
phrases that can be part of a repeat:

1. Of every three phrases in a row two are starting points. The triples of phrases
   that start there are sorted and named by their rank.
2. The names form shorter strings, whose suffixes are sorted in turn. What matters
   of a suffix is a few names long, so it is compared directly.
3. Neighbours in that order show how far each suffix is repeated.
4. The remaining suffixes start at the bytes in between. Where the sorted ones don't
   settle whether such a suffix is repeated, its first 400 bytes are compared.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewell.operators.star import assign_dense_ids
from pricewell.session import broadcast_if_small, stage

# Bytes that are hashed to place a border.
GRAM = 16
# Of this many places in a row one at least is a border: first to find the texts that
# share anything, then to cut those into phrases.
COARSE, FINE = 256, 64
# Names of a suffix that are compared.
NAMES = 8
# Slots of the filter that keeps other texts out of a shuffle, and the most keys that are broadcast.
SLOTS = 1 << 20

# An array, as numpy warns when single numbers overflow.
_ODD = np.array([0x9E3779B97F4A7C15], np.uint64)


def _rolled(text: bytes, length: int) -> np.ndarray:
    """A 64-bit hash of every `length` bytes in a row."""
    part = np.frombuffer(text, np.uint8).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93) + np.uint64(77)
    factor, size, done = _ODD, 1, 0
    count = len(text) - length + 1
    out = np.zeros(max(count, 0), np.uint64)
    while count > 0:
        if length & size:
            out = out * factor + part[done : done + count]
            done += size
        if done == length:
            break
        part = part[:-size] * factor + part[size:]
        factor, size = factor * factor, size * 2
    return out ^ (out >> np.uint64(31))


def _extreme(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The least or greatest of every `width` values in a row."""
    size = 1
    while size * 2 <= width:
        values, size = pick(values[:-size], values[size:]), size * 2
    return pick(values[: len(values) - (width - size)], values[width - size :]) if width > size else values


class Borders:
    """Places in a text that are borders, with the bytes around each that a repeat must share.

    A string of `length` bytes holds a border at `first` to `last`, and the bytes
    from `first` before that border to `after` behind it lie in the string.
    """

    def __init__(self, length: int, width: int):
        self.length, self.width = length, width
        self.first = (length - width - GRAM + 1) // 2
        self.last = self.first + width - 1
        self.after = length - self.last

    def of(self, text: bytes) -> np.ndarray:
        if len(text) < self.length:
            return np.empty(0, np.int64)
        grams = (_rolled(text, GRAM) * _ODD >> np.uint64(32)).astype(np.uint32)
        least = _extreme(grams, self.width, np.minimum)
        # A border is the least of some window: the greatest least value around it is its own.
        edge = np.zeros(self.width - 1, np.uint32)
        chosen = np.flatnonzero(_extreme(np.concatenate([edge, least, edge]), self.width, np.maximum) == grams)
        return chosen[(chosen >= self.first) & (chosen + self.after <= len(text))]

    def keys(self, text: bytes, at: np.ndarray) -> np.ndarray:
        """Hashes of the bytes around the borders."""
        around = (text[a - self.first : a + self.after] for a in at.tolist())
        return np.fromiter(map(xxhash.xxh3_64_intdigest, around), np.uint64, len(at)).view(np.int64)

    def surroundings(self, text: bytes, at: np.ndarray) -> np.ndarray:
        """Hashes of all strings that hold a border: where two are equal, so are the strings."""
        lows = np.maximum(at - self.last, 0).tolist()
        found = (
            xxhash.xxh3_64_intdigest(text[low : a - self.first + self.length], a - low)
            for a, low in zip(at.tolist(), lows, strict=True)
        )
        return np.fromiter(found, np.uint64, len(at)).view(np.int64)


def _texts(column: pa.Array) -> list[bytes]:
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def _border_rows(docs: DataFrame, borders: Borders, id_col: str, phrases: bool) -> DataFrame:
    """A row for each border: the text, the place, the key of the bytes around it and, if asked, its phrase and surroundings."""
    names = [id_col, "at", "key"] + ["i", "end", "phrase", "around"] * phrases

    def run(batches):
        for batch in batches:
            for one, text in zip(batch.column(id_col), _texts(batch.column("text")), strict=True):
                at = borders.of(text)
                if not len(at):
                    continue
                columns = [np.full(len(at), one.as_py()), at, borders.keys(text, at)]
                if phrases:
                    ends = np.append(at[1:], len(text))
                    parts = (text[a:b] for a, b in zip(at.tolist(), ends.tolist(), strict=True))
                    named = np.fromiter(map(xxhash.xxh3_64_intdigest, parts), np.uint64, len(at)).view(np.int64)
                    columns += [np.arange(len(at)), ends, named, borders.surroundings(text, at)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)

    return docs.select(id_col, "text").mapInArrow(run, ", ".join(f"{n} bigint" for n in names))


def _shared(rows: DataFrame, key: str, asked: str = "true") -> DataFrame:
    """Those of the `asked` rows whose key stands at two places or more; each row is a place of its own."""
    return _with_keys(rows.where(asked), rows.groupBy(key).count().where("count > 1").select(key))


def _with_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows with one of the keys.

    The keys are stored first. So the join can do without a shuffle if they are few,
    and else split a key that very many rows have.
    """
    return rows.join(broadcast_if_small(stage(keys, "shared-keys"), SLOTS), keys.columns, "left_semi")


def repeated_names(marks: DataFrame) -> DataFrame:
    """(no, i, names): how many names of the suffix at phrase i another suffix starts with, at least.

    `marks` has a row (no, i, phrase) for each phrase i of text no; a gap in i ends a string.
    """
    order = Window.partitionBy("no").orderBy("i")
    strings = marks.select("no", "i", "phrase", (F.col("i") - F.row_number().over(order)).alias("string"))
    ahead = Window.partitionBy("no", "string").orderBy("i")
    triple = ["phrase", "second", "third"]
    triples = strings.select("*", *[F.lead("phrase", k, 0).over(ahead).alias(triple[k]) for k in (1, 2)])
    sampled = stage(triples.where("i % 3 <> 0"), "triples")
    ranks = assign_dense_ids(sampled.select(*triple).distinct(), triple, "name")
    named = sampled.join(broadcast_if_small(stage(ranks, "names")), triple)

    later = Window.partitionBy("no", "string", F.col("i") % 3).orderBy("i")
    columns = [f"n{k}" for k in range(NAMES)]
    suffixes = named.select("no", "i", *[F.lead("name", k, 0).over(later).alias(c) for k, c in enumerate(columns)])
    # Suffixes that many texts share are split over partitions by the number of the text.
    in_order = suffixes.repartitionByRange(*columns, "no").sortWithinPartitions(*columns, "no")

    def compare(batches):
        kept = None
        before = 0
        for batch in (b for b in batches if b.num_rows):
            table = np.stack([c.to_numpy() for c in batch.columns], axis=1)
            table = table if kept is None else np.concatenate([kept, table])
            same = (table[1:, 2:] == table[:-1, 2:]) & (table[1:, 2:] != 0)
            common = np.logical_and.accumulate(same, axis=1).sum(axis=1)
            # The last row waits for its other neighbour.
            found = np.maximum(np.concatenate([[before], common[:-1]]), common) if len(common) else common
            kept, before = table[-1:], common[-1] if len(common) else before
            yield _named(table[:-1], found)
        if kept is not None:
            yield _named(kept, np.array([before]))

    def _named(table: np.ndarray, names: np.ndarray) -> pa.RecordBatch:
        columns = [pa.array(table[:, 0]), pa.array(table[:, 1]), pa.array(names.astype(np.int64))]
        return pa.RecordBatch.from_arrays(columns, names=["no", "i", "names"])

    return in_order.mapInArrow(compare, "no bigint, i bigint, names bigint").where("names > 0")


def _covered(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of `size` places lie in one of the ranges."""
    steps = np.zeros(size + 1, np.int64)
    starts, ends = np.clip(starts, 0, size), np.clip(ends, 0, size)
    good = starts < ends
    np.add.at(steps, starts[good], 1)
    np.add.at(steps, ends[good], -1)
    return np.cumsum(steps)[:size] > 0


def _repeats(marks: list[dict], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Ranges of a text that its sorted suffixes show to be repeated."""
    i, end, names = (np.array([m[c] for m in marks], np.int64) for c in ("i", "end", "names"))
    at = np.array([m["at"] for m in marks], np.int64)
    breaks = np.flatnonzero(np.diff(i) != 1)
    last = np.append(breaks, len(i) - 1)[np.searchsorted(breaks, np.arange(len(i)))]
    until = end[np.minimum(np.arange(len(i)) + np.maximum(3 * names, 1) - 1, last)]
    long = (names > 0) & (until - at >= length)
    return at[long], until[long]


def _open_keys(marks: DataFrame, borders: Borders) -> DataFrame:
    """Keys of borders near which the sorted suffixes leave open whether a string is repeated."""

    def run(batches):
        for batch in batches:
            found = set()
            for size, rows in zip(batch.column("size").to_pylist(), batch.column("marks").to_pylist(), strict=True):
                rows = sorted(rows, key=lambda m: m["i"])
                starts, ends = _repeats(rows, borders.length)
                missing = np.concatenate([[0], np.cumsum(~_covered(size, starts, ends))])
                # Strings that are covered already need no look.
                unsettled = np.concatenate([[0], np.cumsum(missing[borders.length :] > missing[: -borders.length])])
                at = np.array([m["at"] for m in rows])
                low = np.clip(at - borders.last, 0, len(unsettled) - 1)
                high = np.clip(at - borders.first + 1, 0, len(unsettled) - 1)
                found.update(m["key"] for m, n in zip(rows, unsettled[high] - unsettled[low], strict=True) if n)
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.int64())], names=["key"])

    return marks.select("size", "marks").mapInArrow(run, "key bigint").distinct()


def _strings_near(texts: DataFrame, borders: Borders) -> DataFrame:
    """(no, start, string, lone): a hash of every string that holds one of the text's borders `near`.

    `lone` tells whether it holds one of the borders in the column of that name.
    """

    def run(batches):
        for batch in batches:
            lists = (batch.column(c).to_pylist() for c in ("near", "lone"))
            for no, text, *both in zip(batch.column("no"), _texts(batch.column("text")), *lists, strict=True):
                hashes = _rolled(text, borders.length)
                near, lone = (
                    _covered(len(hashes), at - borders.last, at - borders.first + 1)
                    for at in (np.array(places, np.int64) for places in both)
                )
                starts = np.flatnonzero(near)
                columns = [np.full(len(starts), no.as_py()), starts, hashes[starts].view(np.int64), lone[starts]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["no", "start", "string", "lone"])

    schema = "no bigint, start bigint, string bigint, lone boolean"
    return texts.select("no", "text", "near", "lone").mapInArrow(run, schema)


def _cut(texts: DataFrame, borders: Borders) -> DataFrame:
    """For each text what its repeats take away, and a digest of the rest."""

    def run(batches):
        for batch in batches:
            out = []
            lists = (batch.column(c).to_pylist() for c in ("marks", "settled", "starts"))
            for text, marks, settled, starts in zip(_texts(batch.column("text")), *lists, strict=True):
                low, high = _repeats(sorted(marks, key=lambda m: m["i"]), borders.length)
                at, more = np.array(settled or [], np.int64), np.array(starts or [], np.int64)
                low = np.concatenate([low, at - borders.last, more])
                high = np.concatenate([high, at - borders.first + borders.length, more + borders.length])
                gone = _covered(len(text), low, high)
                rest = np.frombuffer(text, np.uint8)[~gone].tobytes()
                spans = int(np.count_nonzero(np.diff(gone.view(np.int8), prepend=0) == 1))
                out.append((int(gone.sum()), spans, hashlib.sha256(rest).hexdigest()))
            columns = [pa.array([o[k] for o in out], t) for k, t in enumerate((pa.int64(), pa.int64(), pa.string()))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key1"), batch.column("key2"), *columns], names=["key1", "key2", "removed", "spans", "rest"]
            )

    return texts.select("key1", "key2", "text", "marks", "settled", "starts").mapInArrow(
        run, "key1 bigint, key2 bigint, removed bigint, spans bigint, rest string"
    )


def _slot(column: str) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(SLOTS))


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400
) -> DataFrame:
    """Take every byte out that lies in a string of `length` bytes found twice or more.

    Texts count as UTF-8 bytes, and a string never crosses documents. Both places
    may lie in one document and may overlap; all are judged on the input, so every
    copy goes. One row per row of `docs`: id_col, n_bytes, n_removed, n_spans (runs
    of removed bytes) and kept_sha256 (of the bytes that stay, joined).

    A null text counts as empty. Shorter texts stay whole. Rows that repeat, with or
    without an id, are documents of their own, so a repeated long text goes whole.
    Strings are told apart by 64-bit hashes. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    rows = rows.withColumn("key1", F.xxhash64("text")).withColumn("key2", F.xxhash64(F.lit(1), "text"))
    long = rows.where(F.octet_length("text") >= length)

    seeds = stage(_border_rows(long, Borders(length, COARSE), "key1", phrases=False), "borders")
    # Copies of a text repeat all its keys, so places are told apart by text, not by row.
    spot = F.xxhash64("key1", "at")
    keys = seeds.groupBy("key").agg(F.min(spot).alias("low"), F.max(spot).alias("high")).where("low < high")
    chosen = stage(_with_keys(seeds, keys.select("key")).select("key1").distinct(), "sharing-texts")
    slots = chosen.select(_slot("key1").alias("slot")).distinct()
    some = long.join(F.broadcast(slots), _slot("key1") == F.col("slot"), "left_semi").join(chosen, "key1", "left_semi")
    texts = some.select("key1", "key2", "text").dropDuplicates(["key1", "key2"])
    texts = stage(texts.withColumn("no", F.monotonically_increasing_id()), "texts")

    fine = Borders(length, FINE)
    marks = stage(_shared(stage(_border_rows(texts, fine, "no", phrases=True), "phrases"), "key"), "marks")
    known = marks.join(repeated_names(marks), ["no", "i"], "left").fillna(0, ["names"])
    by_text = known.groupBy("no").agg(F.collect_list(F.struct("i", "at", "end", "key", "names")).alias("marks"))
    by_text = stage(by_text.join(texts.select("no", F.octet_length("text").alias("size")), "no"), "suffixes")

    # Borders with equal surroundings hold the same strings, which one of them stands for.
    unsure = _with_keys(marks, _open_keys(by_text, fine)).withColumn("spot", F.xxhash64("no", "at"))
    alike = unsure.groupBy("around").agg(F.count("*").alias("places"), F.min("spot").alias("first"))
    near = unsure.join(alike, "around").groupBy("no").agg(
        F.collect_list(F.when(F.col("spot") == F.col("first"), F.col("at"))).alias("near"),
        F.collect_list(F.when(F.col("places") == 1, F.col("at"))).alias("lone"),
        F.collect_list(F.when(F.col("places") > 1, F.col("at"))).alias("settled"),
    )
    near = stage(near, "unsure")
    strings = stage(_strings_near(texts.join(near.where("size(near) > 0"), "no"), fine), "strings")
    starts = _shared(strings, "string", "lone").groupBy("no").agg(F.collect_list("start").alias("starts"))
    found = by_text.select("no", "marks").join(near.select("no", "settled"), "no", "left").join(starts, "no", "left")
    cut = _cut(texts.join(found, "no"), fine)

    # Texts that are there twice are repeated whole.
    twice = long.groupBy("key1", "key2").agg(F.count("*").alias("copies")).where("copies > 1")
    out = rows.select("id", "key1", "key2", F.octet_length("text").alias("n"), F.sha2("text", 256).alias("whole"))
    out = out.join(twice, ["key1", "key2"], "left").join(stage(cut, "cut-texts"), ["key1", "key2"], "left")
    again = F.col("copies").isNotNull()
    return out.select(
        F.col("id").alias(id_col),
        F.col("n").cast("long").alias("n_bytes"),
        F.when(again, F.col("n")).otherwise(F.coalesce("removed", F.lit(0))).cast("long").alias("n_removed"),
        F.when(again, 1).otherwise(F.coalesce("spans", F.lit(0))).cast("long").alias("n_spans"),
        F.when(again, F.lit(hashlib.sha256(b"").hexdigest())).otherwise(F.coalesce("rest", "whole")).alias("kept_sha256"),
    )
