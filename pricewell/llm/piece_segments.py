"""SentencePiece encoding and decoding, and the best few segmentations of texts.

The model file merges pieces by rank and holds no probabilities. So the encoding
is the library's own, and for the segmentations the log-probability of a piece is
estimated from how often the encoded texts have it.

The ways to cut a text into pieces form a lattice. A forward pass finds the
best score up to every position. Those scores are exact estimates for a search
from the end of the text back to its start, which therefore meets complete
segmentations in order of their score.

No piece reaches over the start of a run of spaces, so encodings and lattices fall
apart there. Equal parts of a group of texts are dealt with once. A forward pass over
many parts at a time finds the best way to cut each, and how much worse the second
best is. The n best ways to cut a whole text differ from the best one only in the
n - 1 parts with the smallest such loss, so only these are searched further.
"""

from __future__ import annotations

import heapq
import re
from collections import Counter
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType, IntegerType, StringType, StructField, StructType

SPACE = "▁"
_PART = re.compile(f"{SPACE}+[^{SPACE}]*")
# Searched parts remembered by one worker, about a kilobyte each.
_CACHED = 20_000
# Texts, and about how many of their characters, that are dealt with at once.
_TEXTS = 1000
_CHARACTERS = 4_000_000
# Parts in one forward pass, and the longest that takes part; longer ones are searched one by one.
_PARTS = 20_000
_LONGEST = 64

Segments = list[tuple[float, tuple[int, ...]]]


@cache
def _processor(model_path: str):
    """The library's model, loaded once for all tasks that a Python worker runs."""
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=model_path)


@cache
def _lattice(model_path: str, scores: bytes) -> PieceLattice:
    """The lattice of a model and its scores, kept with all it has found for the tasks of a worker."""
    return PieceLattice(model_path, np.frombuffer(scores))


def _parts(text: str | None) -> list[str]:
    """A text cut before every run of spaces; every part starts with one."""
    return _PART.findall(SPACE + text.replace(" ", SPACE)) if text else []


def _encoded_parts(sp, parts: list[str]) -> list[list[int]]:
    """The library's ids of each part; it puts the first space before a text itself."""
    lone = [sp.piece_to_id(SPACE)]
    return [ids or lone for ids in sp.encode([p[1:] for p in parts], num_threads=1)]


def _groups(texts: pa.Array) -> Iterator[tuple[int, list[str | None]]]:
    """A column of texts in groups that fit in memory, each with the row it starts at."""
    start, size, group = 0, 0, []
    for i, value in enumerate(texts):
        text = value.as_py()
        if group and (len(group) == _TEXTS or size + len(text or "") > _CHARACTERS):
            yield start, group
            start, size, group = i, 0, []
        group.append(text)
        size += len(text or "")
    if group:
        yield start, group


class Ragged:
    """Many lists of ids in one array, to be strung together by their numbers."""

    def __init__(self, lists: list):
        self.size = np.fromiter(map(len, lists), np.int64, len(lists))
        self.ids = np.fromiter(chain.from_iterable(lists), np.int32, int(self.size.sum()))
        self.start = np.cumsum(self.size) - self.size

    def extend(self, lists: list) -> None:
        more = Ragged(lists)
        self.start = np.concatenate([self.start, more.start + len(self.ids)])
        self.size = np.concatenate([self.size, more.size])
        self.ids = np.concatenate([self.ids, more.ids])

    def joined(self, rows: list[np.ndarray]) -> pa.ListArray:
        """For each row of list numbers, those lists strung together."""
        numbers = np.concatenate([np.zeros(0, np.int64), *rows])
        size = self.size[numbers]
        ends = np.concatenate([[0], np.cumsum(size)])
        ids = self.ids[np.repeat(self.start[numbers] - ends[:-1], size) + np.arange(ends[-1])]
        rows_end = np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(np.int64)
        return pa.ListArray.from_arrays(pa.array(ends[rows_end].astype(np.int32)), pa.array(ids))


class PieceLattice:
    """N-best segmentation with the pieces of a model file and a log-probability for each."""

    def __init__(self, model_path: str, scores: np.ndarray):
        sp = _processor(model_path)
        usable = [
            i for i in range(sp.vocab_size()) if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i))
        ]
        self.pieces = {sp.id_to_piece(i): (i, float(scores[i])) for i in usable}
        self.longest = max(map(len, self.pieces))
        # Every start of a piece, so that a search for pieces can end early.
        self.starts = {p[:k] for p in self.pieces for k in range(1, len(p))}
        self.bytes = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.scores = scores
        # The pieces as a tree: (node, next character) leads to a node, which may be a piece.
        nodes = {start: i for i, start in enumerate(["", *sorted(self.starts | self.pieces.keys())])}
        steps = sorted((nodes[p[:-1]] << 21 | ord(p[-1]), i) for p, i in nodes.items() if p)
        self.steps, self.nodes = np.array(steps, np.int64).T.copy()
        self.piece_at = np.array([self.pieces.get(p, (-1,))[0] for p in nodes])
        self.known: dict[tuple[str, int], Segments] = {}

    def _edges(self, part: str) -> list[list[tuple[int, float, tuple[int, ...]]]]:
        """For every end position: (start, score, ids) of each piece that ends there.

        A character that is no piece itself becomes its bytes.
        """
        edges: list[list] = [[] for _ in range(len(part) + 1)]
        for start in range(len(part)):
            for end in range(start + 1, min(len(part), start + self.longest) + 1):
                piece = part[start:end]
                if found := self.pieces.get(piece):
                    edges[end].append((start, found[1], (found[0],)))
                elif end == start + 1:
                    spelled = tuple(self.bytes[b] for b in part[start].encode("utf-8", "replace"))
                    edges[end].append((start, float(self.scores[list(spelled)].sum()), spelled))
                if piece not in self.starts:
                    break
        return edges

    def search(self, part: str, n: int) -> Segments:
        """The n best segmentations of one part, best first; ties in order of their ids."""
        edges = self._edges(part)
        best = [0.0]
        for end in range(1, len(part) + 1):
            best.append(max(best[start] + score for start, score, _ in edges[end]))
        # (minus the best total, ids so far, position, score so far)
        queue = [(-best[-1], (), len(part), 0.0)]
        found: Segments = []
        while queue and len(found) < n:
            total, ids, at, score = heapq.heappop(queue)
            if at == 0:
                found.append((score, ids))
                continue
            for start, more, piece in edges[at]:
                heapq.heappush(queue, (-(best[start] + score + more), piece + ids, start, score + more))
        return found

    def _part(self, part: str, n: int) -> Segments:
        found = self.known.get((part, n))
        if found is None:
            if len(self.known) >= _CACHED:
                self.known.clear()
            found = self.known[part, n] = self.search(part, n)
        return found

    def _spelled(self, character: int) -> list[int]:
        return [self.bytes[b] for b in chr(character).encode("utf-8", "replace")]

    def _pass(self, parts: list[str]) -> tuple[list[list[int]], np.ndarray, np.ndarray]:
        """The best ids of each part, their score, and how much worse the second best is."""
        size = np.fromiter(map(len, parts), np.int64, len(parts))
        width = int(size.max()) + 1
        chars = np.array(parts, f"<U{width}").view(np.uint32).reshape(len(parts), width).astype(np.int64)
        # Pieces by their length: where they start, in which part, and which they are.
        start, part = np.nonzero(np.arange(width)[:, None] < size)
        node = np.zeros(len(start), np.int64)
        vocabulary = len(self.scores)
        edges = []
        for length in range(1, self.longest + 1):
            here = chars[part, np.minimum(start + length - 1, width - 1)]
            step = node << 21 | here
            found = np.minimum(np.searchsorted(self.steps, step), len(self.steps) - 1)
            hit = (self.steps[found] == step) & (start + length <= size[part])
            node = np.where(hit, self.nodes[found], 0)
            piece = np.where(hit, self.piece_at[node], -1)
            if length == 1:
                # A character that is no piece stands for its bytes.
                bare = piece < 0
                piece[bare] = vocabulary + here[bare]
            score = self.scores[np.minimum(piece, vocabulary - 1)]
            if length == 1 and bare.any():
                kinds, kind = np.unique(here[bare], return_inverse=True)
                score[bare] = np.array([self.scores[self._spelled(c)].sum() for c in kinds.tolist()])[kind]
            use = piece >= 0
            edges.append((np.searchsorted(start[use], np.arange(width + 1)), part[use], piece[use], score[use]))
            start, part, node = start[hit], part[hit], node[hit]
            if not len(start):
                break

        best, second = np.full((2, width, len(parts)), -np.inf)
        best[0] = 0.0
        last, back = np.zeros((2, width, len(parts)), np.int32)
        for end in range(1, width):
            for length, (bounds, of, piece, score) in enumerate(edges[:end], 1):
                some = slice(bounds[end - length], bounds[end - length + 1])
                i = of[some]
                if not len(i):
                    continue
                one, two = best[end - length, i] + score[some], second[end - length, i] + score[some]
                old, better = best[end, i], one > best[end, i]
                second[end, i] = np.where(better, np.maximum(old, two), np.maximum(one, second[end, i]))
                best[end, i] = np.maximum(one, old)
                last[end, i[better]], back[end, i[better]] = piece[some][better], length

        # From the ends back to the starts, one piece of every part at a time.
        i, at, taken = np.arange(len(parts)), size.copy(), []
        while len(i):
            taken.append((i, last[at, i]))
            at = at - back[at, i]
            i, at = i[at > 0], at[at > 0]
        of = np.concatenate([i for i, _ in reversed(taken)])
        order = np.argsort(of, kind="stable")
        pieces = np.concatenate([p for _, p in reversed(taken)])[order].tolist()
        ends = np.cumsum(np.bincount(of, minlength=len(parts))).tolist()
        ids = [pieces[a:b] for a, b in zip([0, *ends], ends)]
        for i in np.unique(of[order][np.array(pieces) >= vocabulary]).tolist():
            ids[i] = [x for p in ids[i] for x in (self._spelled(p - vocabulary) if p >= vocabulary else (p,))]
        top = best[size, np.arange(len(parts))]
        return ids, top, top - second[size, np.arange(len(parts))]

    def best(self, parts: list[str], n: int) -> tuple[Ragged, np.ndarray, np.ndarray]:
        """The best ids of each part, their score, and how much worse the second best is."""
        ids: list = [()] * len(parts)
        score, loss = np.zeros((2, len(parts)))
        size = np.fromiter(map(len, parts), np.int64, len(parts))
        order = np.argsort(size, kind="stable")
        short = order[: np.searchsorted(size[order], _LONGEST, "right")]
        for start in range(0, len(short), _PARTS):
            some = short[start : start + _PARTS]
            found, score[some], loss[some] = self._pass([parts[i] for i in some.tolist()])
            for i, x in zip(some.tolist(), found):
                ids[i] = x
        for i in order[len(short) :].tolist():
            options = self._part(parts[i], max(n, 2))
            score[i], ids[i] = options[0]
            loss[i] = options[0][0] - options[1][0] if len(options) > 1 else np.inf
        return Ragged(ids), score, loss

    def segment(self, texts: list[np.ndarray], parts: list[str], n: int) -> pa.Array:
        """The n best segmentations of whole texts, fewer if there are fewer; none for an empty one.

        A text is given by the numbers of its parts. The result has lists of (score, ids).
        """
        ids, score, loss = self.best(parts, n)
        known: dict[int, tuple[int, Segments]] = {}
        extra: list[tuple[int, ...]] = []
        rows, scores, counts = [], [], []
        for text in texts:
            # Each choice: how much worse it is than the best, and which parts differ.
            choices: list[tuple[float, tuple[tuple[int, int], ...]]] = [(0.0, ())] if len(text) else []
            nearest = np.sort(np.argsort(loss[text], kind="stable")[: n - 1]).tolist()
            for i in nearest:
                part = int(text[i])
                if part not in known:
                    known[part] = len(parts) + len(extra), self._part(parts[part], max(n, 2))
                    extra += [found for _, found in known[part][1]]
                options = known[part][1]
                more = [
                    (worse + options[0][0] - options[k][0], (*other, (i, k)))
                    for worse, other in choices
                    for k in range(1, len(options))
                ]
                choices = heapq.nsmallest(n, [*choices, *more])
            top = score[text].sum()
            for worse, other in choices:
                row, picked = text.copy(), dict(other)
                for i in nearest:
                    row[i] = known[int(text[i])][0] + picked.get(i, 0)
                rows.append(row)
                scores.append(top - worse)
            counts.append(len(choices))
        ids.extend(extra)
        each = pa.StructArray.from_arrays([pa.array(scores, pa.float64()), ids.joined(rows)], ["score", "ids"])
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)), each)


def piece_scores(texts: DataFrame, model_path: str, text_col: str = "text") -> np.ndarray:
    """Log-probability of every piece, from its count in the encoded texts plus one.

    Only the counts reach the driver, one for each piece of the vocabulary.
    """

    def count(batches):
        sp = _processor(model_path)
        total = np.zeros(sp.vocab_size(), np.int64)
        for batch in batches:
            for _, group in _groups(batch.column(0)):
                parts = Counter(chain.from_iterable(map(_parts, group)))
                if parts:
                    ids = Ragged(_encoded_parts(sp, list(parts)))
                    times = np.repeat(np.fromiter(parts.values(), np.int64, len(parts)), ids.size)
                    total += np.bincount(ids.ids, times, len(total)).astype(np.int64)
        pieces = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(pieces), pa.array(total[pieces])], names=["piece", "n"])

    parts = texts.select(F.col(text_col).cast("string")).mapInArrow(count, "piece bigint, n bigint")
    counts = np.ones(_processor(model_path).vocab_size())
    for row in parts.groupBy("piece").agg(F.sum("n").alias("n")).collect():
        counts[row.piece] += row.n
    return np.log(counts / counts.sum())


_SEGMENTATIONS = ArrayType(StructType([StructField("score", DoubleType()), StructField("ids", ArrayType(IntegerType()))]))


def _cut(texts: DataFrame, text_col: str, model_path: str, n: int, results: dict[str, tuple[str, DataType]]) -> DataFrame:
    """Replace the text column by the named results: segmentations, ids of the encoding and text decoded from them."""
    scores = piece_scores(texts, model_path, text_col).tobytes()
    at = texts.columns.index(text_col)
    kept = texts.schema.fields
    new = [StructField(name, kind) for name, kind in results.values()]

    def run(batches):
        lattice, sp = _lattice(model_path, scores), _processor(model_path)
        for batch in batches:
            for start, group in _groups(batch.column(at)):
                some = batch.slice(start, len(group))
                split = [_parts(text) for text in group]
                numbers, parts = pd.factorize(np.array([*chain.from_iterable(split)], object))
                rows = np.split(numbers, np.cumsum([len(s) for s in split])[:-1])
                parts = parts.tolist()
                made = {"segmentations": lattice.segment(rows, parts, n)}
                if "ids" in results:
                    made["ids"] = Ragged(_encoded_parts(sp, parts)).joined(rows)
                    ids, ends = made["ids"].values.to_numpy().tolist(), made["ids"].offsets.to_pylist()
                    made["decoded"] = pa.array([sp.decode(ids[a:b]) for a, b in zip(ends, ends[1:])], pa.string())
                columns = [*some.columns[:at], *[made[r] for r in results], *some.columns[at + 1 :]]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    fields = [*kept[:at], *new, *kept[at + 1 :]]
    names = [f.name for f in fields]
    return texts.mapInArrow(run, StructType(fields))


def best_segmentations(
    rows: DataFrame, model_path: str, n: int = 4, text_col: str = "text", out_col: str = "segmentations"
) -> DataFrame:
    """Add the n best segmentations of every whole text as an array of (score, ids), best first.

    A score is the sum of the log-probabilities of the pieces (see piece_scores).

    A null or empty text gives an empty array. Every segmentation decodes to
    the text. Rows are neither dropped nor merged. A column of the name out_col
    is replaced. model_path must be readable on every executor.
    """
    texts = rows.withColumn(out_col, F.col(text_col).cast("string"))
    return _cut(texts, out_col, model_path, n, {"segmentations": (out_col, _SEGMENTATIONS)})


def segmentation_report(
    rows: DataFrame, model_path: str, n: int = 4, keys: tuple[str, ...] = ("doc_id",), text_col: str = "text"
) -> DataFrame:
    """One row per text, named by its keys.

    It has the ids of the encoding, the text decoded from them, and each of the n
    best segmentations: its ids, with its score and length also in columns of their own.
    """
    texts = rows.select(*keys, F.col(text_col).cast("string").alias("text"))
    results = {
        "ids": ("ids", ArrayType(IntegerType())),
        "segmentations": ("segmentations", _SEGMENTATIONS),
        "decoded": ("decoded", StringType()),
    }
    return _cut(texts, "text", model_path, n, results).select(
        *keys,
        "ids",
        "segmentations",
        F.col("segmentations.score").alias("scores"),
        F.transform("segmentations", lambda s: F.size(s["ids"])).alias("n_pieces"),
        "decoded",
    )
