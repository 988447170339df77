"""Language of texts by hyperdimensional profiles.

Every letter has a fixed random vector of ones and minus ones. A trigram is
the product of its letters' vectors, each rotated by its place, and a text is
the sum of its trigrams. A language's prototype is the sum of its training
texts, and a text gets the language with the greatest cosine.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewell.session import broadcast_if_small

DIMENSIONS = 512
# About this many training texts for each language.
TRAIN_ROWS = 2000
UNKNOWN = "und"
# Trigram vectors remembered by one worker, half a kilobyte each.
_CACHED = 60_000
_SPACE = 32


class Profiles:
    """Text vectors, with the trigram vectors met so far."""

    def __init__(self):
        self.letters = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
        self._clear()

    def _clear(self) -> None:
        self.codes = np.empty(0, np.int64)
        self.vectors = np.empty((0, DIMENSIONS), np.int8)

    def _letter(self, code: int) -> np.ndarray:
        return np.random.default_rng(code).integers(0, 2, DIMENSIONS, dtype=np.int8) * 2 - 1

    def _add(self, codes: np.ndarray) -> None:
        parts = [(codes >> shift) & 0x1FFFFF for shift in (42, 21, 0)]
        points = np.unique(np.concatenate(parts))
        letters = np.stack([self._letter(int(p)) for p in points])
        bound = np.ones((len(codes), DIMENSIONS), np.int8)
        for turn, part in enumerate(parts):
            bound *= np.roll(letters, turn, axis=1)[np.searchsorted(points, part)]
        all_codes = np.concatenate([self.codes, codes])
        order = np.argsort(all_codes)
        self.codes, self.vectors = all_codes[order], np.concatenate([self.vectors, bound])[order]

    def text_vector(self, text: str | None) -> np.ndarray | None:
        """The text's vector at length 1, or None for a text without letters."""
        points = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), "<u4").astype(np.int64)
        points = np.where(self.letters[points], points, _SPACE) if len(points) else points
        points = np.concatenate([[_SPACE], points, [_SPACE]])
        # Runs of other characters count as one space.
        points = points[np.concatenate([[True], (points[1:] != _SPACE) | (points[:-1] != _SPACE)])]
        if len(points) < 3:
            return None
        codes, counts = np.unique((points[:-2] << 42) | (points[1:-1] << 21) | points[2:], return_counts=True)
        at = np.searchsorted(self.codes, codes)
        known = self.codes[np.minimum(at, len(self.codes) - 1)] == codes if len(self.codes) else np.zeros(len(codes), bool)
        if not known.all():
            if len(self.codes) > _CACHED:
                self._clear()
                known[:] = False
            self._add(codes[~known])
            at = np.searchsorted(self.codes, codes)
        total = counts.astype(np.float32) @ self.vectors[at].astype(np.float32)
        norm = np.linalg.norm(total)
        return total / norm if norm else total


def _prototypes(train: DataFrame) -> dict[str, np.ndarray]:
    """The prototype of each language in train (lang, text)."""

    def run(batches):
        profiles, sums = Profiles(), {}
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True):
                vector = profiles.text_vector(text)
                if vector is not None:
                    # Whole numbers, so that the sum doesn't depend on its order.
                    sums[lang] = sums.get(lang, 0) + np.round(vector * 1e6).astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.string()), pa.array([v.tolist() for v in sums.values()], pa.list_(pa.int64()))],
            names=["lang", "sums"],
        )

    parts = train.mapInArrow(run, "lang string, sums array<bigint>").select("lang", F.posexplode("sums"))
    total = parts.groupBy("lang", "pos").agg(F.sum("col").alias("v"))
    # One row per language, of DIMENSIONS numbers.
    rows = total.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("pos", "v"))).alias("sums")).collect()
    found = {r["lang"]: np.array([x["v"] for x in r["sums"]], np.float64) for r in rows}
    return {lang: v / (np.linalg.norm(v) or 1) for lang, v in sorted(found.items())}


def fit_languages(labelled: DataFrame, train_rows: int = TRAIN_ROWS) -> dict[str, np.ndarray]:
    """Prototypes from about `train_rows` texts of each language in labelled (lang, text).

    Rows without a language or text are ignored. The sample is picked by a hash
    of the text.
    """
    rows = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    counts = rows.groupBy(F.col("lang").alias("counted")).agg(F.count("*").alias("n"))
    sampled = rows.join(broadcast_if_small(counts, 100_000), F.col("lang") == F.col("counted")).where(
        F.pmod(F.xxhash64("text"), F.lit(1_000_000)) * F.col("n") < F.lit(1_000_000 * train_rows)
    )
    return _prototypes(sampled.select("lang", "text"))


def predicted_language(text: Column, prototypes: dict[str, np.ndarray]) -> Column:
    """A struct of lang_pred and score, the cosine with the nearest prototype (0 where negative)."""
    names = list(prototypes)
    matrix = np.stack(list(prototypes.values())) if names else np.empty((0, DIMENSIONS))
    profiles: list[Profiles] = []

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        if not profiles:
            profiles.append(Profiles())
        out = []
        for text in texts:
            vector = profiles[0].text_vector(text)
            if vector is None or not names:
                out.append((UNKNOWN, 0.0))
                continue
            cosines = matrix @ vector
            best = int(np.argmax(cosines))
            out.append((names[best], float(np.clip(cosines[best], 0, 1))))
        return pd.DataFrame(out, columns=["lang_pred", "score"])

    return predict(text.cast("string"))


def held_out(id_col: str) -> Column:
    """Whether a document is kept from training: a quarter of all, by a checksum of the id."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))) % 4 == 2


def language_report(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The predicted language of every document, learned from the labelled ones not held out.

    Texts that are null or have no letter get UNKNOWN with score 0. On a tie
    the first language by name wins.
    """
    prototypes = fit_languages(docs.where(~held_out(id_col)).select("lang", "text"))
    rows = docs.select(id_col, held_out(id_col).alias("held_out"), predicted_language(F.col("text"), prototypes).alias("p"))
    return rows.select(id_col, "held_out", "p.lang_pred", "p.score")


# Prose of any length stays well above this cosine.
MIN_SCORE = 0.2


def keep_known_languages(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """The documents whose text resembles one of the labelled languages, with the columns of `docs`."""
    prototypes = fit_languages(docs.select("lang", "text"))
    return docs.where(predicted_language(F.col("text"), prototypes)["score"] >= min_score)
