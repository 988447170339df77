"""Secrets in texts: fixed patterns, and strings that look random.

Two character Markov models, one of random strings and one of ordinary words
and identifiers, score every long token by their log-likelihood ratio. The
first learns from generated keys, the second from a sample of the corpus.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# re.ASCII keeps letters such as the long s from matching in either case.
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
BASE_KINDS = ("assign", "access", "hex")

# What the models judge: long tokens with a letter. Numbers alone look random but are no keys.
TOKEN = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{16,}")
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
# Mean log-likelihood ratio per character from which a token counts as random.
MIN_RATIO = 1.0
# About this many documents teach the model of ordinary strings.
SAMPLE_DOCS = 2000
MASK = "[SECRET]"


class RandomStringModel:
    """Log-likelihood ratio of random against ordinary strings, per character pair."""

    def __init__(self, random_strings: Counter, ordinary_strings: Counter):
        """Labelled samples, as strings with how often each was seen."""
        self.place = {c: i for i, c in enumerate(ALPHABET)}
        self.ratio = self._log_chances(random_strings) - self._log_chances(ordinary_strings)

    def _log_chances(self, strings: Counter) -> np.ndarray:
        seen = np.zeros((len(ALPHABET), len(ALPHABET)))
        for s, n in strings.items():
            known = [self.place[c] for c in s if c in self.place]
            for a, b in pairwise(known):
                seen[a, b] += n
        # Pairs never seen fall back on how common the second character is.
        common = seen.sum(axis=0) + 0.5
        seen += len(ALPHABET) / 2 * common / common.sum()
        return np.log(seen / seen.sum(axis=1, keepdims=True))

    def score(self, token: str) -> float:
        at = np.fromiter((self.place[c] for c in token), np.int64, len(token))
        return float(self.ratio[at[:-1], at[1:]].mean())


def generated_keys(n: int = 4000, seed: int = 5) -> Counter:
    """Random strings in the alphabets that keys are written in."""
    rng = random.Random(seed)
    kinds = (ALPHABET[:62], ALPHABET[:64], ALPHABET[26:62], "0123456789abcdef")
    return Counter("".join(rng.choices(kinds[i % len(kinds)], k=rng.randint(20, 44))) for i in range(n))


def fit_model(docs: DataFrame, text_col: str = "text", sample_docs: int = SAMPLE_DOCS) -> RandomStringModel:
    """A model whose ordinary strings are the words of about `sample_docs` documents.

    Words that a fixed pattern finds are left out. The sample is picked by a
    hash of the text, so it is the same in every run.
    """
    texts = docs.select(F.col(text_col).cast("string").alias("text")).where("text IS NOT NULL")
    steps = max(1, texts.count() // sample_docs)
    words = texts.where(F.pmod(F.xxhash64("text"), F.lit(steps)) == 0).select(
        F.explode(F.split("text", f"[^{re.escape(ALPHABET)}]+")).alias("word")
    )
    starts = F.sequence(F.lit(1), F.length("word") - 1)
    pairs = (
        words.where("length(word) BETWEEN 2 AND 64")
        .where(~F.col("word").rlike(f"{ACCESS.pattern}|{HEX.pattern}|[0-9].*[A-Za-z].*[0-9]"))
        .select(F.explode(F.transform(starts, lambda i: F.substring("word", i, F.lit(2)))).alias("pair"))
        .groupBy("pair")
        .count()
    )
    # At most one row per pair of the alphabet.
    return RandomStringModel(generated_keys(), Counter({r["pair"]: r["count"] for r in pairs.collect()}))


def secret_spans(text: str | None, model: RandomStringModel) -> list[tuple[int, int, str]]:
    """(start, end, kind) by start, then kind; random strings inside another span are not repeated."""
    if not text:
        return []
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    base = sorted(found)
    for m in TOKEN.finditer(text):
        inside = any(s < m.end() and m.start() < e for s, _, e in base)
        if not inside and model.score(m[0]) >= MIN_RATIO:
            found.append((m.start(), 3, m.end()))
    return [(s, e, (*BASE_KINDS, "random")[k]) for s, k, e in sorted(found)]


def _spans_column(text: Column, model: RandomStringModel) -> Column:
    @F.pandas_udf("array<struct<start:bigint,end:bigint,kind:string>>")
    def spans(texts: pd.Series) -> pd.Series:
        names = ("start", "end", "kind")
        return pd.Series([[dict(zip(names, s, strict=True)) for s in secret_spans(t, model)] for t in texts])

    return spans(text.cast("string"))


def find_secrets(docs: DataFrame, text_col: str = "text", out_col: str = "secrets") -> DataFrame:
    """Add the secrets of every whole text as an array of (start, end, kind), in code points.

    A null or empty text gives an empty array. Rows are neither dropped nor
    merged. A column of the name out_col is replaced.
    """
    return docs.withColumn(out_col, _spans_column(F.col(text_col), fit_model(docs, text_col)))


def secrets_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: spans of each fixed pattern counted, their digest, and all spans."""
    found = find_secrets(docs.select(F.col(id_col), F.col(text_col).alias("text")), "text", "found")

    def digest(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("found", lambda s: s["kind"] != "random")
    return found.select(
        id_col,
        *[count(kind) for kind in BASE_KINDS],
        F.sha2(digest(base), 256).alias("base_sha256"),
        digest(F.col("found")).alias("spans"),
    )


def mask_secrets(docs: DataFrame, text_col: str = "text", length_col: str = "n_chars") -> DataFrame:
    """`docs` with every secret in text_col replaced by MASK, and length_col brought in line if present.

    Texts without a secret, null ones included, stay as they are.
    """
    model = fit_model(docs, text_col)

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            parts, at = [], 0
            for start, end, _ in secret_spans(text, model):
                if start >= at:
                    parts += [text[at:start], MASK]
                at = max(at, end)
            out.append("".join([*parts, text[at:]]) if parts else text)
        return pd.Series(out, dtype=object)

    out = docs.withColumn(text_col, masked(F.col(text_col).cast("string")))
    if length_col not in docs.columns:
        return out
    length = F.coalesce(F.length(text_col).cast(docs.schema[length_col].dataType), F.col(length_col))
    return out.withColumn(length_col, length)
