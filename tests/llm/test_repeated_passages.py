"""Repeated passages against a search that looks at every string, on made-up texts."""

import hashlib
import random
from collections import Counter

import pytest

from pricewell.llm.repeated_passages import remove_repeated_passages
from pricewell.session import ship_package

LENGTH = 400


def _by_hand(texts):
    raw = [(t or "").encode() for t in texts]
    seen = Counter(b[i : i + LENGTH] for b in raw for i in range(len(b) - LENGTH + 1))
    out = []
    for b in raw:
        gone = bytearray(len(b))
        for i in range(len(b) - LENGTH + 1):
            if seen[b[i : i + LENGTH]] > 1:
                gone[i : i + LENGTH] = b"\1" * LENGTH
        rest = bytes(c for c, g in zip(b, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(b), sum(gone), spans, hashlib.sha256(rest).hexdigest()))
    return out


def _words(rng, n):
    return " ".join("".join(rng.choices("abcdeéü", k=rng.randint(1, 9))) for _ in range(n))


def _texts(rng):
    passages = [_words(rng, n) for n in (60, 75, 80, 90, 120, 300, 900)]
    texts = [None, "", "short", _words(rng, 200), "a" * 700, "a" * 450, "xyz " * 300]
    for _ in range(60):
        parts = [_words(rng, rng.randint(0, 40))]
        for _ in range(rng.randint(1, 4)):
            p = rng.choice(passages)
            low = rng.randint(0, len(p) // 3)
            parts += [p[low : low + rng.randint(380, 2500)], _words(rng, rng.randint(0, 20))]
        texts.append(rng.choice(["", " "]).join(parts))
    near = _words(rng, 800)
    for k in range(20):
        words = near.split(" ")
        for at in rng.sample(range(800), k):
            words[at] = _words(rng, 1)
        texts.append(" ".join(words))
    return [*texts, texts[10], texts[10], texts[30], "short"]


@pytest.mark.parametrize("seed", [1, 2])
def test_repeated_passages(spark, seed):
    ship_package(spark)
    texts = _texts(random.Random(seed))
    rows = [(i if i % 9 else 0, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, key1 string")
    got = sorted((r.doc_id, *r[1:]) for r in remove_repeated_passages(docs).collect())
    assert got == sorted((i if i % 9 else 0, *want) for i, want in enumerate(_by_hand(texts)))


def test_tables_without_repeats(spark):
    ship_package(spark)
    schema = "doc_id bigint, text string"
    assert remove_repeated_passages(spark.createDataFrame([], schema)).count() == 0
    rows = spark.createDataFrame([(1, None), (2, _words(random.Random(5), 300))], schema)
    assert [r.n_removed for r in remove_repeated_passages(rows).collect()] == [0, 0]
