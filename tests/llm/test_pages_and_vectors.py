"""Page text, URL lists, embeddings and piece segmentations on small rows."""

import datetime as dt
import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from pricewell.llm import near_vectors, page_text, piece_segments, url_lists
from pricewell.session import ship_package


@pytest.fixture(autouse=True)
def shipped(spark):
    ship_package(spark)


def test_page_text(spark):
    # Made-up pages.
    body = "".join(f"<p>Some prose, number {i}, with &amp; and\n more  words in it.</p>" for i in range(5))
    page = f'<html><body><nav><ul><li><a href="/">Home</a></li></ul></nav><article><h1>Title</h1>{body}</article><footer>End</footer></body></html>'
    rows = spark.createDataFrame([(1, "u", page, 0), (2, "u", None, 0), (3, None, "", 0)], "page_id bigint, url string, html string, text int")
    got = {r.page_id: r for r in page_text.page_texts(rows).collect()}
    assert got[1].text == "\n".join(["Title", *[f"Some prose, number {i}, with & and more words in it." for i in range(5)]])
    assert got[1].n_chars == len(got[1].text) and got[2].text == got[3].text == ""


def test_page_model_on_unseen_pages():
    rng, model = random.Random(77), page_text.fit_page_model()
    pages = [page_text.Page(page_text.example_page(rng)) for _ in range(100)]
    right = [p.text(model.chance(p.features())) == p.text(np.array([x.label for x in p.nodes], float)) for p in pages]
    assert np.mean(right) > 0.95


def test_text_directly_in_the_body_and_deep_pages():
    # Made-up pages.
    model = page_text.fit_page_model()
    prose = [f"Some prose, number {i}, with more words in it, and a stop." for i in range(5)]
    body = "<h1>Title</h1>" + "".join(f"<p>{line}</p>" for line in prose)
    page = f"<html><body><nav><ul><li><a href='/'>Home</a></li></ul></nav>{body}<footer>End of it</footer></body></html>"
    assert page_text.extract_texts([page], model) == ["\n".join(["Title", *prose])]
    # Every element is looked at a fixed number of times, so this takes seconds.
    deep = page_text.Page("<div>" * 50_000 + "<p>text" + "</div>" * 50_000)
    assert len(deep.nodes) == 50_002 and deep.open == [0]


def test_url_lists(spark):
    def day(n):
        return dt.date(2024, 1, n)

    deep = ".".join("abcdefghijklmno") + ".net"
    changes = [(deep, day(1), "block"), ("bad.org", day(5), "block"), ("bad.org", day(9), "remove"), ("good.bad.org", day(1), "allow"), (None, day(1), "block")]
    captures = [
        (1, "http://x.bad.org/a", day(4)),
        (2, "http://x.bad.org/a", day(5)),
        (3, "https://me@BAD.org:80?q", day(8)),
        (4, "http://bad.org", day(9)),
        (5, "http://good.bad.org/", day(6)),
        (6, None, day(6)),
        (7, "http://notbad.org/", None),
        (8, f"http://x.y.{deep}/", day(3)),
    ]
    got = url_lists.judge_captures(
        spark.createDataFrame(captures, "page_id int, url string, fetched_at date"),
        spark.createDataFrame(changes, "host string, changed_at date, action string"),
    )
    assert {r.page_id: r.kept for r in got.collect()} == {1: True, 2: False, 3: False, 4: True, 5: True, 6: True, 7: True, 8: False}
    none = spark.createDataFrame([], "page_id int, url string, fetched_at date")
    assert url_lists.judge_captures(none, spark.createDataFrame([], "host string, changed_at date, action string")).count() == 0


def test_near_vectors(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(300, 16))
    vectors = np.concatenate([centres, centres[:60] + rng.normal(size=(60, 16)) * 0.05, centres[:5]])
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)] + [(1000 + i, v) for i, v in enumerate(odd)]
    got = {r.vec_id: r for r in near_vectors.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    assert [got[i].n_links for i in range(len(vectors))] == links.tolist()
    assert got[360].component_id == got[300].component_id == 0
    assert all(got[1000 + i].n_links == 0 and got[1000 + i].kept for i in range(5))


def test_near_vectors_over_many_leaves(spark):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(900, 16))
    vectors = np.concatenate([c + rng.normal(size=(4, 16)) * 0.15 for c in centres])
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    got = near_vectors.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"))
    counts = {r.vec_id: r.n_links for r in got.collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    assert links.sum() > 3000 and all(counts[i] <= n for i, n in enumerate(links))
    assert sum(counts.values()) >= 0.95 * links.sum()


def test_near_vectors_without_any_direction(spark):
    schema = "vec_id bigint, embedding array<double>"
    assert near_vectors.near_duplicate_vectors(spark.createDataFrame([], schema)).count() == 0
    got = near_vectors.near_duplicate_vectors(spark.createDataFrame([(1, None), (2, [0.0, 0.0])], schema))
    assert sorted(tuple(r) for r in got.collect()) == [(1, 0, 1, True), (2, 0, 2, True)]


def test_piece_segments(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    lattice = piece_segments.PieceLattice(path, np.log(np.random.default_rng(1).uniform(size=library.vocab_size())))

    def every_way(part):
        edges = lattice._edges(part)

        def back(end):
            if not end:
                yield 0.0, ()
            for start, score, ids in edges[end]:
                yield from ((total + score, before + ids) for total, before in back(start))

        return sorted(back(len(part)), key=lambda x: (-x[0], x[1]))

    for part in ("▁the", "▁▁▁Hello", "▁naïve\n", "▁日本"):
        assert [s for s, _ in lattice.search(part, 5)] == pytest.approx([s for s, _ in every_way(part)[:5]])
    texts = [None, "", "  two  spaces ", "the cat ate it", "tab\tand ﬁ"]
    rows = spark.createDataFrame([(1, i, t, 0.5) for i, t in enumerate(texts)], "conv_id int, turn int, text string, score double")
    for r in piece_segments.best_segmentations(rows, path).collect():
        scores = [s.score for s in r.segmentations]
        assert scores == sorted(scores, reverse=True) and (bool(scores) == bool(r.text))
        assert all(library.decode(s.ids) == r.text for s in r.segmentations)


def test_documents_are_cut_into_pieces_and_decoded(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = [None, "", "  two  spaces ", "the cat ate it\n", "naïve 日本 \t😀", *[f"word{i} " * 40 for i in range(600)]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").coalesce(1)
    got = {r.doc_id: r for r in piece_segments.segmentation_report(docs, path).collect()}
    assert [got[i].decoded for i in range(len(texts))] == [t or "" for t in texts]
    library = SentencePieceProcessor(model_file=path)
    assert [got[i].ids for i in range(len(texts))] == [library.encode(t or "") for t in texts]
    assert all(len(r.scores) == len(r.n_pieces) and r.scores == sorted(r.scores, reverse=True) for r in got.values())
    for i, text in enumerate(texts):
        found = [tuple(s.ids) for s in got[i].segmentations]
        assert len(set(found)) == len(found) == (4 if text else 0)
        assert all(library.decode(list(ids)) == text for ids in found)
        assert [len(ids) for ids in found] == got[i].n_pieces


def test_segmentations_of_whole_texts_are_the_best_of_all(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    scores = np.log(np.random.default_rng(2).uniform(size=SentencePieceProcessor(model_file=path).vocab_size()))
    lattice = piece_segments.PieceLattice(path, scores)
    texts = ["the cat", "a  naïve\n日", "an other one", "x" * 70 + " on it"]
    split = [piece_segments._parts(t) for t in texts]
    parts = sorted({p for s in split for p in s})
    rows = [np.array([parts.index(p) for p in s]) for s in split]
    for s, got in zip(split, lattice.segment(rows, parts, 4).to_pylist()):
        ways = [(0.0, ())]
        for part in s:
            ways = [(a + b, x + y) for a, x in ways for b, y in lattice.search(part, 4)]
        best = sorted((score for score, _ in ways), reverse=True)[:4]
        assert [x["score"] for x in got] == pytest.approx(best)
        assert [scores[x["ids"]].sum() for x in got] == pytest.approx(best)
