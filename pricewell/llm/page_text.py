"""Main text of web pages, by boosted trees over the nodes of the page.

Every block element gets features of its own and of its subtree. The trees
give the chance that it belongs to the main text. One pass over the page then
finds the most likely choice in which the main text starts at most once on any
way down, and nothing below a rejected part of it is taken again.
"""

from __future__ import annotations

import random
import re
from functools import cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewell.llm.boosted_trees import BoostedTrees

HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
BLOCKS = HEADINGS | set(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form"
    " header hgroup hr html legend li main menu nav ol p pre search section summary table tbody td tfoot th thead tr"
    " ul".split()
)
# Elements whose text is never shown as prose.
HIDDEN = set("button canvas datalist head iframe noscript object script select style svg template textarea title".split())
VOID = {"hr"}
# A new element of the first kind ends an open one of the second, up to the given container.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "body": ({"head"}, set()),
}
# Words in class, id and role that page authors give to the main text, and to what surrounds it.
MAIN_TOKENS = set("article articlebody body content entry main post story text".split())
OTHER_TOKENS = set(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent cookie"
    " cookies disqus footer form header login menu nav navbar navigation newsletter notice notification pager popup promo"
    " promoted related replies reply respond search share sharing sidebar signup social sponsor sponsored subscribe"
    " toolbar widget".split()
)
OTHER_TAGS = set("nav menu header footer aside form fieldset dialog search".split())


class Node:
    """A block element: its place in the tree and what its own text adds up to."""

    __slots__ = ("chars", "children", "depth", "hidden", "label", "linked", "main", "other", "parent", "stops", "tag")

    def __init__(self, tag: str, parent: int, depth: int, attrs: dict[str, str | None], hidden: bool):
        self.tag, self.parent, self.depth, self.hidden = tag, parent, depth, hidden
        named = " ".join(attrs.get(k) or "" for k in ("class", "id", "role", "itemprop")).lower()
        tokens = set(re.split("[^a-z]+", named))
        self.main = bool(tokens & MAIN_TOKENS) or tag in ("article", "main")
        self.other = bool(tokens & OTHER_TOKENS) or tag in OTHER_TAGS
        self.label = attrs.get("data-main") == "1"
        self.chars = self.linked = self.stops = self.children = 0


class Page(HTMLParser):
    """The block elements of a page in order, and its text as (node, text) runs."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("root", -1, 0, {}, False)]
        self.open = [0]
        # Where in self.open each tag stands, so that deep pages are not searched element by element.
        self.places: dict[str, list[int]] = {}
        self.runs: list[tuple[int, list[str]]] = []
        self.links = 0
        self.feed(html)
        self.close()

    def _close(self, tags: set[str], within: set[str]) -> bool:
        """Close the innermost open element with one of the tags, and all in it, unless `within` stands between."""
        at = max((self.places[t][-1] for t in tags if self.places.get(t)), default=0)
        if not at or any(self.places[t][-1] > at for t in within if self.places.get(t)):
            return False
        for node in reversed(self.open[at:]):
            self.places[self.nodes[node].tag].pop()
        del self.open[at:]
        return True

    def _end(self, tags: set[str], within: set[str]) -> None:
        if self._close(tags, within):
            self.runs.append((self.open[-1], []))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self.links += 1
        elif tag == "br":
            self.handle_data(" ")
        if tag not in BLOCKS and tag not in HIDDEN:
            return
        if tag in BLOCKS:
            self._end({"p"}, {"table", "td", "th"} | HIDDEN)
        if tag in ENDS:
            self._end(*ENDS[tag])
        parent = self.nodes[self.open[-1]]
        parent.children += 1
        hidden = parent.hidden or tag in HIDDEN
        self.nodes.append(Node(tag, self.open[-1], parent.depth + 1, dict(attrs), hidden))
        if tag not in VOID:
            self.places.setdefault(tag, []).append(len(self.open))
            self.open.append(len(self.nodes) - 1)
        # Hidden elements stand inside a line of text; all others start a new one.
        if tag in BLOCKS:
            self.runs.append((self.open[-1], []))

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = max(0, self.links - 1)
        elif tag in HIDDEN:
            self._close({tag}, set())
        elif tag in BLOCKS:
            self._end({tag}, set())

    def handle_data(self, data: str) -> None:
        node = self.nodes[self.open[-1]]
        if node.hidden:
            return
        if not self.runs or self.runs[-1][0] != self.open[-1]:
            self.runs.append((self.open[-1], []))
        self.runs[-1][1].append(data)
        size = len(data)
        node.chars += size
        node.linked += size if self.links else 0
        node.stops += data.count(".") + data.count(",")

    def features(self) -> np.ndarray:
        """One row per node."""
        nodes = self.nodes
        n = len(nodes)
        parent = [x.parent for x in nodes]
        chars, linked, stops = ([getattr(x, k) for x in nodes] for k in ("chars", "linked", "stops"))
        tags, leaves = [1] * n, [int(x.tag == "p") for x in nodes]
        for i in range(n - 1, 0, -1):
            for sums in (chars, linked, stops, tags, leaves):
                sums[parent[i]] += sums[i]
        whole = max(chars[0], 1)
        above_main, above_other, place = [0] * n, [0] * n, [0] * n
        seen = [0] * n
        rows = []
        for i, x in enumerate(nodes):
            up = max(parent[i], 0)
            above_main[i] = above_main[up] | x.main
            # A part of the main text may be set apart again; what surrounds it may not hold it.
            above_other[i] = above_other[up] | x.other
            place[i] = seen[up]
            seen[up] += 1
            siblings = nodes[up].children
            rows.append(
                (
                    x.depth,
                    x.main,
                    x.other,
                    above_main[i],
                    above_other[i],
                    x.tag == "p",
                    x.tag in HEADINGS,
                    x.tag in ("li", "ul", "ol"),
                    x.tag in ("div", "section"),
                    np.log1p(chars[i]),
                    chars[i] / tags[i],
                    linked[i] / max(chars[i], 1),
                    stops[i] / max(chars[i], 1),
                    chars[i] / whole,
                    leaves[i],
                    siblings,
                    place[i] / max(siblings, 1),
                    chars[i] / max(chars[up], 1),
                    leaves[up],
                )
            )
        return np.array(rows, np.float64)

    def text(self, chance: np.ndarray) -> str:
        """The most likely main text, one line per block."""
        inside = np.log(np.clip(chance, 1e-6, 1)).tolist()
        before = np.log(np.clip(1 - chance, 1e-6, 1)).tolist()
        after = list(before)
        nodes = self.nodes
        for i in range(len(nodes) - 1, 0, -1):
            if nodes[i].hidden:
                continue
            up = nodes[i].parent
            before[up] += max(before[i], inside[i])
            inside[up] += max(inside[i], after[i])
            after[up] += after[i]
        # 0: the main text may still start below; 1: main text; 2: rejected part of it.
        state = [int(inside[0] > before[0])] + [0] * (len(nodes) - 1)
        for i in range(1, len(nodes)):
            up = state[nodes[i].parent]
            state[i] = int(inside[i] > before[i]) if up == 0 else 1 if up == 1 and inside[i] >= after[i] else 2
        lines = (" ".join("".join(parts).split()) for node, parts in self.runs if state[node] == 1)
        return "\n".join(line for line in lines if line)


def example_page(rng: random.Random) -> str:
    """A made-up page whose main-text elements carry data-main="1", to learn from."""
    mark = ' data-main="1"'

    def words(low: int, high: int) -> str:
        picked = ["".join(rng.choices("aeionrstlu", k=rng.randint(2, 9))) for _ in range(rng.randint(low, high))]
        return " ".join(w + rng.choice(["", "", "", "", "", ",", "."]) for w in picked) + "."

    def links(n: int) -> str:
        return "<ul>" + "".join(f'<li><a href="/x">{words(1, 3)}</a></li>' for _ in range(n)) + "</ul>"

    def named(token: str, inner: str, tag: str = "div") -> str:
        return f'<{tag} {rng.choice(["class", "id"])}="{token}">{inner}</{tag}>'

    def other() -> str:
        kind = rng.randrange(9)
        if kind == 0:
            return f"<nav>{links(rng.randint(2, 9))}</nav>"
        if kind == 1:
            return f"<aside><h3>{words(1, 4)}</h3>{links(rng.randint(2, 6))}<p>{words(3, 30)}</p></aside>"
        if kind == 2:
            return f"<form><p>{words(2, 9)}</p><label>{words(1, 3)}</label><input></form>"
        if kind == 3:
            return named("comments", "".join(f"<div><p>{words(3, 60)}</p></div>" for _ in range(rng.randint(1, 5))))
        if kind == 4:
            return f"<header><h2>{words(1, 4)}</h2><p>{words(1, 9)}</p></header>"
        if kind == 5:
            return f"<footer>{words(2, 20)}<p>{words(2, 9)}</p></footer>"
        token = rng.choice(sorted(OTHER_TOKENS))
        inner = rng.choice([words(2, 30), f"<p>{words(3, 40)}</p>", links(3), f"<h4>{words(1, 3)}</h4><p>{words(3, 20)}</p>"])
        return named(token, inner, rng.choice(["div", "div", "section", "p"]) if "<" not in inner else "div")

    def part() -> str:
        kind = rng.randrange(12)
        if kind == 0:
            return f"<ul{mark}>" + "".join(f"<li{mark}>{words(2, 20)}</li>" for _ in range(rng.randint(2, 6))) + "</ul>"
        if kind == 1:
            return f"<blockquote{mark}><p{mark}>{words(5, 40)}</p></blockquote>"
        if kind == 2:
            return f"<h2{mark}>{words(1, 7)}</h2>"
        if kind == 3:
            return f"<div{mark}><p{mark}>{words(5, 80)}</p><p{mark}>{words(1, 40)}</p></div>"
        if kind == 4:
            return other()
        link = f' <a href="/y">{words(1, 3)}</a>' if rng.random() < 0.2 else ""
        return f"<p{mark}>{words(1, rng.choice([3, 30, 120]))}{link}</p>"

    body = (f"<h1{mark}>{words(1, 12)}</h1>" if rng.random() < 0.8 else "") + "".join(
        part() for _ in range(rng.choice([1, 3, 8, 20]))
    )
    tag, name = rng.choice(
        [("article", ""), ("article", ""), ("main", ""), ("div", f' class="{rng.choice(sorted(MAIN_TOKENS))}"'), ("div", ' id="x1"')]
    )
    # Some pages have their text directly in the body.
    page = body if rng.random() < 0.15 else f"<{tag}{name}{mark}>{body}</{tag}>"
    for _ in range(rng.randint(0, 2)):
        page = f"<div>{page}</div>"
    around = [other() for _ in range(rng.randint(0, 7))]
    cut = rng.randint(0, len(around))
    return f"<html><body>{''.join(around[:cut])}{page}{''.join(around[cut:])}</body></html>"


@cache
def fit_page_model(pages: int = 400, seed: int = 3) -> BoostedTrees:
    """Trees fitted to the labelled nodes of made-up pages."""
    rng = random.Random(seed)
    seen = [Page(example_page(rng)) for _ in range(pages)]
    labels = np.concatenate([[x.label for x in p.nodes] for p in seen]).astype(float)
    return BoostedTrees().fit(np.concatenate([p.features() for p in seen]), labels)


def extract_texts(pages: list[str | None], model: BoostedTrees) -> list[str]:
    """The main text of each page; empty for a null or empty page."""
    parsed = [Page(html or "") for html in pages]
    if not parsed:
        return []
    features = [p.features() for p in parsed]
    chances = np.split(model.chance(np.concatenate(features)), np.cumsum([len(f) for f in features])[:-1])
    return [p.text(c) for p, c in zip(parsed, chances, strict=True)]


def page_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: id_col, url_col, text (one line per block) and n_chars.

    Character references are decoded and white space within a block becomes
    one space. A page without main text gives an empty text. Rows are neither
    dropped nor merged, and other columns are ignored.
    """
    model = fit_page_model()
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).cast("string").alias("html"))
    types = {f.name: f.dataType.simpleString() for f in rows.schema}

    def run(batches):
        for whole in batches:
            for at in range(0, whole.num_rows, 64):
                batch = whole.slice(at, 64)
                texts = pa.array(extract_texts(batch.column("html").to_pylist(), model), pa.string())
                yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("url"), texts], names=["id", "url", "text"])

    found = rows.mapInArrow(run, f"id {types['id']}, url {types['url']}, text string")
    return found.select(
        F.col("id").alias(id_col), F.col("url").alias(url_col), "text", F.length("text").cast("long").alias("n_chars")
    )
