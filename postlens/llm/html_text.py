"""Main text of web pages: a linear-chain conditional random field over leaf blocks.

A page's leaf blocks, its runs of text without a block element between them, form a
chain. Features of a block are the tags and class names around it and the look of
its text; the field weighs them together with the step from one block to the next,
since main text comes in runs. It is trained on labelled pages, by default on the
layouts in ``example_pages``, and decoded by the Viterbi algorithm.

Defined results: null and empty pages have an empty text; pages cut off in the middle
are read as far as they go; text that is no markup is one block; repeated rows get
equal texts.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements that never hold text for a reader of the page's article.
UNSEEN = frozenset("script style noscript template head title iframe object svg canvas select textarea".split())
#: Elements that can stand in a page's head; any other one ends it.
IN_HEAD = frozenset("base link meta title style script noscript template".split())
#: Elements that stand within a line; all others end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
#: Elements without an end tag.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose start ends an open element of the same kind.
CLOSED_BY_ITSELF = frozenset("p li dt dd tr td th option".split())
#: Tags and words of class names, ids and roles that tell what an ancestor is for.
TAGS = frozenset("nav header footer aside form article main menu button figure blockquote table ul ol dl pre h1 h2 h3 h4 p li".split())
#: Names of one meaning are one feature, so a name that no training page has is understood too.
MEANINGS = {
    "article": "article body content entry main post story text",
    "comments": "comment comments discussion replies reply responses",
    "adverts": "ad ads advert advertisement banner promo sponsored",
    "navigation": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination toolbar",
    "notices": "consent cookie cookies modal notice popup",
    "company": "footer header related sidebar widget",
    "sharing": "share sharing social tags",
    "forms": "form login newsletter search signup subscribe",
}
NAMES = {name: meaning for meaning, names in MEANINGS.items() for name in names.split()}
#: Elements that an open element of the same kind outside them does not end in.
NESTS = ("ul", "ol", "dl", "table", "div", "blockquote")
LEGAL = ("©", "(c) ", "copyright ", "all rights reserved")


@dataclass
class Block:
    text: str
    features: list[str]


class LeafBlocks(HTMLParser):
    """Collects a page's leaf blocks with the features of each.

    What is open is kept as counts, so no piece of text looks through all open elements.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, list[str]]] = []
        self.places: defaultdict[str, list[int]] = defaultdict(list)  # where in ``open`` each tag stands
        self.around: Counter[str] = Counter()  # features of the open elements
        self.unseen = 0
        self.pieces: list[str] = []
        self.linked = 0
        self.blocks: list[Block] = []

    def end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            size = len(text)
            self.blocks.append(Block(text, [
                "any", *sorted(self.around),
                f"size {min(4, size // 40)}",
                f"links {min(2, 3 * self.linked // max(1, size))}",
                f"sentence {text[-1] in '.!?:'}",
                f"legal {size < 200 and text.lower().startswith(LEGAL)}",
            ]))
        self.pieces, self.linked = [], 0

    def close_from(self, place: int) -> None:
        while len(self.open) > place:
            tag, features = self.open.pop()
            self.places[tag].pop()
            self.unseen -= tag in UNSEEN
            self.around -= Counter(features)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if (tag == "body" or tag not in IN_HEAD and self.open and self.open[-1][0] == "head") and self.places["head"]:
            self.close_from(self.places["head"][0])  # a head without an end tag
        if tag not in INLINE:
            self.end_block()
        elif tag == "br":
            self.pieces.append(" ")
        if tag in EMPTY:
            return
        if tag in CLOSED_BY_ITSELF and self.places[tag]:
            last = self.places[tag][-1]
            if not any(self.places[t] and self.places[t][-1] > last for t in NESTS):
                self.close_from(last)
        names = re.split(r"[^a-z]+", " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower())
        features = [f"in {tag}"] * (tag in TAGS) + sorted({f"named {NAMES[n]}" for n in names if n in NAMES})
        self.places[tag].append(len(self.open))
        self.open.append((tag, features))
        self.unseen += tag in UNSEEN
        self.around.update(features)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        if self.places[tag]:
            self.close_from(self.places[tag][-1])

    def handle_data(self, data: str) -> None:
        if self.unseen:
            return
        self.pieces.append(data)
        if self.places["a"]:
            self.linked += len(data)


def leaf_blocks(html: str) -> list[Block]:
    page = LeafBlocks()
    page.feed(html)
    page.close()
    page.end_block()
    return page.blocks


@dataclass
class ChainField:
    """Weights of a two-label field: 1 is main text."""

    names: dict[str, int]
    weights: np.ndarray  # (features, 2)
    steps: np.ndarray  # (2, 2): label before, label

    def scores(self, blocks: list[Block]) -> np.ndarray:
        return np.array([self.weights[[self.names[f] for f in b.features if f in self.names]].sum(0) for b in blocks]).reshape(-1, 2)

    def decode(self, blocks: list[Block]) -> list[int]:
        """Likeliest labels, by the Viterbi algorithm."""
        if not blocks:
            return []
        scores = self.scores(blocks).tolist()
        (aa, ab), (ba, bb) = self.steps.tolist()
        x, y = scores[0]
        came = []
        for s, t in scores[1:]:
            came.append((int(y + ba > x + aa), int(y + bb > x + ab)))
            x, y = max(x + aa, y + ba) + s, max(x + ab, y + bb) + t
        labels = [int(y > x)]
        for step in reversed(came):
            labels.append(step[labels[-1]])
        return labels[::-1]


def fit(pages: Iterable[tuple[str, set[str]]], rounds: int = 100, penalty: float = 0.02) -> ChainField:
    """Field trained on (html, texts of its main blocks) by gradient ascent on the likelihood."""
    chains = [(leaf_blocks(html), main) for html, main in pages]
    chains = [(blocks, np.array([int(b.text in main) for b in blocks])) for blocks, main in chains if blocks]
    names = {f: k for k, f in enumerate(sorted({f for blocks, _ in chains for b in blocks for f in b.features}))}
    model = ChainField(names, np.zeros((len(names), 2)), np.zeros((2, 2)))
    seen_w, seen_s = np.full((len(names), 2), 1e-6), np.full((2, 2), 1e-6)
    index = [[[names[f] for f in b.features] for b in blocks] for blocks, _ in chains]
    for _ in range(rounds):
        slope_w, slope_s = -penalty * model.weights, -penalty * model.steps
        for (blocks, labels), features in zip(chains, index):
            scores = model.scores(blocks)
            n = len(blocks)
            ahead, back = np.zeros((n, 2)), np.zeros((n, 2))
            ahead[0] = scores[0]
            for k in range(1, n):
                ahead[k] = scores[k] + np.logaddexp(*(ahead[k - 1][:, None] + model.steps))
                back[n - 1 - k] = np.logaddexp(*(model.steps + scores[n - k] + back[n - k]).T)
            whole = np.logaddexp(*ahead[-1])
            chance = np.exp(ahead + back - whole)
            for k, f in enumerate(features):
                slope_w[f, labels[k]] += 1
                slope_w[f] -= chance[k]
            for k in range(1, n):
                slope_s[labels[k - 1], labels[k]] += 1
                slope_s -= np.exp(ahead[k - 1][:, None] + model.steps + scores[k] + back[k] - whole)
        seen_w += slope_w**2
        seen_s += slope_s**2
        model.weights += 0.5 * slope_w / np.sqrt(seen_w)
        model.steps += 0.5 * slope_s / np.sqrt(seen_s)
    return model


def example_pages() -> list[tuple[str, set[str]]]:
    """Labelled pages: common layouts around an article, each with and without its usual company.

    The texts are made up; their lengths vary, since articles hold short paragraphs
    and notices can be long.
    """
    long = "The committee met again in spring and agreed, after some debate, on a plan that covers the next five years."
    other = "Prices may change without notice, and every order is subject to the terms that apply on the day of delivery."
    article = ["A headline without a stop", long, "Nobody objected.", "Yes.", long[:60], "Costs are shared, as before", long + " " + long]
    extra = {
        "menu": '<ul><li><a href="/">Home</a></li><li><a href="/n">News</a></li><li><a href="/x">Contact us</a></li></ul>',
        "notice": f"We use cookies. {other}",
        "advert": "Buy two lamps and save. Only this week!",
        "remark": f"<p>Reader 12</p><p>I do not agree. {other}</p><p>Thanks.</p>",
        "form": "<label>Your address</label><input><button>Subscribe</button>",
        "links": '<h3>More stories</h3><ul><li><a href="/1">A bridge opens</a></li><li><a href="/2">Rain is late.</a></li></ul>',
        "legal": f"&copy; The Paper &middot; {other[:50]}",
    }
    body = f"<h1>{article[0]}</h1>" + "".join(f"<p>{t}</p>" for t in article[1:])
    # Articles have lists, subheadings, quotes and tables of their own.
    parts = ["What was agreed", "Repairs to the bridge", "A new roof for the school.", long[:45], "Nobody was against it.", "Year", "Cost", "2031", f"{long[:-1]} or so, if the money lasts until then", "Copyright 2030 The Committee."]
    rich = body + (
        f"<h2>{parts[0]}</h2><p>{long}</p><ul><li>{parts[1]}</li><li>{parts[2]}</li></ul><h3>{parts[3]}</h3><p>{long}</p>"
        f"<blockquote><p>{parts[4]}</p></blockquote><ol><li>{parts[1]}</li></ol>"
        f"<table><tr><th>{parts[5]}</th><th>{parts[6]}</th></tr><tr><td>{parts[7]}</td><td>{parts[1]}</td></tr></table><p>{parts[9]}</p><p>{parts[8]}</p>"
    )
    containers = [
        ("<article>", "</article>"), ("<main>", "</main>"), ("<main><article>", "</article></main>"), ("<body>", ""),
        ('<div class="article-body">', "</div>"), ('<div id="content">', "</div>"), ('<div class="post entry">', "</div>"),
        ('<div class="story text">', "</div>"),
    ]
    before = [
        f"<nav>{extra['menu']}</nav><div class=\"ad\">{extra['advert']}</div>",
        f"<header><p>The Paper</p>{extra['menu']}</header><div class=\"cookie-notice\">{extra['notice']}</div>",
        f"<div class=\"menu\">{extra['menu']}</div><div class=\"toolbar\">Sign in here</div><div id=\"banner\">{other}</div>",
        f"<nav>{extra['menu']}</nav><div class=\"advert sponsored\"><p>{other}</p></div>",
    ]
    after = [
        f"<footer>{extra['legal']}</footer><div>Copyright 2031 The Paper</div>",
        f"<aside>{extra['links']}<p>{other}</p></aside><footer><p>{extra['legal']}</p></footer>",
        f"<div class=\"comments\">{extra['remark']}</div><div class=\"share\">Share this story</div><div class=\"footer\">{extra['legal']}</div>",
        f"<section id=\"comments\">{extra['remark']}</section><form>{extra['form']}</form><div class=\"sidebar related\">{extra['links']}</div>",
    ]
    inside = ["", f"<div class=\"ad\">{extra['advert']}</div>", f"<aside>{extra['links']}</aside>", f"<form class=\"newsletter\">{extra['form']}</form>"]
    pages = []
    for k, ((start, end), (top, bottom)) in enumerate(product(containers, list(zip(before, after)))):
        for text in (body, rich):
            half = text.index("<p>Yes.")
            pages.append((top + start + text[:half] + inside[k // 4 % len(inside)] + text[half:] + end + bottom, {*article, *parts}))
    return pages


def main_text(html: Column, model: ChainField) -> Column:
    """Main text of a page: its blocks in page order, an empty line between them."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        def read(page: str | None) -> str:
            blocks = leaf_blocks(page) if page else []
            return "\n\n".join(b.text for b, label in zip(blocks, model.decode(blocks)) if label)

        return pages.map(read)

    return extract(html)
