"""Extracts the main text of web pages: the article without what surrounds it.

A page is cut into leaf blocks, runs of text that no block element interrupts.
A linear-chain conditional random field decides which blocks belong to the main
text. It looks at the tags around a block, at the words in their classes, ids
and roles, at the form of the text, and at the decision for the block before.
It is trained on labelled pages, and the most likely decisions for a page as a
whole are found by the Viterbi algorithm.

Labelled pages hold the attribute ``data-main`` on elements: text below
``data-main="yes"`` belongs to the main text, other text and text below
``data-main="no"`` doesn't. The attribute is no feature.

Markup is read as browsers do where it is broken: an unclosed comment, tag or
script takes the rest of the page, and a new block ends an open paragraph. The
time is linear in a page's length. A null or empty page, and one without main
text, gives empty text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from math import inf
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Elements that start a new block.
BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure"
    " footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol optgroup option p pre search section"
    " select summary table tbody td tfoot th thead tr ul".split()
)
#: Elements within a block whose end tag ends no other element.
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q s samp small span strike strong sub sup time"
    " tt u var".split()
)
#: Elements without content, and elements whose content isn't shown as text.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = frozenset("iframe noembed noframes noscript script style template textarea title".split())
#: Elements that a following one of the same name ends.
SIBLINGS = frozenset("dd dt li option p td th tr".split())

#: What words in a class, an id or a role say about an element.
CUES = {
    "advert": "ad ads adv advert advertisement adverts banner promo promoted promotion sponsor sponsored",
    "comments": "comment commentlist comments disqus discussion replies reply respond responses thread",
    "footer": "bottom colophon contentinfo copyright foot footer imprint legal",
    "form": "contact form login poll search searchbox signin signup",
    "header": "brand head header logo masthead top topbar",
    "main": "article articlebody body content entry main maincontent post story text",
    "menu": "breadcrumb breadcrumbs menu menubar nav navbar navigation pager pagination toc",
    "notice": "alert banner consent cookie cookies dialog gdpr message modal newsletter notice notification overlay paywall popup subscribe",
    "side": "aside complementary latest more popular rail recommended related share sharing side sidebar social tags trending widget widgets",
}
CUE_OF = {word: [cue for cue, words in CUES.items() if word in words.split()] for word in " ".join(CUES.values()).split()}

#: One comment, declaration or tag; each takes the rest of the page if it isn't closed.
MARKUP = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))|[!?][^>]*+>?+|/[^a-zA-Z>][^>]*+>?+"""
    r"""|(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"?+|'[^']*+'?+)?+)*+)>?+)""",
    re.DOTALL,
)
ATTRIBUTE = re.compile(r"""(class|id|role|data-main)\s*+=\s*+(?:"([^"]*+)|'([^']*+)|([^\s"'>]++))""", re.IGNORECASE)
HIDDEN_END = {name: re.compile(rf"</{name}(?=[\s/>])", re.IGNORECASE) for name in HIDDEN}
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Block(NamedTuple):
    text: str
    features: frozenset[str]
    main: bool


class Element(NamedTuple):
    name: str
    #: What this element and those around it say about their text.
    features: frozenset[str]
    main: bool
    #: The block element it stands in, itself included, and the inline elements open within that.
    block: str = ""
    inline: frozenset[str] = frozenset()


def _inside(parent: Element, name: str, attributes: str) -> Element:
    """The element ``name`` in ``parent``."""
    main, found = parent.main, set()
    if name in BLOCKS:
        found.add(f"in {name}")
    for key, *values in ATTRIBUTE.findall(attributes) if "=" in attributes else ():
        value = "".join(values)
        if key.lower() == "data-main":
            main = value == "yes"
        else:
            found.update(f"for {cue}" for word in WORD.findall(value) for cue in CUE_OF.get(word.lower(), ()))
    block, inline = (name, frozenset()) if name in BLOCKS else (parent.block, parent.inline | ({name} & INLINE))
    return Element(name, parent.features | found, main, block, inline)


def _form(text: str, linked: int, name: str) -> Iterator[str]:
    """Features of a block's own text, of which ``linked`` characters are links, in the element ``name``."""
    yield f"tag {name}"
    yield f"length {min(len(text).bit_length(), 9)}"
    yield f"links {4 * linked // len(text)}"
    yield f"commas {min(text.count(','), 3)}"
    if text[-1] in ".!?…。！？\"”»":
        yield "ends a sentence"
    if "©" in text:
        yield "copyright"


def leaf_blocks(html: str) -> list[Block]:
    """The blocks of a page in order, with white space runs as one space."""
    blocks: list[Block] = []
    stack = [Element("", frozenset(), False)]
    open_names: Counter[str] = Counter()
    parts: list[str] = []
    linked, owner, at = 0, None, 0

    def close(name: str) -> None:
        while True:
            last = stack.pop().name
            open_names[last] -= 1
            if last == name:
                return

    def end_block() -> None:
        nonlocal linked, owner
        if owner:
            text = " ".join("".join(parts).split())
            form = _form(text, min(linked, len(text)), owner.block)
            blocks.append(Block(text, owner.features.union(form), owner.main))
        parts.clear()
        linked, owner = 0, None

    while at < len(html):
        tag = MARKUP.search(html, at)
        piece = unescape(html[at : tag.start() if tag else len(html)])
        if piece:
            parts.append(piece)
            if not piece.isspace():
                owner = owner or stack[-1]
                linked += len(piece) if open_names["a"] else 0
        if not tag:
            break
        at = tag.end()
        if not tag["name"]:
            continue
        name = tag["name"].lower()
        if name in BLOCKS:
            end_block()
        if tag["end"]:
            if name in stack[-1].inline if name in INLINE else open_names[name]:
                close(name)
        elif name in HIDDEN:
            end = HIDDEN_END[name].search(html, at)
            at = end.start() if end else len(html)
        elif name in VOID:
            parts.append(" " if name == "br" else "")
        else:
            if name in BLOCKS and open_names["p"]:
                close("p")
            elif name in SIBLINGS and stack[-1].name == name:
                close(name)
            stack.append(_inside(stack[-1], name, tag["attributes"]))
            open_names[name] += 1
    end_block()
    return blocks


class Extractor(NamedTuple):
    """A trained field: what each feature and each step between neighbouring blocks adds to the score of main text."""

    weights: dict[str, float]
    #: ``steps[a][b]`` is for a block decided as b after one decided as a; 1 is main text.
    steps: list[list[float]]

    def decide(self, blocks: list[Block]) -> list[int]:
        """The most likely decisions for the blocks of a page; on a tie, a block is left out."""
        other, main, back = 0.0, 0.0, []
        steps = self.steps if blocks else []
        for i, block in enumerate(blocks):
            score = sum(self.weights.get(f, 0.0) for f in block.features)
            if i == 0:
                main = score
                continue
            to_other = (other + steps[0][0], main + steps[1][0])
            to_main = (other + steps[0][1], main + steps[1][1])
            back.append((int(to_other[1] > to_other[0]), int(to_main[1] > to_main[0])))
            other, main = max(to_other), max(to_main) + score
        path = [int(main > other)]
        for before in reversed(back):
            path.append(before[path[-1]])
        return path[::-1][: len(blocks)]

    def text_of(self, html: str | None) -> str:
        blocks = leaf_blocks(html or "")
        return " ".join(b.text for b, main in zip(blocks, self.decide(blocks)) if main)

    def main_text(self, html: Column) -> Column:
        """The main text of a column of pages, its blocks joined by one space."""

        @F.arrow_udf("string")
        def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for pages in batches:
                yield pa.array([self.text_of(page.as_py()) for page in pages], pa.string())

        return extract(html)


def fit(labelled: DataFrame, column: str = "html", pages: int = 2000, penalty: float = 0.1) -> Extractor:
    """Trains on labelled pages, on a sample of ``pages`` where there are more.

    Only features and labels of the sample's blocks reach Spark's driver.
    """

    @F.arrow_udf("array<struct<features: array<string>, main: boolean>>")
    def learnt(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("features", pa.list_(pa.string())), ("main", pa.bool_())]))
        for found in batches:
            rows = [[{"features": sorted(b.features), "main": b.main} for b in leaf_blocks(p.as_py() or "")] for p in found]
            yield pa.array(rows, kind)

    sample = labelled.select(column).orderBy(F.xxhash64(column), column).limit(pages)
    chains = [row[0] for row in sample.select(learnt(F.col(column))).collect() if row[0]]
    if not chains:
        raise ValueError("no labelled page has text")
    return _train([[(b["features"], b["main"]) for b in chain] for chain in chains], penalty)


def _train(chains: list[list[tuple[list[str], bool]]], penalty: float, rounds: int = 200) -> Extractor:
    """Maximizes the labels' likelihood, less ``penalty`` times the squared weights, by gradient steps (Adam)."""
    blocks = [block for chain in chains for block in chain]
    names = sorted({f for features, _ in blocks for f in features})
    number = {f: i for i, f in enumerate(names)}
    sizes = np.array([len(features) for features, _ in blocks])
    which = np.array([number[f] for features, _ in blocks for f in features])
    starts = np.cumsum(sizes) - sizes
    there = np.arange(max(map(len, chains))) < np.array([len(chain) for chain in chains])[:, None]
    y = np.zeros(there.shape, int)
    y[there] = [main for _, main in blocks]
    pairs = there[:, 1:]
    seen = np.array([[(pairs & (y[:, :-1] == a) & (y[:, 1:] == b)).sum() for b in (0, 1)] for a in (0, 1)])
    theta = np.zeros(len(names) + 4)
    mean, spread = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, rounds + 1):
        score = np.zeros((*y.shape, 2))
        score[there, 1] = np.add.reduceat(theta[which], starts)
        marginal, joint = _marginals(score, theta[-4:].reshape(2, 2), there)
        excess = np.bincount(which, np.repeat((y - marginal)[there], sizes), len(names))
        gradient = np.concatenate([excess, (seen - joint).ravel()]) - 2 * penalty * theta
        mean = 0.9 * mean + 0.1 * gradient
        spread = 0.99 * spread + 0.01 * gradient**2
        theta += 0.2 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return Extractor(dict(zip(names, theta[:-4].tolist())), theta[-4:].reshape(2, 2).tolist())


def _either(scores: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """The log of the summed weights of reaching each label from both, for rows of two log-weights."""
    return np.logaddexp(scores[:, :1] + steps[0], scores[:, 1:] + steps[1])


def _marginals(score: np.ndarray, steps: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each block's probability of being main text, and how often each step is expected in all chains together."""
    longest = score.shape[1]
    forward = np.full_like(score, -inf)
    backward = np.zeros_like(score)
    forward[:, 0] = score[:, 0]
    for t in range(1, longest):
        forward[:, t] = _either(forward[:, t - 1], steps) + score[:, t]
    for t in range(longest - 2, -1, -1):
        after = _either(score[:, t + 1] + backward[:, t + 1], steps.T)
        backward[:, t] = np.where(there[:, t + 1, None], after, 0)
    both = forward + backward
    total = np.logaddexp(both[:, :, 0], both[:, :, 1])
    edge = forward[:, :-1, :, None] + steps + (score + backward)[:, 1:, None, :] - total[:, :-1, None, None]
    return np.exp(both[:, :, 1] - total), (np.exp(edge) * there[:, 1:, None, None]).sum(axis=(0, 1))
