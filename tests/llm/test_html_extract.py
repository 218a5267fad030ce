"""Page text: reading of markup, the field's arithmetic against all labellings, and held-out accuracy."""

from __future__ import annotations

import itertools
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelchurn.llm import html_extract
from panelchurn.llm.html_extract import Block, Extractor, leaf_blocks
from tests.llm.conftest import prose, sentence


def made_up_page(rng: random.Random) -> str:
    """A labelled page invented for the tests."""
    links = "".join(f"<li><a href=/>{sentence(rng, 2)}</a></li>" for _ in range(4))
    body = "".join(f"<p>{prose(rng, rng.randint(1, 40))}</p>" for _ in range(rng.randint(1, 6)))
    side = f'<div class="ad" data-main="no">{prose(rng, 9)}</div>' if rng.random() < 0.4 else ""
    tag = rng.choice(["article", "main", "div"])
    comments = f'<section id="comments"><p>{prose(rng, 20)}</p></section>' if rng.random() < 0.5 else ""
    return (f"<title>{sentence(rng, 3)}</title><nav><ul>{links}</ul></nav><{tag} data-main=yes><h1>{sentence(rng, 5)}</h1>{body}{side}</{tag}>"
            f"{comments}<footer>&copy; {sentence(rng, 3)}</footer>")


@pytest.fixture(scope="module")
def extractor(spark):
    rng = random.Random(8)
    pages = [(made_up_page(rng), "x") for _ in range(200)] + [("", "x"), (None, "x")]
    return html_extract.fit(spark.createDataFrame(pages, "html string, features string"))


def texts(html: str) -> list[str]:
    return [block.text for block in leaf_blocks(html)]


def test_reading_markup():
    assert texts("<p>a<b>b</b>c <br>d\n e<p>f&amp;&lt;p&gt;&nbsp;g") == ["abc d e", "f&<p> g"]
    assert texts("x<!-- <p>no --> y<!DOCTYPE z>z<script>'</p>'</script>!") == ["x yz!"]
    assert texts("<ul><li>a<li>b</ul>c<td>d") == ["a", "b", "c", "d"]
    assert texts("""<a title="a>b" href='>'>in</a> <i =">x</i>""") == ["in"]
    assert texts("1 < 2 <3 </ p>4") == ["1 < 2 <3 4"]
    assert texts("<title>no</title><style>p{}</style>") == texts("") == texts(" \n<p> ") == []
    assert texts("a<!-- open <p>b") == ["a"] and texts("a<script>b<p>c") == ["a"]


def test_elements_around_a_block():
    comment, after = leaf_blocks('<div class="user-comment"><b>x</div>y')
    assert "for comments" in comment.features and "for comments" not in after.features
    assert "for advert" not in leaf_blocks('<p class="heading download">x')[0].features
    # A stray end tag of an inline element ends no block around it.
    assert all("in aside" in b.features for b in leaf_blocks("<b><aside><p>x</b><p>y</aside>"))


def test_long_and_broken_pages_take_linear_time():
    start = time.monotonic()
    for part in ("<!--", "<", '<a "', "<a href='", "&", "</", "<script>", "<div>", "<b>x", "<p>x<b>y", "</i>", "<li><ul>", "x "):
        leaf_blocks(part * 30_000)
    assert time.monotonic() - start < 20


def test_best_path_is_the_best_of_all():
    rng = random.Random(5)
    for _ in range(200):
        weights = {str(i): rng.gauss(0, 1) for i in range(5)}
        steps = [[rng.gauss(0, 1) for _ in "01"] for _ in "01"]
        blocks = [Block("", frozenset(rng.sample(sorted(weights), 2)), False) for _ in range(rng.randint(0, 6))]

        def score(path):
            own = sum(weights[f] for d, b in zip(path, blocks) if d for f in b.features)
            return own + sum(steps[a][b] for a, b in zip(path, path[1:]))

        paths = list(itertools.product((0, 1), repeat=len(blocks)))
        assert score(Extractor(weights, steps).decide(blocks)) == pytest.approx(max(map(score, paths)))


def test_marginals_equal_sums_over_all_labellings():
    rng = np.random.default_rng(3)
    there = np.array([[1, 1, 1, 1], [1, 1, 0, 0], [1, 0, 0, 0]], bool)
    score, steps = rng.normal(size=(3, 4, 2)) * there[:, :, None], rng.normal(size=(2, 2))
    marginal, joint = html_extract._marginals(score, steps, there)
    expected, pairs = np.zeros((3, 4)), np.zeros((2, 2))
    for c, size in enumerate(there.sum(axis=1)):
        paths = list(itertools.product((0, 1), repeat=int(size)))
        weight = np.array([np.exp(sum(score[c, t, d] for t, d in enumerate(p)) + sum(steps[a, b] for a, b in zip(p, p[1:]))) for p in paths])
        for path, share in zip(paths, weight / weight.sum()):
            expected[c, :size] += share * np.array(path)
            for a, b in zip(path, path[1:]):
                pairs[a, b] += share
    assert np.allclose(marginal[there], expected[there]) and np.allclose(joint, pairs)


def test_held_out_pages(spark, extractor):
    rng = random.Random(99)
    pages = [made_up_page(rng) for _ in range(200)]
    table = spark.createDataFrame(list(enumerate([*pages, None, "", "<p>"])), "page_id int, html string")
    found = dict(table.select("page_id", extractor.main_text(F.col("html"))).collect())
    right = sum(found[i] == " ".join(b.text for b in leaf_blocks(page) if b.main) for i, page in enumerate(pages))
    assert right >= 190
    assert [found[i] for i in range(200, 203)] == ["", "", ""]
    assert table.where("false").select(extractor.main_text(F.col("html"))).count() == 0


def test_training_needs_text(spark):
    with pytest.raises(ValueError, match="labelled"):
        html_extract.fit(spark.createDataFrame([("",)], "html string"))
