"""Main texts of made-up pages, whose articles the tests know."""

from __future__ import annotations

import random

import pytest

from judicata.llm import pages as P

WORDS = "river stone &amp; light caf&eacute; winter market letters 中文 road".split(" ")


def sentence(rng: random.Random) -> str:
    return " ".join(rng.choices(WORDS, k=rng.randint(3, 12))) + "."


def page(rng: random.Random, style: str) -> tuple[str, str]:
    """(html, article) of one page; its texts vary, its frame belongs to the style."""
    title, blocks = sentence(rng), [sentence(rng) for _ in range(rng.randint(0, 7))]
    menu = "".join(f"<li><a href='/{i}'>{sentence(rng)}</a></li>" for i in range(rng.randint(1, 5)))
    body = "".join(f"<p>{b.replace(' ', ' <b>', 1)}</b>\n</p>\n" if rng.random() < 0.3 else f"<P>{b}" for b in blocks)
    notes = "".join(f"<div class='comment'><p>{sentence(rng)}</p></div>" for _ in range(rng.randint(0, 3)))
    table = "<script>var x='<p>no</p>';</script><style>p{}</style><!-- <p>no</p> -->"
    if style == "article":
        html = (f"<html><head><title>{title}</title>{table}</head><body><nav><ul>{menu}</ul></nav><div class=\"ad\">{sentence(rng)}</div>"
                f"<article><h1>{title}</h1>{body}<aside>{sentence(rng)}</aside></article><section id='comments'>{notes}</section>"
                f"<footer>&copy; {sentence(rng)}</footer>" + ("</body></html>" if rng.random() < 0.7 else ""))
    else:
        html = (f"<body><div id=menu><ul>{menu}</ul></div><div>Welcome to our site</div><div class='text'><h2>{title}</h2>{table}{body}</div>"
                f"<form><p>Your name<input name=q></form><div class='site-footer'>{sentence(rng)}</div>")
    from html import unescape
    return html, unescape("\n".join([title, *blocks]))


@pytest.fixture(scope="module")
def crawl():
    rng = random.Random(4)
    rows = []
    for i in range(120):
        style = "article" if i % 3 else "plain"
        html, text = page(rng, style)
        rows.append((i, f"https://{style}.example.org/{i}?a=b", html, text))
    return rows


def test_main_texts(spark, crawl):
    odd = [(200, None, "<p>alone</p>", "alone"), (201, "http://x.example", None, ""), (202, "http://x.example", "", ""),
           (203, "nonsense", "text < 3 & more<br>\n and <a href='x>y'>so</a> on", "text < 3 & more and so on")]
    docs = spark.createDataFrame([(i, u, h, "x", 1) for i, u, h, _ in crawl + odd],
                                 "page_id long, url string, html string, host string, wrapper int").repartition(4)
    found = {r.page_id: r for r in P.main_texts(docs).collect()}
    assert len(found) == len(crawl) + len(odd)
    for i, _, _, text in crawl + odd[1:3]:
        assert found[i].main_text == text, i
    assert found[200].main_text == "alone" and found[200].host == "x"


def test_wrapper_matches_every_page_it_was_inferred_from(crawl):
    wrapper: list[P.Item] = []
    for _, _, html, _ in crawl[1:40:3]:
        item = P.fold(P.stream(P.read(html)[0]))
        wrapper = P.generalise(wrapper, item) if wrapper else item
    size = len(wrapper)
    for _, _, html, _ in crawl[1:40:3]:
        again = P.fold(P.stream(P.read(html)[0]), P.groups(wrapper))
        assert all(i is not None for i, _ in P.matches(P.fold(wrapper, P.groups(again)), again))
    assert size < 60


def test_empty_table(spark):
    assert P.main_texts(spark.createDataFrame([], "url string, html string")).count() == 0
