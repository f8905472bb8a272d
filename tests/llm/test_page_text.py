"""Main text of small pages, with weights fitted to pages of the usual layout.  All pages are made up for the tests."""

import pytest

from tradeflow.llm.page_text import fitted, page_text

BODY = "The first paragraph tells at some length what happened. The second sentence adds to it."
AROUND = (
    '<nav><ul><li><a href="/">Home</a><li><a href="/news">News</a></ul></nav>{}'
    '<aside class="sidebar"><p>Most read today</p></aside><div class="comments"><p>Great post, thanks!</p></div>'
    "<footer><p>© 2024 The Site</p></footer>"
)


def page(main):
    return f"<html><head><title>T</title></head><body>{AROUND.format(main)}</body></html>"


@pytest.fixture(scope="module")
def weights():
    return fitted([page(f'<article class="post"><h1>Title {i}</h1><p>{BODY}</p><p>{BODY} {i}</p></article>') for i in range(60)])


@pytest.mark.parametrize(
    "part, text",
    [
        ('<div class="market-share"><p>Shares rose by a fifth.</p></div>', "Shares rose by a fifth."),
        ("<p>Photo © Ann</p>", "Photo © Ann"),
        ('<p><a href="/r">See the whole report.</a></p>', "See the whole report."),
        ('<div class="share-buttons"><p>Tell your friends</p></div>', None),
        ('<div class="newsletter"><p>Get the best of the week by mail.</p></div>', None),
    ],
)
def test_parts_of_an_article(weights, part, text):
    html = page(f"<article><h1>Title</h1><p>{BODY}</p>{part}</article>")
    assert page_text(html, weights) == "\n\n".join(filter(None, ["Title", BODY, text]))


@pytest.mark.parametrize("name", ["comment-content", "comment-body", "sidebar-content", "newsletter-text", "cookie-main"])
def test_names_of_surroundings_outrank_content_words(weights, name):
    html = page(f'<div class="content"><p>{BODY}</p></div><div class="{name}"><p>These are other words, also a sentence.</p></div>')
    assert page_text(html, weights) == BODY


def test_head_and_body_tags_may_be_left_out(weights):
    assert page_text(f'<title>T</title><meta charset="utf-8"><article><p>{BODY}</p></article>', weights) == BODY
    assert page_text(f"<html><head><title>T</title><article><p>{BODY}</p></article>", weights) == BODY
