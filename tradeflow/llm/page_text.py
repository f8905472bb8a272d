"""The main text of web pages, by a graphical model over the element tree.

Every block element and every block of text is content or not.  Its tag, its
class names and the text itself speak for one or the other, and so do its parent
and its children: nothing inside a menu is content, while an article may hold
an advert.  Messages passed up and down the tree give each block the probability
of being content.

The weights start from common knowledge of page markup and are fitted to pages
that mark their main text with ``article`` or ``main``.  In every second of these
pages, the meaning of tags is hidden, so that the other signs get their weights.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRAINING_PAGES = 200
"""The weights are fitted to so many pages at most, chosen by a hash of their id."""
FITTING_STEPS = 15
STEP, PRIOR_STRENGTH = 1.0, 0.02

# Elements that start and end a block of text.
BLOCKS = frozenset(
    """address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody td
    tfoot th thead tr ul""".split()
)
# Elements whose text is never shown as text.
HIDDEN = frozenset("script style template noscript head title svg iframe object select textarea button".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# An element of these kinds ends when another one of its group starts.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}

# What a head may hold; any other element ends it, also without an end tag.
HEAD = frozenset("base link meta noscript script style template title".split())

# Words in class names, ids and roles that tell main text from everything around it.
CONTENT_NAMES = frozenset("article content post entry story main text body".split())
OTHER_NAMES = frozenset(
    """ad ads advert advertisement alert aside banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies copyright dialog disqus foot footer form gdpr header login menu modal nav navbar
    navigation newsletter notice notification pager pagination popup promo promoted recommended related replies reply
    respond search share sharing sidebar signup social sponsor sponsored subscribe tags toolbar widget""".split()
)
# Of these, some mean the same wherever they stand in a name.  The others must come first: share-buttons, not market-share.
CERTAIN_NAMES = frozenset(
    """ads advert advertisement breadcrumb breadcrumbs comment comments cookie cookies disqus footer gdpr menu nav navbar
    navigation newsletter pagination popup replies sidebar sponsored toolbar widget""".split()
)
PROSE = frozenset("blockquote dd dl dt figcaption h1 h2 h3 h4 h5 h6 li ol p pre table tbody td th tr ul".split())
MEANINGFUL = frozenset("article main nav footer header aside form menu dialog".split())

# Log-odds of being content.  The last three stand on the edges of the tree: an element or a text within an
# element that isn't content, an element within content, and a text within content.
PRIOR = {
    "article": 4.0, "main": 3.0, "nav": -30.0, "menu": -30.0, "footer": -30.0, "header": -8.0, "aside": -30.0,
    "form": -8.0, "dialog": -30.0, "prose": 2.0, "content name": 2.0, "other name": -30.0, "hidden": -30.0,
    "text": -1.0, "length": 3.0, "links": -4.0, "sentence": 1.0, "copyright": -4.0,
    "within other": -30.0, "element within content": 0.0, "text within content": 6.0,
}

# Within content, all text counts.  Fitting must not turn a short or linked line, or one with a ©, against it.
HELD = ("text", "length", "links", "sentence", "copyright", "text within content")

_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_WITH = re.compile(r"\b(?:has|with|no)[-_]\w+")
_MARKED = r"(?i)<(article|main)[\s>]"


def main_text(pages: DataFrame) -> DataFrame:
    """Extract the main text of ``pages`` (page_id, url, html).

    Returns one row per input row: ``page_id``, ``url``, ``text`` and its length
    ``n_chars``.  White space within a block becomes one space, and blocks are
    joined by an empty line.  A null or empty page has an empty text.
    """
    # Only ids are sorted, so that each task sends the driver a few numbers and no pages.
    chosen = pages.where(F.col("html").rlike(_MARKED)).select("page_id").distinct()
    chosen = chosen.orderBy(F.xxhash64("page_id"), "page_id").limit(TRAINING_PAGES)
    marked = pages.join(F.broadcast(chosen), "page_id").dropDuplicates(["page_id"]).select("html").collect()
    weights = fitted([row["html"] for row in marked])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [page_text(html.as_py() or "", weights) for html in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    kinds = dict(pages.dtypes)
    return pages.select("page_id", F.col("url").cast("string"), F.col("html").cast("string")).mapInArrow(
        extract, f"page_id {kinds['page_id']}, url string, text string, n_chars long"
    )


class Tree(HTMLParser):
    """A page's block elements and blocks of text, parents before their children."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.parents = [-1]
        self.signs: list[dict[str, float]] = [{}]
        self.texts: dict[int, str] = {}
        self._open = [("", 0)]
        self._hidden: list[str] = []
        self._parts: list[str] = []
        self._in_link = False
        self._linked = 0
        self.feed(html)
        self.close()
        self._end_text()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._hidden:
            if tag == self._hidden[-1]:
                self._hidden.append(tag)
            elif tag == "body" or self._hidden == ["head"] and tag not in HEAD:
                self._hidden.clear()
            else:
                return
        if tag in HIDDEN:
            if not self._hidden:
                self._hidden.append(tag)
        elif tag == "a":
            self._in_link = True
        elif tag == "br":
            self._parts.append(" ")
        elif tag in BLOCKS:
            self._end_text()
            if self._open[-1][0] == "p":
                self._open.pop()
            if self._open[-1][0] in SIBLINGS.get(tag, ()):
                self._open.pop()
            if tag not in VOID:
                self._open.append((tag, self._add(_element_signs(tag, attrs))))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HIDDEN:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self._hidden:
            if tag == self._hidden[-1]:
                self._hidden.pop()
        elif tag == "a":
            self._in_link = False
        elif tag in BLOCKS:
            self._end_text()
            place = next((i for i in range(len(self._open) - 1, 0, -1) if self._open[i][0] == tag), 0)
            if place:
                del self._open[place:]

    def handle_data(self, data: str) -> None:
        if not self._hidden:
            self._parts.append(data)
            self._linked += self._in_link * len(data)

    def _add(self, signs: dict[str, float]) -> int:
        self.parents.append(self._open[-1][1])
        self.signs.append(signs)
        return len(self.signs) - 1

    def _end_text(self) -> None:
        text = " ".join("".join(self._parts).split())
        if text:
            signs = {
                "text": 1.0,
                "length": min(1.0, math.log10(len(text)) / 3),
                "links": min(1.0, self._linked / len(text)),
                "sentence": float(text[-1] in ".!?…:\"'”»"),
                "copyright": float("©" in text),
            }
            self.texts[self._add(signs)] = text
        self._parts, self._linked = [], 0


def _element_signs(tag: str, attrs: list[tuple[str, str | None]]) -> dict[str, float]:
    signs = {"prose" if tag in PROSE else tag: 1.0}
    for name, value in attrs:
        if name in ("class", "id", "role"):
            names = [[word.lower() for word in _NAME.findall(part)] for part in _WITH.sub("", value or "").split()]
            if tag != "body" and any(words and (words[0] in OTHER_NAMES or CERTAIN_NAMES & set(words)) for words in names):
                signs["other name"] = 1.0
            elif any(CONTENT_NAMES & set(words) for words in names):
                signs["content name"] = 1.0
        elif name == "hidden" or name == "style" and "display:none" in (value or "").replace(" ", ""):
            signs["hidden"] = 1.0
    return signs


def page_text(html: str, weights: dict[str, float]) -> str:
    tree = Tree(html)
    odds, _ = log_odds(tree, weights)
    return "\n\n".join(text for node, text in tree.texts.items() if odds[node] >= 0)


def log_odds(tree: Tree, weights: dict[str, float]) -> tuple[list[float], list[tuple[float, float]]]:
    """Each node's log-odds of being content, by sum-product message passing.

    Also returns, for each node, the probabilities that it is content while its
    parent isn't, and while its parent is.
    """
    under_other = weights["within other"]
    edge = [weights[_edge(tree, node)] for node in range(len(tree.signs))]
    own = [sum(weights.get(sign, 0.0) * value for sign, value in signs.items()) for signs in tree.signs]
    upward = [0.0] * len(own)
    for node in range(len(own) - 1, 0, -1):
        upward[node] = _softplus(own[node] + edge[node]) - _softplus(own[node] + under_other)
        own[tree.parents[node]] += upward[node]
    odds, edges = own[:], [(0.0, 0.0)] * len(own)
    for node in range(1, len(own)):
        parent = odds[tree.parents[node]] - upward[node]
        from_parent = _log_sum(parent + edge[node], under_other) - _softplus(parent)
        odds[node] = own[node] + from_parent
        content = _probability(odds[node])
        with_content = content * _probability(parent + edge[node] - under_other)
        edges[node] = (content - with_content, with_content)
    return odds, edges


def _edge(tree: Tree, node: int) -> str:
    return "text within content" if node in tree.texts else "element within content"


def _softplus(x: float) -> float:
    return x + math.log1p(math.exp(-x)) if x > 0 else math.log1p(math.exp(x))


def _log_sum(a: float, b: float) -> float:
    return max(a, b) + math.log1p(math.exp(-abs(a - b)))


def _probability(odds: float) -> float:
    return 1 / (1 + math.exp(-odds)) if odds > -700 else 0.0


def fitted(pages: list[str]) -> dict[str, float]:
    """Fit the weights to marked pages by gradient ascent on their likelihood, held near the prior."""
    trees = [Tree(html) for html in pages]
    labels = [_marked_content(tree) for tree in trees]
    for tree in trees[::2]:
        tree.signs = [{sign: v for sign, v in signs.items() if sign not in MEANINGFUL} for signs in tree.signs]
    weights = dict(PRIOR)
    for _ in range(FITTING_STEPS if trees else 0):
        change = dict.fromkeys(weights, 0.0)
        for tree, content in zip(trees, labels):
            odds, edges = log_odds(tree, weights)
            share = 1 / len(odds) / len(trees)
            for node in range(1, len(odds)):
                missing = (content[node] - _probability(odds[node])) * share
                for sign, value in tree.signs[node].items():
                    if sign in change:
                        change[sign] += missing * value
                below = content[tree.parents[node]]
                change["within other"] += (content[node] * (1 - below) - edges[node][0]) * share
                change[_edge(tree, node)] += (content[node] * below - edges[node][1]) * share
        for sign in weights:
            weights[sign] += STEP * (change[sign] + PRIOR_STRENGTH * (PRIOR[sign] - weights[sign]))
        weights |= {sign: max(weights[sign], PRIOR[sign]) for sign in HELD}
    return weights


def _marked_content(tree: Tree) -> list[int]:
    """1 for text in an article or main element outside menus and the like, and for all that holds such text."""
    inside, content = [False] * len(tree.signs), [0] * len(tree.signs)
    for node in range(1, len(tree.signs)):
        signs = tree.signs[node]
        marked = inside[tree.parents[node]] or "article" in signs or "main" in signs
        inside[node] = marked and not any(PRIOR.get(sign, 0) <= -4 for sign in signs if sign not in ("links", "copyright"))
    for node in range(len(tree.signs) - 1, 0, -1):
        content[node] |= int(node in tree.texts and inside[node])
        content[tree.parents[node]] |= content[node]
    return content
