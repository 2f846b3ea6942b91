"""Extract the article of a web page, without what surrounds it.

A page is cut into blocks at the elements that begin a new line. Blocks of elements that
never hold an article, by their tag or by what their class says, are left out. The others
are judged twice. First, long blocks with the small words of running text belong to the
article, and blocks made of links do not. Then each block left undecided, mostly a short
one, follows its nearest decided neighbour.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Frequent small words of English, French, German and Spanish.
STOP_WORDS = frozenset("""
a an and are as at be but by for from had has have he her his in is it not of on or she that the their they this to was
were which with you
au aux avec ce dans de des du elle en est et il la le les leur ne nous par pas plus pour que qui sa se son sur un une
aber als am auch auf aus bei das dass dem den der die ein eine einer er es für ich im ist mit nach nicht noch sich sie
sind und von war wie wird zu zum
al como con del el ella entre era fue ha las lo los más muy no para pero por sin sobre su sus también una y
""".split())

_TEXT = {"blockquote", "dd", "figcaption", "h1", "h2", "h3", "h4", "h5", "h6", "li", "p", "pre"}
_BLOCKS = _TEXT | {
    "address", "article", "aside", "body", "caption", "center", "details", "dialog", "div", "dl", "dt", "fieldset",
    "figure", "footer", "form", "header", "hr", "legend", "main", "menu", "nav", "ol", "search", "section", "summary",
    "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
# Elements within a line whose content is no text of the page.
_SILENT = {"audio", "button", "canvas", "iframe", "noscript", "object", "script", "select", "style", "svg", "template",
           "textarea", "title", "video"}
_AROUND = {"aside", "dialog", "footer", "form", "menu", "nav", "search"}
_AROUND_ROLES = {"alert", "alertdialog", "banner", "complementary", "contentinfo", "dialog", "form", "navigation", "search"}
_AROUND_CLASS = re.compile(
    r"(?<![a-z])(ads?|advert(s|isements?|ising)?|sponsor(ed|s)?|promo(tion|ted|s)?|banners?|sidebars?|menus?|nav(bar|igation)?"
    r"|breadcrumbs?|footer|masthead|topbar|cookies?|consent|gdpr|notices?|popups?|modal|newsletter|subscribe|signup|login"
    r"|comments?|replies|respond|disqus|shar(e|ing)|social|related|recommended|pagination|pager|widgets?|copyright)(?![a-z])")
# Classes that say what a page has or lacks, such as "with-sidebar" or "ad-free".
_ABOUT_PAGE = re.compile(r"(?<![a-z])(has|with|without|no|free|open|closed)(?![a-z])")
_PAGE_HEADER = {"header", "page-header", "site-header"}
_ITEMS, _LISTS = {"li", "dt", "dd"}, {"ol", "ul", "menu", "dl"}
_WORD = re.compile(r"\w+")
# A tag, a comment's beginning or a declaration. Quoted values may hold ">"; a quote that nothing closes soon is a letter.
_TAG = re.compile(r"""<(?:!--|(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]{0,8192}"|'[^']{0,8192}'|["'])*+)>|[!?/][^>]*+>)""")
_VALUE = re.compile(r"""([^\s=/"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"']+)))?""")
# Their content is no markup and reaches to their own end tag.
_RAW = {"iframe", "script", "style", "textarea", "title"}


class Rules(NamedTuple):
    """When a block is decided by itself.

    ``long_chars`` or more with ``stop_share`` of small words are running text, and more than ``link_share``
    of its characters in links make a block part of a menu.
    """

    long_chars: int = 80
    stop_share: float = 0.1
    link_share: float = 0.5
    stop_words: frozenset[str] = STOP_WORDS


class Block(NamedTuple):
    """Text of one block, the tag around it, the share of it in links, and whether an article or main element holds it."""

    text: str
    tag: str
    links: float
    article: bool
    main: bool


class _Place(NamedTuple):
    """An open element, with what holds for everything inside it."""

    tag: str
    left_out: bool
    silent: bool
    article: bool
    main: bool


class _Page:
    """Collects the blocks of a page that may belong to its article."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self.open = [_Place("", False, False, False, False)]
        self.tags: Counter[str] = Counter()
        self.parts: list[str] = []
        self.linked = 0
        self.in_link = False

    def read(self, html: str) -> None:
        """Go through a whole page; a tag or comment that the page does not end is left out."""
        at, last = 0, html.rfind(">") + 1
        while found := _TAG.search(html, at, last):
            self.text(html[at:found.start()])
            at = found.end()
            if found[0] == "<!--":
                at = html.find("-->", at) + 3
                if at < 3:
                    break
            elif found[1]:
                self.end(found[2].lower())
            elif found[2]:
                tag = found[2].lower()
                self.start(tag, found[3])
                if tag in _RAW:
                    ends = re.compile(f"</{tag}", re.IGNORECASE).search(html, at)
                    if not ends:
                        break
                    at = ends.start()
        else:
            self.text(re.split("<[a-zA-Z!?/]", html[at:], maxsplit=1)[0])
        self.end_block()

    def text(self, data: str) -> None:
        """Add text to the block."""
        if data and not self.open[-1].silent:
            data = unescape(data)
            self.parts.append(data)
            if self.in_link:
                self.linked += len(" ".join(data.split()))

    def end_block(self) -> None:
        """Keep what was read since the last block began, if it may be text of an article."""
        if self.parts:
            text = " ".join("".join(self.parts).split())
            place = self.open[-1]
            if text and not place.left_out:
                self.blocks.append(Block(text, place.tag, self.linked / len(text), place.article, place.main))
            self.parts, self.linked = [], 0

    def start(self, tag: str, attributes: str) -> None:
        """Begin a block, or note that what follows is a link or no text."""
        if tag == "a":
            self.in_link = True
        elif tag == "br":
            self.parts.append(" ")
        if tag in _BLOCKS:
            self.end_block()
            if self.open[-1].tag == "p":
                self._leave("p")
            if tag in _ITEMS and (before := self._item()):
                self._leave(before)
        if tag not in _BLOCKS and tag not in _SILENT or tag == "hr":
            return
        above = self.open[-1]
        values = {name.lower(): a or b or c for name, a, b, c in _VALUE.findall(attributes)} if attributes else {}
        self.open.append(_Place(
            tag, above.left_out or _around(tag, values, above.article or above.main), above.silent or tag in _SILENT,
            above.article or tag == "article", above.main or tag == "main" or values.get("role") == "main"))
        self.tags[tag] += 1

    def end(self, tag: str) -> None:
        """End an element and all that is still open inside it."""
        if tag in _BLOCKS:
            self.end_block()
        if tag in _BLOCKS or tag == "a":
            self.in_link = False
        self._leave(tag)

    def _leave(self, tag: str) -> None:
        while self.tags[tag]:
            left = self.open.pop().tag
            self.tags[left] -= 1
            if left == tag:
                return

    def _item(self) -> str | None:
        """The open list item that a new one of the same list ends."""
        if any(self.tags[tag] for tag in _ITEMS):
            for place in reversed(self.open):
                if place.tag in _ITEMS:
                    return place.tag
                if place.tag in _LISTS:
                    return None
        return None


def _around(tag: str, attrs: dict[str, str], in_article: bool) -> bool:
    """Whether an element is by its own account not part of an article."""
    if tag in _AROUND or "hidden" in attrs or attrs.get("role") in _AROUND_ROLES:
        return True
    names = f"{attrs.get('class', '')} {attrs.get('id', '')}".split()
    if not in_article and (tag == "header" or any(name in _PAGE_HEADER for name in names)):
        return True
    return tag != "body" and any(_AROUND_CLASS.search(name.lower()) and not _ABOUT_PAGE.search(name.lower())
                                 for name in names)


def _stop_share(text: str, stop_words: frozenset[str]) -> float:
    words = _WORD.findall(text.lower())
    return sum(word in stop_words for word in words) / max(1, len(words))


def _first_labels(blocks: list[Block], rules: Rules) -> list[bool | None]:
    """True for running text, False for links, None for what its neighbours decide."""
    shares = [_stop_share(b.text, rules.stop_words) if len(b.text) >= rules.long_chars else None for b in blocks]
    # In a language without known small words, length alone tells running text.
    least = rules.stop_share if max((s for s in shares if s is not None), default=0) >= rules.stop_share else 0
    return [False if b.links > rules.link_share and (b.tag == "li" or not b.article) else
            True if share is not None and share >= least else None for b, share in zip(blocks, shares)]


def _followed(labels: list[bool | None], edge: bool) -> list[tuple[bool, int]]:
    """Label and distance of the last decided block before each one; ``edge`` stands before the first."""
    found, label, distance = [], edge, 0
    for own in labels:
        distance += 1
        found.append((label, distance))
        if own is not None:
            label, distance = own, 0
    return found


def article_blocks(html: str, rules: Rules = Rules()) -> list[str]:
    """The blocks of a page's article, in page order."""
    page = _Page()
    page.read(html)
    blocks = page.blocks
    inside = [b.article for b in blocks]
    if not any(inside):
        inside = [b.main for b in blocks]
    labels = _first_labels(blocks, rules)
    chars = [0, 0]
    for block, label, within in zip(blocks, labels, inside):
        chars[within] += len(block.text) if label else 0
    # Where article elements hold most of the running text, nothing outside them belongs to it.
    marked = any(inside) and chars[True] >= chars[False]
    if marked:
        kept = [(b, label) for b, label, within in zip(blocks, labels, inside) if within]
        blocks, labels = [b for b, _ in kept], [label for _, label in kept]
    before, after = _followed(labels, marked), _followed(labels[::-1], marked)[::-1]
    texts = []
    for block, own, (left, far_left), (right, far_right) in zip(blocks, labels, before, after):
        if own is None:
            own = left if far_left < far_right else right if far_right < far_left else \
                left and right or (left or right) and block.tag in _TEXT
        if own:
            texts.append(block.text)
    return texts


def article_text(html: Column, rules: Rules = Rules()) -> Column:
    """The text of a page's article, its blocks joined by an empty line.

    Character references are decoded, and white space inside a block counts as one space. A null or empty
    page, and one without an article, gives an empty text. A page that marks its article up keeps all blocks
    of it but menus, adverts, notices, forms and comments.
    """
    @F.arrow_udf("string")
    def extract(pages: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in pages:
            yield pa.array(["\n\n".join(article_blocks(page.as_py() or "", rules)) for page in batch], pa.string())

    return extract(html.cast("string"))
