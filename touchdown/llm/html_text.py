"""The main text of web pages, by block rules in two passes.

Markup divides a page into blocks of text. The first pass decides the clear
ones: menus, adverts and the like by their element or class, link lists by link
density, running text by its length and share of stop words. The second pass
gives each ambiguous block, mostly short ones, the label of its nearest decided
neighbour. Where a page marks its article, that is taken whole but for what is
marked as something else inside it.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchdown.llm.corpus import small_batches

MAX_LINK_DENSITY = 0.5  # share of a block's letters inside links from which it is a link list
MIN_STOP_WORDS = 0.2  # share of stop words in running text
MIN_LENGTH = 60  # characters of running text; shorter blocks are ambiguous

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "the of and to in is that it for was on are with as be this by at from or an a he she they we you not "
    "der die das und in den von zu mit sich des auf für ist im dem nicht ein eine als auch es an er sie "
    "le la les de des et un une du en est que qui dans pour par sur au avec ce il elle pas ne "
    "el los las del y que por con para una es se no su lo como más al".split()
)

# Elements whose text is never shown, and those that end a block.
HIDDEN = frozenset("script style noscript template svg math head title iframe object select option textarea button canvas".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())

# Elements that aren't the article, and the words that classes, ids and roles of such blocks are made of.
ASIDE = frozenset("nav aside footer form menu dialog fieldset".split())
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion sidebar nav navbar navigation menu "
    "breadcrumb breadcrumbs footer cookie cookies consent notice notices alert gdpr popup modal overlay newsletter subscribe signup "
    "login share sharing social related recommended comment comments disqus replies respond widget toolbar pagination pager search complementary contentinfo".split()
)
MASTHEAD = frozenset({"header", "masthead"})  # marks a page's head, but inside an article its title
# Words that say nothing about a block; "site-footer" is a footer, "share-of-market" isn't there for sharing.
NEUTRAL_WORDS = frozenset(
    "site page main global top bottom left right primary secondary mobile sticky inner outer area bar block body box button buttons "
    "container content group holder icons inline items link links list panel post posts row section slot thread unit wrap wrapper".split()
)

_VALUE = r"""=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+)"""  # quotes count right behind the sign only
_TAG = re.compile(rf"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|{_VALUE})*+)>|<[!?][^>]*>", re.DOTALL)
_ATTRIBUTE = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
_HIDING = re.compile(r"display\s*:\s*none", re.IGNORECASE)
_WORDS = re.compile(r"[^\W\d_]+")
_PARTS = re.compile(r"[^a-z]+")


@dataclass
class Block:
    text: str
    linked: int  # characters inside links
    aside: bool
    article: int  # 2 inside an article element, 1 inside the page's main element, else 0


@dataclass
class _Open:
    tag: str
    aside: bool
    article: int
    link: bool


@dataclass
class _Page:
    blocks: list[Block] = field(default_factory=list)
    pieces: list[str] = field(default_factory=list)
    linked: int = 0

    def close(self, at: _Open) -> None:
        text = " ".join(html.unescape("".join(self.pieces)).split())
        if text:
            self.blocks.append(Block(text, self.linked, at.aside, at.article))
        self.pieces, self.linked = [], 0


def _names_aside(name: str, in_article: bool) -> bool:
    """Whether a class, id or role consists of words for what isn't the article, and neutral ones."""
    words = {w for w in _PARTS.split(re.sub("([a-z])([A-Z])", r"\1-\2", name).lower()) if w}
    telling = words - NEUTRAL_WORDS
    return bool(telling) and telling <= (ASIDE_WORDS if in_article else ASIDE_WORDS | MASTHEAD)


def _is_aside(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in ASIDE or tag in MASTHEAD and not in_article:
        return True
    if tag in ("html", "body", "main") or not attributes.strip():
        return False
    given = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in reversed(list(_ATTRIBUTE.finditer(attributes)))}  # the first of equal names counts
    if "hidden" in given or _HIDING.search(given.get("style", "")):
        return True
    return any(_names_aside(html.unescape(name), in_article) for key in ("class", "id", "role") for name in given.get(key, "").split())


def blocks(page: str) -> list[Block]:
    """Blocks of visible text in page order; unclosed and stray tags are tolerated."""
    out, stack, at = _Page(), [_Open("", False, 0, False)], 0
    while match := _TAG.search(page, at):
        top = stack[-1]
        if text := page[at : match.start()]:
            out.pieces.append(text)
            out.linked += len(text.strip()) if top.link else 0
        at = match.end()
        closing, tag, attributes = match[1], (match[2] or "").lower(), match[3] or ""
        if tag in BLOCKS:
            out.close(top)
        elif tag == "br":
            out.pieces.append(" ")
        if not tag or tag in EMPTY:
            continue
        if closing:
            depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k].tag == tag), 0)
            if depth:
                del stack[depth:]
        elif tag in HIDDEN:
            if tag != "head" and not attributes.endswith("/"):
                end = re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(page, at)
                at = end.end() if end else len(page) if tag in ("script", "style", "textarea") else at
        elif not attributes.endswith("/"):
            if tag == "p" and any(o.tag == "p" for o in stack[1:]):  # a paragraph ends the one before
                depth = max(k for k, o in enumerate(stack) if o.tag == "p")
                if not any(o.tag in BLOCKS for o in stack[depth + 1 :]):
                    del stack[depth:]
                    top = stack[-1]
            inside = max(top.article, {"main": 1, "article": 2}.get(tag, 0))
            aside = top.aside or _is_aside(tag, attributes, top.article == 2)
            stack.append(_Open(tag, aside, inside, tag == "a" or top.link and tag not in BLOCKS))
    out.pieces.append(page[at:])
    out.close(stack[-1])
    return out.blocks


def _label(block: Block) -> bool | None:
    """First pass: main text, not main text, or None for ambiguous."""
    if block.article == 2:
        return True
    if block.linked > MAX_LINK_DENSITY * len(block.text):
        return False
    words = _WORDS.findall(block.text.lower())
    running = len(block.text) >= MIN_LENGTH and sum(w in STOP_WORDS for w in words) >= MIN_STOP_WORDS * len(words)
    if running:
        return True
    return None if block.article or len(block.text) < MIN_LENGTH else False


def main_text(page: str | None) -> str:
    """Main text of a page: its blocks, joined by an empty line; empty for a null page or one without any."""
    found = [b for b in blocks(page or "") if not b.aside]
    marked = max((b.article for b in found), default=0)
    found = [b for b in found if b.article == marked]
    first = [_label(b) for b in found]
    decided = [k for k, label in enumerate(first) if label is not None]
    kept, right = [], 0
    for k, block in enumerate(found):
        label = first[k]
        if label is None:
            while right < len(decided) and decided[right] < k:
                right += 1
            near = [d for d in decided[max(right - 1, 0) : right + 1]]
            closest = min((abs(d - k) for d in near), default=0)
            label = any(first[d] for d in near if abs(d - k) == closest) if near else bool(block.article)
        if label:
            kept.append(block.text)
    return "\n\n".join(kept)


def with_main_text(pages: DataFrame, column: str = "text") -> DataFrame:
    """Add the main text of each row's whole ``html``, in place of a column of that name; all others stay."""

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pages.map(main_text)

    small_batches(pages.sparkSession)
    return pages.withColumn(column, extract(F.col("html").cast("string")))
