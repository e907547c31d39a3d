"""The main text of web pages, chosen block by block by a small decision tree.

A page is cut into flat blocks of text at its block elements. Each block is described by its
words and the share of them in links, the same of its neighbours, and where it stands: in the
article element, in page furniture (menus, footers, forms), or in an element named like
furniture. The tree is fitted to `LABELLED_BLOCKS` when it is first needed.

Null and empty pages, and pages without main text, give an empty text. Markup that is cut off or
wrongly nested is read as far as it goes. Repeated rows each get the same result.
"""

from __future__ import annotations

import re
from functools import cache
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from creditlens.llm.trees import Tree, fit_tree

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|svg|iframe|title|textarea|select|object|math)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)",
    re.S | re.I,
)
_NAME = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""\shidden(?=[\s=/]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
_FURNITURE_NAME = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|consent|contentinfo|cookies?|disqus|footer|gdpr|header|login"
    r"|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo|promoted|related|replies|respond|search|share(?![_-](?:prices?|capital|holders?|index))|sharing"
    r"|sidebar|signup|social|sponsor|sponsored|subscribe|subscription|toolbar|widget)(?:$|[\s_-]|\d)",
    re.I,
)

INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span strike strong sub sup time tt"
    " u var wbr".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_FURNITURE = frozenset("nav footer aside form menu dialog button head".split())
_ARTICLE = frozenset(("article", "main"))

#: Blocks and whether they are main text. Article: 1 inside the page's article element, 0 outside
#: it, 0.5 on a page without one. Furniture: 1 inside a menu, footer or the like; named: 1 inside
#: an element named like one. Then words and link share of the block, the one before, the one after.
LABELLED_BLOCKS = """
article furniture named words links words- links- words+ links+ main
1   0 0  60 0.0  40 0.0  55 0.0 1
1   0 0   9 0.0   0 0.0  70 0.0 1
1   0 0   1 0.0  80 0.0  12 0.0 1
1   0 0   2 0.0   1 0.0   3 0.0 1
1   0 0 120 0.1   1 0.0   1 0.0 1
1   0 0  35 0.3  20 0.0   0 0.0 1
1   0 0   3 0.0   6 1.0   8 0.0 1
1   0 0   2 0.0   0 0.0   0 0.0 1
1   0 0   1 0.0   2 0.0   1 0.0 1
1   0 0   4 0.0   3 0.0   2 0.0 1
1   0 0   2 0.0   5 1.0   3 1.0 1
1   0 0   3 0.0   4 1.0   0 0.0 1
1   0 0  50 0.0  12 0.0   1 0.0 1
1   0 0  14 0.0   5 0.0   9 1.0 1
1   0 0  16 1.0  40 0.0  50 0.0 1
1   0 0  30 1.0   5 0.0   0 0.0 1
1   0 0   5 1.0   4 1.0   6 1.0 0
1   0 0   3 1.0  60 0.0   4 1.0 0
1   0 0   8 1.0   7 1.0   0 0.0 0
1   0 1  25 0.0  60 0.0  30 0.0 0
1   0 1   4 0.0  50 0.0   0 0.0 0
1   1 0  12 0.0  70 0.0   2 0.0 0
1   1 0   2 1.0   3 1.0   2 1.0 0
0   0 0  15 0.0   4 1.0  10 0.0 0
0   0 0  40 0.0   1 1.0  20 0.0 0
0   0 0   3 1.0   2 1.0  60 0.0 0
0   0 1  14 0.0   1 1.0  10 0.0 0
0   0 1  90 0.0  80 0.0  70 0.0 0
0   1 0   1 1.0   1 1.0   1 1.0 0
0   1 0  30 0.0  60 0.0   0 0.0 0
0   1 1   5 0.5   8 0.0   3 0.0 0
0.5 0 0  60 0.0  45 0.0  50 0.0 1
0.5 0 0  25 0.1  60 0.0   4 0.0 1
0.5 0 0  18 0.0   3 1.0  30 0.0 1
0.5 0 0   7 0.0   2 1.0  55 0.0 1
0.5 0 0  20 0.0   3 0.0   2 0.0 1
0.5 0 0  40 0.0   9 0.0   0 0.0 1
0.5 0 0  22 0.0   0 0.0   1 1.0 1
0.5 0 0   2 0.0  40 0.0  35 0.0 1
0.5 0 0   4 0.0  30 0.0  20 0.0 1
0.5 0 0   6 1.0   5 1.0   7 1.0 0
0.5 0 0   3 1.0  50 0.0  40 0.0 0
0.5 0 0  12 0.9   4 1.0   6 1.0 0
0.5 0 0   3 0.0   2 1.0   2 1.0 0
0.5 0 0   4 0.0   3 0.0   2 0.0 0
0.5 0 1  30 0.0  60 0.0  20 0.0 0
0.5 0 1   5 0.0  40 0.0  50 0.0 0
0.5 1 0  20 0.0  50 0.0   9 0.0 0
0.5 1 0   3 1.0   2 1.0   3 1.0 0
"""


class Block(NamedTuple):
    text: str
    words: int
    link_share: float
    article: bool
    furniture: bool
    named: bool


class _Element(NamedTuple):
    name: str
    article: bool
    furniture: bool
    named: bool


def text_blocks(html: str) -> tuple[list[Block], bool]:
    """The page's blocks of text in order, and whether it has an article element."""
    blocks: list[Block] = []
    parts: list[str] = []
    linked: list[str] = []
    stack = [_Element("", False, False, False)]
    links, article_seen, end = 0, False, 0

    def text(until: int) -> None:
        if until > end:
            parts.append(html[end:until])
            if links:
                linked.append(html[end:until])

    def finish() -> None:
        if parts:
            words = unescape("".join(parts)).split()
            if words:
                share = min(1.0, len(unescape(" ".join(linked)).split()) / len(words))
                blocks.append(Block(" ".join(words), len(words), share, *stack[-1][1:]))
            parts.clear()
            linked.clear()

    for token in _TOKEN.finditer(html):
        text(token.start())
        end = token.end()
        name = (token["name"] or "").lower()
        if not name:
            continue
        if name in INLINE:
            if name == "a":
                links = 0 if token["close"] else 1
            elif name == "br":
                parts.append(" ")
            continue
        finish()
        links = 0
        if token["close"]:
            depth = next((n for n in range(len(stack) - 1, 0, -1) if stack[n].name == name), 0)
            if depth:
                del stack[depth:]
        elif name not in _VOID and not token["attributes"].endswith("/"):
            above = stack[-1]
            if name == "body":
                above = stack[0]
            if name == "p" and above.name == "p":
                stack.pop()
                above = stack[-1]
            article = above.article or name in _ARTICLE
            article_seen |= article
            furniture = above.furniture or name in _FURNITURE or (name == "header" and not above.article)
            furniture = furniture or bool(_HIDDEN.search(token["attributes"]))
            names = " ".join("".join(m) for m in _NAME.findall(token["attributes"])) if name not in ("html", "body", "article", "main") else ""
            stack.append(_Element(name, article, furniture, above.named or bool(names and _FURNITURE_NAME.search(names))))
    text(len(html))
    finish()
    return blocks, article_seen


@cache
def _tree() -> Tree:
    rows = np.array([line.split() for line in LABELLED_BLOCKS.strip().split("\n")[1:]], float)
    none = np.zeros(rows.shape[1] - 1)
    return fit_tree(rows[:, :-1], rows[:, -1], np.ones(len(rows)), depth=8, least=1, signs=none, penalty=1e-6)


def main_text(html: str) -> str:
    """The page's main blocks, one a line."""
    blocks, article = text_blocks(html)
    if not blocks:
        return ""
    own = np.array([(b.words, b.link_share) for b in blocks])
    around = np.vstack(([0, 0], own, [0, 0]))
    place = np.array([(b.article if article else 0.5, b.furniture, b.named) for b in blocks], float)
    chosen = _tree().predict(np.hstack((place, own, around[:-2], around[2:]))) > 0.5
    return "\n".join(block.text for block, main in zip(blocks, chosen, strict=True) if main)


@F.arrow_udf(StringType())
def page_text(pages: pa.Array) -> pa.Array:
    return pa.array((main_text(page.as_py() or "") for page in pages), pa.string())


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add `text`, the main text of each page; an existing column of that name is replaced."""
    return pages.withColumn("text", page_text(F.col(html)))


def main_text_report(pages: DataFrame) -> DataFrame:
    """Per page: its main text and that text's length in characters."""
    return extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
