"""Extract a page's main content as text blocks, with boilerplate removed.

Assigning text to elements requires handling arbitrary nesting and optional end tags. Regexes
cannot do that, so this module runs Python's HTML tokenizer on Arrow batches in a pandas UDF.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from html.parser import HTMLParser
from itertools import groupby
from typing import NamedTuple

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Serialize the parser with each task so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Non-content tags, boilerplate tags, and keywords in a class, id or role that mark other
# elements as likely boilerplate.
_NON_CONTENT_TAGS = set(
    "title script style noscript template svg select button dialog".split()
)
_BOILERPLATE_TAGS = {"nav", "header", "footer", "aside"}
_BOILERPLATE_KEYWORDS = set(
    "notice alert banner cookie cookies consent menu nav navbar navigation breadcrumb breadcrumbs "
    "sidebar header footer contentinfo share social related advert ad ads".split()
)

# A keyword match counts only if the element also meets the length or link density threshold.
MAX_BOILERPLATE_CHARS = 300
MIN_LINK_DENSITY = 0.3

# Tags that start a new text block. Headings and list items form a description's outline.
_OUTLINE_TAGS = set("h1 h2 h3 h4 h5 h6 li dt dd".split())
_BLOCK_TAGS = (
    _OUTLINE_TAGS
    | _BOILERPLATE_TAGS
    | set(
        "p div section article main ul ol dl table tr td th hr pre blockquote body".split()
    )
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)

# Start tags that implicitly close the innermost open block. Any block tag closes a paragraph.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}


def extract_text_blocks(html: Column) -> Column:
    """Return a page's non-boilerplate text blocks as ``array<struct<text, in_outline>>``.

    An element holding most of the page's text is never boilerplate, whatever its tag or attributes.
    """

    @F.pandas_udf("array<struct<text: string, in_outline: boolean>>")
    def parse(pages: pd.Series) -> pd.Series:
        return pages.map(
            lambda page: _TextBlockParser(page).blocks(), na_action="ignore"
        )

    return parse(html)


class _OpenElement(NamedTuple):
    """An open element and a snapshot of the parser's counters at its start tag."""

    tag: str
    has_frame_name: bool
    first_piece: int
    chars_before: int
    link_chars_before: int


class _TextBlockParser(HTMLParser):
    def __init__(self, html: str) -> None:
        super().__init__()
        self.stack: list[_OpenElement] = []
        self.open_blocks: list[str] = []
        self.n_open: Counter[str] = Counter()
        self.pieces: list[tuple[int, bool, str]] = []
        self.frames: list[tuple[int, int, int]] = []
        self.block = self.chars = self.link_chars = 0
        # The tokenizer would raise on unknown marked sections and on overlong numeric entities.
        self.feed(re.sub("&#[0-9]{100,}", "&#0", html.replace("<![", "<!")))
        if not self.rawdata.startswith("<"):
            self.close()
        while self.stack:
            self._pop()

    def blocks(self) -> list[dict]:
        content_pieces, cursor = [], 0
        for start, end, chars in sorted(self.frames):
            if 2 * chars <= self.chars:
                content_pieces += self.pieces[cursor:start]
                cursor = max(cursor, end)
        text_blocks = []
        for (_, in_outline), block_pieces in groupby(
            content_pieces + self.pieces[cursor:], lambda piece: piece[:2]
        ):
            if words := "".join(piece[2] for piece in block_pieces).split():
                text_blocks.append({"text": " ".join(words), "in_outline": in_outline})
        return text_blocks

    def handle_starttag(self, tag: str, attrs: list) -> None:
        while self.open_blocks and tag in _IMPLICITLY_CLOSED_BY.get(
            self.open_blocks[-1], ()
        ):
            self.handle_endtag(self.open_blocks[-1])
        self.block += tag in _BLOCK_TAGS or tag == "br"
        if tag not in _VOID_TAGS:
            attr_text = " ".join(
                value or "" for key, value in attrs if key in ("class", "id", "role")
            )
            words = map(
                str.lower, re.findall("[A-Z]+(?![a-z])|[A-Z]?[a-z]+", attr_text)
            )
            has_keyword = not _BOILERPLATE_KEYWORDS.isdisjoint(words)
            self.stack.append(
                _OpenElement(
                    tag, has_keyword, len(self.pieces), self.chars, self.link_chars
                )
            )
            self.open_blocks += [tag] * (tag in _BLOCK_TAGS)
            self.n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self.n_open[tag]:
            while self._pop() != tag:
                pass

    def handle_data(self, data: str) -> None:
        in_outline = bool(self.open_blocks) and self.open_blocks[-1] in _OUTLINE_TAGS
        self.pieces.append((self.block, in_outline, data))
        self.chars += len(data.strip())
        self.link_chars += len(data.strip()) * bool(self.n_open["a"])

    def _pop(self) -> str:
        tag, has_keyword, first_piece, chars_before, link_chars_before = (
            self.stack.pop()
        )
        chars = self.chars - chars_before
        link_chars = self.link_chars - link_chars_before
        is_likely_boilerplate = (
            chars <= MAX_BOILERPLATE_CHARS or link_chars >= MIN_LINK_DENSITY * chars
        )
        if tag in _NON_CONTENT_TAGS:
            self.frames.append((first_piece, len(self.pieces), 0))
        elif tag in _BOILERPLATE_TAGS or (has_keyword and is_likely_boilerplate):
            self.frames.append((first_piece, len(self.pieces), chars))
        if tag in _BLOCK_TAGS:
            self.open_blocks.pop()
            self.block += 1
        self.n_open[tag] -= 1
        return tag
