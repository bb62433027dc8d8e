"""Parses HTML into a tree of visible elements, inferring omitted optional tags."""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape
from html.parser import HTMLParser
from typing import NamedTuple

from jobquarry.llm.html_styles import Stylesheet

# Element categories of the HTML standard.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_RENDERED_TAGS = set(
    "audio canvas datalist defs desc iframe noembed noframes noscript rp script style template "
    "title video".split()
)
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
LIST_TAGS = {"ul", "ol", "menu"}
CELL_TAGS = {"td", "th"}
ROW_GROUP_TAGS = {"thead", "tbody", "tfoot"}
PARAGRAPH_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | {"blockquote", "dl", "figure", "hr", "p", "pre", "table", "xmp"}
)
BLOCK_TAGS = PARAGRAPH_TAGS | set(
    "address article aside caption center dd details dialog div dt fieldset figcaption footer form "
    "header hgroup legend li main nav section summary".split()
)

# Elements whose content is parsed as text. Character references are decoded only in escapable text.
_RAW_TEXT_TAGS = ("script", "style", "iframe", "noembed", "noframes", "xmp")
_ESCAPABLE_TEXT_TAGS = ("textarea", "title")

_PREFORMATTED_TAGS = {"pre", "textarea", "xmp"}
_TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | {"tr", "caption", "colgroup"}
_SCOPE_TAGS = {"table", "td", "th", "caption", "template", "button", "object"}

# Start tag -> (open tags it implicitly closes, scope boundary tags that stop the search).
_IMPLIED_ENDS = {
    "li": ({"li"}, LIST_TAGS | _SCOPE_TAGS),
    "dt": ({"dt", "dd"}, {"dl"} | _SCOPE_TAGS),
    "dd": ({"dt", "dd"}, {"dl"} | _SCOPE_TAGS),
    "a": ({"a"}, {"block"}),
    "rt": ({"rt", "rp"}, {"ruby"}),
    "rp": ({"rt", "rp"}, {"ruby"}),
    "option": ({"option"}, {"select"}),
    "optgroup": ({"option", "optgroup"}, {"select"}),
    **dict.fromkeys(CELL_TAGS, (CELL_TAGS | {"caption", "colgroup"}, {"table"})),
    "tr": (_TABLE_PART_TAGS - ROW_GROUP_TAGS, {"table"}),
    **dict.fromkeys(ROW_GROUP_TAGS, (_TABLE_PART_TAGS, {"table"})),
}

# Numeric character references far beyond the Unicode range, which may exceed int()'s digit limit.
_HUGE_REFERENCE = re.compile(r"&#[0-9]{100,};?")


class Element(NamedTuple):
    """An element in the parsed tree.

    ``shows_text`` and ``white_space`` are inherited, like CSS visibility and white-space.
    """

    tag: str
    attributes: dict[str, str | None]
    children: list[Element | str]
    is_block: bool = False
    shows_text: bool = True
    white_space: str = "normal"


def parse_html(html: str) -> Element:
    """Return the root of the visible element tree. Accepts any string and drops truncated tags."""
    builder = _TreeBuilder(Stylesheet(html))
    html = _HUGE_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", html).replace("\r\n", "\n")
    markup, bracket, tail = html.rpartition(">")
    builder.feed(markup + bracket + re.split("<[A-Za-z/!?]", tail, maxsplit=1)[0])
    if builder.cdata_elem:
        builder.handle_data(builder.rawdata)
    elif not re.match("<[A-Za-z/!?]", builder.rawdata):
        builder.close()
    return builder.stack[0]


class _TreeBuilder(HTMLParser):
    """Builds the visible element tree using a stack of open elements.

    ``depths`` maps each tag, selector step id and the "block" key to its open stack depths.
    ``html`` and ``body`` are never closed or hidden, since pages only hide them while loading.
    """

    CDATA_CONTENT_ELEMENTS = _RAW_TEXT_TAGS
    RCDATA_CONTENT_ELEMENTS = ()

    def __init__(self, styles: Stylesheet) -> None:
        super().__init__()
        self.styles = styles
        self.stack = [Element("body", {}, [])]
        self.names: list[list[str | int]] = [[]]
        self.depths: dict[str | int, list[int]] = defaultdict(list)
        for tag in ("html", "body"):
            self._open_root(tag, {})

    def feed(self, data: str) -> None:
        """Parse ``data``, treating the content of an unclosed title or textarea as markup.

        Otherwise the unclosed element would consume the rest of the page.
        """
        closed_tags = (tag for tag in _ESCAPABLE_TEXT_TAGS if _is_closed(tag, data))
        self.CDATA_CONTENT_ELEMENTS = (*_RAW_TEXT_TAGS, *closed_tags)
        super().feed(data)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in ("html", "body"):
            self._open_root(tag, dict(reversed(attrs)))
        if tag in ("html", "head", "body") or (
            tag in _TABLE_PART_TAGS and not self.depths["table"]
        ):
            return
        if tag in BLOCK_TAGS:
            self._end({"p"}, _SCOPE_TAGS)
        if tag in _IMPLIED_ENDS:
            while self._end(*_IMPLIED_ENDS[tag]):
                pass
        if tag in HEADING_TAGS and self.stack[-1].tag in HEADING_TAGS:
            self._pop_to(len(self.stack) - 1)
        if tag in CELL_TAGS and self._nearest({"tr"}) < self._nearest({"table"}):
            self._open("tr", {})
        self._open(tag, dict(reversed(attrs)))

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS and (
            tag in NON_RENDERED_TAGS or self._nearest({"svg", "math"})
        ):
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag == self.stack[-1].tag and len(self.stack) > 1:
            self._pop_to(len(self.stack) - 1)
        elif tag == "br":
            self._open("br", {})
        elif tag == "table" or tag in NON_RENDERED_TAGS:
            self._end({tag}, set())
        elif tag in _TABLE_PART_TAGS:
            self._end({tag}, {"table"})
        elif tag not in BLOCK_TAGS and tag not in _SCOPE_TAGS:
            self._end({tag}, {"block"})
        elif (
            not self._end(
                HEADING_TAGS if tag in HEADING_TAGS else {tag}, _SCOPE_TAGS - {tag}
            )
            and tag == "p"
        ):
            self.stack[-1].children.append(Element("p", {}, [], is_block=True))

    def handle_data(self, data: str) -> None:
        if self.stack[-1].shows_text:
            is_escaped = self.cdata_elem in _ESCAPABLE_TEXT_TAGS
            self.stack[-1].children.append(unescape(data) if is_escaped else data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat ``<![`` as the start of a comment, as browsers do; the base class would raise."""
        return self.parse_bogus_comment(i, report)

    def _open_root(self, tag: str, attributes: dict[str, str | None]) -> None:
        for step_id in self.styles.of(tag, attributes, self._is_open)[1]:
            self.depths[step_id].insert(0, 0)

    def _is_open(self, step_id: int, parent_only: bool) -> bool:
        depths = self.depths[step_id]
        return bool(depths) and (not parent_only or depths[-1] == len(self.stack) - 1)

    def _open(self, tag: str, attributes: dict[str, str | None]) -> None:
        parent = self.stack[-1]
        style, matched_steps = self.styles.of(tag, attributes, self._is_open)
        display = style.get("display")
        visibility = style.get("visibility", "inherit")
        white_space = style.get(
            "white-space", "pre" if tag in _PREFORMATTED_TAGS else "inherit"
        )
        element = Element(
            tag,
            attributes,
            [],
            (
                not display.startswith(("inline", "contents"))
                if display
                else tag in BLOCK_TAGS
            ),
            parent.shows_text if visibility == "inherit" else visibility == "visible",
            parent.white_space if white_space == "inherit" else white_space,
        )
        is_collapsed = (
            parent.tag == "details"
            and "open" not in parent.attributes
            and tag != "summary"
        )
        is_closed_dialog = tag == "dialog" and "open" not in attributes
        is_hidden = (
            tag in NON_RENDERED_TAGS or "hidden" in attributes or display == "none"
        )
        if tag == "details" and "open" not in attributes:
            element = element._replace(shows_text=False)
        elif tag == "summary" and len(self.stack) > 1 and parent.tag == "details":
            element = element._replace(shows_text=self.stack[-2].shows_text)
        if not (is_hidden or is_collapsed or is_closed_dialog):
            parent.children.append(element)
        if tag not in VOID_TAGS:
            self.names.append([*_stack_keys(tag), *matched_steps])
            for key in self.names[-1]:
                self.depths[key].append(len(self.stack))
            self.stack.append(element)

    def _nearest(self, tags: set[str]) -> int:
        return max(
            [depths[-1] for tag in tags if (depths := self.depths[tag])], default=0
        )

    def _end(self, tags: set[str], boundary_tags: set[str]) -> bool:
        """Close the innermost open element in ``tags`` along with its descendants.

        Returns False if none is open or if one of ``boundary_tags`` is open inside it.
        """
        depth = self._nearest(tags)
        if depth == 0 or depth < self._nearest(boundary_tags):
            return False
        self._pop_to(depth)
        return True

    def _pop_to(self, depth: int) -> None:
        while len(self.stack) > depth:
            self.stack.pop()
            for key in self.names.pop():
                self.depths[key].pop()


def _is_closed(tag: str, html: str) -> bool:
    return re.findall(rf"<(/(?={tag}\s*>)|){tag}[\s/>]", html, re.IGNORECASE)[-1:] == [
        "/"
    ]


def _stack_keys(tag: str) -> tuple[str, ...]:
    return (tag, "block") if tag in BLOCK_TAGS or tag in CELL_TAGS else (tag,)
