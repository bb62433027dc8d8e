"""Resolves the CSS properties that affect text output: ``display``, ``visibility``, ``white-space``.

Rules are read from the page's ``<style>`` elements. Tag, class and id selectors with descendant or
child combinators are matched exactly. Other selectors and ``@media`` rules depend on the client,
so they can reveal an element but never hide one. This errs on the side of keeping text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

_COMMENT_OR_RAW_TEXT = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(style|script|noscript|template|textarea)(?=[\s>])([^>]*)>?(.*?)(?:</\1|\Z)",
    re.DOTALL | re.IGNORECASE,
)
_OTHER_MEDIA = re.compile(
    r"""\smedia\s*=(?!\s*["']?(?:all|screen)["']?(?:\s+\w+=|\s*\Z))""", re.I
)
_COMMENT_OR_STRING = re.compile(r"""/\*.*?(?:\*/|\Z)|"[^"\n]*"|'[^'\n]*'""", re.DOTALL)
_DECLARATION = re.compile(
    r"(?:^|;)\s*(display|visibility|white-space)\s*:\s*([a-z-]+)\s*(!\s*important)?"
)
_PLAIN_SELECTOR = re.compile(r"[\w\s.#*>-]+")
_SELECTOR_CONDITION = re.compile(r"\[[^\[\]]*\]|\([^()]*\)|:[\w-]+")
_PSEUDO_ELEMENT = re.compile(r"::|:before|:after")
_COMPOUND_SELECTOR = re.compile(r"(>\s*)?([^\s>+~]+)")
_SIMPLE_SELECTOR = re.compile(r"[.#]?[\w-]+")

_HIDDEN_VALUES = ("none", "hidden", "collapse")

# Sentinel for conditional rules: overrides lower-priority declarations and leaves the value unset.
_REVERT = "revert"


class _SelectorStep(NamedTuple):
    """A compound selector that matches elements with all of ``names``.

    If ``after`` is set, an ancestor (the parent if ``is_child``) must have matched that step.
    """

    names: frozenset[str]
    after: int | None
    is_child: bool


class _Declaration(NamedTuple):
    """A CSS declaration that sorts in cascade order, highest priority last."""

    is_important: bool
    is_inline: bool
    specificity: tuple[int, ...]
    position: tuple[int, int]
    name: str
    value: str


class Stylesheet:
    """A page's CSS rules, compiled to numbered selector steps and indexed by tag, class or id."""

    def __init__(self, html: str) -> None:
        self._steps: dict[_SelectorStep, int] = {}
        self._by_name: dict[str, list[tuple[_SelectorStep, int]]] = defaultdict(list)
        self._declared: dict[int, list[_Declaration]] = defaultdict(list)
        for rule_index, (selectors, block, is_conditional) in enumerate(
            _iter_css_rules(html)
        ):
            if declarations := _parse_declarations(block, rule_index):
                for selector in re.sub(r"\([^()]*\)", "()", selectors).split(","):
                    self._add(selector, declarations, is_conditional)

    def of(
        self,
        tag: str,
        attributes: Mapping[str, str | None],
        is_open: Callable[[int, bool], bool],
    ) -> tuple[dict[str, str], list[int]]:
        """Return an element's cascaded style and the ids of the selector steps it matches.

        ``is_open(step_id, is_child)`` reports whether an ancestor (the parent if ``is_child``)
        matched the given step.
        """
        matched_steps, inline_style = [], attributes.get("style")
        if self._steps:
            classes = (f".{name}" for name in (attributes.get("class") or "").split())
            names = {"*", tag, f"#{attributes.get('id') or ''}", *classes}
            matched_steps = [
                step_id
                for name in names
                for step, step_id in self._by_name.get(name, ())
                if step.names <= names and (step.after is None or is_open(*step[1:]))
            ]
        declarations = [
            decl for step_id in matched_steps for decl in self._declared[step_id]
        ]
        if inline_style:
            declarations += [
                decl._replace(is_inline=True)
                for decl in _parse_declarations(inline_style, 0)
            ]
        style = {decl.name: decl.value for decl in sorted(declarations)}
        return {
            name: value for name, value in style.items() if value != _REVERT
        }, matched_steps

    def _add(
        self, selector: str, declarations: list[_Declaration], is_conditional: bool
    ) -> None:
        compounds = _COMPOUND_SELECTOR.findall(_SELECTOR_CONDITION.sub("*", selector))
        names = _SIMPLE_SELECTOR.findall(
            _SELECTOR_CONDITION.sub(".condition", selector)
        )
        n_ids, n_classes = (sum(name[0] == prefix for name in names) for prefix in "#.")
        if is_conditional or not _PLAIN_SELECTOR.fullmatch(selector):
            declarations = [
                decl._replace(value=_REVERT)
                for decl in declarations
                if _makes_visible(decl)
            ]
        if "+" in selector or "~" in selector:
            compounds = compounds[-1:]
        if not (compounds and declarations) or _PSEUDO_ELEMENT.search(selector):
            return
        last_step_id = None
        for child_combinator, compound in compounds:
            required_names = (
                name if name[0] in ".#" else name.lower()
                for name in _SIMPLE_SELECTOR.findall(compound)
            )
            step = _SelectorStep(
                frozenset(required_names), last_step_id, bool(child_combinator)
            )
            if step not in self._steps:
                self._by_name[min(step.names, default="*")].append(
                    (step, len(self._steps))
                )
            last_step_id = self._steps.setdefault(step, len(self._steps))
        specificity = (n_ids, n_classes, len(names))
        self._declared[last_step_id] += [
            decl._replace(specificity=specificity) for decl in declarations
        ]


def _makes_visible(declaration: _Declaration) -> bool:
    return declaration.name != "white-space" and declaration.value not in _HIDDEN_VALUES


def _parse_declarations(block: str, rule_index: int) -> list[_Declaration]:
    return [
        _Declaration(bool(important), False, (), (rule_index, i), name, value)
        for i, (name, value, important) in enumerate(
            _DECLARATION.findall(block.lower())
        )
    ]


def _iter_css_rules(html: str) -> Iterator[tuple[str, str, bool]]:
    """Yield ``(selectors, declaration_block, is_conditional)`` for each CSS rule in the page."""
    for tag, attributes, css in _COMMENT_OR_RAW_TEXT.findall(html):
        if tag.lower() != "style":
            continue
        is_for_other_media = bool(_OTHER_MEDIA.search(attributes))
        preludes = []
        parts = re.split("([{}])", _COMMENT_OR_STRING.sub("", css))
        for text, brace in zip(parts[::2], parts[1::2]):
            if brace == "{":
                preludes.append(text.rpartition(";")[2].strip())
            elif preludes and not (selectors := preludes.pop()).startswith("@"):
                yield selectors, text, is_for_other_media or bool(preludes)
