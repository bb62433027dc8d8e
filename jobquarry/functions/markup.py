"""Extract text, links and attributes from raw HTML.

The regexes scan a page once without backtracking, so truncated or malicious markup costs no more
than a well-formed page of the same size. Unterminated markup extends to the end of the page.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobquarry.functions.entities import decode_entities
from jobquarry.functions.strings import flatten_whitespace

TAG_NAME_END = r"(?![^\s/>])"

ATTRIBUTE_VALUE_PATTERN = r"""(?:"[^"]*+"?+|'[^']*+'?+|[^\s>]*+)"""

# The rest of a tag, up to the first ">" outside a quoted value.
TAG_REST = rf"[^>=]*+(?:=\s*+{ATTRIBUTE_VALUE_PATTERN}[^>=]*+)*+"


def _raw_text_element_pattern(tag: str) -> str:
    end_tag = f"/{tag}{TAG_NAME_END}"
    return rf"{tag}{TAG_NAME_END}{TAG_REST}[^<]*+(?:<(?!{end_tag})[^<]*+)*+[^>]*+>?+"


# Matches a comment, script or style element after its "<". Markup inside these is ignored.
HIDDEN_CONTENT_PATTERN = rf"(?>!--.*?(?:-->|\z)|{_raw_text_element_pattern('script')}|{_raw_text_element_pattern('style')})"

# Matches any other tag, including the doctype, after its "<".
TAG_PATTERN = rf"[a-z/!?]{TAG_REST}>?+"

_ANCHOR_PATTERN = rf"a{TAG_NAME_END}"
_NEXT_ANCHOR_PATTERN = rf"(?is)\G[^<]*+(?:<(?!{_ANCHOR_PATTERN})(?:{HIDDEN_CONTENT_PATTERN}|{TAG_PATTERN})?+[^<]*+)*+<a({TAG_REST})>"


def html_to_text(html: Column) -> Column:
    """Extract a page's visible text as one line, adding no separator between adjacent elements."""
    text = F.regexp_replace(
        html, rf"(?is)<(?:{HIDDEN_CONTENT_PATTERN}|{TAG_PATTERN})", ""
    )
    return flatten_whitespace(decode_entities(text))


def extract_anchor_tags(html: Column) -> Column:
    """Return the attribute text of every complete ``<a>`` start tag, in document order."""
    return F.regexp_extract_all(html, F.lit(_NEXT_ANCHOR_PATTERN), 1)


def extract_raw_attribute(attributes: Column, name: str) -> Column:
    """Return an attribute's raw value without quotes: null if absent, '' if it has no value."""
    name_pattern = rf"{name}(?![^\s/=])"
    other_attr_pattern = (
        rf"(?!{name_pattern})[^\s/][^\s/=]*+(?:\s*+=\s*+{ATTRIBUTE_VALUE_PATTERN})?+"
    )
    value_pattern = r"""\s*+=\s*+["']?+((?<=")[^"]*+|(?<=')[^']*+|\S*+)"""
    pattern = rf"(?i)^[\s/]*+(?:{other_attr_pattern}[\s/]*+)*+{name_pattern}(?:{value_pattern})?"
    return F.get(F.regexp_extract_all(attributes, F.lit(pattern), 1), 0)
