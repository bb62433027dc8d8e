"""Decode and encode HTML entities with native Spark expressions that run in the JVM."""

from html.entities import html5, name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobquarry.functions.arrays import typed_lit, let
from jobquarry.functions.strings import replace

# Spark map lookups are linear scans, so put the common HTML 4 entities first.
_NAMED_ENTITIES = {
    name[:-1]: html5[name]
    for name in sorted(html5, key=lambda name: name[:-1] not in name2codepoint)
    if name.endswith(";")
}

# Legacy entities, such as "&copy", that browsers also accept without a semicolon.
_LEGACY_ENTITIES = {
    name: text for name, text in html5.items() if not name.endswith(";")
}
_LEGACY_ENTITY_PATTERN = (
    "^(?=[A-Za-z]{2})(?:"
    + "|".join(sorted(_LEGACY_ENTITIES, key=len, reverse=True))
    + ")"
)

_NAMED_ENTITY_PATTERN = r"^[A-Za-z][A-Za-z0-9]{1,31};"
_NUMERIC_ENTITY_PATTERN = r"^#(?:[0-9]+|[xX][0-9a-fA-F]+);?"
_REPLACEMENT_CHARACTER = "\N{REPLACEMENT CHARACTER}"

# HTML interprets numeric entities 128 to 159 as Windows-1252 rather than as control characters.
_WINDOWS_1252 = {
    chr(code): bytes([code]).decode("cp1252", errors="ignore") or chr(code)
    for code in range(128, 160)
}

# Characters that must be escaped in HTML; "&" must be replaced first.
_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;"}


def decode_entities(text: Column, in_attribute: bool = False) -> Column:
    """Decode named and numeric entities in a single pass, following the HTML5 rules.

    In an attribute value, a named entity without a semicolon is left as is if a letter, digit or
    ``=`` follows, which preserves query strings such as ``?a=1&copy=2``.
    """
    legacy_pattern = _LEGACY_ENTITY_PATTERN + (
        "(?![=a-zA-Z0-9])" if in_attribute else ""
    )

    def decode(segment: Column, index: Column) -> Column:
        decoded = F.when(
            segment.startswith("#"), _decode_numeric_entity(segment)
        ).otherwise(
            F.coalesce(
                _decode_named_entity(segment),
                _decode_legacy_entity(segment, legacy_pattern),
            )
        )
        unchanged = F.concat(F.lit("&"), segment)
        return F.when(index == 0, segment).otherwise(F.coalesce(decoded, unchanged))

    return F.array_join(F.transform(F.split(text, "&"), decode), "")


def escape_html(text: Column) -> Column:
    """Escape text for use in an element or a double-quoted attribute; null becomes ''."""
    escaped = F.coalesce(text, F.lit(""))
    for character, entity in _ESCAPES.items():
        escaped = replace(escaped, character, entity)
    return escaped


# These helpers take the text after an "&" and return null unless it starts with their entity type.


def _decode_named_entity(segment: Column) -> Column:
    name = F.substring_index(segment, ";", 1)
    character = F.try_element_at(
        typed_lit(_NAMED_ENTITIES, "map<string, string>"), name
    )
    return F.when(
        segment.rlike(_NAMED_ENTITY_PATTERN),
        F.concat(character, F.substr(segment, F.length(name) + 2)),
    )


def _decode_legacy_entity(segment: Column, pattern: str) -> Column:
    name = F.regexp_extract(segment, pattern, 0)
    character = F.try_element_at(
        typed_lit(_LEGACY_ENTITIES, "map<string, string>"), name
    )
    return F.when(
        name != "", F.concat(character, F.substr(segment, F.length(name) + 1))
    )


def _decode_numeric_entity(segment: Column) -> Column:
    entity = F.regexp_extract(segment, _NUMERIC_ENTITY_PATTERN, 0)
    # Read at most eight significant digits to avoid overflow; eight is already out of range.
    decimal = F.regexp_extract(segment, r"^#0*([0-9]{1,8})", 1)
    hexadecimal = F.regexp_extract(segment, r"^#[xX]0*([0-9a-fA-F]{1,8})", 1)
    code = F.coalesce(
        decimal.try_cast("long"), F.conv(hexadecimal, 16, 10).cast("long")
    )
    return F.concat(
        let(code, _decode_code_point), F.substr(segment, F.length(entity) + 1)
    )


def _decode_code_point(code: Column) -> Column:
    is_invalid = (code == 0) | (code > 0x10FFFF) | code.between(0xD800, 0xDFFF)
    utf32 = F.unhex(F.concat(F.lit("0000FEFF"), F.lpad(F.hex(code), 8, "0")))
    character = F.translate(
        F.decode(utf32, "UTF-32"),
        "".join(_WINDOWS_1252),
        "".join(_WINDOWS_1252.values()),
    )
    return F.when(is_invalid, _REPLACEMENT_CHARACTER).otherwise(character)
