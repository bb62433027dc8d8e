"""Parse the job board's search result cards. Update this module when the board's markup changes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobquarry.functions.arrays import let
from jobquarry.functions.entities import decode_entities
from jobquarry.functions.strings import strip

# Job board markup: the attribute that marks a job link, and the company and location tags.
JOB_ATTRIBUTE = "data-tn-element"
JOB_MARKER = "jobTitle"
_COMPANY_TAG = '<span class="company"'
_LOCATION_TAGS = ('<span itemprop="addressLocality">', '<span class="location">')

_CARD_START = f'{JOB_ATTRIBUTE}="{JOB_MARKER}"'
_LOCATION_TAG = "(?=<)(?:" + "|".join(_LOCATION_TAGS) + ")"
_NEXT_CARD_PATTERN = rf"(?s)\G(?>.*?{_CARD_START})((?>.*?{_LOCATION_TAG})[^<]*+)(?=<)"
_COMPANY_PATTERN = rf"(?s)^(?>.*?{_COMPANY_TAG})[^>]*+>(.*?)</span>"


def card_markup(html: Column) -> Column:
    """Extract each card's markup from a search page, from its job marker through its location."""
    return F.regexp_extract_all(html, F.lit(_NEXT_CARD_PATTERN), 1)


def extract_card_title(card: Column) -> Column:
    """Return the link text if the marker is the last attribute, else the ``title`` attribute."""
    link_text = F.substr(F.substring_index(card, "</a>", 1), F.lit(2))
    title_attr = F.regexp_extract(card, r'title="([^"]*+)"(?=[^<]*+<)', 1)
    use_link_text = card.startswith(">") & card.contains("</a>")
    return _strip_tags(F.when(use_link_text, link_text).otherwise(title_attr))


def extract_card_company(card: Column) -> Column:
    """Return the text of the card's first company span, or '' if there is none."""
    return _strip_tags(F.regexp_extract(card, _COMPANY_PATTERN, 1))


def extract_card_location(card: Column) -> Column:
    """Return the raw location text that follows the card's last tag."""
    return F.regexp_extract(F.substring_index(card, "<", -1), "(?s)>(.*)", 1)


def card_fields(card: Column) -> Column:
    """Return entity-decoded ``struct<title, company, location>``; a blank title or company is null."""
    raw_fields = F.array(
        extract_card_title(card),
        extract_card_company(card),
        extract_card_location(card),
    )
    return let(
        F.transform(raw_fields, lambda text: decode_entities(text)),
        lambda decoded: F.struct(
            _clean_name(decoded[0]).alias("title"),
            _clean_name(decoded[1]).alias("company"),
            decoded[2].alias("location"),
        ),
    )


def _strip_tags(markup: Column) -> Column:
    return F.regexp_replace(markup, r"\G([^<]*+)<[^>]*+>", "$1")


def _clean_name(text: Column) -> Column:
    stripped = strip(text)
    return F.when(stripped != "", stripped)
