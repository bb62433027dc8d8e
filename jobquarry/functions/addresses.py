"""Search URLs, job links and archive keys for crawled pages."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobquarry.functions.dates import file_stamp, hour_folder, parse_file_stamp
from jobquarry.functions.strings import replace
from jobquarry.settings import DEFAULTS, Settings

# The job board's advanced search by role and location: jobs from the last day within 25 miles,
# newest first, up to 1,000 per page.
_SEARCH_URL_TEMPLATE = (
    "/jobs?as_and=%s&as_phr=&as_any=&as_not=&as_ttl=&as_cmp=&jt=all&st=&salary="
    "&radius=25&filter=0&l=%s&fromage=1&limit=1000&sort=date&psf=advsrch"
)

# The archive's root directory and file name prefixes.
_ARCHIVE_ROOT = "html"
_SEARCH_FILE = "search-posting"
_DETAIL_FILE = "job-posting"

ARCHIVE_KEY_PATTERN = (
    rf"^{_ARCHIVE_ROOT}/\d{{4}}/\d\d/\d\d/\d\d/([^/]*)/([^/]*)/(?:([^/]*)/)?"
    r"([^/]*)(\d{4}(?:-\d\d){5})\.html\z"
)


def search_url(role: Column, location: Column, base_url: str) -> Column:
    """Build the search URL for a role and location, both of which use ``_`` for spaces."""
    encoded_location = replace(replace(location, "_", "+"), ",", "%2C")
    return absolute_url(
        F.format_string(
            _SEARCH_URL_TEMPLATE, replace(role, "_", "+"), encoded_location
        ),
        base_url,
    )


def absolute_url(link: Column, base_url: str) -> Column:
    """Convert a site-relative link to an absolute URL."""
    return F.concat(F.lit(base_url), link)


def title_link(title: Column, link: Column, base_url: str) -> Column:
    """Return a Markdown link to a job, or null if the link is null."""
    return F.concat(
        F.lit("["), title, F.lit("]("), absolute_url(link, base_url), F.lit(")")
    )


def archive_key(
    kind: Column,
    role: Column,
    location: Column,
    url: Column,
    fetched_at: Column,
    settings: Settings = DEFAULTS,
) -> Column:
    """Build a page's archive key from its fetch hour, role, location and (detail pages only) link.

    For example ``html/2024/01/30/06/datascience/velawa/search-posting2024-01-30-06-05-09.html``.
    """
    link_start = F.when(
        url.startswith(settings.base_url), len(settings.base_url) + 1
    ).otherwise(1)
    link_folder = replace(F.substr(url, link_start, F.lit(settings.link_len)), "/", "-")
    stem = F.when(kind == "search", _SEARCH_FILE).otherwise(
        F.concat(link_folder, F.lit(f"/{_DETAIL_FILE}"))
    )
    return F.concat_ws(
        "/",
        F.lit(_ARCHIVE_ROOT),
        hour_folder(fetched_at),
        F.lower(F.translate(role, "_+", "")),
        F.lower(F.translate(location, "_+,", "")),
        F.concat(stem, file_stamp(fetched_at), F.lit(".html")),
    )


def parse_archive_key(key: Column) -> dict[str, Column]:
    """Extract page metadata from a key that matches ``ARCHIVE_KEY_PATTERN``."""
    role, location, link_folder, stem, timestamp = (
        F.regexp_extract(key, ARCHIVE_KEY_PATTERN, group) for group in range(1, 6)
    )
    is_search = stem.startswith(_SEARCH_FILE)
    return {
        "kind": F.when(is_search, "search").otherwise("detail"),
        "role": role,
        "location": location,
        "link_folder": F.when(~is_search, link_folder),
        "fetched_at": parse_file_stamp(timestamp),
    }
