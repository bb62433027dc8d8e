"""Parse and format crawl dates and timestamps.

Timestamps have no time zone. They are formatted by casting to string, because ``date_format`` uses
the session time zone and would shift a timestamp that falls in a daylight-saving gap.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_PARTITION_COLUMNS = ("year", "month", "day", "hour")

_ISO_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_day(text: Column) -> Column:
    """Parse a strict YYYY-MM-DD string, returning null if it is malformed or not a valid date."""
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def day_stamp(time: Column) -> Column:
    """Format a timestamp as ``2024-01-30``, the date format stored in sightings."""
    return time.cast("date").cast("string")


def file_stamp(time: Column) -> Column:
    """Format a timestamp as ``2024-01-30-06-05-09`` for use in file names."""
    return F.translate(F.substring(time.cast("string"), 1, 19), " :", "--")


def parse_file_stamp(text: Column) -> Column:
    """Parse the output of :func:`file_stamp`, returning null for an invalid timestamp."""
    iso_text = F.regexp_replace(text, r"-(\d\d)-(\d\d)-(\d\d)$", " $1:$2:$3")
    return iso_text.try_cast("timestamp_ntz")


def hour_partition_values(time: Column) -> dict[str, Column]:
    """Return the zero-padded year, month, day and hour partition values of a timestamp."""
    parts = F.split(time.cast("string"), "[- :]")
    return {name: parts[i] for i, name in enumerate(HOUR_PARTITION_COLUMNS)}


def hour_folder(time: Column) -> Column:
    """Format a timestamp as an hourly directory path, such as ``2024/01/30/06``."""
    return F.translate(F.substring(time.cast("string"), 1, 13), "- ", "//")
