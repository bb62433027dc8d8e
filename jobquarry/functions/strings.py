"""Whitespace handling."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's ``trim`` removes plain spaces only."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def flatten_whitespace(text: Column) -> Column:
    """Replace each newline, carriage return or tab with a space."""
    return F.regexp_replace(text, r"[\n\r\t]", " ")


def replace(text: Column, old: str, new: str) -> Column:
    """Replace every occurrence of a literal string."""
    return F.replace(text, F.lit(old), F.lit(new))
