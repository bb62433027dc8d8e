"""Derive city, state and region from a result card's location text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobquarry.functions.strings import strip
from jobquarry.settings import REGIONS, UNKNOWN, Regions


def split_location(location: Column) -> tuple[Column, Column]:
    """City and state of a location such as ``Vela, WA 98101``.

    Digits are deleted so that the ZIP codes of one town merge. A location that is null or does
    not have exactly one comma gives ``NA`` for both.
    """
    parts = F.split(F.regexp_replace(location, r"\p{Nd}+", ""), ",")
    is_valid = F.size(parts) == 2
    city, state = (
        F.when(is_valid, strip(F.get(parts, i))).otherwise(UNKNOWN) for i in (0, 1)
    )
    return city, state


def region_of(state: Column, regions: Regions = REGIONS) -> Column:
    """Look up a state's region, returning null if the state is unmapped."""
    map_args = [
        F.lit(text)
        for region, states in regions.items()
        for state_code in states
        for text in (state_code, region)
    ]
    return F.try_element_at(F.create_map(*map_args), state)
