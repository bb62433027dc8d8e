"""Settings that determine results: relevant job titles, regions and scoring parameters."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

TitleRules = Mapping[str, Sequence[str]]
Regions = Mapping[str, Sequence[str]]

# Title classes and the case-sensitive substrings that match them. The first matching class wins.
TITLE_RULES: TitleRules = {
    "ML": ("Machine Learn", "ML"),
    "AI": ("Artificial Intel", "AI"),
    "STAT": ("Statist",),
    "ANA": ("Analytic",),
    "DS": ("Data Scientist",),
    "PRG": ("Programmer",),
    "DE": ("Data Engin",),
}

# Regions and the states that they cover.
REGIONS: Regions = {
    "CA": ("CA",),
    "NY": ("NY", "NJ"),
    "WA": ("WA",),
    "OR": ("OR",),
}

# Placeholder for a city, state or title class that cannot be determined.
UNKNOWN = "NA"


@dataclass(frozen=True)
class Settings:
    """Parameters shared by all jobs.

    Attributes:
        base_url: Base URL of the job board; stored links are relative to it.
        prefix_len: Length of the title prefix used to match a card to a link.
        link_len: Maximum length of the link stored in a sighting.
        title_rules: Title classes in order of precedence. Unmatched titles are irrelevant.
        regions: Regions to generate a report and a trend line for.
        max_age_days: Number of days a posting stays listed after it was first seen.
        ngram: Size of the word n-grams used as text features.
        num_features: Number of hash buckets in a text vector.
        min_doc_freq: Minimum document frequency; buckets below it get zero weight.
        span: Span of the exponential smoothing of trends, in steps.
    """

    base_url: str = "https://jobs.example.com"
    prefix_len: int = 50
    link_len: int = 250
    title_rules: TitleRules = field(default_factory=lambda: dict(TITLE_RULES))
    regions: Regions = field(default_factory=lambda: dict(REGIONS))
    max_age_days: int = 14
    ngram: int = 2
    num_features: int = 350
    min_doc_freq: int = 0
    span: int = 7

    def __post_init__(self) -> None:
        for name in ("prefix_len", "link_len", "ngram", "num_features", "span"):
            if getattr(self, name) < 1:
                raise ValueError(f"{name} must be at least 1")
        for name in ("max_age_days", "min_doc_freq"):
            if getattr(self, name) < 0:
                raise ValueError(f"{name} must not be negative")
        for name in ("title_rules", "regions"):
            groups = getattr(self, name)
            if not groups or any(isinstance(v, str) or not v for v in groups.values()):
                raise ValueError(
                    f"{name} must map each name to a non-empty list of strings"
                )
        states = [
            state for region_states in self.regions.values() for state in region_states
        ]
        if len(states) != len(set(states)):
            raise ValueError("a state can belong to one region only")


DEFAULTS = Settings()
