"""Storage paths for the crawl and analysis jobs."""

from __future__ import annotations

from dataclasses import dataclass, fields


@dataclass(frozen=True)
class StoragePaths:
    """Paths on shared storage. All except ``archive`` and ``site`` must share a file system.

    Attributes:
        archive: All raw pages.
        log: Sightings as JSON Lines, with one subdirectory per writer type.
        accepted: Cards that produced sightings, partitioned by day.
        rejects: Rejected cards and their rejection reasons, partitioned by day.
        report: Ingested pages with their card and failure counts, partitioned by day.
        quarantine: Corrupt lines from the delivery stream.
        journal: In-progress appends to the five directories above.
        landing: Read progress of the delivery stream.
        site: Pages to serve, plus one release per analysis run with trends and the scoring model.
    """

    archive: str
    log: str
    accepted: str
    rejects: str
    report: str
    quarantine: str
    journal: str
    landing: str
    site: str

    @classmethod
    def under(cls, root: str) -> StoragePaths:
        """Build each path as a subdirectory of ``root`` named after its field."""
        return cls(**{field.name: f"{root}/{field.name}" for field in fields(cls)})
