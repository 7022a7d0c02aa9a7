"""Incident feed definitions, with the metadata that lets jobs process any feed generically."""

from dataclasses import dataclass

from pyspark.sql.types import StructType

from geomart.schemas import CRIME_FEED, FIRE_FEED


@dataclass(frozen=True, eq=False)
class Feed:
    """Metadata for one incident feed.

    ``key`` is the natural key of an incident and ``time_column`` is the source column used for pagination.
    ``renames`` maps source column names to mart column names, and ``category`` is the mart column that
    holds the incident category. ``details`` names the dimension table for the feed-specific columns.
    """

    name: str
    type_id: int
    table: str
    schema: StructType
    key: str
    time_column: str
    renames: dict[str, str]
    category: str
    details: str


FIRE = Feed(
    name="fire",
    type_id=1,
    table="fire_calls",
    schema=FIRE_FEED,
    key="incident_number",
    time_column="datetime",
    renames={"type": "fire_type"},
    category="fire_type",
    details="dim_fire_details",
)
CRIME = Feed(
    name="crime",
    type_id=2,
    table="crime_reports",
    schema=CRIME_FEED,
    key="report_number",
    time_column="offense_start_datetime",
    renames={"offense_start_datetime": "datetime", "_100_block_address": "address"},
    category="offense_parent_group",
    details="dim_crime_details",
)
FEEDS = (FIRE, CRIME)


def get_feed(name: str) -> Feed:
    """Look up a feed by its exact name, raising ``ValueError`` if it is unknown."""
    for feed in FEEDS:
        if feed.name == name:
            return feed
    raise ValueError(
        f"unknown feed {name!r}; choose from {[feed.name for feed in FEEDS]}"
    )
