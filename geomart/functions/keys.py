"""Deterministic dimension keys derived from natural keys, so the fact table needs no lookup joins."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from geomart.feeds import FEEDS
from geomart.functions.clock import to_micros
from geomart.functions.columns import ColumnOrName, as_column, collection_literal

UNKNOWN_DATE_ID = 2**63 - 1


def date_id(timestamp: ColumnOrName) -> Column:
    """Return the timestamp in epoch microseconds, so distinct timestamps never collide."""
    return F.coalesce(to_micros(timestamp), F.lit(UNKNOWN_DATE_ID))


def incident_type_id(incident_type: ColumnOrName) -> Column:
    """Map a feed name to its fixed type id."""
    return collection_literal(
        {feed.name: feed.type_id for feed in FEEDS}, "map<string,bigint>"
    )[as_column(incident_type)]


def hash_key(*columns: ColumnOrName) -> Column:
    """Return a 64-bit hash that, unlike plain ``xxhash64``, distinguishes which columns are null."""
    return F.xxhash64(
        *(term for column in columns for term in (F.isnull(column), column))
    )


def neighborhood_id(district: ColumnOrName, neighborhood: ColumnOrName) -> Column:
    """Hash only the district and neighborhood names, so all shapes of a neighborhood share one id."""
    return hash_key(district, neighborhood)


def legacy_neighborhood_id(
    district: ColumnOrName, neighborhood: ColumnOrName
) -> Column:
    """Return the legacy 32-bit hash of the concatenated names, under which ('ab', 'c') and ('a', 'bc') collide."""
    return F.hash(F.concat(district, neighborhood))
