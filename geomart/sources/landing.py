"""Naming conventions and glob patterns for landed files.

A landed file is either a plain file or a Spark partition directory ``file_name=NAME`` of part files. Every
CSV part file starts with the header.
"""

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geomart.feeds import Feed

FILE_PATH = "_metadata.file_path"

_PARTITION_DIR_PREFIX = "file_name="
_OWN_EXTRACT_PATTERN = re.compile(r"/run_date=[^/]+/part-[^/]+\.csv$")


class ScanResult(NamedTuple):
    """The result of a file scan: data ``rows`` and validation ``findings`` (``file_name``, ``problem``)."""

    rows: DataFrame
    findings: DataFrame


def _percent_decode(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def landed_file_name(path: str = FILE_PATH) -> Column:
    """Extract the landed file name from a path column.

    The path is a URI and Spark also escapes partition values, so names in partition directories are decoded twice.
    """
    parent = F.substring_index(F.substring_index(path, "/", -2), "/", 1)
    basename = F.substring_index(path, "/", -1)
    is_part_file = parent.startswith(_PARTITION_DIR_PREFIX)
    partition_value = F.substr(parent, F.lit(len(_PARTITION_DIR_PREFIX) + 1))
    raw_name = F.when(is_part_file, partition_value).otherwise(basename)
    decoded_name = _percent_decode(
        F.when(is_part_file, _percent_decode(partition_value)).otherwise(basename)
    )
    return F.when(F.col(path).contains("%"), decoded_name).otherwise(raw_name)


def landing_glob(directory: str, name_pattern: str) -> str:
    """Build a glob pattern for the landed files in ``directory`` that match ``name_pattern``."""
    return f"{directory}/{{,{_PARTITION_DIR_PREFIX}}}{name_pattern}"


def is_own_extract(path: str) -> bool:
    """Return whether a path matches the layout of part files written by ``extract_feed``."""
    return _OWN_EXTRACT_PATTERN.search(path) is not None


def extract_glob(feed: Feed, directory: str) -> str:
    """Build a glob pattern for a feed's completed extracts, excluding files such as ``.csv.tmp``."""
    return landing_glob(directory, f"{feed.name}_*.csv")
