"""Select the reader for a location by its file extension."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from geomart.feeds import FIRE, Feed
from geomart.filesystem import HadoopFileSystem
from geomart.scratch import create_scratch_dir
from geomart.sinks.findings import report_findings
from geomart.sources import csv_files, geojson
from geomart.sources.landing import ScanResult

Reader = Callable[[SparkSession, str], ScanResult]


@dataclass(frozen=True)
class FilePolicy:
    """Options for handling invalid or missing input files.

    Findings are written under ``reports``, which defaults to a scratch directory. With ``strict``, any finding
    raises an error. With ``missing_ok``, a location that matches no files returns no rows instead of raising. With
    ``line_breaks``, quoted CSV values may span lines, which is always allowed in geomart's own extracts.
    """

    reports: str | None = None
    strict: bool = False
    missing_ok: bool = False
    line_breaks: bool = False

    def accept(self, scan: ScanResult, source_name: str) -> DataFrame:
        """Report a scan's findings and return its rows. In strict mode, raise if there are any findings."""
        path = f"{self.reports or create_scratch_dir(scan.rows.sparkSession, 'findings')}/{source_name}_findings"
        if report_findings(scan.findings, path) and self.strict:
            raise ValueError(
                f"some {source_name} files are not as expected; they are listed in {path}"
            )
        return scan.rows


def get_reader(
    location: str, feed: Feed | None = None, line_breaks: bool = False
) -> Reader:
    """Return the reader for a feed's ``.csv`` files, or for ``.geojson`` maps if no feed is given.

    Any other extension raises ``ValueError``. Fire files are cast to the declared schema. Crime files are read as
    strings because their rows must be repaired first.
    """
    suffix = csv_files.SUFFIX if feed else geojson.SUFFIX
    if not location.endswith(suffix):
        raise ValueError(f"unsupported file type: {location} does not end in {suffix}")
    if feed is None:
        return geojson.scan_features
    scan_fn = csv_files.scan_by_position if feed is FIRE else csv_files.scan_by_header
    return partial(scan_fn, schema=feed.schema, line_breaks=line_breaks)


def read_files(
    spark: SparkSession,
    location: str,
    feed: Feed | None = None,
    policy: FilePolicy = FilePolicy(),
) -> DataFrame:
    """Read a feed's extracts from a file or glob pattern, or map features if no feed is given."""
    reader = get_reader(location, feed, policy.line_breaks)
    if policy.missing_ok and not HadoopFileSystem(spark, location).any_match(location):
        location = create_scratch_dir(spark, "empty")
    return policy.accept(reader(spark, location), feed.name if feed else "map")
