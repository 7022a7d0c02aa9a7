"""Write a set of named tables in place, with any Spark data source and save mode."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from geomart.filesystem import HadoopFileSystem
from geomart.session import run_in_parallel

SAVE_MODES = ("overwrite", "append", "ignore", "error", "errorifexists")

_FILE_FORMATS = ("parquet", "orc", "json", "csv")
_MICROSECOND_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

# Options for a lossless CSV round trip, preserving whitespace, quotes and line breaks.
LOSSLESS_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_FORMAT_OPTIONS = {
    "csv": LOSSLESS_CSV_OPTIONS | _MICROSECOND_TIMESTAMP_OPTIONS,
    "json": _MICROSECOND_TIMESTAMP_OPTIONS,
}


class TableExistsError(FileExistsError):
    """Raised when a table already exists and the save mode forbids writing to it."""


@dataclass(frozen=True)
class Target:
    """Output destination for a set of tables.

    ``location`` is a directory with one subdirectory per table. For a warehouse connector it is instead a
    template such as ``"analytics.{table}"``, with the connector's name as ``format`` and its ``options``.
    """

    location: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def path(self, name: str) -> str:
        if "{table}" in self.location:
            return self.location.replace("{table}", name)
        return f"{self.location.rstrip('/')}/{name}"

    def write(self, name: str, df: DataFrame, mode: str = "overwrite") -> None:
        df.write.format(self.format).options(**self._all_options()).mode(mode).save(
            self.path(name)
        )

    def read(self, spark: SparkSession, name: str, schema: StructType) -> DataFrame:
        """Read a table. ``schema`` applies only to file formats, since a warehouse supplies its own."""
        read_schema = schema if self.format in _FILE_FORMATS else None
        return spark.read.load(
            self.path(name), self.format, read_schema, **self._all_options()
        )

    def holds(self, spark: SparkSession, name: str) -> bool | None:
        """Return whether the table exists, or None for a connector, where this is only known at write time."""
        return (
            HadoopFileSystem(spark, self.path(name)).exists(self.path(name))
            if self.format in _FILE_FORMATS
            else None
        )

    def _all_options(self) -> dict[str, str]:
        return {**_FORMAT_OPTIONS.get(self.format, {}), **self.options}


class CatalogTarget(Target):
    """Managed tables in the session catalog, in the existing dataset named by ``location``. No path is specified."""

    def path(self, name: str) -> str:
        return f"{self.location}.{name}"

    def write(self, name: str, df: DataFrame, mode: str = "overwrite") -> None:
        df.write.saveAsTable(self.path(name), self.format, mode, **self._all_options())

    def read(self, spark: SparkSession, name: str, schema: StructType) -> DataFrame:
        return spark.table(self.path(name))

    def holds(self, spark: SparkSession, name: str) -> bool:
        return spark.catalog.tableExists(self.path(name))


def check_save_mode(mode: str) -> None:
    """Refuse an unknown save mode."""
    if mode not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode!r}; choose from {SAVE_MODES}")


def write_tables(
    tables: Mapping[str, DataFrame], target: Target, mode: str, last: str | None = None
) -> None:
    """Write the tables in parallel, deferring the one named ``last`` until the others have finished.

    In ``error`` mode, the target is checked for existing tables up front, so a conflict leaves no partial output.
    """
    check_save_mode(mode)
    if not tables:
        return
    spark = next(iter(tables.values())).sparkSession
    if mode.startswith("error"):
        existing_paths = [
            target.path(name) for name in tables if target.holds(spark, name)
        ]
        if existing_paths:
            raise TableExistsError(f"already written: {existing_paths}")

    def write_table(name: str) -> None:
        target.write(name, tables[name], mode)

    run_in_parallel(spark, write_table, [name for name in tables if name != last])
    if last is not None:
        write_table(last)
