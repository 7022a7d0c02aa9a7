"""Load the mart into a warehouse that addresses tables by dataset and name."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomart.functions.columns import quoted, stack, sum_if
from geomart.operators.align import union_all
from geomart.plans.mart.build import write_star
from geomart.plans.mart.neighborhoods import read_map
from geomart.plans.mart.star import Star, derive_star
from geomart.scratch import checkpointed, create_scratch_dir
from geomart.session import create_small_df
from geomart.sinks.tables import CatalogTarget
from geomart.sources.tables import read_feeds

DATASET = "incident_mart"


def load_warehouse(
    star: Star,
    dataset: str,
    format: str = "parquet",
    options: Mapping[str, str] | None = None,
    mode: str = "overwrite",
) -> Star:
    """Write the six tables to the session catalog as ``dataset.NAME``, fact table last, then verify and return them."""
    return write_star(star, CatalogTarget(dataset, format, options or {}), mode)


def profile_tables(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the position, type, row count, null count and distinct count of every column in every table.

    Each table is scanned once, and value counts are partially aggregated before the shuffle.
    """

    def unpivot_table(name: str) -> DataFrame:
        string_cols = (
            F.col(quoted(column)).cast("string") for column in tables[name].columns
        )
        return tables[name].select(
            F.lit(name).alias("table_name"),
            stack(["column_no", "value"], *enumerate(string_cols)),
        )

    column_keys = ["table_name", "column_no"]
    value_counts = (
        union_all(map(unpivot_table, tables)).groupBy(*column_keys, "value").count()
    )
    column_stats = value_counts.groupBy(*column_keys).agg(
        F.sum("count").alias("row_count"),
        sum_if(F.isnull("value"), "count").alias("null_count"),
        F.count("value").alias("distinct_count"),
    )
    schema_rows = [
        (name, position, *field)
        for name, df in tables.items()
        for position, field in enumerate(df.dtypes)
    ]
    schema_df = create_small_df(
        spark,
        schema_rows,
        "table_name string, column_no int, column_name string, column_type string",
    )
    profile = schema_df.join(column_stats, column_keys, "left").fillna(0)
    return profile.select(
        "table_name",
        "column_name",
        "column_no",
        "column_type",
        *column_stats.drop(*column_keys).columns,
    )


def mart_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema into a warehouse dataset and profile every column of the loaded tables."""
    if not spark.catalog.databaseExists(DATASET):
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {DATASET} LOCATION '{create_scratch_dir(spark, 'dataset')}'"
        )
    star = derive_star(read_feeds(spark, data_dir), read_map(spark, data_dir))
    loaded_tables = load_warehouse(star, DATASET, options={"writeMethod": "direct"})
    return checkpointed(
        profile_tables(
            spark, {f"{DATASET}.{name}": table for name, table in loaded_tables.items()}
        )
    )
