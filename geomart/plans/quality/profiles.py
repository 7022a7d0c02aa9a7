"""Column profiles and duplicate key audits of the raw feeds, and row count reconciliation against the mart."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomart.feeds import FEEDS
from geomart.functions.columns import quoted, stack, sum_if
from geomart.functions.keys import incident_type_id
from geomart.operators.align import union_all
from geomart.operators.joins import with_group_aggregates
from geomart.operators.polygon_index import PolygonIndex
from geomart.plans.mart.flat import INCIDENT_KEY, union_incident_records
from geomart.plans.mart.neighborhoods import FEATURE_COLUMNS, read_map_index
from geomart.plans.mart.star import fact_rows, build_tagged_incidents
from geomart.schemas import TEXT
from geomart.scratch import staged
from geomart.session import create_small_df
from geomart.sources.tables import FeedRows, read_feeds

# Incident columns required by the fact table and the reconciliation counts, in addition to the natural key.
_RECONCILIATION_COLUMNS = [
    "incident_id",
    "first_id",
    "incident_rows",
    "incident_type",
    "datetime",
    *FEATURE_COLUMNS,
]


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its null, blank and distinct counts, max text length and top value frequency.

    The table is scanned once. Values are partially aggregated before the shuffle, so skew adds no extra cost.
    """
    value = F.col("value")
    indexed_columns = enumerate(
        F.col(quoted(name)).cast("string") for name in df.columns
    )
    column_stats = (
        df.select(stack(["number", "value"], *indexed_columns))
        .groupBy("number", "value")
        .count()
        .groupBy("number")
        .agg(
            F.sum("count").alias("row_count"),
            sum_if(value.isNull(), "count").alias("null_count"),
            F.count(value).alias("distinct_count"),
            sum_if(F.trim(value) == "", "count").alias("blank_count"),
            F.max(F.length(value)).alias("max_length"),
            F.max(F.when(value.isNotNull(), F.col("count"))).alias("top_count"),
        )
    )
    column_metadata = [
        (position, field.name, field.dataType == TEXT)
        for position, field in enumerate(df.schema)
    ]
    return (
        create_small_df(
            df.sparkSession,
            column_metadata,
            "number int, column_name string, is_text boolean",
        )
        .join(column_stats, "number", "left")
        .fillna(0, [name for name in column_stats.columns if name.endswith("_count")])
        .withColumn("max_length", F.when(F.col("is_text"), F.col("max_length")))
        .drop("number", "is_text")
    )


def find_duplicate_keys(feeds: FeedRows) -> DataFrame:
    """Return the duplicate keys with their distinct category, timestamp and coordinate counts.

    Spark expands the rows once per distinct aggregate, so the many unique keys are filtered out first.
    """
    return (
        with_group_aggregates(
            union_incident_records(feeds), INCIDENT_KEY, feed_rows=F.count("*")
        )
        .filter(F.col("feed_rows") > 1)
        .groupBy(*INCIDENT_KEY, "feed_rows")
        .agg(
            F.count_distinct("record_id").alias("records"),
            F.max("record_id").alias("kept_record_id"),
            F.count_distinct("category").alias("categories"),
            F.count_distinct("datetime").alias("times"),
            F.count_distinct("longitude", "latitude").alias("points"),
        )
        .withColumn("conflicting", F.greatest("categories", "times", "points") > 1)
    )


def reconcile(feeds: FeedRows, index: PolygonIndex) -> DataFrame:
    """Count each feed's rows at every stage from source to fact table, reusing the build's own transformations."""
    source_counts = (
        union_incident_records(feeds)
        .groupBy(
            "incident_type", "record_id", F.isnull("incident_key").alias("has_no_key")
        )
        .count()
        .groupBy("incident_type")
        .agg(
            F.sum("count").alias("feed_rows"),
            F.count("*").alias("records"),
            F.count_if("has_no_key").alias("null_key_records"),
        )
    )
    incidents = staged(
        build_tagged_incidents(feeds, index).select(
            *_RECONCILIATION_COLUMNS, *(feed.key for feed in FEEDS)
        )
    )
    is_first_row = F.col("incident_id") == F.col("first_id")
    incident_counts = incidents.groupBy(
        "incident_type", incident_type_id("incident_type").alias("incident_type_id")
    ).agg(
        F.count_if(is_first_row).alias("incidents"),
        F.count_if(is_first_row & F.isnull("datetime")).alias("undated"),
        F.count_if(F.isnull("feature_id")).alias("untagged"),
        F.count_if(is_first_row & (F.col("incident_rows") > 1)).alias("multi_tagged"),
        F.count("*").alias("incident_rows"),
    )
    fact_counts = (
        fact_rows(incidents)
        .groupBy("incident_type_id")
        .agg(
            F.count("*").alias("fact_rows"),
            F.count_if(F.isnull("neighborhood_id")).alias(
                "fact_rows_without_neighborhood"
            ),
        )
    )
    return (
        source_counts.join(incident_counts, "incident_type")
        .join(fact_counts, "incident_type_id")
        .drop("incident_type_id")
    )


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every source column of both feeds."""
    return union_all(
        profile_columns(feed_df.select(*feed.schema.names)).select(
            F.lit(feed.name).alias("feed"), "*"
        )
        for feed, feed_df in read_feeds(spark, data_dir).items()
    )


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what deduplication by key drops, and flag keys whose rows conflict."""
    return find_duplicate_keys(read_feeds(spark, data_dir))


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile feed and mart row counts, showing where the build drops or fans out rows."""
    return reconcile(read_feeds(spark, data_dir), read_map_index(spark, data_dir))
