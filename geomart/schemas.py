"""Schemas of the feeds, the raw tables and the mart."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DATE = DateType()
WALL_TIME = TimestampNTZType()
COORDINATE = DecimalType(25, 20)


def table(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def to_string_schema(schema: StructType) -> StructType:
    """Return a schema with the same columns, all typed as strings."""
    return table(**dict.fromkeys(schema.names, TEXT))


# Schemas of the two feeds after parsing, in source column order.
FIRE_FEED = table(
    address=TEXT,
    type=TEXT,
    datetime=WALL_TIME,
    latitude=COORDINATE,
    longitude=COORDINATE,
    report_location=TEXT,
    incident_number=TEXT,
)
CRIME_FEED = table(
    report_number=TEXT,
    offense_id=TEXT,
    offense_start_datetime=WALL_TIME,
    report_datetime=WALL_TIME,
    group_a_b=TEXT,
    crime_against_category=TEXT,
    offense_parent_group=TEXT,
    offense=TEXT,
    offense_code=TEXT,
    precinct=TEXT,
    sector=TEXT,
    beat=TEXT,
    mcpp=TEXT,
    _100_block_address=TEXT,
    longitude=COORDINATE,
    latitude=COORDINATE,
    offense_end_datetime=WALL_TIME,
)

# Metadata columns added at ingestion. A higher record_id is newer; records with the same id are duplicates.
DELIVERY_METADATA = table(record_id=LONG, landed_at=WALL_TIME)

RAW_TABLES = {
    "fire_calls": StructType([*DELIVERY_METADATA, *FIRE_FEED]),
    "crime_reports": StructType([*DELIVERY_METADATA, *to_string_schema(CRIME_FEED)]),
    "neighborhoods": table(feature_id=LONG, l_hood=TEXT, s_hood=TEXT, geometry=TEXT),
    "parcels": table(parcel_id=LONG, land_use=TEXT, geometry=TEXT),
    "feed_pages": table(
        page_id=LONG,
        run_date=DATE,
        feed=TEXT,
        slice_id=LONG,
        page_no=INT,
        fetched_at=WALL_TIME,
        http_status=INT,
        reply_body=TEXT,
    ),
    "csv_lines": table(file_name=TEXT, line_no=LONG, line_text=TEXT),
    "map_files": table(file_name=TEXT, file_text=TEXT),
}

# Feed-specific attributes.
FIRE_DETAILS = table(fire_type=TEXT, report_location=TEXT, incident_number=TEXT)
CRIME_DETAILS = table(
    report_number=TEXT,
    offense_id=TEXT,
    offense_end_datetime=WALL_TIME,
    report_datetime=WALL_TIME,
    group_a_b=TEXT,
    crime_against_category=TEXT,
    offense_parent_group=TEXT,
    offense=TEXT,
    offense_code=TEXT,
    precinct=TEXT,
    sector=TEXT,
    beat=TEXT,
    mcpp=TEXT,
)

# Common schema for the union of the two cleaned feeds.
INCIDENT = table(
    incident_type=TEXT,
    address=TEXT,
    fire_type=TEXT,
    report_location=TEXT,
    incident_number=TEXT,
    report_number=TEXT,
    offense_id=TEXT,
    datetime=WALL_TIME,
    offense_end_datetime=WALL_TIME,
    report_datetime=WALL_TIME,
    group_a_b=TEXT,
    crime_against_category=TEXT,
    offense_parent_group=TEXT,
    offense=TEXT,
    offense_code=TEXT,
    precinct=TEXT,
    sector=TEXT,
    beat=TEXT,
    mcpp=TEXT,
    longitude=COORDINATE,
    latitude=COORDINATE,
)

# The six mart tables in write order. The first column of each dimension is its surrogate key.
STAR_SCHEMA = {
    "dim_incident_type": table(incident_type_id=LONG, incident_type=TEXT),
    "dim_neighborhood": table(
        neighborhood_id=LONG, district=TEXT, neighborhood=TEXT, geometry=TEXT
    ),
    "dim_date": table(
        date_id=LONG,
        datetime=WALL_TIME,
        year=INT,
        month=INT,
        day=INT,
        hour=INT,
        minute=INT,
        second=INT,
        day_of_week=INT,
        week_of_year=INT,
        weekday_name=TEXT,
        month_name=TEXT,
        quarter=INT,
    ),
    "dim_crime_details": StructType(
        [StructField("crime_detail_id", LONG), *CRIME_DETAILS]
    ),
    "dim_fire_details": StructType(
        [StructField("fire_detail_id", LONG), *FIRE_DETAILS]
    ),
    "fact_incident": table(
        incident_id=LONG,
        neighborhood_id=LONG,
        date_id=LONG,
        incident_type_id=LONG,
        crime_detail_id=LONG,
        fire_detail_id=LONG,
        address=TEXT,
        longitude=COORDINATE,
        latitude=COORDINATE,
    ),
}
FACT_TABLE = "fact_incident"
DIMENSION_IDS = {
    name: schema.names[0] for name, schema in STAR_SCHEMA.items() if name != FACT_TABLE
}
