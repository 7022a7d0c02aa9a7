"""Helpers for building test inputs and comparing results. All incidents, addresses and maps are synthetic."""

import json
import math
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from geomart.feeds import CRIME, FIRE
from geomart.operators.shapes import parse_geometry
from geomart.schemas import RAW_TABLES
from geomart.session import create_small_df
from geomart.sources.tables import FeedRows, table_path

Ring = Sequence[Sequence[float]]

NOON = datetime(2024, 5, 6, 12)


def call(record_id: int, number: str | None, **overrides: object) -> dict:
    """Build a raw fire call record, located at (1, 1) by default."""
    return {
        "record_id": record_id,
        "landed_at": NOON,
        "address": "12 Mill Rd",
        "type": "Alarm",
        "datetime": NOON,
        "latitude": Decimal(1),
        "longitude": Decimal(1),
        "report_location": "POINT (1 1)",
        "incident_number": number,
    } | overrides


def crime(record_id: int, number: str | None, **overrides: object) -> dict:
    """Build a raw crime record, located at (1, 1) by default."""
    field_values = [
        number,
        f"O{record_id}",
        NOON.isoformat(),
        "2024-05-06T14:00:00.000",
        "A",
        "PROPERTY",
        "THEFT",
    ]
    field_values += [
        "Bicycle Theft",
        "23H",
        "N",
        "B",
        "B1",
        "MILL",
        "1XX BLOCK OF MILL RD",
        "1",
        "1",
        None,
    ]
    return (
        {"record_id": record_id, "landed_at": NOON}
        | dict(zip(CRIME.schema.names, field_values))
        | overrides
    )


def make_shifted_crime_record(record: dict) -> dict:
    """Return a misaligned crime record, with the end time in the fourth column and later values shifted right."""
    shifted_columns = CRIME.schema.names[3:]
    return record | dict(
        zip(
            shifted_columns,
            [record[name] for name in [shifted_columns[-1], *shifted_columns[:-1]]],
        )
    )


def page(page_id: int, page_no: int, body: object, **overrides: object) -> dict:
    """Build a logged API response, for the fire feed by default. A list ``body`` is serialized as JSON."""
    return {
        "page_id": page_id,
        "run_date": date(2024, 10, 1),
        "feed": "fire",
        "slice_id": 0,
        "page_no": page_no,
        "fetched_at": NOON,
        "http_status": 200,
        "reply_body": json.dumps(body) if isinstance(body, list) else body,
    } | overrides


def rectangle(west: float, south: float, east: float, north: float) -> Ring:
    return [[west, south], [east, south], [east, north], [west, north], [west, south]]


def polygon(*rings: Ring) -> str:
    return json.dumps({"type": "Polygon", "coordinates": rings})


def multipolygon(*polygons: Sequence[Ring]) -> str:
    return json.dumps({"type": "MultiPolygon", "coordinates": polygons})


def feature(
    feature_id: int,
    district: str | None,
    neighborhood: str | None,
    geometry: str | None,
) -> dict:
    return {
        "feature_id": feature_id,
        "l_hood": district,
        "s_hood": neighborhood,
        "geometry": geometry,
    }


def feature_collection(features: Iterable[dict]) -> str:
    """Serialize rows of the neighborhoods table as a GeoJSON FeatureCollection."""
    geojson_features = [
        {
            "type": "Feature",
            "properties": {"L_HOOD": row["l_hood"], "S_HOOD": row["s_hood"]},
            "geometry": json.loads(row["geometry"] or "null"),
        }
        for row in features
    ]
    return json.dumps(
        {"type": "FeatureCollection", "features": geojson_features}, indent=1
    )


def create_raw_df(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    schema = RAW_TABLES[table_name]
    return create_small_df(
        spark, ([row[column] for column in schema.names] for row in rows), schema
    )


def create_feed_rows(
    spark: SparkSession, calls: Iterable[dict] = (), crimes: Iterable[dict] = ()
) -> FeedRows:
    return {
        FIRE: create_raw_df(spark, FIRE.table, calls),
        CRIME: create_raw_df(spark, CRIME.table, crimes),
    }


def create_shapes_df(
    spark: SparkSession, geometries: Iterable[str | None], id_column: str = "shape_id"
) -> DataFrame:
    """Create a DataFrame of parsed geometries with sequential IDs starting at 0."""
    return parse_geometry(
        create_small_df(
            spark, enumerate(geometries), f"{id_column} int, geometry string"
        )
    )


def write_raw_table(path: Path | str, table_name: str, rows: Iterable[dict]) -> None:
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(RAW_TABLES[table_name])), path
    )


def write_raw_tables(data_dir: Path, tables: Mapping[str, Iterable[dict]]) -> str:
    """Write all raw tables to ``data_dir`` and return its path. Tables missing from ``tables`` are written empty."""
    for table_name in RAW_TABLES:
        write_raw_table(
            table_path(str(data_dir), table_name),
            table_name,
            tables.get(table_name, []),
        )
    return str(data_dir)


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the raw tables in ``data_dir``."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for table_name in RAW_TABLES:
            connection.read_parquet(table_path(data_dir, table_name)).create_view(
                table_name
            )
        return connection.sql(query).to_arrow_table()


def evaluate_column(
    spark: SparkSession, column: Column, values: Iterable, data_type: str = "string"
) -> list:
    """Evaluate a column expression for each input, which it reads from a column named ``value``."""
    df = create_small_df(spark, ([value] for value in values), f"value {data_type}")
    return [result for (result,) in df.select(column).collect()]


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each distinct row, for order-independent comparison."""
    return Counter(map(tuple, df.select(*columns or ["*"]).collect()))


def _sorted_rows(table: pa.Table, columns: Sequence[str]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (value is not None, round(value, 6) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(zip(*(table[name].to_pylist() for name in columns)), key=sort_key)


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-8, abs_tol=1e-8)
    return actual == expected


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equality on the columns of ``expected``, ignoring row order and floating-point rounding error."""
    columns = sorted(
        expected.column_names,
        key=lambda name: pa.types.is_floating(expected[name].type),
    )
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual, columns), _sorted_rows(expected, columns)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{dict(zip(columns, actual_row))} != {dict(zip(columns, expected_row))}"


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
