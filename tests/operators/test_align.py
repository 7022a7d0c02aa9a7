import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from geomart.operators.align import (
    add_missing_columns,
    conform_to_schema,
    parse_columns,
    rename_columns,
    union_to_schema,
)
from geomart.operators.costly import where_present
from geomart.operators.repair import rotate_columns_left
from geomart.schemas import COORDINATE, LONG, TEXT, table
from geomart.session import create_small_df
from tests.support import collect_row_counts, get_physical_plan

TARGET_SCHEMA = table(ID=LONG, name=TEXT, x=COORDINATE)


def test_adds_missing_columns_as_typed_nulls_without_overwriting(spark):
    widened_df = add_missing_columns(
        create_small_df(spark, [("kept", 1)], "extra string, id int"), TARGET_SCHEMA
    )
    assert widened_df.dtypes == [
        ("extra", "string"),
        ("id", "int"),
        ("name", "string"),
        ("x", "decimal(25,20)"),
    ]
    assert collect_row_counts(add_missing_columns(widened_df, TARGET_SCHEMA)) == {
        ("kept", 1, None, None): 1
    }


def test_conform_to_schema_reorders_casts_and_drops_columns(spark):
    conformed_df = conform_to_schema(
        create_small_df(
            spark, [("a", 2, 1, 0)], "name string, x smallint, id int, extra int"
        ),
        TARGET_SCHEMA,
    )
    assert conformed_df.schema == TARGET_SCHEMA
    assert collect_row_counts(conformed_df) == {(1, "a", Decimal(2)): 1}


def test_conform_and_rename_raise_on_missing_columns(spark):
    with pytest.raises(ValueError, match="name"):
        conform_to_schema(spark.range(1), TARGET_SCHEMA)
    with pytest.raises(ValueError, match="old"):
        rename_columns(spark.range(1), {"old": "new"})


def test_union_to_schema_keeps_all_rows_across_different_schemas(spark):
    names_df = create_small_df(spark, [("a",), ("a",)], "name string")
    assert collect_row_counts(
        union_to_schema([spark.range(1), names_df], TARGET_SCHEMA)
    ) == {(0, None, None): 1, (None, "a", None): 2}


def test_parses_only_string_columns_and_preserves_column_order(spark):
    parsed_df = parse_columns(
        create_small_df(spark, [(" 1.5", " a ")], "x string, name string"),
        TARGET_SCHEMA,
    )
    assert collect_row_counts(parse_columns(parsed_df, TARGET_SCHEMA)) == {
        (Decimal("1.5"), " a "): 1
    }


def test_rotates_only_specified_columns_in_matching_rows(spark):
    rng = random.Random(0)
    rows = [
        (rng.choice([True, False, None]), *rng.choices(["p", "q", "r", None], k=4))
        for _ in range(100)
    ]
    df = create_small_df(
        spark, rows, "chosen boolean, a string, `b.1` string, c string, d string"
    )
    rotated = rotate_columns_left(df, ["a", "b.1", "c"], F.col("chosen")).collect()
    assert rotated == [
        (chosen, b, c, a, d) if chosen else (chosen, a, b, c, d)
        for chosen, a, b, c, d in rows
    ]


def test_where_present_does_not_recompute_expensive_column(spark):
    non_null_df = where_present(
        spark.range(4).select(F.when(F.col("id") > 1, F.sqrt("id")).alias("root")),
        "root",
    )
    assert non_null_df.count() == 2
    assert get_physical_plan(non_null_df).count("SQRT") == 1
