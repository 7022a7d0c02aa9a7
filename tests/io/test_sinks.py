import json
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage
from geomart.session import create_small_df
from geomart.sinks.tables import TableExistsError, Target, write_tables
from tests.support import collect_row_counts

JANUARY, FEBRUARY, MARCH = (date(2024, month, 15) for month in (1, 2, 3))


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
def test_tables_round_trip(spark, tmp_path, file_format):
    values = (
        ' a,"b"\\\r\nc ',
        Decimal("-141.00000000000000000001"),
        datetime(2024, 3, 10, 2, 30, 0, 1),
    )
    df = create_small_df(
        spark,
        [values, (None, None, None)],
        "text string, x decimal(25,20), time timestamp_ntz",
    )
    target = Target(str(tmp_path), file_format)
    write_tables({"rows": df}, target, "overwrite")
    assert collect_row_counts(
        target.read(spark, "rows", df.schema)
    ) == collect_row_counts(df)


def test_format_options_mode_and_table_name_are_passed_to_non_file_connector(
    spark, tmp_path
):
    log_path = tmp_path / "calls.jsonl"

    class Writer(DataSourceWriter):
        def __init__(self, call):
            self.call = call

        def write(self, rows):
            return WriterCommitMessage()

        def commit(self, messages):
            with log_path.open("a") as log_file:
                print(json.dumps(self.call), file=log_file)

    class Warehouse(DataSource):
        def writer(self, schema, overwrite):
            return Writer(
                [
                    self.options["path"],
                    self.options["writeMethod"],
                    overwrite,
                    schema.names,
                ]
            )

    spark.dataSource.register(Warehouse)
    target = Target("analytics.{table}", "Warehouse", {"writeMethod": "direct"})
    write_tables(
        {"fact": spark.range(1).toDF("f"), "dim": spark.range(1).toDF("d")},
        target,
        "overwrite",
        last="fact",
    )
    write_tables({"dim": spark.range(1).toDF("d")}, target, "append")
    assert list(map(json.loads, log_path.read_text().splitlines())) == [
        ["analytics.dim", "direct", True, ["d"]],
        ["analytics.fact", "direct", True, ["f"]],
        ["analytics.dim", "direct", False, ["d"]],
    ]


def test_rejected_write_leaves_no_partial_output(spark, tmp_path):
    tables = {"new": spark.range(1), "old": spark.range(2)}
    target = Target(str(tmp_path))
    target.write("old", spark.range(5))
    with pytest.raises(ValueError, match="unknown save mode"):
        write_tables(tables, target, "upsert")
    with pytest.raises(TableExistsError):
        write_tables(tables, target, "error")
    assert [path.name for path in tmp_path.iterdir()] == ["old"]
    assert spark.read.parquet(target.path("old")).count() == 5


def test_last_table_is_not_written_if_another_write_fails(spark, tmp_path):
    tables = {
        "fact": spark.range(1),
        "dimension": spark.range(1).selectExpr("int(raise_error('broken')) AS id"),
    }
    with pytest.raises(Exception, match="broken"):
        write_tables(tables, Target(str(tmp_path)), "overwrite", last="fact")
    assert not (tmp_path / "fact").exists()
