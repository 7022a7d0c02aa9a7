"""End-to-end tests for the CLI subcommands, from arguments to output tables. All input files are synthetic."""

import pytest

from geomart.catalog import JOBS
from geomart.cli import main
from geomart.feeds import CRIME, FIRE
from geomart.plans.mart.build import read_star
from geomart.plans.mart.reading import denormalize_star
from geomart.sinks.tables import Target
from tests import support
from tests.support import collect_row_counts, call, crime, page

NEIGHBORHOOD_FEATURES = [
    support.feature(1, "North", "Mill", support.polygon(support.rectangle(0, 0, 2, 2)))
]


@pytest.fixture
def geomart(spark, tmp_path):
    """Return a CLI runner that expands {fire}, {crime}, {map} and {pages} into the matching input arguments."""
    responses = [
        page(0, 0, [{"incident_number": "F1"}]),
        page(1, 1, []),
        page(2, 0, None, feed="crime", http_status=503),
    ]
    tables = {
        FIRE.table: [call(1, "F1")],
        CRIME.table: [crime(1, "R1")],
        "neighborhoods": NEIGHBORHOOD_FEATURES,
        "feed_pages": responses,
    }
    data_dir = support.write_raw_tables(tmp_path / "raw", tables)
    table_names = {
        "fire": FIRE.table,
        "crime": CRIME.table,
        "map": "neighborhoods",
        "pages": "feed_pages",
    }
    input_args = {
        argument: f"--{argument} {data_dir}/{name}.parquet"
        for argument, name in table_names.items()
    }

    def run(command):
        main(
            [
                *command.format(data=data_dir, **input_args).split(),
                "--target",
                f"{tmp_path}/out",
            ]
        )
        return f"{tmp_path}/out"

    return run


def test_list_describes_every_job(capsys):
    main(["list"])
    listed_jobs = [
        line.split(maxsplit=1)
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    ]
    assert [name for name, _ in listed_jobs] == list(JOBS)


@pytest.mark.parametrize(
    "line, table, rows",
    [
        (
            "build {fire} {crime} {map} --members-only --mode error",
            "dim_fire_details",
            1,
        ),
        (
            "run dim_incident_type --data {data} --option compression=gzip",
            "dim_incident_type",
            2,
        ),
        ("append-calls {fire} --load 1 --initial", "", 1),
        ("page crime --data {data} --offset 0", "crime_page_0", 1),
        ("screen {crime}", "crime_accepted", 1),
        ("extract fire {pages} --run-date 2024-10-01", "fire_pulls", 1),
        ("refresh {pages} {map}", "extracts/crime_pulls", 1),
    ],
)
def test_commands_write_parquet_tables(spark, geomart, line, table, rows):
    assert spark.read.parquet(f"{geomart(line)}/{table}").count() == rows


def test_build_from_files_writes_mart_in_requested_format(spark, geomart, tmp_path):
    (tmp_path / "fire.csv").write_text(
        ",".join(FIRE.schema.names) + "\n12 Mill Rd,Alarm,2024-05-06,1,1,,F1\n"
    )
    (tmp_path / "crime.csv").write_text("report_number,longitude,latitude\nR1,5,5\n")
    (tmp_path / "map.geojson").write_text(
        support.feature_collection(NEIGHBORHOOD_FEATURES)
    )
    file_args = f"--fire {tmp_path}/fire.csv --crime {tmp_path}/crime.csv --map {tmp_path}/map.geojson"
    target_dir = geomart(
        f"build-from-files {file_args} --format json --reports {tmp_path}/reports"
    )
    facts_df = denormalize_star(read_star(spark, Target(target_dir, "json")))
    assert collect_row_counts(facts_df, "incident_type", "neighborhood") == {
        ("fire", "Mill"): 1,
        ("crime", None): 1,
    }
    assert collect_row_counts(
        spark.read.json(f"{tmp_path}/reports/crime_findings"), "file_name"
    ) == {("crime.csv",): 1}


def test_strict_build_from_files_round_trips_csv_extracts(spark, geomart, tmp_path):
    address = ' 7 "Old", Dock\\\r\nGate\n'
    fire_record = {"incident_number": "F1", "address": address}
    crime_record = {"report_number": "R1", "_100_block_address": address}
    responses = [
        page(0, 0, [fire_record]),
        page(1, 1, []),
        page(2, 0, [crime_record], feed="crime"),
        page(3, 1, [], feed="crime"),
    ]
    support.write_raw_table(tmp_path / "pages.parquet", "feed_pages", responses)
    (tmp_path / "map.geojson").write_text(
        support.feature_collection(NEIGHBORHOOD_FEATURES)
    )
    for feed in ("fire", "crime"):
        main(
            [
                "extract",
                feed,
                "--pages",
                f"{tmp_path}/pages.parquet",
                "--target",
                f"{tmp_path}/extracts",
            ]
        )
    file_args = " ".join(
        f"--{feed} {tmp_path}/extracts/{feed}/run_date=2024-10-01/*.csv"
        for feed in ("fire", "crime")
    )
    target_dir = geomart(
        f"build-from-files {file_args} --map {tmp_path}/map.geojson --strict"
    )
    fact_counts = collect_row_counts(
        denormalize_star(read_star(spark, Target(target_dir))),
        "incident_number",
        "report_number",
        "address",
    )
    assert fact_counts == {("F1", None, address): 1, (None, "R1", address): 1}


@pytest.mark.parametrize(
    "line",
    [
        "extract crime {pages}",
        "extract fire {pages} --run-date 2020-01-01",
        "extract permits {pages}",
        "build {fire} {crime}",
        "build {fire} {crime} {map} --mode upsert",
        "stream tagging --landing anywhere",
    ],
)
def test_failed_pulls_and_invalid_arguments_exit_with_error(geomart, line):
    with pytest.raises(SystemExit) as exc_info:
        geomart(line)
    assert exc_info.value.code
