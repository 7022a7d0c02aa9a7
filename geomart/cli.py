"""Command-line interface, with one subcommand for each job that a scheduler or an operator can start."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from geomart.catalog import JOBS, JOBS_BY_DOMAIN
from geomart.feeds import CRIME, FEEDS, FIRE, get_feed
from geomart.plans.ingest.extracts import extract_feed
from geomart.plans.ingest.paging import get_feed_page
from geomart.plans.loads.append_only import append_new_calls, register_incidents
from geomart.plans.loads.backfill import backfill_counts
from geomart.plans.loads.incremental_star import merge_load
from geomart.plans.mart.build import build_mart, build_mart_from_files
from geomart.plans.mart.neighborhoods import build_map_index, parse_map
from geomart.plans.mart.publishing import publish_star
from geomart.plans.mart.refresh import run_pending_refreshes
from geomart.plans.mart.star import derive_star
from geomart.plans.quality.crime_records import validate_crime_records
from geomart.session import get_session
from geomart.sinks.tables import SAVE_MODES, CatalogTarget, Target
from geomart.sources.readers import FilePolicy
from geomart.sources.tables import FeedRows, read_validated_table, read_table
from geomart.streaming import episodes, loading, scenes, totals
from geomart.streaming.runner import await_queries

log = logging.getLogger(__name__)

_STREAMS = {
    "landed-files": loading.start_file_loading,
    "crime-upsert": loading.start_crime_upsert,
    "address-episodes": episodes.start_episodes,
    "scene-matches": scenes.start_scene_matching,
}
_STREAMS_WITH_MAP = {
    "tagging": loading.start_tagging,
    "hourly-counts": totals.start_hourly_counts,
    "daily-totals": totals.start_daily_totals,
}


def _key_and_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not KEY=VALUE")
    return key, value


_KEY_VALUE_ARG_OPTIONS = dict(
    type=_key_and_value, action="append", default=[], metavar="KEY=VALUE"
)
_ARGUMENTS = {
    "job": dict(choices=JOBS, metavar="JOB", help="a name from 'geomart list'"),
    "feed": dict(choices=[feed.name for feed in FEEDS]),
    "stream": dict(choices=[*_STREAMS, *_STREAMS_WITH_MAP]),
    "--data": dict(help="folder of raw tables, each named TABLE.parquet"),
    "--fire": dict(help="location of the fire feed's rows"),
    "--crime": dict(help="location of the crime feed's rows"),
    "--map": dict(help="location of the neighborhood map"),
    "--pages": dict(help="location of the logged API replies"),
    "--landing": dict(help="folder in which new files appear"),
    "--target": dict(help="where the tables go"),
    "--format": dict(
        default="parquet", help="Spark data source of the target (default: %(default)s)"
    ),
    "--option": dict(
        **_KEY_VALUE_ARG_OPTIONS, help="option of that data source; can be repeated"
    ),
    "--catalog": dict(
        action="store_true",
        help="the target is a dataset of the session's catalog, not a path",
    ),
    "--mode": dict(
        choices=SAVE_MODES, default="overwrite", help="save mode (default: %(default)s)"
    ),
    "--members-only": dict(
        action="store_true",
        help="leave the other feed's all-null rows out of detail tables",
    ),
    "--reports": dict(help="folder for the lists of files that are not as expected"),
    "--strict": dict(
        action="store_true", help="refuse to build if any file is not as expected"
    ),
    "--line-breaks": dict(
        action="store_true",
        help="quoted CSV values may span lines; implied for own extracts",
    ),
    "--run-date": dict(type=date.fromisoformat, help="extract only this monthly run"),
    "--offset": dict(
        type=int, default=0, help="how many records to skip (default: %(default)s)"
    ),
    "--until": dict(
        type=date.fromisoformat,
        default=date.max,
        help="leave runs after this date for later",
    ),
    "--load": dict(type=int, help="number of this load"),
    "--initial": dict(action="store_true", help="this load creates the target"),
    "--interval": dict(
        help="keep running and look for files this often, such as '1 minute'"
    ),
    "--conf": dict(**_KEY_VALUE_ARG_OPTIONS, help="Spark setting; can be repeated"),
}


def _create_target(args: Namespace) -> Target:
    return (CatalogTarget if args.catalog else Target)(
        args.target, args.format, dict(args.option)
    )


def _read_feeds(spark: SparkSession, args: Namespace) -> FeedRows:
    return {
        FIRE: read_validated_table(spark, args.fire, FIRE.table),
        CRIME: read_validated_table(spark, args.crime, CRIME.table),
    }


def _read_raw_map(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_validated_table(spark, args.map, "neighborhoods")


def _run(spark: SparkSession, args: Namespace) -> None:
    """Run a job on a directory of raw tables and write the result to a table named after the job."""
    _create_target(args).write(args.job, JOBS[args.job](spark, args.data), args.mode)


def _build(spark: SparkSession, args: Namespace) -> None:
    """Build the mart from raw Parquet tables."""
    build_mart(
        spark,
        args.fire,
        args.crime,
        args.map,
        _create_target(args),
        args.mode,
        args.members_only,
    )


def _build_from_files(spark: SparkSession, args: Namespace) -> None:
    """Build the mart from CSV extracts and a GeoJSON map."""
    policy = FilePolicy(args.reports, args.strict, line_breaks=args.line_breaks)
    build_mart_from_files(
        spark,
        args.fire,
        args.crime,
        args.map,
        _create_target(args),
        args.mode,
        args.members_only,
        policy,
    )


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Build the mart from raw Parquet tables and atomically replace its six tables."""
    star = derive_star(
        _read_feeds(spark, args),
        parse_map(_read_raw_map(spark, args)),
        args.members_only,
    )
    log.info("published release %s", publish_star(star, args.target).number)


def _extract(spark: SparkSession, args: Namespace) -> None:
    """Write a feed's CSV extracts from its logged API responses. Exits with status 1 unless all are complete."""
    runs = extract_feed(
        read_validated_table(spark, args.pages, "feed_pages"),
        args.feed,
        args.target,
        args.run_date,
    )
    if not runs:
        raise SystemExit(
            f"no replies of the {args.feed} feed are logged for the runs asked for"
        )
    incomplete_dates = [
        str(run_date) for run_date, run in runs.items() if run.failed_pulls
    ]
    if incomplete_dates:
        raise SystemExit(
            f"the extracts of {', '.join(incomplete_dates)} lack the records of failed pulls"
        )


def _page(spark: SparkSession, args: Namespace) -> None:
    """Write one page of a feed's records in time order, for comparison with the API response."""
    feed_df = read_table(spark, args.data, get_feed(args.feed).table)
    _create_target(args).write(
        f"{args.feed}_page_{args.offset}",
        get_feed_page(feed_df, args.feed, args.offset),
        args.mode,
    )


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Process pending monthly runs: extract both feeds, and rebuild the mart if both extracts are complete."""
    completed_runs = run_pending_refreshes(
        read_validated_table(spark, args.pages, "feed_pages"),
        _read_raw_map(spark, args),
        args.target,
        args.until,
    )
    log.info(
        "finished runs: %s", ", ".join(map(str, completed_runs)) or "none were due"
    )


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Merge one batch of both feeds into the stored star schema."""
    merge_load(
        _read_feeds(spark, args),
        parse_map(_read_raw_map(spark, args)),
        args.target,
        args.load,
        args.initial,
    )


def _append_calls(spark: SparkSession, args: Namespace) -> None:
    """Append the fire calls in one batch that are not already in the target."""
    appended_count = append_new_calls(
        read_validated_table(spark, args.fire, FIRE.table),
        args.target,
        args.load,
        args.initial,
    )
    log.info("added %s calls", appended_count)


def _register(spark: SparkSession, args: Namespace) -> None:
    """Assign stable, gap-free surrogate keys to the new incidents in one batch."""
    register_incidents(_read_feeds(spark, args), args.target, args.load)


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill the stored monthly counts from one batch of fire calls."""
    changed_months = backfill_counts(
        read_validated_table(spark, args.fire, FIRE.table), args.target, args.load
    )
    log.info("changed months: %s", ", ".join(sorted(changed_months)) or "none")


def _screen(spark: SparkSession, args: Namespace) -> None:
    """Validate crime records and split them into accepted and quarantine tables."""
    validate_crime_records(
        read_validated_table(spark, args.crime, CRIME.table), _create_target(args)
    )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Start or resume a streaming job. Without --interval, it stops after processing all available data."""
    if args.stream in _STREAMS:
        await_queries(
            _STREAMS[args.stream](spark, args.landing, args.target, args.interval)
        )
    elif args.map is None:
        raise SystemExit(f"the stream {args.stream} needs --map")
    else:
        map_index = build_map_index(
            parse_map(_read_raw_map(spark, args))
        ).checkpointed()
        await_queries(
            _STREAMS_WITH_MAP[args.stream](
                spark, args.landing, args.target, map_index, args.interval
            )
        )


# Maps each subcommand to its (handler, required arguments, optional arguments).
_COMMANDS: dict[str, tuple[Callable[[SparkSession, Namespace], None], str, str]] = {
    "build": (
        _build,
        "--fire --crime --map --target",
        "--format --option --catalog --mode --members-only",
    ),
    "build-from-files": (
        _build_from_files,
        "--fire --crime --map --target",
        "--format --option --catalog --mode --members-only --reports --strict --line-breaks",
    ),
    "publish": (_publish, "--fire --crime --map --target", "--members-only"),
    "extract": (_extract, "feed --pages --target", "--run-date"),
    "page": (
        _page,
        "feed --data --target",
        "--offset --format --option --catalog --mode",
    ),
    "refresh": (_refresh, "--pages --map --target", "--until"),
    "merge": (_merge, "--fire --crime --map --target --load", "--initial"),
    "append-calls": (_append_calls, "--fire --target --load", "--initial"),
    "register": (_register, "--fire --crime --target --load", ""),
    "backfill": (_backfill, "--fire --target --load", ""),
    "screen": (_screen, "--crime --target", "--format --option --catalog"),
    "stream": (_stream, "stream --landing --target", "--map --interval"),
    "run": (_run, "job --data --target", "--format --option --catalog --mode"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "geomart", description="Build and maintain a mart of fire and crime incidents."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="Show the jobs that 'run' knows.")
    for name, (handler, required, optional) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        for argument in required.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument]).required = True
        for argument in [*optional.split(), "--conf"]:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def _print_jobs() -> None:
    for domain, jobs in JOBS_BY_DOMAIN.items():
        print(domain)
        for job in jobs:
            print(f"  {job.__name__:32}{job.__doc__.splitlines()[0]}")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        _print_jobs()
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("geomart").setLevel(logging.INFO)
    args.action(get_session(f"geomart {args.command}", dict(args.conf)), args)
