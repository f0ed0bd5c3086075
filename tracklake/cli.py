"""Command-line interface: one command per job. Exit codes tell a scheduler whether to retry."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from enum import IntEnum
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tracklake.models import dimension
from tracklake.plans import archive, load, refresh
from tracklake.plans.dictionary import data_dictionary
from tracklake.plans.extract import Extraction, between, extract_to_folder
from tracklake.plans.warehouse import DIMENSION, Layers, Warehouse
from tracklake.providers import health
from tracklake.providers.registry import DEFAULT_PROVIDER, get_provider
from tracklake.quality import rules
from tracklake.quality.suite import RULES
from tracklake.queries.index import all_queries
from tracklake.session import build_session
from tracklake.sources.inputs import InputTables
from tracklake.sources.landing import LandingZone
from tracklake.sources.tables import SnapshotTable
from tracklake.streaming.artists import ArtistHistory
from tracklake.streaming.features import TrackFeaturePairs
from tracklake.streaming.landing import LandingIngest
from tracklake.streaming.responses import ResponseHealth
from tracklake.streaming.tracks import DailyLeaderboard, LatestTracks

log = logging.getLogger(__name__)

Arguments = argparse.Namespace


class ExitCode(IntEnum):
    """Process exit codes. A crash exits with 1 and is the only failure worth retrying unchanged."""

    OK = 0
    BAD_USAGE = 2
    REFUSED = 3
    RULES_FAILED = 4


def _provider(name: str) -> str:
    try:
        return get_provider(name).NAME
    except ValueError as error:
        raise argparse.ArgumentTypeError(error) from None


_DATE_OPTION = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_STREAMS = (
    "landing",
    "latest-tracks",
    "artist-history",
    "responses",
    "features",
    "leaderboard",
)
_OPTIONS = {
    "--data": {
        "required": True,
        "metavar": "DIR",
        "help": "the folder of input tables",
    },
    "--warehouse": {
        "required": True,
        "metavar": "DIR",
        "help": "the warehouse's root folder",
    },
    "--layers": {"nargs": 3, "default": (), "metavar": ("RAW", "STAGING", "MARTS")},
    "--folder": {"required": True, "metavar": "DIR", "help": "a folder of dated JSON"},
    "--provider": {"type": _provider, "help": f"by default {DEFAULT_PROVIDER}"},
    "--day": _DATE_OPTION,
    "--first": _DATE_OPTION,
    "--last": _DATE_OPTION,
    "--artist": {"metavar": "NAME", "help": "only the artist of this name"},
    "--keep-days": {
        "type": int,
        "metavar": "N",
        "help": "the newest days to leave whole",
    },
    "--descriptions": {
        "type": Path,
        "metavar": "FILE",
        "help": "a JSON object of further ones",
    },
    "--only": {
        "choices": ("staging", "marts"),
        "help": "build one layer instead of both",
    },
    "--rules": {
        "type": Path,
        "metavar": "FILE",
        "help": "a JSON list of further rules",
    },
    "--out": {
        "metavar": "DIR",
        "help": "write all rows to a new Parquet folder, not the screen",
    },
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running, at intervals such as '1 minute'",
    },
    "--batch-bytes": {"type": int, "metavar": "N", "help": "the input size of a batch"},
    "day": _DATE_OPTION,
    "keep_days": {
        "type": int,
        "metavar": "DAYS",
        "help": "the newest days to leave whole",
    },
    "job": {"choices": _STREAMS},
    "name": {
        "choices": all_queries(),
        "metavar": "NAME",
        "help": "see the command 'queries'",
    },
    "statement": {"help": "Spark SQL over the warehouse's layers"},
}
_WAREHOUSE_OPTIONS = ("--warehouse", "--layers")
_QUERY_PARAMETERS = ("day", "artist", "provider", "keep_days")
_MAX_DISPLAY_ROWS = 200

Command = Callable[[SparkSession, Arguments], ExitCode]
_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def _command(name: str, *options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = (handler, options)
        return handler

    return register


def _open_warehouse(spark: SparkSession, args: Arguments) -> Warehouse:
    return Warehouse(spark, args.warehouse, Layers(*args.layers))


def _load_rules(args: Arguments) -> list[rules.Rule]:
    declarations = (
        json.loads(args.rules.read_text(encoding="utf-8")) if args.rules else []
    )
    return [*RULES, *rules.parse_rules(declarations)]


def _show(df: DataFrame, output_path: str | None = None) -> ExitCode:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(_MAX_DISPLAY_ROWS, truncate=60)
    return ExitCode.OK


def _extraction_exit_code(extraction: Extraction) -> ExitCode:
    if not extraction.days:
        log.warning("no responses were captured for these days")
        return ExitCode.REFUSED
    _show(extraction.report())
    return ExitCode.REFUSED if extraction.refused else ExitCode.OK


def _load_exit_code(report: load.LoadReport) -> ExitCode:
    for (entity, day), count in report.loaded.items():
        print(f"{day} {entity}: {count} rows")
    return ExitCode.REFUSED if report.failed_days else ExitCode.OK


def _refresh_exit_code(result: refresh.RefreshResult) -> ExitCode:
    extraction_code = _extraction_exit_code(result.extraction)
    return ExitCode.RULES_FAILED if result.failed_rules else extraction_code


@_command("diagnose", "--data", "--day")
def _diagnose(spark: SparkSession, args: Arguments) -> ExitCode:
    """Report whether each provider's chart and search requests returned data."""
    responses_df = between(
        InputTables(spark, args.data).responses(), args.day, args.day
    )
    return _show(health.diagnose(responses_df).orderBy("run_date", "provider"))


@_command("extract", "--data", "--folder", "--provider", "--day")
def _extract(spark: SparkSession, args: Arguments) -> ExitCode:
    """Extract one provider's captured responses into date-partitioned JSON folders."""
    responses_df = InputTables(spark, args.data).responses()
    provider = args.provider or DEFAULT_PROVIDER
    return _extraction_exit_code(
        extract_to_folder(responses_df, provider, args.folder, args.day)
    )


@_command("load", *_WAREHOUSE_OPTIONS, "--folder", "--day")
def _load(spark: SparkSession, args: Arguments) -> ExitCode:
    """Load a folder of date-partitioned JSON into the raw tables."""
    return _load_exit_code(
        load.load_folder(_open_warehouse(spark, args).raw, args.folder, args.day)
    )


@_command("load-deliveries", *_WAREHOUSE_OPTIONS, "--data", "--day")
def _load_deliveries(spark: SparkSession, args: Arguments) -> ExitCode:
    """Load each day's best delivery from the landing files table."""
    files_df = InputTables(spark, args.data).landing_files()
    return _load_exit_code(
        load.load_deliveries(_open_warehouse(spark, args).raw, files_df, args.day)
    )


@_command("load-responses", *_WAREHOUSE_OPTIONS, "--data", "--first", "--last")
def _load_responses(spark: SparkSession, args: Arguments) -> ExitCode:
    """Extract all providers' responses directly into the raw tables."""
    responses_df = between(
        InputTables(spark, args.data).responses(), args.first, args.last
    )
    return _extraction_exit_code(
        load.load_responses(_open_warehouse(spark, args).raw, responses_df)
    )


@_command("load-history", *_WAREHOUSE_OPTIONS, "--data")
def _load_history(spark: SparkSession, args: Arguments) -> ExitCode:
    """Import existing raw tables."""
    _open_warehouse(spark, args).raw.restore(InputTables(spark, args.data).raw_tables())
    return ExitCode.OK


@_command("build", *_WAREHOUSE_OPTIONS, "--only")
def _build(spark: SparkSession, args: Arguments) -> ExitCode:
    """Build the staging views, then the dimension, fact and mart tables."""
    warehouse = _open_warehouse(spark, args)
    if args.only != "marts":
        warehouse.build_staging()
    if args.only != "staging":
        warehouse.build_marts()
    return ExitCode.OK


@_command("add-day", "day", *_WAREHOUSE_OPTIONS, "--data")
def _add_day(spark: SparkSession, args: Arguments) -> ExitCode:
    """Import one day from existing raw tables and update the models."""
    refresh.add_day(
        _open_warehouse(spark, args),
        InputTables(spark, args.data).raw_tables(),
        args.day,
    )
    return ExitCode.OK


@_command("build-albums", *_WAREHOUSE_OPTIONS, "--data")
def _build_albums(spark: SparkSession, args: Arguments) -> ExitCode:
    """Rebuild the album dimension from the staged tracks and the captured new releases."""
    _open_warehouse(spark, args).build_albums(InputTables(spark, args.data).responses())
    return ExitCode.OK


@_command("artists", "day", *_WAREHOUSE_OPTIONS, "--artist", "--out")
def _artists(spark: SparkSession, args: Arguments) -> ExitCode:
    """Show the stored artist dimension as of a given date."""
    dimension_df = _open_warehouse(spark, args).table(DIMENSION).read()
    return _show(dimension.as_of(dimension_df, args.day, args.artist), args.out)


@_command("document", *_WAREHOUSE_OPTIONS, "--descriptions", "--rules", "--out")
def _document(spark: SparkSession, args: Arguments) -> ExitCode:
    """Publish the descriptions of all tables and columns, and show the data dictionary."""
    warehouse = _open_warehouse(spark, args)
    descriptions_path = args.descriptions
    warehouse.document(
        descriptions_path and json.loads(descriptions_path.read_text(encoding="utf-8"))
    )
    return _show(data_dictionary(warehouse, _load_rules(args)), args.out)


@_command("archive", "keep_days", *_WAREHOUSE_OPTIONS)
def _archive(spark: SparkSession, args: Arguments) -> ExitCode:
    """Move the old raw rows that staging no longer needs to the archive tables."""
    _open_warehouse(spark, args).archive.take_in(args.keep_days)
    return ExitCode.OK


@_command("test", *_WAREHOUSE_OPTIONS, "--rules")
def _test(spark: SparkSession, args: Arguments) -> ExitCode:
    """Run all data quality rules and fail if any is violated."""
    rules.enforce(_open_warehouse(spark, args).test(_load_rules(args)))
    return ExitCode.OK


@_command("refresh", *_WAREHOUSE_OPTIONS, "--data", "--provider", "--day", "--rules")
def _refresh(spark: SparkSession, args: Arguments) -> ExitCode:
    """Run the daily pipeline for one provider: extract, land, load, build and test."""
    responses_df = InputTables(spark, args.data).responses()
    warehouse = _open_warehouse(spark, args)
    provider = args.provider or DEFAULT_PROVIDER
    return _refresh_exit_code(
        refresh.daily_refresh(
            warehouse, responses_df, provider, args.day, _load_rules(args)
        )
    )


@_command("backfill", *_WAREHOUSE_OPTIONS, "--data", "--first", "--last", "--rules")
def _backfill(spark: SparkSession, args: Arguments) -> ExitCode:
    """Backfill missed days for all providers and rebuild the artist history."""
    responses_df = InputTables(spark, args.data).responses()
    warehouse = _open_warehouse(spark, args)
    return _refresh_exit_code(
        refresh.backfill(
            warehouse, responses_df, args.first, args.last, _load_rules(args)
        )
    )


@_command("export", *_WAREHOUSE_OPTIONS, "--folder", "--first", "--last")
def _export(spark: SparkSession, args: Arguments) -> ExitCode:
    """Export raw records as date-partitioned JSON, which 'load' can replay."""
    tables = _open_warehouse(spark, args).raw.tables()
    filtered_tables = {
        entity: between(df, args.first, args.last) for entity, df in tables.items()
    }
    archive.export_all(filtered_tables, LandingZone(spark, args.folder))
    return ExitCode.OK


@_command("quarantine", *_WAREHOUSE_OPTIONS)
def _quarantine(spark: SparkSession, args: Arguments) -> ExitCode:
    """Copy the faulty raw rows, with reasons, to the warehouse's quarantine table."""
    warehouse = _open_warehouse(spark, args)
    table = SnapshotTable(spark, f"{warehouse.root}/quarantine")
    invalid_df = archive.quarantine(warehouse.raw.tables(), table)
    return _show(invalid_df.groupBy("entity", "reason").count())


@_command(
    "stream", "job", *_WAREHOUSE_OPTIONS, "--data", "--every", "--batch-bytes", "--out"
)
def _stream(spark: SparkSession, args: Arguments) -> ExitCode:
    """Run a streaming job on unprocessed input files and show its output table."""
    warehouse = _open_warehouse(spark, args)
    job_dir = f"{warehouse.root}/streams/{args.job}"

    def read_stream(table: str) -> DataFrame:
        return InputTables(spark, args.data).stream(table, args.batch_bytes)

    match args.job:
        case "landing":
            job = LandingIngest(spark, job_dir, warehouse.raw)
            df = read_stream("landing_files")
        case "latest-tracks":
            job = LatestTracks(spark, job_dir)
            df = read_stream("raw_tracks")
        case "artist-history":
            job = ArtistHistory(spark, job_dir)
            df = read_stream("raw_artists")
        case "responses":
            job = ResponseHealth(spark, job_dir)
            df = read_stream("api_responses")
        case "features":
            job = TrackFeaturePairs(spark, job_dir)
            df = job.interleave(
                read_stream("raw_tracks"), read_stream("raw_audio_features")
            )
        case _:
            job = DailyLeaderboard(spark, job_dir, warehouse.table(DIMENSION))
            df = read_stream("raw_tracks")
    job.run(df, args.every)
    return ExitCode.OK if args.job == "landing" else _show(job.table.read(), args.out)


@_command("sql", "statement", *_WAREHOUSE_OPTIONS, "--out")
def _sql(spark: SparkSession, args: Arguments) -> ExitCode:
    """Query the warehouse in SQL."""
    _open_warehouse(spark, args).attach()
    return _show(spark.sql(args.statement), args.out)


@_command(
    "query", "name", "--data", "--day", "--artist", "--provider", "--keep-days", "--out"
)
def _query(spark: SparkSession, args: Arguments) -> ExitCode:
    """Run a predefined query on a folder of input tables."""
    query, options = all_queries()[args.name], vars(args)
    params = {
        name: options[name] for name in _QUERY_PARAMETERS if options[name] is not None
    }
    if unsupported := params.keys() - inspect.signature(query).parameters.keys():
        log.error("%s takes no %s", args.name, " or ".join(sorted(unsupported)))
        return ExitCode.BAD_USAGE
    return _show(query(spark, args.data, **params), args.out)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tracklake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    subparsers.add_parser("queries", help="List the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> ExitCode:
    args = _parser().parse_args(argv)
    if args.command == "queries":
        for name, query in all_queries().items():
            print(f"{name}: {inspect.getdoc(query)}")
        return ExitCode.OK
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    handler, _ = _COMMANDS[args.command]
    try:
        return handler(build_session(), args)
    except rules.QualityError as error:
        log.error("%s", error)
        return ExitCode.RULES_FAILED
    except FileNotFoundError as error:
        log.error("%s", error)
        return ExitCode.BAD_USAGE
