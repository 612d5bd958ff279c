"""Argument parsing for the CLI subcommands."""

import argparse
import inspect
from collections.abc import Callable
from datetime import date

from barloom.cli import commands
from barloom.jobs.ingest import OUTPUT_SIZES
from barloom.queries.catalog import get_all_queries
from barloom.settings import (
    COMPACT_SESSIONS,
    DEFAULT_ANALYSIS,
    AnalysisSettings,
    load_settings,
)

_DATA_HELP = "folder of input tables, each as NAME.parquet"
_SYMBOLS_HELP = "symbols to work on, in place of the symbol_universe table"


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. The parsed namespace holds the handler in ``command``."""
    parser = argparse.ArgumentParser(
        "barloom", description="Market analytics on Spark."
    )
    parser.add_argument(
        "--conf",
        metavar="KEY=VALUE",
        type=_parse_spark_conf,
        action="append",
        default=[],
        help="a Spark setting, such as spark.master=local[8]",
    )
    subparsers = parser.add_subparsers(dest="name", metavar="COMMAND", required=True)

    def add_command(
        name: str, handler: Callable, settings: bool = False
    ) -> argparse.ArgumentParser:
        help_text = inspect.getdoc(handler)
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(command=handler)
        if settings:
            subparser.add_argument(
                "--settings",
                metavar="FILE",
                type=_parse_settings_file,
                default=DEFAULT_ANALYSIS,
                help="TOML file with [indicators] and [risk] periods and bounds",
            )
        return subparser

    _add_run_options(add_command("run", commands.run, settings=True))
    _add_analyse_options(add_command("analyse", commands.analyse, settings=True))
    _add_closes_options(add_command("closes", commands.closes))
    _add_load_options(add_command("load", commands.load, settings=True))
    _add_nightly_options(add_command("nightly", commands.nightly, settings=True))
    _add_refresh_options(add_command("refresh", commands.refresh, settings=True))
    _add_backfill_options(add_command("backfill", commands.backfill, settings=True))
    _add_stream_options(add_command("stream", commands.stream, settings=True))
    _add_query_options(add_command("query", commands.query))
    return parser


def _add_run_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--data", required=True, help=_DATA_HELP)
    parser.add_argument("--symbols", nargs="+", help=_SYMBOLS_HELP)
    parser.add_argument("--output-size", choices=OUTPUT_SIZES, default="full")
    parser.add_argument("--output", required=True, help="folder for the four datasets")
    parser.add_argument("--raw-output", help="folder for the raw CSV, if not the same")


def _add_analyse_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--data", help=_DATA_HELP)
    source_group = parser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--raw-csv", help="raw CSV of an earlier run, in place of raw_bars"
    )
    source_group.add_argument(
        "--symbol-files", help="folder of SYMBOL.csv files, in place of raw_bars"
    )
    parser.add_argument(
        "--symbols", nargs="+", help="symbols to work on, in place of all"
    )
    parser.add_argument("--output", required=True, help="folder for the four datasets")
    target_group = parser.add_mutually_exclusive_group()
    target_group.add_argument(
        "--resume", action="store_true", help="keep what a stopped run finished"
    )
    target_group.add_argument(
        "--warehouse", metavar="DATABASE", help="publish as catalog tables"
    )
    target_group.add_argument(
        "--jdbc", metavar="URL", help="also upsert into this database"
    )
    parser.add_argument(
        "--buckets", type=int, help="bucket the warehouse's bars by symbol"
    )
    parser.add_argument(
        "--feeds", metavar="FOLDER", help="also publish the dashboard feeds"
    )


def _add_closes_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--data", required=True, help=_DATA_HELP)
    parser.add_argument(
        "--symbols", nargs="+", required=True, help="one column for each"
    )
    parser.add_argument("--sessions", type=int, default=COMPACT_SESSIONS)
    parser.add_argument("--output", required=True, help="folder for closing_prices")


def _add_load_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("files", help="the landed CSV files, or their folder")
    parser.add_argument(
        "--output", required=True, help="folder for bars, quarantine and datasets"
    )


def _add_nightly_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--data", required=True, help=_DATA_HELP)
    parser.add_argument(
        "--store", required=True, help="folder of the tables kept between runs"
    )
    parser.add_argument("--output", required=True, help="folder for the four datasets")


def _add_refresh_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--data", required=True, help=_DATA_HELP)
    parser.add_argument("--table", required=True, help="folder of the technical table")


def _add_backfill_options(parser: argparse.ArgumentParser) -> None:
    _add_refresh_options(parser)
    parser.add_argument(
        "--first", type=date.fromisoformat, required=True, metavar="DATE"
    )
    parser.add_argument(
        "--last", type=date.fromisoformat, required=True, metavar="DATE"
    )


def _add_stream_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("job", choices=commands.STREAM_SOURCE_TABLES)
    parser.add_argument(
        "--landing", required=True, help="folder in which Parquet files land"
    )
    parser.add_argument("--data", help="folder of the tables that stand still")
    parser.add_argument(
        "--folder", required=True, help="folder for the table and its progress"
    )
    parser.add_argument(
        "--every", help='keep running, with a batch every "10 seconds" or so'
    )
    parser.add_argument(
        "--redelivery-window",
        metavar="INTERVAL",
        help='how long a trade may be sent again, such as "3 days"; by default for ever',
    )


def _add_query_options(parser: argparse.ArgumentParser) -> None:
    queries = get_all_queries()
    parser.formatter_class = argparse.RawDescriptionHelpFormatter
    parser.epilog = "\n".join(
        f"{name:32}{inspect.getdoc(query)}" for name, query in queries.items()
    )
    parser.add_argument(
        "query", choices=queries, metavar="QUERY", help="one of those listed below"
    )
    parser.add_argument("--data", required=True, help=_DATA_HELP)
    parser.add_argument(
        "--output", help="new folder for the result as Parquet; else it is shown"
    )


def _parse_settings_file(path: str) -> AnalysisSettings:
    try:
        return load_settings(path)
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _parse_spark_conf(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value
