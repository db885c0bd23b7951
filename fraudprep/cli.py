"""Command-line interface. Spark configuration comes from ``spark-submit`` or ``--conf``."""

import argparse
import inspect
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from fraudprep import queries
from fraudprep.errors import InputError
from fraudprep.operators.neighbours import NeighbourMode
from fraudprep.plans import preparation
from fraudprep.plans.geolocation import GeolocationMode
from fraudprep.plans.training_sets import TrainingOptions
from fraudprep.plans.workspace import Workspace
from fraudprep.session import build_session
from fraudprep.sources.exports import CsvStyle
from fraudprep.sources.versions import list_superseded_versions


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. On ``InputError``, print the message and exit with status 1."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in get_named_queries().items():
            print(f"{name:30} {inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session(args.master, dict(args.conf))
    try:
        if (result_df := args.job(spark, args)) is not None:
            result_df.show(args.rows, truncate=40)
    except InputError as error:
        sys.exit(f"fraudprep: {error}")


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public :mod:`fraudprep.queries` functions taking ``(spark, data_dir)``, by name."""
    modules = pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        )
        if function.__module__ == module.name
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _prepare(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    inputs = preparation.RawInputs(args.purchases, args.cards, args.ranges)
    options = preparation.PreparationOptions(
        args.csv_style,
        args.time_pattern,
        args.numeric_addresses,
        args.geolocation,
        _build_training_options(args),
    )
    bundle = preparation.prepare_datasets(spark, inputs, args.output, options)
    return bundle.summary().orderBy("dataset", "split", "label")


def _prepare_cards(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    options = preparation.PreparationOptions(
        args.csv_style, training=_build_training_options(args)
    )
    bundle = preparation.prepare_cards(spark, args.cards, args.output, options)
    return bundle.summary().orderBy("split", "label")


def _resume(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    bundle = preparation.bundle_from_stages(
        Workspace(spark, args.output), _build_training_options(args)
    )
    return bundle.summary().orderBy("dataset", "split", "label")


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return preparation.refresh_features(Workspace(spark, args.output).purchase_stage)


def _superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    for path in list_superseded_versions(spark, args.output.rstrip("/")):
        print(path)


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    query = get_named_queries()[args.name]
    if "output_dir" in inspect.signature(query).parameters:
        result_df = query(spark, args.data, args.output)
    else:
        result_df = query(spark, args.data)
    return (
        Workspace(spark, args.save).table(args.name).replace(result_df)
        if args.save
        else result_df
    )


def _build_training_options(args: argparse.Namespace) -> TrainingOptions:
    return TrainingOptions(
        args.test_share, args.seed, args.neighbours, args.neighbour_mode
    )


def _setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fraudprep", description="Prepare fraud data on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, job: Callable, summary: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--conf", type=_setting, action="append", default=[], metavar="NAME=VALUE"
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="how many result rows to print"
        )
        return subparser

    prepare_parser = add_command(
        "prepare", _prepare, "turn three CSV exports into train and test sets"
    )
    cards_parser = add_command(
        "prepare-cards", _prepare_cards, "do so for one card export of any layout"
    )
    resume_parser = add_command(
        "resume", _resume, "build the train and test sets from the saved stages"
    )
    refresh_parser = add_command(
        "refresh", _refresh, "compute the saved purchases' features afresh"
    )
    superseded_parser = add_command(
        "superseded", _superseded, "print the old versions that may be removed"
    )
    for subparser in (
        prepare_parser,
        cards_parser,
        resume_parser,
        refresh_parser,
        superseded_parser,
    ):
        subparser.add_argument(
            "--output", required=True, help="folder that holds the results"
        )
    _add_input_arguments(prepare_parser)
    cards_parser.add_argument(
        "--cards", required=True, help="a headered CSV file, or a folder of them"
    )
    cards_parser.add_argument(
        "--csv-style", choices=list(CsvStyle), default=CsvStyle.IRREGULAR
    )
    for subparser in (prepare_parser, cards_parser, resume_parser):
        _add_training_arguments(subparser)

    run_parser = add_command(
        "run", _run, "run a named job or report on a folder of Parquet tables"
    )
    run_parser.add_argument(
        "name", choices=get_named_queries(), metavar="NAME", help="see the list command"
    )
    run_parser.add_argument("--data", required=True, help="folder of the raw tables")
    run_parser.add_argument(
        "--output", help="folder for the tables, models and progress that a job keeps"
    )
    run_parser.add_argument(
        "--save", help="folder to save the returned rows in, under the job's name"
    )
    subparsers.add_parser("list", help="show the named jobs and reports")
    return parser


def _add_input_arguments(parser: argparse.ArgumentParser) -> None:
    defaults = preparation.PreparationOptions()
    add_argument = parser.add_argument
    for name in preparation.RawInputs._fields:
        add_argument(
            f"--{name}", required=True, help="a headered CSV file, or a folder of them"
        )
    add_argument(
        "--csv-style", type=CsvStyle, choices=list(CsvStyle), default=defaults.csv_style
    )
    add_argument(
        "--time-pattern",
        help="Spark datetime pattern, if times are not YYYY-MM-DD hh:mm:ss",
    )
    add_argument(
        "--numeric-addresses",
        action="store_true",
        help="accept IP addresses written as numbers",
    )
    modes = list(GeolocationMode)
    add_argument(
        "--geolocation",
        type=GeolocationMode,
        choices=modes,
        default=defaults.geolocation,
    )


def _add_training_arguments(parser: argparse.ArgumentParser) -> None:
    defaults = TrainingOptions()
    add_argument = parser.add_argument
    add_argument("--test-share", type=float, default=defaults.test_share)
    add_argument("--seed", type=int, default=defaults.seed)
    add_argument("--neighbours", type=int, default=defaults.neighbours)
    modes = list(NeighbourMode)
    add_argument(
        "--neighbour-mode",
        type=NeighbourMode,
        choices=modes,
        default=defaults.neighbour_mode,
    )
