"""Run a job over files, or a query over a folder of Parquet tables."""

import argparse
import inspect
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from hemwise.jobs import crawl as crawl_jobs
from hemwise.jobs import feed as feed_jobs
from hemwise.jobs import incremental, learning
from hemwise.jobs.catalog import merge_catalog
from hemwise.jobs.wearers import ingest_wearers
from hemwise.plans import (
    bodies,
    charts,
    crawl,
    feed,
    parts,
    purchases,
    streams,
    titles,
    wearers,
)
from hemwise.session import get_session, local_settings
from hemwise.sources.csv_files import describe_csv
from hemwise.sources.outputs import publish_table

Command = Callable[..., DataFrame]

JOBS = (
    feed_jobs.ingest_feed,
    feed_jobs.fit_errors,
    feed_jobs.export_feed,
    crawl_jobs.ingest_crawl,
    ingest_wearers,
    describe_csv,
    merge_catalog,
    crawl_jobs.group_codes,
    crawl_jobs.label_catalog,
    crawl_jobs.title_study,
    crawl_jobs.top_shape_view,
    crawl_jobs.crawl_errors,
    crawl_jobs.size_guide,
    crawl_jobs.size_key_inventory,
    learning.train_categories,
    learning.predict_sizes,
    incremental.upsert_listings,
    incremental.merge_products,
    incremental.extend_shape_book,
)
QUERIES = tuple(
    function
    for module in (
        feed,
        crawl,
        charts,
        wearers,
        bodies,
        purchases,
        titles,
        streams,
        parts,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and name[0] != "_"
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested command in its own Spark session."""
    args = parse_arguments(argv)
    spark_conf = local_settings(args.local_cores) if args.local_cores else {}
    if args.checkpoint_dir:
        spark_conf["spark.checkpoint.dir"] = args.checkpoint_dir
    with get_session(f"hemwise {args.command.__name__}", spark_conf) as spark:
        run_command(spark, args)


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse command-line arguments, storing the selected function in ``command``."""
    parser = argparse.ArgumentParser(prog="hemwise", description=__doc__)
    parser.add_argument(
        "--local-cores", type=int, metavar="N", help="run on this machine only"
    )
    parser.add_argument(
        "--checkpoint-dir", metavar="DIR", help="scratch space on shared storage"
    )
    parser.add_argument(
        "--save", metavar="DIR", help="also publish the result as Parquet"
    )
    parser.add_argument(
        "--show", type=int, default=20, metavar="N", help="result rows to print"
    )
    subparsers = parser.add_subparsers(required=True)
    _add_commands(
        subparsers.add_parser("job", help="run a job from input paths to an output"),
        JOBS,
    )
    _add_commands(
        subparsers.add_parser("query", help="run a query over a folder of tables"),
        QUERIES,
    )
    return parser.parse_args(argv)


def run_command(spark: SparkSession, args: argparse.Namespace) -> None:
    """Call the selected function, then save and show its result if requested."""
    kwargs = {
        param.name: getattr(args, param.name)
        for param in _get_cli_parameters(args.command)
    }
    result = args.command(spark, **kwargs)
    if args.save:
        result = publish_table(result, args.save, args.command.__name__)
    if args.show:
        result.show(args.show)


def _add_commands(parser: argparse.ArgumentParser, commands: Iterable[Command]) -> None:
    """Add one subcommand per function. Required parameters are positional; the rest are options."""
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for command in commands:
        docstring = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            command.__name__, help=docstring.splitlines()[0], description=docstring
        )
        subparser.set_defaults(command=command)
        for param in _get_cli_parameters(command):
            _add_parameter(subparser, param)


def _add_parameter(parser: argparse.ArgumentParser, param: inspect.Parameter) -> None:
    default = param.default
    if default is param.empty:
        parser.add_argument(param.name)
        return
    parser.add_argument(
        f"--{param.name.replace('_', '-')}",
        default=default,
        nargs="+" if isinstance(default, tuple) else None,
        type=type(default) if isinstance(default, int | float) else str,
        help=None if default is None else "default: %(default)s",
    )


def _get_cli_parameters(command: Command) -> list[inspect.Parameter]:
    """Return the command's parameters, excluding the leading Spark session."""
    return list(inspect.signature(command).parameters.values())[1:]
