"""Command-line interface: run the full analysis, run a single query, or list the queries."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillstats.plans.analysis import Analysis
from tillstats.queries import (
    analysis,
    association,
    description,
    hypotheses,
    ingest,
    live,
    model,
    preparation,
    series,
    stores,
)
from tillstats.session import build_session
from tillstats.settings import DEFAULT_SEED

SEED_ENV_VAR = "TILLSTATS_SEED"


def get_query_registry() -> dict[str, Callable[..., DataFrame]]:
    """Return all public query functions, keyed by name."""
    modules = (
        analysis,
        ingest,
        preparation,
        description,
        association,
        hypotheses,
        model,
        series,
        stores,
        live,
    )
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--master", help="the Spark master; by default that of spark-submit, or local"
    )
    common_parser.add_argument(
        "--seed",
        type=int,
        default=os.environ.get(SEED_ENV_VAR, DEFAULT_SEED),
        help=f"the seed of all random choices (default: ${SEED_ENV_VAR} or {DEFAULT_SEED})",
    )
    parser = argparse.ArgumentParser(
        prog="tillstats", description="Statistical analysis of retail sales on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the queries")

    for command, help_text in (
        ("analyse", "run, or finish, the whole analysis"),
        ("report", "report its stored stages"),
    ):
        analysis_parser = subparsers.add_parser(
            command, parents=[common_parser], help=help_text
        )
        analysis_parser.add_argument(
            "input", help="a delimited file, a folder of them, or a .parquet table"
        )
        analysis_parser.add_argument(
            "output_dir", help="the folder for the results and the report"
        )

    query_parser = subparsers.add_parser(
        "query", parents=[common_parser], help="run one query"
    )
    query_parser.add_argument(
        "name",
        choices=get_query_registry(),
        metavar="name",
        help="see the list command",
    )
    query_parser.add_argument("data_dir", help="the folder that holds the tables")
    query_parser.add_argument(
        "--output-dir", help="the folder for what the query itself stores"
    )
    query_parser.add_argument(
        "--model-path",
        help="the saved model to score with; it is fitted if it is not there",
    )
    query_parser.add_argument(
        "--save",
        metavar="PATH",
        help="write the result to a new Parquet table instead of showing it",
    )
    return parser


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    query = get_query_registry()[args.name]
    supported_params = inspect.signature(query).parameters.keys() & {
        "seed",
        "output_dir",
        "model_path",
    }
    result_df = query(
        spark, args.data_dir, **{name: getattr(args, name) for name in supported_params}
    )
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in get_query_registry().items():
            print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillstats").setLevel(logging.INFO)
    spark = build_session(args.master)
    if args.command == "query":
        _run_query(spark, args)
    else:
        pipeline = Analysis(spark, args.input, args.output_dir, args.seed)
        if args.command == "analyse":
            lines = (row.line_text for row in pipeline.run().report.toLocalIterator())
        else:
            lines = (line.text for line in pipeline.stored_report())
        for line in lines:
            print(line)
