"""Command-line interface to build reports and extracts from CSV files or query Parquet tables."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from reelmill.plans.extracts import DEFAULT_SAMPLE_FRACTION, write_extract
from reelmill.plans.report_job import run_delivery_job, run_report_job
from reelmill.reports.names import DEFAULT_NOUN
from reelmill.sources.csv_files import STANDARD_CSV_OPTIONS, read_catalog, read_ratings
from reelmill.sources.deliveries import read_file_lines

QUERY_PACKAGES = (
    "reports",
    "sources",
    "plans",
    "quality",
    "insights",
    "estimates",
    "audience",
    "models",
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in each package's `queries` module, keyed by name."""
    modules = [
        import_module(f"reelmill.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.appName("reelmill").getOrCreate()


def _reports(arguments: argparse.Namespace) -> None:
    spark = _get_spark_session()
    job_kwargs = {
        name: getattr(arguments, name)
        for name in ("output_path", "dry_run", "exact", "noun")
    }
    if arguments.mixed_headers:
        input_lines = (
            read_file_lines(spark, path)
            for path in (arguments.catalog, arguments.ratings)
        )
        report_sizes = run_delivery_job(*input_lines, **job_kwargs)
    else:
        csv_options = STANDARD_CSV_OPTIONS if arguments.standard_csv else None
        report_sizes = run_report_job(
            spark,
            arguments.catalog,
            arguments.ratings,
            catalog_options=csv_options,
            **job_kwargs,
        )
    report_sizes.show(truncate=False)


def _extract(arguments: argparse.Namespace) -> None:
    spark = _get_spark_session()
    films = read_catalog(
        spark,
        arguments.catalog,
        STANDARD_CSV_OPTIONS if arguments.standard_csv else None,
    )
    ratings = read_ratings(spark, arguments.ratings)
    write_extract(
        films, ratings, arguments.output_path, arguments.share, arguments.seed
    )


def _query(arguments: argparse.Namespace) -> None:
    query = discover_queries()[arguments.name]
    store_kwargs = {"store_path": arguments.store} if arguments.store else {}
    if store_kwargs and "store_path" not in inspect.signature(query).parameters:
        raise SystemExit(
            f"{arguments.name} stores nothing beside its result; leave out --store"
        )
    result = query(_get_spark_session(), arguments.data, **store_kwargs)
    if arguments.output:
        result.write.format(arguments.format).save(arguments.output)
    else:
        result.show()


def _list(_: argparse.Namespace) -> None:
    for name, query in discover_queries().items():
        print(f"{name:28} {inspect.getdoc(query).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reelmill", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    input_parser = argparse.ArgumentParser(add_help=False)
    input_parser.add_argument("catalog", help="the catalog's CSV file or folder")
    input_parser.add_argument("ratings", help="the ratings' CSV file or folder")
    input_parser.add_argument(
        "--standard-csv",
        action="store_true",
        help="catalog cells may hold quotes and line breaks",
    )

    reports_parser = subparsers.add_parser(
        "reports", parents=[input_parser], help="write the five reports as JSON"
    )
    reports_parser.add_argument(
        "output_path", help="the folder under which the report folders are replaced"
    )
    reports_parser.add_argument(
        "--dry-run", action="store_true", help="compute all, write nothing"
    )
    reports_parser.add_argument(
        "--exact", action="store_true", help="keep the ratings' fractions"
    )
    reports_parser.add_argument(
        "--noun", default=DEFAULT_NOUN, help="what folder and column names call films"
    )
    reports_parser.add_argument(
        "--mixed-headers", action="store_true", help="read each file by its own header"
    )
    reports_parser.set_defaults(run=_reports)

    extract_parser = subparsers.add_parser(
        "extract", parents=[input_parser], help="cut small inputs for trial runs"
    )
    extract_parser.add_argument(
        "output_path", help="the folder under which the two extracts are replaced"
    )
    extract_parser.add_argument(
        "--share",
        type=float,
        default=DEFAULT_SAMPLE_FRACTION,
        help="the share of the users",
    )
    extract_parser.add_argument(
        "--seed", type=int, default=0, help="another seed chooses other users"
    )
    extract_parser.set_defaults(run=_extract)

    query_parser = subparsers.add_parser(
        "query", help="run one query over a folder of Parquet tables"
    )
    query_parser.add_argument(
        "name", choices=discover_queries(), metavar="name", help="see the list command"
    )
    query_parser.add_argument(
        "data", help="the folder with films.parquet, ratings.parquet and so on"
    )
    query_parser.add_argument(
        "output", nargs="?", help="a new folder for the result; else a preview"
    )
    query_parser.add_argument(
        "--format", default="parquet", help="the result's file format"
    )
    query_parser.add_argument(
        "--store", help="where the query keeps its model, tables or quarantine"
    )
    query_parser.set_defaults(run=_query)

    subparsers.add_parser("list", help="name and describe the queries").set_defaults(
        run=_list
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. The Spark session is configured by `spark-submit` or Spark's defaults."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("reelmill").setLevel(logging.INFO)
    arguments = _build_parser().parse_args(argv)
    arguments.run(arguments)
