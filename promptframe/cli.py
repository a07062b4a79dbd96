"""Run a built-in query, or ask a question about your own tables."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from promptframe.plans.answering import answer_question
from promptframe.queries import (
    catalog,
    hosted,
    letter_reports,
    letters,
    retrieval,
    text_to_sql,
    vocabulary,
)
from promptframe.queries.hosted_settings import (
    create_hosted_embedder,
    create_hosted_model,
)
from promptframe.session import create_local_session, session_settings

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    vocabulary,
    letters,
    letter_reports,
    catalog,
    retrieval,
    text_to_sql,
    hosted,
)


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in a query module, keyed by name."""
    return {
        name: member
        for name, member in inspect.getmembers(module, inspect.isfunction)
        if member.__module__ == module.__name__ and not name.startswith("_")
    }


def get_available_queries() -> dict[str, Query]:
    """Return all built-in queries, keyed by name."""
    return {
        name: query
        for module in QUERY_MODULES
        for name, query in get_module_queries(module).items()
    }


def main(
    argv: Sequence[str] | None = None, queries: dict[str, Query] | None = None
) -> None:
    """Parse and run a CLI command. ``queries`` defaults to the built-in queries."""
    queries = queries or get_available_queries()
    arguments = _build_parser(queries).parse_args(argv)
    if arguments.command == "list":
        print(
            "\n".join(
                f"{name:30} {inspect.getdoc(query)}" for name, query in queries.items()
            )
        )
        return
    builder = SparkSession.builder.appName("promptframe")
    spark = (
        create_local_session(arguments.cores)
        if arguments.cores
        else builder.getOrCreate()
    )
    with session_settings(spark, dict(arguments.conf)):
        arguments.action(spark, arguments)


def _run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    local_path = Path(arguments.data_dir)
    data_dir = str(local_path.resolve()) if local_path.is_dir() else arguments.data_dir
    _write_or_show(
        arguments.queries[arguments.query](spark, data_dir), arguments.output
    )


def _ask(spark: SparkSession, arguments: argparse.Namespace) -> None:
    embedder = create_hosted_embedder(spark)
    model = create_hosted_model(spark)
    answer = answer_question(
        spark, arguments.question, embedder, model, arguments.namespace
    )
    print(answer.sql)
    _write_or_show(answer.rows, arguments.output)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=60)


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def _build_parser(queries: dict[str, Query]) -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--output", help="a new folder for the result; else a few rows are shown"
    )
    common_parser.add_argument(
        "--cores", type=int, help="run on this machine with so many cores"
    )
    common_parser.add_argument(
        "--conf", type=_setting, action="append", default=[], metavar="KEY=VALUE"
    )

    parser = argparse.ArgumentParser(prog="promptframe", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the queries and what they do")

    run_parser = subparsers.add_parser(
        "run", parents=[common_parser], help="run one query"
    )
    run_parser.add_argument("query", choices=queries, metavar="QUERY")
    run_parser.add_argument("data_dir", help="the folder that holds the input datasets")
    run_parser.set_defaults(action=_run, queries=queries)

    ask_parser = subparsers.add_parser(
        "ask", parents=[common_parser], help="answer a question with hosted models"
    )
    ask_parser.add_argument("question")
    ask_parser.add_argument(
        "--namespace", help="whose tables to use; by default the current one"
    )
    ask_parser.set_defaults(action=_ask)
    return parser
