"""Run one query over a folder of tables.

    python -m quire QUERY FOLDER [--out PATH] [--show N] [--local]

QUERY is a function name of ``quire.plans.queries`` (for example
``format_availability`` or ``harvest_to_batches``).  With ``--out`` the result
is written as Parquet; otherwise its first rows are printed.  ``--local`` starts
a local session; without it the session of ``spark-submit`` is used.  Jobs that keep a store take
``--job-folder``, and ``--change`` for a new change of the store kept there.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from quire.plans import queries
from quire.session import local_session


def available() -> list[str]:
    """Names of the queries that can be run."""
    return sorted(
        name for name, fn in inspect.getmembers(queries, inspect.isfunction)
        if fn.__module__ == queries.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="quire", description="Run one catalogue query.")
    parser.add_argument("query", choices=available(), metavar="QUERY")
    parser.add_argument("folder", help="folder holding the landing tables")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--local", action="store_true", help="start a local session")
    parser.add_argument("--job-folder", help="folder in which a job's store and progress last between runs")
    parser.add_argument("--change", help="name of this change of the store; each name applies once")
    args = parser.parse_args(argv)
    chosen = {"job_folder": args.job_folder, "change": args.change}
    options = {name: value for name, value in chosen.items() if value}
    if unknown := set(options) - set(inspect.signature(getattr(queries, args.query)).parameters):
        parser.error(f"{args.query} takes no {', '.join(sorted(unknown))}")
    spark = local_session() if args.local else SparkSession.builder.getOrCreate()
    result = getattr(queries, args.query)(spark, args.folder, **options)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
