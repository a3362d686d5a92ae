"""Command line: run a named query over a folder of tables and store its result.

    python -m logweave list
    python -m logweave run top_urls_by_sequence --tables /warehouse/logs --out /reports/top10
    python -m logweave job flow_sum_job lines=/logs/flow out=/reports/totals
    spark-submit --py-files logweave.zip logweave/__main__.py run flow_sum --tables ... --out ...

The result is written as Parquet (or ``--format csv``/``json``) to ``--out``.
Existing output folders are refused unless ``--overwrite`` is given.  The exit
status is 0 after success and 1 after a failure.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from logweave.plans import jobs, queries
from logweave.sources.lines import read_text_lines

HELPERS = {"sequence_sessions", "rank_sessions", "sequence_join", "rank_join"}


def named_queries() -> dict:
    """Name -> function of every query taking ``(spark, base)``."""
    return {
        name: fn for name, fn in inspect.getmembers(queries, inspect.isfunction)
        if fn.__module__ == queries.__name__ and not name.startswith("_") and name not in HELPERS
    }


def text_jobs() -> dict:
    """Name -> function of every job over raw text lines."""
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction) if name.endswith("_job")}


def run_text_job(spark, name: str, values: list[str], overwrite: bool = False) -> dict[str, str]:
    """Run a job with ``parameter=value`` pairs; returns its output folders.

    Parameters that take lines are folders of text files, read in file order;
    ``prefix_buckets`` is a Parquet table.  An existing output folder is refused
    unless ``overwrite`` is set.
    """
    given = dict(v.split("=", 1) for v in values)
    parameters = inspect.signature(text_jobs()[name]).parameters
    missing = [p for p in parameters.values() if p.default is p.empty and p.name not in given]
    if missing or given.keys() - parameters.keys():
        raise ValueError(f"{name} takes {', '.join(parameters)}")
    if "mode" in parameters:
        given.setdefault("mode", "overwrite" if overwrite else "errorifexists")
    for key, value in given.items():
        if key == "prefix_buckets":
            given[key] = spark.read.parquet(value)
        elif key.endswith("lines"):
            given[key] = read_text_lines(spark, value)
        elif isinstance(parameters[key].default, int):
            given[key] = int(value)
    return text_jobs()[name](**given).outputs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="logweave", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the named queries")
    run = sub.add_parser("run", help="run one named query")
    run.add_argument("name")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    run.add_argument("--out", required=True, help="folder to write the result to")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    run.add_argument("--overwrite", action="store_true")
    job = sub.add_parser("job", help="run one job over folders of raw text files")
    job.add_argument("name", choices=sorted(text_jobs()))
    job.add_argument("values", nargs="+", metavar="parameter=value", help="for example lines=/logs/flow out=/reports/totals")
    job.add_argument("--overwrite", action="store_true", help="replace existing output folders")
    args = parser.parse_args(argv)
    try:
        return run_command(parser, args)
    except Exception as failure:
        print(f"{args.command} failed: {failure}", file=sys.stderr)
        return 1


def run_command(parser: argparse.ArgumentParser, args: argparse.Namespace) -> int:
    """Do what the parsed arguments ask for; returns the exit status."""
    available = named_queries()
    if args.command == "list":
        for name, fn in sorted(available.items()):
            print(f"{name}: {(inspect.getdoc(fn) or '').splitlines()[0]}")
        return 0
    if args.command == "job":
        from logweave.config import build_session

        for name, folder in run_text_job(build_session(), args.name, args.values, args.overwrite).items():
            print(f"{name}: {folder}")
        return 0
    if args.name not in available:
        parser.error(f"unknown query {args.name!r}; see 'python -m logweave list'")
    from logweave.config import build_session

    spark = build_session()
    result = available[args.name](spark, args.tables)
    writer = result.write.mode("overwrite" if args.overwrite else "errorifexists").format(args.format)
    if args.format == "csv":
        writer = writer.option("header", "true")
    writer.save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
