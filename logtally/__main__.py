"""Command line: ``python -m logtally JOB [--tables DIR] [--log PATH] ... [--save PATH | --show N]``.

Every batch job of :mod:`logtally.plans` is available under its own name. Inputs come from
``--tables`` (a folder of ``<table>.parquet``) or from explicit paths (``--log``, ``--rules``,
``--persons``, ``--lines``, ...). Jobs that read a database take ``--url``, ``--table`` and
``--property name=value``. Job parameters are passed as ``--set name=value``. The result is
shown (``--show``, default 20 rows) or written as Parquet (``--save``).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from logtally.plans import access, clients, courses, logs, members, pages, persons, salary, words

MODULES = (courses, access, clients, pages, logs, persons, members, salary, words)
PATH_OPTIONS = ("log", "rules", "persons", "lines", "members", "countries", "salary", "out", "quarantine", "store", "visits")


def jobs() -> dict:
    """Batch jobs by name: the public jobs of every plans module."""
    return {name: getattr(module, name) for module in MODULES for name in module.__all__}


def parse_value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> int:
    available = jobs()
    parser = argparse.ArgumentParser(prog="python -m logtally", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("--tables", help="folder holding <table>.parquet inputs")
    parser.add_argument("--url", help="JDBC URL, for the jobs that read a database")
    parser.add_argument("--table", help="database table name")
    parser.add_argument("--property", action="append", default=[], metavar="NAME=VALUE", help="JDBC property")
    for option in PATH_OPTIONS:
        parser.add_argument(f"--{option}")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="job parameter")
    parser.add_argument("--save", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not saving")
    args = parser.parse_args(argv)

    fn = available[args.job]
    accepted = inspect.signature(fn).parameters
    kwargs = {o: getattr(args, o) for o in PATH_OPTIONS if getattr(args, o) is not None}
    for item in args.set:
        name, _, value = item.partition("=")
        kwargs[name] = parse_value(value)
    unknown = sorted(set(kwargs) - set(accepted))
    if unknown:
        parser.error(f"{args.job} does not take {', '.join(unknown)}")

    spark = SparkSession.builder.appName(f"logtally-{args.job}").getOrCreate()
    if "url" in accepted:
        if not args.url:
            parser.error(f"{args.job} needs --url")
        properties = dict(item.partition("=")[::2] for item in args.property)
        table = {"table": args.table} if args.table else {}
        result = fn(spark, args.url, properties=properties, **table, **kwargs)
    else:
        inputs = [args.tables] if "tables" in accepted else []
        result = fn(spark, *inputs, **kwargs)
    if args.save:
        result.write.mode("errorifexists").parquet(args.save)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
