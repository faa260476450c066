"""Run one query from the command line and store its result.

    spark-submit -m jobmediator QUERY SOURCE_DIR OUTPUT [--as-of DATE] [--state-root DIR] ...

or ``python -m jobmediator ...`` with a local Spark.  ``QUERY`` is any job of
:mod:`jobmediator.jobs` or :mod:`jobmediator.streaming.jobs`; the result is
written as Parquet to ``OUTPUT`` (replacing it).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from jobmediator import jobs
from jobmediator.streaming import jobs as stream_jobs

#: Parameters of queries that can be given on the command line.
OPTIONS = {
    "as_of": "reference date (YYYY-MM-DD) for date-relative queries",
    "at": "instant (ISO 8601) for offers_as_of_time",
    "sector": "the job seeker's sector, for recommendations",
    "city": "the job seeker's city, for recommendations",
    "line": "transport line to list offers for",
    "root": "folder of the published versions, for full_reload",
    "out_dir": "folder in which a query publishes its tables",
    "state_root": "folder of a stream's state; a later run with the same folder continues",
}


def available() -> dict:
    found = {}
    for module in (jobs, stream_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            returns_frame = sig.return_annotation in ("DataFrame", "pyspark.sql.DataFrame")
            if list(sig.parameters)[:2] == ["spark", "source_dir"] and returns_frame:
                found[name] = fn
    return found


def main(argv=None) -> int:
    queries = available()
    parser = argparse.ArgumentParser(prog="jobmediator", description=__doc__.split("\n")[0])
    parser.add_argument("query", choices=sorted(queries))
    parser.add_argument("source_dir")
    parser.add_argument("output")
    for name, text in OPTIONS.items():
        parser.add_argument(f"--{name.replace('_', '-')}", help=text)
    args = parser.parse_args(argv)

    fn = queries[args.query]
    kwargs = {name: getattr(args, name) for name in OPTIONS if getattr(args, name) is not None}
    unknown = kwargs.keys() - inspect.signature(fn).parameters
    if unknown:
        parser.error(f"{args.query} takes no {', '.join(sorted(unknown))}")
    spark = SparkSession.builder.appName(f"jobmediator-{args.query}").getOrCreate()
    fn(spark, args.source_dir, **kwargs).write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
