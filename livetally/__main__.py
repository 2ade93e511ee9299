"""Run one job from the command line, for example with spark-submit (the
package shipped with ``--py-files`` or installed on the cluster):

    spark-submit --py-files livetally.zip --conf spark.checkpoint.dir=s3://bucket/work \\
        livetally/__main__.py chat_stats s3://bucket/exports --out s3://bucket/elements/chat_stats

``python -m livetally --list`` prints the job names. A job that writes its
own tables takes ``--out`` as its destination; for the others ``--out``
names a Parquet folder for the result, replaced whole. Without ``--out`` the
result's row count is printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from livetally.plans import community, documents, editions, incremental, metrics, roster, streams

MODULES = (metrics, documents, roster, editions, incremental, streams, community)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Every job function, by name without the ``_job`` suffix."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.endswith("_job") and callable(fn) and fn.__module__ == module.__name__:
                found[name[: -len("_job")]] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    """Parse the command line and run one job."""
    parser = argparse.ArgumentParser(prog="livetally", description="Run one livetally job.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("source_dir", nargs="?", help="folder of document collections")
    parser.add_argument("--out", help="destination of the job's tables or result")
    parser.add_argument("--salt", help="secret salt of the pseudonyms; default: LIVETALLY_SALT")
    parser.add_argument("--now", type=datetime.fromisoformat, default=datetime.now(timezone.utc), help="time of an ingest; default: the clock")
    parser.add_argument("--recent", type=int, help="months to go back from now; -1 for all")
    parser.add_argument("--skip-current", action=argparse.BooleanOptionalAction, help="leave out the running month")
    parser.add_argument("--pattern", help="months to promote and publish, such as '2022-0[4-6]'")
    parser.add_argument("--first", help="first month of the statistics, YYYY-MM")
    parser.add_argument("--last", help="last month of the statistics, YYYY-MM")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.source_dir:
        parser.error("give a job name from --list and a source folder")
    job = available[args.job]
    spark = SparkSession.builder.appName(f"livetally {args.job}").getOrCreate()
    accepted = inspect.signature(job).parameters
    options = {name: value for name, value in vars(args).items() if name in accepted and name != "source_dir" and value is not None}
    result = job(spark, args.source_dir, **options)
    if args.out and "out" not in accepted:
        result.write.mode("overwrite").parquet(args.out)
    print(f"{args.job}: {result.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
