"""Run a job by name: ``python -m tallyline.plans.jobs JOB DATA_DIR [options]``.

The result is printed: one-row reports as ``label: value`` lines, other
results as a table of their first rows (``--rows``), or written in full
with ``--out``.
"""

from __future__ import annotations

import argparse
import sys
from inspect import isfunction

from pyspark.sql import DataFrame

from tallyline.plans import batch, streams
from tallyline.session import build_session

#: Every public function of the two job modules, by name.
JOBS = {name: job for module in (batch, streams) for name, job in vars(module).items()
        if isfunction(job) and job.__module__ == module.__name__ and name[0] != "_"}


def print_result(df: DataFrame, rows: int) -> None:
    """Print a one-row result as labelled lines, anything else as a table."""
    first = df.limit(2).collect()
    if len(first) == 1 and len(df.columns) <= 8:
        for name in df.columns:
            print(f"{name}: {first[0][name]}")
    else:
        df.show(rows, truncate=80)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Run a tallyline job over a data folder.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding the input tables")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--rows", type=int, default=20, help="rows to print")
    parser.add_argument("--out", default=None, help="write the full result as Parquet here")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name, fn in JOBS.items():
            print(f"{name:28s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in JOBS or not args.data_dir:
        parser.error("give a known job and a data folder")
    spark = build_session(args.master)
    result = JOBS[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        print_result(result, args.rows)
    if args.job == "subset_report":
        # The report job also shows the first ten non-blank lines, in file order.
        print("first lines:")
        for row in batch.subset_preview(spark, args.data_dir).orderBy("line_id").collect():
            print(row["line"])
    return 0


if __name__ == "__main__":
    sys.exit(main())
