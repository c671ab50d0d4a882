"""Run one job: ``python -m camadas JOB DATA_DIR [--out PATH] [--show N]``
(or this file through ``spark-submit`` with the package on the Python path).

Without ``--out`` the first rows are shown; with it the result is written as
Parquet to PATH (which must not exist yet).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from camadas.jobs import available


def main(argv: list[str] | None = None) -> int:
    jobs = available()
    parser = argparse.ArgumentParser(prog="camadas", description="Run one warehouse job.")
    parser.add_argument("job", choices=sorted(jobs), metavar="JOB", help="job name, e.g. warehouse_build")
    parser.add_argument("data_dir", help="folder holding one <table>.parquet per bronze source")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)

    spark = (
        SparkSession.builder.appName(f"camadas-{args.job}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    result = jobs[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
