"""Command line: publish a release, or run one job and write its rows.

    spark-submit --py-files statusfold.zip statusfold/__main__.py release fauna IN_DIR OUT_DIR
    python -m statusfold run fauna_checklist IN_DIR OUT_PATH [--format parquet|csv]

The Spark session comes from the launcher (``spark-submit`` settings); release
runs need ``spark.checkpoint.dir`` to point at storage all executors share.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from statusfold import jobs
from statusfold.plans import release


def _job_names() -> list[str]:
    return sorted(
        name
        for name in dir(jobs)
        if not name.startswith("_") and callable(getattr(jobs, name)) and getattr(jobs, name).__module__ == jobs.__name__
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="statusfold", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    rel = sub.add_parser("release", help="publish the checklist and regional table of one kingdom")
    rel.add_argument("dataset", choices=sorted(release.DATASETS))
    rel.add_argument("input_dir")
    rel.add_argument("output_root")
    run = sub.add_parser("run", help="run one job and write its rows")
    run.add_argument("job", choices=_job_names())
    run.add_argument("input_dir")
    run.add_argument("output_path")
    run.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    args = parser.parse_args(argv)

    spark = (
        SparkSession.builder.appName(f"statusfold-{args.command}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    if args.command == "release":
        report = release.run_release(spark, args.input_dir, args.output_root, args.dataset)
        for row in report.collect():
            print(f"{args.dataset}/{row['layer']}: {row['rows']} rows")
        return 0
    df = getattr(jobs, args.job)(spark, args.input_dir)
    writer = df.write.mode("overwrite")
    if args.format == "csv":
        writer.option("header", True).csv(args.output_path)
    else:
        writer.parquet(args.output_path)
    return 0


if __name__ == "__main__":
    sys.exit(main())
