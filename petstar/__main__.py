"""Command-line runner: `spark-submit --py-files petstar.zip petstar/__main__.py <command> <source_dir>`
or, with PySpark installed locally, `python -m petstar <command> <source_dir>`.

Commands:
  load      load the newest CSV delivery of the source into the flat table; print the import report
  etl       build and write the star schema; print the table row counts
  reports   build the marts, publish the twenty views and print each view
  verify    run the end-of-run checks; exit status 1 if any check fails
  run NAME  run any job of `petstar.jobs` by name and print its result
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from petstar import jobs
from petstar.plans.views import REPORT_VIEWS


def _show(df, rows: int) -> None:
    df.show(rows, truncate=False)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="petstar", description="Retail star-schema jobs on Spark.")
    parser.add_argument("command", choices=["load", "etl", "reports", "verify", "run"])
    parser.add_argument("source_dir", help="folder of the source Parquet tables")
    parser.add_argument("name", nargs="?", help="job name for the run command")
    parser.add_argument("--rows", type=int, default=20, help="rows to print per result")
    parser.add_argument("--expected-rows", type=int, default=10000, help="flat row count the verify command expects")
    parser.add_argument("--ui", action="store_true", help="serve Spark's web UI while the job runs (off by default)")
    args = parser.parse_args(argv)

    builder = SparkSession.builder.appName(f"petstar-{args.command}")
    if not args.ui:
        builder = builder.config("spark.ui.enabled", "false")
    spark = builder.getOrCreate()
    try:
        if args.command == "load":
            result = jobs.run_delivery_load(spark, args.source_dir)
            _show(result.report, args.rows)
            _show(result.rejected, args.rows)
        elif args.command == "etl":
            _show(jobs.star_schema_build(spark, args.source_dir), args.rows)
        elif args.command == "reports":
            _show(jobs.report_marts_build(spark, args.source_dir), args.rows)
            jobs.report_views_publish(spark, args.source_dir)
            for view in REPORT_VIEWS:
                print(f"== {view}")
                _show(spark.table(view), args.rows)
        elif args.command == "verify":
            report = jobs.verification_report(spark, args.source_dir, args.expected_rows)
            _show(report, 100)
            if report.filter("NOT passed").count() > 0:
                return 1
        else:
            if not args.name or not hasattr(jobs, args.name):
                parser.error("run needs the name of a job in petstar.jobs")
            _show(getattr(jobs, args.name)(spark, args.source_dir), args.rows)
        return 0
    finally:
        spark.stop()


if __name__ == "__main__":
    sys.exit(main())
