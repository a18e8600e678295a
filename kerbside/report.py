"""Command line for the batch report.

    spark-submit kerbside/report.py --data DIR --out DIR [--format csv] [--resume]

Loads the six extract tables from ``--data`` (Parquet by default, or
headered CSV files named ``<table>.csv``; ``--file crash_persons=NAME`` names
another), writes the ten analyses as CSV
folders ``sol1`` .. ``sol10`` under ``--out`` and prints one line per
output with its row count.  ``--resume`` keeps outputs a stopped run already
published.  Any failure stops the run with a non-zero exit status; outputs
written before it stay in place.
"""

from __future__ import annotations

import argparse
import os
import sys


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Write the ten crash analyses.")
    parser.add_argument("--data", required=True, help="folder holding the extract tables")
    parser.add_argument("--out", required=True, help="folder to write sol1..sol10 into")
    parser.add_argument("--format", default="parquet", choices=("parquet", "csv"))
    parser.add_argument("--resume", action="store_true",
                        help="keep outputs already published by a stopped run")
    parser.add_argument("--file", action="append", default=[], metavar="TABLE=NAME",
                        help="file name of a table, if it isn't the table's own")
    parser.add_argument("--quote", default='"', help="quote character of CSV files")
    parser.add_argument("--escape", default='"', help="what stands before a quote inside a field")
    parser.add_argument("--single-line", action="store_true",
                        help="no CSV field holds a line break, so files can be split")
    args = parser.parse_args(argv)
    files = dict(pair.split("=", 1) for pair in args.file)
    options = {"quote": args.quote, "escape": args.escape, "multiline": not args.single_line}

    # Run as a script, Python looks for the package in the script's own folder only.
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    if root not in sys.path:
        sys.path.append(root)
    from pyspark.sql import SparkSession

    from kerbside.plans.batch import run_report

    created = SparkSession.getActiveSession() is None
    spark = (SparkSession.builder.appName("kerbside-report")
             .config("spark.ui.enabled", "false").getOrCreate())
    try:
        for row in run_report(spark, args.data, args.out, args.resume, args.format, files, **options).collect():
            print(f"{row['output_name']}\t{row['row_count']}")
    except Exception as error:
        print(f"report failed: {error}", file=sys.stderr)
        return 1
    finally:
        if created:
            spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
