"""Command line: run one analysis over a folder of Parquet tables and write or show its result.

    python -m claimscope risk_by_category /data/retail --output /data/out/risk_by_category
    python -m claimscope --list
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from claimscope.catalog import ANALYSES


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="claimscope", description=__doc__.splitlines()[0])
    parser.add_argument("analysis", nargs="?", help="analysis name (see --list)")
    parser.add_argument("folder", nargs="?", help="folder holding <table>.parquet for the five tables")
    parser.add_argument("--output", help="write the result as Parquet here instead of printing it")
    parser.add_argument("--csv", action="store_true", help="write CSV with a header instead of Parquet")
    parser.add_argument("--list", action="store_true", help="list the analyses and exit")
    args = parser.parse_args(argv)
    if args.list or not args.analysis:
        for name, fn in sorted(ANALYSES.items()):
            print(f"{name:34s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.analysis not in ANALYSES or not args.folder:
        parser.error("give a known analysis and the table folder")
    spark = SparkSession.builder.appName(f"claimscope-{args.analysis}").getOrCreate()
    df = ANALYSES[args.analysis](spark, args.folder)
    if args.output:
        writer = df.write.mode("overwrite")
        (writer.option("header", "true").csv(args.output) if args.csv else writer.parquet(args.output))
    else:
        df.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
