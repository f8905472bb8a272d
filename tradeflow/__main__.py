"""Run one report or job and write its result as Parquet.

    python -m tradeflow REPORT DATA_DIR OUT_DIR [--param NAME=JSON ...]
    spark-submit --py-files tradeflow.zip tradeflow/__main__.py REPORT DATA_DIR OUT_DIR
    python -m tradeflow --list

``DATA_DIR`` holds the landed tables; ``--param`` passes a report's own
parameters as JSON values, e.g. ``--param products='["Vanilla pods"]'``.
"""

from __future__ import annotations

import argparse
import json
import sys

from tradeflow.plans.catalog import REPORTS


def parse_params(pairs: list[str]) -> dict:
    params = {}
    for pair in pairs:
        name, _, text = pair.partition("=")
        if not name or not _:
            raise SystemExit(f"--param wants NAME=JSON, got {pair!r}")
        params[name] = json.loads(text)
    return params


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tradeflow", description=__doc__.splitlines()[0])
    parser.add_argument("report", nargs="?", help="report or job name")
    parser.add_argument("data_dir", nargs="?", help="folder holding the landed tables")
    parser.add_argument("out_dir", nargs="?", help="where to write the result as Parquet")
    parser.add_argument("--param", action="append", default=[], help="NAME=JSON report parameter")
    parser.add_argument("--mode", default="errorifexists", help="save mode for the result")
    parser.add_argument("--list", action="store_true", help="list the reports and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(REPORTS))
        return 0
    if not (args.report and args.data_dir and args.out_dir):
        parser.error("REPORT, DATA_DIR and OUT_DIR are required")
    if args.report not in REPORTS:
        parser.error(f"unknown report {args.report!r}; see --list")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"tradeflow-{args.report}").getOrCreate()
    df = REPORTS[args.report](spark, args.data_dir, **parse_params(args.param))
    df.write.mode(args.mode).parquet(args.out_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
