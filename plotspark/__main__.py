"""Run one job over a tables folder and write its result.

    python -m plotspark JOB TABLES OUT [--format parquet|csv] [--master local[*]]

JOB is any public job of ``plotspark.plans`` (for example
``observed_environment`` or ``mapped_environment``); CSV output is UTF-8
with a header and NA for NULL.
"""

from __future__ import annotations

import argparse
import importlib

from plotspark.session import build_session
from plotspark.sources.csv import write_csv

MODULES = ["observed", "sites", "mapped", "taxonomy", "quality"]


def find_job(name: str):
    for module in MODULES:
        mod = importlib.import_module(f"plotspark.plans.{module}")
        fn = getattr(mod, name, None)
        if callable(fn) and not name.startswith(("_", "write_")):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m plotspark", description=__doc__.split("\n")[0])
    parser.add_argument("job")
    parser.add_argument("tables", help="folder holding <table>.parquet inputs")
    parser.add_argument("out", help="output folder")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--mode", default="overwrite")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    df = find_job(args.job)(spark, args.tables)
    if args.format == "csv":
        write_csv(df, args.out, mode=args.mode)
    else:
        df.write.mode(args.mode).parquet(args.out)
    spark.stop()


if __name__ == "__main__":
    main()
