"""Run one job over a tables folder.

    python -m cartlens trending_products /data/shop
    python -m cartlens daily_trending /data/shop --out /data/reports/daily_trending

Without ``--out`` the first rows are shown; with it the result is written as
Parquet. The session is taken with ``getOrCreate``, so a script submitted
with ``spark-submit`` that calls :func:`main` runs on the submitted cluster.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from cartlens.plans import maintenance, reports, streams


def jobs() -> dict:
    """Every public ``(spark, tables_dir)`` job of the plans modules."""
    found = {}
    for module in (reports, maintenance, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "tables_dir"] and sig.return_annotation == "DataFrame":
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    available = jobs()
    parser = argparse.ArgumentParser(prog="cartlens", description="Run a shop-activity job over a tables folder.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("tables_dir")
    parser.add_argument("--out", help="write the result as Parquet here instead of showing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --out")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"cartlens-{args.job}").getOrCreate()
    result = available[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
