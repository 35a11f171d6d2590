"""Command-line entry for the three sales pipelines.

  python -m tallyline.pipelines year-totals --folder DIR [--out URI] [--overwrite]
  python -m tallyline.pipelines export --folder DIR [--table NAME] [--out URI] [--overwrite]
  python -m tallyline.pipelines load --rows N [--seed S] [--documented-ranges]

The source table is read from the database when a JDBC URL is configured
(``spark.tallyline.jdbc.url`` / ``TALLYLINE_JDBC_URL`` with ``..._TABLE``,
``..._USER``, ``..._PASSWORD``, ``..._DRIVER``), else from ``DIR/<table>.parquet``.
The CSV target comes from ``--out`` or ``spark.tallyline.sink.*`` /
``TALLYLINE_SINK_*`` (folder, or endpoint, bucket, object name and keys).
Settings are resolved when the job starts; the password and keys are never
printed. Each run reports rows and wall time.
"""

from __future__ import annotations

import argparse
import json
import sys
import time

from tallyline import session as S
from tallyline.operators.generate import DOCUMENTED_RANGES, SalesRanges, generate_sales
from tallyline.operators.sales import year_totals
from tallyline.plans.sales import read_sales
from tallyline.sources import jdbc
from tallyline.sources.object_store import sink_settings_from, write_headerless_csv


def run_year_totals(spark, folder: str, out: str | None, overwrite: bool, table: str = "year_sales") -> dict:
    result = year_totals(read_sales(spark, folder, table=table))
    return write_headerless_csv(spark, result, sink_settings_from(spark, folder=out), overwrite=overwrite)


def run_export(spark, folder: str, out: str | None, overwrite: bool, table: str = "year_sales") -> dict:
    source = read_sales(spark, folder, table=table, partitioned=True)
    return write_headerless_csv(spark, source, sink_settings_from(spark, folder=out), overwrite=overwrite)


def run_load(spark, rows: int, seed: int, documented: bool, batch_size: int = 500) -> dict:
    """Generate rows and load them into the configured keyed table, replacing it."""
    settings = jdbc.settings_from(spark)
    if settings is None:
        raise SystemExit("load needs a JDBC URL and table (spark.tallyline.jdbc.* or TALLYLINE_JDBC_*)")
    start = time.monotonic()
    df = generate_sales(spark, rows, seed, DOCUMENTED_RANGES if documented else SalesRanges())
    jdbc.replace_table(spark, df, settings, keys=["product_id", "year"], batch_size=batch_size)
    return {"rows": rows, "seconds": time.monotonic() - start, "table": settings.table}


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="tallyline.pipelines")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("year-totals", "export"):
        p = sub.add_parser(name)
        p.add_argument("--folder", default=".")
        p.add_argument("--table", default="year_sales")
        p.add_argument("--out")
        p.add_argument("--overwrite", action="store_true")
    p = sub.add_parser("load")
    p.add_argument("--rows", type=int, default=3_000_000)
    p.add_argument("--seed", type=int, default=0)
    p.add_argument("--documented-ranges", action="store_true")
    p.add_argument("--batch-size", type=int, default=500)
    args = parser.parse_args(argv)
    spark = S.build_session(f"tallyline-{args.command}")
    if args.command == "year-totals":
        report = run_year_totals(spark, args.folder, args.out, args.overwrite, args.table)
    elif args.command == "export":
        report = run_export(spark, args.folder, args.out, args.overwrite, args.table)
    else:
        report = run_load(spark, args.rows, args.seed, args.documented_ranges, args.batch_size)
    print(json.dumps(report))
    return 0


if __name__ == "__main__":
    sys.exit(main())

