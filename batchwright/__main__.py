"""Command line: ``python -m batchwright <command> ...``.

Commands
  run       write the case and contact workbooks of the next batch of every market
  preview   print the size of the next exports per market without writing files
  land      land the CRM tables from a database into versioned Parquet tables
  refresh   bring landed tables up to date from the rows changed since a time
  validate  classify the approval rows and print the counts per status
"""

from __future__ import annotations

import argparse
import sys

from batchwright.operators.exports import ExportSettings
from batchwright.sources.tables import CrmTables


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="batchwright", description=__doc__,
                                formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = p.add_subparsers(dest="command", required=True)

    run = sub.add_parser("run", help="write the workbooks of the next batch")
    run.add_argument("--tables", required=True, help="folder of <table>.parquet snapshots")
    run.add_argument("--landed", help="folder of landed tables, used for the CRM tables")
    run.add_argument("--approvals", help="folder of approval workbooks, used for the approvals")
    run.add_argument("--out", required=True, help="folder for the workbooks and manifest")
    run.add_argument("--held", nargs="*", default=[], help="markets kept on their batch")
    run.add_argument("--numeric", action="store_true", help="rank batch tags by number, not as text")
    run.add_argument("--contacts-next", action="store_true", help="give contacts the next batch number too")
    run.add_argument("--include-batched", action="store_true", help="keep contacts that carry a batch tag")
    run.add_argument("--prefix", default=ExportSettings.file_prefix)
    run.add_argument("--product", default=ExportSettings.product)
    run.add_argument("--term", type=int, default=ExportSettings.term)
    run.add_argument("--effective-date", default=ExportSettings.effective_date.isoformat())

    preview = sub.add_parser("preview", help="size of the next exports per market")
    preview.add_argument("--tables", required=True)

    land = sub.add_parser("land", help="land the CRM tables from a database")
    land.add_argument("--url", required=True, help="JDBC URL of the CRM database")
    land.add_argument("--out", required=True, help="folder of the landed tables")
    land.add_argument("--driver", help="JDBC driver class")
    land.add_argument("--user")
    land.add_argument("--password")
    land.add_argument("--partitions", type=int, help="parallel reads per table (default: by its size)")

    refresh = sub.add_parser("refresh", help="merge changed rows into the landed tables")
    refresh.add_argument("--url", required=True, help="JDBC URL of the CRM database")
    refresh.add_argument("--landed", required=True, help="folder of the landed tables")
    refresh.add_argument("--since", required=True, help="time of the last landing, such as 2025-01-31T00:00:00")
    refresh.add_argument("--driver", help="JDBC driver class")
    refresh.add_argument("--user")
    refresh.add_argument("--password")

    validate = sub.add_parser("validate", help="classify the approval rows")
    validate.add_argument("--tables", required=True)
    return p


def _properties(args: argparse.Namespace) -> dict[str, str]:
    return {k: v for k in ("driver", "user", "password") if (v := getattr(args, k))}


def main(argv: list[str] | None = None) -> int:
    import datetime as dt

    from batchwright.session import build_session

    args = _parser().parse_args(argv)
    spark = build_session()
    if args.command == "run":
        from batchwright.plans.loading import run_inputs
        from batchwright.plans.publishing import run_outreach
        settings = ExportSettings(product=args.product, term=args.term,
                                  effective_date=dt.date.fromisoformat(args.effective_date),
                                  file_prefix=args.prefix)
        run_outreach(run_inputs(spark, args.tables, args.landed, args.approvals), args.out, held=args.held,
                     settings=settings, numeric=args.numeric, contacts_next=args.contacts_next,
                     include_batched=args.include_batched).orderBy("market", "kind").show(truncate=False)
    elif args.command == "preview":
        from batchwright.plans.exporting import next_batch_preview
        next_batch_preview(spark, args.tables).orderBy("market").show(truncate=False)
    elif args.command == "land":
        from batchwright.sources.jdbc import land_tables
        land_tables(spark, args.url, args.out, properties=_properties(args),
                    partitions=args.partitions).show(truncate=False)
    elif args.command == "refresh":
        from batchwright.sources.jdbc import read_jdbc_table
        from batchwright.sources.refresh import refresh_tables
        refresh_tables(spark, args.landed, lambda name: read_jdbc_table(spark, args.url, name, _properties(args)),
                       dt.datetime.fromisoformat(args.since)).show(truncate=False)
    elif args.command == "validate":
        from pyspark.sql import functions as F

        from batchwright.plans.auditing import classify_approvals
        (classify_approvals(CrmTables(spark, args.tables)).groupBy("status")
         .agg(F.count(F.lit(1)).alias("n")).orderBy("status").show(truncate=False))
    return 0


if __name__ == "__main__":
    sys.exit(main())
