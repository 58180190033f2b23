"""Command line for scheduled runs.

    spark-submit --py-files loanbook.zip loanbook/cli.py daily --input /data/loans --output /data/ledger \
        --date 2022-06-15
    spark-submit --py-files loanbook.zip loanbook/cli.py backfill --input /data/loans --output /data/ledger
    python -m loanbook.cli quarantine --input /data/loans --output /data/quarantine/2022-06-15

``daily`` replaces one business date's partition of the ledger folder,
``backfill`` books every date not yet recorded as complete (safe to rerun after
a stop), ``quarantine`` splits the inputs into clean and set-aside rows. The
session comes from ``spark-submit``; the recommended settings of
``loanbook.session`` are applied where the submit command leaves them unset.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from loanbook.session import RECOMMENDED_SETTINGS


def _session() -> SparkSession:
    spark = SparkSession.builder.appName("loanbook").getOrCreate()
    for key, value in RECOMMENDED_SETTINGS.items():
        if key.startswith("spark.sql.") and spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="loanbook")
    sub = parser.add_subparsers(dest="command", required=True)
    daily = sub.add_parser("daily", help="book one business date into its ledger partition")
    daily.add_argument("--date", required=True)
    backfill = sub.add_parser("backfill", help="book every business date not yet complete")
    backfill.add_argument("--dates-per-job", type=int, default=31)
    quarantine = sub.add_parser("quarantine", help="split inputs into clean and quarantined rows")
    for command in (daily, backfill, quarantine):
        command.add_argument("--input", required=True, help="folder holding the four input tables")
        command.add_argument("--output", required=True)
    for command in (daily, backfill):
        command.add_argument("--cutoff", default=None, help="cutoff date to stamp (default: the run date)")
    args = parser.parse_args(argv)

    spark = _session()
    if args.command == "daily":
        from loanbook.plans.storage.jobs import ledger_daily_write

        rows = ledger_daily_write(spark, args.input, args.date, args.cutoff, output_folder=args.output).count()
    elif args.command == "backfill":
        from loanbook.plans.storage.jobs import ledger_backfill

        rows = ledger_backfill(
            spark, args.input, args.cutoff, output_folder=args.output, dates_per_job=args.dates_per_job
        ).count()
    else:
        from loanbook.plans.quality.jobs import inputs_quarantine

        rows = inputs_quarantine(spark, args.input, output_folder=args.output).count()
    print(f"{args.command}: {rows} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
