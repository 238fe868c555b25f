"""Command line for scheduled runs: ``python -m lobbylens <job> --tables DIR [options]``.

Submit it with ``spark-submit`` on a cluster; the session comes from the
submit configuration (set ``spark.checkpoint.dir`` to shared storage).
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from lobbylens.operators.reports import order_report
from lobbylens.plans import lake, refresh, reports
from lobbylens.rules import CURRENT_PATCH

REPORT_JOBS = {
    "augment-stats": reports.augment_stats,
    "champ-stats": reports.champ_stats,
    "trait-stats": reports.trait_stats,
    "top-champion-items": reports.top_champion_items,
    "item-stats": reports.item_stats,
}


def parse_args(argv=None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="lobbylens", description=__doc__)
    parser.add_argument("job", choices=["daily-refresh", "backfill", *REPORT_JOBS])
    parser.add_argument("--tables", required=True, help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--output", help="folder to write results to (reports: a Parquet table)")
    parser.add_argument("--run-date", type=dt.date.fromisoformat, default=dt.date.today(),
                        help="the run's date; the ingest covers the day before it (default: today)")
    parser.add_argument("--patch", help=f"default: the feed's patch of the run date (daily-refresh), else {CURRENT_PATCH}")
    return parser.parse_args(argv)


def main(argv=None) -> None:
    args = parse_args(argv)
    spark = SparkSession.builder.appName(f"lobbylens-{args.job}").getOrCreate()
    if args.job == "daily-refresh":
        refresh.daily_refresh(spark, args.tables, args.run_date, args.patch, output_root=args.output).show(truncate=False)
    elif args.job == "backfill":
        lake.backfill_match_lake(spark, args.tables, args.patch or CURRENT_PATCH, lake_path=args.output).groupBy("ingest_date").count().show()
    else:
        result = REPORT_JOBS[args.job](spark, args.tables, args.patch or CURRENT_PATCH)
        if args.output:
            order_report(args.job.replace("-", "_"), result).write.mode("overwrite").parquet(args.output)
        else:
            result.show(50, truncate=False)
