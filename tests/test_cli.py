"""The command line writes a report table that equals the job's result."""

from __future__ import annotations

import os

from lobbylens import cli
from lobbylens.plans import reports


def test_report_job_writes_its_table(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "sf0.001")
    out = str(tmp_path / "augments")
    cli.main(["augment-stats", "--tables", tables, "--output", out])
    written = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert written and written == sorted(tuple(r) for r in reports.augment_stats(spark, tables).collect())


def test_arguments():
    args = cli.parse_args(["daily-refresh", "--tables", "/data", "--run-date", "2026-05-20", "--output", "/out"])
    assert args.job == "daily-refresh" and args.run_date.isoformat() == "2026-05-20" and args.output == "/out"
