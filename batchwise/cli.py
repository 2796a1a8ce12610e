"""Command-line entry for the analysis job.

    python -m batchwise.cli analyze --data-dir DIR --table T --date YYYY-MM-DD [--warehouse ROOT]

The date argument is checked before any Spark session is opened; the table
is checked against the registry before anything is read from the facts.
Exit code 0 means the job ran (also when the day had no rows and nothing was
written), 1 means a bad argument or a failure. The session is always stopped.
"""

from __future__ import annotations

import argparse
import logging
import sys

from batchwise.functions.dates import normalize_date_arg

log = logging.getLogger("batchwise.cli")


def check_date(text: str) -> str | None:
    try:
        return normalize_date_arg(text)
    except ValueError as exc:
        log.error("%s", exc)
        return None


def run_analysis(spark, data_dir: str, table: str, day: str, wh=None, root: str | None = None) -> tuple[int, bool]:
    """Analyse one (table, date) call; returns (exit_code, wrote_stats)."""
    from batchwise.jobs import loads
    from batchwise.sources.feed import Feed
    from batchwise.tables.warehouse import Warehouse

    day = check_date(day)
    if day is None:
        return 1, False
    feed = Feed(spark, data_dir)
    known = {t["table_name"]: t for t in loads.targets(feed)}
    if table not in known:
        log.error("unknown table %r", table)
        return 1, False
    if wh is None:
        wh = Warehouse.open(spark, root, "analyze-cli")
        loads.ensure_facts(wh, feed, known[table])
    out = loads.analyze(wh, table, known[table]["stats_table"], day)
    return 0, out is not None


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="batchwise")
    sub = parser.add_subparsers(dest="command", required=True)
    a = sub.add_parser("analyze", help="compute and write one date's statistics for one table")
    a.add_argument("--data-dir", required=True)
    a.add_argument("--table", required=True)
    a.add_argument("--date", required=True)
    a.add_argument("--warehouse", help="folder of the tables that earlier jobs wrote; a scratch workspace if not given")
    args = parser.parse_args(argv)
    if check_date(args.date) is None:
        return 1
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName("batchwise-analyze").getOrCreate()
    try:
        code, wrote = run_analysis(spark, args.data_dir, args.table, args.date, root=args.warehouse)
        log.info("exit %d, statistics written: %s", code, wrote)
        return code
    except Exception:
        log.exception("analysis failed")
        return 1
    finally:
        spark.stop()


if __name__ == "__main__":
    sys.exit(main())
