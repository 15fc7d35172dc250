"""Command line: run the daily job or some of its tasks, and repair the warehouse.

    python -m docmart daily --sources PATH --warehouse PATH [--fmt parquet|json] [--loaded-at ISO]
    python -m docmart run TASK... --sources PATH --warehouse PATH [--fmt ...] [--loaded-at ISO]
    python -m docmart undo-tickets --warehouse PATH
    python -m docmart erase USER... --sources PATH --warehouse PATH
    python -m docmart recover --warehouse PATH

``daily`` and ``run`` print what became of each table or task, and exit with 1 if one failed.  All work the same under ``spark-submit``; the session picks up the cluster's settings.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="docmart")
    sub = parser.add_subparsers(dest="command", required=True)
    daily = sub.add_parser("daily", help="load the five collections, then build both marts")
    run = sub.add_parser("run", help="run only the given tasks of the daily job")
    run.add_argument("task", nargs="+", help="such as load_products or build_user_activity_daily")
    erase = sub.add_parser("erase", help="erase users from all tables and keep them out of later loads")
    erase.add_argument("user", nargs="+", help="user ids, matched exactly")
    undo = sub.add_parser("undo-tickets", help="undo the last ticket load that was made to be undone")
    recover = sub.add_parser("recover", help="finish publications a stopped run had marked")
    for command in (daily, run, erase, undo, recover):
        command.add_argument("--warehouse", required=True, help="warehouse root folder")
    for command in (daily, run, erase):
        command.add_argument("--sources", required=True, help="folder holding one file or folder per collection")
    for command in (daily, run):
        command.add_argument("--fmt", default="parquet", choices=["parquet", "json"])
        command.add_argument("--loaded-at", default=None, help="load time stamped on fact rows (ISO 8601)")
    args = parser.parse_args(argv)

    from docmart.plans import history, pipeline, privacy
    from docmart.session import prepare
    from docmart.sources.warehouse import Warehouse

    spark = prepare(SparkSession.builder.appName("docmart").getOrCreate())
    wh = Warehouse(spark, args.warehouse)
    if args.command == "recover":
        print(json.dumps({"finished": wh.recover()}))
        return 0
    if args.command == "undo-tickets":
        history.undo_ticket_load(wh)
        outcome = {"support_tickets": "undone", "support_efficiency_daily": "undone"}
    elif args.command == "erase":
        privacy.erase(wh, args.sources, args.user)
        outcome = {"users": "erased"}
    elif args.command == "run":
        outcome = pipeline.run_tasks(wh, args.sources, args.task, args.loaded_at, args.fmt)
    else:
        outcome = pipeline.run_pipeline(wh, args.sources, args.loaded_at, fmt=args.fmt)
        wh.declare_tables()
    counts = {r["table_name"]: r["row_count"] for r in pipeline.table_counts(wh).collect()}
    print(json.dumps({"outcome": outcome, "rows": counts}))
    return 0 if all(not v.startswith("failed") for v in outcome.values()) else 1


if __name__ == "__main__":
    sys.exit(main())
