"""Command line for the league jobs: backfill, refresh, export, validate, report, query, streams.

Run with ``spark-submit --py-files crease.zip crease/cli.py ...`` or ``python -m crease.cli ...``;
the Spark master and resources come from the launcher.  Every command takes the folder holding the tables.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import functions as F

from crease.operators import (audit, batting, bowling, fuzzy, identity, insights, matches, news, normalize, partnerships, reported, search,
                              star, teams, venues, weather)
from crease.plans import backfill, loads, merges, refresh, repairs
from crease.plans.store import run_folder
from crease.session import build_session
from crease.sources import archive, export, feeds, html_pages, snapshots
from crease.sources.tables import Tables
from crease.streaming import streams

#: Every job of the league modules by name: functions called ``<name>_job`` that take the session and the table folder.
QUERIES = {name.removesuffix("_job"): job for module in (
    audit, batting, bowling, fuzzy, identity, insights, matches, news, normalize, partnerships, reported, search, star, teams, venues, weather,
    backfill, loads, merges, refresh, repairs, archive, export, feeds, html_pages, snapshots, streams)
    for name, job in vars(module).items() if name.endswith("_job")}


def main(argv: list[str] | None = None) -> int:
    ap = argparse.ArgumentParser(prog="crease")
    sub = ap.add_subparsers(dest="cmd", required=True)
    b = sub.add_parser("backfill", help="load landed archive documents into the league tables")
    b.add_argument("tables")
    b.add_argument("--first-season", type=int)
    b.add_argument("--last-season", type=int)
    b.add_argument("--player-sources", help="player_sources folder of an earlier backfill")
    r = sub.add_parser("refresh", help="recompute and store the six aggregates")
    r.add_argument("tables")
    r.add_argument("--target")
    e = sub.add_parser("export", help="export league tables")
    e.add_argument("tables")
    e.add_argument("output")
    e.add_argument("--format", default="parquet", choices=sorted(export.FORMATS))
    e.add_argument("--season", type=int)
    v = sub.add_parser("validate", help="run the audit report; exit status follows its total")
    v.add_argument("tables")
    q = sub.add_parser("query", help="run one job and show or write its result")
    q.add_argument("name", choices=sorted(QUERIES), metavar="name", help=", ".join(sorted(QUERIES)))
    q.add_argument("tables")
    q.add_argument("--output")
    s = sub.add_parser("stream-updates", help="apply landed schedule snapshots as they arrive")
    s.add_argument("landing", help="folder or glob of landed payload files")
    s.add_argument("tables")
    s.add_argument("--root")
    s.add_argument("--every", help="trigger interval, e.g. '30 minutes'; once when absent")
    args = ap.parse_args(argv)

    spark = build_session()
    t = Tables(spark, args.tables)
    if args.cmd == "backfill":
        state = {n: getattr(t, n) for n in backfill.STATE_TABLES}
        folder = run_folder(spark, "historical_backfill")
        crosswalk = spark.read.parquet(args.player_sources) if args.player_sources else identity.empty_crosswalk(spark)
        log = backfill.historical_backfill(state, t.match_archive, crosswalk, folder, args.first_season,
                                           args.last_season)["run_log"]
        log.orderBy("season").show(100, truncate=False)
        print(f"written to {folder}")
        return 0 if log.where(F.col("status") != "success").count() == 0 else 1
    if args.cmd == "refresh":
        target = args.target or run_folder(spark, "aggregates")
        frames = refresh.aggregate_frames(t, rollup_folder=run_folder(spark, "rollups"))
        refresh.refresh_aggregates(spark, frames, target).show(truncate=False)
        return 0
    if args.cmd == "export":
        export.export_tables({n: getattr(t, n) for n in export.EXPORT_TABLES}, args.output, args.format,
                             args.season).show(truncate=False)
        return 0
    if args.cmd == "validate":
        report = audit.audit_report(t).cache()
        report.orderBy("family", "check_name").show(500, truncate=False)
        return audit.audit_exit_code(report)
    if args.cmd == "query":
        df = QUERIES[args.name](spark, args.tables)
        if args.output:
            df.write.mode("overwrite").parquet(args.output)
        else:
            df.show(50, truncate=False)
        return 0
    if args.cmd == "stream-updates":
        root = args.root or run_folder(spark, "stream_match_updates")
        states = streams.stream_match_updates(spark, args.landing, t, root, args.every)
        streams.current_matches(states).orderBy("season", "match_number").show(100, truncate=False)
        return 0
    return 2


if __name__ == "__main__":
    sys.exit(main())
