"""Command line for the scheduled jobs.

    python -m pitchlake land --src TABLES --dest LAKE --process-date 2022-04-10
    python -m pitchlake landed-to-silver --src TABLES --dest LAKE --process-date 2022-04-10
    python -m pitchlake refresh --src TABLES --dest LAKE --process-date 2022-04-10
    python -m pitchlake bronze-to-silver --src TABLES --dest LAKE --process-date 2022-04-10
    python -m pitchlake gold --dest LAKE
    python -m pitchlake rebuild --src TABLES --dest LAKE --start 2022-04-01 --end 2022-06-15
    python -m pitchlake backfill --src TABLES --dest LAKE --start 2022-04-01 --end 2022-06-15
"""

from __future__ import annotations

import argparse
import datetime as dt

from pitchlake.plans import jobs
from pitchlake.session import build_session
from pitchlake.sources.lake import Lake
from pitchlake.sources.tables import read_table


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="pitchlake", description="football lake jobs")
    commands = parser.add_subparsers(dest="command", required=True)
    for name, text in (("land", "one run date's captured payloads to bronze"),
                       ("landed-to-silver", "a landed run date to silver, then gold"),
                       ("refresh", "one run date from captured payloads to gold"),
                       ("bronze-to-silver", "one run date's input tables to silver")):
        daily = commands.add_parser(name, help=text)
        daily.add_argument("--src", required=True)
        daily.add_argument("--dest", required=True)
        daily.add_argument("--process-date", required=True)
        daily.add_argument("--with-commentary", action="store_true")
    rebuild = commands.add_parser("gold", help="rebuild gold from all silver")
    rebuild.add_argument("--dest", required=True)
    again = commands.add_parser("rebuild", help="silver for every landed date in a range, then gold")
    again.add_argument("--src", required=True)
    again.add_argument("--dest", required=True)
    again.add_argument("--start")
    again.add_argument("--end")
    again.add_argument("--with-commentary", action="store_true")
    ranged = commands.add_parser("backfill", help="silver for every date in a range, then gold")
    ranged.add_argument("--src", required=True)
    ranged.add_argument("--dest", required=True)
    ranged.add_argument("--start")
    ranged.add_argument("--end")
    ranged.add_argument("--batch-days", type=int)
    args = parser.parse_args(argv)

    spark = build_session(f"pitchlake-{args.command}")
    if args.command == "bronze-to-silver":
        report = jobs.bronze_to_silver(spark, args.src, args.process_date, args.with_commentary, dest=args.dest)
    elif args.command in ("land", "landed-to-silver", "refresh"):
        lake, day = Lake(spark, args.dest), dt.date.fromisoformat(args.process_date)
        payloads = read_table(spark, args.src, "captured_payloads")
        aliases = read_table(spark, args.src, "team_aliases")
        if args.command == "land":
            report = jobs.land(lake, payloads.where(payloads["extract_date"] == day))
        elif args.command == "refresh":
            report = jobs.refresh(lake, payloads, aliases, day, args.with_commentary)
        else:
            report = jobs.refresh_landed(lake, aliases, day, args.with_commentary)
    elif args.command == "rebuild":
        report = jobs.rebuild_landed(
            Lake(spark, args.dest), read_table(spark, args.src, "team_aliases"), dt.date.fromisoformat(args.start) if args.start else None,
            dt.date.fromisoformat(args.end) if args.end else None, args.with_commentary)
    elif args.command == "gold":
        report = jobs.rebuild_gold(Lake(spark, args.dest))
    else:
        report = jobs.backfill_lake(
            Lake(spark, args.dest), read_table(spark, args.src, "fixture_responses"),
            read_table(spark, args.src, "odds_rows"), read_table(spark, args.src, "team_aliases"),
            dt.date.fromisoformat(args.start) if args.start else None,
            dt.date.fromisoformat(args.end) if args.end else None, args.batch_days)
    report.show(truncate=False)


if __name__ == "__main__":
    main()
