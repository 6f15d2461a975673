"""Command line for the scheduled event job.

    python -m ledgernest daily ENVIRONMENT LOAD_DATE --tables DIR --output DIR
    python -m ledgernest topic ENVIRONMENT LOAD_DATE --output DIR [--tables DIR] [--bootstrap-servers HOSTS]
    python -m ledgernest csv --accounts PATH --parties PATH --addresses PATH --output DIR [--load-date D]

``daily`` reads the feed tables of ``--tables`` and writes the messages of one
load date's active accounts under ``<output>/load_date=<D>``; the environment
(local, qa or prod) selects session settings only.  ``topic`` reads the
environment's catalog database (local: ``--tables``) and publishes to its topic.  ``csv`` runs the event job
over landed CSV folders.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from ledgernest.plans import events


def _session(environment: str) -> SparkSession:
    builder = SparkSession.builder.appName(f"ledgernest-{environment}")
    for key, value in events.ENVIRONMENT_SETTINGS[environment].items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgernest")
    commands = parser.add_subparsers(dest="command", required=True)
    daily = commands.add_parser("daily", help="events of one load date's active accounts")
    daily.add_argument("environment", type=str.lower, choices=sorted(events.ENVIRONMENT_SETTINGS))
    daily.add_argument("load_date")
    daily.add_argument("--tables", required=True)
    daily.add_argument("--output", required=True)
    topic = commands.add_parser("topic", help="events of one load date, from the environment's feeds to its topic")
    topic.add_argument("environment", type=str.lower, choices=sorted(events.ENVIRONMENT_SETTINGS))
    topic.add_argument("load_date")
    topic.add_argument("--output", required=True)
    topic.add_argument("--tables")
    topic.add_argument("--bootstrap-servers")
    csv = commands.add_parser("csv", help="events over landed CSV folders")
    csv.add_argument("--accounts", required=True)
    csv.add_argument("--parties", required=True)
    csv.add_argument("--addresses", required=True)
    csv.add_argument("--output", required=True)
    csv.add_argument("--load-date")
    csv.add_argument("--active-only", action="store_true")
    csv.add_argument("--environment", type=str.lower, default="local", choices=sorted(events.ENVIRONMENT_SETTINGS))
    args = parser.parse_args(argv)
    spark = _session(args.environment)
    if args.command == "daily":
        written = events.daily_account_events(spark, args.tables, args.load_date, args.environment, args.output)
    elif args.command == "topic":
        written = events.daily_topic_events(
            spark, args.tables, args.environment, args.load_date, args.bootstrap_servers, args.output
        )
    else:
        written = events.account_events_from_csv(
            spark, args.accounts, args.parties, args.addresses, args.output, args.load_date, args.active_only
        )
    print(f"{written.count()} messages written to {args.output}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
