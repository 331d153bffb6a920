"""Command line: run the scheduled campaign job.

    python -m offerrank --tables <folder of <name>.parquet> --campaign-table <path> \
        --reports <path> [--company nor --group 2025CLEARANCE --campaign-id 2026CLEARANCELIST \
        --start 2018-01-01 --end 2025-12-31 --k 96]

With ``--database <JDBC URL>`` in place of ``--tables`` and ``--reports``, the sources are read
from that database, and the campaign table and its reports are tables there.
``--connection <file>`` names a JSON file with connection properties (driver, user, password).

The session comes from ``spark-submit`` (master, executors, ``spark.checkpoint.dir``).
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
from pathlib import Path

from offerrank.plans.job import run_campaign, run_campaign_in_database
from offerrank.settings import DEFAULT_PARAMS, build_session
from offerrank.sinks.campaign_table import JdbcCampaignTable, ParquetCampaignTable
from offerrank.sources.tables import DatabaseTables, SourceTables


def main(argv: list[str] | None = None) -> None:
    d = DEFAULT_PARAMS
    ap = argparse.ArgumentParser(prog="offerrank", description="Score a promotion and publish campaign lists.")
    source = ap.add_mutually_exclusive_group(required=True)
    source.add_argument("--tables", help="folder holding <table>.parquet")
    source.add_argument("--database", help="JDBC URL of a database that holds the tables")
    ap.add_argument("--connection", type=Path, help="JSON file with the database's connection properties")
    ap.add_argument("--campaign-table", required=True, help="campaign table to replace: a Parquet folder, or a table of the database")
    ap.add_argument("--reports", help="folder for the item and client report tables (with --tables)")
    ap.add_argument("--company", default=d.company)
    ap.add_argument("--group", default=d.group_id)
    ap.add_argument("--campaign-id", default=d.campaign_id)
    ap.add_argument("--start", type=dt.date.fromisoformat, default=d.start)
    ap.add_argument("--end", type=dt.date.fromisoformat, default=d.end)
    ap.add_argument("--k", type=int, default=d.k)
    ap.add_argument("--item-weight", type=float, default=d.item_weight)
    ap.add_argument("--category-weight", type=float, default=d.category_weight)
    args = ap.parse_args(argv)
    if args.tables and not args.reports:
        ap.error("--tables needs --reports")

    params = d.with_(
        company=args.company,
        group_id=args.group,
        campaign_id=args.campaign_id,
        start=args.start,
        end=args.end,
        k=args.k,
        item_weight=args.item_weight,
        category_weight=args.category_weight,
    )
    spark = build_session("offerrank-campaign")
    if args.database:
        properties = json.loads(args.connection.read_text()) if args.connection else {}
        table = JdbcCampaignTable(spark, args.database, args.campaign_table, properties)
        published = run_campaign_in_database(DatabaseTables(spark, args.database, properties), table, params)
    else:
        table = ParquetCampaignTable(spark, args.campaign_table)
        published = run_campaign(SourceTables(spark, args.tables), table, args.reports, params)
    print(f"published {published.count()} rows for campaign {params.campaign_id}")


if __name__ == "__main__":
    main()
