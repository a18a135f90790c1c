"""Command line for the daily jobs, the backfill and the trend report.

    python -m wafscope rate-limit --data DIR --waf BC --day 2026/05/08 --results OUT
    python -m wafscope scraper    --data DIR --waf BC --day 2026/05/08 --results OUT --requests REQ
    python -m wafscope backfill   --data DIR --results OUT --requests REQ
    python -m wafscope trend      --results OUT --waf BC

Run it with ``spark-submit -m``-style launchers or plain ``python`` against a
configured Spark installation; results already stored are kept unless
``--force`` is given.
"""

from __future__ import annotations

import argparse

from wafscope import reports
from wafscope.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="wafscope")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("rate-limit", "scraper", "backfill"):
        p = sub.add_parser(name)
        p.add_argument("--data", required=True, help="folder holding firewall_log.parquet")
        p.add_argument("--results", required=True, help="root of the stored CSV results")
        p.add_argument("--force", action="store_true", help="recompute stored outputs")
        if name != "backfill":
            p.add_argument("--waf", default="BC")
            p.add_argument("--day", default=None, help="day partition yyyy/MM/dd")
        if name != "rate-limit":
            p.add_argument("--requests", required=True, help="root of the stored request days")
    trend = sub.add_parser("trend")
    trend.add_argument("--results", required=True)
    trend.add_argument("--waf", default="BC")
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "rate-limit":
        out = reports.daily_rate_limit_report(
            spark, args.data, args.waf, args.day, args.force, results_root=args.results
        )
    elif args.command == "scraper":
        out = reports.daily_scraper_report(
            spark,
            args.data,
            args.waf,
            args.day,
            args.force,
            results_root=args.results,
            requests_root=args.requests,
        )
    elif args.command == "backfill":
        out = reports.backfill_daily_reports(
            spark, args.data, args.force, results_root=args.results, requests_root=args.requests
        )
    else:
        out = reports.bot_rate_trend_report(spark, args.results, args.waf)
    out.show(1000, truncate=False)


if __name__ == "__main__":
    main()
