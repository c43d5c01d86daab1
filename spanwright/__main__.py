"""Command line: run the load and publish stages against a warehouse folder.

    python -m spanwright cycle --extracts /data/extracts --warehouse /data/warehouse
    python -m spanwright publish --feed ALL --reference-date 2026-09-01 ...

Dates are ISO days; without them a cycle uses the first of the current month
and today.  Reports are printed as tables.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from spanwright.session import build_session


def _date(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="spanwright", description=__doc__.split("\n")[0])
    p.add_argument("command", choices=["load-core", "load-satellites", "load-all", "publish", "publish-all",
                                       "cycle", "runs"])
    p.add_argument("--extracts", required=True, help="folder holding the source extracts")
    p.add_argument("--warehouse", required=True, help="warehouse root folder")
    p.add_argument("--reference-date", type=_date)
    p.add_argument("--as-of", type=_date, help="snapshot date of the source versions")
    p.add_argument("--feed", help="feed to publish; in loads, a feed that must be configured")
    p.add_argument("--master", help="Spark master; leave unset on a cluster")
    return p


def main(argv: list[str] | None = None, stop: bool = True) -> int:
    from spanwright.plans import audit as A
    from spanwright.plans import intake as I
    from spanwright.plans import pipeline as PL

    args = parser().parse_args(argv)
    spark = build_session(args.master)
    wh = PL.Warehouse(spark, args.warehouse)
    reference_date, as_of = PL.cycle_dates(args.reference_date, args.as_of)
    if args.command == "load-core":
        print(PL.load_core_into(wh, args.extracts, reference_date, args.feed, as_of))
    elif args.command == "load-satellites":
        print(PL.load_satellites_into(wh, args.extracts, reference_date, args.feed, as_of))
    elif args.command == "load-all":
        for source, outcomes in I.load_all_into(wh, args.extracts, reference_date, as_of).items():
            print(source, outcomes)
    elif args.command == "publish":
        print(PL.publish_into(wh, args.extracts, args.feed or "ALL", reference_date, as_of))
    elif args.command == "publish-all":
        print(PL.publish_all_into(wh, args.extracts, reference_date, as_of))
    elif args.command == "cycle":
        for name, report in PL.run_cycle_into(wh, args.extracts, reference_date, as_of,
                                              args.feed).items():
            print(name)
            report.show(100, truncate=False)
    elif args.command == "runs":
        A.run_report(wh.log().runs()).show(100, truncate=False)
    if stop:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
