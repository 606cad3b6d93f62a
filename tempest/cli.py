"""Command line: run a report, a load or a stream against a table folder.

    python -m tempest.cli report wind_alerts --folder /data/weather --out /data/out/wind
    python -m tempest.cli report wind_alerts --folder /data/weather --as-of 2025-12-01 --show 20
    WEATHER_API_KEY=... python -m tempest.cli run --folder /data/weather --url https://weather.example/data
    python -m tempest.cli load --folder /data/weather --load-time 2025-12-01T00:15:00
    python -m tempest.cli stream-readings --landing /data/landing --out /data/stream --trigger "15 minutes"

A folder holds one Parquet table per name (``weather_raw.parquet``,
``weather_readings.parquet``, ``trips.parquet``, ``delays.parquet``,
``cities.parquet``). Reports are written as Parquet (or shown with
``--show``). Reports on a trailing period end today unless ``--as-of`` says
otherwise. ``run`` is one scheduled round: fetch all active cities, then load.
"""

from __future__ import annotations

import argparse
import datetime as _dt
import inspect
import json
import os

from tempest.plans import (impact, ingest, logistics, models, monitoring, pipeline, planning, repair,
                           reports, summary)
from tempest.session import build_session
from tempest.sources.fetch import HttpTransport, fetch_observations
from tempest.sources.tables import read_table

REPORTS = {
    name[: -len("_from_tables")]: getattr(module, name)
    for module in (reports, logistics, impact, planning, monitoring, models, ingest, summary, repair)
    for name in dir(module)
    if name.endswith("_from_tables")
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tempest")
    parser.add_argument("--master", help="default: what spark-submit or the configuration says")
    sub = parser.add_subparsers(dest="command", required=True)

    rep = sub.add_parser("report", help="run one query over a table folder")
    rep.add_argument("name", choices=sorted(REPORTS))
    rep.add_argument("--folder", required=True)
    rep.add_argument("--out")
    rep.add_argument("--show", type=int, default=0, help="print this many rows instead of writing")

    rep.add_argument("--as-of", type=_dt.date.fromisoformat, default=_dt.date.today(),
                     help="last day of trailing periods, default today")

    run = sub.add_parser("run", help="fetch all active cities and load the answers")
    run.add_argument("--folder", required=True)
    run.add_argument("--url", required=True, help="the weather service; its key is read from WEATHER_API_KEY")

    load = sub.add_parser("load", help="stage and load the folder's raw table into its readings table")
    load.add_argument("--folder", required=True)
    load.add_argument("--load-time", default=None, help="UTC wall time; default now")
    load.add_argument("--replay", action="store_true", help="read the whole raw table, not only what is new")

    stream = sub.add_parser("stream-readings", help="keep a readings table current from a landing folder")
    stream.add_argument("--landing", required=True)
    stream.add_argument("--out", required=True)
    stream.add_argument("--stored", help="folder whose weather_readings seeds the table")
    stream.add_argument("--trigger", default="availableNow")

    args = parser.parse_args(argv)
    spark = build_session(args.master)
    if args.command == "report":
        query = REPORTS[args.name]
        dated = {"as_of": args.as_of} if "as_of" in inspect.signature(query).parameters else {}
        df = query(spark, args.folder, **dated)
        if args.show:
            df.show(args.show, truncate=False)
        elif args.out:
            df.write.mode("errorifexists").parquet(args.out)
        else:
            parser.error("give --out or --show")
    elif args.command == "run":
        now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None, microsecond=0)
        landed = fetch_observations(read_table(spark, args.folder, "cities"),
                                    HttpTransport(args.url, os.environ["WEATHER_API_KEY"]), now)
        print(json.dumps(pipeline.scheduled_run(spark, args.folder, landed, now)))
    elif args.command == "load":
        when = (_dt.datetime.fromisoformat(args.load_time) if args.load_time
                else _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None, microsecond=0))
        print(json.dumps(pipeline.load_folder(spark, args.folder, when, replay=args.replay)))
    elif args.command == "stream-readings":
        from tempest.streaming.jobs import run_readings_stream
        stored = read_table(spark, args.stored, "weather_readings") if args.stored else None
        run_readings_stream(spark, args.landing, args.out, stored=stored, trigger=args.trigger)


if __name__ == "__main__":
    main()
