"""Run one of the site's jobs from the command line.

    python -m relata list
    python -m relata run top_sender_per_recipient --data /data/site --out /data/reports/top_senders
    python -m relata run calendar_presence --data /data/site --param user_id=2 --param month=8 --show 31

``--out`` writes the result as Parquet (a new folder); ``--show`` prints
the first rows instead.  Parameters are passed as ``name=value`` and read
as numbers or true and false where they look like them.  Jobs that change
tables publish them in the folder given as ``--store``, where any later
process finds them with ``TableStore.open``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame

from relata.plans import (
    activity,
    audit,
    checks,
    chess,
    club,
    loads,
    maintenance,
    messaging,
    network,
    people,
    recommendations,
    shop,
    transfer,
)
from relata.session import build_session
from relata.sources.store import TableStore
from relata.streaming import audit as audit_streaming
from relata.streaming import clock, visits

MODULES = (
    messaging, people, network, recommendations, activity, shop, chess, club, checks, maintenance, transfer, audit,
    loads, audit_streaming, clock, visits,
)


def jobs() -> dict:
    """Every job of the form ``job(spark, data_dir, **settings) -> DataFrame``."""
    found = {}
    for module in MODULES:
        for name, func in inspect.getmembers(module, inspect.isfunction):
            if func.__module__ != module.__name__ or name.startswith("_"):
                continue
            signature = inspect.signature(func)
            returns = signature.return_annotation
            if list(signature.parameters)[:2] == ["spark", "data_dir"] and returns in ("DataFrame", DataFrame):
                found[name] = func
    return found


def _value(text: str):
    if text.lower() in ("true", "false"):
        return text.lower() == "true"
    for kind in (int, float):
        try:
            return kind(text)
        except ValueError:
            pass
    if "," in text:
        return [_value(v) for v in text.split(",")]
    return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m relata", description="Run the site's Spark jobs.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs and their settings")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="folder with one Parquet file per table")
    run.add_argument("--out", help="write the result as Parquet to this new folder")
    run.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    run.add_argument("--param", action="append", default=[], help="a setting as name=value")
    run.add_argument("--store", help="lasting folder for the tables that the job writes")
    run.add_argument("--master", help="Spark master, such as local[8]")
    args = parser.parse_args(argv)

    available = jobs()
    if args.command == "list":
        for name, func in sorted(available.items()):
            settings = [p for p in inspect.signature(func).parameters if p not in ("spark", "data_dir", "store")]
            doc = (func.__doc__ or "").strip().splitlines()[0] if func.__doc__ else ""
            print(f"{name}({', '.join(settings)}): {doc}")
        return 0
    if args.job not in available:
        parser.error(f"unknown job {args.job}; see `python -m relata list`")
    settings = dict(p.split("=", 1) for p in args.param)
    if args.store and "store" not in inspect.signature(available[args.job]).parameters:
        parser.error(f"{args.job} writes no tables")
    spark = build_session(master=args.master, app_name=f"relata-{args.job}")
    kept = {"store": TableStore.open(spark, args.store)} if args.store else {}
    result = available[args.job](spark, args.data, **{k: _value(v) for k, v in settings.items()}, **kept)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
