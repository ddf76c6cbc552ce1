"""Command line: run one job over a table folder and write (or show) its result.

    python -m tripgraph daily_leaderboard --folder /data/tables --param date=2025-05-31 --show 10
    spark-submit --py-files tripgraph.zip -m tripgraph network_spend_batch --folder s3a://.../tables \\
        --param out=s3a://.../serving

``--param name=value`` passes keyword arguments to the job (numbers are
converted); ``--write PATH`` writes the returned rows as Parquet.
"""

from __future__ import annotations

import argparse
import inspect

from tripgraph.plans import files, interchange, live, spend, streams

JOB_MODULES = (spend, live, files, interchange, streams)


def jobs() -> dict:
    """Every public job: a function whose first two parameters are (spark, folder)."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in vars(module).items():
            if name.startswith(("_", "load_")) or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                found[name] = fn
    return found


def _value(text: str):
    for kind in (int, float):
        try:
            return kind(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="tripgraph", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("--folder", required=True, help="folder holding the stored tables (<name>.parquet)")
    parser.add_argument("--param", action="append", default=[], help="job keyword argument, name=value")
    parser.add_argument("--write", help="write the returned rows as Parquet to this path")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)

    from tripgraph.session import build_session
    spark = build_session(f"tripgraph-{args.job}", master=args.master)
    kwargs = dict(p.split("=", 1) for p in args.param)
    result = available[args.job](spark, args.folder, **{k: _value(v) for k, v in kwargs.items()})
    if args.write:
        result.write.mode("overwrite").parquet(args.write)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.write and not args.show:
        result.write.format("noop").mode("overwrite").save()
