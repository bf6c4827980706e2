"""Run one job from the command line.

    python -m genrepulse JOB DATA_DIR [--work DIR] [--until-stopped] [--out PATH] [--show N]

``JOB`` is the name of a job function in ``genrepulse.plans`` (for example
``top_genres_described``), ``DATA_DIR`` the folder holding the tables.  The
result is written as Parquet to ``--out`` or its first rows are printed.
State goes under the session's ``spark.checkpoint.dir``; a streaming job keeps
it in ``--work`` instead and resumes from there when run again.  With
``--until-stopped`` a service waits for new input until it is interrupted or
terminated.
"""

from __future__ import annotations

import argparse
import inspect
import signal
import sys

from genrepulse.plans import (
    cataloging,
    counting,
    curating,
    daily,
    history,
    learning,
    reports,
    searching,
    serving,
    storing,
    streams,
)
from genrepulse.session import build_session

MODULES = (searching, counting, cataloging, storing, reports, learning, streams, serving, daily, curating, history)


def find_job(name: str):
    for module in MODULES:
        job = getattr(module, f"{name}_job", None) or getattr(module, name, None)
        if callable(job) and getattr(job, "__module__", "") == module.__name__:
            return job
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="genrepulse", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--work", help="folder in which a streaming job keeps its state from run to run")
    parser.add_argument("--until-stopped", action="store_true", help="wait for new input until stopped")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    options = {"work": args.work} if args.work else {}
    if args.until_stopped:
        options["until_stopped"] = True
        signal.signal(signal.SIGTERM, signal.default_int_handler)
    if unknown := options.keys() - inspect.signature(job).parameters.keys():
        parser.error(f"{args.job} doesn't take --{min(unknown).replace('_', '-')}")
    spark = build_session(f"genrepulse-{args.job}")
    result = job(spark, args.data_dir, **options)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main(sys.argv[1:])
