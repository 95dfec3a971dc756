"""Run one job or report over a folder of audit tables and write its result as Parquet.

    python -m logsleuth login_resume_match_batch /data/audit /data/out/matches

The output folder must not exist yet.  Spark settings come from the usual places
(``spark-submit`` options, ``spark-defaults.conf``); ``--master`` is for local runs.
"""

from __future__ import annotations

import argparse
import inspect

from logsleuth.plans import history, logs, sequences, streams, topics
from logsleuth.session import build_session

PLAN_MODULES = (history, sequences, topics, logs, streams)


def available_jobs() -> dict:
    """Every plan function taking (spark, folder), by name."""
    jobs = {}
    for module in PLAN_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="logsleuth", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("folder", help="folder holding audit_events/audit_messages/log_lines Parquet")
    parser.add_argument("output", help="Parquet folder to write (must not exist)")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    jobs[args.job](spark, args.folder).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
