"""Run one job and write its result.

    python -m routeflow routing.filter_and_branch /data/quotes /out/routed
    python -m routeflow streams.two_stage_stream /data/quotes /out/sinks --master local[8]

The job is named as ``<module>.<function>`` of ``routeflow.plans`` and takes
``(spark, tables_dir)``; its result is written as Parquet to the output
folder, which must not exist yet: nothing already there is replaced.

A streaming job given ``--root`` keeps its logs and checkpoints there; run
again on the same root, it goes on where it stopped.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from routeflow.session import build_session

MODULES = ("routing", "logs", "streams", "sources", "producer", "rules")


def resolve(name: str):
    module, _, function = name.partition(".")
    if module not in MODULES or not function:
        raise SystemExit(f"job must be one of <{'|'.join(MODULES)}>.<function>, got {name!r}")
    job = getattr(importlib.import_module(f"routeflow.plans.{module}"), function, None)
    if not callable(job):
        raise SystemExit(f"no job {function!r} in routeflow.plans.{module}")
    return job


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="routeflow", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="<module>.<function> of routeflow.plans")
    parser.add_argument("tables_dir", help="folder holding the record tables")
    parser.add_argument("out", help="new folder to write the job's result to")
    parser.add_argument("--master", default=None, help="Spark master; spark-submit sets it")
    parser.add_argument("--root", default=None, help="folder of a streaming job's logs and checkpoints")
    args = parser.parse_args(argv)
    job = resolve(args.job)
    if args.root and "root" not in inspect.signature(job).parameters:
        parser.error(f"{args.job} keeps no checkpoints, so it takes no --root")
    kept = {"root": args.root} if args.root else {}
    spark = build_session(args.master, f"routeflow {args.job}")
    job(spark, args.tables_dir, **kept).write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()
