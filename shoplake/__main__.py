"""Command line: run the nightly refresh or one named job.

    python -m shoplake list
    python -m shoplake run JOB DATA_DIR OUT_DIR
    python -m shoplake nightly DATA_DIR WORK_DIR

``run`` writes the job's result as Parquet to OUT_DIR, which must not exist.
Both read the entity tables from DATA_DIR.  Submit with ``spark-submit`` on a
cluster; ``spark.checkpoint.dir`` must name a folder every executor can reach
(``--checkpoint-dir`` sets it when the submission does not).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from shoplake.plans import catalog, refresh
from shoplake.session import build_session


def jobs() -> dict:
    """Every catalog job: public functions of (spark, data_dir)."""
    out = {}
    for name, fn in inspect.getmembers(catalog, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != catalog.__name__:
            continue
        if list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m shoplake")
    parser.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    parser.add_argument("--checkpoint-dir", default=None,
                        help="shared folder for stored tables and checkpoints, when unset")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the job names")
    run = sub.add_parser("run", help="run one job and write its result as Parquet")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("out_dir")
    nightly = sub.add_parser("nightly", help="validate, load, export reports, rebuild charts")
    nightly.add_argument("data_dir")
    nightly.add_argument("work_dir")
    args = parser.parse_args(argv)

    available = jobs()
    if args.command == "list":
        print("\n".join(sorted(available)))
        return 0
    if args.command == "run" and args.job not in available:
        parser.error(f"unknown job {args.job!r}; see `python -m shoplake list`")

    spark = build_session(master=args.master)
    if args.checkpoint_dir and not spark.sparkContext.getConf().get("spark.checkpoint.dir", None):
        spark.conf.set("spark.checkpoint.dir", args.checkpoint_dir)
    if args.command == "run":
        available[args.job](spark, args.data_dir).write.mode("errorifexists").parquet(args.out_dir)
    else:
        refresh.nightly_refresh(spark, args.data_dir, args.work_dir).show(200, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
