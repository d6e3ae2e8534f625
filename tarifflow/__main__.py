"""Command line: run one job over a folder of source tables.

    python -m tarifflow list
    python -m tarifflow run company_facts --root /data/review --out /lake/company_facts
    python -m tarifflow run review_report --root /data/review --show 20
    python -m tarifflow run fact_ingest_stream --root /data/review --work /lake/facts

``run`` writes the job's result to ``--out`` (Parquet unless ``--format``
says otherwise, replacing what is there) or prints its first rows. Jobs that keep
datasets or progress of their own do so in ``--work`` and continue there next time.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tarifflow import jobs
from tarifflow.sources.tables import CSV_OPTIONS


def _parameters(job: str) -> list[str]:
    return list(inspect.signature(getattr(jobs, job)).parameters)


def job_names() -> list[str]:
    return sorted(name for name, fn in vars(jobs).items()
                  if inspect.isfunction(fn) and not name.startswith("_")
                  and fn.__module__ == jobs.__name__
                  and _parameters(name)[:2] == ["spark", "root"])


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tarifflow", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=job_names())
    run.add_argument("--root", required=True, help="folder holding {table}.parquet")
    run.add_argument("--out", help="write the result here")
    run.add_argument("--work", help="folder where the job keeps its datasets and progress")
    run.add_argument("--format", default="parquet")
    run.add_argument("--show", type=int, default=20, help="rows to print without --out")
    run.add_argument("--master", help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(job_names()))
        return 0

    if args.work and "work" not in _parameters(args.job):
        parser.error(f"{args.job} keeps nothing; it takes no --work")

    from tarifflow.session import build_session
    spark = build_session(master=args.master)
    kept = {"work": args.work} if args.work else {}
    result = getattr(jobs, args.job)(spark, args.root, **kept)
    if args.out:
        options = CSV_OPTIONS if args.format == "csv" else {}
        result.write.mode("overwrite").format(args.format).options(**options).save(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
