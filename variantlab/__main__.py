"""Command line: run one job over a folder of input tables and write its result.

    python -m variantlab list
    python -m variantlab run JOB INPUT_ROOT OUTPUT_PATH [--format parquet|csv|json]

The session comes from ``SparkSession.builder.getOrCreate()``, so ``spark-submit``
settings (master, memory, ``spark.checkpoint.dir``) apply; without a master it runs
locally.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession


def jobs() -> dict:
    """Every job of ``variantlab.plans``: public functions taking (spark, root)."""
    from variantlab.plans import annotation, clinical, evidence, features, profile, somatic, training

    found = {}
    for module in (clinical, somatic, evidence, annotation, profile, features, training):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = inspect.signature(fn).parameters
            required = [p for p, v in params.items() if v.default is inspect.Parameter.empty]
            if required == ["spark", "root"] and name not in ("clinvar", "mutations") \
                    and not name.startswith(("write_", "fit_", "prepare_")):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="variantlab")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job and write its result")
    run.add_argument("job")
    run.add_argument("root", help="folder holding <table>.parquet inputs")
    run.add_argument("out", help="stage path; each run adds a new version folder and prints it")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name in sorted(registry):
            doc = (inspect.getdoc(registry[name]) or "").split("\n")[0]
            print(f"{name}\t{doc}")
        return 0
    if args.job not in registry:
        print(f"unknown job {args.job!r}; see 'python -m variantlab list'", file=sys.stderr)
        return 2
    spark = session(f"variantlab-{args.job}")
    from variantlab.sources.files import write_stage

    print(write_stage(registry[args.job](spark, args.root), args.out, args.format))
    return 0


def session(app: str) -> SparkSession:
    """The submitted application's session, or a local one when no master is configured."""
    try:
        return SparkSession.builder.appName(app).getOrCreate()
    except Exception as error:
        if "master" not in str(error).lower():
            raise
        return SparkSession.builder.appName(app).master("local[*]").getOrCreate()


if __name__ == "__main__":
    sys.exit(main())
