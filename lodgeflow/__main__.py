"""Command line: ``python -m lodgeflow <command> --staging DIR --root DIR``.

Commands: ``build`` (one run that loads all new rows), ``schedule`` (the
monthly schedule, resuming after the last committed run), ``refresh`` (rebuild
all but the histories from every staged row), ``files`` (load landed partner
files that are new), ``check`` (data-quality checks, all or by ``--layer``,
``--table`` and ``--kind``; exits non-zero when one fails) and ``analyses``
(write every analysis from the stored wide table).  The root must be a folder every executor can
reach.
"""

from __future__ import annotations

import argparse
import sys

from lodgeflow.jobs import pipeline
from lodgeflow.operators.quality import DataQualityError
from lodgeflow.plans.build import WarehouseBuild
from lodgeflow.session import create_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="lodgeflow")
    parser.add_argument("command", choices=["build", "schedule", "refresh", "files", "check", "analyses"])
    parser.add_argument("--staging", required=True, help="folder of the staging feeds")
    parser.add_argument("--root", required=True, help="warehouse folder (shared storage)")
    parser.add_argument("--master", default=None)
    parser.add_argument("--quality-gate", action="store_true",
                        help="stop a run before its commit when a data-quality check fails")
    for choice in ("layer", "table", "kind"):
        parser.add_argument(f"--{choice}", action="append", default=[], help=f"check only this {choice} (may be repeated)")
    args = parser.parse_args(argv)
    spark = create_session(args.master, conf={"spark.checkpoint.dir": f"{args.root}/_spark"})
    if args.command in ("build", "schedule", "refresh", "files"):
        try:
            build = pipeline.build_warehouse(spark, args.staging, args.root, args.command, quality_gate=args.quality_gate)
        except DataQualityError as err:
            print(err, file=sys.stderr)
            return 1
    else:
        build = WarehouseBuild(spark, args.staging, args.root)
    if args.command == "check":
        try:
            pipeline.check_warehouse(build, layers=args.layer, tables=args.table, kinds=args.kind).show(100, truncate=False)
        except DataQualityError as err:
            print(err, file=sys.stderr)
            return 1
    elif args.command == "analyses":
        for name, df in pipeline.write_analyses(build).items():
            print(name, df.count())
    else:
        for layer, table, rows in build.row_counts():
            print(f"{layer:7s} {table:24s} {rows}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
