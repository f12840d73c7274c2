"""Command line for the lake jobs, meant for ``spark-submit``.

    spark-submit arrivalake/cli.py build   --raw s3a://bucket/raw --lake s3a://bucket/lake
    spark-submit arrivalake/cli.py resume  --raw s3a://bucket/raw --lake s3a://bucket/lake
    spark-submit arrivalake/cli.py quality --lake s3a://bucket/lake
    spark-submit arrivalake/cli.py refresh --batch s3a://bucket/raw/i94_batch --lake s3a://bucket/lake
    spark-submit arrivalake/cli.py upsert  --batch s3a://bucket/raw/i94_batch --table s3a://bucket/current

``--arrivals-format sas`` reads the arrival records as a folder of SAS7BDAT
files; ``--csv`` reads the other raw inputs as CSV (demographics with ``;``).
The cluster's settings (master, memory, ``spark.checkpoint.dir``) come from
``spark-submit``.
"""

from __future__ import annotations

import argparse
import json
import sys


def _source(args):
    from arrivalake.sources.raw import RawSource

    formats = {}
    if args.csv:
        formats.update({"city_temperature": "csv", "airport_codes": "csv", "city_demographics": "delimited"})
    if args.arrivals_format:
        formats["i94_arrivals"] = args.arrivals_format
    return RawSource(args.raw, formats=formats)


def _batch(spark, args):
    from arrivalake.sources.raw import RawSource

    fmt = args.arrivals_format or "parquet"
    return RawSource("", paths={"i94_arrivals": args.batch}, formats={"i94_arrivals": fmt}).read(
        spark, "i94_arrivals"
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="arrivalake", description="Build and maintain the arrivals lake.")
    parser.add_argument("command", choices=["build", "resume", "quality", "refresh", "upsert"])
    parser.add_argument("--raw", help="folder of raw inputs")
    parser.add_argument("--lake", help="lake root")
    parser.add_argument("--batch", help="arrival records of a daily batch")
    parser.add_argument("--table", help="current-records table")
    parser.add_argument("--arrivals-format", choices=["parquet", "csv", "sas"], default=None)
    parser.add_argument("--csv", action="store_true", help="temperature, airports and demographics are CSV")
    parser.add_argument("--overwrite", action="store_true", help="replace existing tables")
    args = parser.parse_args(argv)

    from arrivalake.plans import build, quality, records
    from arrivalake.session import build_session

    spark = build_session(app_name=f"arrivalake-{args.command}")
    if args.command == "build":
        counts = build.build_lake(spark, _source(args), args.lake, mode="overwrite" if args.overwrite else "errorifexists")
        print(json.dumps(counts))
    elif args.command == "resume":
        print(json.dumps(build.resume_build(spark, _source(args), args.lake)))
    elif args.command == "quality":
        report = quality.quality_checks(spark, args.lake)
        print(json.dumps([list(r) for r in report]))
        quality.enforce_quality(report)
    elif args.command == "refresh":
        build.refresh_arrivals(spark, _batch(spark, args), args.lake)
    elif args.command == "upsert":
        records.upsert_latest(_batch(spark, args), args.table)
    return 0


if __name__ == "__main__":
    sys.exit(main())
