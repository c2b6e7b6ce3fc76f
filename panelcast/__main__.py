"""Run a panelcast job from the command line, e.g. ``python -m panelcast weekly-update SRC DEST``.

The Spark session takes its settings from the environment (``spark-submit``
options or ``spark-defaults.conf``); set ``spark.checkpoint.dir`` to shared
storage on a cluster.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> dict:
    parser = argparse.ArgumentParser(prog="panelcast", description=__doc__)
    sub = parser.add_subparsers(dest="job", required=True)
    for name, text in [
        ("weekly-update", "load surveillance, update interest, rebuild features, publish the backtest"),
        ("load-surveillance", "load responses into the stored surveillance table"),
        ("update-interest", "apply landed interest deliveries to the stored interest table"),
        ("upsert-interest", "merge landed interest deliveries into the stored wide table"),
        ("publish-backtest", "run the backtest and replace the prediction and coefficient tables"),
    ]:
        p = sub.add_parser(name, help=text)
        p.add_argument("source", help="folder with the landed Parquet tables")
        p.add_argument("dest", help="folder the job writes its tables under")
        if name == "load-surveillance":
            p.add_argument("--strict", action="store_true", help="fail on a failed response instead of rejecting it")
        if name == "update-interest":
            p.add_argument("--per-key", action="store_true", help="keep a high-water mark per area")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"panelcast {args.job}").getOrCreate()
    from panelcast.plans import common, interest, modelling, surveillance, weekly
    from panelcast.sources import tables

    if args.job == "weekly-update":
        out = weekly.weekly_update_job(spark, args.source, args.dest)
    elif args.job == "load-surveillance":
        out = surveillance.load_surveillance_job(tables.responses(spark, args.source), args.dest, strict=args.strict)
    elif args.job == "update-interest":
        out = interest.update_interest(spark, args.source, args.dest, per_key=args.per_key)
    elif args.job == "upsert-interest":
        out = interest.upsert_interest_job(spark, args.source, args.dest)
    else:
        features = common.materialize(common.features(spark, args.source))
        out = modelling.publish_backtest_job(features, args.dest)
    print(json.dumps(out, default=str))
    return out


if __name__ == "__main__":
    main()
