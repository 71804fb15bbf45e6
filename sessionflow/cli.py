"""Command line for the layer jobs.

    python -m sessionflow.cli bronze --source DIR --warehouse DIR [--start-date D] [--end-date D] [--as-of D]
    python -m sessionflow.cli silver --warehouse DIR [--start-date D] [--end-date D] [--as-of D]
    python -m sessionflow.cli gold   --warehouse DIR [--start-date D] [--end-date D] [--mode replace|insert_only]
    python -m sessionflow.cli daily  --source DIR --warehouse DIR --as-of D [--start-date D] [--end-date D]

Dates are ``YYYY-MM-DD``; ``auto`` or an empty value means unset. The Spark
session comes from ``spark-submit`` (or a local default).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from sessionflow.model import SESSION_GAP_SECONDS, parse_date
from sessionflow.plans import layers


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="sessionflow")
    p.add_argument("layer", choices=["bronze", "silver", "gold", "daily"])
    p.add_argument("--source", help="folder holding batch_<YYYY-MM-DD> delivery folders")
    p.add_argument("--warehouse", required=True, help="folder holding the layer tables")
    p.add_argument("--start-date", default=None)
    p.add_argument("--end-date", default=None)
    p.add_argument("--as-of", default=None)
    p.add_argument("--mode", default=layers.REPLACE, choices=[layers.REPLACE, layers.INSERT_ONLY])
    p.add_argument("--gap-seconds", type=int, default=SESSION_GAP_SECONDS)
    p.add_argument("--null-keys", default="fail", choices=["fail", "skip"])
    return p


def main(argv=None) -> None:
    args = _parser().parse_args(argv)
    start, end, as_of = parse_date(args.start_date), parse_date(args.end_date), parse_date(args.as_of)
    spark = SparkSession.builder.appName(f"sessionflow-{args.layer}").getOrCreate()
    if args.layer in ("bronze", "daily") and not args.source:
        raise SystemExit("--source is required for bronze and daily")
    if args.layer == "bronze":
        layers.ingest(spark, args.source, args.warehouse, start, end, as_of)
    elif args.layer == "silver":
        layers.bronze_to_silver(spark, args.warehouse, start, end, as_of)
    elif args.layer == "gold":
        if as_of is not None and start is None:
            win = layers.RunWindow.for_delivery(as_of, start=start, end=end)
            start, end = win.start, win.end
        layers.silver_to_gold(
            spark, args.warehouse, start, end, mode=args.mode, gap_seconds=args.gap_seconds,
            null_keys=args.null_keys,
        )
    else:
        if as_of is None:
            raise SystemExit("--as-of is required for daily")
        layers.daily_run(
            spark, args.source, args.warehouse, as_of, start, end, mode=args.mode,
            gap_seconds=args.gap_seconds, null_keys=args.null_keys,
        )


if __name__ == "__main__":
    main()
