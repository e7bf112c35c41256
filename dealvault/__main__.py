"""Run one job from the command line and show or save its result.

    python -m dealvault <job> <tables_dir> [--show N] [--out PATH]
    python -m dealvault live_warehouse <tables_dir> --warehouse PATH [--kafka SERVERS TOPIC]

``tables_dir`` holds the input tables as ``<name>.parquet``. Without
``spark.checkpoint.dir`` set, a local run keeps its work folders in a fresh
temporary folder. ``--warehouse`` continues the warehouse stored there (or begins
one): deals it does not know are backfilled, then new messages are landed and loaded.
"""

from __future__ import annotations

import argparse

from dealvault.jobs.catalog import JOBS
from dealvault.session import local_session


def main() -> None:
    parser = argparse.ArgumentParser(prog="dealvault")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables_dir")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--warehouse", help="folder of a lasting warehouse, for live_warehouse")
    parser.add_argument("--kafka", nargs=2, metavar=("SERVERS", "TOPIC"), help="read the feed from Kafka, for live_warehouse")
    args = parser.parse_args()
    if (args.warehouse or args.kafka) and args.job != "live_warehouse":
        parser.error("--warehouse and --kafka belong to live_warehouse")
    spark = local_session()
    options = {"root": args.warehouse, "kafka": args.kafka} if args.job == "live_warehouse" else {}
    df = JOBS[args.job](spark, args.tables_dir, **options)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=60)


if __name__ == "__main__":
    main()
