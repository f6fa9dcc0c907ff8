"""Run one job from the command line.

    python -m trendline trending_now --folder /data/exports --show 10
    python -m trendline top_trends --folder /data/exports --set n=20 --set category=sports
    python -m trendline category_momentum --folder /data/exports --out /data/reports/momentum
    python -m trendline cycle --store /data/trends --set landed=/data/landed --set "now=2024-12-31 00:30:00"
    python -m trendline top_trends --store /data/trends

With --folder a job works on table exports; with --store it works on a lasting store, to which every cycle adds.
Parameters given with --set are passed to the job as keyword arguments
(integers and decimals are converted). With --out the result is written as
Parquet; otherwise the first --show rows are printed.
"""

import argparse
import sys

from trendline.plans import feeds, jobs, reads, stored
from trendline.session import build_session

MODULES = (reads, feeds, jobs)


def find_job(name, modules=MODULES):
    for module in modules:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job: {name}")


def parse_value(text):
    for kind in (int, float):
        try:
            return kind(text)
        except ValueError:
            pass
    return text


def main(argv=None):
    ap = argparse.ArgumentParser(prog="python -m trendline", description="Run one trendline job.")
    ap.add_argument("job")
    place = ap.add_mutually_exclusive_group(required=True)
    place.add_argument("--folder", help="folder holding the table exports")
    place.add_argument("--store", help="root folder of a lasting store")
    ap.add_argument("--set", action="append", default=[], metavar="KEY=VALUE", help="job parameter")
    ap.add_argument("--out", help="write the result as Parquet here")
    ap.add_argument("--show", type=int, default=20)
    ap.add_argument("--master", default=None)
    ap.add_argument("--checkpoint-dir", help="shared folder for checkpoints and written tables "
                                             "(default: the session's spark.checkpoint.dir)")
    args = ap.parse_args(argv)
    params = {}
    for item in args.set:
        key, _, value = item.partition("=")
        params[key] = parse_value(value)
    spark = build_session(args.master)
    if args.checkpoint_dir:
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    job = find_job(args.job, (stored,) if args.store else MODULES)
    df = job(spark, args.store or args.folder, **params)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
