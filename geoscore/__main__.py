"""Run one job from the command line and show or write its result.

    python -m geoscore plans.scorecard.area_scorecard /data/city --out /warehouse/scorecard
    python -m geoscore plans.rsvp.rsvp_counts /data/city --show 20

The job is named by its dotted path below the package and must take
``(spark, root)``. With ``--out`` the result replaces the Parquet table there;
otherwise ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import importlib

from geoscore.session import build_session


def resolve(path: str):
    module, _, name = path.rpartition(".")
    return getattr(importlib.import_module(f"geoscore.{module}"), name)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="geoscore", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="dotted path of a job below the package, e.g. plans.scorecard.area_scorecard")
    parser.add_argument("root", help="folder holding one <table>.parquet dataset per input table")
    parser.add_argument("--out", help="replace the Parquet table at this path with the result")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", help="Spark master; omit to use the submitting cluster's")
    parser.add_argument("--checkpoint-dir", help="shared folder for stream checkpoints and lineage cuts "
                                                 "(spark.checkpoint.dir), needed by stream and graph jobs")
    args = parser.parse_args(argv)
    spark = build_session(master=args.master)
    if args.checkpoint_dir:
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    result = resolve(args.job)(spark, args.root)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
