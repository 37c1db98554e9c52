"""Run one job from the command line.

    python -m quarry orders.country_revenue /data/shop --output /out/revenue
    python -m quarry words.word_counts /data/shop --show 20

The job is ``<module>.<function>`` in ``quarry.plans``; it reads the tables in the data folder.
With ``--output`` the result is written there as Parquet (the folder must not exist yet);
otherwise the first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import importlib
import inspect


def _job(name: str):
    module_name, _, func_name = name.partition(".")
    if not func_name:
        raise SystemExit("name the job as <module>.<function>, for example orders.country_revenue")
    module = importlib.import_module(f"quarry.plans.{module_name}")
    fn = getattr(module, func_name, None)
    if fn is None or not inspect.isfunction(fn) or func_name.startswith("_"):
        raise SystemExit(f"no job {name}")
    return fn


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m quarry", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="<module>.<function> in quarry.plans")
    parser.add_argument("data_dir", help="folder with one Parquet file per table")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --output")
    parser.add_argument("--master", help="Spark master, for example local[8]")
    parser.add_argument("--shuffle-partitions", type=int)
    args = parser.parse_args(argv)

    from quarry.session import build_session
    from quarry.sources.files import write_parquet

    spark = build_session(master=args.master, shuffle_partitions=args.shuffle_partitions)
    result = _job(args.job)(spark, args.data_dir)
    if args.output:
        write_parquet(result, args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
