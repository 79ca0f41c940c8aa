"""Run one job over a data folder: ``python -m wanderlog JOB DATA_DIR [OUT]``.

Without OUT the first rows are shown; with OUT the result is written there as
Parquet, replacing earlier output.
"""

from __future__ import annotations

import argparse

from wanderlog import jobs
from wanderlog.session import build_session


def main(argv: list[str] | None = None) -> None:
    names = sorted(n for n, f in vars(jobs).items()
                   if callable(f) and not n.startswith("_") and getattr(f, "__module__", "")
                   == jobs.__name__ and n[0].islower())
    parser = argparse.ArgumentParser(prog="wanderlog", description=__doc__)
    parser.add_argument("job", choices=names)
    parser.add_argument("data_dir")
    parser.add_argument("out", nargs="?")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    df = getattr(jobs, args.job)(spark, args.data_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(20, truncate=80)


if __name__ == "__main__":
    main()
