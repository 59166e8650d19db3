"""Command line: run one job over a folder of stored tables.

    python -m meteospark daily_summary /data/weather --out /data/marts/daily
    spark-submit --py-files meteospark.zip -m meteospark daily_refresh /data/weather

Without ``--out`` the first rows are printed.  Spark settings come from the usual
``spark-submit`` / ``spark-defaults.conf`` mechanisms; ``--master`` is for local runs.
"""

from __future__ import annotations

import argparse
import inspect

from meteospark import runs
from meteospark.session import build_session


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(runs).items()
        if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == runs.__name__
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="meteospark", description="Run one meteospark job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("tables", help="folder holding locations, observations, audit_rows, api_payloads")
    parser.add_argument("--out", help="write the result here as Parquet (replacing it)")
    parser.add_argument("--store-dir", help="folder that keeps the stores from one run to the next, for jobs that load them")
    parser.add_argument("--url", help="address of the weather service, for fetch_run")
    parser.add_argument("--master", help="Spark master for local runs, e.g. local[8]")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)
    options = {name: value for name in ("store_dir", "url") if (value := getattr(args, name)) is not None}
    taken = inspect.signature(getattr(runs, args.job)).parameters
    if unknown := [name for name in options if name not in taken]:
        parser.error(f"{args.job} does not take {unknown[0]}")
    if "url" in taken and "url" not in options:
        parser.error(f"{args.job} needs --url")

    spark = build_session(args.master, f"meteospark-{args.job}")
    result = getattr(runs, args.job)(spark, args.tables, **options)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
