"""Run a named job over a data folder.

    python -m feedlens JOB DATA_DIR [--out PATH] [--show N] [--master URL]
    python -m feedlens --list

Without ``--out`` the first rows are shown; with it the result is written as
Parquet to PATH.
"""

from __future__ import annotations

import argparse
import inspect

from feedlens.plans import classify, exports, ingest, insights, nightly, reports, subscribe
from feedlens.session import build_session


def jobs() -> dict:
    """Every named job: functions of (spark, data_dir) defined in the plans."""
    found = {}
    for module in (ingest, classify, reports, insights, subscribe, exports, nightly):
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            names = [p.name for p in params]
            rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if names[:2] == ["spark", "data_dir"] and rest_optional \
                    and fn.__annotations__.get("return") == "DataFrame":
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m feedlens", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    known = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(known)))
        return
    if args.job not in known or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data folder; see --list")
    spark = build_session(args.master)
    result = known[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
