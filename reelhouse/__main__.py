"""Run one job from the command line and print its result.

    python -m reelhouse <job> <data_dir> [--rows N] [--master URL]

`<job>` is any job of `reelhouse.plans.jobs` (top_genres, build_warehouse, …); `--list`
prints their names.
"""

from __future__ import annotations

import argparse
import inspect

from reelhouse.plans import jobs
from reelhouse.session import build_session


def job_names() -> list[str]:
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        sig = inspect.signature(fn)
        if (fn.__module__ == jobs.__name__ and list(sig.parameters) == ["spark", "data_dir"]
                and sig.return_annotation in ("DataFrame", jobs.DataFrame)):
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m reelhouse", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--rows", type=int, default=20)
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return
    if args.job not in job_names() or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir; see --list")
    spark = build_session(app_name=f"reelhouse-{args.job}", master=args.master)
    getattr(jobs, args.job)(spark, args.data_dir).show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
