"""Command line: run a named query or job over a landed dataset.

    python -m hirelake list
    python -m hirelake run warehouse_full_run /data/ats/2025-06-30 --as-of 2025-06-30
    python -m hirelake run cumulative_hires_by_source /data/ats/2025-06-30 --out /data/out/chs

``run`` shows the first rows, or writes the whole result as Parquet with
``--out``. Session settings come from ``spark-submit`` or the environment;
``--master`` is for local runs.
"""

from __future__ import annotations

import argparse
import inspect

from hirelake import queries
from hirelake.session import build_session


def _registry() -> dict:
    return {name: fn for name, fn in vars(queries).items()
            if inspect.isfunction(fn) and not name.startswith("_")
            and fn.__module__ == queries.__name__}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="hirelake")
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list", help="list the queries and jobs")
    run = sub.add_parser("run", help="run one query or job")
    run.add_argument("name")
    run.add_argument("tables_dir")
    run.add_argument("--as-of", dest="as_of")
    run.add_argument("--at")
    run.add_argument("--cutoff")
    run.add_argument("--out")
    run.add_argument("--master")
    run.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)
    registry = _registry()
    if args.cmd == "list":
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().splitlines()
            print(f"{name:42s} {doc[0] if doc else ''}")
        return
    fn = registry[args.name]
    params = inspect.signature(fn).parameters
    kwargs = {k: getattr(args, k) for k in ("as_of", "at", "cutoff") if k in params and getattr(args, k)}
    spark = build_session(master=args.master)
    df = fn(spark, args.tables_dir, **kwargs)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
