"""Command line: run the lake jobs or a named query.

    python -m fundlake build   DATA_DIR LAKE_ROOT [--snapshot ID]
    python -m fundlake refresh DATA_DIR LAKE_ROOT [--snapshot ID] [--land TABLE ...]
    python -m fundlake query   NAME DATA_DIR [--output PATH] [--show N]
    python -m fundlake list

``build`` lands the universe, statements and news and publishes the star;
``refresh`` lands new raw data (payloads unless ``--land`` names others) over the
landings and publishes a new snapshot. ``query`` runs one named query and writes it as Parquet (or shows
its first rows).
"""

from __future__ import annotations

import argparse
import inspect

from fundlake.plans import lake, queries, streams
from fundlake.session import build_session


def named_queries() -> dict:
    found = {}
    for module in (queries, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_") and name != "star_tables":
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="fundlake")
    sub = parser.add_subparsers(dest="command", required=True)
    for job in ("build", "refresh"):
        p = sub.add_parser(job)
        p.add_argument("data_dir")
        p.add_argument("lake_root")
        p.add_argument("--snapshot", default="build" if job == "build" else None)
        if job == "refresh":
            p.add_argument("--land", nargs="+", choices=lake.RAW_TABLES, default=list(lake.RAW_TABLES))
    q = sub.add_parser("query")
    q.add_argument("name")
    q.add_argument("data_dir")
    q.add_argument("--output")
    q.add_argument("--show", type=int, default=20)
    sub.add_parser("list")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(named_queries())))
        return
    spark = build_session()
    if args.command == "build":
        paths = lake.build_lake(spark, args.data_dir, args.lake_root, snapshot_id=args.snapshot)
        print(f"published snapshot {lake.published_snapshot(spark, paths)} under {paths.root}")
    elif args.command == "refresh":
        paths = lake.refresh_lake(spark, args.data_dir, args.lake_root, args.snapshot, tuple(args.land))
        print(f"published snapshot {lake.published_snapshot(spark, paths)} under {paths.root}")
    else:
        df = named_queries()[args.name](spark, args.data_dir)
        if args.output:
            df.write.mode("overwrite").parquet(args.output)
        else:
            df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
