"""Run one trackflow job from the command line.

    python -m trackflow <job> <tables_dir> [--out PATH] [--show N] [--master URL]

Without ``--out`` the first rows are printed; with it the result is written
as Parquet (replacing what is there).  ``python -m trackflow --list`` names
the jobs.  To load a device export into a folder of tables:

    python -m trackflow load_track_folder <export folder> --target <tables folder>
"""

from __future__ import annotations

import argparse
import inspect
import sys

from trackflow import jobs


def job_names() -> list[str]:
    """Public functions of ``trackflow.jobs`` that take (spark, tables_dir)."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "tables_dir"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m trackflow", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--target", help="folder for the tables that load_track_folder writes")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    parser.add_argument("--list", action="store_true", help="list the jobs and stop")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.tables_dir:
        parser.error(f"give a job ({', '.join(job_names())}) and a tables folder")
    if args.target and args.job != "load_track_folder":
        parser.error("--target goes with load_track_folder only")
    from trackflow.session import build_session
    spark = build_session(f"trackflow-{args.job}", master=args.master)
    options = {"target_dir": args.target} if args.target else {}
    result = getattr(jobs, args.job)(spark, args.tables_dir, **options)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
