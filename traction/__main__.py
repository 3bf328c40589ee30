"""Run one job from the command line and write its result as Parquet.

    python -m traction <job> <base_dir> <out_dir> [name=value ...]

``name=value`` pairs become keyword parameters of the job (``start``,
``end``, ``plan``, ``since``, ``as_of``...); a comma-separated value becomes
a list. Use ``spark-submit`` with ``--conf spark.checkpoint.dir=<shared
folder>`` on a cluster. ``python -m traction --list`` prints the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from traction.plans import behaviour, queries, refresh
from traction.session import build_session


def jobs() -> dict:
    return {name: fn for module in (queries, refresh, behaviour) for name, fn in inspect.getmembers(module, inspect.isfunction)
            if fn.__module__ == module.__name__ and not name.startswith("_")
            and list(inspect.signature(fn).parameters)[:2] == ["spark", "base_dir"]}


def _value(text: str, annotation: str):
    """A parameter's value by its annotation: lists are split at commas, and
    numbers and truth values converted."""
    if "Sequence" in annotation or "list" in annotation:
        return [_value(part, "int" if "int" in annotation else "str") for part in text.split(",") if part]
    if "bool" in annotation:
        return text.lower() == "true"
    return int(text) if "int" in annotation else float(text) if "float" in annotation else text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m traction", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("base_dir", nargs="?")
    parser.add_argument("out_dir", nargs="?")
    parser.add_argument("params", nargs="*", help="name=value job parameters")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    table = jobs()
    if args.list or not args.job:
        for name, fn in sorted(table.items()):
            summary = (inspect.getdoc(fn) or "").splitlines()[0:1]
            print(f"{name}: {summary[0] if summary else ''}")
        return 0
    if args.job not in table or not args.base_dir or not args.out_dir:
        parser.error("give a known job, a base folder and an output folder")
    kinds = {name: str(p.annotation) for name, p in inspect.signature(table[args.job]).parameters.items()}
    params = dict(p.split("=", 1) for p in args.params)
    spark = build_session()
    result = table[args.job](spark, args.base_dir, **{k: _value(v, kinds.get(k, "str")) for k, v in params.items()})
    result.write.mode("errorifexists").parquet(args.out_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
