"""Run a report or job over a folder of tables from the command line.

    python -m weighline scale_agreement --folder /data/landed --as-of "2024-04-20 06:00:00"
    python -m weighline mode_share_backfill --folder /data/landed --out /data/reports/mode_share

The result is shown, or written as Parquet to ``--out``. Without ``--as-of``
reports run as of the history's clock (the newest reading).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from weighline.plans import landed
from weighline.session import apply_scale_settings
from weighline.streaming import runs as streams


def _catalog() -> dict:
    found = {}
    for module in (landed, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "folder"]:
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    catalog = _catalog()
    parser = argparse.ArgumentParser(prog="weighline", description=__doc__.splitlines()[0])
    parser.add_argument("report", choices=sorted(catalog))
    parser.add_argument("--folder", required=True, help="folder with weighings.parquet and the other tables")
    parser.add_argument("--as-of", help="run instant, plant-local time (yyyy-MM-dd HH:mm:ss)")
    parser.add_argument("--out", help="write the result as Parquet here instead of showing it")
    parser.add_argument("--rows", type=int, default=50, help="rows to show")
    args = parser.parse_args(argv)

    spark = apply_scale_settings(SparkSession.builder.appName(f"weighline {args.report}").getOrCreate())
    fn = catalog[args.report]
    kwargs = {"as_of": args.as_of} if args.as_of and "as_of" in inspect.signature(fn).parameters else {}
    result = fn(spark, args.folder, **kwargs)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
