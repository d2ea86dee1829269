"""Command line: run one named job over a table folder.

    spark-submit --py-files kauri.zip kauri/__main__.py scheduled_refresh /data/trade
    python -m kauri top_partner_trend /data/trade --show 50

The job's result is shown (``--show`` rows) or, with ``--out``, published as a
new version of the table named after the job under that folder.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from kauri.plans import classes, cleaning, exports, markets, models, partners, refresh, summaries, trends, withdrawal
from kauri.sources import published

def _is_job(fn) -> bool:
    """A named job: takes exactly (spark, folder) and returns a DataFrame."""
    if not inspect.isfunction(fn):
        return False
    params = list(inspect.signature(fn).parameters.values())
    required = [p for p in params if p.default is inspect.Parameter.empty]
    return [p.name for p in required] == ["spark", "folder"] and fn.__annotations__.get("return") == "DataFrame"


JOBS = {
    name: fn
    for module in (classes, cleaning, exports, markets, models, partners, refresh, summaries, trends, withdrawal)
    for name, fn in vars(module).items()
    if not name.startswith("_") and getattr(fn, "__module__", None) == module.__name__ and _is_job(fn)
}


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="kauri", description="Run one named job over a table folder.")
    parser.add_argument("job", choices=sorted(JOBS), metavar="JOB", help="one of: " + ", ".join(sorted(JOBS)))
    parser.add_argument("folder", help="folder with one Parquet dataset per input table")
    parser.add_argument("--show", type=int, default=20, help="rows to show")
    parser.add_argument("--out", help="publish the result under this folder instead of showing it")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"kauri-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.folder)
    if args.out:
        published.publish(spark, args.out, {args.job: result})
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
