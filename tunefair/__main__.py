"""Run one job and store its result.

    spark-submit --py-files tunefair.zip tunefair/__main__.py <job> <root> <out> [--format parquet]
    python -m tunefair <job> <root> <out>          (local runs)

``job`` is the name of a public job in ``tunefair.plans`` or
``tunefair.streaming`` (for example ``balanced_popularity_ranking``), ``root``
the folder holding the input tables and ``out`` where the result is written;
the write fails if ``out`` exists.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from tunefair.plans import catalog, features, labels, model, rankings, recommend, reports, search, tracks, updates, upkeep
from tunefair.session import RECOMMENDED_CONF
from tunefair.streaming import jobs as streaming

MODULES = (labels, updates, upkeep, search, features, tracks, catalog, reports, rankings, recommend, model, streaming)


def jobs() -> dict[str, object]:
    """Every public function of the job modules that runs on (spark, root) alone."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if [p.name for p in params[:2]] == ["spark", "root"] and rest_optional:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    """Parse the command line, run the named job and store its result."""
    parser = argparse.ArgumentParser(prog="tunefair", description="Run one catalog job and store its result.")
    parser.add_argument("job", choices=sorted(jobs()))
    parser.add_argument("root", help="folder holding <table>.parquet inputs")
    parser.add_argument("out", help="where to write the result; must not exist")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    args = parser.parse_args(argv)
    builder = SparkSession.builder.appName(f"tunefair-{args.job}")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    result = jobs()[args.job](spark, args.root)
    result.write.mode("errorifexists").format(args.format).save(args.out)


if __name__ == "__main__":
    main()
