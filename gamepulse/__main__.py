r"""Run one job from the command line and write its result as Parquet.

    python -m gamepulse developer_ranking /data/market/2024-12 /data/reports/developer_ranking
    python -m gamepulse monthly_refresh /data/market/2024-12 /data/reports/changes \
        --set target=/data/tables --set consoles=xboxone,xbox --set approximate=true

``--set`` gives a job's settings by name; lists are separated by commas.

The session comes from ``spark-submit`` (or a local one when run directly);
``spark.checkpoint.dir`` should name shared storage on a cluster.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from gamepulse import jobs


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    }


def settings(job, given: list[str]) -> dict:
    """``name=value`` texts as arguments of a job, typed like the defaults they replace."""
    known = dict(list(inspect.signature(job).parameters.items())[2:])
    found = {}
    for text in given:
        name, _, value = text.partition("=")
        if name not in known:
            raise ValueError(f"{job.__name__} has no setting {name!r}; it has {', '.join(known) or 'none'}")
        default = known[name].default
        if isinstance(default, bool):
            found[name] = value.lower() in ("true", "yes", "1")
        elif isinstance(default, (int, float)):
            found[name] = type(default)(value)
        elif isinstance(default, (tuple, list)) or name in ("consoles", "regions", "genres"):
            found[name] = [part for part in value.split(",") if part]
        else:
            found[name] = value
    return found


def main(argv=None) -> None:
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="gamepulse", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("tables", help="folder holding the raw <table>.parquet inputs")
    parser.add_argument("out", help="where to write the result as Parquet")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a setting of the job, such as target or console")
    args = parser.parse_args(argv)
    given = settings(registry[args.job], args.set)
    spark = SparkSession.builder.appName(f"gamepulse-{args.job}").config("spark.ui.enabled", "false").getOrCreate()
    registry[args.job](spark, args.tables, **given).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
