"""A stored table with the latest version of every post, kept up to date landing by landing.

Under one folder lie ``posts``, the versions by posting month; ``changes``, what
each landing brought, compared with the table as it was; and ``log``, the
counts of each landing. A landing is first written whole to ``changes``, then
merged, then logged. Merging recorded changes again gives the same table, so a
run that stopped anywhere is continued from the records.
"""

from __future__ import annotations

import datetime as dt
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gamepulse.functions import columns as C
from gamepulse.operators.posts import latest_versions
from gamepulse.sources import sinks as SK

LOG = "landed_on date, month date, new_posts bigint, updated_posts bigint, unchanged_posts bigint"


def latest_versions_of(spark: SparkSession, root: str, month: dt.date) -> DataFrame:
    """The stored versions of posts of one month, in the columns of the feed; no other month is read."""
    return SK.read_parts(spark, f"{root}/posts").filter(F.col("month") == month).drop("month")


def _same_post() -> list[Column]:
    """What versions of one post share; rows without an id are posts of their own in each landing."""
    return [F.col("id"), F.when(F.col("id").isNull(), F.col("landed_on"))]


def landing_changes(landed: DataFrame, versions: DataFrame) -> DataFrame:
    """Each landing's version of each post with its month, the month it was stored under before, and what it is: new, updated or unchanged.

    ``landed`` has the day ``landed_on`` of every row. A version is compared with
    that of the landing before, the first one with the stored ``versions``.
    """
    compared = F.struct(*[c for c in landed.columns if c not in ("id", "landed_at", "landed_on")])
    stored = versions.drop("month").withColumn("landed_on", F.lit(None).cast("date"))
    # dealt by id once, for the windows over landings and over posts
    both = latest_versions(landed.unionByName(stored).repartition("id"), ("id", "landed_on")).withColumn("month", C.utc_month("date"))
    before = Window.partitionBy(*_same_post()).orderBy("landed_on")
    found = both.withColumn("_old", F.lag(F.struct("month", compared.alias("row"))).over(before)).filter(F.col("landed_on").isNotNull())
    same = compared.eqNullSafe(F.col("_old.row"))
    state = F.when(F.col("_old").isNull(), "new").when(same, "unchanged").otherwise("updated")
    return found.withColumn("old_month", F.col("_old.month")).withColumn("state", state).drop("_old")


def _merge(spark: SparkSession, changes: DataFrame, table: str, schema: T.StructType) -> None:
    """Put the last changed versions in place of the stored ones; only months that lose or gain a version are written."""
    changed = changes.filter(F.col("state") != "unchanged")
    months = F.explode(F.array_compact(F.array("month", "old_month"))).alias("month")
    touched = [r["month"] for r in changed.select(months).distinct().collect()]  # calendar months: a bounded list
    if touched:
        last = Window.partitionBy(*_same_post()).orderBy(F.desc("landed_on"))
        latest = changed.withColumn("_r", F.row_number().over(last)).filter(F.col("_r") == 1).select(*schema.names)
        kept = SK.read_parts(spark, table, schema).filter(F.col("month").isin(touched)).join(changed.select("id"), "id", "left_anti")
        SK.replace_parts(kept.unionByName(latest).select(*schema.names), table, "month", touched)


def merge_landings(raw: DataFrame, root: str) -> DataFrame:
    """Merge every landing of ``raw`` that is not logged yet, in order of its date; return the log.

    A landing is all rows whose ``landed_at`` falls on one UTC date. A post
    whose date moved leaves its old month. Rows without a landing time are
    ignored. No landing gives an empty, typed log.
    """
    spark = raw.sparkSession
    schema = T.StructType([*raw.schema.fields, T.StructField("month", T.DateType())])
    change_schema = T.StructType([*schema, *T.StructType.fromDDL("old_month date, state string, landed_on date")])
    table, log = f"{root}/posts", f"{root}/log"
    if not SK.has_table(spark, table):
        SK.replace_parts(spark.createDataFrame([], schema), table, "month")
    day = C.utc_date("landed_at")
    days = [r[0] for r in raw.select(day.alias("day")).distinct().collect() if r[0]]  # landing days: a bounded list
    waiting = sorted(set(days) - {dt.date.fromisoformat(d) for d in SK.stored_parts(spark, log)})
    recorded = set(SK.stored_parts(spark, f"{root}/changes"))
    for known, together in groupby(waiting, lambda landed_on: str(landed_on) in recorded):
        landings = list(together)
        names = [str(landed_on) for landed_on in landings]
        if not known:
            midnight = lambda landed_on: F.lit(f"{landed_on}T00:00:00Z").cast("timestamp")
            since = (F.col("landed_at") >= midnight(landings[0])) & (F.col("landed_at") < midnight(landings[-1] + dt.timedelta(days=1)))
            landed = raw.filter(since).withColumn("landed_on", day).filter(F.col("landed_on").isin(landings))
            SK.publish_parts(landing_changes(landed, SK.read_parts(spark, table, schema)), f"{root}/changes", "landed_on", names)
        changes = SK.read_parts(spark, f"{root}/changes", change_schema).filter(F.col("landed_on").isin(landings))
        _merge(spark, changes, table, schema)
        count = lambda state: F.count_if(F.col("state") == state).alias(f"{state}_posts")
        counts = changes.groupBy("landed_on", "month").agg(count("new"), count("updated"), count("unchanged"))
        SK.publish_parts(counts, log, "landed_on", names)
    return SK.read_parts(spark, log, LOG) if days else spark.createDataFrame([], LOG)
