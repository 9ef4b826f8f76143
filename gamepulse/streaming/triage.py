"""Keeping each URL's triage outcome current while fetch attempts stream in.

Attempts are judged one by one (a stateless projection), repeated attempt
rows are dropped with streaming de-duplication on ``(url, attempt)``, and a
streaming aggregation keeps per URL the smallest decision key and the number
of distinct attempts. Each micro-batch writes the URLs it changed to its own
folder of an update log (overwritten if the batch re-runs); the current
outcome of a URL is its row in the latest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gamepulse.operators import pages as P
from gamepulse.sources import sinks as SK

FETCH_SCHEMA = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("html", T.StringType()),
        T.StructField("console", T.StringType()),
        T.StructField("genre", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("page", T.IntegerType()),
    ]
)


def stream_page_triage(
    spark: SparkSession, landing: str, out: str, checkpoint: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Stream fetch attempts from ``landing`` and keep each URL's outcome current; returns the outcomes."""
    reader = spark.readStream.schema(FETCH_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    fetches = reader.parquet(landing)
    judged = P.classify_attempts(fetches.select("url", "kind", "attempt", "status", "html")).select(
        "url", "kind", "attempt", "verdict"
    )
    distinct_attempts = judged.dropDuplicates(["url", "attempt"])
    agg = distinct_attempts.groupBy("url", "kind").agg(
        F.min(P.decision_key()).alias("_key"), F.count(F.lit(1)).alias("tries")
    )
    log = f"{out}/updates"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{log}/batch_id={batch_id}")

    query = (
        agg.writeStream.outputMode("update")
        .foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return current_triage(spark, log)


def current_triage(spark: SparkSession, log: str) -> DataFrame:
    """Each URL's outcome from its row in the latest batch of the update log."""
    fs, path, _ = SK._fs(spark, log)
    if not fs.exists(path):
        return spark.createDataFrame([], "url string, kind string, outcome string, attempt int, tries int")
    updates = spark.read.parquet(log)
    latest = updates.withColumn(
        "_r", F.row_number().over(Window.partitionBy("url").orderBy(F.desc("batch_id")))
    ).filter(F.col("_r") == 1)
    return P.triage_outcomes(latest, ("kind",))
