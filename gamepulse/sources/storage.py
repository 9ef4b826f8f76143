"""Intermediate tables in the session's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gamepulse.session import work_dir


def stored(df: DataFrame, name: str, by: str | None = None) -> DataFrame:
    """Write ``df`` once as Parquet and return the written table.

    With ``by``, rows are stored apart for each value of that column, so that
    a filter on it reads only its own files.

    Cuts the lineage: a lost executor costs a re-read, never a recomputation,
    and every later use sees the same rows in the same files.
    """
    path = work_dir(df.sparkSession, f"tables/{name}")
    df.write.parquet(path, partitionBy=by)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    return table.select(*df.columns) if by else table
