"""Reading the raw input tables.

Each table is one Parquet dataset ``<base_dir>/<name>.parquet``. Reads are
lazy, so filters and column selections made by the operators reach the Parquet
scan (``PushedFilters`` / ``ReadSchema`` in the plan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "page_fetches",
    "raw_posts",
    "blocked_urls",
    "catalog_lines",
    "polarity_lexicon",
    "valence_lexicon",
    "blocked_terms",
)


def table_path(base_dir: str, name: str) -> str:
    """Path of one raw table under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Lazily scan one raw table."""
    return spark.read.parquet(table_path(base_dir, name))


def page_fetches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fetch log."""
    return read_table(spark, base_dir, "page_fetches")


def raw_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw post feed."""
    return read_table(spark, base_dir, "raw_posts")


def conform(df: DataFrame, ddl: str) -> DataFrame:
    """Check ``df`` against a declared schema and return it in that column order and typing.

    Every declared column must be present; a column whose type differs is
    cast with ``try_cast`` so that a malformed value becomes NULL instead of
    failing the job. Undeclared columns are an error.
    """
    from pyspark.sql import functions as F
    from pyspark.sql.types import StructType

    declared = StructType.fromDDL(ddl)
    have = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in declared.fields if f.name not in have]
    extra = [name for name in have if name not in declared.fieldNames()]
    if missing or extra:
        raise ValueError(f"schema mismatch: missing {missing}, undeclared {extra}")
    cols = [
        F.col(f.name) if have[f.name] == f.dataType else F.col(f.name).try_cast(f.dataType).alias(f.name)
        for f in declared.fields
    ]
    return df.select(*cols)
