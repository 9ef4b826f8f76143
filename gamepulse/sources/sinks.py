"""Writing tables: shards, URL lists, snapshots, monthly appends and report sets.

* Shards use ``partitionOverwriteMode=dynamic``: a rerun for one console or
  month replaces only that partition.
* Snapshots are written to a fresh version folder and then made current by
  renaming a small pointer file to the next number, so readers see the old
  version or the new one, never none and never a half-written mix.
* Parted tables have a folder for each part (a console, a month). A run replaces
  the parts it covers, empty ones too, through Spark's dynamic partition overwrite,
  so runs for different parts can write side by side.
* Monthly appends only add months the table lacks. A month is written apart and
  renamed into the table when it is complete, so reruns change nothing.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CURRENT_POINTER = "_CURRENT"


def write_shards(df: DataFrame, path: str, by: str | list | None = None) -> None:
    """Write Parquet, replacing only the partitions present in ``df`` when ``by`` is given."""
    writer = df.write.mode("overwrite")
    if by:
        cols = [by] if isinstance(by, str) else list(by)
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*cols)
    writer.parquet(path)


def write_url_lists(urls: DataFrame, path: str, covered=()) -> None:
    """One newline-delimited URL list per console; a rerun replaces only its consoles.

    A console in ``covered`` that has no URLs any more gets an empty list.
    """
    _overwrite_parts(urls.select("console", "url"), path, "console", covered, "text")


def read_url_lists(spark: SparkSession, path: str) -> DataFrame:
    """One stripped URL per line, with the console from the folder name. Blank lines and repeats stay."""
    lines = spark.read.schema("value string, console string").text(path)
    return lines.select("console", F.regexp_replace(F.col("value"), r"^\s+|\s+$", "").alias("url"))


def union_shards(shards, tag: str | None = None) -> DataFrame:
    """Stack shards (a dict of name -> DataFrame, or a list), keeping repeats.

    With ``tag`` each row gets that column holding its shard's name. Columns
    are matched by name; a column missing from a shard is NULL there.
    """
    items = list(shards.items()) if isinstance(shards, dict) else [(str(i), df) for i, df in enumerate(shards)]
    out = None
    for name, df in items:
        part = df.withColumn(tag, F.lit(name)) if tag else df
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    if out is None:
        raise ValueError("no shards to stack")
    return out


# ---------------------------------------------------------------- snapshots


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()), hpath, jvm


def _read_text_file(spark: SparkSession, path: str) -> str | None:
    fs, hpath, jvm = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return reader.readLine()
    finally:
        stream.close()


def _pointers(spark: SparkSession, table_dir: str) -> list:
    """Names of the table's pointer files, oldest first."""
    fs, hpath, _ = _fs(spark, table_dir)
    if not fs.exists(hpath):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(hpath)]
    return sorted(n for n in names if n.startswith(CURRENT_POINTER))


def _write_pointer(spark: SparkSession, table_dir: str, version: str) -> None:
    """Publish a version by one rename to the next pointer number; older pointers stay valid until then."""
    fs, _, jvm = _fs(spark, table_dir)
    Path = jvm.org.apache.hadoop.fs.Path
    staged = Path(f"{table_dir}/_pointer-{uuid.uuid4().hex}")
    out = fs.create(staged, True)
    try:
        out.write(bytearray(version.encode("utf-8")))
    finally:
        out.close()
    found = _pointers(spark, table_dir)
    number = int(found[-1].rpartition("-")[2]) + 1 if found else 1
    if not fs.rename(staged, Path(f"{table_dir}/{CURRENT_POINTER}-{number:012d}")):
        raise IOError(f"could not publish version {version} of {table_dir}")


def current_version_path(spark: SparkSession, table_dir: str) -> str | None:
    """Folder of a table's current version, or None before its first load."""
    found = _pointers(spark, table_dir)
    return f"{table_dir}/{_read_text_file(spark, f'{table_dir}/{found[-1]}').strip()}" if found else None


def replace_table(df: DataFrame, table_dir: str) -> str:
    """Write ``df`` as a new version of the table and make it current. Returns the version path."""
    version = f"v-{uuid.uuid4().hex}"
    target = f"{table_dir}/{version}"
    df.write.mode("error").parquet(target)
    _write_pointer(df.sparkSession, table_dir, version)
    return target


def read_current(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current version of a versioned table."""
    path = current_version_path(spark, table_dir)
    if path is None:
        raise FileNotFoundError(f"no current version under {table_dir}")
    return spark.read.parquet(path)


#: Number types from narrow to wide.
_WIDER = ("tinyint", "smallint", "int", "bigint", "float", "double")


def widest_type(types: list[str]) -> str:
    """The type that holds the values of all ``types``: the widest number, else text."""
    found = sorted(set(types), key=lambda t: _WIDER.index(t) if t in _WIDER else -1)
    return found[-1] if len(found) == 1 or all(t in _WIDER for t in found) else "string"


def merge_shards(shards: list[DataFrame]) -> DataFrame:
    """Stack shards whose columns differ: matched by name, each in the widest type that any shard has.

    A column that a shard lacks is NULL in its rows. Every row stays. Names and
    types come from the shards' schemas, so the order of shards does not matter.
    """
    types: dict[str, list[str]] = {}
    for shard in sorted(shards, key=lambda shard: -len(shard.columns)):  # the fullest shard orders the columns
        for name, kind in shard.dtypes:
            types.setdefault(name, []).append(kind)
    columns = {name: widest_type(found) for name, found in types.items()}
    stacked = [
        shard.select(*[(F.col(f"`{n}`") if n in shard.columns else F.lit(None)).cast(t).alias(n) for n, t in columns.items()])
        for shard in shards
    ]
    if not stacked:
        raise ValueError("no shards to load")
    whole = stacked[0]
    for shard in stacked[1:]:
        whole = whole.unionByName(shard)
    return whole


def shard_folders(spark: SparkSession, root: str) -> list[str]:
    """Folders of the shards stored side by side under ``root``."""
    fs, path, _ = _fs(spark, root)
    found = [status for status in fs.listStatus(path) if status.isDirectory()]
    return sorted(f"{root}/{s.getPath().getName()}" for s in found if not s.getPath().getName().startswith(("_", ".")))


def load_snapshot(spark: SparkSession, root: str, table_dir: str) -> DataFrame:
    """Replace a table by all Parquet shards stored under ``root``; a failed load leaves the version before."""
    replace_table(merge_shards([spark.read.parquet(folder) for folder in shard_folders(spark, root)]), table_dir)
    return read_current(spark, table_dir)


def compare_tables(before: DataFrame, after: DataFrame, by: str, keys: tuple) -> DataFrame:
    """Per value of ``by``: rows before and after, and how many were added, removed or changed in another column.

    Rows match by ``by`` and ``keys``, which are unique in each table; NULL matches NULL.
    """
    matched = [by, *keys]
    rest = F.struct(*[F.col(c) for c in after.columns if c not in matched])
    sides = before.select(*matched, rest.alias("old"), F.lit(None).cast(after.select(rest.alias("r")).schema["r"].dataType).alias("new"))
    sides = sides.unionByName(after.select(*matched, F.lit(None).cast(sides.schema["old"].dataType).alias("old"), rest.alias("new")))
    pairs = sides.groupBy(*matched).agg(
        F.count("old").alias("b"), F.count("new").alias("a"), F.first("old", True).alias("old"), F.first("new", True).alias("new")
    )
    count = lambda found: F.count_if(found)
    return pairs.groupBy(by).agg(
        F.sum("b").alias("rows_before"), F.sum("a").alias("rows_after"), count(F.col("b") == 0).alias("added"),
        count(F.col("a") == 0).alias("removed"), count((F.col("a") > 0) & (F.col("b") > 0) & ~F.col("old").eqNullSafe(F.col("new"))).alias("changed"),
    )


def materialize_reports(tables: dict, root: str) -> list:
    """Store each derived table as the new version of ``root/<name>``; return (name, row count) pairs."""
    counts = []
    for name, df in tables.items():
        table_dir = f"{root}/{name}"
        replace_table(df, table_dir)
        counts.append((name, read_current(df.sparkSession, table_dir).count()))
    return counts


# ---------------------------------------------------------------- parted tables


def _part_folders(spark: SparkSession, table_dir: str) -> dict[str, str]:
    """Part value -> folder name; none before the table's first write."""
    fs, path, _ = _fs(spark, table_dir)
    names = [s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory()] if fs.exists(path) else []
    return {unquote(n.partition("=")[2]): n for n in names if "=" in n and not n.startswith(("_", "."))}


def has_table(spark: SparkSession, table_dir: str) -> bool:
    """Whether a versioned or parted table was ever written there."""
    return bool(_pointers(spark, table_dir) or _part_folders(spark, table_dir))


def _overwrite_parts(df: DataFrame, path: str, by: str, covered, kind: str) -> None:
    """Replace the parts that ``df`` holds, then empty the stored parts of ``covered`` that it does not."""
    spark, held = df.sparkSession, Observation()
    observed = df.observe(held, F.collect_set(F.col(by).cast("string")).alias("parts"))
    observed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(by).format(kind).save(path)
    gone = {str(value) for value in covered} - set(held.get["parts"])
    for value, folder in _part_folders(spark, path).items():
        if value in gone:
            spark.createDataFrame([], df.drop(by).schema).write.mode("overwrite").format(kind).save(f"{path}/{folder}")


def replace_parts(df: DataFrame, table_dir: str, by: str, covered=()) -> DataFrame:
    """Replace the parts of a table that ``df`` holds, and those of ``covered``; return the table.

    ``by`` names the column that parts the table. A covered part without rows
    in ``df`` becomes empty; all other parts stay as they are, also while other
    runs replace them.
    """
    spark = df.sparkSession
    fs, path, _ = _fs(spark, table_dir)
    fs.mkdirs(path)
    _overwrite_parts(df, table_dir, by, covered, "parquet")
    return read_parts(spark, table_dir, df.schema)


def stored_parts(spark: SparkSession, table_dir: str) -> list[str]:
    """Values that the table's parts are named by, empty parts too; none before its first write."""
    return list(_part_folders(spark, table_dir))


def read_each_part(spark: SparkSession, table_dir: str) -> dict[str, DataFrame]:
    """Part value -> the rows of that part, with the columns its files hold."""
    return {value: spark.read.parquet(f"{table_dir}/{folder}") for value, folder in _part_folders(spark, table_dir).items()}


def read_parts(spark: SparkSession, table_dir: str, schema: StructType | str | None = None) -> DataFrame:
    """The rows of a parted table. With its ``schema`` an empty table is typed and keeps the order of columns."""
    if schema is None:
        return spark.read.parquet(table_dir)
    found = spark.read.schema(schema).parquet(table_dir)
    return found.select(*(StructType.fromDDL(schema) if isinstance(schema, str) else schema).names)


# ---------------------------------------------------------------- monthly appends


def publish_parts(rows: DataFrame, path: str, by: str, new: list[str]) -> None:
    """Write the parts ``new`` of ``rows`` apart, then rename each, in order, into the table unless it is there by now.

    A part without rows becomes an empty one, so that it counts as loaded.
    """
    spark, staging = rows.sparkSession, f"{path}/_staging/{uuid.uuid4().hex}"
    rows.write.partitionBy(by).parquet(staging)
    fs, _, jvm = _fs(spark, path)
    Path = jvm.org.apache.hadoop.fs.Path
    for part in new:
        written, final = Path(f"{staging}/{by}={part}"), Path(f"{path}/{by}={part}")
        if fs.exists(final):
            continue
        if not fs.exists(written):
            spark.createDataFrame([], rows.drop(by).schema).write.parquet(f"{staging}/{by}={part}")
        if not fs.rename(written, final):
            raise IOError(f"could not publish {by}={part} into {path}")


def load_new_months(posts: DataFrame, path: str) -> DataFrame:
    """Append the months of ``posts`` that the stored table lacks, each whole; stored months are never touched.

    Rerunning with the same input appends nothing. Returns the stored table,
    typed even when it is empty.
    """
    spark = posts.sparkSession
    fs, table, _ = _fs(spark, path)
    fs.mkdirs(table)
    # one value per calendar month: a bounded list, safe to bring to the driver
    months = {str(r[0]) for r in posts.select("month").distinct().collect() if r[0] is not None}
    new = sorted(months - set(stored_parts(spark, path)))
    if new:
        publish_parts(posts.filter(F.col("month").cast("string").isin(new)), path, "month", new)
    return read_parts(spark, path, posts.schema)
