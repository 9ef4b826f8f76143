"""Connected components of a link table of any size, as joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.sources.storage import stored


def _with_digest(links: DataFrame) -> tuple[DataFrame, tuple]:
    """Store ``links`` and return it with a digest of its rows (count and hash sum)."""
    links = stored(links, "links")
    row = links.agg(
        F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))
    ).first()
    return links, tuple(row)


def _attach_to_minimum(links: DataFrame) -> DataFrame:
    """Every node hands its larger neighbours to its smallest neighbour (or itself)."""
    both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
    least = both.groupBy("node").agg(F.min("root").alias("m")).select("node", F.least("m", "node").alias("m"))
    return (
        both.join(least, "node").filter(F.col("root") > F.col("node")).select(F.col("root").alias("node"), F.col("m").alias("root"))
    )


def _contract(links: DataFrame) -> DataFrame:
    """Every node hands itself and its smaller neighbours to the smallest of them."""
    least = links.groupBy("node").agg(F.min("root").alias("m"))
    handed = links.join(least, "node").select(F.col("root").alias("node"), F.col("m").alias("root"))
    return handed.filter(F.col("node") != F.col("root")).unionByName(least.select("node", F.col("m").alias("root")))


def components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node.

    ``links`` has two columns of one orderable type; rows are undirected links,
    and self-links, repeats and nulls are ignored. Returns ``node`` and
    ``root`` for every node that is not the smallest of its component; an empty
    table gives an empty table.

    Two alternating steps re-hang nodes on their smallest neighbour until the
    links stop changing, which takes a number of steps logarithmic in the
    length of the longest chain. Links never leave the executors, and a node
    with very many links meets only partial aggregates and splittable joins.
    """
    a, b = links.columns
    ordered = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).filter(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("node") != F.col("root"))
    )
    current, digest = _with_digest(ordered.distinct())
    while digest[0]:
        current, after = _with_digest(_contract(_attach_to_minimum(current).distinct()).distinct())
        if after == digest:
            break
        digest = after
    return current
