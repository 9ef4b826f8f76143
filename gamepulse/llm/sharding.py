"""Resharding that moves as few bytes as it can.

Each file of a stored table has a home among the new shards. What a home holds
beyond its new capacity must move, and a minimum-cost flow from homes to shards
decides how many bytes go where. The flow is laid out along the files: every
transfer becomes runs of consecutive rows, so a row's new shard follows from its
file and its place there, without a shuffle of the texts. Only files that lose
rows are written anew.
"""

from __future__ import annotations

from bisect import bisect_right
from heapq import heappop, heappush
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHARDS = 24
#: Rows that are summed up together before cuts between shards are sought inside a block.
BLOCK_ROWS = 1 << 16
#: Bytes that a row takes besides its text.
ROW_BYTES = 8


def cheapest_flow(supply: list[int], capacity: list[int], cost) -> dict[tuple[int, int], int]:
    """Units to send from each source to each sink at the least total ``cost(source, sink)``.

    Successive cheapest augmenting paths with potentials. Capacities must hold
    the whole supply. Returns the non-zero flows.
    """
    sources, sinks = len(supply), len(capacity)
    left, room = list(supply), list(capacity)
    flow: dict[tuple[int, int], int] = {}
    potential = [0.0] * (sources + sinks)
    while any(left):
        distance = [0.0 if k < sources and left[k] else float("inf") for k in range(sources + sinks)]
        previous = [-1] * (sources + sinks)
        queue = [(0.0, k) for k in range(sources) if left[k]]
        while queue:
            so_far, node = heappop(queue)
            if so_far > distance[node]:
                continue
            if node < sources:
                steps = [(sources + j, cost(node, j)) for j in range(sinks)]
            else:
                steps = [(i, -cost(i, node - sources)) for i in range(sources) if flow.get((i, node - sources))]
            for following, price in steps:
                reached = so_far + price + potential[node] - potential[following]
                if reached < distance[following] - 1e-9:
                    distance[following], previous[following] = reached, node
                    heappush(queue, (reached, following))
        end = min((sources + j for j in range(sinks) if room[j]), key=lambda n: distance[n] + potential[n])
        path = [end]
        while previous[path[-1]] >= 0:
            path.append(previous[path[-1]])
        path.reverse()
        back = [flow[b, a - sources] for a, b in zip(path, path[1:]) if a >= sources]
        units = min([left[path[0]], room[end - sources], *back])
        for a, b in zip(path, path[1:]):
            pair, sign = ((a, b - sources), 1) if a < sources else ((b, a - sources), -1)
            flow[pair] = flow.get(pair, 0) + sign * units
        left[path[0]] -= units
        room[end - sources] -= units
        potential = [p + min(d, 1e18) if d < float("inf") else p for p, d in zip(potential, distance)]
    return {pair: units for pair, units in flow.items() if units}


def transfers(homes: list[int], shards: int) -> list[list[tuple[int, int]]]:
    """For each home, the shards its bytes go to and where each one's part ends, its own part first.

    Moving a byte costs 1 and leaving it costs nothing; capacities differ by one byte at most.
    """
    total = sum(homes)
    capacity = [total * (k + 1) // shards - total * k // shards for k in range(shards)]
    flow = cheapest_flow(homes, capacity, lambda home, shard: int(home != shard))
    parts = []
    for home in range(len(homes)):
        targets = sorted((j for i, j in flow if i == home), key=lambda j: (j != home, j))
        parts.append(list(zip(targets, accumulate(flow[home, j] for j in targets))))
    return parts


def row_bytes(text: Column) -> Column:
    """Bytes that a row counts for: its text in UTF-8 and a fixed overhead."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES


def plan_shards(table: DataFrame, shards: int = SHARDS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Where each run of rows of a stored Parquet ``table`` goes, for shards of near-equal bytes.

    ``table`` must be read straight from files and have a ``text`` column.
    Returns ``file``, ``from_row`` and ``to_row`` (places in the file, the last
    one excluded), ``shard``, ``slot`` (place of the first row in its shard) and
    ``stays`` (whether the whole file remains as it is). There is about one
    run for each file and shard.

    A row belongs to the shard that holds its middle byte, so a shard's size is
    off by at most the size of a row at each end of a transfer.
    """
    spark = table.sparkSession
    placed = table.select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"), row_bytes(F.col("text")).alias("size")
    )
    block = F.floor(F.col("row") / block_rows)
    blocks = placed.groupBy("file", block.alias("block")).agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows")).persist()
    files = blocks.groupBy("file").agg(F.sum("size").alias("size"), F.sum("rows").alias("rows")).orderBy("file").collect()

    # a home's files lie end to end on its line of bytes
    homes, begins, order = [0] * shards, {}, [[] for _ in range(shards)]
    for number, f in enumerate(files):
        home = number % shards
        begins[f["file"]] = homes[home]
        order[home].append(f)
        homes[home] += f["size"]
    parts = transfers(homes, shards)

    wanted = []  # (file, byte in the file at which a new shard begins)
    for home, part in enumerate(parts):
        starts = [begins[f["file"]] for f in order[home]]
        for _, end in part[:-1]:
            f = order[home][bisect_right(starts, end) - 1]
            wanted.append((f["file"], end, end - begins[f["file"]]))
    cuts = _cut_rows(spark, placed, blocks, wanted, block)
    blocks.unpersist()

    runs, filled = [], [0] * shards
    for home, part in enumerate(parts):
        pending = [(target, end) for target, end in part]
        for f in order[home]:
            begin, at = begins[f["file"]], 0
            while at < f["rows"] and pending:
                target, end = pending[0]
                inside = end < begin + f["size"] and len(pending) > 1
                stop = max(cuts.get((f["file"], end), f["rows"]), at) if inside else f["rows"]
                if stop > at:
                    runs.append((f["file"], at, stop, target, filled[target], at == 0 and stop == f["rows"] and target == home))
                    filled[target] += stop - at
                at = stop
                if inside:
                    pending.pop(0)
                else:
                    break
    return spark.createDataFrame(runs, "file string, from_row long, to_row long, shard int, slot long, stays boolean")


def _cut_rows(spark: SparkSession, placed: DataFrame, blocks: DataFrame, wanted: list, block: Column) -> dict:
    """First row behind each wanted cut, found inside the one block that holds it."""
    if not wanted:
        return {}
    cuts = F.broadcast(spark.createDataFrame(wanted, "file string, cut long, byte long"))  # at most two a shard
    along = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    lined = blocks.withColumn("before", F.coalesce(F.sum("size").over(along), F.lit(0)))
    holding = lined.join(cuts, "file").filter((F.col("byte") >= F.col("before")) & (F.col("byte") < F.col("before") + F.col("size")))
    found = holding.select("file", "block", "cut", (F.col("byte") - F.col("before")).alias("byte"))
    inside = placed.withColumn("block", block).join(F.broadcast(found), ["file", "block"])
    rows = Window.partitionBy("file", "cut").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    middle = F.coalesce(F.sum("size").over(rows), F.lit(0)) + F.col("size") / 2
    later = inside.withColumn("behind", middle >= F.col("byte"))
    first = later.groupBy("file", "cut").agg(
        F.coalesce(F.min(F.when(F.col("behind"), F.col("row"))), F.max("row") + 1).alias("row")
    )
    return {(r["file"], r["cut"]): r["row"] for r in first.collect()}


def assign_shards(table: DataFrame, plan: DataFrame) -> DataFrame:
    """``table`` with ``shard``, ``slot`` (place in the shard, without gaps) and ``moves`` for every row.

    The plan has about one row for each file and shard, and is broadcast. All
    columns are kept in a struct ``row``, so their names cannot clash.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in table.columns]).alias("row")
    placed = table.select(row, F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("at"))
    inside = (F.col("at") >= F.col("from_row")) & (F.col("at") < F.col("to_row"))
    joined = placed.join(F.broadcast(plan), "file").filter(inside)
    return joined.select("row", "shard", (F.col("slot") + F.col("at") - F.col("from_row")).alias("slot"), (~F.col("stays")).alias("moves"))


def rewrite_moved(assigned: DataFrame, path: str) -> DataFrame:
    """Write the rows of all affected files to ``path``, one folder a shard, and return every row from where it now lies.

    Files that stay whole are not written; their rows are read from where they are.
    """
    spark = assigned.sparkSession
    assigned.filter("moves").select("row", "slot", "shard").write.partitionBy("shard").parquet(path)
    schema = assigned.select("row", "slot", "shard").schema
    moved = spark.read.schema(schema).parquet(path)
    return moved.unionByName(assigned.filter(~F.col("moves")).select("row", "slot", "shard"))
