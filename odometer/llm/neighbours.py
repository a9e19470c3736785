"""Approximate nearest neighbours by cosine, with multiprobe p-stable hashing.

Vectors are dealt into blocks by a hash of their id, and every query visits every block,
so no bucket, however full, meets in one task. Inside a block, each of several tables
hashes unit vectors to cells of a randomly shifted grid in random directions. A query
looks at its own cell and then at neighbouring cells in the order in which they are
expected to hold its neighbours. The candidates of all tables are merged and compared
exactly, on the original vectors.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from odometer.workspace import table_path

#: A block's rows at most, and at least while there are more blocks than shuffle partitions.
BLOCK_ROWS, SMALL_BLOCK = 250_000, 4_096
QUERY_ROWS = 50_000
#: Queries whose cells are looked up together.
PROBED_AT_ONCE = 1_024


@dataclass(frozen=True)
class Hashing:
    """Tables, directions per table, cells probed per table, and the cell width for unit vectors."""

    tables: int = 12
    directions: int = 10
    probes: int = 60
    width: float = 2.5
    seed: int = 7


@lru_cache(maxsize=4)
def probe_sets(directions: int, probes: int) -> list[tuple[int, ...]]:
    """Which cell borders to cross, best first: sets of ranks of a query's border distances in ascending order.

    Uses the expected squared distance of each rank, so one list serves all queries. A set
    never crosses both borders of one direction (ranks that add up to 2 * directions - 1).
    """
    m = directions
    cost = [j * (j + 1) / (4 * (m + 1) * (m + 2)) if j <= m else 1 - (2 * m + 1 - j) / (m + 1) + (2 * m + 1 - j) * (2 * m + 2 - j) / (4 * (m + 1) * (m + 2)) for j in range(1, 2 * m + 1)]
    found: list[tuple[int, ...]] = [()]
    waiting = [(cost[0], (0,))]
    while waiting and len(found) < probes:
        total, ranks = heapq.heappop(waiting)
        if not any(2 * m - 1 - r in ranks for r in ranks):
            found.append(ranks)
        last = ranks[-1]
        if last + 1 < 2 * m:
            heapq.heappush(waiting, (total - cost[last] + cost[last + 1], (*ranks[:-1], last + 1)))
            heapq.heappush(waiting, (total + cost[last + 1], (*ranks, last + 1)))
    return found


class Tables:
    """The hash tables of one block of unit vectors."""

    def __init__(self, units: np.ndarray, how: Hashing):
        self.how, self.n = how, len(units)
        random = np.random.default_rng(how.seed)
        shape = (how.tables, units.shape[1], how.directions)
        self.axes, self.shifts = random.standard_normal(shape) / how.width, random.random((how.tables, how.directions))
        self.code = random.integers(1, 1 << 62, how.directions) | 1
        self.crossed = np.array([[rank in ranks for ranks in probe_sets(how.directions, how.probes)] for rank in range(2 * how.directions)], np.int64)
        self.cells, orders = [], []
        for axes, shift in zip(self.axes, self.shifts):
            keys = np.floor(units @ axes + shift).astype(np.int64) @ self.code
            cells, sizes = np.unique(keys, return_counts=True)
            self.cells.append((cells, sizes, len(orders) * self.n + np.cumsum(sizes) - sizes))
            orders.append(np.argsort(keys, kind="stable"))
        self.order = np.concatenate(orders)

    def candidates(self, queries: np.ndarray) -> Iterator[np.ndarray]:
        """For each unit vector, the positions of the block's vectors that share a probed cell with it, in any table."""
        m, sizes, starts = self.how.directions, [], []
        for axes, shift, (cells, cell_sizes, cell_starts) in zip(self.axes, self.shifts, self.cells):
            at = queries @ axes + shift
            cell = np.floor(at)
            borders = np.argsort(np.concatenate((at - cell, 1 - at + cell), axis=1), axis=1)  # below m: downwards, else upwards
            moves = np.where(borders < m, -1, 1) * self.code[borders % m]
            probes = (cell.astype(np.int64) @ self.code)[:, None] + moves @ self.crossed
            found = np.minimum(np.searchsorted(cells, probes), len(cells) - 1)
            sizes.append(np.where(cells[found] == probes, cell_sizes[found], 0))
            starts.append(cell_starts[found])
        for size, start in zip(np.concatenate(sizes, axis=1), np.concatenate(starts, axis=1)):
            start, size = start[size > 0], size[size > 0]
            hit = np.zeros(self.n, bool)
            hit[self.order[np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())]] = True
            yield np.flatnonzero(hit)


def _matrix(table: pa.Table) -> np.ndarray:
    return table.column("vector").combine_chunks().values.to_numpy(zero_copy_only=False).reshape(table.num_rows, -1)


def search_block(vectors: pa.Table, queries: pa.Table, k: int, how: Hashing) -> pa.Table:
    """The block's ``k`` nearest found for each query. A query with fewer than ``k`` candidates meets the whole block."""
    out: list[tuple[np.ndarray, ...]] = []
    if vectors.num_rows and queries.num_rows:
        data, ids = _matrix(vectors), vectors.column("id").to_numpy()
        lengths = np.sqrt((data * data).sum(axis=1))
        tables = Tables(data / lengths[:, None], how)
        asked, askers = _matrix(queries), queries.column("id").to_numpy()
        norms = np.sqrt((asked * asked).sum(axis=1))
        batches = (tables.candidates(asked[i : i + PROBED_AT_ONCE] / norms[i : i + PROBED_AT_ONCE, None]) for i in range(0, len(asked), PROBED_AT_ONCE))
        for query, own, length, near in zip(asked, askers, norms, chain.from_iterable(batches)):
            near = near[ids[near] != own]
            if len(near) < k:
                near = np.flatnonzero(ids != own)
            if len(near) > 4 * k:  # a quick product first; ties at the border stay in
                quick = data[near] @ query / lengths[near]
                near = near[quick >= np.partition(quick, -k)[-k] - 1e-9 * length]
            score = (data[near] * query).sum(axis=1) / (lengths[near] * length)
            best = np.lexsort((ids[near], -score))[:k]
            out.append((np.full(len(best), own), ids[near][best], score[best]))
    columns = map(np.concatenate, zip(*out)) if out else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
    return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))


def nearest(df: DataFrame, queries: Column, k: int, how: Hashing = Hashing(), id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` nearest other rows found for each row where ``queries`` holds.

    Returns query_id, rank (from 1), vec_id and score, the cosine in double precision;
    equal scores are ranked by the smaller id. Vectors that are null, of length 0 or hold
    null or non-finite values take no part, nor do null ids; of rows with one id the
    smallest vector counts. Only vectors of the same number of dimensions are compared.
    """
    wide = F.transform(F.col(vector_column), lambda x: x.cast("double"))
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = df.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("long").alias("id"), wide.alias("vector"), F.coalesce(queries, F.lit(False)).alias("asks"))
    rows = rows.where(sound).groupBy("id", "asks").agg(F.min("vector").alias("vector")).withColumn("size", F.size("vector"))
    counts = df.agg(F.count("*").alias("n"), F.count_if(queries).alias("asks")).first()
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = max(-(-counts.n // BLOCK_ROWS), min(partitions, -(-counts.n // SMALL_BLOCK)), 1)
    groups = max(-(-counts.asks // QUERY_ROWS), 1)
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    hashed = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    held = rows.select("size", "id", "vector", hashed(blocks).alias("block"), spread(groups).alias("group"))
    asked = rows.where("asks").select("size", "id", "vector", hashed(groups).alias("group"), spread(blocks).alias("block"))
    keys = ["size", "block", "group"]

    def search(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        return search_block(vectors, queries, k, how)

    found = held.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 nearest embeddings of every 50th vector, against all vectors."""
    return nearest(spark.read.parquet(table_path(folder, "embeddings")), F.col("vec_id") % 50 == 0, k=5)
