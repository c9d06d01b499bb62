"""Nearest neighbours by largest inner product, through an inverted multi-index.

Both halves of a vector are quantised on their own, so two short lists of
centroids make a fine grid of cells. A query ranks the centroids of each half
by their inner product with its own half and visits cells in order of the sum,
taken from a heap, until it has seen ``share`` of all vectors. That share is
measured: the smallest at which queries of a bounded sample find
``WANTED_RECALL`` of their true neighbours in the sample. Every entry of a
visited cell is ranked by its exact inner product in double precision.

The sample only fits centroids, the share and a floor for each query: its
neighbours within the sample, whose cells it visits too, so worse entries need
not be reported. All vectors are indexed. Of equal vectors only the smallest
ids can be among the nearest, so no more of them are kept. Large cells and many
queries are dealt out in blocks.

Vectors that are null, zero, of another length than most, or hold null or
non-finite numbers take no part, nor do rows without an id. Repeated rows count
once. Fewer vectors than asked for give fewer neighbours, none give none.
"""

from __future__ import annotations

from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from agendaflow.sources.snapshots import written

NEIGHBOURS = 20
SAMPLED_VECTORS = 8000
SAMPLED_QUERIES = 400
WANTED_RECALL = 0.97
CELL_ENTRIES = 1000
MOST_CENTROIDS = 256
BLOCK = 4096
CLOSE = 1e-9  # more than rounding can change an inner product of a ranking's edge
FOUND = "query_id long, vec_id long, score double"


def usable(vectors: DataFrame) -> DataFrame:
    """Distinct (vec_id, vector) rows that can be compared."""
    v = F.col("vector")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    kept = vectors.filter(F.col("vec_id").isNotNull() & v.isNotNull() & finite & F.exists(v, lambda x: x != 0))
    lengths = kept.groupBy(F.size(v).alias("n")).count().orderBy(F.desc("count"), "n").first()
    return kept.filter(F.size(v) == (lengths.n if lengths else 0)).dropDuplicates(["vec_id", "vector"])


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def _centroids(points: np.ndarray, n: int, rounds: int = 10) -> np.ndarray:
    """``n`` centres by Lloyd's rounds from evenly spread starting points."""
    centres = points[np.linspace(0, len(points) - 1, n).astype(int)].copy()
    for _ in range(rounds):
        nearest = _nearest(points, centres)
        for i in range(n):
            if (own := nearest == i).any():
                centres[i] = points[own].mean(0)
    return centres


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres ** 2).sum(1) - 2 * points @ centres.T).argmin(1)


@dataclass
class MultiIndex:
    """Centroids of both halves, entries of each cell, and the sample with its cells."""

    halves: tuple[np.ndarray, np.ndarray]
    sizes: np.ndarray
    ids: np.ndarray
    sample: np.ndarray
    share: float = 1.0

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        middle = self.halves[0].shape[1]
        first, second = (_nearest(part, centres) for part, centres in zip(
            (vectors[:, :middle], vectors[:, middle:]), self.halves, strict=True))
        return first * len(self.halves[1]) + second

    def visited(self, query: np.ndarray, wanted: float) -> list[int]:
        """Cells in order of summed distance until they hold ``wanted`` entries."""
        middle = self.halves[0].shape[1]
        costs = -self.halves[0] @ query[:middle], -self.halves[1] @ query[middle:]
        order = [cost.argsort(kind="stable").tolist() for cost in costs]
        ranked = [cost[o].tolist() for cost, o in zip(costs, order, strict=True)]
        n = len(order[1])
        heap, found, seen = [(ranked[0][0] + ranked[1][0], 0, 0)], [], 0
        while heap and seen < wanted:
            _, i, j = heappop(heap)
            cell = order[0][i] * n + order[1][j]
            if self.sizes[cell]:
                found.append(cell)
                seen += int(self.sizes[cell])
            if j + 1 < n:
                heappush(heap, (ranked[0][i] + ranked[1][j + 1], i, j + 1))
            if j == 0 and i + 1 < len(order[0]):
                heappush(heap, (ranked[0][i + 1] + ranked[1][0], i + 1, 0))
        return found


def fitted(vectors: DataFrame, total: int, k: int, sampled: int = SAMPLED_VECTORS) -> MultiIndex:
    """An index with centroids and share from a sample; cell sizes are those of the sample."""
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sampled).toArrow()
    ids, sample = rows["vec_id"].to_numpy(), _matrix(rows["vector"])
    n = int(np.clip(round((total / CELL_ENTRIES) ** 0.5), 4, min(MOST_CENTROIDS, max(4, len(sample) // 8))))
    n = min(n, len(sample))
    middle = (sample.shape[1] + 1) // 2
    index = MultiIndex((_centroids(sample[:, :middle], n), _centroids(sample[:, middle:], n)),
                       np.zeros(n * n, np.int64), ids, sample)
    cells = index.cells(sample)
    index.sizes = np.bincount(cells, minlength=n * n)
    shares = []  # of the sample, that a query has to see for each of its true neighbours
    for i in range(min(SAMPLED_QUERIES, len(sample))):
        scores = sample @ sample[i]
        scores[i] = -np.inf
        order = index.visited(sample[i], len(sample))
        seen = dict(zip(order, np.cumsum(index.sizes[order]).tolist(), strict=True))
        shares += [seen[c] / len(sample) for c in cells[scores.argsort()[::-1][:min(k, len(sample) - 1)]].tolist()]
    index.share = float(np.quantile(shares, WANTED_RECALL)) if shares else 1.0
    return index


def _scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner product of each pair of rows, always added up in the same order."""
    return (queries * vectors).sum(axis=1)


def _best(entries: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """The ``k`` best of a block's entries for each of its queries, and any that rounding may hide."""
    parts = []
    if entries.num_rows and queries.num_rows:
        ids, vectors = entries["vec_id"].to_numpy(), _matrix(entries["vector"])
        floors = queries["floor"].to_numpy()
        for at, (query_id, query) in enumerate(zip(queries["query_id"].to_pylist(), _matrix(queries["vector"]),
                                                   strict=True)):
            scores = vectors @ query
            scores[ids == query_id] = -np.inf
            least = floors[at]
            if len(scores) > k:
                least = max(least, np.partition(scores, -k)[-k])
            near = np.flatnonzero((scores >= least - CLOSE * max(1, abs(least))) & (scores > -np.inf))
            parts.append((np.full(len(near), query_id), ids[near], _scores(query, vectors[near])))
    columns = [np.concatenate(c) for c in zip(*parts, strict=True)] if parts else [[], [], []]
    return pa.table({name: pa.array(c, kind) for name, c, kind in zip(
        ("query_id", "vec_id", "score"), columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)})


def nearest(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the neighbours found.

    ``vectors`` has (vec_id, vector); rows for which ``is_query`` holds are
    searched for among all others.
    """
    spark = vectors.sparkSession
    every = written(usable(vectors))
    # The smallest ids of equal vectors: k of them, and one that may be the query's own.
    first = Window.partitionBy("vector").orderBy("vec_id")
    distinct = every.withColumn("copy", F.row_number().over(first)).filter(F.col("copy") <= k + 1).drop("copy")
    total = every.count()
    if total < 2:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    index = fitted(every, total, k)

    def placed(batches):
        for batch in batches:
            if batch.num_rows:
                cells = index.cells(_matrix(batch.column("vector")))
                yield pa.RecordBatch.from_arrays([pa.array(cells.astype(np.int32)), *batch.columns],
                                                 names=["cell", "vec_id", "vector"])

    kind = every.schema["vector"].dataType.simpleString()
    entries = written(distinct.select("vec_id", "vector").mapInArrow(placed, f"cell int, vec_id long, vector {kind}"))
    sizes = np.zeros_like(index.sizes)
    for row in entries.groupBy("cell").count().collect():  # one row for each cell of the grid at most
        sizes[row.cell] = row["count"]
    sample_cells, index.sizes = index.cells(index.sample), sizes
    blocks = -(-sizes // BLOCK)
    wanted = index.share * int(sizes.sum())

    def planned(batches):
        for batch in batches:
            rows = []
            for query_id, query in zip(batch.column("vec_id").to_pylist(), _matrix(batch.column("vector"))
                                       if batch.num_rows else [], strict=True):
                scores = index.sample @ query
                scores[index.ids == query_id] = -np.inf
                own = np.argpartition(scores, -k)[-k:] if len(scores) > k else np.arange(0)
                floor = float(scores[own].min()) if len(own) else -np.inf
                cells = {*index.visited(query, wanted), *sample_cells[own].tolist()}
                rows.append((query_id, query, floor, [(c, b) for c in sorted(cells) for b in range(blocks[c])]))
            if rows:
                ids, queries, floors, visits = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays([
                    pa.array(ids, pa.int64()), pa.array(list(queries), pa.list_(pa.float64())),
                    pa.array(floors, pa.float64()),
                    pa.array([[{"cell": c, "block": b} for c, b in v] for v in visits],
                             pa.list_(pa.struct([("cell", pa.int32()), ("block", pa.int32())])))],
                    names=["query_id", "vector", "floor", "visits"])

    searched = written(every.filter(is_query).select("vec_id", "vector").mapInArrow(
        planned, "query_id long, vector array<double>, floor double, visits array<struct<cell:int,block:int>>"))
    visits = searched.select("query_id", "vector", "floor", F.inline("visits"))
    # Entries are dealt once for every BLOCK of the queries that visit their cell, and not at all if none does.
    # The grid has one row for each of its cells at most, whatever the input.
    visitors = visits.filter("block = 0").groupBy("cell").count().collect()
    grid = F.broadcast(spark.createDataFrame(
        [(row.cell, int(blocks[row.cell]), -(-row["count"] // BLOCK)) for row in visitors],
        "cell int, blocks int, chunks int"))
    queries = visits.join(grid, "cell").withColumn("chunk", F.pmod(F.xxhash64("query_id"), "chunks").cast("int"))
    dealt = entries.join(grid, "cell").withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int")).withColumn(
        "chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    key = ["cell", "block", "chunk"]
    found = dealt.select(*key, "vec_id", "vector").groupBy(*key).cogroup(
        queries.select(*key, "query_id", "vector", "floor").groupBy(*key)).applyInArrow(
        lambda entries, queries: _best(entries, queries, k), FOUND)
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(by_score)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Neighbours of every twentieth vector of a folder's ``embeddings`` table."""
    vectors = spark.read.parquet(f"{source_dir}/embeddings.parquet").select("vec_id", F.col("embedding").alias("vector"))
    return nearest(vectors, F.col("vec_id") % 20 == 0)
