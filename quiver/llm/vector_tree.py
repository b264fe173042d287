"""Nearest neighbours by inner product, with a hierarchical k-means tree.

The tree is fitted on a bounded sample and has two levels; every vector is
filed under its nearest leaf. A query walks the tree best bin first: a
priority queue holds the open nodes by their closeness to the query, and the
leaves come out in the order in which they are worth a visit. How many leaves
a query visits is calibrated: for a sample of the queries the true neighbours
are found among all vectors, and visits widen until the wanted recall is reached.

The sample also gives each query its first results. The worst of them is a
bound: a leaf reports only what is at least as near.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from quiver.llm.stored import stored

NEIGHBOURS = 20
#: Vectors that the tree is fitted on, at most.
FIT_VECTORS = 20_000
#: Queries whose true neighbours calibrate the number of leaves to visit, at most.
CALIBRATION_QUERIES = 200
RECALL = 0.97
#: Vectors per leaf aimed at, while the fitted sample allows as many leaves.
LEAF_VECTORS = 1000
MAX_LEAVES = 4096
#: Vectors or queries in a matrix at a time.
BLOCK_ROWS = 4096


def usable_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(id, vector)`` of the rows that take part: the vector has no null, infinite or NaN part and is not zero."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return table.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")).where(
        F.col("id").isNotNull() & F.col("vector").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    )


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as the rows of a matrix of doubles."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _k_means(data: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 10) -> np.ndarray:
    centres = data[rng.choice(len(data), min(k, len(data)), replace=False)]
    for _ in range(rounds):
        near = _nearest(data, centres)
        used = np.unique(near)
        centres = np.stack([data[near == c].mean(axis=0) for c in used])
    return centres


def _nearest(data: np.ndarray, centres: np.ndarray) -> np.ndarray:
    half = (centres**2).sum(axis=1) / 2
    return np.concatenate([np.argmax(data[i : i + BLOCK_ROWS] @ centres.T - half, axis=1) for i in range(0, len(data), BLOCK_ROWS)] or [np.zeros(0, int)])


class Tree:
    """Two levels of centres; leaves are numbered through."""

    def __init__(self, sample: np.ndarray, leaves: int, seed: int = 0):
        rng = np.random.default_rng(seed)
        branches = max(1, round(leaves**0.5))
        top = _k_means(sample, branches, rng)
        near = _nearest(sample, top)
        self.children = [_k_means(part, branches, rng) for part in (sample[near == c] for c in range(len(top))) if len(part)]
        self.top = top[np.unique(near)]
        self.first = np.cumsum([0, *(len(c) for c in self.children)])

    def leaf(self, data: np.ndarray) -> np.ndarray:
        """The leaf under which each vector is filed."""
        branch = _nearest(data, self.top)
        out = np.zeros(len(data), np.int64)
        for b in np.unique(branch):
            rows = branch == b
            out[rows] = self.first[b] + _nearest(data[rows], self.children[b])
        return out

    def visits(self, query: np.ndarray) -> Iterator[int]:
        """Leaves from the best on: the largest inner product of their centre, nodes opened best first."""
        queue = [(-s, -1, b) for b, s in enumerate((self.top @ query).tolist())]
        heapq.heapify(queue)
        while queue:
            _, branch, node = heapq.heappop(queue)
            if branch >= 0:
                yield int(self.first[branch]) + node
                continue
            for child, score in enumerate((self.children[node] @ query).tolist()):
                heapq.heappush(queue, (-score, node, child))


def _best(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Of one block of rows, each query's ``k`` nearest: query id, row id and score. Ties go to smaller ids."""
    by_id = np.argsort(ids, kind="stable")
    rows, ids = rows[by_id], ids[by_id]
    scores = np.einsum("qd,rd->qr", queries, rows)
    scores[query_ids[:, None] == ids[None, :]] = -np.inf
    chosen = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    found = np.take_along_axis(scores, chosen, axis=1)
    real = found > -np.inf
    return np.repeat(query_ids, real.sum(axis=1)), ids[chosen][real], found[real]


def _file_vectors(vectors: DataFrame, tree: Tree) -> DataFrame:
    """``vectors`` with the ``leaf`` of each."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.append_column("leaf", pa.array(tree.leaf(_matrix(batch["vector"])).astype(np.int32)))

    return vectors.mapInArrow(assign, StructType([*vectors.schema.fields, StructField("leaf", IntegerType())]))


def _true_neighbours(filed: DataFrame, queries: pa.Table, k: int) -> pd.DataFrame:
    """The exact nearest of a few queries among all vectors, with their leaves."""
    ids, matrix = queries["id"].to_numpy(), _matrix(queries["vector"])

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = batch["id"].to_numpy()
                query, row, score = _best(matrix, ids, _matrix(batch["vector"]), rows, k)
                leaves = dict(zip(rows.tolist(), batch["leaf"].to_pylist(), strict=True))
                leaf = pa.array([leaves[r] for r in row.tolist()], pa.int32())
                yield pa.RecordBatch.from_arrays([*map(pa.array, (query, row, score)), leaf], ["query_id", "id", "score", "leaf"])

    found = filed.mapInArrow(best, "query_id long, id long, score double, leaf int")
    return _top(found, k).toPandas()


def _top(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def leaves_to_visit(tree: Tree, queries: pa.Table, truth: pd.DataFrame, recall: float) -> int:
    """The fewest visits per query that reach the wanted share of the true neighbours."""
    needed: list[int] = []
    wanted = {q: part["leaf"].tolist() for q, part in truth.groupby("query_id")}
    for query, vector in zip(queries["id"].to_pylist(), _matrix(queries["vector"]), strict=True):
        place = {leaf: i + 1 for i, leaf in enumerate(tree.visits(vector))}
        needed += [place[leaf] for leaf in wanted.get(query, ())]
    return int(np.quantile(needed, recall, method="higher")) if needed else 1


def _search(filed: DataFrame, routed: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of each query in each leaf that it visits, as far as they reach its ``bound``.

    A leaf's vectors and its visiting queries are cut into blocks, and each
    pair of blocks is one group, so no leaf has to fit in one task.
    """
    blocks = lambda df, name: df.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias(name))
    # a row per leaf, of which there are MAX_LEAVES at most
    sizes = F.broadcast(blocks(filed, "rows").join(blocks(routed, "queries"), "leaf"))

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        part = F.pmod(F.xxhash64("id"), F.col(own))
        return df.join(sizes, "leaf").select(
            *df.columns, part.alias(own), F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)).alias(other)
        )

    def best(queries: pa.Table, rows: pa.Table) -> pa.Table:
        """The nearest rows of each query that reach its bound."""
        if not queries.num_rows or not rows.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        ids = queries["id"].to_numpy()
        found = _best(_matrix(queries["vector"]), ids, _matrix(rows["vector"]), rows["id"].to_numpy(), k)
        by_id = np.argsort(ids)
        bound = queries["bound"].to_numpy()[by_id][np.searchsorted(ids, found[0], sorter=by_id)]
        near = found[2] >= bound
        return pa.table({name: column[near] for name, column in zip(("query_id", "id", "score"), found, strict=True)})

    keys = ("leaf", "rows", "queries")
    return (
        dealt(routed, "queries", "rows")
        .groupBy(*keys)
        .cogroup(dealt(filed, "rows", "queries").groupBy(*keys))
        .applyInArrow(best, "query_id long, id long, score double")
    )


def nearest_neighbours(
    table: DataFrame,
    is_query: Callable[[Column], Column],
    k: int = NEIGHBOURS,
    recall: float = RECALL,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    leaf_vectors: int = LEAF_VECTORS,
) -> DataFrame:
    """``(query_id, rank, id, score)``: the ``k`` nearest found of each row whose id ``is_query`` selects.

    Candidates are all rows but the query's own; the score is the inner
    product in double precision, ties going to the smaller id. A query with
    fewer than ``k`` candidates gets them all. Vectors that are null, zero or
    hold a null, NaN or infinite part take no part, nor do those of another
    length than most. Of rows that repeat an id, one takes part.
    Other columns are ignored; an empty table gives an empty result.
    """
    vectors = usable_vectors(table, id_col, vector_col).dropDuplicates(["id"])
    length = vectors.agg(F.mode(F.size("vector"))).first()[0]
    vectors = vectors.where(F.size("vector") == F.lit(length))
    shuffled = vectors.orderBy(F.xxhash64("id"), "id")
    sample = shuffled.limit(FIT_VECTORS).toArrow()
    output = f"query_id long, rank int, `{id_col}` long, score double"
    if not sample.num_rows:
        return table.sparkSession.createDataFrame([], output)
    leaves = min(MAX_LEAVES, max(1, vectors.count() // leaf_vectors))
    tree = Tree(_matrix(sample["vector"]), leaves)
    filed = stored(_file_vectors(vectors, tree), "filed-vectors")
    queries = filed.where(is_query(F.col("id")))
    tested = queries.orderBy(F.xxhash64("id"), "id").limit(CALIBRATION_QUERIES).toArrow()
    visits = leaves_to_visit(tree, tested, _true_neighbours(filed, tested, k), recall)
    sizes = {r["leaf"]: r["count"] for r in filed.groupBy("leaf").count().collect()}  # a row per leaf

    fitted = table.sparkSession.sparkContext.broadcast((_matrix(sample["vector"]), sample["id"].to_numpy()))  # FIT_VECTORS at most

    def first_results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = _best(_matrix(batch["vector"]), batch["id"].to_numpy(), *fitted.value, k)
                yield pa.RecordBatch.from_arrays(list(map(pa.array, found)), ["query_id", "id", "score"])

    first = stored(queries.mapInArrow(first_results, "query_id long, id long, score double"), "first-neighbours")
    worst = F.when(F.count("*") == k, F.min("score")).otherwise(float("-inf"))
    bounds = first.groupBy(F.col("query_id").alias("id")).agg(worst.alias("bound"))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, chosen = [], []
            for i, vector in enumerate(_matrix(batch["vector"]) if batch.num_rows else ()):
                seen = 0
                for n, leaf in enumerate(tree.visits(vector)):
                    if n >= visits and seen > k:
                        break
                    seen += sizes.get(leaf, 0)
                    rows.append(i)
                    chosen.append(leaf)
            routed = batch.select(["id", "vector"]).take(pa.array(rows, pa.int64()))
            yield routed.append_column("leaf", pa.array(chosen, pa.int32()))

    routed = stored(
        queries.mapInArrow(route, queries.schema)
        .join(bounds, "id", "left")
        .withColumn("bound", F.coalesce("bound", F.lit(float("-inf")))),
        "routed-queries",
    )
    return _top(_search(filed, routed, k).union(first).distinct(), k).select("query_id", "rank", F.col("id").alias(id_col), "score")
