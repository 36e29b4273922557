"""Approximate nearest neighbours with a forest of hash prefixes.

The vectors are dealt to blocks of bounded size. In each block, every tree
keeps the vectors' long hash strings in a sorted array. A query descends each
array to its longest matching prefix; then all trees go up together, one hash
bit at a time, until enough different candidates share the prefix. Candidates
are compared on the original vectors, and the blocks' best are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors of a block, and queries that meet a block at once, about.
BLOCK_ROWS, QUERY_ROWS = 8192, 8192
TREES, BITS = 96, 24
#: Candidates a query compares in a block, as a share of its vectors, and at least.
CANDIDATE_SHARE, LEAST_CANDIDATES = 0.42, 256


class PrefixForest:
    """Sorted arrays of hash strings over one block of vectors.

    ``owners`` numbers what the vectors belong to, from 0; without it each is its own.
    """

    def __init__(self, vectors: np.ndarray, owners: np.ndarray | None = None, trees: int = TREES, bits: int = BITS, seed: int = 0):
        self.owners = np.arange(len(vectors)) if owners is None else owners
        rng = np.random.default_rng(seed)
        self.planes = rng.standard_normal((vectors.shape[1], trees * bits)).astype(np.float32)
        self.trees, self.bits, self.size = trees, bits, len(vectors)
        codes = np.ascontiguousarray(self.codes(vectors).T)
        self.order = np.argsort(codes, axis=1, kind="stable").astype(np.int32)
        self.sorted = np.take_along_axis(codes, self.order, 1)

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Each vector's hash string in each tree, as a number whose first bits come first."""
        sides = (vectors.astype(np.float32) @ self.planes > 0).reshape(len(vectors), self.trees, self.bits)
        return (sides @ (1 << np.arange(self.bits, dtype=np.int64)[::-1])).astype(np.int64)

    def _ranges(self, codes: np.ndarray, free: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per query and tree, where the vectors lie that agree in all but the last ``free`` bits."""
        low = codes >> free[:, None] << free[:, None]
        high = low + (1 << free[:, None])
        return tuple(np.stack([np.searchsorted(s, edge[:, t]) for t, s in enumerate(self.sorted)], 1) for edge in (low, high))

    def candidates(self, queries: np.ndarray, least: int) -> Iterator[tuple[int, np.ndarray]]:
        """Each query's number and all vectors of the owners found by the longest prefix that gives ``least`` of them."""
        codes = self.codes(queries)
        # With duplicates over the trees counted, the prefix length follows by bisection.
        few, enough = np.full(len(queries), -1), np.full(len(queries), self.bits)
        while (enough - few).max(initial=0) > 1:
            middle = (few + enough) // 2
            first, last = self._ranges(codes, middle)
            found = (last - first).sum(1) >= least
            few, enough = np.where(found, few, middle), np.where(found, middle, enough)
        left = np.arange(len(queries))
        while len(left):
            first, last = self._ranges(codes[left], enough[left])
            more = []
            for q, a, b in zip(left, first, last):
                seen = np.zeros(self.size, bool)
                seen[self.owners[np.concatenate([order[i:j] for order, i, j in zip(self.order, a, b)])]] = True
                if enough[q] < self.bits and np.count_nonzero(seen) < least:
                    more.append(q)
                else:
                    yield q, np.flatnonzero(seen[self.owners])
            left = np.array(more, np.int64)
            enough[left] += 1


def _best(query_ids, queries, ids, vectors, k, share, least) -> pa.RecordBatch:
    """Each query's ``k`` best candidates in one block, by exact inner product."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    different, owners = np.unique(ids, return_inverse=True)
    forest = PrefixForest(vectors, owners)
    short = vectors.astype(np.float32)
    out: list[list[np.ndarray]] = [[], [], []]
    for i, found in forest.candidates(queries, max(least, k + 1, int(share * len(different)))):
        q, vector = query_ids[i], queries[i]
        found = found[ids[found] != q]
        if len(found) > 8 * k:  # leave out those far behind in single precision
            rough = short[found] @ vector.astype(np.float32)
            firsts = np.flatnonzero(np.diff(ids[found], prepend=ids[found[0]] - 1))
            of_ids = np.maximum.reduceat(rough, firsts)  # an id may have many rows
            bar = np.partition(of_ids, -4 * k)[-4 * k] if len(of_ids) > 4 * k else -np.inf
            found = found[rough >= bar - 1e-4 * np.abs(rough).max()]
        scores = np.einsum("ij,j->i", vectors[found], vector)
        best = np.lexsort((ids[found], -scores))
        best = best[np.sort(np.unique(ids[found][best], return_index=True)[1])][:k]  # an id's best row stands for it
        out[0].append(np.full(len(best), q))
        out[1].append(ids[found][best])
        out[2].append(scores[best])
    columns = [np.concatenate(c) if c else np.zeros(0, t) for c, t in zip(out, (np.int64, np.int64, np.float64))]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id",
                       vector_col: str = "embedding", share: float = CANDIDATE_SHARE,
                       least: int = LEAST_CANDIDATES) -> DataFrame:
    """Each query's ``k`` nearest vectors found: ``query_id, rank, vec_id, score``.

    The score is the inner product in double precision; the largest comes
    first, ties go to the smaller id. A query's own id is no candidate. Rows of
    one id count as one vector, whose best score holds. Rows with a null id and
    vectors that are null, empty, zero or hold null, infinite or NaN components
    take no part; nor do vectors of another length than most. Other columns are
    ignored.

    Blocks have a bounded size, so a query finds as large a part of its true
    neighbours in a large table as in a small one.
    """
    def usable(df: DataFrame) -> DataFrame:
        v = F.col("v")
        ok = (F.size(v) > 0) & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
        return df.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("v")).filter(
            "id is not null and v is not null").filter(ok)

    known, asked = usable(vectors), usable(queries)
    # The usual length, and how many vectors there are.
    lengths = known.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    width, rows = (lengths["n"], lengths["count"]) if lengths else (1, 0)
    known, asked = known.filter(F.size("v") == width), asked.filter(F.size("v") == width)
    blocks = max(1, -(-rows // BLOCK_ROWS))
    groups = max(1, -(-asked.count() // QUERY_ROWS))
    by_id, by_row = F.xxhash64("id"), F.xxhash64("id", "v")  # an id may have many rows
    # Every block of vectors meets every group of queries; each pair is one task's work.
    every_group = F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    left = known.select(F.pmod(by_row, F.lit(blocks)).cast("int").alias("block"), every_group.alias("group"), "id", "v")
    right = asked.select(every_block.alias("block"), F.pmod(by_id, F.lit(groups)).cast("int").alias("group"), "id", "v")

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        values = table["v"].combine_chunks()
        flat = values.flatten() if len(values) else pa.array([], pa.float64())
        return table["id"].to_numpy(), flat.to_numpy().reshape(-1, width)

    def search(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        ids, found = matrix(vectors)
        query_ids, wanted = matrix(queries)
        return pa.Table.from_batches([_best(query_ids, wanted, ids, found, k, share, least)])

    near = left.groupBy("block", "group").cogroup(right.groupBy("block", "group")).applyInArrow(
        search, "query_id bigint, vec_id bigint, score double")
    near = near.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
