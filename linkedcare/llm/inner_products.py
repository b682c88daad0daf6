"""Exact top-k search by inner product, pruned by vector lengths and partial sums in a rotated space."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkedcare.llm.texts import saved
from linkedcare.sources.tables import read_table

QUERIES_TOGETHER, CANDIDATES_TOGETHER, STEP = 2048, 8192, 512
#: Rows of greatest length that give each query its first scores, and from which the rotation is fitted.
LONGEST = 1024


def _matrix(column, width: int) -> np.ndarray:
    """Vectors as rows of ``width`` numbers; shorter ones end in zeros."""
    out = np.zeros((len(column), width))
    for k, row in enumerate(column):
        values = row.values.to_numpy()
        out[k, :len(values)] = values
    return out


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:k]


def _search(own: np.ndarray, q: np.ndarray, floors: np.ndarray, ids: np.ndarray, x: np.ndarray, rotation: np.ndarray, k: int):
    """Rows (query number, candidate number, score): the ``k`` best of ``x`` for each query that reach its floor.

    Candidates come from long to short. In the rotated space the first numbers carry most of a product;
    by Cauchy and Schwarz the rest adds at most the product of the remaining lengths. Only pairs whose
    bound reaches the floor are multiplied in full. Floors rise as better scores turn up.
    """
    lengths = np.linalg.norm(x, axis=1)
    order = np.lexsort((ids, -lengths))
    ids, x, lengths, q_lengths = ids[order], x[order], lengths[order], np.linalg.norm(q, axis=1)
    head = max(1, q.shape[1] // 3)
    turned_q, turned_x = q @ rotation, x @ rotation
    rest_q, rest_x = (np.linalg.norm(m[:, head:], axis=1) for m in (turned_q, turned_x))
    slack = 1e-9 * (1 + q_lengths * (lengths[0] if len(lengths) else 0))
    found: list[list] = [[] for _ in own]
    floors = floors.copy()
    for start in range(0, len(ids), STEP):
        block = slice(start, start + STEP)
        live = np.flatnonzero(q_lengths * lengths[start] + slack >= floors)
        if not len(live):
            break
        bound = turned_q[live, :head] @ turned_x[block, :head].T + rest_q[live, None] * rest_x[block] + slack[live, None]
        at, other = np.nonzero((bound >= floors[live, None]) & (own[live, None] != ids[block]))
        scores = np.einsum("ij,ij->i", q[live[at]], x[start + other])
        for n in np.unique(at):
            mine, row = slice(*np.searchsorted(at, [n, n + 1])), live[n]
            all_scores = np.concatenate([[s for _, s in found[row]], scores[mine]])
            rows = np.concatenate([np.array([c for c, _ in found[row]], np.int64), start + other[mine]])
            best = _best(ids[rows], all_scores, k)
            found[row] = [(int(rows[b]), all_scores[b]) for b in best]
            if len(best) == k:
                floors[row] = max(floors[row], all_scores[best[-1]])
    return [(n, order[c], s) for n, rows in enumerate(found) for c, s in rows]


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """For each query row its ``k`` greatest inner products with other rows: query_id, rank, vec_id, score.

    Components become ``floor(scale * x)``. Vectors that are null or hold a null or non-finite component,
    and rows without an id, take no part. Ties go to the smaller id. Vectors of different lengths are
    compared as if the shorter ended in zeros. Rows with the query's own id are its own.

    Queries and candidates are dealt into groups of bounded size and every two groups meet once, so the
    work spreads evenly however many vectors are alike.
    """
    value = F.col("v")
    ints = saved(vectors.select(F.col(id_col).cast("long").alias("id"), is_query.alias("asks"), F.col(vector_col).cast("array<double>").alias("v"))
                 .where(value.isNotNull() & F.col("id").isNotNull() & ~F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == math.inf)))
                 .withColumn("v", F.transform(value, lambda x: F.floor(x * scale).cast("double")))
                 .withColumn("length", F.sqrt(F.aggregate(value, F.lit(0.0), lambda a, x: a + x * x))), "vectors")
    size, asked, width = ints.agg(F.count("*"), F.count_if("asks"), F.coalesce(F.max(F.size("v")), F.lit(0))).first()
    longest = ints.orderBy(F.desc("length"), "id").limit(LONGEST).select("id", "v").toArrow()
    seeds, seed_ids = _matrix(longest["v"], max(width, 1)), longest["id"].to_numpy()
    rotation = np.linalg.svd(seeds, full_matrices=True)[2].T if len(seeds) else np.eye(max(width, 1))
    q_groups, x_groups = max(1, math.ceil(asked / QUERIES_TOGETHER)), max(1, math.ceil(size / CANDIDATES_TOGETHER))

    def dealt(rows: DataFrame, own: str, own_groups: int, other: str, others: int) -> DataFrame:
        return rows.select("id", "v", F.pmod(F.xxhash64("id", F.lit(own)), F.lit(own_groups)).cast("int").alias(own),
                           F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        q, x = _matrix(left["v"].combine_chunks(), max(width, 1)), _matrix(right["v"].combine_chunks(), max(width, 1))
        own, ids = left["id"].to_numpy(), right["id"].to_numpy()
        first = np.where(own[:, None] == seed_ids, -np.inf, q @ seeds.T)
        floors = np.sort(first, axis=1)[:, -k] if first.shape[1] >= k else np.full(len(own), -np.inf)
        rows = _search(own, q, floors, ids, x, rotation, k)
        n, c, s = (np.array(v) for v in zip(*rows)) if rows else (np.zeros(0, int),) * 3
        return pa.table({"query_id": own[n], "vec_id": ids[c], "score": s.astype(np.int64)})

    queries = dealt(ints.where("asks"), "q", q_groups, "x", x_groups).groupBy("q", "x")
    candidates = dealt(ints, "x", x_groups, "q", q_groups).groupBy("q", "x")
    scored = queries.cogroup(candidates).applyInArrow(score, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best partners in ``embeddings`` of every row whose id is divisible by 100."""
    return top_inner_products(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)
