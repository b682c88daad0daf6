"""Ranked search by words: an index of documents in strata of equal length, and the best documents for each query.

A document's score sums, over the query's terms, the term's weight times an impact that rises with the
term's count in the document and falls with the document's length. Length counts as a whole number m, so
documents fall into strata of equal m, in which every document with the same count has the same impact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkedcare.llm.texts import Words, by_value, map_texts, saved
from linkedcare.sources.tables import read_table

#: How far the length of a document counts, in percent.
LENGTH_SHARE = 75
#: Query terms that one pass over the index looks for, and documents that are scored together.
TERMS_A_PASS, DOCS_TOGETHER = 16_384, 1024
#: Every byte of a text that is no letter, digit or part of a character beyond ASCII, as a space.
SPACED = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def _count_terms():
    def compute(texts: list) -> dict:
        spaced = [(t or "").encode("utf-8", "surrogatepass").translate(SPACED).decode("utf-8", "surrogatepass") for t in texts]
        words = Words(spaced)
        order = np.lexsort((words.hashes, words.text_of))
        terms, owner = words.hashes[order].view(np.int64), words.text_of[order]
        new = np.ones(len(terms), bool)
        new[1:] = (terms[1:] != terms[:-1]) | (owner[1:] != owner[:-1])
        first = np.flatnonzero(new)
        ends = np.concatenate(([0], np.cumsum(np.bincount(owner[first], minlength=len(texts))))).astype(np.int32)
        counts = np.diff(np.append(first, len(terms))).astype(np.int32)
        return {"n": np.bincount(owner, minlength=len(texts)), "terms": pa.ListArray.from_arrays(ends, terms[first]),
                "counts": pa.ListArray.from_arrays(ends, counts)}
    return compute


def count_terms(rows: DataFrame, keep: list[str], text_col: str = "text") -> DataFrame:
    """Columns ``keep``, the number ``n`` of terms, the hashes of the different ``terms`` and their ``counts``.

    Terms are runs of ASCII letters, digits and characters beyond ASCII; only A to Z are lower-cased.
    """
    return map_texts(rows, text_col, keep, "n long, terms array<long>, counts array<int>", _count_terms)


@dataclass
class Index:
    """Documents that hold a term, as rows sorted by ``m``, and how many they are."""

    rows: DataFrame
    documents: int


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Index:
    """Index all of ``docs``. Null texts and texts without a term can't be found and are left out.

    Rows with the same id are documents of their own. The index is stored in the shared checkpoint folder.
    Documents stay in their partition and are sorted by ``m`` there, so each partition holds strata of all
    lengths and about the same share of the work.
    """
    named = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    counted = saved(count_terms(named, ["doc_id"]).where("n > 0"), "terms")
    documents, length = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    m = F.expr(f"{100 - LENGTH_SHARE} + ({LENGTH_SHARE} * n * {documents}L) div {max(length, 1)}L")
    rows = counted.select("doc_id", m.alias("m"), "terms", "counts")
    return Index(saved(rows.sortWithinPartitions("m"), "index"), documents)


def _lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All values of a list column, and the row of each."""
    sizes = np.diff(column.offsets.to_numpy())
    return column.flatten().to_numpy(zero_copy_only=False), np.repeat(np.arange(len(column)), sizes)


def _found(terms: np.ndarray, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``terms`` the sorted ``vocabulary`` holds, and their places in it."""
    place = np.minimum(np.searchsorted(vocabulary, terms), len(vocabulary) - 1)
    hit = np.flatnonzero(vocabulary[place] == terms)
    return hit, place[hit]


def _documents_with(index: Index, vocabulary: np.ndarray) -> np.ndarray:
    """For each term of ``vocabulary`` the number of documents that hold it."""
    def start(vocabulary: np.ndarray):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(vocabulary), np.int64)
            for batch in batches:
                total += np.bincount(_found(_lists(batch.column(0))[0], vocabulary)[1], minlength=len(vocabulary))
            held = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"term": held, "n": total[held]})
        return run

    run = by_value(start, vocabulary)
    counted = index.rows.select("terms").mapInArrow(lambda batches: run()(batches), "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    out = np.zeros(len(vocabulary), np.int64)
    for term, n in counted.collect():
        out[term] = n
    return out


class Searcher:
    """Keeps the ``k`` best documents of each query while strata of documents pass by."""

    def __init__(self, vocabulary: np.ndarray, weights: np.ndarray, k: int):
        #: ``weights`` has one row per term and one column per query.
        self.vocabulary, self.weights, self.k = vocabulary, weights, k
        self.best: list[list] = [[] for _ in range(weights.shape[1])]
        self.floors = np.ones(weights.shape[1])

    def add(self, ids: np.ndarray, m: np.ndarray, terms: np.ndarray, counts: np.ndarray, owner: np.ndarray) -> None:
        """Look through documents sorted by ``m``; ``owner`` tells the document of each term.

        A stratum's bound for a query is the score of a document that holds each term as often as any
        document of the stratum does. Strata with the highest bounds come first; queries whose best
        documents all beat the bound skip the stratum.
        """
        hit, place = _found(terms, self.vocabulary)
        counts, owner = counts[hit].astype(np.int64), owner[hit]
        new = (np.diff(m, prepend=-1) != 0) | (np.arange(len(m)) % DOCS_TOGETHER == 0)
        stratum, starts = np.cumsum(new) - 1, np.append(np.flatnonzero(new), len(m))
        # One impact for every count that occurs in a stratum, shared by all its postings.
        cases, case = np.unique(stratum[owner] << 32 | counts, return_inverse=True)
        often = cases & 0xFFFFFFFF
        impacts = ((1_000_000_000 * often) // (1000 * often + 8 * m[starts[cases >> 32]])).astype(float)[case]
        edges = np.searchsorted(owner, starts)
        bounds = []
        for first in range(0, len(starts) - 1, DOCS_TOGETHER):
            last = min(first + DOCS_TOGETHER, len(starts) - 1)
            mine = slice(edges[first], edges[last])
            most = np.zeros((last - first, len(self.vocabulary)))
            np.maximum.at(most, (stratum[owner[mine]] - first, place[mine]), impacts[mine])
            bounds.append(most @ self.weights)
        bounds = np.concatenate(bounds) if bounds else np.zeros((0, 1))
        for s in np.argsort(-bounds.max(axis=1), kind="stable"):
            live = np.flatnonzero(bounds[s] >= self.floors)
            if len(live):
                mine = slice(edges[s], edges[s + 1])
                self._score(ids[starts[s]:starts[s + 1]], owner[mine] - starts[s], place[mine], impacts[mine], live)

    def _score(self, ids: np.ndarray, owner: np.ndarray, place: np.ndarray, impacts: np.ndarray, live: np.ndarray) -> None:
        used, column = np.unique(place, return_inverse=True)
        held = np.zeros((len(ids), len(used)))
        held[owner, column] = impacts
        scores = held @ self.weights[np.ix_(used, live)]
        for q, column in zip(live, scores.T):
            rows = np.flatnonzero(column >= self.floors[q])
            if len(rows) > self.k:
                rows = rows[column[rows] >= np.partition(column[rows], -self.k)[-self.k]]
            if len(rows):
                self.best[q] = sorted([*self.best[q], *((-int(column[r]), int(ids[r])) for r in rows)])[:self.k]
                if len(self.best[q]) == self.k:
                    self.floors[q] = -self.best[q][-1][0]


def _search(index: Index, queries: list, k: int) -> DataFrame:
    """The best documents of each partition for ``queries``, rows with ``query_id``, ``terms`` and ``counts``."""
    vocabulary = np.unique(np.array([t for q in queries for t in q["terms"]], np.int64))
    df = _documents_with(index, vocabulary)
    weight = [math.floor(1000 * math.log((2 * index.documents + 2) / (2 * int(n) + 1))) for n in df]
    names = [q["query_id"] for q in queries]
    cells = [(np.searchsorted(vocabulary, q["terms"]), np.array(q["counts"], float)) for q in queries]

    def start(names: list, vocabulary: np.ndarray, weight: np.ndarray, cells: list):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            weights = np.zeros((len(vocabulary), len(names)))
            for q, (places, times) in enumerate(cells):
                weights[places, q] = times * weight[places]
            searcher = Searcher(vocabulary, weights, k)
            for batch in batches:
                terms, owner = _lists(batch.column(2))
                searcher.add(batch.column(0).to_numpy(zero_copy_only=False), batch.column(1).to_numpy(), terms, _lists(batch.column(3))[0], owner)
            rows = [(names[q], d, -s) for q, found in enumerate(searcher.best) for s, d in found]
            yield pa.RecordBatch.from_arrays([pa.array([r[c] for r in rows], pa.int64()) for c in range(3)], names=["query_id", "doc_id", "score"])
        return run

    run = by_value(start, names, vocabulary, np.array(weight, float), cells)
    return index.rows.where("doc_id is not null").mapInArrow(lambda batches: run()(batches), "query_id long, doc_id long, score long")


def search(index: Index, queries: DataFrame, k: int = 10, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each query: query_id, rank, doc_id, score.

    Equal scores rank by smaller id. A query without terms, or whose terms no document holds, has no rows.
    Queries without an id take no part, nor can documents without one be found, though they count in the
    statistics. Repeated queries count once; different texts with one id make up one query together.

    Queries are taken in groups of bounded size, with one pass over the index for each.
    """
    asked = queries.select(F.col(id_col).cast("long").alias("query_id"), F.col(text_col).alias("text")).where("query_id is not null").distinct()
    asked = (count_terms(asked, ["query_id"]).select("query_id", F.explode(F.arrays_zip("terms", "counts")).alias("t"))
             .groupBy("query_id", "t.terms").agg(F.sum("t.counts").alias("n"))
             .groupBy("query_id").agg(F.collect_list(F.struct(F.col("terms").alias("term"), "n")).alias("t"))
             .select("query_id", F.col("t.term").alias("terms"), F.col("t.n").alias("counts")))
    asked = saved(asked.withColumn("size", F.size("terms")), "queries")
    passes = max(1, math.ceil((asked.agg(F.sum("size")).first()[0] or 0) / TERMS_A_PASS))
    found = None
    for p in range(passes):
        group = asked.where(F.pmod(F.xxhash64("query_id"), F.lit(passes)) == p).collect()
        if group:
            rows = _search(index, group, k)
            found = rows if found is None else found.unionByName(rows)
    if found is None:
        found = asked.sparkSession.createDataFrame([], "query_id long, doc_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents most like each item of ``benchmark``, by shared words."""
    found = search(build_index(read_table(spark, tables_dir, "documents")), read_table(spark, tables_dir, "benchmark"))
    return found.withColumnRenamed("query_id", "item_id")
