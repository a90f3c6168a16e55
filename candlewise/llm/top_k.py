"""Exact search for the most similar vectors by scoring every row.

Vectors are sparse rows of (term, weight). For each block of candidates the
weights are laid out as postings by term. A query goes through its terms one
after another and adds weight times posting to a dense array with one score for
each candidate. The best of each block are selected and then merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one task scores at once: candidates and queries.
CANDIDATES, QUERIES = 8192, 1024


def _sparse(table: pa.Table, name: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids, and for every weight that isn't 0 its row, term and value."""
    vectors = table.column(name).combine_chunks()
    sizes = np.diff(vectors.offsets.to_numpy())
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    rows = np.repeat(np.arange(len(sizes)), sizes)
    terms = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    used = np.flatnonzero(values)
    return table.column("id").to_numpy(), rows[used], terms[used], values[used]


def _best(k: int):
    """Arrow function for one pair of blocks: each query's ``k`` best candidates."""
    def run(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        found = []
        if len(candidates) and len(queries):
            ids, rows, terms, values = _sparse(candidates, "weights")
            order = np.argsort(terms, kind="stable")
            rows, values = rows[order], values[order]
            start = np.searchsorted(terms[order], np.arange((terms.max() if len(terms) else 0) + 2))
            query_ids, query_rows, query_terms, query_values = _sparse(queries, "weights")
            bounds = np.searchsorted(query_rows, np.arange(len(query_ids) + 1))
            for q, query in enumerate(query_ids):
                scores = np.zeros(len(ids), np.int64)
                for term, weight in zip(query_terms[bounds[q]:bounds[q + 1]], query_values[bounds[q]:bounds[q + 1]]):
                    if term + 1 < len(start):
                        at = slice(start[term], start[term + 1])
                        scores[rows[at]] += weight * values[at]
                others = np.flatnonzero(ids != query)
                if len(others) > k:
                    least = np.partition(scores[others], -k)[-k]
                    others = others[scores[others] >= least]
                top = others[np.lexsort((ids[others], -scores[others]))][:k]
                found.append((np.full(len(top), query), ids[top], scores[top]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])
    return run


def top_k(candidates: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` candidates with the highest inner product for each query.

    Both take (id bigint, weights array<bigint>), a weight's place being its
    term; missing places count as 0. Returns ``query_id, rank, vec_id, score``
    with ranks from 1. Ties go to the smaller id. A row never finds itself or
    rows of its own id. Rows with a null id, null weights or a null weight take
    no part. With fewer than ``k`` candidates all are returned, without any
    none. Each candidate id should stand once; repeated ones are found as often.

    Every query meets every candidate, in pairs of blocks of fixed size.
    """
    sound = "id is not null and weights is not null and not exists(weights, w -> w is null)"
    candidates, queries = (t.where(sound).select("id", "weights") for t in (candidates, queries))
    n_candidates = candidates.count() // CANDIDATES + 1
    n_queries = queries.count() // QUERIES + 1

    def dealt(rows: DataFrame, own: str, parts: int, other: str, times: int) -> DataFrame:
        return rows.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(parts))).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(times - 1)).cast("array<bigint>")))

    cells = dealt(candidates, "c", n_candidates, "q", n_queries).groupBy("c", "q").cogroup(
        dealt(queries, "q", n_queries, "c", n_candidates).groupBy("c", "q"))
    scored = cells.applyInArrow(_best(k), "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
