"""Exact inner-product search for many queries with MaxScore pruning.

Components are the terms. Within a shard of candidates a query's score is a constant
plus, for every component, its weight times the distance of the candidate from the
shard's least favourable value, which is never negative. Components are ordered by the most
they can add. The full scores of a few promising candidates give a floor for the results,
and with it the essential components: without them no candidate gets there. All candidates
are scored on the essential components; the others are only looked up for candidates that
stay competitive. Shards return their best candidates, which are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Candidates and queries that one task compares at a time.
SHARD_ROWS = 8192
QUERY_ROWS = 1024
# Components added to the competitive scores between two looks at the bounds.
STEP = 16


def _vectors(batch: pa.Table) -> np.ndarray:
    values = batch.column("vector").combine_chunks()
    return values.flatten().to_numpy().reshape(len(batch), -1)


def best_in_shard(
    queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query id, id, score) of each query's ``k`` best candidates, smaller ids first among equals.

    ``ids`` ascend. A candidate with the query's own id takes no part.
    """
    if np.abs(queries).max(axis=0) @ np.abs(vectors).max(axis=0) > 1 << 50:
        # Doubles would no longer hold every sum exactly.
        queries, vectors = queries.astype(np.int64), vectors.astype(np.int64)
    low, high = vectors.min(axis=0), vectors.max(axis=0)
    found = []
    for query, query_id in zip(queries, query_ids):
        most = np.abs(query) * (high - low)
        order = np.argsort(-most, kind="stable")
        worst = np.where(query > 0, low, high)
        # What the components from each place in the order on can still add.
        rest = np.append(np.cumsum(most[order][::-1])[::-1], 0)
        live = np.flatnonzero(ids != query_id)
        base = worst @ query
        score = base + (vectors[np.ix_(live, order[:STEP])] - worst[order[:STEP]]) @ query[order[:STEP]]
        done, floor = min(STEP, len(order)), None
        if len(live) > k:
            # The full scores of the most promising candidates are a floor of the final k-th score.
            promising = live[np.argpartition(score, len(score) - k)[-k:]]
            floor = (vectors[promising] @ query).min()
            # From here on components cannot lift a candidate to the floor by themselves.
            essential = max(done, int(np.argmax(np.append(base + rest < floor, True))))
            terms = order[done:essential]
            score = score + (vectors[np.ix_(live, terms)] - worst[terms]) @ query[terms]
            done = min(essential, len(order))
        while done < len(order):
            if floor is not None:
                competitive = score + rest[done] >= floor
                live, score = live[competitive], score[competitive]
            terms = order[done : done + STEP]
            score = score + (vectors[np.ix_(live, terms)] - worst[terms]) @ query[terms]
            done += STEP
            if len(live) > k:
                floor = max(floor, np.partition(score, len(score) - k)[len(score) - k])
        top = np.lexsort((ids[live], -score))[:k]
        found.append((np.full(len(top), query_id), ids[live[top]], score[top]))
    return tuple(np.concatenate(x) for x in zip(*found))


def top_matches(
    vectors: DataFrame, is_query, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 1024
) -> DataFrame:
    """The ``k`` best candidates of every query: query_id, rank (from 1), id and score.

    Queries are the rows that ``is_query`` selects, candidates are all rows but the
    query's own. Components count as ``floor(scale * x)``, the score is their integer
    inner product, and ties go to the smaller id. Vectors that are null, empty or hold
    null or non-finite components take no part, nor do rows without an id; vectors are
    only compared with vectors of their own length. Of rows that share an id, each takes
    part. Queries and candidates meet in pairs of blocks, so no task holds more than one
    block of each.
    """
    x = F.col(vector_col)
    usable = vectors.where(F.col(id_col).isNotNull() & (F.size(x) > 0)).where(
        F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    )
    rows = usable.select(
        F.col(id_col).cast("long").alias("id"),
        F.size(x).alias("length"),
        F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("double")).alias("vector"),
        is_query.alias("is_query"),
    )
    n = rows.agg(F.count("*"), F.count_if("is_query")).first()
    shards, blocks = -(-n[0] // SHARD_ROWS) or 1, -(-n[1] // QUERY_ROWS) or 1
    deal = lambda parts: F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    candidates = rows.select("length", deal(shards).alias("shard"), every(blocks).alias("block"), "id", "vector")
    queries = rows.where("is_query").select(
        "length", every(shards).alias("shard"), deal(blocks).alias("block"), "id", "vector"
    )

    def search(query: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(query) or not len(shard):
            return pa.table({c: pa.array([], pa.int64()) for c in ("query_id", "id", "score")})
        shard = shard.sort_by("id")
        ids = [t.column("id").to_numpy() for t in (query, shard)]
        best = best_in_shard(_vectors(query), ids[0], _vectors(shard), ids[1], k)
        return pa.table({c: pa.array(v.astype(np.int64)) for c, v in zip(("query_id", "id", "score"), best)})

    cell = ["length", "shard", "block"]
    partial = queries.groupBy(*cell).cogroup(candidates.groupBy(*cell)).applyInArrow(
        search, "query_id long, id long, score long"
    )
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = partial.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")
