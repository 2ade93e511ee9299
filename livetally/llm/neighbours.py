"""Approximate nearest neighbours by NN-descent graphs and greedy graph search.

Spark deals distinct vectors out to shards of bounded size. In each shard NN-descent
builds a neighbour graph: neighbours of neighbours become neighbours if they are
nearer, round after round. A query enters every shard's graph at nodes that link to all
others and walks on to the neighbours of the nearest ones seen; the shards' results are merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from livetally.llm.tables import store

NEIGHBOURS = 20
SHARD_VECTORS = 8192
QUERY_BLOCK = 4096
DEGREE = 20
ROUNDS = 8
BEAM = 80
STEP = 4  # nodes of the beam that a walk goes on from at once
CHUNK = 128  # rows that are compared at once


def _merge(ids: np.ndarray, scores: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` best distinct ids of each row, best first; -1 where there are no more."""
    order = np.argsort(ids, axis=1, kind="stable")
    sorted_ids = np.take_along_axis(ids, order, 1)
    repeated = np.zeros(ids.shape, dtype=bool)
    np.put_along_axis(repeated, order[:, 1:], sorted_ids[:, 1:] == sorted_ids[:, :-1], 1)
    scores = np.where(repeated | (ids < 0), -np.inf, scores)
    if ids.shape[1] > width:
        top = np.argpartition(-scores, width - 1, axis=1)[:, :width]
        ids, scores = np.take_along_axis(ids, top, 1), np.take_along_axis(scores, top, 1)
    order = np.argsort(-scores, axis=1, kind="stable")
    ids, scores = np.take_along_axis(ids, order, 1), np.take_along_axis(scores, order, 1)
    return np.where(np.isneginf(scores), -1, ids), scores


def _scores(vectors: np.ndarray, queries: np.ndarray, ids: np.ndarray) -> np.ndarray:
    return np.matmul(vectors[ids], queries[:, :, None])[:, :, 0]


def _linked_from(graph: np.ndarray, width: int) -> np.ndarray:
    """For each node up to ``width`` nodes that have it as neighbour, drawn at random; -1 fills up."""
    to, source = graph.ravel(), np.repeat(np.arange(len(graph)), graph.shape[1])
    shuffled = np.random.default_rng(0).permutation(len(to))
    shuffled = shuffled[to[shuffled] >= 0]
    order = shuffled[np.argsort(to[shuffled], kind="stable")]
    to, source = to[order], source[order]
    nth = np.arange(len(to)) - np.searchsorted(to, to)
    back = np.full((len(graph), width), -1, dtype=np.int32)
    back[to[nth < width], nth[nth < width]] = source[nth < width]
    return back


def neighbour_graph(vectors: np.ndarray, degree: int = DEGREE, rounds: int = ROUNDS) -> np.ndarray:
    """NN-descent: for each vector the numbers of its near neighbours and of some that it is near to."""
    count = len(vectors)
    degree = min(degree, count - 1)
    if degree < 1:
        return np.full((count, 1), -1, dtype=np.int32)
    graph = np.random.default_rng(0).integers(0, count, (count, degree), dtype=np.int32)
    scores = np.full(graph.shape, -np.inf, dtype=np.float32)
    for _ in range(rounds):
        around = np.concatenate([graph, _linked_from(graph, degree // 2)], axis=1)
        best = graph.copy()
        for low in range(0, count, CHUNK):
            own = np.arange(low, min(low + CHUNK, count))
            near = around[own]
            found = np.where(near[:, :, None] >= 0, graph[near], -1).reshape(len(own), -1)
            found = np.concatenate([near, found], axis=1)
            found[found == own[:, None]] = -1
            best[own], scores[own] = _merge(found, _scores(vectors, vectors[own], found), degree)
        changed = (best != graph).mean()
        graph = best
        if changed < 0.01:
            break
    return np.concatenate([graph, _linked_from(graph, degree)], axis=1)


def entry_nodes(graph: np.ndarray) -> np.ndarray:
    """Nodes that every other node is a neighbour of, so that no cluster is out of reach.

    Clusters with more members than a node has neighbours are seldom linked to each other.
    """
    linked = np.zeros(len(graph) + 1, dtype=bool)  # one more for -1
    entries = []
    for node in range(len(graph)):
        if not linked[node]:
            entries.append(node)
            linked[graph[node]] = True
    return np.array(entries, dtype=np.int32)


def search_graph(vectors: np.ndarray, graph: np.ndarray, queries: np.ndarray, count: int, beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
    """Greedy search: numbers and scores of near vectors for each query, best first.

    Walks on from the nearest nodes seen until all of the ``beam`` nearest have been left.
    """
    beam = min(max(beam, count), len(vectors))
    ids, scores = [], []
    entries = entry_nodes(graph)
    for low in range(0, len(queries), CHUNK):
        wanted = queries[low : low + CHUNK]
        rows = np.arange(len(wanted))[:, None]
        seen = np.zeros((len(wanted), len(vectors) + 1), dtype=bool)
        seen[:, -1] = True  # for -1
        left = seen.copy()
        nearest = np.tile(entries, (len(wanted), 1))
        seen[rows, nearest] = True
        near = wanted @ vectors[entries].T
        nearest, near = _merge(nearest, near, beam)
        while True:
            waiting = np.where(left[rows, nearest], -np.inf, near)
            pick = np.argsort(-waiting, axis=1, kind="stable")[:, :STEP]
            active = ~np.isneginf(np.take_along_axis(waiting, pick, 1))
            if not active.any():
                break
            nodes = np.where(active, np.take_along_axis(nearest, pick, 1), -1)
            left[rows, nodes] = True
            new = np.where(nodes[:, :, None] >= 0, graph[nodes], -1).reshape(len(wanted), -1)
            new[seen[rows, new]] = -1
            seen[rows, new] = True
            nearest, near = _merge(
                np.concatenate([nearest, new], axis=1), np.concatenate([near, _scores(vectors, wanted, new)], axis=1), beam
            )
        ids.append(nearest[:, :count])
        scores.append(near[:, :count])
    return np.concatenate(ids), np.concatenate(scores)


def _usable(vector: str) -> F.Column:
    """Whether a vector has numbers only, not all of them zero."""
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, number) & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float32)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, neighbours: int = NEIGHBOURS, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """The ``neighbours`` rows of ``vectors`` with the largest inner product with each query.

    Both tables have vec_id and embedding; other columns are ignored. A query doesn't find the
    row with its own vec_id. Returns query_id, rank (from 1), vec_id and score, the inner product
    in double precision; ties go to the smaller vec_id. Null and zero vectors and those
    with null, infinite or undefined numbers take no part; repeated rows count once. All
    vectors must have the same length.
    """
    clean = lambda table: table.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).filter(
        F.col("vec_id").isNotNull() & _usable("embedding")
    )
    # Of equal vectors only the rows with the smallest ids can be among the nearest.
    equal = Window.partitionBy("embedding").orderBy("vec_id")
    first = clean(vectors).withColumn("copy", F.dense_rank().over(equal)).filter(F.col("copy") <= neighbours + 1)
    grouped = first.groupBy("embedding").agg(F.array_sort(F.collect_set("vec_id")).alias("ids"))
    nodes = store(grouped.withColumn("node", F.monotonically_increasing_id()), "vectors")
    shards = max(1, -(-nodes.count() // shard_vectors))
    dealt = nodes.select("node", "embedding", F.pmod(F.xxhash64("node"), F.lit(shards)).cast("int").alias("shard"))

    def build(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("node", ignore_index=True)
        return group.assign(near=list(neighbour_graph(_matrix(group["embedding"]))))

    graphs = store(dealt.groupBy("shard").applyInPandas(build, "node long, embedding array<double>, shard int, near array<int>"), "graphs")
    asked = store(
        clean(queries).groupBy("embedding").agg(F.min("vec_id").alias("query")), "queries"
    )
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    every = lambda count, name: F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias(name)
    sent = asked.select("query", "embedding", F.pmod(F.xxhash64("query"), F.lit(blocks)).cast("int").alias("block"), every(shards, "shard"))

    def search(graph: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        if graph.empty or wanted.empty:
            return pd.DataFrame({"query": [], "node": [], "score": []})
        graph = graph.sort_values("node", ignore_index=True)
        vectors, queries = _matrix(graph["embedding"]), _matrix(wanted["embedding"])
        # The whole beam is kept until exact scores and vec_ids have decided between near-equal ones.
        ids, _ = search_graph(vectors, np.stack(graph["near"].to_numpy()), queries, max(BEAM, neighbours + 1))
        query, place = np.nonzero(ids >= 0)
        node = ids[query, place]
        exact = np.zeros(len(node))
        left, right = np.stack(wanted["embedding"].to_numpy()), np.stack(graph["embedding"].to_numpy())
        for low in range(0, len(node), 1 << 16):
            part = slice(low, low + (1 << 16))
            exact[part] = np.einsum("ij,ij->i", left[query[part]], right[node[part]])
        ranked = np.full(ids.shape, -np.inf)
        ranked[query, place] = exact
        least = -np.sort(-ranked, axis=1)[:, min(neighbours, ids.shape[1] - 1)]
        kept = exact >= least[query]
        return pd.DataFrame({"query": wanted["query"].to_numpy()[query[kept]], "node": graph["node"].to_numpy()[node[kept]], "score": exact[kept]})

    found = (
        graphs.withColumn("block", every(blocks, "block"))
        .groupBy("shard", "block")
        .cogroup(sent.groupBy("shard", "block"))
        .applyInPandas(search, "query long, node long, score double")
    )
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    rows = found.join(nodes.select("node", F.explode("ids").alias("vec_id")), "node").withColumn("place", F.row_number().over(best))
    nearest = rows.filter(F.col("place") <= neighbours + 1).groupBy("query").agg(F.array_sort(F.collect_list(F.struct("place", "vec_id", "score"))).alias("nearest"))
    others = F.slice(F.filter("nearest", lambda row: row.vec_id != F.col("query_id")), 1, neighbours)
    return (
        clean(queries)
        .dropDuplicates(["vec_id", "embedding"])
        .withColumnRenamed("vec_id", "query_id")
        .join(asked, "embedding")
        .join(nearest, "query")
        .select("query_id", F.posexplode(others).alias("at", "row"))
        .select("query_id", (F.col("at") + 1).alias("rank"), "row.vec_id", "row.score")
    )
