"""Approximate nearest neighbour search by inner product, using one robust-pruned graph per shard.

Vectors are hash-partitioned into shards by id, so clusters of similar vectors cannot cause skew, and the graphs are
built in parallel. The index is a table with one row per node. A search replicates blocks of queries to every shard,
runs a beam search on each graph, rescores the candidates exactly, and merges the top results from each shard.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    expr,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from tabwright.errors import SettingsError
from tabwright.functions.columns import column
from tabwright.kernels.arrays import to_list_array, to_matrix
from tabwright.llm.kernels.graph import Graph, build_graph
from tabwright.llm.kernels.runs import (
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
)
from tabwright.session import shuffle_partitions
from tabwright.sources.scratch import scratch_table

_QUERIES_PER_BLOCK = 16384
_QUERIES_PER_BATCH = 256
_TRIAL_QUERIES = 64
# n vectors are split into sqrt(n / _SHARD_GROWTH_ROWS) shards, so shard count and size grow at the same rate.
_SHARD_GROWTH_ROWS = 1500
_MATCH_SCHEMA = "query_id bigint, id bigint, score double"


@dataclass(frozen=True)
class GraphIndex:
    """A sharded index whose ``nodes`` can be saved and loaded as a table. Equal vectors in a shard share a node."""

    nodes: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
        degree: int = 32,
        beam: int = 64,
        relaxation: float = 1.2,
        max_shard_rows: int = 100_000,
        seed: int = 42,
    ) -> GraphIndex:
        """Index all valid rows, connecting each node to ``degree`` of the ``beam`` candidates found by beam search.

        Rows are skipped if their integer id is null or their vector is null, empty, zero, or has a null or non-finite
        component. Vectors of different lengths are indexed separately. Other columns are ignored; input may be empty.
        """
        if min(degree, beam, relaxation, max_shard_rows) < 1:
            raise SettingsError(
                "degree, beam, relaxation and max_shard_rows must be at least 1"
            )
        valid_df = _filter_valid_vectors(vectors, id_col, vector_col)
        n_rows = valid_df.count()
        n_shards = math.ceil(
            max(1, math.sqrt(n_rows / _SHARD_GROWTH_ROWS), n_rows / max_shard_rows)
        )

        def build_shard(key: tuple, shard: pa.Table) -> pa.Table:
            ids = shard["id"].to_numpy()
            unique_vectors, row_to_node = np.unique(
                to_matrix(shard["vector"]), axis=0, return_inverse=True
            )
            node_id_pairs = np.unique(np.column_stack([row_to_node, ids]), axis=0)
            graph = build_graph(unique_vectors, degree, beam, relaxation, seed)
            node_idx = np.arange(graph.size, dtype=np.int32)
            return pa.table(
                {
                    "shard": pa.repeat(key[0], graph.size),
                    "dimensions": pa.repeat(key[1], graph.size),
                    "node": node_idx,
                    "ids": to_list_array(
                        pa.array(node_id_pairs[:, 1]), np.bincount(node_id_pairs[:, 0])
                    ),
                    "vector": _matrix_to_list_array(unique_vectors),
                    "edges": _matrix_to_list_array(graph.edges[:-1].astype(np.int32)),
                    "is_entry": np.isin(node_idx, graph.entries),
                }
            )

        sharded_df = valid_df.withColumn(
            "shard", pmod(xxhash64("id"), n_shards).cast("int")
        ).repartitionById(n_shards, "shard")
        schema = "shard int, dimensions int, node int, ids array<bigint>, vector array<double>, edges array<int>"
        nodes_df = sharded_df.groupBy("shard", "dimensions").applyInArrow(
            build_shard, f"{schema}, is_entry boolean"
        )
        return cls(scratch_table(nodes_df))

    def search(
        self,
        queries: DataFrame,
        k: int,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
        beam: int = 96,
        recall: float = 0.95,
    ) -> DataFrame:
        """Find each query's approximate top ``k`` neighbours by inner product, excluding its own id.

        Returns ``query_id``, ``rank`` (1-based), ``id`` and the exact ``score``; ties go to the smaller id. Each task
        first checks a sample of its queries against brute force and widens ``beam`` until they reach ``recall``. With
        fewer than ``k`` candidates, all are returned. Queries are filtered by the same rules as indexed rows. Duplicate
        rows count once, and an id with several vectors gets its highest score.
        """
        if k < 1 or not 0 <= recall <= 1:
            raise SettingsError(
                "k must be at least 1, and recall must lie between 0 and 1"
            )
        valid_df = _filter_valid_vectors(queries, id_col, vector_col)
        n_blocks = max(1, math.ceil(valid_df.count() / _QUERIES_PER_BLOCK))
        n_shards = (self.nodes.agg(F.max("shard")).first()[0] or 0) + 1
        n_tasks = min(
            n_shards * n_blocks, max(n_shards, shuffle_partitions(queries.sparkSession))
        )
        valid_df = valid_df.withColumn(
            "block", pmod(xxhash64("id"), n_blocks).cast("int")
        )

        def replicate_and_group(df: DataFrame, key_col: str, n_replicas: int):
            replicated_df = df.withColumn(
                key_col, explode(sequence(lit(0), lit(n_replicas - 1)))
            )
            assigned_df = replicated_df.withColumn(
                "task", expr(f"int((bigint(block) * {n_shards} + shard) % {n_tasks})")
            )
            return assigned_df.repartitionById(n_tasks, "task").groupBy(
                "task", "shard", "block", "dimensions"
            )

        def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
            return _search_shard(block, shard, k, max(beam, k + 1), recall)

        cogrouped = replicate_and_group(valid_df, "shard", n_shards).cogroup(
            replicate_and_group(self.nodes, "block", n_blocks)
        )
        matches_df = cogrouped.applyInArrow(search_shard, _MATCH_SCHEMA)
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "id")
        ranked_df = matches_df.select(
            "query_id", row_number().over(rank_window).alias("rank"), "id", "score"
        )
        return ranked_df.filter(col("rank") <= k)


def _filter_valid_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vector = column(vector_col).cast("array<double>")
    typed_df = rows.select(
        column(id_col).cast("bigint").alias("id"), vector.alias("vector")
    )
    is_finite = forall("vector", lambda value: F.abs(value) < float("inf"))
    valid_df = typed_df.filter(
        col("id").isNotNull() & is_finite & exists("vector", lambda value: value != 0)
    )
    return valid_df.withColumn("dimensions", size("vector"))


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return to_list_array(
        pa.array(matrix.ravel()), np.full(len(matrix), matrix.shape[1])
    )


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, beam: int, recall: float
) -> pa.Table:
    if not block.num_rows or not shard.num_rows:
        return _top_k_matches(
            np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0), k
        )
    block = block.sort_by("id")
    shard = shard.sort_by("node")
    query_ids = block["id"].to_numpy()
    queries = to_matrix(block["vector"])
    vectors = to_matrix(shard["vector"])
    graph = Graph.over(
        vectors, to_matrix(shard["edges"]), np.flatnonzero(shard["is_entry"].to_numpy())
    )
    scaled_queries = (queries / np.abs(queries).max(axis=1, keepdims=True)).astype(
        np.float32
    )
    beam = _tune_beam_width(
        graph,
        scaled_queries[:: math.ceil(len(queries) / _TRIAL_QUERIES)],
        k + 1,
        beam,
        recall,
    )
    ids = pc.list_flatten(shard["ids"]).to_numpy()
    ids_per_node = pc.list_value_length(shard["ids"]).to_numpy()
    id_offsets = lengths_to_offsets(ids_per_node)
    components = np.ascontiguousarray(vectors.T)

    batches = []
    for start in range(0, len(queries), _QUERIES_PER_BATCH):
        candidates = graph.search(
            scaled_queries[start : start + _QUERIES_PER_BATCH], beam
        )
        query_idx = start + np.nonzero(candidates < graph.size)[0]
        nodes = candidates[candidates < graph.size]
        scores = np.zeros(len(nodes))
        for query_component, node_component in zip(queries.T, components):
            scores += query_component[query_idx] * node_component[nodes]
        # A node's ids are sorted and share a score, so only the first k + 1 are needed (one may be the query's id).
        id_counts = np.minimum(ids_per_node[nodes], k + 1)
        pair_idx = lengths_to_run_ids(id_counts)
        batches.append(
            _top_k_matches(
                query_ids[query_idx[pair_idx]],
                ids[concat_ranges(id_offsets[nodes], id_counts)],
                scores[pair_idx],
                k,
            )
        )
    return _top_k_matches(
        *(values.to_numpy() for values in pa.concat_tables(batches).columns), k
    )


def _tune_beam_width(
    graph: Graph, sample_queries: np.ndarray, k: int, beam: int, recall: float
) -> int:
    """Widen ``beam`` until recall@k on the sample queries reaches ``recall`` or the beam covers the whole graph."""
    k = min(k, graph.size)
    scores = sample_queries @ graph.points.T
    scores[:, -1] = -np.inf
    kth_scores = np.partition(scores, -k, axis=1)[:, -k, None]
    while beam < graph.size:
        if (
            np.take_along_axis(
                scores, graph.search(sample_queries, beam)[:, :k], axis=1
            )
            >= kth_scores
        ).mean() >= recall:
            break
        beam += beam // 2
    return beam


def _top_k_matches(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> pa.Table:
    """Return the ``k`` highest-scoring distinct ids for each query, excluding self-matches."""
    matches = pa.table({"query_id": query_ids, "id": ids, "score": scores}).filter(
        query_ids != ids
    )
    deduped = matches.group_by(["query_id", "id"], use_threads=False).aggregate(
        [("score", "max")]
    )
    deduped = deduped.select(["query_id", "id", "score_max"]).rename_columns(
        matches.column_names
    )
    deduped = deduped.sort_by(
        [("query_id", "ascending"), ("score", "descending"), ("id", "ascending")]
    )
    sorted_query_ids = deduped["query_id"].to_numpy()
    return deduped.filter(
        np.arange(len(sorted_query_ids))
        - np.searchsorted(sorted_query_ids, sorted_query_ids)
        < k
    )
