"""Approximate maximum inner product search using multi-probe cross-polytope LSH.

Every candidate is indexed in one bucket per hash table. Each query probes its most promising
buckets and scores their candidates exactly. The first table gives each query a score threshold
(``floor``), its k-th best score so far, so the other tables only need to return better matches.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    dense_rank,
    desc,
    lit,
    xxhash64,
)

from larder.llm.arrays import to_list_array, run_starts
from larder.llm.cells import partition_by_cell, align_batches_to_cells, assign_cells
from larder.llm.cross_polytope import PolytopeTable
from larder.workspace import checkpoint_rows, stage_as_parquet

_MATCH_SCHEMA = "query_id BIGINT, vec_id BIGINT, score DOUBLE"
_BATCH_ROWS = 1024


@dataclass(frozen=True)
class SearchSettings:
    """Index layout and search tuning parameters.

    The bucket count scales with the number of candidates, targeting ``bucket_rows`` per bucket.
    The probe count is the minimum that achieves ``target_recall`` on a sample of ``tuning_queries``
    queries, whose ground-truth neighbours are found by brute-force search.
    """

    tables: int = 12
    bucket_rows: int = 256
    target_recall: float = 0.96
    tuning_queries: int = 200
    cell_rows: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if self.tables < 2:
            raise ValueError("The search needs two tables or more")


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return the approximate top ``k`` per query as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns. The score is the double-precision inner
    product of the original vectors. Ties go to the smaller id, and a query never matches its own
    id. A query gets fewer than ``k`` rows only if there are not enough candidates.

    Rows with a null id are excluded, as are vectors that are null, all zero, or contain a null or
    non-finite value. Shorter vectors are zero-padded. Duplicate rows count once. Other columns are
    ignored.
    """
    candidate_df = stage_as_parquet(
        _limit_duplicate_vectors(_filter_valid_vectors(candidates), k), "vectors"
    )
    query_df = checkpoint_rows(
        _filter_valid_vectors(queries).withColumn("floor", lit(float("-inf")))
    )
    n_rows, dimension = candidate_df.selectExpr(
        "count(*)", "nvl(max(size(embedding)), 1)"
    ).first()
    tables = [
        PolytopeTable.draw(
            dimension, n_rows / settings.bucket_rows, (settings.seed, table_idx)
        )
        for table_idx in range(settings.tables)
    ]
    search = _Search(candidate_df, dimension, k, settings)
    probes = search.tuned_probes(query_df, tables)

    results = []
    pending_queries = query_df
    probe_limit = probes
    while True:
        results.append(
            checkpoint_rows(
                _select_top_k(
                    search.matches(pending_queries, tables[:1], probe_limit), k
                )
            )
        )
        thresholds = (
            results[-1].filter(col("rank") == k).selectExpr("query_id AS vec_id")
        )
        pending_queries = pending_queries.join(thresholds, "vec_id", "left_anti")
        if probe_limit >= tables[0].n_buckets or pending_queries.isEmpty():
            break
        probe_limit *= 8
    initial_matches = reduce(DataFrame.union, results)
    thresholds = initial_matches.filter(col("rank") == k).selectExpr(
        "query_id AS vec_id", "score AS floor"
    )
    extra_matches = search.matches(
        query_df.drop("floor").join(thresholds, "vec_id"), tables[1:], probes
    )
    return _select_top_k(extra_matches.union(initial_matches.drop("rank")), k)


@dataclass(frozen=True)
class _Search:
    residents: DataFrame
    dimension: int
    k: int
    settings: SearchSettings

    def matches(
        self, queries: DataFrame, tables: Sequence[PolytopeTable], probes: int
    ) -> DataFrame:
        """Return each query's top matches above its score threshold in every cell it probes."""
        candidate_df = self.residents.withColumns(
            _bucket_columns(tables, self.dimension, probes=None)
        )
        query_df = queries.withColumns(_bucket_columns(tables, self.dimension, probes))
        staged_df = stage_as_parquet(
            candidate_df.unionByName(query_df, allowMissingColumns=True), "buckets"
        )
        exploded_df = staged_df.selectExpr(
            "* EXCEPT (buckets)", "explode(buckets) AS bucket"
        )
        cells = partition_by_cell(
            assign_cells(exploded_df, "vec_id", self.settings.cell_rows)
        )
        return cells.mapInArrow(partial(_rerank, self.dimension, self.k), _MATCH_SCHEMA)

    def tuned_probes(self, queries: DataFrame, tables: Sequence[PolytopeTable]) -> int:
        """Return the minimum probes per table that achieve the target recall on a query sample."""
        sample_df = queries.orderBy(xxhash64("vec_id")).limit(
            self.settings.tuning_queries
        )
        sample = sample_df.toArrow().sort_by("vec_id").combine_chunks()
        if not sample.num_rows:
            return 1
        query_vectors = _Vectors.of(sample.to_batches()[0], self.dimension)
        ground_truth = _select_top_k(
            self.residents.mapInArrow(
                partial(_brute_force_search, query_vectors, self.k), _MATCH_SCHEMA
            ),
            self.k,
        )
        pairs = (
            self.residents.join(broadcast(ground_truth), "vec_id")
            .toArrow()
            .combine_chunks()
        )
        if not pairs.num_rows:
            return 1
        neighbours = _Vectors.of(pairs.to_batches()[0], self.dimension).matrix
        pair_query_idx = np.searchsorted(
            query_vectors.ids, pairs["query_id"].to_numpy()
        )
        probe_limit, required_probes = 1, np.inf
        while required_probes > probe_limit:
            probe_limit = 8 * probe_limit
            probes_per_pair = np.full(len(pair_query_idx), np.inf)
            for table in tables:
                probe_sequences = table.probes(query_vectors.matrix, probe_limit)
                neighbour_buckets = table.buckets(neighbours)
                for query_idx, probe_sequence in enumerate(probe_sequences):
                    pair_idx = np.flatnonzero(pair_query_idx == query_idx)
                    hit_idx, probe_idx = np.nonzero(
                        neighbour_buckets[pair_idx, None] == probe_sequence
                    )
                    np.minimum.at(probes_per_pair, pair_idx[hit_idx], probe_idx + 1)
            required_probes = np.quantile(
                probes_per_pair, self.settings.target_recall, method="higher"
            )
        return int(required_probes)


@dataclass(frozen=True)
class _Vectors:
    ids: np.ndarray
    matrix: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, dimension: int) -> _Vectors:
        return cls(
            batch["vec_id"].to_numpy(), _to_matrix(batch["embedding"], dimension)
        )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite_nonzero = "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x <> 0)"
    vectors = df.select(col("vec_id").cast("long"), "embedding")
    return vectors.filter(f"vec_id IS NOT NULL AND {is_finite_nonzero}")


def _limit_duplicate_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Keep the k + 1 smallest ids per distinct vector, since no others can win a tie.

    Spark applies the limit before the shuffle.
    """
    window_spec = Window.partitionBy(xxhash64("embedding"), "embedding").orderBy(
        "vec_id"
    )
    ranked_df = vectors.withColumn("copy", dense_rank().over(window_spec))
    return ranked_df.filter(f"copy <= {k + 1}").drop("copy")


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    window_spec = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked_df = matches.select(
        "query_id", dense_rank().over(window_spec).alias("rank"), "vec_id", "score"
    )
    return ranked_df.filter(col("rank") <= k).distinct()


def _bucket_columns(
    tables: Sequence[PolytopeTable], dimension: int, probes: int | None
) -> dict[str, Column]:
    """Build the columns that assign each vector to buckets in every table.

    Queries get ``probes`` buckets per table; candidates (``probes=None``) get only their own.
    """

    @arrow_udf("ARRAY<BIGINT>")
    def assign_buckets_udf(embeddings: pa.Array) -> pa.Array:
        key_batches = []
        for start in range(0, len(embeddings), _BATCH_ROWS):
            vectors = _to_matrix(embeddings[start : start + _BATCH_ROWS], dimension)
            buckets_per_table = [
                (
                    table.probes(vectors, probes)
                    if probes
                    else table.buckets(vectors)[:, None]
                )
                for table in tables
            ]
            key_batches.append(
                np.stack(buckets_per_table, axis=-1) * len(tables)
                + np.arange(len(tables))
            )
        keys = np.concatenate(key_batches)
        return to_list_array(keys.ravel(), np.arange(len(keys) + 1) * keys[0].size)

    return {"is_visitor": lit(bool(probes)), "buckets": assign_buckets_udf("embedding")}


def _to_matrix(embeddings: pa.ListArray, dimension: int) -> np.ndarray:
    """Convert embeddings to a matrix, truncating or zero-padding each to ``dimension``.

    Truncation does not affect scores because all candidates are zero beyond ``dimension``.
    """
    sizes = embeddings.value_lengths().to_numpy()
    matrix = np.zeros((len(sizes), sizes.max(initial=dimension)))
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    return matrix[:, :dimension]


def _brute_force_search(
    queries: _Vectors, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield _top_matches(
            queries, _Vectors.of(batch, queries.matrix.shape[1]), k, -np.inf
        )


def _rerank(
    dimension: int, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in align_batches_to_cells(batches):
        matches = []
        for start, end in pairwise([*run_starts(batch["cell"].to_numpy()), len(batch)]):
            query_start = end - batch["is_visitor"][start:end].true_count
            if start < query_start < end:
                candidates = _Vectors.of(batch[start:query_start], dimension)
                queries = _Vectors.of(batch[query_start:end], dimension)
                matches.append(
                    _top_matches(
                        queries,
                        candidates,
                        k,
                        batch["floor"][query_start:end].to_numpy(),
                    )
                )
        if matches:
            yield pa.concat_batches(matches)


def _top_matches(
    queries: _Vectors, candidates: _Vectors, k: int, threshold: np.ndarray | float
) -> pa.RecordBatch:
    """Return each query's top k above ``threshold``, plus any within rounding error of the cutoff.

    Matrix multiplication rounds differently from cell to cell, so the selected pairs are rescored
    with a fixed summation order. This gives a pair the same score in every cell.
    """
    approx_scores = queries.matrix @ candidates.matrix.T
    is_eligible = queries.ids[:, None] != candidates.ids
    # Deduplicate candidates by id so each counts only once towards the top k.
    is_eligible &= np.isin(
        np.arange(len(candidates.ids)), np.unique(candidates.ids, return_index=True)[1]
    )
    if len(candidates.ids) > k:
        threshold = np.maximum(
            threshold,
            np.partition(np.where(is_eligible, approx_scores, -np.inf), -k)[:, -k],
        )
    tolerance = (
        1e-12 * np.abs(queries.matrix).sum(axis=1) * np.abs(candidates.matrix).max()
    )
    query_idx, candidate_idx = np.nonzero(
        is_eligible & (approx_scores >= (threshold - tolerance)[:, None])
    )
    scores = np.zeros(len(query_idx))
    for query_coords, candidate_coords in zip(queries.matrix.T, candidates.matrix.T):
        scores += query_coords[query_idx] * candidate_coords[candidate_idx]
    return pa.record_batch(
        {
            "query_id": queries.ids[query_idx],
            "vec_id": candidates.ids[candidate_idx],
            "score": scores,
        }
    )
