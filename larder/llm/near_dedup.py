"""Near-duplicate detection using HyperMinHash LSH, similarity estimates and exact verification.

LSH buckets are never expanded into pairs of rows:

1. Documents with identical shingle sets are deduplicated to the one with the smallest id.
2. Each document is compared with the leader (smallest id) of each of its buckets. This takes linear
   time and is enough to connect a cluster of near-identical documents of any size.
3. If a bucket still spans multiple components, documents outside the largest one are compared with
   all other members in cells of bounded size, so no match among the LSH candidates is lost.
   Documents that only share a template are pruned first, using the number of shingles that occur
   in no other document.

Within a cell, probe rows (``is_visitor`` is true) are compared with build rows (all the others).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, greatest, lit

from larder.llm.arrays import (
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    binary_buffers,
    ranges,
    run_starts,
)
from larder.llm.cells import (
    partition_by_cell,
    materialize_and_maybe_broadcast,
    align_batches_to_cells,
    assign_cells,
)
from larder.llm.components import EDGE_SCHEMA, connected_components
from larder.llm.hyperminhash import BUCKETS, Banding, ShingleSets, estimate_similarity
from larder.llm.text import select_id_and_text, iter_blocks
from larder.operators.lookup import HotKeys, lookup_join
from larder.workspace import checkpoint_rows, stage_as_parquet

_SKETCH_SCHEMA = "doc_id BIGINT, n_shingles BIGINT, digest BINARY, sketch BINARY, bands ARRAY<BIGINT>"
_MEMBER_SCHEMA = "cell BIGINT, is_visitor BOOLEAN, doc_id BIGINT, component BIGINT"
# A pair is verified unless its estimate is this many standard errors below the threshold.
_ESTIMATE_TOLERANCE = 5
_PAIR_BATCH_SIZE = 256
# In buckets up to this size, comparing sketches costs less than counting shingles.
_MAX_SMALL_BUCKET_SIZE = 32


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    cell_rows: int = 512,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Two documents match if the Jaccard similarity of their word shingle sets, after ASCII
    lowercasing, is at least ``min_percent``. Every match is verified on the full sets. The false
    negative rate is about 1 in 100,000 at the threshold and far lower for more similar pairs.
    ``component_id`` is the smallest id in the connected component, and that document is ``kept``.
    ``cell_rows`` limits how much data a task holds at once and does not affect the result.

    A text with fewer than ``shingle_words`` words forms a single shingle. Rows with a null or empty
    text or a null id never match and are kept. Duplicate rows get identical results; rows that
    share an id must have the same text. Other columns are ignored.
    """
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "Shingles need a word, and the similarity must be from 1 to 100 percent"
        )
    texts = select_id_and_text(documents)
    matcher = _SimilarityMatcher(shingle_words, min_percent)
    sketches = stage_as_parquet(
        texts.mapInArrow(matcher.sketch, _SKETCH_SCHEMA), "sketches"
    )
    eligible = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")

    def find_edges(members: DataFrame) -> DataFrame:
        cells = assign_cells(members, "doc_id", cell_rows)
        with_sketches = _join_to_cells(
            cells, eligible.select("doc_id", "n_shingles", "sketch")
        )
        candidates = checkpoint_rows(
            with_sketches.mapInArrow(matcher.keep_likely, _MEMBER_SCHEMA)
        )
        return _join_to_cells(candidates, texts).mapInArrow(matcher.verify, EDGE_SCHEMA)

    exact_edges = materialize_and_maybe_broadcast(
        _link_identical_shingle_sets(eligible)
    )
    deduplicated = eligible.join(exact_edges, col("doc_id") == col("node"), "left_anti")
    followers = checkpoint_rows(_get_bucket_followers(deduplicated))
    roots = connected_components(find_edges(_build_leader_buckets(followers)))
    unresolved = _filter_multi_component_buckets(
        followers, roots, eligible.select("doc_id", "n_shingles")
    )
    cross_edges = find_edges(
        _build_cross_component_buckets(_prune_candidates(unresolved, texts, matcher))
    )
    roots = connected_components(cross_edges.union(roots).union(exact_edges))
    return _with_component(sketches, roots).selectExpr(
        "doc_id",
        "n_shingles",
        "component AS component_id",
        "doc_id <=> component AS kept",
    )


def drop_near_duplicates(documents: DataFrame, **kwargs: int) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` marks as kept, preserving all columns."""
    duplicate_ids = (
        find_near_duplicates(documents, **kwargs).filter("NOT kept").select("doc_id")
    )
    return documents.join(
        materialize_and_maybe_broadcast(duplicate_ids), "doc_id", "left_anti"
    ).to(documents.schema)


def _link_identical_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return an edge from each duplicate to the smallest id with the same 128-bit set digest."""
    digests = sketches.selectExpr("digest", "doc_id AS node")
    roots = digests.groupBy("digest").agg(
        F.min("node").alias("root"), count("*").alias("n")
    )
    edges = lookup_join(digests, roots.filter("n > 1"), ["digest"])
    return edges.filter("node > root").select("node", "root")


def _get_bucket_followers(sketches: DataFrame) -> DataFrame:
    """Return the documents in each ``bucket`` other than its ``leader``, the smallest id."""
    bands = sketches.selectExpr("explode(bands) AS bucket", "doc_id")
    leaders = bands.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), count("*").alias("n")
    )
    collisions = lookup_join(bands, leaders.filter("n > 1").drop("n"), ["bucket"])
    return collisions.filter("doc_id > leader").distinct()


def _build_leader_buckets(followers: DataFrame) -> DataFrame:
    """Create one bucket per leader, in which the leader probes its followers from all bands."""
    roles_expr = "stack(2, true, leader, false, doc_id) AS (is_visitor, doc_id)"
    members = followers.selectExpr("leader AS bucket", roles_expr).distinct()
    return checkpoint_rows(members.withColumn("component", col("doc_id")))


def _filter_multi_component_buckets(
    followers: DataFrame, roots: DataFrame, sizes: DataFrame
) -> DataFrame:
    """Return followers in buckets that span multiple components, with per-bucket statistics."""
    members = _with_component(followers.drop("leader"), roots).join(
        sizes.distinct(), "doc_id"
    )
    bucket_stats = (
        members.groupBy("bucket", "component")
        .agg(expr("count(*) AS members"), expr("min(n_shingles) AS fewest_shingles"))
        .groupBy("bucket")
        .agg(
            expr("max(struct(members, component)) AS largest"),
            expr("sum(members) AS members"),
            expr("min(fewest_shingles) AS fewest_shingles"),
        )
        .filter("members > largest.members")
    )
    return checkpoint_rows(
        HotKeys.of(followers, ["bucket"]).join(members, bucket_stats)
    )


def _prune_candidates(
    members: DataFrame, texts: DataFrame, matcher: _SimilarityMatcher
) -> DataFrame:
    """Drop members of large buckets that share too few shingles to reach the threshold."""
    is_large = col("members") > _MAX_SMALL_BUCKET_SIZE
    percent = matcher.percent
    exclusive_counts = (
        _semi_join_members(texts, members.filter(is_large))
        .mapInArrow(matcher.shingles, "doc_id BIGINT, shingle BIGINT")
        .groupBy("shingle")
        .agg(expr("min(doc_id) AS doc_id"), expr("max(doc_id) AS last_holder"))
        .filter("doc_id = last_holder")
        .groupBy("doc_id")
        .agg(expr("count(*) AS n_own"))
    )
    max_overlap = col("n_shingles") - coalesce("n_own", lit(0))
    min_extra_shingles = greatest(col("fewest_shingles") - max_overlap, lit(0))
    can_match = 100 * max_overlap >= percent * (col("n_shingles") + min_extra_shingles)
    return members.join(exclusive_counts, "doc_id", "left").filter(
        ~is_large | can_match
    )


def _build_cross_component_buckets(members: DataFrame) -> DataFrame:
    """Emit a build row per member, plus a probe row if outside its bucket's largest component."""
    roles_expr = (
        "explode(if(component = largest.component, array(false), array(false, true)))"
    )
    return checkpoint_rows(
        members.selectExpr("bucket", f"{roles_expr} is_visitor", "doc_id", "component")
    )


def _with_component(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component", coalesce("root", "doc_id")).drop("root")


def _semi_join_members(df: DataFrame, members: DataFrame) -> DataFrame:
    """Filter ``df`` to the ids in ``members``, broadcasting small id sets to avoid a shuffle."""
    return df.join(
        materialize_and_maybe_broadcast(members.select("doc_id").distinct()),
        "doc_id",
        "left_semi",
    )


def _join_to_cells(cells: DataFrame, df: DataFrame) -> DataFrame:
    return partition_by_cell(
        cells.join(_semi_join_members(df, cells).dropDuplicates(["doc_id"]), "doc_id")
    )


@dataclass(frozen=True)
class _SimilarityMatcher:
    """Executor-side functions that sketch texts and compare each cell's probe and build rows."""

    shingle_words: int
    percent: int

    def sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        banding = Banding(self.percent / 100)
        for block in iter_blocks(batches):
            sets = ShingleSets.of(block["text"], self.shingle_words)
            sketches, rows = sets.sketches(), np.arange(len(block) + 1)
            band_keys = banding.keys(sketches)
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "n_shingles": sets.sizes,
                    "digest": [
                        xxhash.xxh3_128_digest(sets[row].tobytes()) for row in rows[:-1]
                    ],
                    "sketch": to_binary_array(sketches, rows * BUCKETS),
                    "bands": to_list_array(
                        band_keys.ravel(), rows * band_keys.shape[1]
                    ),
                }
            )

    def shingles(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            sets = ShingleSets.of(block["text"], self.shingle_words)
            doc_ids = np.repeat(block["doc_id"].to_numpy(), sets.sizes)
            yield pa.record_batch(
                {"doc_id": doc_ids, "shingle": sets.hashes.view(np.int64)}
            )

    def keep_likely(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the members whose sketches indicate a possible match within their cell."""
        for cells in align_batches_to_cells(batches):
            sketches = (
                binary_buffers(cells["sketch"])[0].view(np.uint16).reshape(-1, BUCKETS)
            )
            is_candidate = np.zeros(len(cells), bool)
            for pairs in self._likely_pairs(
                cells, sketches, cells["n_shingles"].to_numpy()
            ):
                is_candidate[pairs] = True
            yield cells.select(["cell", "is_visitor", "doc_id", "component"]).filter(
                is_candidate
            )

    def verify(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield verified edges between components, skipping those implied by earlier edges."""
        for cells in align_batches_to_cells(iter_blocks(batches)):
            sets = ShingleSets.of(cells["text"], self.shingle_words)
            component = cells["component"].to_numpy().copy()
            edges = []
            for pairs in self._likely_pairs(cells, sets.sketches(), sets.sizes):
                for probe_idx, build_idx in pairs.tolist():
                    node = component[probe_idx]
                    root = component[build_idx]
                    if node != root and sets.are_similar(
                        probe_idx, build_idx, self.percent
                    ):
                        edges.append((node, root))
                        component[component == node] = root
            nodes, roots = np.array(edges, np.int64).reshape(-1, 2).T
            yield pa.record_batch({"node": nodes, "root": roots})

    def _likely_pairs(
        self, cells: pa.RecordBatch, sketches: np.ndarray, sizes: np.ndarray
    ) -> Iterator[np.ndarray]:
        threshold = self.percent / 100
        component = cells["component"].to_numpy()
        for a, b in _iter_candidate_pairs(cells):
            smaller = np.minimum(sizes[a], sizes[b])
            larger = np.maximum(sizes[a], sizes[b])
            can_match = (component[a] != component[b]) & (
                100 * smaller >= self.percent * larger
            )
            a, b = a[can_match], b[can_match]
            estimate, n_buckets = estimate_similarity(sketches[a], sketches[b])
            error_margin = _ESTIMATE_TOLERANCE * np.sqrt(
                threshold * (1 - threshold) / n_buckets
            )
            yield np.column_stack([a, b])[estimate >= threshold - error_margin]


def _iter_candidate_pairs(
    cells: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices of all (probe, build) pairs in each cell, in batches of a few hundred."""
    is_probe = cells["is_visitor"].to_numpy(zero_copy_only=False)
    starts = run_starts(cells["cell"].to_numpy())
    probe_idx = np.flatnonzero(is_probe)
    cell_idx = np.searchsorted(starts, probe_idx, side="right") - 1
    build_counts = np.add.reduceat(~is_probe, starts, dtype=np.int64)[cell_idx]
    batch_starts = run_starts(sizes_to_offsets(build_counts)[:-1] // _PAIR_BATCH_SIZE)
    for batch in map(slice, batch_starts, [*batch_starts[1:], None]):
        sizes = build_counts[batch]
        yield np.repeat(probe_idx[batch], sizes), ranges(starts[cell_idx[batch]], sizes)
