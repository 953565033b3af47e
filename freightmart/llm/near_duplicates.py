"""Group documents that are near-duplicates of one another, directly or transitively.

Candidate pairs that share a MinHash band are prefiltered by odd sketch and verified on their full
shingle sets. Pairs are never materialized, and bucket sizes are not capped:

1. Documents with identical shingle sets are collapsed to one representative.
2. Each member of an LSH bucket is compared with the bucket's pivot, its lowest ID. This connects a
   group of near-duplicates of any size with a linear number of comparisons.
3. If a pivot's candidates still span several components, those outside the largest are compared
   with those in all other components. No pair that could merge two components is skipped.

Steps 2 and 3 run on tiles of bounded size, which emit only the edges that merge components.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightmart.llm.batches import to_list_array, map_texts
from freightmart.llm.corpus import (
    deduplicate_by_id,
    filter_by_ids,
    materialize_for_join,
    exclude_ids,
)
from freightmart.llm.minhash import MinHash, set_digest
from freightmart.operators.graph import connected_components
from freightmart.operators.joins import join_skewed
from freightmart.sources.scratch import (
    materialize_and_clean_up,
    materialize,
    write_scratch,
)

# Approximate number of documents on each side of a tile: buffered (`held`) and `streamed`.
TILE_DOCUMENTS = 256


def find_near_duplicate_groups(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return each `doc_id` with `n_shingles`, its `component_id` and a `kept` flag.

    The component ID is the lowest document ID in the group, and that document is kept. Texts are
    never truncated. Rows with no words or a null ID match nothing and are kept. Rows that share an
    ID are deduplicated first (see `deduplicate_by_id`), and empty input returns no rows.
    """
    texts = deduplicate_by_id(documents.select(F.col("doc_id").cast("bigint"), "text"))
    return materialize_and_clean_up(lambda: _assign_groups(texts, minhash))


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return one row of `documents` per group, as chosen by `find_near_duplicate_groups`."""
    unique_docs = deduplicate_by_id(documents)
    return exclude_ids(
        unique_docs, find_near_duplicate_groups(unique_docs, minhash).filter("NOT kept")
    )


def _assign_groups(texts: DataFrame, minhash: MinHash) -> DataFrame:
    signatures = materialize(_compute_signatures(texts, minhash))
    representatives = materialize(
        signatures.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    roots = _find_connected_components(
        texts, filter_by_ids(signatures, representatives), minhash
    )
    digest_roots = representatives.join(
        roots, F.expr("doc_id = node"), "left"
    ).selectExpr("digest", "coalesce(root, doc_id) AS root")
    doc_digests = signatures.select("doc_id", "n_shingles", "digest")
    return (
        join_skewed(doc_digests, digest_roots, "digest")
        .withColumn(
            "component_id", F.expr("IF(doc_id IS NULL, NULL, coalesce(root, doc_id))")
        )
        .selectExpr(
            "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
        )
    )


def _compute_signatures(texts: DataFrame, minhash: MinHash) -> DataFrame:
    def compute_batch_signatures(batch: pa.RecordBatch) -> dict:
        shingle_sets = minhash.shingle_sets(batch["text"])
        band_keys, sketches = minhash.fold(minhash.sample(shingle_sets))
        return {
            "doc_id": batch["doc_id"],
            "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
            "digest": pa.array(map(set_digest, shingle_sets), pa.binary()),
            "bands": to_list_array(band_keys),
            "sketch": to_list_array(sketches),
        }

    signature_schema = (
        "n_shingles bigint, digest binary, bands array<bigint>, sketch array<bigint>"
    )
    return map_texts(
        texts, compute_batch_signatures, f"doc_id bigint, {signature_schema}"
    )


def _compute_shingle_profiles(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Compute each document's sketch and full shingle set.

    The sets are about as large as the texts, so they are only computed for candidates.
    """

    def compute_batch_profiles(batch: pa.RecordBatch) -> dict:
        shingle_sets = minhash.shingle_sets(batch["text"])
        _, sketches = minhash.fold(minhash.sample(shingle_sets))
        return {
            "doc_id": batch["doc_id"],
            "sketch": to_list_array(sketches),
            "shingles": pa.array(
                [shingles.tobytes() for shingles in shingle_sets], pa.binary()
            ),
        }

    return map_texts(
        texts,
        compute_batch_profiles,
        "doc_id bigint, sketch array<bigint>, shingles binary",
    )


def _find_connected_components(
    texts: DataFrame, signatures: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the component `root` of each non-root `node`, for documents with distinct sets."""
    doc_buckets = signatures.select("doc_id", F.explode("bands").alias("bucket"))
    buckets = doc_buckets.groupBy("bucket").agg(
        F.min("doc_id").alias("pivot"), F.count("*").alias("n")
    )
    shared_buckets = materialize_for_join(buckets.filter("n > 1").drop("n"))
    candidates = materialize(
        join_skewed(doc_buckets, shared_buckets, "bucket", "inner")
        .drop("bucket")
        .distinct()
    )
    profiles = materialize(
        _compute_shingle_profiles(
            filter_by_ids(texts, candidates.select("doc_id").distinct()), minhash
        )
    )

    singletons = candidates.selectExpr(
        "*", "doc_id AS root", "doc_id = pivot AS held", "doc_id != pivot AS streamed"
    )
    roots = connected_components(
        _find_similarity_edges(_assign_tiles(singletons), profiles, minhash)
    )

    labeled = candidates.filter("doc_id != pivot").join(
        roots, F.expr("doc_id = node"), "left"
    )
    labeled = labeled.selectExpr("pivot", "doc_id", "coalesce(root, doc_id) AS root")
    component_sizes = labeled.groupBy("pivot", "root").count()
    largest_root = F.max(F.struct("count", "root"))["root"].alias("largest")
    unresolved_pivots = (
        component_sizes.groupBy("pivot")
        .agg(largest_root, F.count("*").alias("groups"))
        .filter("groups > 1")
    )
    unresolved_docs = join_skewed(
        labeled, unresolved_pivots, "pivot", "inner"
    ).selectExpr(*labeled.columns, "root != largest AS held", "true AS streamed")
    edges = write_scratch(
        _find_similarity_edges(
            _assign_tiles(materialize(unresolved_docs)), profiles, minhash
        )
    )
    return (
        connected_components(roots.unionByName(edges.read())) if edges.rows else roots
    )


def _assign_tiles(candidates: DataFrame) -> DataFrame:
    """Replicate each pivot's candidates over a grid so every `held`/`streamed` pair shares a tile."""
    grid_sizes = candidates.groupBy("pivot").agg(
        F.ceil(F.count_if("held") / TILE_DOCUMENTS).alias("height"),
        F.ceil(F.count_if("streamed") / TILE_DOCUMENTS).alias("width"),
    )
    with_grid_size = join_skewed(candidates, grid_sizes, "pivot", "inner")

    def assign_cells(side: str, row_expr: str, col_expr: str) -> DataFrame:
        with_coords = with_grid_size.filter(side).selectExpr(
            "*", f"{row_expr} AS y", f"{col_expr} AS x"
        )
        return with_coords.selectExpr(
            "doc_id",
            "root",
            "pivot",
            "y * width + x AS cell",
            f"{side == 'held'} AS is_held",
        )

    buffered_df = assign_cells(
        "held", "pmod(xxhash64(doc_id), height)", "explode(sequence(0, width - 1))"
    )
    return buffered_df.union(
        assign_cells(
            "streamed",
            "explode(sequence(0, height - 1))",
            "pmod(xxhash64(doc_id), width)",
        )
    )


def _find_similarity_edges(
    tiles: DataFrame, profiles: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return edges (`node`, lower `root`) between components with similar documents in a tile."""

    def find_partition_edges(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        by_tile = groupby(rows, itemgetter("pivot", "cell"))
        edges = [
            edge for _, tile in by_tile for edge in _iter_spanning_edges(tile, minhash)
        ]
        roots, nodes = np.array(edges, np.int64).reshape(-1, 2).T
        yield pa.RecordBatch.from_pydict({"node": nodes, "root": roots})

    return (
        join_skewed(profiles, materialize_for_join(tiles), "doc_id", "inner")
        .repartition("pivot", "cell")
        .sortWithinPartitions("pivot", "cell", F.desc("is_held"))
        .mapInArrow(find_partition_edges, "node bigint, root bigint")
    )


def _iter_spanning_edges(
    tile: Iterable[dict], minhash: MinHash
) -> Iterator[tuple[int, int]]:
    """Yield an edge whenever a streamed row matches a buffered row not yet in its component."""
    by_side = groupby(tile, itemgetter("is_held"))
    is_buffered, rows = next(by_side)
    if not is_buffered:
        return
    buffered_rows = list(rows)
    shingle_sets = [np.frombuffer(row["shingles"], np.uint64) for row in buffered_rows]
    sketches = np.array([row["sketch"] for row in buffered_rows])
    roots = np.array([row["root"] for row in buffered_rows])
    for row in next(by_side, (False, ()))[1]:
        root = row["root"]
        shingles = np.frombuffer(row["shingles"], np.uint64)
        for i in np.flatnonzero(
            (roots != root) & minhash.look_alike(row["sketch"], sketches)
        ):
            if roots[i] != root and minhash.are_similar(shingles, shingle_sets[i]):
                root, higher_root = sorted((root, roots[i]))
                roots[roots == higher_root] = root
                yield root, higher_root
