"""Deduplicate substrings across the corpus by compacting a De Bruijn graph.

Every window of k words is an edge from its first k - 1 words to its last k - 1, so a document is
a walk through the graph and a duplicate passage is a path that is traversed again. The origin of
an edge or segment is the position (`doc_id`, `start`) of its first occurrence.

1. Split walks into segments of edges that share a minimizer, the short n-gram with the lowest hash
   (Chikhi, Limasset and Medvedev, 2016). Equal edges have equal minimizers, so a segment with a
   unique minimizer has no duplicate edges. This rules out most of a corpus. A walk that revisits
   its own segments is in a cycle: all further iterations become one step, detected during the scan.
2. Deduplicate segments to their first occurrence, and use a join to chain the repeated ones into
   unitigs: paths that no walk enters or leaves midway. Each later occurrence is then a single step.
3. Where distinct segments share a minimizer, the graph may branch within them, so explode only
   those into individual edges.
4. Use another join to chain a document's consecutive steps that follow the same origin.
5. Compare the words at both positions of each path, so a hash collision never removes a word.

The occurrences of a passage are never collected together: each is only joined to the first.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from freightmart.llm.batches import Words, map_texts, run_indices, mix64, window_hashes
from freightmart.llm.corpus import ROW_BYTES, broadcast_if_small, deduplicate_by_id
from freightmart.llm.text import let, null_to_empty, word_count, extract_words
from freightmart.operators.joins import join_skewed
from freightmart.sources.scratch import materialize_and_clean_up, materialize

WINDOW_WORDS = 20
# Shorter minimizers produce fewer segments, but more of them recur by chance.
MINIMIZER_WORDS = 6
# Target number of spans looked up per copy of a document's text.
SPANS_PER_LOOKUP = 4096


def find_repeated_paths(
    documents: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return passages (`doc_id`, `start`, `n_words`) that cover all previously seen text.

    Each passage also occurs at `origin_start` in `origin_id`, which is either a lower id or the
    same id with a lower start. Starts are zero-based word offsets. Passages have at least
    `window_words` words and may overlap. Ids must be unique; rows with a null id are skipped.
    """
    if window_words < 1:
        raise ValueError("A window has at least one word.")
    texts = documents.select(F.col("doc_id").cast("bigint"), "text").filter(
        "doc_id IS NOT NULL"
    )

    def build_steps() -> DataFrame:
        candidates = materialize_and_clean_up(
            lambda: _find_candidate_segments(_split_into_segments(texts, window_words))
        )
        cycle_steps = candidates.filter("period > 0").selectExpr(
            "doc_id",
            "start",
            "n_edges",
            "doc_id AS origin_id",
            "start - period AS origin_start",
        )
        return cycle_steps.unionByName(
            _find_repeated_steps(texts, candidates.filter("period = 0"), window_words)
        )

    def build_paths() -> DataFrame:
        return verify_paths(
            texts,
            materialize_and_clean_up(
                lambda: _compact_paths(
                    materialize_and_clean_up(build_steps), window_words
                )
            ),
        )

    return materialize_and_clean_up(build_paths)


def remove_repeats(documents: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Return each row as a `document` struct, with its `n_words`, `n_removed` and `kept_text`.

    A word is removed if it lies in a window that also occurs earlier in the input. Remaining words
    keep their trailing whitespace. Text with nothing to remove, such as null, empty or short text,
    is unchanged, and long text is searched in full. Rows are deduplicated by id (see
    `deduplicate_by_id`), rows with a null id pass through, and empty input returns no rows.
    """
    deduplicated = deduplicate_by_id(documents)
    spans = _merge_overlapping_paths(find_repeated_paths(deduplicated, window_words))
    wrapped = deduplicated.select("doc_id", "text", F.struct("*").alias("document"))
    with_spans = wrapped.join(
        _group_spans_by_document(spans, "doc_id"), "doc_id", "left"
    )
    kept_text = _remove_spans(F.col("text"), F.col("starts"), F.col("lengths"))
    return with_spans.select(
        "document",
        word_count("text").alias("n_words"),
        F.expr(
            "coalesce(aggregate(lengths, 0L, (total, n) -> total + n), 0) AS n_removed"
        ),
        F.when(F.col("starts").isNull(), F.col("text"))
        .otherwise(kept_text)
        .alias("kept_text"),
    )


def _split_into_segments(texts: DataFrame, window_words: int) -> DataFrame:
    """Split each document into segments of edges that share a minimizer.

    Consecutive segments that also occur `period` edges earlier are merged into one row. All other
    segments have a `period` of 0.
    """

    def segment_batch(batch: pa.RecordBatch) -> dict:
        words = Words.of(batch["text"])
        hashes = words.hashes()
        edges = run_indices(
            words.bounds[:-1], np.maximum(words.counts - window_words + 1, 0)
        )
        ngram_size = min(MINIMIZER_WORDS, window_words)
        ngram_hashes = window_hashes(hashes, ngram_size)
        minimizer_positions = _leftmost_minima(
            ngram_hashes, window_words - ngram_size + 1
        )[edges]
        segment_starts = np.flatnonzero(np.diff(minimizer_positions, prepend=-1))
        doc_indices = (
            np.searchsorted(words.bounds, edges[segment_starts], side="right") - 1
        )
        segment_hashes = np.add.reduceat(
            window_hashes(hashes, window_words)[edges], segment_starts
        )
        periods = _distances_to_previous(
            segment_hashes + mix64(doc_indices.astype(np.uint64)), segment_starts
        )
        is_boundary = (periods == 0) | (np.diff(periods, prepend=0) != 0)
        segment_starts = segment_starts[is_boundary]
        doc_indices = doc_indices[is_boundary]
        return {
            "minimizer": ngram_hashes[minimizer_positions[segment_starts]].view(
                np.int64
            ),
            "spelling": segment_hashes[is_boundary].view(np.int64),
            "doc_id": batch["doc_id"].take(doc_indices),
            "start": (edges[segment_starts] - words.bounds[doc_indices]).astype(
                np.int32
            ),
            "n_edges": np.diff(segment_starts, append=len(edges)).astype(np.int32),
            "period": periods[is_boundary].astype(np.int32),
        }

    schema = "minimizer bigint, spelling bigint, doc_id bigint, start int, n_edges int, period int"
    return map_texts(texts, segment_batch, schema)


def _distances_to_previous(keys: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the distance to each key's previous occurrence, or 0. `positions` must be sorted."""
    order = np.argsort(keys, kind="stable")
    is_repeat = np.diff(keys[order]) == 0
    distances = np.zeros_like(positions)
    distances[order[1:][is_repeat]] = np.diff(positions[order])[is_repeat]
    return distances


def _leftmost_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost argmin of each window of `width` hashes, comparing the upper 32 bits."""
    low_mask = np.uint64(2**32 - 1)
    minima = (hashes & ~low_mask) | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        shift = min(current_width, width - current_width)
        minima = np.minimum(minima[:-shift], minima[shift:])
        current_width += shift
    return (minima & low_mask).astype(np.int64)


def _find_candidate_segments(segments: DataFrame) -> DataFrame:
    """Return the cyclic segments, plus the other segments whose minimizer is not unique."""
    segments = materialize(segments)
    cyclic = segments.filter("period > 0")
    acyclic = segments.filter("period = 0")
    repeated_minimizers = (
        acyclic.groupBy("minimizer").count().filter("count > 1").drop("count")
    )
    return cyclic.unionByName(
        join_skewed(acyclic, repeated_minimizers, "minimizer", "left_semi")
    )


def _find_repeated_steps(
    texts: DataFrame, segments: DataFrame, window_words: int
) -> DataFrame:
    """Return non-overlapping runs of `n_edges` edges that occurred earlier, with their origins."""
    segment_keys = ["minimizer", "spelling", "n_edges"]
    # Two segments are always adjacent if one's end positions equal the other's start positions.
    starts_hash = F.expr("bit_xor(xxhash64(doc_id, start)) AS all_starts")
    ends_hash = F.expr("bit_xor(xxhash64(doc_id, start + n_edges)) AS all_ends")
    distinct_segments = materialize(
        _find_first_occurrences(segments, segment_keys, starts_hash, ends_hash)
    )
    unitigs = _chain_steps(
        distinct_segments.filter("walks > 1"), F.col("all_starts"), F.col("all_ends")
    )

    branching_minimizers = (
        distinct_segments.groupBy("minimizer").count().filter("count > 1").drop("count")
    )
    branching_spans = join_skewed(
        distinct_segments, branching_minimizers, "minimizer", "left_semi"
    ).selectExpr("doc_id", "start", f"n_edges + {window_words - 1} AS n_words")

    def hash_edges(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(words) - window_words + 1)
        return F.transform(
            starts, lambda start: F.xxhash64(F.slice(words, start, window_words))
        )

    edges = materialize(
        _look_up_spans(
            texts, _group_spans_by_document(branching_spans, "doc_id"), hash_edges
        )
        .select("doc_id", "start", F.posexplode("found").alias("shift", "edge"))
        .selectExpr("edge", "doc_id", "start + shift AS start")
    )
    repeated_edges = (
        _find_first_occurrences(edges, ["edge"])
        .filter("walks > 1")
        .withColumn("length", F.lit(1))
    )
    unitig_steps = _find_later_occurrences(segments, unitigs, segment_keys)
    return unitig_steps.unionByName(
        _find_later_occurrences(edges, repeated_edges, ["edge"])
    )


def _find_first_occurrences(
    occurrences: DataFrame, keys: list[str], *extra_aggs: Column
) -> DataFrame:
    """Return the first `doc_id` and `start` for each key, and its occurrence count as `walks`."""
    first_position = F.min(F.struct("doc_id", "start")).alias("first")
    aggregated = occurrences.groupBy(*keys).agg(
        first_position, F.count("*").alias("walks"), *extra_aggs
    )
    return aggregated.select("*", "first.*").drop("first")


def _find_later_occurrences(
    occurrences: DataFrame, paths: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Return the later occurrences of `paths`, matched on the `join_keys` of their first step."""
    origins = paths.selectExpr(
        *join_keys, "length", "doc_id AS origin_id", "start AS origin_start"
    )
    return (
        join_skewed(occurrences, origins, join_keys, "inner")
        .filter("doc_id != origin_id OR start != origin_start")
        .selectExpr("doc_id", "start", "length AS n_edges", "origin_id", "origin_start")
    )


def _chain_steps(
    steps: DataFrame, source_node: Column, target_node: Column
) -> DataFrame:
    """Chain adjacent steps into paths where one's `target_node` is the next one's `source_node`.

    Returns the first step of each path with the path's `length` in edges. Joining step ends to
    step starts leaves only a path's two endpoints unmatched. These are already ordered by
    position, so one join is enough where log n would otherwise be needed.
    """
    join_keys = ["doc_id", "start", "node"]
    step_ends = steps.select(
        "doc_id", F.expr("start + n_edges"), target_node, F.lit(True)
    )
    endpoints = (
        steps.withColumn("node", source_node)
        .join(step_ends.toDF(*join_keys, "arrives"), join_keys, "full")
        .filter("n_edges IS NULL OR arrives IS NULL")
    )
    doc_window = Window.partitionBy("doc_id").orderBy(
        "start", F.asc_nulls_first("n_edges")
    )
    with_length = endpoints.withColumn(
        "length", F.lead("start").over(doc_window) - F.col("start")
    )
    return with_length.filter("n_edges IS NOT NULL").select(*steps.columns, "length")


def _compact_paths(steps: DataFrame, window_words: int) -> DataFrame:
    """Merge a document's consecutive steps that have the same offset from the same origin."""
    alignment_key = F.xxhash64("origin_id", F.col("origin_start") - F.col("start"))
    paths = _chain_steps(steps, alignment_key, alignment_key).selectExpr(
        "doc_id",
        "start",
        "origin_id",
        "origin_start",
        f"length + {window_words - 1} AS n_words",
    )
    return _prune_redundant_paths(paths, window_words)


def _prune_redundant_paths(paths: DataFrame, window_words: int) -> DataFrame:
    """Keep only the first and last path that start in each bucket of `window_words` words.

    Those two cover the words of all paths between them. Cyclic text can have one path per word.
    """
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    bucket = F.expr(f"start div {window_words}")
    is_covered = F.lag(bucket).over(doc_window) == F.lead(bucket).over(doc_window)
    return (
        paths.withColumn("covered", is_covered)
        .filter("covered IS NOT TRUE")
        .drop("covered")
    )


def verify_paths(texts: DataFrame, paths: DataFrame) -> DataFrame:
    """Return the paths whose words have the same SHA-256 digest as the words at their origin."""
    span_keys = ["doc_id", "start", "n_words"]
    origin_keys = ["origin_id", "origin_start", "n_words"]
    spans = paths.select(*span_keys).union(paths.select(*origin_keys)).distinct()
    # Salt the lookups, since one document can be the origin of any number of distinct spans.
    lookup_counts = spans.groupBy("doc_id").agg(
        F.ceil(F.count("*") / SPANS_PER_LOOKUP).alias("lookups")
    )
    salted_spans = join_skewed(spans, lookup_counts, "doc_id").withColumn(
        "lookup", F.pmod(F.xxhash64("start", "n_words"), "lookups")
    )
    digests = materialize(
        _look_up_spans(
            texts,
            _group_spans_by_document(salted_spans, "doc_id", "lookup"),
            lambda words: F.unhex(F.sha2(F.array_join(words, " "), 256)),
        )
    )
    with_digests = paths.join(digests, span_keys)
    verified = join_skewed(
        with_digests,
        digests.toDF(*origin_keys, "found"),
        [*origin_keys, "found"],
        "left_semi",
    )
    return verified.select(*span_keys, "origin_id", "origin_start")


def _merge_overlapping_paths(paths: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent paths into disjoint spans."""
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    end = F.col("start") + F.col("n_words")
    prev_max_end = F.max(end).over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        paths.withColumn(
            "opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True))
        )
        .withColumn("span", F.count_if("opens").over(doc_window))
        .groupBy("doc_id", "span")
        .agg(
            F.min("start").alias("start"),
            (F.max(end) - F.min("start")).alias("n_words"),
        )
    )


def _group_spans_by_document(spans: DataFrame, *keys: str) -> DataFrame:
    """Collect each group's spans into `starts` and `lengths` arrays, sorted by start."""
    grouped = spans.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("start", "n_words"))).alias("spans")
    )
    observation = Observation()
    estimated_bytes = F.expr(
        f"coalesce(sum({2 * ROW_BYTES} + 8 * size(starts)), 0) AS bytes"
    )
    span_arrays = grouped.selectExpr(
        "doc_id", "spans.start AS starts", "spans.n_words AS lengths"
    )
    materialized = materialize(span_arrays.observe(observation, estimated_bytes))
    return broadcast_if_small(materialized, observation.get["bytes"])


def _look_up_spans(
    texts: DataFrame, spans: DataFrame, value: Callable[[Column], Column]
) -> DataFrame:
    """Return each span's `doc_id`, `start` and `n_words`, with `value(words)` as `found`."""

    def evaluate_spans(words: Column) -> Column:
        return F.zip_with(
            "starts",
            "lengths",
            lambda start, length: F.struct(
                start.alias("start"),
                length.alias("n_words"),
                let(F.slice(words, start + 1, length), value).alias("found"),
            ),
        )

    exploded_spans = F.inline(let(extract_words("text"), evaluate_spans))
    return texts.join(spans, "doc_id").select("doc_id", exploded_spans)


def _remove_spans(text: Column, starts: Column, lengths: Column) -> Column:
    """Remove the given word spans from `text`. The spans must be sorted and non-overlapping."""

    def join_remaining_words(words: Column) -> Column:
        kept_starts = F.concat(
            F.array(F.lit(0)), F.zip_with(starts, lengths, lambda a, b: a + b)
        )
        kept_ends = F.concat(starts, F.array(F.size(words)))
        kept_slices = F.zip_with(
            kept_starts,
            kept_ends,
            lambda start, end: F.slice(words, start + 1, end - start),
        )
        return F.array_join(F.flatten(kept_slices), "")

    return let(
        F.regexp_extract_all(null_to_empty(text), F.lit(r"\S+\s*"), 0),
        join_remaining_words,
    )
