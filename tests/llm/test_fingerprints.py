"""Test that bottom-k sketches merge exactly and approximate the metrics of the full sets."""

from random import Random
from statistics import mean

import pytest
from pyspark.sql import functions as F

from freightmart.llm import jobs
from freightmart.llm.fingerprints import (
    BottomK,
    fingerprint_documents,
    fingerprint_groups,
)
from tests.llm import support
from tests.support import get_executed_plan, collect_sorted_rows

SKETCH_METHOD = BottomK()


def compute_estimates(spark, pairs: list[tuple[str | None, str | None]]) -> list[tuple]:
    pairs_df = spark.createDataFrame(pairs, "a string, b string")
    sketches_df = pairs_df.select(
        SKETCH_METHOD.sketch("a").alias("a"), SKETCH_METHOD.sketch("b").alias("b")
    )
    left, right = F.col("a"), F.col("b")
    metrics = SKETCH_METHOD.resemblance(left, right), SKETCH_METHOD.containment(
        left, right
    )
    return [
        tuple(row)
        for row in sketches_df.select(
            *metrics, SKETCH_METHOD.distinct_count(left)
        ).collect()
    ]


def test_small_sets_are_compared_exactly(spark):
    assert compute_estimates(
        spark,
        [
            ("a b c d e f", "a b c d e f g h"),
            ("a b c d e f g h", " a  b\nc d e f"),
            ("a a a a a a a a", "a a a a a"),
            ("a b", "a b c"),
            (None, ""),
            ("", "a"),
        ],
    ) == [(0.5, 1, 2), (0.5, 0.5, 4), (1, 1, 1), (0, 0, 1), (1, 1, 0), (0, 1, 0)]


def test_large_sets_are_estimated_without_bias(spark):
    rng = Random(2)
    texts = [support.random_words(rng, 1504) for _ in range(100)]
    estimates = compute_estimates(
        spark, [(" ".join(words[:1004]), " ".join(words[250:])) for words in texts]
    )
    for values, expected in zip(zip(*estimates), (750 / 1500, 750 / 1000, 1000)):
        assert mean(values) == pytest.approx(expected, rel=0.04)
        assert all(value == pytest.approx(expected, rel=0.5) for value in values)


def test_sketch_contains_smallest_hashes_regardless_of_chunk_size(spark):
    words = support.random_words(Random(4), 700)
    shingles_df = spark.createDataFrame(
        [(words[n : n + 5],) for n in range(696)], "s array<string>"
    )
    smallest_hashes = [
        value
        for (value,) in collect_sorted_rows(shingles_df.select(F.xxhash64("s")))[:64]
    ]
    text = F.lit(" ".join(words))
    sketches = (
        BottomK(part_shingles=chunk_size).sketch(text)
        for chunk_size in (1, 50, 696, 4096)
    )
    assert list(spark.range(1).select(*sketches).first()) == [smallest_hashes] * 4


def test_merged_group_sketch_matches_full_text_sketch(spark):
    words = support.random_words(Random(6), 904)
    chunks = [
        {"source": None, "text": " ".join(words[n : n + 104])}
        for n in range(0, 900, 100)
    ]
    docs_df = support.documents(
        spark, [*chunks, *chunks, {"source": "blank", "text": None}]
    )
    full_sketch = (
        spark.range(1).select(SKETCH_METHOD.sketch(F.lit(" ".join(words)))).first()[0]
    )
    merged_df = fingerprint_groups(support.with_conflicting_columns(docs_df), "source")
    assert collect_sorted_rows(merged_df, "source", "sketch") == [
        (None, full_sketch),
        ("blank", []),
    ]
    assert "WindowGroupLimit" in get_executed_plan(merged_df)


def test_sketches_edge_case_rows_without_python_udfs(spark):
    rows = support.make_edge_case_rows()
    sketches_df = fingerprint_documents(
        support.with_conflicting_columns(support.documents(spark, rows))
    )
    actual = collect_sorted_rows(sketches_df)
    assert len(actual) == len(rows)
    assert [sketch for doc_id, sketch, _ in actual if doc_id in (1, 2, 3)] == [
        [],
        [],
        [],
    ]
    assert len({tuple(sketch) for doc_id, sketch, _ in actual if doc_id == 100}) == 1
    assert [n for doc_id, _, n in actual if doc_id == 12] == [
        pytest.approx(30_000, rel=0.4)
    ]
    assert "Python" not in get_executed_plan(sketches_df)


def test_empty_corpus_returns_no_fingerprints(spark, tmp_path):
    assert (
        jobs.fingerprint_documents(spark, support.write_corpus(tmp_path, [])).count()
        == 0
    )
