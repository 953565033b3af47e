"""Test that the data mix meets its per-source targets overall and throughout the schedule."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from freightmart.llm import jobs, mixing, recipe
from freightmart.llm.mixing import (
    apply_mix,
    plan_mix,
    weights_by_name,
    round_robin_weights,
)
from tests.llm import support
from tests.support import get_executed_plan, collect_sorted_rows


def compute_reference_targets(
    sizes: dict, weights: dict, total: float, epochs: int
) -> dict:
    """Allocate `total` by weight, repeatedly capping sources at `epochs` and redistributing the excess."""
    targets, uncapped = {}, dict(weights)
    while uncapped:
        words_per_weight = (total - sum(targets.values())) / sum(uncapped.values())
        over_cap = [
            name
            for name in uncapped
            if words_per_weight * uncapped[name] > epochs * sizes[name]
        ]
        if not over_cap:
            return targets | {
                name: words_per_weight * weight for name, weight in uncapped.items()
            }
        for name in over_cap:
            targets[name] = epochs * sizes[name]
            del uncapped[name]
    return targets


def make_corpus(docs_per_source: dict[str | None, int]) -> list[dict]:
    rng = Random(5)
    return [
        {"source": source, "text": support.random_text(rng, rng.randint(1, 60))}
        for source, count in docs_per_source.items()
        for _ in range(count)
    ]


def test_van_der_corput_matches_known_sequence(spark):
    points_df = spark.range(8).select(mixing.van_der_corput(F.col("id"), 3))
    assert [point for (point,) in points_df.collect()] == [0, 4, 2, 6, 1, 5, 3, 7]


def test_each_source_meets_target_within_two_epochs(spark):
    rows = make_corpus(
        {"hot": 300, "B": 40, "a": 3, "é": 90, "\U0001f600": 70, "\uff5e": 50, None: 20}
    )
    rows += [{"source": "blank", "text": ""}, *support.make_edge_case_rows()]
    mix = recipe.plan_training_mix(
        support.with_conflicting_columns(support.documents(spark, rows))
    )
    result = support.listed(mix.documents)

    sizes = Counter()
    for row in rows:
        sizes[row["source"]] += len(support.split_words(row["text"]))
    names = [*sorted(name for name in sizes if name is not None), None]
    weights = {name: (3, 1, 2)[index % 3] for index, name in enumerate(names)}
    targets = compute_reference_targets(
        sizes, weights, 1.5 * sum(sizes.values()), epochs=2
    )
    assert len(result) == len(rows)
    sampled_words = Counter()
    for row in result:
        assert row["source_size"] == sizes[row["source"]]
        assert row["target"] == pytest.approx(targets[row["source"]])
        assert 0 <= row["taken"] <= 2 * row["size"]
        sampled_words[row["source"]] += row["taken"]
    assert all(abs(sampled_words[name] - targets[name]) <= 0.5 for name in names)
    assert "Python" not in get_executed_plan(mix.documents)


def test_schedule_uses_equal_blocks_and_every_prefix_matches_weights(spark):
    docs_df = support.documents(
        spark, make_corpus({"a": 200, "b": 200, "c": 200, "unwanted": 10})
    )
    weights = {"a": 0.5, "b": 0.3, "c": 0.2}
    spans_df = plan_mix(docs_df, weights_by_name(weights), block_words=16).spans
    slots = collect_sorted_rows(spans_df.groupBy("slot", "source").sum("n_words"))

    assert len({slot for slot, _, _ in slots}) == len(slots)
    assert sum(n_words != 16 for _, _, n_words in slots) <= len(weights)
    running_counts = Counter()
    for n_blocks, (_, source, _) in enumerate(slots, start=1):
        running_counts[source] += 1
        assert all(
            abs(running_counts[name] - n_blocks * weight) < 6
            for name, weight in weights.items()
        )
    assert set(running_counts) == set(weights)


def test_plan_depends_on_seed_but_not_row_order(spark):
    rows = support.make_document_table(make_corpus({"a": 60, "b": 60})).to_pylist()

    def collect_spans(input_rows: list[dict], seed: int) -> list[tuple]:
        docs_df = support.documents(spark, input_rows)
        return collect_sorted_rows(
            plan_mix(
                docs_df, round_robin_weights([1]), 0.5, block_words=50, seed=seed
            ).spans
        )

    assert (
        collect_spans(rows, 0) == collect_spans(rows[::-1], 0) != collect_spans(rows, 1)
    )


def test_mixed_documents_are_intact_and_interleaved(spark):
    docs_df = support.with_conflicting_columns(
        support.documents(spark, make_corpus({"a": 50, None: 150}))
    )
    mix = plan_mix(docs_df, round_robin_weights([3, 1]), block_words=64)
    mixed_rows = apply_mix(docs_df, mix).collect()

    assert set(mixed_rows) <= set(docs_df.collect())
    copy_counts = Counter((row.source, row.doc_id) for row in mixed_rows)
    assert {(source, count) for (source, _), count in copy_counts.items()} == {
        ("a", 2),
        (None, 1),
    }
    assert (
        {row.source for row in mixed_rows[:10]}
        == {row.source for row in mixed_rows[-10:]}
        == {"a", None}
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_corpus_without_words_produces_empty_mix(spark, tmp_path, texts):
    result_df = jobs.mix_sources(spark, support.write_corpus(tmp_path, texts))
    assert collect_sorted_rows(result_df, "size", "target", "taken") == [
        (0, 0, 0)
    ] * len(texts)
