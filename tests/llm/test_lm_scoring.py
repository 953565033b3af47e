"""Test that the language model is normalized and beats the unigram baseline on held-out text."""

import math
import zlib
from collections import Counter
from dataclasses import replace
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from freightmart.llm import jobs, lm_scoring, log_bilinear
from freightmart.llm.lm_scoring import score_documents
from freightmart.llm.log_bilinear import LogBilinear, TrainingConfig
from tests.llm import support
from tests.support import collect_sorted_rows

BASE_COLUMNS = (
    "doc_id",
    "held_out",
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
)
FAST_TRAINING = TrainingConfig(sweeps=1, steps=20)


def compute_reference_scores(rows: list[dict], is_held_out) -> list[tuple]:
    token_lists = [
        [*support.split_words(support.ascii_lower(row["text"])), None] for row in rows
    ]
    held_out_flags = [is_held_out(row["doc_id"]) for row in rows]
    counts = Counter(
        token
        for tokens, held_out in zip(token_lists, held_out_flags)
        if not held_out
        for token in tokens
    )
    total = sum(counts.values())
    smoothed_total = total + 0.1 * (len(counts) + 1)
    scored_rows = [
        (
            row["doc_id"],
            held_out,
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            pytest.approx(
                sum(
                    math.log10((counts[token] + 0.1) / smoothed_total)
                    for token in tokens
                )
            ),
        )
        for row, tokens, held_out in zip(rows, token_lists, held_out_flags)
    ]
    return sorted(
        scored_rows,
        key=lambda row: (row[0] is not None, row[0], row[2], row[-1].expected),
    )


def make_random_model() -> LogBilinear:
    rng = np.random.default_rng(0)
    model = LogBilinear.untrained(
        rng.dirichlet(np.ones(7)), 2, TrainingConfig(dimensions=3)
    )
    return replace(model, parameters=rng.normal(0, 0.7, len(model.parameters)))


def test_probabilities_sum_to_one_for_every_context():
    model = make_random_model()
    log_lifts = model.log_lift(np.arange(7**3)).reshape(-1, 7)
    assert np.exp(log_lifts) @ model.shares == pytest.approx(np.ones(49))
    assert log_lifts.std(axis=0).min() > 0.01


def test_nce_gradient_matches_finite_differences():
    model = make_random_model()
    rng = np.random.default_rng(1)
    contexts = np.array([0, 8, 9, 48])
    observed_counts = rng.integers(4, size=(4, 7))
    noise_counts = rng.multinomial(20, model.shares)

    def compute_nce_objective(delta: np.ndarray) -> float:
        perturbed_model = replace(model, parameters=model.parameters + delta)
        odds = np.exp(perturbed_model.scores(contexts)) / noise_counts.sum()
        noise_term = np.outer(observed_counts.sum(axis=1), noise_counts) * np.log(
            1 / (1 + odds)
        )
        return (observed_counts * np.log(odds / (1 + odds)) + noise_term).sum()

    deltas = 1e-6 * np.eye(len(model.parameters))
    numerical_gradient = [
        (compute_nce_objective(delta) - compute_nce_objective(-delta)) / 2e-6
        for delta in deltas
    ]
    assert model.gradient(contexts, observed_counts, noise_counts) == pytest.approx(
        numerical_gradient, abs=1e-5
    )


def test_sample_counts_match_reference_and_held_out_score_beats_baseline(
    spark, sample_data, monkeypatch
):
    monkeypatch.setattr(lm_scoring, "BROADCAST_TOKENS", 1000)
    corpus_dir = sample_data / "sf0.01"
    scored_df = jobs.score_likelihood(spark, str(corpus_dir))
    expected = compute_reference_scores(
        support.read_sample_rows(corpus_dir),
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0,
    )
    assert collect_sorted_rows(scored_df, *BASE_COLUMNS) == expected
    gain_per_token = F.expr("sum(score - base_score) / sum(n_tokens)")
    assert scored_df.filter("held_out").agg(gain_per_token).first()[0] > 0.1


def test_sharded_training_learns_word_order(spark, monkeypatch):
    monkeypatch.setattr(log_bilinear, "SHARD_NGRAMS", 50)
    rng = Random(3)
    word_classes = [support.random_words(rng, 4) for _ in range(3)]
    texts = [
        [rng.choice(word_classes[position % 3]) for position in range(60)]
        for _ in range(200)
    ]
    docs_df = support.documents(
        spark, [" ".join(words) for words in [texts[0][::-1], *texts]]
    )
    scored_df = score_documents(docs_df, F.col("doc_id") <= 2).filter("held_out")
    scores = collect_sorted_rows(scored_df, "doc_id", "base_score", "score")
    (_, reversed_baseline, reversed_score), (_, forward_baseline, forward_score) = (
        scores
    )
    assert reversed_baseline == pytest.approx(forward_baseline)
    assert reversed_score < reversed_baseline < forward_score < 60 * math.log10(1 / 4)
    assert forward_score > 1.15 * 60 * math.log10(1 / 4)


def test_counts_and_scores_all_edge_case_rows(spark):
    rows = support.make_edge_case_rows()
    docs_df = support.with_conflicting_columns(support.documents(spark, rows))
    scored_df = score_documents(
        docs_df, F.col("doc_id").isin(2, 5, 7), training=FAST_TRAINING
    )
    assert collect_sorted_rows(scored_df, *BASE_COLUMNS) == compute_reference_scores(
        rows, lambda n: n in (2, 5, 7)
    )
    assert all(
        -math.inf < score < 0 for (score,) in collect_sorted_rows(scored_df, "score")
    )


def test_scores_are_zero_without_training_data(spark):
    scored_df = score_documents(support.documents(spark, ["a b", None]), F.lit(True))
    assert collect_sorted_rows(scored_df) == [
        (1, True, 3, 0, 0, 0, 0, 1),
        (2, True, 1, 0, 0, 0, 0, 1),
    ]


def test_empty_corpus_returns_no_scores(spark, tmp_path):
    assert jobs.score_likelihood(spark, support.write_corpus(tmp_path, [])).count() == 0
