"""Test language identification and the forward algorithm's sum over all segmentations."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest

from freightmart.llm import jobs
from freightmart.llm.languages import identify_languages, train_language_models
from freightmart.llm.segmentations import MIN_PROBABILITY, Lattice, Pieces
from tests.llm import support
from tests.support import collect_sorted_rows

PIECES = Pieces([" a", " ab", "ab", "ba", "aba", "bb", "é", "aé", "b a"])


def enumerate_segmentations(word_bytes: bytes) -> Iterator[list[int]]:
    if not word_bytes:
        yield []
    for piece_id, piece in enumerate(PIECES.spellings):
        if word_bytes.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(word_bytes[len(piece) :])
            )


def test_likelihoods_and_expected_counts_match_brute_force():
    words = ["ababab", "b", "abbaé", "", "漢a"]
    weights = np.array([3, 1, 2, 5, 1])
    probabilities = np.random.default_rng(0).dirichlet(np.ones(len(PIECES)))
    likelihoods, counts = [], np.zeros(len(PIECES))
    for word, weight in zip(words, weights):
        paths = [
            (path, probabilities[path].prod())
            for path in enumerate_segmentations(f" {word}".encode())
        ]
        likelihoods.append(sum(path_prob for _, path_prob in paths))
        for path, path_prob in paths:
            np.add.at(counts, path, weight * path_prob / likelihoods[-1])

    lattice = Lattice(pa.array(words), PIECES)
    assert lattice.log_likelihoods(probabilities) == pytest.approx(np.log(likelihoods))
    assert lattice.expected_counts(probabilities, weights) == pytest.approx(counts)


def test_long_word_of_rare_pieces_is_scored_without_truncation_or_underflow():
    min_probabilities = np.full(len(PIECES), MIN_PROBABILITY)
    (log_likelihood,) = Lattice(pa.array(["z" * 99_999]), PIECES).log_likelihoods(
        min_probabilities
    )
    assert log_likelihood == pytest.approx(100_000 * math.log(MIN_PROBABILITY))


def test_identifies_language_of_held_out_documents(spark, sample_data):
    corpus_dir = sample_data / "sf0.01"
    true_langs = {
        row["doc_id"]: row["lang"] for row in support.read_sample_rows(corpus_dir)
    }
    predictions = support.listed(jobs.identify_languages(spark, str(corpus_dir)))
    is_correct = [
        row["lang_pred"] == true_langs[row["doc_id"]]
        for row in predictions
        if row["held_out"]
    ]
    assert len(predictions) == len(true_langs) and len(is_correct) > len(true_langs) / 5
    assert sum(is_correct) / len(is_correct) > 0.97


def test_scores_full_text_and_marks_texts_without_letters_undetermined(spark):
    examples = [{"lang": "aa", "text": "aaa aa a"}, {"lang": "bb", "text": "bbb bb b"}]
    examples += [{"lang": None, "text": "ccc"}, {"lang": "digits", "text": "123"}]
    models = train_language_models(support.documents(spark, examples), PIECES)
    texts = [
        "AAA!",
        "aa " * 3000 + "bb " * 9000,
        None,
        "",
        "12 !? \u0301",
        "\U0001f600",
    ]
    predictions_df = identify_languages(support.documents(spark, texts), models)
    assert models.languages == ["aa", "bb"]
    assert [row[1:] for row in collect_sorted_rows(predictions_df)] == [
        ("aa", pytest.approx(1)),
        ("bb", pytest.approx(1)),
        *[("und", 0)] * 4,
    ]


def test_edge_case_rows_tie_between_identically_trained_languages(spark):
    rows = [
        row | {"lang": lang}
        for row in support.make_edge_case_rows()
        for lang in ("y", "x", None)
    ]
    docs_df = support.with_conflicting_columns(support.documents(spark, rows))
    models = train_language_models(docs_df, PIECES, iterations=1)
    assert models.probabilities[0] == pytest.approx(models.probabilities[1])
    models.probabilities[1] = models.probabilities[0]
    predictions = collect_sorted_rows(
        identify_languages(docs_df, models), "lang_pred", "score"
    )
    assert predictions == [("und", 0)] * 15 + [("x", 0.5)] * (len(rows) - 15)


@pytest.mark.parametrize("rows", [[], [{"lang": None, "text": "words"}]])
def test_language_is_undetermined_without_training_data(spark, tmp_path, rows):
    predictions_df = jobs.identify_languages(
        spark, support.write_corpus(tmp_path, rows)
    )
    assert collect_sorted_rows(predictions_df, "lang_pred", "score") == [
        ("und", 0)
    ] * len(rows)
