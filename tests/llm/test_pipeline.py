"""Test that each pipeline stage processes the full output of the previous stage."""

from collections import Counter
from hashlib import sha256

import pytest

import corpus_pipeline
from freightmart.llm.corpus import read_table
from freightmart.sources.scratch import materialize
from tests.llm import support
from tests.llm.test_near_duplicates import cluster_by_brute_force
from tests.llm.test_packing import encode_texts
from tests.llm.test_substrings import find_duplicate_spans_by_brute_force


@pytest.fixture(scope="module")
def results(spark, sample_data) -> dict[str, list[dict]]:
    """Return the raw sample rows and the output of each stage, keyed by stage name."""
    corpus_dir = str(sample_data / "sf0.001")
    df = read_table(spark, corpus_dir, "documents")
    stage_outputs = {"raw": support.listed(df)}
    for name, stage in corpus_pipeline.STAGES:
        df = materialize(stage(spark, df, corpus_dir))
        stage_outputs[name] = support.listed(df)
    return stage_outputs


def test_classifier_drops_low_quality_and_keeps_high_quality_documents(
    results, sample_data
):
    assert all(row in results["raw"] for row in results["quality_classifier"])
    kept_ids = {row["doc_id"] for row in results["quality_classifier"]}
    labels = support.read_sample_rows(sample_data / "sf0.001", "labels")
    assert sum(
        (row["doc_id"] in kept_ids) != row["quality"] for row in labels
    ) <= 0.03 * len(labels)


def test_keeps_one_document_per_near_duplicate_group(results):
    input_rows = results["quality_classifier"]
    expected = [
        doc_id
        for doc_id, *_, is_kept in cluster_by_brute_force(input_rows, 5, "0.8")
        if is_kept
    ]
    assert sorted(row["doc_id"] for row in results["near_duplicates"]) == expected
    assert len(expected) < len(input_rows)


def test_removes_duplicate_substrings(results):
    expected = find_duplicate_spans_by_brute_force(results["near_duplicates"], 20)
    assert any(n_removed for _, _, n_removed, _ in expected)
    assert {
        row["doc_id"]: sha256(
            " ".join(support.split_words(row["text"])).encode()
        ).hexdigest()
        for row in results["substring_dedup"]
    } == {
        doc_id: digest
        for doc_id, n_words, n_removed, digest in expected
        if n_removed < n_words
    }
    assert all(row["n_chars"] == len(row["text"]) for row in results["substring_dedup"])


def test_mixing_upsamples_whole_documents_to_target_size(results):
    before = results["substring_dedup"]
    after = results["mixing"]
    words_before, words_after = (
        sum(len(support.split_words(row["text"])) for row in rows)
        for rows in (before, after)
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.05)
    assert all(row in before for row in after)
    assert max(Counter(row["doc_id"] for row in after).values()) == 2


def test_packs_every_token_from_mixing_stage(results):
    expected_counts = Counter()
    packed_counts = Counter()
    for row, ids in zip(
        results["mixing"], encode_texts([row["text"] for row in results["mixing"]])
    ):
        expected_counts[row["doc_id"]] += len(ids) + 1
    for piece in results["packing"]:
        packed_counts[piece["doc_id"]] += len(piece["ids"]) // 4
    assert packed_counts == expected_counts


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_case_rows(spark, tmp_path, name):
    docs_df = support.with_conflicting_columns(
        support.documents(spark, support.make_edge_case_rows())
    )
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, docs_df, support.write_corpus(tmp_path, [])
    )
    assert name == "packing" or result_df.dtypes == docs_df.dtypes
    assert {4, 12, 100, 101} <= {row["doc_id"] for row in support.listed(result_df)}


def test_empty_corpus_passes_through_all_stages(spark, tmp_path):
    assert corpus_pipeline.run(spark, support.write_corpus(tmp_path, [])).count() == 0
