"""Test near-duplicate grouping against a brute-force all-pairs comparison."""

from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest

from freightmart import cli
from freightmart.llm import batches, corpus, jobs, near_duplicates
from freightmart.llm.minhash import MinHash
from freightmart.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm import support
from tests.support import collect_sorted_rows


def cluster_by_brute_force(
    rows: list[dict], shingle_size: int, threshold: str
) -> list[tuple]:
    shingles = {}
    for row in rows:
        words = support.split_words(support.ascii_lower(row["text"]))
        starts = range(max(len(words) - shingle_size + 1, 1)) if words else ()
        shingles[row["doc_id"]] = {
            hash(tuple(words[start : start + shingle_size])) for start in starts
        }
    roots = {doc_id: doc_id for doc_id in shingles}
    for (left_id, left_set), (right_id, right_set) in combinations(shingles.items(), 2):
        overlap = len(left_set & right_set)
        if overlap and overlap >= Fraction(threshold) * (
            len(left_set) + len(right_set) - overlap
        ):
            min_root, max_root = sorted((roots[left_id], roots[right_id]))
            roots = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in roots.items()
            }
    return sorted(
        (doc_id, len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    )


def apply_random_edits(rng: Random, words: list[str], n_edits: int) -> list[str]:
    words = list(words)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = support.random_text(rng, 1)
    return words


def make_near_duplicate_corpus() -> list[dict]:
    """Build copies above and below the threshold, a transitive chain, and texts sharing only boilerplate."""
    rng = Random(11)
    original, chain_words, boilerplate = (
        support.random_words(rng, size) for size in (150, 90, 60)
    )
    texts = [original] * 30 + [
        apply_random_edits(rng, original, rng.randint(1, 7)) for _ in range(150)
    ]
    for _ in range(25):
        chain_words = apply_random_edits(rng, chain_words, 1)
        texts.append(chain_words)
    texts += [boilerplate + support.random_words(rng, 2 + n % 19) for n in range(60)]
    rng.shuffle(texts)
    return support.make_document_table([" ".join(words) for words in texts]).to_pylist()


@pytest.mark.parametrize(
    ("width", "threshold", "is_large"), [(3, "0.85", False), (5, "0.8", True)]
)
def test_groups_match_brute_force(spark, monkeypatch, width, threshold, is_large):
    if is_large:
        monkeypatch.setattr(near_duplicates, "TILE_DOCUMENTS", 7)
        monkeypatch.setattr(corpus, "MAX_BROADCAST_BYTES", -1)
        monkeypatch.setattr(batches, "SLICE_BYTES", 5_000)
    rows = make_near_duplicate_corpus()
    groups_df = find_near_duplicate_groups(
        support.documents(spark, rows), MinHash(width, float(threshold))
    )
    expected = cluster_by_brute_force(rows, width, threshold)
    assert 20 < sum(is_kept for *_, is_kept in expected) < 200
    assert collect_sorted_rows(groups_df) == expected


def test_sample_groups_match_brute_force(spark, sample_data):
    corpus_dir = sample_data / "sf0.001"
    expected = cluster_by_brute_force(support.read_sample_rows(corpus_dir), 3, "0.85")
    assert (
        collect_sorted_rows(jobs.find_near_duplicates(spark, str(corpus_dir)))
        == expected
    )


def test_similarity_threshold_is_inclusive(spark):
    words_a, words_b = ([f"{letter}{n}" for n in range(100)] for letter in "ab")
    texts = [
        " ".join(words) for words in (words_a, words_a[:85], words_b, words_b[:84])
    ]
    groups_df = find_near_duplicate_groups(
        support.documents(spark, texts), MinHash(1, 0.85)
    )
    assert collect_sorted_rows(groups_df, "doc_id", "component_id") == [
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 4),
    ]


@pytest.mark.parametrize("similarity", [0.8, 0.9, 0.98])
def test_odd_sketches_estimate_high_similarity_without_false_negatives(similarity):
    minhash = MinHash()
    n_exclusive = round(500 * (1 - similarity))
    unions = np.random.default_rng(1).integers(2**64, size=(500, 1000), dtype=np.uint64)
    (left_bands, left_sketches), (right_bands, right_sketches) = (
        minhash.fold(minhash.sample(list(sets)))
        for sets in (unions[:, n_exclusive:], unions[:, :-n_exclusive])
    )
    assert (left_bands == right_bands).any(axis=1).all()
    assert minhash.look_alike(left_sketches, right_sketches).all()
    estimates = minhash.estimated_similarity(left_sketches, right_sketches)
    assert estimates.mean() == pytest.approx(similarity, abs=0.005)
    assert estimates.std() < 0.07 * (1 - similarity) ** 0.5
    assert not minhash.look_alike(left_sketches[0], right_sketches[1:]).any()


def test_preserves_columns_and_drops_only_duplicates_from_edge_case_rows(spark):
    rows = support.make_edge_case_rows()
    docs_df = support.with_conflicting_columns(support.documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    ids = [doc_id for (doc_id,) in collect_sorted_rows(deduplicated_df, "doc_id")]
    assert ids == [None, None, -(2**63), 1, 2, 3, 4, *range(6, 13), 100, 101, 2**63 - 1]


def test_empty_corpus_returns_no_groups(spark, tmp_path):
    assert (
        jobs.find_near_duplicates(spark, support.write_corpus(tmp_path, [])).count()
        == 0
    )


def test_cli_accepts_shingle_size_and_threshold(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    input_dir = support.write_corpus(tmp_path, ["a b c d", "d c b e"])
    output_dir = str(tmp_path / "out")
    options = ["--shingle-words", "1", "--threshold", "0.6", "--output", output_dir]
    cli.main(["find_near_duplicates", input_dir, *options], cli.collect_jobs(jobs))
    assert collect_sorted_rows(spark.read.parquet(output_dir), "doc_id", "kept") == [
        (1, True),
        (2, False),
    ]
