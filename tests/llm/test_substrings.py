"""Substring deduplication exactly matches a brute-force sliding-window reference."""

from hashlib import sha256
from random import Random

import pytest

from freightmart.llm import batches, corpus, jobs, substrings
from freightmart.llm.substrings import remove_repeats, find_repeated_paths
from freightmart.sources.literals import create_literal_df
from tests.llm import support
from tests.support import collect_sorted_rows

PATH_COLUMNS = ("doc_id", "start", "n_words", "origin_id", "origin_start")


def find_duplicate_spans_by_brute_force(rows: list[dict], width: int) -> list[tuple]:
    seen, results = set(), []
    for row in sorted(rows, key=lambda row: row["doc_id"]):
        words, removed = support.split_words(row["text"]), set()
        for start in range(len(words) - width + 1):
            window = tuple(words[start : start + width])
            if window in seen:
                removed.update(range(start, start + width))
            seen.add(window)
        deduped = " ".join(
            word for index, word in enumerate(words) if index not in removed
        )
        results.append(
            (
                row["doc_id"],
                len(words),
                len(removed),
                sha256(deduped.encode()).hexdigest(),
            )
        )
    return results


def make_overlapping_texts() -> list[str | None]:
    """Build overlapping excerpts, cyclic texts and highly branching texts of two distinct words."""
    rng = Random(13)
    passages = [support.random_words(rng, 80) for _ in range(4)]

    def sample_excerpt() -> list[str]:
        start = rng.randrange(50)
        suffix = support.random_words(rng, rng.choice([0, 1, 25]))
        return rng.choice(passages)[start : start + rng.randint(15, 45)] + suffix

    texts = [sample_excerpt() + sample_excerpt() + sample_excerpt() for _ in range(60)]
    texts += [rng.choices("aab", k=rng.randint(0, 400)) for _ in range(30)]
    texts += [["loop"] * 70, ["Loop"] * 20, ["to", "and", "fro"] * 30, *texts[:5]]
    rng.shuffle(texts)
    return [" ".join(words) for words in texts] + support.EDGE_CASE_TEXTS


@pytest.mark.parametrize(("width", "is_large"), [(20, False), (9, True), (1, False)])
def test_overlapping_text_dedup_matches_brute_force(
    spark, tmp_path, monkeypatch, width, is_large
):
    if is_large:
        monkeypatch.setattr(substrings, "SPANS_PER_LOOKUP", 3)
        monkeypatch.setattr(corpus, "MAX_BROADCAST_BYTES", -1)
        monkeypatch.setattr(batches, "SLICE_BYTES", 30)
    folder = support.write_corpus(tmp_path, make_overlapping_texts())
    expected = find_duplicate_spans_by_brute_force(
        support.read_sample_rows(tmp_path), width
    )
    assert (
        collect_sorted_rows(jobs.remove_repeated_passages(spark, folder, width))
        == expected
    )


def test_sample_data_dedup_matches_brute_force(spark, sample_data):
    folder = sample_data / "sf0.01"
    expected = find_duplicate_spans_by_brute_force(support.read_sample_rows(folder), 20)
    assert (
        collect_sorted_rows(jobs.remove_repeated_passages(spark, str(folder)))
        == expected
    )


def test_long_repeat_is_single_path_and_branch_starts_new_path(spark):
    rng = Random(2)
    shared, left, right, prefix = (
        support.random_words(rng, size) for size in (500, 30, 30, 7)
    )
    texts = [shared + left, shared + right, prefix + shared + right]
    paths_df = find_repeated_paths(
        support.documents(spark, [" ".join(words) for words in texts])
    )
    full_path, before_fork, after_fork = collect_sorted_rows(paths_df, *PATH_COLUMNS)
    # The third document switches origin at the start of the segment where the graph branches.
    fork = after_fork[-1]
    assert 466 < fork <= 481
    assert full_path == (2, 0, 500, 1, 0)
    assert (before_fork, after_fork) == (
        (3, 7, fork + 19, 1, 0),
        (3, 7 + fork, 530 - fork, 2, fork),
    )


@pytest.mark.parametrize("period", [1, 2, 7, 45])
def test_segment_count_does_not_grow_with_cycle_repetitions(spark, period):
    cycle = support.random_words(Random(period), period)
    documents_df = support.documents(
        spark, [" ".join(cycle * repeats) for repeats in (60, 3000)]
    )
    segments_df = substrings._split_into_segments(
        documents_df.select("doc_id", "text"), 20
    )
    (_, short_count), (_, long_count) = collect_sorted_rows(
        segments_df.groupBy("doc_id").count()
    )
    assert short_count == long_count < 20


def test_rejects_path_whose_words_differ_from_origin(spark):
    documents_df = support.documents(spark, ["a b c d", "a b c x"]).select(
        "doc_id", "text"
    )
    schema = "doc_id bigint, start int, n_words int, origin_id bigint, origin_start int"
    candidates_df = create_literal_df(spark, [(2, 0, 3, 1, 0), (2, 1, 3, 1, 1)], schema)
    assert collect_sorted_rows(
        substrings.verify_paths(documents_df, candidates_df), *PATH_COLUMNS
    ) == [(2, 0, 3, 1, 0)]


def test_edge_case_rows_are_unchanged_and_dedup_preserves_line_breaks(spark):
    rows = support.make_edge_case_rows()
    passage = rows[12]["text"]
    rows.append({"doc_id": 200, "text": f"First line.\n\n{passage}\nLast\tline.\n"})
    documents_df = support.with_conflicting_columns(support.documents(spark, rows))
    cleaned = support.listed(remove_repeats(documents_df))

    assert len(cleaned) == len(rows) - 2
    assert all(list(row["document"]) == documents_df.columns for row in cleaned)
    changed = [row for row in cleaned if row["kept_text"] != row["document"]["text"]]
    assert [
        (row["n_words"], row["n_removed"], row["kept_text"]) for row in changed
    ] == [(44, 40, "First line.\n\nLast\tline.\n")]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        jobs.remove_repeated_passages(spark, support.write_corpus(tmp_path, [])).count()
        == 0
    )
