"""Quality rules match a plain Python reference and run in a single pass without UDFs."""

from collections import Counter
from random import Random

from freightmart.llm import jobs
from freightmart.llm.quality_rules import Rule, apply_rules
from tests.llm import support
from tests.support import get_executed_plan, collect_sorted_rows

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def compute_reference_counts(row: dict) -> tuple:
    text = row["text"] or ""
    words = support.split_words(text)
    lines = [line for line in text.split("\n") if support.split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        n + k for n, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    return (
        row["doc_id"],
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 20 or 100 * len(repeated) > 30 * len(words),
    )


def test_counts_match_python_reference(spark, sample_data, tmp_path):
    rng = Random(8)
    texts = [row["text"] for row in support.read_sample_rows(sample_data / "sf0.001")]
    texts += [
        "".join(rng.choices(["a ", "b ", "a\n", " \n", "#\r\n"], k=n))
        for n in range(150)
    ]
    phrase = support.random_text(rng, 9)
    texts += [
        f"{phrase} {support.random_text(rng, gap_words)} {phrase}"
        for gap_words in (41, 42)
    ]
    texts += [*support.EDGE_CASE_TEXTS, "again and " * 20_000]
    result_df = jobs.apply_quality_rules(spark, support.write_corpus(tmp_path, texts))

    expected = [
        compute_reference_counts(row) for row in support.read_sample_rows(tmp_path)
    ]
    assert (
        collect_sorted_rows(result_df, "doc_id", *COUNT_COLUMNS, "base_failed")
        == expected
    )
    assert result_df.filter("base_failed AND kept").isEmpty()
    plan = get_executed_plan(result_df)
    assert "Python" not in plan and "Exchange" not in plan


def test_each_rule_flags_violating_text(spark):
    rng = Random(1)
    # Synthetic low-quality texts, each designed to violate one rule.
    lines = [f"the {support.random_text(rng, 5)}" for _ in range(10)]
    cases = {
        "\n".join(lines): [],
        lines[0]: ["too_short"],
        " ".join(lines[:3] * 2): ["repetitive"],
        " ".join(lines) + "x" * 900: ["word_length"],
        "# ".join(lines): ["symbols"],
        " ".join(f"item{n}" for n in range(30)): ["stop_words"],
        "\nshare\n".join(lines): ["repeated_lines"],
        "\n".join(f"- {line}" for line in lines): ["bullet_lines"],
        "...\n".join(lines): ["ellipsis_lines"],
    }
    result_df = apply_rules(support.documents(spark, list(cases)))
    expected = [
        (n, violated, not violated)
        for n, violated in enumerate(cases.values(), start=1)
    ]
    assert collect_sorted_rows(result_df, "doc_id", "broken_rules", "kept") == expected


def test_filter_agrees_with_quality_labels(spark, sample_data):
    folder = sample_data / "sf0.01"
    labels = {
        row["doc_id"]: row["quality"]
        for row in support.read_sample_rows(folder, "labels")
    }
    rows = support.listed(
        jobs.apply_quality_rules(spark, str(folder)).filter("NOT base_failed")
    )
    confusion_matrix = Counter((labels.get(row["doc_id"]), row["kept"]) for row in rows)
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.2 * confusion_matrix[0, False]


def test_custom_thresholds_are_inclusive_and_all_edge_case_rows_are_evaluated(spark):
    rows = support.make_edge_case_rows()
    documents_df = support.with_conflicting_columns(support.documents(spark, rows))
    result_df = apply_rules(
        documents_df, [Rule("length", "n_words", least=40, most=41)]
    )
    assert result_df.count() == len(rows)
    assert collect_sorted_rows(result_df.filter("kept"), "doc_id") == [
        (None,),
        (100,),
        (100,),
        (101,),
        (101,),
    ]
    assert apply_rules(documents_df, []).filter("NOT kept").isEmpty()


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        jobs.apply_quality_rules(spark, support.write_corpus(tmp_path, [])).count() == 0
    )
