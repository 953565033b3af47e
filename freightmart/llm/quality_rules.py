"""Evaluate document quality with threshold rules, compiled into a single projection without UDFs.

The metrics are similar to those in Rae et al., "Scaling Language Models" (2021).
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightmart.llm.text import (
    WORD_PATTERN,
    let,
    null_to_empty,
    positions,
    extract_words,
)

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 8
# The most common function words of each language.
STOP_WORDS = {
    "de": "als auch auf das dem den der des die ein eine für im in ist mit nicht sich und von zu",
    "en": "a and are as at be by for from have in is it of on that the this to was with",
    "es": "a al con de del el en es la las lo los no para por que se su un una y",
    "fr": "à au ce dans de des du en est et il la le les par pas pour que qui sur un une",
}
ALL_STOP_WORDS = sorted(
    {word for words in STOP_WORDS.values() for word in words.split()}
)


@dataclass(frozen=True)
class Rule:
    """Requires `count`, or its ratio to `per`, to be between `least` and `most` inclusive.

    A ratio with a zero denominator never violates the rule.
    """

    name: str
    count: str
    per: str | None = None
    least: float | None = None
    most: float | None = None

    def broken(self, counts: Column) -> Column:
        value = F.try_divide(
            counts[self.count], counts[self.per] if self.per else F.lit(1)
        )
        return F.coalesce(
            (value < F.lit(self.least)) | (value > F.lit(self.most)), F.lit(False)
        )


TOO_SHORT = Rule("too_short", "n_words", least=20)
REPETITIVE = Rule("repetitive", "n_repeat_words", per="n_words", most=0.3)
RULES = (
    TOO_SHORT,
    REPETITIVE,
    Rule("word_length", "word_chars", per="n_words", least=3, most=12),
    Rule("symbols", "n_symbols", per="n_words", most=0.1),
    Rule("stop_words", "n_stop_words", per="n_words", least=0.02),
    Rule("repeated_lines", "n_dup_lines", per="n_lines", most=0.3),
    Rule("bullet_lines", "n_bullet_lines", per="n_lines", most=0.9),
    Rule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", most=0.3),
)


def apply_rules(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Sequence[str] = ALL_STOP_WORDS,
) -> DataFrame:
    """Return each `doc_id` with its `text_counts` fields, `broken_rules` and `kept` flag.

    Every row is evaluated independently on its full text, including duplicates and null ids. Null
    or empty text has counts of 0, and thresholds are inclusive. Empty input returns no rows.
    """

    def evaluate_rules(counts: Column) -> Column:
        rule_names = F.array(
            *(F.when(rule.broken(counts), rule.name) for rule in rules)
        )
        violations = F.array_compact(rule_names.cast("array<string>"))
        return counts.withField("broken_rules", violations).withField(
            "kept", F.size(violations) == 0
        )

    # Use a single-row generator so downstream filters and projections don't recompute the counts.
    result = F.transform(F.array(text_counts("text", stop_words)), evaluate_rules)
    return documents.select("doc_id", F.inline(result))


def text_counts(
    text: Column | str, stop_words: Sequence[str] = ALL_STOP_WORDS
) -> Column:
    """Return a struct of the counts that rules can reference. Lines with no words are ignored.

    `n_dup_lines` counts lines equal to an earlier line. `n_repeat_words` counts words covered by
    an 8-gram that occurs more than once in the text, including its first occurrence.
    """
    text = null_to_empty(text)

    def build_counts(words: Column, lines: Column) -> Column:
        def count_matching_lines(pattern: str) -> Column:
            return F.size(F.filter(lines, lambda line: line.rlike(pattern)))

        stop_word_forms = {
            form for word in stop_words for form in (word, word.capitalize())
        }
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_stop_words": F.size(
                F.filter(words, lambda word: word.isin(sorted(stop_word_forms)))
            ),
            "n_lines": F.size(lines),
            "n_bullet_lines": count_matching_lines(r"^\s*[-*•‣◦]\s"),
            "n_ellipsis_lines": count_matching_lines(r"(\.\.\.|…)\s*$"),
        }
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    lines_with_words = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        extract_words(text),
        lambda words: let(lines_with_words, lambda lines: build_counts(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words in duplicate n-grams by sorting. A hash check lets most texts skip the sort."""
    starts = positions(F.size(words) - REPEAT_WINDOW + 1)

    def ngram_at(start: Column) -> Column:
        return F.slice(words, start, REPEAT_WINDOW)

    def build_ngram_entry(start: Column) -> Column:
        return F.struct(
            F.array_join(ngram_at(start), " ").alias("text"), start.alias("start")
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            prev_text, next_text = (
                F.get(sorted_ngrams, index + offset)["text"] for offset in (-1, 1)
            )
            return entry["text"].eqNullSafe(prev_text) | entry["text"].eqNullSafe(
                next_text
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(duplicate_starts: Column) -> Column:
        new_word_counts = F.transform(
            duplicate_starts,
            lambda start, index: F.least(
                start - F.get(duplicate_starts, index - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(new_word_counts, F.lit(0), lambda acc, x: acc + x)

    all_distinct = let(
        F.transform(starts, lambda start: F.xxhash64(ngram_at(start))),
        lambda hashes: F.size(F.array_distinct(hashes)) == F.size(hashes),
    )
    repeat_count = let(
        let(
            F.sort_array(F.transform(starts, build_ngram_entry)), find_duplicate_starts
        ),
        count_covered_words,
    )
    return F.when(all_distinct, 0).otherwise(repeat_count)
