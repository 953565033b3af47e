"""Column expressions for text processing and word tokenization."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# In Java regex, \S matches any character except a space and U+0009 to U+000D.
WORD_PATTERN = r"\S+"


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def extract_words(text: Column | str) -> Column:
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    return F.size(extract_words(text)).cast("bigint")


def ascii_lower(text: Column | str) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def positions(count: Column) -> Column:
    """Return the array 1, 2, ..., `count`, or an empty array if `count` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(1), count)).otherwise(
        F.array().cast("array<int>")
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` once however often `body` references it.

    Spark would otherwise recompute an expression inside a lambda for every array element.
    """
    return F.transform(F.array(value), body)[0]
