"""Tests for exact rounding, date arithmetic and CSV field parsing. Invalid fields are synthetic."""

from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext
from random import Random

import pytest
from pyspark.sql import functions as F

from freightmart.functions import dates
from freightmart.functions.arithmetic import mean, percentage, ratio
from freightmart.functions.csv_fields import parse_field, split_fields
from freightmart.sources.literals import create_literal_df
from tests.support import collect_sorted_rows, collect_formatted_rows


def evaluate_expression(spark, expression: str, texts: list[str]) -> list:
    df = create_literal_df(spark, enumerate(texts), "n int, text string")
    return [
        value
        for _, value in collect_sorted_rows(
            df.selectExpr("n", f"{expression} AS value")
        )
    ]


@pytest.mark.parametrize("places", [1, 2])
def test_ratio_is_rounded_once_from_the_exact_quotient(spark, places):
    rng = Random(places)
    pairs = [
        (rng.randint(-2000, 2000), rng.choice([-40, 3, 8, 80, 200])) for _ in range(500)
    ]
    # Add quotients at and just either side of a rounding tie to catch double rounding.
    pairs += [
        (sign * (5 * 10**exponent + offset), 10**18)
        for sign in (1, -1)
        for exponent in (15, 16)
        for offset in (-1, 0, 1)
    ]
    df = create_literal_df(spark, pairs, "n bigint, d bigint")
    with localcontext(prec=60):
        expected = [
            (n, d, (Decimal(n) / d).quantize(Decimal(10) ** -places, ROUND_HALF_UP))
            for n, d in pairs
        ]
    assert collect_sorted_rows(
        df.withColumn("q", ratio(F.col("n"), F.col("d"), places))
    ) == sorted(expected)


def test_percentage_is_null_for_zero_denominator_or_null_numerator(spark):
    df = create_literal_df(spark, [(23, 80), (0, 0), (None, 4)], "part int, whole int")
    assert collect_formatted_rows(
        df.select(percentage(F.col("part"), F.col("whole")))
    ) == [
        (None,),
        (None,),
        ("28.8",),
    ]


def test_mean_skips_nulls_and_does_not_round_twice(spark):
    df = spark.range(30_000).selectExpr(
        "CASE WHEN id < 1249 THEN 1 WHEN id < 25000 THEN 0 END AS x"
    )
    assert collect_formatted_rows(df.agg(mean("x"))) == [("0.0",)]


def test_durations_ignore_daylight_saving_and_round_down(spark):
    df = spark.range(1).select(
        dates.timestamp_literal(datetime(2024, 3, 10, 1)).alias("early"),
        dates.timestamp_literal(datetime(2024, 3, 10, 2, 30, 0, 1)).alias("late"),
    )
    positive_duration = dates.whole_seconds_between("early", "late")
    negative_duration = dates.whole_seconds_between("late", "early")
    assert collect_sorted_rows(df.select(positive_duration, negative_duration)) == [
        (5400, -5401)
    ]


def test_date_keys_round_trip(spark):
    dates_df = spark.sql(
        "SELECT explode(sequence(DATE'2019-12-25', DATE'2024-03-05')) AS day"
    )
    keyed_df = dates_df.withColumn("key", dates.date_key("day"))
    assert keyed_df.filter(dates.date_from_key("key") != F.col("day")).isEmpty()
    assert keyed_df.filter("day = DATE'2024-02-29'").first().key == 20240229


def test_records_split_into_unquoted_fields(spark):
    long_text = 'ab"" ' * 100_000
    cases = {
        "a,b": ["a", "b"],
        ',"", ': [None, "", " "],
        "": [None],
        '"a,b","c\r\nd","e""f"': ["a,b", "c\r\nd", 'e"f'],
        '"\\",\\n': ["\\", "\\n"],
        '""""': ['"'],
        f'1,"{long_text}"': ["1", long_text.replace('""', '"')],
    } | dict.fromkeys(['a"b', '"a"b', ' "a"', '"a" ', '"a', 'a,"', '"""', '"a"\n'])
    assert evaluate_expression(spark, split_fields("text"), list(cases)) == list(
        cases.values()
    )


@pytest.mark.parametrize(
    ("data_type", "valid", "invalid"),
    [
        (
            "bigint",
            {" +007 ": 7, "-9223372036854775808": -(2**63)},
            [str(2**63), "1.0", "٣", "7\t", "7\n"],
        ),
        ("smallint", {"32767": 32767}, ["32768", "1e1", "0x1"]),
        (
            "decimal(6,2)",
            {
                "1.005": Decimal("1.01"),
                "-0.125": Decimal("-0.13"),
                "9999.994": Decimal("9999.99"),
            },
            ["9999.995", "1.", ".5", "1e2", "NaN"],
        ),
        (
            "boolean",
            {"True": True, " ON ": True, "y": True, "0": False, "No": False},
            ["2", "tr"],
        ),
        (
            "date",
            {" 2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2024", "2024-2-1", "0000-01-01"],
        ),
        (
            "timestamp_ntz",
            {"2024-03-10 02:30:00.5": datetime(2024, 3, 10, 2, 30, 0, 500_000)},
            [
                "2024-01-01",
                "2024-01-01 24:00:00",
                "2024-01-01T10:00:00",
                "2024-01-01 10:00:00Z",
            ],
        ),
    ],
)
def test_parse_field_accepts_only_supported_formats(spark, data_type, valid, invalid):
    cases = valid | dict.fromkeys([*invalid, "", " "])
    assert evaluate_expression(
        spark, parse_field("text", data_type), list(cases)
    ) == list(cases.values())
