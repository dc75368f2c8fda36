import csv
import io
import random

import pandas as pd
import pytest
from pyspark.sql.functions import col, struct, transform

from gridform.functions.durations import format_duration, parse_duration
from gridform.functions.numbers import (
    finite_or_null,
    flush_tiny,
    parse_decimal,
    parse_integer,
)
from gridform.functions.race_ids import is_well_formed, parse_race_id
from gridform.functions.text import non_empty_lines, split_csv_fields, unquote
from gridform.sources.literals import create_literal_df


@pytest.fixture
def evaluate(spark):
    """Return a helper that applies a column function to values and collects the results."""

    def apply(column_fn, values, data_type="string"):
        df = create_literal_df(
            spark, [[value] for value in values], f"value {data_type}"
        )
        return [row[0] for row in df.select(column_fn(col("value"))).collect()]

    return apply


def test_parse_duration_is_strict(evaluate):
    cases = {
        "0 days 00:01:31.207000": 91_207_000,
        " 0 days 00:01:31 ": 91_000_000,
        "1 days 01:00:00.5": 90_000_500_000,
        "0 days 24:00:00": None,
        "0 days 00:60:00": None,
        "0 days 00:01:31.1234567": None,
        "0 days 00:01:31\n": None,
        "-1 days +23:59:58.500000": None,
        "1:31.207": None,
        "NaT": None,
        None: None,
    }
    assert evaluate(parse_duration, cases) == list(cases.values())


def test_format_duration_matches_pandas(evaluate):
    values = [
        0,
        1,
        -1,
        91_000_000,
        91_207_000,
        -1_500_000,
        86_400_000_000,
        -86_400_000_000,
    ]
    expected = [str(pd.Timedelta(microseconds=value)) for value in values]
    assert evaluate(format_duration, values, "bigint") == expected


def test_durations_round_trip_through_text(evaluate):
    rng = random.Random(1)
    values = [rng.randrange(-(10**power), 10**power) for power in range(1, 19)] + [
        2**63 - 1,
        None,
    ]
    actual = evaluate(
        lambda v: parse_duration(format_duration(v), signed=True), values, "bigint"
    )
    assert actual == values


def test_parse_integer(evaluate):
    valid = {"3": 3, "3.0": 3, " 007 ": 7, "2147483647": 2**31 - 1}
    invalid = [
        "3.00",
        "3.",
        "-3",
        "+3",
        "3 4",
        "\t3",
        "3\n",
        "٣",
        "2147483648",
        "",
        None,
    ]
    parsed = evaluate(lambda text: parse_integer(text, "int"), [*valid, *invalid])
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_parse_decimal(evaluate):
    texts = [" 21.4", "21", "-21.4", "21,4", "2e1", ".4", "nan", "9" * 400]
    assert evaluate(parse_decimal, texts) == [21.4, 21.0] + [None] * 6
    assert evaluate(lambda text: parse_decimal(text, signed=True), texts)[2] == -21.4


def test_tiny_values_become_zero_and_non_finite_values_become_null(evaluate):
    assert evaluate(flush_tiny, [9e-10, -9e-10, 2e-9, None], "double") == [
        0,
        0,
        2e-9,
        None,
    ]
    values = [1.5, float("nan"), float("inf"), float("-inf")]
    assert evaluate(finite_or_null, values, "double") == [1.5, None, None, None]


def test_race_id_validation_and_parsing(evaluate):
    valid = {
        "2025_17": (2025, 17),
        "2025_007": (2025, 7),
        "0001_" + "9" * 18: (1, 10**18 - 1),
    }
    invalid = [
        "2025",
        "25_1",
        "2025_R1",
        " 2025_1",
        "2025_1\n",
        "2025_1_2",
        "2025_" + "9" * 19,
        None,
    ]
    assert evaluate(is_well_formed, [*valid, *invalid]) == [True] * len(valid) + [
        False
    ] * len(invalid)
    parsed = evaluate(
        lambda text: struct(*parse_race_id(text).values()), [*valid, *invalid]
    )
    assert parsed == [*valid.values(), *[(None, None)] * len(invalid)]


def test_non_empty_lines_strips_bom_line_endings_and_empty_lines(evaluate):
    assert evaluate(non_empty_lines, ["\ufeffa\r\n\r\nb\n \n", ""]) == [
        ["a", "b", " "],
        [],
    ]


def test_split_csv_fields_parses_csv_writer_output(evaluate):
    rng = random.Random(2)
    records = [
        [
            "".join(rng.choices('a, "é', k=rng.randrange(5)))
            for _ in range(rng.randrange(1, 7))
        ]
        for _ in range(300)
    ] + [['x"' * 50_000, "y"]]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    lines = buffer.getvalue().splitlines()
    assert (
        evaluate(lambda line: transform(split_csv_fields(line), unquote), lines)
        == records
    )
