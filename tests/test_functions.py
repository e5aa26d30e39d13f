import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col

from reelmill.functions import list_cells, stars, text, times
from tests.building import make_string_df


@pytest.fixture(params=["true", "false"])
def read(request, spark, setting):
    """Apply a column function to string values, with ANSI mode on and off."""

    def apply(column_fn, values):
        df = make_string_df(spark, ["text"], [[value] for value in values])
        with setting("spark.sql.ansi.enabled", request.param):
            return dict(df.select("text", column_fn("text")).collect())

    return apply


def test_numbers_are_truncated_toward_zero(read):
    expected = {"4.9": 4, "0.5": 0, "-1.5": -1, " +3.5 ": 3, "2147483647.9": 2147483647}
    expected |= dict.fromkeys(
        [None, "", "n/a", "NaN", "Infinity", "4,5", "2147483648", "٤"]
    )
    assert read(text.whole_part, expected) == expected


def test_integer_parsing_rejects_decimals_and_int64_overflow(read):
    expected = {"007": 7, "7 ": 7, "-5": -5, str(2**63 - 1): 2**63 - 1}
    expected |= dict.fromkeys([None, "7.0", str(2**63), "7\n", "1999-01-01"])
    assert read(text.whole_number, expected) == expected


def test_date_parsing_accepts_only_valid_iso_dates(read):
    expected = {"2000-02-29": date(2000, 2, 29), "9999-12-31": date(9999, 12, 31)}
    expected |= dict.fromkeys(
        ["1900-02-29", "1999", "1999-1-1", " 1999-01-01", "0000-01-01"]
    )
    assert read(text.valid_date, expected) == expected


def test_rating_patterns_match_numeric_ranges():
    numbers = [
        f"{integer}{fraction}"
        for integer in range(12)
        for fraction in ("", ".0", ".49", ".5")
    ]
    for raw_rating in [
        prefix + number for number in numbers for prefix in ("", " ", "0", "+", "-")
    ]:
        for pattern, min_rating in (
            (stars.VALID_RATING_PATTERN, 0.5),
            (stars.LIKED_RATING_PATTERN, 4),
        ):
            matches = re.match(pattern.replace(r"\z", r"\Z"), raw_rating) is not None
            assert matches == (min_rating <= float(raw_rating) <= 5), raw_rating


def test_unix_seconds_convert_to_utc_dates(read):
    expected = {"0": date(1970, 1, 1), "1609459199": date(2020, 12, 31)}
    expected |= dict.fromkeys(["1609459199000", "-1", " 1", "2020-12-31"])
    assert (
        read(lambda column: times.utc_day(times.parse_unix_seconds(column)), expected)
        == expected
    )


def test_list_cells_are_parsed_leniently(read):
    expected = {
        "[{'id': 1, 'name': 'A'}, {\"id\": 2, \"name\": \"B's\"}]": ["A", "B's"],
        "{'id': 1, 'name': 'A'}": ["A"],
        "[{'id': 'x', 'name': 'A'}, {'id': 2}]": ["A", None],
        "[]": [],
        "[{'id': 1, 'name': 'A'}, {'id': 2, 'name': None}]": None,
        "[{'id': 1, 'na": None,
    }
    assert read(list_cells.genre_names, expected) == expected


def test_tokenization_ignores_case_and_punctuation(read):
    expected = {
        "Straße, STRASSE!": ["strasse", "strasse"],
        "船 No.7": ["船", "no", "7"],
        "…": [],
    }
    assert read(text.words, expected) == expected


def test_mean_rounds_half_away_from_zero(spark):
    cases = [(total, count) for total in range(-45, 46) for count in (1, 3, 8, 40, 200)]
    df = spark.createDataFrame(
        [*cases, (2**62, 2**40), (0, 0)], "total long, count long"
    )
    for total, count, mean in df.select(
        "*", stars.rounded_mean("total", col("count"))
    ).collect():
        expected = (
            (Decimal(total) / count).quantize(Decimal("0.01"), ROUND_HALF_UP)
            if count
            else None
        )
        assert mean == (expected if expected is None else float(expected))
