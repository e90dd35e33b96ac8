from datetime import date

import pytest
from pyspark.sql import functions as F

from rosterlink.functions.dates import parse_date
from rosterlink.functions.grades import rescaled_to_four_points
from rosterlink.functions.names import exact_tokens, word_tokens
from rosterlink.functions.scoring import Scoring
from rosterlink.functions.text import exceeds_length, utf16_length
from tests.support import create_df


def applied(spark, column_fn, inputs, data_type="string"):
    df = create_df(spark, [(value,) for value in inputs], f"value {data_type}")
    return dict(df.select("value", column_fn(F.col("value"))).collect())


def assert_maps(spark, column_fn, expected, data_type="string"):
    assert applied(spark, column_fn, expected, data_type) == expected


def test_parse_date_accepts_all_supported_formats(spark):
    date_strings = ["2024-01-15", " 2024-01-15 23:59:59 ", "01/15/2024", "20240115"]
    edge_cases = {
        "0001-01-01": date.min,
        "99991231": date.max,
        "10/10/1582": date(1582, 10, 10),
    }
    assert_maps(
        spark,
        parse_date,
        {**dict.fromkeys(date_strings, date(2024, 1, 15)), **edge_cases},
    )


def test_parse_date_returns_null_for_invalid_input(spark):
    # Synthetic malformed dates, several of which a plain cast would accept.
    invalid_dates = (
        "2024-02-30|2023-02-29|31/12/2024|2024-1-5|2024|0000-01-01|01/01/0000|00000101|pending||"
        "2024-01-15T09:30:00|2024-01-15 24:00:00|2024-01-15  09:30:00|2024-01-15 09:30|"
        "2024-01-15\n|\t2024-01-15|２０２４-01-15|+2024-01-15"
    ).split("|")
    assert_maps(spark, parse_date, dict.fromkeys([*invalid_dates, None]))


def test_lengths_count_utf16_code_units(spark):
    assert_maps(spark, utf16_length, {"": 0, "é ": 2, "𠕢": 2, None: None})
    expected = {"abc": False, "ééé": False, "abcd": True, "𠕢𠕢": True}
    assert_maps(spark, lambda text: exceeds_length(text, 3), expected)


def test_exact_tokens_split_on_spaces_only(spark):
    expected = {
        "De  Wit ": ["de", "", "wit", ""],
        "": [""],
        "A-B\tC D": ["a-b\tc d"],
        "ΟΔΟΣ İz": ["οδος", "i̇z"],
        None: None,
    }
    assert_maps(spark, exact_tokens, expected)
    assert_maps(spark, word_tokens, {" Ko  KO li": ["ko", "li"], " ": []})


def test_grades_are_converted_to_four_point_scale(spark):
    expected = {3.5: 3.5, 7.5: 3.0, 50.0: 2.0, 0.0: None, -1.0: None, 101.0: None}
    assert_maps(spark, rescaled_to_four_points, expected, "double")


@pytest.mark.parametrize("settings", [{"last_weight": -0.1}, {"good": 0.95}])
def test_scoring_config_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        Scoring(**settings)
