from datetime import date

import pytest
from pyspark.sql import functions as F

from ratewise.functions import dates, numeric, ratings, statistics, text
from ratewise.runtime import create_literal_df


def evaluate_expression(spark, expression, data_type, values):
    return [
        row[0]
        for row in create_literal_df(spark, zip(values), f"x {data_type}")
        .select(expression)
        .collect()
    ]


def assert_expression_results(spark, expression, data_type, expected: dict):
    assert evaluate_expression(spark, expression, data_type, expected) == list(
        expected.values()
    )


def test_parse_integer_accepts_only_ascii_digits_within_64_bits(spark):
    accepted = {
        "007": 7,
        " -3 ": -3,
        "9223372036854775807": 2**63 - 1,
        "0" * 30 + "1": 1,
    }
    rejected = [
        "",
        "-",
        "+1",
        "1.0",
        "1e3",
        "４",
        "\t1",
        "1\n",
        "9223372036854775808",
        None,
    ]
    assert_expression_results(
        spark,
        text.parse_integer(F.col("x")),
        "string",
        accepted | dict.fromkeys(rejected),
    )


def test_parse_decimal_requires_digits_on_both_sides_of_decimal_point(spark):
    rejected = ["NaN", "Infinity", "3,5", ".5", "3.", "3.5d", "1e1"]
    assert_expression_results(
        spark,
        text.parse_decimal(F.col("x")),
        "string",
        {" 3.50 ": 3.5, "-1": -1.0} | dict.fromkeys(rejected),
    )


def test_split_fixed_keeps_remainder_and_pads_with_empty_strings(spark):
    expected = {
        "1::A::B::C": ["1", "A", "B::C"],
        "1::A": ["1", "A", ""],
        "1::A:::B": ["1", "A", ":B"],
        "": ["", "", ""],
    }
    assert_expression_results(
        spark, F.array(*text.split_fixed("x", "::", 3)), "string", expected
    )


def test_release_year_matches_only_at_end_of_title(spark):
    expected = {
        "A (1950) (2010)  ": 2010,
        "(1994) A": None,
        "A (1994)\n": None,
        "A (１９９４)": None,
        None: None,
    }
    assert_expression_results(spark, text.release_year("x"), "string", expected)


def test_parse_genres_trims_and_deduplicates_labels(spark):
    assert_expression_results(
        spark,
        text.parse_genres("x"),
        "string",
        {" B|a|| B |": ["B", "a"], "": [], None: None},
    )


def test_floor_divide_is_exact_at_bigint_limits(spark):
    values = [0, 6, 7, -1, -7, -8, 2**63 - 1, -(2**63)]
    assert_expression_results(
        spark,
        numeric.floor_divide(F.col("x"), 7),
        "bigint",
        {value: value // 7 for value in values},
    )


def test_bucket_boundaries_are_exact_powers_of_ten(spark):
    assert_expression_results(
        spark,
        numeric.power_of_ten_bucket("x"),
        "bigint",
        {1: 1, 9: 1, 10: 10, 999: 100, 10**15: 10**15},
    )


def test_snap_to_zero_removes_floating_point_noise(spark):
    assert_expression_results(
        spark,
        numeric.snap_to_zero("x"),
        "double",
        {-3e-16: 0.0, 2e-9: 2e-9, None: None},
    )


def test_dates_use_utc_regardless_of_session_time_zone(spark):
    last_second_of_sunday = 1_704_671_999
    assert_expression_results(
        spark,
        dates.utc_date(F.col("x")),
        "bigint",
        {-1: date(1969, 12, 31), last_second_of_sunday: date(2024, 1, 7)},
    )
    expected_week_starts = {
        last_second_of_sunday: date(2024, 1, 1),
        last_second_of_sunday + 1: date(2024, 1, 8),
    }
    assert_expression_results(
        spark, dates.utc_week_start(F.col("x")), "bigint", expected_week_starts
    )


def test_reject_reason_reports_first_failed_check(spark):
    rows = [
        (None, None, 9.0),
        (1, None, None),
        (1, 1, float("nan")),
        (1, 1, 5.01),
        (1, 1, 0.0),
    ]
    df = create_literal_df(spark, rows, "user_id bigint, item_id bigint, rating double")
    results = df.select(ratings.reject_reason(), ratings.is_usable()).collect()
    assert results == [
        *((reason, False) for reason in ratings.REJECT_REASONS),
        (None, True),
    ]


def test_improvement_pct_rounds_half_to_even(spark):
    assert_expression_results(
        spark,
        statistics.improvement_pct(F.col("x"), F.lit(799.0)),
        "double",
        {800.0: 0.12, 0.0: None},
    )


@pytest.mark.parametrize(
    ("predictions", "expected"), [([1.0, 5.0], 2.0), ([1.0, None], None), ([], None)]
)
def test_rmse_is_null_if_any_prediction_is_null(spark, predictions, expected):
    df = create_literal_df(
        spark, [(3.0, pred) for pred in predictions], "rating double, pred double"
    )
    assert df.agg(statistics.rmse()).first()[0] == expected
