"""Edge-case tests for column expressions."""

from datetime import date

from stubline.functions.clock import minutes_between, parse_time_of_day
from stubline.functions.dates import birthday_at_age, is_under_age, parse_day
from stubline.functions.draws import uniform_draw
from stubline.functions.text import matches_any
from tests.support import make_df, rows


def evaluate(spark, data_type: str, expression, values) -> dict:
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    result = df.select("value", expression).toArrow()
    return dict(zip(*(column.to_pylist() for column in result.columns)))


def test_matches_any_ignores_only_case_and_trailing_spaces(spark):
    expected = {
        "singer  ": True,
        "SINGER": True,
        "ÉTÉ": True,
        " singer": False,
        "singer\t": False,
        "singer\xa0": False,
        "ete": False,
        None: None,
    }
    assert (
        evaluate(spark, "string", matches_any("value", "Singer ", "été"), expected)
        == expected
    )


def test_parse_day_accepts_only_valid_iso_dates(spark):
    valid = {"2024-02-29": date(2024, 2, 29), "0001-01-01": date(1, 1, 1)}
    invalid = [
        "2023-02-29",
        "0000-01-01",
        "2019-7-4",
        "2020-01-01\n",
        "２０２０-01-01",
        "",
        None,
    ]
    expected = {**valid, **dict.fromkeys(invalid)}
    assert evaluate(spark, "string", parse_day("value"), expected) == expected


def test_parse_time_of_day_accepts_only_valid_hh_mm_ss(spark):
    valid = {"00:00:00": 0, "23:59:59": 86_399_000_000}
    invalid = [
        "24:00:00",
        "9:00:00",
        "10:00:60",
        "10:00:00\n",
        "10:00:00.5",
        "late",
        "",
        None,
    ]
    expected = {**valid, **dict.fromkeys(invalid)}
    assert evaluate(spark, "string", parse_time_of_day("value"), expected) == expected


def test_minutes_between_counts_boundaries_crossed(spark):
    minute_us = 60_000_000
    intervals = [
        (minute_us - 1, minute_us),
        (0, minute_us - 1),
        (1410 * minute_us, 30 * minute_us),
        (-1, 0),
    ]
    df = make_df(spark, "start_us long, end_us long", intervals)
    minutes = df.select(minutes_between("start_us", "end_us")).collect()
    assert [row[0] for row in minutes] == [1, 0, -1380, 1]


def test_leap_day_birthday_falls_on_feb_28_in_non_leap_years(spark):
    birth_date = date(2004, 2, 29)
    assert evaluate(spark, "date", birthday_at_age("value", 21), [birth_date]) == {
        birth_date: date(2025, 2, 28)
    }
    expected = {
        date(2004, 2, 28): False,
        birth_date: False,
        date(2004, 3, 1): True,
        None: None,
    }
    assert (
        evaluate(spark, "date", is_under_age("value", 21, date(2025, 2, 28)), expected)
        == expected
    )


def test_uniform_draw_covers_range_and_is_independent_of_partitioning(spark):
    def collect_draws(num_partitions: int, seed: int) -> list:
        df = spark.range(600, numPartitions=num_partitions)
        return rows(df.select("id", uniform_draw("id", 6, seed, "die")))

    assert {value for _, value in collect_draws(1, seed=1)} == {1, 2, 3, 4, 5, 6}
    assert (
        collect_draws(1, seed=1) == collect_draws(7, seed=1) != collect_draws(1, seed=2)
    )
