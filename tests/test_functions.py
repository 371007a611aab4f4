"""Table-driven tests for column expressions."""

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from courtmart.functions import exact, hours, names, seasons, values
from tests.support import frame

UNPARSEABLE = dict.fromkeys(
    [None, "", "--", "DNP", "7,5", "+5", "1e3", "NaN", "5\n", "\t5", "٣"]
)
LONG_DATES = {
    "5 March 2022": date(2022, 3, 5),
    "05 MAY 1500": date(1500, 5, 5),
    "29 february 2020": date(2020, 2, 29),
    **dict.fromkeys(
        ["29 February 2021", "5 Mar 2022", "5  March 2022", " 5 March 2022"]
    ),
    **dict.fromkeys(["5 March 22", "1 May 0000", "2022-03-05", "TBD", None]),
}
CASES = {
    values.read_whole_number: {
        " 82 ": 82,
        "-007": -7,
        **dict.fromkeys(["7.0", "1234567890"]),
        **UNPARSEABLE,
    },
    values.read_number: {
        " -7.5": -7.5,
        "999999999.999999": 999999999.999999,
        **dict.fromkeys([".5", "5.", "1.1234567"]),
        **UNPARSEABLE,
    },
    values.read_money: {
        "$1,250,000": 1250000,
        "$2.50": 3,
        "-$2.50": -3,
        "$2.499999": 2,
        "$9,999,999,999": 9999999999,
        **dict.fromkeys(
            ["$9,999,999,999.5", "$12,345,678,901", "$1.2M", "$", "--", None]
        ),
    },
    values.read_long_date: LONG_DATES,
    values.read_dashed_date: {
        "05-03-2022": date(2022, 3, 5),
        **dict.fromkeys(["5-3-2022", "31-04-2022", "TBD", None]),
    },
    values.empty_as_null: {"": None, " ": " ", None: None},
    values.trim_white_space: {"\n\t a  b\xa0 ": "a  b", "\xa0": ""},
    seasons.season_from_end_year: {
        "2022": "2021_22",
        "2000": "1999_00",
        "22": None,
        "Year": None,
    },
    seasons.season_from_range: {
        "1999_2000": "1999_00",
        "2021_2023": "2021_23",
        "2021_22": None,
    },
    seasons.is_consecutive_range: {"1999_2000": True, "2021_2023": False, "x": False},
    seasons.period_season: {"2021-22 Regular Season": "2021_22", "": ""},
    seasons.period_phase: {"2021-22 Postseason": "Post", "2021-22 Warm-up": "Regular"},
    seasons.batch_label: {
        "2021-22 Regular Season": "Season_Regular_2021_22",
        "a  b ": "_b__a",
    },
    names.before_comma: {
        "Ari Vale , PG, SG": "Ari Vale ",
        "Ari": "Ari",
        ",": "",
        None: None,
    },
    names.player_of: {
        "Ari Vale Jr. AAA/BBB": "Ari Vale Jr.",
        "Ari\xa0AAA": "",
        "Ari ": "Ari",
        "": "",
    },
    names.team_code_of: {
        "Ari A/B Vale AAA/BBB": "AAA",
        "AAA": "AAA",
        "Ari ": "",
        None: None,
    },
    names.folded_name: {
        " ÁRI\xa0 O'Vale  Jr. ": "ari ovale",
        "Ári\tVale III": "ari vale",
        "Ari Vale Jr. II": "ari vale jr",
        "Ari Vale Ⅱ": "ari vale",
        "Jr.": "jr",
        ".": "",
        None: None,
    },
}


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_text_function(spark, configure, function, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    texts_df = frame(spark, "text string", [(text,) for text in CASES[function]])
    assert (
        dict(texts_df.select("text", function(F.col("text"))).collect())
        == CASES[function]
    )


def test_long_date_is_callable_from_sql(spark):
    values.register_sql_functions(spark)
    texts_df = frame(spark, "text string", [(text,) for text in LONG_DATES])
    assert (
        dict(spark.sql("SELECT text, long_date(text) FROM {t}", t=texts_df).collect())
        == LONG_DATES
    )


def test_previous_season_label_handles_century_boundary():
    assert seasons.previous_season_label("2000_01") == "1999_00"


def test_rounded_quotient_rounds_once_and_away_from_zero(spark):
    pairs = [(1, 8), (-1, 8), (4_999_999_999_999, 10**15), (1, 0), (None, 2)]
    quotient = exact.rounded_quotient(F.col("a"), F.col("b"), 2)
    actual = [
        value
        for (value,) in frame(spark, "a long, b long", pairs).select(quotient).collect()
    ]
    assert actual == [Decimal("0.13"), Decimal("-0.13"), 0, None, None]


def test_rounded_mean_avoids_floating_point_error(spark):
    measures_df = frame(spark, "x double", [(0.01,), (0.06,), (None,)])
    assert (0.01 + 0.06) / 2 < 0.035
    assert measures_df.agg(exact.rounded_mean(F.col("x"), 2)).first()[0] == 0.04


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kolkata", "America/New_York"])
def test_hours_are_utc_in_any_session_time_zone(spark, configure, zone):
    configure({"spark.sql.session.timeZone": zone})
    timestamps = [
        datetime(2025, 3, 9, 2, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 9, UTC),
    ]
    result_df = frame(spark, "at timestamp", zip(timestamps)).select(
        hours.hour_label(F.col("at")), F.unix_seconds(hours.hour_start(F.col("at")))
    )
    assert dict(result_df.collect()) == {
        "2025-03-09-02": 1741485600,
        "1969-12-31-23": -3600,
    }
