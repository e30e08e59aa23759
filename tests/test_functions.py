"""Tests for column expressions, covering malformed values typical of real exports."""

import sys
from datetime import date

import pytest
from pyspark.sql import functions as F

from bevmart.functions import dates, measures, text

CASES = {
    text.parse_id: {
        " 007\t": 7,
        "\xa0-1 ": -1,
        "+5": 5,
        "9223372036854775807": 2**63 - 1,
        "9223372036854775808": None,
        "1.0": None,
        "1 2": None,
        "17b": None,
        "\N{ARABIC-INDIC DIGIT ONE}": None,
        "": None,
    },
    text.strip_trailing: {" Iced  tea\xa0\t \n": " Iced  tea", "  ": "", "": ""},
    text.normalize: {
        "  ÁNA   Núñez ": "ána núñez",
        "ИВАН": "иван",
        "a\tb": "a\tb",
        " ": None,
    },
    dates.parse_day_first: {
        "03/04/1980": date(1980, 4, 3),
        "29/2/1980": date(1980, 2, 29),
        "29/02/1900": None,
        "04/13/1980": None,
        "3/4/80": None,
        "1980-04-03": None,
        "03/04/1980 ": None,
        "03/04/1980\n": None,
        "1/1/0000": None,
    },
    dates.parse_year_first: {
        "1970-3-9": date(1970, 3, 9),
        "1970-02-30": None,
        "1970-03-09 00:00:00": None,
        "1970-03": None,
        "09/03/1970": None,
    },
    measures.package_kind: {
        "5 Liter jerrycan": "Can",
        "500 cm3 Can": "Bottle",
        "": "Bottle",
    },
    measures.package_liters: {
        "1.5 Liter": 1.5,
        "187.5 cm3 glass": 0.1875,
        "1 Liter ": 1.0,
        "1000000000 Liter": 1e9,
        "0.0000004 cm3": 4e-10,
        "1 Liter\t": None,
        " 1 Liter": None,
        "2  Liter": None,
        "2 Liters": None,
        "1,5 Liter": None,
        "1e3 cm3": None,
        "-1 Liter": None,
        "12 oz": None,
        "Liter": None,
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_string_parsing(spark, function):
    expected = CASES[function] | {None: None}
    df = spark.createDataFrame([(value,) for value in expected], "value string")
    assert dict(df.select("value", function("value")).collect()) == expected


def test_strip_functions_remove_same_whitespace_characters(spark):
    candidates = [chr(code) for code in range(sys.maxunicode) if chr(code).isspace()]
    df = spark.createDataFrame([(value,) for value in candidates], "value string")
    for strip in (text.strip, text.strip_trailing):
        stripped = df.where(strip("value") == "").collect()
        assert {row.value for row in stripped} == set(text.WHITESPACE)


@pytest.mark.parametrize(
    ("born", "at", "age"),
    [
        (date(1980, 4, 3), date(2009, 4, 2), 28),
        (date(1980, 4, 3), date(2009, 4, 3), 29),
        (date(1980, 2, 29), date(2009, 2, 28), 28),
        (date(1980, 2, 29), date(2009, 3, 1), 29),
        (date(2010, 6, 1), date(2009, 1, 1), -2),
    ],
)
def test_completed_years(spark, born, at, age):
    assert (
        spark.range(1).select(dates.completed_years(F.lit(born), F.lit(at))).first()[0]
        == age
    )


def test_timestamp_functions_ignore_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    before_dst, in_dst_gap, month_end = (
        F.lit(timestamp).cast("timestamp_ntz")
        for timestamp in (
            "2009-03-08 01:30:00.5",
            "2009-03-08 02:30:00",
            "2009-03-31 23:59:59",
        )
    )
    columns = [
        dates.seconds_between(before_dst, in_dst_gap),
        dates.year_month(month_end),
    ]
    row = spark.range(1).select(*columns, dates.week_start(in_dst_gap)).first()
    assert tuple(row) == (3599, "2009-03", date(2009, 3, 2))


def test_parse_date_uses_first_format_that_yields_valid_date(spark):
    formats = ["d.M.yyyy", "d-M-yyyy", "M-d-yyyy"]
    expected = {
        "9.3.1970": date(1970, 3, 9),
        "09-03-1970": date(1970, 3, 9),
        "9x3x1970": None,
    }
    expected |= {"03-29-1970": date(1970, 3, 29), "9/3/1970": None}
    df = spark.createDataFrame([(value,) for value in expected], "value string")
    assert (
        dict(df.select("value", dates.parse_date("value", formats)).collect())
        == expected
    )
    with pytest.raises(ValueError, match="layout"):
        dates.parse_date("value", ["dd/MM/yy"])


def test_liters_to_cm3_round_trips_integer_volumes(spark):
    volumes_df = spark.range(5_000).select("id", (F.col("id") / 1000).alias("liters"))
    assert volumes_df.where(measures.liters_to_cm3("liters") != F.col("id")).isEmpty()
