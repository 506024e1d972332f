from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit, posexplode
from pyspark.sql.types import DateType, DecimalType, TimestampNTZType

from rollbook.functions.labels import clean_label, is_descriptive
from rollbook.functions.lists import create_split_function, split_items
from rollbook.functions.names import quote, string_literal
from rollbook.functions.parsing import parse_flag, parse_strictly
from rollbook.functions.text import text_equals, text_like
from rollbook.functions.times import hour_start, seconds_since
from rollbook.session import temporary_settings
from tests.helpers import rows


@pytest.fixture
def check(frame):
    """Return a helper that asserts a column function maps each input to its expected output."""

    def assert_outputs(function, expected: dict, data_type: str = "string"):
        input_df = frame(f"given {data_type}", *((value,) for value in expected))
        assert (
            dict(input_df.select("given", function(col("given"))).collect()) == expected
        )

    return assert_outputs


@pytest.mark.parametrize("data_type", ["string", "string collate UTF8_LCASE"])
def test_text_equals_ignores_only_case_and_trailing_spaces(check, data_type):
    equal = dict.fromkeys(["Congé", "CONGÉ", "congé   "], True)
    different = dict.fromkeys(
        [" Congé", "Conge", "Congé\t", "Congé\N{NO-BREAK SPACE}", ""], False
    )
    check(
        lambda text: text_equals(text, "Congé "),
        equal | different | {None: None},
        data_type,
    )


def test_text_like_ignores_case_but_not_trailing_spaces(check):
    expected = {
        "ACTIVE": True,
        "two\nlines, active": True,
        "Active ": False,
        "": False,
        None: None,
    }
    check(lambda text: text_like(text, "%tive"), expected)


def test_text_like_treats_only_percent_and_underscore_as_special(check):
    check(
        lambda text: text_like(text, "a\\.[_"),
        {"A\\.[x": True, "a\\x[x": False, "a.[x": False},
    )


def test_clean_label(check):
    expected = {
        "Legal Last Name": "Legal_Last_Name",
        "Grad  Notes": "Grad__Notes",
        "Catholic?": "IS_Catholic",
        "High Priority?": "IS_High Priority",
        "Honour Roll? ": "Honour_Roll?_",
        "Buyer's Amt.": "Buyer's_Amt.",
        "?": "IS_",
        "": "",
        None: None,
    }
    check(clean_label, expected)


def test_generic_and_key_labels_are_not_descriptive(check):
    rejected = [
        None,
        "",
        "  ",
        "ID",
        "id ",
        "FieldA 004",
        "field trip",
        "Person Oid",
        "Void Reason",
    ]
    check(
        is_descriptive,
        dict.fromkeys(rejected, False) | {" ID": True, "Playing Field": True},
    )


def test_split_keeps_empty_items_except_after_trailing_delimiter(check):
    long_item = "x" * 5000
    expected = {
        "a,b,c": ["a", "b", "c"],
        None: None,
        "": [""],
        ",": [""],
        ",a": ["", "a"],
        "a,,b": ["a", "", "b"],
        "a,b,": ["a", "b"],
        "a,,": ["a", ""],
        "a, ": ["a", " "],
        "a,\n": ["a", "\n"],
        '"a,b" ': ['"a', 'b" '],
        f"{long_item},y": [long_item, "y"],
    }
    check(split_items, expected)


@pytest.mark.parametrize("delimiter", [".", "|", "\\", " ", "\n", "é"])
def test_split_treats_delimiter_as_literal(check, delimiter):
    check(
        lambda text: split_items(text, delimiter),
        {f"a{delimiter}b{delimiter}": ["a", "b"]},
    )


@pytest.mark.parametrize("delimiter", [None, ""])
def test_split_without_delimiter_returns_whole_string(check, delimiter):
    check(lambda text: split_items(text, delimiter), {"a,b": ["a,b"], None: None})


@pytest.mark.parametrize("delimiter", [",", "\\", "x", "", None])
def test_sql_split_matches_python_api(spark, frame, delimiter):
    texts = [None, "", ",", "a,,b,", "a\\b\\", "axbXc"]
    df = frame("text string collate UTF8_LCASE", *((text,) for text in texts))
    df = df.withColumn("delimiter", lit(delimiter).cast("string"))
    create_split_function(spark)
    sql_df = spark.sql(
        "SELECT text, s.* FROM {t}, LATERAL split_list(text, delimiter) s", t=df
    )
    assert rows(sql_df) == rows(
        df.select("text", posexplode(split_items("text", delimiter)))
    )


def test_split_rejects_multi_character_delimiter(spark):
    with pytest.raises(ValueError, match="one character"):
        split_items("list", "::")


def test_parse_strictly_requires_valid_iso_dates(check):
    invalid = [
        "2021",
        "2021-6-1",
        "2021-02-29",
        "2021-06-01 x",
        "2021-06-01\n",
        "",
        None,
    ]
    expected = {"2020-02-29": date(2020, 2, 29)} | dict.fromkeys(invalid)
    check(lambda text: parse_strictly(text, DateType()), expected)


def test_parse_strictly_preserves_fractional_seconds(check):
    timestamp = datetime(2021, 6, 1, 8, 0, 0, 123)
    expected = {"2021-06-01 08:00:00.000123": timestamp, "2021-06-01": None}
    check(lambda text: parse_strictly(text, TimestampNTZType()), expected)


def test_parse_strictly_never_rounds_decimals(check):
    invalid = ["0.12345", "1e3", "+1", "1.", ".5", "1" * 13, "١٢"]
    expected = {"-007.5": Decimal("-7.5"), "9" * 12: Decimal("9" * 12)} | dict.fromkeys(
        invalid
    )
    check(lambda text: parse_strictly(text, DecimalType(16, 4)), expected)


def test_parse_flag_accepts_only_one_or_zero(check):
    check(parse_flag, {"1": True, "0": False, "true": None, "01": None, None: None})


def test_ntz_timestamps_ignore_dst_transition(spark, check):
    in_dst_gap = datetime(2021, 3, 14, 2, 30, 15, 999999)
    just_before_midnight = datetime(2021, 3, 13, 23, 59, 59, 500000)
    with temporary_settings(spark, {"spark.sql.session.timeZone": "America/Toronto"}):
        check(hour_start, {in_dst_gap: datetime(2021, 3, 14, 2)}, "timestamp_ntz")
        check(
            lambda timestamp: seconds_since(lit(date(2021, 3, 14)), timestamp),
            {in_dst_gap: 9015, just_before_midnight: -1},
            "timestamp_ntz",
        )


@pytest.mark.parametrize("name", ["it's a `na.me` \\", "*", "Fee ${env:HOME}"])
def test_quoting_preserves_special_characters(spark, name):
    df = spark.range(1).toDF(name)
    result = df.selectExpr(quote(name), f"{string_literal(name)} AS text")
    assert result.first().asDict() == {name: 0, "text": name}
