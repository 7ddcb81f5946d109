"""Column expressions: strict integers, padding, trimming, field counts, report formats."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tarmac.functions import (
    day_number,
    decimal_format,
    double_text,
    field_count,
    flag,
    int_or,
    pad_left,
    strict_int,
    strip_cr,
    trim_control,
)


def _eval(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_strict_int_rejects_what_java_rejects(spark):
    values = ["5", "+5", "-7", "007", " 5", "5 ", "5.0", "2147483648", "-2147483648", "NA", "", None,
              "1e3", "٣"]
    assert _eval(spark, values, strict_int) == [
        5, 5, -7, 7, None, None, None, None, -2147483648, None, None, None, None, None]


def test_int_or_and_flag_defaults(spark):
    assert _eval(spark, ["12", "NA", "", "2147483648"], int_or) == [12, 0, 0, 0]
    assert _eval(spark, ["1", "0", "2", "NA", "+1", None], flag) == [True, False, False, False, True,
                                                                    False]


def test_pad_left_never_truncates(spark):
    assert _eval(spark, ["5", "NA", "12345", "2400", ""], lambda c: pad_left(c, 4)) == [
        "0005", "00NA", "12345", "2400", "0000"]


def test_trim_control_removes_everything_up_to_space(spark):
    assert _eval(spark, ["\t a b \r", "\x00x\x01", "  ", " x "], trim_control) == [
        "a b", "x", "", " x "]


def test_strip_cr_removes_one_carriage_return(spark):
    assert _eval(spark, ["a\r", "a\r\r", "a", ""], strip_cr) == ["a", "a\r", "a", ""]


@pytest.mark.parametrize("line,count", [
    ("a,b,,", 2), (",,,", 0), ("", 0), ("a", 1), (",a", 2), ("a,,b", 3), ("   ", 1),
])
def test_field_count_drops_trailing_empty_fields(spark, line, count):
    assert _eval(spark, [line], field_count) == [count]


def test_double_text_prints_like_a_java_double(spark):
    assert _eval(spark, [0, 3, 9_999_999, 10_000_000, 12_345_678], double_text, "bigint") == [
        "0.0", "3.0", "9999999.0", "1.0E7", "1.2345678E7"]


def test_decimal_format_rounds_half_even_on_the_binary_value(spark):
    values = [1 / 128 * 100, 200 / 3, 100.0, 0.0, 85 + 1 / 3, -3.5, 0.125, 2.675]
    rates = _eval(spark, values, lambda c: decimal_format(c, "00.0000"), "double")
    assert rates[:4] == ["00.7812", "66.6667", "100.0000", "00.0000"]
    means = _eval(spark, values, lambda c: decimal_format(c, "0000.00"), "double")
    assert means[4:] == ["0085.33", "-0003.50", "0000.12", "0002.67"]


def test_day_numbers_follow_the_calendar(spark):
    import datetime as dt

    dates = [(y, m, d) for y in (1, 4, 100, 1600, 1900, 1970, 2000, 2007, 2008, 9999) for m in range(0, 14) for d in (0, 1, 28, 29, 30, 31, 32)]
    rows = spark.createDataFrame(dates, "y int, m int, d int").select("*", day_number(F.col("y"), F.col("m"), F.col("d")).alias("n")).collect()
    for r in rows:
        try:
            want = (dt.date(r.y, r.m, r.d) - dt.date(1970, 1, 1)).days
        except ValueError:
            want = None
        assert r.n == want, r
    far = spark.range(1).select(day_number(F.lit(2147483647), F.lit(1), F.lit(1)) - day_number(F.lit(2147483247), F.lit(1), F.lit(1)))
    assert far.first()[0] == 146_097
