"""Scalar rules: timestamp parsing, calendar names, exact rounding, text normalization."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starhouse.functions.numeric import mean_rounded, rounded_div, to_decimal
from starhouse.functions.text import full_name, normalize_title, zip_text
from starhouse.functions.timestamps import (date_key, day_name_padded, month_name_padded,
                                            parse_export_timestamp, with_parsed_timestamps)

CASES = [
    ("1/31/2018 22:56", dt.datetime(2018, 1, 31, 22, 56)),
    (" 12/5/2020 7:05 ", dt.datetime(2020, 12, 5, 7, 5)),
    ("2021-03-04 05:06:07", dt.datetime(2021, 3, 4, 5, 6, 7)),
    ("2/30/2018 1:00", None),        # impossible date
    ("31/12/2021 1:00", None),       # day-first text, month 31
    ("1/2/2019 24:00", None),        # hour out of range
    ("2021-3-4 05:06:07", None),     # ISO form needs two digits
    ("1/2/2019 1:5", None),          # minutes need two digits
    ("junk", None), ("NA", None), ("tbd", None), ("", None), (None, None),
]


def test_parse_export_timestamp_formats(spark):
    df = spark.createDataFrame([(s,) for s, _ in CASES], "s string")
    got = [r[0] for r in df.select(parse_export_timestamp("s")).collect()]
    assert got == [want for _, want in CASES]
    two_step = [r[0] for r in with_parsed_timestamps(df, ["s"]).collect()]
    assert two_step == got
    assert dict(df.select(parse_export_timestamp("s").alias("t")).dtypes)["t"] == "timestamp_ntz"


def test_calendar_attributes(spark):
    df = spark.createDataFrame([(dt.date(2017, 5, 7),), (dt.date(2019, 1, 2),)], "d date")
    got = df.select(date_key("d"), month_name_padded("d"), day_name_padded("d"),
                    (F.dayofweek("d") - 1)).collect()
    assert tuple(got[0]) == (20170507, "May      ", "Sunday   ", 0)
    assert tuple(got[1]) == (20190102, "January  ", "Wednesday", 3)


@pytest.mark.parametrize("total,count,in_scale,out_scale,factor,want", [
    (1, 16, 0, 1, 100, Decimal("6.3")),       # 1 late of 16 lines
    (-1, 8, 0, 2, 1, Decimal("-0.13")),      # delay sum -1 over 8 lines
    (1, 202, 0, 2, 1, Decimal("0.00")),      # must not round twice
    (5, 2, 0, 0, 1, Decimal("3")),           # halves go away from zero
    (-5, 2, 0, 0, 1, Decimal("-3")),
    (Decimal("0.15"), 1, 4, 1, 100, Decimal("15.0")),
])
def test_mean_rounded(spark, total, count, in_scale, out_scale, factor, want):
    df = spark.createDataFrame([(Decimal(total), count)], "t decimal(20,4), n long")
    got = df.select(mean_rounded(F.col("t"), F.col("n"), in_scale, out_scale, factor)).first()[0]
    assert got == want


def test_rounded_div_zero_denominator(spark):
    df = spark.createDataFrame([(1, 0)], "a long, b long")
    assert df.select(rounded_div(F.col("a"), F.col("b"), 2)).first()[0] is None


def test_to_decimal_rounds_and_fails_on_overflow(spark):
    df = spark.createDataFrame([(19.989999,), (1.005,), (-2.675,), (None,)], "x double")
    got = [r[0] for r in df.select(to_decimal(F.col("x"), 10, 2, "price")).collect()]
    assert got == [Decimal("19.99"), Decimal("1.01"), Decimal("-2.68"), None]
    big = spark.createDataFrame([(1e9,)], "x double")
    with pytest.raises(Exception, match="does not fit"):
        big.select(to_decimal(F.col("x"), 10, 2, "price")).collect()


def test_text_rules(spark):
    df = spark.createDataFrame(
        [("order date (DateOrders)", "Ana", "Núñez", 725.0), (" Price/Unit ", "Bo", None, None),
         ("Days for shipping (real)", None, "X", 12345.0)], "t string, f string, l string, z double")
    got = df.select(normalize_title("t"), full_name("f", "l"), zip_text("z")).collect()
    assert [tuple(r) for r in got] == [("order_date_dateorders", "Ana Núñez", "725"),
                                       ("priceunit", None, None),
                                       ("days_for_shipping_real", None, "12345")]


def test_a_filter_on_a_parsed_timestamp_stays_short(spark):
    from starhouse.functions.timestamps import with_parsed_timestamps
    texts = spark.range(3).select(F.concat(F.col("id") + 1, F.lit("/2/2021 3:04")).alias("t")).repartition(1)
    days = with_parsed_timestamps(texts, ["t"]).select(F.to_date("t").alias("day")).where("day IS NOT NULL").distinct()
    assert days.count() == 3
    plan = days._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_") + plan.count("RLIKE") <= 6


def test_many_typed_columns_stay_short_enough_to_be_compiled(spark):
    import re
    typed = spark.range(3).select(*[to_decimal(F.col("id") / n, 12, 2, f"c{n}") for n in range(1, 31)])
    debug = getattr(getattr(spark._jvm.org.apache.spark.sql.execution.debug, "package$"), "MODULE$")
    code = debug.codegenString(typed._jdf.queryExecution().executedPlan())
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", code)]
    assert sizes and max(sizes) < 8000  # the JVM interprets longer methods
    assert typed.collect()[1][1] == Decimal("0.50")
