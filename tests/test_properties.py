"""Laws of the cleaning expressions, checked on generated values (one Spark job per example)."""

import datetime as dt
import decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType, StringType, StructField, StructType, TimestampNTZType,
)

from marketmart.functions.cleaning import calendar_days, clean_label, strip_spaces, to_cents

TEXT = st.text(alphabet=" \t abcXYZdelivredÉé_", max_size=12)


@settings(max_examples=8, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=40))
def test_trim_strips_only_plain_spaces_and_labels_ignore_case(spark, values):
    df = spark.createDataFrame([(v,) for v in values], StructType([StructField("s", StringType())]))
    got = df.select(strip_spaces(F.col("s")).alias("t"), clean_label(F.col("s")).alias("l"),
                    clean_label(F.upper(F.concat(F.lit("  "), F.col("s"), F.lit(" "))))
                    .alias("l2")).collect()
    for v, r in zip(values, got):
        assert r.t == v.strip(" ")
        assert r.l == v.strip(" ").lower()
        assert r.l2 == r.l.upper().lower()


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(min_value=-99_999_999_994, max_value=99_999_999_994),
                min_size=1, max_size=40))
def test_cents_round_half_away_from_zero(spark, mills):
    values = [m / 1000 for m in mills]
    df = spark.createDataFrame([(v,) for v in values], StructType([StructField("x", DoubleType())]))
    got = [r.c for r in df.select(to_cents(F.col("x")).alias("c")).collect()]
    for v, c in zip(values, got):
        exact = decimal.Decimal(repr(v)).quantize(decimal.Decimal("0.01"),
                                                  rounding=decimal.ROUND_HALF_UP)
        assert c == exact


def test_money_of_a_hundred_million_or_more_is_an_error(spark):
    df = spark.createDataFrame([(99_999_999.995,)], StructType([StructField("x", DoubleType())]))
    with pytest.raises(Exception):
        df.select(to_cents(F.col("x"))).collect()


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.datetimes(dt.datetime(2000, 1, 1), dt.datetime(2030, 1, 1)),
                          st.datetimes(dt.datetime(2000, 1, 1), dt.datetime(2030, 1, 1))),
                min_size=1, max_size=40))
def test_calendar_days_count_date_boundaries(spark, pairs):
    schema = StructType([StructField("a", TimestampNTZType()), StructField("b", TimestampNTZType())])
    got = [r.d for r in spark.createDataFrame(pairs, schema)
           .select(calendar_days(F.col("a"), F.col("b")).alias("d")).collect()]
    for (a, b), d in zip(pairs, got):
        assert d == (b.date() - a.date()).days
