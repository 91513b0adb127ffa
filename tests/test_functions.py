"""Test column expressions on edge-case values."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from accountloom.functions.lookups import sql_constant
from accountloom.functions.numbers import round_half_up
from accountloom.functions.times import time_bucket
from accountloom.insights.briefing import fill_template
from tests.odd_tables import TEXTS


def test_sql_constants_round_trip(spark):
    values = [
        *TEXTS,
        "it's",
        "\\'",
        "${spark.app.name}",
        7,
        -0.1,
        date(2025, 3, 31),
        None,
        [["a"]],
    ]
    row = (
        spark.range(1)
        .select(*(F.expr(sql_constant(value)) for value in values))
        .first()
    )
    assert list(row) == values


def test_round_half_up_tolerates_floating_point_error(spark):
    values = [39.5, 39.49999999999999, 39.4999, -0.5, -0.51]
    row = (
        spark.range(1)
        .select(*(round_half_up(F.lit(value)) for value in values))
        .first()
    )
    assert list(row) == [40, 40, 39, 0, -1]


def test_time_buckets_have_equal_width_across_unix_epoch(spark):
    timestamps = [
        (datetime(1970, 1, 1) + timedelta(minutes=m),)
        for m in (-31, -30, -1, 0, 29, 30)
    ]
    df = spark.createDataFrame(timestamps, "at timestamp_ntz")
    buckets = [
        row[0] for row in df.select(time_bucket("at", timedelta(minutes=30))).collect()
    ]
    assert [bucket - buckets[0] for bucket in buckets] == [0, 1, 1, 2, 2, 3]


def test_fill_template_does_not_expand_placeholders_in_values(spark):
    df = spark.createDataFrame([("{b} %s", None)], "a string, b int")
    assert (
        df.select(fill_template("{a}: {b} {{x}} 5%")).first()[0]
        == "{b} %s: unknown {x} 5%"
    )
