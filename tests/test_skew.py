"""Tests that splitting hot keys reduces skew without changing results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from coverline.operators.skew import SkewAwareWindow, find_hot_keys, salted_join
from tests.comparing import assert_tables_equal


@pytest.fixture
def rows(spark):
    """Key 0 has a third of the rows; most share one timestamp and have a null value."""
    return spark.range(30_000).selectExpr(
        "id",
        "if(id % 3 = 0, 0, id % 997) AS key",
        "TIMESTAMP_NTZ '2023-01-01' + INTERVAL 1 MICROSECOND * if(id % 5 = 0, hash(id), 0) AS time",
        "if(hash(id) % 700 = 0, id, NULL) AS value",
    )


def test_hot_key_is_split_into_small_slices_despite_tied_timestamps(
    rows, split_hot_keys
):
    hot_keys = find_hot_keys(rows, ["key"], ["time", "id"])
    slice_sizes_df = rows.groupBy("key", hot_keys.slice_no).count()
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 30_000 / 16
    assert not hot_keys.many_copies


def test_uniform_distribution_has_no_hot_keys(rows, split_hot_keys):
    assert find_hot_keys(rows.filter("key != 0"), ["key"], ["time", "id"]) is None


def test_skew_aware_window_matches_standard_window(rows, split_hot_keys):
    actual_df = SkewAwareWindow(rows, ["key"], ["time", "id"]).annotate(
        rows,
        previous={"a": "value"},
        following={"b": "value"},
        earlier_sum={"c": "value"},
    )
    window = Window.partitionBy("key").rowsBetween(Window.unboundedPreceding, -1)
    asc_window = window.orderBy("time", "id")
    desc_window = window.orderBy(F.desc("time"), F.desc("id"))
    expected_df = rows.select(
        "*",
        F.last("value", True).over(asc_window).alias("a"),
        F.last("value", True).over(desc_window).alias("b"),
        F.coalesce(F.sum("value").over(asc_window), F.lit(0)).alias("c"),
    )
    assert_tables_equal(actual_df, expected_df)


def test_heavily_duplicated_rows_are_deduplicated(spark, split_hot_keys):
    duplicated_df = spark.range(9000).selectExpr(
        "if(id % 3 = 0, 0, id) AS n", "n % 500 AS key"
    )
    assert (
        SkewAwareWindow(duplicated_df, ["key"], ["n"])
        .thin_copies(duplicated_df)
        .count()
        == 6001
    )


def test_salted_join_matches_standard_join(spark, rows, split_hot_keys):
    lookup_df = spark.range(500).selectExpr("id % 400 AS key", "id AS detail")
    assert_tables_equal(
        salted_join(rows, lookup_df, ["key"], "id"), rows.join(lookup_df, "key")
    )
