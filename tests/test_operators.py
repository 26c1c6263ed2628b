"""Compare the generic operators with brute-force results, including hot keys and nulls."""

import random
from collections import Counter
from datetime import date, timedelta
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from skyledger.operators.bucket_numbers import add_bucketed_row_numbers
from skyledger.operators.concurrency import run_concurrently
from skyledger.operators.counting import (
    create_small_dataframe,
    find_duplicate_integers,
    count_table_rows,
)
from skyledger.operators.fanout import explode_copies, salted_left_join
from skyledger.operators.gaps import find_missing_day_ranges
from skyledger.operators.histogram import build_ranked_histogram
from skyledger.operators.merge import deduplicate_by_precedence, semi_join, anti_join
from skyledger.operators.ranking import (
    add_surrogate_keys,
    add_row_numbers,
    get_top_n,
    get_top_n_per_group,
)
from tests.support.results import assert_rows, collect_rows, collect_values


@pytest.fixture(scope="module")
def pairs():
    choice = random.Random(3).choice
    return [
        (choice([None, -1, 0, 7, 7, 7]), choice([None, "", "a", "B", "é"]))
        for _ in range(300)
    ]


def by_score_down_then_name(pair):
    score, name = pair
    return score is None, -(score or 0), name is None, name or ""


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_follow_sort_order_regardless_of_partitioning(
    spark, pairs, partitions
):
    df = create_small_dataframe(spark, pairs, "score int, name string").repartition(
        partitions
    )
    sorted_pairs = sorted(pairs, key=by_score_down_then_name)
    expected = [(row_number, *pair) for row_number, pair in enumerate(sorted_pairs, 11)]
    assert_rows(add_row_numbers(df, ["-score", "name"], "number", after=10), expected)


def test_identical_rows_are_numbered_across_multiple_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df = add_row_numbers(
        session.range(8000, numPartitions=16).selectExpr("id * 0 AS same"),
        ["same"],
        "number",
    )
    assert sorted(collect_values(numbered_df, "number")) == list(range(1, 8001))
    assert len(numbered_df.inputFiles()) >= 6


@pytest.mark.parametrize("max_bucket_rows", [1, 25, 10_000])
def test_bucketed_row_numbers_follow_sort_order_regardless_of_bucket_limit(
    spark, max_bucket_rows
):
    rng = random.Random(9)
    rows = [
        (rng.randrange(5), rng.choice([*range(40), *[7] * 20]), rng.choice([1, 1, 3]))
        for _ in range(300)
    ]
    rows.append((9, 0, 2000))
    input_df = create_small_dataframe(spark, rows, "day int, place int, copies long")
    numbered_df = add_bucketed_row_numbers(
        input_df, ["day", "place"], F.expr("place div 10"), "number", max_bucket_rows
    )
    expanded_rows = sorted(
        (day, location) for day, location, copies in rows for _ in range(copies)
    )
    assert_rows(
        numbered_df,
        [(row_number, *row) for row_number, row in enumerate(expanded_rows, 1)],
    )


def count_rows_per_partition(df):
    return collect_values(df.groupBy(F.spark_partition_id()).count(), "count")


def test_explode_copies_distributes_skewed_row_across_partitions(spark):
    partition_sizes = count_rows_per_partition(
        explode_copies(
            create_small_dataframe(
                spark, [("a", 1_000_000), ("b", 1)], "key string, copies long"
            )
        )
    )
    assert sum(partition_sizes) == 1_000_001 and max(partition_sizes) < 130_000


def test_salted_join_distributes_hot_key_without_losing_rows(spark):
    left_df = create_small_dataframe(
        spark, [*[(1,)] * 200, (2,), (3,), (None,)], "key long"
    ).coalesce(1)
    lookup_df = spark.range(2502).selectExpr(
        "IF(id < 2500, 1L, 2L) AS key", "id div 2 AS value"
    )
    joined_df = salted_left_join(left_df, lookup_df, ["key"])
    assert max(count_rows_per_partition(joined_df)) < 80_000
    expected = [
        *((1, value, 400) for value in range(1250)),
        (2, 1250, 2),
        (3, None, 1),
        (None, None, 1),
    ]
    assert_rows(joined_df.groupBy("key", "value").count(), expected)


def test_surrogate_keys_are_contiguous_and_shared_by_duplicates(spark):
    natural_keys = [("XB", "a"), ("XA", None), ("XA", "b"), ("XA", "b"), ("XA", "B")]
    keyed_df = add_surrogate_keys(
        create_small_dataframe(spark, natural_keys, "country string, name string"),
        "country",
        "name",
        "id",
    )
    assert_rows(
        keyed_df,
        [
            (1, "XA", "B"),
            (2, "XA", "b"),
            (2, "XA", "b"),
            (3, "XA", None),
            (4, "XB", "a"),
        ],
    )


def test_top_n_overall_and_per_group(spark, pairs):
    df = create_small_dataframe(spark, pairs, "score int, name string")
    sorted_pairs = sorted(pairs, key=by_score_down_then_name)
    assert_rows(
        get_top_n(df, ["-score", "name"], 40),
        [(i, *pair) for i, pair in enumerate(sorted_pairs[:40], 1)],
    )
    groups = (
        [pair for pair in sorted_pairs if pair[1] == name]
        for name in {name for _, name in pairs}
    )
    expected = [
        (*pair, rank) for group in groups for rank, pair in enumerate(group[:35], 1)
    ]
    assert_rows(get_top_n_per_group(df, ["name"], ["-score"], 35), expected)


def test_histogram_counts_preceding_rows_with_nulls_last(spark):
    df = create_small_dataframe(spark, zip([3, None, 1, 3, None, 3]), "value int")
    assert_rows(
        build_ranked_histogram(df, [], "value"),
        [(1, 1, 0, 6), (3, 3, 1, 6), (None, 2, 4, 6)],
    )


def test_duplicate_integers_match_brute_force_counts(spark):
    rng = random.Random(5)
    edge_cases = [("a", number) for number in (None, 2**63 - 1, -(2**63))] * 2
    keys = [(rng.choice("ab"), rng.randrange(-70, 70)) for _ in range(200)] + edge_cases
    duplicates_df = find_duplicate_integers(
        create_small_dataframe(spark, keys, "series string, number long"),
        ["series"],
        "number",
    )
    assert_rows(
        duplicates_df,
        [(*key, n) for key, n in Counter(keys).items() if n > 1 and key[1] is not None],
    )


def test_missing_day_ranges_match_brute_force_scan(spark):
    rng = random.Random(11)
    one_day = timedelta(days=1)
    series = {
        density: [
            date(1969, 9, 1) + offset * one_day
            for offset in range(400)
            if rng.random() < density
        ]
        for density in (0.01, 0.5, 0.97, 1.0)
    }
    rows = [
        (density, observed_day)
        for density, days in series.items()
        for observed_day in days * 2
    ]
    expected = [
        (
            density,
            prev_day + one_day,
            next_day - one_day,
            (next_day - prev_day).days - 1,
        )
        for density, days in series.items()
        for prev_day, next_day in pairwise(days)
        if next_day - prev_day > one_day
    ]
    assert_rows(
        find_missing_day_ranges(
            create_small_dataframe(spark, rows, "series double, day date"),
            ["series"],
            "day",
        ),
        expected,
    )


def test_semi_and_anti_joins_are_null_safe(spark):
    left_df, right_df = (
        create_small_dataframe(spark, zip(keys), "key int")
        for keys in ([1, 2, None], [None, None, 2, 3])
    )
    assert_rows(semi_join(left_df, right_df, ["key"]), [(2,), (None,)])
    assert_rows(anti_join(left_df, right_df, ["key"]), [(1,)])


def test_deduplication_keeps_highest_precedence_row_with_nulls_lowest(spark):
    df = create_small_dataframe(
        spark,
        [(1, 1, 9), (1, 2, None), (None, 1, None), (None, 1, -5)],
        "key int, a int, b int",
    )
    assert_rows(
        deduplicate_by_precedence(df, ["key"], ["a", "b"]),
        [(1, 2, None), (None, 1, -5)],
    )


def test_row_counts_include_empty_tables(spark):
    cities_df = create_small_dataframe(spark, zip(["a", "a", "A", None]), "city string")
    tables = {"full": cities_df, "empty": cities_df.limit(0), "uncounted": cities_df}
    counts_df = count_table_rows(spark, tables, {"full": "city", "empty": "city"})
    expected = [("empty", 0, 0), ("full", 4, 2), ("uncounted", 4, None)]
    assert (
        sorted(collect_rows(counts_df, "name", "row_count", "distinct_values"))
        == expected
    )


def test_failed_job_does_not_cancel_concurrent_jobs(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda divisor: results.append(12 // divisor), range(4))
    assert sorted(results) == [4, 6, 12]
