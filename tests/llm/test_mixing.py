"""Tests for source mixing: hand-computed targets and sampling that meets them."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from skyledger.llm import mixing
from skyledger.llm.queries import production_rates
from skyledger.operators.counting import create_small_dataframe
from tests.llm.corpus import (
    documents,
    create_documents_with_ids,
    make_edge_case_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support.results import assert_rows, collect_rows, collect_values


def get_targets_by_source(spark, sources, **options):
    sources_df = create_small_dataframe(
        spark, sources, "source string, source_size long, weight double"
    )
    return dict(
        collect_rows(
            mixing.compute_sampling_rates(sources_df, **options), "source", "target"
        )
    )


def test_round_robin_weights_follow_code_point_order_with_nulls_last(spark):
    names = [None, "😀", "Ａ", "b", "B"]
    sources_df = create_small_dataframe(
        spark, [(name, 1) for name in names], "source string, source_size long"
    )
    weights = dict(
        collect_rows(
            mixing.with_round_robin_weights(sources_df, (1, 2, 3)), "source", "weight"
        )
    )
    assert [weights[name] for name in reversed(names)] == [1, 2, 3, 1, 2]


def test_excess_budget_of_capped_sources_is_redistributed(spark):
    sources = [
        ("tiny", 10, 1.0),
        ("small", 90, 1.0),
        ("large", 400, 1.0),
        ("huge", 500, 1.0),
        ("blank", 0, 1.0),
    ]
    assert get_targets_by_source(spark, sources) == {
        "tiny": 30,
        "small": 270,
        "large": 350,
        "huge": 350,
        "blank": 0,
    }


def test_budget_above_total_capacity_caps_every_weighted_source(spark):
    sources = [
        ("a", 10, 1.0),
        ("b", 20, 5.0),
        ("unwanted", 30, 0.0),
        ("unweighted", 5, None),
    ]
    assert get_targets_by_source(spark, sources, share=10, max_repeats=2) == {
        "a": 20,
        "b": 40,
        "unwanted": 0,
        "unweighted": 0,
    }


def test_mix_approximates_source_targets_regardless_of_partitioning(spark):
    rows = [
        (doc_id, "word " * (1 + doc_id % 7), "aaaabbc"[doc_id // 1000])
        for doc_id in range(7000)
    ]
    docs_df = create_documents_with_ids(spark, rows)
    rates_df = production_rates(sizes_df := mixing.document_sizes(docs_df))
    plan_df = mixing.plan_mix(sizes_df, rates_df)
    totals_df = plan_df.groupBy("source", "target", "rate").agg(
        F.expr("sum(size * copies)"), F.min("copies"), F.max("copies")
    )
    for _, target, rate, word_count, min_copies, max_copies in collect_rows(totals_df):
        assert word_count == pytest.approx(target, rel=0.06)
        assert rate - 1 < min_copies <= max_copies < rate + 1 and max_copies <= 3
    copy_counts = Counter(
        collect_values(mixing.mix_documents(docs_df.repartition(5), rates_df), "doc_id")
    )
    assert copy_counts == +Counter(dict(collect_rows(plan_df, "doc_id", "copies")))
    assert copy_counts != Counter(
        collect_values(
            mixing.mix_documents(
                docs_df, mixing.with_best_seeds(rates_df, sizes_df, [99])
            ),
            "doc_id",
        )
    )


def test_selected_seed_minimizes_target_error_per_source(spark):
    def compute_target_errors(seeded_rates_df):
        totals_df = (
            mixing.plan_mix(sizes_df, seeded_rates_df)
            .groupBy("source", "target")
            .agg(F.expr("sum(size * copies)"))
        )
        return {
            source: abs(word_count - target)
            for source, target, word_count in collect_rows(totals_df)
        }

    rows = [
        (doc_id, "word " * (1 + doc_id % 41) ** 2, f"source {doc_id % 10}")
        for doc_id in range(400)
    ]
    rates_df = production_rates(
        sizes_df := mixing.document_sizes(create_documents_with_ids(spark, rows))
    )
    errors_by_seed = [
        compute_target_errors(rates_df.withColumn("seed", F.lit(seed)))
        for seed in range(16)
    ]
    assert compute_target_errors(rates_df) == {
        source: min(errors[source] for errors in errors_by_seed)
        for source in errors_by_seed[0]
    }


def test_edge_case_rows_are_planned_and_mix_preserves_columns(spark):
    docs_df = with_conflicting_columns(
        create_documents_with_ids(spark, make_edge_case_rows())
    )
    rates_df = production_rates(sizes_df := mixing.document_sizes(docs_df))
    expected = [(row[0], len(split_words(row[1]))) for row in make_edge_case_rows()]
    assert_rows(mixing.plan_mix(sizes_df, rates_df).select("doc_id", "size"), expected)
    mixed_df = mixing.mix_documents(docs_df, rates_df)
    assert sorted(mixed_df.columns) == sorted(docs_df.columns)
    assert_rows(
        mixed_df.filter("source IS NULL").select("copy_number", "rate"),
        [(n, "theirs") for n in (1, 2, 3)],
    )


@pytest.mark.parametrize("texts", [(), (None, "")])
def test_corpus_without_words_produces_empty_mix(spark, texts):
    docs_df = documents(spark, *texts)
    assert mixing.mix_documents(
        docs_df, production_rates(mixing.document_sizes(docs_df))
    ).isEmpty()
