"""Tests for quality metrics against a Python reference, and for policies and ablations on texts that fail specific rules."""

import random
from collections import Counter

from skyledger.llm import quality_rules as rules
from tests.llm.corpus import (
    documents,
    create_documents_with_ids,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support.results import assert_rows, collect_rows, collect_values

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
GOOD_TEXT = generate_text(1, 200)
LINES = [generate_text(seed, 12).replace("\n", " ") for seed in range(10)]

# Synthetic low-quality texts, keyed by the single rule each one fails.
LOW_QUALITY_TEXTS = {
    "too_few_words": generate_text(1, 49),
    "repeated_phrases": " ".join([LINES[0]] * 6),
    "odd_word_length": " ".join(word * 4 for word in split_words(GOOD_TEXT)),
    "many_symbols": GOOD_TEXT.replace("a ", "a# "),
    "mostly_capitals": GOOD_TEXT.upper(),
    "few_letters": " ".join(
        f"{word} {index:05}" for index, word in enumerate(split_words(GOOD_TEXT))
    )
    + ".",
    "repeated_lines": "\n".join([*LINES, *["Yes."] * 6]),
    "unfinished_lines": GOOD_TEXT.replace(".", ""),
    "bullet_lines": "\n".join(f"• {line}" for line in LINES),
    "ellipsis_lines": "\n".join(f"{line}.." for line in LINES),
}


def measured(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_python_reference(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "b",
        "É",
        "😀",
        "#",
        "<",
        " ",
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\r",
        "\x0b",
        "\x85",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(400)]
    metrics_df = rules.compute_quality_metrics(documents(spark, *texts))
    assert_rows(
        metrics_df.select("doc_id", *BASE_METRIC_COLUMNS),
        [(doc_id, *measured(text)) for doc_id, text in enumerate(texts)],
    )


def test_each_rule_sets_its_own_bit(spark):
    metrics_df = rules.compute_quality_metrics(
        documents(spark, GOOD_TEXT, *LOW_QUALITY_TEXTS.values())
    )
    assert collect_values(metrics_df.orderBy("doc_id"), "failed_rules") == [
        0,
        *(rules.RULE_BITS[rule] for rule in LOW_QUALITY_TEXTS),
    ]


def test_values_exactly_at_thresholds_pass(spark):
    fifty_words = [f"word{index}" for index in range(50)]
    half_repeated = fifty_words[:39] + fifty_words[:13]
    over_half_repeated = fifty_words[:38] + fifty_words[:14]
    metrics_df = rules.compute_quality_metrics(
        documents(
            spark, *map(" ".join, (fifty_words, half_repeated, over_half_repeated))
        )
    )
    assert collect_values(
        rules.apply_policy(metrics_df, rules.BASE_POLICY).orderBy("doc_id"), "kept"
    ) == [True, True, False]


def test_policies_and_ablations_require_only_metrics(spark):
    text_with_two_warnings = LOW_QUALITY_TEXTS["bullet_lines"].replace(".", "")
    texts = (
        GOOD_TEXT,
        LOW_QUALITY_TEXTS["bullet_lines"],
        text_with_two_warnings,
        LOW_QUALITY_TEXTS["mostly_capitals"],
        LOW_QUALITY_TEXTS["too_few_words"].upper(),
    )
    metrics_df = rules.compute_quality_metrics(documents(spark, *texts)).orderBy(
        "doc_id"
    )
    base_policy_df = rules.apply_policy(metrics_df, rules.BASE_POLICY)
    assert collect_values(base_policy_df, "kept") == [True, True, True, True, False]
    assert (
        collect_rows(rules.apply_policy(base_policy_df), "kept", "policy_version")
        == [(True, 2)] * 2 + [(False, 2)] * 3
    )
    assert_rows(
        rules.compute_rule_ablations(metrics_df).filter("failing_documents > 0"),
        [
            ("bullet_lines", 2, 1, 130),
            ("unfinished_lines", 1, 1, 130),
            ("mostly_capitals", 2, 1, 200),
            ("too_few_words", 1, 0, 0),
        ],
    )


def test_edge_case_rows_get_metrics_and_filter_preserves_columns(spark):
    docs_df = with_conflicting_columns(
        create_documents_with_ids(spark, make_edge_case_rows())
    )
    assert_rows(
        rules.compute_quality_metrics(docs_df).select("doc_id", *BASE_METRIC_COLUMNS),
        [(row[0], *measured(row[1])) for row in make_edge_case_rows()],
    )
    assert_rows(rules.filter_by_policy(docs_df), collect_rows(docs_df)[3:])


def test_empty_input_produces_no_metrics_or_ablations(spark):
    metrics_df = rules.compute_quality_metrics(documents(spark))
    assert metrics_df.isEmpty() and rules.compute_rule_ablations(metrics_df).isEmpty()
