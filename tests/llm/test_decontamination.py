"""Tests for detecting verbatim and reparameterised benchmark items without false positives. Questions are synthetic."""

import pytest

from skyledger.llm import frames
from skyledger.llm.decontamination import (
    drop_contaminated,
    flag_contaminated,
    with_templates,
)
from skyledger.operators.counting import create_small_dataframe
from tests.llm.corpus import (
    documents,
    create_documents_with_ids,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support.results import assert_rows, collect_rows, collect_values

TEMPLATE = "{} walks {} {} with {} each morning, and then {} runs {} {} alone. So how far did {} go without {} today?"
QUESTION = TEMPLATE.format(
    "Mira", 3, "miles", "Tom", "Mira", 4.5, "miles", "Mira", "Tom"
)
ROPE_QUESTION_TEMPLATE = "if you cut {} {} off a rope of {} {}, how much of it is left?"
PASSAGE = generate_text(50, 60)
SHORT_QUESTION = "which river is the longest?"
PARAMETER_HEAVY_QUESTIONS = [
    "Tom has 3 dollars, Mary has 5 dollars and John has 12 dollars. How many dollars in total?",
    "Anna ran 5 km on Monday, 8 km on Tuesday and 12 km on Friday. How many km did Anna run?",
    "Which of Mercury, Venus, Earth, Mars, Jupiter and Saturn is the largest?",
    "What is 17 + 25?",
]


def benchmark(spark, *extra_items):
    items = [
        (1, QUESTION),
        (2, PASSAGE),
        (2, PASSAGE),
        (3, SHORT_QUESTION),
        (4, None),
        (5, ""),
        (6, "1 2 3 4 5 6 7 8 9"),
    ]
    return create_small_dataframe(
        spark, [*items, *extra_items], "item_id long, text string"
    )


def get_contamination_results(spark, *passages):
    texts = (
        f"{generate_text(seed, 40)} {passage}\n{generate_text(seed + 20, 40)}"
        for seed, passage in enumerate(passages)
    )
    flagged = flag_contaminated(documents(spark, *texts), benchmark(spark)).orderBy(
        "doc_id"
    )
    return collect_rows(flagged, "best_item", "reparameterised")


def test_numbers_names_and_units_become_typed_placeholders(spark):
    templates = with_templates(
        documents(spark, "Émile paid $1,200.50 for twelve kg of HER 5km-rope!", None)
    )
    expected = "<name> paid <unit> <number> for <number> <unit> of <pronoun> <number> <unit> rope".split()
    assert collect_values(templates, "template") == [expected, []]


@pytest.mark.parametrize("broadcast_bytes", [frames.BROADCAST_BYTES, 0])
def test_detects_full_and_partial_copies_ignoring_case_and_formatting(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", broadcast_bytes)
    words = PASSAGE.split()
    copies = (
        PASSAGE,
        PASSAGE.upper(),
        PASSAGE.lower(),
        " |\n".join(words),
        " ".join(words[20:33]),
        SHORT_QUESTION.upper(),
    )
    assert [item_id for item_id, _ in get_contamination_results(spark, *copies)] == [
        2,
        2,
        2,
        2,
        2,
        3,
    ]


@pytest.mark.parametrize("spelling", [str, str.title, str.upper])
def test_exact_copies_of_parameter_heavy_items_have_full_coverage(spark, spelling):
    items = benchmark(spark, *enumerate(PARAMETER_HEAVY_QUESTIONS, 10))
    copies = [
        f"{generate_text(1, 40)} {spelling(question)} {generate_text(2, 40)}"
        for question in PARAMETER_HEAVY_QUESTIONS
    ]
    corpus = documents(
        spark, *copies, "Maps of Oslo, Bern, Rome, Riga, Paris and Lima. Room is 4, 12."
    )
    actual = collect_rows(
        flag_contaminated(corpus, items).orderBy("doc_id"),
        "best_item",
        "coverage",
        "reparameterised",
    )
    assert actual == [
        *((item_id, 1.0, False) for item_id in range(10, 14)),
        (None, 0.0, False),
    ]
    assert collect_values(drop_contaminated(corpus, items), "doc_id") == [4]


def test_reparameterised_match_requires_consistent_substitutions(spark):
    consistent = TEMPLATE.format(
        "Jon", "seven", "km", "Ava", "Jon", 12, "km", "Jon", "Ava"
    )
    one_to_many = TEMPLATE.format("Jon", 7, "km", "Ava", "Lee", 12, "km", "Kim", "Ava")
    many_to_one = TEMPLATE.format("Jon", 7, "km", "Jon", "Jon", 12, "km", "Jon", "Jon")
    actual = get_contamination_results(
        spark, QUESTION, consistent, one_to_many, many_to_one
    )
    assert actual == [(1, False), (1, True), (None, False), (None, False)]


def test_unit_substitution_allows_singular_and_plural_but_not_mixed_units(spark):
    units = [("mile", "miles"), ("foot", "feet"), ("inch", "inches"), ("mile", "yards")]
    items = benchmark(
        spark, (7, ROPE_QUESTION_TEMPLATE.format(3, "meters", 8, "meters"))
    )
    flagged = flag_contaminated(
        documents(
            spark,
            *(
                ROPE_QUESTION_TEMPLATE.format(1, singular, 5, plural)
                for singular, plural in units
            ),
        ),
        items,
    )
    assert collect_values(flagged.orderBy("doc_id"), "contaminated") == [
        True,
        True,
        True,
        False,
    ]


def test_short_overlaps_and_numeric_sequences_are_not_flagged(spark):
    assert (
        get_contamination_results(
            spark, " ".join(PASSAGE.split()[20:29]), "1 2 3 4 5 6 7 8 9", ""
        )
        == [(None, False)] * 3
    )


def test_edge_case_rows_are_flagged_independently(spark):
    contaminated_rows = [
        (4, PASSAGE),
        (None, QUESTION),
        (None, QUESTION),
        (9, f"{generate_text(9, 60_000)} {generate_text(51, 30)}"),
    ]
    corpus = with_conflicting_columns(
        create_documents_with_ids(spark, make_edge_case_rows() + contaminated_rows)
    )
    items = benchmark(spark, (None, generate_text(51, 30)))
    expected = [(row[0], False) for row in make_edge_case_rows()] + [
        (row[0], True) for row in contaminated_rows
    ]
    assert_rows(
        flag_contaminated(corpus, items).select("doc_id", "contaminated"), expected
    )
    assert_rows(
        drop_contaminated(corpus, items),
        collect_rows(corpus)[: len(make_edge_case_rows())],
    )


def test_empty_inputs_produce_no_matches(spark):
    assert flag_contaminated(documents(spark), benchmark(spark)).isEmpty()
    assert (
        drop_contaminated(documents(spark, PASSAGE), benchmark(spark).limit(0)).count()
        == 1
    )
