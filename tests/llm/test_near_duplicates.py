"""Tests for near-duplicate grouping, checked against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skyledger.llm import frames
from skyledger.llm.components import connected_components
from skyledger.llm.minhash import MinHash
from skyledger.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from skyledger.llm.tiles import BLOCK_WEIGHT
from tests.llm.corpus import (
    documents,
    replace_random_words,
    create_documents_with_ids,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support.results import assert_rows, collect_rows, collect_values


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def compute_brute_force_groups(texts, width):
    shingle_sets, labels = [shingles(text, width) for text in texts], list(
        range(len(texts))
    )
    for left, right in combinations(range(len(texts)), 2):
        if shingle_sets[left] and 100 * len(
            shingle_sets[left] & shingle_sets[right]
        ) >= 80 * len(shingle_sets[left] | shingle_sets[right]):
            min_label, max_label = sorted((labels[left], labels[right]))
            labels = [min_label if label == max_label else label for label in labels]
    return [
        (doc_id, len(shingle_sets[doc_id]), label, doc_id == label, labels.count(label))
        for doc_id, label in enumerate(labels)
    ]


def make_near_duplicate_texts():
    """Build borderline clusters, an edit chain, texts sharing a passage, exact duplicates and pairs around 0.8 Jaccard similarity."""
    rng = random.Random(8)
    texts = [
        replace_random_words(generate_text(seed % 4, 150), seed, rng.randrange(7))
        for seed in range(240)
    ]
    texts.append(generate_text(10, 100))
    for seed in range(30):
        texts.append(replace_random_words(texts[-1], seed, 2))
    texts += [
        f"{generate_text(11, 60)} {generate_text(100 + seed, rng.randrange(2, 30))}"
        for seed in range(80)
    ]
    for seed in range(20):
        words = generate_text(200 + seed, 53).split()
        texts += [" ".join(words), " ".join(words[: 43 - seed % 2])]
    texts += [generate_text(12, 40)] * 50 + [
        "Two words",
        "two\tWORDS ",
        "É",
        "é",
        None,
        "",
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("width", "block_weight", "broadcast_bytes"),
    [(4, BLOCK_WEIGHT, 1 << 20), (5, 9_000, 0)],
)
def test_groups_match_brute_force_comparison(
    spark, monkeypatch, width, block_weight, broadcast_bytes
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", broadcast_bytes)
    texts = make_near_duplicate_texts()
    groups_df = group_near_duplicates(
        documents(spark, *texts), MinHash(shingle_words=width), block_weight
    )
    assert_rows(groups_df, compute_brute_force_groups(texts, width))


def test_shingle_counts_match_python_reference():
    rng = random.Random(1)
    fragments = [
        "a",
        "A",
        "É",
        "exactly8",
        "exactly8+",
        "\0",
        "😀",
        " ",
        " ",
        "\n",
        "\x0c",
        " ",
    ]
    texts = [
        None,
        "",
        *("".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(500)),
    ]
    for width in (1, 4):
        shingle_sets = MinHash(shingle_words=width).shingle_sets(
            pa.array(["skipped", *texts])[1:]
        )
        assert shingle_sets.counts.tolist() == [
            len(shingles(text, width)) for text in texts
        ]


@pytest.mark.parametrize("bits", [1, 2, 4])
@pytest.mark.parametrize("shared", [0, 50, 80])
def test_similarity_estimates_correct_for_hash_collisions(bits, shared):
    minhash = MinHash(shingle_words=1, bits=bits)
    vocabularies = [[f"w{pair}x{index}" for index in range(100)] for pair in range(100)]
    paired_texts = [
        pa.array(" ".join(words[span]) for words in vocabularies)
        for span in (slice(90), slice(90 - shared, 100))
    ]
    estimates = np.diag(
        minhash.estimates(
            *(
                minhash.signatures(minhash.minima(minhash.shingle_sets(texts)))
                for texts in paired_texts
            )
        )
    )
    assert estimates.mean() == pytest.approx(shared / 100, abs=0.02)
    assert shared < 80 or estimates.min() > minhash.min_estimate


def test_connected_components_on_long_path_and_large_star_graphs(spark):
    neighbor = F.when(F.col("id") < 300, F.col("id") + 1).otherwise(-1)
    edges_df = (
        spark.range(3000)
        .filter("id != 300")
        .select(F.xxhash64("id"), F.xxhash64(neighbor))
        .toDF("node", "partner")
    )
    components_df = (
        connected_components(edges_df)
        .groupBy("component")
        .agg(F.count("*"), F.min("node") == F.col("component"))
    )
    assert_rows(components_df.drop("component"), [(301, True), (2700, True)])


def test_edge_case_rows_are_deduplicated_to_one_row_per_group(spark):
    duplicate_rows = [
        (None, make_edge_case_rows()[3][1] + " more"),
        (8, generate_text(8, 80)),
        (8, generate_text(8, 80) + " more"),
        (1, ""),
    ]
    docs_df = with_conflicting_columns(
        create_documents_with_ids(spark, make_edge_case_rows() + duplicate_rows)
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert sorted(collect_values(deduplicated_df, "doc_id"), key=str) == [
        0,
        1,
        1,
        2,
        3,
        4,
        4,
        8,
        None,
        None,
    ]
    assert set(collect_rows(deduplicated_df)) <= set(collect_rows(docs_df))


def test_empty_input_produces_no_groups(spark):
    assert group_near_duplicates(documents(spark)).isEmpty()
