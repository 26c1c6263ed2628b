"""Tests for the pipeline stages on a corpus with injected defects, and for the predefined queries on a data directory."""

import re
import zlib

import pytest

import corpus_pipeline
from skyledger.llm import queries
from skyledger.operators.counting import create_small_dataframe
from skyledger.storage.scratch import materialize
from tests.llm.corpus import (
    documents,
    replace_random_words,
    create_documents_with_ids,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support.results import collect_rows, collect_values

LEAKED_TEXT = generate_text(900, 30)


def write_data_dir(spark, data_dir, docs_df):
    docs_df.write.parquet(str(data_dir / "documents.parquet"))
    create_small_dataframe(
        spark, [(1, LEAKED_TEXT)], "item_id long, text string"
    ).write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    # Synthetic defects: low-quality text, a near duplicate, leaked benchmark text and a fake password.
    injected_rows = [
        (10, generate_text(10, 200).upper()),
        (11, generate_text(10, 200)),
        (12, replace_random_words(generate_text(10, 200), 1, 2)),
        (13, f"{generate_text(13, 90)} {LEAKED_TEXT}"),
        (14, f"{generate_text(14, 90)} password = made-up-for-the-test"),
    ]
    input_df = docs_df = with_conflicting_columns(
        create_documents_with_ids(spark, make_edge_case_rows() + injected_rows)
    )
    data_dir = write_data_dir(spark, tmp_path, input_df)
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        ids_by_stage[name] = sorted(
            collect_values(docs_df.fillna(-1, "doc_id"), "doc_id")
        )
        assert docs_df.dtypes == input_df.dtypes
    assert ids_by_stage == {
        "quality_rules": [-1, -1, 3, 4, 4, 4, 11, 12, 13, 14],
        "near_duplicates": [-1, -1, 3, 4, 4, 11, 13, 14],
        "decontamination": [-1, -1, 3, 4, 4, 11, 14],
        "secret_scan": [-1, -1, 3, 4, 4, 11, 14],
    }
    assert collect_values(docs_df.where("doc_id = 14"), "text") == [
        f"{generate_text(14, 90)} password = [REDACTED]"
    ]
    mixed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
    assert sorted(collect_values(mixed_df.where("source IS NULL"), "copy_number")) == [
        1,
        2,
        3,
    ]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_data_dir(spark, tmp_path, documents(spark))
    ).isEmpty()


@pytest.mark.parametrize(
    ("query", "table", "in_sql_alone"),
    [
        (queries.licence_scan, "documents", True),
        (queries.secret_scan, "documents", True),
        (queries.benchmark_contamination, "documents", True),
        (queries.quality_ledger, "documents", True),
        (queries.source_mix, "documents", True),
        (queries.near_duplicate_groups, "documents", False),
        (queries.pseudo_likelihoods, "documents", False),
        (queries.main_texts, "pages", False),
        (queries.archive_round_trip, "pages", False),
    ],
)
def test_queries_return_one_row_per_input_row(
    spark, tiny_data, capsys, query, table, in_sql_alone
):
    result_df = query(spark, tiny_data)
    input_df = queries.read_table(spark, tiny_data, table)
    assert sorted(collect_values(result_df, input_df.columns[0])) == sorted(
        collect_values(input_df, input_df.columns[0])
    )
    result_df.explain()
    assert not (
        in_sql_alone and re.search("Python|Pandas|Arrow", capsys.readouterr().out)
    )


def test_quality_scores_predict_held_out_labels(spark, small_data):
    scored_df = queries.quality_scores(spark, small_data).join(
        queries.read_table(spark, small_data, "labels"), "doc_id"
    )
    rows = collect_rows(scored_df, "doc_id", "held_out", "predicted", "quality")
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, held_out, *_ in rows
    )
    is_correct = [
        predicted == quality for _, held_out, predicted, quality in rows if held_out
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct)
