"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes the session, the previous stage's output and the data directory. Its result is materialized before the
next stage starts, so losing an executor only recomputes tasks of one stage. Every stage preserves all columns, including
extra ones. See each operator's module for how it handles nulls, empty and long texts, ties, duplicates and empty tables.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from skyledger.llm.decontamination import drop_contaminated
from skyledger.llm.mixing import document_sizes, mix_documents
from skyledger.llm.near_duplicates import drop_near_duplicates
from skyledger.llm.quality_rules import filter_by_policy
from skyledger.llm.queries import production_rates, read_table
from skyledger.llm.secret_scan import redact_secrets
from skyledger.session import build_session
from skyledger.storage.scratch import materialize


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the current quality policy, including those with null or empty text."""
    return filter_by_policy(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster (five-word shingles, similarity threshold 0.8)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table in `sf_dir`."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a redaction marker and update `n_chars`. No rows are dropped."""
    return redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, emitting up to three copies of each, identified by `copy_number`."""
    return mix_documents(docs, production_rates(document_sizes(docs)))


STAGES = [
    ("quality_rules", filter_by_rules),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", hide_secrets),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training mix of the folder's `documents`. Stages are stored as Parquet below `spark.checkpoint.dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description="Turn raw documents into a training mix.")
    parser.add_argument(
        "data", help="the folder with the tables documents and benchmark"
    )
    parser.add_argument("output", help="a new folder for the mix")
    given = parser.parse_args()
    run(build_session(), given.data).write.parquet(given.output)
