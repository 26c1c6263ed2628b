"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.counting import create_small_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """bit copies copy_number count digest document features first identity kept measured node place rate
    rates redacted row_id score seed size source_size spans start target template text_hash tokens weight width
    written""".split()

_SYLLABLES = "ba do fi gu ha je ki lo mu na pe ri so tu vä wé".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words. Texts from different seeds have almost no overlap."""
    rng, sentences = random.Random(seed), []
    while num_words > 0:
        length = min(num_words, rng.randint(6, 14))
        words = [
            "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(length)
        ]
        sentences.append(" ".join(words).capitalize() + rng.choice([". ", ". ", ".\n"]))
        num_words -= len(words)
    return "".join(sentences).strip()


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace `num_edits` randomly chosen words with unique tokens."""
    words = text.split(" ")
    for position in random.Random(seed).sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def create_documents_with_ids(
    spark: SparkSession, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a document DataFrame from `(doc_id, text)` or `(doc_id, text, source)` tuples."""
    full_rows = (
        (doc_id, text, None, *(source or ["web"]), text and len(text) or 0)
        for doc_id, text, *source in rows
    )
    return create_small_dataframe(spark, full_rows, DOCUMENT_SCHEMA)


def documents(spark: SparkSession, *texts: str | None) -> DataFrame:
    """Create a document DataFrame with sequential IDs starting at 0."""
    return create_documents_with_ids(spark, enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("theirs") for name in CONFLICTING_COLUMN_NAMES})


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering null, empty and very long texts, null and duplicate IDs, a null source and a duplicate row."""
    duplicate_row = (4, generate_text(4, 80))
    null_id_rows = [(None, generate_text(5, 80)), (None, generate_text(6, 80), None)]
    return [
        (0, None),
        (1, ""),
        (2, " \t\n"),
        (3, generate_text(3, 60_000)),
        duplicate_row,
        duplicate_row,
        (4, generate_text(7, 80)),
        *null_id_rows,
    ]
