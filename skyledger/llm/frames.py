"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.storage.scratch import materialize

BROADCAST_BYTES = 32 << 20

# Maximum Bloom filter size in 64-bit words. With five million keys, the false positive rate is about 1%.
_MAX_BLOOM_WORDS = 1 << 20

# Composite key that identifies documents even when ids are null or duplicated.
DOCUMENT_KEY = ["doc_id", "text_hash"]


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select only the document key and text."""
    return documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")


def join_on_document_key(documents: DataFrame, other: DataFrame, how: str) -> DataFrame:
    """Join documents, or just their keys, to `other` on `DOCUMENT_KEY`, dropping the right side's key columns."""
    same_id = F.col("document.doc_id").eqNullSafe(F.col("keyed.doc_id"))
    text_hash = (
        F.xxhash64("document.text")
        if "text" in documents.columns
        else F.col("document.text_hash")
    )
    same_text = text_hash == F.col("keyed.text_hash")
    right_cols = [
        f"keyed.{name}"
        for name in other.columns
        if name not in DOCUMENT_KEY and how not in ("semi", "anti")
    ]
    return (
        documents.alias("document")
        .join(other.alias("keyed"), same_id & same_text, how)
        .select("document.*", *right_cols)
    )


def broadcast_if_small(rows: DataFrame, row_bytes: Column | int = 64) -> DataFrame:
    """Materialize the smaller side of a join, and broadcast it only if its measured size is within `BROADCAST_BYTES`.

    Larger tables fall back to a shuffle join, where adaptive query execution splits skewed partitions.
    """
    materialized = materialize(rows)
    total_bytes = materialized.agg(F.sum(F.lit(row_bytes))).first()[0] or 0
    return F.broadcast(materialized) if total_bytes <= BROADCAST_BYTES else materialized


def apply_bloom_filter(rows: DataFrame, keys: DataFrame, hash_column: str) -> DataFrame:
    """Keep rows whose 64-bit hash is in `keys`, plus a few false positives, without shuffling `rows`.

    Builds a blocked Bloom filter with at most `_MAX_BLOOM_WORDS` rows, regardless of the number of keys.
    """
    word_index = F.pmod(hash_column, F.lit(_MAX_BLOOM_WORDS))
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_column}, {shift}) & 63))"
            for shift in (40, 46, 52)
        )
    )
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    return rows.join(
        F.broadcast(bloom_filter),
        (word_index == F.col("_word")) & (F.col("_bits").bitwiseAND(mask) == mask),
        "semi",
    )


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name
