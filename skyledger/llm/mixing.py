"""Mix a corpus to match target source weights by upsampling and downsampling documents.

A source's sampling rate is its target size divided by its actual size. Each document is emitted floor(rate) times, plus
once more if its seeded hash falls below the fractional part of the rate. Texts are not shuffled as long as the sources
table can be broadcast, and the same input produces the same mix on any cluster.

Sizes are word counts over the full text; a null or empty text has size 0. A null source is treated as a regular source.
A source with no words or no weight has target 0. Sampling applies to every input row, including rows with null ids and
duplicates; identical rows get the same number of copies. Empty input produces an empty mix. Other columns do not affect
sampling, regardless of their names.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.columns import (
    WORD_PATTERN,
    count_matches,
    null_to_empty,
    deterministic_uniform,
)
from skyledger.llm.frames import broadcast_if_small
from skyledger.operators.ranking import add_row_numbers
from skyledger.storage.scratch import materialize


def document_sizes(documents: DataFrame) -> DataFrame:
    """Return `doc_id`, `source`, `size` and the sampling hash, materialized so planning scans the texts only once."""
    size = count_matches(null_to_empty(F.col("text")), WORD_PATTERN).alias("size")
    return materialize(
        documents.select(
            "doc_id", "source", size, F.xxhash64("doc_id", "text").alias("identity")
        )
    )


def source_sizes(sizes: DataFrame) -> DataFrame:
    """Sum `document_sizes` into a `source_size` per `source`. Add a `weight` before calling `compute_sampling_rates`."""
    return sizes.groupBy("source").agg(F.sum("size").alias("source_size"))


def with_round_robin_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign `weights` round-robin to the sources, ordered by name with nulls last."""
    numbered = add_row_numbers(sources, ["source"], "place")
    weight_index = ((F.col("place") - 1) % len(weights)).cast("int")
    return numbered.withColumn(
        "weight", F.lit([float(weight) for weight in weights])[weight_index]
    ).drop("place")


def _solve_words_per_weight(sources: DataFrame, cap: Column, share: float) -> float:
    """Solve for words per unit of weight by iteratively redistributing the excess of capped sources (water-filling)."""
    words_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * words_per_weight > cap
        corpus_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (updated := (share * corpus_size - capped_size) / uncapped_weight)
            <= words_per_weight
        ):
            return words_per_weight
        words_per_weight = updated


def compute_sampling_rates(
    sources: DataFrame, share: float = 1.0, max_repeats: int = 3
) -> DataFrame:
    """Add a `target` word count, a sampling `rate` and a `seed` of 0 to sources (`source`, `source_size`, `weight`).

    A budget of `share` times the corpus size is allocated by weight. Each target is capped at `max_repeats` times its
    source size. The excess is redistributed by weight, and is dropped only if all sources are capped.
    """
    sources = sources.select(
        "source", "source_size", F.greatest("weight", F.lit(0.0)).alias("weight")
    )
    cap = (F.col("source_size") * max_repeats).cast("double")
    target = F.least(
        F.col("weight") * _solve_words_per_weight(sources, cap, share), cap
    )
    rate = F.coalesce(F.try_divide(target, "source_size"), F.lit(0.0))
    return _build_rates_lookup(
        sources.withColumns({"target": target, "rate": rate, "seed": F.lit(0)})
    )


def _build_rates_lookup(rates: DataFrame) -> DataFrame:
    return broadcast_if_small(
        rates, 64 + F.octet_length(null_to_empty(F.col("source").cast("string")))
    )


def _with_rates(documents: DataFrame, rates: DataFrame) -> DataFrame:
    join_condition = F.col("document.source").eqNullSafe(F.col("rates.source"))
    return documents.alias("document").join(
        rates.alias("rates"), join_condition, "left"
    )


def _sample_copy_count(doc_hash: Column, seed: Column) -> Column:
    rate = F.coalesce("rates.rate", F.lit(0.0))
    return F.floor(rate) + (
        deterministic_uniform(seed, doc_hash) < rate - F.floor(rate)
    ).cast("long")


def with_best_seeds(
    rates: DataFrame, sizes: DataFrame, seeds: Sequence[int] = range(16)
) -> DataFrame:
    """Select for each source the seed whose sampled size is closest to the target, breaking ties by smallest seed.

    For a source with few documents or a few very long ones, a single sample can deviate widely from the target.
    """

    def sampling_error(seed: int) -> Column:
        sampled_size = F.sum(
            F.col("size") * _sample_copy_count(F.col("identity"), F.lit(seed))
        )
        return F.struct(
            F.abs(sampled_size - F.col("target")), F.lit(seed).alias("seed")
        )

    by_source = _with_rates(sizes, rates).groupBy(
        "document.source", "source_size", "weight", "target", "rate"
    )
    return _build_rates_lookup(
        by_source.agg(
            F.array_min(F.array(*map(sampling_error, seeds)))["seed"].alias("seed")
        )
    )


def plan_mix(sizes: DataFrame, rates: DataFrame) -> DataFrame:
    """Return `document_sizes` with per-source statistics and the number of `copies` that `mix_documents` emits."""
    copies = _sample_copy_count(F.col("identity"), F.col("seed")).alias("copies")
    sizes_with_rates = _with_rates(sizes, rates)
    return sizes_with_rates.select(
        "doc_id", "document.source", "size", "source_size", "target", "rate", copies
    )


def mix_documents(documents: DataFrame, rates: DataFrame) -> DataFrame:
    """Return one row per copy, with all document columns and a 1-based `copy_number` that replaces any existing one."""
    copies = _sample_copy_count(
        F.xxhash64("document.doc_id", "document.text"), F.col("rates.seed")
    )
    copy_number = F.explode(
        F.when(copies > 0, F.sequence(F.lit(1), copies.cast("int")))
    )
    return _with_rates(documents.drop("copy_number"), rates).select(
        "document.*", copy_number.alias("copy_number")
    )
