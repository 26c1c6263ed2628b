"""Rule-based quality filtering with a per-document ledger, in pure Spark SQL.

Metrics are computed once per text. The ledger stores them along with a bitmask of the failed rules. Policies and
their ablations operate on that bitmask, so evaluating another policy never rescans the text.

Null text is treated as empty: all its metrics are 0 and it fails `too_few_words`. Texts are processed row by row,
without truncation or a shuffle. Every input row produces one ledger row, including null ids and duplicate rows;
an empty table produces an empty ledger. Other columns are ignored, regardless of their names.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.columns import (
    WORD_PATTERN,
    count_matches,
    extract_matches,
    evaluate_once,
    null_to_empty,
    index_range,
)

REPEAT_WINDOW = 3

# Failure predicates over a text's metrics. A rule's index is its bit position, so append new rules at the end.
RULES: dict[str, Callable[[Column], Column]] = {
    "too_few_words": lambda m: m.n_words < 50,
    "repeated_phrases": lambda m: 100 * m.n_repeat_words > 50 * m.n_words,
    "odd_word_length": lambda m: ~m.word_chars.between(3 * m.n_words, 10 * m.n_words),
    "many_symbols": lambda m: 100 * m.n_symbols > 10 * m.n_words,
    "mostly_capitals": lambda m: 100 * m.n_capitals > 50 * m.n_letters,
    "few_letters": lambda m: 100 * m.n_letters < 60 * m.word_chars,
    "repeated_lines": lambda m: 100 * m.n_dup_lines > 30 * m.n_lines,
    "unfinished_lines": lambda m: 100 * m.n_finished_lines < 12 * m.n_lines,
    "bullet_lines": lambda m: 100 * m.n_bullet_lines > 90 * m.n_lines,
    "ellipsis_lines": lambda m: 100 * m.n_ellipsis_lines > 30 * m.n_lines,
}
RULE_BITS = {rule: 1 << i for i, rule in enumerate(RULES)}


def build_rule_mask(rules: Iterable[str]) -> int:
    return sum({RULE_BITS[rule] for rule in rules})


@dataclass(frozen=True)
class QualityPolicy:
    """Rejects a text that fails any `fatal` rule, or more than `tolerated` of the `warnings` rules."""

    version: int
    fatal: tuple[str, ...]
    warnings: tuple[str, ...] = ()
    tolerated: int = 0

    def keeps(self, failed_rules: Column) -> Column:
        warning_count = F.bit_count(
            failed_rules.bitwiseAND(build_rule_mask(self.warnings))
        )
        return (failed_rules.bitwiseAND(build_rule_mask(self.fatal)) == 0) & (
            warning_count <= self.tolerated
        )


BASE_POLICY = QualityPolicy(1, fatal=("too_few_words", "repeated_phrases"))
CURRENT_POLICY = QualityPolicy(
    2,
    fatal=(
        *BASE_POLICY.fatal,
        "odd_word_length",
        "many_symbols",
        "mostly_capitals",
        "few_letters",
    ),
    # Warnings only: in a good text with few lines, a single unusual line can trigger one of these rules.
    warnings=("repeated_lines", "unfinished_lines", "bullet_lines", "ellipsis_lines"),
    tolerated=1,
)


def _filter_duplicate_entries(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the entries whose key occurs more than once. Entries must sort by their key first."""

    def keep_adjacent_duplicates(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda x, i: key(x).isin(
                key(F.get(sorted_entries, i - 1)), key(F.get(sorted_entries, i + 1))
            ),
        )

    return evaluate_once(F.sort_array(entries), keep_adjacent_duplicates)


def _count_words_in_repeats(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once in the text.

    Integers sort much faster than strings, so only n-grams with a duplicate hash are compared as text.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("phrase"), start.alias("start")
        )

    starts = index_range(F.lit(0), F.size(words) - REPEAT_WINDOW + 1)
    packed_hashes = F.transform(
        starts, lambda start: F.shiftleft(F.xxhash64(*get_ngram(start)), 32) + start
    )
    candidates = _filter_duplicate_entries(
        packed_hashes, lambda packed: F.shiftright(packed, 32)
    )
    duplicates = _filter_duplicate_entries(
        F.transform(candidates, unpack_ngram), lambda ngram: ngram.phrase
    )
    covered_indices = F.transform(
        duplicates, lambda ngram: index_range(ngram.start, ngram.start + REPEAT_WINDOW)
    )
    return F.size(F.array_distinct(F.flatten(covered_indices)))


def measure(text: Column) -> Column:
    """Return a struct of all metrics used by the rules. Lines without any words are not counted."""

    def compute_counts(parts: Column) -> Column:
        def count_matching_lines(
            pattern: str, extract: Callable[[Column], Column] = lambda line: line
        ) -> Column:
            return F.size(
                F.filter(parts.lines, lambda line: extract(line).rlike(pattern))
            )

        def get_suffix(line: Column) -> Column:
            return F.right(F.rtrim(line, F.lit(" \t\r")), F.lit(3))

        word_chars = F.length(F.concat_ws("", parts.words))
        metrics = {
            "n_words": F.size(parts.words),
            "word_chars": word_chars,
            "n_symbols": count_matches(parts.marked, r"[#*$%&|<>]"),
            "n_dup_lines": F.size(parts.lines) - F.size(F.array_distinct(parts.lines)),
            "n_repeat_words": _count_words_in_repeats(parts.words),
            "n_letters": word_chars - count_matches(parts.marked, r"\P{Lu}"),
            "n_capitals": count_matches(parts.marked, r"\p{Lu}"),
            "n_lines": F.size(parts.lines),
            "n_finished_lines": count_matching_lines(
                r"""[.!?"'”»。！？]$""", get_suffix
            ),
            "n_bullet_lines": count_matching_lines(r"^\s*[-*•‣◦]"),
            "n_ellipsis_lines": count_matching_lines(r"(\.\.\.|…)$", get_suffix),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in metrics.items())
        )

    text = null_to_empty(text)
    parts = F.struct(
        extract_matches(text, WORD_PATTERN).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        # Keep only uppercase letters, digits and symbols: a small part of most texts, so cheap to scan repeatedly.
        F.regexp_replace(text, r"[a-z\s\p{Ll}\p{Lo}\p{Lm}\p{Lt}\p{M}]+", "").alias(
            "marked"
        ),
    )
    return evaluate_once(parts, compute_counts)


def failure_bits(measurements: Column) -> Column:
    bits = (
        F.when(fails(measurements), RULE_BITS[rule]).otherwise(0).cast("long")
        for rule, fails in RULES.items()
    )
    return reduce(lambda left, right: left.bitwiseOR(right), bits)


def compute_quality_metrics(documents: DataFrame) -> DataFrame:
    """Return each document's `doc_id`, metrics and `failed_rules`, a bitmask built from `RULE_BITS`."""
    # Explode a single-element array to block predicate pushdown, which would compute the metrics twice.
    metrics = documents.select(
        "doc_id", F.explode(F.array(measure(F.col("text")))).alias("measured")
    )
    return metrics.select(
        "doc_id", "measured.*", failure_bits(F.col("measured")).alias("failed_rules")
    )


def apply_policy(
    ledger: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add `kept` and `policy_version` to the ledger, overwriting any values from a previously applied policy."""
    return ledger.withColumns(
        {
            "kept": policy.keeps(F.col("failed_rules")),
            "policy_version": F.lit(policy.version),
        }
    )


def compute_rule_ablations(
    ledger: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """For each rule, count the failing documents and the documents and words regained by removing it from the policy."""
    counts_by_mask = ledger.groupBy("failed_rules").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    rules = F.array(
        *(
            F.struct(F.lit(rule).alias("rule"), F.lit(bit).alias("bit"))
            for rule, bit in RULE_BITS.items()
        )
    )
    failed_rules = F.col("failed_rules")
    is_regained = ~policy.keeps(failed_rules) & policy.keeps(
        failed_rules.bitwiseAND(F.bitwise_not("bit"))
    )

    def sum_if(column_name: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(column_name)).otherwise(0))

    return (
        counts_by_mask.select("*", F.inline(rules))
        .groupBy("rule")
        .agg(
            sum_if("documents", failed_rules.bitwiseAND(F.col("bit")) != 0).alias(
                "failing_documents"
            ),
            sum_if("documents", is_regained).alias("regained_documents"),
            sum_if("words", is_regained).alias("regained_words"),
        )
    )


def filter_by_policy(
    documents: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Return the rows that pass the policy, with all their columns, in a single pass and without storing a ledger."""
    return documents.filter(
        evaluate_once(evaluate_once(measure(F.col("text")), failure_bits), policy.keeps)
    )
