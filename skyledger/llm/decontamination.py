"""Detect benchmark contamination in pure Spark SQL, including items with substituted numbers, names or units.

Texts are normalised to templates: they are lowercased, punctuation is stripped, and numbers, names and units become
typed placeholders (slots). Every sliding window of a document's template is hashed and joined to the benchmark windows.
Windows that match at the same offset form one occurrence of an item. An occurrence is consistent if each item value
always maps to the same replacement and distinct names stay distinct. For inconsistent occurrences, only verbatim window
matches count. Every window is also hashed by its lowercase tokens, so a verbatim match counts regardless of how many
placeholders it has.

Null and empty texts never match, nor do purely numeric items, which could appear in any numeric data. Texts are never
truncated. Rows are keyed by id and text, so rows with null or duplicate ids are evaluated independently, and duplicate
rows get the same result. Empty tables produce no matches. Other columns are ignored, regardless of their names.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.columns import extract_matches, null_to_empty, index_range
from skyledger.llm.frames import (
    DOCUMENT_KEY,
    join_on_document_key,
    select_keyed_texts,
    broadcast_if_small,
    apply_bloom_filter,
)

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"
PRONOUN = "<pronoun>"

_TOKEN_PATTERN = r"[\p{L}\p{M}]+|[0-9]+(?:[.,][0-9]+)*+|[%$€£¥°]"

# Spelled-out numbers, unit words and symbols, and pronouns that change when a name is substituted.
_NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million
    billion""".split()
_UNITS = """% percent $ € £ ¥ dollar dollars cent cents euro euros yen ° degree degrees
    mm cm km meter meters metre metres centimeters centimetres kilometers kilometres inch inches foot feet yard yards
    mile miles mph mg kg gram grams kilogram kilograms ton tons ounce ounces oz pound pounds lb lbs
    ml liter liters litre litres gallon gallons seconds minute minutes hour hours day days week weeks month months
    year years""".split()
_PRONOUNS = "he she him her his hers himself herself".split()

_ITEM_KEY = ["item_id", "item_hash", "item_tokens"]


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching documents to benchmark items.

    A document contains an item if it matches at least `min_tokens`, or a `min_coverage` fraction, of the item's tokens.
    Windows have `window` tokens; a shorter item is a single window. A window with substituted values counts only if it
    has at least `min_literals` literal tokens, because a run of placeholders would match any numeric table.
    """

    window: int = 8
    min_literals: int = 4
    min_tokens: int = 13
    min_coverage: float = 0.5


def _to_template_token(written: Column, folded: Column) -> Column:
    """Map a token to its typed placeholder, or to its lowercase form if it is a literal.

    Any capitalised word is treated as a name, since questions often start with one. All-caps words are not.
    """
    return (
        F.when(folded.isin(_UNITS), UNIT)
        .when(
            F.ascii(folded).between(ord("0"), ord("9")) | folded.isin(_NUMBER_WORDS),
            NUMBER,
        )
        .when(folded.isin(_PRONOUNS), PRONOUN)
        .when((written != folded) & (written != F.upper(written)), NAME)
        .otherwise(folded)
    )


def with_templates(texts: DataFrame) -> DataFrame:
    """Replace `text` with two parallel arrays: its lowercase `tokens` and their `template`."""
    raw_tokens = F.col("written")
    lowercase_tokens = F.slice(
        F.split(F.lower(F.array_join(raw_tokens, " ")), " "), 1, F.size(raw_tokens)
    )
    return (
        texts.withColumn(
            "written", extract_matches(null_to_empty(F.col("text")), _TOKEN_PATTERN)
        )
        .withColumn("tokens", lowercase_tokens)
        .withColumn("template", F.zip_with(raw_tokens, "tokens", _to_template_token))
        .drop("text", "written")
    )


def _explode_windows(templates: DataFrame, max_width: int) -> DataFrame:
    """Explode templates into two rows per window of `width` tokens, with its `start`, `kinds` and `values`.

    `window_hash` is the hash of the values where `word_for_word` is true, and the hash of the kinds otherwise.
    """
    start, width = F.col("start"), F.col("width")

    def slice_window(column: str) -> list[Column]:
        return [
            F.when(width > offset, F.col(column)[start + offset])
            for offset in range(max_width)
        ]

    token_hash = F.xxhash64(*slice_window("tokens"))
    template_hash = F.xxhash64(*slice_window("template"))
    window_columns = {
        "window_hash": F.when(F.col("word_for_word"), token_hash).otherwise(
            template_hash
        ),
        "kinds": F.array(*slice_window("template")),
        "values": F.array(*slice_window("tokens")),
    }
    starts = F.explode(index_range(F.lit(0), F.size("template") - width + 1))
    with_match_modes = templates.withColumn(
        "word_for_word", F.explode(F.lit([True, False]))
    )
    return (
        with_match_modes.withColumn("start", starts)
        .withColumns(window_columns)
        .drop("template", "tokens")
    )


def _build_benchmark_windows(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    # Names can't be detected in an all-lowercase or all-caps copy, so also index each item with its names as literals.
    variants = F.explode(F.array("text", F.lower("text")))
    items = with_templates(
        benchmark.select(
            "item_id", F.xxhash64("text").alias("item_hash"), variants.alias("text")
        )
    )
    token_count = F.size("template")
    non_numeric = items.filter(F.exists("template", lambda kind: kind != NUMBER))
    with_widths = non_numeric.withColumns(
        {
            "item_tokens": token_count,
            "width": F.least(token_count, F.lit(config.window)),
        }
    )
    literal_count = F.size(
        F.filter("kinds", lambda kind: ~kind.isin(NUMBER, NAME, UNIT))
    )
    windows = _explode_windows(with_widths, config.window).filter(
        F.col("word_for_word") | (literal_count >= config.min_literals)
    )
    renamed = windows.drop("word_for_word").withColumnsRenamed(
        {"start": "item_start", "values": "item_values"}
    )
    row_bytes = (
        64 + 32 * config.window + 2 * F.octet_length(F.concat_ws("", "item_values"))
    )
    return broadcast_if_small(renamed.distinct(), row_bytes)


def _is_consistent_substitution(slots: Column) -> Column:
    """Check that each item value maps to a single replacement and that no two names share one.

    Singular and plural forms of a unit count as the same replacement, since the form depends on the preceding number.
    """

    def singularise_unit(slot: Column) -> Column:
        singular = F.regexp_replace(
            F.replace(slot["values"], F.lit("feet"), F.lit("foot")), "(?<=ch)es$|s$", ""
        )
        return F.when(
            slot["kinds"] == UNIT, slot.withField("values", singular)
        ).otherwise(slot)

    def all_distinct(values: Column) -> Column:
        return F.size(F.array_distinct(values)) == F.size(values)

    slots = F.array_distinct(F.transform(slots, singularise_unit))
    return all_distinct(slots["item_values"]) & all_distinct(
        F.filter(slots, lambda slot: slot["kinds"] == NAME)["values"]
    )


def find_matches(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per matching pair of document and benchmark item (`item_id`, `text`).

    `matched_tokens` and `coverage` measure how much of the item matched; `reparameterised` flags substituted values.
    Windows are prefiltered with a Bloom filter, so few are shuffled even if the benchmark is too large to broadcast.
    """
    index = _build_benchmark_windows(benchmark, config)
    widths = [row.width for row in index.select("width").distinct().collect()] or [
        config.window
    ]
    templates = with_templates(select_keyed_texts(documents)).withColumn(
        "width", F.explode(F.lit(widths))
    )
    windows = _explode_windows(templates, config.window).drop(
        "kinds", "width", "word_for_word"
    )
    hits = apply_bloom_filter(windows, index, "window_hash").join(index, "window_hash")

    covered_positions = F.sequence(
        "item_start", F.col("item_start") + F.col("width") - 1
    )
    slots = F.filter(
        F.arrays_zip("kinds", "item_values", "values"),
        lambda x: x["kinds"].isin(NUMBER, NAME, UNIT),
    )

    def collect_union(arrays: Column) -> Column:
        """Aggregate arrays into their union, bounded by the item's length however often a document repeats it."""
        return F.array_distinct(F.flatten(F.collect_set(arrays)))

    occurrences = hits.groupBy(
        *DOCUMENT_KEY, *_ITEM_KEY, F.col("start") - F.col("item_start")
    ).agg(
        collect_union(covered_positions).alias("covered"),
        collect_union(
            F.when(F.col("values") == F.col("item_values"), covered_positions)
        ).alias("verbatim"),
        collect_union(slots).alias("slots"),
    )
    valid_positions = F.when(
        _is_consistent_substitution(F.col("slots")), F.col("covered")
    ).otherwise(F.col("verbatim"))
    matched_tokens = F.col("matched_tokens")
    coverage = F.col("matched_tokens") / F.col("item_tokens")
    return (
        occurrences.groupBy(*DOCUMENT_KEY, *_ITEM_KEY)
        .agg(
            F.size(collect_union(valid_positions)).alias("matched_tokens"),
            F.bool_or(F.size(valid_positions) > F.size("verbatim")).alias(
                "reparameterised"
            ),
        )
        .filter(
            (matched_tokens >= config.min_tokens) | (coverage >= config.min_coverage)
        )
        .select(
            *DOCUMENT_KEY,
            "item_id",
            matched_tokens,
            coverage.alias("coverage"),
            "reparameterised"
        )
    )


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each document's `contaminated` flag, number of matched items and highest-coverage match."""
    best_match = F.min(
        F.struct(-F.col("coverage"), "item_id", "coverage", "reparameterised")
    )
    per_document = find_matches(documents, benchmark, config).groupBy(*DOCUMENT_KEY)
    summary = broadcast_if_small(
        per_document.agg(F.count("*").alias("n_items"), best_match.alias("best")), 128
    )
    return join_on_document_key(
        select_keyed_texts(documents).drop("text"), summary, "left"
    ).select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        F.col("best.item_id").alias("best_item"),
        F.coalesce("best.coverage", F.lit(0.0)).alias("coverage"),
        F.coalesce("best.reparameterised", F.lit(False)).alias("reparameterised"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop documents that contain a benchmark item, preserving all columns."""
    contaminated_keys = find_matches(documents, benchmark, config).select(*DOCUMENT_KEY)
    return join_on_document_key(
        documents, broadcast_if_small(contaminated_keys), "anti"
    )
