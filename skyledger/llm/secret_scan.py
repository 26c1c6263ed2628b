"""Detect and redact credentials in pure Spark SQL.

Three regexes detect known secret formats. In addition, any long run of key characters is a candidate. Each substring
within one character class is reported if any window reaches the Shannon entropy of a random key of that class.
An allow-list masks harmless parts of a candidate, and the rest is still scanned. It never suppresses a pattern match.

Offsets are zero-based code point indices with exclusive ends. Null and empty texts have no secrets. Texts are scanned
row by row, without truncation or a shuffle. Every input row produces one row, including null ids and duplicate rows;
an empty table produces an empty result. Spans with the same start follow the order in which their kinds are defined.
"""

import operator
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.columns import (
    extract_matches,
    evaluate_once,
    null_to_empty,
    index_range,
    prefix_scan,
)
from skyledger.llm.frames import unique_column_name


@dataclass(frozen=True)
class SecretPattern:
    """Regex capturing a secret in `group`, which must end the match. Secrets shorter than `min_length` are dropped."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """A run of `alphabet` is a secret if any `window` consecutive characters reach `min_entropy` bits per character."""

    kind: str
    alphabet: str
    window: int
    min_entropy: float

    @property
    def run(self) -> str:
        return f"[{re.escape(self.alphabet)}]{{{self.window},}}"


_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""

SECRET_PATTERNS = (
    SecretPattern("assign", _ASSIGNMENT_PATTERN, group=2, min_length=6),
    SecretPattern("access", r"AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", r"[0-9a-f]{24,}"),
)

# Ordered from narrowest to widest. Each threshold is slightly below the mean entropy of a random window of its class.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 20, 3.0),
    CharacterClass("entropy_alnum", string.ascii_letters + string.digits, 20, 3.7),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 24, 4.1
    ),
)
_CANDIDATE_PATTERN = replace(
    CHARACTER_CLASSES[-1],
    window=min(char_class.window for char_class in CHARACTER_CLASSES),
).run

_LETTER_DIGIT_PATTERN = "[A-Za-z][0-9]|[0-9][A-Za-z]"
# Five consecutive same-case consonants, or two switches back to uppercase within a few letters.
_NON_WORDLIKE_PATTERN = (
    "[b-df-hj-np-tv-xz]{5}|[B-DF-HJ-NP-TV-XZ]{5}|[A-Z][a-z]{1,2}[A-Z]++[a-z]{1,2}[A-Z]"
)

# Code identifiers are also mixed-case, so such runs need higher entropy unless a letter is adjacent to a digit.
_MIXED_CASE_PATTERN = f"^(?!.*(?:{_LETTER_DIGIT_PATTERN}))(?=.*[a-z])(?=.*[A-Z])"
_MIXED_LETTERS_EXTRA_BITS = 0.1

ALLOW_LIST = (
    rf"^(?!.*(?:{_LETTER_DIGIT_PATTERN}|{_NON_WORDLIKE_PATTERN})).+",  # Only words, numbers and paths
    r"(?<!\p{Alnum})\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}(?!\p{Alnum})",  # UUIDs
    # Integrity hashes of public files, limited to the digest length.
    r"^sha(?:1-.{1,27}|256-.{1,43}|384-.{1,64}|512-.{1,86})",
    r"(?i)example|sample|dummy|placeholder|changeme",
    r"(?i)abcdefgh|12345678",
)


def _locate_matches(text: Column, pattern: str) -> Column:
    """Return each `match` with its `end` offset, computed as the cumulative length of matches and gaps."""

    def add_end_offsets(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        segment_lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        ends = evaluate_once(
            segment_lengths, lambda lengths: prefix_scan(lengths, operator.add)
        )
        with_offsets = F.zip_with(
            matches,
            ends,
            lambda match, end: F.struct(match.alias("match"), end.alias("end")),
        )
        return F.when(F.size(matches) > 0, with_offsets).otherwise(F.array())

    return evaluate_once(extract_matches(text, pattern), add_end_offsets)


def peak_entropy(candidate: Column, alphabet: str, window: int) -> Column:
    """Return the maximum entropy, in bits per character, of any `window` consecutive characters.

    A window's entropy is log2(window) - mass / window, where `mass` is the sum of c * log2(c) over its character
    counts. Sliding the window changes only two counts, so `mass` is updated incrementally instead of recomputed.
    """

    def mass_delta(count: Column) -> Column:
        """Return the increase in `mass` when a character's count is incremented to `count`."""
        return count * F.log2(count) - (count - 1) * F.log2(
            F.greatest(count - 1, F.lit(1))
        )

    def build_state(counts: Column, mass: Column, min_mass: Column) -> Column:
        return F.struct(
            counts.alias("counts"), mass.alias("mass"), min_mass.alias("least")
        )

    def compute_min_mass(symbols: Column) -> Column:
        def slide_window(acc: Column, i: Column) -> Column:
            incoming = symbols[i]
            outgoing = F.get(symbols, i - window)
            counts = F.transform(
                acc.counts,
                lambda count, symbol: F.when(symbol == incoming, count + 1)
                .when(symbol == outgoing, count - 1)
                .otherwise(count),
            )
            removed_mass = F.coalesce(
                mass_delta(F.get(acc.counts, outgoing)), F.lit(0.0)
            )
            mass = acc.mass + mass_delta(acc.counts[incoming] + 1) - removed_mass
            min_mass = F.when(i >= window - 1, F.least(acc.least, mass))
            return F.when(incoming == outgoing, acc).otherwise(
                build_state(counts, mass, min_mass)
            )

        initial_state = build_state(
            F.array_repeat(F.lit(0), len(alphabet)),
            F.lit(0.0),
            F.lit(None).cast("double"),
        )
        return F.aggregate(
            index_range(F.lit(0), F.size(symbols)), initial_state, slide_window
        ).least

    symbols = F.transform(
        F.split(candidate, ""),
        lambda character: F.position(character, F.lit(alphabet)) - 1,
    )
    return F.log2(F.lit(window)) - evaluate_once(symbols, compute_min_mass) / window


def _build_span(
    rank: int, kind: str, match: Column, secret: Column, end: Column, entropy: Column
) -> Column:
    fields = {
        "start": end - F.length(secret),
        "rank": F.lit(rank),
        "end": end,
        "kind": F.lit(kind),
        "entropy": entropy,
    }
    fields["match_start"] = end - F.length(match)
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _find_pattern_spans(text: Column, rank: int, rule: SecretPattern) -> Column:
    def to_span(hit: Column) -> Column:
        secret = F.regexp_extract(hit.match, rule.pattern, rule.group)
        return _build_span(
            rank, rule.kind, hit.match, secret, hit.end, F.lit(None).cast("double")
        )

    return F.filter(
        F.transform(_locate_matches(text, rule.pattern), to_span),
        lambda span: span.end - span.start >= rule.min_length,
    )


def _join_patterns(patterns: Sequence[str]) -> str:
    return "|".join(f"(?:{pattern})" for pattern in patterns)


def _exclude_matching(hits: Column, patterns: Sequence[str]) -> Column:
    return (
        F.filter(hits, lambda hit: ~hit.match.rlike(_join_patterns(patterns)))
        if patterns
        else hits
    )


def _mask_allowed_matches(candidate: Column, allow_list: Sequence[str]) -> Column:
    """Mask each allow-list match with spaces, including adjoining alphanumerics and one separator on either side."""
    if not allow_list:
        return candidate
    prefix = r"(?:(?<!\p{Alnum})\p{Alnum}+?(?=\p{Alnum}))??"
    suffix = r"(?:(?<=\p{Alnum})\p{Alnum}+)?"
    pattern = f"[/_-]?{prefix}(?:{_join_patterns(allow_list)}){suffix}[/_-]?"
    masks = F.transform(
        extract_matches(candidate.match, pattern),
        lambda match: F.repeat(F.lit(" "), F.length(match)),
    )
    segments = F.zip_with(
        F.split(candidate.match, pattern),
        masks,
        lambda gap, mask: F.concat_ws("", gap, mask),
    )
    return candidate.withField("match", F.array_join(segments, ""))


def _find_high_entropy_spans(
    candidate: Column, class_index: int, allow_list: Sequence[str]
) -> Column:
    """Find the candidate's high-entropy runs of one character class, skipping those a narrower class fully covers."""
    char_class = CHARACTER_CLASSES[class_index]
    offset = candidate.end - F.octet_length(candidate.match)

    def to_span(run: Column) -> Column:
        entropy = peak_entropy(run.match, char_class.alphabet, char_class.window)
        return _build_span(
            len(SECRET_PATTERNS) + class_index,
            char_class.kind,
            run.match,
            run.match,
            offset + run.end,
            entropy,
        )

    def is_high_entropy(run: Column, span: Column) -> Column:
        extra_bits = F.when(
            run.match.rlike(_MIXED_CASE_PATTERN), _MIXED_LETTERS_EXTRA_BITS
        ).otherwise(0.0)
        return span.entropy >= char_class.min_entropy + extra_bits

    narrower_patterns = [
        f"^{narrower.run}$" for narrower in CHARACTER_CLASSES[:class_index]
    ]
    runs = _exclude_matching(
        _locate_matches(candidate.match, char_class.run),
        [*allow_list, *narrower_patterns],
    )
    return F.array_compact(
        F.transform(
            runs,
            lambda run: evaluate_once(
                to_span(run), lambda span: F.when(is_high_entropy(run, span), span)
            ),
        )
    )


def find_secret_spans(text: Column, allow_list: Sequence[str] = ALLOW_LIST) -> Column:
    """Return each secret's `kind`, `start`, `end` and `entropy` (null for pattern matches), sorted by start.

    Spans may overlap. `match_start` is the offset of the full match: for an assignment it points to the name, while
    `start` points to the value.
    """

    def scan_candidate(candidate: Column) -> Column:
        return F.concat(
            *(
                _find_high_entropy_spans(candidate, i, allow_list)
                for i in range(len(CHARACTER_CLASSES))
            )
        )

    def scan_text(text: Column) -> Column:
        pattern_spans = [
            _find_pattern_spans(text, rank, rule)
            for rank, rule in enumerate(SECRET_PATTERNS)
        ]
        candidates = F.transform(
            _locate_matches(text, _CANDIDATE_PATTERN),
            lambda candidate: _mask_allowed_matches(candidate, allow_list),
        )
        spans = F.concat(
            *pattern_spans, F.flatten(F.transform(candidates, scan_candidate))
        )
        return F.transform(F.sort_array(spans), lambda span: span.dropFields("rank"))

    return evaluate_once(null_to_empty(text), scan_text)


def find_secrets(
    documents: DataFrame, allow_list: Sequence[str] = ALLOW_LIST
) -> DataFrame:
    """Return each document's `doc_id` and secret `spans`. `allow_list` holds regexes for harmless parts of a candidate.

    Other columns are ignored, regardless of their names.
    """
    # Explode a single-element array to block predicate pushdown, which would scan the text twice.
    return documents.select(
        "doc_id",
        F.explode(F.array(find_secret_spans(F.col("text"), allow_list))).alias("spans"),
    )


def _redact_spans(text: Column, spans: Column, marker: str) -> Column:
    def build_redacted_text(parts: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(
                F.transform(index_range(start, end), lambda i: parts.characters[i]), ""
            )

        def build_segment(span: Column, i: Column) -> Column:
            redacted_end = F.coalesce(F.get(parts.reach, i - 1), F.lit(0))
            is_disjoint = (i == 0) | (span.start > redacted_end)
            return F.when(
                is_disjoint,
                F.concat(slice_text(redacted_end, span.start), F.lit(marker)),
            )

        suffix = slice_text(F.array_max(parts.reach), F.size(parts.characters))
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), suffix)

    running_max_ends = evaluate_once(
        spans.end, lambda ends: prefix_scan(ends, F.greatest)
    )
    parts = F.struct(
        F.split(text, "").alias("characters"), running_max_ends.alias("reach")
    )
    return F.when(F.size(spans) > 0, evaluate_once(parts, build_redacted_text))


def redact_secrets(
    documents: DataFrame,
    marker: str = "[REDACTED]",
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Replace every secret with `marker`, preserving all rows and columns. Overlapping spans share one marker.

    If present, `n_chars` is updated for redacted texts. All other values, including null texts, are unchanged.
    """
    text = F.col("text")
    temp_column = unique_column_name(documents, "redacted")
    updates = {"text": F.coalesce(temp_column, text)}
    if "n_chars" in documents.columns:
        updates["n_chars"] = F.coalesce(
            F.length(temp_column).cast(documents.schema["n_chars"].dataType), "n_chars"
        )
    redacted_text = evaluate_once(
        find_secret_spans(text, allow_list),
        lambda spans: _redact_spans(text, spans, marker),
    )
    return (
        documents.withColumn(temp_column, redacted_text)
        .withColumns(updates)
        .drop(temp_column)
    )
