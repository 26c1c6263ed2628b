"""Identify licences by the digest of their canonical text, in pure Spark SQL.

Canonicalisation follows the SPDX matching guidelines: it ignores case, punctuation, layout, list numbers, copyright
lines and holder names, and normalises equivalent spellings. Each document's full canonical text is hashed and joined
to the digests of known licences. Each paragraph and line is looked up the same way, to detect notices and file headers
within longer texts. There is no fuzzy matching: changing one word makes it a different licence.

Null, empty and unrecognised texts have no licence. Texts are never truncated. Each input row produces one output row
based on its own text, even with null ids or duplicate rows. An empty table gives an empty result. Other columns are
ignored, regardless of their names. If two known licences share a digest, the one whose name sorts first is used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.columns import evaluate_once, null_to_empty
from skyledger.llm.frames import (
    DOCUMENT_KEY,
    join_on_document_key,
    select_keyed_texts,
    broadcast_if_small,
)
from skyledger.storage.scratch import materialize

# Ordered from least to most restrictive. Unlisted categories rank as more restrictive than all of these.
CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "non_commercial",
    "proprietary",
)

# Maps each spelling variant to its canonical form.
_SPELLING_VARIANTS = {
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "authorisation": "authorization",
    "authorised": "authorized",
    "centre": "center",
    "copyright owner": "copyright holder",
    "favour": "favor",
    "https": "http",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "non commercial": "noncommercial",
    "non infringement": "noninfringement",
    "organisation": "organization",
    "per cent": "percent",
    "programme": "program",
    "sub license": "sublicense",
    "sublicence": "sublicense",
    "whilst": "while",
}

# Phrases before and after the copyright holder's name in the BSD, MIT and ISC licences.
_HOLDER_DELIMITERS = {
    "neither the name of": "nor the names of",
    "software is provided by": "as is",
    "in no event shall": "be liable",
}
_NORMALISATION_RULES = _SPELLING_VARIANTS | {
    rf"{prefix}(?: \S+){{1,12}}? {suffix}": f"{prefix} the holder {suffix}"
    for prefix, suffix in _HOLDER_DELIMITERS.items()
}

# Text at the start of a line that is not part of the licence terms. A wrapped sentence can also begin with
# "copyright", but is preserved because it has no year and is not the first line.
_COPYRIGHT_PATTERN = (
    r"copyright *(?:\(c\)|©|\d{4}|[<\[{])|(?<=\A\n)copyright |\(c\) *\d{4}|©"
)
_COPYRIGHT_LINE_PATTERN = (
    rf"(?:{_COPYRIGHT_PATTERN}).*(?:\n\W{{0,16}}(?:(?:all )?rights )?reserved)?"
)
_LIST_NUMBER_PATTERN = r"(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)](?=[ \t])"
_IGNORED_TEXT_PATTERN = rf"(?d)\n[^\p{{L}}\p{{N}}\n]{{0,16}}?(?:{_COPYRIGHT_LINE_PATTERN}|{_LIST_NUMBER_PATTERN})"


def canonicalise_lines(text: Column) -> Column:
    """Lowercase the text and strip copyright lines, list numbers and punctuation, preserving line breaks."""
    terms = F.regexp_replace(
        F.concat(F.lit("\n"), F.lower(null_to_empty(text))), _IGNORED_TEXT_PATTERN, "\n"
    )
    return F.regexp_replace(
        F.replace(terms, F.lit("&"), F.lit(" and ")), r"[^a-z\n\p{L}\p{N}]+", " "
    )


def _normalise_wording(passage: Column) -> Column:
    padded = F.concat(F.lit(" "), passage, F.lit(" "))
    normalised = padded
    for pattern, replacement in _NORMALISATION_RULES.items():
        normalised = F.regexp_replace(normalised, f" {pattern}(?= )", f" {replacement}")
    return F.when(
        padded.rlike(f" (?:{'|'.join(_NORMALISATION_RULES)}) "), F.trim(normalised)
    ).otherwise(passage)


def passage_digests(text: Column) -> Column:
    """Return the SHA-256 digest of the full canonical text, followed by those of its paragraphs and lines."""

    def split_lines(paragraph: Column) -> Column:
        return F.array_remove(
            F.transform(F.split(paragraph, "\n"), lambda line: F.trim(line)), ""
        )

    def hash_passages(paragraphs: Column) -> Column:
        lines = F.flatten(paragraphs)
        joined = F.transform(
            F.concat(F.array(lines), paragraphs),
            lambda passage: F.array_join(passage, " "),
        )
        return F.transform(
            F.array_distinct(F.concat(joined, lines)),
            lambda passage: F.sha2(_normalise_wording(passage), 256),
        )

    return evaluate_once(
        F.transform(F.split(canonicalise_lines(text), "\n ?\n"), split_lines),
        hash_passages,
    )


def licence_digests(catalogue: DataFrame) -> DataFrame:
    """Replace each text in a catalogue (`licence`, `category`, `text`) with its `digest`.

    Rows whose canonical text is blank are dropped.
    """
    non_blank = catalogue.filter(canonicalise_lines(F.col("text")).rlike(r"\S"))
    return non_blank.select(
        "licence", "category", passage_digests(F.col("text"))[0].alias("digest")
    )


def scan_licences(documents: DataFrame, known_digests: DataFrame) -> DataFrame:
    """Match documents against a table of `licence_digests`, such as the one provided by `licence_catalogue`.

    Returns one row per document with its `canonical_sha256`, the `whole_text_licence` if the full text matches one, a
    sorted array of all `licences` detected, and the most restrictive `category` among them.
    """
    deduplicated = known_digests.groupBy("digest").agg(
        F.min(F.struct("licence", "category")).alias("first")
    )
    row_bytes = 192 + F.octet_length(F.concat_ws("", "licence", "category"))
    lookup = broadcast_if_small(deduplicated.select("digest", "first.*"), row_bytes)
    digests = F.posexplode(passage_digests(F.col("text"))).alias("place", "digest")
    passages = (
        select_keyed_texts(documents)
        .select(*DOCUMENT_KEY, digests)
        .join(lookup, "digest", "left")
    )
    is_full_text = F.col("place") == 0
    has_licence = F.isnotnull("licence")
    filtered = materialize(passages.filter(is_full_text | has_licence))
    permissiveness = F.array_position(
        F.lit(list(reversed(CATEGORIES))), F.col("category")
    )
    strictest = F.min(
        F.when(F.isnotnull("category"), F.struct(permissiveness, "category"))
    )["category"].alias("category")
    summary = (
        filtered.filter(has_licence)
        .groupBy(*DOCUMENT_KEY)
        .agg(F.collect_set("licence").alias("licences"), strictest)
    )
    summary = broadcast_if_small(
        summary, 64 + F.octet_length(F.concat_ws("", "licences", "category"))
    )
    return join_on_document_key(
        filtered.filter(is_full_text).drop("category"), summary, "left"
    ).select(
        "doc_id",
        F.col("digest").alias("canonical_sha256"),
        F.col("licence").alias("whole_text_licence"),
        F.coalesce(F.sort_array("licences"), F.array()).alias("licences"),
        "category",
    )
