"""Predefined queries that run each corpus operator with production settings on a full table in a data directory."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import masked_lm, mixing, quality_classifier, quality_rules, warc
from skyledger.llm.decontamination import flag_contaminated
from skyledger.llm.licence_catalogue import known_digests
from skyledger.llm.licences import scan_licences
from skyledger.llm.minhash import MinHash
from skyledger.llm.near_duplicates import group_near_duplicates
from skyledger.llm.secret_scan import SECRET_PATTERNS, find_secrets
from skyledger.llm.style_tree import extract_main_text
from skyledger.sources.inputs import input_path
from skyledger.storage.scratch import materialize, scratch_path

SOURCE_WEIGHTS = (1, 2, 3)
MIN_QUALITY_SCORE = 0.3
FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(input_path(data_dir, name))


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences each document matches or declares, comma-separated, and their most restrictive category."""
    licences = scan_licences(
        read_table(spark, data_dir, "documents"), known_digests(spark)
    )
    return licences.withColumn("licences", F.array_join("licences", ","))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of pattern-matched secrets, plus all spans as kind:start:end.

    A span covers the full match, so an assignment's span runs from its name to the end of its value.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def to_sortable_label(span: Column, index: Column) -> Column:
        label = F.concat_ws(":", span.kind, span.match_start, span.end)
        return F.struct(
            span.match_start.alias("start"), index.alias("place"), label.alias("label")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(spans, to_sortable_label)).label, ","
        )

    kinds = [pattern.kind for pattern in SECRET_PATTERNS]
    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        (F.size("spans") - F.size(filter_by_kind(*kinds)))
        .cast("long")
        .alias("n_entropy"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and flag the one to keep in each group."""
    return group_near_duplicates(
        read_table(spark, data_dir, "documents"), MinHash(shingle_words=4)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality. Documents labelled good form the trusted set; one fold is held out from all training."""
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0, F.lit(False)
    )
    features = quality_classifier.extract_document_features(
        read_table(spark, data_dir, "documents")
    )
    unlabelled = features.filter(~held_out)
    trusted = unlabelled.join(
        read_table(spark, data_dir, "labels").filter("quality = 1"), "doc_id", "semi"
    )
    model = quality_classifier.fit_quality_model(materialize(trusted), unlabelled)
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    scores = quality_classifier.score_quality(features, model)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different numbers, names or units."""
    return flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text, with site boilerplate removed, and its length."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives in scratch space, read them back and return the page index."""
    archive_dir = scratch_path(spark, "archives")
    warc.write_archives(
        read_table(spark, data_dir, "pages"), archive_dir, datetime.now(UTC)
    )
    return warc.build_page_index(warc.read_archives(spark, archive_dir))


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and failed rules, with the results of the base and current policies."""
    ledger = materialize(
        quality_rules.compute_quality_metrics(read_table(spark, data_dir, "documents"))
    )
    base_failed = ~quality_rules.BASE_POLICY.keeps(F.col("failed_rules"))
    result = quality_rules.apply_policy(ledger).withColumn("base_failed", base_failed)
    leading_columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return result.select(
        *leading_columns,
        *(name for name in result.columns if name not in leading_columns),
    )


def pseudo_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's pseudo-likelihood under a masked language model trained on all documents."""
    documents = read_table(spark, data_dir, "documents")
    return masked_lm.score_documents(documents, masked_lm.train_masked_model(documents))


def production_rates(sizes: DataFrame) -> DataFrame:
    """Compute sampling rates and seeds from `document_sizes`, assigning `SOURCE_WEIGHTS` round-robin by source name."""
    sources = mixing.with_round_robin_weights(
        mixing.source_sizes(sizes), SOURCE_WEIGHTS
    )
    return mixing.with_best_seeds(mixing.compute_sampling_rates(sources), sizes)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the production mix, including repeated copies."""
    sizes = mixing.document_sizes(read_table(spark, data_dir, "documents"))
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    plan = mixing.plan_mix(sizes, production_rates(sizes))
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )
