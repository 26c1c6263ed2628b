"""Score documents by their pseudo-likelihood (Salazar et al., 2020) under a masked language model of the corpus.

A token's probability is the product of the probability of its frequency class, the probability of its group within that
class, and its relative frequency within that group. A window network predicts the first two from the left and right
context. Frequent tokens have their own groups. All documents are used for both token counting and training: in each
pass, every task trains a replica on its partition and Spark averages the replicas, each embedding over the tasks that
updated it. The weights therefore depend on the input partitioning, but not on task retries.

The model size grows with the corpus. Tokens that reach a minimum count are in the vocabulary and have their own
embeddings; rare tokens use hashed embeddings. Exact counts are kept for all tokens: vocabulary frequencies are
broadcast, while rare token counts stay in a DataFrame that is joined in during scoring. Unseen tokens get a count of 1.

Tokens are words and ASCII punctuation, with A-Z lowercased. Texts are never truncated. A null or blank text has no
tokens, log-likelihood 0 and a null perplexity. Each input row produces one output row, including rows with null ids and
duplicates, and identical texts get the same score. A model trained on an empty corpus gives every token probability 1.
Other columns are ignored, regardless of their names.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.adam import Adam
from skyledger.llm.tokens import Tokens, to_list_array, iter_text_chunks, tokenise
from skyledger.llm.window_network import NetworkConfig, WindowNetwork
from skyledger.storage.scratch import materialize

_COUNT_BATCH_SIZE = 4_000_000
_SCORE_BATCH_SIZE = 2048
_WEIGHT_SHARDS = 64


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for building the vocabulary and training the network.

    Each document is used in exactly one of the `passes`, where a `mask_rate` fraction of its tokens is masked and
    predicted. A window excludes its centre token, so every token can be both a target and context for its neighbours.
    Tokens are rare if they occur fewer than `min_count` times or, when `vocabulary_size` is set, rank beyond it. Rare
    tokens are hashed into `rare_buckets` buckets, each of which the network treats as a single token.
    """

    min_count: int = 10
    vocabulary_size: int | None = None
    rare_buckets: int = 1 << 17
    passes: int = 3
    mask_rate: float = 1.0
    batch_size: int = 1024
    learning_rate: float = 0.01
    embedding_rate: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class Vocabulary:
    """Vocabulary entries: token `hashes` by descending count, then non-empty rare token buckets, then one fallback.

    `classes` maps each entry to its network target. For a bucket, `log_shares` assumes a token count of 1.
    """

    hashes: pd.Index
    bucket_entries: np.ndarray
    classes: np.ndarray
    log_shares: np.ndarray
    class_log_shares: np.ndarray


@dataclass(frozen=True)
class Predictor:
    """The part of the model that is broadcast to every task."""

    vocabulary: Vocabulary
    shape: NetworkConfig
    weights: np.ndarray


@dataclass(frozen=True)
class MaskedLanguageModel:
    """A trained model. `rare_counts` holds the `count` of every out-of-vocabulary `token` in the corpus."""

    predictor: Predictor
    rare_counts: DataFrame


class _Examples:
    """One example per token in a chunk of texts, consisting of its vocabulary entry and its context window."""

    def __init__(self, tokens: Tokens, predictor: Predictor) -> None:
        radius = predictor.shape.radius
        padding_id = predictor.shape.inputs - 1
        hashes = tokens.hashes.view(np.int64)
        buckets = predictor.vocabulary.bucket_entries
        self.entries = predictor.vocabulary.hashes.get_indexer(hashes)
        self.rare = np.flatnonzero(self.entries < 0)
        self.entries[self.rare] = buckets[hashes[self.rare] % len(buckets)]
        self.classes = predictor.vocabulary.classes[self.entries]
        positions = np.arange(len(self.entries)) + radius * tokens.owners
        inputs = np.full(len(self.entries) + radius * len(tokens.bounds), padding_id)
        inputs[radius:][positions] = self.entries
        self.contexts = np.stack(
            [inputs[i:].take(positions) for i in range(2 * radius + 1) if i != radius],
            1,
        )

    def batch(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return self.contexts.take(indices, axis=0), self.classes.take(indices)


def _tokenise_chunk(chunk: pa.RecordBatch) -> Tokens:
    return tokenise(chunk["text"], split_punctuation=True)


def count_tokens(documents: DataFrame) -> DataFrame:
    """Return the exact `count` of each `token` hash, pre-aggregating millions of tokens at a time before the shuffle."""

    def count_hashes(hashes: list[np.ndarray]) -> pa.RecordBatch:
        tokens, counts = np.unique(
            np.concatenate(hashes).view(np.int64), return_counts=True
        )
        return pa.record_batch({"token": tokens, "count": counts})

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for chunk in iter_text_chunks(batches):
            pending.append(_tokenise_chunk(chunk).hashes)
            if sum(map(len, pending)) >= _COUNT_BATCH_SIZE:
                yield count_hashes(pending)
                pending = []
        if pending:
            yield count_hashes(pending)

    partial_counts = documents.select("text").mapInArrow(
        count_partition, "token long, count long"
    )
    return partial_counts.groupBy("token").agg(F.sum("count").alias("count"))


def _assign_frequency_classes(counts: np.ndarray, n_classes: int) -> np.ndarray:
    """Split descending counts into contiguous classes, each taking an equal share of the remaining total."""
    cumulative_counts = np.append(0, np.cumsum(counts))
    boundaries = [0]
    for remaining in range(n_classes, 0, -1):
        assigned = cumulative_counts[boundaries[-1]]
        boundaries.append(
            np.searchsorted(
                cumulative_counts,
                assigned + (cumulative_counts[-1] - assigned) / remaining,
            )
        )
    return np.repeat(np.arange(n_classes), np.diff(boundaries))


def split_vocabulary(
    counts: DataFrame, config: NetworkConfig, training: TrainingConfig
) -> tuple[Vocabulary, DataFrame]:
    """Split the output of `count_tokens` into a vocabulary and a DataFrame of rare token counts."""
    count, token = F.col("count"), F.col("token")
    if training.vocabulary_size is None:
        frequent = counts.where(count >= training.min_count)
    else:
        frequent = counts.orderBy(count.desc(), token).limit(training.vocabulary_size)
    vocab = frequent.toArrow().sort_by(
        [("count", "descending"), ("token", "ascending")]
    )
    rare = counts
    if len(vocab):
        last_count = vocab["count"][-1].as_py()
        last_token = vocab["token"][-1].as_py()
        rare = counts.where(
            (count < last_count) | (count == last_count) & (token > last_token)
        )
    by_bucket = rare.groupBy(
        F.pmod(token, F.lit(training.rare_buckets)).alias("bucket")
    )
    buckets = by_bucket.agg(F.sum(count).alias("count")).toArrow().sort_by("bucket")
    bucket_entries = np.full(training.rare_buckets, len(vocab) + len(buckets))
    bucket_entries[buckets["bucket"].to_numpy()] = len(vocab) + np.arange(len(buckets))

    # The last class holds all rare tokens plus the unseen token entry. Adjacent ranks go to different groups.
    vocab_counts = vocab["count"].to_numpy()
    ones = np.ones(len(buckets) + 1, int)
    entry_counts = np.concatenate([vocab_counts, buckets["count"].to_numpy(), [1]])
    classes = np.append(
        _assign_frequency_classes(vocab_counts, config.classes - 1),
        (config.classes - 1) * ones,
    )
    targets = classes * config.groups + np.arange(len(classes)) % config.groups
    target_counts = np.bincount(targets, entry_counts, config.classes * config.groups)
    log_shares = np.log(np.append(vocab_counts, ones) / target_counts[targets])
    target_log_shares = np.log(np.maximum(target_counts / target_counts.sum(), 1e-12))
    return (
        Vocabulary(
            pd.Index(vocab["token"].to_numpy()),
            bucket_entries,
            targets,
            log_shares,
            target_log_shares,
        ),
        rare,
    )


def _count_singleton_classes(vocabulary: Vocabulary, config: NetworkConfig) -> int:
    """Count the leading classes that have at most one entry."""
    return int(np.cumprod(np.bincount(vocabulary.classes // config.groups) <= 1).sum())


def _shard_weights(network: WindowNetwork) -> list[np.ndarray]:
    """Split the weights into matrix views for row-wise averaging. The last shard holds the shared layers as one row."""
    return [
        *(
            network.embeddings[shard_id::_WEIGHT_SHARDS]
            for shard_id in range(_WEIGHT_SHARDS)
        ),
        network.shared[None],
    ]


def _shard_to_record_batch(shard_id: int, **arrays: np.ndarray) -> pa.RecordBatch:
    list_columns = {
        name: to_list_array(values.reshape(1, -1)) for name, values in arrays.items()
    }
    return pa.record_batch({"piece": [shard_id], **list_columns})


def _average_replicas(replicas: DataFrame, predictor: Predictor) -> Predictor:
    """Average each weight row across replicas, weighted by `uses`. Rows that no replica updated are unchanged."""
    network = WindowNetwork(predictor.shape, predictor.weights.copy())
    shards = _shard_weights(network)
    shapes = [shard.shape for shard in shards]

    def average_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums_by_shard = {}
        for batch in batches:
            for shard_id, *list_values in zip(
                batch["piece"].to_pylist(), *batch.columns[1:]
            ):
                rows, uses, weights = (
                    values.values.to_numpy() for values in list_values
                )
                if shard_id not in sums_by_shard:
                    sums_by_shard[shard_id] = np.zeros(shapes[shard_id]), np.zeros(
                        shapes[shard_id][0]
                    )
                sums, counts = sums_by_shard[shard_id]
                sums[rows] += uses[:, None] * weights.reshape(len(rows), -1)
                counts[rows] += uses
        for shard_id, (sums, counts) in sums_by_shard.items():
            rows = np.flatnonzero(counts)
            yield _shard_to_record_batch(
                shard_id,
                rows=rows,
                weights=(sums[rows] / counts[rows, None]).astype(np.float32),
            )

    means = replicas.repartition("piece").mapInArrow(
        average_shards, "piece long, rows array<long>, weights array<float>"
    )
    for shard_id, rows, weights in zip(*means.toArrow().columns):
        shards[shard_id.as_py()][
            rows.values.to_numpy()
        ] = weights.values.to_numpy().reshape(len(rows), -1)
    return replace(predictor, weights=network.weights)


def _run_training_pass(
    texts: DataFrame, predictor: Predictor, training: TrainingConfig
) -> Predictor:
    """Train one replica per partition and average the results.

    Each step updates only the embeddings used by its batch, with row-wise Adagrad (one sum of squares per embedding).
    """
    predictor_bc = texts.sparkSession.sparkContext.broadcast(predictor)

    def train_replica(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = WindowNetwork(
            predictor_bc.value.shape, predictor_bc.value.weights.copy()
        )
        n_examples = 0
        optimiser = Adam(network.shared, training.learning_rate)
        rng = np.random.default_rng(training.seed)
        sum_sq = np.zeros(network.shape.inputs, np.float32)
        steps = np.zeros(network.shape.inputs, np.int64)
        mean_weights = np.full(
            network.shape.embedding, 1 / network.shape.embedding, np.float32
        )
        for chunk in iter_text_chunks(batches):
            examples = _Examples(_tokenise_chunk(chunk), predictor_bc.value)
            masked = rng.permutation(
                np.flatnonzero(rng.random(len(examples.entries)) < training.mask_rate)
            )
            for start in range(0, len(masked), training.batch_size):
                batch = examples.batch(masked[start : start + training.batch_size])
                used_ids, embedding_grad, shared_grad = network.gradient(*batch)
                optimiser.step(shared_grad)
                sum_sq[used_ids] = used_sum_sq = (
                    sum_sq.take(used_ids) + np.square(embedding_grad) @ mean_weights
                )
                embedding_grad *= (
                    training.embedding_rate / (np.sqrt(used_sum_sq) + 1e-8)
                )[:, None]
                network.lower_embeddings(used_ids, embedding_grad)
                steps[used_ids] += 1
            n_examples += len(masked)
        for shard_id, weights in enumerate(_shard_weights(network)):
            uses = (
                steps[shard_id::_WEIGHT_SHARDS]
                if shard_id < _WEIGHT_SHARDS
                else np.array([n_examples])
            )
            if len(rows := np.flatnonzero(uses)):
                yield _shard_to_record_batch(
                    shard_id, rows=rows, uses=uses[rows], weights=weights[rows]
                )

    replicas = texts.mapInArrow(
        train_replica,
        "piece long, rows array<long>, uses array<long>, weights array<float>",
    )
    trained = _average_replicas(replicas, predictor)
    predictor_bc.unpersist()
    return trained


def train_masked_model(
    documents: DataFrame,
    config: NetworkConfig = NetworkConfig(),
    training: TrainingConfig = TrainingConfig(),
) -> MaskedLanguageModel:
    """Train a masked language model on the documents.

    Only the vocabulary and averaged weights are collected to the driver. Both grow with the number of frequent tokens.
    """
    vocabulary, rare_counts = split_vocabulary(
        materialize(count_tokens(documents)), config, training
    )
    # The last input id is the padding token for positions beyond either end of a text.
    config = replace(
        config,
        inputs=len(vocabulary.classes) + 1,
        undivided=_count_singleton_classes(vocabulary, config),
    )
    predictor = Predictor(
        vocabulary,
        config,
        WindowNetwork.untrained(
            config, vocabulary.class_log_shares, training.seed
        ).weights,
    )
    for pass_index in range(training.passes):
        texts = documents.select("text").where(
            F.pmod(F.xxhash64("text"), training.passes) == pass_index
        )
        pass_config = replace(
            training, learning_rate=training.learning_rate / (pass_index + 1)
        )
        predictor = _run_training_pass(texts, predictor, pass_config)
    return MaskedLanguageModel(predictor, rare_counts)


def _compute_base_scores(documents: DataFrame, predictor: Predictor) -> DataFrame:
    """Score each row assuming a count of 1 for its `rare_tokens`. The result is materialized to keep `row_id` stable."""
    predictor_bc = documents.sparkSession.sparkContext.broadcast(predictor)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        predictor = predictor_bc.value
        network = WindowNetwork(predictor.shape, predictor.weights)
        for chunk in iter_text_chunks(batches):
            examples = _Examples(tokens := _tokenise_chunk(chunk), predictor)
            scores = predictor.vocabulary.log_shares[examples.entries]
            for start in range(0, len(scores), _SCORE_BATCH_SIZE):
                span = slice(start, start + _SCORE_BATCH_SIZE)
                scores[span] += network.log_probabilities(
                    examples.contexts[span], examples.classes[span]
                )
            rare = examples.rare
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_tokens": tokens.counts,
                    "predicted": np.bincount(tokens.owners, scores, len(chunk)).astype(
                        float
                    ),
                    "rare_tokens": to_list_array(
                        tokens.hashes[rare], np.searchsorted(rare, tokens.bounds)
                    ),
                }
            )

    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = (
        f"doc_id {id_type}, n_tokens long, predicted double, rare_tokens array<long>"
    )
    scored = documents.select("doc_id", "text").mapInArrow(score_partition, schema)
    return materialize(scored.withColumn("row_id", F.monotonically_increasing_id()))


def score_documents(documents: DataFrame, model: MaskedLanguageModel) -> DataFrame:
    """Return each row's `doc_id`, `n_tokens`, total `log_likelihood` (natural log) and per-token `pseudo_perplexity`."""
    base_scores = _compute_base_scores(documents, model.predictor)
    rare_tokens = base_scores.select("row_id", F.explode("rare_tokens").alias("token"))
    # The counts grow with the corpus, so never broadcast them. Hot keys are all in the vocabulary, which avoids skew.
    counts = rare_tokens.join(
        model.rare_counts.where("count > 1").hint("merge"), "token"
    )
    # Sum as decimals so the result does not depend on row order.
    gains = counts.groupBy("row_id").agg(
        F.sum(F.log("count").cast("decimal(8, 6)")).cast("double").alias("gain")
    )
    log_likelihood = F.col("predicted") + F.coalesce("gain", F.lit(0.0))
    scored = base_scores.join(gains, "row_id", "left").select(
        "doc_id", "n_tokens", log_likelihood.alias("log_likelihood")
    )
    return scored.withColumn(
        "pseudo_perplexity", F.exp(-F.try_divide("log_likelihood", "n_tokens"))
    )
