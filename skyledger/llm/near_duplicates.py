"""Group near-duplicate documents with b-bit MinHash and deduplicate them to one row per group.

1. Compute each text's signature, LSH band keys and shingle set digest in one pass. Identical sets collapse to one node.
2. Nodes that share a band key are candidates. Each bucket's leader is its most central member, and buckets with the
   same leader form a group. A node's `home` is the most central of its leaders.
3. Compare each node with its home leader. This resolves a cluster of close duplicates of any size in linear time.
4. Compare all remaining candidate pairs in tiles, so bucket sizes need no cap.
5. Verify links against the full shingle sets. Their connected components are the duplicate groups.

Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size is a single shingle. A
null or blank text has no shingles, matches nothing and is kept. Texts are never truncated. Each group keeps the row
with the smallest id, with nulls last; among tied or duplicate rows, exactly one is kept. Empty input produces an empty
result. Other columns do not affect matching, regardless of their names.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.components import connected_components
from skyledger.llm.frames import (
    DOCUMENT_KEY,
    join_on_document_key,
    select_keyed_texts,
    broadcast_if_small,
)
from skyledger.llm.minhash import MinHash
from skyledger.llm.tiles import BLOCK_WEIGHT, link_groups
from skyledger.llm.tokens import to_list_array, mix64, iter_text_chunks
from skyledger.storage.scratch import materialize

_DIGEST_COLUMNS = ["digest_high", "digest_low"]


def _compute_sketches(documents: DataFrame, minhash: MinHash) -> DataFrame:
    """Return each row's MinHash sketch, a unique `row_id` and the `node` shared by rows with the same shingle set."""

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            shingle_sets = minhash.shingle_sets(chunk["text"])
            minima = minhash.minima(shingle_sets)
            columns = {name: chunk[name] for name in DOCUMENT_KEY} | {
                "n_shingles": shingle_sets.counts
            }
            for name, hashes in zip(
                _DIGEST_COLUMNS, (shingle_sets.hashes, mix64(shingle_sets.hashes))
            ):
                columns[name] = np.diff(
                    np.append(0, np.cumsum(hashes.view(np.int64)))[shingle_sets.bounds]
                )
            columns["signature"] = to_list_array(minhash.signatures(minima))
            columns["bands"] = to_list_array(minhash.band_keys(minima))
            yield pa.record_batch(columns)

    texts = select_keyed_texts(documents)
    sketch_schema = "n_shingles long, digest_high long, digest_low long, signature array<long>, bands array<long>"
    sketches = texts.mapInArrow(
        sketch_partition,
        f"{texts.drop('text').schema.toNullable().toDDL()}, {sketch_schema}",
    )
    # xxhash64 is one-to-one on longs, so it randomises the order of the ids while keeping them unique.
    rows = materialize(
        sketches.withColumn("row_id", F.xxhash64(F.monotonically_increasing_id()))
    )
    digests = (
        rows.filter("n_shingles > 0")
        .groupBy(*_DIGEST_COLUMNS)
        .agg(F.min("row_id").alias("node"), F.count("*").alias("rows"))
    )
    duplicate_digests = broadcast_if_small(digests.filter("rows > 1").drop("rows"))
    return rows.join(duplicate_digests, _DIGEST_COLUMNS, "left").withColumn(
        "node", F.coalesce("node", "row_id")
    )


def _find_candidates(nodes: DataFrame) -> DataFrame:
    """Return each `node` that shares an LSH bucket, with its `groups` (at most one per band) and its `home` group."""
    entries = nodes.select("node", F.explode("bands").alias("bucket"))
    shared_buckets = (
        entries.groupBy("bucket")
        .agg(F.count("*").alias("members"))
        .filter("members > 1")
    )
    collisions = materialize(
        entries.join(broadcast_if_small(shared_buckets, 48), "bucket")
    )
    centrality = broadcast_if_small(
        collisions.groupBy("node").agg(F.sum(F.col("members") - 1).alias("centrality"))
    )
    leader = F.max(F.struct("centrality", "node")).alias("leader")
    leaders = broadcast_if_small(
        collisions.join(centrality, "node").groupBy("bucket").agg(leader)
    )
    return (
        collisions.join(leaders, "bucket")
        .groupBy("node")
        .agg(
            F.collect_set("leader.node").alias("groups"),
            F.max("leader")["node"].alias("home"),
        )
    )


def _compute_shingle_sets(
    documents: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Recompute the candidates' `shingles`. Rereading their texts is cheaper than storing the sets of all texts."""

    def shingle_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            yield pa.record_batch(
                {
                    "node": chunk["node"],
                    "shingles": to_list_array(*minhash.shingle_sets(chunk["text"])),
                }
            )

    keys = broadcast_if_small(candidates.select(*DOCUMENT_KEY, "node"))
    texts = (
        join_on_document_key(documents.select("doc_id", "text"), keys, "inner")
        .select("node", "text")
        .distinct()
    )
    return materialize(
        texts.mapInArrow(shingle_partition, "node long, shingles array<long>")
    )


def _find_duplicate_links(
    documents: DataFrame, nodes: DataFrame, minhash: MinHash, block_weight: int
) -> DataFrame:
    candidates = materialize(
        _find_candidates(nodes).join(
            nodes.drop("bands", "row_id", *_DIGEST_COLUMNS), "node"
        )
    )
    shingle_sets = _compute_shingle_sets(documents, candidates, minhash)
    members = candidates.withColumn("group", F.explode("groups"))
    node = F.col("node")
    home = F.col("home")
    group = F.col("group")

    def find_links(members: DataFrame, subgroup: Column, label: Column) -> DataFrame:
        labelled = members.select(
            group,
            node,
            subgroup.alias("circle"),
            label.alias("label"),
            "n_shingles",
            "signature",
        )
        return link_groups(labelled, shingle_sets, minhash, block_weight)

    home_links = find_links(
        members.filter((group == home) | (group == node)),
        (group == node).cast("long"),
        node,
    )
    member_node = F.when(node == group, F.col("partner")).otherwise(node)
    matched = broadcast_if_small(
        home_links.select(member_node.alias("node"), group.alias("linked_to"))
    )
    label = F.coalesce("linked_to", node)
    # Nodes with the same home leader are compared in that leader's group, so other groups can skip the pair.
    other_links = find_links(
        members.join(matched, "node", "left"),
        F.when(group == home, label).otherwise(home),
        label,
    )
    return home_links.unionByName(other_links).drop("group")


def _assign_duplicate_groups(
    documents: DataFrame, minhash: MinHash, block_weight: int
) -> DataFrame:
    sketches = _compute_sketches(documents, minhash)
    nodes = sketches.filter("n_shingles > 0 AND row_id = node")
    components = broadcast_if_small(
        connected_components(
            _find_duplicate_links(documents, nodes, minhash, block_weight)
        )
    )
    grouped = sketches.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    canonical_row = F.min(
        F.struct(F.isnull("doc_id").alias("unnamed"), *DOCUMENT_KEY, "row_id")
    )
    groups = grouped.groupBy("component").agg(
        canonical_row.alias("first"), F.count("*").alias("group_size")
    )
    is_singleton = F.isnull("group_size")
    return grouped.join(
        broadcast_if_small(groups.filter("group_size > 1"), 96), "component", "left"
    ).select(
        *DOCUMENT_KEY,
        "n_shingles",
        F.when(is_singleton, F.col("doc_id"))
        .otherwise(F.col("first.doc_id"))
        .alias("component_id"),
        (is_singleton | (F.col("row_id") == F.col("first.row_id"))).alias("kept"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def group_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash(), block_weight: int = BLOCK_WEIGHT
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` (the smallest id in its group), `kept` and `group_size`.

    `block_weight` limits how many shingles a task holds in memory at a time and does not affect the result.
    """
    return _assign_duplicate_groups(documents, minhash, block_weight).drop("text_hash")


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return one row per near-duplicate group, preserving all columns."""
    by_key = (
        _assign_duplicate_groups(documents, minhash, BLOCK_WEIGHT)
        .filter("group_size > 1")
        .groupBy(*DOCUMENT_KEY)
    )
    keep_flags = by_key.agg(
        F.bool_and("kept").alias("all_kept"), F.bool_or("kept").alias("one_kept")
    )
    duplicate_keys = broadcast_if_small(keep_flags.filter("NOT all_kept"))
    deduplicated = join_on_document_key(documents, duplicate_keys, "anti")
    if (tied_keys := duplicate_keys.filter("one_kept")).isEmpty():
        return deduplicated
    return deduplicated.union(
        join_on_document_key(documents, tied_keys, "semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )
