"""Link similar members within candidate groups of any size, without materializing all pairs.

Each group is split into blocks of bounded weight, and a task processes one tile (a pair of blocks) at a time. The first
pass compares only MinHash signatures. Only members with a candidate match are then joined to their full shingle sets
for verification. A tile returns no more verified links than it has members.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.frames import broadcast_if_small
from skyledger.llm.minhash import MinHash
from skyledger.llm.tokens import to_matrix
from skyledger.storage.scratch import materialize

# A block holds about 16 MB of shingles or 2,000 members, whichever limit is reached first.
BLOCK_WEIGHT = 2_000_000
_MEMBER_WEIGHT = 1_000

_TILE_KEY = ["group", "left_block", "right_block"]
_ROW_BATCH_SIZE = 16
_TOP_CANDIDATES = 4


def _replicate_to_tiles(members_df: DataFrame, block_weight: int) -> DataFrame:
    """Replicate each member to every tile that includes its block.

    A group's largest `circle` gets dedicated (closed) blocks, which are never compared with each other. All other
    members go into open blocks.
    """
    circle_weights_df = members_df.groupBy("group", "circle").agg(
        F.sum(F.col("n_shingles") + _MEMBER_WEIGHT).alias("weight")
    )
    groups_df = circle_weights_df.groupBy("group").agg(
        F.max_by("circle", "weight").alias("largest"),
        F.ceil(F.max("weight") / block_weight).alias("closed_blocks"),
        F.ceil((F.sum("weight") - F.max("weight")) / block_weight).alias("open_blocks"),
    )
    num_open, num_closed, block, other_block = (
        F.col(name) for name in ("open_blocks", "closed_blocks", "block", "other")
    )
    in_largest = F.col("circle") == F.col("largest")
    left_block = F.least(block, other_block)
    right_block = F.greatest(block, other_block)
    return (
        members_df.join(broadcast_if_small(groups_df.filter(num_open > 0)), "group")
        .withColumn(
            "block",
            F.when(in_largest, num_open + F.pmod("node", num_closed)).otherwise(
                F.pmod("node", num_open)
            ),
        )
        .withColumn(
            "other",
            F.explode(
                F.sequence(
                    F.lit(0),
                    F.when(in_largest, num_open).otherwise(num_open + num_closed) - 1,
                )
            ),
        )
        .filter(block != other_block)
        .select(
            *members_df.columns,
            left_block.alias("left_block"),
            right_block.alias("right_block"),
            (block == left_block).alias("on_left"),
            # An open block is compared with itself in the tile it shares with the first closed block.
            ((block == right_block) | (right_block == num_open)).alias("on_right"),
        )
    )


def _iter_candidate_partners(
    tile: pa.Table, minhash: MinHash
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each left member with its right-side candidates, in descending order of estimated similarity.

    Candidates must be in a different `circle` and pass the set size and estimated similarity filters.
    """
    signatures = to_matrix(tile["signature"], minhash.signature_words).view(np.uint64)
    circle_ids = tile["circle"].to_numpy()
    sizes = tile["n_shingles"].to_numpy()
    left, right = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("on_left", "on_right")
    )
    for start in range(0, len(left) if len(right) else 0, _ROW_BATCH_SIZE):
        rows = left[start : start + _ROW_BATCH_SIZE]
        estimates = minhash.estimates(signatures[rows], signatures[right])
        is_candidate = (estimates >= minhash.min_estimate) & (
            circle_ids[rows, None] != circle_ids[right]
        )
        for row in np.flatnonzero(is_candidate.any(axis=1)):
            member = rows[row]
            candidates = right[is_candidate[row]][
                np.argsort(-estimates[row, is_candidate[row]])
            ]
            max_overlap = np.minimum(sizes[member], sizes[candidates])
            if len(
                candidates := candidates[
                    minhash.reaches_threshold(
                        max_overlap, sizes[member], sizes[candidates]
                    )
                ]
            ):
                yield member, candidates


def _filter_candidates(tile: pa.Table, minhash: MinHash) -> pa.Table:
    has_candidate = np.zeros(len(tile), bool)
    for member, candidates in _iter_candidate_partners(tile, minhash):
        has_candidate[member] = has_candidate[candidates] = True
    return tile.filter(has_candidate)


def _find_spanning_links(tile: pa.Table, minhash: MinHash) -> pa.Table:
    """Verify candidate pairs against their full shingle sets, skipping pairs that are already connected."""
    shingles = pc.list_flatten(tile["shingles"]).to_numpy().view(np.uint64)
    shingle_sets = np.split(shingles, np.cumsum(tile["n_shingles"].to_numpy())[:-1])
    labels = tile["label"].to_numpy().copy()
    links = []
    for member, candidates in _iter_candidate_partners(tile, minhash):
        for batch in (candidates[:_TOP_CANDIDATES], candidates[_TOP_CANDIDATES:]):
            if not len(batch := batch[labels[batch] != labels[member]]):
                continue
            for partner in batch[
                minhash.confirms(
                    shingle_sets[member], [shingle_sets[other] for other in batch]
                )
            ]:
                if labels[partner] != labels[member]:
                    labels[labels == labels[partner]] = labels[member]
                    links.append((member, partner))
    endpoints = tile["node"].to_numpy()[np.array(links, int).reshape(-1, 2)]
    return pa.table(
        {
            "node": endpoints[:, 0],
            "partner": endpoints[:, 1],
            "group": tile["group"][: len(links)],
        }
    )


def link_groups(
    members_df: DataFrame, shingles_df: DataFrame, minhash: MinHash, block_weight: int
) -> DataFrame:
    """Return verified links (`node`, `partner`, `group`) spanning the components of each group's similarity graph.

    Each row of `members_df` assigns a `node`, with its `n_shingles` and `signature`, to a `group`. Members with the
    same `circle` do not need to be compared, and members with the same `label` are already known to be connected.
    `shingles_df` holds the `shingles` of each `node`.
    """
    # Signatures are small but expensive to compare, so adaptive query execution must not coalesce their partitions.
    num_partitions = int(
        members_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    tiles_df = _replicate_to_tiles(members_df, block_weight).repartition(
        num_partitions, *_TILE_KEY
    )
    candidates_df = tiles_df.groupBy(*_TILE_KEY).applyInArrow(
        lambda tile: _filter_candidates(tile, minhash), tiles_df.schema
    )
    joined_df = shingles_df.join(
        broadcast_if_small(candidates_df, 128 + 8 * minhash.signature_words), "node"
    )
    schema = "node long, partner long, group long"
    return materialize(
        joined_df.groupBy(*_TILE_KEY).applyInArrow(
            lambda tile: _find_spanning_links(tile, minhash), schema
        )
    )
