"""Tests for the lookup table broadcast threshold and Bloom filter accuracy."""

import pytest
from pyspark.sql import functions as F

from skyledger.llm.frames import BROADCAST_BYTES, broadcast_if_small, apply_bloom_filter


@pytest.mark.parametrize(
    ("row_bytes", "is_broadcast"),
    [(BROADCAST_BYTES // 100, True), (BROADCAST_BYTES, False)],
)
def test_lookup_table_is_broadcast_only_if_small(
    spark, capsys, row_bytes, is_broadcast
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.range(1000).join(
        broadcast_if_small(session.range(100), row_bytes), "id"
    ).explain()
    assert ("Broadcast" in capsys.readouterr().out) == is_broadcast


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(1_000_000).withColumn("hash", F.xxhash64("id"))
    counts = apply_bloom_filter(df, df.filter("id < 200000"), "hash").agg(
        F.count_if(F.col("id") < 200_000), F.count("*")
    )
    true_positives, total_matches = counts.first()
    assert true_positives == 200_000 and total_matches < 200_500
