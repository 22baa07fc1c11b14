import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tests.support import assert_same_rows
from tracklift.llm import joins
from tracklift.llm.blocks import block_slices, apply_block_udf, expand_struct
from tracklift.llm.packets import PACKET_SCHEMA, apply_per_shard, pack, unpack_records
from tracklift.llm.training import bounded_sample
from tracklift.llm.words import WORDS_AND_SYMBOLS, split_words


@given(st.lists(st.text("aB1é😀 .!\n\x00"), min_size=1))
def test_split_words_matches_regex_tokenization(texts):
    words = split_words(pa.array(["skipped", *texts])[1:], WORDS_AND_SYMBOLS)

    tokens = [word.decode() for word in words.spellings.to_pylist()]
    actual = [tokens[start:end] for start, end in zip(words.bounds, words.bounds[1:])]
    assert actual == [re.findall("[ab1é😀]+|[.!]+", text.lower()) for text in texts]


def test_block_slices_cover_all_texts_without_splitting_them():
    texts = pa.array(["aa", "bb", "c" * 50, "", "d"])

    assert [texts[block].to_pylist() for block in block_slices(texts, 5)] == [
        ["aa", "bb", "c" * 50],
        ["", "d"],
    ]


@given(
    st.lists(st.tuples(st.integers(0, 5), st.integers(-(2**63), 2**63 - 1))),
    st.integers(1, 300),
)
def test_pack_preserves_records_and_colocates_keys(records, num_shards):
    matrix = np.array(records, np.int64).reshape(-1, 2)

    packets = pa.table(pack(matrix, matrix[:, 0], num_shards))

    assert sorted(map(tuple, unpack_records(packets, 2))) == sorted(
        records
    ) and not len(unpack_records(packets, 3))
    keys = [
        key
        for i in range(len(packets))
        for key in set(unpack_records(packets[i : i + 1], 2)[:, 0])
    ]
    assert len(keys) == len(set(keys))


def test_shards_are_processed_separately_when_they_exceed_max_tasks(spark, monkeypatch):
    monkeypatch.setattr("tracklift.llm.packets.MAX_TASKS", 2)
    keys = np.arange(500)
    packets_df = spark.createDataFrame(
        pa.table(pack(keys[:, None], keys, 5)), PACKET_SCHEMA
    )

    sizes_df = apply_per_shard(
        packets_df.union(packets_df),
        5,
        lambda shard: pa.table({"size": [len(shard)]}),
        "size BIGINT",
    )

    rows = sizes_df.withColumn("task", spark_partition_id()).collect()
    assert [row.size for row in rows] == [2] * 5 and {row.task for row in rows} == {
        0,
        1,
    }


def test_salted_join_matches_left_join_and_distributes_hot_key(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    left_df = session.range(12_000).selectExpr(
        "id", "CASE WHEN id < 8000 THEN 1 WHEN id > 8010 THEN id END AS key"
    )
    right_df = session.range(1, 10_000).selectExpr("id AS key", "-id AS value")

    joined_df = joins.salted_join(left_df, right_df, ["key"], spread_by=["id"])

    assert_same_rows(joined_df, left_df.join(right_df, "key", "left"))
    assert (
        max(
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        )
        < 5_000
    )


@pytest.mark.parametrize("limit", [0, 100])
def test_membership_flag_is_identical_with_and_without_broadcast(
    table, documents_of, monkeypatch, limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_IDS", limit)

    flagged_df = joins.with_membership_flag(
        documents_of("abc"), table("doc_id BIGINT", [(1,), (1,), (None,), (9,)]), "flag"
    )

    assert sorted(map(tuple, flagged_df.collect())) == [
        (0, "a", False),
        (1, "b", True),
        (2, "c", False),
    ]


@pytest.mark.parametrize("words", [1, joins.BITMAP_WORDS])
def test_key_bitmap_has_no_false_negatives_at_any_size(spark, monkeypatch, words):
    monkeypatch.setattr(joins, "BITMAP_WORDS", words)
    df = spark.range(1_000).selectExpr("id", "nullif(id, 0) AS key")

    splits = joins.split_by_key_bitmap(df, df.filter("id < 20"), ["key"])

    candidate_ids, unmatched_ids = (
        {row.id for row in split_df.collect()} for split_df in splits
    )
    assert candidate_ids >= set(range(20)) and candidate_ids ^ unmatched_ids == set(
        range(1_000)
    )
    assert len(candidate_ids) == 20 or words == 1


def test_sample_is_bounded_per_group_and_independent_of_partitioning(spark):
    df = spark.range(5_000).selectExpr("id", "id < 3 AS is_rare")

    first, second = (
        sorted(bounded_sample(df.repartition(n), 10, per="is_rare").collect())
        for n in (1, 6)
    )

    assert first == second
    assert [row.is_rare for row in first] == [True] * 3 + [False] * 10


def test_block_udf_receives_texts_in_small_batches(spark):
    def get_batch_sizes(texts):
        return {"rows": [len(texts)] * len(texts)}

    large_texts_df = spark.range(20, numPartitions=1).selectExpr(
        "repeat(string(id % 10), 1000000) AS text"
    )

    sizes_df = expand_struct(
        large_texts_df,
        apply_block_udf(get_batch_sizes, "rows INT", "text", block_bytes=1 << 30),
    )

    assert sizes_df.agg(F.max("rows")).first()[0] <= 5
