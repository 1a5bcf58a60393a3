"""Tests for helpers shared by multiple operators."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from showsift.llm.components import connected_components
from showsift.llm.frames import with_group_aggregates
from showsift.llm.parcels import pack_messages, unpack_messages
from showsift.llm.words import Words
from showsift.sources.records import records_to_df
from tests.llm.corpus import EDGE_CASE_TEXTS, words_of
from tests.support import assert_same_rows, settings


def test_splits_words_on_ascii_whitespace_only():
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    words = Words.of(pa.array(["skipped", *texts])[1:])
    flat_words = words.distinct.take(words.codes).to_pylist()
    assert [
        flat_words[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    ] == list(map(words_of, texts))


def test_message_packing_round_trips_each_record_once():
    records = np.array(
        [(n, -n * 2**40) for n in range(50)], [("small", "u1"), ("large", "i8")]
    )
    messages = pack_messages(records, np.arange(50) % 3, sender=7)
    assert messages["address"].to_pylist() == [0, 1, 2]
    received, senders = unpack_messages(messages.slice(1, 1), records.dtype)
    assert received.tolist() == records[1::3].tolist() and set(senders) == {7}
    assert not len(
        unpack_messages(pack_messages(records[:0], np.arange(0)), records.dtype)[0]
    )


def test_group_aggregates_join_to_all_rows_and_spread_hot_key_across_partitions(spark):
    skewed_df = spark.range(6000).selectExpr("if(id % 3 = 0, id, 0) AS key", "id")
    with settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        result_df = with_group_aggregates(
            skewed_df, "key", {"size": F.count("*")}, "id"
        )
        actual = result_df.select(
            "id", "size", F.spark_partition_id().alias("task")
        ).collect()
    assert_same_rows(
        [row[:2] for row in actual],
        [(n, 4001 if n % 3 or not n else 1) for n in range(6000)],
    )
    assert max(Counter(row.task for row in actual).values()) < 2000


def test_connected_components_handles_long_chains(spark):
    shuffled_ids = random.Random(0).sample(range(100, 140), 40)
    edges = [
        *zip(range(20), range(1, 21)),
        *zip(shuffled_ids, shuffled_ids[1:]),
        (500, 500),
        (1, 0),
    ]
    components_df = connected_components(
        records_to_df(spark, edges, "doc_id bigint, other_id bigint")
    )
    assert_same_rows(
        components_df,
        [(n, 0) for n in range(1, 21)] + [(n, 100) for n in range(101, 140)],
    )
